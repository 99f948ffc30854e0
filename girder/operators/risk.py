"""Natural-hazard risk: impact shares, risk coefficients per hazard and area,
area totals and their change against history.

An impact's risk score is level - distance / 100. Scores are summed as exact
decimals and averaged once, so rounding half away from zero is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from girder.functions import MICRO, micro, rank_by
from girder.sources.intermediate import stored

_PAIR = ["hazard_id", "area_id"]
#: A building with a smaller health margin counts as badly damaged.
DAMAGED_BELOW = 30
#: Relative rounding error up to which three points count as lying on one line.
ON_LINE = 1e-9


def impacts_with_area(impacts: DataFrame, buildings: DataFrame) -> DataFrame:
    """Impacts tagged with their building's area; impacts of unknown buildings drop out, and a building listed twice counts once."""
    return impacts.join(buildings.select("building_id", "area_id").distinct(), "building_id")


def impact_score(impacts: DataFrame) -> F.Column:
    """level - distance / 100, in whole millionths."""
    return micro("level") - F.col("distance").cast("long") * F.lit(MICRO // 100)


def _round_mean(total: str, count: str) -> F.Column:
    """Mean of scores summed in millionths, rounded half away from zero."""
    mean = F.col(total).cast(T.DecimalType(38, 0)) / (F.col(count).cast(T.DecimalType(20, 0)) * F.lit(MICRO))
    return F.when(F.col(count) > 0, F.round(mean, 0).cast("long"))


def hazard_probability(impacts: DataFrame, buildings: DataFrame) -> DataFrame:
    """Each hazard's percentage of all impacts recorded in an area."""
    counts = impacts_with_area(impacts, buildings).groupBy("area_id", "hazard_id").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("area_id").agg(F.sum("n").alias("total"))
    return counts.join(totals, "area_id").select(
        "area_id", "hazard_id", (F.lit(100.0) * F.col("n") / F.col("total")).alias("probability")
    )


def sensor_hazard_exposure(
    readings: DataFrame, buildings: DataFrame, areas: DataFrame, probability: DataFrame
) -> DataFrame:
    """Distinct (serial, hazard, probability) over the areas each sensor has reported from."""
    seen = readings.select("serial", "building_id").distinct()
    located = seen.join(buildings.select("building_id", "area_id"), "building_id").join(
        areas.select("area_id"), "area_id", "left_semi"
    )
    per_area = located.select("serial", "area_id").distinct()
    return per_area.join(probability, "area_id").select("serial", "hazard_id", "probability").distinct()


def _pair_sums(impacts: DataFrame, buildings: DataFrame, by: list[str]) -> DataFrame:
    scored = impacts_with_area(impacts, buildings).withColumn("score", impact_score(impacts))
    return scored.groupBy(*by).agg(F.sum("score").alias("total"), F.count("score").alias("n"))


def current_risk(surveys: DataFrame, impacts: DataFrame, buildings: DataFrame) -> DataFrame:
    """Risk coefficient of every currently surveyed (hazard, area) from all its impacts."""
    pairs = surveys.where(F.col("is_current") == F.lit(True)).select(*_PAIR).distinct()
    sums = _pair_sums(impacts, buildings, _PAIR)
    return pairs.join(sums, _PAIR, "left").select(*_PAIR, _round_mean("total", "n").alias("risk_coefficient"))


def historical_risk(surveys: DataFrame, impacts: DataFrame, buildings: DataFrame) -> DataFrame:
    """Risk coefficient of each history survey from the impacts strictly after its date (0 if none).

    Impacts are reduced to one row per hazard, area and day; surveys and days of
    a (hazard, area) then meet in one window ordered by day, where each survey
    sums the days strictly after it. A (hazard, area) holds at most one row per
    calendar day plus its surveys, and no survey is paired with impact rows.
    """
    history = surveys.where(F.col("is_current") == F.lit(False)).select(*_PAIR, "survey_date").distinct()
    daily = _pair_sums(impacts, buildings, [*_PAIR, "event_date"])
    timeline = daily.select(
        *_PAIR, F.col("event_date").alias("day"), "total", "n", F.lit(False).alias("is_survey")
    ).unionByName(
        history.select(
            *_PAIR,
            F.col("survey_date").alias("day"),
            F.lit(None).cast("long").alias("total"),
            F.lit(None).cast("long").alias("n"),
            F.lit(True).alias("is_survey"),
        )
    )
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    later = Window.partitionBy(*_PAIR).orderBy(day_number.desc()).rangeBetween(Window.unboundedPreceding, -1)
    summed = timeline.withColumn("later_total", F.sum("total").over(later)).withColumn("later_n", F.sum("n").over(later))
    rated = summed.where(F.col("is_survey"))
    return rated.select(
        *_PAIR,
        F.col("day").alias("survey_date"),
        F.coalesce(_round_mean("later_total", "later_n"), F.lit(0).cast("long")).alias("risk_coefficient"),
    )


def area_total_risk(areas: DataFrame, current: DataFrame) -> DataFrame:
    """Areas with total_risk = rounded mean of their current risk coefficients."""
    sums = current.groupBy("area_id").agg(
        F.sum("risk_coefficient").alias("total"), F.count("risk_coefficient").alias("n")
    )
    mean = F.col("total").cast(T.DecimalType(38, 0)) / F.col("n").cast(T.DecimalType(20, 0))
    total_risk = F.when(F.col("n") > 0, F.round(mean, 0).cast("long"))
    return areas.join(sums, "area_id", "left").select(*areas.columns, total_risk.alias("total_risk"))


def area_risk_change(
    areas_with_total: DataFrame, surveys: DataFrame, historical: DataFrame, literal: bool = False
) -> DataFrame:
    """Area total risk minus the mean historical coefficient of the month before the current survey.

    ``literal`` instead takes every history survey whose month number is lower
    than the current survey's, in any year (so January matches nothing).
    """
    latest = (
        surveys.where(F.col("is_current") == F.lit(True))
        .groupBy(*_PAIR)
        .agg(F.max("survey_date").alias("current_date"))
    )
    history_rows = surveys.where(F.col("is_current") == F.lit(False)).select(*_PAIR, "survey_date")
    rated = history_rows.join(historical, [*_PAIR, "survey_date"]).join(latest, _PAIR)
    month_before = F.add_months(F.trunc("current_date", "month"), -1)
    if literal:
        qualifying = rated.where(F.month("survey_date") < F.month("current_date"))
    else:
        qualifying = rated.where(F.trunc("survey_date", "month") == month_before)
    baseline = qualifying.groupBy("area_id").agg(
        F.sum("risk_coefficient").alias("b_total"), F.count("risk_coefficient").alias("b_n")
    )
    joined = areas_with_total.where(F.col("total_risk").isNotNull()).join(baseline, "area_id")
    change = F.col("total_risk").cast("double") - F.col("b_total").cast("double") / F.col("b_n")
    return joined.select("area_id", "location", change.alias("risk_change"))


def hazard_rank_by_area(impacts: DataFrame, buildings: DataFrame, areas: DataFrame, literal: bool = False) -> DataFrame:
    """Hazards ranked within each area by impact count, most frequent first.

    ``literal`` applies the legacy ascending order, which ranks the rarest hazard first.
    """
    located = impacts_with_area(impacts, buildings).join(areas.groupBy("area_id").agg(F.min("location").alias("location")), "area_id")
    counts = located.groupBy("area_id", "location", "hazard_id").agg(F.count(F.lit(1)).alias("n_events"))
    names = impacts.groupBy("hazard_id").agg(F.min("hazard_type").alias("hazard_type"))
    named = counts.join(names, "hazard_id", "left")
    order = "n_events" if literal else "-n_events"
    ranked = rank_by(named, [order], out="rank", within=["area_id"])
    return ranked.select(
        "area_id", "location", "hazard_id", "hazard_type", "n_events", F.col("rank").cast("int").alias("rank")
    )


def hazard_event_effect(impacts: DataFrame, buildings: DataFrame, readings: DataFrame, days: int = 30) -> DataFrame:
    """Mean measured value in the buildings hit by each event, ``days`` days before it and from its day on.

    An event is a hazard in an area on a day. Readings are never joined to
    events: every building keeps running totals over its days, and a span's
    total is the difference of two of them. A reading counts for every event
    whose span holds it. ``readings`` are those of ``reading_union``.
    """
    event = [*_PAIR, "event_date"]
    hits = impacts_with_area(impacts, buildings).select(*event, "building_id").distinct()
    measured = readings.where("NOT is_estimated AND value IS NOT NULL AND event_date IS NOT NULL")
    daily = measured.groupBy("building_id", F.col("event_date").alias("day")).agg(F.sum(micro("value")).alias("total"), F.count(F.lit(1)).alias("n"))

    # What each total up to (not including) a day adds to the spans before and after the event.
    edges = F.array(*[F.struct(F.date_add("event_date", shift).alias("day"), F.lit(before).alias("before"), F.lit(after).alias("after")) for shift, before, after in ((-days, -1, 0), (0, 1, -1), (days, 0, 1))])
    asked = hits.select(*event, "building_id", F.explode(edges).alias("edge")).select(*event, "building_id", "edge.*")
    points = asked.select("building_id", "day").distinct().withColumns({"total": F.lit(None).cast("long"), "n": F.lit(None).cast("long")})
    timeline = daily.withColumn("asked", F.lit(False)).unionByName(points.withColumn("asked", F.lit(True)))
    earlier = Window.partitionBy("building_id").orderBy(F.datediff("day", F.lit("1970-01-01").cast("date"))).rangeBetween(Window.unboundedPreceding, -1)
    running = timeline.select("building_id", "day", "asked", F.sum("total").over(earlier).alias("total"), F.sum("n").over(earlier).alias("n")).where("asked")

    known = asked.join(running, ["building_id", "day"], "left").na.fill(0, ["total", "n"])
    sums = known.groupBy(*event).agg(F.count_distinct("building_id").alias("n_buildings"), *[F.sum(F.col(span) * F.col(c)).alias(f"{c}_{span}") for span in ("before", "after") for c in ("total", "n")])
    mean = lambda span: F.when(F.col(f"n_{span}") > 0, F.col(f"total_{span}") / MICRO / F.col(f"n_{span}")).alias(f"mean_{span}")
    return sums.select(*event, "n_buildings", "n_before", mean("before"), "n_after", mean("after"))


def area_damage_exposure(margins: DataFrame, buildings: DataFrame, probability: DataFrame) -> DataFrame:
    """Badly damaged buildings per area, and their share that each hazard of the area puts at risk.

    ``margins`` has the unrounded health margin of each building in ``raw``.
    """
    damaged = margins.where(F.col("raw") < DAMAGED_BELOW).select("building_id")
    counts = damaged.join(buildings.select("building_id", "area_id").distinct(), "building_id").groupBy("area_id").agg(F.count(F.lit(1)).alias("n"))
    n_damaged = F.coalesce(F.col("n"), F.lit(0).cast("long"))
    return probability.join(counts, "area_id", "left").select(
        "area_id", "hazard_id", n_damaged.alias("n_damaged"), "probability", (n_damaged * F.col("probability") / 100).alias("exposure")
    )


def _finite(column: str) -> F.Column:
    """Neither NULL, NaN nor infinite."""
    return F.abs(F.col(column)) < F.lit(float("inf"))


def hazard_damage_model(impacts: DataFrame, union: DataFrame) -> DataFrame:
    """Per hazard, the plane over level and distance that fits the values measured on the day of an impact best.

    ``union`` is a ``reading_union``. Each measured reading is an observation for
    each distinct impact on its building that day. Readings are summed up per
    building and day first, so readings and impacts are never paired one by one.
    Sums are taken around the means, which keeps them accurate next to outliers.
    A hazard whose observations lie on one line, or in one point, has no model.
    """
    day = ["building_id", "event_date"]
    measured = union.where(~F.col("is_estimated") & _finite("value")).groupBy(*day).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("value"), F.var_pop("value").alias("spread")
    )
    hits = impacts.where(_finite("level") & F.col("distance").isNotNull()).select("hazard_id", *day, "level", "distance").distinct()
    seen = stored(hits.join(measured, day).where("hazard_id IS NOT NULL"))

    weighted = lambda c: F.sum(F.col("n") * c)
    point = F.struct("level", "distance")
    means = seen.groupBy("hazard_id").agg(
        F.sum("n").alias("n_observations"),
        *[(weighted(F.col(c)) / F.sum("n")).alias(f"mean_{c}") for c in ("level", "distance", "value")],
        F.min(point).alias("low"), F.max(point).alias("high"),
    )
    level, distance, value = (F.col(c) - F.col(f"mean_{c}") for c in ("level", "distance", "value"))
    # The cross product of two ways from the lowest point is zero on the line to the highest one.
    ahead = (F.col("level") - F.col("low.level")) * (F.col("high.distance") - F.col("low.distance"))
    aside = (F.col("distance") - F.col("low.distance")) * (F.col("high.level") - F.col("low.level"))
    sums = seen.join(means, "hazard_id").groupBy("hazard_id").agg(
        weighted(level * level).alias("ll"), weighted(distance * distance).alias("dd"), weighted(level * distance).alias("ld"),
        weighted(level * value).alias("lv"), weighted(distance * value).alias("dv"),
        F.max(F.abs(ahead - aside) > ON_LINE * (F.abs(ahead) + F.abs(aside))).alias("solvable"),
    )
    divisor = F.when(F.col("solvable"), F.col("ll") * F.col("dd") - F.col("ld") * F.col("ld"))
    model = stored(means.join(sums, "hazard_id").select(
        "hazard_id", "n_observations", "mean_level", "mean_distance", "mean_value",
        F.try_divide(F.col("lv") * F.col("dd") - F.col("dv") * F.col("ld"), divisor).alias("per_level"),
        F.try_divide(F.col("dv") * F.col("ll") - F.col("lv") * F.col("ld"), divisor).alias("per_metre"),
    ))
    error = value - F.col("per_level") * level - F.col("per_metre") * distance
    errors = seen.join(model, "hazard_id").groupBy("hazard_id").agg((weighted(F.col("spread") + error * error) / F.sum("n")).alias("squared"))
    return model.join(errors, "hazard_id").select(
        "hazard_id", "n_observations",
        (F.col("mean_value") - F.col("per_level") * F.col("mean_level") - F.col("per_metre") * F.col("mean_distance")).alias("base"),
        "per_level", "per_metre", F.round(F.sqrt("squared"), 6).alias("rmse"),
    )
