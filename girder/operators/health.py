"""Building health ratings and damage forecasts from measured alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from girder.functions import MICRO, exact_sum, from_micro, half_away, margin_status, micro, rank_by
from girder.operators.readings import alarm_sequence_of, alarm_statistics, measured_alarms

#: Alarm values of a building that add up to this mean damage.
DAMAGE_AT = 100
HEALTH_URGENT_CUT = 5
FORECAST_URGENT_CUT = 1
LAST_DATE = "9999-12-31"


def health_margins(readings: DataFrame) -> DataFrame:
    """Unrounded health margin per building with a measured alarm (``building_id``, ``raw``).

    s = sum of values over the distinct alarm tuples; margin = 100 - (s mod 100),
    floored at 0, so the scale wraps at every hundred.
    """
    return margins_from_alarms(measured_alarms(readings))


def margins_from_alarms(alarms: DataFrame) -> DataFrame:
    """``health_margins`` over rows that are already measured alarms."""
    sums = alarm_sequence_of(alarms).groupBy("building_id").agg(exact_sum("value").alias("s"))
    return margins_from_sums(sums)


def margins_from_sums(sums: DataFrame) -> DataFrame:
    """Unrounded margin from each building's exact alarm sum ``s``: 100 - (s mod 100), floored at 0."""
    raw = F.lit(100) - (F.col("s") % 100)
    return sums.select("building_id", F.when(F.col("s").isNotNull(), F.greatest(raw, F.lit(0))).alias("raw"))


def rate_buildings(margins: DataFrame) -> DataFrame:
    """Rank unrounded margins ascending (unknown first) and band them."""
    ranked = rank_by(margins, ["raw"], out="priority")
    return ranked.select(
        "building_id",
        half_away("raw").alias("margin"),
        "priority",
        margin_status(F.col("raw"), HEALTH_URGENT_CUT).alias("status"),
    )


def building_health(readings: DataFrame) -> DataFrame:
    """Health rating per building with a measured alarm."""
    return rate_buildings(health_margins(readings))


def _forecast_columns(stats: DataFrame) -> DataFrame:
    """Margin and the two extrapolated damage dates per alarm_statistics row."""
    raw = F.when(F.col("sum_value").isNotNull(), F.greatest(F.lit(100.0) - F.col("sum_value"), F.lit(0.0)))
    out = stats.withColumn("raw", raw)

    def damage_date(divisor: str):
        days = F.round(F.try_divide(F.col("raw"), F.col(divisor)) * F.col("mean_gap"), 0)
        headroom = F.datediff(F.lit(LAST_DATE).cast("date"), F.col("last_date"))
        floor_room = F.datediff(F.lit("0001-01-01").cast("date"), F.col("last_date"))
        fits = (days <= headroom) & (days >= floor_room)
        return F.when(F.col(divisor) != 0, F.when(fits, F.date_add(F.col("last_date"), days.cast("int"))))

    return out.withColumn("earliest_date", damage_date("max_value")).withColumn(
        "latest_date", damage_date("min_value")
    )


def _forecast_output(ranked: DataFrame, keys: list[str]) -> DataFrame:
    return ranked.select(
        *keys,
        half_away("min_value").alias("min_value"),
        half_away("max_value").alias("max_value"),
        half_away("raw").alias("margin"),
        "last_date",
        "earliest_date",
        "latest_date",
        "priority",
        margin_status(F.col("raw"), FORECAST_URGENT_CUT).alias("status"),
    )


FORECAST_ORDER = ["raw", "earliest_date"]


def damage_forecast(readings: DataFrame, sensor_kind: str = "gyroscope", literal: bool = False) -> DataFrame:
    """Damage forecast per building from one sensor kind's alarm statistics.

    margin = 100 - sum of alarm values (no wrap), floored at 0. Damage is
    expected between last_date + margin / max_value * mean_gap days and
    last_date + margin / min_value * mean_gap days. ``literal`` measures the
    gaps with the legacy day count (see ``readings.calendar_gap``).
    """
    stats = _forecast_columns(alarm_statistics(readings, sensor_kind, literal))
    ranked = rank_by(stats, FORECAST_ORDER, out="priority")
    return _forecast_output(ranked, ["building_id"])


def damage_forecast_all_kinds(readings: DataFrame) -> DataFrame:
    """The damage forecast for every sensor kind, ranked within each kind."""
    stats = _forecast_columns(alarm_statistics(readings))
    ranked = rank_by(stats, FORECAST_ORDER, out="priority", within=["sensor_kind"])
    return _forecast_output(ranked, ["sensor_kind", "building_id"])


def damage_forecast_backtest(readings: DataFrame, sensor_kind: str = "gyroscope") -> DataFrame:
    """What ``damage_forecast`` would have said at the end of each month with an alarm, and when damage came.

    Months at whose end the building was damaged already are left out, and so
    are those without any value so far. Alarms are summed per day first; the
    windows then see one row per calendar day of a building.
    """
    alarms = measured_alarms(readings).where((F.col("sensor_kind") == sensor_kind) & F.col("event_date").isNotNull())
    days = alarms.groupBy("building_id", "event_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(micro("value")).alias("total"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    order = Window.partitionBy("building_id").orderBy("event_date")
    so_far, later = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    month = F.trunc("event_date", "month")
    history = days.select(
        "building_id", "event_date", month.alias("month"), F.lead(month).over(order).alias("next_month"),
        F.sum("n").over(so_far).alias("n"), F.sum("total").over(so_far).alias("total"),
        F.min("event_date").over(so_far).alias("first_date"), F.min("low").over(so_far).alias("min_value"), F.max("high").over(so_far).alias("max_value"),
    )
    damaged_on = F.min(F.when(F.col("total") >= DAMAGE_AT * MICRO, F.col("event_date"))).over(later)
    month_ends = history.withColumn("damage_date", damaged_on).where((F.col("total") < DAMAGE_AT * MICRO) & ~F.col("month").eqNullSafe(F.col("next_month")))
    stats = month_ends.select(
        "building_id", "month", "damage_date", F.col("event_date").alias("last_date"), "min_value", "max_value",
        from_micro(F.col("total")).cast("double").alias("sum_value"),
        F.when(F.col("n") > 1, F.datediff("event_date", "first_date") / (F.col("n") - 1)).alias("mean_gap"),
    )
    dates = [F.col(c) for c in ("earliest_date", "latest_date", "damage_date")]
    known = dates[0].isNotNull() & dates[1].isNotNull() & dates[2].isNotNull()
    return _forecast_columns(stats).select("building_id", "month", *dates, F.when(known, dates[2].between(*dates[:2])).alias("in_range"))
