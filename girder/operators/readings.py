"""Sensor readings: alarms, their sequence in time, and per-sensor wear scores.

Alarm order within a building and sensor kind is (event_date, serial,
floor_id, room_id), with the value as a final tie-break so results are
reproducible. The "next alarm date" is computed without a window over a whole
building: only the last alarm of a day can point to another day, so the
alarms are first reduced to one row per distinct alarm (with its copy count)
and one row per building-day, and the look-ahead runs over building-days,
whose number per building is bounded by the calendar. A hot building with a
large share of all readings therefore never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from girder.functions import exact_sum

SHARED_COLUMNS = [
    "serial",
    "building_id",
    "floor_id",
    "room_id",
    "event_date",
    "is_estimated",
    "is_alarm",
    "repair_type",
    "value",
]

SENSOR_KINDS = ("gyroscope", "accelerometer", "position", "thermometer", "rain_gauge", "barometer")

_ALARM_KEY = ["sensor_kind", "building_id", "event_date", "serial", "floor_id", "room_id", "value"]
_DAY = ["sensor_kind", "building_id", "event_date"]


def measured_alarms(readings: DataFrame) -> DataFrame:
    """Readings flagged as alarms that were measured, not estimated (NULL flags never qualify)."""
    return readings.where((F.col("is_alarm") == F.lit(True)) & (F.col("is_estimated") == F.lit(False))).select(
        "serial",
        "sensor_kind",
        "building_id",
        "floor_id",
        "room_id",
        "event_date",
        "repair_type",
        "value",
        "received_at",
    )


def reading_union(readings: DataFrame) -> DataFrame:
    """Distinct readings over the nine columns the six sensor feeds share."""
    return readings.select(*SHARED_COLUMNS).distinct()


def alarm_copies(alarms: DataFrame) -> DataFrame:
    """One row per distinct alarm in order terms, with how many copies it has."""
    return alarms.groupBy(*_ALARM_KEY).agg(F.count(F.lit(1)).alias("n_copies"))


def alarm_days(copies: DataFrame) -> DataFrame:
    """One row per sensor kind, building and alarm day with the day's last alarm in order."""
    return copies.groupBy(*_DAY).agg(F.max(F.struct("serial", "floor_id", "room_id", "value")).alias("last_alarm"))


def with_next_day(days: DataFrame) -> DataFrame:
    """Add ``next_day``: the following alarm day of the same kind and building.

    The window holds one row per calendar day of a building and kind, however
    many alarms the building has.
    """
    return days.withColumn(
        "next_day",
        F.when(
            F.col("event_date").isNotNull(),
            F.lead("event_date").over(Window.partitionBy("sensor_kind", "building_id").orderBy("event_date")),
        ),
    )


def link_copies(copies: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct alarms with ``is_last`` (last of its day) and ``next_day`` from ``days``."""
    renamed = days.withColumnsRenamed({c: f"__{c}" for c in _DAY})
    linked = copies.join(renamed, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in _DAY]).drop(*[f"__{c}" for c in _DAY])
    return linked.withColumn(
        "is_last", F.struct("serial", "floor_id", "room_id", "value").eqNullSafe(F.col("last_alarm"))
    ).drop("last_alarm")


def _linked_copies(alarms: DataFrame) -> DataFrame:
    """Distinct alarms with ``is_last`` (last of its building-day) and ``next_day``."""
    copies = alarm_copies(alarms)
    return link_copies(copies, with_next_day(alarm_days(copies)))


def alarm_gaps(readings: DataFrame) -> DataFrame:
    """Every measured alarm row with the date of the next alarm of its kind in its building.

    Copies of an alarm are adjacent in the order, so all but the last copy of
    the last alarm of a day point to the same day (gap 0).
    """
    linked = _linked_copies(measured_alarms(readings))
    rows = linked.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_copies").cast("int"))))
    next_date = F.when(F.col("is_last") & (F.col("copy") == F.col("n_copies")), F.col("next_day")).otherwise(
        F.col("event_date")
    )
    return rows.select(
        "sensor_kind",
        "serial",
        "building_id",
        "floor_id",
        "room_id",
        "event_date",
        "value",
        next_date.alias("next_date"),
        F.datediff(next_date, F.col("event_date")).alias("gap_days"),
    )


def alarm_sequence(readings: DataFrame) -> DataFrame:
    """Distinct (serial, building_id, event_date, value, next_date) over all sensor kinds."""
    return alarm_sequence_of(measured_alarms(readings))


def alarm_sequence_of(alarms: DataFrame) -> DataFrame:
    """``alarm_sequence`` over rows that are already measured alarms."""
    return sequence_tuples(_linked_copies(alarms))


def sequence_tuples(linked: DataFrame) -> DataFrame:
    """Distinct (serial, building_id, event_date, value, next_date) of linked alarm copies."""
    next_dates = (
        F.when(F.col("is_last") & (F.col("n_copies") > 1), F.array("event_date", "next_day"))
        .when(F.col("is_last"), F.array("next_day"))
        .otherwise(F.array("event_date"))
    )
    return (
        linked.select("serial", "building_id", "event_date", "value", F.explode(next_dates).alias("next_date"))
        .distinct()
    )


def calendar_gap(earlier: str, later: str) -> F.Column:
    """The legacy day count between two dates: 365-day years, 30-day months,
    and the two days of month added rather than subtracted."""
    return (
        (F.year(later) - F.year(earlier)) * 365
        + (F.month(later) - F.month(earlier)) * 30
        + F.dayofmonth(later)
        + F.dayofmonth(earlier)
    )


def alarm_statistics(readings: DataFrame, sensor_kind: str | None = None, literal: bool = False) -> DataFrame:
    """Per building and sensor kind: count, value range and sum, first/last date, mean gap.

    Gaps between consecutive alarms telescope: their sum is last - first date
    and there are n - 1 of them, so no ordering step is needed and the
    aggregation combines partially on the map side. ``literal`` measures each
    gap with ``calendar_gap`` instead, which does not telescope, so it averages
    the gaps of ``alarm_gaps``.
    """
    alarms = measured_alarms(readings)
    if sensor_kind is not None:
        alarms = alarms.where(F.col("sensor_kind") == sensor_kind)
    if literal:
        return _literal_statistics(readings, sensor_kind)
    stats = alarms.groupBy("sensor_kind", "building_id").agg(
        F.count(F.lit(1)).alias("n_alarms"),
        F.count("event_date").alias("_n_dated"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        exact_sum("value").alias("_sum"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return stats.select(
        "sensor_kind",
        "building_id",
        F.when(
            F.col("_n_dated") > 1,
            F.datediff("last_date", "first_date") / (F.col("_n_dated") - 1),
        ).alias("mean_gap"),
        "first_date",
        "last_date",
        F.col("_sum").cast("double").alias("sum_value"),
        "n_alarms",
        "min_value",
        "max_value",
        ((F.col("max_value") - F.col("min_value")) / F.col("n_alarms")).alias("variability"),
    )


def sensor_registry(readings: DataFrame) -> DataFrame:
    """One row per sensor: mounting height and orientation from its latest device report."""
    latest = F.max(
        F.when(
            F.col("device").isNotNull(),
            F.struct("received_at", F.col("device.height").alias("height"), F.col("device.orientation").alias("orientation")),
        )
    )
    return readings.groupBy("serial", "sensor_kind").agg(
        latest.alias("_dev"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    ).select(
        "serial",
        "sensor_kind",
        F.col("_dev.height").alias("height"),
        F.col("_dev.orientation").alias("orientation"),
        "n_readings",
        "first_date",
        "last_date",
    )


def reading_impact_scores(readings: DataFrame, impacts: DataFrame) -> DataFrame:
    """Each distinct reading scored against the impacts on its building that day.

    post_impact = 10 - impact level (NULL without an impact); baseline = 7 * (10 - value).
    """
    return scores_from_union(reading_union(readings), impacts)


def scores_from_union(union: DataFrame, impacts: DataFrame) -> DataFrame:
    """``reading_impact_scores`` over an already de-duplicated ``reading_union``."""
    hits = impacts.select("building_id", "event_date", "hazard_id", "level")
    joined = union.join(hits, ["building_id", "event_date"], "left")
    return joined.select(
        "serial",
        "building_id",
        "floor_id",
        "room_id",
        "event_date",
        "repair_type",
        "value",
        "hazard_id",
        (F.lit(10.0) - F.col("level")).alias("post_impact"),
        (F.lit(7.0) * (F.lit(10.0) - F.col("value"))).alias("baseline"),
    )


def sensor_wear_index(scores: DataFrame) -> DataFrame:
    """Per sensor and repair type: summed scores modulo 10 (sign kept) and its latest room."""
    grouped = scores.groupBy("serial", "repair_type").agg(
        exact_sum("post_impact").alias("_post"),
        exact_sum("baseline").alias("_base"),
        F.max(F.struct("event_date", "building_id", "floor_id", "room_id")).alias("_last"),
    )
    return grouped.select(
        "serial",
        "repair_type",
        F.col("_last.building_id").alias("building_id"),
        F.col("_last.floor_id").alias("floor_id"),
        F.col("_last.room_id").alias("room_id"),
        F.col("_last.event_date").alias("last_date"),
        (F.col("_post") % 10).cast("double").alias("post_impact_index"),
        (F.col("_base") % 10).cast("double").alias("baseline_index"),
    )


def _literal_statistics(readings: DataFrame, sensor_kind: str | None) -> DataFrame:
    gaps = alarm_gaps(readings)
    if sensor_kind is not None:
        gaps = gaps.where(F.col("sensor_kind") == sensor_kind)
    gap = F.when(F.col("next_date").isNotNull(), calendar_gap("event_date", "next_date"))
    stats = gaps.groupBy("sensor_kind", "building_id").agg(
        F.avg(gap).alias("mean_gap"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        exact_sum("value").cast("double").alias("sum_value"),
        F.count(F.lit(1)).alias("n_alarms"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return stats.withColumn("variability", (F.col("max_value") - F.col("min_value")) / F.col("n_alarms"))
