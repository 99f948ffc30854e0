"""Jobs over sensor readings: alarms, health ratings and damage forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from girder.operators import advice, costs, health, ingest, readings, risk, updates
from girder.sources.intermediate import stored
from girder.sources.schemas import PRIMARY_KEYS
from girder.sources.store import Store
from girder.sources.tables import Tables

READING_KEY = list(PRIMARY_KEYS["sensor_readings"])


def reading_union(spark: SparkSession, root: str) -> DataFrame:
    """Readings of all six feeds on their shared columns, repeats removed."""
    return readings.reading_union(Tables(spark, root).sensor_readings)


def measured_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Alarms raised by real measurements."""
    return readings.measured_alarms(Tables(spark, root).sensor_readings)


def alarm_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each measured alarm with the date of the next alarm of its kind in its building."""
    return readings.alarm_sequence(Tables(spark, root).sensor_readings)


def alarm_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days from each measured alarm to the next one of its kind in its building."""
    return readings.alarm_gaps(Tables(spark, root).sensor_readings)


def alarm_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per building and sensor kind alarm summary."""
    return readings.alarm_statistics(Tables(spark, root).sensor_readings)


def sensor_registry(spark: SparkSession, root: str) -> DataFrame:
    """One row per sensor with its mounting height and orientation."""
    return readings.sensor_registry(Tables(spark, root).sensor_readings)


def reading_impact_scores(spark: SparkSession, root: str) -> DataFrame:
    """Readings scored against same-day hazard impacts on their building."""
    t = Tables(spark, root)
    return readings.reading_impact_scores(t.sensor_readings, t.hazard_impacts)


def sensor_wear_index(spark: SparkSession, root: str) -> DataFrame:
    """Wear indexes per sensor and repair type."""
    t = Tables(spark, root)
    return readings.sensor_wear_index(readings.reading_impact_scores(t.sensor_readings, t.hazard_impacts))


def building_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Rate every building with measured alarms and replace the building_health table."""
    result = health.building_health(Tables(spark, root).sensor_readings)
    return Store(spark).write_snapshot(result, "building_health")


def damage_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Forecast damage dates from gyroscope alarms and replace the damage_forecast table."""
    result = health.damage_forecast(Tables(spark, root).sensor_readings, "gyroscope")
    return Store(spark).write_snapshot(result, "damage_forecast")


def damage_forecast_all_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Damage forecast for every sensor kind, ranked within each kind."""
    return health.damage_forecast_all_kinds(Tables(spark, root).sensor_readings)


def repair_advice_report(spark: SparkSession, root: str) -> DataFrame:
    """Advise repairs per room and repair type and replace the repair_advice table.

    Wear, exposure and the repair types called for all derive from one
    de-duplicated reading set, so the readings are scanned and shuffled once.
    """
    t = Tables(spark, root)
    union = readings.reading_union(t.sensor_readings)
    wear = readings.sensor_wear_index(readings.scores_from_union(union, t.hazard_impacts))
    probability = risk.hazard_probability(t.hazard_impacts, t.buildings)
    exposure = risk.sensor_hazard_exposure(union, t.buildings, t.areas, probability)
    jobs = costs.job_cost(t.stages, t.work_shifts, t.workers, t.material_orders, t.materials)
    estimate = costs.repair_cost_estimate(jobs, union)
    result = advice.repair_advice(wear, exposure, estimate)
    return Store(spark).write_snapshot(result, "repair_advice")


def damage_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The damage dates that each past month would have forecast, against the date when damage came."""
    return health.damage_forecast_backtest(Tables(spark, root).sensor_readings)


def open_repair_needs(spark: SparkSession, root: str) -> DataFrame:
    """Repairs that sensors call for and that no job in the building has finished since."""
    t = Tables(spark, root)
    return advice.open_repair_needs(readings.measured_alarms(t.sensor_readings), t.stages)


def reading_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Replace stored readings by corrections that arrived later; store the readings as a new snapshot and list what changed."""
    t = Tables(spark, root)
    checked = ingest.check_readings(t.sensor_readings, t.rooms, shared="shared")
    valid = stored(checked.where(F.col("accepted") | F.expr(ingest.ONLY_REPEATED)).drop("violations"))
    # Only a reading whose key came again can have been corrected; all others are stored as they are.
    alone = valid.where("NOT shared").drop("accepted", "shared")
    settled = stored(updates.reading_corrections(valid.where("shared").drop("shared"), READING_KEY))
    now = settled.select(F.coalesce("latest", "first").alias("now")).select("now.*")
    Store(spark).write_snapshot(alone.unionByName(now), "sensor_readings", partition_by=["sensor_kind"])
    return settled.where("latest IS NOT NULL").select(
        *READING_KEY,
        F.col("first.value").alias("old_value"),
        F.col("latest.value").alias("new_value"),
        F.col("first.is_alarm").alias("old_alarm"),
        F.col("latest.is_alarm").alias("new_alarm"),
        F.col("latest.received_at").alias("corrected_at"),
    )
