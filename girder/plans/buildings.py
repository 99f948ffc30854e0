"""Jobs that describe whole buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from girder.operators import advice, costs, health, layout, readings, risk
from girder.sources.intermediate import stored
from girder.sources.tables import Tables


def reachable_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Groups of rooms that doors connect, to show which parts of a building are cut off."""
    return layout.reachable_rooms(Tables(spark, root).rooms)


def building_dossier(spark: SparkSession, root: str) -> DataFrame:
    """Health, forecast damage, main hazard, advised repairs and spending of every building.

    The reports share what they have in common, each computed and stored once:
    measured alarms, the union of all readings, and the costs of all jobs.
    """
    t = Tables(spark, root)
    alarms = stored(t.sensor_readings.where("is_alarm AND NOT is_estimated").select("sensor_kind", *readings.SHARED_COLUMNS, "received_at"))
    union = stored(readings.reading_union(t.sensor_readings))
    jobs = stored(costs.job_cost(t.stages, t.work_shifts, t.workers, t.material_orders, t.materials))

    rated = health.building_health(alarms)
    forecast = health.damage_forecast(alarms, "gyroscope").select("building_id", "earliest_date")
    ranks = risk.hazard_rank_by_area(t.hazard_impacts, t.buildings, t.areas)
    hazards = ranks.where("rank = 1").groupBy("area_id").agg(F.min("hazard_id").alias("main_hazard_id"))
    wear = readings.sensor_wear_index(readings.scores_from_union(union, t.hazard_impacts))
    exposure = risk.sensor_hazard_exposure(union, t.buildings, t.areas, risk.hazard_probability(t.hazard_impacts, t.buildings))
    repairs = advice.repair_advice(wear, exposure, costs.repair_cost_estimate(jobs, union))
    repairs = repairs.groupBy("building_id").agg(F.count(F.lit(1)).alias("n_repairs"), F.sum("expected_cost").alias("repair_cost"))
    parts = jobs.select(*costs.JOB_KEY, "wage_seconds", "material_cost").distinct()
    stage_costs = costs.stage_cost_from_parts(t.stages.select(*costs.STAGE_KEY).distinct(), parts)
    spend = costs.building_spend(costs.project_cost(t.projects, stage_costs))

    found = t.buildings.select("building_id", "area_id").join(hazards, "area_id", "left")
    for report in (rated, forecast, repairs, spend):
        found = found.join(report, "building_id", "left")
    return found.select(
        "building_id", "area_id", "margin", "priority", "status", "earliest_date", "main_hazard_id",
        F.coalesce("n_repairs", F.lit(0)).cast("long").alias("n_repairs"), "repair_cost", "total_spend",
    )
