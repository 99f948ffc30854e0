"""Repair advice: per room and repair type, wear, hazard probability and expected cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from girder.functions import half_away, rank_by

ROOM_REPAIR = ["building_id", "floor_id", "room_id", "repair_type"]


def repair_advice(wear: DataFrame, exposure: DataFrame, estimate: DataFrame) -> DataFrame:
    """Join wear to exposure on serial and to cost estimates on repair type; keep one row per
    room and repair type (highest probability, latest date, lowest serial, highest hazard)
    and rank by probability, highest first.

    Each sensor's wear rows are the same apart from the exposure, so exposure is
    reduced to each sensor's best hazard before the join; the join then adds no rows.
    """
    best = exposure.groupBy("serial").agg(F.max(F.struct("probability", "hazard_id")).alias("_best")).select(
        "serial", F.col("_best.probability").alias("probability"), F.col("_best.hazard_id").alias("hazard_id")
    )
    joined = wear.join(best, "serial").join(
        estimate.withColumnRenamed("job_type", "repair_type"), "repair_type"
    )
    keep = Window.partitionBy(*ROOM_REPAIR).orderBy(
        F.col("probability").desc(), F.col("last_date").desc(), F.col("serial").asc(), F.col("hazard_id").desc()
    )
    kept = joined.withColumn("_rn", F.row_number().over(keep)).where(F.col("_rn") == 1).drop("_rn")
    ranked = rank_by(kept, ["-probability"], out="priority")
    return ranked.select(
        *ROOM_REPAIR,
        "last_date",
        half_away("post_impact_index").alias("post_impact_index"),
        half_away("baseline_index").alias("baseline_index"),
        half_away("probability").alias("probability"),
        half_away("expected_cost").alias("expected_cost"),
        "priority",
    )


def repair_key(repair_type: str) -> F.Column:
    """A repair type in small letters without trailing spaces; NULL if nothing is left."""
    return F.nullif(F.rtrim(F.lower(F.col(repair_type))), F.lit(""))


def open_repair_needs(alarms: DataFrame, stages: DataFrame) -> DataFrame:
    """Repairs that alarms call for in a building and that no job of that type has finished on a later day.

    Calls are reduced to one row per sensor and day, and jobs to one row per
    building and type, before they meet.
    """
    need = ["building_id", "repair_type"]
    calls = alarms.withColumn("repair_type", repair_key("repair_type")).where("repair_type IS NOT NULL").select(*need, "serial", "sensor_kind", "event_date").distinct()
    jobs = stages.select("building_id", "ended_on", F.explode("jobs").alias("job")).withColumn("repair_type", repair_key("job.job_type"))
    repairs = jobs.where("repair_type IS NOT NULL").groupBy(*need).agg(F.max("ended_on").alias("last_repair"), F.bool_or(F.col("ended_on").isNull()).alias("in_progress"))
    answered = F.coalesce(F.col("event_date") < F.col("last_repair"), F.lit(False))
    per_sensor = calls.join(repairs, need, "left").where(~answered).groupBy(*need, "serial", "sensor_kind").agg(
        F.min("event_date").alias("first_call"), F.max("event_date").alias("last_call"), F.max("last_repair").alias("last_repair"), F.max("in_progress").alias("in_progress")
    )
    return per_sensor.groupBy(*need).agg(
        F.count(F.lit(1)).alias("n_sensors"), F.min("first_call").alias("first_call"), F.max("last_call").alias("last_call"),
        F.max("last_repair").alias("last_repair"), F.coalesce(F.max("in_progress"), F.lit(False)).alias("in_progress"),
    )
