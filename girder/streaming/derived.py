"""Derived values kept current by streams: order prices, project roll-ups,
building health ratings and current risk coefficients."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from girder.functions import MICRO, from_micro, micro
from girder.operators import costs, health, readings, risk
from girder.sources.schemas import SCHEMAS
from girder.sources.tables import Tables, stream_table
from girder.streaming.runner import StreamRun, run_available

# ---------------------------------------------------------------- order prices

_PRICED_ORDER = T.StructType([f for f in SCHEMAS["material_orders"].fields if f.name != "ordered_on"])


def run_purchase_cost(source: DataFrame, materials: DataFrame, run: StreamRun) -> None:
    """Price orders as they arrive (stream-static join) into an exactly-once file sink."""
    priced = costs.purchase_cost(source, materials)
    writer = priced.writeStream.format("parquet").option("path", run.output_path("priced_orders")).outputMode("append")
    run_available(writer, run, "purchase_cost")


def priced_orders(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The committed content of the priced-order sink (only files its log commits)."""
    return spark.read.schema(_PRICED_ORDER).parquet(run.output_path("priced_orders"))


def purchase_stream_cost(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Price the material-order stream from the static price list."""
    run = StreamRun.fresh(spark, "purchase_cost")
    run_purchase_cost(stream_table(spark, root, "material_orders", max_files_per_trigger), Tables(spark, root).materials, run)
    return priced_orders(spark, run)


# ---------------------------------------------------------------- project roll-up

_PROJECT_KEY = ["building_id", "project_code"]
_CONTRIBUTION = T.StructType(
    [
        T.StructField("building_id", T.LongType()),
        T.StructField("project_code", T.StringType()),
        T.StructField("stage_id", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("wage_seconds", T.LongType()),
        T.StructField("material_cost", T.LongType()),
    ]
)


def project_rollup(contributions: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project with stages: stage count, summed stage cost and progress against plan.

    ``contributions`` has one row per stage and job with the job's cost parts.
    """
    stage_costs = costs.stage_cost_from_parts(contributions.select(*costs.STAGE_KEY).distinct(), contributions)
    planned = costs.clamp_planned_stages(projects).groupBy(*_PROJECT_KEY).agg(F.max("planned_stages").alias("planned"))
    sums = stage_costs.groupBy(*_PROJECT_KEY).agg(
        F.count_distinct("stage_id").alias("n_stages"), F.sum("cost").cast("long").alias("total_cost")
    )
    joined = sums.join(planned, _PROJECT_KEY, "left")
    return joined.select(
        *_PROJECT_KEY,
        "n_stages",
        "total_cost",
        costs.progress_percent(F.col("n_stages"), F.col("planned")).alias("percent_complete"),
    )


def run_project_rollup(source: DataFrame, job_parts: DataFrame, projects: DataFrame, run: StreamRun) -> None:
    """Cost each newly seen job of a stage once and publish the updated totals of its project.

    ``dropDuplicates`` keeps the seen stages and jobs in the stream's state, with
    no watermark, so a job counts however late it arrives and never twice, also
    if its stage was recorded before with other jobs.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = run.store
        if store.committed_attempt("updates", batch_id):
            return
        store.commit_batch(batch.join(job_parts, costs.JOB_KEY, "left").select(*_CONTRIBUTION.names), "contributions", batch_id)
        touched = batch.select(*_PROJECT_KEY).distinct()
        so_far = store.read_batches("contributions", _CONTRIBUTION, below=batch_id + 1)
        updated = project_rollup(so_far.join(touched, _PROJECT_KEY, "left_semi"), projects)
        store.commit_batch(updated.withColumn("batch_id", F.lit(batch_id).cast("long")), "updates", batch_id)

    deduped = source.select(*costs.STAGE_KEY, F.explode_outer("jobs.job_id").alias("job_id")).dropDuplicates(costs.JOB_KEY)
    run_available(deduped.writeStream.foreachBatch(handle), run, "project_rollup")


def rolled_up_projects(run: StreamRun, projects: DataFrame) -> DataFrame:
    """Current roll-up of every project that has stages (from all committed contributions)."""
    return project_rollup(run.store.read_batches("contributions", _CONTRIBUTION), projects)


def project_rollup_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep project cost and progress current as stages stream in."""
    t = Tables(spark, root)
    run = StreamRun.fresh(spark, "project_rollup")
    parts = costs.job_cost_parts(t.work_shifts, t.workers, t.material_orders, t.materials)
    parts = run.store.write_snapshot(parts, "job_cost_parts")
    run_project_rollup(stream_table(spark, root, "stages", max_files_per_trigger), parts, t.projects, run)
    return rolled_up_projects(run, t.projects)


# ---------------------------------------------------------------- building health

_DAY_KEY = ["sensor_kind", "building_id", "event_date"]
_ALARM_MONTH = "alarm_month"
_DAY_SUM = T.StructType(
    [
        T.StructField("building_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("day_sum", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _alarm_schema() -> T.StructType:
    fields = {f.name: f for f in SCHEMAS["sensor_readings"].fields}
    names = ["serial", "sensor_kind", "building_id", "floor_id", "room_id", "event_date", "repair_type", "value", "received_at"]
    return T.StructType([fields[c] for c in names] + [T.StructField(_ALARM_MONTH, T.StringType())])


def _day_schema() -> T.StructType:
    fields = {f.name: f for f in SCHEMAS["sensor_readings"].fields}
    return T.StructType([fields[c] for c in _DAY_KEY])


def run_building_health(source: DataFrame, run: StreamRun) -> None:
    """Keep per-building alarm sums current one affected day at a time.

    A building's sum splits into per-day sums, because every alarm tuple
    carries its date. New alarms on a day change that day and, within their
    sensor kind, the previous alarm day (whose last alarm now points to them).
    Each micro-batch recomputes just those days from the stored alarms of those
    days and commits the new day sums; the day list it needs holds at most one
    row per calendar day of a building and kind. Ratings add up each day's
    latest sum.
    """
    month = F.date_format("event_date", "yyyy-MM")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = run.store
        if store.committed_attempt("day_sums", batch_id):
            return
        alarms = readings.measured_alarms(batch).withColumn(_ALARM_MONTH, month).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _rate_days(store, alarms, batch_id)
        finally:
            alarms.unpersist()

    def _rate_days(store, alarms: DataFrame, batch_id: int) -> None:
        store.commit_batch(alarms, "alarms", batch_id, [_ALARM_MONTH])
        new_days = alarms.select(*_DAY_KEY).distinct()
        store.commit_batch(new_days, "alarm_days", batch_id)

        touched = new_days.select("building_id").distinct()
        all_days = (
            store.read_batches("alarm_days", _day_schema(), below=batch_id + 1)
            .join(touched, "building_id", "left_semi")
            .distinct()
        )
        previous = F.lag("event_date").over(Window.partitionBy("sensor_kind", "building_id").orderBy("event_date"))
        ordered = all_days.withColumn("prev_day", previous)
        changed = ordered.join(new_days, _DAY_KEY, "left_semi")
        affected = (
            changed.select("building_id", "event_date")
            .unionByName(changed.where(F.col("prev_day").isNotNull()).select("building_id", F.col("prev_day").alias("event_date")))
            .distinct()
        )
        months = [r[0] for r in affected.select(month.alias("m")).distinct().collect()]
        stored = store.read_batches("alarms", _alarm_schema(), below=batch_id + 1).where(F.col(_ALARM_MONTH).isin(months))
        day_alarms = stored.drop(_ALARM_MONTH).join(affected, ["building_id", "event_date"], "left_semi")

        copies = readings.alarm_copies(day_alarms)
        next_days = readings.with_next_day(all_days).select(*_DAY_KEY, "next_day")
        days = readings.alarm_days(copies).join(next_days, _DAY_KEY, "left")
        tuples = readings.sequence_tuples(readings.link_copies(copies, days))
        sums = tuples.groupBy("building_id", "event_date").agg(F.sum(micro("value")).alias("day_sum"))
        store.commit_batch(sums.withColumn("batch_id", F.lit(batch_id).cast("long")), "day_sums", batch_id)

    run_available(source.writeStream.foreachBatch(handle), run, "building_health")


def published_health(run: StreamRun) -> DataFrame:
    """Ratings from the latest sum of every alarm day, added up per building."""
    day_sums = run.store.read_batches("day_sums", _DAY_SUM)
    latest = day_sums.groupBy("building_id", "event_date").agg(F.max_by("day_sum", "batch_id").alias("day_sum"))
    sums = latest.groupBy("building_id").agg(from_micro(F.sum("day_sum")).alias("s"))
    return health.rate_buildings(health.margins_from_sums(sums))


def building_health_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep building health ratings current as readings stream in."""
    run = StreamRun.fresh(spark, "building_health")
    run_building_health(stream_table(spark, root, "sensor_readings", max_files_per_trigger), run)
    return published_health(run)


# ---------------------------------------------------------------- current risk

_RISK_SUMS = T.StructType(
    [
        T.StructField("hazard_id", T.LongType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_current_risk(source: DataFrame, buildings: DataFrame, run: StreamRun) -> None:
    """Stateful per (hazard, area) score sums in update mode; each trigger's updated sums
    are committed under its batch id."""
    scored = risk.impacts_with_area(source, buildings).withColumn("score", risk.impact_score(source))
    sums = scored.groupBy("hazard_id", "area_id").agg(F.sum("score").alias("total"), F.count("score").alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "hazard_id", "area_id", F.col("total").cast("long"), F.col("n").cast("long"), F.lit(batch_id).cast("long").alias("batch_id")
        )
        run.store.commit_batch(out, "sums", batch_id)

    run_available(sums.writeStream.outputMode("update").foreachBatch(handle), run, "current_risk")


def current_risk_from_sums(run: StreamRun, surveys: DataFrame) -> DataFrame:
    sums = run.store.read_batches("sums", _RISK_SUMS)
    latest = sums.groupBy("hazard_id", "area_id").agg(
        F.max_by(F.struct("total", "n"), "batch_id").alias("s")
    ).select("hazard_id", "area_id", "s.total", "s.n")
    pairs = surveys.where(F.col("is_current") == F.lit(True)).select("hazard_id", "area_id").distinct()
    mean = F.col("total").cast(T.DecimalType(38, 0)) / (F.col("n").cast(T.DecimalType(20, 0)) * F.lit(MICRO))
    return pairs.join(latest, ["hazard_id", "area_id"], "left").select(
        "hazard_id", "area_id", F.when(F.col("n") > 0, F.round(mean, 0).cast("long")).alias("risk_coefficient")
    )


def current_risk_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep current risk coefficients up to date as impacts stream in."""
    t = Tables(spark, root)
    run = StreamRun.fresh(spark, "current_risk")
    run_current_risk(stream_table(spark, root, "hazard_impacts", max_files_per_trigger), t.buildings, run)
    return current_risk_from_sums(run, t.risk_surveys)
