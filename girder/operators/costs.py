"""Cost roll-ups: order prices, job and stage costs, project totals and progress.

Labour is carried as whole "wage-seconds" (shift seconds x hourly wage) and
divided by 3600 once at the end, so sums are exact integers and do not depend
on how partitions are combined. Shifts are pre-aggregated per job and worker
before meeting the wage table, so a worker with a huge share of all shifts
adds one row per job, not one per shift, to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOB_KEY = ["building_id", "project_code", "stage_id", "job_id"]
STAGE_KEY = ["building_id", "project_code", "stage_id"]
PROJECT_KEY = ["building_id", "project_code"]
MIN_PLANNED_STAGES = 5
SECONDS_PER_HOUR = 3600


def job_list(stages: DataFrame) -> DataFrame:
    """Distinct (stage key, job_id, job_type) entries listed in stages.jobs."""
    return (
        stages.select(*STAGE_KEY, F.explode("jobs").alias("job"))
        .select(*STAGE_KEY, F.col("job.job_id").alias("job_id"), F.col("job.job_type").alias("job_type"))
        .distinct()
    )


def job_keys(stages: DataFrame) -> DataFrame:
    """Distinct job keys listed in stages.jobs."""
    return job_list(stages).select(*JOB_KEY).distinct()


def price_orders(orders: DataFrame, materials: DataFrame) -> DataFrame:
    """Orders with all their columns and total_cost = unit_price x quantity from the
    exact (material, supplier) price, the highest one listed; NULL when no price matches."""
    prices = materials.groupBy("material_name", "supplier_name").agg(F.max("unit_price").alias("unit_price"))
    priced = orders.drop("total_cost").join(prices, ["material_name", "supplier_name"], "left")
    priced = priced.withColumn("total_cost", (F.col("unit_price") * F.col("quantity")).cast("long"))
    return priced.select(*orders.columns) if "total_cost" in orders.columns else priced.drop("unit_price")


def purchase_cost(orders: DataFrame, materials: DataFrame) -> DataFrame:
    """Every order priced as unit_price x quantity, overwriting any supplied total."""
    return price_orders(orders, materials).select(
        "lot_code",
        "building_id",
        "project_code",
        "stage_id",
        "job_id",
        "material_name",
        "supplier_name",
        "quantity",
        "total_cost",
    )


def clock_number(seconds: F.Column) -> F.Column:
    """A time of day as the number HHMMSS (08:30:00 is 83000)."""
    return (F.floor(seconds / 3600) * 10000 + F.floor(seconds % 3600 / 60) * 100 + seconds % 60).cast("long")


def job_wage_seconds(shifts: DataFrame, workers: DataFrame, literal: bool = False) -> DataFrame:
    """Per job key: sum of shift seconds x hourly wage, once per workers row of the shift's worker.

    ``literal`` subtracts the times as HHMMSS numbers and bills that difference
    as hours (08:00-12:30 bills 43,000 hours): the legacy billing rule.
    """
    if literal:
        duration = (clock_number(F.col("end_time")) - clock_number(F.col("start_time"))) * SECONDS_PER_HOUR
    else:
        duration = (F.col("end_time") - F.col("start_time")).cast("long")
    seconds = shifts.groupBy(*JOB_KEY, "worker_id").agg(F.sum(duration).alias("seconds"))
    wages = workers.groupBy("worker_id").agg(F.sum("hourly_wage").alias("wage"))
    paid = seconds.join(wages, "worker_id").where(F.col("seconds").isNotNull() & F.col("wage").isNotNull())
    return paid.groupBy(*JOB_KEY).agg(F.sum(F.col("seconds") * F.col("wage")).alias("wage_seconds"))


def job_material_cost(orders: DataFrame, materials: DataFrame) -> DataFrame:
    """Per job key: sum of priced order totals (NULL when every total is unknown)."""
    return purchase_cost(orders, materials).groupBy(*JOB_KEY).agg(F.sum("total_cost").alias("material_cost"))


def _labour(wage_seconds: str) -> F.Column:
    return (F.col(wage_seconds) / F.lit(SECONDS_PER_HOUR)).cast("double")


def stage_labour_cost(stages: DataFrame, shifts: DataFrame, workers: DataFrame, literal: bool = False) -> DataFrame:
    """Labour cost per stage key from the shifts on its listed jobs."""
    per_job = job_wage_seconds(shifts, workers, literal).join(job_keys(stages), JOB_KEY, "left_semi")
    return per_job.groupBy(*STAGE_KEY).agg(F.sum("wage_seconds").alias("wage_seconds")).select(
        *STAGE_KEY, _labour("wage_seconds").alias("labour_cost")
    )


def stage_material_cost(stages: DataFrame, orders: DataFrame, materials: DataFrame) -> DataFrame:
    per_job = job_material_cost(orders, materials).join(job_keys(stages), JOB_KEY, "left_semi")
    return per_job.groupBy(*STAGE_KEY).agg(F.sum("material_cost").alias("material_cost"))


def job_cost_parts(
    shifts: DataFrame, workers: DataFrame, orders: DataFrame, materials: DataFrame, literal: bool = False
) -> DataFrame:
    """Per job key: wage-seconds of labour and material cost (either may be NULL)."""
    return job_wage_seconds(shifts, workers, literal).join(job_material_cost(orders, materials), JOB_KEY, "full")


def stage_cost_from_jobs(stages: DataFrame, parts: DataFrame) -> DataFrame:
    """Stage costs from per-job cost parts (see ``job_cost_parts``).

    cost = labour + material rounded, but 0 when either part is missing.
    """
    return stage_cost_from_parts(stages.select(*STAGE_KEY).distinct(), parts.join(job_keys(stages), JOB_KEY, "left_semi"))


def stage_cost_from_parts(keys: DataFrame, parts: DataFrame) -> DataFrame:
    """Costs of the stages in ``keys`` from the cost parts of their jobs, each job once."""
    sums = parts.groupBy(*STAGE_KEY).agg(
        F.sum("wage_seconds").alias("wage_seconds"),
        F.sum("material_cost").alias("material_cost"),
        F.count("material_cost").alias("__orders"),
    )
    sums = sums.withColumn("material_cost", F.when(F.col("__orders") > 0, F.col("material_cost")))
    joined = keys.join(sums.drop("__orders"), STAGE_KEY, "left")
    total_seconds = F.col("wage_seconds") + F.col("material_cost") * F.lit(SECONDS_PER_HOUR)
    cost = F.round(total_seconds.cast(T.DecimalType(38, 0)) / F.lit(SECONDS_PER_HOUR), 0).cast("long")
    return joined.select(
        *STAGE_KEY,
        _labour("wage_seconds").alias("labour_cost"),
        F.col("material_cost").cast("long").alias("material_cost"),
        F.when(F.col("wage_seconds").isNotNull() & F.col("material_cost").isNotNull(), cost)
        .otherwise(F.lit(0).cast("long"))
        .alias("cost"),
    )


def stage_cost(
    stages: DataFrame,
    shifts: DataFrame,
    workers: DataFrame,
    orders: DataFrame,
    materials: DataFrame,
    literal: bool = False,
) -> DataFrame:
    """Labour, material and total cost of every stage key (``literal``: see ``job_wage_seconds``)."""
    return stage_cost_from_jobs(stages, job_cost_parts(shifts, workers, orders, materials, literal))


def project_cost(projects: DataFrame, stage_costs: DataFrame) -> DataFrame:
    """Projects with total_cost = sum of their stage costs (kept as entered without stages)."""
    sums = stage_costs.groupBy(*PROJECT_KEY).agg(F.sum("cost").alias("_stage_total"), F.count(F.lit(1)).alias("_n"))
    joined = projects.join(sums, PROJECT_KEY, "left")
    updated = F.when(F.col("_n") >= 1, F.col("_stage_total")).otherwise(F.col("total_cost")).cast("long")
    return joined.withColumn("total_cost", updated).select(*projects.columns)


def keep_stored_values(projects: DataFrame, stored: DataFrame | None, columns: list[str]) -> DataFrame:
    """``projects`` with the values that ``stored`` has for them in ``columns``."""
    if stored is None:
        return projects
    values = stored.groupBy(*[F.col(k).alias(f"_k_{k}") for k in PROJECT_KEY]).agg(*[F.max(c).alias(f"_kept_{c}") for c in columns])
    joined = projects.join(values, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in PROJECT_KEY], "left")
    return joined.withColumns({c: F.coalesce(f"_kept_{c}", c) for c in columns}).select(*projects.columns)


def clamp_planned_stages(projects: DataFrame) -> DataFrame:
    """Raise planned_stages to at least five (NULL stays NULL)."""
    planned = F.col("planned_stages")
    return projects.withColumn(
        "planned_stages", F.when(planned < MIN_PLANNED_STAGES, F.lit(MIN_PLANNED_STAGES)).otherwise(planned)
    )


def progress_percent(recorded: F.Column, planned: F.Column) -> F.Column:
    ratio = (recorded * 100).cast(T.DecimalType(20, 0)) / planned.cast(T.DecimalType(20, 0))
    return F.round(ratio, 0).cast("int")


def project_progress(projects: DataFrame, stages: DataFrame) -> DataFrame:
    """Projects with percent_complete = 100 x recorded stages / planned stages (after clamping)."""
    recorded = stages.select(*PROJECT_KEY, "stage_id").distinct().groupBy(*PROJECT_KEY).agg(
        F.count("stage_id").alias("_recorded")
    )
    joined = clamp_planned_stages(projects).join(recorded, PROJECT_KEY, "left")
    percent = F.when(
        F.col("_recorded") >= 1, progress_percent(F.col("_recorded"), F.col("planned_stages"))
    ).otherwise(F.col("percent_complete"))
    return joined.withColumn("percent_complete", percent.cast("int")).select(*projects.columns)


def project_history(stages: DataFrame, projects: DataFrame, stage_costs: DataFrame) -> DataFrame:
    """Cost and progress of each project after every month in which it got new stages.

    ``stages`` has one row per stage key with the ``month`` that it was stored in.
    Stages are summed per month first, so a project's running totals see one row per month.
    """
    monthly = stages.join(stage_costs.select(*STAGE_KEY, "cost"), STAGE_KEY, "left").groupBy("month", *PROJECT_KEY).agg(
        F.count(F.lit(1)).alias("n_new"), F.sum("cost").alias("_cost")
    )
    so_far = Window.partitionBy(*PROJECT_KEY).orderBy(F.col("month").asc_nulls_last())
    running = monthly.withColumns({"n_stages": F.sum("n_new").over(so_far), "total_cost": F.sum("_cost").over(so_far)})
    planned = clamp_planned_stages(projects.groupBy(*PROJECT_KEY).agg(F.max("planned_stages").alias("planned_stages")))
    return running.join(planned, PROJECT_KEY).select(
        "month", *PROJECT_KEY, "n_new", "n_stages", "total_cost", progress_percent(F.col("n_stages"), F.col("planned_stages")).alias("percent_complete")
    )


def job_cost(
    stages: DataFrame, shifts: DataFrame, workers: DataFrame, orders: DataFrame, materials: DataFrame
) -> DataFrame:
    """Labour and material cost of every listed job; ``wage_seconds`` keeps labour exact."""
    jobs = job_list(stages)
    joined = jobs.join(job_wage_seconds(shifts, workers), JOB_KEY, "left").join(
        job_material_cost(orders, materials), JOB_KEY, "left"
    )
    return joined.select(
        *JOB_KEY, "job_type", _labour("wage_seconds").alias("labour_cost"), "material_cost", "wage_seconds"
    )


def repair_cost_estimate(job_costs: DataFrame, readings: DataFrame) -> DataFrame:
    """Mean labour-plus-material cost of the jobs of each repair type that readings call for."""
    wanted = readings.where(F.col("repair_type").isNotNull()).select(F.col("repair_type").alias("job_type")).distinct()
    costed = job_costs.where(F.col("wage_seconds").isNotNull() & F.col("material_cost").isNotNull()).join(
        wanted, "job_type", "left_semi"
    )
    total = F.col("wage_seconds") + F.col("material_cost") * F.lit(SECONDS_PER_HOUR)
    return costed.groupBy("job_type").agg(
        (F.sum(total).cast("double") / (F.count(F.lit(1)) * F.lit(SECONDS_PER_HOUR))).alias("expected_cost")
    )


def building_spend(costed_projects: DataFrame) -> DataFrame:
    return costed_projects.groupBy("building_id").agg(F.sum("total_cost").cast("long").alias("total_spend"))


def top_material_by_job_type(orders: DataFrame, stages: DataFrame) -> DataFrame:
    """Per job type, the (material, supplier) bought in the largest total quantity."""
    typed = orders.join(job_list(stages), JOB_KEY).groupBy("job_type", "material_name", "supplier_name").agg(
        F.sum("quantity").alias("quantity")
    )
    best = Window.partitionBy("job_type").orderBy(
        F.col("quantity").desc_nulls_last(), F.col("material_name").asc_nulls_first(), F.col("supplier_name").asc_nulls_first()
    )
    top = typed.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1)
    return top.where(F.col("quantity") > 0).select("job_type", "material_name", "supplier_name")


def schedule_slippage(stages: DataFrame) -> DataFrame:
    """Per project with stages: how many stages ended after their estimated end, and by how much.

    Stage rows repeating a stage key are copies, so each stage key counts once
    (its latest estimated end and end date). Open stages (no end date) are not late yet.
    """
    per_stage = stages.groupBy(*STAGE_KEY).agg(
        F.max("estimated_end").alias("estimated_end"), F.max("ended_on").alias("ended_on")
    )
    delay = F.datediff("ended_on", "estimated_end")
    late = F.col("ended_on").isNotNull() & F.col("estimated_end").isNotNull() & (delay > 0)
    return per_stage.groupBy(*PROJECT_KEY).agg(
        F.count(F.lit(1)).alias("n_stages"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.sum(F.when(late, delay)), F.lit(0)).cast("long").alias("total_delay_days"),
        F.max(F.when(late, delay)).alias("max_delay_days"),
    )


def open_stage_overdue(stages: DataFrame, as_of: Column) -> DataFrame:
    """Stages that are open on ``as_of`` although their estimated end has passed, and how many their project has.

    A stage is open while it has no end date or one after ``as_of``. Rows repeating a stage key count once.
    """
    is_open = F.col("ended_on").isNull() | (F.col("ended_on") > as_of)
    overdue = stages.where(is_open & (F.col("estimated_end") < as_of)).groupBy(*STAGE_KEY).agg(F.max("estimated_end").alias("estimated_end"))
    per_project = overdue.groupBy(*PROJECT_KEY).agg(F.count(F.lit(1)).alias("project_overdue"))
    return overdue.join(per_project, PROJECT_KEY).select(
        *STAGE_KEY, "estimated_end", F.datediff(as_of, "estimated_end").alias("days_overdue"), "project_overdue"
    )


def project_efficiency(projects: DataFrame, stages: DataFrame, shifts: DataFrame, orders: DataFrame, materials: DataFrame) -> DataFrame:
    """Planned and worked hours of each project, and its material costs against the cheapest supplier's prices.

    Exact repeats of a row count once, and so do equal jobs within a stage.
    Orders without a price are left out of both costs. A column is NULL when
    nothing counts for it.
    """
    planned = stages.select(*STAGE_KEY, F.explode("jobs").alias("job")).distinct().groupBy(*PROJECT_KEY).agg(F.sum("job.hours_required").alias("planned_hours"))
    seconds = F.sum((F.col("end_time") - F.col("start_time")).cast("long"))
    worked = shifts.distinct().groupBy(*PROJECT_KEY).agg((seconds / SECONDS_PER_HOUR).alias("worked_hours"))

    lowest = materials.groupBy("material_name").agg(F.min("unit_price").alias("lowest_price"))
    priced = price_orders(orders.distinct(), materials).where(F.col("total_cost").isNotNull()).join(lowest, "material_name")
    bought = priced.groupBy(*PROJECT_KEY).agg(
        F.sum("total_cost").alias("material_cost"), F.sum(F.col("quantity") * F.col("lowest_price")).alias("cheapest_cost")
    )
    joined = projects.select(*PROJECT_KEY).distinct().join(planned, PROJECT_KEY, "left").join(worked, PROJECT_KEY, "left").join(bought, PROJECT_KEY, "left")
    return joined.select(
        *PROJECT_KEY, "planned_hours", "worked_hours", "material_cost", "cheapest_cost", (F.col("material_cost") - F.col("cheapest_cost")).alias("saving")
    )
