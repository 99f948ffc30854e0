"""Cost jobs: order prices, stage and project cost refreshes, spend and materials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from girder.operators import costs
from girder.plans.workforce import as_of_date
from girder.sources.store import Store
from girder.sources.tables import Tables


def _stage_costs(t: Tables) -> DataFrame:
    return costs.stage_cost(t.stages, t.work_shifts, t.workers, t.material_orders, t.materials)


def purchase_cost(spark: SparkSession, root: str) -> DataFrame:
    """Every material order priced from the supplier price list."""
    t = Tables(spark, root)
    return costs.purchase_cost(t.material_orders, t.materials)


def stage_labour_cost(spark: SparkSession, root: str) -> DataFrame:
    """Hours worked on each stage's jobs times the workers' wages."""
    t = Tables(spark, root)
    return costs.stage_labour_cost(t.stages, t.work_shifts, t.workers)


def stage_material_cost(spark: SparkSession, root: str) -> DataFrame:
    """Priced totals of the orders placed for each stage's jobs."""
    t = Tables(spark, root)
    return costs.stage_material_cost(t.stages, t.material_orders, t.materials)


def stage_cost_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every stage's costs and store them as a new stage_costs snapshot."""
    return Store(spark).write_snapshot(_stage_costs(Tables(spark, root)), "stage_costs")


def latest_projects(store: Store) -> DataFrame | None:
    """The newest stored projects table, if there is one."""
    return store.read_latest("projects") if store.latest_snapshot("projects") else None


def project_cost_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh project totals from stage costs; store the updated projects table, which keeps its stored progress."""
    t, store = Tables(spark, root), Store(spark)
    projects = costs.keep_stored_values(t.projects, latest_projects(store), ["percent_complete"])
    stored = store.write_snapshot(costs.project_cost(projects, _stage_costs(t)), "projects")
    return stored.select("building_id", "project_code", "total_cost")


def project_progress(spark: SparkSession, root: str) -> DataFrame:
    """Percent of planned stages recorded; store the updated projects table, which keeps its stored costs."""
    t, store = Tables(spark, root), Store(spark)
    projects = costs.keep_stored_values(t.projects, latest_projects(store), ["total_cost"])
    stored = store.write_snapshot(costs.project_progress(projects, t.stages), "projects")
    return stored.select("building_id", "project_code", "planned_stages", "percent_complete")


def job_cost(spark: SparkSession, root: str) -> DataFrame:
    """Labour and material cost of every job."""
    t = Tables(spark, root)
    return costs.job_cost(t.stages, t.work_shifts, t.workers, t.material_orders, t.materials).drop("wage_seconds")


def repair_cost_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Expected cost of each repair type that sensors call for."""
    t = Tables(spark, root)
    jobs = costs.job_cost(t.stages, t.work_shifts, t.workers, t.material_orders, t.materials)
    return costs.repair_cost_estimate(jobs, t.sensor_readings)


def building_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total refreshed project cost per building."""
    t = Tables(spark, root)
    return costs.building_spend(costs.project_cost(t.projects, _stage_costs(t)))


def top_material_by_job_type(spark: SparkSession, root: str) -> DataFrame:
    """Material and supplier bought in the largest quantity per job type."""
    t = Tables(spark, root)
    return costs.top_material_by_job_type(t.material_orders, t.stages)


def schedule_slippage(spark: SparkSession, root: str) -> DataFrame:
    """Stages finished after their estimated end, per project."""
    return costs.schedule_slippage(Tables(spark, root).stages)


def open_stage_overdue(spark: SparkSession, root: str) -> DataFrame:
    """Open stages past their estimated end as of ``spark.girder.as_of``, or today."""
    return costs.open_stage_overdue(Tables(spark, root).stages, as_of_date(spark))


def project_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Planned against worked hours, and material costs against those at the cheapest supplier, per project."""
    t = Tables(spark, root)
    return costs.project_efficiency(t.projects, t.stages, t.work_shifts, t.material_orders, t.materials)
