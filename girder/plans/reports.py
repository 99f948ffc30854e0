"""Suites: every report over one consistent read of the tables, and the refresh
of every stored derived value in dependency order."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from girder.operators import advice, costs, health, layout, readings, risk, workforce
from girder.sources.store import Store
from girder.sources.tables import Tables

def _summary(spark: SparkSession, store: Store, written: list[tuple[str, str]]) -> DataFrame:
    """One row per stored result with its row count, counted by Spark from the stored files."""
    frames = []
    for step, (name, path) in enumerate(written, start=1):
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(counted.select(F.lit(step).alias("step"), F.lit(name).alias("name"), F.lit(path).alias("path"), "n_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def report_builders(t: Tables) -> dict[str, Callable[[], DataFrame]]:
    """The seven operations reports, the health report and both analytics."""
    def advice_report() -> DataFrame:
        union = readings.reading_union(t.sensor_readings)
        wear = readings.sensor_wear_index(readings.scores_from_union(union, t.hazard_impacts))
        probability = risk.hazard_probability(t.hazard_impacts, t.buildings)
        exposure = risk.sensor_hazard_exposure(union, t.buildings, t.areas, probability)
        jobs = costs.job_cost(t.stages, t.work_shifts, t.workers, t.material_orders, t.materials)
        return advice.repair_advice(wear, exposure, costs.repair_cost_estimate(jobs, union))

    def area_change() -> DataFrame:
        totals = risk.area_total_risk(t.areas, risk.current_risk(t.risk_surveys, t.hazard_impacts, t.buildings))
        historical = risk.historical_risk(t.risk_surveys, t.hazard_impacts, t.buildings)
        return risk.area_risk_change(totals, t.risk_surveys, historical)

    def spend() -> DataFrame:
        stage_costs = costs.stage_cost(t.stages, t.work_shifts, t.workers, t.material_orders, t.materials)
        return costs.building_spend(costs.project_cost(t.projects, stage_costs))

    return {
        "building_health": lambda: health.building_health(t.sensor_readings),
        "avg_floors_by_safety": lambda: layout.avg_floors_by_safety(t.buildings, t.rooms),
        "hazard_rank_by_area": lambda: risk.hazard_rank_by_area(t.hazard_impacts, t.buildings, t.areas),
        "project_headcount_rank": lambda: workforce.project_headcount_rank(t.projects, t.work_shifts, t.buildings),
        "overtime_rank": lambda: workforce.overtime_rank(t.work_shifts, t.workers),
        "building_spend": spend,
        "top_material_by_job_type": lambda: costs.top_material_by_job_type(t.material_orders, t.stages),
        "area_risk_change": area_change,
        "repair_advice": advice_report,
        "damage_forecast": lambda: health.damage_forecast(t.sensor_readings, "gyroscope"),
    }


def report_suite(spark: SparkSession, root: str, parallelism: int = 4) -> DataFrame:
    """Run every report against one read of the tables and store each as a snapshot.

    The input tables are listed once, so every report sees the same files.
    The reports are independent Spark jobs and are submitted concurrently.
    Returns one row per stored report with its path and row count.
    """
    t = Tables(spark, root)
    store = Store(spark)
    builders = report_builders(t)

    def write(name: str) -> tuple[str, str]:
        store.write_snapshot(builders[name](), f"reports/{name}")
        return name, store.latest_snapshot(f"reports/{name}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        written = list(pool.map(write, builders))
    return _summary(spark, store, written)


def derived_values_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every stored derived value in dependency order and store each table.

    Order prices, then stage costs, project costs and progress, then current
    and historical risk, then area totals. Each step reads the stored output
    of the step it depends on; independent chains run as concurrent jobs.
    """
    t = Tables(spark, root)
    store = Store(spark)

    def keep(name: str, df: DataFrame) -> tuple[str, str, DataFrame]:
        stored = store.write_snapshot(df, name)
        return name, store.latest_snapshot(name), stored

    def cost_chain() -> list[tuple[str, str, DataFrame]]:
        prices = keep("material_orders", costs.price_orders(t.material_orders, t.materials))
        stage_costs = keep("stage_costs", costs.stage_cost(t.stages, t.work_shifts, t.workers, t.material_orders, t.materials))
        projects = keep("projects", costs.project_progress(costs.project_cost(t.projects, stage_costs[2]), t.stages))
        return [prices, stage_costs, projects]

    def risk_chain() -> list[tuple[str, str, DataFrame]]:
        current = keep("risk_current", risk.current_risk(t.risk_surveys, t.hazard_impacts, t.buildings))
        areas = keep("areas", risk.area_total_risk(t.areas, current[2]))
        return [current, areas]

    def history_chain() -> list[tuple[str, str, DataFrame]]:
        return [keep("risk_history", risk.historical_risk(t.risk_surveys, t.hazard_impacts, t.buildings))]

    with ThreadPoolExecutor(max_workers=3) as pool:
        chains = [pool.submit(c) for c in (cost_chain, risk_chain, history_chain)]
        done = [step for chain in chains for step in chain.result()]
    order = ["material_orders", "stage_costs", "projects", "risk_current", "risk_history", "areas"]
    done.sort(key=lambda step: order.index(step[0]))
    return _summary(spark, store, [(name, path) for name, path, _ in done])
