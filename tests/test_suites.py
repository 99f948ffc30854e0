"""The suites and the audit agree with the operators they are built from."""

from girder.operators import costs, health
from girder.plans import reports
from girder.sources.tables import Tables


def test_report_suite_stores_every_report(spark, sf_small):
    summary = {r["name"]: r for r in reports.report_suite(spark, sf_small).collect()}
    assert set(summary) == {
        "building_health", "avg_floors_by_safety", "hazard_rank_by_area", "project_headcount_rank", "overtime_rank",
        "building_spend", "top_material_by_job_type", "area_risk_change", "repair_advice", "damage_forecast",
    }
    stored = spark.read.parquet(summary["building_health"]["path"])
    expected = health.building_health(Tables(spark, sf_small).sensor_readings)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))
    assert summary["building_health"]["n_rows"] == expected.count()


def test_derived_values_refresh_runs_in_dependency_order(spark, sf_small):
    summary = {r["name"]: r for r in reports.derived_values_refresh(spark, sf_small).collect()}
    assert [r for r in sorted(summary, key=lambda n: summary[n]["step"])] == [
        "material_orders", "stage_costs", "projects", "risk_current", "risk_history", "areas",
    ]
    t = Tables(spark, sf_small)
    stored = spark.read.parquet(summary["projects"]["path"])
    stage_costs = costs.stage_cost(t.stages, t.work_shifts, t.workers, t.material_orders, t.materials)
    expected = costs.project_progress(costs.project_cost(t.projects, stage_costs), t.stages)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))
