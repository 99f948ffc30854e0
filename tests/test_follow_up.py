"""Jobs that look back on forecasts, repairs, corrections and costs, on rows made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from girder.operators import advice, costs, health, readings, risk, updates
from girder.plans import monitoring
from girder.plans import risk as risk_jobs
from girder.sources.store import Store
from girder.sources.tables import Tables
from tests.rows import d, reading, table


def impact(hazard, building, level, distance):
    return {"hazard_id": hazard, "building_id": building, "event_date": d("2024-03-10"), "level": level, "distance": distance}


def test_model_finds_the_plane_and_refuses_a_line(spark):
    points = [(0.1, 1), (0.2, 2), (0.3, 3), (0.7, 1), (5.0, 400)]
    value = lambda level, distance: 2 + 3 * level - 0.5 * distance
    impacts = [impact(1, n, *p) for n, p in enumerate(points)] * 2 + [impact(2, n, *p) for n, p in enumerate(points[:3])] + [impact(3, 0, math.nan, 1), impact(3, 0, None, 1)]
    rows = [reading(serial, n, "2024-03-10", value(*p)) for n, p in enumerate(points) for serial in "ab"]
    rows += rows[:3] + [reading("c", 0, "2024-03-10", None), reading("d", 0, "2024-03-10", 99.0, estimated=True)]
    union = readings.reading_union(table(spark, "sensor_readings", rows))
    plane, line = sorted(risk.hazard_damage_model(table(spark, "hazard_impacts", impacts), union).collect())
    assert plane.n_observations == 10 and plane.rmse == 0
    assert (plane.base, plane.per_level, plane.per_metre) == pytest.approx((2, 3, -0.5))
    assert tuple(line) == (2, 6, None, None, None, None)


def test_exposures_add_up_to_the_damaged_buildings(spark, sf_medium):
    rows = risk_jobs.area_damage_exposure(spark, sf_medium).collect()
    per_area = {}
    for r in rows:
        per_area.setdefault((r.area_id, r.n_damaged), []).append(r.exposure)
    assert rows and all(math.isclose(sum(e), n) for (_, n), e in per_area.items())


def test_backtest_sees_no_later_reading(spark):
    values = [("2024-01-05", 20.0), ("2024-01-15", 20.0), ("2024-02-10", 30.0), ("2024-03-20", 40.0), ("2024-04-02", -50.0), ("2024-05-01", 1.0)]
    alarms = table(spark, "sensor_readings", [reading("s", 1, day, value) for day, value in values])
    found = {r.month: r for r in health.damage_forecast_backtest(alarms).collect()}
    # March ends damaged. Values sink below the limit again in April.
    assert sorted(found) == [d("2024-01-01"), d("2024-02-01"), d("2024-04-01"), d("2024-05-01")]
    assert [found[d(f"2024-0{m}-01")].damage_date for m in (1, 2, 4)] == [d("2024-03-20"), d("2024-03-20"), None]
    for month, end in (("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-29")):
        then = health.damage_forecast(alarms.where(F.col("event_date") <= end)).first()
        assert (found[d(month)].earliest_date, found[d(month)].latest_date) == (then.earliest_date, then.latest_date)
    # 60 points left at 20 a time, every 10 days.
    assert found[d("2024-01-01")].earliest_date == d("2024-02-14") and found[d("2024-01-01")].in_range is False


def test_a_repair_answers_earlier_calls_only(spark):
    stage = lambda ended, kind, building=1: {"building_id": building, "project_code": "p", "stage_id": str(ended), "ended_on": ended and d(ended), "jobs": [("j", kind, 5)]}
    stages = table(spark, "stages", [stage("2024-02-01", "ROOF  "), stage(None, "wall"), stage("2024-03-01", " "), stage("2024-03-01", "roof", 2)])
    calls = [("a", "2024-01-31", "roof"), ("b", "2024-02-01", "Roof "), ("b", "2024-02-03", "roof"), ("a", "2024-01-01", "wall"), ("a", "2024-01-01", "  "), ("a", "2024-01-01", None)]
    rows = [reading(serial, 1, day, 1.0, repair=kind) for serial, day, kind in calls]
    found = sorted(map(tuple, advice.open_repair_needs(readings.measured_alarms(table(spark, "sensor_readings", rows * 2)), stages).collect()))
    assert found == [(1, "roof", 1, d("2024-02-01"), d("2024-02-03"), d("2024-02-01"), False), (1, "wall", 1, d("2024-01-01"), d("2024-01-01"), None, True)]


def test_repeated_rows_change_no_efficiency(spark, sf_small):
    t = Tables(spark, sf_small)
    names = ("projects", "stages", "work_shifts", "material_orders", "materials")
    once = sorted(costs.project_efficiency(*(t[n] for n in names)).collect(), key=str)
    assert sorted(costs.project_efficiency(*(t[n].union(t[n]) for n in names)).collect(), key=str) == once != []
    assert all(r.saving is None or r.saving >= 0 for r in once)


def test_corrections_reach_the_store(spark, tmp_path):
    at = lambda hour, value, serial="s": reading(serial, 1, "2024-01-01", value, received=f"2024-01-0{hour}T00:00:00")
    rows = [at(1, 5.0), at(2, 6.0), at(3, 5.0), at(4, 7.0), at(4, 8.0), at(1, 1.0, "once"), at(5, 1.0, "once"), at(1, 1.0, "torn"), at(1, 2.0, "torn"), at(3, 3.0, "torn"), at(6, None)]
    room = {"building_id": 1, "floor_id": 0, "room_id": 1}
    for name, content in (("sensor_readings", rows + rows[:2]), ("rooms", [room])):
        table(spark, name, content).write.parquet(f"{tmp_path}/{name}.parquet")
    (found,) = monitoring.reading_corrections(spark, str(tmp_path)).collect()
    # Sent again on day 3, torn on day 4 and without a value on day 6: day 2 counts.
    assert (found.serial, found.old_value, found.new_value, found.corrected_at.day) == ("s", 5.0, 6.0, 2)
    kept = Store(spark).read_latest("sensor_readings").select("serial", "value").collect()
    assert sorted(map(tuple, kept)) == [("once", 1.0), ("s", 6.0)]


def test_corrections_read_all_arrivals_once(spark, tmp_path):
    at = lambda day, value, accepted=False, serial="s": reading(serial, 1, "2024-01-01", value, received=f"2024-01-0{day}T00:00:00") | {"accepted": accepted}
    # One reading is corrected, one sent again, one was never stored.
    rows = [at(1, 5.0, True), at(2, 6.0), at(1, -0.0, True, "again"), at(2, -0.0, serial="again"), at(1, 1.0, serial="refused")]
    content = table(spark, "sensor_readings", rows)
    marked = spark.createDataFrame([(*r, given["accepted"]) for r, given in zip(content.collect(), rows)], content.schema.add("accepted", "boolean"))
    marked.write.parquet(f"{tmp_path}/arrivals")
    found = updates.reading_corrections(spark.read.parquet(f"{tmp_path}/arrivals"), monitoring.READING_KEY)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    again, corrected = sorted(found.collect(), key=lambda r: r.serial)
    assert again.latest is None and math.copysign(1, again.first.value) == -1
    assert (corrected.first.value, corrected.latest.value) == (5.0, 6.0)


def test_readings_without_a_serial_correct_nothing(spark, tmp_path):
    rows = [reading(None, 1, "2024-01-01", value, received=f"2024-01-0{day}T00:00:00") for day, value in ((1, 1.0), (2, 2.0))]
    table(spark, "sensor_readings", [*rows, reading("s", 1, "2024-01-01", 3.0)]).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    table(spark, "rooms", [{"building_id": 1, "floor_id": 0, "room_id": 1}]).write.parquet(f"{tmp_path}/rooms.parquet")
    assert monitoring.reading_corrections(spark, str(tmp_path)).count() == 0
    assert [r.serial for r in Store(spark).read_latest("sensor_readings").collect()] == ["s"]
