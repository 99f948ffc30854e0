"""Worked examples on small inline rows, including odd ones (NULL flags,
exact repeats, sign of remainders, divisions by zero)."""

import datetime as dt

from pyspark.sql import functions as F

from girder.operators import costs, health, ingest, readings, risk, workforce
from tests.rows import d, reading, table


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_health_wraps_and_ranks(spark):
    data = [
        reading("s1", 1, "2024-01-01", 30.0), reading("s1", 1, "2024-01-02", 15.0),
        reading("s2", 2, "2024-01-01", 60.0), reading("s2", 2, "2024-01-02", 37.0),
        reading("s3", 3, "2024-01-01", 70.0), reading("s3", 3, "2024-01-02", 40.0),
        # not an alarm, an estimate, and unknown flags never count
        reading("s3", 3, "2024-01-03", 5.0, alarm=False),
        reading("s3", 3, "2024-01-04", 5.0, estimated=True),
        reading("s3", 3, "2024-01-05", 5.0, estimated=None),
    ]
    out = rows_by(health.building_health(table(spark, "sensor_readings", data)), "building_id")
    assert {b: (r["margin"], r["priority"], r["status"]) for b, r in out.items()} == {
        1: (55, 2, "moderate"),
        2: (3, 1, "immediate"),
        3: (90, 3, "minor"),
    }


def test_health_remainder_keeps_sign(spark):
    data = [reading("s1", 1, "2024-01-01", -30.0)]
    out = rows_by(health.building_health(table(spark, "sensor_readings", data)), "building_id")
    # -30 mod 100 is -30, so the margin is 130 and the building is healthy
    assert out[1]["margin"] == 130 and out[1]["status"] == "minor"


def test_exact_repeat_gets_gap_zero(spark):
    row = reading("s1", 1, "2024-01-01", 3.0)
    data = [row, dict(row), reading("s1", 1, "2024-01-05", 4.0)]
    gaps = readings.alarm_gaps(table(spark, "sensor_readings", data)).orderBy("event_date", "gap_days").collect()
    assert [g["gap_days"] for g in gaps] == [0, 4, None]
    seq = readings.alarm_sequence(table(spark, "sensor_readings", data)).collect()
    assert sorted((str(r["event_date"]), str(r["next_date"])) for r in seq) == [
        ("2024-01-01", "2024-01-01"),
        ("2024-01-01", "2024-01-05"),
        ("2024-01-05", "None"),
    ]


def test_damage_forecast_dates(spark):
    data = [
        reading("g1", 1, "2024-01-10", 10.0), reading("g1", 1, "2024-01-20", 20.0), reading("g1", 1, "2024-01-30", 30.0),
        reading("g2", 2, "2024-01-10", 97.0),
        reading("a1", 3, "2024-01-10", 1.0, kind="accelerometer"),
    ]
    out = rows_by(health.damage_forecast(table(spark, "sensor_readings", data)), "building_id")
    assert set(out) == {1, 2}
    assert (out[1]["margin"], out[1]["status"]) == (40, "moderate")
    assert (out[1]["earliest_date"], out[1]["latest_date"]) == (d("2024-02-12"), d("2024-03-10"))
    assert (out[2]["margin"], out[2]["status"], out[2]["earliest_date"], out[2]["latest_date"]) == (3, "urgent", None, None)
    assert (out[2]["priority"], out[1]["priority"]) == (1, 2)


def test_damage_forecast_zero_divisor_gives_no_date(spark):
    data = [reading("g1", 1, "2024-01-10", 0.0), reading("g1", 1, "2024-01-20", 20.0)]
    out = rows_by(health.damage_forecast(table(spark, "sensor_readings", data)), "building_id")
    # margin 80, max 20, mean gap 10: 40 days after the last alarm; min 0 gives no date
    assert out[1]["latest_date"] is None and out[1]["earliest_date"] == d("2024-02-29")


def test_progress_clamps_planned_stages(spark):
    projects = table(spark, "projects", [
        {"building_id": 1, "project_code": "P1", "planned_stages": 3, "percent_complete": 0},
        {"building_id": 1, "project_code": "P2", "planned_stages": 8, "percent_complete": 0},
        {"building_id": 1, "project_code": "P3", "planned_stages": 5, "percent_complete": 0},
        {"building_id": 1, "project_code": "P4", "planned_stages": 5, "percent_complete": 7},
    ])
    stage_rows = [("P1", 2), ("P2", 1), ("P3", 6)]
    stages = table(spark, "stages", [
        {"building_id": 1, "project_code": p, "stage_id": f"ST{i:02d}", "jobs": []}
        for p, n in stage_rows for i in range(n)
    ])
    out = rows_by(costs.project_progress(projects, stages), "project_code")
    assert {p: r["percent_complete"] for p, r in out.items()} == {"P1": 40, "P2": 13, "P3": 120, "P4": 7}


def test_manager_capacity_rounds_half_away(spark):
    workers = table(spark, "workers", [
        {"worker_id": "M1", "hired_on": d("2017-12-31"), "role": "manager", "max_annual_hours": 1800, "day_off": "sunday", "hourly_wage": 30},
        {"worker_id": "F1", "hired_on": d("2017-12-31"), "role": "foreman", "max_annual_hours": 1800, "day_off": "sunday", "hourly_wage": 20},
    ])
    out = workforce.manager_capacity(workers, F.lit("2022-01-01").cast("date")).collect()
    assert [(r["worker_id"], r["experience_years"], r["max_foremen"]) for r in out] == [("M1", 5, 3)]


def test_overtime_ignores_minutes(spark):
    shifts = table(spark, "work_shifts", [
        {"worker_id": "W1", "shift_date": d("2024-01-01"), "start_time": 8 * 3600 + 45 * 60, "end_time": 17 * 3600 + 10 * 60},
        {"worker_id": "W1", "shift_date": d("2024-01-02"), "start_time": 8 * 3600, "end_time": 12 * 3600 + 59 * 60},
        {"worker_id": "W2", "shift_date": d("2024-01-02"), "start_time": 8 * 3600, "end_time": 9 * 3600},
        {"worker_id": "W9", "shift_date": d("2024-01-02"), "start_time": 8 * 3600, "end_time": 20 * 3600},
    ])
    workers = table(spark, "workers", [
        {"worker_id": "W1", "max_annual_hours": 10}, {"worker_id": "W1", "max_annual_hours": 8},
        {"worker_id": "W2", "max_annual_hours": 10},
    ])
    out = rows_by(workforce.overtime_rank(shifts, workers), "worker_id")
    assert {w: (r["overtime_hours"], r["rank"]) for w, r in out.items()} == {"W1": (3, 1), "W2": (0, 2)}


def test_stage_cost_needs_both_parts(spark):
    job = [{"job_id": "J1", "job_type": "plastering", "hours_required": 4}]
    stages = table(spark, "stages", [
        {"building_id": 1, "project_code": "P1", "stage_id": "ST01", "jobs": job},
        {"building_id": 1, "project_code": "P1", "stage_id": "ST02", "jobs": job},
    ])
    shifts = table(spark, "work_shifts", [
        {"building_id": 1, "project_code": "P1", "stage_id": s, "job_id": "J1", "worker_id": "W1",
         "start_time": 8 * 3600, "end_time": 12 * 3600 + 30 * 60} for s in ("ST01", "ST02")
    ])
    workers = table(spark, "workers", [{"worker_id": "W1", "hourly_wage": 10}])
    orders = table(spark, "material_orders", [
        {"lot_code": "L1", "building_id": 1, "project_code": "P1", "stage_id": "ST01", "job_id": "J1",
         "material_name": "brick", "supplier_name": "acme", "quantity": 3, "total_cost": 999}
    ])
    materials = table(spark, "materials", [{"material_name": "brick", "supplier_name": "acme", "unit_price": 20}])
    out = rows_by(costs.stage_cost(stages, shifts, workers, orders, materials), "stage_id")
    assert (out["ST01"]["labour_cost"], out["ST01"]["material_cost"], out["ST01"]["cost"]) == (45.0, 60, 105)
    assert (out["ST02"]["labour_cost"], out["ST02"]["material_cost"], out["ST02"]["cost"]) == (45.0, None, 0)


def test_top_material_by_quantity(spark):
    job = [{"job_id": "J1", "job_type": "masonry repair", "hours_required": 1}]
    stages = table(spark, "stages", [{"building_id": 1, "project_code": "P1", "stage_id": "ST01", "jobs": job}])
    key = {"building_id": 1, "project_code": "P1", "stage_id": "ST01", "job_id": "J1", "supplier_name": "acme"}
    orders = table(spark, "material_orders", [
        {**key, "lot_code": "L1", "material_name": "brick", "quantity": 5},
        {**key, "lot_code": "L2", "material_name": "brick", "quantity": 6},
        {**key, "lot_code": "L3", "material_name": "tile", "quantity": 10},
    ])
    out = costs.top_material_by_job_type(orders, stages).collect()
    assert [(r["job_type"], r["material_name"]) for r in out] == [("masonry repair", "brick")]


def test_risk_coefficients(spark):
    buildings = table(spark, "buildings", [{"building_id": 1, "area_id": 7}])
    impacts = table(spark, "hazard_impacts", [
        {"hazard_id": 1, "building_id": 1, "distance": 20, "event_date": d("2024-01-05"), "level": 6.0},
        {"hazard_id": 1, "building_id": 1, "distance": 20, "event_date": d("2024-01-20"), "level": 4.0},
    ])
    surveys = table(spark, "risk_surveys", [
        {"hazard_id": 1, "area_id": 7, "survey_date": d("2024-03-15"), "is_current": True},
        {"hazard_id": 1, "area_id": 7, "survey_date": d("2024-01-05"), "is_current": False},
        {"hazard_id": 1, "area_id": 7, "survey_date": d("2024-01-20"), "is_current": False},
    ])
    current = risk.current_risk(surveys, impacts, buildings).collect()
    assert [r["risk_coefficient"] for r in current] == [5]
    history = {str(r["survey_date"]): r["risk_coefficient"] for r in risk.historical_risk(surveys, impacts, buildings).collect()}
    assert history == {"2024-01-05": 4, "2024-01-20": 0}


def test_area_risk_change_uses_previous_month(spark):
    areas = spark.createDataFrame([(7, "Lugano", 6)], "area_id long, location string, total_risk long")
    surveys = table(spark, "risk_surveys", [
        {"hazard_id": 1, "area_id": 7, "survey_date": d("2024-03-15"), "is_current": True},
        {"hazard_id": 1, "area_id": 7, "survey_date": d("2024-01-10"), "is_current": False},
        {"hazard_id": 1, "area_id": 7, "survey_date": d("2024-02-10"), "is_current": False},
    ])
    historical = spark.createDataFrame(
        [(1, 7, d("2024-01-10"), 2), (1, 7, d("2024-02-10"), 4)],
        "hazard_id long, area_id long, survey_date date, risk_coefficient long",
    )
    out = risk.area_risk_change(areas, surveys, historical).collect()
    assert [(r["area_id"], r["risk_change"]) for r in out] == [(7, 2.0)]


def test_hazard_rank_most_frequent_first(spark):
    buildings = table(spark, "buildings", [{"building_id": 1, "area_id": 7}])
    areas = table(spark, "areas", [{"area_id": 7, "location": "Lugano"}])
    impacts = table(spark, "hazard_impacts", [
        {"hazard_id": h, "hazard_type": t, "building_id": 1, "event_date": d(f"2024-01-{i + 1:02d}")}
        for h, t, n in [(1, "flood", 3), (2, "earthquake", 3), (3, "hailstorm", 1)] for i in range(n)
    ])
    out = rows_by(risk.hazard_rank_by_area(impacts, buildings, areas), "hazard_id")
    assert {h: r["rank"] for h, r in out.items()} == {1: 1, 2: 1, 3: 3}


def test_project_rules_pass_on_null_dates(spark):
    projects = table(spark, "projects", [
        {"building_id": 1, "project_code": "P1", "is_renovation": False, "percent_complete": 0, "planned_stages": 3,
         "submitted_on": d("2024-02-01"), "approved_on": None, "started_on": d("2024-01-01"), "total_cost": 0, "manager_id": "M1"},
    ])
    buildings = table(spark, "buildings", [{"building_id": 1, "area_id": 7, "is_complete": True}])
    workers = table(spark, "workers", [{"worker_id": "M1", "role": "manager"}])
    out = ingest.check_projects(projects, buildings, workers).collect()
    assert [(r["violations"], r["accepted"], r["planned_stages"]) for r in out] == [([], True, 5)]


def test_door_heights_must_overlap_on_one_end(spark):
    def door(to_room):
        return {"kind": "door", "to_building_id": 1, "to_floor_id": 0, "to_room_id": to_room, "height": 2.0, "width": 1.0}

    rooms = table(spark, "rooms", [
        {"building_id": 1, "floor_id": 0, "room_id": 1, "length": 5, "width": 4, "min_height": 2, "max_height": 3,
         "openings": [door(2), door(3), {"kind": "window", "opening_id": 9, "height": 1.0, "width": 12.0}]},
        {"building_id": 1, "floor_id": 0, "room_id": 2, "length": 5, "width": 4, "min_height": 2, "max_height": 4, "openings": []},
        {"building_id": 1, "floor_id": 0, "room_id": 3, "length": 5, "width": 5, "min_height": 3, "max_height": 4, "openings": []},
    ])
    out = {(r["kind"], r["to_room_id"]): r["violations"] for r in ingest.check_openings(rooms).collect()}
    assert out == {("door", 2): [], ("door", 3): ["height_mismatch"], ("window", None): []}


def test_later_arrival_and_conflicting_ties(spark):
    base = reading("s1", 1, "2024-01-01", 3.0, received="2024-01-02T00:00:00")
    rooms = table(spark, "rooms", [{"building_id": 1, "floor_id": 0, "room_id": 1}])
    # an exact copy, then a later correction: the first copy is kept, the rest rejected
    data = [base, dict(base), {**base, "value": 4.0, "received_at": base["received_at"].replace(day=3)}]
    out = ingest.check_readings(table(spark, "sensor_readings", data), rooms).collect()
    assert sorted(r["accepted"] for r in out) == [False, False, True]
    # two different rows arriving at the same moment are both rejected
    tied = [base, {**base, "value": 5.0}]
    out = ingest.check_readings(table(spark, "sensor_readings", tied), rooms).collect()
    assert [r["violations"] for r in out] == [["duplicate_key"], ["duplicate_key"]]


def test_apply_updates_changes_only_matched_rows(spark):
    from girder.operators.updates import apply_updates

    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (2, "b", 20)], "k long, name string, v long")
    updates = spark.createDataFrame([(2, 99)], "k long, v long")
    out = sorted(map(tuple, apply_updates(target, updates, ["k"]).collect()))
    assert out == [(1, "a", 10), (2, "b", 99), (2, "b", 99)]


def test_quarantine_strict_fails_on_a_rejected_row(spark):
    import pytest
    from girder.operators.updates import quarantine

    checked = spark.createDataFrame([(1, []), (2, ["missing_value"])], "k long, violations array<string>")
    accepted, rejected = quarantine(checked)
    assert (accepted.count(), rejected.count()) == (1, 1)
    strict_accepted, _ = quarantine(checked, strict=True)
    with pytest.raises(Exception, match="missing_value"):
        strict_accepted.collect()


def test_large_copy_group_keeps_exactly_one_row(spark):
    rooms = table(spark, "rooms", [{"building_id": 1, "floor_id": 0, "room_id": 1}])
    # one reading re-sent many times, spread over several partitions, plus a later correction
    base = reading("s1", 1, "2024-01-01", 3.0, received="2024-01-02T00:00:00")
    copies = table(spark, "sensor_readings", [base] * 4000).repartition(9)
    late = table(spark, "sensor_readings", [{**base, "value": 4.0, "received_at": base["received_at"].replace(day=5)}])
    other = table(spark, "sensor_readings", [reading("s2", 1, "2024-01-01", 1.0)])
    checked = ingest.check_readings(copies.unionByName(late).unionByName(other), rooms)
    counts = {(r["serial"], r["accepted"]): r["count"] for r in checked.groupBy("serial", "accepted").count().collect()}
    assert counts == {("s1", True): 1, ("s1", False): 4000, ("s2", True): 1}


def test_overdue_stages_count_once_per_key(spark):
    day = dt.date
    rows = [
        (1, "P", "ST01", day(2025, 1, 1), None),
        (1, "P", "ST01", day(2025, 1, 1), None),
        (1, "P", "ST02", day(2025, 1, 5), day(2025, 2, 1)),
        (1, "P", "ST03", day(2025, 1, 5), day(2025, 1, 9)),
        (1, "P", "ST04", day(2025, 1, 10), None),
    ]
    stages = spark.createDataFrame(rows, "building_id long, project_code string, stage_id string, estimated_end date, ended_on date")
    got = costs.open_stage_overdue(stages, F.lit("2025-01-10").cast("date")).collect()
    assert sorted((r.stage_id, r.days_overdue, r.project_overdue) for r in got) == [("ST01", 9, 2), ("ST02", 5, 2)]


def test_repeated_lookup_rows_change_no_price(spark):
    orders = spark.createDataFrame([("L1", "brick", "S", 3, 0)], "lot_code string, material_name string, supplier_name string, quantity int, total_cost long")
    prices = spark.createDataFrame([("brick", "S", 5), ("brick", "S", 5)], "material_name string, supplier_name string, unit_price long")
    assert [r.total_cost for r in costs.price_orders(orders, prices).collect()] == [15]
