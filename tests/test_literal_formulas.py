"""The legacy formulas kept behind ``literal=True``, on worked examples; the
default results are checked in test_examples."""


from girder.operators import costs, health, ingest, risk
from tests.rows import d, reading, table


def test_hazard_rank_literal_puts_rarest_first(spark):
    buildings = table(spark, "buildings", [{"building_id": 1, "area_id": 7}])
    areas = table(spark, "areas", [{"area_id": 7, "location": "Lugano"}])
    impacts = table(spark, "hazard_impacts", [
        {"hazard_id": h, "hazard_type": "x", "building_id": 1, "event_date": d(f"2024-01-{i + 1:02d}")}
        for h, n in [(1, 3), (2, 3), (3, 1)] for i in range(n)
    ])
    out = {r["hazard_id"]: r["rank"] for r in risk.hazard_rank_by_area(impacts, buildings, areas, literal=True).collect()}
    assert out == {1: 2, 2: 2, 3: 1}


def test_area_risk_change_literal_takes_any_lower_month(spark):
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
    out = risk.area_risk_change(areas, surveys, historical, literal=True).collect()
    assert [r["risk_change"] for r in out] == [3.0]


def test_stage_cost_literal_bills_clock_numbers(spark):
    job = [{"job_id": "J1", "job_type": "plastering", "hours_required": 4}]
    stages = table(spark, "stages", [{"building_id": 1, "project_code": "P1", "stage_id": "ST01", "jobs": job}])
    key = {"building_id": 1, "project_code": "P1", "stage_id": "ST01", "job_id": "J1"}
    shifts = table(spark, "work_shifts", [{**key, "worker_id": "W1", "start_time": 8 * 3600, "end_time": 12 * 3600 + 30 * 60}])
    workers = table(spark, "workers", [{"worker_id": "W1", "hourly_wage": 10}])
    orders = table(spark, "material_orders", [
        {**key, "lot_code": "L1", "material_name": "brick", "supplier_name": "acme", "quantity": 3}
    ])
    materials = table(spark, "materials", [{"material_name": "brick", "supplier_name": "acme", "unit_price": 20}])
    out = costs.stage_cost(stages, shifts, workers, orders, materials, literal=True).collect()
    assert [r["cost"] for r in out] == [430_060]


def test_damage_forecast_literal_day_arithmetic(spark):
    data = [reading("g1", 1, "2024-01-10", 10.0), reading("g1", 1, "2024-01-20", 20.0), reading("g1", 1, "2024-01-30", 30.0)]
    out = health.damage_forecast(table(spark, "sensor_readings", data), literal=True).collect()
    assert [(r["earliest_date"], r["latest_date"]) for r in out] == [(d("2024-03-23"), d("2024-07-08"))]


def test_square_room_literal_has_no_wall(spark):
    def room(room_id, width):
        return {"building_id": 1, "floor_id": 0, "room_id": room_id, "length": 5, "width": width,
                "min_height": 2, "max_height": 3, "openings": [{"kind": "window", "opening_id": room_id, "height": 1.0, "width": 12.0}]}

    rooms = table(spark, "rooms", [room(1, 4), room(2, 5)])
    default = {r["room_id"]: r["violations"] for r in ingest.check_openings(rooms).collect()}
    literal = {r["room_id"]: r["violations"] for r in ingest.check_openings(rooms, literal=True).collect()}
    assert default == {1: [], 2: []}
    assert literal == {1: [], 2: ["window_too_wide"]}
