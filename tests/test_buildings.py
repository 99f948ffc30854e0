"""Whole-building jobs, loads into an empty database, and jobs on hand-made cases."""

import random

import pytest

from girder.operators import layout, workforce
from girder.operators.readings import reading_union
from girder.operators.risk import hazard_event_effect
from girder.plans import buildings, costs, monitoring, risk
from girder.sources import intermediate
from girder.sources.schemas import SCHEMAS
from girder.sources.tables import Tables
from tests.rows import d, reading, table


def room(room_id, *doors, floor=0, building=1):
    fields = [f.name for f in SCHEMAS["rooms"]["openings"].dataType.elementType.fields]
    opening = lambda to: {"kind": "door", "to_building_id": building, "to_floor_id": to[0], "to_room_id": to[1]}
    return {"building_id": building, "floor_id": floor, "room_id": room_id, "openings": [tuple(opening(to).get(f) for f in fields) for to in doors]}


def test_a_long_chain_of_rooms_is_one_group(spark):
    order = random.Random(1).sample(range(1000), 1000)
    # Every second door leads forward, every other one back. Room 5000 has a door to nowhere.
    chain = [room(a, *([(0, b)] if i % 2 else [])) for i, (a, b) in enumerate(zip(order, order[1:]))] + [room(order[-1])]
    back = [room(b, (0, a)) for i, (a, b) in enumerate(zip(order, order[1:])) if i % 2 == 0]
    rows = table(spark, "rooms", [*chain, *back, room(5000, (0, 9999), (None, 1)), room(7, (0, 7), building=2)])
    found = {(r.building_id, r.room_id): (r.group_id, r.n_rooms, r.n_groups) for r in layout.reachable_rooms(rows).collect()}
    assert found == {**{(1, i): (0, 1000, 2) for i in range(1000)}, (1, 5000): (5000, 1, 2), (2, 7): (7, 1, 1)}
    assert layout.reachable_rooms(rows.limit(0)).collect() == []


def test_overlaps_match_all_pairs_of_shifts(spark):
    rng = random.Random(2)
    shifts = [{"building_id": 1, "project_code": "p", "stage_id": "s", "job_id": str(i), "worker_id": rng.choice("ab"), "shift_date": d(f"2024-01-0{rng.randint(1, 3)}"), "start_time": rng.randint(0, 40), "end_time": rng.randint(0, 60)} for i in range(300)]
    pairs = {}
    for i, a in enumerate(shifts):
        for b in shifts[:i]:
            same = (a["worker_id"], a["shift_date"]) == (b["worker_id"], b["shift_date"])
            if same and all(x["start_time"] < y["end_time"] for x in (a, b) for y in (a, b)):
                pairs[a["worker_id"], a["shift_date"]] = pairs.get((a["worker_id"], a["shift_date"]), 0) + 1
    workers = table(spark, "workers", [{"worker_id": "a", "day_off": " MONDAY "}])
    found = workforce.shift_conflicts(table(spark, "work_shifts", shifts + shifts[:50]), workers).collect()
    assert {(r.worker_id, r.shift_date): r.n_overlaps for r in found} == pairs and sum(r.n_shifts for r in found) == 300
    assert {(r.worker_id, r.shift_date) for r in found if r.on_day_off} == {("a", d("2024-01-01"))}


def test_repeated_shifts_change_no_team(spark, sf_small):
    t = Tables(spark, sf_small)
    once = workforce.supervision_check(t.workers, t.projects, t.work_shifts)
    twice = workforce.supervision_check(t.workers, t.projects.union(t.projects), t.work_shifts.union(t.work_shifts))
    assert sorted(once.collect()) == sorted(twice.collect()) != []


def test_overlapping_events_each_count_a_reading(spark):
    impact = lambda hazard, day: {"hazard_id": hazard, "building_id": 1, "event_date": d(day), "level": 1.0}
    impacts = table(spark, "hazard_impacts", [impact(1, "2024-03-10"), impact(1, "2024-03-10"), impact(2, "2024-03-12")])
    values = [("2024-03-09", 2.0), ("2024-03-11", 4.0), ("2024-03-12", 6.0), ("2024-03-14", 9.0), ("2024-03-10", None)]
    rows = table(spark, "sensor_readings", [reading("s", 1, day, value) for day, value in values])
    places = table(spark, "buildings", [{"building_id": 1, "area_id": 5}])
    found = sorted(map(tuple, hazard_event_effect(impacts, places, reading_union(rows), days=3).collect()))
    assert found == [(1, 5, d("2024-03-10"), 1, 1, 2.0, 2, 5.0), (2, 5, d("2024-03-12"), 1, 2, 3.0, 2, 7.5)]


def test_a_dossier_agrees_with_the_reports(spark, sf_small):
    found = {r.building_id: r for r in buildings.building_dossier(spark, sf_small).collect()}
    assert len(found) == Tables(spark, sf_small).buildings.count()
    rated = {r.building_id: r for r in monitoring.building_health_report(spark, sf_small).collect()}
    dates = {r.building_id: r.earliest_date for r in monitoring.damage_forecast_report(spark, sf_small).collect()}
    spend = {r.building_id: r.total_spend for r in costs.building_spend(spark, sf_small).collect()}
    repairs, hazards = {}, {}
    for r in monitoring.repair_advice_report(spark, sf_small).collect():
        repairs.setdefault(r.building_id, []).append(r.expected_cost)
    for r in risk.hazard_rank_by_area(spark, sf_small).where("rank = 1").collect():
        hazards[r.area_id] = min(r.hazard_id, hazards.get(r.area_id, 99))
    for b, r in found.items():
        assert (r.margin, r.priority, r.status) == ((rated[b].margin, rated[b].priority, rated[b].status) if b in rated else (None, None, None))
        assert (r.earliest_date, r.total_spend, r.main_hazard_id) == (dates.get(b), spend.get(b), hazards.get(r.area_id))
        assert (r.n_repairs, r.repair_cost) == (len(repairs.get(b, [])), sum(repairs[b]) if b in repairs else None)


def test_a_dossier_scans_the_readings_twice(spark, sf_small, monkeypatch):
    """Once for the alarms and once for their union, as the health and repair reports alone do."""
    plans, real = [], intermediate.stored

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df)

    for module in (buildings, intermediate):
        monkeypatch.setattr(module, "stored", noted)
    monkeypatch.setattr("girder.functions.ranking.stored", noted)
    plans.append(buildings.building_dossier(spark, sf_small)._jdf.queryExecution().executedPlan().toString())
    assert sum(plan.count("sensor_readings.parquet") for plan in plans) == 2
