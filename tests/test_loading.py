"""Loads keep every row, and keep it once: in a table's store or in its quarantine."""

import os

import duckdb
import pytest

from girder.operators.ingest import check_readings
from girder.plans import costs
from girder.session import STORE_SETTING
from girder.sources.store import Store
from girder.sources.tables import Tables
from tests.rows import reading, table


@pytest.fixture
def store(spark, tmp_path):
    """A store of its own."""
    before = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, f"{tmp_path}/store")
    yield Store(spark)
    spark.conf.set(STORE_SETTING, before)


def test_repeated_keys_are_found_without_sorting_whole_rows(spark, sf_small):
    t = Tables(spark, sf_small)
    plan = check_readings(t.sensor_readings, t.rooms)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2


def test_readings_tell_whether_others_share_their_key(spark):
    # Made-up readings: one comes again with another value, one stands alone, one is in no known room.
    rows = [reading("a", 1, "2024-01-01", 1.0), reading("a", 1, "2024-01-01", 2.0, received="2024-01-02T12:00:00"), reading("b", 1, "2024-01-01", 1.0), reading("c", 1, "2024-01-01", 1.0, room=None)]
    rooms = table(spark, "rooms", [{"building_id": 1, "floor_id": 0, "room_id": 1}, {"building_id": 1, "floor_id": 0, "room_id": None}])
    found = check_readings(table(spark, "sensor_readings", rows), rooms, shared="shared")
    assert sorted((r.serial, r.value, r.shared, r.violations) for r in found.collect()) == [
        ("a", 1.0, True, []), ("a", 2.0, True, ["duplicate_key"]), ("b", 1.0, False, []), ("c", 1.0, False, ["missing_value", "unknown_room"])
    ]


def test_costs_and_progress_keep_each_other(spark, store, sf_small):
    cost = {tuple(r) for r in costs.project_cost_refresh(spark, sf_small).collect()}
    progress = {tuple(r) for r in costs.project_progress(spark, sf_small).collect()}
    costs.project_cost_refresh(spark, sf_small)
    newest = store.read_latest("projects")
    assert {tuple(r) for r in newest.select("building_id", "project_code", "total_cost").collect()} == cost
    assert {(r.building_id, r.project_code, r.percent_complete) for r in newest.collect()} == {(b, p, percent) for b, p, _, percent in progress}

