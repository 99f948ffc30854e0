"""Streams fed in several micro-batches, stopped and restarted from their
checkpoint, end in the same state as the batch definition over all rows."""

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from girder.operators import costs
from girder.operators.ingest import check_impacts
from girder.plans.reference_sql import reference_sql
from girder.sources.tables import Tables, stream_table
from girder.streaming import derived, ingest
from girder.streaming.runner import StreamRun
from tests.compare import compare_with_sql
from tests.conftest import duck_for

PARTS = 4


def write_parts(root, name, order_by, folder):
    """Split a table into PARTS files, the latest arrivals in the first; rows that share a time may be in two files."""
    table = pq.read_table(f"{root}/{name}.parquet").sort_by([(order_by, "descending")])
    size = -(-len(table) // PARTS)
    return [(f"{folder}/{name}-{i:04d}.parquet", table.slice(i * size, size)) for i in range(PARTS)]


def run_in_two_sessions(spark, root, name, order_by, start):
    """Feed the first half of the parts, stop, add the rest and restart on the same checkpoint."""
    source_dir = tempfile.mkdtemp(prefix="girder-src-")
    run = StreamRun(spark, tempfile.mkdtemp(prefix="girder-run-"))
    parts = write_parts(root, name, order_by, source_dir)
    half = len(parts) // 2
    for path, part in parts[:half]:
        pq.write_table(part, path)
    start(stream_table(spark, source_dir, name, max_files_per_trigger=1), run)
    for path, part in parts[half:]:
        pq.write_table(part, path)
    start(stream_table(spark, source_dir, name, max_files_per_trigger=1), run)
    return run


@pytest.fixture(params=["sf_small", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_reading_stream_matches_batch(spark, root):
    rooms = Tables(spark, root).rooms
    run = run_in_two_sessions(
        spark, root, "sensor_readings", "received_at", lambda src, r: ingest.run_reading_ingest(spark, src, rooms, r)
    )
    compare_with_sql(ingest.stored_readings(run), duck_for(root), reference_sql("reading_stream_ingest"), "readings")


def test_impact_stream_matches_batch(spark, root):
    buildings = Tables(spark, root).buildings
    run = run_in_two_sessions(
        spark, root, "hazard_impacts", "reported_at", lambda src, r: ingest.run_impact_ingest(spark, src, buildings, r)
    )
    compare_with_sql(ingest.stored_impacts(run), duck_for(root), reference_sql("impact_stream_ingest"), "impacts")


def test_project_rollup_stream_matches_batch(spark, root):
    t = Tables(spark, root)
    parts = costs.job_cost_parts(t.work_shifts, t.workers, t.material_orders, t.materials)
    run = run_in_two_sessions(
        spark, root, "stages", "recorded_at", lambda src, r: derived.run_project_rollup(src, parts, t.projects, r)
    )
    compare_with_sql(
        derived.rolled_up_projects(run, t.projects), duck_for(root), reference_sql("project_rollup_stream"), "rollup"
    )


def test_replayed_micro_batch_is_not_written_twice(spark, sf_small):
    t = Tables(spark, sf_small)
    run = StreamRun(spark, tempfile.mkdtemp(prefix="girder-run-"))
    handle = ingest.store_arrivals(run, lambda batch: check_impacts(batch, t.buildings, arrivals_only=True))
    handle(t.hazard_impacts, 0)
    first = ingest.stored_impacts(run).count()
    handle(t.hazard_impacts, 0)
    assert ingest.judged_arrivals(run, "hazard_impacts").count() == t.hazard_impacts.count()
    handle(t.hazard_impacts, 1)
    # Batch 1 holds copies only, and one of each group of copies counts.
    assert ingest.stored_impacts(run).count() == first


@pytest.mark.parametrize("files", [0, 3])
def test_tables_in_folders_are_streamed_whole(spark, sf_small, tmp_path, files):
    t = Tables(spark, sf_small)
    (tmp_path / "material_orders.parquet").mkdir()
    if files:
        t.material_orders.repartition(files).write.mode("append").parquet(f"{tmp_path}/material_orders.parquet")
    t.materials.write.parquet(f"{tmp_path}/materials.parquet")
    found = derived.purchase_stream_cost(spark, str(tmp_path), max_files_per_trigger=1)
    wanted = costs.purchase_cost(t.material_orders if files else t.material_orders.limit(0), t.materials)
    assert found.columns == wanted.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str)


def test_any_number_of_batches_is_one_scan(spark):
    store = StreamRun(spark, tempfile.mkdtemp(prefix="girder-run-")).store
    for n in range(5):
        store.append(spark.range(n, n + 1).withColumn("kind", F.lit(f"k{n % 2}")), "numbers", ["kind"])
    found = store.read_batches("numbers", "id long, kind string")
    assert sorted(map(tuple, found.collect())) == [(n, f"k{n % 2}") for n in range(5)]
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_stage_recorded_twice_costs_all_its_jobs(spark):
    """Made-up stage whose second recording, in a later batch, lists another job."""
    stages = "building_id long, project_code string, stage_id string, jobs array<struct<job_id: string, job_type: string, hours_required: int>>"
    parts = spark.createDataFrame([(1, "p", "s", "a", 36000, 10), (1, "p", "s", "b", 36000, 10)], "building_id long, project_code string, stage_id string, job_id string, wage_seconds long, material_cost long")
    projects = spark.createDataFrame([(1, "p", 5)], "building_id long, project_code string, planned_stages int")
    run = StreamRun(spark, tempfile.mkdtemp(prefix="girder-run-"))
    source = tempfile.mkdtemp(prefix="girder-src-")
    for jobs in ([("a", "x", 1)], [("a", "x", 1), ("b", "x", 1)]):
        spark.createDataFrame([(1, "p", "s", jobs)], stages).write.mode("append").parquet(source)
        derived.run_project_rollup(spark.readStream.schema(stages).parquet(source), parts, projects, run)
    assert [tuple(r) for r in derived.rolled_up_projects(run, projects).collect()] == [(1, "p", 1, 40, 20)]
