"""Streaming ingestion of readings and impacts with the batch insert rules.

Each micro-batch is judged against the static lookup tables and stored under
its batch id, rejected rows included; a replayed batch is skipped. Which row of
a key came first is settled over all stored arrivals when the store is read, so
the result doesn't depend on the order in which files turn up, and the cost of
a micro-batch doesn't grow with the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from girder.operators import ingest
from girder.sources.schemas import SCHEMAS
from girder.sources.tables import Tables, stream_table
from girder.streaming.runner import StreamRun, run_available

READING_COLUMNS = [
    "serial",
    "sensor_kind",
    "building_id",
    "floor_id",
    "room_id",
    "event_date",
    "is_estimated",
    "is_alarm",
    "repair_type",
    "value",
    "received_at",
]


def store_arrivals(run: StreamRun, check: Callable[[DataFrame], DataFrame], partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores each micro-batch with the violations ``check`` finds row by row."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        run.store.commit_batch(check(batch).drop("accepted"), "arrivals", batch_id, partition_by)

    return handle


def judged_arrivals(run: StreamRun, table: str) -> DataFrame:
    """Every row that arrived so far, with its ``violations`` and whether it is ``accepted``."""
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField("violations", T.ArrayType(T.StringType()))])
    return ingest.settle_arrivals(run.store.read_batches("arrivals", schema), table)


def run_reading_ingest(spark: SparkSession, source: DataFrame, rooms: DataFrame, run: StreamRun) -> None:
    handle = store_arrivals(run, lambda batch: ingest.check_readings(batch, rooms, arrivals_only=True), ["sensor_kind"])
    run_available(source.writeStream.foreachBatch(handle), run, "reading_ingest")


def stored_readings(run: StreamRun) -> DataFrame:
    """The reading store's accepted rows."""
    return judged_arrivals(run, "sensor_readings").where("accepted").select(*READING_COLUMNS)


def reading_stream_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the sensor feeds into the reading store; returns the store's content."""
    run = StreamRun.fresh(spark, "reading_ingest")
    run_reading_ingest(spark, stream_table(spark, root, "sensor_readings", max_files_per_trigger), Tables(spark, root).rooms, run)
    return stored_readings(run)


IMPACT_COLUMNS = [f.name for f in SCHEMAS["hazard_impacts"].fields]


def run_impact_ingest(spark: SparkSession, source: DataFrame, buildings: DataFrame, run: StreamRun) -> None:
    handle = store_arrivals(run, lambda batch: ingest.check_impacts(batch, buildings, arrivals_only=True))
    run_available(source.writeStream.foreachBatch(handle), run, "impact_ingest")


def stored_impacts(run: StreamRun) -> DataFrame:
    """The impact store's accepted rows."""
    return judged_arrivals(run, "hazard_impacts").where("accepted").select(*IMPACT_COLUMNS)


def impact_stream_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream reported impacts into the impact store; returns the store's content."""
    run = StreamRun.fresh(spark, "impact_ingest")
    run_impact_ingest(spark, stream_table(spark, root, "hazard_impacts", max_files_per_trigger), Tables(spark, root).buildings, run)
    return stored_impacts(run)
