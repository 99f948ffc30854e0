"""Running a stream to completion and locating its checkpoint and outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from girder.session import new_run_id, store_dir
from girder.sources.store import Store


@dataclass
class StreamRun:
    """Folder of one stream deployment: its checkpoint and its output tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamRun:
        return cls(spark, f"{store_dir(spark)}/streams/{name}/run-{new_run_id()}")

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def store(self) -> Store:
        return Store(self.spark, f"{self.folder}/tables")

    def output_path(self, name: str) -> str:
        return f"{self.folder}/tables/{name}"


def run_available(writer: DataStreamWriter, run: StreamRun, name: str) -> None:
    """Process everything available now, in as many micro-batches as the source yields, then stop."""
    query = writer.option("checkpointLocation", run.checkpoint).queryName(f"{name}_{run.folder.rsplit('-', 1)[-1]}")
    handle = query.trigger(availableNow=True).start()
    handle.awaitTermination()
    failure = handle.exception()
    if failure is not None:
        raise RuntimeError(f"stream {name} failed: {failure}")
