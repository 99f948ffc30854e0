"""The result store: snapshot tables and per-batch commits on a shared file system.

Parquet has no transactions, so nothing is ever written over a path being
read. Replacing a table writes a new snapshot folder; readers take the newest
complete one. Appends are grouped in numbered batches, which are partition folders
of one table, so that any number of them is one scan; a batch that already
has a complete attempt is not written again, which makes micro-batch writes
idempotent under replay. Nothing here deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from girder.session import store_dir

SUCCESS = "_SUCCESS"


class Store:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_dir(spark)).rstrip("/")

    # ------------------------------------------------------------------ file system
    def _path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def _children(self, path: str, prefix: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n for n in names if n.startswith(prefix))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------------ snapshots
    def write_snapshot(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the newest snapshot of table ``name`` and return the stored rows."""
        earlier = self._children(self.table_dir(name), "snapshot-")
        number = int(earlier[-1].split("-")[1]) + 1 if earlier else 0
        path = f"{self.table_dir(name)}/snapshot-{number:012d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def latest_snapshot(self, name: str) -> str | None:
        for child in reversed(self._children(self.table_dir(name), "snapshot-")):
            path = f"{self.table_dir(name)}/{child}"
            if self._exists(f"{path}/{SUCCESS}"):
                return path
        return None

    def read_latest(self, name: str) -> DataFrame:
        path = self.latest_snapshot(name)
        if path is None:
            raise FileNotFoundError(f"no snapshot of {name} under {self.root}")
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------------ batches
    def _batch_dir(self, name: str, batch_id: int) -> str:
        return f"{self.table_dir(name)}/commit={batch_id:012d}"

    def committed_attempt(self, name: str, batch_id: int) -> str | None:
        base = self._batch_dir(name, batch_id)
        for child in self._children(base, "attempt="):
            if self._exists(f"{base}/{child}/{SUCCESS}"):
                return f"{base}/{child}"
        return None

    def commit_batch(self, df: DataFrame, name: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
        """Append ``df`` as batch ``batch_id`` of ``name`` unless that batch is already committed.

        Returns False when the batch was committed before (a replay), True when written now.
        """
        if self.committed_attempt(name, batch_id) is not None:
            return False
        path = f"{self._batch_dir(name, batch_id)}/attempt=t{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return True

    def next_batch_id(self, name: str) -> int:
        batches = self._children(self.table_dir(name), "commit=")
        return int(batches[-1].split("=", 1)[1]) + 1 if batches else 0

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Append ``df`` to ``name`` as a new batch; returns its batch id (single writer assumed)."""
        batch_id = self.next_batch_id(name)
        self.commit_batch(df, name, batch_id, partition_by)
        return batch_id

    def batch_paths(self, name: str, below: int | None = None) -> list[str]:
        paths = []
        for child in self._children(self.table_dir(name), "commit="):
            batch_id = int(child.split("=", 1)[1])
            if below is not None and batch_id >= below:
                continue
            attempt = self.committed_attempt(name, batch_id)
            if attempt is not None:
                paths.append(attempt)
        return paths

    def read_batches(self, name: str, schema: T.StructType | str, below: int | None = None) -> DataFrame:
        """All committed batches of ``name`` (only those numbered below ``below`` if given)."""
        paths = self.batch_paths(name, below)
        if not paths:
            return self.spark.createDataFrame([], schema)
        names = T.StructType.fromDDL(schema).names if isinstance(schema, str) else schema.names
        return self.spark.read.schema(schema).option("basePath", self.table_dir(name)).parquet(*paths).select(*names)
