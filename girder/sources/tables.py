"""Reading the stored tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from girder.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under its declared schema.

    Filters and projections applied later are pushed into the Parquet scan by
    Catalyst, so callers select only what they need.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


#: Most files that a micro-batch takes unless told otherwise.
FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream under its declared schema.

    The stream picks up everything in the data folder that is named like the
    table, be it a file or a folder of files. New files dropped next to it or
    into it arrive as new micro-batches. A backlog is taken in several
    micro-batches of bounded size.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).buildings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
