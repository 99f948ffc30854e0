"""Columns computed from texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Rows of long texts that a worker gets at once.
ROWS_AT_ONCE = 1000


def in_text_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to workers in batches small enough for whole documents.

    Its usual batches of 10,000 rows are meant for rows of numbers. The setting
    holds for the session; a smaller one stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    if not 0 < now <= ROWS_AT_ONCE:
        spark.conf.set(setting, str(ROWS_AT_ONCE))


def with_computed(df: DataFrame, source: str, compute: Callable[[pa.Array], dict[str, pa.Array]], added: str) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from column ``source``.

    An existing column of the same name is replaced. No row moves.
    """
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch({f.name: b[f.name] for f in kept} | compute(b[source]))

    return df.mapInArrow(run, T.StructType([*kept, *new]))
