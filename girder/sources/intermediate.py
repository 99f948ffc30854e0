"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girder.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and return the stored rows, so that later steps neither recompute it nor depend on an executor."""
    path = f"{checkpoint_dir(df.sparkSession)}/girder-intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored with a long in column ``name`` that no other row has and that stays the same each time it is read."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))
