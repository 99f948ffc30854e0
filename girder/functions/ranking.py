"""Ranking over a global order without funnelling every row into one task.

``Window.orderBy`` without ``partitionBy`` moves all rows to a single
partition. Here the input is stored, so that it is computed once, and equal
rows are counted first, so that a tie of any size is one row. These counts are sorted into ranges and stored together with the number
of their range; each range then adds up its own counts and starts from the
total of the ranges before it. Storing them fixes the ranges: computed twice,
they could be cut at different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from girder.sources.intermediate import stored


def rank_by(
    df: DataFrame,
    order: list[str],
    out: str = "rank",
    dense: bool = False,
    within: list[str] | None = None,
) -> DataFrame:
    """Add ``out`` = SQL rank() (or dense_rank()) over ``order``, optionally per ``within`` group.

    ``order`` names columns, smallest value first and NULL before all; a
    leading minus puts the largest value first and NULL last.
    """
    df = stored(df)
    groups, names = list(within or []), [c.removeprefix("-") for c in order]
    keys = [*groups, *names]
    sort = [F.col(c[1:]).desc() if c.startswith("-") else F.col(c).asc() for c in order]
    step = F.lit(1) if dense else F.count(F.lit(1))
    counts = df.groupBy(*keys).agg((F.max(step) if dense else step).cast("long").alias("__n"))
    ranged = stored(counts.repartitionByRange(*groups, *sort).withColumn("__range", F.spark_partition_id()))

    totals = ranged.groupBy(*groups, "__range").agg(F.sum("__n").alias("__total"))
    earlier = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    before = Window.partitionBy(*groups, "__range").orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    placed = _join_null_safe(local, offsets, [*groups, "__range"]).withColumn(out, F.col("__before") + F.col("__offset") + 1)
    return _join_null_safe(df.drop(out), placed.select(*keys, out), keys)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which NULL keys are equal; ``right`` only adds its other columns."""
    renamed = right.withColumnsRenamed({k: f"__k_{k}" for k in keys})
    matches = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys]
    return left.join(renamed, matches).drop(*[f"__k_{k}" for k in keys])
