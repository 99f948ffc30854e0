"""Building blocks of the data-quality rules.

Rules never stop at the first failure: each row gets the sorted list of every
rule it breaks. A rule whose condition evaluates to NULL does not reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from girder.functions import whole_row


def key_text(columns: list[str]) -> Column:
    """Key values cast to text and joined with '|'; NULL becomes an empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def with_match_flag(df: DataFrame, parent: DataFrame, left: list[str], right: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: some ``parent`` row has ``right`` equal to this row's ``left``.

    The parent side is reduced to its distinct keys first, so the join never
    multiplies rows. NULL keys never match.
    """
    keys = parent.select(*[F.col(r).alias(f"__k{i}") for i, r in enumerate(right)]).distinct().withColumn(flag, F.lit(True))
    cond = [df[left_col] == keys[f"__k{i}"] for i, left_col in enumerate(left)]
    joined = df.join(keys, cond, "left").drop(*[f"__k{i}" for i in range(len(right))])
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def with_rare_miss_flag(df: DataFrame, source: DataFrame, parent: DataFrame, columns: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag`` as ``with_match_flag`` does, for large tables with many rows per parent.

    The distinct keys of ``source``, from which ``df`` was made, are looked up first. Whole rows only meet the few keys without a parent.
    """
    missing = source.select(*columns).distinct().join(parent.select(*columns).distinct(), columns, "left_anti")
    missing = missing.select(*[F.col(c).alias(f"__m_{c}") for c in columns], F.lit(True).alias("__missed"))
    joined = df.join(missing, [F.col(c).eqNullSafe(F.col(f"__m_{c}")) for c in columns], "left")
    return joined.select(*df.columns, F.col("__missed").isNull().alias(flag))


def repeated_key_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """The rows of ``df`` whose key more than one row has.

    Keys are counted first, and the repeated ones are looked up in a hash table, so that whole rows are never sorted.
    """
    repeated = df.groupBy(*[F.col(k).alias(f"__k_{k}") for k in key]).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return df.join(repeated.hint("shuffle_hash"), [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in key], "left_semi")


def with_conflicting_key(df: DataFrame, key: list[str], flag: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Add ``flag``: another row shares ``key`` but differs in some column.

    A key holds more than one distinct row exactly when its smallest and
    largest whole rows differ, which one partially-aggregated pass over the rows
    with repeated keys decides even for very hot keys.
    """
    row = whole_row(df, exclude)
    spread = repeated_key_rows(df, key).groupBy(*[F.col(k).alias(f"__k_{k}") for k in key]).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    differing = spread.where(~F.col("__lo").eqNullSafe(F.col("__hi"))).drop("__lo", "__hi").withColumn(flag, F.lit(True))
    joined = df.join(differing, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in key], "left")
    return joined.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def with_later_arrival(df: DataFrame, key: list[str], arrived: str, flag: str, exclude: tuple[str, ...] = (), shared: str | None = None) -> DataFrame:
    """Add ``flag``: the row is not the one first arrival kept for its key; and ``shared``, if named: other rows have its key too.

    Rows are judged in ``arrived`` order (unknown times last). The earliest row
    of a key is kept; if several rows tie on the earliest time they are kept as
    one when identical (``exclude`` aside) and all rejected otherwise.

    Among the rows with repeated keys, one partial aggregation per key finds the
    earliest row, and the smallest and largest of the rows tied with it. No
    key's rows are gathered, so a key or a group of exact copies holding a large
    share of all rows stays spread out. The row id picks one of identical ties;
    it is the same on recomputation because it depends only on the input splits.
    """
    rows = df.withColumn("__row_id", F.monotonically_increasing_id())
    time, whole = F.col(arrived), whole_row(df, exclude)
    # Grows as the time falls, so that the largest struct is one of the earliest rows too.
    before = -F.unix_micros(time)
    repeated = repeated_key_rows(rows, key).groupBy(*[F.col(k).alias(f"__k_{k}") for k in key]).agg(
        F.min(F.struct(time.isNull(), time, "__row_id")).getField("__row_id").alias("__kept"),
        F.min(F.struct(time.isNull(), time, whole.alias("row"))).getField("row").alias("__lo"),
        F.max(F.struct(time.isNotNull(), before, whole.alias("row"))).getField("row").alias("__hi"),
    )
    settled = repeated.select(*[f"__k_{k}" for k in key], "__kept", (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("__conflict"))
    judged = rows.join(settled.hint("shuffle_hash"), [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in key], "left")
    later = F.coalesce((F.col("__row_id") != F.col("__kept")) | F.col("__conflict"), F.lit(False))
    others = [F.col("__kept").isNotNull().alias(shared)] if shared else []
    return judged.select(*df.columns, later.alias(flag), *others)


def any_null(columns: list[str]) -> Column:
    if not columns:
        return F.lit(False)
    return F.greatest(*[F.col(c).isNull() for c in columns]) if len(columns) > 1 else F.col(columns[0]).isNull()


def too_long(columns: dict[str, int]) -> Column:
    checks = [F.length(F.col(c)) > F.lit(width) for c, width in columns.items()]
    if not checks:
        return F.lit(False)
    return F.coalesce(F.greatest(*checks), F.lit(False)) if len(checks) > 1 else F.coalesce(checks[0], F.lit(False))
