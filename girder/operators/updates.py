"""Keyed updates and quarantine splits on whole tables.

Parquet tables cannot be updated in place, so an update builds the next
snapshot: rows whose key has an update take the new values of the updated
columns, every other row is carried over unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_updates(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """``target`` with the non-key columns of ``updates`` applied by ``key``.

    ``updates`` must hold one row per key; a repeated key raises at run time
    rather than picking one of its rows. Columns not in ``updates`` keep their
    values, and the result has ``target``'s columns and row count.
    """
    changed = [c for c in updates.columns if c not in key]
    per_key = updates.groupBy(*key).agg(
        F.count(F.lit(1)).alias("__n"), *[F.first(c).alias(f"__new_{c}") for c in changed]
    )
    checked = per_key.withColumn(
        "__n", F.when(F.col("__n") > 1, F.raise_error(F.lit("apply_updates: an update key occurs more than once"))).otherwise(F.col("__n"))
    )
    joined = target.join(checked, key, "left")
    matched = F.col("__n").isNotNull()
    out = joined
    for c in changed:
        out = out.withColumn(c, F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)))
    return out.select(*target.columns)


def quarantine(checked: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split a checked batch into (accepted, rejected) on its ``violations``.

    With ``strict`` the accepted side fails at run time as soon as any row
    is rejected, as an all-or-nothing insert would.
    """
    accepted = checked.where(F.size("violations") == 0)
    rejected = checked.where(F.size("violations") > 0)
    if strict:
        fail = F.raise_error(F.concat(F.lit("rejected row: "), F.array_join("violations", ", ")))
        accepted = (
            checked.withColumn("__ok", F.when(F.size("violations") > 0, fail).otherwise(F.lit(True)))
            .where(F.col("__ok").isNull() | F.col("__ok"))
            .drop("__ok")
        )
    return accepted, rejected


def reading_corrections(arrivals: DataFrame, key: list[str]) -> DataFrame:
    """The stored row of each key in ``first`` and the later arrival that corrects it in ``latest``, NULL if none does.

    ``arrivals`` has the valid arrivals; ``accepted`` marks the one stored for
    its key, and keys without one are left out. A row that was merely sent again
    corrects nothing, and neither do rows that differ but arrived at the same
    moment. Of what is left, the latest arrival counts. Every step combines partial
    results, so that arrivals are read once and a key's rows are never gathered.
    """
    columns = [c for c in arrivals.columns if c != "accepted"]
    content, row = [c for c in columns if c != "received_at"], F.struct(*columns)
    # A content counts when it first arrived, be it in the stored row or later.
    contents = arrivals.groupBy(*content).agg(F.min("received_at").alias("received_at"), F.max(F.when(F.col("accepted"), row)).alias("first"))
    moments = contents.groupBy(*key, "received_at").agg(F.min(row).alias("row"), F.count(F.lit(1)).alias("n"), F.max("first").alias("first"))
    settled = moments.groupBy(*key).agg(F.max("first").alias("first"), F.max_by("row", F.when(F.col("n") == 1, F.col("received_at"))).alias("latest"))
    corrected = F.col("latest.received_at") > F.col("first.received_at")
    return settled.where("first IS NOT NULL").withColumn("latest", F.when(corrected, F.col("latest")))
