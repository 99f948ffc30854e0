"""Scalar column helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Measures are taken to six decimal places and summed as whole millionths
# (64-bit integers), so sums, remainders and band edges do not depend on the
# order in which partitions are combined, and the aggregation buffer stays a
# fixed-width long that hash aggregation can update in place.
EXACT = T.DecimalType(38, 6)
MICRO = 1_000_000


def exact(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)


def micro(col: Column | str) -> Column:
    """A measure in whole millionths (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(MICRO), 0).cast("long")


def exact_sum(col: Column | str) -> Column:
    """Exact sum of a measure to six decimal places, as ``decimal(38,6)``."""
    return from_micro(F.sum(micro(col)))


def from_micro(col: Column) -> Column:
    return (col.cast(T.DecimalType(38, 0)) / F.lit(MICRO)).cast(EXACT)


def half_away(col: Column | str, to: str = "long") -> Column:
    """Round half away from zero (Spark's HALF_UP) and cast to an integer type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 0).cast(to)


def remainder(col: Column, divisor: int) -> Column:
    """Remainder with the sign of the dividend (Java/SQL semantics, not pmod)."""
    return col % F.lit(divisor)


def margin_status(margin: Column, urgent_cut: int) -> Column:
    """Severity band of a damage margin: 60+ minor, 30+ moderate, ``urgent_cut``+ urgent,
    otherwise (also when unknown) immediate."""
    return (
        F.when(margin >= 60, "minor")
        .when(margin >= 30, "moderate")
        .when(margin >= urgent_cut, "urgent")
        .otherwise("immediate")
    )


def violations(rules: list[tuple[str, Column]]) -> Column:
    """Sorted, de-duplicated names of the rules whose condition is true.

    A condition that evaluates to NULL does not reject, as in SQL CHECK rules.
    The list is only put together for rows that break a rule.
    """
    broken: dict[str, Column] = {}
    for name, cond in rules:
        broken[name] = broken.get(name, F.lit(False)) | cond.eqNullSafe(True)
    names = F.array_compact(F.array(*[F.when(broken[name], F.lit(name)) for name in sorted(broken)]))
    return F.when(reduce(Column.__or__, broken.values(), F.lit(False)), names).otherwise(F.array().cast("array<string>"))


def whole_row(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """The whole row as one comparable struct."""
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])
