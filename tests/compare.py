"""Row-set comparison between a Spark result and reference rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_rows, expected_rows, columns=None, context=""):
    actual = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        if not (len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e))):
            raise AssertionError(f"{context}: row {i} differs\n  got      {a}\n  expected {e}\n  columns  {columns}")


def compare_with_sql(df, con, sql, context=""):
    rel = con.execute(sql)
    expected_cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert df.columns == expected_cols, f"{context}: columns {df.columns} != {expected_cols}"
    assert_same_rows(df.collect(), expected, df.columns, context)
