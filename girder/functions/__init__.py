"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from girder.functions.expressions import (
    EXACT,
    MICRO,
    exact,
    exact_sum,
    from_micro,
    micro,
    half_away,
    margin_status,
    remainder,
    violations,
    whole_row,
)
from girder.functions.ranking import rank_by

__all__ = [
    "EXACT",
    "MICRO",
    "exact",
    "exact_sum",
    "from_micro",
    "micro",
    "half_away",
    "margin_status",
    "rank_by",
    "remainder",
    "violations",
    "whole_row",
]
