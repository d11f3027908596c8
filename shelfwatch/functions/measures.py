"""Column expressions for mart flags, ranks and rates. Rounding is half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.rules import RECALL_CLASSES


def as_flag(condition: Column) -> Column:
    """Convert a condition to a 1/0 flag that can be summed in SQL. Null maps to 0."""
    return F.when(condition, 1).otherwise(0)


def class_rank(classification: Column) -> Column:
    """Map a classification to a rank from 1 (most severe) to 3, or null without an exact match."""
    rank = F.when(classification == RECALL_CLASSES[0], 1)
    for position, name in enumerate(RECALL_CLASSES[1:], start=2):
        rank = rank.when(classification == name, position)
    return rank


def mean_days(sum_col: str, count_col: str) -> Column:
    """Compute a mean from sum and count columns, to one decimal; null if the count is zero."""
    return F.round(F.try_divide(sum_col, count_col), 1)


def per_million(count_col: str) -> Column:
    """Compute a rate per million residents, to three decimals; null if ``pop_k`` is zero or null."""
    return F.round(F.try_divide(F.col(count_col) * 1000.0, "pop_k"), 3)
