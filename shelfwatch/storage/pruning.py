"""Build pushdown predicates that skip Parquet files and pages that cannot match a batch's keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parquet stores min/max statistics per page, so a key lookup in a sorted table reads one page.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}

_MAX_LISTED_KEYS = 200


def build_key_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate that matches every row of ``keys_df``.

    Uses equality checks for small key sets, and a min/max range per column otherwise. Supports
    string, integer and boolean columns.
    """
    key_rows = keys_df.take(_MAX_LISTED_KEYS + 1)
    if len(key_rows) <= _MAX_LISTED_KEYS:
        # Use OR because Parquet would prune pages only by the min and max of a long IN list.
        predicates = (
            " OR ".join(
                {f"`{name}` <=> {_to_sql_literal(row[name])}" for row in key_rows}
            )
            or "false"
            for name in keys_df.columns
        )
    else:
        range_stats = keys_df.agg(*map(_column_range_stats, keys_df.columns)).first()
        predicates = (
            f"`{name}` >= {_to_sql_literal(min_value)} AND `{name}` <= {_to_sql_literal(max_value)}"
            f" OR `{name}` IS NULL AND {has_null}"
            for name, (min_value, max_value, has_null) in zip(
                keys_df.columns, range_stats
            )
        )
    return F.expr(" AND ".join(f"({predicate})" for predicate in predicates))


def _column_range_stats(name: str) -> Column:
    return F.struct(F.min(name), F.max(name), F.bool_or(F.isnull(name)))


def _to_sql_literal(value: str | int | None) -> str:
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS string)"
    return "NULL" if value is None else str(value)
