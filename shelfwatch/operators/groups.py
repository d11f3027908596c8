"""Skew-resistant per-key operators that avoid shuffling all rows of a key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.ranking import sort_into_slices

_NUM_SALT_BUCKETS = 2**12


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Partial aggregation shuffles at most one row per key and input partition, however frequent the
    key. Rows are packed into a struct, which prevents column pruning, so select the columns you
    need first. The benefit is that all consumers of the result within a query reuse one shuffle.
    """
    return _select_row_per_key(F.min_by, rows, keys, order, {})


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row for each key, sorted by ``order``, with any named aggregates."""
    return _select_row_per_key(F.max_by, rows, keys, order, aggregates)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to every row, as a skew-resistant alternative to a window.

    Each aggregate is ``(function, value)``, where the function can merge its own partial results:
    ``F.sum``, ``F.min`` or ``F.max``. Groups are salted by the hash of ``salt_by``, so only partial
    aggregates are combined in a single task, then joined back on key and salt. Keys must not be
    null.
    """
    salted_df = rows.withColumn(
        "_salt", F.xxhash64(salt_by).bitwiseAND(_NUM_SALT_BUCKETS - 1)
    )
    partials_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    by_keys = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_fn(name).over(by_keys) for name, (agg_fn, _) in aggregates.items()
    }
    # Small groups yield about one partial aggregate per row, so neither side suits a broadcast.
    return salted_df.join(
        partials_df.withColumns(final_aggs).hint("merge"), [*keys, "_salt"]
    ).drop("_salt")


def with_preceding_max(
    rows: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    output_col: str,
    initial_df: DataFrame,
) -> DataFrame:
    """Add ``output_col``, the per-key running max of ``value_col``, excluding the current row.

    ``order_col`` must be unique within a key. ``initial_df`` supplies a value per key that precedes
    all rows. One window runs within each sorted slice, and a second runs over the per-slice maxima.
    """
    sorted_df = sort_into_slices(rows, [key, order_col])
    slice_max_df = sorted_df.groupBy(key, "slice").agg(
        F.max(value_col).alias(value_col)
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    # Initial values have a null slice, so they sort first.
    prior_max_df = slice_max_df.unionByName(
        initial_df, allowMissingColumns=True
    ).select(
        key,
        "slice",
        F.max(value_col)
        .over(preceding.partitionBy(key).orderBy("slice"))
        .alias(output_col),
    )
    running_max = F.max(value_col).over(
        preceding.partitionBy(key, "slice").orderBy(order_col)
    )
    joined_df = sorted_df.join(prior_max_df, [key, "slice"])
    return joined_df.withColumn(output_col, F.greatest(output_col, running_max)).select(
        *rows.columns, output_col
    )


def _select_row_per_key(
    select_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_cols = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(
            select_fn(F.struct(*non_key_cols), F.struct(*order)).alias("_row"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_row.*", *aggregates)
    )
