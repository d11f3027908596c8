"""Global row numbering without a single-partition sort of the whole table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.planning import collection_literal, position_in_partition
from shelfwatch.storage.scratch import checkpoint


def sort_into_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add each row's partition ID (``slice``) and 0-based ``slice_position``.

    Slices are similarly sized range partitions, so a skewed leading key can span several of them.
    Range boundaries are sampled, so the result is checkpointed to keep them consistent across
    consumers and task retries.
    """
    position_cols = {
        "slice": F.spark_partition_id(),
        "slice_position": position_in_partition(),
    }
    return checkpoint(df.orderBy(*order).withColumns(position_cols))


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a bigint column with the 1-based global row number, sorted by ``order``."""
    sorted_df = sort_into_slices(df, order)
    # Collects only one count per shuffle partition, regardless of table size.
    slice_sizes = dict(sorted_df.groupBy("slice").count().collect())
    preceding_sizes = (
        slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))
    )
    offsets = collection_literal(
        list(accumulate(preceding_sizes, initial=1)), "array<bigint>"
    )
    row_number = F.get(offsets, "slice") + F.col("slice_position")
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based int rank as the first column.

    Each partition keeps only its local top ``n``, and the window runs on just the final rows.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias(output_col), "*")
