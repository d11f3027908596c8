"""Null-safe joins that treat null keys as equal, consistent with ``groupBy``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in the key-hash bitmap: 4 MB regardless of key cardinality.
_BITMAP_WORDS = 2**19


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on null-safe key equality and an optional condition, keeping the left key columns.

    Unless one side is broadcast, Spark reshuffles both sides for a null-safe join, even if one was
    just grouped by the join keys. That shuffle is what allows it to split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_expr = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    if condition is not None:
        join_expr &= condition
    return left.join(right.withColumnsRenamed(aliases), join_expr, how).drop(
        *aliases.values()
    )


def sparse_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join optimized for wide rows with few matches. Key types must match on both sides.

    A broadcast bitmap of the right side's key hashes acts as a Bloom filter, letting left rows that
    cannot match bypass the shuffle. The remaining rows are joined normally, so false positives
    affect only performance. Both sides are scanned twice.
    """
    key_hash = F.xxhash64(*keys)
    word_index = key_hash.bitwiseAND(_BITMAP_WORDS - 1)
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap_df = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = left.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    candidates_df, unmatched_df = (
        probed_df.filter(predicate).drop("_word", "_bits")
        for predicate in (may_match, ~may_match)
    )
    return union_by_name(
        null_safe_join(candidates_df, right.hint("merge"), keys, "left"), unmatched_df
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right`` on the keys and optional condition."""
    return null_safe_join(left, right, keys, "left_anti", condition)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine summaries of at most one row each into a single row, with nulls for empty ones."""
    union_df = union_by_name(*summary_dfs)
    return union_df.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in union_df.columns)
    )
