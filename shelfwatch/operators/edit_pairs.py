"""Similarity self-join that finds all text pairs within edit distance 2 without a cross join.

Two such texts share a variant obtained by deleting at most two characters from each. Enumerating
all deletion variants would produce hundreds of rows per text, so they are generated one segment at
a time and bucketed by prefix. Singleton buckets are dropped, small buckets are compared pairwise,
and only oversized buckets are split further by the next segment. The result is exact: candidates
are never capped or skipped, and each pair is verified on the full texts.

Joins on variants are forced to sort-merge. Spark estimates the variants to be as small as their
stored source texts, and would otherwise broadcast dozens of rows per text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.joins import null_safe_join, union_by_name
from shelfwatch.storage.scratch import stage

MAX_EDITS = 2

# Number of characters added to each variant's prefix per iteration.
_SEGMENT_LENGTH = 8


def find_pairs_within_two_edits(
    df: DataFrame, block_col: str, text_col: str, max_bucket_size: int = 128
) -> DataFrame:
    """Find pairs of distinct texts with the same blocking key and Levenshtein distance 1 or 2.

    Returns ``block``, ``text_a`` and ``text_b``, where ``text_a < text_b``. Buckets with more than
    ``max_bucket_size`` rows are split before comparison, which affects only performance.
    """
    pending_df = df.selectExpr(
        f"`{block_col}` AS block",
        f"`{text_col}` AS text",
        f"xxhash64(`{block_col}`) AS bucket",
        f"`{text_col}` AS rest",
        f"{MAX_EDITS} AS deletions_left",
    )
    candidate_dfs = []
    while True:
        bucketed_df = _find_candidate_buckets(
            _extend_deletion_variants(pending_df), max_bucket_size
        )
        candidate_dfs.append(
            bucketed_df.filter("NOT is_crowded").select("bucket", "block", "text")
        )
        oversized_df = bucketed_df.filter("is_crowded")
        if oversized_df.isEmpty():
            break
        pending_df = _skip_common_prefix(oversized_df)

    candidates_df = union_by_name(*candidate_dfs)
    return (
        candidates_df.withColumnRenamed("text", "text_a")
        .join(
            candidates_df.withColumnRenamed("text", "text_b").hint("merge"),
            ["bucket", "block"],
        )
        .filter(f"text_a < text_b AND levenshtein(text_a, text_b, {MAX_EDITS}) >= 0")
        .select("block", "text_a", "text_b")
        .distinct()
    )


def _extend_deletion_variants(df: DataFrame) -> DataFrame:
    """Extend each variant with every next segment that its remaining deletions allow.

    ``cut_1`` and ``cut_2`` each delete the source character preceding that offset in the segment.
    An offset equal to the segment length means no deletion.
    """
    return (
        df.selectExpr(
            "*",
            f"explode(sequence(if(deletions_left > 0, 0, {_SEGMENT_LENGTH}), {_SEGMENT_LENGTH})) AS cut_1",
        )
        .selectExpr(
            "*",
            f"explode(sequence(if(deletions_left > 1, cut_1, {_SEGMENT_LENGTH}), {_SEGMENT_LENGTH})) AS cut_2",
        )
        .selectExpr(
            "*",
            f"int(cut_1 < {_SEGMENT_LENGTH}) + int(cut_2 < {_SEGMENT_LENGTH}) AS cuts",
            f"""substr(rest, 1, cut_1)
                || substr(rest, cut_1 + 2, cut_2 - cut_1)
                || substr(rest, cut_2 + 3, {_SEGMENT_LENGTH} - cut_2) AS stride""",
        )
        .selectExpr(
            "block",
            "text",
            "xxhash64(bucket, stride) AS bucket",
            f"substr(rest, {_SEGMENT_LENGTH} + cuts + 1) AS rest",
            "deletions_left - cuts AS deletions_left",
            f"length(stride) < {_SEGMENT_LENGTH} AS is_complete",
        )
    )


def _find_candidate_buckets(variants_df: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the texts in multi-row buckets, flagging oversized buckets as ``is_crowded``.

    Complete variants cannot be split further, so they are never flagged.
    """
    sizes_df = stage(
        variants_df.groupBy("bucket").count().filter("count > 1"), "bucket-sizes"
    )
    needs_split = F.expr(f"count > {max_bucket_size:d} AND NOT is_complete").alias(
        "is_crowded"
    )
    # Deduplicate texts within a bucket. The variant with the fewest deletions subsumes the others.
    bucketed_df = (
        null_safe_join(variants_df, sizes_df.hint("merge"), ["bucket"], "inner")
        .groupBy("bucket", "block", "text", needs_split)
        .agg(
            F.expr("max(deletions_left) AS deletions_left"),
            F.expr("right(text, max(length(rest))) AS rest"),
        )
    )
    return stage(bucketed_df, "shared-buckets")


def _skip_common_prefix(df: DataFrame) -> DataFrame:
    """Strip each bucket's longest common prefix from ``rest``, since it needs no edits."""
    min_max_df = df.groupBy("bucket").agg(
        F.expr("split(min(rest), '') AS lowest"),
        F.expr("split(max(rest), '') AS highest"),
    )
    prefixes_df = min_max_df.selectExpr(
        "bucket",
        """array_position(
               array_append(zip_with(lowest, highest, (low, high) -> low <=> high), false), false
           ) AS first_difference""",
    )
    return df.join(stage(prefixes_df, "common-starts"), "bucket").withColumn(
        "rest", F.expr("substr(rest, first_difference)")
    )
