"""Find runs of consecutive equal values (gaps and islands) for keys too large for one window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.ranking import sort_into_slices


def find_consecutive_runs(
    df: DataFrame, key: str, order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with equal ``value_cols`` (null-safe).

    The output has the key, the value columns, a 1-based ``run_no``, ``run_rows``, ``run_start`` and
    ``run_end``. The last two hold the leading ``order`` column from the first row of this run and
    of the next run. ``order`` must be unique within a key, and the key must not be null.

    Runs are detected within each slice (range partition) of the sorted table. Only a slice's first
    and last keys can span slices, so their partial runs are merged using a small boundary table.
    """
    sorted_df = sort_into_slices(
        df.select(key, *order, F.struct(*value_cols).alias("value")), [key, *order]
    ).select(
        key, "slice", "slice_position", "value", F.col(order[0]).alias("run_start")
    )

    partial_runs_df = _find_runs_within_slices(sorted_df, key)
    boundaries_df = F.broadcast(_summarize_slice_boundaries(sorted_df, key))
    renumbered_df = partial_runs_df.join(
        boundaries_df, [key, "slice"], "left"
    ).selectExpr(
        key,
        "value.*",
        "slice",
        "run_no + coalesce(runs_before, 0) AS run_no",
        "run_rows",
        "run_start",
        "coalesce(run_end, next_slice_start) AS run_end",
    )
    return renumbered_df.groupBy(key, *value_cols, "run_no").agg(
        F.expr("sum(run_rows) AS run_rows"),
        F.expr("min(run_start) AS run_start"),
        F.expr("max_by(run_end, slice) AS run_end"),
    )


def _find_runs_within_slices(sorted_df: DataFrame, key: str) -> DataFrame:
    by_slice = Window.partitionBy(key, "slice").orderBy("slice_position")
    full_frame = by_slice.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts_df = sorted_df.withColumns(
        {
            "previous_value": F.lag("value").over(by_slice),
            "end_position": F.max("slice_position").over(full_frame) + 1,
        }
    ).filter("previous_value IS DISTINCT FROM value")
    next_position = F.coalesce(F.lead("slice_position").over(by_slice), "end_position")
    return run_starts_df.withColumns(
        {
            "run_no": F.row_number().over(by_slice),
            "run_rows": next_position - F.col("slice_position"),
            "run_end": F.lead("run_start").over(by_slice),
        }
    )


def _summarize_slice_boundaries(sorted_df: DataFrame, key: str) -> DataFrame:
    """Return merge metadata for the first and last key of each slice (at most two rows per slice).

    ``runs_before`` counts the key's runs that end in earlier slices, and ``next_slice_start`` is
    the key's first ``run_start`` in its next slice.
    """
    boundary_keys_df = sorted_df.groupBy("slice").agg(
        F.explode(F.array(F.min(key), F.max(key))).alias(key)
    )
    boundary_rows_df = sorted_df.join(
        F.broadcast(boundary_keys_df), [key, "slice"], "left_semi"
    )
    summaries_df = (
        _find_runs_within_slices(boundary_rows_df, key)
        .groupBy(key, "slice")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("min(run_start) AS slice_start"),
            F.expr("min_by(value, run_no) AS opening"),
            F.expr("max_by(value, run_no) AS closing"),
        )
    )
    by_key = Window.partitionBy(key).orderBy("slice")
    continues_run = (
        F.lag("closing").over(by_key).eqNullSafe(F.col("opening")).cast("int")
    )
    return summaries_df.withColumn("new_runs", F.col("runs") - continues_run).select(
        key,
        "slice",
        (F.sum("new_runs").over(by_key) - F.col("runs")).alias("runs_before"),
        F.lead("slice_start").over(by_key).alias("next_slice_start"),
    )
