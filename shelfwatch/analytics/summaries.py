"""Dashboard aggregates: an exact cube and approximate metrics from small, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.layers import gold, silver
from shelfwatch.layers.cleaning import clean_reports
from shelfwatch.operators.joins import union_by_name
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.schemas import Table

CUBE_DIMENSIONS = ("initiated_year", "hazard_tag", "class_rank", "is_nationwide")

STATE_FIRM_SKETCHES = Table(
    "state_firm_sketches",
    {
        "state": "string",
        "initiated_year": "int",
        "exposures": "bigint",
        "firm_sketch": "binary",
    },
)

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_SKETCH_BITS = 14

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_MERGE_GROUPS = 1024


def cube(recalls: DataFrame) -> DataFrame:
    """Aggregate recalls over every combination of year, hazard, class and nationwide flag.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, from 8 (year) down to 1.
    Recalls are pre-aggregated by firm and dimensions because the cube expands each row 16 times.
    """
    firm_totals = recalls.groupBy(*CUBE_DIMENSIONS, "firm_key").agg(
        F.expr("count(*) AS recalls"),
        F.expr("sum(is_stale_ongoing) AS stale_ongoing"),
        F.expr("sum(days_to_report) AS lag_days"),
        F.expr("count(days_to_report) AS lags"),
    )
    totals = firm_totals.cube(*CUBE_DIMENSIONS).agg(
        F.expr("int(grouping_id()) AS rolled_up"),
        F.expr("sum(recalls) AS recalls"),
        F.expr("count(DISTINCT firm_key) AS firms"),
        F.expr("sum(stale_ongoing) AS stale_ongoing"),
        F.expr("try_divide(sum(lag_days), sum(lags)) AS avg_days_to_report"),
    )
    return totals.select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "recalls",
        "firms",
        "stale_ongoing",
        "avg_days_to_report",
    )


def build_state_firm_sketches(recalls: DataFrame) -> DataFrame:
    """Build exact exposure counts and a HyperLogLog sketch of firms per state and year."""
    sketches = (
        silver.explode_listed_states(gold.filter_dated_recalls(recalls))
        .groupBy(*gold.STATE_YEAR_KEYS)
        .agg(
            F.expr("count(*) AS exposures"),
            F.hll_sketch_agg("firm_key", _SKETCH_BITS).alias("firm_sketch"),
        )
    )
    return _merge_sketches(silver.expand_nationwide(sketches), *gold.STATE_YEAR_KEYS)


def estimate_state_firm_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct firms per state and year, plus an all-years rollup with a null year."""
    return union_by_name(sketches, _merge_sketches(sketches, "state")).selectExpr(
        "state",
        "initiated_year",
        "exposures",
        "hll_sketch_estimate(firm_sketch) AS approx_firms",
    )


def compute_lag_quantiles(recalls: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p50/p90/p99 of both lag metrics per hazard and year."""
    group_keys = ["hazard_tag", "initiated_year"]
    lag_stats = (
        gold.filter_dated_recalls(recalls)
        .unpivot(group_keys, ["days_to_report", "days_to_classify"], "lag_name", "days")
        .filter("days IS NOT NULL")
        .groupBy(*group_keys, "lag_name")
        .agg(
            F.expr("count(*) AS measured"),
            F.expr("min(days) AS min_days"),
            F.expr("max(days) AS max_days"),
            F.percentile_approx("days", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    return lag_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_days",
        "quantiles[1] AS p90_days",
        "quantiles[2] AS p99_days",
    )


def find_heavy_hitter_firms(
    reports: DataFrame, min_share: float = 0.005, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find firms with more than ``min_share`` of the raw reports, in one pass and fixed memory.

    Firms below half that share are never returned. A frequent-items sketch with m counters has an
    error of at most 3.5/m of the row count; m is sized to keep that under ``min_share / 4``.
    """
    num_counters = 2 ** math.ceil(math.log2(16 / min_share))
    # Merge in two stages so that no single task has to merge a sketch from every partition.
    sketches = (
        clean_reports(reports, rules)
        .select(
            "firm_key", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(firm_key, {num_counters}) AS sketch"),
            F.expr("count(*) AS reports"),
        )
    )
    # Without a grouping key, an empty partition would emit an untyped sketch, which Spark rejects.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.expr("sum(reports) AS total_reports"),
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    return merged.selectExpr(
        f"inline({top_k_expr}) AS (firm_key, approx_reports)", "total_reports"
    ).filter(F.col("approx_reports") >= F.col("total_reports") * 0.75 * min_share)


def _merge_sketches(sketches: DataFrame, *group_keys: str) -> DataFrame:
    return sketches.groupBy(*group_keys).agg(
        F.expr("sum(exposures) AS exposures"),
        F.expr("hll_union_agg(firm_sketch) AS firm_sketch"),
    )
