"""Data quality metrics for a load, and the quality gates evaluated against them.

Failed gates are reported and never raise. The caller decides whether to use a failed load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.states import is_unparsed
from shelfwatch.layers import silver
from shelfwatch.operators.joins import combine_summaries
from shelfwatch.rules import QUALITY_GATES, QualityGate

# Recall columns required by snapshot().
SNAPSHOT_INPUTS = (
    "initiated_year",
    "days_to_report",
    "is_stale_ongoing",
    "is_class_i",
    *silver.REACH_INPUTS,
)


def quality_aggregates() -> list[Column]:
    """Return the aggregates that compute quality counts over cleaned reports or recalls."""
    return [
        F.expr("count(*) AS recalls"),
        F.expr("count_if(initiated_year IS NULL) AS missing_init_date"),
        F.expr("count_if(days_to_report IS NULL) AS missing_report_lag"),
        F.expr("count_if(is_stale_ongoing = 1) AS stale_ongoing"),
        F.expr("count_if(is_nationwide = 1) AS nationwide"),
        F.expr("count_if(is_class_i = 1) AS class_i"),
        F.count_if(is_unparsed()).alias("unparsed_exposure"),
    ]


def snapshot(recalls_df: DataFrame, firms_df: DataFrame) -> DataFrame:
    """Return one row of silver-layer metrics. Empty input yields zero counts and a null mean."""
    firm_metrics_df = firms_df.selectExpr(
        "count(*) AS distinct_firms", "avg(n_name_variants) AS avg_name_variants"
    )
    return combine_summaries(
        recalls_df.agg(*quality_aggregates()), firm_metrics_df
    ).select(
        "recalls",
        "missing_init_date",
        "missing_report_lag",
        "stale_ongoing",
        "nationwide",
        "class_i",
        "distinct_firms",
        "unparsed_exposure",
        "avg_name_variants",
    )


def gate_value(gate: QualityGate) -> Column:
    """Compute a gate's unrounded metric from the snapshot columns."""
    if gate.is_percentage:
        return F.expr(f"100.0D * `{gate.measure}` / greatest(recalls, 1)")
    return F.expr(f"CAST(`{gate.measure}` AS double)")


def gate_passed(gate: QualityGate) -> Column:
    """Check whether a gate's metric meets its threshold. A null metric fails."""
    value = gate_value(gate)
    passed = (
        value <= gate.threshold if gate.comparator == "<=" else value >= gate.threshold
    )
    return F.coalesce(passed, F.lit(False))


def evaluate_gates(
    snapshot_df: DataFrame, gates: Sequence[QualityGate] = QUALITY_GATES
) -> DataFrame:
    """Return one row per gate, in input order, each with the overall ``quality_passed`` flag."""
    results = (
        F.named_struct(
            F.lit("name"),
            F.lit(gate.name),
            F.lit("value"),
            gate_value(gate),
            F.lit("threshold"),
            F.lit(float(gate.threshold)),
            F.lit("comparator"),
            F.lit(gate.comparator),
            F.lit("passed"),
            gate_passed(gate),
            F.lit("note"),
            F.lit(gate.note),
        )
        for gate in gates
    )
    return (
        snapshot_df.select(F.array(*results).alias("results"))
        .selectExpr("inline(results)", "array_min(results.passed) AS quality_passed")
        .selectExpr(
            "name",
            "value",
            "threshold",
            "comparator",
            "passed",
            "if(passed, 'PASS', 'FAIL') AS verdict",
            "quality_passed",
            "note",
        )
    )


def verdict(gate_results_df: DataFrame) -> DataFrame:
    """Return one row with ``quality_passed``, which is true if all evaluated gates passed."""
    return gate_results_df.selectExpr("bool_and(passed) AS quality_passed")
