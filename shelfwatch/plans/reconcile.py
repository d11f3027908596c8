"""Reconcile counts across the warehouse layers and against the raw reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.layers import gold
from shelfwatch.operators.joins import combine_summaries
from shelfwatch.schemas import (
    BRONZE,
    DIM_STATE,
    FIRM_SCORECARD,
    HAZARD_MONTH,
    SILVER_EXPOSURE,
    SILVER_FIRM,
    SILVER_RECALL,
    STATE_YEAR,
)
from shelfwatch.storage.warehouse import Warehouse

# Maps each check name to its (upstream, downstream) measures.
_CHECKS = {
    "raw_to_bronze": ("raw_rows", "bronze_rows"),
    "bronze_to_silver": ("bronze_numbers", "recalls"),
    "recalls_to_firms": ("recall_firms", "firms"),
    "recalls_to_scorecard": ("dated_recalls", "scorecard_recalls"),
    "recalls_to_hazards": ("dated_recalls", "hazard_recalls"),
    "exposures_to_states": ("placed_exposures", "state_exposures"),
}


def reconcile(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Return one row per check with both counts and whether they match. Mismatches do not raise.

    Each count is computed independently from its own table. In particular, exposures are counted
    in the bridge table, which is not an input to the state mart.
    """
    read = warehouse.snapshot().read
    exposure_counts = (
        read(SILVER_EXPOSURE)
        .join(read(DIM_STATE), "state", "left_semi")
        .groupBy("recall_number")
        .count()
        .join(
            gold.filter_dated_recalls(read(SILVER_RECALL)), "recall_number", "left_semi"
        )
    )
    measures = combine_summaries(
        reports.selectExpr("count(*) AS raw_rows"),
        read(BRONZE).selectExpr(
            "count(*) AS bronze_rows",
            """count(DISTINCT recall_number)
               + least(count_if(recall_number IS NULL), 1) AS bronze_numbers""",
        ),
        read(SILVER_RECALL).selectExpr(
            "count(*) AS recalls",
            "count(DISTINCT firm_key) AS recall_firms",
            "count(initiated_on) AS dated_recalls",
        ),
        read(SILVER_FIRM).selectExpr("count(*) AS firms"),
        read(FIRM_SCORECARD).selectExpr("sum(recalls) AS scorecard_recalls"),
        read(HAZARD_MONTH).selectExpr("sum(recalls) AS hazard_recalls"),
        exposure_counts.selectExpr("sum(count) AS placed_exposures"),
        read(STATE_YEAR).selectExpr("sum(recall_exposures) AS state_exposures"),
    )
    stack_args = ", ".join(
        f"'{name}', {upstream}, {downstream}"
        for name, (upstream, downstream) in _CHECKS.items()
    )
    return (
        measures.fillna(0)
        .selectExpr(
            f"stack({len(_CHECKS)}, {stack_args}) AS (check_name, upstream, downstream)"
        )
        .withColumn("balanced", F.expr("upstream = downstream"))
    )
