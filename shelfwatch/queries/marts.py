"""Queries for the gold marts, data quality checks and briefing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.layers import briefing, gold, quality, silver
from shelfwatch.queries.inputs import (
    SCORECARD_INPUTS,
    Inputs,
    build_hazard_mart,
    build_firm_mart,
    create_scratch_warehouse,
    build_state_mart,
)
from shelfwatch.schemas import FIRM_SCORECARD, HAZARD_MONTH, STATE_YEAR


def gold_firm_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the firm mart: volume, severity, reporting lag, trend and risk flag per firm and year."""
    return create_scratch_warehouse(spark).replace(
        FIRM_SCORECARD, Inputs(spark, folder).scorecard()
    )


def gold_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Build the state mart: exposures per state and year, with rates per million residents."""
    return create_scratch_warehouse(spark).replace(
        STATE_YEAR, Inputs(spark, folder).state_mart()
    )


def gold_hazard_month(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hazard mart: monthly recall counts, classification lag and running Class I total."""
    return create_scratch_warehouse(spark).replace(
        HAZARD_MONTH, Inputs(spark, folder).hazard_mart()
    )


def compact_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build narrow versions of the three marts and union them into one table."""
    inputs = Inputs(spark, folder)
    recalls = inputs.recalls(*silver.FIRM_INPUTS, *gold.MART_INPUTS)
    marts = gold.build_compact_marts(
        build_firm_mart(recalls),
        build_state_mart(recalls, inputs.populations()),
        build_hazard_mart(recalls),
    )
    return gold.union_marts(marts)


def firm_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return each firm's latest scorecard row, ranked from highest to lowest risk."""
    return briefing.watchlist(Inputs(spark, folder).scorecard())


def top_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 12 firms on the watchlist."""
    return briefing.get_top_firms(Inputs(spark, folder).scorecard())


def top_state_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 states with the most Class I exposures per capita in the latest year."""
    return briefing.get_top_burden_states(Inputs(spark, folder).state_mart())


def top_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top six hazards by recall count, excluding undated recalls."""
    return briefing.get_top_hazards(Inputs(spark, folder).hazard_mart())


def hazard_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly recall time series for the six most frequent hazards."""
    return briefing.get_top_hazard_series(Inputs(spark, folder).hazard_mart())


def top_classify_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 hazards with the longest lag from report to classification."""
    return briefing.get_slowest_classified_hazards(Inputs(spark, folder).hazard_mart())


def quality_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of data quality metrics for the silver layer."""
    recalls = Inputs(spark, folder).recalls(
        *quality.SNAPSHOT_INPUTS, *silver.FIRM_INPUTS
    )
    return quality.snapshot(recalls, silver.build_firm_dimension(recalls))


def quality_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a load's five quality gates and its overall pass/fail result."""
    return quality.evaluate_gates(quality_snapshot(spark, folder))


def headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row with totals, the top watchlist firm and the highest-burden state."""
    inputs = Inputs(spark, folder)
    recalls = inputs.recalls(
        *quality.SNAPSHOT_INPUTS, *SCORECARD_INPUTS, *gold.STATE_YEAR_INPUTS
    )
    return briefing.build_headline(
        quality.snapshot(recalls, silver.build_firm_dimension(recalls)),
        build_firm_mart(recalls),
        build_state_mart(recalls, inputs.populations()),
    )
