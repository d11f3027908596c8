"""Analytical queries for firms, hazards, states and the recall lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analytics import (
    aliases,
    firms,
    hazards,
    incidents,
    lifecycle,
    states,
    summaries,
)
from shelfwatch.layers import gold, silver
from shelfwatch.queries.inputs import SCORECARD_INPUTS, Inputs, create_scratch_warehouse
from shelfwatch.storage.scratch import stage


def firm_calendar_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each firm's trend by calendar year, including years with no recalls."""
    return firms.compute_calendar_trend(Inputs(spark, folder).firm_trend())


def firm_flag_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count firm risk flag transitions between consecutive active years."""
    return firms.count_flag_transitions(Inputs(spark, folder).firm_trend())


def firm_recall_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize recalls by firm and hazard, starting a new episode after a gap of over 90 days."""
    recalls = Inputs(spark, folder).recalls(
        "firm_key", "hazard_tag", "initiated_on", "is_class_i"
    )
    return firms.sessionize_recalls(recalls)


def firm_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the concentration of recalls among firms for each year."""
    return firms.compute_firm_concentration(Inputs(spark, folder).firm_trend())


def slow_reporting_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each firm's reporting lags with the exact 90th percentile for the same year."""
    recalls = Inputs(spark, folder).recalls(
        "firm_key", "initiated_year", "days_to_report"
    )
    return firms.compare_reporting_lags(recalls)


def firm_alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of firm keys that differ only by a typo, a shortened name or a trade name."""
    return aliases.find_alias_candidates(
        silver.build_firm_dimension(Inputs(spark, folder).recalls(*silver.FIRM_INPUTS))
    )


def firm_alias_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster firm keys that are transitively linked by candidate alias pairs."""
    return _build_alias_clusters(
        stage(Inputs(spark, folder).recalls(*silver.FIRM_INPUTS), "recalls")
    )


def merged_firm_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Build the watchlist with aliases merged to find repeat offenders split across name variants."""
    recalls = stage(Inputs(spark, folder).recalls(*SCORECARD_INPUTS), "recalls")
    return aliases.build_cluster_watchlist(
        gold.firm_year_totals(recalls), _build_alias_clusters(recalls)
    )


def hazard_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank hazards by the change between the latest 12 months and the previous 12."""
    return hazards.rank_hazard_changes(Inputs(spark, folder).hazard_mart())


def hazard_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect months in which a hazard spiked above its baseline from the preceding year."""
    return hazards.detect_spikes(Inputs(spark, folder).hazard_mart())


def hazard_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hazard's seasonality by calendar month."""
    return hazards.compute_seasonality(Inputs(spark, folder).hazard_mart())


def listed_state_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Rank states by Class I exposures per capita, excluding nationwide recalls."""
    inputs = Inputs(spark, folder)
    return states.compare_burden_rankings(
        inputs.recalls(*gold.STATE_YEAR_INPUTS), inputs.populations()
    )


def state_hazard_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Measure which hazards are over-represented in each state's regional recalls."""
    recalls = Inputs(spark, folder).recalls(
        *silver.REACH_INPUTS, "hazard_tag", "is_class_i"
    )
    return states.compute_hazard_mix(recalls)


def state_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute flows of recalled goods from firms' home states to destination states."""
    recalls = Inputs(spark, folder).recalls(
        *silver.REACH_INPUTS, *silver.FIRM_INPUTS, "is_class_i"
    )
    return states.compute_state_flows(recalls, silver.build_firm_dimension(recalls))


def frequent_state_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of states that frequently co-occur in the same incident."""
    return states.find_frequent_state_sets(
        Inputs(spark, folder).recalls("event_id", "listed_states")
    )


def stale_ongoing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each firm's open recalls and their age, separating out stale Ongoing statuses."""
    inputs = Inputs(spark, folder)
    recalls = inputs.recalls(
        "firm_key", "status", "is_class_i", "initiated_on", "terminated_on"
    )
    return lifecycle.audit_stale_ongoing(
        recalls, lifecycle.latest_load_date(inputs.reports())
    )


def open_recall_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the month-end backlog of open recalls per hazard."""
    columns = ("hazard_tag", "is_class_i", "initiated_on", "terminated_on")
    return lifecycle.compute_open_backlog(Inputs(spark, folder).recalls(*columns))


def termination_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate time to termination per recall class, treating open recalls as right-censored."""
    inputs = Inputs(spark, folder)
    recalls = inputs.recalls("class_rank", "initiated_on", "terminated_on")
    return lifecycle.estimate_termination_survival(
        recalls, lifecycle.latest_load_date(inputs.reports())
    )


def recall_event_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate recalls into incidents with their size, severity, hazards and geographic reach."""
    recalls = Inputs(spark, folder).recalls(
        "event_id",
        "firm_key",
        "class_rank",
        "initiated_on",
        "reported_on",
        "terminated_on",
        "qty_cases",
        "hazard_tag",
        *silver.REACH_INPUTS,
    )
    return incidents.aggregate_incidents(recalls)


def refiled_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Match products refiled under another recall number to their original recall."""
    recalls = Inputs(spark, folder).recalls(
        "firm_key", "initiated_on", "product_description"
    )
    return incidents.find_refiled_recalls(recalls)


def recall_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Trace downstream recalls to the supplier recall that triggered them."""
    return incidents.trace_citation_chains(
        Inputs(spark, folder).recalls("reason_for_recall")
    )


def recall_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of dashboard totals over year, hazard, class and geographic reach."""
    columns = (
        *summaries.CUBE_DIMENSIONS,
        "firm_key",
        "is_stale_ongoing",
        "days_to_report",
    )
    return summaries.cube(Inputs(spark, folder).recalls(*columns))


def approx_state_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct firms per exposed state, by year and overall, from stored sketches."""
    recalls = Inputs(spark, folder).recalls(
        *silver.REACH_INPUTS, "initiated_year", "firm_key"
    )
    sketches = summaries.build_state_firm_sketches(recalls)
    stored_sketches = create_scratch_warehouse(spark).replace(
        summaries.STATE_FIRM_SKETCHES, sketches
    )
    return summaries.estimate_state_firm_counts(stored_sketches)


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail quantiles of reporting and classification lag per hazard and year."""
    columns = ("hazard_tag", "initiated_year", "days_to_report", "days_to_classify")
    return summaries.compute_lag_quantiles(Inputs(spark, folder).recalls(*columns))


def approx_heavy_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter firms in the raw reports without computing a count for every firm."""
    return summaries.find_heavy_hitter_firms(Inputs(spark, folder).reports())


def _build_alias_clusters(recalls: DataFrame) -> DataFrame:
    return aliases.cluster_firm_aliases(
        recalls, aliases.find_alias_candidates(silver.build_firm_dimension(recalls))
    )
