"""Queries that run the streaming jobs by replaying a full input table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.layers import briefing
from shelfwatch.plans.incremental import feed_reports
from shelfwatch.queries.inputs import Inputs, create_scratch_warehouse
from shelfwatch.schemas import (
    FIRM_SCORECARD,
    FIRM_WATCHLIST,
    HAZARD_MONTH,
    SILVER_EXPOSURE,
    SILVER_FIRM,
    SILVER_RECALL,
)
from shelfwatch.sources.tables import LANDING_FILES
from shelfwatch.streaming import alerts, landing, monitors, open_recalls
from shelfwatch.streaming.replay import replay_as_stream
from shelfwatch.streaming.reports import start_report_merge


def stream_landing_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landing files into bronze in arrival order, ingesting each record exactly once."""
    warehouse = create_scratch_warehouse(spark)
    replay_as_stream(
        Inputs(spark, folder).read(LANDING_FILES),
        "unix_date(date(landed_at))",
        lambda files: landing.start_landing_bronze(files, warehouse),
    )
    return landing.read_landing_records(warehouse)


def stream_silver_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate reports in micro-batches and return the silver recalls."""
    warehouse = create_scratch_warehouse(spark)
    replay_as_stream(
        Inputs(spark, folder).reports(),
        "ingest_seq",
        lambda reports: start_report_merge(reports, warehouse, [SILVER_EXPOSURE]),
    )
    return warehouse.read(SILVER_RECALL)


def stream_hazard_month(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the hazard mart with each micro-batch of reports and return the final table."""
    warehouse = create_scratch_warehouse(spark)
    replay_as_stream(
        Inputs(spark, folder).reports(),
        "ingest_seq",
        lambda reports: start_report_merge(reports, warehouse, [HAZARD_MONTH]),
    )
    return warehouse.read(HAZARD_MONTH)


def stream_firm_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a bulk-loaded warehouse and return the ranked watchlist."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.built_warehouse(
        SILVER_RECALL, SILVER_FIRM, FIRM_SCORECARD, FIRM_WATCHLIST
    )
    replay_as_stream(
        inputs.feed(),
        "feed_seq",
        lambda feed: start_report_merge(feed_reports(feed), warehouse, name="feed"),
    )
    return briefing.rank_firms(warehouse.read(FIRM_WATCHLIST))


def stream_state_open_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Track open recalls per state using the latest feed version of each recall."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    replay_as_stream(
        inputs.feed(),
        "feed_seq",
        lambda feed: open_recalls.start_open_recalls(
            feed, warehouse, inputs.populations()
        ),
    )
    return warehouse.read(open_recalls.STATE_OPEN_RECALLS)


def stream_class_i_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever a recall in the feed first appears as, or is upgraded to, Class I."""
    warehouse = create_scratch_warehouse(spark)
    replay_as_stream(
        Inputs(spark, folder).feed(),
        "feed_seq",
        lambda feed: alerts.start_class_i_alerts(feed, warehouse),
    )
    return warehouse.read(alerts.CLASS_I_ALERTS)


def stream_quality_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the four percentage-based quality gates for each week of incoming reports."""
    warehouse = create_scratch_warehouse(spark)
    replay_as_stream(
        Inputs(spark, folder).reports(),
        "ingest_seq",
        lambda reports: monitors.start_weekly_gates(reports, warehouse),
    )
    return warehouse.read(monitors.WEEKLY_GATES)


def stream_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Track feed volume, redeliveries and late arrivals per publication day."""
    warehouse = create_scratch_warehouse(spark)
    replay_as_stream(
        Inputs(spark, folder).feed(),
        "feed_seq",
        lambda feed: monitors.start_feed_lateness(feed, warehouse),
    )
    return warehouse.read(monitors.FEED_LATENESS)
