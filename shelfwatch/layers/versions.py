"""Recall change history, where each report or feed message is one version of a recall.

The silver layer keeps only a recall's first report. These transforms track later changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.runs import find_consecutive_runs
from shelfwatch.schemas import ARRIVAL_KEY, REPORT_FIELDS
from shelfwatch.sources.tables import RECALL_REPORTS, REPORT_FEED

# Sort key for a recall's versions, oldest first. The arrival columns alone identify a version.
VERSION_ORDER = ("version_at", *ARRIVAL_KEY)


def reports_to_versions(reports_df: DataFrame) -> DataFrame:
    """Convert bulk-loaded reports to versions, timestamped by ``landed_at``."""
    return reports_df.selectExpr(
        "landed_at AS version_at", "false AS from_feed", "ingest_seq", *REPORT_FIELDS
    )


def feed_to_versions(feed_df: DataFrame) -> DataFrame:
    """Convert feed rows to versions, timestamped by ``published_at``, or ``landed_at`` if null.

    Redelivered messages are not deduplicated.
    """
    return feed_df.selectExpr(
        "coalesce(published_at, landed_at) AS version_at",
        "true AS from_feed",
        "feed_seq AS ingest_seq",
        *REPORT_FIELDS,
    )


def with_origin(df: DataFrame) -> DataFrame:
    """Add an ``origin`` column with the name of each row's source table."""
    origin = F.when(F.col("from_feed"), REPORT_FEED.name).otherwise(RECALL_REPORTS.name)
    return df.withColumn("origin", origin)


def build_status_history(reports_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of status and classification per non-null recall number.

    Validity periods are contiguous. Late-arriving versions are ordered by ``version_at`` rather
    than by arrival time.
    """
    tracked_cols = ("status", "classification")
    columns = ("recall_number", *VERSION_ORDER, *tracked_cols)
    feed_versions_df = feed_to_versions(feed_df).select(*columns).distinct()
    versions_df = (
        reports_to_versions(reports_df).select(*columns).unionByName(feed_versions_df)
    )
    runs_df = find_consecutive_runs(
        versions_df.filter("recall_number IS NOT NULL"),
        "recall_number",
        VERSION_ORDER,
        tracked_cols,
    )
    return runs_df.selectExpr(
        "recall_number",
        "CAST(run_no AS int) AS period_no",
        *tracked_cols,
        "run_rows AS versions",
        "run_start AS valid_from",
        "run_end AS valid_to",
        "run_end IS NULL AS is_current",
    )
