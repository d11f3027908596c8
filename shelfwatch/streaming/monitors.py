"""Monitor incoming data with weekly report quality gates and feed lateness metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.layers import quality
from shelfwatch.layers.cleaning import clean_reports
from shelfwatch.rules import CLASS_I, DEFAULT_RULES, Rules
from shelfwatch.schemas import Table
from shelfwatch.storage.warehouse import Warehouse
from shelfwatch.streaming.sinks import start_snapshot_sink

WEEKLY_GATES = Table(
    "weekly_gates",
    {
        "week_start": "date",
        "name": "string",
        "reports": "bigint",
        "hits": "bigint",
        "value": "double",
        "threshold": "double",
        "passed": "boolean",
    },
)
FEED_LATENESS = Table(
    "feed_lateness",
    {
        "published_on": "date",
        "deliveries": "bigint",
        "messages": "bigint",
        "late_messages": "bigint",
        "late_class_i": "bigint",
        "max_delay_seconds": "bigint",
    },
)

LATE_AFTER_SECONDS = 7 * 24 * 3600


def compute_weekly_gates(
    reports_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate percentage quality gates per week (Monday to Sunday), including duplicate reports.

    A single bad load barely affects the warehouse-wide metrics, but fails the gates for its week.
    """
    weekly_metrics_df = (
        clean_reports(reports_df, rules)
        .withColumn(
            "week_start", F.expr("date_sub(date(landed_at), weekday(date(landed_at)))")
        )
        .groupBy("week_start")
        .agg(*quality.quality_aggregates())
    )
    gate_results = (
        F.struct(
            F.lit(gate.name).alias("name"),
            F.col("recalls").alias("reports"),
            F.col(gate.measure).alias("hits"),
            quality.gate_value(gate).alias("value"),
            F.lit(float(gate.threshold)).alias("threshold"),
            quality.gate_passed(gate).alias("passed"),
        )
        for gate in rules.gates
        if gate.is_percentage
    )
    return weekly_metrics_df.select("week_start", F.inline(F.array(*gate_results)))


def compute_feed_lateness(
    feed_df: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Aggregate deliveries, distinct messages, late messages and max delay by publication date."""
    deliveries_df = feed_df.selectExpr(
        "feed_seq",
        "date(published_at) AS published_on",
        "floor(timestampdiff(MICROSECOND, published_at, landed_at) / 1000000BD) AS delay",
        f"classification = '{CLASS_I}' AS is_class_i",
    ).withColumn("delay", F.col("delay").cast("bigint"))
    # Streaming does not support distinct counts, so union in a flagged, deduplicated copy instead.
    messages_df = deliveries_df.dropDuplicates(["feed_seq"]).withColumn(
        "is_message", F.lit(True)
    )
    is_late = f"is_message AND delay > {late_after_seconds:d}"
    return (
        messages_df.unionByName(deliveries_df.withColumn("is_message", F.lit(False)))
        .groupBy("published_on")
        .agg(
            F.expr("count_if(NOT is_message) AS deliveries"),
            F.expr("count_if(is_message) AS messages"),
            F.expr(f"count_if({is_late}) AS late_messages"),
            F.expr(f"count_if({is_late} AND is_class_i) AS late_class_i"),
            F.expr("max(delay) AS max_delay_seconds"),
        )
    )


def start_weekly_gates(
    reports_df: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``weekly_gates``. Its state is one row of counts per week."""
    return start_snapshot_sink(
        compute_weekly_gates(reports_df, rules), warehouse, WEEKLY_GATES, interval
    )


def start_feed_lateness(
    feed_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``feed_lateness``.

    Duplicates can arrive at any time, so the deduplication state retains every ``feed_seq``. Use
    the RocksDB state store, as :func:`shelfwatch.session.build_session` does, to keep it off-heap.
    """
    return start_snapshot_sink(
        compute_feed_lateness(feed_df), warehouse, FEED_LATENESS, interval
    )
