"""Emit alerts when a recall first appears in the feed as Class I or is upgraded to Class I."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.concurrency import run_concurrently
from shelfwatch.layers.cleaning import clean_reports
from shelfwatch.layers.versions import feed_to_versions
from shelfwatch.operators.groups import last_per_key, with_preceding_max
from shelfwatch.rules import CLASS_I, DEFAULT_RULES, Rules
from shelfwatch.schemas import Table
from shelfwatch.storage.scratch import checkpoint
from shelfwatch.storage.warehouse import Warehouse
from shelfwatch.streaming.sinks import start_merge_sink

CLASS_I_ALERTS = Table(
    "class_i_alerts",
    {
        "feed_seq": "bigint",
        "recall_number": "string",
        "alert_kind": "string",
        "previous_classification": "string",
        "version_at": "timestamp_ntz",
        "firm_key": "string",
        "hazard_tag": "string",
    },
)
# The latest message seen for each recall.
LAST_CLASSIFICATION = Table(
    "feed_last_class",
    {
        "recall_number": "string",
        "version_at": "timestamp_ntz",
        "feed_seq": "bigint",
        "classification": "string",
    },
    key=("recall_number",),
    is_sorted=True,
)


def start_class_i_alerts(
    feed_df: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends to ``class_i_alerts``. Batches must be in ``feed_seq`` order."""
    warehouse.create_missing(CLASS_I_ALERTS, LAST_CLASSIFICATION)
    return start_merge_sink(
        feed_df,
        warehouse,
        CLASS_I_ALERTS.name,
        lambda batch_df: append_class_i_alerts(warehouse, batch_df, rules),
        interval,
    )


def append_class_i_alerts(
    warehouse: Warehouse, feed_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Append alerts for a feed micro-batch and upsert each recall's latest classification.

    A message is processed only if it is newer than all earlier messages for its recall. This single
    check filters out stale messages, duplicate deliveries and replayed batches.
    """
    keyed_df = feed_df.filter("recall_number IS NOT NULL")
    version = F.struct("version_at", "feed_seq", "classification")
    messages_df = (
        clean_reports(feed_to_versions(keyed_df), rules)
        .withColumnRenamed("ingest_seq", "feed_seq")
        .select(*LAST_CLASSIFICATION.columns, "firm_key", "hazard_tag")
        .distinct()
        .withColumn("version", version)
    )
    with warehouse.load() as txn:
        existing_df = txn.lookup(LAST_CLASSIFICATION, keyed_df.select("recall_number"))
        existing_df = existing_df.select("recall_number", version.alias("version"))
        with_previous_df = with_preceding_max(
            messages_df, "recall_number", "feed_seq", "version", "previous", existing_df
        )
        updates_df = checkpoint(
            with_previous_df.filter("previous IS NULL OR version > previous")
        )
        alerts_df = updates_df.selectExpr(
            "*",
            "if(previous IS NULL, 'first_seen', 'upgrade') AS alert_kind",
            "previous.classification AS previous_classification",
        ).filter(
            f"classification = '{CLASS_I}' AND NOT previous_classification <=> '{CLASS_I}'"
        )
        latest_df = last_per_key(
            updates_df.select(*LAST_CLASSIFICATION.columns),
            LAST_CLASSIFICATION.key,
            ["feed_seq"],
        )
        replaced_keys_df = (
            updates_df.filter("previous IS NOT NULL").select("recall_number").distinct()
        )
        run_concurrently(
            warehouse.spark,
            lambda: txn.append(CLASS_I_ALERTS, alerts_df),
            lambda: txn.upsert(LAST_CLASSIFICATION, latest_df, replaced_keys_df),
        )
