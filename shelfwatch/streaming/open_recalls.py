"""Maintain a running count of the open recalls affecting each state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.measures import per_million
from shelfwatch.layers import silver
from shelfwatch.layers.cleaning import clean_reports
from shelfwatch.layers.versions import feed_to_versions
from shelfwatch.operators.groups import last_per_key
from shelfwatch.operators.joins import union_by_name
from shelfwatch.rules import DEFAULT_RULES, ONGOING, Rules
from shelfwatch.schemas import Table
from shelfwatch.storage.scratch import checkpoint
from shelfwatch.storage.warehouse import Warehouse
from shelfwatch.streaming.sinks import start_merge_sink

_COUNT_COLUMNS = ("open_recalls", "open_class_i", "open_listed")

STATE_OPEN_RECALLS = Table(
    "state_open_recalls",
    {
        "state": "string",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "open_per_million": "double",
    },
)
# The version of each recall that the counts currently include.
COUNTED_VERSIONS = Table(
    "feed_counted_versions",
    {
        "recall_number": "string",
        "version_at": "timestamp_ntz",
        "ingest_seq": "bigint",
        "is_open": "boolean",
        "is_class_i": "int",
        "is_nationwide": "int",
        "listed_states": "array<string>",
    },
    key=("recall_number",),
    is_sorted=True,
)


def start_open_recalls(
    feed_df: DataFrame,
    warehouse: Warehouse,
    populations_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``state_open_recalls`` for every state in ``populations_df``."""
    if not warehouse.snapshot().has(STATE_OPEN_RECALLS):
        zero_counts_df = populations_df.selectExpr(
            "state", *(f"0 AS {name}" for name in _COUNT_COLUMNS)
        )
        with warehouse.load() as txn:
            run_concurrently(
                warehouse.spark,
                lambda: txn.create(COUNTED_VERSIONS),
                lambda: txn.create(
                    STATE_OPEN_RECALLS, _with_rates(zero_counts_df, populations_df)
                ),
            )
    return start_merge_sink(
        feed_df,
        warehouse,
        STATE_OPEN_RECALLS.name,
        lambda batch_df: update_open_recall_counts(
            warehouse, batch_df, populations_df, rules
        ),
        interval,
    )


def update_open_recall_counts(
    warehouse: Warehouse,
    feed_df: DataFrame,
    populations_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Apply newer recall versions to the counts and retract the versions they supersede."""
    keyed_df = feed_df.filter("recall_number IS NOT NULL")
    versions_df = (
        clean_reports(feed_to_versions(keyed_df), rules)
        .withColumn(
            "is_open", F.expr(f"status <=> '{ONGOING}' AND terminated_on IS NULL")
        )
        .select(*COUNTED_VERSIONS.columns)
    )
    latest_df = last_per_key(
        versions_df, COUNTED_VERSIONS.key, ["version_at", "ingest_seq"]
    )
    with warehouse.load() as txn:
        existing_df = txn.lookup(COUNTED_VERSIONS, keyed_df.select("recall_number"))
        existing_df = existing_df.selectExpr("recall_number", "struct(*) AS held")
        updates_df = checkpoint(
            latest_df.join(existing_df, "recall_number", "left").filter(
                "held IS NULL OR (version_at, ingest_seq) > (held.version_at, held.ingest_seq)"
            )
        )
        retractions_df = updates_df.filter("held IS NOT NULL").selectExpr(
            "held.*", "-1 AS sign"
        )
        signed_df = union_by_name(
            updates_df.selectExpr("*", "1 AS sign"), retractions_df
        )
        counts_df = _sum_counts_by_state(
            union_by_name(
                txn.read(STATE_OPEN_RECALLS), _compute_count_deltas(signed_df)
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: txn.upsert(COUNTED_VERSIONS, updates_df, retractions_df),
            lambda: txn.rewrite(
                STATE_OPEN_RECALLS, _with_rates(counts_df, populations_df)
            ),
        )


def _compute_count_deltas(signed_versions_df: DataFrame) -> DataFrame:
    deltas_df = silver.explode_listed_states(
        signed_versions_df.filter("is_open")
    ).selectExpr(
        "state",
        "sign AS open_recalls",
        "sign * is_class_i AS open_class_i",
        "sign * (1 - is_nationwide) AS open_listed",
    )
    return silver.expand_nationwide(_sum_counts_by_state(deltas_df))


def _sum_counts_by_state(df: DataFrame) -> DataFrame:
    return df.groupBy("state").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _with_rates(counts_df: DataFrame, populations_df: DataFrame) -> DataFrame:
    rate = per_million("open_recalls")
    return counts_df.join(populations_df, "state").withColumn("open_per_million", rate)
