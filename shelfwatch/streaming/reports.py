"""Incrementally update silver tables, marts and the watchlist from a stream of raw reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.plans.incremental import merge_reports
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.schemas import (
    FIRM_TALLIES,
    RECALL_ARRIVALS,
    SILVER_FIRM,
    SILVER_RECALL,
    Table,
)
from shelfwatch.storage.warehouse import TableNotBuiltError, Warehouse
from shelfwatch.streaming.sinks import start_merge_sink


def start_report_merge(
    reports_df: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table] = (),
    rules: Rules = DEFAULT_RULES,
    name: str = "reports",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the recalls and all other warehouse tables.

    A new warehouse is initialized with an empty recall table and empty ``tables``. Stored recalls
    are the only state, so duplicates are detected however late they arrive, and batches may be out
    of order. Streams writing to the same warehouse need a unique ``name`` and must run sequentially.
    """
    snapshot = warehouse.snapshot()
    if not snapshot.has(SILVER_RECALL):
        tally_tables = [FIRM_TALLIES] if SILVER_FIRM in tables else []
        warehouse.create_missing(SILVER_RECALL, RECALL_ARRIVALS, *tally_tables, *tables)
    elif missing := [table.name for table in tables if not snapshot.has(table)]:
        raise TableNotBuiltError(
            f"rebuild with {', '.join(missing)} to include the stored recalls"
        )
    # A rebuild discards previously merged data, so the stream starts over with a new checkpoint.
    build_number = warehouse.snapshot().created_by(SILVER_RECALL)
    merge_batch = partial(merge_reports, warehouse, rules=rules)
    return start_merge_sink(
        reports_df, warehouse, f"{name}-{build_number}", merge_batch, interval
    )
