"""Incrementally merge new reports into an existing warehouse.

A merge is a single transaction: the recalls and all built downstream tables are updated
atomically. It writes only data affected by the new reports, and looks up only their recall
numbers and firm keys, using narrow tables sorted on those keys. Existing recall rows are read
only when a report replaces one. Merges are idempotent, so an interrupted merge can safely be
retried.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.layers import briefing, bronze, gold, silver
from shelfwatch.operators.groups import first_per_key
from shelfwatch.operators.joins import anti_join, semi_join, union_by_name
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.schemas import (
    ARRIVAL_KEY,
    BRONZE,
    DIM_STATE,
    FIRM_SCORECARD,
    FIRM_TALLIES,
    FIRM_WATCHLIST,
    HAZARD_MONTH,
    RECALL_ARRIVALS,
    SILVER_EXPOSURE,
    SILVER_FIRM,
    SILVER_RECALL,
    STATE_YEAR,
)
from shelfwatch.sources.shaping import conform_schema
from shelfwatch.storage.scratch import stage
from shelfwatch.storage.warehouse import LoadTransaction, Warehouse


@dataclass(frozen=True)
class RecallChange:
    """A change set of inserted recall rows and any existing rows they replace."""

    added: DataFrame
    withdrawn: DataFrame | None = None

    def firm_keys(self) -> DataFrame:
        """Return the distinct keys of firms with an added or withdrawn recall."""
        dfs = [self.added] if self.withdrawn is None else [self.added, self.withdrawn]
        return union_by_name(*(df.select("firm_key") for df in dfs)).distinct()

    def restate(
        self,
        mart: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> DataFrame:
        """Return the mart's totals plus those of added rows and minus those of withdrawn rows.

        The first measure from ``aggregate`` must be a row count; groups that reach zero are dropped.
        """
        added_totals = aggregate(self.added)
        measures = [
            name
            for name in added_totals.columns
            if name in mart.columns and name not in keys
        ]
        dfs = [mart.select(*keys, *measures), added_totals.select(*keys, *measures)]
        if self.withdrawn is not None:
            negated = (f"-{name} AS {name}" for name in measures)
            dfs.append(aggregate(self.withdrawn).selectExpr(*keys, *negated))
        sums = (F.expr(f"sum({name}) AS {name}") for name in measures)
        return (
            union_by_name(*dfs).groupBy(*keys).agg(*sums).filter(f"{measures[0]} > 0")
        )


def feed_reports(feed: DataFrame) -> DataFrame:
    """Convert feed messages to raw reports, ordered by ``feed_seq`` after all bulk loads."""
    renamed = feed.withColumnRenamed("feed_seq", "ingest_seq")
    return renamed.withColumn("from_feed", F.lit(True))


def merge_reports(
    warehouse: Warehouse, reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Merge reports into the warehouse, with the same result as a full rebuild over all reports.

    Deduplication still keeps the first report per recall, so an incoming report replaces an
    existing recall only if it is earlier in arrival order.
    """
    refreshers = {
        RECALL_ARRIVALS: _refresh_arrivals,
        SILVER_FIRM: partial(_refresh_firms, rules=rules),
        SILVER_EXPOSURE: _refresh_exposures,
        STATE_YEAR: refresh_state_year,
        HAZARD_MONTH: refresh_hazard_month,
    }
    with warehouse.load() as load:
        change = _merge_recalls(load, reports, rules)
        steps = [
            partial(refreshers[table], load, change)
            for table in filter(load.has, refreshers)
        ]
        if load.has(BRONZE):
            steps.append(partial(_append_new_to_bronze, load, reports))
        run_concurrently(warehouse.spark, *steps)


def refresh_state_year(load: LoadTransaction, change: RecallChange) -> None:
    """Apply a change set to the state mart without reading unchanged recalls."""
    totals = change.restate(
        load.read(STATE_YEAR), gold.state_year_totals, gold.STATE_YEAR_KEYS
    )
    load.rewrite(STATE_YEAR, gold.build_state_year_mart(totals, load.read(DIM_STATE)))


def refresh_hazard_month(load: LoadTransaction, change: RecallChange) -> None:
    """Apply a change set to the hazard mart and recompute its running totals."""
    existing_mart = load.read(HAZARD_MONTH, internal=True)
    totals = change.restate(
        existing_mart, gold.hazard_month_totals, gold.HAZARD_MONTH_KEYS
    )
    load.rewrite(HAZARD_MONTH, gold.build_hazard_month_mart(totals))


def _merge_recalls(
    load: LoadTransaction, reports: DataFrame, rules: Rules
) -> RecallChange:
    key = SILVER_RECALL.key
    matched = load.lookup(RECALL_ARRIVALS, conform_schema(reports).select(*key))
    existing = stage(
        matched.select(*key, F.struct(*ARRIVAL_KEY).alias("held_arrival")),
        "held-recalls",
    )
    is_same_or_later = F.struct(*ARRIVAL_KEY) >= F.col("held_arrival")
    to_insert = anti_join(
        silver.recalls(reports, rules=rules), existing, key, is_same_or_later
    )
    added = load.append(SILVER_RECALL, to_insert)

    replaced_keys = semi_join(added.select(*key), existing, key)
    if replaced_keys.isEmpty():
        return RecallChange(added)
    superseded = anti_join(
        load.lookup(SILVER_RECALL, replaced_keys), added, (*key, *ARRIVAL_KEY)
    )
    withdrawn = stage(superseded.select(*key, *gold.MART_INPUTS), "withdrawn")
    load.retire(SILVER_RECALL, withdrawn)
    return RecallChange(added, withdrawn)


def _refresh_arrivals(load: LoadTransaction, change: RecallChange) -> None:
    load.upsert(RECALL_ARRIVALS, change.added, change.withdrawn)


def _compute_updated_tallies(
    load: LoadTransaction, change: RecallChange, affected_keys: DataFrame
) -> DataFrame:
    existing = load.lookup(FIRM_TALLIES, affected_keys)
    counts = silver.merge_firm_counts(
        existing.unionByName(silver.compute_firm_counts(change.added))
    )
    if change.withdrawn is None:
        return counts
    # The earliest arrival is not additive, so recompute any firm with a withdrawn recall.
    stale_keys = change.withdrawn.select(*SILVER_FIRM.key).distinct()
    firm_recalls = semi_join(
        load.read(SILVER_RECALL, internal=True), stale_keys, SILVER_FIRM.key
    )
    return union_by_name(
        anti_join(counts, stale_keys, SILVER_FIRM.key),
        silver.compute_firm_counts(firm_recalls),
    )


def _refresh_firms(load: LoadTransaction, change: RecallChange, rules: Rules) -> None:
    affected_keys = load.retire(SILVER_FIRM, change.firm_keys())
    counts = load.upsert(
        FIRM_TALLIES,
        _compute_updated_tallies(load, change, affected_keys),
        affected_keys,
    )
    firms = load.append(SILVER_FIRM, silver.build_firms_from_counts(counts))
    if not load.has(FIRM_SCORECARD):
        return
    existing_scorecard = load.lookup(FIRM_SCORECARD, affected_keys)
    totals = change.restate(
        existing_scorecard, gold.firm_year_totals, gold.FIRM_YEAR_KEYS
    )
    scorecard = load.upsert(
        FIRM_SCORECARD, gold.build_firm_scorecard(totals, firms, rules), affected_keys
    )
    if load.has(FIRM_WATCHLIST):
        load.upsert(
            FIRM_WATCHLIST, briefing.get_latest_per_firm(scorecard), affected_keys
        )


def _refresh_exposures(load: LoadTransaction, change: RecallChange) -> None:
    load.upsert(
        SILVER_EXPOSURE, silver.explode_exposures(change.added), change.withdrawn
    )


def _append_new_to_bronze(load: LoadTransaction, reports: DataFrame) -> None:
    serialized = bronze.serialize_reports(reports)
    existing_keys = load.lookup(BRONZE, serialized.select(*ARRIVAL_KEY)).select(
        *ARRIVAL_KEY
    )
    load.append(
        BRONZE,
        anti_join(
            first_per_key(serialized, ARRIVAL_KEY, ARRIVAL_KEY),
            existing_keys,
            ARRIVAL_KEY,
        ),
    )
