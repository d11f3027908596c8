"""Fully rebuild a warehouse from raw reports, overwriting existing tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.layers import briefing, bronze, gold, silver
from shelfwatch.operators.joins import union_by_name
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.schemas import (
    BRONZE,
    DIM_STATE,
    FIRM_SCORECARD,
    FIRM_TALLIES,
    FIRM_WATCHLIST,
    GOLD_TABLES,
    HAZARD_MONTH,
    MERGE_TABLES,
    RECALL_ARRIVALS,
    SILVER_EXPOSURE,
    SILVER_FIRM,
    SILVER_RECALL,
    SILVER_TABLES,
    STATE_YEAR,
    WAREHOUSE_TABLES,
    Table,
)
from shelfwatch.sources.tables import default_populations
from shelfwatch.storage.warehouse import LoadTransaction, Snapshot, Warehouse

_UNIQUE_KEY_TABLES = (DIM_STATE, SILVER_RECALL, SILVER_FIRM)


class DuplicateKeyError(ValueError):
    """Raised when a table violates its unique key constraint."""


def rebuild(
    warehouse: Warehouse,
    reports: DataFrame,
    populations: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    tables: Collection[Table] = WAREHOUSE_TABLES,
) -> None:
    """Overwrite the warehouse with the recalls and ``tables`` (all eight by default).

    Raw text is cleaned once into the silver recall table; downstream tables read only the columns
    they need from it. Nothing is committed until all tables are written and their keys validated.
    ``populations`` (``state``, ``pop_k``) defaults to the built-in state populations.

    Invalid input is rejected before existing tables are modified. After validation they are
    overwritten, and are treated as not built until a rebuild completes.
    """
    if populations is None:
        populations = default_populations(warehouse.spark)
    replaced_tables = (*WAREHOUSE_TABLES, *MERGE_TABLES, FIRM_WATCHLIST)
    if any(
        warehouse.is_source_of(df, replaced_tables) for df in (reports, populations)
    ):
        raise ValueError(
            "a rebuild would overwrite its own input; use rebuild_from_bronze"
        )
    if "ingest_seq" not in reports.columns:
        raise ValueError("reports need an ingest_seq that gives their order of arrival")
    _validate_unique_keys({DIM_STATE: populations})
    serialized = bronze.serialize_reports(reports)
    recalls = silver.recalls(reports, rules=rules)

    with warehouse.load(replacing=replaced_tables) as load:

        def create_bronze() -> None:
            if BRONZE in tables:
                load.create(BRONZE, serialized)

        def create_curated_tables() -> None:
            if DIM_STATE in tables:
                load.create(DIM_STATE, populations)
            _create_silver_and_gold(load, recalls, rules, tables)

        run_concurrently(warehouse.spark, create_bronze, create_curated_tables)


def rebuild_from_bronze(
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    tables: Collection[Table] = WAREHOUSE_TABLES,
) -> None:
    """Rebuild silver and gold from stored bronze and populations, e.g. after a rule change."""
    recalls = silver.recalls(
        bronze.parse_reports(warehouse.read(BRONZE, internal=True)), rules=rules
    )
    replaced_tables = (*SILVER_TABLES, *GOLD_TABLES, *MERGE_TABLES, FIRM_WATCHLIST)
    with warehouse.load(replacing=replaced_tables) as load:
        _create_silver_and_gold(load, recalls, rules, tables)


def check_keys(snapshot: Snapshot) -> None:
    """Raise ``DuplicateKeyError`` if the recall, firm or state table has duplicate keys."""
    built_tables = filter(snapshot.has, _UNIQUE_KEY_TABLES)
    _validate_unique_keys({table: snapshot.read(table) for table in built_tables})


def count_table_rows(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the row count of each stored table."""
    snapshot = warehouse.snapshot()
    counts = (
        snapshot.read(table).select(
            F.lit(table.name).alias("table_name"), F.expr("count(*) AS row_count")
        )
        for table in tables
    )
    return union_by_name(*counts)


def _create_silver_and_gold(
    load: LoadTransaction, cleaned: DataFrame, rules: Rules, tables: Collection[Table]
) -> None:
    recalls = load.create(SILVER_RECALL, cleaned)
    tables = {
        *tables,
        RECALL_ARRIVALS,
        *([FIRM_TALLIES] if SILVER_FIRM in tables else ()),
    }
    builders = {
        RECALL_ARRIVALS: lambda: recalls,
        FIRM_TALLIES: lambda: silver.compute_firm_counts(recalls),
        SILVER_FIRM: lambda: silver.build_firm_dimension(recalls),
        SILVER_EXPOSURE: lambda: silver.explode_exposures(recalls),
        FIRM_SCORECARD: lambda: gold.build_firm_scorecard(
            gold.firm_year_totals(recalls), load.read(SILVER_FIRM), rules
        ),
        FIRM_WATCHLIST: lambda: briefing.get_latest_per_firm(load.read(FIRM_SCORECARD)),
        STATE_YEAR: lambda: gold.build_state_year_mart(
            gold.state_year_totals(recalls), load.read(DIM_STATE)
        ),
        HAZARD_MONTH: lambda: gold.build_hazard_month_mart(
            gold.hazard_month_totals(recalls)
        ),
    }

    def create_tables(*ordered_tables: Table) -> None:
        for table in ordered_tables:
            if table in tables:
                load.create(table, builders[table]())

    recall_dependents = (SILVER_FIRM, SILVER_EXPOSURE, STATE_YEAR, HAZARD_MONTH)
    run_concurrently(
        load.spark, *(partial(create_tables, table) for table in recall_dependents)
    )
    create_firm_marts = partial(create_tables, FIRM_SCORECARD, FIRM_WATCHLIST)
    merge_table_steps = (partial(create_tables, table) for table in MERGE_TABLES)
    run_concurrently(
        load.spark, create_firm_marts, partial(check_keys, load), *merge_table_steps
    )


def _validate_unique_keys(tables: Mapping[Table, DataFrame]) -> None:
    key_dfs = [
        df.selectExpr(f"'{table.name}' AS table_name", f"{table.key[0]} AS key")
        for table, df in tables.items()
    ]
    duplicates = (
        union_by_name(*key_dfs).groupBy("table_name", "key").count().filter("count > 1")
    )
    if duplicate := duplicates.orderBy("table_name", "key").first():
        raise DuplicateKeyError(
            f"{duplicate.table_name} holds {duplicate.key!r} more than once"
        )
