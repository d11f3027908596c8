"""End-to-end pipeline runs and jobs that query, validate and update a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analytics import firms
from shelfwatch.concurrency import run_concurrently
from shelfwatch.layers import briefing, gold, quality, silver, versions
from shelfwatch.operators.joins import union_by_name
from shelfwatch.plans import (
    adhoc,
    backfill,
    corrections,
    current_state,
    exports,
    pulls,
    run,
)
from shelfwatch.plans.incremental import feed_reports, merge_reports
from shelfwatch.plans.rebuild import count_table_rows
from shelfwatch.plans.reconcile import reconcile
from shelfwatch.queries.inputs import (
    Inputs,
    build_hazard_mart,
    create_scratch_warehouse,
    build_state_mart,
)
from shelfwatch.schemas import (
    DIM_STATE,
    FIRM_SCORECARD,
    GOLD_TABLES,
    HAZARD_MONTH,
    SILVER_FIRM,
    SILVER_RECALL,
    SILVER_TABLES,
)
from shelfwatch.sources import json_lines
from shelfwatch.sources.tables import (
    API_PAGES,
    LANDING_FILES,
    NESTED_REPORTS,
    RECALL_REPORTS,
    input_path,
)
from shelfwatch.storage.scratch import new_scratch_path, stage


def warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline on the raw reports and return a one-row summary."""
    reports_path = input_path(folder, RECALL_REPORTS)
    populations = Inputs(spark, folder).populations()
    return run.run_parquet(
        create_scratch_warehouse(spark), reports_path, populations
    ).summary()


def landing_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline on the landing files and return the watchlist and quality gate result."""
    return _run_landing_files(Inputs(spark, folder)).watchlist()


def landing_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lineage of every record in a landing run, from source file to stored recall."""
    return _run_landing_files(Inputs(spark, folder)).lineage()


def nested_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline on nested records and return each recall with its bronze payload."""
    records_path = input_path(folder, NESTED_REPORTS)
    populations = Inputs(spark, folder).populations()
    result = run.run_parquet(
        create_scratch_warehouse(spark), records_path, populations, arrival="record_id"
    )
    return result.kept_reports().selectExpr(
        "ingest_seq AS record_id",
        *SILVER_RECALL.columns,
        *("payload_json", "reports", "quality_passed"),
    )


def replay_run(spark: SparkSession, folder: str) -> DataFrame:
    """Replay raw reports and accepted API pulls from saved JSON and union both runs' recalls."""
    inputs = Inputs(spark, folder)
    raw_path = new_scratch_path(spark, "raw")
    pulls_path = new_scratch_path(spark, "pulls")
    json_lines.save_reports(inputs.reports(), raw_path, compressed=True)
    pulls.load_pulls(inputs.read(API_PAGES), pulls_path, compressed=True)

    def replay(save_kind: str, path: str, source_id_col: str) -> DataFrame:
        result = run.run_json_lines(
            create_scratch_warehouse(spark), path, inputs.populations()
        )
        return result.kept_reports().selectExpr(
            f"'{save_kind}' AS save_kind",
            *SILVER_RECALL.columns,
            *(f"{source_id_col} AS source_id", "reports", "quality_passed"),
        )

    runs = (
        lambda: replay("raw", raw_path, "ingest_seq"),
        lambda: replay("pulls", pulls_path, "pull_id"),
    )
    return union_by_name(*run_concurrently(spark, *runs))


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Build the eight warehouse tables and return their row counts."""
    return count_table_rows(Inputs(spark, folder).built_warehouse())


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run an ad hoc SQL query on the warehouse for each state's exposure by firm risk flag."""
    return adhoc.query(
        Inputs(spark, folder).built_warehouse(), adhoc.FLAGGED_EXPOSURE_SQL
    )


def warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reports, recalls and exposures across the bronze, silver and gold layers."""
    inputs = Inputs(spark, folder)
    return reconcile(inputs.built_warehouse(), inputs.reports())


def report_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five CSV reports and return the position and key of every row."""
    inputs = Inputs(spark, folder)
    export_path = new_scratch_path(spark, "reports")
    columns = (*silver.FIRM_INPUTS, *gold.MART_INPUTS, *quality.SNAPSHOT_INPUTS)
    recalls = stage(inputs.recalls(*columns), "recalls")
    firm_dimension = stage(silver.build_firm_dimension(recalls), "firms")
    exports.export_reports(
        gold.build_firm_scorecard(gold.firm_year_totals(recalls), firm_dimension),
        build_state_mart(recalls, inputs.populations()),
        build_hazard_mart(recalls),
        quality.evaluate_gates(quality.snapshot(recalls, firm_dimension)),
        export_path,
    )
    return exports.read_export_index(spark, export_path)


def silver_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the silver tables and return each recall with its origin."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.built_warehouse(*SILVER_TABLES)
    merge_reports(warehouse, feed_reports(inputs.feed()))
    recalls = versions.with_origin(warehouse.read(SILVER_RECALL, internal=True))
    return recalls.select(*SILVER_RECALL.columns, "origin")


def marts_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the stored marts and return the changed scorecard rows."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.built_warehouse(
        DIM_STATE, SILVER_RECALL, SILVER_FIRM, *GOLD_TABLES
    )
    before = warehouse.read(FIRM_SCORECARD)
    merge_reports(warehouse, feed_reports(inputs.feed()))
    return firms.diff_scorecards(before, warehouse.read(FIRM_SCORECARD))


def watchlist_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return firms that enter the watchlist or change risk flag when the feed is applied."""
    inputs = Inputs(spark, folder)
    bulk_versions = versions.reports_to_versions(inputs.reports())
    feed_versions = versions.feed_to_versions(inputs.feed())
    recalls = stage(
        silver.recalls(
            union_by_name(bulk_versions, feed_versions), gold.FIRM_YEAR_INPUTS
        ),
        "recalls",
    )

    def build_watchlist(df: DataFrame) -> DataFrame:
        trend = gold.firm_trend(gold.firm_year_totals(df))
        return briefing.rank_firms(briefing.get_latest_per_firm(trend))

    # Feed records never replace bulk-loaded reports, so filtering them out gives the pre-feed recalls.
    before, after = run_concurrently(
        spark,
        lambda: build_watchlist(recalls.filter("NOT from_feed")),
        lambda: build_watchlist(recalls),
    )
    return firms.diff_watchlists(before, after)


def hazard_rule_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill hazard tags using the extended rules and return the recalls whose tag changed."""
    warehouse = Inputs(spark, folder).built_warehouse(SILVER_RECALL, HAZARD_MONTH)
    return backfill.retag_hazards(warehouse, backfill.EXTENDED_RULES.hazards)


def recall_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the bulk-loaded reports and return the latest version of each recall."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    current_state.build_current_state(
        warehouse, versions.reports_to_versions(inputs.reports())
    )
    current_state.upsert_versions(warehouse, versions.feed_to_versions(inputs.feed()))
    return current_state.read_current_recalls(warehouse)


def recall_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each recall's status and class history as validity periods (SCD Type 2)."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    return current_state.store_status_history(
        warehouse, inputs.reports(), inputs.feed()
    )


def current_state_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three marts built from each recall's latest version with those from its first."""
    inputs = Inputs(spark, folder)
    all_versions = union_by_name(
        versions.reports_to_versions(inputs.reports()),
        versions.feed_to_versions(inputs.feed()),
    )
    return corrections.store_current_marts(
        create_scratch_warehouse(spark), all_versions, inputs.populations()
    )


def _run_landing_files(inputs: Inputs) -> run.RunResult:
    files = inputs.read(LANDING_FILES)
    warehouse = create_scratch_warehouse(inputs.spark)
    source = f"landing:{input_path(inputs.folder, LANDING_FILES)}"
    return run.run_landing_files(warehouse, files, source, inputs.populations())
