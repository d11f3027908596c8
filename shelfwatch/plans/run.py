"""End-to-end pipeline: load raw reports, evaluate quality gates, export CSVs and summarize."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.layers import briefing, bronze, quality
from shelfwatch.operators.joins import (
    null_safe_join,
    combine_summaries,
    sparse_left_join,
)
from shelfwatch.plans.exports import export_reports
from shelfwatch.plans.rebuild import rebuild
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.schemas import (
    ARRIVAL_KEY,
    BRONZE,
    FIRM_SCORECARD,
    HAZARD_MONTH,
    SILVER_FIRM,
    SILVER_RECALL,
    STATE_YEAR,
)
from shelfwatch.sources import folders, json_lines, landing
from shelfwatch.sources.shaping import to_raw_reports
from shelfwatch.storage.scratch import checkpoint
from shelfwatch.storage.warehouse import Snapshot, Warehouse

# Output folder for the CSV reports, relative to the warehouse root.
REPORTS_FOLDER = "reports"


@dataclass(frozen=True)
class RunResult:
    """The output tables and data quality results of a pipeline run."""

    source: str
    tables: Snapshot
    health: DataFrame
    gates: DataFrame
    reports_folder: str

    def summary(self) -> DataFrame:
        """Return one row with the source, raw row count, headline metrics and quality result."""
        load_stats = self.tables.read(BRONZE).select(
            F.lit(self.source).alias("source"), F.expr("count(*) AS bronze_rows")
        )
        headline = briefing.build_headline(
            self.health, self.tables.read(FIRM_SCORECARD), self.tables.read(STATE_YEAR)
        )
        return combine_summaries(load_stats, headline, quality.verdict(self.gates))

    def watchlist(self) -> DataFrame:
        """Return the ranked watchlist with the run's ``quality_passed`` flag on every row."""
        return self._with_verdict(briefing.watchlist(self.tables.read(FIRM_SCORECARD)))

    def kept_reports(self) -> DataFrame:
        """Return each recall with its bronze row, ``reports`` count and ``quality_passed`` flag."""
        raw = self.tables.read(BRONZE, internal=True)
        counts = raw.groupBy(*SILVER_RECALL.key).agg(F.expr("count(*) AS reports"))
        recalls = self.tables.read(SILVER_RECALL, internal=True)
        with_counts = sparse_left_join(
            recalls, counts.filter("reports > 1"), SILVER_RECALL.key
        )
        join_key = F.struct(*SILVER_RECALL.key, *ARRIVAL_KEY)
        bronze_only_columns = raw.drop(*recalls.columns).columns
        # Spark eliminates a left join on a unique key if no right-side columns are selected.
        source_rows = raw.select(
            join_key.alias("report"), *bronze_only_columns
        ).dropDuplicates(["report"])
        enriched = with_counts.join(
            source_rows, join_key == F.col("report"), "left"
        ).select(
            *dict.fromkeys((*ARRIVAL_KEY, *recalls.columns, *bronze_only_columns)),
            F.expr("coalesce(reports, 1) AS reports"),
        )
        return self._with_verdict(enriched)

    def lineage(self) -> DataFrame:
        """Return each landed record with its deduplication survivor and any unrecognized fields."""
        raw = self.tables.read(BRONZE, internal=True).withColumn(
            "extra_fields", bronze.extra_fields()
        )
        source_positions = raw.selectExpr(
            *ARRIVAL_KEY, "file_name AS kept_file_name", "record_no AS kept_record_no"
        )
        retained_records = (
            self.tables.read(SILVER_RECALL, internal=True)
            .join(source_positions, list(ARRIVAL_KEY))
            .select(*SILVER_RECALL.key, "kept_file_name", "kept_record_no", "firm_key")
        )
        return null_safe_join(raw, retained_records, SILVER_RECALL.key).select(
            *("file_name", "record_no", "recall_number"),
            F.expr(
                "(file_name, record_no) = (kept_file_name, kept_record_no) AS is_kept"
            ),
            *("kept_file_name", "kept_record_no", "firm_key", "extra_fields"),
        )

    def _with_verdict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("quality_passed", quality.verdict(self.gates).scalar())


def run_reports(
    warehouse: Warehouse,
    reports: DataFrame,
    source: str,
    populations: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RunResult:
    """Rebuild the warehouse, evaluate the non-blocking quality gates and export the reports."""
    rebuild(warehouse, reports, populations, rules)
    return publish(warehouse, source, rules)


def publish(
    warehouse: Warehouse, source: str, rules: Rules = DEFAULT_RULES
) -> RunResult:
    """Evaluate quality gates on stored tables and export reports, e.g. after a rebuild or merge."""
    snapshot = warehouse.snapshot()
    quality_metrics = checkpoint(
        quality.snapshot(
            snapshot.read(SILVER_RECALL, internal=True), snapshot.read(SILVER_FIRM)
        )
    )
    gates = quality.evaluate_gates(quality_metrics, rules.gates)
    folder = warehouse.path(REPORTS_FOLDER)
    marts = map(snapshot.read, (FIRM_SCORECARD, STATE_YEAR, HAZARD_MONTH))
    export_reports(*marts, gates, folder)
    return RunResult(source, snapshot, quality_metrics, gates, folder)


def run_parquet(
    warehouse: Warehouse,
    path: str,
    populations: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    arrival: str = "ingest_seq",
) -> RunResult:
    """Run the pipeline on a Parquet table of flat, nested or dotted fields, ordered by ``arrival``.

    Raises before writing if the path or ordering column is missing, or leaf field names collide.
    """
    reports = to_raw_reports(
        warehouse.spark.read.parquet(str(path), mergeSchema=True), arrival
    )
    return run_reports(warehouse, reports, f"parquet:{path}", populations, rules)


def run_json_lines(
    warehouse: Warehouse,
    path: str,
    populations: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RunResult:
    """Run the pipeline on a raw dump, saved API pulls or plain JSONL. Raises on a missing path."""
    reports = json_lines.scan_in_arrival_order(warehouse.spark, path)
    return run_reports(warehouse, reports, f"jsonl:{path}", populations, rules)


def run_landing(
    warehouse: Warehouse,
    path: str,
    populations: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RunResult:
    """Run the pipeline on a landing folder or one JSON or CSV file. Raises on a missing path."""
    files = folders.read_folder(warehouse.spark, path)
    return run_landing_files(warehouse, files, f"landing:{path}", populations, rules)


def run_landing_files(
    warehouse: Warehouse,
    files: DataFrame,
    source: str,
    populations: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RunResult:
    """Run the pipeline on landing files, recording unreadable ones in ``landing.UNREADABLE_FILES``."""
    reports, unreadable = landing.scan_in_arrival_order(files)
    warehouse.replace(landing.UNREADABLE_FILES, unreadable)
    return run_reports(warehouse, reports, source, populations, rules)
