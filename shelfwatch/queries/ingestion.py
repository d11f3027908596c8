"""Queries that ingest files, API responses and nested records as raw reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.layers import bronze
from shelfwatch.plans import pulls
from shelfwatch.queries.inputs import Inputs, create_scratch_warehouse
from shelfwatch.schemas import BRONZE, REPORT_FIELDS
from shelfwatch.sources import api, json_lines, landing, shaping
from shelfwatch.sources.tables import API_PAGES, LANDING_FILES, NESTED_REPORTS
from shelfwatch.storage.scratch import new_scratch_path


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse JSON and CSV landing files into raw reports with their source and position."""
    reports, unreadable_files = landing.scan(Inputs(spark, folder).read(LANDING_FILES))
    create_scratch_warehouse(spark).replace(landing.UNREADABLE_FILES, unreadable_files)
    return reports


def api_results_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse saved API responses into flat raw reports."""
    reports, malformed_pages = api.scan(Inputs(spark, folder).read(API_PAGES))
    create_scratch_warehouse(spark).replace(api.MALFORMED_PAGES, malformed_pages)
    return reports


def api_pull_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each API pull's size and outcome, saving accepted pulls for replay."""
    pages = Inputs(spark, folder).read(API_PAGES)
    return pulls.load_pulls(pages, new_scratch_path(spark, "pulls"), compressed=True)


def flatten_nested_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten nested records into the schema that the cleaning step expects."""
    flat_reports = shaping.conform_schema(Inputs(spark, folder).read(NESTED_REPORTS))
    return shaping.move_columns_first(
        flat_reports, "record_id", *map(shaping.silver_name, REPORT_FIELDS)
    )


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the bulk, feed and nested reports, preserving duplicates and all fields."""
    inputs = Inputs(spark, folder)
    batches = {
        "recall_reports": inputs.reports().withColumnRenamed(
            "ingest_seq", "source_seq"
        ),
        "report_feed": inputs.feed().withColumnRenamed("feed_seq", "source_seq"),
        "nested_reports": inputs.read(NESTED_REPORTS).withColumnRenamed(
            "record_id", "source_seq"
        ),
    }
    return shaping.move_columns_first(
        shaping.union_batches(batches), "source", "source_seq", *REPORT_FIELDS
    )


def raw_json_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the raw reports through JSON Lines files without data loss."""
    raw_path = new_scratch_path(spark, "raw")
    json_lines.save_reports(Inputs(spark, folder).reports(), raw_path, compressed=True)
    return json_lines.load_reports(spark, raw_path).drop("landed_at")


def bronze_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Write each raw report to bronze, unmodified, as a recall number and a JSON payload."""
    return create_scratch_warehouse(spark).replace(
        BRONZE, bronze.serialize_reports(Inputs(spark, folder).reports())
    )
