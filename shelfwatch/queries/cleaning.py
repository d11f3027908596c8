"""Queries for the individual report cleaning steps and the three silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.firms import firm_key
from shelfwatch.functions.states import exposed_states
from shelfwatch.layers import silver
from shelfwatch.layers.cleaning import clean_reports
from shelfwatch.plans import exports
from shelfwatch.queries.inputs import Inputs, create_scratch_warehouse
from shelfwatch.schemas import DATE_FIELDS, SILVER_EXPOSURE, SILVER_FIRM, SILVER_RECALL
from shelfwatch.storage.scratch import new_scratch_path


def resolve_firm_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each firm name variant with its normalized key and report count."""
    name_counts = Inputs(spark, folder).reports().groupBy("recalling_firm").count()
    return name_counts.withColumn("firm_key", firm_key("recalling_firm")).selectExpr(
        "recalling_firm", "firm_key", "count AS reports"
    )


def parse_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, validate and repair each report's four dates, and derive lags and date parts."""
    return clean_reports(Inputs(spark, folder).reports()).select(
        "ingest_seq",
        *DATE_FIELDS,
        "dates_swapped",
        "days_to_report",
        "days_to_classify",
        "initiated_year",
        "initiated_month",
    )


def tag_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each report using the first hazard rule that matches its recall reason."""
    return clean_reports(Inputs(spark, folder).reports()).select(
        "ingest_seq", "hazard_tag"
    )


def extract_states(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each report's distribution text into a nationwide flag and a list of state codes."""
    return clean_reports(Inputs(spark, folder).reports()).select(
        "ingest_seq", "is_nationwide", exposed_states().alias("states")
    )


def extract_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first integer from each report's free-text quantity."""
    return clean_reports(Inputs(spark, folder).reports()).select(
        "ingest_seq", "qty_cases"
    )


def flag_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each report's class rank and its Class I, nationwide and stale-status flags."""
    return clean_reports(Inputs(spark, folder).reports()).select(
        "ingest_seq", "class_rank", "is_class_i", "is_nationwide", "is_stale_ongoing"
    )


def silver_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cleaned, typed recall table, deduplicated to the first report of each recall."""
    recalls = silver.recalls(Inputs(spark, folder).reports())
    return create_scratch_warehouse(spark).replace(SILVER_RECALL, recalls)


def silver_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bridge table between recalls and their exposed states."""
    recalls = Inputs(spark, folder).recalls(*silver.REACH_INPUTS)
    return create_scratch_warehouse(spark).replace(
        SILVER_EXPOSURE, silver.explode_exposures(recalls)
    )


def silver_firm(spark: SparkSession, folder: str) -> DataFrame:
    """Build the firm dimension with an example name, name variant count and most common state."""
    recalls = Inputs(spark, folder).recalls(*silver.FIRM_INPUTS)
    return create_scratch_warehouse(spark).replace(
        SILVER_FIRM, silver.build_firm_dimension(recalls)
    )


def iso_date_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all recalls for text-only consumers and read their dates back as ISO strings."""
    export_path = new_scratch_path(spark, "export")
    exports.export_recalls(
        Inputs(spark, folder).recalls(*SILVER_RECALL.columns), export_path
    )
    return exports.read_exported_recalls(spark, export_path).select(
        "recall_number", *DATE_FIELDS
    )
