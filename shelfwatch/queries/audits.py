"""Data quality audits of the raw input and the cleaned output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analytics import audits, hazards, states
from shelfwatch.layers import bronze
from shelfwatch.queries.inputs import Inputs, create_scratch_warehouse
from shelfwatch.schemas import BRONZE
from shelfwatch.sources import landing
from shelfwatch.sources.tables import API_PAGES, HAZARD_REVIEWS, LANDING_FILES


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each landing file's outcome, records and blank fields; quarantine unreadable files."""
    audit, unreadable_files = audits.landing_audit(
        Inputs(spark, folder).read(LANDING_FILES)
    )
    create_scratch_warehouse(spark).replace(landing.QUARANTINE, unreadable_files)
    return audit


def api_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Audit schema drift by listing the fields and value types the API returned each month."""
    return audits.audit_schema_drift(Inputs(spark, folder).read(API_PAGES))


def raw_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw field's missing values, distinct values, lengths and most common value."""
    return audits.profile_fields(Inputs(spark, folder).reports())


def report_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Store defective raw reports for review and return the defects found in each."""
    defective_reports = audits.find_defective_reports(Inputs(spark, folder).reports())
    stored_reports = create_scratch_warehouse(spark).replace(
        audits.DEFECTIVE_REPORTS, defective_reports
    )
    return stored_reports.select("ingest_seq", "recall_number", "defects")


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find recall numbers with multiple reports and list their conflicting fields."""
    return audits.find_duplicate_conflicts(Inputs(spark, folder).reports())


def bronze_replay_as_of(
    spark: SparkSession, folder: str, cut_off: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Compute how reports that landed at or after ``cut_off`` restated the yearly hazard counts."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(BRONZE, bronze.serialize_reports(Inputs(spark, folder).reports()))
    return audits.compute_restatement(warehouse.read(BRONZE, internal=True), cut_off)


def state_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count parsing errors per state: ordinary words matched as its code, and missed full names."""
    inputs = Inputs(spark, folder)
    recalls = inputs.recalls("is_nationwide", "distribution_pattern")
    return states.audit_state_parsing(recalls, inputs.populations())


def hazard_rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report the hazard matches that each rule shadows under first-match tagging."""
    return hazards.compute_rule_overlap(
        Inputs(spark, folder).recalls("reason_for_recall", "is_class_i")
    )


def untagged_reason_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 unigrams and bigrams most typical of recall reasons that match no rule."""
    recalls = Inputs(spark, folder).recalls(
        "reason_for_recall", "hazard_tag", "is_class_i"
    )
    return hazards.find_untagged_phrases(recalls)


def hazard_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample 100 unreviewed recalls per hazard tag for manual review of the rules."""
    inputs = Inputs(spark, folder)
    recalls = inputs.recalls(
        "hazard_tag", "reason_for_recall", "initiated_year", "is_class_i"
    )
    return hazards.sample_for_review(recalls, inputs.read(HAZARD_REVIEWS))
