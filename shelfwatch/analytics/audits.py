"""Data quality audits of raw input: defects, changes over time and data dropped by cleaning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import utc_timestamp
from shelfwatch.functions.firms import is_known_firm
from shelfwatch.functions.planning import pushdown_barrier
from shelfwatch.functions.states import is_unparsed
from shelfwatch.layers import bronze, gold
from shelfwatch.layers.cleaning import clean_reports
from shelfwatch.operators.joins import null_safe_join, semi_join
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.schemas import (
    ARRIVAL_KEY,
    DATE_FIELDS,
    REPORT_COLUMNS,
    REPORT_FIELDS,
    Table,
)
from shelfwatch.sources import api, landing
from shelfwatch.sources.documents import LEAF_TYPES_PROJECTION, text_projection
from shelfwatch.storage.scratch import stage

DEFECTIVE_REPORTS = Table(
    "defective_reports",
    {"ingest_seq": "bigint", **REPORT_COLUMNS, "defects": "array<string>"},
)


def profile_fields(reports: DataFrame) -> DataFrame:
    """Profile each report field: null, empty and distinct counts, maximum length and mode."""
    value_counts = (
        reports.unpivot([], list(REPORT_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    # Ensure every field has an output row even when the input is empty.
    placeholders = reports.sparkSession.range(1).select(
        F.explode(F.lit(list(REPORT_FIELDS))), F.lit(None).cast("string"), F.lit(0)
    )
    return (
        value_counts.union(placeholders)
        .groupBy("field_name")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS null_values"),
            F.expr("sum(if(value = '', count, 0)) AS empty_values"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            F.expr("max(if(value IS NULL, 0, count)) AS top_count"),
        )
    )


def find_duplicate_recall_numbers(reports: DataFrame) -> DataFrame:
    """Return duplicated recall numbers, including null, with the first report's ``kept_seq``.

    The result is materialized so that Spark can broadcast it when it is small, avoiding a shuffle
    of the wide raw rows, and can otherwise split partitions skewed by a very common number.
    """
    counts = reports.groupBy("recall_number").agg(
        F.expr("count(*) AS reports"), F.expr("min(ingest_seq) AS kept_seq")
    )
    return stage(counts.filter("reports > 1").drop("reports"), "repeated-numbers")


def find_defective_reports(
    reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return raw reports that fail any data quality check, listing the failures in ``defects``."""
    with_kept_seq = null_safe_join(
        reports, find_duplicate_recall_numbers(reports), ["recall_number"], "left"
    )
    bad_date_conditions = (
        f"{raw} IS NOT NULL AND {parsed} IS NULL" for parsed, raw in DATE_FIELDS.items()
    )
    defects = _matching_condition_names(
        {
            "no_number": F.expr("recall_number IS NULL OR recall_number = ''"),
            "repeat": F.expr("kept_seq < ingest_seq"),
            "unknown_firm": ~is_known_firm(),
            "undated": F.isnull("initiated_on"),
            "bad_date": F.expr(" OR ".join(bad_date_conditions)),
            "inverted_dates": F.col("dates_swapped"),
            "unranked": F.isnull("class_rank"),
            "stale_ongoing": F.expr("is_stale_ongoing = 1"),
            "unparsed_distribution": is_unparsed(),
        }
    )
    return (
        clean_reports(with_kept_seq, rules)
        .withColumn("defects", pushdown_barrier(defects))
        .filter("size(defects) > 0")
        .withColumnsRenamed(
            {"recalling_firm_raw": "recalling_firm", "firm_state": "state"}
        )
        .select(*DEFECTIVE_REPORTS.columns)
    )


def find_duplicate_conflicts(reports: DataFrame) -> DataFrame:
    """Return duplicated recall numbers with the fields that conflict across their reports."""
    versions = (
        semi_join(reports, find_duplicate_recall_numbers(reports), ["recall_number"])
        .groupBy(*REPORT_FIELDS)
        .agg(
            F.expr("count(*) AS reports"),
            F.expr("min(ingest_seq) AS kept_seq"),
            F.expr("max(ingest_seq) AS last_seq"),
        )
    )
    conflict_conditions = {
        name: F.expr(
            f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        )
        for name in sorted(set(REPORT_FIELDS) - {"recall_number"})
    }
    return versions.groupBy("recall_number").agg(
        F.expr("sum(reports) AS reports"),
        F.expr("min(kept_seq) AS kept_seq"),
        F.expr("max(last_seq) AS last_seq"),
        F.expr("count(*) AS distinct_versions"),
        _matching_condition_names(conflict_conditions).alias("conflicting_fields"),
    )


def landing_audit(
    files: DataFrame, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Parse landing files once and return a per-file audit and the unreadable files.

    The audit gives each file's parse outcome, its record counts and its all-null fields.
    """
    presence_flags = {
        f"has_{name}": F.col("record")[name].isNotNull() for name in REPORT_FIELDS
    }
    metadata_columns = (
        *landing.QUARANTINE.columns,
        "outcome",
        "record_no",
        *presence_flags,
    )
    records = landing.parse_file_records(files, text_projection()).withColumns(
        presence_flags
    )
    cleaned = clean_reports(records.select(*metadata_columns, "record.*"), rules)
    parsed = stage(
        cleaned.select(*metadata_columns, "recall_number", "initiated_on"),
        "landing-records",
    )
    all_null_conditions = {
        name: F.expr(f"count(record_no) > 0 AND NOT bool_or(has_{name})")
        for name in sorted(REPORT_FIELDS)
    }
    audit = parsed.groupBy("file_name", "outcome").agg(
        F.expr("count(record_no) AS records"),
        F.expr("count(record_no) - count(recall_number) AS unnumbered"),
        F.expr("count(record_no) - count(initiated_on) AS undated"),
        _matching_condition_names(all_null_conditions).alias("blank_fields"),
    )
    return audit, parsed.filter("outcome = 'unreadable'").select(
        *landing.QUARANTINE.columns
    )


def audit_schema_drift(pages: DataFrame) -> DataFrame:
    """List the field paths the API returned each month, with counts by value type."""
    monthly_pages = pages.selectExpr(
        "trunc(date(fetched_at), 'month') AS period", "body"
    )
    records = api.parse_page_records(monthly_pages, LEAF_TYPES_PROJECTION)
    # Most records share a few schemas, so aggregate by schema before exploding into fields.
    schema_counts = (
        records.filter("record_no IS NOT NULL")
        .groupBy("period", F.map_entries("record").alias("leaves"))
        .count()
    )
    monthly_totals = schema_counts.groupBy("period").agg(
        F.expr("sum(count) AS month_records")
    )
    field_counts = (
        schema_counts.selectExpr(
            "period", "count", "inline_outer(leaves) AS (field_path, kind)"
        )
        .filter("field_path IS NOT NULL")
        .groupBy("period", "field_path")
        .agg(
            F.expr("sum(count) AS present"),
            F.expr("sum(if(kind = 'null', count, 0)) AS null_values"),
            F.expr("sum(if(kind = 'string', count, 0)) AS string_values"),
            F.expr("sum(if(kind = 'number', count, 0)) AS number_values"),
        )
    )
    return field_counts.join(monthly_totals, "period").selectExpr(
        "*", "period = min(period) OVER (PARTITION BY field_path) AS is_new"
    )


def compute_restatement(
    bronze_rows: DataFrame, cutoff: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare yearly hazard counts as of just before ``cutoff`` (UTC) with the current counts.

    Both snapshots are computed in one pass over bronze, which must include its internal columns.
    """
    fields = (
        "recall_number",
        "classification",
        "reason_for_recall",
        "recall_initiation_date",
        "report_date",
    )
    recall_attributes = F.struct("hazard_tag", "initiated_year", "is_class_i")
    arrival_key = F.struct(*ARRIVAL_KEY)
    is_before_cutoff = F.col("landed_at") < utc_timestamp(cutoff)
    first_reports = (
        clean_reports(bronze.parse_reports(bronze_rows, fields), rules)
        .groupBy("recall_number")
        .agg(
            F.min_by(recall_attributes, F.when(is_before_cutoff, arrival_key)).alias(
                "first_then"
            ),
            F.min_by(recall_attributes, arrival_key).alias("first_now"),
        )
    )
    snapshots = first_reports.selectExpr(
        "stack(2, true, first_then, false, first_now) AS (is_then, recall)"
    ).select("is_then", "recall.*")
    return (
        gold.filter_dated_recalls(snapshots)
        .groupBy("hazard_tag", "initiated_year")
        .agg(
            F.expr("count_if(is_then) AS recalls_then"),
            F.expr("count_if(is_then AND is_class_i = 1) AS class_i_then"),
            F.expr("count_if(NOT is_then) AS recalls_now"),
            F.expr("count_if(NOT is_then AND is_class_i = 1) AS class_i_now"),
        )
        .withColumn("restated_by", F.expr("recalls_now - recalls_then"))
    )


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
