"""Exports for consumers outside Spark: five sorted CSV reports and the recalls as JSON Lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.dates import format_iso_date
from shelfwatch.layers import briefing
from shelfwatch.operators.joins import union_by_name
from shelfwatch.schemas import (
    DATE_FIELDS,
    FIRM_SCORECARD,
    HAZARD_MONTH,
    SILVER_RECALL,
    STATE_YEAR,
    Table,
)
from shelfwatch.sources import csv_reports, json_lines

WATCHLIST_REPORT = Table("firm_watchlist", FIRM_SCORECARD.columns, key=("firm_key",))
SCORECARD_REPORT = Table(
    "firm_scorecard_full", FIRM_SCORECARD.columns, key=("firm_key", "initiated_year")
)
STATE_REPORT = Table("state_year", STATE_YEAR.columns, key=("state", "initiated_year"))
HAZARD_REPORT = Table(
    "hazard_month",
    HAZARD_MONTH.columns,
    key=("hazard_tag", "initiated_year", "initiated_month"),
)
GATES_REPORT = Table(
    "quality_gates",
    {
        "name": "string",
        "value": "double",
        "threshold": "double",
        "comparator": "string",
        "passed": "boolean",
        "note": "string",
    },
    key=("name",),
)
REPORTS = (
    WATCHLIST_REPORT,
    SCORECARD_REPORT,
    STATE_REPORT,
    HAZARD_REPORT,
    GATES_REPORT,
)

RECALLS_ISO_EXPORT = Table(
    "recalls_iso", {**SILVER_RECALL.columns, **dict.fromkeys(DATE_FIELDS, "string")}
)


def build_sorted_reports(
    scorecard: DataFrame, states: DataFrame, hazards: DataFrame, gates: DataFrame
) -> dict[Table, DataFrame]:
    """Build the five reports, each ordered by a unique key so that exports are deterministic."""
    reports = {
        WATCHLIST_REPORT: briefing.get_latest_per_firm(scorecard).orderBy(
            briefing.watchlist_order()
        ),
        SCORECARD_REPORT: scorecard.orderBy(
            F.desc("initiated_year"), F.desc("recalls_rolling_3yr"), "firm_key"
        ),
        STATE_REPORT: states.orderBy(
            "initiated_year", F.desc_nulls_last("class_i_per_million"), "state"
        ),
        HAZARD_REPORT: hazards.orderBy(
            "initiated_year", "initiated_month", "hazard_tag"
        ),
        GATES_REPORT: gates,
    }
    return {report: df.select(*report.columns) for report, df in reports.items()}


def export_reports(
    scorecard: DataFrame,
    states: DataFrame,
    hazards: DataFrame,
    gates: DataFrame,
    folder: str,
) -> None:
    """Write the five reports under ``folder``. Large reports span part files ordered by name."""
    reports = build_sorted_reports(scorecard, states, hazards, gates)
    writes = (
        partial(csv_reports.write, reports[table], folder, table.name)
        for table in reports
    )
    run_concurrently(scorecard.sparkSession, *writes)


def read_export_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``report``, 1-based ``row_no`` and ``row_key`` of each exported row."""
    exported_rows = union_by_name(
        *(
            csv_reports.read(spark, folder, report.name, report.columns).select(
                F.lit(report.name).alias("report"),
                "file_name",
                "position",
                F.concat_ws("|", *report.key).alias("row_key"),
            )
            for report in REPORTS
        )
    )
    file_offset = F.expr(
        "sum(count) OVER (PARTITION BY report ORDER BY file_name) - count"
    )
    offsets = (
        exported_rows.groupBy("report", "file_name")
        .count()
        .withColumn("rows_before", file_offset)
    )
    file_row_no = F.row_number().over(
        Window.partitionBy("report", "file_name").orderBy("position")
    )
    return exported_rows.join(offsets, ["report", "file_name"]).select(
        "report", (F.col("rows_before") + file_row_no).alias("row_no"), "row_key"
    )


def export_recalls(recalls: DataFrame, folder: str) -> None:
    """Write recalls as JSON Lines under ``folder``, with the four date columns as ISO strings."""
    formatted = recalls.withColumns(
        {name: format_iso_date(name) for name in DATE_FIELDS}
    )
    json_lines.write(
        formatted.select(*RECALLS_ISO_EXPORT.columns), folder, RECALLS_ISO_EXPORT.name
    )


def read_exported_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``export_recalls``, leaving dates as strings."""
    return json_lines.read(
        spark, folder, RECALLS_ISO_EXPORT.name, RECALLS_ISO_EXPORT.columns
    )
