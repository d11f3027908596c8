"""Parse JSON and CSV landing files into raw reports.

The functions take *files*: a DataFrame of ``file_name``, ``landed_at`` and ``content``, which comes
from :mod:`shelfwatch.sources.folders` or a table. These formats are not splittable, so parsing is
parallelized per file. For bulk data, prefer JSON Lines (:mod:`shelfwatch.sources.json_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.ranking import with_row_number
from shelfwatch.schemas import REPORT_FIELDS, Table
from shelfwatch.sources.documents import (
    PUBLIC_FIELDS_PROJECTION,
    RecordProjection,
    explode_documents,
    text_projection,
)
from shelfwatch.sources.tables import LANDING_FILES
from shelfwatch.storage.scratch import stage

# Side outputs: the names of unreadable files, and a quarantine table with their full content.
UNREADABLE_FILES = Table("unreadable_files", {"file_name": "string"})
QUARANTINE = Table("landing_quarantine", LANDING_FILES.columns)

# Upper bound on records per file, given Spark's 2 GB file size limit.
_MAX_RECORDS_PER_FILE = 2**31


def parse_file_records(files: DataFrame, projection: RecordProjection) -> DataFrame:
    """Return one row per ``record``. A file without records yields a row with null ``record_no``.

    Rows keep the input columns and add ``format`` and ``outcome``. The outcome is ``ignored``
    unless the name ends in ``.json`` or ``.csv``, ``empty`` for a zero-length file, ``unreadable``
    for JSON that is not a single complete array or object, and ``read`` otherwise. ``content``
    is null unless the file is unreadable.
    """
    extension = F.regexp_substr("file_name", F.lit(r"(?<=\.)(?:json|csv)\z"))
    documents = files.withColumns(
        {
            "format": extension,
            "text": F.when(extension.isNotNull(), F.col("content")),
            "is_empty": F.col("content") == "",
        }
    )
    outcome = F.expr("""CASE WHEN format IS NULL THEN 'ignored'
                WHEN is_empty THEN 'empty'
                WHEN NOT is_readable THEN 'unreadable'
                ELSE 'read' END""")
    return (
        explode_documents(documents.drop("content"), projection)
        .withColumns({"outcome": outcome, "content": F.nullif("rejected", F.lit(""))})
        .drop("is_empty", "is_readable", "rejected")
    )


def scan(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the files once and return their reports and the names of unreadable files.

    Reports have untrimmed string columns and include their file name, record number and source.
    """
    records = parse_file_records(
        files.select("file_name", "content"), text_projection()
    ).selectExpr(
        "file_name",
        "record_no",
        "format || ':' || file_name AS source",
        "outcome",
        "record.*",
    )
    return _split_records_and_unreadable(stage(records, "landing-records"))


def scan_in_arrival_order(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse files like :func:`scan`, and prepare the reports for a pipeline run.

    Reports get an ``ingest_seq`` that puts JSON before CSV, then orders by file name and record
    number; only the file names are sorted to compute it. The file name, record number and unknown
    fields are preserved for bronze.
    """
    records = parse_file_records(files, PUBLIC_FIELDS_PROJECTION).selectExpr(
        *("file_name", "record_no", "outcome", "landed_at"),
        "to_json(record) AS _payload_json",
        *(f"record['{name}'] AS {name}" for name in REPORT_FIELDS),
    )
    reports, unreadable_files = _split_records_and_unreadable(
        stage(records, "landing-records")
    )
    file_names = reports.filter("record_no = 1").select("file_name").distinct()
    sort_keys = [~F.col("file_name").endswith(".json"), "file_name"]
    file_numbers = stage(
        with_row_number(file_names, sort_keys, "file_no"), "landing-order"
    )
    sequenced_reports = reports.join(file_numbers, "file_name", "left").selectExpr(
        f"file_no * {_MAX_RECORDS_PER_FILE} + record_no AS ingest_seq",
        *("landed_at", *REPORT_FIELDS, "_payload_json"),
        "file_name AS _file_name",
        "record_no AS _record_no",
    )
    return sequenced_reports, unreadable_files


def _split_records_and_unreadable(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        parsed.filter("record_no IS NOT NULL").drop("outcome"),
        parsed.filter("outcome = 'unreadable'").select("file_name"),
    )
