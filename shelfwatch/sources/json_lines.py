"""Read and write JSON Lines, a splittable format that distinguishes nulls from empty strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.planning import ROWS_PER_PARTITION, position_in_partition
from shelfwatch.operators.ranking import with_row_number
from shelfwatch.schemas import DELIVERY_FIELDS, PRIVATE_PREFIX, REPORT_COLUMNS, to_ddl
from shelfwatch.sources.shaping import flatten
from shelfwatch.sources.tables import RECALL_REPORTS
from shelfwatch.storage import filesystem
from shelfwatch.storage.scratch import stage

RAW_REPORTS_FOLDER = "raw_reports"

# Saved with each ``record`` of an API pull; sorting by these columns restores the pull order.
PULL_POSITION_COLUMNS = {
    "pull_id": "long",
    "page_skip": "int",
    "page_id": "long",
    "record_no": "long",
}

# Gzip files are not splittable, so cap the number of records per file.
_COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 25_000}


def write(df: DataFrame, folder: str, name: str, compressed: bool = False) -> None:
    """Write rows to ``<folder>/<name>`` with explicit nulls, overwriting any existing export.

    If ``compressed``, the files are ``.json.gz``. All readers in this module accept both forms.
    """
    writer = df.write.options(**_COMPRESSED_WRITE_OPTIONS) if compressed else df.write
    writer.json(filesystem.join(folder, name), mode="overwrite", ignoreNullFields=False)


def read(
    spark: SparkSession, folder: str, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read an export with an explicit schema. Malformed lines fail instead of becoming nulls."""
    return spark.read.json(
        filesystem.join(folder, name), to_ddl(columns), mode="FAILFAST"
    )


def save_reports(reports: DataFrame, folder: str, compressed: bool = False) -> None:
    """Save the public columns of raw reports, so that a run can be replayed."""
    write(flatten(reports), folder, RAW_REPORTS_FOLDER, compressed)


def load_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load saved raw reports with their values unchanged."""
    return read(spark, folder, RAW_REPORTS_FOLDER, RECALL_REPORTS.columns)


def scan_in_arrival_order(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read reports from the JSON Lines files at ``path``, with an ``ingest_seq``.

    Raw exports keep their stored sequence numbers and timestamps. Saved API pulls are ordered by
    their position columns, and plain flat reports by file path and line. Input that mixes these
    kinds has no common ordering and is rejected. Unknown fields are preserved for bronze.

    Every line is validated eagerly. Raw exports and pulls are not staged, so their files must not
    change while the result is in use.
    """
    parsed = _parse_lines(spark, path)
    kinds = {row.kind for row in parsed.select("kind").distinct().collect()}
    if len(kinds) > 1:
        raise ValueError(f"{path} mixes {' and '.join(sorted(kinds))} lines")
    if kinds == {"pull"}:
        parsed = _assign_sequence_numbers(parsed, "page", "record_no")
    elif kinds == {"plain"}:
        # Positions depend on the input splits, so materialize them before use.
        parsed = _assign_sequence_numbers(
            stage(parsed, "json-lines"), "block", "position"
        )
    return parsed.selectExpr(
        *("ingest_seq", "landed_at", *REPORT_COLUMNS, "_payload_json"),
        "coalesce(from_feed, false) AS from_feed",
        "page.pull_id AS _pull_id",
        "record_no AS _record_no",
    )


def _parse_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse each line and detect its kind. Each file block is parsed by its own task."""
    input_columns = {
        **RECALL_REPORTS.columns,
        "from_feed": "boolean",
        **PULL_POSITION_COLUMNS,
        "record": "map<string, string>",
    }
    public_fields = F.map_filter(
        F.from_json("value", "map<string, variant>"),
        lambda name, _: ~(
            name.startswith(PRIVATE_PREFIX) | name.isin(*DELIVERY_FIELDS)
        ),
    )
    return (
        spark.read.text(filesystem.escape_glob(path), recursiveFileLookup=True)
        .filter(F.col("value").rlike(r"\S"))
        .select(
            "value",
            F.inline(
                F.array(
                    F.from_json("value", to_ddl(input_columns), {"mode": "FAILFAST"})
                )
            ),
            F.expr("struct(_metadata.file_path, _metadata.file_block_start) AS block"),
            F.expr(
                "convert_timezone('UTC', _metadata.file_modification_time) AS modified_at"
            ),
        )
        .select(
            F.expr("nvl2(record, 'pull', nvl2(ingest_seq, 'raw', 'plain')) AS kind"),
            *("ingest_seq", "from_feed", "block", "record_no"),
            position_in_partition().alias("position"),
            F.struct("pull_id", "page_skip", "page_id").alias("page"),
            F.coalesce("landed_at", "modified_at").alias("landed_at"),
            F.coalesce(F.to_json("record"), F.to_json(public_fields)).alias(
                "_payload_json"
            ),
            *(
                F.coalesce(F.col("record")[name], name).alias(name)
                for name in REPORT_COLUMNS
            ),
        )
    )


def _assign_sequence_numbers(
    lines: DataFrame, group_col: str, position_col: str
) -> DataFrame:
    """Assign ``ingest_seq`` by group and position within it, sorting only the distinct groups."""
    groups = with_row_number(
        lines.select(group_col).distinct(), [group_col], "group_no"
    )
    ingest_seq = F.col("group_no") * ROWS_PER_PARTITION + F.col(position_col)
    return lines.join(stage(groups, "json-order"), group_col, "left").withColumn(
        "ingest_seq", ingest_seq
    )
