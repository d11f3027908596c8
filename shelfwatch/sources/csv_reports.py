"""Spreadsheet-friendly CSV reports: each is a folder of files with headers, ordered by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.schemas import to_ddl
from shelfwatch.storage import filesystem

# Standard CSV. By default Spark would escape quotes with backslashes and trim values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write(rows: DataFrame, folder: str, name: str) -> None:
    """Write rows to ``<folder>/<name>`` in their current order, overwriting any existing export."""
    rows.write.options(**_CSV_OPTIONS).csv(
        filesystem.join(folder, name), mode="overwrite"
    )


def read(
    spark: SparkSession, folder: str, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a report, adding ``file_name`` and a ``position`` that increases within each file."""
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS).schema(
        to_ddl(columns)
    )
    return reader.csv(filesystem.join(folder, name)).selectExpr(
        "*", "_metadata.file_name", "monotonically_increasing_id() AS position"
    )
