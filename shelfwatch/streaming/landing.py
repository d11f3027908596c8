"""Ingest landing files into the bronze layer as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.schemas import Table, to_ddl
from shelfwatch.sources import landing
from shelfwatch.sources.documents import PUBLIC_FIELDS_PROJECTION
from shelfwatch.storage.warehouse import Warehouse
from shelfwatch.streaming.sinks import start

BRONZE_LANDING = Table(
    "bronze_landing",
    {
        "file_name": "string",
        "record_no": "bigint",
        "recall_number": "string",
        "payload_json": "string",
    },
    internal={"outcome": "string"},
)


def start_landing_bronze(
    files_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each landing record once, with all its public fields as JSON.

    Records and unreadable file names go to two partitions of the same file sink, so each file is
    parsed once and Spark commits both atomically.
    """
    records_df = (
        landing.parse_file_records(
            files_df.select("file_name", "content"), PUBLIC_FIELDS_PROJECTION
        )
        .filter("record_no IS NOT NULL OR outcome = 'unreadable'")
        .selectExpr(
            "file_name",
            "record_no",
            "record['recall_number'] AS recall_number",
            "to_json(record) AS payload_json",
            "outcome",
        )
    )
    writer = records_df.writeStream.format("parquet").option(
        "path", warehouse.path(BRONZE_LANDING.name)
    )
    return start(
        writer.partitionBy("outcome"), warehouse, BRONZE_LANDING.name, interval
    )


def read_landing_records(warehouse: Warehouse) -> DataFrame:
    """Return the records ingested so far."""
    return (
        _read_bronze_landing(warehouse)
        .filter("outcome = 'read'")
        .select(*BRONZE_LANDING.columns)
    )


def read_unreadable_file_names(warehouse: Warehouse) -> DataFrame:
    """Return the names of the files that the stream could not read."""
    return (
        _read_bronze_landing(warehouse)
        .filter("outcome = 'unreadable'")
        .select("file_name")
    )


def _read_bronze_landing(warehouse: Warehouse) -> DataFrame:
    reader = warehouse.spark.read.schema(to_ddl(BRONZE_LANDING.stored_columns))
    return reader.parquet(warehouse.path(BRONZE_LANDING.name))
