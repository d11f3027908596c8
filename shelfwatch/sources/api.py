"""Parse saved responses from a paginated API into raw reports.

The functions take *pages*: a DataFrame with a ``page_id`` and a ``body``, which should be a JSON
object whose top-level ``results`` array holds the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.schemas import Table
from shelfwatch.sources.documents import (
    RecordProjection,
    explode_documents,
    text_projection,
)
from shelfwatch.storage.scratch import stage

# Side output: pages whose body is not a single valid JSON object.
MALFORMED_PAGES = Table("broken_pages", {"page_id": "bigint"})


def parse_page_records(pages: DataFrame, projection: RecordProjection) -> DataFrame:
    """Return one row per ``record``. A page without records yields a row with null ``record_no``.

    ``is_readable`` is false if the body is null, truncated or not a JSON object.
    """
    return explode_documents(_to_documents(pages), projection).drop(
        "format", "rejected"
    )


def scan(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the pages once and return their reports and the IDs of malformed pages.

    Reports are flattened to string columns and include their page ID and record number.
    """
    records = parse_page_records(pages.select("page_id", "body"), text_projection())
    parsed = stage(
        records.select("page_id", "record_no", "is_readable", "record.*"), "pages"
    )
    return (
        parsed.filter("record_no IS NOT NULL").drop("is_readable"),
        parsed.filter("NOT is_readable").select("page_id"),
    )


def _to_documents(pages: DataFrame) -> DataFrame:
    return pages.withColumnRenamed("body", "text").withColumn(
        "format", F.lit("envelope")
    )
