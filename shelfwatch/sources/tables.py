"""Input tables, each stored as a ``<name>.parquet`` file or folder under a common input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.rules import STATE_POPULATION_K
from shelfwatch.schemas import REPORT_COLUMNS, Table, to_ddl
from shelfwatch.storage import filesystem

RECALL_REPORTS = Table(
    "recall_reports",
    {"ingest_seq": "bigint", "landed_at": "timestamp_ntz", **REPORT_COLUMNS},
)
REPORT_FEED = Table(
    "report_feed",
    {
        "feed_seq": "bigint",
        "published_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
        **REPORT_COLUMNS,
    },
)
# No declared columns: the nesting varies, so the schema is inferred from the files.
NESTED_REPORTS = Table("nested_reports", {})
API_PAGES = Table(
    "api_pages",
    {
        "page_id": "bigint",
        "pull_id": "bigint",
        "page_skip": "int",
        "page_limit": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
)
LANDING_FILES = Table(
    "landing_files",
    {"file_name": "string", "landed_at": "timestamp_ntz", "content": "string"},
)
HAZARD_REVIEWS = Table(
    "hazard_reviews",
    {
        "review_id": "bigint",
        "recall_number": "string",
        "hazard_family": "string",
        "reviewed_at": "timestamp_ntz",
    },
)
FIRM_PAIR_REVIEWS = Table(
    "firm_pair_reviews",
    {
        "pair_id": "bigint",
        "name_a": "string",
        "name_b": "string",
        "same_firm": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
)
STATE_POPULATION = Table(
    "state_population", {"state": "string", "pop_k": "int", "state_name": "string"}
)


def input_path(folder: str, table: Table) -> str:
    """Return the path of a table in the input folder."""
    return filesystem.join(folder, f"{table.name}.parquet")


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet using the table's declared schema.

    Columns missing from the files are read as null. A missing path raises an error.
    """
    reader = spark.read.schema(to_ddl(table.columns)) if table.columns else spark.read
    return reader.parquet(str(path))


def read_input(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from the input folder."""
    return read_parquet(spark, input_path(folder, table), table)


def default_populations(spark: SparkSession) -> DataFrame:
    """Return the built-in state populations, for callers that do not supply their own table."""
    values = ", ".join(
        f"('{state}', {pop_k})" for state, pop_k in STATE_POPULATION_K.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS populations(state, pop_k)")
