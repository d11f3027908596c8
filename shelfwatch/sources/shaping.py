"""Normalize batches with different schemas to the flat schema that cleaning expects."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from shelfwatch.operators.joins import union_by_name
from shelfwatch.schemas import EXPECTED_FIELDS, PRIVATE_PREFIX, REPORT_COLUMNS

# Raw fields renamed in silver to distinguish them from the resolved firm and exposure states.
_SILVER_COLUMN_RENAMES = {"recalling_firm": "recalling_firm_raw", "state": "firm_state"}


def flatten(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Flatten nested structs, naming each public leaf column after its last path segment.

    Arrays are treated as leaves, and a null struct yields null leaves. Private columns, structs and
    leaves are dropped, except for the columns in ``keep``. Duplicate leaf names raise ValueError,
    since keeping only one would lose data.
    """
    paths: dict[str, tuple[str, ...]] = {}
    for path in _iter_public_leaf_paths(df.schema):
        name = _last_segment(path[-1])
        if name in paths:
            existing_path = ".".join(paths[name])
            conflicting_path = ".".join(path)
            raise ValueError(
                f"'{existing_path}' and '{conflicting_path}' would both become column '{name}'"
            )
        paths[name] = path
    paths |= {name: (name,) for name in keep if name in df.columns}
    if (
        all(path == (name,) for name, path in paths.items())
        and list(paths) == df.columns
    ):
        return df
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(name)}"
            for name, path in paths.items()
        )
    )


def to_raw_reports(df: DataFrame, sequence_col: str = "ingest_seq") -> DataFrame:
    """Flatten a DataFrame into raw reports, using ``sequence_col`` as the arrival order.

    Report fields are cast to strings; other public leaf fields are unchanged. Raises ValueError if
    ``sequence_col`` is missing or not an integer column, since the arrival order would be unknown.
    """
    flat_df = flatten(df)
    if sequence_col not in flat_df.columns or not isinstance(
        flat_df.schema[sequence_col].dataType, IntegralType
    ):
        raise ValueError(
            f"reports need an integer column '{sequence_col}' as their order of arrival"
        )
    if sequence_col != "ingest_seq" and "ingest_seq" in flat_df.columns:
        raise ValueError(
            f"'{sequence_col}' and 'ingest_seq' would both give the order of arrival"
        )
    target_types = {
        sequence_col: "bigint",
        "landed_at": "timestamp_ntz",
        **REPORT_COLUMNS,
    }
    casts = {
        name: F.col(quoted(name)).cast(target_types[name])
        for name, source_type in flat_df.dtypes
        if target_types.get(name, source_type) != source_type
    }
    return flat_df.withColumns(casts).withColumnRenamed(sequence_col, "ingest_seq")


def with_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Add missing columns from ``defaults``, a mapping of column names to SQL expressions."""
    existing_columns = set(df.columns)
    default_exprs = [
        f"{sql} AS {quoted(name)}"
        for name, sql in defaults.items()
        if name not in existing_columns
    ]
    return df.selectExpr("*", *default_exprs) if default_exprs else df


def move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    """Move the named columns to the front in the given order, ignoring any that are missing."""
    leading_columns = [name for name in names if name in df.columns]
    return df.select(*map(quoted, dict.fromkeys((*leading_columns, *df.columns))))


def silver_name(field: str) -> str:
    """Return the silver column name for a raw report field."""
    return _SILVER_COLUMN_RENAMES.get(field, field)


def conform_schema(reports: DataFrame) -> DataFrame:
    """Flatten reports, apply silver column names and add missing fields as null strings."""
    expected_columns = map(silver_name, EXPECTED_FIELDS)
    renamed_df = flatten(reports).withColumnsRenamed(_SILVER_COLUMN_RENAMES)
    return with_defaults(
        renamed_df, dict.fromkeys(expected_columns, "CAST(NULL AS string)")
    )


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten and union named batches, keeping all public fields and duplicate rows."""
    return union_by_name(
        *(
            flatten(df).select(F.lit(name).alias("source"), "*")
            for name, df in batches.items()
        )
    )


def quoted(name: str) -> str:
    """Quote a column name for SQL so that dots and other special characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def _iter_public_leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema.fields:
        if any(name.startswith(PRIVATE_PREFIX) for name in field.name.split(".")):
            continue
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *path) for path in _iter_public_leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def _last_segment(name: str) -> str:
    return name.rpartition(".")[2]
