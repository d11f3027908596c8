"""Corpus table schemas and helpers for the intermediate tables that operators derive from them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.storage import filesystem
from shelfwatch.storage.scratch import stage

# Assumes a few numeric columns per row, which keeps a broadcast under about 100 MB.
MAX_BROADCAST_ROWS = 500_000

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` Parquet table from ``folder``."""
    return spark.read.schema(_SCHEMAS[name]).parquet(
        filesystem.join(folder, f"{name}.parquet")
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def null_safe_id() -> Column:
    """Return ``doc_id`` as a join key, replacing null with a sentinel that sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))


def restore_doc_id(id_col: Column) -> Column:
    """Convert a ``null_safe_id`` value back to the original nullable ``doc_id``."""
    return F.nullif(id_col, F.lit(_NULL_ID_SENTINEL))


def average_labels(labels: DataFrame, label: str) -> DataFrame:
    """Return the mean of the binary labels for each ``doc_id`` as ``label``, ignoring nulls."""
    labeled_df = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return labeled_df.groupBy("doc_id").agg(
        F.avg(F.col(label).cast("double")).alias("label")
    )


def materialize_lookup(
    rows: DataFrame, label: str, weight: Column | None = None
) -> DataFrame:
    """Materialize a narrow lookup table for joining to texts, and broadcast it if it is small.

    Broadcasting avoids shuffling the texts. Tables over ``MAX_BROADCAST_ROWS`` use a regular
    join. A row containing an array counts as ``weight`` rows toward that limit.
    """
    staged_df = stage(rows, label)
    weighted_count = (
        staged_df.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0] or 0
    )
    return F.broadcast(staged_df) if weighted_count <= MAX_BROADCAST_ROWS else staged_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files as soon as each action completes.

    Use this for steps that materialize their result and will not need those files again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
