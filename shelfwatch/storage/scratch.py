"""Materialize intermediate results so that they survive executor loss.

Results are written to the shared directory set by ``spark.checkpoint.dir``. Lazy DataFrames may
still read from it after a job returns, so cleanup is left to that directory's retention policy.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.storage import filesystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# By default, Parquet checks the page size only after 100 rows. Large rows then produce huge pages,
# and the codecs retain off-heap buffers of that size for the lifetime of the executor.
_BOUNDED_PAGE_OPTIONS = {"parquet.page.size.row.check.min": "1"}

_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return filesystem.join(_get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet staging table and read it back.

    Unlike a checkpoint, this allows downstream column pruning and gives Spark accurate size
    statistics for choosing between broadcast and shuffle joins.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.options(**_BOUNDED_PAGE_OPTIONS).parquet(path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def discard(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`stage`. Do not read them afterwards."""
    for df in staged_dfs:
        if df not in _staged_paths:
            raise ValueError("only a table that this run has staged can be discarded")
        filesystem.remove(df.sparkSession, _staged_paths.pop(df))


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfwatch-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir
