"""Backfill a streaming job's tables by replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.concurrency import run_concurrently
from shelfwatch.storage import filesystem
from shelfwatch.storage.scratch import new_scratch_path


def replay_as_stream(
    df: DataFrame,
    order_by: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = 3,
) -> None:
    """Replay all rows unchanged, in batches ascending by the numeric SQL expression ``order_by``.

    A batch may span any number of files. The query is started once per batch, resuming from its
    checkpoint between batches. Each replay creates a new source, so the job must not have run before.
    """
    spark = df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    pending_dir = filesystem.join(replay_dir, "pending")
    inbox_dir = filesystem.join(replay_dir, "inbox")

    sort_key = F.expr(order_by)
    quantiles = [batch_id / batches for batch_id in range(1, batches + 1)]
    upper_bounds = (
        df.select(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    )
    batch_id_col = sum(
        ((sort_key > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )

    def write_batch(batch_id: int) -> None:
        df.filter(batch_id_col == batch_id).write.parquet(
            filesystem.join(pending_dir, str(batch_id))
        )

    run_concurrently(
        spark, *(partial(write_batch, batch_id) for batch_id in range(batches))
    )

    stream_df = spark.readStream.schema(df.schema).parquet(
        filesystem.join(inbox_dir, "*")
    )
    for name in map(str, range(batches)):
        filesystem.move(
            spark, filesystem.join(pending_dir, name), filesystem.join(inbox_dir, name)
        )
        start_query(stream_df).awaitTermination()
