"""Helper expressions for Spark query planning and execution, independent of business logic."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the ID range that monotonically_increasing_id() reserves for each partition.
ROWS_PER_PARTITION = 2**33


def collection_literal(value: list | dict, sql_type: str) -> Column:
    """Build a single literal from a list or dict. ``F.lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def position_in_partition() -> Column:
    """Return a row's zero-based index within its partition, always below ``ROWS_PER_PARTITION``."""
    return F.monotonically_increasing_id() % ROWS_PER_PARTITION


def pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown through a derived column without changing its value.

    Spark pushes a filter below a projection by inlining the projected expressions, which repeats
    expensive parsing for each row. A filter on a generator's output is not pushed down.
    """
    return F.explode(F.array(column))
