"""Apply vectorised functions to a text column in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfwatch.llm.arrays import changes
from shelfwatch.session import limit_arrow_batches

Item = TypeVar("Item")

SLICE_BYTES = 2**20


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def with_arrow_columns(
    rows: DataFrame,
    source: Column,
    batch_fn: Callable[[pa.Array], Iterable],
    **columns: pa.DataType,
) -> DataFrame:
    """Add ``columns`` by applying ``batch_fn`` to the non-null binary column ``source``.

    ``batch_fn`` takes a slice of values and returns one array or list per output column. Existing
    columns with the same names are replaced. Only ``source`` is sent from the JVM to Python.
    """
    limit_arrow_batches(rows.sparkSession)
    result_type = pa.struct(list(columns.items()))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for values in iter_slices(batch):
                arrays = map(pa.array, batch_fn(values), columns.values())
                yield pa.StructArray.from_arrays(list(arrays), fields=list(result_type))

    # Mark the UDF nondeterministic, or Spark would inline and rerun it in every filter on its result.
    batch_udf = F.arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()
    result_col = unique_column_name(rows, "computed")
    return (
        rows.withColumn(result_col, batch_udf(source))
        .withColumns({name: F.col(result_col)[name] for name in columns})
        .drop(result_col)
    )


def release_memory() -> None:
    """Return unused memory to the OS, since workers are reused and allocators retain it."""
    pa.default_memory_pool().release_unused()
    # release_unused() always acts on the active pool. Switch to the system allocator, which NumPy
    # also uses, to release its memory too.
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()
    pa.set_memory_pool(original_pool)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``SLICE_BYTES`` plus one value, keeping values whole."""
    _, offsets = byte_view(values)
    slice_starts = np.flatnonzero(changes(offsets[:-1] // SLICE_BYTES))
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values[start:end]


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes, along with the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap flat values as an Arrow binary array with one entry per row, without copying them."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_strings(values: pa.Array) -> list[bytes]:
    """Convert the array to a list of Python bytes, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
