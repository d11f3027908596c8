"""Fingerprint texts with content-defined chunking and measure containment between them.

A chunk ends where the rolling gear hash of the last 16 bytes falls below a threshold, so an edit
only shifts nearby boundaries. As in Xia et al., "FastCDC" (2016), the threshold is stricter before
the target size and looser after it, which keeps chunk sizes near the target. A fingerprint is the
set of a text's chunks, each packed into one integer: a 47-bit digest above a 16-bit length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfwatch.llm.arrays import splitmix64
from shelfwatch.llm.batches import (
    to_binary_array,
    iter_slices,
    byte_strings,
    byte_view,
    utf8_bytes,
)

_HASH_BITS = 16
_LENGTH_MASK = 2**16 - 1
_DIGEST_MASK = 2**63 - 1 - _LENGTH_MASK
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum (``least``), target (``normal``) and maximum (``greatest``) chunk sizes in bytes.

    Only a text's last chunk may be below the minimum. Boundaries are ``normalisation`` times less
    likely than average before the target size, and more likely by the same factor after it.
    """

    least: int = 16
    normal: int = 32
    greatest: int = 256
    normalisation: int = 2

    def __post_init__(self) -> None:
        if not _HASH_BITS <= self.least <= self.normal <= self.greatest <= _LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must rise from {_HASH_BITS} to at most {_LENGTH_MASK}"
            )


def fingerprint(text: Column | str, sizes: ChunkSizes = ChunkSizes()) -> Column:
    """Return a sorted array of distinct chunk hashes for a full text of any length.

    Identical texts have identical fingerprints, and null or empty text yields an empty array. The
    result is independent of other rows and columns and requires no shuffle.
    """

    def hash_chunks(texts: pa.Array) -> pa.Array:
        results = [_fingerprint_batch(batch, sizes) for batch in iter_slices(texts)]
        return pa.chunked_array(results, pa.list_(pa.int64())).combine_chunks()

    return F.sort_array(
        F.array_distinct(F.arrow_udf(hash_chunks, "array<bigint>")(utf8_bytes(text)))
    )


def containment(chunks: Column | str, other_chunks: Column | str) -> Column:
    """Return the byte-weighted fraction (0 to 1) of ``chunks`` also found in ``other_chunks``.

    An empty fingerprint scores 1 against another empty fingerprint, and 0 otherwise.
    """
    ratio = F.try_divide(
        _total_bytes(F.array_intersect(chunks, other_chunks)), _total_bytes(chunks)
    )
    return F.coalesce(ratio, (F.size(other_chunks) == F.size(chunks)).cast("double"))


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Format a fingerprint as space-separated hexadecimal values."""
    return F.lower(F.array_join(F.transform(chunks, F.hex), " "))


def _total_bytes(chunks: Column | str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
    )


def _fingerprint_batch(texts: pa.Array, sizes: ChunkSizes) -> pa.Array:
    data, row_offsets = byte_view(texts)
    boundaries = np.array(_find_chunk_boundaries(data, row_offsets, sizes), np.int64)
    chunk_bytes = byte_strings(to_binary_array(data, boundaries))
    digests = np.fromiter(map(xxh3_64_intdigest, chunk_bytes), np.uint64) & _DIGEST_MASK
    chunks = digests.view(np.int64) | np.diff(boundaries)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, row_offsets).astype(np.int32), chunks
    )


def _find_chunk_boundaries(
    data: np.ndarray, row_offsets: np.ndarray, sizes: ChunkSizes
) -> list[int]:
    hashes = _gear_hashes(data)
    base_threshold = 2**_HASH_BITS // sizes.normal
    find_strict = (hashes < base_threshold // sizes.normalisation).tobytes().find
    find_loose = (hashes < base_threshold * sizes.normalisation).tobytes().find
    min_offset = sizes.least - 1
    target_size = sizes.normal
    max_size = sizes.greatest
    boundaries = [0]
    for start, end in pairwise(row_offsets.tolist()):
        while start < end:
            limit = min(start + max_size, end)
            start = (
                find_strict(1, start + min_offset, min(start + target_size, end)) + 1
                or find_loose(1, start + target_size, limit) + 1
                or limit
            )
            boundaries.append(start)
    return boundaries


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at every byte by repeatedly doubling the window."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
