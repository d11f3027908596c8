"""Group the suffixes of many byte strings by common prefix, using distributed prefix doubling.

Suffixes have the same rank when the prefixes compared so far are equal. Each pass pairs the rank at
every position with the rank at a fixed offset, sorts the pairs in Spark, and assigns equal pairs
one of their positions as the new rank (the earliest one in the final pass). The prefix length
doubles with each pass. Unique suffixes are discarded, and iteration stops when none remain or the
target length is reached. See Dementiev et al., "Better External Memory Suffix Array Construction".

Ranks are stored in strips, which are chunks of about 260,000 positions. Pairs are deduplicated
within each strip before the shuffle, so even the most frequent string contributes only one row per
strip. Pairs from windows whose anchor occurs in no other strip skip the shuffle, since the sort
could not change their ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.llm.arrays import (
    lengths_to_offsets,
    changes,
    merge_ranges,
    factorize_pairs,
    concat_ranges,
    window_hashes,
)
from shelfwatch.llm.batches import batch_by_size, byte_strings
from shelfwatch.llm.repeat_regions import find_anchor_runs
from shelfwatch.storage.scratch import discard, stage

_STRIP_BYTES = 2**18
_DISCARDED_RANK = -(2**63)
# A new strip stores its regions' ``text``. The first pass replaces it with the distance from each
# position to its rank, run-length encoded because it is constant across a duplicated passage.
# The ``shared`` ranges are the windows that may also occur in other strips.
_STRIP_SCHEMA = pa.schema(
    {
        "strip": pa.int64(),
        "origins": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "shared_starts": pa.list_(pa.int64()),
        "shared_ends": pa.list_(pa.int64()),
        "text": pa.binary(),
        "distances": pa.list_(pa.int64()),
        "run_lengths": pa.list_(pa.int64()),
    }
)


class _DoublingPass(NamedTuple):
    """A pass extending ranked prefixes from ``known`` to ``known + offset`` of ``length`` bytes."""

    known: int
    offset: int
    length: int


class _RankPairs(NamedTuple):
    """A strip's rank pairs, with their positions and whether each may occur in other strips."""

    indices: np.ndarray
    positions: np.ndarray
    left: np.ndarray
    right: np.ndarray
    is_shared: np.ndarray


def find_repeated_ranges(regions: DataFrame, length: int, seed_bytes: int) -> DataFrame:
    """Return the ranges (``start``, ``end``) covered by substrings that also occur earlier.

    ``regions`` has ``bytes``, the ``position`` of the first byte, and a ``route``; regions with the
    same route are co-located. Substrings are ``length`` bytes long, and regions overlap by less
    than that. The initial ranks are 64-bit hashes of ``seed_bytes`` bytes, so they need no sort.
    """
    strips = regions.orderBy("route", "position").mapInArrow(
        _build_strips, from_arrow_schema(_STRIP_SCHEMA)
    )
    strips = _transform_and_materialize(
        stage(strips, "strips"), _with_shared_windows, length
    )
    for step in _plan_passes(min(seed_bytes, length), length):
        if strips.select("strip").isEmpty():
            break
        strips = _transform_and_materialize(strips, _run_doubling_pass, step)
    return _transform_and_materialize(strips, _collect_duplicate_ranges, length)


def _transform_and_materialize(
    strips: DataFrame, transform: Callable[..., DataFrame], arg: Any
) -> DataFrame:
    """Materialise the transformed strips, then free the input's scratch storage."""
    result = stage(transform(strips, arg), "strips")
    discard(strips)
    return result


def _plan_passes(prefix_length: int, length: int) -> Iterator[_DoublingPass]:
    while 2 * prefix_length < length:
        yield _DoublingPass(prefix_length, prefix_length, length)
        prefix_length *= 2
    yield _DoublingPass(prefix_length, length - prefix_length, length)


def _with_shared_windows(strips: DataFrame, length: int) -> DataFrame:
    def get_anchor_runs(strip: pa.StructScalar) -> tuple[np.ndarray, ...]:
        data = np.frombuffer(strip["text"].as_buffer(), np.uint8)
        bounds = lengths_to_offsets(_numbers(strip, "sizes"))
        return find_anchor_runs(data, bounds[:-1], bounds[1:], length)

    def emit_distinct_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for strip in _rows(batches):
            anchors = np.unique(get_anchor_runs(strip)[0]).view(np.int64)
            strip_ids = pa.repeat(strip["strip"], len(anchors))
            yield pa.record_batch({"anchor": anchors, "strip": strip_ids})

    def mark_shared_windows(
        strip_table: pa.Table, shared_anchors: pa.Table
    ) -> pa.Table:
        [strip] = _rows(strip_table.to_batches())
        anchors, starts, ends = get_anchor_runs(strip)
        is_shared = np.isin(anchors.view(np.int64), shared_anchors["anchor"].to_numpy())
        starts, ends = merge_ranges(starts[is_shared], ends[is_shared])
        marked = strip.as_py() | {"shared_starts": starts, "shared_ends": ends}
        return pa.Table.from_pylist([marked], _STRIP_SCHEMA)

    shared_anchors = (
        strips.mapInArrow(emit_distinct_anchors, "anchor long, strip long")
        .withColumn("n", F.count("*").over(Window.partitionBy("anchor")))
        .where("n > 1")
    )
    cogrouped = strips.groupBy("strip").cogroup(shared_anchors.groupBy("strip"))
    return cogrouped.applyInArrow(mark_shared_windows, strips.schema)


def _run_doubling_pass(strips: DataFrame, step: _DoublingPass) -> DataFrame:
    def emit_distinct_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_pairs_to_sort(strip, step) for strip in _rows(batches))

    def rerank(strip_table: pa.Table, shared_ranks: pa.Table) -> pa.Table:
        [strip] = _rows(strip_table.to_batches())
        return _rerank_strip(strip, step, shared_ranks)

    pair_window = Window.partitionBy("left", "right")
    shared_ranks = (
        strips.mapInArrow(
            emit_distinct_pairs, "left long, right long, position long, strip long"
        )
        .withColumns(
            {
                "rank": F.min("position").over(pair_window),
                "n": F.count("*").over(pair_window),
            }
        )
        .where("n > 1")
        .select("strip", "position", "rank")
    )
    cogrouped = strips.groupBy("strip").cogroup(shared_ranks.groupBy("strip"))
    return cogrouped.applyInArrow(rerank, strips.schema)


def _build_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    regions = (
        region
        for batch in batches
        for region in zip(batch["position"].to_pylist(), byte_strings(batch["bytes"]))
    )
    for group in batch_by_size(regions, lambda region: len(region[1]), _STRIP_BYTES):
        origins, texts = zip(*sorted(group))
        sizes = list(map(len, texts))
        strip = {
            "strip": origins[0],
            "origins": origins,
            "sizes": sizes,
            "text": b"".join(texts),
        }
        yield pa.RecordBatch.from_pylist([strip], _STRIP_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _numbers(strip: pa.StructScalar, name: str) -> np.ndarray:
    return strip[name].values.to_numpy()


def _expand_positions(strip: pa.StructScalar) -> np.ndarray:
    return concat_ranges(_numbers(strip, "origins"), _numbers(strip, "sizes"))


def _expand_distances(strip: pa.StructScalar) -> np.ndarray:
    return np.repeat(_numbers(strip, "distances"), _numbers(strip, "run_lengths"))


def _build_rank_pairs(strip: pa.StructScalar, step: _DoublingPass) -> _RankPairs:
    positions = _expand_positions(strip)
    sizes = _numbers(strip, "sizes")
    is_paired = concat_ranges(-sizes, sizes) <= -(step.known + step.offset)
    if strip["text"].is_valid:
        ranks = window_hashes(strip["text"].as_py(), step.known).view(np.int64)
    else:
        distances = _expand_distances(strip)
        ranks = positions - distances
        is_active = distances != _DISCARDED_RANK
        is_paired &= is_active & np.roll(is_active, -step.offset)
    remaining_bytes = step.length - step.known - step.offset
    starts = _numbers(strip, "shared_starts")
    ends = _numbers(strip, "shared_ends") + remaining_bytes
    is_shared = np.zeros(len(positions), bool)
    is_shared[concat_ranges(starts, ends - starts)] = True
    idx = np.flatnonzero(is_paired)
    return _RankPairs(
        idx, positions[idx], ranks[idx], ranks[idx + step.offset], is_shared[idx]
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return changes(np.maximum.accumulate(codes))


def _pairs_to_sort(strip: pa.StructScalar, step: _DoublingPass) -> pa.RecordBatch:
    """Return the first occurrence of each distinct pair in the strip's shared windows."""
    pairs = _build_rank_pairs(strip, step)
    shared = np.flatnonzero(pairs.is_shared)
    distinct = shared[
        _is_first_occurrence(factorize_pairs(pairs.left[shared], pairs.right[shared]))
    ]
    return pa.record_batch(
        {
            "left": pairs.left[distinct],
            "right": pairs.right[distinct],
            "position": pairs.positions[distinct],
            "strip": pa.repeat(strip["strip"], len(distinct)),
        }
    )


def _rerank_strip(
    strip: pa.StructScalar, step: _DoublingPass, shared_ranks: pa.Table
) -> pa.Table:
    """Rerank a strip for one pass, using the global ranks of pairs shared with other strips."""
    pairs = _build_rank_pairs(strip, step)
    codes = factorize_pairs(pairs.left, pairs.right)
    ranks = pairs.positions[_is_first_occurrence(codes)]
    is_repeated = np.bincount(codes) > 1
    updates = shared_ranks.sort_by("position")
    order = np.argsort(pairs.positions, kind="stable")
    update_idx = order[
        np.searchsorted(pairs.positions, updates["position"].to_numpy(), sorter=order)
    ]
    ranks[codes[update_idx]] = updates["rank"].to_numpy()
    is_repeated[codes[update_idx]] = True
    if not is_repeated.any():
        return _STRIP_SCHEMA.empty_table()
    distances = np.full(_numbers(strip, "sizes").sum(), _DISCARDED_RANK)
    distances[pairs.indices] = np.where(
        is_repeated[codes], pairs.positions - ranks[codes], _DISCARDED_RANK
    )
    run_starts = np.flatnonzero(changes(distances))
    reranked = {
        **strip.as_py(),
        "text": None,
        "distances": distances[run_starts],
        "run_lengths": np.diff(run_starts, append=len(distances)),
    }
    return pa.Table.from_pylist([reranked], _STRIP_SCHEMA)


def _collect_duplicate_ranges(strips: DataFrame, length: int) -> DataFrame:
    def emit_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip in _rows(batches):
            duplicates = _expand_positions(strip)[_expand_distances(strip) > 0]
            is_run_start = changes(duplicates - np.arange(len(duplicates)))
            starts = duplicates[is_run_start]
            ends = duplicates[np.roll(is_run_start, -1)] + length
            yield pa.record_batch({"start": starts, "end": ends})

    return strips.mapInArrow(emit_ranges, "start long, end long")
