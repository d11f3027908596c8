"""Filter out the parts of a corpus that cannot contain a repeated substring of a given length.

Each window of that length has an anchor: its minimum-hash substring of about a third of the window
length (Schleimer et al., "Winnowing", 2003). Identical windows have identical anchors, so a window
whose anchor occurs nowhere else is unique and can be pruned before the suffix sort.
Adjacent windows share an anchor, so only one row is shuffled for every few dozen bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import lengths_to_offsets, changes, splitmix64, window_hashes
from shelfwatch.llm.batches import batch_by_size, byte_view

# Long texts are processed in overlapping sections of this many windows.
SECTION_WINDOWS = 2**16

_ANCHORS_PER_REGION = 8
_INDEX_MASK = np.uint64(2**24 - 1)


class _Section(NamedTuple):
    start: int
    data: np.ndarray


def find_candidate_sections(texts_df: DataFrame, length: int) -> DataFrame:
    """Return the ranges of ``length``-byte windows that may repeat, grouped by text section.

    ``texts_df`` has ``bytes`` and its hash, ``text_key``; duplicate texts count once. The result
    has ``text_key``, the section offset ``origin``, and section-relative ``starts`` and ``ends``.
    """
    anchors_df = texts_df.select("text_key", "bytes").mapInArrow(
        partial(_iter_anchor_batches, length),
        "anchor long, text_key long, start int, windows int, repeats boolean",
    )
    anchor_window = Window.partitionBy("anchor")
    location_key = F.col("text_key").bitwiseXOR(F.col("start"))
    is_shared = F.min(location_key).over(anchor_window) != F.max(location_key).over(
        anchor_window
    )
    runs_df = (
        anchors_df.withColumn("repeats", F.col("repeats") | is_shared)
        .filter("repeats")
        .distinct()
        .withColumn("origin", F.col("start") - F.col("start") % SECTION_WINDOWS)
        .withColumn("start", F.col("start") - F.col("origin"))
        .withColumn("end", F.col("start") + F.col("windows"))
    )
    return merge_ranges_by_key(runs_df, "text_key", "origin")


def merge_ranges_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ranges into sorted ``starts`` and ``ends`` arrays per key."""
    key_window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("number", F.count_if("follows_gap").over(key_window))
        .groupBy(*keys, "number")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("range")).alias("ranges"))
        .selectExpr(*keys, "ranges.start AS starts", "ranges.end AS ends")
    )


def split_into_regions(sections_df: DataFrame, length: int) -> DataFrame:
    """Split candidate ranges into short regions so that exactly one fully contains each window.

    ``sections_df`` has the ``starts``, ``ends``, ``position`` and ``bytes`` of each section.
    Regions start at selected anchors, so duplicate passages are split the same way. Each region has
    a ``position``, ``bytes`` and ``route``: its minimum anchor hash, which similar regions share.
    """

    def iter_region_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch["bytes"])
            section_offsets = offsets[batch["starts"].value_parent_indices().to_numpy()]
            range_starts = section_offsets + batch["starts"].flatten().to_numpy()
            range_ends = section_offsets + batch["ends"].flatten().to_numpy()
            anchors, starts, ends = find_anchor_runs(
                data, range_starts, range_ends + length - 1, length
            )
            boundaries = np.flatnonzero(
                (anchors % _ANCHORS_PER_REGION == 0) | np.isin(starts, range_starts)
            )
            starts, ends = (
                starts[boundaries],
                np.maximum.reduceat(ends, boundaries) + length - 1,
            )
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "position": batch["position"].to_numpy()[row_indices]
                    + starts
                    - offsets[row_indices],
                    "route": np.minimum.reduceat(anchors, boundaries).view(np.int64),
                    "bytes": [
                        data[start:end].tobytes() for start, end in zip(starts, ends)
                    ],
                }
            )

    return sections_df.mapInArrow(
        iter_region_batches, "position long, route long, bytes binary"
    )


def find_anchor_runs(
    data: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor hashes of the given texts in ``data`` and each anchor's window range."""
    sections = (
        _Section(
            start, data[start : min(start + SECTION_WINDOWS + length - 1, text_end)]
        )
        for text_start, text_end in zip(text_starts.tolist(), text_ends.tolist())
        for start in range(text_start, text_end - length + 1, SECTION_WINDOWS)
    )
    section_batches = batch_by_size(
        sections, lambda section: len(section.data), SECTION_WINDOWS
    )
    empty_runs = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    runs = (_find_section_runs(batch, length) for batch in section_batches)
    return tuple(map(np.concatenate, zip(empty_runs, *runs)))


def _iter_anchor_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor, emitting each distinct anchor once per batch.

    Runs whose anchor already repeats within the batch need no global duplicate check, so they are
    merged and spread across partitions using synthetic keys.
    """
    for batch in batches:
        text_keys = batch["text_key"].to_numpy()
        data, offsets = byte_view(batch["bytes"])
        _, row_indices = np.unique(text_keys, return_index=True)
        anchors, starts, ends = find_anchor_runs(
            data, offsets[row_indices], offsets[row_indices + 1], length
        )
        distinct_anchors, first_indices, codes, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        starts = starts - offsets[row_indices]
        ends = ends - offsets[row_indices]
        is_repeat = counts[codes] > 1
        boundaries = np.flatnonzero(
            changes(is_repeat) | (starts % SECTION_WINDOWS == 0)
        )
        repeat_indices = boundaries[is_repeat[boundaries]]
        repeat_ends = np.maximum.reduceat(ends, boundaries)[is_repeat[boundaries]]
        synthetic_keys = splitmix64(
            (text_keys[row_indices[repeat_indices]] ^ starts[repeat_indices]).view(
                np.uint64
            )
        )
        output_indices = np.concatenate((first_indices, repeat_indices))
        yield pa.record_batch(
            {
                "anchor": np.concatenate((distinct_anchors, synthetic_keys)).view(
                    np.int64
                ),
                "text_key": text_keys[row_indices[output_indices]],
                "start": starts[output_indices].astype(np.int32),
                "windows": (
                    np.append(ends[first_indices], repeat_ends) - starts[output_indices]
                ).astype(np.int32),
                "repeats": np.arange(len(output_indices)) >= len(distinct_anchors),
            }
        )


def _find_section_runs(sections: list[_Section], length: int) -> tuple[np.ndarray, ...]:
    anchor_width = max(length // 3 - 1, 1)
    offsets = lengths_to_offsets([len(section.data) for section in sections])
    hashes = window_hashes(b"".join(section.data for section in sections), anchor_width)
    # Pack the position into the low bits so that ties resolve to the leftmost substring.
    packed_hashes = (hashes & ~_INDEX_MASK) | np.arange(len(hashes), dtype=np.uint64)
    min_hashes = _sliding_minimum(packed_hashes, length - anchor_width + 1)
    is_run_start = changes(min_hashes)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    section_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(min_hashes)),
        offsets[section_indices + 1] - length + 1,
    )
    shifts = (np.array([section.start for section in sections]) - offsets[:-1])[
        section_indices
    ]
    anchors = hashes[min_hashes[starts] & _INDEX_MASK]
    in_bounds = starts < ends
    return anchors[in_bounds], (starts + shifts)[in_bounds], (ends + shifts)[in_bounds]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
