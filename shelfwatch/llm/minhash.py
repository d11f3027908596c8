"""Compute shingle sets, MinHash band hashes, and exact overlaps among a few thousand sets."""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwatch.llm.arrays import (
    lengths_to_offsets,
    changes,
    splitmix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from shelfwatch.llm.words import hash_ngrams, split_words


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding within ``max_hashes`` meeting ``recall`` at the threshold."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    min_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
    raise ValueError(
        f"a recall of {recall} at {threshold} takes at least {min_hashes} hashes"
    )


def compute_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word n-gram hashes as a flat array with row offsets.

    A text with fewer than ``n`` words is padded to produce a single n-gram.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    padding = np.maximum(n - word_counts, 0)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    shingles, _ = hash_ngrams(
        padded_hashes, lengths_to_offsets(word_counts + padding), n
    )
    offsets = lengths_to_offsets(word_counts + padding - n + 1)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = changes(shingles)
    is_first_occurrence[offsets[:-1]] = True
    return shingles[is_first_occurrence], lengths_to_offsets(
        row_sums(is_first_occurrence, offsets)
    )


def compute_band_hashes(
    shingles: np.ndarray, offsets: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row per set, with a hash of each band's index and MinHash values."""
    values = (splitmix64(shingles) >> 32).astype(np.uint32)
    seeds = splitmix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
    multipliers = (seeds.astype(np.uint32) | 1).reshape(banding)
    hashes = np.empty((len(offsets) - 1, banding.bands), np.uint64)
    permuted = np.empty_like(values)
    for band, band_multipliers in enumerate(multipliers):
        band_hashes = np.full(len(hashes), seeds[band])
        for multiplier in band_multipliers:
            np.multiply(values, multiplier, out=permuted)
            band_hashes = splitmix64(
                band_hashes + np.minimum.reduceat(permuted, offsets[:-1])
            )
        hashes[:, band] = band_hashes
    return hashes.view(np.int64)


class OverlapIndex:
    """Inverted index for computing intersection sizes between one set and all the others.

    For a value present in most sets, the index stores the sets that lack it. This preserves
    symmetric differences, so the cost of comparing near-duplicates scales with their differences
    rather than their overlap.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.sizes = np.diff(offsets)
        set_ids = offsets_to_row_indices(offsets)
        _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
        common_codes = np.flatnonzero(2 * counts > len(self.sizes))
        is_common = 2 * counts[codes] > len(self.sizes)
        is_missing = np.ones((len(self.sizes), len(common_codes)), bool)
        is_missing[
            set_ids[is_common], np.searchsorted(common_codes, codes[is_common])
        ] = False
        missing_set_ids, missing_code_indices = np.nonzero(is_missing)
        set_ids = np.concatenate((set_ids[~is_common], missing_set_ids))
        codes = np.concatenate((codes[~is_common], common_codes[missing_code_indices]))

        self._deviations = np.bincount(set_ids, minlength=len(self.sizes))
        self._set_bounds = lengths_to_offsets(self._deviations)
        self._codes_by_set = codes[np.argsort(set_ids, kind="stable")]
        self._code_counts = np.bincount(codes)
        self._code_bounds = lengths_to_offsets(self._code_counts)
        self._sets_by_code = set_ids[np.argsort(codes)]

    def overlaps(self, set_id: int) -> np.ndarray:
        """Return the size of the given set's intersection with every set."""
        codes = self._codes_by_set[
            self._set_bounds[set_id] : self._set_bounds[set_id + 1]
        ]
        postings = self._sets_by_code[
            concat_ranges(self._code_bounds[codes], self._code_counts[codes])
        ]
        shared_counts = np.bincount(postings, minlength=len(self.sizes))
        symmetric_diff_sizes = (
            self._deviations[set_id] + self._deviations - 2 * shared_counts
        )
        return (self.sizes[set_id] + self.sizes - symmetric_diff_sizes) // 2
