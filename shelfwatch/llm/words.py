"""Tokenize a batch of texts into a dictionary-encoded representation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shelfwatch.llm.arrays import changes, splitmix64, offsets_to_row_indices
from shelfwatch.llm.batches import to_binary_array, byte_strings, byte_view

Value = TypeVar("Value")

WHITE_SPACE = b" \t\n\v\f\r"

_WORD_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
_CACHE_ENTRIES = 300_000
_MAX_CACHED_WORD_LENGTH = 32


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    The tokens of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``.
    """

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        return np.fromiter(map(xxh3_64_intdigest, self.distinct), np.uint64)[self.codes]


def split_words(
    texts: pa.Array, class_table: bytes = _WORD_BYTE_CLASSES
) -> TokenizedTexts:
    """Split texts into runs of same-class bytes, dropping class 0 (ASCII whitespace by default)."""
    data, offsets = byte_view(texts)
    byte_classes = classify_bytes(data, class_table)
    return cut(data, offsets, changes(byte_classes), kept=byte_classes != 0)


def classify_bytes(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Map each byte to its class using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(class_table), np.uint8)


def cut(
    data: np.ndarray,
    offsets: np.ndarray,
    start_mask: np.ndarray,
    kept: np.ndarray | None = None,
) -> TokenizedTexts:
    """Split ``data`` into tokens at text boundaries and wherever ``start_mask`` is true.

    If the ``kept`` mask is given, keep only the tokens whose first byte it selects.
    """
    start_mask = np.append(start_mask, True)
    start_mask[offsets] = True
    token_offsets = np.flatnonzero(start_mask)
    starts = token_offsets[:-1]
    words = to_binary_array(data, token_offsets)
    if kept is not None:
        token_mask = kept[starts]
        starts = starts[token_mask]
        words = words.filter(pa.array(token_mask))
    encoded = words.dictionary_encode()
    vocabulary = byte_strings(encoded.dictionary)
    return TokenizedTexts(
        vocabulary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each word n-gram that lies within a single text."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count]
    for shift in range(1, n):
        ngram_hashes = splitmix64(ngram_hashes) + hashes[shift : shift + count]
    text_indices = offsets_to_row_indices(offsets)
    in_same_text = text_indices[:count] == text_indices[n - 1 :]
    return ngram_hashes[in_same_text], text_indices[:count][in_same_text]


def get_or_compute_cached(
    cache: dict[bytes, Value],
    words: list[bytes],
    compute: Callable[[list[bytes]], Iterable[Value]],
) -> list[Value]:
    """Look up each word in a size-bounded cache, computing values only for cache misses."""
    values = list(map(cache.get, words))
    missing = [index for index, value in enumerate(values) if value is None]
    if len(cache) > _CACHE_ENTRIES:
        # Evict the newest entries: common words are cached early, so these are reused least.
        for _ in range(len(cache) - _CACHE_ENTRIES * 3 // 4):
            cache.popitem()
    for index, value in zip(missing, compute([words[index] for index in missing])):
        values[index] = value
        if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
            cache[words[index]] = value
    return values
