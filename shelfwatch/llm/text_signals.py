"""Text quality signals that indicate whether a document is natural-language prose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.llm.arrays import offsets_to_row_indices, factorize_pairs, row_sums
from shelfwatch.llm.batches import byte_strings, utf8_bytes, with_arrow_columns
from shelfwatch.llm.words import WHITE_SPACE, TokenizedTexts, split_words

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Symbols that are common in markup, tables and spam, but rare in prose.
_SYMBOLS = b"#*$%&|<>"
_SPACE_OR_CONTINUATION = WHITE_SPACE + bytes(range(0x80, 0xC0))


def with_signals(documents_df: DataFrame) -> DataFrame:
    """Add quality signal counts over the full ``text``, splitting words on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols``: characters in ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs at least twice.

    All are 0 for null or empty text. All rows are preserved; columns with these names are replaced.
    """
    return with_arrow_columns(
        documents_df,
        utf8_bytes("text"),
        _compute_signals,
        **dict.fromkeys(SIGNALS, pa.int64()),
    )


def _compute_signals(batch: pa.Array) -> tuple:
    words = split_words(batch)
    texts = byte_strings(batch)
    return (
        np.diff(words.bounds),
        [len(text.translate(None, _SPACE_OR_CONTINUATION)) for text in texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        list(map(_count_duplicate_lines, texts)),
        _count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    row_indices = offsets_to_row_indices(words.bounds)
    codes = words.codes.astype(np.int64)
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    trigram_ids = factorize_pairs(
        row_indices[starts] << 32 | codes[starts],
        codes[starts + 1] << 32 | codes[starts + 2],
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return row_sums(is_repeated, words.bounds)
