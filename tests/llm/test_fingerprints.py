from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from shelfwatch.llm import fingerprints
from shelfwatch.llm.fingerprints import (
    ChunkSizes,
    fingerprint_to_hex,
    containment,
    fingerprint,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def reference_chunks(text, sizes=ChunkSizes()):
    """Split text into content-defined chunks, updating the rolling hash one byte at a time."""
    gear_table = fingerprints._GEAR_TABLE.tolist()
    base_threshold = 2**16 // sizes.normal
    chunks, chunk, rolling_hash = [], b"", 0
    for byte in (text or "").encode():
        chunk = chunk + bytes([byte])
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**16
        factor = (
            sizes.normalisation
            if len(chunk) > sizes.normal
            else 1 / sizes.normalisation
        )
        if len(chunk) == sizes.greatest or (
            len(chunk) >= sizes.least and rolling_hash < base_threshold * factor
        ):
            chunks.append(chunk)
            chunk, rolling_hash = b"", 0
    return [*chunks, chunk] if chunk else chunks


def reference_fingerprint(text):
    chunk_keys = {
        xxh3_64_intdigest(c) % 2**63 >> 16 << 16 | len(c)
        for c in reference_chunks(text)
    }
    return " ".join(f"{key:x}" for key in sorted(chunk_keys))


def compute_containment_scores(spark, pairs):
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(indexed_pairs, "i int, a string, b string")
    scores_df = pairs_df.select("i", containment(fingerprint("a"), fingerprint("b")))
    return [score for _, score in to_sorted_tuples(scores_df)]


def test_edge_case_fingerprints_match_reference(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "chunks", "total", "chunk"
    )
    result_df = docs_df.select("doc_id", fingerprint_to_hex(fingerprint("text")))
    assert Counter(to_sorted_tuples(result_df)) == Counter(
        (i, reference_fingerprint(text)) for i, text in rows
    )


def test_empty_table_has_no_fingerprints(spark):
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_text("text", 2000)
    other = generate_text("other", 2000)
    spliced = text[: len(text) // 2] + other[: len(text) // 2]
    pairs = [
        (text, text),
        (text, "x" + text),
        (text, other + text + other),
        (other + text, text),
    ]
    identical, shifted, subset, superset, half_overlap, unrelated = (
        compute_containment_scores(spark, [*pairs, (text, spliced), (text, other)])
    )
    assert (identical, unrelated) == (1, 0) and min(shifted, subset) > 0.97
    assert superset == pytest.approx(0.5, abs=0.02)
    text_chunks = set(reference_chunks(text))
    spliced_chunks = set(reference_chunks(spliced))
    assert half_overlap == pytest.approx(
        sum(map(len, text_chunks & spliced_chunks)) / sum(map(len, text_chunks))
    )


def test_empty_text_only_matches_empty_text(spark):
    assert compute_containment_scores(
        spark, [(None, ""), ("", "x"), ("x", None), ("x", "x")]
    ) == [1, 0, 0, 1]


def test_normalisation_reduces_chunk_size_variance():
    data = np.frombuffer(generate_text("sizes", 30_000).encode(), np.uint8)
    baseline_lengths, normalised_lengths = (
        np.diff(
            fingerprints._find_chunk_boundaries(data, np.array([0, len(data)]), sizes)
        )
        for sizes in (ChunkSizes(normalisation=1), ChunkSizes(normalisation=2))
    )
    assert normalised_lengths.std() < 0.7 * baseline_lengths.std()


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError):
        ChunkSizes(least=8)
