import hashlib
import re
from collections import Counter
from random import Random

import pytest

from shelfwatch.llm import prefix_doubling, queries
from shelfwatch.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def brute_force_dedup(rows, length=100):
    """Return removed spans and retained bytes per document ID by tracking every substring seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def assert_equals_brute_force(deduped_df, rows, length=100):
    expected = brute_force_dedup(rows, length)
    actual = deduped_df.select("doc_id", "removed_spans", "kept_bytes").collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, spans, kept_bytes in actual:
        assert (list(map(tuple, spans)), kept_bytes) == expected[doc_id], doc_id


def test_matches_brute_force_on_sample_corpus(spark, sample_tables):
    rows = read_table_rows(sample_tables, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            i,
            sizes[i],
            sizes[i] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, (spans, kept_bytes) in brute_force_dedup(rows).items()
    ]
    assert to_sorted_tuples(queries.repeated_passages(spark, sample_tables)) == expected


@pytest.mark.parametrize("length, seed_bytes", [(13, 1), (20, 5), (1, 25)])
def test_removes_dense_duplicates_across_chunks(
    spark, no_broadcasts, monkeypatch, length, seed_bytes
):
    monkeypatch.setattr(prefix_doubling, "_STRIP_BYTES", 500)
    rng = Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aab", k=rng.randrange(300))))
        for doc_id in rng.sample(range(-500, 500), 80)
    ]
    deduped_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), length, seed_bytes
    )
    assert_equals_brute_force(deduped_df, rows, length)


def test_handles_boundaries_skew_and_edge_case_rows(spark, spread_out):
    passage = generate_text("passage", 60)
    digits = hashlib.shake_128().hexdigest(150)
    rows = list(enumerate(EDGE_CASE_TEXTS))
    rows += [(20, digits), (21, f"<{digits[:99]}>"), (22, f"[{digits[100:200]}]")]
    # Split one substring across two adjacent documents.
    rows += [(23, "!" * 50 + digits[200:250]), (24, digits[250:] + "?" * 50)]
    rows += [
        (30, replace_random_words(EDGE_CASE_TEXTS[-1], 0, 20)),
        (31, EDGE_CASE_TEXTS[-1]),
        (32, "two words"),
    ]
    rows += [
        (i, f"{generate_text(i, 9)} {passage} {generate_text(-i, 9)}")
        for i in range(100, 400)
    ]
    rows += (
        [(40, generate_text("twin", 80))] * 2
        + [(41, generate_text("twin", 80))] * 2
        + [(None, digits)]
    )
    conflicting_columns = ("document", "cut", "bytes", "start")
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(
            make_documents_df(spark, rows), *conflicting_columns, "kept_bytes"
        )
    )
    assert_equals_brute_force(deduped_df, rows)
    assert_columns_preserved(deduped_df, *conflicting_columns)


def test_deduplicates_texts_with_same_id_and_drops_partial_utf8_characters(spark):
    passage = (
        "0123456789 the same made-up passage".ljust(60, "-")
        + generate_text("passage", 40)
        + "."
    )
    # These characters share a leading or trailing UTF-8 byte, so the removed span splits them.
    rows = [(1, f"é{passage}é"), (1, f"©{passage}è")]
    deduped_rows = (
        remove_duplicate_substrings(make_documents_df(spark, rows))
        .orderBy("kept_text")
        .collect()
    )
    assert [len(row.kept_bytes) for row in deduped_rows] == [
        2,
        len(rows[0][1].encode()),
    ]
    assert [row.kept_text for row in deduped_rows] == ["", deduped_rows[1].text]


def test_rejects_invalid_length(spark):
    with pytest.raises(ValueError):
        remove_duplicate_substrings(make_documents_df(spark, []), length=0)
