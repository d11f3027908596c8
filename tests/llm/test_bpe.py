import base64
import hashlib
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm import bpe, queries, words
from shelfwatch.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = " " * 6 + "\n\n\t\r\v\x1c\x85\xa0   　''stlmaé1.,-中🙂"


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(resolve_tokenizer_path(queries.MULTILINGUAL_TOKENIZER))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(resolve_tokenizer_path(queries.MULTILINGUAL_TOKENIZER))


@pytest.fixture(scope="module")
def codec(tokenizer):
    return bpe._Codec(tokenizer)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_sample_corpus_matches_tiktoken_and_round_trips(
    spark, sample_tables, expected_ids
):
    expected = []
    for doc_id, text in sorted(
        read_table_rows(sample_tables, "documents", "doc_id", "text")
    ):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        to_sorted_tuples(
            queries.token_round_trip(spark, sample_tables).drop("n_split_tokens")
        )
        == expected
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=4))
def test_per_word_encoding_preserves_token_ids(codec, expected_ids, texts):
    encoded = codec.encode(pa.array(texts, pa.binary()))
    assert encoded.to_pylist() == [pack_token_ids(expected_ids(text)) for text in texts]
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_unicode_planes(codec, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    encoded = codec.encode(pa.array(texts, pa.binary())).to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded)
        if ids != pack_token_ids(expected_ids(text))
    ] == []


def test_multilingual_words_match_tiktoken(codec, expected_ids):
    texts = [
        f"{chr(code_point) * 2}s a{chr(code_point)}b" for code_point in range(0x600)
    ]
    encoded = codec.encode(pa.array(texts, pa.binary())).to_pylist()
    assert encoded == [pack_token_ids(expected_ids(text)) for text in texts]


def test_added_token_encodes_to_single_id():
    extended_tokenizer = bpe.load_tokenizer(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    extended_tokenizer.add_tokens(["shelfwatch"])
    encoded = bpe._Codec(extended_tokenizer).encode(
        pa.array(["shelfwatch"], pa.binary())
    )
    assert encoded.to_pylist() == [
        pack_token_ids([extended_tokenizer.token_to_id("shelfwatch")])
    ]


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "computed", "ids", "decoded"
    )
    result_df = bpe.with_id_list(bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer))
    actual = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert row.id_list == expected_ids(row.text or "") and row.n_tokens == len(
            row.id_list
        )
        assert row.decoded_text == (row.text or "")
    assert_columns_preserved(result_df, "computed")


def test_offsets_and_split_token_counts_match_hugging_face(spark):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    bpe_tokenizer = bpe.load_tokenizer(path)
    result_df = bpe.encode(
        bpe.round_trip(make_documents_df(spark, make_edge_case_rows()), bpe_tokenizer),
        bpe_tokenizer,
        offsets=True,
    )
    for row in result_df.collect():
        expected = reference_tokenizer.encode(row.text or "", add_special_tokens=False)
        assert row.ids == pack_token_ids(expected.ids)
        assert list(zip(row.starts, row.ends)) == expected.offsets
        overlaps = (start < end for start, end in zip(row.starts[1:], row.ends))
        assert row.n_split_tokens == sum(overlaps)
    assert result_df.filter("n_split_tokens > 0").count() >= 1


def test_decodes_partial_characters_and_unknown_ids(spark, tokenizer, expected_ids):
    ids = expected_ids("a\N{LINEAR B SYLLABLE B008 A}")
    assert len(ids) == 5
    rows = [
        (0, pack_token_ids(ids[:3])),
        (1, pack_token_ids(ids[3:])),
        (2, pack_token_ids([2**31])),
        (3, None),
    ]
    decoded_df = bpe.decode(spark.createDataFrame(rows, "n int, ids binary"), tokenizer)
    prefix_row, suffix_row, unknown_row, null_row = decoded_df.orderBy("n").collect()
    assert (
        prefix_row.decoded + suffix_row.decoded
    ).decode() == "a\N{LINEAR B SYLLABLE B008 A}"
    assert [row.decoded_text for row in (prefix_row, unknown_row, null_row)] == [
        "a�",
        "�",
        "",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(words, "_CACHE_ENTRIES", 20)
    cache = {}
    for start in range(0, 300, 5):
        batch = [b"%d" % number for number in range(start, start + 10)]
        assert words.get_or_compute_cached(
            cache, batch, lambda misses: map(int, misses)
        ) == list(map(int, batch))
        assert len(cache) <= 30
