import math
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm import bpe, queries
from shelfwatch.llm.bin_packing import best_fit_decreasing, lower_bound
from shelfwatch.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from shelfwatch.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return their count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@cache
def fewest_bins(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    candidate_capacities = (*rooms, capacity)
    return min(
        fewest_bins(
            lengths[1:], capacity, (*rooms[:i], remaining - lengths[0], *rooms[i + 1 :])
        )
        for i, remaining in enumerate(candidate_capacities)
        if remaining >= lengths[0]
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_lower_bound_never_exceeds_optimum(lengths):
    optimum = fewest_bins(tuple(sorted(lengths, reverse=True)), 30)
    assert math.ceil(sum(lengths) / 30) <= lower_bound(np.array(lengths), 30) <= optimum


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(90, 34), 100) == 45
    assert lower_bound(np.array([75] * 10 + [30] * 9), 100) == 13


@given(st.lists(st.integers(1, 50), min_size=1, max_size=40))
def test_best_fit_decreasing_matches_linear_scan(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 50), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bin_ids = best_fit_decreasing(np.array(lengths), 50)
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(loads)


def test_sample_corpus_is_split_correctly_and_packed_efficiently(spark, sample_tables):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    expected = []
    for doc_id, text in sorted(
        read_table_rows(sample_tables, "documents", "doc_id", "text")
    ):
        ids = [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0]
        ends = range(len(ids), 0, -2048)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append((doc_id, piece_index, start, end - start, checksum))
    packed_df = queries.packed_pieces(spark, sample_tables)
    assert (
        to_sorted_tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= 1.01 * sum(row[3] for row in expected) / 2048
    )


def test_exchanges_reduce_optimality_gaps_and_certificates_are_valid(
    spark, no_broadcasts
):
    rng = Random(0)
    pieces_df = spark.createDataFrame(
        [(rng.randint(5, 60),) for _ in range(3000)], "length int"
    )
    baseline, with_exchanges = (
        pack_pieces(pieces_df, 100, part_pieces=150, exchanges=rounds)
        for rounds in (0, 3)
    )
    assert to_sorted_tuples(with_exchanges.pieces, "length") == to_sorted_tuples(
        pieces_df
    )
    assert validate_and_count_sequences(
        with_exchanges.pieces, 100
    ) < validate_and_count_sequences(baseline.pieces, 100)
    gap_counts = []
    for packing in (baseline, with_exchanges):
        certificates = packing.certificates.collect()
        assert sum(
            row.sequences for row in certificates
        ) == validate_and_count_sequences(packing.pieces, 100)
        assert all(
            row.lower_bound <= row.sequences and row.pieces < 300
            for row in certificates
        )
        gap_counts.append(sum(row.sequences > row.lower_bound for row in certificates))
    assert gap_counts[1] < gap_counts[0]


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    tokenizer = bpe.load_tokenizer(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    # Including the EOS token, document 200 fills one sequence exactly and 201 overflows by one.
    rows = [*make_edge_case_rows(), (200, " a" * 255), (201, " a" * 256)]
    pieces_df = split_into_pieces(
        bpe.encode(make_documents_df(spark, rows), tokenizer), 256
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "item", "part", "bin", "offset"), 256
    ).pieces
    assert_columns_preserved(packed_df, "item", "part", "bin")
    boundary_cases = to_sorted_tuples(
        packed_df.filter("doc_id IN (0, 200, 201)"), "doc_id", "piece", "length"
    )
    assert boundary_cases == [(0, 0, 1), (200, 0, 256), (201, 0, 1), (201, 1, 256)]

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 256)
    decoded_bytes = []
    for row in bpe.decode(packed_df, tokenizer).orderBy("doc_id", "piece").collect():
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.doc_id in sequences[row.sequence_id].doc_ids
        decoded_bytes += row.decoded
    assert Counter(decoded_bytes) == Counter(
        "".join(f"{text or ''}!" for _, text in rows).encode()
    )


def test_pieces_with_invalid_length_get_null_offset(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (11,), (10,)], "length int")
    actual = to_sorted_tuples(pack_pieces(pieces_df, 10).pieces, "length", "offset")
    assert actual == [(None, None), (0, None), (10, 0), (11, None)]
