import json
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from shelfwatch.llm import queries, token_counts
from shelfwatch.llm.tables import resolve_tokenizer_path
from shelfwatch.llm.token_counts import Vocabulary, load_vocabulary, with_token_counts
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

VOCABULARY_STRATEGY = st.frozensets(st.text("abé", min_size=1, max_size=5), max_size=14)


def count_greedy_pieces(word, vocabulary):
    """Count pieces by greedy longest-prefix matching, returning 0 for an unknown word."""
    count, pieces = 0, vocabulary.beginnings
    while word:
        size = next(
            (
                size
                for size in range(min(len(word), 50), 0, -1)
                if word[:size] in pieces
            ),
            0,
        )
        if not size:
            return 0
        word, count, pieces = word[size:], count + 1, vocabulary.continuations
    return count


@settings(max_examples=1000, deadline=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=8),
)
def test_automaton_matches_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    vocabulary = Vocabulary(initial_pieces | {"a"}, continuation_pieces | {"a", "é"})
    automaton = token_counts._build_automaton(vocabulary)
    actual = [token_counts._count_pieces(*automaton, word.encode()) for word in words]
    assert actual == [count_greedy_pieces(word, vocabulary) for word in words]


def test_matches_tokenizers_library_on_sample_corpus(spark, sample_tables):
    vocabulary = load_vocabulary(resolve_tokenizer_path(queries.WORD_PIECE_MODEL))
    pieces = [
        "[UNK]",
        *vocabulary.beginnings,
        *(f" {piece}" for piece in vocabulary.continuations),
    ]
    piece_to_id = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = WordPiece(
        piece_to_id, continuing_subword_prefix=" ", max_input_chars_per_word=10**6
    )
    expected = []
    for doc_id, text in sorted(
        read_table_rows(sample_tables, "documents", "doc_id", "text")
    ):
        words = text.encode().split()
        ids = [
            token.id for word in words for token in tokenizer.tokenize(word.decode())
        ]
        expected.append((doc_id, len(words), len(ids), ids.count(0)))
    assert to_sorted_tuples(queries.word_piece_counts(spark, sample_tables)) == expected


def test_counts_tokens_in_edge_case_rows(spark):
    rows = make_edge_case_rows()
    vocabulary = load_vocabulary(resolve_tokenizer_path(queries.WORD_PIECE_MODEL))
    expected = Counter()
    for doc_id, text in rows:
        piece_counts = [
            count_greedy_pieces(word.decode(), vocabulary)
            for word in (text or "").encode().split()
        ]
        expected[
            doc_id,
            len(piece_counts),
            sum(piece_counts) + piece_counts.count(0),
            piece_counts.count(0),
        ] += 1
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "computed", "n_tokens"
    )
    counts_df = with_token_counts(docs_df, vocabulary)
    assert (
        Counter(
            to_sorted_tuples(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown")
        )
        == expected
    )
    assert any(n_unknown for *_, n_unknown in expected)
    assert_columns_preserved(counts_df, "computed")


def test_loads_vocabulary_from_text_and_json(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n##")
    model = {
        "continuing_subword_prefix": "@@",
        "vocab": {"un": 0, "@@able": 1, "##": 2},
    }
    (tmp_path / "model.json").write_text(json.dumps({"model": model}))
    for name in ("vocab.txt", "model.json"):
        assert load_vocabulary(tmp_path / name) == ({"un", "##"}, {"able"})
