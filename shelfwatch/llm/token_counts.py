"""Count greedy WordPiece tokens in linear time without materializing the tokens.

WordPiece repeatedly consumes the longest prefix of a word that is in the vocabulary. Song et al.,
"Fast WordPiece Tokenization" (2021), do this in a single traversal of a vocabulary trie: when no
edge matches, a failure link leads to the state for the remaining suffix, and the pieces emitted
along that link (failure pops) are precomputed. This module stores only their count.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfwatch.llm.arrays import row_sums
from shelfwatch.llm.batches import utf8_bytes, with_arrow_columns
from shelfwatch.llm.words import get_or_compute_cached, split_words

_WORD_START, _WORD_REST, _NO_STATE = 0, 1, -1
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class Vocabulary(NamedTuple):
    """A subword vocabulary, split into word-initial and continuation pieces."""

    beginnings: frozenset[str]
    continuations: frozenset[str]


class _Automaton(NamedTuple):
    """A vocabulary trie with byte transitions, a failure link and a failure pop count per state."""

    edges: list[dict[int, int]]
    failures: list[int]
    pops: list[int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a list of word pieces, a tokenizers WordPiece ``.json`` or a SentencePiece ``.model``.

    For SentencePiece models, pieces with the space marker are word-initial and the rest are
    continuations; an unmarked single character can be either.
    """
    path = Path(path)
    if path.suffix == ".model":
        return _parse_sentencepiece_vocabulary(
            SentencePieceProcessor(model_file=str(path))
        )
    text = path.read_text(encoding="utf-8")
    if path.suffix != ".json":
        return vocabulary_from_pieces(text.split("\n"))
    model = json.loads(text)["model"]
    if not model.get("continuing_subword_prefix"):
        raise ValueError(f"{path} does not mark the pieces that continue a word")
    return vocabulary_from_pieces(model["vocab"], model["continuing_subword_prefix"])


def vocabulary_from_pieces(pieces: Iterable[str], prefix: str = "##") -> Vocabulary:
    """Build a vocabulary, treating pieces that start with ``prefix`` as continuations."""
    pieces = frozenset(pieces)
    continuations = {
        piece for piece in pieces if piece.startswith(prefix) and piece != prefix
    }
    return Vocabulary(
        pieces - continuations,
        frozenset(piece.removeprefix(prefix) for piece in continuations),
    )


def with_token_counts(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, computed over the full ``text``.

    Words are split on ASCII whitespace, with no normalization or length limit. A word that greedy
    matching cannot tokenize counts as one unknown token. All counts are 0 for null or empty text.
    All rows are preserved, columns with these names are replaced, and no shuffle is needed.
    """
    # Workers reuse broadcast values across tasks, so the per-word count cache is reused too.
    broadcast_state = documents_df.sparkSession.sparkContext.broadcast(
        (tuple(_build_automaton(vocabulary)), {})
    )

    def count_tokens(texts: pa.Array) -> tuple:
        automaton, cache = broadcast_state.value
        words = split_words(texts)
        compute_counts = partial(map, partial(_count_pieces, *automaton))
        piece_counts = np.array(
            get_or_compute_cached(cache, words.distinct, compute_counts), np.int64
        )[words.codes]
        n_unknown = row_sums(piece_counts == 0, words.bounds)
        return (
            np.diff(words.bounds),
            row_sums(piece_counts, words.bounds) + n_unknown,
            n_unknown,
        )

    output_types = dict.fromkeys(("n_words", "n_tokens", "n_unknown"), pa.int64())
    return with_arrow_columns(
        documents_df, utf8_bytes("text"), count_tokens, **output_types
    )


def _parse_sentencepiece_vocabulary(model: SentencePieceProcessor) -> Vocabulary:
    pieces = {
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    prefixed_pieces = {piece for piece in pieces if piece.startswith(_SPACE_MARKER)}
    single_chars = {piece for piece in pieces - prefixed_pieces if len(piece) == 1}
    initial_pieces = {
        piece.removeprefix(_SPACE_MARKER) for piece in prefixed_pieces
    } | single_chars
    return Vocabulary(frozenset(initial_pieces), frozenset(pieces - prefixed_pieces))


def _build_automaton(vocabulary: Vocabulary) -> _Automaton:
    edges: list[dict[int, int]] = [{}, {}]
    terminal_states = set()
    for root, pieces in zip((_WORD_START, _WORD_REST), vocabulary):
        for piece in sorted(pieces):
            state = root
            for byte in piece.encode():
                state = edges[state].setdefault(byte, len(edges))
                if state == len(edges):
                    edges.append({})
            terminal_states.add(state)

    failures = [_NO_STATE] * len(edges)
    pops = [0] * len(edges)
    queue = deque((_WORD_START, _WORD_REST))
    while queue:
        parent = queue.popleft()
        for byte, state in edges[parent].items():
            queue.append(state)
            if state in terminal_states:
                failures[state], pops[state] = _WORD_REST, 1
                continue
            fallback = failures[parent]
            pop_count = pops[parent]
            while fallback != _NO_STATE and byte not in edges[fallback]:
                fallback, pop_count = failures[fallback], pop_count + pops[fallback]
            if fallback != _NO_STATE:
                failures[state], pops[state] = edges[fallback][byte], pop_count
    return _Automaton(edges, failures, pops)


def _count_pieces(
    edges: list[dict[int, int]], failures: list[int], pops: list[int], word: bytes
) -> int:
    """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
    state, count = _WORD_START, 0
    for byte in word:
        while byte not in edges[state]:
            state, count = failures[state], count + pops[state]
            if state == _NO_STATE:
                return 0
        state = edges[state][byte]
    while state not in (_WORD_REST, _NO_STATE):
        state, count = failures[state], count + pops[state]
    return count if state == _WORD_REST else 0
