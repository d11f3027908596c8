"""Byte-level BPE encoding and decoding with the tokenizers library.

A document's ``ids`` are stored as one binary value of little-endian unsigned 32-bit integers, the
format that training code memory-maps. Use ``with_id_list`` to convert them to an array.

All transforms preserve every row, including duplicates, treat null as empty, process full texts of
any length, overwrite input columns that share an output name, and require no shuffle. Special
token strings are encoded as ordinary text, and invalid UTF-8 is treated as U+FFFD.
"""

from __future__ import annotations

import base64
import codecs
import json
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfwatch.llm.arrays import lengths_to_offsets
from shelfwatch.llm.batches import (
    to_binary_array,
    byte_strings,
    byte_view,
    release_memory,
    utf8_bytes,
    with_arrow_columns,
)
from shelfwatch.llm.words import get_or_compute_cached, classify_bytes, cut

ID_TYPE = np.dtype("<u4")

# Vocabularies represent each byte as a visible character: its Latin-1 character if that is visible,
# otherwise the next unused code point starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CHARACTER = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}
_BYTE_ALPHABET = bytes(range(256)).decode("latin-1").translate(_BYTE_TO_CHARACTER)

_WHITESPACE_LEAD_BYTES = {
    chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()
}
_NON_WHITESPACE_LEAD_MASK = bytes(
    byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)
)
_LETTER_MASK = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_PUNCTUATION_MASK = bytes(chr(byte) in string.punctuation for byte in range(256))
# Matches one pre-token of Latin, Greek or Cyrillic letters common to all Unicode versions.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώА-я]+")


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a tokenizers ``.json`` file or a ``.tiktoken`` ranks file.

    Text is pre-tokenized with the GPT-2 pattern built into the library's ``ByteLevel`` step:
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    Raises ``ValueError`` if a ``.json`` file configures a normaliser or different pre-tokenization.
    """
    if str(path).endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return tokenizer_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if config["normalizer"] or pre_tokenizer.get("type") != "ByteLevel" or not is_plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a tokenizer that always merges the adjacent pair forming the lowest-ranked token."""
    vocabulary = {
        token.decode("latin-1").translate(_BYTE_TO_CHARACTER): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split_index in range(1, len(token))
        if token[:split_index] in vocabulary and token[split_index:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def encode(
    documents_df: DataFrame, tokenizer: Tokenizer, offsets: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding the token ``ids`` and their count, ``n_tokens``.

    If ``offsets`` is true, also add each token's code point offsets as ``starts`` and ``ends``. A
    token containing part of a character spans the whole character, so adjacent spans can overlap.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> tuple:
        ids = codec.encode(texts)
        return ids, _count_tokens(ids), *(codec.offsets(ids) if offsets else ())

    offset_cols = dict.fromkeys(
        ("starts", "ends") if offsets else (), pa.list_(pa.int32())
    )
    columns = {"ids": pa.binary(), "n_tokens": pa.int64(), **offset_cols}
    return _with_codec_columns(
        documents_df, tokenizer, _valid_utf8_bytes(), encode_batch, **columns
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids``, adding the raw bytes as ``decoded`` and the string as ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    If the ids contain a partial character, as a document chunk might, it becomes U+FFFD in the text
    while the raw bytes are preserved. Out-of-vocabulary ids decode as U+FFFD.
    """
    decoded_df = _with_codec_columns(
        encoded_df,
        tokenizer,
        _ids_or_empty(),
        lambda codec, ids: [codec.decode(ids)],
        decoded=pa.binary(),
    )
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def round_trip(documents_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode each ``text`` in one pass to evaluate a vocabulary on a corpus.

    Adds ``ids``, ``n_tokens``, the ``decoded`` bytes, and ``n_split_tokens``, the number of tokens
    that start in the middle of a character.
    """

    def round_trip_batch(codec: _Codec, texts: pa.Array) -> tuple:
        ids = codec.encode(texts)
        return (
            ids,
            _count_tokens(ids),
            codec.decode(ids),
            _count_overlapping_tokens(*codec.offsets(ids)),
        )

    columns = {"ids": pa.binary(), "n_tokens": pa.int64()}
    columns |= {"decoded": pa.binary(), "n_split_tokens": pa.int64()}
    return _with_codec_columns(
        documents_df, tokenizer, _valid_utf8_bytes(), round_trip_batch, **columns
    )


def with_id_list(encoded_df: DataFrame) -> DataFrame:
    """Unpack the binary ``ids`` into a new integer array column, ``id_list``."""
    return with_arrow_columns(
        encoded_df,
        _ids_or_empty(),
        lambda ids: [_to_list_array(*_id_view(ids))],
        id_list=pa.list_(pa.int32()),
    )


class _Codec:
    """Batch encoder and decoder that caches token ids by word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._cache: dict[bytes, bytes] = {}
        tokens_by_id = {
            token_id: token.translate(_CHARACTER_TO_BYTE).encode("latin-1", "replace")
            for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        }
        added_tokens = tokenizer.get_added_tokens_decoder()
        tokens_by_id |= {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self._has_added_words = not all(
            token.special for token in added_tokens.values()
        )
        unk_token = "\N{REPLACEMENT CHARACTER}".encode()
        lookup = [
            tokens_by_id.get(token_id, unk_token)
            for token_id in range(max(tokens_by_id) + 2)
        ]
        self._tokens = pa.array(lookup, pa.large_binary())
        data, offsets = byte_view(self._tokens)
        is_lead_byte = (data & 0xC0) != 0x80
        self._sizes = np.diff(offsets)
        self._characters = np.diff(lengths_to_offsets(is_lead_byte)[offsets])
        self._continues = ~is_lead_byte[offsets[:-1]]

    def encode(self, texts: pa.Array) -> pa.Array:
        data, row_offsets = byte_view(texts)
        words = cut(data, row_offsets, _find_pretoken_boundaries(data))
        encoded = get_or_compute_cached(self._cache, words.distinct, self._encode_words)
        return _gather_and_concat(
            pa.array(encoded, pa.large_binary()), words.codes, words.bounds
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        ids, row_offsets = _id_view(encoded)
        return _gather_and_concat(
            self._tokens, np.minimum(ids, len(self._tokens) - 1), row_offsets
        )

    def offsets(self, encoded: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids, row_offsets = _id_view(encoded)
        char_offsets = lengths_to_offsets(self._characters[ids])
        text_starts = np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
        starts = char_offsets[:-1] - self._continues[ids] - text_starts
        return _to_list_array(starts, row_offsets), _to_list_array(
            char_offsets[1:] - text_starts, row_offsets
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = []
        for word in words:
            text = word.decode()
            # Fast path: plain words need no pre-tokenization, which costs twice as much as merging.
            if _PLAIN_WORD_PATTERN.fullmatch(text) and not self._has_added_words:
                byte_level_word, _ = codecs.charmap_decode(
                    word, "strict", _BYTE_ALPHABET
                )
                ids += [token.id for token in self._merge(byte_level_word)]
            else:
                ids += self._tokenizer.encode(text, add_special_tokens=False).ids
        ids = np.array(ids, ID_TYPE)
        token_offsets = lengths_to_offsets(self._sizes[ids])
        word_offsets = lengths_to_offsets(list(map(len, words)))
        if token_offsets[-1] != word_offsets[-1]:
            raise ValueError("the vocabulary lacks a token for one of the text's bytes")
        return byte_strings(
            to_binary_array(ids, np.searchsorted(token_offsets, word_offsets))
        )


def _with_codec_columns(
    rows: DataFrame,
    tokenizer: Tokenizer,
    source: Column,
    batch_fn: Callable[[_Codec, pa.Array], tuple],
    **columns: pa.DataType,
) -> DataFrame:
    broadcast_state = rows.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def apply(values: pa.Array) -> tuple:
        # Workers retain broadcast values, so storing the codec here reuses its cache across tasks.
        worker_state = broadcast_state.value
        if "codec" not in worker_state:
            worker_state["codec"] = _Codec(worker_state["tokenizer"])
            release_memory()
        return batch_fn(worker_state["codec"], values)

    return with_arrow_columns(rows, source, apply, **columns)


def _find_pretoken_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that start a pre-token regardless of the surrounding text.

    These are a space before non-whitespace, a line feed after visible ASCII, and ASCII punctuation
    after an ASCII letter. Words between these boundaries can be encoded independently, so each
    distinct word only needs to be encoded once.
    """
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = (data[:-1] == ord(" ")) & classify_bytes(
        data[1:], _NON_WHITESPACE_LEAD_MASK
    ).view(bool)
    is_boundary[1:] |= (data[1:] == ord("\n")) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[1:] |= (
        classify_bytes(data[:-1], _LETTER_MASK)
        & classify_bytes(data[1:], _PUNCTUATION_MASK)
    ).view(bool)
    return is_boundary


def _gather_and_concat(
    values: pa.Array, indices: np.ndarray, row_offsets: np.ndarray
) -> pa.Array:
    """Gather ``values`` at ``indices`` and concatenate them within each row."""
    data, value_offsets = byte_view(values.take(indices))
    return to_binary_array(data, value_offsets[row_offsets])


def _count_overlapping_tokens(starts: pa.ListArray, ends: pa.ListArray) -> np.ndarray:
    """Count the tokens in each text that start before the previous token ends."""
    row_offsets = starts.offsets.to_numpy()
    overlaps = np.zeros(len(starts.values) + 1, bool)
    overlaps[1:-1] = starts.values.to_numpy()[1:] < ends.values.to_numpy()[:-1]
    overlaps[row_offsets] = False
    return np.diff(lengths_to_offsets(overlaps)[row_offsets])


def _id_view(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = byte_view(encoded)
    if (byte_offsets % ID_TYPE.itemsize).any():
        raise ValueError("ids must be whole 32-bit integers")
    return np.frombuffer(data, ID_TYPE), byte_offsets // ID_TYPE.itemsize


def _to_list_array(values: np.ndarray, row_offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        row_offsets.astype(np.int32), values.astype(np.int32)
    )


def _count_tokens(encoded: pa.Array) -> pa.Array:
    return pc.divide(pc.binary_length(encoded), ID_TYPE.itemsize)


def _valid_utf8_bytes() -> Column:
    return utf8_bytes(F.make_valid_utf8("text"))


def _ids_or_empty() -> Column:
    return F.coalesce("ids", F.lit(b""))
