"""Remove repeated passages from a corpus, keeping the first occurrence of each.

Implements the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes
Language Models Better" (2022). Suffixes are ranked by ``prefix_doubling``. Two optimizations reduce
the sort input without affecting the result: ``repeat_regions`` prunes provably unique suffixes,
and byte-identical texts or regions are sorted only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import unique_column_name, utf8_bytes
from shelfwatch.llm.prefix_doubling import find_repeated_ranges
from shelfwatch.llm.repeat_regions import (
    SECTION_WINDOWS,
    find_candidate_sections,
    split_into_regions,
    merge_ranges_by_key,
)
from shelfwatch.llm.tables import materialize_lookup, null_safe_id, releasing_shuffles
from shelfwatch.operators.joins import null_safe_join
from shelfwatch.operators.ranking import with_row_number
from shelfwatch.storage.scratch import discard, stage

# A global position is the section number (in corpus order) times this, plus the section-local offset.
_SECTION_POSITIONS = 2**20


def remove_duplicate_substrings(
    documents_df: DataFrame, length: int = 100, seed_bytes: int = 25
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Substrings are matched on UTF-8 bytes; they may overlap but never span documents. Adds:

    - ``removed_spans``: the maximal removed byte ranges, as ``start`` and exclusive ``end``;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, excluding partially removed multi-byte characters.

    Null text is treated as empty, and texts are never truncated. A null ``doc_id`` sorts last, and
    different texts with the same ``doc_id`` are ordered by hash. Rows with the same id and text are
    one document and get the same result. Other columns are preserved unless they share an output
    name. Empty input gives empty output. The input is scanned four times, so materialize it first.
    """
    if seed_bytes < 1 or not 0 < length <= _SECTION_POSITIONS - SECTION_WINDOWS:
        raise ValueError(
            f"cannot find repeats of {length} bytes from seeds of {seed_bytes}"
        )
    with releasing_shuffles(documents_df.sparkSession):
        spans_df = merge_ranges_by_key(
            _find_repeated_spans(documents_df, length, seed_bytes), "document"
        )
        spans_df = _build_range_lookup(spans_df)
    temp_cols = [
        unique_column_name(documents_df, name)
        for name in ("document", "starts", "ends", "bytes")
    ]
    key_col, starts_col, ends_col, bytes_col = temp_cols
    removed_spans = F.zip_with(
        starts_col,
        ends_col,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return (
        documents_df.join(
            spans_df.toDF(key_col, starts_col, ends_col),
            _document_key() == F.col(key_col),
            "left",
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in (starts_col, ends_col)}
        )
        .withColumn(bytes_col, utf8_bytes("text"))
        .withColumns(
            {
                "removed_spans": removed_spans,
                "kept_bytes": _remove_ranges(
                    bytes_col, starts_col, ends_col, whole_characters=False
                ).cast("binary"),
                "kept_text": _remove_ranges(
                    bytes_col, starts_col, ends_col, whole_characters=True
                ),
            }
        )
        .drop(*temp_cols)
    )


def _document_key() -> Column:
    """Build a document's join and sort key from its id and a 128-bit hash of its text."""
    return F.struct(
        null_safe_id().alias("doc_id"),
        F.xxhash64(utf8_bytes("text")).alias("text_key"),
        F.xxhash64(F.lit(1), utf8_bytes("text")).alias("text_check"),
    )


def _find_repeated_spans(
    documents_df: DataFrame, length: int, seed_bytes: int
) -> DataFrame:
    """Return the ranges (``document``, ``start``, ``end``) to remove. They may overlap."""
    texts_df = documents_df.filter(F.octet_length("text") >= length).select(
        _document_key().alias("document"), utf8_bytes("text").alias("bytes")
    )
    metadata_df = texts_df.select(
        "document", "document.*", F.length("bytes").alias("n_bytes")
    )
    metadata_df = stage(metadata_df, "texts")
    first_ids_df = metadata_df.groupBy("text_key", "text_check").agg(
        F.min("doc_id").alias("first_id")
    )
    duplicate_texts_df = (
        null_safe_join(metadata_df, first_ids_df, ["text_key", "text_check"])
        .filter("doc_id > first_id")
        .selectExpr("document", "0 AS start", "n_bytes AS end")
    )

    candidates_df = find_candidate_sections(
        texts_df.select("document.text_key", "bytes"), length
    )
    keyed_candidates_df = candidates_df.join(first_ids_df, "text_key").selectExpr(
        "struct(first_id AS doc_id, text_key, text_check) AS document",
        "origin",
        "starts",
        "ends",
    )
    sections_df = with_row_number(
        stage(keyed_candidates_df, "candidates"), ["document", "origin"], "section"
    )
    sections_df = _build_range_lookup(sections_df)
    section_bytes_df = texts_df.join(sections_df, "document").select(
        (F.col("section") * _SECTION_POSITIONS).alias("position"),
        F.substring("bytes", F.col("origin") + 1, SECTION_WINDOWS + length - 1).alias(
            "bytes"
        ),
        *("starts", "ends"),
    )
    text_offset_exprs = (
        f"int(origin + {name} % {_SECTION_POSITIONS}) {name}"
        for name in ("start", "end")
    )
    return (
        _find_repeated_positions(
            split_into_regions(section_bytes_df, length), length, seed_bytes
        )
        .withColumn("section", F.expr(f"start DIV {_SECTION_POSITIONS}"))
        .join(sections_df, "section")
        .selectExpr("document", *text_offset_exprs)
        .union(duplicate_texts_df)
        .distinct()
    )


def _find_repeated_positions(
    regions_df: DataFrame, length: int, seed_bytes: int
) -> DataFrame:
    """Suffix-sort only the first occurrence of each region; mark duplicates as fully repeated."""
    regions_df = stage(regions_df, "regions")
    distinct_df = regions_df.groupBy("route", "bytes").agg(
        F.min("position").alias("position")
    )
    distinct_df = stage(distinct_df, "distinct-regions")
    ranges_df = regions_df.selectExpr(
        "position AS start", "position + length(bytes) AS end"
    )
    duplicates_df = ranges_df.join(
        distinct_df.selectExpr("position AS start"), "start", "left_anti"
    )
    duplicates_df = stage(duplicates_df, "copied-regions")
    discard(regions_df)
    repeated_ranges_df = find_repeated_ranges(distinct_df, length, seed_bytes)
    discard(distinct_df)
    return repeated_ranges_df.union(duplicates_df)


def _build_range_lookup(ranges_df: DataFrame) -> DataFrame:
    # Eight ranges take about as much memory as the rest of their row.
    return materialize_lookup(ranges_df, "ranges", 1 + F.size("starts") / 8)


def _remove_ranges(
    bytes_col: str, starts_col: str, ends_col: str, whole_characters: bool
) -> Column:
    """Concatenate the bytes that fall outside the given ranges."""

    def align_to_char_boundary(position: Column, step: int) -> Column:
        def skip_continuation_byte(offset: Column, _: Column) -> Column:
            is_continuation = F.substring(bytes_col, offset + 1, 1).between(
                b"\x80", b"\xbf"
            )
            return F.when(is_continuation, offset + step).otherwise(offset)

        return F.aggregate(
            F.array_repeat(F.lit(0), 3), position, skip_continuation_byte
        )

    def extract_slice(start: Column, end: Column) -> Column:
        if whole_characters:
            start = align_to_char_boundary(start, 1)
            end = align_to_char_boundary(end, -1)
        return F.substring(bytes_col, start + 1, end - start).cast("string")

    slice_starts = F.array_prepend(ends_col, 0)
    slice_ends = F.array_append(starts_col, F.length(bytes_col))
    return F.array_join(F.zip_with(slice_starts, slice_ends, extract_slice), "")
