"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output documents, and the input table
directory. Every stage except the last preserves its input columns. This file is part of
``shelfwatch.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import bpe, packing, quality_rules
from shelfwatch.llm.jaccard_join import drop_near_duplicates
from shelfwatch.llm.quality_classifier import train_classifier
from shelfwatch.llm.queries import PACKING_TOKENIZER, is_held_out
from shelfwatch.llm.suffix_dedup import remove_duplicate_substrings
from shelfwatch.llm.tables import materialize_lookup, read_table, resolve_tokenizer_path
from shelfwatch.llm.text_signals import with_signals
from shelfwatch.storage.scratch import stage


def keep_well_scored(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels, or keep all if there are none."""
    model = train_classifier(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return (
        model.score(_select_with_row_struct(docs, "text"))
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and those calibrated for their language."""
    labels = read_table(spark, sf_dir, "labels")
    labelled_docs = docs.join(
        materialize_lookup(labels.select("doc_id"), "labelled"), "doc_id", "left_semi"
    )
    calibration = quality_rules.calibrate(with_signals(labelled_docs), labels)
    evaluated_docs = quality_rules.apply_quality_rules(
        with_signals(_select_with_row_struct(docs, "text", "lang")), calibration
    )
    return evaluated_docs.filter("kept").select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents that become empty as a result."""
    has_removed_spans = F.size("removed_spans") > 0
    deduplicated_row = (
        F.col("row")
        .withField("text", F.col("kept_text"))
        .withField("n_chars", F.length("kept_text").cast("long"))
    )
    return (
        remove_duplicate_substrings(_select_with_row_struct(docs, "doc_id", "text"))
        .filter(~has_removed_spans | (F.col("kept_text") != ""))
        .select(
            F.when(has_removed_spans, deduplicated_row)
            .otherwise(F.col("row"))
            .alias("row")
        )
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece's token ids and sequence position."""
    tokenizer = bpe.load_tokenizer(resolve_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_pieces(
        packing.split_into_pieces(bpe.encode(docs, tokenizer))
    ).pieces


STAGES = [
    ("quality_classifier", keep_well_scored),
    ("quality_rules", keep_within_rules),
    ("ngram_jaccard_join", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, nesting the full record in ``row`` to avoid name clashes."""
    return docs.select(*columns, F.struct("*").alias("row"))
