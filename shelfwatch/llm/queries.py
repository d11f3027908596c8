"""Run each corpus operator on a folder of ``documents``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import bpe, packing, quality_rules, warc
from shelfwatch.llm.batches import utf8_bytes
from shelfwatch.llm.html_extraction import extract_main_text, train_block_tree
from shelfwatch.llm.html_layouts import generate_labelled_pages
from shelfwatch.llm.jaccard_join import cluster_near_duplicates
from shelfwatch.llm.quality_classifier import train_classifier
from shelfwatch.llm.suffix_dedup import remove_duplicate_substrings
from shelfwatch.llm.tables import read_table, resolve_tokenizer_path
from shelfwatch.llm.text_signals import SIGNALS, with_signals
from shelfwatch.llm.token_counts import load_vocabulary, with_token_counts
from shelfwatch.storage.scratch import new_scratch_path, stage

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
WORD_PIECE_MODEL = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, with site boilerplate removed."""
    tree = train_block_tree(generate_labelled_pages(spark))
    pages = extract_main_text(read_table(spark, folder, "pages"), tree)
    return pages.select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal counts and output digest."""
    n_bytes = F.length(utf8_bytes("text")).cast("long")
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out."""
    documents = read_table(spark, folder, "documents")
    model = train_classifier(
        documents, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    scored = model.score(documents)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's signals and the results of the rules calibrated for its language."""
    signals = with_signals(read_table(spark, folder, "documents"))
    signals = stage(signals.select("doc_id", "lang", *SIGNALS), "signals")
    calibration = quality_rules.calibrate(signals, read_table(spark, folder, "labels"))
    rule_results = quality_rules.apply_quality_rules(signals, calibration)
    return rule_results.select(
        "doc_id", *SIGNALS, "base_failed", "kept", "failed_rules"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and return each piece's placement."""
    tokenizer = bpe.load_tokenizer(resolve_tokenizer_path(PACKING_TOKENIZER))
    pieces = packing.split_into_pieces(
        bpe.encode(read_table(spark, folder, "documents"), tokenizer)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).pieces


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(WORD_PIECE_MODEL))
    token_counts = with_token_counts(read_table(spark, folder, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, read them back and return record metadata."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    records = warc.read_archives(spark, archive_path).select(
        *("page_id", "record_id", "record_type", "refers_to", "segments"),
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest("payload").alias("payload_digest"),
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(
        stage(records, "records"), ["page_id", *payload_cols]
    ).select(
        "page_id",
        *(F.coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "segments",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's multilingual token ids and of the decoded bytes."""
    tokenizer = bpe.load_tokenizer(resolve_tokenizer_path(MULTILINGUAL_TOKENIZER))
    return bpe.round_trip(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_split_tokens",
    )
