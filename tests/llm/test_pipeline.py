import inspect

import pytest

import corpus_pipeline
from shelfwatch.llm import bpe, queries
from shelfwatch.llm.tables import resolve_tokenizer_path
from shelfwatch.storage.scratch import stage
from tests.llm.corpus import (
    assert_columns_preserved,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
]


def write_tables(spark, output_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows_by_table.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    shared_passage = f"({generate_text('passage', 60)})"
    clean = {i: generate_text(i, 120) for i in range(100)} | {
        100: generate_text(100, 5000),
        None: generate_text("", 90),
    }
    clean[101] = f"{generate_text(101, 100)} {shared_passage}"
    # Synthetic low-quality documents, followed by cases that only later stages can detect.
    low_quality = {
        i: generate_text(i, 120).replace(" ", "### ") for i in range(200, 240)
    }
    too_short = {300: generate_text(300, 49), 301: "", 302: None}
    duplicates = {400: clean[5], 401: replace_random_words(clean[6], 0, 1)}
    overlapping = {
        500: f"{generate_text(500, 100)}{shared_passage}",
        501: clean[100][:900],
    }
    texts = clean | low_quality | too_short | duplicates | overlapping
    rows = [
        (i, t, None if i == 7 else "en", "web", len(t or "")) for i, t in texts.items()
    ]
    labels = [(i, int(i in clean), 0) for i in (*range(80), *range(200, 230))]
    data_dir = write_tables(spark, tmp_path, documents=[*rows, rows[0]], labels=labels)

    conflicting_columns = ("row", "score", "kept", "n_words", "key", "kept_text", "ids")
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), *conflicting_columns
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir), name)
        stage_outputs.append(docs_df)
    score_filtered_df, rule_filtered_df, deduplicated_df, trimmed_df, packed_df = (
        stage_outputs
    )
    assert [df.dtypes for df in stage_outputs[:-1]] == [input_dtypes] * 4
    assert_columns_preserved(trimmed_df, *conflicting_columns)

    def collect_texts_by_id(df):
        return dict(to_sorted_tuples(df, "doc_id", "text"))

    assert (
        collect_texts_by_id(score_filtered_df).keys() | too_short.keys()
        == texts.keys() - low_quality.keys()
    )
    assert collect_texts_by_id(rule_filtered_df) == clean | duplicates | overlapping
    assert collect_texts_by_id(
        deduplicated_df
    ) == clean | overlapping and deduplicated_df.count() == len(clean | overlapping)
    assert collect_texts_by_id(trimmed_df) == clean | {500: generate_text(500, 100)}
    assert trimmed_df.filter("n_chars != length(text)").isEmpty()
    tokenizer = bpe.load_tokenizer(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    decoded_by_id = {}
    for doc_id, _, piece_bytes in to_sorted_tuples(
        bpe.decode(packed_df, tokenizer), "doc_id", "piece", "decoded"
    ):
        decoded_by_id[doc_id] = decoded_by_id.get(doc_id, b"") + piece_bytes
    assert decoded_by_id == {
        i: f"{text}!".encode() for i, text in collect_texts_by_id(trimmed_df).items()
    }


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
