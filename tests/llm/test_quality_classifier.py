import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import quality_classifier, queries
from shelfwatch.llm.quality_classifier import ClassifierSettings, train_classifier
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

SMALL_SETTINGS = ClassifierSettings(features=2**14, shard_examples=40)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def make_word_order_rows(count):
    """Generate synthetic documents where only bigram order distinguishes odd and even IDs."""
    bigrams = ("alpha beta", "beta alpha")
    return [
        (
            i,
            f" {bigrams[i % 2]} ".join(
                generate_text(f"{i}/{part}", 6) for part in range(8)
            ),
        )
        for i in range(count)
    ]


def test_classifies_held_out_documents_accurately(spark, sample_tables):
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_tables).collect()
    }
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = read_table_rows(sample_tables, "labels", "doc_id", "quality")
    for label in (0, 1):
        predictions = [
            scored[i].predicted
            for i, quality in labels
            if quality == label and scored[i].held_out
        ]
        assert len(predictions) >= 10 and predictions.count(label) >= 0.95 * len(
            predictions
        )


def test_learns_word_order_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, make_word_order_rows(300))
    labels_df = make_labels_df(spark, ((i, i % 2) for i in range(200)))
    model = train_classifier(docs_df, labels_df, settings=SMALL_SETTINGS)
    held_out_df = model.score(docs_df.filter("doc_id >= 200"), threshold=0.5)
    assert to_sorted_tuples(held_out_df, "doc_id", "predicted") == [
        (i, i % 2) for i in range(200, 300)
    ]
    retrained = train_classifier(
        docs_df.repartition(7), labels_df.repartition(2), settings=SMALL_SETTINGS
    )
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-9)


def test_train_shard_matches_reference_ftrl_update():
    settings = ClassifierSettings(features=64, shard_examples=12, passes=2, l1=0.05)
    texts = pa.array([text for _, text in make_word_order_rows(12)], pa.binary())
    shard = pa.table({"text": texts, "label": [i % 2 for i in range(12)]})
    features, values, offsets = quality_classifier._vectorize(texts, settings)
    z, n = [0.0] * 65, [0.0] * 65

    def weight(i):
        if abs(z[i]) <= settings.l1:
            return 0.0
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return -(z[i] - math.copysign(settings.l1, z[i])) / denominator

    for row in [*range(12)] * 2:
        row_slice = slice(offsets[row], offsets[row + 1])
        assert np.linalg.norm(values[row_slice]) == pytest.approx(1)
        x = {**dict(zip(features[row_slice], values[row_slice])), 64: 1.0}
        error = 1 / (1 + math.exp(-sum(weight(i) * x[i] for i in x))) - row % 2
        for i in x:
            gradient = error * x[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / settings.alpha
            z[i], n[i] = z[i] + gradient - sigma * weight(i), n[i] + gradient**2
    trained_state = quality_classifier._train_shard(np.zeros((2, 65)), shard, settings)
    np.testing.assert_allclose(trained_state, [z, n], atol=1e-9)


def test_sampling_respects_limit_and_skips_unmatched_labels(spark):
    docs_df = make_documents_df(spark, make_word_order_rows(30) * 3)
    labels_df = make_labels_df(spark, ((i, i % 2) for i in range(1000)))
    assert (
        quality_classifier._sample_examples(docs_df, labels_df, "quality", 20).count()
        == 20
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "computed", "label", "draw", "score"
    )
    labels_df = make_labels_df(
        spark, [(0, 0), (1, 0), (5, None), (None, 1), (13, 1), (100, 1), (100, 0)]
    )
    scored_df = train_classifier(docs_df, labels_df, settings=SMALL_SETTINGS).score(
        docs_df
    )
    scores = to_sorted_tuples(scored_df, "doc_id", "text", "score")
    assert len(scores) == len(rows) and all(0 < score < 1 for *_, score in scores)
    assert len({score for _, text, score in scores if not (text or "").strip()}) == 1
    assert len(set(scores)) == len(set(rows))
    assert_columns_preserved(scored_df, "computed", "label", "draw")


def test_accepts_all_documents_without_labels(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    scored_df = train_classifier(
        docs_df, make_labels_df(spark, []), settings=SMALL_SETTINGS
    ).score(docs_df)
    assert set(
        to_sorted_tuples(scored_df.selectExpr("round(score, 9)", "predicted"))
    ) == {(0.9, 1)}
