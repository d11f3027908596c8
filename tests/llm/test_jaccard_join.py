from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwatch.llm import jaccard_join, minhash, queries
from shelfwatch.llm.arrays import lengths_to_offsets
from shelfwatch.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def make_shingles(text):
    words = (text or "").lower().encode().split()
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_similar_pairs(rows):
    """Compare all pairs and return Jaccard similarities of at least 0.8, keyed by row indices."""
    shingle_sets = [make_shingles(text) for _, text in rows]
    similarities = {}
    for left, right in combinations(range(len(rows)), 2):
        sizes = len(shingle_sets[left]), len(shingle_sets[right])
        if 5 * min(sizes) >= 4 * max(sizes):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 5 * overlap >= 4 * (sum(sizes) - overlap):
                similarities[left, right] = overlap / (sum(sizes) - overlap)
    return similarities


def brute_force_clusters(rows):
    edges = brute_force_similar_pairs(rows)
    labels = list(range(len(rows)))
    for left, right in edges:
        labels = [labels[left] if label == labels[right] else label for label in labels]
    cluster_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            cluster_ids[label] = min(cluster_ids.get(label, doc_id), doc_id)
    degrees = Counter(node for edge in edges for node in edge)
    return Counter(
        (doc_id, cluster_ids.get(labels[node]), degrees[node])
        for node, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_rows():
    """Build rows with near-duplicates on both sides of the similarity threshold.

    Also includes exact duplicates, a long chain of overlapping texts and unrelated texts.
    """
    base_text = generate_text("base", 150)
    chain_words = generate_text("chain", 500).split()
    texts = [replace_random_words(base_text, seed, seed % 4) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 300, 15)]
    texts += [generate_text(seed, 60) for seed in range(40)]
    return [(i * 7919 % 1000 - 300, text) for i, text in enumerate(texts)]


def test_sample_corpus_clusters_match_brute_force(spark, sample_tables):
    clusters_df = queries.near_duplicate_classes(spark, sample_tables)
    expected = brute_force_clusters(
        read_table_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert Counter(to_sorted_tuples(clusters_df)) == expected
    assert sum(doc_id != cluster_id for doc_id, cluster_id, _ in expected) > 50


def test_tiling_skewed_bucket_does_not_drop_or_duplicate_edges(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_EDGES_PER_GROUP", 20)
    rows = make_near_duplicate_rows()
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), JoinSettings(block_ngrams=8 * 1024)
    )
    assert Counter(to_sorted_tuples(clusters_df)) == brute_force_clusters(rows)


def test_pairs_and_membership_cover_each_edge_once(spark):
    words = generate_text("edge", 104).split()
    threshold_rows = [(2000, " ".join(words)), (2001, " ".join(words[:84]))]
    rows = [*make_near_duplicate_rows(), *threshold_rows, (2002, " ".join(words[21:]))]
    pairs_df, membership_df = find_similar_pairs(
        make_documents_df(spark, rows), JoinSettings(block_ngrams=16 * 1024)
    )

    canonical_ids = {}
    for doc_id, text in sorted(rows):
        canonical_ids.setdefault(make_shingles(text), doc_id)
    assert to_sorted_tuples(membership_df) == sorted(
        (i, canonical_ids[make_shingles(text)]) for i, text in rows
    )
    canonical_rows = sorted(row for row in rows if row[0] in canonical_ids.values())
    expected = [
        (canonical_rows[a][0], canonical_rows[b][0], similarity)
        for (a, b), similarity in brute_force_similar_pairs(canonical_rows).items()
    ]
    assert to_sorted_tuples(pairs_df) == sorted(expected)
    assert (2000, 2001, 0.8) in expected and not any(2002 in pair for pair in expected)


def test_edge_case_clusters_match_brute_force(spark):
    rows = make_edge_case_rows()
    rows += [
        (200, "TWO\twords"),
        (None, "two words"),
        (201, replace_random_words(rows[13][1], 0, 30)),
    ]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, rows), "key", "digest", "class_id"
        )
    )
    assert Counter(to_sorted_tuples(clusters_df)) == brute_force_clusters(rows)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text("kept", 200)
    unique_text = generate_text("alone", 200)
    rows = [
        (5, text),
        (5, text),
        (9, text),
        (7, replace_random_words(text, 0, 1)),
        (None, text),
        (8, unique_text),
    ]
    rows += [(1, None), (2, "")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "key", "row", "digest")
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (5, text),
        (8, unique_text),
    ]
    assert_columns_preserved(deduplicated_df, "key", "row", "digest")


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_chooses_most_selective_banding_meeting_target_recall(threshold):
    banding = minhash.choose_banding(threshold, 0.999, 128)
    assert banding.bands * banding.rows <= 128 and banding.recall(threshold) >= 0.999
    assert (
        minhash.Banding(128 // (banding.rows + 1), banding.rows + 1).recall(threshold)
        < 0.999
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="at least 66 hashes"):
        minhash.choose_banding(0.1, 0.999, 32)


def test_band_collision_rate_matches_theoretical_probability():
    texts = []
    for seed in range(2000):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[:84])]
    banding = minhash.Banding(bands=8, rows=6)
    band_hashes = minhash.compute_band_hashes(
        *minhash.compute_shingle_sets(pa.array(texts, pa.binary()), 5), banding
    )
    collisions = band_hashes[::2] == band_hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.015)
    assert collisions.any(axis=1).mean() == pytest.approx(banding.recall(0.8), abs=0.02)


@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=9))
def test_overlap_index_returns_intersection_sizes(sets):
    values = np.array([value for members in sets for value in members])
    index = minhash.OverlapIndex(values, lengths_to_offsets(list(map(len, sets))))
    for i, members in enumerate(sets):
        assert index.overlaps(i).tolist() == [len(members & other) for other in sets]
