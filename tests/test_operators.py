"""Tests comparing skew-safe operators with brute-force results on multi-partition data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.components import connected_components
from shelfwatch.operators.edit_pairs import find_pairs_within_two_edits
from shelfwatch.operators.groups import with_preceding_max, with_group_aggregates
from shelfwatch.operators.itemsets import find_frequent_itemsets
from shelfwatch.operators.joins import anti_join, semi_join, combine_summaries
from shelfwatch.operators.ranking import sort_into_slices, with_row_number
from shelfwatch.operators.roots import find_nearest_roots
from shelfwatch.operators.runs import find_consecutive_runs
from tests.support import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def rng():
    return random.Random(3)


def test_row_numbers_follow_sort_order_across_partitions(spark, rng):
    rows = [(rng.choice([0, 0, 1, 2]), f"k{i}") for i in range(500)]
    numbered_df = with_row_number(
        spark.createDataFrame(rows, "a int, b string"), [F.desc("a"), "b"], "n"
    )
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert to_sorted_tuples(numbered_df) == [
        (i, *row) for i, row in enumerate(expected, start=1)
    ]


def test_skewed_key_is_split_across_slices(spark):
    sliced_df = sort_into_slices(
        spark.range(4000).withColumn("key", F.expr("id % 2")), ["key", "id"]
    )
    assert (
        max(count for _, count in to_sorted_tuples(sliced_df.groupBy("slice").count()))
        < 1000
    )


def test_frequent_itemsets_match_brute_force_when_one_item_is_in_every_basket(spark):
    rng = random.Random(3)
    other_items = [0, 1, 2, 3, 30, 31, 32, 40, 50, 62]
    baskets = [{5, *rng.sample(other_items, rng.randrange(8))} for _ in range(600)]
    counts = Counter(
        sum(1 << item for item in itemset)
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    df = spark.createDataFrame(
        [[sum(1 << item for item in b)] for b in baskets], "bits long"
    )
    expected = sorted(
        (bitmask, count) for bitmask, count in counts.items() if count >= 15
    )
    assert to_sorted_tuples(find_frequent_itemsets(df, 15)) == expected


def test_group_aggregates_are_added_to_every_row(spark):
    df = spark.range(3000).withColumn("key", F.expr("least(id, 2)"))
    result_df = with_group_aggregates(
        df, ["key"], "id", n=(F.sum, F.lit(1)), last=(F.max, "id")
    )
    assert to_sorted_tuples(result_df.groupBy("key", "n", "last").count()) == [
        (0, 1, 0, 1),
        (1, 1, 1, 1),
        (2, 2998, 2999, 2998),
    ]


def test_preceding_max_spans_slices_and_includes_initial_value(spark, rng):
    rows = [
        (rng.choice("aab"), sequence, rng.randrange(1000))
        for sequence in range(-40, 60)
    ]
    running_max, expected = {"a": 500}, []
    for key, sequence, value in rows:
        expected.append((sequence, running_max.get(key)))
        running_max[key] = max(running_max.get(key, value), value)
    result_df = with_preceding_max(
        spark.createDataFrame(rows, "key string, sequence long, value int"),
        "key",
        "sequence",
        "value",
        "before",
        spark.sql("VALUES ('a', 500), ('z', 1) AS (key, value)"),
    )
    assert to_sorted_tuples(result_df, "sequence", "before") == expected


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = spark.sql("VALUES (NULL), (''), ('a') AS (k)")
    right_df = spark.sql("VALUES (NULL), ('a') AS (k)")
    assert to_sorted_tuples(semi_join(left_df, right_df, ["k"])) == [(None,), ("a",)]
    assert to_sorted_tuples(anti_join(left_df, right_df, ["k"])) == [("",)]


def test_combine_summaries_returns_nulls_for_empty_summary(spark):
    assert to_sorted_tuples(
        combine_summaries(spark.sql("SELECT 1 AS a"), spark.range(0))
    ) == [(1, None)]


@pytest.mark.parametrize("change_rate", [0.005, 0.3, 1.0])
def test_consecutive_runs_are_merged_across_slices(spark, rng, change_rate):
    rows, value = [], None
    for sequence in range(600):
        value = rng.choice([None, "x", "y"]) if rng.random() < change_rate else value
        key = rng.choice(["hot", "hot", "warm", f"k{rng.randrange(20)}"])
        rows.append((key, sequence // 3, sequence, value))
    expected = []
    for key, versions in groupby(
        sorted(rows, key=lambda row: row[:3]), lambda row: row[0]
    ):
        runs = [list(run) for _, run in groupby(versions, lambda row: row[3])]
        run_ends = [run[0][1] for run in runs[1:]] + [None]
        for run_no, (run, run_end) in enumerate(zip(runs, run_ends), start=1):
            expected.append((key, run_no, run[0][3], len(run), run[0][1], run_end))
    df = spark.createDataFrame(rows, "k string, at int, seq int, v string")
    result_df = find_consecutive_runs(df, "k", ["at", "seq"], ["v"])
    assert (
        to_sorted_tuples(
            result_df, "k", "run_no", "v", "run_rows", "run_start", "run_end"
        )
        == expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark, rng):
    chain = rng.sample(range(1000, 1200), 200)
    edges = list(zip(chain, chain[1:])) + [(2999, leaf) for leaf in range(2000, 2100)]
    edges += [tuple(rng.sample(range(150), 2)) for _ in range(90)] + [
        (2000, 2999),
        (5000, 5000),
    ]
    components = {}
    for left, right in edges:
        if left != right:
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert to_sorted_tuples(result_df) == sorted(
        (node, min(members)) for node, members in components.items()
    )


def test_nearest_roots_with_chains_multiple_paths_cycles_and_ties(spark, rng):
    edges = {(node + 1, node) for node in range(1000, 1500)}
    edges |= {(node + step, node) for node in range(2000, 2060) for step in (1, 2)}
    edges |= {(3000, 3001), (3001, 3002), (3002, 3000), (3003, 3000), (1250, 3000)}
    edges |= {(4000, target) for target in range(1100, 1300)}
    edges |= {tuple(rng.sample(range(200), 2)) for _ in range(450)}
    incoming = defaultdict(list)
    for source, target in edges:
        incoming[target].append(source)
    nodes = {node for edge in edges for node in edge}
    visited = frontier = {
        node: (node, 0) for node in nodes - {source for source, _ in edges}
    }
    while frontier:
        candidates = [
            (root, depth + 1, s)
            for t, (root, depth) in frontier.items()
            for s in incoming[t]
        ]
        frontier = {
            s: (root, depth)
            for root, depth, s in sorted(candidates)[::-1]
            if s not in visited
        }
        visited = visited | frontier
    result_df = find_nearest_roots(
        spark.createDataFrame(list(edges), "a int, b int"), "a", "b"
    )
    assert to_sorted_tuples(result_df) == [
        (node, *visited.get(node, (None, None))) for node in sorted(nodes)
    ]


def is_within_edit_distance(left, right, max_edits):
    """Check that the edit distance is at most `max_edits`, trying each edit at the first mismatch."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    candidates = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return left == right or (
        max_edits > 0
        and any(is_within_edit_distance(*pair, max_edits - 1) for pair in candidates)
    )


@pytest.mark.parametrize("crowd", [3, 128])
def test_edit_pairs_match_brute_force_regardless_of_bucket_size(spark, rng, crowd):
    def mutate(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "b", "é", " "])
                + text[pos + rng.randrange(2) :]
            )
        return text

    seeds = ["", "ab", "aaaaaaaaaaaa", "abababab", "oak mill"]
    seeds += [
        "the great northern oat and rye company",
        "long common start " * 10 + "end",
    ]
    rows = sorted(
        {(rng.choice("xy"), mutate(seed)) for seed in seeds for _ in range(50)}
    )
    expected = [
        (left_block, left, right)
        for (left_block, left), (right_block, right) in combinations(rows, 2)
        if left_block == right_block and is_within_edit_distance(left, right, 2)
    ]
    df = spark.createDataFrame(rows, "place string, name string")
    assert (
        to_sorted_tuples(find_pairs_within_two_edits(df, "place", "name", crowd))
        == expected
    )
