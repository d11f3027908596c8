"""Tests that sketch and sample estimates stay within their stated error bounds."""

from collections import Counter

import pytest

from shelfwatch.analytics import hazards, summaries
from tests.support import run_reference_sql


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_firm_sketches_are_accurate_at_high_cardinality(spark):
    recalls_df = spark.range(300_000).selectExpr(
        "string(id) AS recall_number",
        "string(id % 100000) AS firm_key",
        "int(2020 + id DIV 150000) AS initiated_year",
        "0 AS is_nationwide",
        "array('TX') AS listed_states",
    )
    estimates_df = summaries.estimate_state_firm_counts(
        summaries.build_state_firm_sketches(recalls_df)
    )
    firm_counts = [row.approx_firms for row in estimates_df.collect()]
    assert firm_counts == pytest.approx([100_000] * 3, rel=0.05)


def assert_heavy_hitter_firms(result_df, exact_counts):
    total = exact_counts.total()
    estimates = {
        key: estimate
        for key, estimate, report_count in result_df.collect()
        if report_count == total
    }
    assert {key for key, count in exact_counts.items() if count > 0.005 * total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.0025 * total
        assert abs(estimate - exact_counts[key]) <= 0.0025 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    firms_df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 199 = 0 THEN 'just over' WHEN id < 990 THEN 'just under' ELSE string(id)"
        " END AS recalling_firm"
    )
    exact_counts = Counter(firms_df.toArrow()["recalling_firm"].to_pylist())
    assert_heavy_hitter_firms(summaries.find_heavy_hitter_firms(firms_df), exact_counts)
