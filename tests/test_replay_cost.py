"""Tests that replays keep write and shuffle volume low. All reports are synthetic."""

import pytest

from shelfwatch.operators import joins
from shelfwatch.plans.run import run_reports
from shelfwatch.sources import json_lines
from tests.support import assert_same_rows, reports, stages_run, to_sorted_tuples


@pytest.fixture
def raw(spark):
    return reports(
        spark, [{"recall_number": f"F-{n}", "city": "Elm"} for n in range(2000)]
    )


def test_raw_json_scan_writes_no_intermediate_copy(spark, raw, tmp_path):
    json_lines.save_reports(raw, tmp_path)
    with stages_run(spark) as stages:
        scanned_df = json_lines.scan_in_arrival_order(spark, tmp_path)
    assert sum(stage.outputBytes() for stage in stages) == 0
    columns = ("ingest_seq", "recall_number", "city")
    assert to_sorted_tuples(scanned_df, *columns) == to_sorted_tuples(raw, *columns)


@pytest.mark.usefixtures("spread_out")
def test_counting_reports_shuffles_only_duplicate_recalls(spark, warehouse):
    long_reports_df = spark.range(2020).selectExpr(
        "id AS ingest_seq",
        "concat('F-', nullif(id % 2000, 0)) AS recall_number",
        "array_join(transform(sequence(1, 32), n -> md5(id || '/' || n)), '') AS reason_for_recall",
    )
    result = run_reports(warehouse, long_reports_df, "test")
    with stages_run(spark) as stages:
        actual = to_sorted_tuples(
            result.kept_reports(), "ingest_seq", "reports", "reason_for_recall"
        )
    assert [row[:2] for row in actual] == [(n, 2 if n < 20 else 1) for n in range(2000)]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2000 * 1024 / 4


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("words", [1, 2**19])
def test_sparse_join_is_exact_despite_bitmap_collisions(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    left_df = spark.range(600).selectExpr("string(nullif(id % 300, 0)) AS k", "id AS a")
    right_df = spark.range(60).selectExpr(
        "string(nullif(id % 40 * 9, 0)) AS k", "id AS b"
    )
    expected_df = joins.null_safe_join(left_df, right_df, ["k"], "left")
    assert_same_rows(joins.sparse_left_join(left_df, right_df, ["k"]), expected_df)
