"""Tests for the silver, gold and quality layers using handwritten reports with known results."""

from pyspark.sql import functions as F

from shelfwatch.functions.firms import firm_flag
from shelfwatch.layers import briefing, gold, quality, silver
from shelfwatch.queries.inputs import (
    build_hazard_mart,
    build_firm_mart,
    build_state_mart,
)
from shelfwatch.rules import DEFAULT_RULES, FIRM_FLAGS
from shelfwatch.sources.tables import default_populations
from tests.support import reports, to_sorted_tuples


def recalls(spark, rows):
    numbered_rows = [
        {"recall_number": f"F-{number}-20", **row} for number, row in enumerate(rows)
    ]
    return silver.recalls(reports(spark, numbered_rows))


def test_deduplication_keeps_earliest_row_and_groups_null_recall_numbers(spark):
    rows = [
        {"ingest_seq": 9, "recall_number": "A", "status": "late"},
        {"ingest_seq": 2, "recall_number": "A", "status": None},
        {"ingest_seq": 7, "recall_number": "a", "status": "own"},
        {"ingest_seq": 5, "recall_number": None, "status": "late"},
        {"ingest_seq": 3, "recall_number": None, "status": "early"},
    ]
    deduped_rows = to_sorted_tuples(recalls(spark, rows), "recall_number", "status")
    assert deduped_rows == [(None, "early"), ("A", None), ("a", "own")]


def test_firm_dimension_ignores_nulls_and_breaks_state_ties_alphabetically(spark):
    names = [None, "LLC", "Inc.", "LLC"]
    states = ["TX", "CA", None, None]
    rows = [
        {"recalling_firm": name, "state": state} for name, state in zip(names, states)
    ]
    firms_df = silver.build_firm_dimension(
        recalls(spark, [*rows, {"recalling_firm": "Oak"}])
    )
    assert to_sorted_tuples(firms_df) == [
        ("UNKNOWN", "LLC", 2, "CA"),
        ("oak", "Oak", 1, None),
    ]


def test_each_recall_has_single_exposure_basis(spark):
    rows = [
        {"distribution_pattern": text} for text in ("nationwide", "TX and CA", "Texas")
    ]
    exposures_df = silver.explode_exposures(recalls(spark, rows))
    assert to_sorted_tuples(
        exposures_df.groupBy("recall_number", "exposure_basis").count()
    ) == [
        ("F-0-20", "nationwide", 52),
        ("F-1-20", "listed", 2),
        ("F-2-20", "unparsed", 1),
    ]


def test_rolling_window_skips_years_without_recalls(spark):
    years = [2013] * 5 + [2020, 2024, 2025]
    firm_mart_df = build_firm_mart(
        recalls(spark, [{"recall_initiation_date": f"{y}0101"} for y in years])
    )
    assert to_sorted_tuples(
        firm_mart_df, "initiated_year", "recalls_rolling_3yr", "prev_year_recalls"
    ) == [
        (2013, 5, None),
        (2020, 6, 5),
        (2024, 7, 1),
        (2025, 3, 1),
    ]


def test_risk_flag_thresholds_are_inclusive(spark):
    cases_df = spark.sql(
        "VALUES (1, 12, 40), (2, 12, 39.9), (3, 11, 50), (4, 11, 49.9) AS (n, rolling, pct)"
    )
    flags_df = cases_df.select(
        "n", firm_flag(F.col("rolling"), F.col("pct"), DEFAULT_RULES.flags)
    )
    assert tuple(flag for _, flag in to_sorted_tuples(flags_df)) == FIRM_FLAGS


def test_risk_flag_uses_unrounded_percentage(spark):
    totals_df = spark.sql(
        "VALUES ('oak', 2020, 2500, 999) AS (firm_key, initiated_year, recalls, class_i)"
    )
    assert to_sorted_tuples(gold.firm_trend(totals_df), "class_i_pct", "firm_flag") == [
        (40.0, "chronic")
    ]


def test_state_rates_round_half_up_and_exclude_null_recall_numbers_and_dates(spark):
    valid_report = {"distribution_pattern": "PR", "recall_initiation_date": "20200101"}
    rows = [
        valid_report,
        {**valid_report, "recall_number": None},
        {**valid_report, "recall_initiation_date": None},
    ]
    state_mart_df = build_state_mart(recalls(spark, rows), default_populations(spark))
    assert to_sorted_tuples(
        state_mart_df, "state", "pop_k", "exposures_per_million"
    ) == [("PR", 3200, 0.313)]


def test_compact_marts_are_accessible_by_name(spark):
    recalls_df = recalls(
        spark, [{"distribution_pattern": "TX", "recall_initiation_date": "20200101"}]
    )
    state_mart_df = build_state_mart(recalls_df, default_populations(spark))
    marts = gold.build_compact_marts(
        build_firm_mart(recalls_df), state_mart_df, build_hazard_mart(recalls_df)
    )
    assert to_sorted_tuples(marts["firm"]) == [
        ("UNKNOWN", None, 0, 2020, 1, 0, 0.0, 1, "watch")
    ]
    assert to_sorted_tuples(marts["state"]) == [("TX", 30500, 2020, 1, 0, 0.033)]
    assert to_sorted_tuples(marts["hazard"]) == [("unspecified", 2020, 1, 1, 0, 0)]


def snapshot(spark, **overrides):
    metrics = {
        "recalls": 100,
        "missing_init_date": 8,
        "stale_ongoing": 15,
        "unparsed_exposure": 20,
        "avg_name_variants": 1.05,
        "class_i": 5,
        "distinct_firms": 1,
        **overrides,
    }
    return spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in metrics.items())
    )


def test_quality_gates_pass_at_thresholds(spark):
    gates_df = quality.evaluate_gates(snapshot(spark))
    assert (
        to_sorted_tuples(gates_df, "verdict", "quality_passed") == [("PASS", True)] * 5
    )


def test_any_failed_quality_gate_fails_load(spark):
    gates_df = quality.evaluate_gates(
        snapshot(spark, missing_init_date=9, avg_name_variants=None)
    )
    assert [row.verdict for row in gates_df.collect()] == [
        "FAIL",
        "PASS",
        "PASS",
        "FAIL",
        "PASS",
    ]
    assert to_sorted_tuples(gates_df, "quality_passed") == [(False,)] * 5
    assert to_sorted_tuples(quality.verdict(gates_df)) == [(False,)]


def test_headline_rounds_half_to_even_and_handles_empty_marts(spark):
    undated_df = recalls(spark, [{}])
    row = briefing.build_headline(
        snapshot(spark, avg_name_variants=1.125),
        build_firm_mart(undated_df),
        build_state_mart(undated_df, default_populations(spark)),
    ).first()
    assert (row.avg_name_variants, row.top_firm_flag, row.worst_state) == (
        1.12,
        None,
        None,
    )
