"""Tests that models are evaluated on held-out data without data leakage."""

from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwatch.layers import silver
from shelfwatch.models import forecast, repeat_risk, severity
from shelfwatch.queries.inputs import Inputs, build_hazard_mart
from shelfwatch.storage.scratch import stage
from tests.support import assert_same_rows, reports, to_sorted_tuples


@pytest.fixture(scope="module")
def inputs(spark, sample_tables):
    return Inputs(spark, sample_tables)


@pytest.fixture(scope="module")
def recalls(inputs):
    return stage(silver.recalls(inputs.reports()), "recalls")


def area_under_roc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def test_class_i_scores_do_not_depend_on_held_out_labels(recalls):
    is_scored = "NOT coalesce(class_rank > 0 AND initiated_year <= 2023, false)"
    flipped_df = recalls.withColumn(
        "is_class_i", F.expr(f"if({is_scored}, 1 - is_class_i, is_class_i)")
    )
    scored_df = severity.predict_class_i_probabilities(recalls, 2023)
    assert scored_df.count() == recalls.where(is_scored).count()
    masked_df = flipped_df.drop(
        "classification", "status", "classified_on", "terminated_on"
    )
    assert_same_rows(severity.predict_class_i_probabilities(masked_df, 2023), scored_df)


def test_repeat_risk_ignores_data_after_cutoff(recalls):
    assert_same_rows(
        repeat_risk.predict_repeat_probabilities(
            recalls.where("initiated_year <= 2024"), 2024
        ),
        repeat_risk.predict_repeat_probabilities(recalls, 2024),
    )


def test_forecast_fits_trend_and_seasonality_despite_outliers(spark):
    mart_df = spark.range(14 * 12).selectExpr(
        "'mold' AS hazard_tag",
        "int(2012 + id DIV 12) AS initiated_year",
        "int(id % 12 + 1) AS initiated_month",
        "if(id IN (40, 101, 150), 4, 1) AS outbreak",
        "bigint(5000 * pow(1.08, id / 12) * (1 + 0.5 * sin(id * pi() / 6)) * outbreak) AS recalls",
    )
    outlier_df = spark.sql("VALUES ('mold', 2006, 1, 1, 1)")
    monthly = forecast.forecast_year(mart_df.union(outlier_df), 2025).toPandas()
    assert list(monthly.forecast_recalls) == pytest.approx(
        list(monthly.actual_recalls), rel=0.03
    )


def test_forecast_trains_on_full_history(spark):
    def run_forecast(first_year_recalls):
        mart_df = spark.range(20 * 12).selectExpr(
            "'mold' AS hazard_tag",
            "int(2005 + id DIV 12) AS initiated_year",
            "int(id % 12 + 1) AS initiated_month",
            f"if(id < 12, {first_year_recalls}, 500 + id) AS recalls",
        )
        return to_sorted_tuples(
            forecast.forecast_year(mart_df, 2025), "forecast_recalls"
        )

    assert run_forecast(500) != run_forecast(100) != run_forecast(50)


def test_repeat_risk_trains_on_full_history(spark):
    # The only examples of firms recalling again are over ten years older than the cutoff.
    frequent = [
        (f"busy {n}", year)
        for n in range(30)
        for year in range(2005, 2013)
        for _ in range(3)
    ]
    one_time = [(f"quiet {n}", 2005) for n in range(30)]
    recent = [("new", 2023)] * 3
    df = spark.createDataFrame(
        frequent + one_time + recent, "firm_key string, initiated_year int"
    )
    dated_df = df.selectExpr("*", "make_date(initiated_year, 1, 1) AS initiated_on")
    risks = repeat_risk.predict_repeat_probabilities(dated_df, 2023)
    risks = dict(to_sorted_tuples(risks, "firm_key", "repeat_probability"))
    assert risks["new"] > 0.5 > risks["quiet 0"]


def test_forecast_ignores_data_after_cutoff_and_reports_actual_counts(recalls):
    mart_df = build_hazard_mart(recalls)
    result_df = forecast.forecast_year(mart_df, 2025)
    history_only_df = forecast.forecast_year(
        mart_df.where("initiated_year < 2025"), 2025
    )
    assert_same_rows(
        history_only_df.drop("actual_recalls"), result_df.drop("actual_recalls")
    )
    counts = Counter({row[:3]: row.recalls for row in mart_df.collect()})
    for tag, period, _, last_year, actual in result_df.collect():
        assert last_year == counts[tag, 2024, period.month]
        assert actual == counts[tag, 2025, period.month]
