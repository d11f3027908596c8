"""Predict which firms will have another recall next year, to prioritize inspections."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.firms import is_known_firm
from shelfwatch.models.logistic import fit_predict_probability
from shelfwatch.storage.scratch import checkpoint

# Point-in-time firm features at the end of the `as_of` year. `age` is in years before `as_of`.
_FEATURE_EXPRS = (
    "log1p(sum(recalls) FILTER (WHERE age >= 0))",
    "log1p(sum(recalls * pow(0.6, age)) FILTER (WHERE age >= 0))",
    "sum(pow(0.8, age)) FILTER (WHERE age >= 0)",
    "log1p(count_if(age >= 0))",
    "log1p(min(age) FILTER (WHERE age >= 0))",
    "log1p(max(age))",
)


def predict_repeat_probabilities(recalls_df: DataFrame, last_year: int) -> DataFrame:
    """Predict next-year recall probability for each known firm with recalls through ``last_year``.

    Training uses a year-end snapshot for each earlier year, with features computed through that
    year and the label taken from the next. Data after ``last_year`` is excluded.
    """
    firm_years_df = (
        recalls_df.filter(is_known_firm() & (F.col("initiated_year") <= last_year))
        .groupBy("firm_key", "initiated_year")
        .agg(
            F.expr("count(*) AS recalls"),
            F.expr("max(initiated_on) AS last_initiated_on"),
        )
    )
    as_of = F.explode(F.sequence(F.col("initiated_year") - 1, F.lit(last_year)))
    snapshots_df = checkpoint(
        firm_years_df.withColumn("as_of", as_of)
        .withColumn("age", F.expr("as_of - initiated_year"))
        .groupBy("firm_key", "as_of")
        .agg(
            F.expr("sum(recalls) FILTER (WHERE age >= 0) AS past_recalls"),
            F.expr(
                "max(last_initiated_on) FILTER (WHERE age >= 0) AS last_initiated_on"
            ),
            F.expr("int(bool_or(age = -1)) AS label"),
            F.array(*map(F.expr, _FEATURE_EXPRS)).alias("features"),
        )
        .filter("past_recalls > 0")
        .withColumns(
            {"features": array_to_vector(F.col("features")), "weight": F.lit(1)}
        )
    )
    is_latest = F.col("as_of") == last_year
    scored_df = fit_predict_probability(
        snapshots_df.filter(~is_latest),
        snapshots_df.filter(is_latest),
        "repeat_probability",
        penalty=0.003,
    )
    return scored_df.select(
        "firm_key", "past_recalls", "last_initiated_on", "repeat_probability"
    )
