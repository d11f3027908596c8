"""Shared logistic regression training and scoring for the library's binary classifiers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.storage.scratch import checkpoint

# Floating-point sums across partitions vary slightly between runs; rounding stabilizes the output.
PROBABILITY_DIGITS = 6


def fit_predict_probability(
    train_df: DataFrame,
    inference_df: DataFrame,
    output_col: str,
    penalty: float,
    iterations: int = 20,
    standardize: bool = True,
) -> DataFrame:
    """Fit on ``train_df`` and add the probability of label 1 to ``inference_df`` as ``output_col``.

    Both inputs need a ``features`` vector; ``train_df`` also needs a 0/1 ``label`` and a
    ``weight``. If either class is missing from the training data, no model is fitted and all rows
    get the smoothed base rate.
    """
    train_df = checkpoint(train_df.select("features", "label", "weight"))
    total, positive = (
        train_df.selectExpr("sum(weight)", "sum(weight * label)").fillna(0).first()
    )
    if not 0 < positive < total:
        return inference_df.withColumn(output_col, F.lit((positive + 1) / (total + 2)))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        maxIter=iterations,
        tol=1e-4,
        standardization=standardize,
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], PROBABILITY_DIGITS)
    return (
        estimator.fit(train_df)
        .transform(inference_df)
        .select(*inference_df.columns, probability.alias(output_col))
    )
