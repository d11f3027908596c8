"""Predict the probability that a recall is Class I from fields available in its initial report."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import tokenize_words
from shelfwatch.models.logistic import fit_predict_probability

# The model's only inputs. Class, status and later dates are excluded to avoid target leakage.
PREDICTORS = ("reason_for_recall", "hazard_tag", "is_nationwide")

_NUM_FEATURES = 2**14


def predict_class_i_probabilities(
    recalls_df: DataFrame, last_training_year: int
) -> DataFrame:
    """Train on classified recalls through ``last_training_year`` and score all others.

    The scored recalls are those that are later, undated or unclassified.
    """
    is_training_row = F.expr(
        f"coalesce(class_rank IS NOT NULL AND initiated_year <= {last_training_year:d}, false)"
    )
    train_df = (
        recalls_df.filter(is_training_row)
        .groupBy(*PREDICTORS, F.col("is_class_i").alias("label"))
        .agg(F.expr("count(*) AS weight"))
    )
    scored_df = fit_predict_probability(
        _with_features(train_df),
        _with_features(recalls_df.filter(~is_training_row)),
        "class_i_probability",
        penalty=0.003,
        iterations=15,
        # Scaling binary term features to unit variance would under-regularize rare words.
        standardize=False,
    )
    return scored_df.select("recall_number", "class_rank", "class_i_probability")


def _with_features(df: DataFrame) -> DataFrame:
    category_terms = F.expr(
        "array('hazard=' || hazard_tag, 'nationwide=' || is_nationwide)"
    )
    terms_df = df.withColumn(
        "terms", F.concat(tokenize_words("reason_for_recall"), category_terms)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(terms_df)
