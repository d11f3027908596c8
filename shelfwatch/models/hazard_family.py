"""Hazard family classifier trained on reviewed reasons, covering recalls the rules do not tag."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import utc_timestamp
from shelfwatch.functions.text import tokenize_words
from shelfwatch.models.logistic import PROBABILITY_DIGITS
from shelfwatch.storage.scratch import checkpoint

HAZARD_FAMILIES = ("pathogen", "allergen", "foreign", "quality", "label")

_NUM_FEATURES = 2**13


def predict_families(
    recalls_df: DataFrame, reviews_df: DataFrame, reviewed_before: datetime
) -> DataFrame:
    """Train on reviews before the cutoff (UTC) and predict each recall's family and confidence.

    Features are the tokens of the recall reason and the rule-based tag derived from that reason.
    """
    valid_reviews_df = reviews_df.filter(
        F.col("hazard_family").isin(*HAZARD_FAMILIES)
        & (F.col("reviewed_at") < utc_timestamp(reviewed_before))
    )
    label_counts_df = valid_reviews_df.groupBy("recall_number", "hazard_family").count()
    train_df = checkpoint(
        recalls_df.join(label_counts_df, "recall_number")
        .groupBy("reason_for_recall", "hazard_tag", "hazard_family")
        .agg(F.expr("sum(count) AS weight"))
    )
    families = train_df.select(F.sort_array(F.collect_set("hazard_family"))).first()[0]

    if len(families) < 2:
        # Training needs at least two classes. Predict a constant with chance-level confidence.
        scored_df = recalls_df
        family = F.lit((families or HAZARD_FAMILIES)[0])
        confidence = F.lit(1 / len(HAZARD_FAMILIES))
    else:
        label = F.array_position(F.lit(families), F.col("hazard_family")) - 1
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.01, maxIter=20, tol=1e-4
        )
        model = estimator.fit(_with_features(train_df).withColumn("label", label))
        scored_df = model.transform(_with_features(recalls_df))
        family = F.get(F.lit(families), F.col("prediction").cast("int"))
        confidence = F.round(
            F.array_max(vector_to_array(F.col("probability"))), PROBABILITY_DIGITS
        )
    return scored_df.select(
        "recall_number",
        "hazard_tag",
        family.alias("predicted_family"),
        confidence.alias("confidence"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    terms = F.array_append(
        tokenize_words("reason_for_recall"), F.expr("'hazard=' || hazard_tag")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms))
