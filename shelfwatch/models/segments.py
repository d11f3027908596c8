"""Cluster firms into peer groups by recall volume, severity, geographic reach and hazard type."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.firms import is_known_firm
from shelfwatch.functions.measures import as_flag
from shelfwatch.rules import PATHOGEN_TAGS
from shelfwatch.storage.scratch import checkpoint

_FEATURE_EXPRS = ("ln(recalls)", "class_i_share", "nationwide_share", "pathogen_share")


def segment_firms(
    recalls_df: DataFrame, num_segments: int = 5, num_inits: int = 3
) -> DataFrame:
    """Return each known firm's profile and k-means ``segment``.

    Segments are numbered from 1 by descending recall volume. K-means can converge to a poor local
    optimum, so the lowest-cost model from ``num_inits`` initializations is used.
    """
    firms_df = checkpoint(
        recalls_df.filter(is_known_firm())
        .groupBy("firm_key")
        .agg(
            F.expr("count(*) AS recalls"),
            F.expr("avg(is_class_i) AS class_i_share"),
            F.expr("avg(is_nationwide) AS nationwide_share"),
            F.avg(as_flag(F.col("hazard_tag").isin(*PATHOGEN_TAGS))).alias(
                "pathogen_share"
            ),
        )
    )
    features = _standardize_features(firms_df)
    # Most firms have few recalls and share feature vectors, so cluster weighted distinct vectors.
    train_df = checkpoint(
        firms_df.groupBy(features.alias("point"))
        .count()
        .select(array_to_vector(F.col("point")).alias("features"), "count")
    )
    if train_df.isEmpty():
        return firms_df.withColumn("segment", F.lit(1))

    # The block solver fails when there are fewer distinct points than clusters.
    estimators = (
        KMeans(
            k=num_segments,
            weightCol="count",
            seed=seed,
            maxIter=50,
            tol=5e-3,
            solver="row",
        )
        for seed in range(num_inits)
    )
    models = run_concurrently(
        firms_df.sparkSession, *(partial(kmeans.fit, train_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) + 1 for centroid in centroids
    ]
    return best_model.transform(
        firms_df.withColumn("features", array_to_vector(features))
    ).select(
        *firms_df.columns, F.get(F.lit(segment_ids), "prediction").alias("segment")
    )


def _standardize_features(firms_df: DataFrame) -> Column:
    """Return an array column of feature z-scores, using 0 for constant features."""
    stats_df = firms_df.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS)
    )
    return F.array(
        *(
            (F.expr(expr) - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
            for expr, (mean, stddev) in zip(_FEATURE_EXPRS, stats_df.first())
        )
    )
