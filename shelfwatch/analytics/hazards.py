"""Hazard trends, and diagnostics for overlaps and coverage gaps in the tagging rules.

``hazards`` is the hazard mart. It has at most one row per tag and calendar month, so it stays small
at any data volume and unpartitioned windows over it are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import initiation_month_index, initiation_period
from shelfwatch.functions.hazards import matching_tags
from shelfwatch.functions.text import tokenize_words, unigrams_and_bigrams
from shelfwatch.operators.ranking import top_n
from shelfwatch.rules import HAZARD_RULES, UNMATCHED_HAZARD, HazardRule


def rank_hazard_changes(hazards: DataFrame) -> DataFrame:
    """Rank hazards by absolute change in recalls between the latest 12 months and the prior 12."""
    with_months_ago = hazards.withColumn("month", initiation_month_index()).selectExpr(
        "*", "max(month) OVER () - month AS months_ago"
    )
    period_totals = (
        with_months_ago.filter("months_ago < 24")
        .groupBy("hazard_tag")
        .agg(
            F.expr("sum(if(months_ago < 12, recalls, 0)) AS recent_recalls"),
            F.expr("sum(if(months_ago < 12, 0, recalls)) AS prior_recalls"),
            F.expr("sum(if(months_ago < 12, class_i, 0)) AS recent_class_i"),
            F.expr("sum(if(months_ago < 12, 0, class_i)) AS prior_class_i"),
        )
    )
    return period_totals.selectExpr(
        "*",
        "try_divide(100 * (recent_recalls - prior_recalls), prior_recalls) AS change_pct",
        """row_number() OVER (
               ORDER BY abs(recent_recalls - prior_recalls) DESC, hazard_tag
           ) AS mover_rank""",
    )


def detect_spikes(
    hazards: DataFrame, min_recalls: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Find months where a hazard's z-score against its prior 12 months exceeds ``z_threshold``."""
    hazard_window = Window.partitionBy("hazard_tag").orderBy("month")
    baseline_window = hazard_window.rangeBetween(-12, -1)
    # Scale by 12 and square to keep the comparison in exact integer arithmetic, so a value exactly
    # at the threshold is never flagged as a spike.
    count = F.col("recalls").cast("decimal(15, 0)")
    baselines = (
        hazards.withColumn("month", initiation_month_index())
        .withColumns(
            {
                "first_month": F.min("month").over(hazard_window),
                "total": F.coalesce(F.sum(count).over(baseline_window), F.lit(0)),
                "squares": F.coalesce(
                    F.sum(count * count).over(baseline_window), F.lit(0)
                ),
            }
        )
        .selectExpr(
            "*",
            "12 * recalls - total AS excess",
            "12 * squares - total * total AS spread",
        )
    )
    return baselines.filter(f"""month - first_month >= 12 AND recalls >= {min_recalls:d}
            AND excess > 0 AND excess * excess > {z_threshold**2:d} * spread""").select(
        "hazard_tag",
        initiation_period().alias("period"),
        "recalls",
        "class_i",
        F.expr("double(total) / 12 AS baseline_mean"),
        F.expr("sqrt(spread) / 12 AS baseline_sd"),
    )


def compute_seasonality(hazards: DataFrame) -> DataFrame:
    """Compute each hazard's seasonal index by month of the year, where 1 is an average month."""
    monthly_totals = (
        hazards.withColumn("month", F.expr("explode(sequence(1, 12))"))
        .groupBy("hazard_tag", "month")
        .agg(
            F.expr("sum(if(month = initiated_month, recalls, 0)) AS recalls"),
            F.expr("count_if(month = initiated_month) AS active_years"),
        )
    )
    return monthly_totals.selectExpr(
        "hazard_tag",
        "month AS initiated_month",
        "recalls",
        "active_years",
        "12 * recalls / sum(recalls) OVER (PARTITION BY hazard_tag) AS seasonal_index",
        "row_number() OVER (PARTITION BY hazard_tag ORDER BY recalls DESC, month) = 1 AS is_peak",
    )


def compute_rule_overlap(
    recalls: DataFrame, rules: Sequence[HazardRule] = HAZARD_RULES
) -> DataFrame:
    """For each assigned tag (the first match), count how often each rule matches its recalls."""
    tag_combinations = (
        recalls.withColumn("reason", F.lower("reason_for_recall"))
        .groupBy(matching_tags(F.col("reason"), rules).alias("tags"))
        .agg(F.expr("count(*) AS recalls"), F.expr("sum(is_class_i) AS class_i"))
    )
    tag_pairs = (
        # With a plain explode, Spark would infer a filter that re-evaluates every rule per recall.
        tag_combinations.withColumn("matched_tag", F.explode_outer("tags"))
        .filter("matched_tag IS NOT NULL")
        .groupBy(F.get("tags", 0).alias("hazard_tag"), "matched_tag")
        .agg(F.expr("sum(recalls) AS recalls"), F.expr("sum(class_i) AS class_i"))
    )
    # The assigned tag's rule matches all of that tag's recalls, so the maximum is the tag's total.
    return tag_pairs.selectExpr(
        "*", "recalls / max(recalls) OVER (PARTITION BY hazard_tag) AS share"
    )


def find_untagged_phrases(
    recalls: DataFrame, limit: int = 100, min_percent: int = 80
) -> DataFrame:
    """Find candidates for new rules: frequent unigrams and bigrams mostly in untagged reasons."""
    is_untagged = f"hazard_tag = '{UNMATCHED_HAZARD}'"
    measures = ("untagged_recalls", "untagged_class_i", "all_recalls")
    # Many recalls have identical reason text, so aggregate first to tokenize each reason once.
    reason_counts = recalls.groupBy("reason_for_recall").agg(
        F.expr(f"count_if({is_untagged}) AS untagged_recalls"),
        F.expr(f"count_if({is_untagged} AND is_class_i = 1) AS untagged_class_i"),
        F.expr("count(*) AS all_recalls"),
    )
    phrase_counts = (
        reason_counts.withColumn("words", tokenize_words("reason_for_recall"))
        .select(F.explode(unigrams_and_bigrams("words")).alias("phrase"), *measures)
        .groupBy("phrase")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter(f"100 * untagged_recalls >= {min_percent:d} * all_recalls")
    )
    return top_n(
        phrase_counts, [F.desc("untagged_recalls"), "phrase"], limit, "phrase_rank"
    )


def sample_for_review(
    recalls: DataFrame, reviews: DataFrame, per_tag: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``per_tag`` unreviewed recalls per tag, with weights.

    Rows are ranked by a hash of the recall number, so the sample is independent of row order and
    retries. For ``per_tag`` up to 1000, Spark applies the limit per partition before the shuffle.
    """
    # Avoid an anti join: Spark would push it down into only one of the two branches below,
    # preventing them from reusing the subplan that derives the recalls.
    eligible = (
        recalls.filter("recall_number IS NOT NULL")
        .join(reviews.groupBy("recall_number").count(), "recall_number", "left")
        .filter("count IS NULL")
    )
    stratum_sizes = eligible.groupBy("hazard_tag").agg(
        F.expr("count(*) AS stratum_size")
    )
    sample_window = Window.partitionBy("hazard_tag").orderBy(
        F.xxhash64(F.lit(seed), "recall_number"), "recall_number"
    )
    sampled = eligible.withColumn("draw", F.row_number().over(sample_window)).filter(
        f"draw <= {per_tag:d}"
    )
    return sampled.join(F.broadcast(stratum_sizes), "hazard_tag").selectExpr(
        "recall_number",
        "hazard_tag",
        "reason_for_recall",
        "initiated_year",
        "is_class_i",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_tag:d}) AS weight",
    )
