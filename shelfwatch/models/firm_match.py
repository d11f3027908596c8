"""Entity resolution for firm names, trained on reviewed name pairs."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import utc_timestamp
from shelfwatch.functions.firms import firm_key
from shelfwatch.models.logistic import fit_predict_probability
from shelfwatch.rules import DEFAULT_RULES, UNKNOWN_FIRM, Rules

# String similarity features for the firm keys `a` and `b`, where `a <= b`.
_FEATURE_EXPRS = (
    "double(same_key)",
    "edits / greatest(length(a), length(b))",
    "log1p(edits)",
    "double(startswith(b, a || ' '))",
    "double(endswith(a, ' dba ' || b) OR endswith(b, ' dba ' || a))",
    "shared_words / size(array_union(words_a, words_b))",
    "shared_words / least(size(words_a), size(words_b))",
    "levenshtein(words_a[0], words_b[0]) / greatest(length(words_a[0]), length(words_b[0]))",
    "log1p(edits - abs(length(a) - length(b)))",
)


def predict_match_probabilities(
    pairs_df: DataFrame, reviewed_before: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on pairs reviewed before the cutoff (UTC) and score those reviewed at or after it."""
    is_before_cutoff = F.col("reviewed_at") < utc_timestamp(reviewed_before)
    has_names = F.expr("name_a IS NOT NULL AND name_b IS NOT NULL")
    train_df = pairs_df.filter(
        is_before_cutoff & has_names & F.isnotnull("same_firm")
    ).selectExpr("name_a", "name_b", "int(same_firm) AS label", "1 AS weight")
    inference_df = pairs_df.filter(~is_before_cutoff).select(
        "pair_id", "name_a", "name_b"
    )
    scored_df = fit_predict_probability(
        _with_features(train_df, rules),
        _with_features(inference_df, rules),
        "likeness",
        penalty=0.003,
    )
    return scored_df.select(
        "pair_id",
        "same_key",
        F.when(has_names, F.col("likeness")).otherwise(0.0).alias("match_probability"),
    ).withColumn("predicted_same", F.expr("match_probability >= 0.5"))


def _with_features(pairs_df: DataFrame, rules: Rules) -> DataFrame:
    """Add similarity features, sorting the two keys first so that every feature is symmetric."""
    keys = (firm_key(name, rules.legal_forms) for name in ("name_a", "name_b"))
    return (
        pairs_df.withColumn("keys", F.sort_array(F.array(*keys)))
        .selectExpr(
            "*",
            "keys[0] AS a",
            "keys[1] AS b",
            f"a = b AND a != '{UNKNOWN_FIRM}' AS same_key",
            "levenshtein(a, b) AS edits",
            "split(a, ' ') AS words_a",
            "split(b, ' ') AS words_b",
            "size(array_intersect(words_a, words_b)) AS shared_words",
        )
        .withColumn("features", array_to_vector(F.array(*map(F.expr, _FEATURE_EXPRS))))
    )
