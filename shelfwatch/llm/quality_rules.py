"""Filter low-quality documents with simple rules calibrated to bound the false rejection rate.

Every rule has a grid of cutoffs from loose to strict, fixed before any label is seen. For each
stratum, such as a language, the levels of the grid are tested in order on labelled documents: a
level is certified while an exact binomial test shows that the combined false rejection rate of all
rules is within the limit. Fixed-sequence testing needs no correction for the number of levels, and
a Bonferroni correction covers the number of strata. See Angelopoulos et al., "Learn then Test"
(2021). Loosening a cutoff never rejects more documents, so each rule can then independently use
the certified cutoff with the fewest errors on the labels.

Two base rules need no labels and are applied first: a text fails if it has under 50 words, or if
over half of its words are repeats. The guarantee covers the good documents that pass both.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.functions.planning import collection_literal
from shelfwatch.llm.batches import unique_column_name
from shelfwatch.llm.tables import materialize_lookup, average_labels
from shelfwatch.storage.scratch import stage

_BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
_CALIBRATION_SCHEMA = pa.schema(
    {
        "stratum": pa.string(),
        "good_labels": pa.int64(),
        "certified_level": pa.int32(),
        "false_rejection_bound": pa.float64(),
        "cutoffs": pa.map_(pa.string(), pa.float64()),
    }
)


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``measure``, a SQL expression over its signals, violates a cutoff.

    Cutoffs range from ``loosest`` to ``strictest``, both positive. Decreasing cutoffs reject high
    values, and increasing cutoffs reject low values.
    """

    name: str
    measure: str
    loosest: float
    strictest: float

    def ladder(self, levels: int) -> list[float]:
        """Return log-spaced cutoffs for levels 1 to ``levels``. Level 0 disables the rule."""
        return np.geomspace(self.loosest, self.strictest, levels).tolist()

    def rejects(self, cutoff: Column) -> Column:
        """Return whether the measure violates the cutoff, or false if either is null."""
        measure = F.expr(self.measure)
        violates_cutoff = (
            measure > cutoff if self.strictest < self.loosest else measure < cutoff
        )
        return F.coalesce(violates_cutoff, F.lit(False))


DEFAULT_RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.02),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.5),
    Rule("long_words", "try_divide(word_chars, n_words)", 30.0, 8.0),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_words)", 0.5, 0.02),
    Rule("repeats", "try_divide(n_repeat_words, n_words)", 0.5, 0.3),
)


@dataclass(frozen=True)
class RiskSettings:
    """Calibration settings that bound the false rejection rate of each stratum.

    With probability ``confidence``, no stratum's rate exceeds ``max_false_rejection``, assuming
    the labelled documents are a random sample. Null values of the ``stratum`` column, and values
    with fewer than ``min_good_labels`` good labels, are merged into one pooled stratum.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_good_labels: int = 150
    levels: int = 40
    rules: tuple[Rule, ...] = DEFAULT_RULES


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Choose ``cutoffs`` for each ``stratum`` using all labels. The pooled stratum is keyed by null.

    ``signals`` comes from ``with_signals``, and 1 in ``label_col`` marks a good document. Null
    labels are skipped. Multiple labels for one id are resolved by majority vote, with ties counted
    as good. The result also includes the ``certified_level`` and the Clopper-Pearson
    ``false_rejection_bound`` of the cutoffs. A stratum with no certified level gets no cutoffs,
    and the result is empty if there are no labels.
    """
    counts = stage(
        _count_rejections_by_level(signals, labels, label_col, settings), "level-counts"
    )
    n_strata = counts.select("stratum").distinct().count()
    alpha = (1 - settings.confidence) / max(n_strata, 1)

    def calibrate_stratum(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_choose_cutoffs(group, alpha, settings)], _CALIBRATION_SCHEMA
        )

    return counts.groupBy("stratum").applyInArrow(
        calibrate_stratum, from_arrow_schema(_CALIBRATION_SCHEMA)
    )


def apply_quality_rules(
    signals: DataFrame, calibration: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Add ``base_failed``, the names of the calibrated ``failed_rules``, and ``kept``.

    A value exactly at a cutoff passes. Null and empty texts fail the base rules. A stratum missing
    from the calibration falls back to the pooled cutoffs, or to the base rules alone if there is
    no pooled stratum. Every row is returned, including duplicates, and existing columns with these
    three names are replaced.
    """
    lookup = materialize_lookup(
        calibration.select("stratum", "cutoffs"), "cutoffs", F.size("cutoffs") + 1
    )
    pooled = lookup.where("stratum IS NULL").first()
    stratum_col = unique_column_name(signals, "stratum")
    cutoffs_col = unique_column_name(signals, "cutoffs")
    cutoffs = F.coalesce(
        cutoffs_col,
        collection_literal(pooled.cutoffs if pooled else {}, "map<string, double>"),
    )
    failed_rules = [
        F.when(rule.rejects(cutoffs[rule.name]), rule.name) for rule in settings.rules
    ]
    return (
        signals.join(
            lookup.toDF(stratum_col, cutoffs_col),
            _stratum_column(settings) == F.col(stratum_col),
            "left",
        )
        .withColumn("base_failed", F.expr(_BASE_FAILURE_CONDITION))
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop(stratum_col, cutoffs_col)
    )


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the exact binomial P(X <= ``successes``), for a rate strictly between 0 and 1."""
    counts = np.arange(1, successes + 1)
    log_ratios = np.log((trials - counts + 1) / counts * rate / (1 - rate))
    log_terms = trials * math.log1p(-rate) + np.concatenate(
        ([0], np.cumsum(log_ratios))
    )
    return min(float(np.exp(np.logaddexp.reduce(log_terms))), 1.0)


def rate_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence ``1 - alpha``."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        rate = (low + high) / 2
        low, high = (
            (rate, high)
            if binomial_cdf(successes, trials, rate) > alpha
            else (low, rate)
        )
    return high


def _stratum_column(settings: RiskSettings) -> Column:
    return F.col(settings.stratum).cast("string")


def _count_rejections_by_level(
    signals: DataFrame, labels: DataFrame, label_col: str, settings: RiskSettings
) -> DataFrame:
    """Count the good and bad documents first rejected at each level, per stratum and rule.

    Rule 0 represents all rules combined. Documents never rejected are counted at ``levels + 1``.
    """
    first_levels = []
    for rule in settings.rules:
        cutoffs = collection_literal(rule.ladder(settings.levels), "array<double>")
        first_levels.append(
            settings.levels + 1 - F.size(F.filter(cutoffs, rule.rejects))
        )
    counts = (
        signals.where(f"NOT ({_BASE_FAILURE_CONDITION})")
        .select(
            "doc_id",
            _stratum_column(settings).alias("stratum"),
            F.array(*first_levels).alias("at"),
        )
        .join(average_labels(labels, label_col), "doc_id")
        .selectExpr(
            "stratum",
            "label >= 0.5 AS good",
            "posexplode(array_prepend(at, array_min(at))) AS (rule, level)",
        )
        .groupBy("stratum", "good", "rule", "level")
        .count()
    )
    good_labels = F.sum(F.expr("if(good AND rule = 0, count, 0)"))
    has_enough_labels = (
        good_labels.over(Window.partitionBy("stratum")) >= settings.min_good_labels
    )
    return (
        counts.withColumn("stratum", F.when(has_enough_labels, F.col("stratum")))
        .groupBy("stratum", "good", "rule", "level")
        .agg(F.sum("count").alias("count"))
    )


def _choose_cutoffs(counts: pa.Table, alpha: float, settings: RiskSettings) -> dict:
    histogram = np.zeros((2, len(settings.rules) + 1, settings.levels + 2), np.int64)
    indices = (
        counts[name].to_numpy().astype(int) for name in ("good", "rule", "level")
    )
    histogram[tuple(indices)] = counts["count"].to_numpy()
    bad_rejected, good_rejected = histogram.cumsum(axis=2)
    good_labels = int(good_rejected[0, -1])

    certified_level = 0
    for rejected in good_rejected[0, 1:-1]:
        if binomial_cdf(rejected, good_labels, settings.max_false_rejection) > alpha:
            break
        certified_level += 1

    levels = []
    for net_errors in (good_rejected - bad_rejected)[1:, : certified_level + 1]:
        # Break ties with the median cutoff to leave a margin on both sides.
        best_levels = np.flatnonzero(net_errors == net_errors.min())
        levels.append(best_levels[(len(best_levels) - 1) // 2])
    return {
        "stratum": counts["stratum"][0].as_py(),
        "good_labels": good_labels,
        "certified_level": certified_level,
        "false_rejection_bound": (
            rate_upper_bound(good_rejected[0, max(levels)], good_labels, alpha)
            if any(levels)
            else 0
        ),
        "cutoffs": [
            (rule.name, rule.ladder(settings.levels)[level - 1])
            for rule, level in zip(settings.rules, levels)
            if level
        ],
    }
