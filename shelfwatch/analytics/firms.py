"""Firm-level recall trends over time.

Window functions run over a firm's years, days or distinct lags, never its individual recalls. Date
range validation bounds all three, so window sizes stay bounded even under heavy skew, such as one
firm accounting for a third of all recalls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.firms import flag_priority, is_known_firm
from shelfwatch.layers import gold
from shelfwatch.schemas import FIRM_SCORECARD


def compute_calendar_trend(scorecard: DataFrame) -> DataFrame:
    """Compute each firm's trend by calendar year, zero-filling gaps between its active years."""
    firm_window = Window.partitionBy("firm_key").orderBy("initiated_year")
    until_year = F.coalesce(
        F.lead("initiated_year").over(firm_window) - 1, "initiated_year"
    )
    gap_filled = (
        scorecard.withColumn("until_year", until_year)
        .withColumn("year", F.explode(F.sequence("initiated_year", "until_year")))
        .withColumn("is_active", F.expr("year = initiated_year"))
        .selectExpr(
            "firm_key",
            "year AS initiated_year",
            "if(is_active, recalls, 0) AS recalls",
            "if(is_active, class_i, 0) AS class_i",
            "if(is_active, recalls_rolling_3yr, NULL) AS recalls_rolling_3yr",
        )
    )
    return gap_filled.select(
        "firm_key",
        "initiated_year",
        "recalls",
        "class_i",
        F.sum("recalls")
        .over(firm_window.rowsBetween(-2, 0))
        .alias("recalls_calendar_3yr"),
        (F.col("recalls") - F.lag("recalls").over(firm_window)).alias(
            "change_from_prev_year"
        ),
        "recalls_rolling_3yr",
    )


def count_flag_transitions(scorecard: DataFrame) -> DataFrame:
    """Count known firms' risk flag transitions from one active year to the next."""
    firm_window = Window.partitionBy("firm_key").orderBy("initiated_year")
    transitions = scorecard.filter(is_known_firm()).select(
        "firm_key",
        F.col("firm_flag").alias("from_flag"),
        F.lead("firm_flag", default="none").over(firm_window).alias("to_flag"),
        (F.lead("initiated_year").over(firm_window) - F.col("initiated_year")).alias(
            "gap_years"
        ),
    )
    counts = transitions.groupBy("from_flag", "to_flag").agg(
        F.expr("count(*) AS firm_years"),
        F.expr("count(DISTINCT firm_key) AS firms"),
        F.expr("avg(gap_years) AS avg_gap_years"),
    )
    return counts.selectExpr(
        "from_flag",
        "to_flag",
        "firm_years",
        "firms",
        "firm_years / sum(firm_years) OVER (PARTITION BY from_flag) AS share",
        "avg_gap_years",
    )


def sessionize_recalls(recalls: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Group recalls by known firm and hazard into episodes, split at gaps over ``max_gap_days``."""
    keys = ("firm_key", "hazard_tag")
    daily_counts = (
        recalls.filter(F.isnotnull("initiated_on") & is_known_firm())
        .groupBy(*keys, "initiated_on")
        .agg(F.expr("count(*) AS recalls"), F.expr("sum(is_class_i) AS class_i"))
    )
    date_window = Window.partitionBy(*keys).orderBy("initiated_on")
    gap_days = F.datediff("initiated_on", F.lag("initiated_on").over(date_window))
    is_episode_start = F.expr(f"gap IS NULL OR gap > {max_gap_days:d}")
    return (
        daily_counts.withColumn("gap", gap_days)
        .withColumn(
            "episode_no", F.count_if(is_episode_start).over(date_window).cast("int")
        )
        .groupBy(*keys, "episode_no")
        .agg(
            F.expr("min(initiated_on) AS started_on"),
            F.expr("max(initiated_on) AS ended_on"),
            F.expr("sum(recalls) AS recalls"),
            F.expr("sum(class_i) AS class_i"),
            F.expr("min_by(gap, initiated_on) AS quiet_days"),
        )
    )


def compute_firm_concentration(firm_years: DataFrame) -> DataFrame:
    """Measure how concentrated each year's recalls are among known firms.

    Firms with the same recall count (``size``) are interchangeable, so this ranks distinct sizes
    instead of firms. A year with n recalls has fewer than sqrt(2n) distinct sizes.
    """
    size_histogram = (
        firm_years.filter(is_known_firm())
        .groupBy("initiated_year", F.col("recalls").alias("size"))
        .agg(F.expr("count(*) AS firms"), F.expr("sum(recalls) AS recalls"))
    )
    year_window = Window.partitionBy("initiated_year")
    size_desc_window = year_window.orderBy(F.desc("size"))
    ranked = size_histogram.withColumns(
        {
            "total": F.sum("recalls").over(year_window),
            "larger_firms": F.sum("firms").over(size_desc_window) - F.col("firms"),
            "their_recalls": F.sum("recalls").over(size_desc_window) - F.col("recalls"),
        }
    ).selectExpr(
        "*",
        "least(firms, greatest(10 - larger_firms, 0)) AS firms_in_top_ten",
        "greatest((total + 1) DIV 2 - their_recalls, 0) AS short_of_half",
    )
    return ranked.groupBy("initiated_year").agg(
        F.expr("sum(firms) AS firms"),
        F.expr("sum(recalls) AS recalls"),
        F.expr("max(size) / sum(recalls) AS top_firm_share"),
        F.expr("sum(firms_in_top_ten * size) / sum(recalls) AS top_ten_share"),
        F.expr(
            "sum(least(firms, (short_of_half + size - 1) DIV size)) AS firms_for_half"
        ),
        F.expr("sum(firms * pow(size / total, 2)) AS concentration"),
    )


def compare_reporting_lags(recalls: DataFrame) -> DataFrame:
    """Compare each firm's reporting lags with the 90th percentile of all recalls in the same year.

    Percentiles are exact, and are computed from a histogram of lags instead of sorting recalls.
    """
    lag_counts = (
        recalls.filter("days_to_report IS NOT NULL AND initiated_year IS NOT NULL")
        .groupBy("firm_key", "initiated_year", F.col("days_to_report").alias("days"))
        .agg(F.expr("count(*) AS recalls"))
    )
    yearly_counts = lag_counts.groupBy("initiated_year", "days").agg(
        F.expr("sum(recalls) AS recalls")
    )
    yearly_p90 = (
        _with_percentile_flag(yearly_counts, "initiated_year", 90)
        .groupBy("initiated_year")
        .agg(F.expr("min(days) FILTER (WHERE reached) AS limit_days"))
    )
    firm_counts = (
        lag_counts.join(F.broadcast(yearly_p90), "initiated_year")
        .groupBy("firm_key", "days")
        .agg(
            F.expr("sum(recalls) AS recalls"),
            F.expr("sum(if(days > limit_days, recalls, 0)) AS slow"),
        )
    )
    return (
        _with_percentile_flag(firm_counts, "firm_key", 50)
        .groupBy("firm_key")
        .agg(
            F.expr("sum(recalls) AS measured"),
            F.expr("min(days) FILTER (WHERE reached) AS median_days"),
            F.expr("max(days) AS max_days"),
            F.expr("sum(slow) AS slow_recalls"),
            F.expr("sum(slow) / sum(recalls) AS slow_share"),
        )
    )


def diff_scorecards(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the scorecard rows that a load ``inserted`` or ``updated``, with their new values."""
    values = F.struct(
        *(name for name in FIRM_SCORECARD.columns if name not in gold.FIRM_YEAR_KEYS)
    )
    previous = before.select(*gold.FIRM_YEAR_KEYS, values.alias("earlier"))
    return (
        after.join(previous, list(gold.FIRM_YEAR_KEYS), "left")
        .filter(~values.eqNullSafe(F.col("earlier")))
        .selectExpr(
            *FIRM_SCORECARD.columns,
            "if(earlier IS NULL, 'inserted', 'updated') AS change_kind",
        )
    )


def diff_watchlists(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return firms that were added or whose flag changed between two watchlist versions."""

    def select_with_suffix(watchlist: DataFrame, suffix: str) -> DataFrame:
        return watchlist.selectExpr(
            "firm_key",
            f"firm_flag AS flag_{suffix}",
            f"recalls_rolling_3yr AS rolling_{suffix}",
            f"watch_rank AS rank_{suffix}",
        )

    movement = (
        F.when(F.isnull("flag_before"), "new")
        .when(flag_priority("flag_after") < flag_priority("flag_before"), "escalated")
        .otherwise("eased")
    )
    return (
        select_with_suffix(after, "after")
        .join(select_with_suffix(before, "before"), "firm_key", "left")
        .filter("flag_before IS DISTINCT FROM flag_after")
        .select(
            "firm_key",
            movement.alias("movement"),
            "flag_before",
            "flag_after",
            "rolling_before",
            "rolling_after",
            "rank_before",
            "rank_after",
        )
    )


def _with_percentile_flag(counts: DataFrame, key: str, percentile: int) -> DataFrame:
    """Add ``reached``, which is true for lags at or above the given percentile within each key."""
    window = Window.partitionBy(key)
    running_total = F.sum("recalls").over(window.orderBy("days"))
    return counts.withColumn(
        "reached", running_total * 100 >= F.sum("recalls").over(window) * percentile
    )
