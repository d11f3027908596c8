"""Briefing datasets: the firm watchlist, top states and hazards, and headline metrics.

The state and hazard marts have at most one row per state or hazard and calendar period, so they
stay small at any data volume and are safe to rank globally. The firm mart grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import initiation_period
from shelfwatch.functions.firms import flag_priority
from shelfwatch.operators.joins import combine_summaries
from shelfwatch.operators.ranking import top_n, with_row_number
from shelfwatch.schemas import FIRM_WATCHLIST


def watchlist_order() -> list[Column | str]:
    """Return the watchlist sort keys: most severe flag, most rolling recalls, then firm key."""
    return [flag_priority("firm_flag"), F.desc("recalls_rolling_3yr"), "firm_key"]


def get_latest_per_firm(scorecard: DataFrame) -> DataFrame:
    """Return the row for each firm's latest active year, regardless of its age."""
    row_number = F.row_number().over(
        Window.partitionBy("firm_key").orderBy(F.desc("initiated_year"))
    )
    return (
        scorecard.withColumn("recency", row_number)
        .filter("recency = 1")
        .drop("recency")
    )


def rank_firms(latest_per_firm: DataFrame) -> DataFrame:
    """Add ``watch_rank``, highest risk first. Expects one row per firm."""
    return with_row_number(latest_per_firm, watchlist_order(), "watch_rank")


def watchlist(scorecard: DataFrame) -> DataFrame:
    """Build the watchlist from each firm's latest scorecard row, adding ``watch_rank``."""
    return rank_firms(get_latest_per_firm(scorecard.select(*FIRM_WATCHLIST.columns)))


def get_top_firms(
    scorecard: DataFrame, limit: int = 12, memo_limit: int = 8
) -> DataFrame:
    """Return the top watchlist firms, flagging the first ``memo_limit`` for the summary memo."""
    top_firms = top_n(
        get_latest_per_firm(scorecard), watchlist_order(), limit, "watch_rank"
    )
    return top_firms.selectExpr(
        "CAST(watch_rank AS bigint)",
        "firm_key",
        "example_name",
        "firm_flag",
        "initiated_year",
        "recalls_rolling_3yr",
        "class_i_pct",
        "n_name_variants",
        f"watch_rank <= {memo_limit:d} AS in_memo",
    )


def filter_latest_year(mart: DataFrame) -> DataFrame:
    """Filter a state or hazard mart to its overall latest year."""
    return (
        mart.withColumn("latest_year", F.expr("max(initiated_year) OVER ()"))
        .filter("initiated_year = latest_year")
        .drop("latest_year")
    )


def get_top_burden_states(state_mart: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top states by Class I exposures per capita in the mart's latest year."""
    order_by = [F.desc_nulls_last("class_i_per_million"), "state"]
    return top_n(filter_latest_year(state_mart), order_by, limit, "burden_rank").select(
        "burden_rank",
        "state",
        "initiated_year",
        "pop_k",
        "class_i_exposures",
        "class_i_per_million",
    )


def compute_hazard_totals(hazard_mart: DataFrame) -> DataFrame:
    """Sum dated recalls per hazard across all periods."""
    return hazard_mart.groupBy("hazard_tag").agg(F.expr("sum(recalls) AS hazard_total"))


def get_top_hazards(hazard_mart: DataFrame, limit: int = 6) -> DataFrame:
    """Return the top hazards by recall count."""
    order_by = [F.desc("hazard_total"), "hazard_tag"]
    return top_n(compute_hazard_totals(hazard_mart), order_by, limit, "hazard_rank")


def get_top_hazard_series(hazard_mart: DataFrame, limit: int = 6) -> DataFrame:
    """Return the monthly recall time series for the top hazards."""
    return hazard_mart.join(
        F.broadcast(get_top_hazards(hazard_mart, limit)), "hazard_tag"
    ).select(
        "hazard_tag",
        initiation_period().alias("period"),
        "recalls",
        "hazard_total",
        "hazard_rank",
    )


def get_slowest_classified_hazards(
    hazard_mart: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top hazards by classification lag, using the unweighted mean of monthly means."""
    # Sum integer tenths so that the mean, and any ties, do not depend on summation order.
    lag_totals = hazard_mart.groupBy("hazard_tag").agg(
        F.expr("sum(CAST(round(avg_days_to_classify * 10) AS bigint)) AS tenths"),
        F.expr("count(avg_days_to_classify) AS months"),
    )
    mean_lags = lag_totals.selectExpr(
        "hazard_tag",
        "try_divide(tenths, 10 * months) AS avg_days_to_classify",
        "months",
    )
    return top_n(
        mean_lags,
        [F.desc_nulls_last("avg_days_to_classify"), "hazard_tag"],
        limit,
        "lag_rank",
    )


def build_headline(
    snapshot: DataFrame, scorecard: DataFrame, state_mart: DataFrame
) -> DataFrame:
    """Build a single-row summary of totals, the top watchlist firm and the highest-burden state."""
    totals = snapshot.selectExpr(
        "recalls AS silver_recalls",
        "distinct_firms",
        "class_i",
        "stale_ongoing",
        "bround(avg_name_variants, 2) AS avg_name_variants",
    )
    top_firm = get_top_firms(scorecard, 1).selectExpr(
        "example_name AS top_firm",
        "firm_flag AS top_firm_flag",
        "recalls_rolling_3yr AS top_firm_3yr",
    )
    top_state = get_top_burden_states(state_mart, 1).selectExpr(
        "state AS worst_state",
        "initiated_year AS worst_state_year",
        "class_i_per_million AS worst_state_class_i_per_m",
    )
    return combine_summaries(totals, top_firm, top_state)
