"""Gold layer: the firm, state and hazard marts. Recalls with no initiation date are excluded.

Each mart is built in two steps: aggregate recalls into additive totals, then derive the published
metrics from those totals. A full build aggregates all recalls, while an incremental load updates
the stored totals. Both share the second step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.firms import firm_flag
from shelfwatch.functions.measures import mean_days, per_million
from shelfwatch.functions.states import all_states
from shelfwatch.layers import silver
from shelfwatch.operators.joins import union_by_name
from shelfwatch.rules import DEFAULT_RULES, UNSPECIFIED_HAZARD, Rules
from shelfwatch.sources.shaping import move_columns_first

# The grain of each mart and the recall columns required to compute its totals.
FIRM_YEAR_KEYS = ("firm_key", "initiated_year")
STATE_YEAR_KEYS = ("state", "initiated_year")
HAZARD_MONTH_KEYS = ("hazard_tag", "initiated_year", "initiated_month")
FIRM_YEAR_INPUTS = (*FIRM_YEAR_KEYS, "is_class_i", "days_to_report")
STATE_YEAR_INPUTS = (*silver.REACH_INPUTS, "initiated_year", "is_class_i")
HAZARD_MONTH_INPUTS = (*HAZARD_MONTH_KEYS, "is_class_i", "days_to_classify")
MART_INPUTS = tuple(
    dict.fromkeys((*FIRM_YEAR_INPUTS, *STATE_YEAR_INPUTS, *HAZARD_MONTH_INPUTS))
)

# Columns of each compact mart. The first is the entity key, which union_marts renames to "subject".
COMPACT_COLUMNS = {
    "firm": (
        "firm_key",
        "example_name",
        "n_name_variants",
        "initiated_year",
        "recalls",
        "class_i",
        "class_i_pct",
        "recalls_rolling_3yr",
        "firm_flag",
    ),
    "state": (
        "state",
        "pop_k",
        "initiated_year",
        "recall_exposures",
        "class_i_exposures",
        "exposures_per_million",
    ),
    "hazard": (
        "hazard_tag",
        "initiated_year",
        "initiated_month",
        "recalls",
        "class_i",
        "class_i_cumulative",
    ),
}


def filter_dated_recalls(recalls: DataFrame) -> DataFrame:
    """Filter to recalls with a valid initiation date."""
    return recalls.filter("initiated_year IS NOT NULL")


def firm_year_totals(recalls: DataFrame) -> DataFrame:
    """Aggregate recall counts, Class I counts and reporting lags per firm and year."""
    return _aggregate_totals(
        filter_dated_recalls(recalls), FIRM_YEAR_KEYS, "days_to_report"
    )


def firm_trend(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the Class I percentage, trend metrics and risk flag to firm-year totals.

    The rolling and previous-year counts use a firm's active years, ignoring any gaps. Each firm
    has at most one row per year, so window partitions stay small regardless of recall volume.
    """
    firm_window = Window.partitionBy("firm_key").orderBy("initiated_year")
    class_i_pct = F.expr("100.0D * class_i / recalls")
    return totals.withColumns(
        {
            "class_i_pct": F.round(class_i_pct, 1),
            "recalls_rolling_3yr": F.sum("recalls").over(
                firm_window.rowsBetween(-2, 0)
            ),
            "prev_year_recalls": F.lag("recalls").over(firm_window),
        }
    ).withColumn(
        "firm_flag", firm_flag(F.col("recalls_rolling_3yr"), class_i_pct, rules.flags)
    )


def build_firm_scorecard(
    totals: DataFrame, firms: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the firm mart: volume, severity, reporting lag, trend and risk flag per firm and year."""
    return (
        firm_trend(totals, rules)
        .withColumn("avg_days_to_report", mean_days("lag_days", "lags"))
        .join(firms, "firm_key")
    )


def state_year_totals(recalls: DataFrame) -> DataFrame:
    """Aggregate total, Class I, listed and listed Class I exposures per state and year."""
    counts = (
        silver.explode_listed_states(filter_dated_recalls(recalls))
        .groupBy(*STATE_YEAR_KEYS, "is_nationwide")
        .agg(F.expr("count(*) AS recalls"), F.expr("sum(is_class_i) AS class_i"))
    )
    return (
        silver.expand_nationwide(counts)
        .groupBy(*STATE_YEAR_KEYS)
        .agg(
            F.expr("sum(recalls) AS recall_exposures"),
            F.expr("sum(class_i) AS class_i_exposures"),
            F.expr("sum(recalls * (1 - is_nationwide)) AS listed_exposures"),
            F.expr("sum(class_i * (1 - is_nationwide)) AS listed_class_i"),
        )
    )


def build_state_year_mart(totals: DataFrame, populations: DataFrame) -> DataFrame:
    """Build the state mart: exposures and rates per million, for states in ``populations``."""
    # Only the 52 state codes can match, so filter to them to bound the broadcast size.
    valid_populations = populations.filter(
        F.array_contains(all_states(), F.col("state"))
    )
    return totals.join(
        F.broadcast(valid_populations.select("state", "pop_k")), "state"
    ).withColumns(
        {
            "exposures_per_million": per_million("recall_exposures"),
            "class_i_per_million": per_million("class_i_exposures"),
        }
    )


def hazard_month_totals(recalls: DataFrame) -> DataFrame:
    """Aggregate recall counts, Class I counts and classification lags per hazard and month."""
    tagged_recalls = filter_dated_recalls(recalls).fillna(
        {"hazard_tag": UNSPECIFIED_HAZARD}
    )
    return _aggregate_totals(tagged_recalls, HAZARD_MONTH_KEYS, "days_to_classify")


def build_hazard_month_mart(totals: DataFrame) -> DataFrame:
    """Build the hazard mart: monthly counts, mean classification lag and a running Class I total."""
    hazard_window = Window.partitionBy("hazard_tag").orderBy(
        "initiated_year", "initiated_month"
    )
    return totals.withColumns(
        {
            "avg_days_to_classify": mean_days("lag_days", "lags"),
            "class_i_cumulative": F.sum("class_i").over(hazard_window),
        }
    )


def build_compact_marts(
    scorecard: DataFrame, state_mart: DataFrame, hazard_mart: DataFrame
) -> dict[str, DataFrame]:
    """Project the ``firm``, ``state`` and ``hazard`` marts to their compact dashboard columns."""
    marts = {"firm": scorecard, "state": state_mart, "hazard": hazard_mart}
    return {name: mart.select(*COMPACT_COLUMNS[name]) for name, mart in marts.items()}


def union_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Union the firm, state and hazard marts, labeling each row with ``mart`` and ``subject``."""
    column_renames = {"recall_exposures": "recalls", "class_i_exposures": "class_i"}
    labeled_marts = (
        mart.withColumnsRenamed(
            {COMPACT_COLUMNS[name][0]: "subject", **column_renames}
        ).withColumn("mart", F.lit(name))
        for name, mart in marts.items()
    )
    leading_cols = (
        "mart",
        "subject",
        "initiated_year",
        "initiated_month",
        "recalls",
        "class_i",
    )
    return move_columns_first(union_by_name(*labeled_marts), *leading_cols)


def _aggregate_totals(
    recalls: DataFrame, group_keys: tuple[str, ...], lag_col: str
) -> DataFrame:
    return recalls.groupBy(*group_keys).agg(
        F.expr("count(*) AS recalls"),
        F.expr("sum(is_class_i) AS class_i"),
        F.expr(f"sum(coalesce({lag_col}, 0)) AS lag_days"),
        F.expr(f"count({lag_col}) AS lags"),
    )
