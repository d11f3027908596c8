"""State-level recall exposure analytics and data quality checks for state parsing."""

from __future__ import annotations

import math
import re
from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.firms import is_known_firm
from shelfwatch.functions.measures import per_million
from shelfwatch.functions.planning import collection_literal
from shelfwatch.functions.states import (
    all_states,
    states_to_bitmask,
    extract_state_codes,
    bitmask_to_states,
)
from shelfwatch.functions.text import WORD_END, WORD_START
from shelfwatch.layers import gold, silver
from shelfwatch.operators.itemsets import find_frequent_itemsets
from shelfwatch.storage.scratch import checkpoint

# The population table lists states and territories; exceeding this limit indicates the wrong table.
_MAX_STATE_NAMES = 1000


def compare_burden_rankings(recalls: DataFrame, populations: DataFrame) -> DataFrame:
    """Rank states by Class I rate within each year, with and without nationwide recalls."""

    def rank_by(rate_col: str) -> Column:
        year_window = Window.partitionBy("initiated_year").orderBy(
            F.desc_nulls_last(rate_col)
        )
        return F.when(F.isnotnull(rate_col), F.rank().over(year_window))

    mart = gold.build_state_year_mart(gold.state_year_totals(recalls), populations)
    return mart.withColumn(
        "listed_class_i_per_million", per_million("listed_class_i")
    ).select(
        "state",
        "initiated_year",
        "pop_k",
        "listed_exposures",
        "listed_class_i",
        "listed_class_i_per_million",
        rank_by("listed_class_i_per_million").alias("listed_rank"),
        rank_by("class_i_per_million").alias("overall_rank"),
    )


def compute_hazard_mix(recalls: DataFrame) -> DataFrame:
    """Compute each hazard's share of a state's listed exposures and its lift vs. all states."""
    counts = (
        silver.explode_listed_states(recalls.filter("is_nationwide = 0"))
        .groupBy("state", "hazard_tag")
        .agg(
            F.expr("count(*) AS exposures"),
            F.expr("sum(is_class_i) AS class_i_exposures"),
        )
    )
    shares = counts.selectExpr(
        "*", "exposures / sum(exposures) OVER (PARTITION BY state) AS state_share"
    )
    return shares.selectExpr(
        "*",
        """state_share
           / (sum(exposures) OVER (PARTITION BY hazard_tag) / sum(exposures) OVER ()) AS lift""",
        "row_number() OVER (PARTITION BY state ORDER BY exposures DESC, hazard_tag) AS hazard_rank",
    )


def compute_state_flows(recalls: DataFrame, firms: DataFrame) -> DataFrame:
    """Count exposures and firms by origin (the firm's state, or ``OTHER``) and exposed state."""
    is_domestic = is_known_firm() & F.array_contains(all_states(), F.col("firm_state"))
    origin_state = F.when(is_domestic, F.col("firm_state")).otherwise("OTHER")
    firm_origins = firms.select("firm_key", origin_state.alias("origin_state"))
    firm_state_counts = (
        silver.explode_listed_states(recalls)
        .groupBy("firm_key", "state", "is_nationwide")
        .agg(F.expr("count(*) AS recalls"), F.expr("sum(is_class_i) AS class_i"))
    )
    # A nationwide row counts the firm in every state, so skip its other rows to avoid double counting.
    should_count_firm = F.expr(
        "is_nationwide = max(is_nationwide) OVER (PARTITION BY firm_key)"
    )
    origin_counts = (
        firm_state_counts.withColumn("counts_firm", should_count_firm)
        .join(firm_origins, "firm_key")
        .groupBy("origin_state", "state", "is_nationwide")
        .agg(
            F.expr("sum(recalls) AS recalls"),
            F.expr("sum(class_i) AS class_i"),
            F.expr("count_if(counts_firm) AS firms"),
        )
    )
    return (
        silver.expand_nationwide(origin_counts)
        .groupBy("origin_state", F.col("state").alias("exposed_state"))
        .agg(
            F.expr("sum(recalls * (1 - is_nationwide)) AS listed_exposures"),
            F.expr("sum(recalls * is_nationwide) AS nationwide_exposures"),
            F.expr("sum(class_i) AS class_i_exposures"),
            F.expr("sum(firms) AS firms"),
        )
    )


def find_frequent_state_sets(
    recalls: DataFrame, min_percent: int = 1, min_incidents: int = 10
) -> DataFrame:
    """Find frequent itemsets of two or more listed states, with one transaction per incident."""
    incident_bitmasks = checkpoint(
        recalls.filter("recall_number IS NOT NULL AND event_id IS NOT NULL")
        .filter("size(listed_states) > 0")
        .groupBy("event_id")
        .agg(F.bit_or(states_to_bitmask("listed_states")).alias("bits"))
        .select("bits")
    )
    incident_count = incident_bitmasks.count()
    min_count = max(
        min_incidents, math.ceil(Fraction(incident_count * min_percent, 100)), 1
    )
    return (
        find_frequent_itemsets(incident_bitmasks, min_count)
        .filter("bit_count(bits) >= 2")
        .select(
            F.array_join(F.sort_array(bitmask_to_states("bits")), ",").alias(
                "state_set"
            ),
            F.bit_count("bits").alias("set_size"),
            F.col("count").alias("incidents"),
            F.try_divide("count", F.lit(incident_count)).alias("support"),
        )
    )


def audit_state_parsing(recalls: DataFrame, populations: DataFrame) -> DataFrame:
    """Count the distribution parser's matches, likely false positives and missed names per state.

    ``recalls`` must include ``distribution_pattern``; ``populations`` must include ``state_name``.
    """
    codes_by_name = _codes_by_name(populations)
    names = F.regexp_extract_all(
        F.upper("distribution_pattern"), F.lit(_build_name_pattern(codes_by_name)), 1
    )
    lookup = collection_literal(codes_by_name, "map<string, array<string>>")
    mentions = (
        recalls.filter("is_nationwide = 0")
        .groupBy("distribution_pattern")
        .count()
        .select(
            "count",
            extract_state_codes(F.upper("distribution_pattern")).alias("listed"),
            extract_state_codes("distribution_pattern").alias("in_capitals"),
            F.flatten(F.transform(names, lambda name: lookup[name])).alias("named"),
        )
        .selectExpr("*", "explode(array_union(listed, named)) AS state")
        .selectExpr(
            "state",
            "count",
            "array_contains(listed, state) AS is_listed",
            "array_contains(in_capitals, state) AS is_in_capitals",
        )
    )
    counts = mentions.groupBy("state").agg(
        F.expr("sum(count) FILTER (WHERE is_listed) AS extracted"),
        F.expr(
            "sum(count) FILTER (WHERE is_listed AND NOT is_in_capitals) AS doubtful"
        ),
        F.expr("sum(count) FILTER (WHERE NOT is_listed) AS missed"),
    )
    return populations.select("state").join(counts, "state", "left").fillna(0)


def _codes_by_name(populations: DataFrame) -> dict[str, list[str]]:
    rows = populations.selectExpr("upper(state_name)", "state").take(
        _MAX_STATE_NAMES + 1
    )
    if len(rows) > _MAX_STATE_NAMES:
        raise ValueError(
            f"the population table has more than {_MAX_STATE_NAMES} states"
        )
    codes: dict[str, list[str]] = {}
    for name, code in rows:
        if name:
            codes.setdefault(name, []).append(code)
    return codes


def _build_name_pattern(names: Collection[str]) -> str:
    """Build a regex that captures each name as whole words, unless it is part of a longer name."""

    def exclude_longer_names(name: str) -> str:
        return "".join(
            f"(?!(?<={WORD_START}{re.escape(longer[:start])}){re.escape(longer[start:])}{WORD_END})"
            for longer in names
            for start in range(1, len(longer))
            if longer.startswith(name, start)
        )

    longest_first = sorted(names, key=len, reverse=True)
    alternation = "|".join(
        exclude_longer_names(name) + re.escape(name) for name in longest_first
    )
    return f"{WORD_START}(?=({alternation or '(?!)'}){WORD_END})"
