"""Build marts from each recall's latest version and compare them with the first-report baseline."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.layers import gold, silver
from shelfwatch.layers.cleaning import clean_reports
from shelfwatch.layers.versions import VERSION_ORDER
from shelfwatch.operators.joins import union_by_name
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.schemas import ARRIVAL_KEY, FIRM_SCORECARD, HAZARD_MONTH, STATE_YEAR
from shelfwatch.storage.scratch import stage
from shelfwatch.storage.warehouse import Warehouse

CURRENT_MARTS = {
    "firm": replace(FIRM_SCORECARD, name="current_firm_scorecard"),
    "state": replace(STATE_YEAR, name="current_state_year"),
    "hazard": replace(HAZARD_MONTH, name="current_hazard_month"),
}

_KEY_COLUMNS = ("mart", "subject", "initiated_year", "initiated_month")
_COUNT_COLUMNS = ("recalls", "class_i")


def store_current_marts(
    warehouse: Warehouse,
    versions: DataFrame,
    populations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the three current marts and compare them with a baseline built from first reports.

    Rows with a null recall number are excluded from both sides. The result has one row per mart key
    on either side: the current values, the baseline counts and flag, and a ``change_kind`` of
    'added', 'removed', 'changed' or 'same'. The main gold marts are not modified.
    """
    report_struct = F.struct(
        *dict.fromkeys((*ARRIVAL_KEY, *silver.FIRM_INPUTS, *gold.MART_INPUTS))
    )
    first_and_latest = stage(
        clean_reports(versions.filter("recall_number IS NOT NULL"), rules)
        .groupBy("recall_number")
        .agg(
            F.min_by(report_struct, F.struct(*ARRIVAL_KEY)).alias("first"),
            F.max_by(report_struct, F.struct(*VERSION_ORDER)).alias("current"),
        ),
        "versions",
    )
    baseline, current = (
        _build_marts(
            first_and_latest.select("recall_number", f"{side}.*"), populations, rules
        )
        for side in ("first", "current")
    )
    with warehouse.load(replacing=CURRENT_MARTS.values()) as load:
        steps = (
            partial(load.create, CURRENT_MARTS[name], mart)
            for name, mart in current.items()
        )
        stored_marts = dict(zip(current, run_concurrently(warehouse.spark, *steps)))
    return _compare_marts(_union_marts(baseline), _union_marts(stored_marts))


def _build_marts(
    recalls: DataFrame, populations: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    return {
        "firm": gold.build_firm_scorecard(
            gold.firm_year_totals(recalls), silver.build_firm_dimension(recalls), rules
        ),
        "state": gold.build_state_year_mart(
            gold.state_year_totals(recalls), populations
        ),
        "hazard": gold.build_hazard_month_mart(gold.hazard_month_totals(recalls)),
    }


def _union_marts(marts: dict[str, DataFrame]) -> DataFrame:
    projected = {
        name: mart.select(*CURRENT_MARTS[name].columns) for name, mart in marts.items()
    }
    return gold.union_marts(projected)


def _compare_marts(baseline: DataFrame, current: DataFrame) -> DataFrame:
    other_columns = [
        name for name in current.columns if name not in (*_KEY_COLUMNS, *_COUNT_COLUMNS)
    ]
    values = F.struct(*_COUNT_COLUMNS, *other_columns)
    combined = union_by_name(
        baseline.withColumn("was", values), current.withColumn("now", values)
    )
    paired = combined.groupBy(*_KEY_COLUMNS).agg(
        F.max("was").alias("was"), F.max("now").alias("now")
    )
    return paired.selectExpr(
        *_KEY_COLUMNS,
        *(f"coalesce(now.{name}, 0) AS {name}" for name in _COUNT_COLUMNS),
        *(f"now.{name}" for name in other_columns),
        *(f"coalesce(was.{name}, 0) AS {name}_first" for name in _COUNT_COLUMNS),
        "was.firm_flag AS firm_flag_first",
        """CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
                WHEN was <=> now THEN 'same' ELSE 'changed' END AS change_kind""",
    )
