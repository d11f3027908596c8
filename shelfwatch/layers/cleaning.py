"""Row-level cleaning of raw reports. Requires no shuffle, so it also works on streaming DataFrames."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import parse_bounded_date
from shelfwatch.functions.firms import firm_key
from shelfwatch.functions.hazards import hazard_tag
from shelfwatch.functions.measures import as_flag, class_rank
from shelfwatch.functions.states import is_nationwide, extract_state_codes
from shelfwatch.functions.text import extract_first_integer
from shelfwatch.rules import CLASS_I, DEFAULT_RULES, ONGOING, Rules
from shelfwatch.schemas import DATE_FIELDS
from shelfwatch.sources.shaping import conform_schema, with_defaults


def clean_reports(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add all derived silver columns to the raw reports, without deduplicating.

    Also adds ``dates_swapped`` and ``listed_states`` (empty for nationwide reports). Unparseable
    values become null instead of failing the job. With column pruning, Spark computes only the
    columns the caller selects and reads only their source fields.
    """
    cleaned = with_defaults(conform_schema(reports), {"from_feed": "false"})
    for projection in _build_projections(rules):
        cleaned = cleaned.withColumns(projection)
    return cleaned.drop("_reason", "_distribution")


@lru_cache(maxsize=8)
def _build_projections(rules: Rules) -> tuple[dict[str, Column], ...]:
    """Build a sequence of projections, each defining columns that the next one reuses.

    Cached because the expressions are slow to build and streaming jobs need them every micro-batch.
    """
    initiated_on = F.col("initiated_on")
    reported_on = F.col("reported_on")
    classification = F.col("classification")
    distribution = F.col("_distribution")
    dates_swapped = F.col("dates_swapped")

    parsed_cols = {
        **{
            name: parse_bounded_date(field, rules.first_year, rules.last_year)
            for name, field in DATE_FIELDS.items()
        },
        "firm_key": firm_key("recalling_firm_raw", rules.legal_forms),
        "qty_cases": extract_first_integer("product_quantity"),
        "class_rank": class_rank(classification),
        "is_class_i": as_flag(classification == CLASS_I),
        "_reason": F.lower("reason_for_recall"),
        "_distribution": F.upper("distribution_pattern"),
    }
    derived_cols = {
        "dates_swapped": F.coalesce(initiated_on > reported_on, F.lit(False)),
        "is_stale_ongoing": as_flag(
            (F.col("status") == ONGOING) & F.isnotnull("terminated_on")
        ),
        "hazard_tag": hazard_tag(F.col("_reason"), rules.hazards),
        "is_nationwide": as_flag(is_nationwide(distribution)),
    }
    corrected_cols = {
        "initiated_on": F.when(dates_swapped, reported_on).otherwise(initiated_on),
        "reported_on": F.when(dates_swapped, initiated_on).otherwise(reported_on),
        "listed_states": extract_state_codes(
            F.when(F.expr("is_nationwide = 0"), distribution)
        ),
    }
    date_metric_cols = {
        "days_to_report": F.datediff(reported_on, initiated_on),
        "days_to_classify": F.datediff("classified_on", reported_on),
        "initiated_year": F.year(initiated_on),
        "initiated_month": F.month(initiated_on),
    }
    return parsed_cols, derived_cols, corrected_cols, date_metric_cols
