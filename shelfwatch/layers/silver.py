"""Silver layer: typed, deduplicated recalls, the firm dimension and state exposures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.states import all_states, exposed_states
from shelfwatch.layers.cleaning import clean_reports
from shelfwatch.operators.groups import first_per_key
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.schemas import ARRIVAL_KEY, SILVER_RECALL

# Recall columns required by build_firm_dimension() and the state exposure transforms.
FIRM_INPUTS = ("firm_key", "recalling_firm_raw", "firm_state")
REACH_INPUTS = ("is_nationwide", "listed_states")

# Placeholder for all 52 state codes until expand_nationwide() is applied.
NATIONWIDE_SENTINEL = "*"


def recalls(
    reports_df: DataFrame,
    columns: Iterable[str] = tuple(SILVER_RECALL.stored_columns),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean and deduplicate reports, keeping the first for each recall number.

    All null recall numbers count as one recall. ``reports_df`` must have a unique ``ingest_seq``.
    The result contains the recall number, the arrival columns and ``columns``. Cleaning runs before
    the shuffle, so jobs that only need tags and flags avoid shuffling the long source text.
    """
    output_cols = dict.fromkeys((*SILVER_RECALL.key, *columns, *ARRIVAL_KEY))
    return first_per_key(
        clean_reports(reports_df, rules).select(*output_cols),
        SILVER_RECALL.key,
        ARRIVAL_KEY,
    )


def explode_exposures(recalls_df: DataFrame) -> DataFrame:
    """Return one row per recall and exposed state. Recalls with none get one null-state row."""
    exposure_basis = F.expr("""CASE WHEN is_nationwide = 1 THEN 'nationwide'
                WHEN size(listed_states) > 0 THEN 'listed'
                ELSE 'unparsed' END""")
    return recalls_df.withColumn("exposure_basis", exposure_basis).select(
        "recall_number",
        F.explode_outer(exposed_states()).alias("state"),
        "exposure_basis",
    )


def build_firm_dimension(recalls_df: DataFrame) -> DataFrame:
    """Return the earliest name, name variant count and most frequent state for each firm key."""
    return build_firms_from_counts(compute_firm_counts(recalls_df))


def compute_firm_counts(recalls_df: DataFrame) -> DataFrame:
    """Compute the recall count and first arrival per (firm, name variant) and per (firm, state).

    Name variants and states are counted in one pass, each under its own shuffle key, so even the
    distinct values of a heavily skewed firm key do not have to fit in a single task.
    """
    return recalls_df.groupingSets(
        [("firm_key", "recalling_firm_raw"), ("firm_key", "firm_state")], *FIRM_INPUTS
    ).agg(F.expr("count(*) AS recalls"), *_first_arrival_aggregates())


def merge_firm_counts(counts_df: DataFrame) -> DataFrame:
    """Merge partial firm counts from several sets of recalls into overall totals."""
    return counts_df.groupBy(*FIRM_INPUTS).agg(
        F.expr("sum(recalls) AS recalls"), *_first_arrival_aggregates()
    )


def build_firms_from_counts(counts_df: DataFrame) -> DataFrame:
    """Build the output of :func:`build_firm_dimension` from pre-aggregated firm counts."""
    return counts_df.groupBy("firm_key").agg(
        F.expr("""min_by(recalling_firm_raw, struct(from_feed, ingest_seq))
               FILTER (WHERE recalling_firm_raw IS NOT NULL) AS example_name"""),
        F.expr("count(recalling_firm_raw) AS n_name_variants"),
        F.expr("""min_by(firm_state, struct(-recalls, firm_state))
               FILTER (WHERE firm_state IS NOT NULL) AS firm_state"""),
    )


def explode_listed_states(recalls_df: DataFrame) -> DataFrame:
    """Return one row per listed ``state`` for each recall with a non-null recall number.

    Nationwide recalls get a single ``NATIONWIDE_SENTINEL`` row. Aggregate the result, then call
    :func:`expand_nationwide`. This is equivalent to joining recalls to their exposures, but avoids
    the join and the 52-row fan-out for each nationwide recall.
    """
    states = (
        F.when(F.isnull("recall_number"), None)
        .when(F.expr("is_nationwide = 1"), F.lit([NATIONWIDE_SENTINEL]))
        .otherwise(F.col("listed_states"))
    )
    return recalls_df.withColumn("state", F.explode(states))


def expand_nationwide(df: DataFrame) -> DataFrame:
    """Expand each row whose ``state`` is ``NATIONWIDE_SENTINEL`` into 52 rows, one per code."""
    states = F.when(F.col("state") == NATIONWIDE_SENTINEL, all_states()).otherwise(
        F.array("state")
    )
    return df.withColumn("state", F.explode(states))


def _first_arrival_aggregates() -> tuple[Column, Column]:
    """Aggregate the earliest arrival field by field, since ``min`` over a struct forces a sort."""
    min_bulk_seq = F.expr("min(ingest_seq) FILTER (WHERE NOT from_feed)")
    first_seq = F.coalesce(min_bulk_seq, F.min("ingest_seq"))
    return F.min("from_feed").alias("from_feed"), first_seq.alias("ingest_seq")
