"""Group related recalls by incident, duplicate product filing or supplier citation chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.firms import is_known_firm
from shelfwatch.functions.planning import pushdown_barrier
from shelfwatch.functions.states import states_to_bitmask
from shelfwatch.functions.text import normalize_words
from shelfwatch.operators.groups import with_group_aggregates
from shelfwatch.operators.joins import null_safe_join, semi_join
from shelfwatch.operators.roots import find_nearest_roots
from shelfwatch.rules import STATE_CODES
from shelfwatch.schemas import ARRIVAL_KEY
from shelfwatch.storage.scratch import checkpoint

_RECALL_NUMBER_PATTERN = "F-[0-9]+-[0-9]+"


def aggregate_incidents(recalls: DataFrame) -> DataFrame:
    """Return one row per incident with its size, most severe class, dates, hazards and state count."""
    events = recalls.filter("event_id IS NOT NULL").withColumn(
        "bits", states_to_bitmask("listed_states")
    )
    return events.groupBy("event_id").agg(
        F.expr("count(*) AS recalls"),
        F.expr("count(DISTINCT firm_key) AS firms"),
        F.expr("min(class_rank) AS worst_class_rank"),
        F.expr("min(initiated_on) AS first_initiated_on"),
        F.expr("max(reported_on) AS last_reported_on"),
        F.expr("sum(qty_cases) AS qty_cases"),
        F.expr("sort_array(collect_set(hazard_tag)) AS hazard_tags"),
        F.expr(
            f"""if(max(is_nationwide) = 1, {len(STATE_CODES)}, bit_count(bit_or(bits)))
                AS states_reached"""
        ),
        F.expr("bool_and(terminated_on IS NOT NULL) AS all_terminated"),
    )


def find_refiled_recalls(recalls: DataFrame) -> DataFrame:
    """Find recalls that duplicate an earlier recall's firm, date and product under a new number."""
    join_keys = ["firm_key", "initiated_on", "product_key"]
    products = (
        recalls.filter("recall_number IS NOT NULL AND initiated_on IS NOT NULL")
        .filter(is_known_firm())
        .withColumn(
            "product_key",
            pushdown_barrier(normalize_words(F.lower("product_description"))),
        )
        .filter("product_key != ''")
    )
    duplicate_groups = (
        products.groupBy(*join_keys)
        .agg(
            F.min_by("recall_number", F.struct(*ARRIVAL_KEY)).alias("original_number"),
            F.expr("count(*) AS group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        null_safe_join(products, duplicate_groups, join_keys, "inner")
        .filter("recall_number != original_number")
        .select(
            "recall_number", "original_number", "firm_key", "initiated_on", "group_size"
        )
    )


def extract_citations(recalls: DataFrame) -> DataFrame:
    """Return an edge from each recall to every other known recall ``cited`` in its reason text."""
    numbered_recalls = recalls.filter("recall_number IS NOT NULL")
    cited_numbers = F.regexp_extract_all(
        "reason_for_recall", F.lit(_RECALL_NUMBER_PATTERN), 0
    )
    citations = numbered_recalls.select(
        "recall_number", F.explode(F.array_distinct(cited_numbers)).alias("cited")
    )
    known_numbers = numbered_recalls.selectExpr("recall_number AS cited")
    return semi_join(
        citations.filter("cited != recall_number"), known_numbers, ["cited"]
    )


def trace_citation_chains(recalls: DataFrame) -> DataFrame:
    """Trace each recall in the citation graph to its nearest root, a recall that cites no other."""
    edges = checkpoint(extract_citations(recalls))
    # A recall in a closed cycle has no root. Treat it as a singleton group until the final select.
    with_roots = find_nearest_roots(edges, "recall_number", "cited").withColumn(
        "cascade", F.coalesce("root", "node")
    )
    in_degrees = edges.groupBy(F.col("cited").alias("node")).count()
    with_sizes = with_group_aggregates(
        with_roots, ["cascade"], "node", members=(F.sum, F.lit(1))
    )
    return with_sizes.join(in_degrees, "node", "left").selectExpr(
        "node AS recall_number",
        "root AS root_number",
        "CAST(depth AS int)",
        "if(root IS NULL, NULL, members) AS cascade_size",
        "coalesce(count, 0) AS cited_by",
    )
