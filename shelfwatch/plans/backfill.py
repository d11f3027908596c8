"""Backfill hazard tags after a rule change, without reprocessing the raw reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.hazards import hazard_tag
from shelfwatch.functions.planning import pushdown_barrier
from shelfwatch.plans.incremental import RecallChange, refresh_hazard_month
from shelfwatch.rules import DEFAULT_RULES, HazardRule
from shelfwatch.schemas import HAZARD_MONTH, SILVER_RECALL
from shelfwatch.storage.scratch import stage
from shelfwatch.storage.warehouse import Warehouse

# The default rules, extended with common phrases they do not match.
EXTENDED_RULES = DEFAULT_RULES.with_hazard_phrases(
    {
        "listeria": ["monocytogenes"],
        "ecoli": ["escherichia"],
        "botulinum": ["botulism"],
        "allergen_other": ["undeclared sesame"],
    }
)


def retag_hazards(
    warehouse: Warehouse, hazard_rules: Sequence[HazardRule]
) -> DataFrame:
    """Recompute hazard tags for the stored recalls and return those whose tag changed.

    Only changed recalls are upserted, in the same transaction as the hazard mart refresh. Pass the
    same rules to later merges, or new recalls will be tagged using the old rules.
    """
    with warehouse.load() as load:
        retagged = stage(
            load.read(SILVER_RECALL, internal=True)
            .withColumnRenamed("hazard_tag", "old_tag")
            .withColumn("reason", F.lower("reason_for_recall"))
            .withColumn(
                "new_tag", pushdown_barrier(hazard_tag(F.col("reason"), hazard_rules))
            )
            .filter("new_tag != old_tag")
            .drop("reason"),
            "retagged-recalls",
        )
        change = RecallChange(
            added=retagged.withColumnRenamed("new_tag", "hazard_tag"),
            withdrawn=retagged.withColumnRenamed("old_tag", "hazard_tag"),
        )
        steps = [lambda: load.upsert(SILVER_RECALL, change.added, change.withdrawn)]
        if load.has(HAZARD_MONTH):
            steps.append(lambda: refresh_hazard_month(load, change))
        run_concurrently(warehouse.spark, *steps)
    return retagged.select("recall_number", "initiated_year", "old_tag", "new_tag")
