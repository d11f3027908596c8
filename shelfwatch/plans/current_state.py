"""Maintain the latest version of each recall and its status and classification history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.layers.cleaning import clean_reports
from shelfwatch.layers.versions import VERSION_ORDER, build_status_history, with_origin
from shelfwatch.operators.groups import first_per_key, last_per_key
from shelfwatch.operators.joins import anti_join
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.schemas import ARRIVAL_KEY, REPORT_COLUMNS, SILVER_RECALL, Table
from shelfwatch.storage.scratch import stage
from shelfwatch.storage.warehouse import Warehouse

_VERSION_ID_COLUMNS = {"from_feed": "boolean", "ingest_seq": "bigint"}
_TRACKED_COLUMNS = (
    "status",
    "classification",
    "firm_key",
    "hazard_tag",
    "qty_cases",
    "initiated_on",
    "terminated_on",
)

RECALL_CURRENT = Table(
    "recall_current",
    {
        "recall_number": "string",
        "version_at": "timestamp_ntz",
        **_VERSION_ID_COLUMNS,
        "versions": "bigint",
        **{name: SILVER_RECALL.columns[name] for name in _TRACKED_COLUMNS},
    },
    key=("recall_number",),
    is_sorted=True,
)
# Tracks applied versions so that redelivered ones are not counted twice.
APPLIED_VERSIONS = Table(
    "applied_versions", _VERSION_ID_COLUMNS, key=ARRIVAL_KEY, is_sorted=True
)
# Side output: versions with a null recall number.
UNNUMBERED_VERSIONS = Table(
    "unnumbered_versions",
    {"version_at": "timestamp_ntz", **_VERSION_ID_COLUMNS, **REPORT_COLUMNS},
)
STATUS_HISTORY = Table(
    "recall_status_history",
    {
        "recall_number": "string",
        "period_no": "int",
        "status": "string",
        "classification": "string",
        "versions": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)


def build_current_state(
    warehouse: Warehouse, versions: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Rebuild the current-state table from already deduplicated versions, such as a bulk load."""
    with warehouse.load(
        replacing=(RECALL_CURRENT, APPLIED_VERSIONS, UNNUMBERED_VERSIONS)
    ) as load:
        run_concurrently(
            warehouse.spark,
            lambda: load.create(
                RECALL_CURRENT, _get_latest_versions(_to_current_rows(versions, rules))
            ),
            lambda: load.create(APPLIED_VERSIONS, versions),
            lambda: load.create(
                UNNUMBERED_VERSIONS, versions.filter("recall_number IS NULL")
            ),
        )


def upsert_versions(
    warehouse: Warehouse, versions: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Insert new recalls, and replace existing ones only if the incoming version is newer.

    The upsert is idempotent and handles duplicate and out-of-order versions.
    """
    with warehouse.load() as load:
        deduplicated = first_per_key(versions, ARRIVAL_KEY, ARRIVAL_KEY)
        applied = load.lookup(APPLIED_VERSIONS, versions.select(*ARRIVAL_KEY))
        new_versions = stage(
            anti_join(deduplicated, applied, ARRIVAL_KEY), "unseen-versions"
        )

        affected_keys = new_versions.select("recall_number").dropna().distinct()
        existing = load.lookup(RECALL_CURRENT, affected_keys)
        latest = _get_latest_versions(
            existing.unionByName(_to_current_rows(new_versions, rules))
        )
        run_concurrently(
            warehouse.spark,
            lambda: load.upsert(RECALL_CURRENT, latest, affected_keys),
            lambda: load.append(APPLIED_VERSIONS, new_versions),
            lambda: load.append(
                UNNUMBERED_VERSIONS, new_versions.filter("recall_number IS NULL")
            ),
        )


def read_current_recalls(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each recall with its origin and version count."""
    return with_origin(warehouse.read(RECALL_CURRENT)).selectExpr(
        "recall_number",
        "origin",
        "ingest_seq AS source_seq",
        "version_at",
        "versions",
        *_TRACKED_COLUMNS,
    )


def store_status_history(
    warehouse: Warehouse, reports: DataFrame, feed: DataFrame
) -> DataFrame:
    """Rebuild the SCD Type 2 status history table from all versions and return it."""
    return warehouse.replace(STATUS_HISTORY, build_status_history(reports, feed))


def _to_current_rows(versions: DataFrame, rules: Rules) -> DataFrame:
    cleaned = clean_reports(versions.filter("recall_number IS NOT NULL"), rules)
    return cleaned.withColumn("versions", F.lit(1)).select(*RECALL_CURRENT.columns)


def _get_latest_versions(candidates: DataFrame) -> DataFrame:
    latest = last_per_key(
        candidates, RECALL_CURRENT.key, VERSION_ORDER, total=F.sum("versions")
    )
    return latest.drop("versions").withColumnRenamed("total", "versions")
