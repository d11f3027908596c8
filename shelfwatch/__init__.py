"""Shelfwatch: a food-recall data warehouse on Spark.

Transforms enforcement reports into bronze, silver and gold tables, and reports on firms with
repeated recalls, hazard trends and exposure by state.
"""

from shelfwatch.plans.adhoc import query
from shelfwatch.plans.incremental import feed_reports, merge_reports
from shelfwatch.plans.rebuild import rebuild, rebuild_from_bronze
from shelfwatch.plans.run import (
    RunResult,
    publish,
    run_json_lines,
    run_landing,
    run_parquet,
    run_reports,
)
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.session import build_session
from shelfwatch.storage.warehouse import Warehouse

__all__ = [
    "DEFAULT_RULES",
    "Rules",
    "RunResult",
    "Warehouse",
    "build_session",
    "feed_reports",
    "merge_reports",
    "publish",
    "query",
    "rebuild",
    "rebuild_from_bronze",
    "run_json_lines",
    "run_landing",
    "run_parquet",
    "run_reports",
]
