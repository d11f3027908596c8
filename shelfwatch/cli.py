"""CLI for the routine warehouse jobs. Run with ``python -m shelfwatch`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from shelfwatch.plans import adhoc, current_state, run
from shelfwatch.plans.incremental import feed_reports, merge_reports
from shelfwatch.schemas import FIRM_WATCHLIST, MERGE_TABLES, WAREHOUSE_TABLES
from shelfwatch.session import build_session
from shelfwatch.sources.tables import REPORT_FEED, STATE_POPULATION, read_parquet
from shelfwatch.storage.warehouse import Warehouse
from shelfwatch.streaming import alerts, open_recalls

# Tables that are written incrementally. All others are fully overwritten.
INCREMENTAL_TABLES = (
    *WAREHOUSE_TABLES,
    *MERGE_TABLES,
    FIRM_WATCHLIST,
    current_state.RECALL_CURRENT,
    current_state.APPLIED_VERSIONS,
    current_state.UNNUMBERED_VERSIONS,
    alerts.CLASS_I_ALERTS,
    alerts.LAST_CLASSIFICATION,
    open_recalls.COUNTED_VERSIONS,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(Warehouse(build_session(), options.warehouse), options)


def _run_pipeline(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the warehouse, run quality checks, export reports and print the summary."""
    populations = None
    if options.populations:
        populations = read_parquet(
            warehouse.spark, options.populations, STATE_POPULATION
        )
    if options.landing:
        result = run.run_landing(warehouse, options.landing, populations)
    elif options.json_lines:
        result = run.run_json_lines(warehouse, options.json_lines, populations)
    else:
        result = run.run_parquet(
            warehouse, options.reports, populations, arrival=options.arrival
        )
    _print_summary(result)


def _merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge a Parquet table of feed messages, re-export reports and print the summary."""
    merge_reports(
        warehouse,
        feed_reports(read_parquet(warehouse.spark, options.feed, REPORT_FEED)),
    )
    _print_summary(run.publish(warehouse, f"feed:{options.feed}"))


def _run_sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the first rows of a query over the stored tables."""
    adhoc.query(warehouse, options.text).show(options.rows, truncate=False)


def _compact_tables(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Compact the incremental loads of each table."""
    for table in filter(warehouse.snapshot().has, INCREMENTAL_TABLES):
        warehouse.compact(table)


def _print_summary(result: run.RunResult) -> None:
    print(
        json.dumps(
            {**result.summary().first().asDict(), "reports": result.reports_folder}
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwatch", description="A food-recall warehouse."
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for name, command in {
        "run": _run_pipeline,
        "merge": _merge,
        "sql": _run_sql,
        "compact": _compact_tables,
    }.items():
        parsers[name] = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parsers[name].add_argument("warehouse", help="location of the warehouse")
        parsers[name].set_defaults(command=command)

    source_group = parsers["run"].add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="folder of JSON and CSV files, or one such file"
    )
    source_group.add_argument(
        "--json-lines", help="raw save, saved API pulls or JSON Lines of reports"
    )
    source_group.add_argument(
        "--reports", help="Parquet table of raw reports, flat or nested"
    )
    parsers["run"].add_argument(
        "--arrival", default="ingest_seq", help="order column of --reports"
    )
    parsers["run"].add_argument(
        "--populations", help="Parquet table of state and pop_k"
    )
    parsers["merge"].add_argument("feed", help="Parquet table of feed messages")
    parsers["sql"].add_argument("text", help="a query in Spark SQL")
    parsers["sql"].add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )
    return parser
