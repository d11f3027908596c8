"""Run ad hoc SQL queries against the warehouse tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from shelfwatch.schemas import FIRM_WATCHLIST, WAREHOUSE_TABLES
from shelfwatch.storage.warehouse import Warehouse

# Comments that may be nested or use line continuations are not matched; Spark's parser handles them.
_WHITESPACE_OR_COMMENTS = r"(?:\s|--[^\\\r\n]*[\r\n]|/\*(?:(?!/\*|\*/).)*\*/)*+"
_EXPLAIN_PATTERN = re.compile(
    rf"(?is){_WHITESPACE_OR_COMMENTS}EXPLAIN\b{_WHITESPACE_OR_COMMENTS}(?:(?:EXTENDED|CODEGEN|COST|FORMATTED)\b)?"
)
_CATALOG_QUERY_PATTERN = re.compile(
    rf"(?is){_WHITESPACE_OR_COMMENTS}(?:DESC|DESCRIBE|SHOW)\b"
)

# Example query: exposure by state and firm risk flag. Recalls are pre-aggregated by firm before the
# scorecard join to avoid skew from high-volume firms, and nationwide recalls are exploded to states
# only afterwards. The MERGE hint forces a sort-merge join: the bridge table compresses so well that
# Spark could otherwise underestimate its size and broadcast many millions of rows.
FLAGGED_EXPOSURE_SQL = """
    WITH reach AS (
        SELECT /*+ MERGE(e) */ firm_key, initiated_year, is_class_i, state
        FROM silver_exposure e JOIN silver_recall USING (recall_number)
        WHERE exposure_basis = 'listed'
        UNION ALL
        SELECT firm_key, initiated_year, is_class_i, '*'
        FROM silver_recall
        WHERE is_nationwide = 1 AND recall_number IS NOT NULL
    ), by_year AS (
        SELECT firm_key, initiated_year, state, count(*) AS n, sum(is_class_i) AS n_class_i
        FROM reach
        GROUP BY ALL
    ), by_flag AS (
        SELECT firm_key, firm_flag, state, sum(n) AS n, sum(n_class_i) AS n_class_i
        FROM by_year JOIN gold_firm_scorecard USING (firm_key, initiated_year)
        GROUP BY ALL
    ), by_state AS (
        SELECT firm_key, firm_flag, n, n_class_i,
               explode(CASE WHEN state = '*' THEN (SELECT collect_set(state) FROM gold_state_year)
                            ELSE array(state) END) AS state
        FROM by_flag
    )
    SELECT state, firm_flag,
           sum(n) AS exposures,
           sum(n_class_i) AS class_i_exposures,
           count(DISTINCT firm_key) AS firms,
           try_divide(1000 * sum(n), pop_k) AS exposures_per_million
    FROM by_state JOIN dim_state USING (state)
    GROUP BY state, pop_k, firm_flag
"""


def register_views(warehouse: Warehouse) -> None:
    """Register each built warehouse table as a temporary view with the same name."""
    snapshot = warehouse.snapshot()
    for table in (*WAREHOUSE_TABLES, FIRM_WATCHLIST):
        if snapshot.has(table):
            snapshot.read(table).createOrReplaceTempView(table.name)
        else:
            warehouse.spark.catalog.dropTempView(table.name)


def query(warehouse: Warehouse, sql: str) -> DataFrame:
    """Run a read-only Spark SQL statement: a query, EXPLAIN, DESCRIBE or SHOW.

    Statements that could write data fail with a parse error.
    """
    register_views(warehouse)
    explain_match = _EXPLAIN_PATTERN.match(sql)
    statement = sql[explain_match.end() :] if explain_match else sql
    if not _CATALOG_QUERY_PATTERN.match(statement):
        # DESCRIBE QUERY accepts only queries, so this rejects writes without executing anything.
        warehouse.spark.sql(f"DESCRIBE QUERY {statement}")
    return warehouse.spark.sql(sql)
