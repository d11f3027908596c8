"""Helpers for building input rows and comparing results."""

import inspect
import math
import uuid
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pytest

from shelfwatch.queries import (
    plain_sql,
    warehouse,
)
from shelfwatch.schemas import to_ddl
from shelfwatch.sources.tables import RECALL_REPORTS
from shelfwatch.storage.warehouse import LoadTransaction
from tests.awkward import TABLES

# Disable partition coalescing and automatic broadcast joins so small inputs shuffle like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_df(spark, table, rows):
    """Build a DataFrame with the table's schema from dicts, filling omitted columns with null."""
    values = [tuple(row.get(name) for name in table.columns) for row in rows]
    return spark.createDataFrame(values, to_ddl(table.columns))


def reports(spark, rows):
    """Build a DataFrame of raw reports, defaulting ``ingest_seq`` to the input order."""
    sequenced_rows = [{"ingest_seq": seq, **row} for seq, row in enumerate(rows)]
    return make_df(spark, RECALL_REPORTS, sequenced_rows)


def run_reference_sql(data_dir, query_name, *columns):
    """Run a reference query in DuckDB and return rows as dicts, optionally selecting columns."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(plain_sql.load_statement(query_name))
        if columns:
            result = result.select(*columns)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def to_dicts(rows):
    """Collect a DataFrame's rows as dicts, or return a list unchanged."""
    return (
        rows if isinstance(rows, list) else [row.asDict(True) for row in rows.collect()]
    )


def to_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or ["*"])).collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows and column order, ignoring row order."""
    actual, expected = (
        sorted(to_dicts(rows), key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _strict_equals(actual_row[name], expected_row[name])
            for name in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_tables(actual, expected, tables):
    """Assert that the given tables match in both warehouses, including internal columns."""
    for table in tables:
        assert_same_rows(
            actual.read(table, internal=True), expected.read(table, internal=True)
        )


@contextmanager
def configured(spark, settings):
    """Set Spark session config for the duration of the block and unset it on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def stopped_at(write, table):
    """Inject a failure right after the given write to ``table`` and expect the block to raise it."""
    original_write = getattr(LoadTransaction, write)

    def write_then_fail(transaction, target_table, *args):
        result = original_write(transaction, target_table, *args)
        if target_table is table:
            raise InterruptedError("stopped for the test")
        return result

    with patch.object(LoadTransaction, write, write_then_fail), pytest.raises(
        Exception, match="stopped for"
    ):
        yield


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the status of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages += map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    )


@contextmanager
def broadcasts_made(spark):
    """Yield a list that is populated on exit with the IDs of broadcast jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    broadcast_job_ids = []
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield broadcast_job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    store = sc._jsc.sc().statusStore()
    job_ids = sc.statusTracker().getJobIdsForGroup(job_group)
    broadcast_job_ids += (
        job_id
        for job_id in job_ids
        if "broadcast" in store.job(job_id).jobTags().toString()
    )


def get_max_task_shuffle_records(spark, stages):
    """Return the maximum number of shuffle records read by any task in the given stages."""
    store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = [
        store.taskList(stage.stageId(), stage.attemptId(), 10_000) for stage in stages
    ]
    tasks = (
        task_list.apply(i) for task_list in task_lists for i in range(task_list.size())
    )
    return max(
        task.taskMetrics().get().shuffleReadMetrics().recordsRead() for task in tasks
    )


def _sort_key(values):
    return [
        (
            value is not None,
            round(value, 6) if isinstance(value, (int, float)) else str(value),
        )
        for value in values
    ]


def _strict_equals(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
