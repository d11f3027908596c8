"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import json
import os
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch import rebuild
from shelfwatch.queries.inputs import Inputs
from shelfwatch.schemas import (
    FIRM_SCORECARD,
    HAZARD_MONTH,
    SILVER_EXPOSURE,
    SILVER_FIRM,
    SILVER_RECALL,
)
from shelfwatch.sources.folders import stream_folder
from shelfwatch.storage.warehouse import LoadTransaction, TableNotBuiltError
from shelfwatch.streaming import alerts, landing, monitors, open_recalls
from shelfwatch.streaming.replay import replay_as_stream
from shelfwatch.streaming.reports import start_report_merge
from tests import awkward
from tests.support import assert_same_rows, reports, run_reference_sql, to_sorted_tuples


@pytest.fixture
def inputs(spark, awkward_tables):
    return Inputs(spark, awkward_tables)


def with_injected_failures(start_query):
    """Wrap a query starter so its second batch fails once before commit and once just after."""
    original_commit = LoadTransaction.commit
    batches = []

    def fail_before_commit(load):
        raise InterruptedError("stopped for the test")

    def fail_after_commit(load):
        original_commit(load)
        fail_before_commit(load)

    def start_with_failures(stream):
        batches.append(stream)
        for failing_commit in (
            (fail_before_commit, fail_after_commit) if len(batches) == 2 else ()
        ):
            with patch.object(LoadTransaction, "commit", failing_commit), pytest.raises(
                StreamingQueryException
            ):
                start_query(stream).awaitTermination()
        return start_query(stream)

    return start_with_failures


def test_late_arriving_earlier_reports_supersede_stored_recalls(inputs, warehouse):
    tables = (SILVER_EXPOSURE, SILVER_FIRM, FIRM_SCORECARD, HAZARD_MONTH)
    start_query = with_injected_failures(
        lambda stream: start_report_merge(stream, warehouse, tables)
    )
    replay_as_stream(inputs.reports(), "-ingest_seq", start_query, batches=2)
    for table in (SILVER_RECALL, *tables):
        assert_same_rows(
            warehouse.read(table), run_reference_sql(inputs.folder, table.name)
        )


def test_stream_rejects_unbuilt_mart_when_recalls_exist(inputs):
    warehouse = inputs.built_warehouse(SILVER_RECALL)
    with pytest.raises(TableNotBuiltError, match=HAZARD_MONTH.name):
        start_report_merge(inputs.reports(), warehouse, [HAZARD_MONTH])


def test_stream_reprocesses_all_input_after_rebuild(spark, warehouse, tmp_path):
    incoming_df = reports(spark, [{"ingest_seq": 1, "recall_number": "streamed"}])
    incoming_df.write.parquet(str(tmp_path / "inbox"))
    stream = spark.readStream.schema(incoming_df.schema).parquet(
        str(tmp_path / "inbox")
    )
    for recall_number in ("first build", "second build"):
        rebuild(
            warehouse,
            reports(spark, [{"recall_number": recall_number}]),
            tables=[SILVER_RECALL],
        )
        start_report_merge(stream, warehouse).awaitTermination()
        assert to_sorted_tuples(warehouse.read(SILVER_RECALL), "recall_number") == [
            (recall_number,),
            ("streamed",),
        ]


def test_alerts_are_emitted_exactly_once(inputs, warehouse):
    start_query = with_injected_failures(
        lambda stream: alerts.start_class_i_alerts(stream, warehouse)
    )
    replay_as_stream(inputs.feed(), "feed_seq", start_query, batches=4)
    alerts.append_class_i_alerts(warehouse, inputs.feed())
    expected = run_reference_sql(inputs.folder, "stream_class_i_alerts")
    assert_same_rows(warehouse.read(alerts.CLASS_I_ALERTS), expected)


def test_alerts_folder_count_stays_bounded_over_twenty_batches(inputs, warehouse):
    folder_counts = []

    def start_query(stream):
        folder_counts.append(len(warehouse.snapshot().paths()))
        return alerts.start_class_i_alerts(stream, warehouse)

    replay_as_stream(inputs.feed(), "feed_seq", start_query, batches=20)
    assert max(folder_counts) <= 20
    expected = run_reference_sql(inputs.folder, "stream_class_i_alerts")
    assert_same_rows(warehouse.read(alerts.CLASS_I_ALERTS), expected)


def test_open_recalls_are_independent_of_message_order(inputs, warehouse):
    populations = inputs.populations()
    start_query = with_injected_failures(
        lambda stream: open_recalls.start_open_recalls(stream, warehouse, populations)
    )
    replay_as_stream(inputs.feed(), "hash(feed_seq)", start_query, batches=4)
    expected = run_reference_sql(inputs.folder, "stream_state_open_recalls")
    assert_same_rows(warehouse.read(open_recalls.STATE_OPEN_RECALLS), expected)


def test_weekly_quality_gates_include_late_arriving_rows(inputs, warehouse):
    start_query = with_injected_failures(
        lambda stream: monitors.start_weekly_gates(stream, warehouse)
    )
    replay_as_stream(inputs.reports(), "hash(ingest_seq)", start_query)
    expected = run_reference_sql(inputs.folder, "stream_quality_gates")
    assert_same_rows(warehouse.read(monitors.WEEKLY_GATES), expected)


def test_redeliveries_are_detected_across_batches(inputs, warehouse):
    deliveries = inputs.feed().selectExpr(
        "*", "row_number() OVER (PARTITION BY feed_seq ORDER BY landed_at) AS attempt"
    )
    start_query = with_injected_failures(
        lambda stream: monitors.start_feed_lateness(stream, warehouse)
    )
    replay_as_stream(deliveries, "attempt", start_query, batches=2)
    expected = run_reference_sql(inputs.folder, "stream_feed_lateness")
    assert_same_rows(warehouse.read(monitors.FEED_LATENESS), expected)


def test_landing_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    # Synthetic files, one of them deliberately truncated.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_text(
        '[{"recall_number": 7, "x": {"extra": null, "_score": 1}}]'
    )
    (landing_dir / "cut.json").write_text("[{")
    make_file_stream = partial(stream_folder, spark, landing_dir, tmp_path / "copies")
    landing.start_landing_bronze(
        make_file_stream(files_per_batch=1), warehouse
    ).awaitTermination()

    (landing_dir / "stray.tmp").write_text("recall_number\n8\n")
    (landing_dir / "old.csv").write_text("clerk,recall_number\nx,7\n")
    os.utime(landing_dir / "old.csv", (1e9, 1e9))
    query = landing.start_landing_bronze(make_file_stream(), warehouse, "1 second")
    query.processAllAvailable()
    query.stop()

    actual = [
        (*row[:3], json.loads(row[3]))
        for row in to_sorted_tuples(landing.read_landing_records(warehouse))
    ]
    assert actual == [
        ("a.json", 1, "7", {"recall_number": "7", "extra": None}),
        ("old.csv", 1, "7", {"clerk": "x", "recall_number": "7"}),
    ]
    assert to_sorted_tuples(landing.read_unreadable_file_names(warehouse)) == [
        ("cut.json",)
    ]


def test_records_with_edge_case_file_names_are_ingested_exactly_once(
    spark, warehouse, untidy_folder
):
    for name in ("_first.json", "2025/_second.json"):
        (untidy_folder / name).write_text("[{}]")
        file_stream = stream_folder(
            spark, untidy_folder, warehouse.path("hidden_files")
        )
        landing.start_landing_bronze(file_stream, warehouse).awaitTermination()
    file_names = [
        name
        for (name,) in to_sorted_tuples(
            landing.read_landing_records(warehouse), "file_name"
        )
    ]
    assert file_names == sorted(
        (*awkward.EDGE_CASE_FILE_NAMES, "_first.json", "2025/_second.json")
    )
