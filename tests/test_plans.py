"""End-to-end tests of job output, idempotency and recovery after interruption."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException

from shelfwatch import (
    Warehouse,
    cli,
    feed_reports,
    merge_reports,
    query,
    rebuild,
    rebuild_from_bronze,
    run_json_lines,
    run_landing,
    run_parquet,
)
from shelfwatch.layers import bronze, versions
from shelfwatch.operators.joins import union_by_name
from shelfwatch.plans import backfill, current_state, exports, pulls
from shelfwatch.plans.rebuild import DuplicateKeyError
from shelfwatch.plans.reconcile import reconcile
from shelfwatch.queries.inputs import Inputs
from shelfwatch.schemas import (
    BRONZE,
    DIM_STATE,
    FIRM_SCORECARD,
    FIRM_WATCHLIST,
    GOLD_TABLES,
    HAZARD_MONTH,
    RECALL_ARRIVALS,
    SILVER_RECALL,
    SILVER_TABLES,
    WAREHOUSE_TABLES,
)
from shelfwatch.sources import csv_reports, json_lines
from shelfwatch.sources.landing import UNREADABLE_FILES
from shelfwatch.sources.tables import API_PAGES
from tests.support import (
    assert_same_rows,
    assert_same_tables,
    to_dicts,
    stages_run,
    run_reference_sql,
    stopped_at,
    to_sorted_tuples,
)

ALL_TABLES = (*WAREHOUSE_TABLES, FIRM_WATCHLIST, RECALL_ARRIVALS)


@pytest.fixture(scope="module")
def inputs(spark, awkward_tables):
    return Inputs(spark, awkward_tables)


@pytest.fixture(scope="module")
def built(inputs):
    return inputs.built_warehouse()


def test_rerun_after_different_input_and_interruption_matches_clean_run(
    spark, inputs, warehouse
):
    rebuild(warehouse, feed_reports(inputs.feed()), tables=ALL_TABLES)
    stale_files = set(Path(warehouse.location).rglob("*.parquet"))
    path = f"{inputs.folder}/recall_reports.parquet"
    with stopped_at("create", FIRM_SCORECARD):
        run_parquet(warehouse, path, inputs.populations())
    stale_files |= set(Path(warehouse.location).rglob("*.parquet"))

    result = run_parquet(warehouse, path, inputs.populations())

    dirs_with_stale_files = {file.parent.name for file in stale_files if file.exists()}
    assert dirs_with_stale_files.isdisjoint(table.name for table in WAREHOUSE_TABLES)
    assert not warehouse.snapshot().has(FIRM_WATCHLIST)
    for table in (*SILVER_TABLES, *GOLD_TABLES):
        assert_same_rows(
            warehouse.read(table), run_reference_sql(inputs.folder, table.name)
        )
    [headline] = run_reference_sql(inputs.folder, "headline")
    expected = {
        "source": f"parquet:{path}",
        "bronze_rows": 901,
        **headline,
        "quality_passed": False,
    }
    assert to_dicts(result.summary()) == [expected]
    report = exports.SCORECARD_REPORT
    exported_df = csv_reports.read(
        spark, result.reports_folder, report.name, report.columns
    )
    assert_same_rows(
        exported_df.select(*report.columns).fillna(""),
        warehouse.read(FIRM_SCORECARD).fillna(""),
    )


def test_missing_input_raises_and_leaves_warehouse_unchanged(built, tmp_path):
    with pytest.raises(AnalysisException):
        run_parquet(built, tmp_path / "absent")
    with pytest.raises(AnalysisException):
        cli.main(["run", built.location, "--json-lines", str(tmp_path / "absent")])
    with pytest.raises(FileNotFoundError):
        run_landing(built, tmp_path / "absent")
    assert built.read(BRONZE).count() == 901


def test_rebuild_with_duplicate_keys_is_not_published(inputs, warehouse):
    duplicated_df = inputs.populations().union(inputs.populations())
    with pytest.raises(DuplicateKeyError, match="dim_state"):
        rebuild(warehouse, inputs.reports(), duplicated_df, tables=[DIM_STATE])
    assert not warehouse.snapshot().has(DIM_STATE)


def test_cli_loads_landing_folder_then_merges_and_queries(
    inputs, warehouse, tmp_path, capsys
):
    # Synthetic reports. JSON files are ingested first, so deduplication keeps the JSON firm.
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("recall_number,recalling_firm\nX-1,Elm\n")
    record = {"recall_number": "X-1", "recalling_firm": "Yew Inc"}
    (folder / "b.json").write_text(
        json.dumps([{**record, "recall_initiation_date": 20200101}])
    )
    (folder / "c.json").write_text("[{")

    cli.main(["run", warehouse.location, "--landing", str(folder)])
    summary = json.loads(capsys.readouterr().out)
    assert (summary["bronze_rows"], summary["silver_recalls"], summary["top_firm"]) == (
        2,
        1,
        "Yew Inc",
    )
    assert to_sorted_tuples(warehouse.read(UNREADABLE_FILES)) == [("c.json",)]

    cli.main(["merge", warehouse.location, f"{inputs.folder}/report_feed.parquet"])
    assert json.loads(capsys.readouterr().out)["bronze_rows"] == 302
    cli.main(["compact", warehouse.location])
    statement = "SELECT firm_key FROM silver_recall WHERE recall_number = 'X-1'"
    cli.main(["sql", warehouse.location, statement])
    assert "yew" in capsys.readouterr().out


def test_sql_exposes_published_schema_and_preserves_sort_order(built):
    for table in WAREHOUSE_TABLES:
        assert query(built, f"SELECT * FROM {table.name};").dtypes == list(
            table.columns.items()
        )
    ordered_df = query(
        built,
        "WITH s AS (SELECT * FROM dim_state) SELECT state FROM s ORDER BY 1 DESC -- x",
    )
    assert [row.state for row in ordered_df.collect()][:3] == ["WV", "VA", "TX"]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW dim_state",
        "INSERT INTO dim_state VALUES ('ZZ', 1)",
        "WITH s AS (SELECT 'ZZ', 1) INSERT OVERWRITE dim_state SELECT * FROM s",
        "FROM dim_state INSERT INTO dim_state SELECT *",
        "/* /* */ DESCRIBE */ DROP VIEW dim_state",
        "-- continued \\\nSHOW\nDROP VIEW dim_state",
        "SELECT 1; DROP VIEW dim_state",
        "EXPLAIN EXECUTE IMMEDIATE 'DROP VIEW dim_state'",
    ],
)
def test_sql_rejects_write_statements(built, statement):
    with pytest.raises(ParseException):
        query(built, statement)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT count(*) FROM silver_recall; -- done",
        "DESCRIBE silver_recall",
        "/* why so slow? */ explain formatted SELECT * FROM silver_recall",
        "SHOW COLUMNS FROM dim_state",
        "TABLE dim_state",
    ],
)
def test_sql_accepts_read_only_statements(built, statement):
    assert query(built, statement).collect()


def test_invalid_input_leaves_existing_warehouse_readable(
    spark, inputs, built, tmp_path
):
    with pytest.raises(DuplicateKeyError):
        rebuild(
            built, inputs.reports(), inputs.populations().union(inputs.populations())
        )
    with pytest.raises(ValueError, match="order of arrival"):
        run_parquet(built, f"{inputs.folder}/nested_reports.parquet")
    colliding_df = spark.sql(
        "SELECT 1 AS ingest_seq, struct('a' AS city) AS firm, 'b' AS city"
    )
    colliding_df.write.parquet(str(tmp_path / "clashing"))
    with pytest.raises(ValueError, match="would both become"):
        run_parquet(built, tmp_path / "clashing")
    assert not any(built.read(table).isEmpty() for table in WAREHOUSE_TABLES)


def test_replaying_raw_json_produces_same_tables(inputs, built, warehouse, tmp_path):
    json_lines.save_reports(inputs.reports().repartition(3), tmp_path / "save")
    run_json_lines(warehouse, tmp_path / "save", inputs.populations())
    assert_same_tables(warehouse, built, WAREHOUSE_TABLES)


def test_cli_loads_saved_pulls(spark, sample_tables, warehouse, tmp_path, capsys):
    pulls_df = pulls.load_pulls(
        Inputs(spark, sample_tables).read(API_PAGES), tmp_path / "save"
    )
    cli.main(["run", warehouse.location, "--json-lines", str(tmp_path / "save")])
    summary = json.loads(capsys.readouterr().out)
    recall_numbers_df = pulls.read_saved_pulls(spark, tmp_path / "save").select(
        "recall_number"
    )
    assert summary["bronze_rows"] == sum(
        row.saved_records for row in pulls_df.collect()
    )
    assert summary["silver_recalls"] == recall_numbers_df.distinct().count() > 100


def test_small_merge_scans_small_fraction_of_history(spark, warehouse, tmp_path):
    synthetic_df = spark.range(400_010).selectExpr(
        "id AS ingest_seq",
        "concat('F-', id * 7919 % 400005) AS recall_number",
        "concat('Firm ', id % 40000 * 7919 % 40000) AS recalling_firm",
        "concat(2012 + id % 13, '0101') AS recall_initiation_date",
    )
    synthetic_df.filter("ingest_seq >= 400000").write.parquet(str(tmp_path / "batch"))
    rebuild(warehouse, synthetic_df.filter("ingest_seq < 400000"))
    with stages_run(spark) as stages:
        merge_reports(warehouse, spark.read.parquet(str(tmp_path / "batch")))
    assert sum(stage.inputRecords() for stage in stages) < 0.05 * 400_000
    assert warehouse.read(SILVER_RECALL).count() == 400_005


def test_reconciliation_reports_row_count_mismatch(inputs, built):
    checks_df = reconcile(
        built, inputs.reports().filter("ingest_seq < 4611686018427387904")
    )
    assert to_sorted_tuples(checks_df.filter("NOT balanced")) == [
        ("raw_to_bronze", 900, 901, False)
    ]


def test_out_of_order_interrupted_and_repeated_merges_match_rebuild(
    spark, inputs, warehouse, tmp_path
):
    loaded_df = inputs.reports().selectExpr("*", "false AS from_feed")
    feed_df = feed_reports(inputs.feed()).drop("published_at")
    expected = Warehouse(spark, tmp_path / "expected")
    rebuild(
        expected,
        union_by_name(loaded_df, feed_df.distinct()),
        inputs.populations(),
        tables=ALL_TABLES,
    )

    rebuild(
        warehouse,
        loaded_df.filter("hash(ingest_seq) > 0"),
        inputs.populations(),
        tables=ALL_TABLES,
    )
    with stopped_at("append", FIRM_WATCHLIST):
        merge_reports(warehouse, feed_df)
    merge_reports(warehouse, feed_df)
    merge_reports(warehouse, union_by_name(loaded_df, feed_df))

    assert_same_tables(warehouse, expected, ALL_TABLES)


def test_backfill_matches_rebuild_with_new_rules(spark, inputs, warehouse, tmp_path):
    tables = (SILVER_RECALL, HAZARD_MONTH)
    rules = backfill.EXTENDED_RULES
    expected = Warehouse(spark, tmp_path / "expected")
    rebuild(expected, inputs.reports(), rules=rules, tables=tables)

    rebuild(warehouse, inputs.reports(), tables=tables)
    with stopped_at("rewrite", HAZARD_MONTH):
        backfill.retag_hazards(warehouse, rules.hazards)
    assert not backfill.retag_hazards(warehouse, rules.hazards).isEmpty()
    assert backfill.retag_hazards(warehouse, rules.hazards).isEmpty()

    assert_same_tables(warehouse, expected, tables)


def test_rebuild_from_bronze_applies_different_rules(inputs, built, warehouse):
    rebuild(warehouse, inputs.reports(), inputs.populations(), backfill.EXTENDED_RULES)
    with pytest.raises(ValueError, match="its own input"):
        rebuild(warehouse, bronze.parse_reports(warehouse.read(BRONZE, internal=True)))
    rebuild_from_bronze(warehouse)
    assert_same_tables(warehouse, built, WAREHOUSE_TABLES)


def test_version_upserts_are_order_independent_and_idempotent(inputs, warehouse):
    loaded_df = versions.reports_to_versions(inputs.reports())
    feed_df = versions.feed_to_versions(inputs.feed())
    current_state.build_current_state(
        warehouse, feed_df.filter("ingest_seq > 400").distinct()
    )
    for batch_df in (feed_df, loaded_df, feed_df):
        current_state.upsert_versions(warehouse, batch_df)

    expected = run_reference_sql(inputs.folder, "recall_latest_upsert")
    assert_same_rows(current_state.read_current_recalls(warehouse), expected)
    null_key_df = union_by_name(loaded_df, feed_df.distinct()).filter(
        "recall_number IS NULL"
    )
    assert not null_key_df.isEmpty()
    assert_same_rows(warehouse.read(current_state.UNNUMBERED_VERSIONS), null_key_df)
