"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from shelfwatch.analytics import audits, incidents
from shelfwatch.layers import silver
from shelfwatch.plans import pulls
from shelfwatch.queries.inputs import Inputs
from shelfwatch.schemas import REPORT_FIELDS
from shelfwatch.sources import api, landing
from tests.support import configured, get_max_task_shuffle_records, stages_run

# The JVM does not JIT-compile larger methods, and interpreting them is several times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan(spark, capsys):
    """Yield an explain helper with AQE disabled, so all exchanges and their reuse are visible."""

    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield explain


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_silver_codegen_stays_below_huge_method_limit(spark, sample_tables, plan):
    generated_code = plan(
        silver.recalls(Inputs(spark, sample_tables).reports()), "codegen"
    )
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    ]
    assert 0 < max(method_sizes) < HUGE_METHOD_LIMIT


def test_state_mart_prunes_columns_and_uses_single_broadcast_join(
    spark, sample_tables, plan
):
    plan_text = plan(Inputs(spark, sample_tables).state_mart())
    [schema] = re.findall(r"ReadSchema: struct<(ingest_seq.*)>", plan_text)
    assert set(re.findall(r"(\w+):", schema)) == {
        "ingest_seq",
        "recall_number",
        "classification",
        "distribution_pattern",
        "recall_initiation_date",
        "report_date",
    }
    assert [name for name in parse_plan_operators(plan_text) if "Join" in name] == [
        "BroadcastHashJoin"
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_deduplication_partially_aggregates_before_shuffle(
    spark, request, plan, tables
):
    operators = parse_plan_operators(
        plan(Inputs(spark, request.getfixturevalue(tables)).recalls("firm_key"))
    )
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "SortAggregate"


def force_evaluation(*dfs):
    for df in dfs:
        df.write.format("noop").mode("overwrite").save()


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "scan",
    [landing.scan, landing.scan_in_arrival_order, audits.landing_audit, api.scan],
)
def test_documents_are_parsed_once_and_never_shuffled(spark, scan):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # Synthetic 64 kB documents, each with only a few bytes of records. Half are truncated.
    padding = (
        "array_join(transform(sequence(1, 2000), n -> md5(concat(id, '/', n))), '')"
    )
    body = f"""concat('{{"results": [{{}}], "meta": "', {padding}, if(id % 2 = 0, '"}}', ''))"""
    documents_df = spark.range(20).selectExpr(
        "id AS page_id",
        "concat(id, '.json') AS file_name",
        "localtimestamp() AS landed_at",
        f"{body} AS {'body' if scan is api.scan else 'content'}",
    )
    with stages_run(spark) as stages:
        force_evaluation(
            *scan(documents_df.mapInArrow(count_rows, documents_df.schema))
        )
    assert rows_read.value == 20
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 32_000


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "job", ["defects", "conflicts", "refiled", "citations", "pulls"]
)
def test_joins_split_skewed_key_across_tasks(spark, tmp_path, job):
    skewed_df = spark.range(60_000, numPartitions=12).selectExpr(
        "id AS ingest_seq",
        "if(id % 3 = 0, 0, id) AS key",
        "concat('F-', 10000 + key, '-20') AS hot_number",
        "concat('F-', 10000 + id, '-20') AS own_number",
    )
    field_exprs = (f"hot_number AS {name}" for name in REPORT_FIELDS)
    reports_df = skewed_df.selectExpr("ingest_seq", *field_exprs)
    recalls_df = skewed_df.selectExpr(
        *(
            "ingest_seq",
            "false AS from_feed",
            "own_number AS recall_number",
            "'elm' AS firm_key",
        ),
        *("DATE '2020-01-01' AS initiated_on", "hot_number AS product_description"),
        "hot_number AS reason_for_recall",
    )
    pages_df = skewed_df.selectExpr(
        "key AS pull_id", "0 AS page_skip", "ingest_seq AS page_id", "'{}' AS body"
    )
    jobs = {
        "defects": lambda: audits.find_defective_reports(reports_df),
        "conflicts": lambda: audits.find_duplicate_conflicts(reports_df),
        "refiled": lambda: incidents.find_refiled_recalls(recalls_df),
        "citations": lambda: incidents.extract_citations(recalls_df),
        "pulls": lambda: pulls.load_pulls(pages_df, tmp_path),
    }
    # Scale down the AQE skew detection thresholds to match the test data size.
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, skew_conf), stages_run(spark) as stages:
        force_evaluation(jobs[job]())
    assert get_max_task_shuffle_records(spark, stages) < 12_000
