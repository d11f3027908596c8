"""Tests for file readers and writers. All reports and malformed documents are synthetic."""

import csv
import io
import json
import random

import pytest

from shelfwatch.analytics.audits import landing_audit
from shelfwatch.layers import bronze
from shelfwatch.plans import pulls
from shelfwatch.queries.ingestion import bronze_capture
from shelfwatch.schemas import REPORT_FIELDS
from shelfwatch.sources import api, csv_reports, folders, json_lines, landing, shaping
from shelfwatch.sources.tables import API_PAGES, LANDING_FILES
from tests import awkward
from tests.support import (
    assert_same_rows,
    configured,
    to_dicts,
    make_df,
    reports,
    run_reference_sql,
    to_sorted_tuples,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_TEXTS = [
    " a, b ",
    'say "hi"',
    "back\\slash\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#1",
    "é\U0001f95c",
    "007",
]


def make_landing_files_df(spark, contents):
    rows = [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
    return make_df(spark, LANDING_FILES, rows)


def test_reports_round_trip_through_every_landing_format(spark):
    rng = random.Random(5)
    records = [awkward.make_report(rng) for _ in range(40)]
    records += [
        {**records[0], "code_info": text}
        for text in [*EDGE_CASE_TEXTS, '"x",\n' * 50_000]
    ]
    nested = [
        {"a": {"b": {f"c.{name}": value for name, value in r.items()}}} for r in records
    ]
    contents = {
        "array.json": json.dumps(records),
        "envelope.json": BYTE_ORDER_MARK + json.dumps({"results": nested}, indent=2),
    }
    for name, quoting in [
        ("minimal.csv", csv.QUOTE_MINIMAL),
        ("quoted.csv", csv.QUOTE_ALL),
    ]:
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, rng.sample(REPORT_FIELDS, 19), quoting=quoting)
        writer.writeheader()
        writer.writerows(records)
        contents[name] = BYTE_ORDER_MARK + buffer.getvalue()

    expected = [
        {
            "file_name": name,
            "record_no": record_no,
            "source": f"{name.partition('.')[2]}:{name}",
            **{
                key: (text or None) if name.endswith("csv") else text
                for key, text in r.items()
            },
        }
        for name in contents
        for record_no, r in enumerate(records, start=1)
    ]
    assert_same_rows(landing.scan(make_landing_files_df(spark, contents))[0], expected)


def test_csv_handles_blank_lines_short_rows_and_custom_header(spark):
    content = '\nclerk,firm.address.state,recall_number\n\nx,N/A,007\n,,\nx,""\nx'
    scanned_df, _ = landing.scan(
        make_landing_files_df(spark, {"a.csv": content, "b.csv": "recall_number\r\n"})
    )
    assert to_sorted_tuples(scanned_df, "record_no", "state", "recall_number") == [
        (1, "N/A", "007"),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]


def test_landing_audit_reports_outcome_for_each_file(spark):
    valid = '[{"recall_number": "A", "recall_initiation_date": 20200101}, {"city": ""}]'
    malformed = [
        valid[:-1],
        valid + "]",
        valid + valid,
        "null",
        " ",
        "[NaN]",
        "[" * 100_000,
    ]
    contents = {f"bad{i}.json": content for i, content in enumerate(malformed)}
    other_contents = {
        "a.JSON": valid,
        "b.tmp": "",
        "c.csv": "",
        "d.json": '{"meta": {}}',
        "e.json": valid,
    }
    audit_df, unreadable_df = landing_audit(
        make_landing_files_df(spark, contents | other_contents)
    )

    missing_fields = sorted(
        set(REPORT_FIELDS) - {"recall_number", "recall_initiation_date", "city"}
    )
    assert to_sorted_tuples(audit_df) == [
        ("a.JSON", "ignored", 0, 0, 0, []),
        ("b.tmp", "ignored", 0, 0, 0, []),
        *((name, "unreadable", 0, 0, 0, []) for name in contents),
        ("c.csv", "empty", 0, 0, 0, []),
        ("d.json", "read", 0, 0, 0, []),
        ("e.json", "read", 2, 1, 1, missing_fields),
    ]
    assert dict(to_sorted_tuples(unreadable_df, "file_name", "content")) == contents


def test_arrival_order_is_json_first_then_name_then_position(spark):
    contents = {
        "A.csv": "city\n4\n5",
        "a.json": '[{"city": 2}, {"city": 3}]',
        "B.json": '[{"city": 1}]',
        "cut.json": "[",
    }
    ordered_df, unreadable_df = landing.scan_in_arrival_order(
        make_landing_files_df(spark, contents)
    )
    assert [
        city for _, city in to_sorted_tuples(ordered_df, "ingest_seq", "city")
    ] == list("12345")
    assert to_sorted_tuples(unreadable_df) == [("cut.json",)]


def test_read_folder_accepts_folder_or_single_file(spark, tmp_path):
    (tmp_path / "a b%20é.json").write_text('[{"city": "Montréal"}]', encoding="utf-8")
    (tmp_path / "b.csv").write_bytes(b"city\nbad \xff byte\n")
    scanned_df, _ = landing.scan(folders.read_folder(spark, tmp_path))
    assert to_sorted_tuples(scanned_df, "file_name", "city") == [
        ("a b%20é.json", "Montréal"),
        ("b.csv", "bad \N{REPLACEMENT CHARACTER} byte"),
    ]
    assert landing.scan(folders.read_folder(spark, tmp_path / "b.csv"))[0].count() == 1
    with pytest.raises(FileNotFoundError):
        folders.read_folder(spark, tmp_path / "absent")


def test_files_with_edge_case_names_are_read_or_listed_once(spark, untidy_folder):
    ordered_df, unreadable_df = landing.scan_in_arrival_order(
        folders.read_folder(spark, untidy_folder)
    )
    city_by_seq = dict(to_sorted_tuples(ordered_df, "ingest_seq", "city"))
    assert (
        list(city_by_seq.values()) == sorted(awkward.EDGE_CASE_FILE_NAMES)
        and unreadable_df.isEmpty()
    )
    audit_df, _ = landing_audit(folders.list_all_files(spark, untidy_folder))
    outcomes = [(name, "read") for name in awkward.EDGE_CASE_FILE_NAMES]
    outcomes += [
        ("old.bak", "ignored"),
        ("_SUCCESS", "ignored"),
        ("2025/none.csv", "empty"),
    ]
    assert to_sorted_tuples(audit_df, "file_name", "outcome") == sorted(outcomes)
    single_file_df = folders.read_folder(spark, untidy_folder / "_b.json")
    assert to_sorted_tuples(single_file_df, "file_name") == [("_b.json",)]


def test_api_scan_reports_malformed_pages_and_parses_valid_pages(spark):
    bodies = [
        '{"results": [{"city": "half \\ud800", "event_id": 123456789012345678901234567890}]}',
        '{"meta": {"results": [{"city": "not a record"}]}, "results": null}',
        '{"results": [{"city": "cut off"}, {',
        '[{"city": "no envelope"}]',
        None,
    ]
    pages_df = make_df(
        spark,
        API_PAGES,
        [{"page_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    scanned_df, malformed_df = api.scan(pages_df)
    assert to_sorted_tuples(scanned_df, "city", "event_id") == [
        ("half ?", "1234567890" * 3)
    ]
    assert to_sorted_tuples(malformed_df) == [(2,), (3,), (4,)]


def test_deeply_nested_records_are_flattened(spark):
    body = '{"results": [' + '{"a": ' * 600 + '{"city": "deep"}' + "}" * 600 + "]}"
    pages_df = make_df(spark, API_PAGES, [{"page_id": 1, "body": body}])
    assert to_sorted_tuples(api.scan(pages_df)[0], "city") == [("deep",)]


def test_load_pulls_saves_only_accepted_pulls_and_is_idempotent(spark, tmp_path):
    def make_body(*recall_numbers):
        return json.dumps(
            {
                "results": [
                    {"a": {"recall_number": n, "extra": None}} for n in recall_numbers
                ]
            }
        )

    pull_pages = {
        1: [
            make_body("A", "A"),
            make_body(None),
            make_body(),
            "<html>",
            make_body("ignored"),
        ],
        2: [make_body("B", "C", "D"), "<html>"],
        3: [make_body("E")],
    }
    pages_df = make_df(
        spark,
        API_PAGES,
        [
            {
                "pull_id": pull_id,
                "page_id": 10 * pull_id - skip,
                "page_skip": skip,
                "body": body,
            }
            for pull_id, bodies in pull_pages.items()
            for skip, body in enumerate(bodies)
        ],
    )
    for _ in range(2):
        assert to_sorted_tuples(
            pulls.load_pulls(pages_df, tmp_path, min_records=3)
        ) == [
            (1, 2, 3, 1, "accepted", 3),
            (2, 1, 3, 3, "failed", 0),
            (3, 1, 1, 1, "too_small", 0),
        ]
    saved = to_sorted_tuples(
        pulls.read_saved_pulls(spark, tmp_path),
        "page_skip",
        "record_no",
        "recall_number",
    )
    assert saved == [(0, 1, "A"), (0, 2, "A"), (1, 1, None)]
    replayed_df = json_lines.scan_in_arrival_order(spark, tmp_path)
    recall_number_by_seq = dict(
        to_sorted_tuples(replayed_df, "ingest_seq", "recall_number")
    )
    assert list(recall_number_by_seq.values()) == ["A", "A", None]
    saved_json = "".join(part.read_text() for part in tmp_path.glob("*/*.json"))
    assert saved_json.count('"extra":null') == 3


def test_flatten_handles_nested_structs_and_drops_private_fields(spark):
    nested_df = spark.sql(
        """SELECT named_struct('b', named_struct('c', 1, '_note', 2), 'list', array(3)) AS a,
                  named_struct('hidden', 4) AS _group, 5 AS `x.y`"""
    )
    assert to_dicts(shaping.flatten(nested_df)) == [{"c": 1, "list": [3], "y": 5}]


def test_flatten_reports_both_paths_on_name_collision(spark):
    colliding_df = spark.sql(
        "SELECT named_struct('state', 1) AS firm, named_struct('state', 2) AS site"
    )
    with pytest.raises(ValueError, match=r"'firm\.state' and 'site\.state'"):
        shaping.flatten(colliding_df)


def test_json_save_overwrites_previous_output_and_writes_explicit_nulls(
    spark, tmp_path
):
    json_lines.save_reports(reports(spark, [{"city": "earlier"}] * 3), tmp_path)
    raw_df = reports(spark, [{"city": text} for text in [*EDGE_CASE_TEXTS, "", None]])
    json_lines.save_reports(raw_df.selectExpr("*", "'note' AS _loader"), tmp_path)
    assert_same_rows(json_lines.load_reports(spark, tmp_path), raw_df)
    lines = [
        line
        for part in tmp_path.glob("*/*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert {tuple(json.loads(line)) for line in lines} == {tuple(raw_df.columns)}


def test_json_lines_preserve_order_when_files_are_split(spark, tmp_path):
    lines = [json.dumps({"event_id": i}) for i in range(3000)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:500]))
    (tmp_path / "b.jsonl").write_text("\n".join(lines[500:]))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        scanned_df = json_lines.scan_in_arrival_order(spark, tmp_path)
    event_id_by_seq = dict(to_sorted_tuples(scanned_df, "ingest_seq", "event_id"))
    assert list(event_id_by_seq.values()) == [str(i) for i in range(3000)]


@pytest.mark.parametrize(
    "second_line", ['{"city": "no order"}', '{"ingest_seq": 2, "city": "cut']
)
def test_json_lines_reject_partially_missing_ingest_seq_or_malformed_records(
    spark, tmp_path, second_line
):
    (tmp_path / "a.jsonl").write_text('{"ingest_seq": 1}\n' + second_line)
    with pytest.raises(Exception, match="mixes plain and raw|MALFORMED_RECORD"):
        json_lines.scan_in_arrival_order(spark, tmp_path)


def test_csv_reports_round_trip_with_spark_and_stdlib_readers(spark, tmp_path):
    rows = [(text, i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    columns = {"first": "string", "n": "int", "last": "string"}
    csv_reports.write(
        spark.createDataFrame(rows, list(columns)).orderBy("n"), tmp_path, "report"
    )
    assert to_sorted_tuples(
        csv_reports.read(spark, tmp_path, "report", columns), *columns
    ) == sorted(rows)
    parts = [
        part.read_bytes().decode() for part in sorted(tmp_path.glob("report/*.csv"))
    ]
    parsed = [
        row for part in parts for row in csv.DictReader(io.StringIO(part, newline=""))
    ]
    assert [(row["first"], int(row["n"]), row["last"]) for row in parsed] == rows


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_bronze_payloads_contain_exactly_the_report_fields(spark, request, tables):
    folder = request.getfixturevalue(tables)
    bronze_rows = bronze_capture(spark, folder).collect()
    payloads = [
        {"ingest_seq": row.ingest_seq, **json.loads(row.payload_json)}
        for row in bronze_rows
    ]
    assert_same_rows(payloads, run_reference_sql(folder, "raw_json_replay"))
    assert [row.recall_number for row in bronze_rows] == [
        row["recall_number"] for row in payloads
    ]


def test_raw_reports_round_trip_through_bronze(spark):
    raw_df = reports(spark, [{"city": text} for text in [*EDGE_CASE_TEXTS, "", None]])
    bronze_df = bronze.serialize_reports(raw_df.selectExpr("*", "'note' AS _loader"))
    assert "_loader" not in bronze_df.first().payload_json
    assert_same_rows(bronze.parse_reports(bronze_df).select(*raw_df.columns), raw_df)
