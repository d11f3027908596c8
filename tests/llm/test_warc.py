import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwatch.llm import queries, warc, warc_format
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics WARC record framing.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\r\r\n\r\n\r"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_edge_case_pages():
    pages = [
        (i, f"https://example.org/{i}", html) for i, html in enumerate(EDGE_CASE_TEXTS)
    ]
    pages += [
        (-5, None, "x"),
        (20, "https://example.org/a\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    ]
    return (
        pages + [(21, "u", "twin")] * 2 + [(None, "u", "twin"), (None, None, "alone")]
    )


def make_warc_record(block, **fields):
    """Serialize a WARC record independently of the library under test."""
    lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type: application/http\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(record_id, block, total_length):
    first = block[:20]
    middle = block[20:55]
    last = block[55:]
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_warc_record(first, Type="response", Record_ID=record_id, Segment_Number=1),
        make_warc_record(middle, **continuation_fields, Segment_Number=2),
        make_warc_record(
            last,
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total_length,
        ),
    ]


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_archives_edge_case_pages_as_responses_and_revisits(
    spark, tmp_path, spread_out
):
    pages = make_edge_case_pages() + [(i, "hot", "a" * 3000) for i in range(100, 140)]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected, responses = Counter(), {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        key = digest(html)
        type_and_reference = (
            ("revisit", responses[key]) if key in responses else ("response", None)
        )
        responses.setdefault(key, page_id)
        expected[page_id, len((html or "").encode()), key, *type_and_reference] += 1
    actual_df = queries.archived_pages(spark, str(tmp_path))
    assert Counter(to_sorted_tuples(actual_df.drop("segments"))) == expected
    assert actual_df.filter("segments > 1").count() == 1


@pytest.mark.parametrize("chunk_bytes", [7, None])
def test_segmented_payloads_round_trip_across_files(spark, tmp_path, chunk_bytes):
    pages = make_edge_case_pages()
    archive_dir = tmp_path / "archives"
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA), "payload", "digest", "count"
    )
    size_options = {
        "segment_bytes": 1000,
        "chunk_bytes": chunk_bytes,
        "file_bytes": 50_000,
    }
    warc.write_archives(pages_df, str(archive_dir), min_revisit_bytes=2, **size_options)

    records = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir)), ["payload"]
    ).collect()
    actual = [
        (r.page_id, r.original.payload if r.refers_to else r.payload) for r in records
    ]
    assert Counter(actual) == Counter(
        (i, (html or "").encode()) for i, _, html in pages
    )
    assert Counter(r.page_id for r in records if r.record_type == "revisit") == {
        21: 1,
        None: 1,
    }
    assert not any(row.problem for row in records)
    assert {row.url for row in records if row.page_id in (-5, 20)} == {
        None,
        "https://example.org/a%0D%0AWARC-Type: revisit",
    }

    files = list(archive_dir.glob("*.warc.gz"))
    members = [
        member for file in files for member in iter_gzip_members(file.read_bytes())
    ]
    assert len(files) > 5 and len(members) == sum(row.segments for row in records)
    ids = {
        re.search(rb"WARC-Record-ID: (<urn:uuid:\S+>)", member)[1] for member in members
    }
    assert len(ids) == len(members)
    for member in members:
        header, body = member.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert (
            header.endswith(b"Content-Length: %d" % (len(body) - 4))
            and len(body) <= 1004
        )


def test_validates_each_record_in_external_archives(spark, tmp_path):
    # Synthetic records, some intentionally corrupted.
    header = b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
    message = (
        header + b"5;note=1\r\nhello\r\nA\r\n, archives\r\n0\r\nTrailer: x\r\n\r\n"
    )
    complete, missing_middle, missing_last = (
        segments(name, message, len(message)) for name in ("whole", "gap", "tail")
    )
    raw_records = [
        complete[2],
        *segments("long", message, 7),
        missing_middle[0],
        missing_middle[2],
        *missing_last[:2],
        complete[1],
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(raw_records))
    (tmp_path / "more").mkdir()
    raw_records = [complete[1], b"noise\r\n\r\nmore noise\r\n\r\n", complete[0]]
    raw_records += [
        make_warc_record(header + b"F\r\nshort", Type="response", Record_ID="chunk")
    ]
    raw_records += [make_warc_record(b"about", Type="metadata", Record_ID="note")]
    raw_records += [make_warc_record(message, Type="response", Record_ID="cut")[:-30]]
    (tmp_path / "more" / "two.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records))
    )

    records_df = warc.read_archives(spark, str(tmp_path))
    assert to_sorted_tuples(
        records_df, "record_id", "segments", "payload", "problem"
    ) == [
        (None, 1, None, "malformed_record"),
        ("chunk", 1, None, "malformed_http"),
        ("cut", 1, None, "wrong_content_length"),
        ("gap", 2, None, "missing_segment"),
        ("long", 3, None, "wrong_total_length"),
        ("note", 1, b"about", None),
        ("tail", 2, None, "missing_segment"),
        ("whole", 3, b"hello, archives", None),
    ]
    assert to_sorted_tuples(
        records_df.filter("record_id = 'whole'"), "http_status"
    ) == [(404,)]


@pytest.mark.parametrize(
    "name, compress", [(b"gzip", gzip.compress), (b"Deflate", zlib.compress)]
)
def test_decompresses_chunked_responses(name, compress, monkeypatch):
    def parse_payload(body):
        header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: %b, chunked\r\n\r\n" % name
        return warc_format.parse_http_response(
            header + b"%x\r\n%b\r\n0\r\n" % (len(body), body)
        )[2]

    page = b"<p>hello</p>" * 20
    assert parse_payload(compress(page)) == page
    assert parse_payload(compress(page)[:-5]) is None and parse_payload(page) is None
    monkeypatch.setattr(warc_format, "_MAX_INFLATED_BYTES", 100)
    assert parse_payload(compress(page)) is None


def test_parser_recovers_after_oversized_content_length():
    # Synthetic data with an intentionally invalid Content-Length.
    data = b"WARC/1.1\r\nContent-Length: %b\r\n\r\n" % (b"9" * 5000) + make_warc_record(
        b"next"
    )
    actual = [
        (record.block, record.problem) for record in warc_format.parse_records([data])
    ]
    assert actual == [(None, "wrong_content_length"), (b"next", None)]


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        warc.write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))


@given(
    st.lists(st.binary(max_size=40) | st.just(WARC_LIKE_PAYLOAD.encode())),
    st.integers(1, 50),
)
def test_parses_records_regardless_of_chunk_size(blocks, chunk_size):
    data = b"".join(make_warc_record(block, Type="resource") for block in blocks)
    parsed = warc_format.parse_records(
        data[i : i + chunk_size] for i in range(0, len(data), chunk_size)
    )
    assert [(record.block, record.problem) for record in parsed] == [
        (b, None) for b in blocks
    ]
