"""Tests for low-memory document parsing. All inputs, valid or malformed, are synthetic."""

import json
import tracemalloc

import pytest

from shelfwatch.sources import formats, landing


def test_scan_limits_arrow_batch_size(spark):
    oversized_batches = spark.sparkContext.accumulator(0)

    def count_oversized_batches(batches):
        for batch in batches:
            oversized_batches.add(int(batch.nbytes > 3 * 2**20))
            yield batch

    files_df = (
        spark.newSession()
        .range(200, numPartitions=1)
        .selectExpr(
            "concat(id, '.json') AS file_name",
            "localtimestamp() AS landed_at",
            """concat('[{"city": "', repeat('a', 50000), '"}]') AS content""",
        )
    )
    records_df, _ = landing.scan_in_arrival_order(
        files_df.mapInArrow(count_oversized_batches, files_df.schema)
    )
    assert records_df.filter("length(city) = 50000").count() == 200
    assert oversized_batches.value == 0


def measure_count_and_peak_bytes(parser, text):
    tracemalloc.start()
    try:
        return sum(1 for _ in parser(text)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "layout", ["%s", '{"meta": {"results": []}, "results": %s, "more": 1}']
)
def test_parses_large_json_incrementally(layout):
    text = layout % json.dumps(
        [{"city": f"Town {n}", "state": "OH"} for n in range(20_000)]
    )
    count, peak_bytes = measure_count_and_peak_bytes(formats.json_file_records, text)
    assert count == 20_000 and peak_bytes < len(text)


@pytest.mark.parametrize("padding", [0, 2**19])
@pytest.mark.parametrize(
    "text, expected",
    [
        (
            '[ {"a": "]},"} ,1, [{}], null,\n{"b": {"c": 2}}]',
            [{"a": "]},"}, {"b": {"c": 2}}],
        ),
        ('{"results": [{"a": 1}], "x": "results", "r\\u0065sults" : [{}]}', [{}]),
        ('{"results": [{"a": 1}], "results": {"a": 1}}', []),
        ('{"meta": {"results": [{"a": 1}]}}', []),
        ("[]", []),
        ("{}", []),
    ],
)
def test_parses_same_json_records_regardless_of_file_size(text, expected, padding):
    assert list(formats.json_file_records(" " * padding + text)) == expected


@pytest.mark.parametrize("padding", [0, 2**19])
@pytest.mark.parametrize(
    "text", ["[{}, {", "[{}] x", "[{},]", ",[{}]", '[{}, {"a": NaN}]', "1"]
)
def test_rejects_malformed_json_before_yielding_records(text, padding):
    with pytest.raises(ValueError):
        formats.json_file_records(" " * padding + text)


def test_parses_large_csv_incrementally():
    text = "city,state\r\n" + "".join(f'"Town\n{n}",OH\r\n' for n in range(20_000))
    count, peak_bytes = measure_count_and_peak_bytes(formats.csv_file_records, text)
    assert count == 20_000 and peak_bytes < len(text)
