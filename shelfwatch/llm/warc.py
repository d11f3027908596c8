"""Write web pages as WARC archives, and read archives back into complete payloads.

A large record may be stored as segments, in any order and across files. The reader groups segments
by origin ID, sorts them by segment number, validates the total length, and then decodes the HTTP
body's chunked transfer encoding. Unsegmented records are never shuffled. I/O uses Spark's built-in
readers and writers, so archives can be on any file system that Spark supports.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.llm import warc_format
from shelfwatch.llm.batches import (
    SLICE_BYTES,
    batch_by_size,
    byte_strings,
    unique_column_name,
    utf8_bytes,
    with_arrow_columns,
)
from shelfwatch.llm.tables import releasing_shuffles
from shelfwatch.operators.groups import first_per_key
from shelfwatch.operators.joins import null_safe_join, union_by_name
from shelfwatch.storage import filesystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_MAX_SEGMENT_BYTES = 2**23
_PAGE_ORDER = ("has_no_id", "page_id", "url")
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 2**14,
    chunk_bytes: int | None = 2**13,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to new ``.warc.gz`` files.

    The payload is the UTF-8 HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets the response record and
    the rest, including duplicate rows, get revisit records. Null ids sort last and ties are broken
    by URL. A null id or URL is omitted, other columns are ignored, and empty input writes no records.

    Blocks over ``segment_bytes`` are split into continuation records, so page size is unlimited and
    no file holds more than ``file_bytes`` of blocks. Bodies use chunked transfer encoding with
    chunks of ``chunk_bytes``, or Content-Length if that is None. Each record is a separate gzip
    member. The output folder must not already exist.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(f"a segment holds 1 to {_MAX_SEGMENT_BYTES} bytes")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_revisit = F.col("refers_to").isNotNull()
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.make_valid_utf8("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Page-ID": F.col("page_id").cast("string"),
    }
    members_df = (
        _plan_records(pages, min_revisit_bytes)
        .select("payload", *(value.alias(name) for name, value in headers.items()))
        .mapInArrow(
            partial(_encode_gzip_members, segment_bytes, chunk_bytes), "member binary"
        )
        .select(F.col("member").cast("string"))
    )
    spark = pages.sparkSession
    with releasing_shuffles(spark):
        writer = members_df.write.option(
            "maxRecordsPerFile", max(file_bytes // segment_bytes, 1)
        )
        writer.text(folder, lineSep="\0", compression="none")
    for path in filesystem.list_children(spark, folder):
        if path.endswith(".txt"):
            filesystem.move(spark, path, path.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.warc.gz`` and ``.warc`` files recursively, returning one row per logical record.

    Columns are ``file``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``page_id``,
    ``headers``, ``segments`` (the segment count), ``http_status``, ``content_encoding`` and
    ``payload``: the body for HTTP responses, null for revisits, and the block for other records.
    Transfer encodings (chunked, gzip and deflate) are decoded; content encodings are not.

    Corruption affects only the corrupt record, which gets a null payload and a ``problem``:
    'malformed_record', 'wrong_content_length', 'missing_segment', 'wrong_total_length' or
    'malformed_http'. Duplicate segments are dropped. Compressed files are streamed, so only one
    logical record must fit in memory; uncompressed files are loaded in full. A file with a corrupt
    gzip stream fails the job rather than silently losing its remaining records.
    """
    headers = F.col("headers")
    record_type = headers["warc-type"]
    is_http = record_type.isin("response", "revisit") & headers["content-type"].ilike(
        "application/http%"
    )
    decoded_df = with_arrow_columns(
        reassemble_segments(read_raw_records(spark, path)),
        F.coalesce(F.when(is_http, F.col("block")), F.lit(b"")),
        lambda messages: zip(
            *map(warc_format.parse_http_response, byte_strings(messages))
        ),
        http_status=pa.int32(),
        content_encoding=pa.string(),
        body=pa.binary(),
    )
    payload = F.when(is_http, F.col("body")).otherwise(F.col("block"))
    is_malformed = (record_type == "response") & payload.isNull()
    return decoded_df.select(
        "file",
        record_type.alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        headers["page-id"].try_cast("long").alias("page_id"),
        "headers",
        "segments",
        "http_status",
        "content_encoding",
        F.when(record_type != "revisit", payload).alias("payload"),
        F.coalesce("problem", F.when(is_malformed, "malformed_http")).alias("problem"),
    )


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file``, ``headers``, ``block`` and ``problem`` without reassembling segments."""
    chunk_dfs = [
        spark.read.text(path, recursiveFileLookup=True, **options).select(
            F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary")
        )
        for options in (
            {"pathGlobFilter": "*.warc.gz", "lineSep": warc_format.BLANK_LINE.decode()},
            {"pathGlobFilter": "*.warc", "wholetext": True},
        )
    ]
    return union_by_name(*chunk_dfs).mapInArrow(
        _parse_warc_batches, from_arrow_schema(_RAW_RECORD_SCHEMA)
    )


def reassemble_segments(raw_df: DataFrame) -> DataFrame:
    """Reassemble the segmented records from ``read_raw_records`` and add a ``segments`` count."""
    headers = F.col("headers")
    segment_number = headers["warc-segment-number"].try_cast("long")
    origin_id = F.coalesce(headers["warc-segment-origin-id"], headers["warc-record-id"])
    is_segment = segment_number.isNotNull() & origin_id.isNotNull()
    reassembled_df = (
        raw_df.where(is_segment)
        .withColumns({"origin": origin_id, "number": segment_number})
        .transform(first_per_key, ["origin", "number"], ["problem", "file"])
        .groupBy("origin")
        .agg(
            F.min_by(F.struct("file", "headers"), "number").alias("first"),
            F.expr("listagg(block) WITHIN GROUP (ORDER BY number) AS block"),
            F.expr("min(number) = 1 AND max(number) = count(*) AS is_gapless"),
            F.max(headers["warc-segment-total-length"].try_cast("long")).alias("total"),
            F.min("problem").alias("problem"),
            F.count("*").alias("segments"),
        )
    )
    problem = F.coalesce(
        "problem",
        F.when(~F.col("is_gapless") | F.col("total").isNull(), "missing_segment"),
        F.when(F.length("block") != F.col("total"), "wrong_total_length"),
    )
    validated_df = reassembled_df.select(
        "first.*",
        F.when(problem.isNull(), F.col("block")).alias("block"),
        problem.alias("problem"),
        "segments",
    )
    return union_by_name(
        raw_df.where(~is_segment).withColumn("segments", F.lit(1)), validated_df
    )


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str], output_col: str = "original"
) -> DataFrame:
    """Add a struct with the given ``columns`` from the response that each revisit refers to.

    The struct is null for other record types and when the referenced response is missing.
    """
    join_key = unique_column_name(records_df, "original_id")
    originals_df = (
        records_df.where("record_type = 'response' AND record_id IS NOT NULL")
        .groupBy(F.col("record_id").alias(join_key))
        .agg(F.first(F.struct(*columns)).alias(output_col))
    )
    records_df = records_df.drop(output_col)
    revisits_df = records_df.where("refers_to IS NOT NULL").withColumn(
        join_key, F.col("refers_to")
    )
    resolved_df = null_safe_join(revisits_df, originals_df, [join_key], "left").drop(
        join_key
    )
    return union_by_name(resolved_df, records_df.where("refers_to IS NULL"))


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32_groups = F.transform(
        hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(base32_groups, ""), _CONV_DIGITS, _BASE32_DIGITS)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``record_id`` and either a ``payload`` or a ``refers_to`` reference."""
    captures_df = pages.select(
        F.col("page_id").isNull().alias("has_no_id"),
        "page_id",
        "url",
        utf8_bytes("html").alias("payload"),
        payload_digest(utf8_bytes("html")).alias("digest"),
    )
    is_large = (
        F.length("payload") >= min_revisit_bytes
        if min_revisit_bytes > 0
        else F.lit(True)
    )
    large_df = captures_df.where(is_large)
    small_df = captures_df.where(~is_large)
    responses_df = first_per_key(large_df, ["digest"], _PAGE_ORDER)

    metadata_df = _with_copy_numbers(large_df.drop("payload"))
    sort_key = F.struct(*_PAGE_ORDER, "copy")
    first_keys_df = metadata_df.groupBy("digest").agg(F.min(sort_key).alias("first"))
    revisits_df = null_safe_join(metadata_df, first_keys_df, ["digest"]).where(
        sort_key != F.col("first")
    )
    capture_id = _record_id(F.concat("digest", F.to_json(sort_key)))
    response_id = _record_id("digest")
    return union_by_name(
        responses_df.withColumn("record_id", response_id),
        revisits_df.withColumns({"record_id": capture_id, "refers_to": response_id}),
        _with_copy_numbers(small_df).withColumn("record_id", capture_id),
    )


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Number duplicate rows in a ``copy`` column without shuffling them all to a single task."""
    step = 2**16
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("from", F.expr(f"explode(sequence(1, count, {step}))"))
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(`from`, least(`from` + {step - 1}, count)))"),
        )
        .drop("count", "from")
    )


def _record_id(name: Column | str) -> Column:
    """Build a deterministic name-based UUID so that retried tasks write the same IDs."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _encode_gzip_members(
    segment_bytes: int, chunk_bytes: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each physical record as a gzip member, omitting its last byte.

    Spark's text writer appends a separator to every row. A member ends with the high byte of its
    uncompressed size, which is zero below 16 MB, so the NUL separator restores the omitted byte.
    """

    def iter_members(batch: pa.RecordBatch) -> Iterator[bytes]:
        for payload, *header_values in zip(*map(byte_strings, batch.columns)):
            headers = dict(zip(batch.schema.names[1:], header_values))
            block = warc_format.build_http_response(payload, chunk_bytes)
            for record in warc_format.format_segmented_record(
                headers, block, segment_bytes
            ):
                member = zlib.compress(record, level=1, wbits=31)
                if member[-1]:
                    raise ValueError(
                        f"the header of page {headers['Page-ID']} is too long"
                    )
                yield member[:-1]

    for batch in batches:
        for member_batch in batch_by_size(iter_members(batch), len, SLICE_BYTES):
            yield pa.record_batch({"member": pa.array(member_batch, pa.binary())})


def _parse_warc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse WARC records from file chunks split on blank lines. Chunks must arrive in order."""
    chunks = (
        chunk for batch in batches for chunk in zip(*map(byte_strings, batch.columns))
    )
    records = (
        (file, *record)
        for file, file_chunks in groupby(chunks, itemgetter(0))
        for record in warc_format.parse_records(
            data + warc_format.BLANK_LINE for _, data in file_chunks
        )
    )
    for row_batch in batch_by_size(
        records, lambda row: 512 + len(row[2] or b""), SLICE_BYTES
    ):
        yield pa.record_batch(list(map(list, zip(*row_batch))), _RAW_RECORD_SCHEMA)
