"""Explode a DataFrame of whole JSON or CSV documents into one row per record.

This is the warehouse's only step that runs in Python workers. Spark's built-in parsers accept
trailing text after a JSON document, cannot flatten objects of unknown depth and apply one header to
all CSV files in a scan, so documents are parsed with the standard library instead, in Arrow batches.
A worker holds one small batch of documents and one of records at a time, whatever the partition size.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from shelfwatch.schemas import PRIVATE_PREFIX, REPORT_FIELDS
from shelfwatch.session import limit_arrow_batches
from shelfwatch.sources import formats

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(formats)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORDS_PER_BATCH = 1_000
_JSON_TYPE_NAMES = {type(None): "null", str: "string", int: "number", float: "number"}


class RecordProjection(NamedTuple):
    """A function that extracts data from each record, and the Arrow type of its result."""

    extract: Callable[[formats.Record], Any]
    arrow_type: pa.DataType


def text_projection(fields: Sequence[str] = REPORT_FIELDS) -> RecordProjection:
    """Project the given fields as a struct of strings, with null for missing fields."""
    return RecordProjection(
        formats.text_fields, pa.struct([(name, pa.string()) for name in fields])
    )


def _extract_public_fields(record: formats.Record) -> list[tuple[str, str | None]]:
    fields = formats.text_fields(record).items()
    return [
        (name, value) for name, value in fields if not name.startswith(PRIVATE_PREFIX)
    ]


def _extract_leaf_types(record: formats.Record) -> list[tuple[str, str]]:
    leaf_types = {
        path: _JSON_TYPE_NAMES.get(type(value), "other")
        for path, value in formats.leaves(record)
    }
    return list(leaf_types.items())


# All public fields, including those not in the schema, as a map of strings.
PUBLIC_FIELDS_PROJECTION = RecordProjection(
    _extract_public_fields, pa.map_(pa.string(), pa.string())
)
# The full path of every leaf field, mapped to 'null', 'string', 'number' or 'other'.
LEAF_TYPES_PROJECTION = RecordProjection(
    _extract_leaf_types, pa.map_(pa.string(), pa.string())
)


def explode_documents(documents: DataFrame, view: RecordProjection) -> DataFrame:
    """Return one row per ``record``, with its 1-based ``record_no`` within the document.

    ``documents`` must have ``text`` and ``format`` ('envelope', 'json' or 'csv') columns. All
    columns except ``text`` are passed through. A document without records yields one row with a
    null ``record_no``. If parsing failed, ``is_readable`` is false and ``rejected`` holds the
    original text.
    """
    limit_arrow_batches(documents.sparkSession)
    schema = (
        StructType([field for field in documents.schema if field.name != "text"])
        .add("is_readable", "boolean")
        .add("rejected", "string")
        .add("record_no", "long")
        .add("record", from_arrow_type(view.arrow_type))
    )
    return documents.mapInArrow(partial(_explode_batches, view), schema)


def _parse_documents(
    batch: pa.RecordBatch,
) -> Iterator[Iterable[formats.Record] | None]:
    for doc_format, text in zip(batch["format"].to_pylist(), batch["text"]):
        try:
            yield (
                formats.READERS[doc_format](text.as_py())
                if doc_format and text.is_valid
                else None
            )
        except (ValueError, RecursionError):
            yield None


def _explode_batches(
    view: RecordProjection, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough, texts = batch.drop_columns("text"), batch["text"]
        rows = _iter_record_rows(batch, view)
        while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
            doc_indices, readable_flags, record_numbers, records = zip(*chunk)
            # Arrow's take() would allocate space for a whole document per row, even for null rows.
            rejected_texts = [
                None if is_readable else texts[i]
                for i, is_readable in zip(doc_indices, readable_flags)
            ]
            yield (
                passthrough.take(pa.array(doc_indices))
                .append_column("is_readable", pa.array(readable_flags, pa.bool_()))
                .append_column("rejected", pa.array(rejected_texts, texts.type))
                .append_column("record_no", pa.array(record_numbers, pa.int64()))
                .append_column("record", _to_arrow(records, view.arrow_type))
            )


def _iter_record_rows(batch: pa.RecordBatch, view: RecordProjection) -> Iterator[tuple]:
    for doc_index, records in enumerate(_parse_documents(batch)):
        record_no = 0
        for record_no, record in enumerate(records or (), start=1):
            yield doc_index, True, record_no, view.extract(record)
        if not record_no:
            yield doc_index, records is not None, None, None


def _to_arrow(values: Sequence[Any], arrow_type: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, arrow_type)
    except UnicodeEncodeError:
        return pa.array(_replace_lone_surrogates(values), arrow_type)


def _replace_lone_surrogates(value: Any) -> Any:
    """Replace lone surrogates with '?'. JSON allows them, but UTF-8 cannot encode them."""
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    if isinstance(value, dict):
        return {name: _replace_lone_surrogates(item) for name, item in value.items()}
    if isinstance(value, (list, tuple)):
        return type(value)(map(_replace_lone_surrogates, value))
    return value
