"""Parse records from JSON and CSV documents. Runs on executors, one document at a time."""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterable, Iterator
from typing import Any

Record = dict[str, Any]

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_MAX_CSV_FIELD_SIZE = 2**31 - 1
_LINE_PATTERN = re.compile(r"[^\r\n]+\r?\n?|\r\n?|\n")

# Decoded records use several times the memory of their source text, so longer documents are
# parsed lazily.
_MAX_EAGER_JSON_LENGTH = 2**18
_JSON_SEPARATOR_PATTERN = re.compile(r"[ \t\n\r,:]*")


def envelope_records(text: str) -> Iterable[Record]:
    """Parse records from the top-level ``results`` array of a single complete JSON object."""
    if not text.startswith("{", _skip_separators(text, 0)):
        raise ValueError("not a JSON object")
    return _parse_json_records(text)


def json_file_records(text: str) -> Iterable[Record]:
    """Parse records from a file containing a single complete JSON array or envelope."""
    text = text.removeprefix(_BYTE_ORDER_MARK)
    if not text.startswith(("{", "["), _skip_separators(text, 0)):
        raise ValueError("not a JSON object or array")
    return _parse_json_records(text)


def csv_file_records(text: str) -> Iterable[Record]:
    """Parse a CSV file using its header, skipping blank rows and reading empty fields as null."""
    csv.field_size_limit(_MAX_CSV_FIELD_SIZE)
    lines = _LINE_PATTERN.finditer(text, int(text.startswith(_BYTE_ORDER_MARK)))
    rows = filter(None, csv.reader(line.group() for line in lines))
    header = next(rows, ())
    return ({name: value or None for name, value in zip(header, row)} for row in rows)


# Readers by document format. Each raises ValueError for a document it cannot parse.
READERS = {
    "envelope": envelope_records,
    "json": json_file_records,
    "csv": csv_file_records,
}


def leaves(record: Record) -> Iterator[tuple[str, Any]]:
    """Yield the dotted path and value of each leaf (non-object) field in a record."""
    stack = [("", record)]
    while stack:
        prefix, node = stack.pop()
        for key, value in node.items():
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", value))
            else:
                yield prefix + key, value


def text_fields(record: Record) -> dict[str, str | None]:
    """Flatten a record to nullable strings, keyed by the last segment of each leaf path."""
    return {
        path.rpartition(".")[2]: (
            value if value is None or type(value) is str else json.dumps(value)
        )
        for path, value in leaves(record)
    }


def _parse_json_records(text: str) -> Iterable[Record]:
    """Parse records from an array or envelope. Malformed JSON raises before any are yielded."""
    items = (
        _parse_items_eagerly(text)
        if len(text) <= _MAX_EAGER_JSON_LENGTH
        else _parse_items_lazily(text)
    )
    return (item for item in items if isinstance(item, dict))


def _parse_items_eagerly(text: str) -> Iterable[Any]:
    document = json.loads(text, parse_constant=_reject_json_constant)
    items = document.get("results") if isinstance(document, dict) else document
    return items if isinstance(items, list) else ()


def _parse_items_lazily(text: str) -> Iterable[Any]:
    # Validate the whole document, reducing each object to its field count to save memory.
    validator = json.JSONDecoder(
        parse_constant=_reject_json_constant, object_pairs_hook=len
    )
    validator.decode(text)
    start = _skip_separators(text, 0)
    if text[start] == "{":
        members = _iter_members(text, start, validator)
        for (_, key), (position, _) in zip(members, members):
            if key == "results":
                start = position
    if text[start] != "[":
        return ()
    return (item for _, item in _iter_members(text, start, json.JSONDecoder()))


def _iter_members(
    text: str, start: int, decoder: json.JSONDecoder
) -> Iterator[tuple[int, Any]]:
    """Yield (offset, value) for a valid array's items or object's alternating keys and values."""
    position = _skip_separators(text, start + 1)
    while text[position] not in "]}":
        value, end = decoder.raw_decode(text, position)
        yield position, value
        position = _skip_separators(text, end)


def _skip_separators(text: str, position: int) -> int:
    return _JSON_SEPARATOR_PATTERN.match(text, position).end()


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
