"""Bronze layer: stores every raw report unmodified so that downstream layers can be rebuilt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.schemas import (
    DELIVERY_FIELDS,
    LINEAGE_COLUMNS,
    PRIVATE_PREFIX,
    REPORT_FIELDS,
    to_ddl,
)
from shelfwatch.sources.shaping import flatten, quoted, with_defaults

_SOURCE_METADATA_COLUMNS = {**LINEAGE_COLUMNS, "payload_json": "string"}


def serialize_reports(reports: DataFrame) -> DataFrame:
    """Convert each report, including duplicates, to its recall number and its public fields as JSON.

    Sources can provide lineage in private columns (``_file_name``, ``_record_no``, ``_pull_id``)
    and supply their own ``_payload_json`` to preserve fields that are not in the schema.
    """
    metadata_cols = {
        PRIVATE_PREFIX + name: sql_type
        for name, sql_type in _SOURCE_METADATA_COLUMNS.items()
    }
    flattened = with_defaults(
        flatten(reports, keep=metadata_cols),
        {
            "recall_number": "CAST(NULL AS string)",
            "from_feed": "false",
            "landed_at": "CAST(NULL AS timestamp_ntz)",
            **{
                name: f"CAST(NULL AS {sql_type})"
                for name, sql_type in metadata_cols.items()
            },
        },
    )
    payload_cols = [
        quoted(name)
        for name in flattened.columns
        if name not in (*DELIVERY_FIELDS, *metadata_cols)
    ]
    payload = F.to_json(F.struct(*payload_cols), {"ignoreNullFields": "false"})
    return flattened.select(
        *DELIVERY_FIELDS,
        "recall_number",
        F.coalesce("_payload_json", payload).alias("payload_json"),
        *(F.col(PRIVATE_PREFIX + name).alias(name) for name in LINEAGE_COLUMNS),
    )


def parse_reports(
    bronze: DataFrame, fields: Sequence[str] = REPORT_FIELDS
) -> DataFrame:
    """Parse raw reports from bronze JSON payloads. ``bronze`` must include its internal columns.

    Only the requested ``fields`` are parsed.
    """
    report = F.from_json("payload_json", to_ddl(dict.fromkeys(fields, "string")))
    return bronze.select(*DELIVERY_FIELDS, report.alias("report")).select(
        *DELIVERY_FIELDS, "report.*"
    )


def extra_fields() -> Column:
    """Return non-null payload fields outside the report schema as sorted 'name=value' strings."""
    fields = F.map_entries(F.from_json("payload_json", "map<string, string>"))
    unknown_fields = F.filter(fields, lambda field: ~field.key.isin(*REPORT_FIELDS))
    formatted = F.transform(
        unknown_fields, lambda field: F.concat(field.key, F.lit("="), field.value)
    )
    return F.sort_array(F.array_compact(formatted))
