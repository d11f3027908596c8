"""Raw report fields and warehouse table schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Enforcement report fields, in source order. All are read as nullable strings.
REPORT_FIELDS = (
    "recall_number",
    "event_id",
    "classification",
    "status",
    "recalling_firm",
    "city",
    "state",
    "country",
    "product_description",
    "product_quantity",
    "reason_for_recall",
    "distribution_pattern",
    "voluntary_mandated",
    "recall_initiation_date",
    "report_date",
    "center_classification_date",
    "termination_date",
    "code_info",
    "product_type",
)
REPORT_COLUMNS = dict.fromkeys(REPORT_FIELDS, "string")

# Cleaning expects these fields; the other two are kept in bronze only.
EXPECTED_FIELDS = tuple(
    name for name in REPORT_FIELDS if name not in ("code_info", "product_type")
)

# Maps each typed date column to the raw field it is parsed from.
DATE_FIELDS = {
    "initiated_on": "recall_initiation_date",
    "reported_on": "report_date",
    "classified_on": "center_classification_date",
    "terminated_on": "termination_date",
}

# Sort key for arrival order: bulk loads before the feed, then by sequence number.
ARRIVAL_KEY = ("from_feed", "ingest_seq")

# Ingestion metadata columns, stored separately from the payload.
DELIVERY_FIELDS = (*ARRIVAL_KEY, "landed_at")

# Columns with this prefix are private to a loader and are never persisted.
PRIVATE_PREFIX = "_"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """Schema and storage options for a table.

    ``key`` lists the columns that incremental loads use to replace rows. ``internal`` columns hold
    job metadata stored alongside the published ``columns`` and are hidden from readers. If
    ``is_sorted`` is set, the table is stored in key order so that key lookups can skip most data.
    ``compression`` overrides the session's Parquet codec.
    """

    name: str
    columns: Mapping[str, str] = field(repr=False)
    key: tuple[str, ...] = ()
    internal: Mapping[str, str] = field(default_factory=dict, repr=False)
    is_sorted: bool = False
    compression: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        """The physical schema: published columns followed by internal columns."""
        return {**self.columns, **self.internal}


# Lineage columns, populated where the source provides them.
LINEAGE_COLUMNS = {"file_name": "string", "record_no": "bigint", "pull_id": "bigint"}

BRONZE = Table(
    "bronze_enforcement",
    {"ingest_seq": "bigint", "recall_number": "string", "payload_json": "string"},
    internal={"from_feed": "boolean", "landed_at": "timestamp_ntz", **LINEAGE_COLUMNS},
    compression="zstd",
)

DIM_STATE = Table("dim_state", {"state": "string", "pop_k": "int"}, key=("state",))

SILVER_RECALL = Table(
    "silver_recall",
    {
        "recall_number": "string",
        "event_id": "string",
        "classification": "string",
        "class_rank": "int",
        "is_class_i": "int",
        "status": "string",
        "is_stale_ongoing": "int",
        "firm_key": "string",
        "recalling_firm_raw": "string",
        "firm_state": "string",
        "hazard_tag": "string",
        "reason_for_recall": "string",
        "product_description": "string",
        "qty_cases": "double",
        "is_nationwide": "int",
        "initiated_on": "date",
        "reported_on": "date",
        "classified_on": "date",
        "terminated_on": "date",
        "days_to_report": "int",
        "days_to_classify": "int",
        "initiated_year": "int",
        "initiated_month": "int",
        "voluntary_mandated": "string",
    },
    key=("recall_number",),
    internal={
        "from_feed": "boolean",
        "ingest_seq": "bigint",
        "listed_states": "array<string>",
    },
)

SILVER_FIRM = Table(
    "silver_firm",
    {
        "firm_key": "string",
        "example_name": "string",
        "n_name_variants": "bigint",
        "firm_state": "string",
    },
    key=("firm_key",),
)

SILVER_EXPOSURE = Table(
    "silver_exposure",
    {"recall_number": "string", "state": "string", "exposure_basis": "string"},
    key=("recall_number",),
)

# Sum and count behind a mart's rounded mean lag, stored so the mean can be updated incrementally.
_LAG_TOTAL_COLUMNS = {"lag_days": "bigint", "lags": "bigint"}

FIRM_SCORECARD = Table(
    "gold_firm_scorecard",
    {
        **SILVER_FIRM.columns,
        "initiated_year": "int",
        "recalls": "bigint",
        "class_i": "bigint",
        "class_i_pct": "double",
        "avg_days_to_report": "double",
        "recalls_rolling_3yr": "bigint",
        "prev_year_recalls": "bigint",
        "firm_flag": "string",
    },
    key=("firm_key",),
    internal=_LAG_TOTAL_COLUMNS,
    is_sorted=True,
)

STATE_YEAR = Table(
    "gold_state_year",
    {
        **DIM_STATE.columns,
        "initiated_year": "int",
        "recall_exposures": "bigint",
        "class_i_exposures": "bigint",
        "listed_exposures": "bigint",
        "exposures_per_million": "double",
        "class_i_per_million": "double",
    },
)

HAZARD_MONTH = Table(
    "gold_hazard_month",
    {
        "hazard_tag": "string",
        "initiated_year": "int",
        "initiated_month": "int",
        "recalls": "bigint",
        "class_i": "bigint",
        "avg_days_to_classify": "double",
        "class_i_cumulative": "bigint",
    },
    internal=_LAG_TOTAL_COLUMNS,
)

# Each firm's latest scorecard row. Optional: worth materializing when a stream keeps it up to date.
FIRM_WATCHLIST = Table("gold_firm_watchlist", FIRM_SCORECARD.columns, key=("firm_key",))

# State for incremental merges: the arrival key of each stored recall, and each firm's recall
# counts by name variant and firm state.
RECALL_ARRIVALS = Table(
    "recall_arrivals",
    {"recall_number": "string", "from_feed": "boolean", "ingest_seq": "bigint"},
    key=("recall_number",),
    is_sorted=True,
)
FIRM_TALLIES = Table(
    "firm_tallies",
    {
        "firm_key": "string",
        "recalling_firm_raw": "string",
        "firm_state": "string",
        "recalls": "bigint",
        "from_feed": "boolean",
        "ingest_seq": "bigint",
    },
    key=("firm_key",),
    is_sorted=True,
)

MERGE_TABLES = (RECALL_ARRIVALS, FIRM_TALLIES)
SILVER_TABLES = (SILVER_RECALL, SILVER_FIRM, SILVER_EXPOSURE)
GOLD_TABLES = (FIRM_SCORECARD, STATE_YEAR, HAZARD_MONTH)
WAREHOUSE_TABLES = (BRONZE, DIM_STATE, *SILVER_TABLES, *GOLD_TABLES)
