"""Table definitions: schemas, keys, allowed values and defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from seriesmart.settings import DEFAULT_FREQUENCY, DEFAULT_SOURCE, MEASURES

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
STRING = StringType()
VALUE_DECIMAL = DecimalType(18, 6)
TOTAL_DECIMAL = DecimalType(38, 6)

EVENT_TYPES = ("SPIKE_UP", "SPIKE_DOWN", "CROSS_MM", "POLICY_CHANGE")
RUN_STATUSES = ("SUCCESS", "ERROR", "WARN")

OBSERVATION_KEY = ("series_id", "ref_date")


def required(name: str, data_type: DataType) -> StructField:
    """Create a non-nullable field."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Create a nullable field."""
    return StructField(name, data_type, nullable=True)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, key, constraints and partitioning.

    ``dated_by`` is the date column used to partition the files by year, ``allowed`` maps columns
    to their accepted values, and ``stamps`` lists the timestamp columns that default to the run
    time. ``is_small`` marks tables whose row count is bounded by the number of calendar dates.
    ``private`` columns are internal to the job that writes them and are not exposed in SQL.
    """

    layer: str
    name: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...]
    dated_by: str | None = None
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamps: tuple[str, ...] = ()
    is_small: bool = False
    private: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The Spark schema used to read the table."""
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return [column.name for column in self.fields]

    @property
    def public_columns(self) -> list[str]:
        """Names of the non-private columns, which are common to all writers of the table."""
        return [name for name in self.columns if name not in self.private]

    def extended(self, *fields: StructField) -> TableSpec:
        """Return a copy with extra private columns, which readers of the base spec don't see."""
        private_columns = (*self.private, *(column.name for column in fields))
        return replace(self, fields=self.fields + fields, private=private_columns)


CATALOG = TableSpec(
    "etl",
    "series_catalog",
    (
        required("series_id", BIGINT),
        required("series_name", STRING),
        optional("unit", STRING),
        required("frequency", STRING),
        required("source", STRING),
        required("source_url", STRING),
        required("active", BOOLEAN),
        required("created_at", TIMESTAMP),
        required("updated_at", TIMESTAMP),
    ),
    key=("series_id",),
    defaults={"frequency": DEFAULT_FREQUENCY, "source": DEFAULT_SOURCE, "active": True},
    stamps=("created_at", "updated_at"),
)

RUN_LOG = TableSpec(
    "etl",
    "run_log",
    (
        required("run_id", BIGINT),
        required("workflow_name", STRING),
        required("status", STRING),
        required("started_at", TIMESTAMP),
        optional("finished_at", TIMESTAMP),
        required("rows_read", BIGINT),
        required("rows_written", BIGINT),
        optional("details", STRING),
    ),
    key=("run_id",),
    allowed={"status": RUN_STATUSES},
    defaults={"rows_read": 0, "rows_written": 0},
    stamps=("started_at",),
)

CHECKPOINTS = TableSpec(
    "etl",
    "flow_checkpoints",
    (
        required("checkpoint_key", STRING),
        required("checkpoint_val", STRING),
        required("updated_at", TIMESTAMP),
    ),
    key=("checkpoint_key",),
    stamps=("updated_at",),
)

BRONZE = TableSpec(
    "bronze",
    "series_raw",
    (
        required("series_id", BIGINT),
        required("ref_date", DATE),
        required("value_raw", STRING),
        optional("payload_json", STRING),
        required("source", STRING),
        required("ingested_at", TIMESTAMP),
    ),
    key=OBSERVATION_KEY,
    dated_by="ref_date",
    defaults={"source": DEFAULT_SOURCE},
    stamps=("ingested_at",),
)

SILVER = TableSpec(
    "silver",
    "series_daily",
    (
        required("series_id", BIGINT),
        required("series_name", STRING),
        required("ref_date", DATE),
        required("value_num", VALUE_DECIMAL),
        required("unit", STRING),
        required("source", STRING),
        required("load_ts", TIMESTAMP),
    ),
    key=OBSERVATION_KEY,
    dated_by="ref_date",
    defaults={"source": DEFAULT_SOURCE},
    stamps=("load_ts",),
)

MART = TableSpec(
    "gold",
    "dm_macro_daily",
    (
        required("ref_date", DATE),
        *(optional(measure, VALUE_DECIMAL) for measure in MEASURES),
        required("load_ts", TIMESTAMP),
    ),
    key=("ref_date",),
    stamps=("load_ts",),
    is_small=True,
)

EVENTS = TableSpec(
    "gold",
    "dm_events",
    (
        required("event_id", BIGINT),
        required("ref_date", DATE),
        required("series_id", BIGINT),
        required("event_type", STRING),
        optional("event_value", VALUE_DECIMAL),
        optional("zscore", VALUE_DECIMAL),
        optional("details", STRING),
        required("created_at", TIMESTAMP),
    ),
    key=(*OBSERVATION_KEY, "event_type"),
    allowed={"event_type": EVENT_TYPES},
    stamps=("created_at",),
)

LAYER_TABLES = (CATALOG, RUN_LOG, CHECKPOINTS, BRONZE, SILVER, MART, EVENTS)

ONBOARDED_SERIES = TableSpec(
    "etl",
    "onboarded_series",
    (required("series_id", BIGINT), required("onboarded_at", TIMESTAMP)),
    key=("series_id", "onboarded_at"),
    stamps=("onboarded_at",),
)

# Per-series overrides of the job's default decimal separator.
DECIMAL_MARKS = TableSpec(
    "etl",
    "decimal_marks",
    (required("series_id", BIGINT), required("decimal_mark", STRING)),
    key=("series_id",),
    allowed={"decimal_mark": ("comma", "dot")},
)

# The mart layout as a single JSON row, written once extra measures are added to the mart.
MART_LAYOUT = TableSpec(
    "etl", "mart_layout", (required("layout", STRING),), key=("layout",)
)

# Bronze rows that the most recent refine stage could not load.
PENDING_ROWS = TableSpec(
    "state",
    "waiting_rows",
    tuple(
        f for f in BRONZE.fields if f.name in (*OBSERVATION_KEY, "value_raw", "source")
    ),
    key=OBSERVATION_KEY,
)

EXPORTS = TableSpec(
    "landing",
    "catalog_exports",
    (
        required("export_id", BIGINT),
        required("exported_at", TIMESTAMP),
        optional("body", STRING),
    ),
    key=("export_id",),
)

REQUESTS = TableSpec(
    "landing",
    "fetch_requests",
    (
        required("request_id", BIGINT),
        required("series_id", BIGINT),
        optional("series_name", STRING),
        required("source_url", STRING),
        required("frequency", STRING),
        required("window_start", DATE),
        required("window_end", DATE),
        required("requested_at", TIMESTAMP),
    ),
    key=("request_id",),
)

RESPONSES = TableSpec(
    "landing",
    "api_responses",
    (
        required("response_id", BIGINT),
        optional("request_id", BIGINT),
        optional("http_status", INT),
        required("fetched_at", TIMESTAMP),
        optional("body", STRING),
    ),
    key=("response_id",),
)

# The output of a single fetch: each request together with its response.
FETCH_RESULTS = TableSpec(
    "landing",
    "answers",
    (
        *RESPONSES.fields,
        required("series_id", BIGINT),
        required("url", STRING),
        required("window_start", DATE),
        required("window_end", DATE),
    ),
    key=("series_id", "window_start"),
)

FEED = TableSpec(
    "landing",
    "observation_feed",
    (
        required("arrival_id", BIGINT),
        optional("series_id", BIGINT),
        optional("ref_date", DATE),
        optional("value_raw", STRING),
        optional("payload_json", STRING),
        optional("source", STRING),
        required("received_at", TIMESTAMP),
    ),
    key=("arrival_id",),
)

FAILED_REQUESTS = TableSpec(
    "quarantine",
    "failed_requests",
    (
        required("series_id", BIGINT),
        required("url", STRING),
        optional("http_status", INT),
        required("requested_at", TIMESTAMP),
    ),
    key=("requested_at", "series_id", "url"),
    stamps=("requested_at",),
)

REJECTED_ELEMENTS = TableSpec(
    "quarantine",
    "rejected_elements",
    (
        required("response_id", BIGINT),
        required("element_pos", INT),
        optional("request_id", BIGINT),
        required("reason", STRING),
        optional("date_text", STRING),
        optional("original_json", STRING),
    ),
    key=("response_id", "element_pos"),
)

REJECTED_VALUES = TableSpec(
    "quarantine",
    "rejected_values",
    (
        required("series_id", BIGINT),
        required("ref_date", DATE),
        required("value_raw", STRING),
        required("reason", STRING),
    ),
    key=(*OBSERVATION_KEY, "value_raw", "reason"),
)

REJECTED_ARRIVALS = TableSpec(
    "quarantine",
    "rejected_arrivals",
    (*FEED.fields, required("reason", STRING)),
    key=FEED.key,
)

REJECTED_ENTRIES = TableSpec(
    "quarantine",
    "rejected_entries",
    (
        required("export_id", BIGINT),
        required("entry_pos", INT),
        required("reason", STRING),
        optional("original_json", STRING),
    ),
    key=("export_id", "entry_pos"),
)

UNKNOWN_SERIES = TableSpec(
    "quarantine",
    "unknown_series",
    (required("series_id", BIGINT), required("reported_at", TIMESTAMP)),
    key=("series_id", "reported_at"),
    stamps=("reported_at",),
)

QUARANTINE_TABLES = (
    FAILED_REQUESTS,
    REJECTED_ELEMENTS,
    REJECTED_VALUES,
    REJECTED_ARRIVALS,
    REJECTED_ENTRIES,
    UNKNOWN_SERIES,
)
