"""Schemas, keys and required columns for the tables shared across jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

DELIVERY_COLUMNS = {"delivery_id": "bigint", "received_at": "timestamp"}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        name: Table name, also used as its file or folder name.
        columns: Mapping of column names to SQL types, in schema order.
        key: Upsert key columns. In a source table they uniquely identify a row.
        optional: Nullable columns; all others are required.
        clock: Date and time-of-day columns that make up the event time, if any.
        file_format: Storage format.
        gzipped: Whether JSON files are gzip-compressed.
        takes_deliveries: Whether a feed is merged into the table, so its files also include the ``stamped`` columns.
        spread_by: Column used to salt skewed joins when a key can have an unbounded number of rows.
        shard_by: Column used to hash-partition the files of a large, incrementally updated table.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    clock: tuple[str, str] | None = None
    file_format: str = "parquet"
    gzipped: bool = False
    takes_deliveries: bool = False
    spread_by: str | None = None
    shard_by: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        """The non-nullable columns, in schema order."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def stamped(self) -> "TableSpec":
        """This spec plus metadata columns for the delivery that last wrote each row (null for bulk-loaded rows)."""
        if not self.takes_deliveries:
            return self
        return replace(
            self,
            columns={**DELIVERY_COLUMNS, **self.columns},
            optional=(*self.optional, *DELIVERY_COLUMNS),
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class FeedSpec(TableSpec):
    """A change feed of unvalidated deliveries, each a complete new version of one row in ``target``."""

    target: TableSpec

    @classmethod
    def of(cls, name: str, target: TableSpec) -> "FeedSpec":
        """Build a feed spec from the delivery metadata columns and all columns of ``target``."""
        columns = {**DELIVERY_COLUMNS, **target.columns}
        return cls(
            name,
            columns,
            ("delivery_id",),
            tuple(target.columns),
            target.clock,
            target=target,
        )


FLAG_COLUMNS = ("holder_engagement", "closer_engagement", "impression_interaction")
PHASES = ("initializer", "holder", "closer")

SESSIONS = TableSpec(
    "session_sources",
    {
        "session_id": "string",
        "user_id": "string",
        "event_date": "string",
        "event_time": "string",
        "channel_name": "string",
        **dict.fromkeys(FLAG_COLUMNS, "int"),
    },
    key=("session_id",),
    clock=("event_date", "event_time"),
    takes_deliveries=True,
    shard_by="user_id",
)
CONVERSIONS = TableSpec(
    "conversions",
    {
        "conv_id": "string",
        "user_id": "string",
        "conv_date": "string",
        "conv_time": "string",
        "revenue": "double",
    },
    key=("conv_id",),
    clock=("conv_date", "conv_time"),
    takes_deliveries=True,
    shard_by="user_id",
)
COSTS = TableSpec(
    "session_costs",
    {"session_id": "string", "cost": "double"},
    key=("session_id",),
    optional=("cost",),
    takes_deliveries=True,
    shard_by="session_id",
)
RESPONSES = TableSpec(
    "scorer_responses",
    {"batch_id": "bigint", "received_at": "timestamp", "response": "string"},
    key=("batch_id",),
    optional=("response",),
)

SESSION_FEED = FeedSpec.of("session_feed", SESSIONS)
CONVERSION_FEED = FeedSpec.of("conversion_feed", CONVERSIONS)
COST_FEED = FeedSpec.of("cost_feed", COSTS)

# Keyed by conversion, so an upsert replaces the credit for an entire journey.
ATTRIBUTION = TableSpec(
    "attribution_customer_journey",
    {"conv_id": "string", "session_id": "string", "ihc": "double"},
    key=("conv_id",),
    spread_by="session_id",
)
REPORT = TableSpec(
    "channel_reporting",
    {
        "channel_name": "string",
        "date": "string",
        "cost": "double",
        "ihc": "double",
        "ihc_revenue": "double",
    },
    key=("channel_name", "date"),
    optional=("cost",),
)

JOURNEY_RECORDS = TableSpec(
    "customer_journeys",
    {
        "session_id": "string",
        "channel_label": "string",
        **dict.fromkeys(FLAG_COLUMNS, "int"),
        "conversion_id": "string",
        "conversion": "int",
        "timestamp": "string",
    },
    file_format="json",
    gzipped=True,
)
SCORES = TableSpec(
    "scores",
    {
        "conversion_id": "string",
        "session_id": "string",
        **dict.fromkeys(PHASES, "double"),
        "ihc": "double",
    },
)

MARKETS = TableSpec(
    "markets",
    {"market_id": "bigint", "households": "bigint", "paused_channel": "string"},
    key=("market_id",),
    optional=("paused_channel",),
)
_MARKET_LINE_COLUMNS = {"line_id": "bigint", "market_id": "bigint", "date": "string"}
MARKET_SPEND = TableSpec(
    "market_spend",
    {**_MARKET_LINE_COLUMNS, "channel_name": "string", "cost": "double"},
    key=("line_id",),
)
MARKET_SALES = TableSpec(
    "market_sales", {**_MARKET_LINE_COLUMNS, "revenue": "double"}, key=("line_id",)
)

MARKET_TABLES = (MARKETS, MARKET_SPEND, MARKET_SALES)
SOURCE_TABLES = (SESSIONS, CONVERSIONS, COSTS)
CORE_TABLES = (*SOURCE_TABLES, ATTRIBUTION, REPORT)
FEEDS = (SESSION_FEED, CONVERSION_FEED, COST_FEED)
INPUT_TABLES = (*SOURCE_TABLES, RESPONSES, *FEEDS)
