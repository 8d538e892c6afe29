"""Row-level customer journeys.

An order's journey is every session of its user at or before the order, sorted by time and then session id. It has no
age or length limit and does not reset after an earlier order. Rows without a valid date and time are excluded.

This module expands journeys into one row per session, for outputs at that grain. Outputs that only need aggregates use
``touchline.operators.timeline``, which never joins sessions to orders.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import (
    format_instant,
    parse_instant,
    with_instant,
    with_instant_or_sentinel,
)
from touchline.operators.sieve import Sieve, bloom_prefilter
from touchline.operators.slices import Measure, Slices, count_of, may_have_hot_keys
from touchline.sources.folders import COMPRESSION_OPTIONS, materialize
from touchline.sources.schemas import CONVERSIONS, FLAG_COLUMNS, SESSIONS

JOURNEY_ORDER = ("instant", "session_id")


def timed_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions with a valid date and time, adding their timestamp as ``instant``."""
    return with_instant(sessions, *SESSIONS.clock)


def orders_with_valid_time(conversions: DataFrame) -> DataFrame:
    """Return the conversions with a valid date and time, adding their timestamp as ``ordered_at``."""
    return with_instant(conversions, *CONVERSIONS.clock, name="ordered_at")


def orders_without_valid_time(conversions: DataFrame) -> DataFrame:
    """Return the conversions with an invalid date or time, which cannot have a journey."""
    return conversions.where(F.isnull(parse_instant(*CONVERSIONS.clock)))


def find_skewed_users(conversions: DataFrame) -> Slices:
    """Find users with enough orders to skew a join on ``user_id``, such as a guest checkout id."""
    return Slices.find("user_id", ["conv_id"], conversions)


def join_by_user(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Join each session to every conversion of the same user, regardless of which came first."""
    buyer_filter = Sieve.for_join(sessions, conversions, "user_id")
    slices = Slices.find("user_id", ["session_id"], sessions, prepare=buyer_filter.keep)
    return slices.join_both_hot(
        buyer_filter.keep(sessions), conversions, find_skewed_users(conversions)
    )


def recent_sessions(sessions: DataFrame, days: int, as_of: datetime) -> DataFrame:
    """Return sessions from ``days`` before ``as_of`` onwards, or all if ``days`` is 0. A naive ``as_of`` is UTC."""
    if days < 0:
        raise ValueError(f"The lookback must not be negative, got {days} days.")
    if days == 0:
        return sessions
    start = (as_of.astimezone(UTC) if as_of.tzinfo else as_of) - timedelta(days=days)
    date = start.date().isoformat()
    time = start.time().isoformat()
    # Valid dates and times sort lexicographically, and string comparisons are pushed down to the file scan.
    return sessions.where(
        f"event_date >= '{date}' AND (event_date > '{date}' OR event_time >= '{time}')"
    )


def to_journey_records(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert journey rows to the external scorer's input schema, which omits user and revenue."""
    return df.select(
        "session_id",
        F.expr("channel_name AS channel_label"),
        *FLAG_COLUMNS,
        F.expr("conv_id AS conversion_id"),
        F.expr("int(instant <=> ordered_at) AS conversion"),
        format_instant("instant").alias("timestamp"),
        *extra_columns,
    )


def _from_journey_records(records: DataFrame) -> DataFrame:
    return with_instant(
        records, "left(timestamp, 10)", "substr(timestamp, 12)"
    ).selectExpr(
        "conversion_id AS conv_id",
        "session_id",
        "channel_label AS channel_name",
        *FLAG_COLUMNS,
        "instant",
        "if(conversion = 1, instant, NULL) AS ordered_at",
    )


@dataclass(frozen=True)
class Journeys:
    """Customer journeys, with one row per order and session.

    Attributes:
        rows: The columns of both tables, with the session's ``instant`` and the order's ``ordered_at``.
        slices: Split points for very long journeys, so that no single task has to hold an entire one.
    """

    rows: DataFrame
    slices: Slices

    @classmethod
    def build(
        cls, sessions: DataFrame, conversions: DataFrame, *, scan_once: bool = False
    ) -> "Journeys":
        """Build the journeys of all conversions. A conversion with no session at or before it produces no rows.

        Only buyers' sessions are shuffled, so hot keys are detected by their share of those, not of all sessions.
        With ``scan_once``, the buyers' sessions of a large table are materialized first, so that neither hot key
        detection nor a later pass over the journeys rescans the table.
        """
        find_slices = partial(Slices.find, "user_id", JOURNEY_ORDER)
        if scan_once and may_have_hot_keys(sessions):
            prefiltered = materialize(
                bloom_prefilter(sessions, conversions, "user_id"), COMPRESSION_OPTIONS
            )
            # The full table is not sampled, but its size still determines the hot key threshold.
            slices = find_slices(
                prefiltered, sessions, prepare=lambda df, _: timed_sessions(df)
            )
        else:
            buyer_filter = Sieve.for_join(sessions, conversions, "user_id")
            prefiltered = buyer_filter.keep(sessions)
            slices = find_slices(
                sessions, prepare=lambda df: timed_sessions(buyer_filter.keep(df))
            )
        timestamped = with_instant_or_sentinel(prefiltered, *SESSIONS.clock)
        joined = slices.join_both_hot(
            timestamped,
            orders_with_valid_time(conversions),
            find_skewed_users(conversions),
        )
        return cls(slices.label(joined.where("instant <= ordered_at")), slices)

    @classmethod
    def from_records(cls, records: DataFrame) -> "Journeys":
        """Rebuild journeys from saved scorer records. ``ordered_at`` is null unless it equals the session's time."""
        slices = Slices.find(
            "conv_id", JOURNEY_ORDER, records, prepare=_from_journey_records
        )
        return cls(slices.label(_from_journey_records(records)), slices)

    def records(self, *extra_columns: str) -> DataFrame:
        """Return the rows as scorer records, followed by any ``extra_columns``."""
        return to_journey_records(self.rows, *extra_columns)

    def with_rows(self, rows: DataFrame) -> "Journeys":
        """Return a copy with ``rows`` replaced by a filtered or enriched version of them."""
        return replace(self, rows=rows)

    def with_totals(self, **measures: Measure) -> "Journeys":
        """Add the given measures to each row, aggregated over its entire journey."""
        return self.with_rows(self.slices.totals(self.rows, measures, per=["conv_id"]))

    def numbered(self) -> "Journeys":
        """Add each session's 1-based ``position`` in its journey."""
        return self.with_rows(
            self.slices.running(self.rows, {"position": count_of()}, per=["conv_id"])
        )
