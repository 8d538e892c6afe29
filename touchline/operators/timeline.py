"""Per-user event timelines of sessions and orders.

A journey is the prefix of a user's timeline up to an order. An aggregate over a journey is therefore a running
aggregate evaluated at the order's row, and an aggregate over the orders a session contributes to is a reverse running
aggregate. The work scales with sessions + orders, whereas enumerating journeys scales with sessions * orders.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import with_instant_or_sentinel
from touchline.operators.journeys import orders_with_valid_time, timed_sessions
from touchline.operators.sieve import bloom_join
from touchline.operators.slices import (
    Measure,
    Slices,
    count_of,
    max_of,
    may_have_hot_keys,
    min_of,
)
from touchline.sources.folders import materialize
from touchline.sources.schemas import SESSIONS

# A session in the same second as an order sorts first, so it is included in that order's journey.
TIMELINE_ORDER = ("instant", "is_order", "event_id")
PER_CHANNEL = ("channel_name",)

SESSION_COUNT = count_of("NOT is_order")
ORDER_COUNT = count_of("is_order")


def first_session(*columns: str) -> Measure:
    """Build a measure that selects the ``instant``, ``event_id`` and given columns of the earliest session."""
    return min_of(
        f"struct({', '.join(('instant', 'event_id', *columns))})", where="NOT is_order"
    )


def last_session(*columns: str, preferring: str = "false") -> Measure:
    """Build a measure that selects the ``instant``, ``event_id`` and given columns of the latest session.

    Sessions matching ``preferring`` take priority, and the ``preferred`` field shows whether the selected one matched.
    """
    fields = (f"{preferring} AS preferred", "instant", "event_id", *columns)
    return max_of(f"struct({', '.join(fields)})", where="NOT is_order")


def _as_session_events(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr("*", "session_id AS event_id", "false AS is_order")


def _build_session_events(sessions: DataFrame) -> DataFrame:
    return _as_session_events(timed_sessions(sessions))


def _build_order_events(conversions: DataFrame) -> DataFrame:
    return orders_with_valid_time(conversions).selectExpr(
        "*", "ordered_at AS instant", "conv_id AS event_id", "true AS is_order"
    )


def all_events(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Union the valid sessions and conversions into timeline events."""
    return _build_session_events(sessions).unionByName(
        _build_order_events(conversions), allowMissingColumns=True
    )


@dataclass(frozen=True)
class Timeline:
    """The union of session and order events. Columns specific to the other event type are null.

    Attributes:
        rows: One row per event, with ``user_id``, ``instant``, ``is_order`` and ``event_id``.
        slices: Split points for hot users, so that no single task processes a hot user's entire timeline.
    """

    rows: DataFrame
    slices: Slices

    @classmethod
    def _of(
        cls, build_events: Callable[..., DataFrame], *inputs: DataFrame
    ) -> "Timeline":
        slices = Slices.find("user_id", TIMELINE_ORDER, *inputs, prepare=build_events)
        return cls(slices.label(build_events(*inputs)), slices)

    @classmethod
    def of_sessions(cls, sessions: DataFrame) -> "Timeline":
        """Build a timeline of valid sessions only."""
        return cls._of(_build_session_events, sessions)

    @classmethod
    def of_orders(cls, conversions: DataFrame) -> "Timeline":
        """Build a timeline of valid orders only."""
        return cls._of(_build_order_events, conversions)

    @classmethod
    def of_users(cls, sessions: DataFrame, conversions: DataFrame) -> "Timeline":
        """Build a timeline of all valid sessions and orders, including users who never convert."""
        return cls._of(all_events, sessions, conversions)

    @classmethod
    def of_journeys(
        cls,
        sessions: DataFrame,
        conversions: DataFrame,
        slice_as: Callable[[DataFrame], DataFrame] = lambda df: df,
        sifted: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline of all valid orders and their journeys' sessions, which get the user's ``last_order`` time.

        Large sources are joined once, with hot users salted, and split points are computed on the much smaller result.
        Callers that later shift event times should pass that transformation as ``slice_as`` to keep slices balanced.
        Callers that have already prefiltered the sessions to buyers can pass them as ``sifted``. These are read instead
        of ``sessions``, whose size still determines the hot key threshold.
        """
        is_large = may_have_hot_keys(sessions, conversions)
        orders = _build_order_events(conversions)
        buyers = orders.groupBy("user_id").agg(F.expr("max(instant) AS last_order"))
        if sifted is not None:
            user_slices = Slices.find(
                "user_id", ["session_id"], sifted, sessions, prepare=lambda df, _: df
            )
            buyer_sessions = user_slices.join(sifted, buyers)
        elif is_large:
            buyer_sessions = bloom_join(
                sessions, materialize(buyers), ["user_id"], spread_by="session_id"
            )
        else:
            buyer_sessions = sessions.join(buyers, "user_id")
        session_events = _as_session_events(
            with_instant_or_sentinel(buyer_sessions, *SESSIONS.clock)
        )
        events = session_events.where("instant <= last_order").unionByName(
            orders, allowMissingColumns=True
        )
        if not is_large:
            return cls(events, Slices("user_id", TIMELINE_ORDER))
        events = materialize(events)
        slices = Slices.find("user_id", TIMELINE_ORDER, events, prepare=slice_as)
        return cls(slices.label(events), slices)

    def sessions(self) -> DataFrame:
        """Return the session events."""
        return self.rows.where("NOT is_order")

    def orders(self) -> DataFrame:
        """Return the order events."""
        return self.rows.where("is_order")

    def with_rows(self, df: DataFrame) -> "Timeline":
        """Return a copy with the same slices and updated rows, for use after filtering or adding columns."""
        return replace(self, rows=df)

    def with_orders(self, orders: DataFrame) -> "Timeline":
        """Return a copy with the order events replaced by ``orders``."""
        return self.with_rows(
            self.sessions().unionByName(
                self.slices.label(orders), allowMissingColumns=True
            )
        )

    def with_columns(self, **expressions: str) -> "Timeline":
        """Add columns given as SQL expressions."""
        return self.with_rows(
            self.rows.withColumns(
                {name: F.expr(sql) for name, sql in expressions.items()}
            )
        )

    def with_costs(self, costs: DataFrame) -> "Timeline":
        """Add each session's ``cost``, defaulting to 0 if missing."""
        sessions_with_cost = self.sessions().join(
            costs.withColumnRenamed("session_id", "event_id"), "event_id", "left"
        )
        events = sessions_with_cost.unionByName(self.orders(), allowMissingColumns=True)
        return self.with_rows(events).with_columns(cost="coalesce(cost, 0)")

    def where(self, condition: str) -> "Timeline":
        """Filter rows by a SQL condition."""
        return self.with_rows(self.rows.where(condition))

    def materialized(self, *columns: str) -> "Timeline":
        """Materialize the timeline, keeping only ``columns`` and the key, sort and slice columns."""
        required_cols = {
            "user_id",
            *TIMELINE_ORDER,
            *self.slices.label_columns,
            *columns,
        }
        return self.with_rows(
            materialize(
                self.rows.select(
                    *(name for name in self.rows.columns if name in required_cols)
                )
            )
        )

    def forward(self, per: Sequence[str] = (), **measures: Measure) -> "Timeline":
        """Add running aggregates up to and including the current row, partitioned by user and ``per``."""
        return self.with_rows(
            self.slices.running(self.rows, measures, per=["user_id", *per])
        )

    def backward(self, per: Sequence[str] = (), **measures: Measure) -> "Timeline":
        """Add reverse running aggregates over the current and all following rows, partitioned by user and ``per``."""
        return self.with_rows(
            self.slices.running(
                self.rows, measures, per=["user_id", *per], reverse=True
            )
        )

    def earlier(self, per: Sequence[str] = (), **measures: Measure) -> "Timeline":
        """Add running aggregates like ``forward``, but exclude the current row. A group's first row gets nulls."""
        return self.with_rows(
            self.slices.running(
                self.rows, measures, per=["user_id", *per], inclusive=False
            )
        )

    def overall(self, **measures: Measure) -> "Timeline":
        """Add aggregates over all of the user's rows."""
        return self.with_rows(self.slices.totals(self.rows, measures))

    def order_channels(self) -> DataFrame:
        """Return one row per order and distinct ``channel_name`` in its journey."""
        channels = (
            self.sessions()
            .groupBy("user_id", "channel_name")
            .agg(F.min("instant").alias("first_seen"))
        )
        joined_df = self.slices.join(self.orders().drop("channel_name"), channels)
        return joined_df.where("first_seen <= instant").drop("first_seen")

    def by_channel(self) -> "Timeline":
        """Return a copy with ``order_channels`` as its orders, for aggregating with ``per=PER_CHANNEL``."""
        return self.with_orders(self.order_channels())
