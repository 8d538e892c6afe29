"""Credit totals under the built-in equal-thirds rule, computed on timelines without expanding journeys into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.scoring import IS_CLOSER, IS_HOLDER
from touchline.operators.slices import Measure, count_of, sum_of
from touchline.operators.timeline import (
    SESSION_COUNT,
    Timeline,
    first_session,
    last_session,
)

AmountExpressions = Mapping[str, str]
"""Maps each amount to be attributed to a SQL expression for its value per order."""

ORDERS_AND_REVENUE: AmountExpressions = {"ihc": "1", "ihc_revenue": "revenue"}


def rule_measures(*columns: str) -> dict[str, Measure]:
    """Return the measures that the built-in rule needs over a sequence of sessions.

    These are the ``sessions`` and ``holders`` counts, and the time, id and given columns of the ``opening`` and
    ``closing`` sessions.
    """
    return {
        "sessions": SESSION_COUNT,
        "holders": count_of(IS_HOLDER),
        "opening": first_session(*columns),
        "closing": last_session(*columns, preferring=IS_CLOSER),
    }


def holder_measures(amounts: AmountExpressions) -> dict[str, Measure]:
    """Return measures that sum order amounts per holder, or per session for orders without holders.

    The order rows must already have their ``rule_measures``.
    """
    measures = {}
    for name, expr in amounts.items():
        measures[f"{name}_per_holder"] = sum_of(
            f"({expr}) / holders", "is_order AND holders > 0"
        )
        measures[f"{name}_per_session"] = sum_of(
            f"({expr}) / sessions", "is_order AND holders = 0 AND sessions > 0"
        )
    return measures


def holder_share(name: str) -> str:
    """Return SQL for a session's share of an amount, based on the ``holder_measures`` of later orders."""
    return f"if({IS_HOLDER}, {name}_per_holder, {name}_per_session)"


def build_credit_ledger(
    timeline: Timeline,
    columns: Sequence[str],
    amounts: AmountExpressions = ORDERS_AND_REVENUE,
    **running_measures: Measure,
) -> DataFrame:
    """Build ledger entries, with the given session columns, that sum to each session's credit across all its journeys.

    An order row assigns its closing third to the closing session. A session row carries its opening and holding thirds
    of all later orders combined, so every session in a journey has an entry even if its credit is 0. The ``amounts``
    expressions may reference ``running_measures``, which accumulate over the user's timeline up to the order.
    """
    order_totals = {
        f"{name}_whole": sum_of(expr, where="is_order")
        for name, expr in amounts.items()
    }
    journeys = timeline.forward(**rule_measures(*columns), **running_measures).where(
        "sessions > 0"
    )
    credit_exprs = (
        f"if(is_order, {expr}, if(sessions = 1, {name}_whole, 0) + {holder_share(name)}) / 3 AS {name}"
        for name, expr in amounts.items()
    )
    return journeys.backward(
        **order_totals, **holder_measures(amounts)
    ).rows.selectExpr(
        *(f"if(is_order, closing.{name}, {name}) AS {name}" for name in columns),
        *credit_exprs,
    )


def with_channel_credit(channel_measures: DataFrame, *journey_keys: str) -> DataFrame:
    """Add ``ihc`` to a DataFrame of ``rule_measures`` per journey and channel."""
    window = Window.partitionBy(*journey_keys)
    opening = (F.col("opening") == F.min("opening").over(window)).cast("double")
    holding = F.coalesce(
        *(
            F.try_divide(name, F.sum(name).over(window))
            for name in ("holders", "sessions")
        )
    )
    closing = (F.col("closing") == F.max("closing").over(window)).cast("double")
    return channel_measures.withColumn("ihc", (opening + holding + closing) / 3)
