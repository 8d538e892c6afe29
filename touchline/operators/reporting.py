"""Aggregation of attribution credit and costs into the channel report.

Reports are sums over a *ledger*: rows that carry session columns together with either a ``cost``, or an ``ihc`` and
its ``ihc_revenue``. Amounts that do not apply to a row are null. Unioning costs and credit this way produces any
report in a single aggregation, with no outer joins between separate totals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import to_epoch_day, is_valid_date
from touchline.functions.metrics import finite_or_null, round_half_even, rounded_sum
from touchline.operators.credit import build_credit_ledger
from touchline.operators.responses import accepted_scores
from touchline.operators.scoring import as_attribution
from touchline.operators.sieve import bloom_prefilter
from touchline.operators.slices import Slices
from touchline.operators.timeline import Timeline
from touchline.sources.folders import COMPRESSION_OPTIONS, materialize
from touchline.sources.inputs import Sources

AMOUNT_COLUMNS = ("cost", "ihc", "ihc_revenue")
CHANNEL_DAY_KEY = ("channel_name", "event_date")

# Decimal places per column in the published report.
DECIMAL_PLACES = {"cost": 2, "ihc": 3, "ihc_revenue": 3, "cpo": 3, "roas": 3}


def cost_entries(costs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the cost rows with null costs replaced by 0, followed by any ``extra_columns``."""
    return costs.selectExpr("session_id", "coalesce(cost, 0) AS cost", *extra_columns)


def credit_entries(
    source: DataFrame,
    conversions: DataFrame,
    decode: Callable[[DataFrame], DataFrame] = as_attribution,
) -> DataFrame:
    """Return each session's ``credits`` count, total credit and attributed revenue; unmatched orders add no revenue.

    A session of a shared user id has a credit for every later order, so pre-aggregating keeps it from being a hot key
    in joins. ``decode`` converts the source to attribution rows. It is passed separately so that detecting very long
    journeys only decodes the few sampled rows.
    """
    long_journeys = Slices.find("conv_id", ["session_id"], source, prepare=decode)
    with_revenue = long_journeys.join(
        decode(source), conversions.select("conv_id", "revenue"), "left"
    )
    totals = (
        "count(*) AS credits",
        "sum(coalesce(ihc, 0)) AS ihc",
        "sum(coalesce(ihc, 0) * revenue) AS ihc_revenue",
    )
    return with_revenue.groupBy("session_id").agg(*map(F.expr, totals))


def archived_credit_entries(responses: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the ``credit_entries`` for all accepted scores in an external scorer's responses."""
    return credit_entries(
        responses, conversions, lambda df: as_attribution(accepted_scores(df))
    )


def _build_ledger(
    sources: Sources, credited: DataFrame, how: str = "inner"
) -> DataFrame:
    entries = credited.unionByName(
        cost_entries(sources.costs), allowMissingColumns=True
    )
    return sources.sessions.join(entries, "session_id", how)


def scored_ledger(sources: Sources, credit: DataFrame) -> DataFrame:
    """Build a ledger from a credit table keyed by ``conv_id`` or ``conversion_id``, dropping unknown sessions."""
    # Separate joins preserve the credit's partitioning from its aggregation, and both reuse one shuffle of the sessions.
    credited = sources.sessions.join(
        credit_entries(credit, sources.conversions), "session_id"
    )
    billed = sources.sessions.join(cost_entries(sources.costs), "session_id")
    return credited.unionByName(billed, allowMissingColumns=True)


def archived_ledger(
    sources: Sources, responses: DataFrame, *, all_sessions: bool = False
) -> DataFrame:
    """Build a ledger from an external scorer's responses. ``all_sessions`` keeps sessions without cost or credit."""
    credited = archived_credit_entries(responses, sources.conversions)
    return _build_ledger(sources, credited, "left" if all_sessions else "inner")


def rule_ledger(
    sources: Sources,
    columns: Sequence[str] = CHANNEL_DAY_KEY,
    states: Sequence[str] = (),
) -> DataFrame:
    """Build the built-in rule's ledger with the given session columns, without expanding journeys into rows.

    The sources may hold several ``states`` at once, each a boolean column marking the rows that belong to it. The
    entries then carry these flags too, and all states share one join with the costs and one buyer session prefilter.
    """
    billed = sources.sessions.alias("visit").join(
        cost_entries(sources.costs, *states).alias("bill"), "session_id"
    )
    flags = (F.expr(f"visit.{state} AND bill.{state} AS {state}") for state in states)
    spend = billed.select(*columns, "cost", *flags)
    if not states:
        timeline = Timeline.of_journeys(sources.sessions, sources.conversions)
        return spend.unionByName(
            build_credit_ledger(timeline, columns), allowMissingColumns=True
        )

    # Drop joined rows whose session and cost have no state in common.
    ledger = spend.where(" OR ".join(states))
    orders = materialize(sources.conversions, COMPRESSION_OPTIONS)
    prefiltered = materialize(
        bloom_prefilter(sources.sessions, orders, "user_id"), COMPRESSION_OPTIONS
    )
    for state in states:
        timeline = Timeline.of_journeys(
            sources.sessions, orders.where(state), sifted=prefiltered.where(state)
        )
        credited = build_credit_ledger(timeline, columns).withColumn(state, F.lit(True))
        ledger = ledger.unionByName(credited, allowMissingColumns=True)
    return ledger


def daily_spend(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the unrounded ``cost`` per channel and valid ``date`` with cost rows, plus the epoch ``day``."""
    billed = sessions.where(is_valid_date("event_date")).join(
        cost_entries(costs), "session_id"
    )
    daily = billed.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        F.sum("cost").alias("cost")
    )
    return daily.withColumn("day", to_epoch_day("date"))


def aggregate_ledger(ledger: DataFrame) -> DataFrame:
    """Return rounded totals per channel and session date. An amount without entries is null."""
    totals = (
        rounded_sum(amount, DECIMAL_PLACES[amount]).alias(amount)
        for amount in AMOUNT_COLUMNS
    )
    return ledger.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        *totals
    )


def channel_report(ledger: DataFrame) -> DataFrame:
    """Build the stored report. Missing credit and revenue default to 0; cost stays null on days without cost rows."""
    return aggregate_ledger(ledger).withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in ("ihc", "ihc_revenue")}
    )


def with_kpis(report: DataFrame) -> DataFrame:
    """Add cost per order (``cpo``) and return on ad spend (``roas``), and replace non-finite amounts with null.

    The ratios use the rounded amounts, so that readers can recompute them, and are 0 where undefined.
    """
    ratios = {
        "cpo": F.try_divide("cost", "ihc"),
        "roas": F.try_divide("ihc_revenue", "cost"),
    }
    kpis = {
        name: F.coalesce(
            round_half_even(finite_or_null(ratios[name]), DECIMAL_PLACES[name]),
            F.lit(0.0),
        )
        for name in ratios
    }
    return report.withColumns(kpis).withColumns(
        {amount: finite_or_null(F.col(amount)) for amount in AMOUNT_COLUMNS}
    )
