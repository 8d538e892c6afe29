"""Channel cost and credit over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import to_epoch_day, is_valid_date, week_start
from touchline.functions.metrics import ratio_or_zero, sum_or_zero
from touchline.operators.reporting import (
    AMOUNT_COLUMNS,
    CHANNEL_DAY_KEY,
    archived_credit_entries,
    archived_ledger,
    daily_spend,
)
from touchline.sources.inputs import read_input, read_inputs, read_sources
from touchline.sources.schemas import CONVERSIONS, COSTS, RESPONSES, SESSIONS


def _aggregate_daily_amounts(ledger: DataFrame) -> DataFrame:
    totals = (sum_or_zero(column).alias(column) for column in AMOUNT_COLUMNS)
    return (
        ledger.where(is_valid_date("event_date")).groupBy(*CHANNEL_DAY_KEY).agg(*totals)
    )


def roll_up_kpis(ledger: DataFrame) -> DataFrame:
    """Roll up unrounded KPIs per channel by week, month and overall; a null channel marks the all-channel total."""
    periods = F.create_map(
        *(F.lit("week"), week_start("event_date")),
        *(F.lit("month"), F.substring("event_date", 1, 7)),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        _aggregate_daily_amounts(ledger)
        .select(
            F.explode(periods).alias("grain", "period"), "channel_name", *AMOUNT_COLUMNS
        )
        .groupingSets(
            [("grain", "period", "channel_name"), ("grain", "period")],
            "grain",
            "period",
            "channel_name",
        )
        .agg(*(F.sum(column).alias(column) for column in AMOUNT_COLUMNS))
        .withColumns(
            {
                "cpo": ratio_or_zero("cost", "ihc"),
                "roas": ratio_or_zero("ihc_revenue", "cost"),
            }
        )
    )


def channel_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report channel KPIs from archived credit, rolled up by week, month and overall."""
    return roll_up_kpis(
        archived_ledger(
            read_sources(spark, data_dir), read_input(spark, data_dir, RESPONSES)
        )
    )


def compute_trailing_week_kpis(ledger: DataFrame) -> DataFrame:
    """Compute rolling seven-day KPIs for every calendar day from each channel's first active day to its last."""
    window = Window.partitionBy("channel_name").orderBy("day")
    day_range = F.sequence("day", F.coalesce(F.lead("day").over(window) - 1, "day"))
    # Fill date gaps by exploding each active day into itself and the inactive days that follow it.
    gap_filled = (
        _aggregate_daily_amounts(ledger)
        .withColumn("day", to_epoch_day("event_date"))
        .withColumn("days", day_range)
        .select(
            "channel_name",
            *AMOUNT_COLUMNS,
            F.posexplode("days").alias("days_since_active", "day"),
        )
    )
    sums = (
        F.expr(f"sum(if(days_since_active = 0, {column}, 0))")
        .over(window.rowsBetween(-6, 0))
        .alias(alias)
        for column, alias in zip(
            AMOUNT_COLUMNS, ("cost_7d", "ihc_7d", "revenue_7d"), strict=True
        )
    )
    return gap_filled.select(
        "channel_name", F.expr("string(date_from_unix_date(day)) AS date"), *sums
    ).withColumns(
        {
            "cpo_7d": ratio_or_zero("cost_7d", "ihc_7d"),
            "roas_7d": ratio_or_zero("revenue_7d", "cost_7d"),
        }
    )


def rolling_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling seven-day KPIs from archived credit, with date gaps filled."""
    responses = read_input(spark, data_dir, RESPONSES)
    return compute_trailing_week_kpis(
        archived_ledger(read_sources(spark, data_dir), responses, all_sessions=True)
    )


def rank_channels_weekly(sessions: DataFrame, credit_entries: DataFrame) -> DataFrame:
    """Rank channels by weekly attributed revenue, adding revenue share and the previous week's rank and revenue."""
    weekly_revenue = (
        credit_entries.where("ihc_revenue IS NOT NULL")
        .join(sessions.where(is_valid_date("event_date")), "session_id")
        .groupBy(week_start("event_date").alias("week_start"), "channel_name")
        .agg(F.sum("ihc_revenue").alias("ihc_revenue"))
    )
    week_window = Window.partitionBy("week_start")
    lag_window = (
        Window.partitionBy("channel_name")
        .orderBy(to_epoch_day("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_revenue.withColumns(
        {
            "share": ratio_or_zero(
                "ihc_revenue", F.sum("ihc_revenue").over(week_window)
            ),
            "rank": F.row_number().over(
                week_window.orderBy(F.round("ihc_revenue", 6).desc(), "channel_name")
            ),
        }
    ).withColumns(
        {
            "previous_rank": F.max("rank").over(lag_window),
            "previous_revenue": F.max("ihc_revenue").over(lag_window),
        }
    )


def weekly_channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly channel rankings from archived credit."""
    sessions, conversions, responses = read_inputs(
        spark, data_dir, SESSIONS, CONVERSIONS, RESPONSES
    )
    return rank_channels_weekly(
        sessions, archived_credit_entries(responses, conversions)
    )


def _median(sorted_array: str) -> Column:
    size = f"array_size({sorted_array})"
    return F.expr(
        f"(get({sorted_array}, int(({size} - 1) div 2)) + get({sorted_array}, int({size} div 2))) / 2"
    )


def flag_spend_anomalies(
    spend: DataFrame,
    history_days: int = 28,
    min_history: int = 7,
    mad_threshold: float = 5.0,
) -> DataFrame:
    """Return the days in ``daily_spend`` output that are outliers relative to the channel's trailing median.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the median. Costs are rounded to
    whole cents, whose halves and quarters are exactly representable as doubles, so the comparison is exact.
    """
    history_window = (
        Window.partitionBy("channel_name")
        .orderBy("day")
        .rangeBetween(-history_days, -1)
    )
    return (
        spend.withColumn("cents", F.rint(F.col("cost") * 100))
        .withColumn("history", F.collect_list("cents").over(history_window))
        .withColumn("median", F.percentile("cents", 0.5).over(history_window))
        .where(F.array_size("history") >= min_history)
        .withColumn(
            "distances",
            F.expr("sort_array(transform(history, past -> abs(past - median)))"),
        )
        .withColumn("mad", _median("distances"))
        .where(
            (F.col("mad") > 0)
            & (F.expr("abs(cents - median)") > F.col("mad") * mad_threshold)
        )
        .selectExpr(
            "channel_name",
            "date",
            "cents / 100 AS cost",
            "median / 100 AS median_cost",
            "mad / 100 AS mad",
            "if(cents > median, 'high', 'low') AS direction",
        )
    )


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a channel's spend is an outlier relative to its previous four weeks."""
    return flag_spend_anomalies(
        daily_spend(*read_inputs(spark, data_dir, SESSIONS, COSTS))
    )
