"""A media mix model that regresses daily sales on daily spend, without using journeys.

Daily revenue is a baseline (weekday levels and a trend) plus each channel's return times its spend after geometric
adstock and saturation (Jin et al., "Bayesian Methods for Media Mix Modeling with Carryover and Shape Effects", 2017).
All terms are non-negative. Each has a log-normal prior that attributes a quarter of revenue to paid media in proportion
to spend, so estimates for weakly identified channels stay near the prior. Treat the result as a cross-check, and trust
it only when ``holdout_error`` is clearly below ``baseline_error``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import to_epoch_day, is_valid_date
from touchline.functions.metrics import finite_or_null, sum_or_zero
from touchline.models.fitting import minimise
from touchline.operators.reporting import daily_spend
from touchline.sources.folders import materialize, materialize_with_aggregates
from touchline.sources.inputs import read_sources

ADSTOCK_DECAY_RATES = (0.0, 0.3, 0.5, 0.7, 0.85)
# The spend at which a channel reaches half its maximum effect, as a multiple of its mean daily spend.
HALF_SATURATIONS = (0.5, 1.0, 2.0, 4.0)
PRIOR_MEDIA_SHARE = 0.25
HOLDOUT_SHARE = 0.2

# Truncate adstock once it decays to this fraction of the first day's effect.
_ADSTOCK_CUTOFF = 0.001
# Minimum noise standard deviation as a fraction of mean daily revenue, however well a curve fits.
_NOISE_FLOOR = 0.01
_DAY_COLUMNS = ["day", "revenue", "known"]
_CURVE_COLUMNS = ["channel_name", "carry_over", "half_saturation"]


def _build_calendar(spend: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return each day with spend or sales, with its revenue, training flag (``known``) and weekday mean (``usual``)."""
    sales = conversions.where(is_valid_date("conv_date")).select(
        to_epoch_day("conv_date").alias("day"),
        finite_or_null(F.col("revenue")).alias("revenue"),
    )
    days = sales.unionByName(spend.select("day"), allowMissingColumns=True).groupBy(
        "day"
    )
    days = materialize(days.agg(sum_or_zero("revenue").alias("revenue")))
    (training_cutoff,) = days.agg(F.percentile("day", 1 - HOLDOUT_SHARE)).first()
    is_training = F.col("day") <= training_cutoff
    weekday_window = Window.partitionBy(F.pmod("day", 7))
    return days.select(
        "*",
        is_training.alias("known"),
        F.count_if(is_training).over(weekday_window).alias("alike"),
        F.avg(F.when(is_training, F.col("revenue")))
        .over(weekday_window)
        .alias("usual"),
    )


def _channel_responses(
    spend: DataFrame, channels: DataFrame, days: DataFrame, day_count: int
) -> DataFrame:
    """Compute each channel's ``response`` (0 to 1) for every candidate curve and day with positive adstock."""
    max_lag_sql = f"if(carry_over = 0, 0, int(log(carry_over, {_ADSTOCK_CUTOFF})))"
    return (
        spend.withColumn("carry_over", F.explode(F.lit(list(ADSTOCK_DECAY_RATES))))
        .withColumn("lag", F.expr(f"explode(sequence(0, {max_lag_sql}))"))
        .groupBy("channel_name", "carry_over", F.expr("day + lag AS day"))
        .agg(F.expr("sum(cost * (1 - carry_over) * pow(carry_over, lag)) AS stock"))
        .where("stock > 0")
        .join(days, "day")
        .join(channels, "channel_name")
        .withColumn("half_saturation", F.explode(F.lit(list(HALF_SATURATIONS))))
        .withColumn(
            "response",
            F.expr(f"stock / (stock + half_saturation * paid / {day_count})"),
        )
    )


def _select_best_curves(responses: DataFrame) -> DataFrame:
    """Select the curve for each channel that best explains the training days' residuals from their weekday means."""
    sum_of_squares_sql = (
        "sum(response * response) - pow(sum(response), 2) / max(alike) AS spread"
    )
    return (
        responses.where("known")
        .groupBy(*_CURVE_COLUMNS, F.pmod("day", 7))
        .agg(
            F.expr("sum(response * (revenue - usual)) AS pull"),
            F.expr(sum_of_squares_sql),
        )
        .groupBy(*_CURVE_COLUMNS)
        .agg(
            F.expr(
                "float(sum(pull) * abs(sum(pull)) / (sum(spread) + 1e-6)) AS explained"
            )
        )
        .groupBy("channel_name")
        .agg(F.max(F.struct("explained", *_CURVE_COLUMNS[1:])).alias("best"))
        .select("channel_name", "best.*")
    )


def _baseline_terms(
    days: DataFrame, first_day: int, last_day: int, baseline_revenue: float
) -> DataFrame:
    """Build the daily ``prior`` for non-media revenue: a level per weekday, and two ramps that model a linear trend."""
    ramp_sql = f"0.2D * (day - {first_day - 1}) / {last_day - first_day + 2}"
    shares_sql = f"stack(3, string(pmod(day, 7)), 0.8D, 'rising', {ramp_sql}, 'falling', 0.2D - {ramp_sql}) AS (name, share)"
    return days.selectExpr("*", shares_sql).selectExpr(
        *_DAY_COLUMNS, "name", f"{baseline_revenue}D * share AS prior"
    )


def _media_terms(responses: DataFrame, prior_roas: float) -> DataFrame:
    """Build each channel's daily ``prior`` revenue: total spend times a common ROAS, allocated to days by response."""
    prior_sql = f"{prior_roas}D * paid * response / sum(response) OVER (PARTITION BY channel_name) AS prior"
    return responses.selectExpr(
        *_DAY_COLUMNS, "'+' || channel_name AS name", "channel_name", prior_sql
    )


def _contributions(terms: DataFrame, log_multipliers: DataFrame) -> DataFrame:
    contributions = terms.join(log_multipliers, "name").withColumn(
        "part", F.expr("prior * exp(value)")
    )
    return contributions.withColumn(
        "fitted", F.sum("part").over(Window.partitionBy("day"))
    )


def _fit_terms(terms: DataFrame, variance: float) -> DataFrame:
    """Fit MAP multipliers for the priors on the training days, and return each term's daily contribution (``part``)."""

    def compute_derivatives(log_multipliers: DataFrame) -> DataFrame:
        return _contributions(terms.where("known"), log_multipliers).selectExpr(
            "name",
            f"pow(fitted - revenue, 2) * part / fitted / {2 * variance}D AS loss",
            f"(fitted - revenue) * part / {variance}D AS slope",
            f"part * part / {variance}D AS bend",
        )

    initial_params = materialize(
        terms.selectExpr("name", "0D AS value", "0.5D AS penalty").distinct()
    )
    return _contributions(
        terms, minimise(initial_params, compute_derivatives, tolerance=0.02)
    )


def fit_media_mix(spend: DataFrame, conversions: DataFrame) -> DataFrame:
    """Estimate each billed channel's incremental revenue and ROAS from ``daily_spend`` and booked sales.

    A channel's incremental revenue is its share of the fitted revenue applied to booked revenue, so the channel total
    never exceeds booked revenue. Rebates are included in ``cost`` and reduce adstock. The last 20% of days are held out
    from both curve selection and fitting; ``holdout_error`` is the model's mean absolute error on those days, and
    ``baseline_error`` is the same metric for the weekday means.
    """
    spend = materialize(
        spend.where(finite_or_null(F.col("cost")).isNotNull()).select(
            "channel_name", "day", "cost"
        )
    )
    totals = spend.groupBy("channel_name").agg(
        F.expr("sum(cost) AS cost"), F.expr("sum(greatest(cost, 0)) AS paid")
    )
    channels, (gross_spend,) = materialize_with_aggregates(totals, "sum(paid)")
    days, (
        day_count,
        first_day,
        last_day,
        booked_revenue,
        mean_revenue,
        variance,
        training_day_count,
        baseline_error,
    ) = materialize_with_aggregates(
        _build_calendar(spend, conversions),
        *(
            "count(*)",
            "coalesce(min(day), 0)",
            "coalesce(max(day), 0)",
            "greatest(sum(revenue), 0)",
        ),
        "greatest(avg(if(known, revenue, NULL)), 1e-6)",
        "coalesce(avg(if(known, pow(revenue - usual, 2), NULL)), 0)",
        "greatest(count_if(known), 1)",
        "avg(if(known, NULL, abs(revenue - usual)))",
    )
    responses = _channel_responses(spend, channels, days, day_count)
    curves, (explained_sum_of_squares,) = materialize_with_aggregates(
        _select_best_curves(responses), "greatest(max(explained), 0)"
    )

    baseline = _baseline_terms(
        days, first_day, last_day, (1 - PRIOR_MEDIA_SHARE) * mean_revenue
    )
    media = _media_terms(
        responses.join(curves, _CURVE_COLUMNS),
        PRIOR_MEDIA_SHARE * mean_revenue * day_count / (gross_spend or 1),
    )
    noise_variance = max(
        variance - explained_sum_of_squares / training_day_count,
        (_NOISE_FLOOR * mean_revenue) ** 2,
    )
    contributions, (fitted_revenue, holdout_error) = materialize_with_aggregates(
        _fit_terms(
            materialize(
                baseline.unionByName(media, allowMissingColumns=True).where("prior > 0")
            ),
            noise_variance,
        ),
        "sum(part)",
        "avg(if(name = 'rising' AND NOT known, abs(fitted - revenue), NULL))",
    )
    channel_revenue = contributions.groupBy("channel_name").agg(
        (F.sum("part") * (booked_revenue / (fitted_revenue or 1))).alias("earned")
    )
    return channels.join(
        curves.join(channel_revenue, "channel_name"), "channel_name", "left"
    ).select(
        "channel_name",
        "cost",
        F.expr("coalesce(earned, 0) AS incremental_revenue"),
        F.expr("if(cost > 0, incremental_revenue / cost, NULL) AS roas"),
        *_CURVE_COLUMNS[1:],
        F.lit(holdout_error).cast("double").alias("holdout_error"),
        F.lit(baseline_error).cast("double").alias("baseline_error"),
    )


def media_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue per channel from daily spend and sales, as a cross-check on journey attribution."""
    sessions, conversions, costs = read_sources(spark, data_dir)
    return fit_media_mix(daily_spend(sessions, costs), conversions)
