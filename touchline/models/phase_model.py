"""A three-phase attribution model trained as a surrogate for an external scorer.

The external scorer is a black box, but its archived responses provide training labels. Credit for each phase of a
journey is allocated to the sessions in proportion to the product of three *strengths* (exponentiated coefficients), for
the session's channel, role in the journey and age. This is a conditional logit, fitted to the archived phase scores
with cross-entropy loss. The overall share is the weighted mean of the phases that best reproduces the archived share.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.models.fitting import minimise
from touchline.models.scorer_imitation import fit_phase_weights, labelled_journeys
from touchline.operators.journeys import Journeys
from touchline.operators.responses import ALL_FIELDS, accepted_scores
from touchline.operators.scoring import (
    IS_CLOSER,
    IS_HOLDER,
    Scorer,
    as_attribution,
    score_journeys,
)
from touchline.operators.slices import count_of, max_of, min_of, sum_of
from touchline.plans.journey_files import TRAINING_SET, export_training_set
from touchline.session import input_bytes
from touchline.sources.folders import materialize, materialize_with_aggregates
from touchline.sources.inputs import read_inputs
from touchline.sources.schemas import (
    CONVERSIONS,
    PHASES,
    RESPONSES,
    SCORES,
    SESSIONS,
    TableSpec,
)
from touchline.sources.tables import Warehouse

PHASE_MODEL = TableSpec(
    "phase_model",
    {
        "phase": "string",
        "factor": "string",
        "level": "string",
        "strength": "double",
        "phase_weight": "double",
    },
)
HOLDOUT_CONDITION = "pmod(xxhash64(conv_id), 5) = 0"

_ROLE_CONDITIONS = {
    "first": "session_id = opening.session_id",
    "last": "session_id = ending.session_id",
    "holds": IS_HOLDER,
    "closes": IS_CLOSER,
    "view": "impression_interaction = 1",
    "no_holder": "holders = 0",
    "no_closer": "closers = 0",
}
FACTORS = {
    "channel": "channel_name",
    "role": "concat_ws(' ', "
    + ", ".join(
        f"if({condition}, '{role}', NULL)"
        for role, condition in _ROLE_CONDITIONS.items()
    )
    + ")",
    "age": "concat('under ', shiftleft(1, int(log2(1 + (ending.instant - instant) div 3600)) + 1) - 1, ' hours')",
}
# L2 penalty, in units of one journey's weight. Shrinks each strength towards 1 to stabilise rare levels.
_PENALTY = 0.25
_TOLERANCE = 0.02
_STORED_BYTES_PER_TASK = 4 * 2**20


def _with_factor_levels(journeys: Journeys) -> Journeys:
    boundary_aggregates = {
        "opening": min_of("struct(instant, session_id)"),
        "ending": max_of("struct(instant, session_id)"),
    }
    df = journeys.with_totals(
        **boundary_aggregates, holders=count_of(IS_HOLDER), closers=count_of(IS_CLOSER)
    ).rows
    return journeys.with_rows(
        df.withColumns(
            {factor: F.expr(level_sql) for factor, level_sql in FACTORS.items()}
        )
    )


def _build_choice_sets(labelled: Journeys) -> DataFrame:
    """Group sessions by journey, phase and factor levels, with their count and ``share`` of the archived score."""
    stack_args = ", ".join(
        f"'{phase}', greatest(archived_{phase}, 0)" for phase in PHASES
    )
    param_names = (
        F.concat_ws("/", "phase", F.lit(factor), factor).alias(factor)
        for factor in FACTORS
    )
    return (
        _with_factor_levels(labelled)
        .rows.where("opening != ending")
        .selectExpr(
            "conv_id", *FACTORS, f"stack({len(PHASES)}, {stack_args}) AS (phase, score)"
        )
        .groupBy("conv_id", "phase", *param_names)
        .agg(F.count("*").alias("sessions"), F.sum("score").alias("score"))
        .withColumn(
            "share",
            F.try_divide(
                "score", F.sum("score").over(Window.partitionBy("conv_id", "phase"))
            ),
        )
        .where("share IS NOT NULL")
    )


def train_phase_model(warehouse: Warehouse, labelled: Journeys) -> None:
    """Fit strengths and phase weights to ``labelled_journeys`` with phase scores, and save them as ``PHASE_MODEL``."""
    choice_sets, (sample_size,) = materialize_with_aggregates(
        _build_choice_sets(labelled), "greatest(sum(share), 1)"
    )
    # Every pass aggregates by journey, so repartition by journey once and persist to avoid repeated shuffles.
    partition_count = max(
        warehouse.spark.sparkContext.defaultParallelism,
        input_bytes(choice_sets) // _STORED_BYTES_PER_TASK,
    )
    choice_sets = (
        choice_sets.repartition(partition_count, "conv_id")
        .sortWithinPartitions("conv_id", "phase")
        .persist()
    )
    names_sql = f"explode(array({', '.join(FACTORS)})) AS name"

    def compute_derivatives(coefficients: DataFrame) -> DataFrame:
        df = reduce(
            lambda acc, factor: acc.join(
                coefficients.toDF(factor, f"{factor}_value"), factor
            ),
            FACTORS,
            choice_sets,
        )
        raw_score = F.col("sessions") * F.exp(
            sum(F.col(f"{factor}_value") for factor in FACTORS)
        )
        df = df.withColumn(
            "chance",
            raw_score / F.sum(raw_score).over(Window.partitionBy("conv_id", "phase")),
        )
        loss_sql = f"-share * log(chance) / {len(FACTORS)} AS loss"
        return df.selectExpr(
            names_sql,
            loss_sql,
            "chance - share AS slope",
            "chance * (1 - chance) AS bend",
        )

    try:
        initial_params = materialize(
            choice_sets.selectExpr(
                names_sql, "0D AS value", f"{_PENALTY}D AS penalty"
            ).distinct()
        )
        fitted = minimise(
            initial_params, compute_derivatives, _TOLERANCE * sample_size**0.5
        )
    finally:
        choice_sets.unpersist()
    fields = (
        F.split("name", "/", 3)[index].alias(name)
        for index, name in enumerate(("phase", "factor", "level"))
    )
    strengths = fitted.select(*fields, F.exp("value").alias("strength"))
    archived_scores = labelled.rows.selectExpr(
        *(f"archived_{phase} AS {phase}" for phase in PHASES), "archived AS ihc"
    )
    weights = fit_phase_weights(archived_scores).withColumnRenamed(
        "weight", "phase_weight"
    )
    warehouse[PHASE_MODEL].replace(strengths.join(weights, "phase"))


def load_phase_model(warehouse: Warehouse) -> Scorer:
    """Load the saved model as a ``Scorer``. Factor levels not seen in training default to strength 1."""
    if not warehouse[PHASE_MODEL].version:
        raise ValueError(
            f"{warehouse[PHASE_MODEL].path} holds no model; train one first."
        )
    model = warehouse[PHASE_MODEL].read()
    learned_weights = (
        model.where("phase_weight > 0")
        .select("phase", "phase_weight")
        .distinct()
        .collect()
    )
    weights = dict(learned_weights) or dict.fromkeys(PHASES, 1)
    overall_score_sql = " + ".join(
        f"{weight / sum(weights.values())}D * {phase}"
        for phase, weight in sorted(weights.items())
    )
    raw_score_exprs = {
        phase: " * ".join(
            f"coalesce({name}_strengths['{phase}'], 1)" for name in FACTORS
        )
        for phase in PHASES
    }

    def join_strengths(df: DataFrame, factor: str) -> DataFrame:
        strengths_by_phase = F.map_from_entries(
            F.collect_list(F.struct("phase", "strength"))
        ).alias(f"{factor}_strengths")
        levels = (
            model.where(F.col("factor") == factor)
            .groupBy(F.col("level").alias(factor))
            .agg(strengths_by_phase)
        )
        return df.join(levels, factor, "left")

    def score(journeys: Journeys) -> DataFrame:
        enriched = journeys.with_rows(
            reduce(join_strengths, FACTORS, _with_factor_levels(journeys).rows)
        )
        with_totals = enriched.with_totals(
            **{
                f"{phase}_total": sum_of(expr)
                for phase, expr in raw_score_exprs.items()
            }
        )
        shares = with_totals.rows.selectExpr(
            "*",
            *(
                f"{raw_score_exprs[phase]} / {phase}_total AS {phase}"
                for phase in PHASES
            ),
        )
        return shares.selectExpr(
            "*", "conv_id AS conversion_id", f"{overall_score_sql} AS ihc"
        ).select(*SCORES.columns)

    return score


def compute_misattribution_rate(scorer: Scorer, labelled: Journeys) -> float | None:
    """Return the fraction of archived credit that a scorer assigns to other sessions, or None if there are no journeys."""
    comparison = labelled.rows.join(
        as_attribution(scorer(labelled)), ["conv_id", "session_id"]
    )
    return comparison.agg(
        F.expr("sum(abs(ihc - archived)) / sum(archived) / 2")
    ).first()[0]


def attribution_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training set, train on 80% of the journeys with archived labels, and return the model.

    Every row also reports ``compute_misattribution_rate`` on the 20% holdout: ``model_error`` for the trained model and
    ``rule_error`` for the built-in scorer.
    """
    sessions, conversions, responses = read_inputs(
        spark, data_dir, SESSIONS, CONVERSIONS, RESPONSES
    )
    warehouse = Warehouse.scratch(spark)
    export_training_set(warehouse, sessions, conversions)
    exported = Journeys.from_records(warehouse[TRAINING_SET].read())
    labelled = labelled_journeys(exported, accepted_scores(responses, ALL_FIELDS))
    train, holdout = (
        labelled.with_rows(labelled.rows.where(condition))
        for condition in (f"NOT {HOLDOUT_CONDITION}", HOLDOUT_CONDITION)
    )
    train_phase_model(warehouse, train)
    scorers = {"model_error": load_phase_model(warehouse), "rule_error": score_journeys}
    errors = {
        name: F.lit(compute_misattribution_rate(scorer, holdout)).cast("double")
        for name, scorer in scorers.items()
    }
    return warehouse[PHASE_MODEL].read().withColumns(errors)
