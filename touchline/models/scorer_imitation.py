"""Models fitted to an external scorer's archived responses, used to score journeys without calling it."""

from datetime import date
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import SECONDS_PER_DAY
from touchline.models.fitting import nonnegative_least_squares
from touchline.operators.journeys import Journeys
from touchline.operators.responses import (
    ARCHIVE_COVERAGE,
    TOTAL_TOLERANCE,
    accepted_scores,
    with_archived_scores,
)
from touchline.operators.scoring import IS_CLOSER, IS_HOLDER, Scorer, as_attribution
from touchline.operators.slices import count_of, sum_of
from touchline.sources.folders import COMPRESSION_OPTIONS, materialize
from touchline.sources.inputs import read_input, read_inputs
from touchline.sources.schemas import (
    CONVERSIONS,
    PHASES,
    RESPONSES,
    SESSIONS,
    TableSpec,
)
from touchline.sources.tables import Warehouse

SURROGATE_MODEL = TableSpec("surrogate_model", {"rule": "string", "weight": "double"})

_IS_CLICK = "impression_interaction != 1"
_RECENCY = f"{SECONDS_PER_DAY} / ({SECONDS_PER_DAY} + ordered_at - instant)"
# The surrogate is a mixture of simple rules. Each splits a journey's credit in proportion to one of these expressions.
SURROGATE_RULES = {
    "equal": "1",
    "first": "int(position = 1)",
    "second": "int(position = 2)",
    "early": "1 / position",
    "last": "int(from_end = 0)",
    "late": "1 / (1 + from_end)",
    "recent": _RECENCY,
    "clicks": f"int({_IS_CLICK})",
    "holders": f"int({IS_HOLDER})",
    "recent_holders": f"int({IS_HOLDER}) * {_RECENCY}",
    "closers": f"int({IS_CLOSER})",
    "late_closers": f"int({IS_CLOSER}) / (1 + from_end)",
    "recent_closers": f"int({IS_CLOSER}) * {_RECENCY}",
    "same_second": "int(instant = ordered_at)",
    "first_without_holders": "int(position = 1 AND holders = 0)",
    "last_without_holders": "int(from_end = 0 AND holders = 0)",
    "last_without_closers": "int(from_end = 0 AND closers = 0)",
    "last_if_closer": f"int(from_end = 0 AND {IS_CLOSER})",
}
_UNUSED_COLUMNS = (*SESSIONS.clock, "channel_name", "conv_time", "revenue")
_RIDGE_PENALTY = 1e-6
_WEIGHT_DECIMAL_PLACES = 6


def _gram_matrix(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, int]:
    """Return the Gram matrix of the columns and the row count, the sufficient statistics for a least-squares fit."""
    indices = list(zip(*np.triu_indices(len(columns)), strict=True))
    count, *sums = df.selectExpr(
        "count(*)", *(f"sum(({columns[i]}) * ({columns[j]}))" for i, j in indices)
    ).first()
    matrix = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(indices, sums, strict=True):
        matrix[i, j] = matrix[j, i] = total or 0.0
    return matrix, count


def _minimize_on_simplex(matrix: np.ndarray) -> np.ndarray:
    """Find the non-negative weights that sum to 1 and minimise w'Mw by solving on every face of the simplex."""
    candidates = []
    for size in range(1, len(matrix) + 1):
        for face in map(list, combinations(range(len(matrix)), size)):
            system = np.pad(matrix[np.ix_(face, face)], (0, 1), constant_values=1.0)
            system[-1, -1] = 0.0
            weights = np.zeros(len(matrix))
            weights[face] = np.linalg.lstsq(system, np.eye(size + 1)[-1])[0][:size]
            if weights.min() >= 0 and weights.any():
                candidates.append(weights / weights.sum())
    return min(candidates, key=lambda weights: weights @ matrix @ weights)


def fit_phase_weights(scores: DataFrame) -> DataFrame:
    """Fit the ``PhaseWeights`` that best reproduce ``ihc`` from the phase scores, and report the RMSE.

    Because the weights sum to 1, a score's residual is the weighted sum of each phase's difference from ``ihc``.
    """
    matrix, num_examples = _gram_matrix(
        scores.dropna(subset=[*PHASES, "ihc"]), [f"{phase} - ihc" for phase in PHASES]
    )
    matrix /= max(num_examples, 1)
    weights = _minimize_on_simplex(matrix)
    rmse = float(np.sqrt(max(weights @ matrix @ weights, 0)))
    fit = pa.table(
        {
            "phase": PHASES,
            "weight": weights,
            "examples": [num_examples] * 3,
            "rmse": [rmse] * 3,
        }
    )
    return scores.sparkSession.createDataFrame(fit).where("examples > 0")


def phase_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the external scorer's three phase weights from its archived responses."""
    return fit_phase_weights(
        accepted_scores(read_input(spark, data_dir, RESPONSES), (*PHASES, "ihc"))
    )


def _with_rule_shares(journeys: Journeys) -> Journeys:
    """Add each session's credit share under every rule as ``by_<rule>``; 0 if no session in the journey matches."""
    counted = journeys.numbered().with_totals(
        length=count_of(), holders=count_of(IS_HOLDER), closers=count_of(IS_CLOSER)
    )
    indexed = counted.with_rows(
        counted.rows.withColumn("from_end", F.expr("length - position"))
    )
    summed = indexed.with_totals(
        **{f"total_{rule}": sum_of(expr) for rule, expr in SURROGATE_RULES.items()}
    )
    shares = (
        f"coalesce(try_divide({expr}, total_{rule}), 0) AS by_{rule}"
        for rule, expr in SURROGATE_RULES.items()
    )
    return summed.with_rows(summed.rows.selectExpr("*", *shares))


def labelled_journeys(journeys: Journeys, scores: DataFrame) -> Journeys:
    """Join journeys to their archived scores, keeping those whose scores are complete and sum to 1."""
    scored = with_archived_scores(journeys, scores).with_totals(**ARCHIVE_COVERAGE)
    is_labelled = f"unscored = 0 AND abs(archived_total - 1) <= {TOTAL_TOLERANCE}"
    return scored.with_rows(materialize(scored.rows.where(is_labelled)))


def train_surrogate(
    warehouse: Warehouse, journeys: Journeys, scores: DataFrame
) -> None:
    """Fit the rule weights to the ``labelled_journeys`` and save them to the warehouse."""
    labelled = labelled_journeys(journeys, scores)
    feature_columns = [f"by_{rule}" for rule in SURROGATE_RULES]
    matrix, num_examples = _gram_matrix(
        _with_rule_shares(labelled).rows, [*feature_columns, "archived"]
    )
    ridge = _RIDGE_PENALTY * max(num_examples, 1) * np.eye(len(SURROGATE_RULES))
    weights = nonnegative_least_squares(matrix[:-1, :-1] + ridge, matrix[:-1, -1])
    model = pa.table(
        {"rule": list(SURROGATE_RULES), "weight": weights.round(_WEIGHT_DECIMAL_PLACES)}
    )
    warehouse[SURROGATE_MODEL].replace(warehouse.spark.createDataFrame(model))


def load_surrogate(warehouse: Warehouse) -> Scorer:
    """Load the saved surrogate as a ``Scorer``. Credit is split equally if all of a journey's predictions are 0."""
    weights = dict(warehouse[SURROGATE_MODEL].read().collect())
    if weights.keys() != SURROGATE_RULES.keys():
        raise ValueError(
            f"{warehouse[SURROGATE_MODEL].path} holds no model for the present rules; train one first."
        )
    estimate = " + ".join(
        f"{weight}D * by_{rule}" for rule, weight in sorted(weights.items())
    )
    total = " + ".join(
        f"if(total_{rule} > 0, {weight}D, 0)"
        for rule, weight in sorted(weights.items())
    )
    share = f"coalesce(try_divide({estimate}, {total}), 1 / length)"

    def score(journeys: Journeys) -> DataFrame:
        return _with_rule_shares(journeys).rows.selectExpr(
            "conv_id AS conversion_id", "session_id", f"{share} AS ihc"
        )

    return score


def surrogate_scorer(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 7)
) -> DataFrame:
    """Train and save a surrogate on orders before ``cutoff``, then score the journeys of orders on or after it."""
    sessions, conversions, responses = read_inputs(
        spark, data_dir, SESSIONS, CONVERSIONS, RESPONSES
    )
    journeys = Journeys.build(sessions, conversions)
    journeys = journeys.with_rows(
        materialize(journeys.rows.drop(*_UNUSED_COLUMNS), COMPRESSION_OPTIONS)
    )
    is_training = F.col("conv_date") < cutoff.isoformat()
    warehouse = Warehouse.scratch(spark)
    train_surrogate(
        warehouse,
        journeys.with_rows(journeys.rows.where(is_training)),
        accepted_scores(responses),
    )
    return as_attribution(
        load_surrogate(warehouse)(journeys.with_rows(journeys.rows.where(~is_training)))
    )
