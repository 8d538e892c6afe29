"""The built-in attribution rule.

Each order's credit of 1 is allocated in three phases:

* ``initializer`` goes to the first session of the journey.
* ``holder`` is split equally among the sessions with ``holder_engagement`` 1, or among all if there are none.
* ``closer`` goes to the last session with ``closer_engagement`` 1, or to the last session if there are none.

A session's overall score, ``ihc``, is the weighted mean of the three and is used as its credit in the report.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.journeys import Journeys, recent_sessions
from touchline.operators.slices import Measure, count_of, max_of, min_of
from touchline.sources.schemas import PHASES, SCORES

Scorer = Callable[[Journeys], DataFrame]
"""A function that scores journeys, returning at least ``conversion_id``, ``session_id`` and ``ihc``."""

IS_HOLDER = "holder_engagement = 1"
IS_CLOSER = "closer_engagement = 1"


@dataclass(frozen=True)
class PhaseWeights:
    """Relative weight of each phase in the overall score. Weights need not sum to 1."""

    initializer: float = 1.0
    holder: float = 1.0
    closer: float = 1.0

    def __post_init__(self):
        if not (min(astuple(self)) >= 0 and 0 < sum(astuple(self)) < float("inf")):
            raise ValueError(
                f"Weights must be finite, not negative and not all zero, got {self}."
            )


EQUAL_PHASE_WEIGHTS = PhaseWeights()


def with_scores(
    journeys: Journeys,
    weights: PhaseWeights = EQUAL_PHASE_WEIGHTS,
    **extra_totals: Measure,
) -> Journeys:
    """Add the three phase scores and ``ihc``, each summing to 1 per journey, and any ``extra_totals`` in one pass."""
    totals = {
        "length": count_of(),
        "holders": count_of(IS_HOLDER),
        "opening": min_of("struct(instant, session_id)"),
        "closing": max_of(f"struct({IS_CLOSER} AS engaged, instant, session_id)"),
    }
    scored_df = journeys.with_totals(**totals, **extra_totals).rows.selectExpr(
        "*",
        "double(session_id = opening.session_id) AS initializer",
        f"if(holders = 0, 1 / length, int({IS_HOLDER}) / holders) AS holder",
        "double(session_id = closing.session_id) AS closer",
    )
    weighted_sum = sum(F.col(phase) * getattr(weights, phase) for phase in PHASES)
    return journeys.with_rows(
        scored_df.drop(*totals).withColumn("ihc", weighted_sum / sum(astuple(weights)))
    )


def score_journeys(
    journeys: Journeys, weights: PhaseWeights = EQUAL_PHASE_WEIGHTS
) -> DataFrame:
    """Return one row of scores per order and session in its journey. This is the built-in ``Scorer``."""
    return (
        with_scores(journeys, weights)
        .rows.withColumnRenamed("conv_id", "conversion_id")
        .select(*SCORES.columns)
    )


def with_lookback(scorer: Scorer, days: int, as_of: datetime) -> Scorer:
    """Wrap ``scorer`` to score only sessions since ``days`` before ``as_of``; ``days=0`` disables the filter."""
    return lambda journeys: scorer(
        journeys.with_rows(recent_sessions(journeys.rows, days, as_of))
    )


def as_attribution(scores: DataFrame) -> DataFrame:
    """Project scores keyed by ``conv_id`` or ``conversion_id`` to the attribution table schema."""
    id_col = "conv_id" if "conv_id" in scores.columns else "conversion_id"
    return scores.selectExpr(f"{id_col} AS conv_id", "session_id", "double(ihc) AS ihc")
