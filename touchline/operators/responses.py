"""Parse responses from an external scorer.

A valid response is ``{"statusCode": 200, "value": [...], "partialFailureErrors": [...]}``, where status 206 means that
some journeys were rejected. Malformed responses are tolerated and never affect the parsing of other responses.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.journeys import Journeys
from touchline.operators.slices import count_of, sum_of
from touchline.sources.folders import materialize
from touchline.sources.schemas import PHASES, SCORES

# Scorer status codes for partial and full success.
PARTIAL_STATUS = 206
ACCEPTED_STATUSES = (200, PARTIAL_STATUS)

CREDIT_FIELDS = ("conversion_id", "session_id", "ihc")
ALL_FIELDS = tuple(SCORES.columns)

# Per-journey archive coverage measures, and the tolerance for checking that a journey's scores sum to 1.
ARCHIVE_COVERAGE = {
    "unscored": count_of("archived IS NULL"),
    "archived_total": sum_of("archived"),
}
TOTAL_TOLERANCE = 0.001

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_RESCALE_SALT_BUCKETS = 4096
# A sum this close to 1 differs from it only by floating-point rounding error.
_SUM_EPSILON = 1e-13


def parse_responses(
    responses: DataFrame, fields: Sequence[str] = (), integer_status: bool = False
) -> DataFrame:
    """Parse the JSON in the ``response`` column.

    Adds ``is_object`` (whether the text is a single valid JSON object), ``status_code``, ``errors`` (the number of
    partial failures) and ``outcome``: no_response, unreadable, accepted or rejected. Parsing scores dominates the cost,
    so the ``scores`` array is added only if ``fields`` is non-empty. The status may be any whole number, such as
    200.0, unless ``integer_status`` is set, which requires an integer literal.
    """
    status_types = "BIGINT" if integer_status else "BIGINT|DECIMAL|DOUBLE"
    status_sql = f"if(schema_of_variant(body.statusCode) RLIKE '^({status_types})', try_cast(body.statusCode AS DOUBLE), NULL)"
    body_fields = [
        "statusCode: variant",
        "partialFailureErrors: array<string>",
        f"{_SENTINEL}: boolean",
    ]
    columns = [
        "body IS NOT NULL AS is_object",
        f"try_cast(if({status_sql} % 1 = 0, {status_sql}, NULL) AS INT) AS status_code",
        "coalesce(array_size(body.partialFailureErrors), 0) AS errors",
    ]
    if fields:
        scores_schema = f"array<struct<{', '.join(f'{name}: {SCORES.columns[name]}' for name in fields)}>>"
        # from_json drops the whole array if any element is not an object; the variant parser keeps the valid ones.
        fallback_sql = (
            f"try_variant_get(try_parse_json(response), '$.value', '{scores_schema}')"
        )
        body_fields.append(f"value: {scores_schema}")
        columns.append(
            f"if(body IS NULL, NULL, coalesce(body.value, {fallback_sql})) AS scores"
        )

    # from_json returns partial results on error and ignores trailing text. The sentinel parses as the second of two
    # elements only if the response is exactly one valid JSON value. Its name is random, so a response cannot spoof it.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), "response", F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"{_SENTINEL} array<struct<{', '.join(body_fields)}>>", _STRICT_JSON
    )[_SENTINEL]
    parsed_df = (
        responses.withColumn("parsed", parsed)
        .selectExpr(
            "*",
            f"if(array_size(parsed) = 2 AND get(parsed, 1).{_SENTINEL}, get(parsed, 0), NULL) AS body",
        )
        .selectExpr(*responses.columns, *columns)
    )
    outcome = (
        F.when(F.isnull("response"), "no_response")
        .when(F.isnull("status_code"), "unreadable")
        .when(F.col("status_code").isin(*ACCEPTED_STATUSES), "accepted")
        .otherwise("rejected")
    )
    return parsed_df.withColumn("outcome", outcome)


def accepted_scores(
    responses: DataFrame, fields: Sequence[str] = CREDIT_FIELDS
) -> DataFrame:
    """Explode accepted responses into one row per score with its ``batch_id``, keeping duplicates and unknown ids."""
    return parse_responses(responses, fields).selectExpr(
        "batch_id", "inline(if(outcome = 'accepted', scores, NULL))"
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the ``batch_id``, ``reason`` and ``status_code`` of each response that was not accepted."""
    failure_sql = "array(struct(outcome AS reason, status_code))"
    return parse_responses(responses).selectExpr(
        "batch_id", f"inline(if(outcome = 'accepted', NULL, {failure_sql}))"
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate scores by ``conv_id`` and ``session_id``, keeping the highest ``batch_id``, then the highest score.

    Rows with a null id or ``ihc`` are dropped, and ``times_scored`` counts the remaining rows per key. Also supports
    streaming DataFrames.
    """
    valid_df = scores.dropna(subset=list(CREDIT_FIELDS))
    phases = [name for name in PHASES if name in scores.columns]
    latest_df = valid_df.groupBy(
        F.col("conversion_id").alias("conv_id"), "session_id"
    ).agg(
        F.max(F.struct("batch_id", "ihc", *phases)).alias("newest"),
        F.count("*").alias("times_scored"),
    )
    return latest_df.select("conv_id", "session_id", "newest.*", "times_scored")


def with_archived_scores(journeys: Journeys, scores: DataFrame) -> Journeys:
    """Left join each journey row's latest score as ``archived``, and any parsed phase as ``archived_<phase>``."""
    phase_exprs = (
        f"{name} AS archived_{name}" for name in PHASES if name in scores.columns
    )
    archived_df = latest_scores(scores).selectExpr(
        "conv_id", "session_id", "ihc AS archived", *phase_exprs
    )
    return journeys.with_rows(
        journeys.rows.join(archived_df, ["conv_id", "session_id"], "left")
    )


def rescale_scores(scores: DataFrame) -> DataFrame:
    """Normalize each phase and ``ihc`` to sum to 1 per conversion, correcting journeys scored across several batches.

    A total of 0 yields null, and scores with a null ``conversion_id`` are dropped. To avoid skew from journeys that
    span many batches, totals are joined back on the conversion and a salt derived from ``batch_id``. Only totals other
    than 1 are joined, so the scores are not shuffled as long as those totals are small enough to broadcast.
    """
    score_cols = (*PHASES, "ihc")
    salted_df = scores.dropna(subset=["conversion_id"]).withColumn(
        "salt", F.pmod(F.xxhash64("batch_id"), _RESCALE_SALT_BUCKETS)
    )
    conversion_window = Window.partitionBy("conversion_id")
    totals_df = salted_df.groupBy("conversion_id", "salt").agg(
        *(
            F.sum(F.sum(name)).over(conversion_window).alias(f"total_{name}")
            for name in score_cols
        )
    )
    divisors_df = materialize(
        totals_df.where(
            " OR ".join(
                f"abs(total_{name} - 1) > {_SUM_EPSILON}" for name in score_cols
            )
        )
    )
    rescaled_cols = (
        F.try_divide(name, F.coalesce(f"total_{name}", F.lit(1.0))).alias(name)
        for name in score_cols
    )
    joined_df = salted_df.join(divisors_df, ["conversion_id", "salt"], "left")
    return joined_df.select("batch_id", "conversion_id", "session_id", *rescaled_cols)
