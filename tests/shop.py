"""A synthetic shop dataset small enough to verify attribution results by hand."""

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from tests.support import make_dataframe
from touchline.sources.inputs import Sources
from touchline.sources.schemas import CONVERSIONS, COSTS, SCORES, SESSIONS

TABLES = {
    SESSIONS: [
        ("s1", "u1", "2023-09-01", "22:00:00", "Search", 0, 0, 0),
        ("s2", "u1", "2023-09-02", "09:00:00", "Email", 1, 0, 0),
        ("s3", "u1", "2023-09-02", "10:00:00", "Direct", 1, 1, 0),
        ("s4", "u1", "2023-09-03", "08:00:00", "Search", 1, 1, 0),
        ("s5", "u1", "2023-09-04", "08:00:00", "Video", 0, 0, 1),
        ("s6", "u2", "2023-09-01", "12:00:00", "Search", 0, 0, 0),
        ("s7", "u2", "2023-09-01", "25:00:00", "Search", 1, 0, 0),
    ],
    CONVERSIONS: [
        ("c1", "u1", "2023-09-02", "10:00:00", 90.0),
        ("c2", "u1", "2023-09-03", "09:30:00", 180.0),
        ("c3", "u2", "2023-09-01", "12:30:00", 40.0),
        ("c4", "u4", "2023-09-02", "11:00:00", 25.0),
    ],
    COSTS: [
        ("s1", 2.0),
        ("s2", None),
        ("s4", 4.0),
        ("s5", 1.5),
        ("s6", 3.0),
        ("s7", 5.0),
        ("s9", 7.0),
    ],
}
EXPECTED_CREDIT = [
    ("c1", "s1", 1 / 3),
    ("c1", "s2", 1 / 6),
    ("c1", "s3", 1 / 2),
    ("c2", "s1", 1 / 3),
    ("c2", "s2", 1 / 9),
    ("c2", "s3", 1 / 9),
    ("c2", "s4", 4 / 9),
    ("c3", "s6", 1.0),
]
# Cost per order is 5.999 and 9.009 rather than 6 and 9 because credit is rounded before dividing.
EXPECTED_KPIS = [
    ("Direct", "2023-09-02", None, 0.611, 65.0, 0.0, 0.0),
    ("Email", "2023-09-02", 0.0, 0.278, 35.0, 0.0, 0.0),
    ("Search", "2023-09-01", 10.0, 1.667, 130.0, 5.999, 13.0),
    ("Search", "2023-09-03", 4.0, 0.444, 80.0, 9.009, 20.0),
    ("Video", "2023-09-04", 1.5, 0.0, 0.0, 0.0, 0.0),
]
EXPECTED_REPORT_ROWS = [row[:5] for row in EXPECTED_KPIS]


def shop(spark: SparkSession) -> Sources:
    return Sources(
        *(make_dataframe(spark, spec, rows) for spec, rows in TABLES.items())
    )


def received_at_minute(minute: int) -> datetime:
    """Return an ingestion timestamp ``minute`` minutes after 2023-09-05 00:00 UTC."""
    return datetime(2023, 9, 5, tzinfo=UTC) + timedelta(minutes=minute)


def answer(status_code: int, *scores: tuple, errors: tuple = ()) -> str:
    """Build a mock JSON response from the external scoring API."""
    records = [dict(zip(SCORES.columns, score, strict=True)) for score in scores]
    return json.dumps(
        {"statusCode": status_code, "value": records, "partialFailureErrors": errors}
    )
