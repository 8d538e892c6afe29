"""Small synthetic input tables covering edge cases: ties, duplicates, missing data and malformed values."""

import json
import random
from datetime import UTC, datetime, timedelta

from touchline.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    MARKET_SALES,
    MARKET_SPEND,
    MARKETS,
    RESPONSES,
    SESSION_FEED,
    SESSIONS,
    TableSpec,
)

HOT_USER = "000"
USER_IDS = [HOT_USER] * 16 + [
    "",
    " ",
    "u1",
    "U1",
    "null",
    "it's",
    "\U0001f6d2",
    "Ａ",
    *(f"user{n}" for n in range(22)),
]
EDGE_CASE_CHANNELS = [
    "search",
    " Search ",
    "",
    "null",
    'a,"b"\\',
    "two\r\nlines",
    "\U0001f6d2",
    "Ａ",
]
CHANNELS = ["Search"] * 4 + ["Mail"] * 3 + EDGE_CASE_CHANNELS
# 02:30 on 9 March 2025 does not exist in New York (DST gap).
DATES = (
    [f"2025-03-{day:02d}" for day in range(1, 32)]
    + ["2025-03-09"] * 8
    + ["2025-04-10", "2025-04-20", "2025-04-29"]
)
OUTLIER_DATES = [
    "1969-12-31",
    "1990-06-01",
    "2023-08-20",
    "2023-09-10",
    "2024-02-29",
    "2024-12-31",
]
INVALID_DATES = [
    "2025-02-30",
    "",
    "2025-3-09",
    "2025-03-1 ",
    "2025-03-12\n",
    "2025-03-12T",
    "12.03.2025",
    "0000-00-00",
]
TIMES = ["00:00:00", "02:30:00", "02:30:45", "02:31:30", "02:32:31", "23:59:59"]
INVALID_TIMES = [
    "24:00:00",
    "",
    "2:30:00",
    "02:30",
    "02:30:60",
    "02:30:00.5",
    " 02:30:00",
    "02:30:00\n",
]
START = datetime(2025, 3, 9, 6, 0, tzinfo=UTC)


def generate_edge_case_tables(seed: int = 7) -> dict[TableSpec, list[tuple]]:
    """Generate all input tables, skewed so that one user has about a third of the sessions and conversions."""
    rng = random.Random(seed)

    def random_date_time() -> tuple[str, str]:
        dates = rng.choices([DATES, OUTLIER_DATES, INVALID_DATES], [88, 6, 6])[0]
        return rng.choice(dates), rng.choice(
            INVALID_TIMES if rng.random() < 0.05 else TIMES
        )

    def make_session(key: int) -> tuple:
        flags = rng.choices([0, 1, 2, -1], [12, 5, 1, 1], k=3)
        return (
            f"{key:04d}",
            rng.choice(USER_IDS),
            *random_date_time(),
            rng.choice(CHANNELS),
            *flags,
        )

    def make_conversion(key: int) -> tuple:
        user_id = rng.choice([*USER_IDS[:-6], "stranger"])
        return (
            f"{key:04d}",
            user_id,
            *random_date_time(),
            rng.choice([0.0, -0.0, -7.5, 20.0, 99.99]),
        )

    def make_cost(key: int) -> tuple:
        return f"{key:04d}", rng.choice([None, 0.0, -0.25, 0.5, 1.0, 1.75, 3.0, 64.0])

    def make_market_row(key: int) -> tuple:
        return (
            key,
            rng.randrange(33),
            rng.choice([f"2025-04-0{day}" for day in range(3, 10)] + ["2025-04-31"]),
        )

    def make_feed(make_row, keys: range, existing_rows: list[tuple]) -> list[tuple]:
        deliveries = []
        for delivery_id in rng.sample(range(-50, 5000), len(keys)):
            row = (
                rng.choice(existing_rows)
                if rng.random() < 0.1
                else make_row(rng.choice(keys))
            )
            row_with_nulls = (None if rng.random() < 0.02 else value for value in row)
            received_at = START + timedelta(
                hours=7 * rng.randrange(6), milliseconds=rng.choice([0, 999])
            )
            deliveries += [(delivery_id, received_at, *row_with_nulls)] * rng.choice(
                [1, 1, 1, 2, 3]
            )
        return rng.sample(deliveries, len(deliveries))

    sessions = [make_session(key) for key in range(420)]
    conversions = [make_conversion(key) for key in range(110)]
    conversions += [
        (f"again{n}", HOT_USER, "2025-03-09", time, 20.0)
        for n, time in enumerate(TIMES * 2)
    ]
    costs = [make_cost(key) for key in rng.sample(range(440), 330)]
    return {
        SESSIONS: sessions,
        CONVERSIONS: conversions,
        COSTS: costs,
        RESPONSES: _generate_responses(rng, sessions, conversions),
        SESSION_FEED: make_feed(make_session, range(340, 500), sessions),
        CONVERSION_FEED: make_feed(make_conversion, range(85, 130), conversions),
        COST_FEED: make_feed(make_cost, range(340, 520), costs),
        MARKETS: [
            (
                n,
                rng.choice([0, 10, 25, 400]),
                rng.choice([None, None, "Search", "", "Mail"]),
            )
            for n in range(30)
        ]
        + [(30, 5, "alone")],
        MARKET_SPEND: [
            (*make_market_row(n), rng.choice(CHANNELS), rng.choice([-1.0, 2.5, 40.0]))
            for n in range(900)
        ],
        MARKET_SALES: [
            (*make_market_row(n), rng.choice([-7.5, 0.0, 99.99])) for n in range(200)
        ],
    }


def _generate_responses(
    rng: random.Random, sessions: list[tuple], conversions: list[tuple]
) -> list[tuple]:
    def make_body(scores: list, status: object = 200, errors: object = ()) -> str:
        payload = {
            "value": scores,
            "statusCode": status,
            "partialFailureErrors": errors,
            "extra": {"value": 1},
        }
        return json.dumps(payload, indent=rng.choice([None, 2]))

    def make_scores(conversion_id: str | None, journey: list[str | None]) -> list[dict]:
        weights = [rng.randrange(1, 5) for _ in journey]
        return [
            {
                "conversion_id": conversion_id,
                "session_id": session_id,
                "ihc": weight / sum(weights),
            }
            | {"initializer": 0.25, "holder": 0}
            | ({"closer": rng.random()} if rng.random() < 0.9 else {})
            for session_id, weight in zip(journey, weights, strict=True)
        ]

    # Deliberately malformed responses.
    orphans = (
        make_scores("0001", ["0002", None, "nowhere"])
        + make_scores(None, ["0003"])
        + make_scores("unknown", ["0004"])
    )
    bodies = [None, "", "null", "[]", "{}", "<html></html>"]
    bodies += [
        make_body(orphans)[:-1],
        make_body(orphans) + " tail",
        "{'statusCode': 200}",
    ]
    bodies += [
        make_body(orphans) + suffix
        for suffix in (
            "}",
            "]",
            ", {}",
            ', "more": 1',
            '],"whole":true} junk',
            '],"x":[1',
        )
    ]
    bodies += [
        make_body(orphans, status)
        for status in (200, 200.0, 200.5, "200", True, [200], 400, 500, None)
    ]
    bodies += [
        '{"statusCode": 206}',
        make_body([], 206, [None]),
        make_body([], 200, "none"),
    ]
    bodies += [make_body([None, 7, {"session_id": "0005"}])]
    valid_time_sessions = [
        row for row in sessions if row[2] not in INVALID_DATES and row[3] in TIMES
    ]
    for conversion_id, user_id, day, time, _ in conversions:
        journey = [
            row[0]
            for row in valid_time_sessions
            if row[1] == user_id and row[2:4] <= (day, time)
        ]
        full_scores = make_scores(conversion_id, journey)
        bodies += rng.choice(
            [
                [],
                [make_body(full_scores)],
                [make_body(full_scores)],
                [
                    make_body(full_scores),
                    make_body(
                        make_scores(conversion_id, journey),
                        206,
                        [{"reason": "refused"}],
                    ),
                ],
                [make_body(full_scores + make_scores(conversion_id, journey))],
                [
                    make_body(make_scores(conversion_id, journey[::2])),
                    make_body(make_scores(conversion_id, journey[1::2])),
                ],
                [make_body(full_scores[1:])],
                [
                    make_body(
                        [
                            score | {"ihc": rng.choice([0.0, 0.0, 0.0, None])}
                            for score in full_scores
                        ]
                    )
                ],
            ]
        )
    batch_ids = rng.sample(range(-150, 400), len(bodies))
    return [
        (batch_id, START + timedelta(minutes=5 * rng.randrange(40)), body)
        for batch_id, body in zip(batch_ids, bodies, strict=True)
    ]
