"""Tests that Bloom filter cascades are exact over their key universe and the longest matching URL rule applies."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import query_example_data, get_executed_plan, table
from tests.support import assert_same_rows, get_example_data_dir
from touchline.llm.bloom_cascade import BloomCascade, fingerprint
from touchline.llm.queries import URL_RULES, url_verdicts
from touchline.llm.statements import URL_VERDICTS
from touchline.llm.url_filter import classify_urls

RULES_SCHEMA = "host string, path string, verdict string"
EXAMPLE_RULES = [tuple(rule.values()) for rule in URL_RULES]
CASES = [
    (
        "https://WWW.Example.com/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("x://net/es/#://com/", "net", "/es/", "net/es/", "block"),
    ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, "allow"),
    (
        f"http://{'a.' * 50_000}net/fr/",
        f"{'a.' * 50_000}net",
        "/fr/",
        "net/fr/",
        "block",
    ),
    ("http://m.spam.org", "m.spam.org", "", None, "block"),
    ("http://nospam.org/", "nospam.org", "/", None, "allow"),
    ("http://listed.but.allowed.com/", "listed.but.allowed.com", "/", "com/", "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(60_000, numPartitions=2).select(
        "id", fingerprint(F.col("id")).alias("key")
    )
    cascade = BloomCascade.build(
        universe_df.where("id % 20 = 0").select("key"), universe_df.select("key")
    )
    rows = universe_df.toArrow()
    assert (
        cascade.contains(rows["key"].combine_chunks())
        == (rows["id"].to_numpy() % 20 == 0)
    ).all()
    assert (
        len(cascade.levels) >= 3
        and sum(level.words.nbytes for level in cascade.levels) < 2 * 3000
    )


@pytest.mark.parametrize("session", ["spark", "frugal_spark"])
def test_classifies_example_urls(request, session):
    spark = request.getfixturevalue(session)
    pages_df = table(
        spark,
        "url string, host int, path int, rule int",
        [(case[0], 1, 2, 3) for case in CASES],
    )
    blocklist_df = table(
        spark, "host string", [("Spam.org",), ("listed.but.allowed.com",), (None,)]
    )
    assert_same_rows(
        classify_urls(
            pages_df, table(spark, RULES_SCHEMA, EXAMPLE_RULES), blocklist_df
        ),
        CASES,
    )


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(600)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(1500)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        rule_and_verdict = (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )
        expected.append((f"http://{host}{path}", host, path, *rule_and_verdict))
    rules += [(None, "/", "allow"), ("a", "/", None)]
    pages_df = table(spark, "url string", [row[:1] for row in expected])
    assert_same_rows(
        classify_urls(pages_df, table(spark, RULES_SCHEMA, rules), default="block"),
        expected,
    )


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = table(spark, "url string", [("http://a/",)])
    assert_same_rows(
        classify_urls(pages_df, table(spark, RULES_SCHEMA, [])),
        [("http://a/", "a", "/", None, "allow")],
    )
    assert (
        classify_urls(
            pages_df.limit(0), table(spark, RULES_SCHEMA, EXAMPLE_RULES)
        ).collect()
        == []
    )


def test_query_matches_reference_sql_without_join_or_shuffle(spark):
    verdicts_df = url_verdicts(spark, get_example_data_dir("sf0.01"))
    assert "Join" not in get_executed_plan(
        verdicts_df
    ) and "Exchange" not in get_executed_plan(verdicts_df)
    assert_same_rows(verdicts_df, query_example_data(URL_VERDICTS, "sf0.01"))
