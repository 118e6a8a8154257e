"""Test URL rule matching against a brute-force reference implementation. All URLs are synthetic."""

import random
import re

import duckdb

from cardsift.llm import queries
from cardsift.llm.urls import classify_urls
from cardsift.schemas import BIGINT, STRING, build_schema
from tests.llm.support import ascii_lower, table
from tests.support import assert_same_rows, session_settings, values


def apply_url_rules(spark, pages, rules, **options):
    rules_df = table(
        spark, rules, build_schema(host=STRING, path=STRING, verdict=STRING)
    )
    return classify_urls(
        table(spark, pages, build_schema(page_id=BIGINT, url=STRING)),
        rules_df,
        **options,
    )


def brute_force_url_decision(url: str | None, rules: list[tuple]) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    host, path = ascii_lower(host), re.split("[?#]", without_scheme[len(host) :])[0]
    matching_rules = [
        (h, p, v)
        for h, p, v in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    if not matching_rules:
        return host, path, None, "allow"
    h, p, verdict = max(
        matching_rules, key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2])
    )
    return host, path, h + p, verdict


def test_url_parsing_and_rule_matching_edge_cases(spark):
    cases = {
        "https://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None, "block"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
        "://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
        "http://any.org/": ("any.org", "/", "org", "allow"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    rules = [
        *queries.URL_RULES,
        ("ORG", None, "allow"),
        (None, "", "allow"),
        ("net", "/fr/\n", None),
    ]
    result_df = apply_url_rules(spark, list(enumerate(cases)), rules, default="block")
    assert [row[1:] for row in values(result_df)] == list(cases.values())


def test_nested_rules_apply_across_range_partitions_and_skewed_host_is_split(spark):
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    pages = [
        (n, f"http://{'b.a' if n % 2 else random_host()}{random_path()}")
        for n in range(3000)
    ]
    pages += [
        (None, "http://a/x"),
        (7, None),
        (7, None),
        (8, "http://a/" + "x" * 200_000),
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        actual = (
            apply_url_rules(spark, pages, rules)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert_same_rows(
        [row[:-1] for row in actual],
        [(n, *brute_force_url_decision(url, rules)) for n, url in pages],
    )
    assert len({row.task for row in actual if row.host == "b.a"}) >= 4


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(spark, [], queries.URL_RULES).isEmpty()
    assert values(apply_url_rules(spark, [(1, "http://a/")], [])) == [
        (1, "a", "/", None, "allow")
    ]


def test_url_verdicts_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
    expected = connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(queries.url_verdicts(spark, data_dir).collect(), expected)
