"""Test URL filtering against hand-written cases and a brute-force match of every rule on every URL."""

import random
import re

import pytest

from tests.llm.support import (
    assert_no_python_udfs,
    collect_sorted_by_id,
    lowered,
    table,
    with_clashing_columns,
)
from velotally.llm.queries import SITE_RULES
from velotally.llm.urls import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)

PATTERNS_SCHEMA = "pattern string, verdict string"
SITES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return with_clashing_columns(
        table(spark, list(enumerate(urls)), "page_id bigint, url string")
    )


def matches_pattern(pattern, url):
    wildcards = {"*": ".*", "^": r"(?:(?![a-z0-9])[\x00-\x7F]|\Z)"}
    body = pattern.removeprefix("||").removesuffix("|")
    regex = "".join(wildcards.get(char, re.escape(char)) for char in lowered(body))
    host_anchor = r"\A(?:[^/?#]*\.)?" if pattern.startswith("||") else ""
    return re.search(
        host_anchor + regex + r"\Z" * pattern.endswith("|"),
        lowered(url.partition("://")[2]),
        re.DOTALL,
    )


def test_site_rules_match_expected_verdicts(spark):
    # These URLs are made up for the test.
    cases = [
        (
            "https://A.Example.COM/en/x?y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "block"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "block"),
        ("x://net/fr/a://com/", "net", "/fr/a://com/", "net/fr/", "block"),
        ("http://É.org/a.net/es/", "É.org", "/a.net/es/", None, "block"),
        (
            "http://a\n.net/es/\n" + "x/" * 50_000,
            "a\n.net",
            "/es/\n" + "x/" * 50_000,
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    site_rules = build_site_rules(
        table(
            spark,
            [*SITE_RULES, (None, "/", "allow"), ("org", None, "maybe")],
            SITES_SCHEMA,
        )
    )
    low_priority_rules = build_pattern_rules(
        table(spark, [("||a.example.com/en/x?y", "allow")], PATTERNS_SCHEMA)
    )
    result_df = classify_urls(
        pages(spark, [url for url, *_ in cases]),
        site_rules.unionByName(low_priority_rules),
        default="block",
    )
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict)
        for row in collect_sorted_by_id(result_df)
    ] == cases
    assert_no_python_udfs(result_df)


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_indexed_lookup_matches_brute_force(spark, broadcast_threshold, request):
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    rng = random.Random(14)

    def make_text(separators, n_tokens):
        return "".join(
            rng.choice(["ad", "Ads", "x1", "é", "b"]) + rng.choice(separators)
            for _ in range(n_tokens)
        )

    urls = [
        f"http://{make_text('..-', 2)}org/{make_text(['/', '/', '?', '', '(', '_'], 4)}"
        for _ in range(1_000)
    ]
    bodies = [
        make_text(["/", ".", "*", "^", "", "(", "_"], rng.randint(1, 3))
        for _ in range(150)
    ]
    patterns = {
        rng.choice(["", "||", "/", "^"]) + body + rng.choice(["", "", "|"])
        for body in bodies
    }
    rules = [(pattern, rng.choice(["allow", "block"])) for pattern in sorted(patterns)]
    expected = [
        max(
            (
                (len(rule), verdict, rule)
                for rule, verdict in rules
                if matches_pattern(rule, url)
            ),
            default=(0, "allow", None),
        )[1:]
        for url in urls
    ]
    patterns_df = table(spark, [*rules, *rules[:5], (None, "block")], PATTERNS_SCHEMA)
    result_df = classify_urls(pages(spark, urls), build_pattern_rules(patterns_df))
    assert [
        (row.verdict, row.rule) for row in collect_sorted_by_id(result_df)
    ] == expected
    assert len(set(expected)) > 30


def test_rule_is_indexed_by_rarest_complete_token(spark):
    expected_tokens = {"/common/rare/": "rare", "/common/ra*": "common", "ra": ""}
    rules_df = build_pattern_rules(
        table(
            spark, [(pattern, "block") for pattern in expected_tokens], PATTERNS_SCHEMA
        )
    )
    index_df = index_rules(
        rules_df, pages(spark, ["a://b/common/", "a://b/common/rare/"])
    )
    assert {row.rule: row.token for row in index_df.collect()} == expected_tokens


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    pages_df = table(
        spark,
        [(1, "a://com/"), (1, "a://com/"), (None, "a://com/")],
        "page_id bigint, url string",
    )
    rules_df = build_site_rules(table(spark, list(SITE_RULES), SITES_SCHEMA))
    assert [row.rule for row in classify_urls(pages_df, rules_df).collect()] == [
        "com/",
        "com/",
    ]
    assert [
        row.rule for row in classify_urls(pages_df, rules_df.limit(0)).collect()
    ] == [None, None]
    assert classify_urls(pages_df.limit(0), rules_df).count() == 0
