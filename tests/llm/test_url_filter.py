"""Compare token-indexed URL rule matching with a brute-force check of every rule against every URL."""

import random
import re

import pytest
from pyspark.sql import functions as F

from karvan.llm.queries import SITE_RULES
from karvan.llm.url_filter import (
    UrlRule,
    index_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.comparing import assert_rows

PAGES_SCHEMA = "page_id long, url string"


def matches_url_pattern(pattern: str, url: str) -> bool:
    body = pattern.removeprefix("||").removesuffix("|")
    regex = "".join(
        {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}.get(char, re.escape(char))
        for char in body
    )
    regex = re.compile(regex + r"\Z" * pattern.endswith("|"), re.DOTALL)
    if not pattern.startswith("||"):
        return bool(regex.search(url))
    host = re.match("[^/?#]*", url)[0]
    return any(
        regex.match(url, pos)
        for pos in range(len(host) + 1)
        if pos == 0 or host[pos - 1] == "."
    )


def test_site_rules_return_expected_verdicts(spark, frame):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "unknown"),
        ("http://example.org?/es/", "example.org", "", None, "unknown"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "unknown"),
        ("x://com/de/\nmore", "com", "/de/\nmore", "com/de/", "block"),
        (
            "http://İ.net/a.com/de/?u=http://a.com/de/",
            "İ.net",
            "/a.com/de/",
            None,
            "unknown",
        ),
        (
            "http://a.com/fr/" + "x/" * 50_000,
            "a.com",
            "/fr/" + "x/" * 50_000,
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "unknown"),
        ("", "", "", None, "unknown"),
        (None, "", "", None, "unknown"),
    ]
    pages = frame(
        PAGES_SCHEMA, [(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    result = apply_url_rules(
        pages, create_rule_table(spark, SITE_RULES), default="unknown"
    )
    assert_rows(result.select("url", "host", "path", "rule", "verdict"), cases)
    assert not any(
        operator in result._jdf.queryExecution().toString()
        for operator in ("Python", "MapInArrow")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_indexed_lookup_matches_brute_force(frame, broadcast_bytes):
    rng = random.Random(3)
    words = ["ad", "ads", "bad", "Ad", "x1", "shop"]

    def random_url_part(separators: str, count: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(count)
        )[: rng.choice([-1, None])]

    urls = [
        f"{random_url_part('.-', 2).lower()}/{random_url_part('/?.=(+', 4)}"
        for _ in range(300)
    ]
    prefixes = ["", "||", "^", "/"]
    suffixes = ["", "", "|"]
    patterns = [
        rng.choice(prefixes) + random_url_part("./^*?(+", 2) + rng.choice(suffixes)
        for _ in range(90)
    ]
    rules = [
        UrlRule(f"r{n}", pattern, rng.choice(["allow", "block"]), n % 7)
        for n, pattern in enumerate(patterns)
    ]
    matches_per_url = [
        [
            (r.priority, r.verdict, r.rule)
            for r in rules
            if matches_url_pattern(r.pattern, url)
        ]
        for url in urls
    ]
    assert 50 < sum(map(bool, matches_per_url)) < 300

    pages = frame(
        PAGES_SCHEMA, [(page_id, f"https://{url}") for page_id, url in enumerate(urls)]
    )
    rule_table = frame(
        "rule string, pattern string, verdict string, priority int", rules
    )
    result = apply_url_rules(pages, rule_table, broadcast_bytes=broadcast_bytes).select(
        "page_id", "priority", "verdict", "rule"
    )
    assert_rows(
        result,
        [
            (n, *max(matches, default=(None, "allow", None)))
            for n, matches in enumerate(matches_per_url)
        ],
    )


def test_rule_is_indexed_by_rarest_complete_token(spark, frame):
    token_by_pattern = {
        "||shop.example.com/": "shop",
        "||example.com/sho": "example",
        "/a*b/": "",
        "^com^": "com",
    }
    tokens = frame(
        "token string", [("",)] * 9 + [("com",)] * 9 + [("example",)] * 5 + [("shop",)]
    )
    index = index_rules(
        create_rule_table(
            spark, [UrlRule(pattern, pattern, "block") for pattern in token_by_pattern]
        ),
        tokens,
    )
    assert_rows(index.select("rule", "token"), token_by_pattern.items())


def test_handles_edge_case_rows_and_empty_tables(spark, frame):
    pages = frame(
        PAGES_SCHEMA,
        [(1, "x://a.com/de/")] * 2 + [(None, "x://a.com/de/"), (None, None)],
    )
    pages = pages.withColumns(
        {name: F.lit(0) for name in ("key", "token", "rule", "host", "verdict", "salt")}
    )
    result = apply_url_rules(pages, create_rule_table(spark, SITE_RULES)).select(
        "page_id", "verdict"
    )
    assert_rows(result, [(1, "block"), (None, "block"), (None, "allow")])
    assert {
        row.verdict
        for row in apply_url_rules(pages, create_rule_table(spark, [])).collect()
    } == {"allow"}
    assert (
        apply_url_rules(
            frame(PAGES_SCHEMA), create_rule_table(spark, SITE_RULES)
        ).count()
        == 0
    )
