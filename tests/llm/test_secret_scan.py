"""Compare secret scans with a full scan. All credentials here are fake test data."""

import hashlib
import random
import re

import pytest
from karvan.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query
from karvan.runtime import materialize


def matches_trigram(query: int | TrigramQuery, text: str) -> bool:
    if isinstance(query, TrigramQuery):
        return (all if query.needs_all else any)(
            matches_trigram(part, text) for part in query.parts
        )
    return query.to_bytes(3) in text.encode().lower()


def spans_by_id(findings) -> dict[int, list[tuple]]:
    return {
        row.doc_id: [tuple(secret) for secret in row.secrets]
        for row in findings.collect()
    }


@pytest.mark.parametrize(
    ("pattern", "admitted", "refused"),
    [
        ("api_?key", ["APIKEY", "my api_key"], ["api key", "apike"]),
        ("ab(c|d)e+", ["abce", "abde"], ["abe"]),
        ("foo.*bar", ["bar foo"], ["foo", "bar"]),
        ("(?:ab){2,}", ["abab"], ["ab ab"]),
        ("gh[op]_é", ["gho_é"], ["ghx_é", "gho_e"]),
    ],
)
def test_queries_are_selective(pattern, admitted, refused):
    assert all(matches_trigram(build_trigram_query(pattern), text) for text in admitted)
    assert not any(
        matches_trigram(build_trigram_query(pattern), text) for text in refused
    )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24}", "ab", "abc|d", "(abc)*", "a.c", "[^abc]xy", "(?iu:kelvin)"],
)
def test_pattern_without_required_trigram_returns_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def random_regex(depth: int) -> str:
        atoms = [
            "a",
            "b",
            "B",
            "é",
            "ab",
            "[ab]",
            "[^a]",
            ".",
            r"\w",
            "(?:(?!ba))",
            r"(?:\b)",
            "(?i:b)",
        ]
        atoms += (
            [
                f"(?:{random_regex(depth - 1)}|{random_regex(depth - 1)})",
                f"({random_regex(depth - 1)})",
            ]
            if depth
            else []
        )
        quantifiers = ["", "", "", "", "", "?", "{0,2}", "{1,2}", "{2}", "{4}"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 5))
        )

    texts = ["".join(rng.choices("aaabbBé ", k=rng.randint(0, 14))) for _ in range(150)]
    rejected_count = 0
    for pattern in (random_regex(1) for _ in range(600)):
        query = build_trigram_query(pattern)
        for text in texts:
            if not matches_trigram(query, text):
                rejected_count += 1
                assert not re.search(pattern, text, re.ASCII), (pattern, text)
    assert rejected_count > 5000
