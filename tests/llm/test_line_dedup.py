"""Test boilerplate removal based on the number of distinct sites a line appears on."""

import random

import pytest

from karvan.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.comparing import assert_rows
from tests.llm import plain
from tests.llm.conftest import EDGE_CASE_ROWS

ROWS = [
    (1, "Cookies!\nfirst\n\nmenu\nCookies!", "a"),
    (2, "menu\n  Cookies!\r\nsecond\n", "b"),
    (3, "Cookies!", None),
    (4, "menu\nmenu\n\ncookies!", "a"),
    (5, None, "c"),
]


def test_removes_lines_by_site_count_not_occurrence_count(documents):
    cleaned = remove_boilerplate(documents(ROWS), min_sites=3).select(
        "doc_id", "text", "n_removed_lines"
    )
    expected = [
        (1, "first\n\nmenu", 2),
        (2, "menu\nsecond\n", 1),
        (3, "", 1),
        (4, ROWS[3][1], 0),
        (5, None, 0),
    ]
    assert_rows(cleaned, expected)


def test_keep_first_preserves_lines_in_first_document(documents):
    rows = [*ROWS, (None, "x\nCookies!", "b"), (2, "Cookies!\nsame id", "b"), ROWS[2]]
    cleaned = remove_boilerplate(documents(rows), min_sites=3, keep_first=True).filter(
        "n_removed_lines > 0"
    )
    expected = [(2, "menu\nsecond\n"), (2, "same id"), (3, ""), (3, ""), (None, "x")]
    assert_rows(cleaned.select("doc_id", "text"), expected)


def test_threshold_is_exact_with_low_precision_sketches(documents):
    # Line n appears on n sites. Sketches with 128 registers have about 10% error at these cardinalities.
    docs = documents(
        (site, "\n".join(f"line {n}" for n in range(site + 1, 301)), f"s{site}")
        for site in range(300)
    )
    boilerplate = find_boilerplate_lines(docs, min_sites=100, sketch_bits=7)
    actual = (
        boilerplate.select("line_hash", "occurrences", "sites", "is_exact")
        .distinct()
        .collect()
    )
    assert sorted(row.occurrences for row in actual) == list(range(100, 301))
    assert all(row.sites == row.occurrences for row in actual if row.is_exact)
    assert all(row.is_exact for row in actual if row.occurrences < 110)
    assert any(row.sites != row.occurrences for row in actual)


def test_edge_case_rows_and_empty_table(odd_documents, documents):
    cleaned = remove_boilerplate(odd_documents, min_sites=2).select(
        "doc_id", "text", "lines", "`a.b`"
    )
    assert_rows(cleaned, [(*row[:2], "theirs", "theirs") for row in EDGE_CASE_ROWS])
    assert remove_boilerplate(documents()).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_random_lines_match_brute_force(documents, keep_first):
    rng = random.Random(0)
    lines = [
        "",
        " \t",
        *(f"{pad}line {i}{pad}" for i in range(150) for pad in ("", "\r")),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 12))), f"site{n % 30}")
        for n in range(300)
    ]
    actual = remove_boilerplate(documents(rows), min_sites=10, keep_first=keep_first)
    assert_rows(
        actual.select("doc_id", "text"), plain.without_boilerplate(rows, 10, keep_first)
    )
