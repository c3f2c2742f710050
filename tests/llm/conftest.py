"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "size",
    "Kept",
    "shard",
    "copies",
    "rate",
    "lines",
    "removed",
    "piece",
    "offset",
    "_0",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a sentence of random words in which word trigrams rarely repeat."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8)))
            for _ in range(num_words)
        )
        + "."
    )


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from ``(doc_id, text[, source[, lang]])`` tuples."""

    def make_row(
        doc_id: int | None,
        text: str | None,
        source: str | None = "web",
        lang: str | None = "en",
    ) -> tuple:
        return doc_id, text, lang, source, None if text is None else len(text)

    return lambda rows=(): frame(
        DOCUMENTS_SCHEMA, [make_row(*values) for values in rows]
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, generate_text(5, 80)),
    (5, generate_text(5, 80)),
    (None, generate_text(6, 70), None, "fr"),
    (None, None, None, None),
    (-7, "\n".join(generate_text(seed, 40) for seed in range(100, 1600)), "books"),
    (2**62, "naïve\u00a0café 😀 \x00 İ\u2003ſ " + generate_text(8, 60), "wéb", None),
]


@pytest.fixture(scope="session")
def odd_documents(documents) -> DataFrame:
    """Return documents with nulls, blank and very long texts, a duplicate, extreme IDs and conflicting column names."""
    return documents(EDGE_CASE_ROWS).withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    )
