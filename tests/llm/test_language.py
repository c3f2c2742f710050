"""Test language signals individually and combined on synthetic pages, and check held-out accuracy."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from karvan.llm import queries
from karvan.llm.language import (
    UNDETERMINED,
    TextModel,
    fit_text_model,
    identify_languages,
)
from karvan.sources.inputs import ParquetFolder
from tests.comparing import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und läuft schließlich nach hause "
ENGLISH = "the quick brown fox jumps over the lazy dog and then walks all the way back home with it "


@pytest.fixture(scope="module")
def model(documents) -> TextModel:
    return fit_text_model(
        documents(
            [
                (1, GERMAN * 50, "x", "de"),
                (2, ENGLISH * 50, "x", "EN"),
                (3, "?", "x", None),
            ]
        )
    )


def test_other_signals_override_weak_text_but_not_strong_text(frame, model):
    context = [(None, "http://blog.wurst.com/", GERMAN)] * 30 + [
        (None, "http://tea.com/", ENGLISH)
    ] * 60
    cases = [
        ("http://user@BLOG.wurst.com:80/", "", "de"),
        ("http://shop.wurst.com/", None, "de"),
        ("http://other.com/", "", "en"),
        ("http://neu.example.at/", "", "de"),
        ("http://a.net/", "<HTML class=x LANG='de-AT'>", "de"),
        ("http://b.net/", '<meta content="de" http-equiv="Content-Language">', "de"),
        ("http://c.net/", '<html lang="xx"><p lang="de">', "en"),
        ("http://blog.wurst.com/", f'<html lang="de"><p>{ENGLISH}</p>', "en"),
        (
            None,
            f"<script>{ENGLISH * 9}</script><!-- {ENGLISH * 9} --><nav>{ENGLISH * 9}</nav>{GERMAN}",
            "de",
        ),
        (None, None, UNDETERMINED),
    ]
    pages = frame(
        PAGES_SCHEMA,
        context + [(i, url, html) for i, (url, html, _) in enumerate(cases)],
    )
    actual = (
        identify_languages(pages, model)
        .filter("page_id IS NOT NULL")
        .select("page_id", "lang")
    )
    assert_rows(actual, [(i, case[2]) for i, case in enumerate(cases)])


def test_posterior_matches_manual_calculation(frame, model):
    pages = [
        (1, "http://a.x.com", None),
        (2, "http://a.x.com", GERMAN),
        (3, "http://b.x.com", GERMAN),
    ]
    pages += [(4, "http://y.com", ENGLISH)] * 3
    corpus_prior = (2 + 1) / (5 + 2)
    suffix_prior = (0 + 5 * corpus_prior) / (3 + 5)
    domain_prior = (1 + 5 * suffix_prior) / (1 + 5)
    host_prior = (1 + 5 * domain_prior) / (1 + 5)
    actual = identify_languages(frame(PAGES_SCHEMA, pages), model).filter("page_id = 1")
    assert_rows(
        actual.select("text_lang", "lang", "probability"),
        [(None, "en", 1 - host_prior)],
        tolerance=1e-6,
    )


def test_text_likelihood_matches_reference_naive_bayes(frame, model):
    def hash_trigrams(text: str) -> list[int]:
        data = text.encode()
        return [
            int.from_bytes(data[i : i + 3]) * 0x9E3779B1 % 2**32 >> 17
            for i in range(len(data) - 2)
        ]

    def likelihood(training_text: str) -> float:
        counts = Counter(hash_trigrams(training_text))
        return math.prod(
            (counts[bucket] + 0.5) / (counts.total() + 2**14)
            for bucket in hash_trigrams("er bro")
        ) ** (1 / 3)

    german = likelihood(GERMAN * 50)
    english = likelihood(ENGLISH * 50)
    unknown = 0.01 * likelihood("")
    # The page is the whole corpus, so the prior is its own soft count with add-one smoothing per language.
    smoothed_counts = [
        1 + score / (german + english + unknown) for score in (german, english)
    ]
    joint = [
        german * smoothed_counts[0] / sum(smoothed_counts),
        english * smoothed_counts[1] / sum(smoothed_counts),
        unknown,
    ]
    actual = identify_languages(frame(PAGES_SCHEMA, [(1, None, "er bro")]), model)
    assert_rows(
        actual.select("lang", "probability"),
        [("en", joint[1] / sum(joint))],
        tolerance=1e-5,
    )


def test_nav_elements_of_any_length_are_stripped_unless_unclosed(frame, model):
    links = f"<a href=/>{ENGLISH}</a>" * 6000
    pages = [
        f"<nav>{links[:length]}</nav>{GERMAN}" for length in (19_999, 20_000, 500_000)
    ]
    pages += [
        f"{'<nav><footer>' * 50_000}{GERMAN}",
        f"<nav>{GERMAN}<NAV>{ENGLISH * 9}</nav >",
    ]
    actual = identify_languages(
        frame(PAGES_SCHEMA, [(i, None, html) for i, html in enumerate(pages)]), model
    )
    assert_rows(actual.select("page_id", "lang"), [(i, "de") for i in range(5)])


def test_unknown_language_is_not_misclassified_as_known(frame, model):
    russian = "быстрая бурая лиса прыгает через ленивую собаку и наконец бежит домой"
    pages = [
        f'<html lang="ru">{russian}',
        russian,
        f'<html lang="en">{russian}',
        f'<html lang="ru">{ENGLISH}',
    ]
    actual = identify_languages(
        frame(
            PAGES_SCHEMA, [(i, "http://a.ru/", html) for i, html in enumerate(pages)]
        ),
        model,
    )
    expected = [
        (UNDETERMINED, "ru"),
        (UNDETERMINED, UNDETERMINED),
        (UNDETERMINED, UNDETERMINED),
        ("en", "en"),
    ]
    assert_rows(
        actual.select("page_id", "text_lang", "lang"),
        [(i, *row) for i, row in enumerate(expected)],
    )


def test_tie_resolves_to_first_language(frame, model):
    actual = identify_languages(
        frame(PAGES_SCHEMA, [(1, "http://a.com/", None)]), model
    )
    assert_rows(actual.select("lang", "probability"), [("de", 0.5)])


def test_text_only_held_out_accuracy(spark, data_dir):
    docs = ParquetFolder(spark, data_dir)["documents"]
    model = fit_text_model(docs.filter("doc_id % 2 = 0"))
    pages = docs.filter("doc_id % 2 = 1").selectExpr(
        "lang AS truth", "string(NULL) AS url", "text AS html"
    )
    assert (
        np.mean(
            [
                row.truth == row.lang
                for row in identify_languages(pages, model, "truth").collect()
            ]
        )
        >= 0.97
    )


def test_edge_case_rows_and_empty_tables(frame, model, documents, odd_documents):
    rows = [
        (1, "://", "<" * 200_000),
        (1, "://", "<script>" * 50_000),
        (None, "x://..", GERMAN * 20_000),
    ] * 2
    pages = frame(PAGES_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in ("key", "host", "lang", "votes", "text")}
    )
    actual = identify_languages(pages, model)
    assert actual.count() == 6
    assert [row.lang for row in actual.filter("page_id IS NULL").collect()] == [
        "de",
        "de",
    ]
    assert identify_languages(frame(PAGES_SCHEMA), model).count() == 0
    assert fit_text_model(odd_documents).languages == ["en", "fr"]
    assert {
        row.lang
        for row in identify_languages(pages, fit_text_model(documents())).collect()
    } == {UNDETERMINED}


def test_query_matches_url_path_language_on_sample_data(spark, data_dir):
    actual = (
        queries.page_languages(spark, data_dir)
        .join(ParquetFolder(spark, data_dir)["pages"], "page_id")
        .collect()
    )
    assert (
        np.mean([row.lang == re.search(r"\w/(\w\w)/", row.url)[1] for row in actual])
        >= 0.97
    )
