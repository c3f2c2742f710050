"""Test the line CRF against exhaustive enumeration and held-out labels, and quality counts against brute force."""

from itertools import product

import numpy as np
import pytest

from karvan.errors import ConvergenceError
from karvan.llm import line_crf, queries
from karvan.llm.line_crf import LineCrf
from karvan.llm.quality import FEATURES, fit_line_model, evaluate_quality
from karvan.sources.inputs import ParquetFolder
from tests.comparing import assert_rows
from tests.llm import plain
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def model(spark, data_dir) -> LineCrf:
    tables = ParquetFolder(spark, data_dir)
    return fit_line_model(
        tables["documents"], tables["labels"].filter("doc_id % 2 = 0")
    )


def path_scores(crf: LineCrf, features: np.ndarray) -> dict[tuple, float]:
    return {
        path: features @ crf.weights @ path
        + sum(crf.transitions[a, b] for a, b in zip(path, path[1:]))
        for path in product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_likelihood_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    parameters = rng.normal(size=7)
    lengths = np.array([3, 1, 7, 2])
    features = rng.normal(size=(13, 3))
    labels = rng.integers(2, size=13)
    crf = LineCrf.from_vector(parameters)
    split_indices = np.cumsum(lengths)[:-1]
    chain_scores = [
        path_scores(crf, chain) for chain in np.split(features, split_indices)
    ]
    best_labels = [
        label for scores in chain_scores for label in max(scores, key=scores.get)
    ]
    assert crf.decode(features, np.array([0, 3, 1, 0, 7, 2, 0])).tolist() == best_labels

    loss, gradient = crf.loss(features, lengths, labels)
    labeled_chains = zip(chain_scores, np.split(labels, split_indices))
    assert loss == pytest.approx(
        sum(
            np.logaddexp.reduce([*s.values()]) - s[tuple(path)]
            for s, path in labeled_chains
        )
    )
    perturbed = [
        LineCrf.from_vector(parameters + step).loss(features, lengths, labels)[0]
        for step in np.eye(7) * 1e-6
    ]
    assert gradient == pytest.approx((np.array(perturbed) - loss) / 1e-6, abs=1e-4)


def test_held_out_accuracy(spark, data_dir, model):
    tables = ParquetFolder(spark, data_dir)
    scored = evaluate_quality(tables["documents"], model).join(
        tables["labels"].filter("doc_id % 2 = 1"), "doc_id"
    )
    rows = scored.select("quality", "content_share", "kept", "base_failed").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    (row.content_share >= 0.5) == quality
                    for row in rows
                    if row.quality == quality
                ]
            )
            >= 0.95
        )
    assert all(
        row.kept == (row.content_share >= 0.5 and not row.base_failed) for row in rows
    )


def test_line_labels_vary_within_document(documents, model):
    menus = [
        " | ".join(generate_text(seed, 12).rstrip(".").split()) for seed in range(6)
    ]
    article = [
        *menus[:2],
        "",
        generate_text(10, 90),
        generate_text(11, 70),
        *menus[2:4],
    ]
    docs = documents(
        [(1, "\n".join(article)), (2, "\n".join([generate_text(12, 40), *menus]))]
    )
    scored = evaluate_quality(docs, model).select(
        "doc_id", "base_failed", "kept", "boilerplate_lines"
    )
    assert_rows(
        scored, [(1, False, True, [0, 1, 5, 6]), (2, False, False, [1, 2, 3, 4, 5, 6])]
    )


def test_score_is_independent_of_previous_document(documents):
    repetition_model = LineCrf.from_vector(
        np.array([-float(name == "echoes") for name in FEATURES] + [0.0] * 4)
    )
    scored = evaluate_quality(
        documents([(1, "a b"), (2, "b c"), (3, "d d")]).coalesce(1), repetition_model
    )
    assert_rows(scored.select("doc_id", "content_share"), [(1, 1), (2, 1), (3, 0)])


def test_counts_match_reference_on_edge_case_texts(odd_documents, documents, model):
    scored = evaluate_quality(odd_documents, model)
    assert_rows(
        scored.select("doc_id", *COUNT_COLUMNS),
        [(row[0], *plain.quality_counts(row[1])) for row in EDGE_CASE_ROWS],
    )
    assert {(row["a.b"], row["_0"]) for row in scored.collect()} == {
        ("theirs", "theirs")
    }
    assert_rows(
        scored.filter("kept").select("doc_id"), [(5,), (5,), (None,), (-7,), (2**62,)]
    )

    texts = [
        "a a a a",
        "a b\nc a b c",
        "a b",
        "c a b",
        "c",
        "x\nx \nx\n\n\n \n \nx\r",
        "<#>|é€😀 a\x1cb",
        "A b c a b c",
    ]
    scored = evaluate_quality(documents(enumerate(texts)).coalesce(1), model).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows(
        scored, [(i, *plain.quality_counts(text)) for i, text in enumerate(texts)]
    )


def test_all_lines_are_content_without_training_labels(odd_documents, documents, frame):
    model = fit_line_model(
        odd_documents,
        frame("doc_id long, quality int", [(5, 1), (1, 0), (None, 0), (4, None)]),
    )
    assert (
        evaluate_quality(documents([(1, "a | b\n###")]), model).first().content_share
        == 1
    )
    assert evaluate_quality(documents([(1, None)]), model).first().content_share == 0
    assert (
        evaluate_quality(
            documents(), fit_line_model(documents(), frame("doc_id long, quality int"))
        ).count()
        == 0
    )


def test_query_counts_match_reference_on_sample_data(spark, data_dir):
    texts = (
        ParquetFolder(spark, data_dir)["documents"].select("doc_id", "text").collect()
    )
    actual = queries.document_quality(spark, data_dir).select("doc_id", *COUNT_COLUMNS)
    assert_rows(
        actual, [(doc_id, *plain.quality_counts(text)) for doc_id, text in texts]
    )


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(line_crf, "MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError):
        line_crf.fit_crf(np.eye(4), np.array([4]), np.array([0, 1, 1, 0]))
