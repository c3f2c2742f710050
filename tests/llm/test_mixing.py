"""Test source targets against known values, sampling rates for optimality, and copy counts against the targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError, ConvergenceError
from karvan.llm import mixing, queries
from karvan.llm.mixing import (
    mix_sources,
    repeat_documents,
    repeating_weights,
    round_rates,
    compute_source_targets,
)
from tests.comparing import assert_rows
from tests.llm import plain
from tests.llm.conftest import EDGE_CASE_ROWS

SIZED_DOCS_SCHEMA = "doc_id long, source string, lang string, words long, score double"


def test_targets_redistribute_excess_above_cap():
    assert compute_source_targets([100, 100, 100], [3, 1, 2], 1, 2) == [150, 50, 100]
    # The first source is capped at 20. Its excess pushes the third past its cap of 200, so the rest goes to the second.
    assert compute_source_targets([10, 290, 100, 0], [3, 1, 2, 3], 1.5, 2) == [
        20,
        380,
        200,
        0,
    ]
    assert compute_source_targets([10, 10], [1, 0], 5, 2) == [20, 0]
    with pytest.raises(ConfigurationError):
        compute_source_targets([1], [-1], 1, 2)


def test_source_weights_are_assigned_in_code_point_order_nulls_last(frame):
    sources = ["B", "a", "\uffee", "😀", None]
    docs = frame(
        SIZED_DOCS_SCHEMA,
        [(i, source, None, 100, None) for i, source in enumerate(sources)],
    )
    mixed = mix_sources(docs, repeating_weights(3, 1, 2), size=F.col("words"))
    assert_rows(mixed.select("source", "target"), zip(sources, [150, 50, 100, 150, 50]))


def test_rates_are_exponentially_tilted_priors_that_meet_targets(frame):
    rng = np.random.default_rng(0)
    sources = rng.choice(list("abc"), 3000)
    languages = np.where(
        rng.random(3000) < np.where(sources == "a", 0.7, 0.4), "en", "fr"
    )
    rows = zip(
        range(3000),
        sources,
        languages,
        rng.integers(1, 500, 3000),
        rng.lognormal(0, 0.7, 3000),
    )
    options = {"size": F.col("words"), "stratum": "lang", "prior": F.col("score")}
    docs = frame(SIZED_DOCS_SCHEMA, rows)
    weights = {"a": 3, "b": 1, "c": 2}
    mixed = mix_sources(docs, weights, **options).toPandas().sort_values("doc_id")

    assert mixed.rate.max() == mixed.copies.max() == 2
    for _, source in mixed.groupby("source"):
        assert source.words @ source.rate == pytest.approx(
            source.target.iloc[0], rel=1e-5
        )
        assert source.words @ source.copies == pytest.approx(
            source.target.iloc[0], rel=2e-3
        )
    uncapped = mixed[mixed.rate < 2]
    tilts = np.log(uncapped.rate / uncapped.score).groupby(
        [uncapped.source, uncapped.lang]
    )
    assert tilts.std().max() < 1e-8
    assert tilts.mean().unstack().diff(axis=1)["fr"].std() < 1e-8
    is_english = mixed.lang == "en"
    shares = [
        np.average(is_english, weights=mixed.words * rate) for rate in (1, mixed.rate)
    ]
    assert shares[1] == pytest.approx(shares[0], abs=0.01)

    repartitioned = (
        mix_sources(docs.repartition(5), weights, **options)
        .toPandas()
        .sort_values("doc_id")
    )
    assert repartitioned.copies.tolist() == mixed.copies.tolist()


def test_source_targets_take_precedence_over_conflicting_strata(frame):
    docs = frame(
        SIZED_DOCS_SCHEMA, [(i, "ab"[i % 2], "ab"[i % 2], 10, None) for i in range(200)]
    )
    mixed = mix_sources(docs, {"a": 19, "b": 1}, size=F.col("words"), stratum="lang")
    assert_rows(
        repeat_documents(mixed).groupBy("source").count(), [("a", 190), ("b", 10)]
    )


def test_rounding_approximates_total_without_length_bias():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.lognormal(5, 1, 200).astype(int) + 1)
    rates = np.full(200, 1.3)
    copies = np.array([round_rates(sizes, rates, rng.random(200)) for _ in range(300)])
    assert set(copies.ravel()) == {1, 2}
    assert np.abs(copies @ sizes - rates @ sizes).max() <= sizes[5]
    assert copies.reshape(300, 4, 50).mean(axis=(0, 2)) == pytest.approx(1.3, abs=0.03)


@pytest.mark.parametrize(
    ("doc_id", "last_word"),
    [("bigint(null)", "id"), ("7L", "id"), ("bigint(null)", "'c'")],
)
def test_null_or_duplicate_ids_are_processed_in_bounded_batches(
    spark, monkeypatch, doc_id, last_word
):
    def round_with_batch_limit(sizes, rates, draws):
        if len(sizes) > 400:
            raise MemoryError(f"{len(sizes)} documents at once")
        return round_rates(sizes, rates, draws)

    monkeypatch.setattr(mixing, "round_rates", round_with_batch_limit)
    docs = spark.range(40_000).selectExpr(
        f"{doc_id} AS doc_id", "'web' AS source", f"'a b ' || {last_word} AS text"
    )
    totals = (
        mix_sources(docs, {"web": 1}, volume=1.25)
        .agg(F.count("*"), F.sum("copies"))
        .first()
    )
    assert totals[0] == 40_000
    assert totals[1] == pytest.approx(50_000, rel=1e-3)


def test_rates_match_iterative_scaling(frame):
    rng = np.random.default_rng(2)
    sources = rng.choice(3, 600)
    languages = rng.choice(2, 600)
    words = rng.integers(1, 300, 600)
    priors = rng.lognormal(languages / 2, 0.5)
    targets = np.array(
        compute_source_targets(np.bincount(sources, words).tolist(), [3, 1, 2], 1, 2)
    )
    language_totals = np.bincount(languages, words)
    source_tilts = np.zeros(3)
    language_tilts = np.zeros(2)
    for _ in range(5000):
        rates = np.minimum(
            2, priors * np.exp(source_tilts[sources] + language_tilts[languages])
        )
        source_tilts += np.log(targets / np.bincount(sources, words * rates)) / 2
        language_targets = language_totals * (1 - mixing.STRATUM_SLACK * language_tilts)
        language_tilts += (
            np.log(language_targets / np.bincount(languages, words * rates)) / 2
        )

    docs = frame(
        SIZED_DOCS_SCHEMA,
        zip(range(600), map(str, sources), map(str, languages), words, priors),
    )
    mixed = mix_sources(
        docs,
        repeating_weights(3, 1, 2),
        size=F.col("words"),
        stratum="lang",
        prior=F.col("score"),
    )
    assert_rows(mixed.select("doc_id", "rate"), enumerate(rates), tolerance=1e-4)


def test_mix_raises_when_not_converged(frame, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_EVALUATIONS", 1)
    docs = frame(
        SIZED_DOCS_SCHEMA, [(i, "ab"[i % 2], "ab"[i % 2], 10, None) for i in range(20)]
    )
    with pytest.raises(ConvergenceError):
        mix_sources(docs, {"a": 3, "b": 1}, size=F.col("words"), stratum="lang")


@pytest.mark.parametrize("strata", [1000, 1001, 3000])
def test_mix_supports_high_cardinality_strata(frame, strata):
    docs = frame(
        SIZED_DOCS_SCHEMA,
        [(i, "abc"[i % 3], str(i % strata), 10, None) for i in range(3000)],
    )
    mixed = mix_sources(
        docs, repeating_weights(3, 1, 2), size=F.col("words"), stratum="lang"
    )
    assert_rows(
        mixed.groupBy("source").agg(F.sum("copies") / 1),
        zip("abc", [1500, 500, 1000]),
        tolerance=2,
    )


def test_copies_are_independent_of_partitioning_when_id_and_size_tie(spark):
    docs = spark.range(4500).selectExpr(
        "id % 3 AS doc_id", "'web' AS source", "'text ' || id AS text"
    )
    mixed, repartitioned = (
        mix_sources(df, {"web": 1}, volume=1.5)
        for df in (docs, docs.repartition(7, "text"))
    )
    assert_rows(mixed, repartitioned.collect())


def test_raises_when_input_changes_between_reads(documents):
    docs = documents([(1, "one")]).withColumn("read_at", F.current_timestamp())
    with pytest.raises(Exception, match="changed between"):
        mix_sources(docs, {"web": 1}).collect()


def test_edge_case_rows_and_empty_table(odd_documents, documents):
    mixed = mix_sources(odd_documents, **queries.MIX)
    expected = [
        (row[0], len(plain.split_words(row[1])), "theirs") for row in EDGE_CASE_ROWS
    ]
    assert_rows(mixed.select("doc_id", "size", "`a.b`"), expected)
    assert all(0 <= row.copies <= 2 * (row.size > 0) for row in mixed.collect())
    assert mix_sources(documents([(1, None)]), **queries.MIX).first().target == 0
    assert mix_sources(documents([(1, "a b", None, None)]), {}).first().copies == 0
    assert mix_sources(documents(), **queries.MIX).count() == 0


def test_query_meets_all_targets_within_tolerance(spark, data_dir):
    mixed = queries.mix_documents(spark, data_dir).toPandas()
    sources = mixed.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (mixed.taken <= 2 * mixed["size"]).all()
    assert (sources["size"] == sources.source_size).all()
    assert sources.target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert sources.taken.to_numpy() == pytest.approx(
        sources.target.to_numpy(), rel=0.01
    )
