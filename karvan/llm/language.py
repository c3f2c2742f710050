"""Language identification for web pages, combining four kinds of evidence with Bayes' rule.

``P(language | page)`` is proportional to ``P(text | language) * P(declaration | language) * P(language | host)``.
The text model is trained on labelled documents. The other terms are estimated from the input pages, using each page's
text-only probabilities as soft votes. Priors are smoothed hierarchically: host towards domain, domain towards
top-level domain (suffix), and suffix towards the whole corpus. An extra class represents all languages unknown to
the model. It has a uniform trigram distribution, so it scores highest when no known language fits the text.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.llm.frames import skew_aware_left_join
from karvan.llm.texts import byte_trigrams, map_texts, segment_sums, iter_text_slices
from karvan.llm.urls import url_host
from karvan.runtime import materialize

MAX_LANGUAGES = 256
BUCKET_BITS = 15
UNDETERMINED = "und"
SMOOTHING_PAGES = 5.0
SUFFIX_ODDS = 10.0
# Prior odds that a page is in an unknown language, and the factor by which a declaration raises or lowers them.
FOREIGN_ODDS, DECLARATION_ODDS = 0.01, 10.0

# Country-code TLDs with one dominant language: first those that differ from the language code, then those that match.
SUFFIX_LANGUAGES = {
    **{
        "ar": "es",
        "at": "de",
        "au": "en",
        "br": "pt",
        "cl": "es",
        "cn": "zh",
        "cz": "cs",
        "dk": "da",
        "gr": "el",
    },
    **{
        "ir": "fa",
        "jp": "ja",
        "kr": "ko",
        "mx": "es",
        "nz": "en",
        "se": "sv",
        "ua": "uk",
        "uk": "en",
        "vn": "vi",
    },
    **{
        code: code
        for code in "bg de es fi fr hr hu id it nl no pl pt ro ru sk th tr".split()
    },
}

_NUM_BUCKETS = 1 << BUCKET_BITS
# A nav or footer match stops at the next tag of the same name, so each character is scanned at most three times.
_NAV_FOOTER_PATTERN = r"(nav|footer)\b(?:[^<]++|<(?!/?\2\b))*+</\2\s*>"
_NON_CONTENT_PATTERN = rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|{_NAV_FOOTER_PATTERN}|[^<>]*+>)|&#?\w++;"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_DOMAIN_PATTERN = (
    r"(?:\A|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)\z"
)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed byte trigrams. ``log_probabilities`` has shape (languages, buckets)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def evidence(self, texts: pa.Array) -> dict[str, list]:
        """Return each text's ``log_likelihoods``, unknown-language log likelihood (``foreign``) and ``votes``.

        Log likelihoods are defined up to a constant. Votes are the language probabilities given the text alone.
        An empty text has all-zero votes and a null ``foreign``.
        """
        buckets, counts = _buckets(texts)
        sums = [
            segment_sums(row[buckets], counts, np.float64)
            for row in self.log_probabilities
        ]
        # Each byte appears in three trigrams, so weight each trigram by one third.
        scores = np.stack([*sums, -counts * np.log(_NUM_BUCKETS)], axis=1) / 3
        scores -= scores.max(axis=1, keepdims=True)
        known_scores = scores[:, :-1]
        unknown_scores = scores[:, -1]
        votes = np.exp(known_scores)
        votes *= (
            (counts > 0) / (votes.sum(axis=1) + FOREIGN_ODDS * np.exp(unknown_scores))
        )[:, None]
        unknown_scores = pa.array(unknown_scores, mask=counts == 0)
        return {
            "log_likelihoods": known_scores.tolist(),
            "foreign": unknown_scores,
            "votes": votes.tolist(),
        }


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    trigrams, counts = byte_trigrams(texts)
    return ((trigrams * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)).astype(
        np.intp
    ), counts


def fit_text_model(
    docs: DataFrame, label: str = "lang", max_languages: int = MAX_LANGUAGES
) -> TextModel:
    """Fit a text model from per-label trigram counts over the full ``text`` of each document.

    Each language uses 128 kB per task, and ``max_languages`` guards against passing a column that isn't a label.
    Unlabelled rows are ignored. If no rows are labelled, the model's only language is ``UNDETERMINED``.
    """
    labelled = docs.select(F.lower(label).alias("label"), "text").filter(
        F.col("label").isNotNull()
    )
    languages = sorted(
        row.label
        for row in labelled.select("label")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ConfigurationError(
            f"Column {label} names more than {max_languages} languages; raise max_languages"
        )
    languages = languages or [UNDETERMINED]
    language_offsets = {
        language: index * _NUM_BUCKETS for index, language in enumerate(languages)
    }

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _NUM_BUCKETS, np.int64)
        for batch, texts in iter_text_slices(batches, "text"):
            buckets, lengths = _buckets(texts)
            buckets += np.repeat(
                [language_offsets[language] for language in batch["label"].to_pylist()],
                lengths,
            )
            counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        labelled.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.full((len(languages), _NUM_BUCKETS), 0.5)
    counts.ravel()[totals[0].to_numpy()] += totals[1].to_numpy()
    return TextModel(
        languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    key: str = "page_id",
    smoothing: float = SMOOTHING_PAGES,
) -> DataFrame:
    """Return each page's ``key``, ``host``, ``declared_lang``, ``text_lang``, final ``lang`` and its ``probability``.

    Besides ``key``, only ``url`` and ``html`` are read from ``pages``. At each level of the prior, the parent level
    has the weight of ``smoothing`` pages and the child's own votes are excluded, so no page votes for itself.

    Returns one row per input row, and duplicate rows each contribute a vote. Missing evidence is neutral: a null or
    empty page, a declared language unknown to the model, or a URL without a host. A page missing all three is
    ``UNDETERMINED`` with a null probability. Long pages are not truncated, ties are broken alphabetically, and empty
    input produces empty output. Scripts, styles, comments, navs and footers of any length are stripped, but an
    unclosed nav or footer is treated as text. If the text fits no known language, ``text_lang`` is
    ``UNDETERMINED``, and so is ``lang``, unless the page declares a language that is also unknown to the model.
    """
    declarations = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    parsed = pages.select(
        F.col(key).alias("key"),
        F.nullif(
            F.regexp_replace(url_host("url"), r"(?s)\A.*@|\.?(:\d*)?\z", ""), F.lit("")
        ).alias("host"),
        F.lower(F.coalesce(*declarations)).alias("declared_lang"),
        F.trim(
            F.regexp_replace(
                F.regexp_replace("html", _NON_CONTENT_PATTERN, " "), r"\s\s+", " "
            )
        ).alias("text"),
    )
    evidence_schema = (
        "log_likelihoods array<double>, foreign double, votes array<double>"
    )
    scored = materialize(
        map_texts(
            parsed,
            "text",
            model.evidence,
            evidence_schema,
            ["key", "host", "declared_lang"],
        )
    )

    languages = _json_literal(model.languages, "array<string>")
    # Index 0 means the declared language is missing or unknown to the model.
    declared_index = F.coalesce(
        F.array_position(languages, F.col("declared_lang")), F.lit(0)
    ).cast("int")
    confusion_matrix = np.zeros((len(model.languages) + 1, len(model.languages)))
    for index, _, votes in _tally(scored, declared_index, model).collect():
        confusion_matrix[index] = votes

    corpus_votes = confusion_matrix.sum(axis=0) + 1
    host_priors = _compute_host_priors(scored, model, corpus_votes, smoothing)
    with_priors = skew_aware_left_join(
        scored, host_priors, "host", "pages", F.struct("key", "votes")
    )
    corpus_prior = _json_literal((corpus_votes / corpus_votes.sum()).tolist())
    prior = F.coalesce(
        _smooth_votes(
            F.col("host_votes"), F.col("votes"), F.col("domain_prior"), smoothing
        ),
        corpus_prior,
    )
    declaration_likelihoods = _json_literal(
        _estimate_declaration_likelihoods(confusion_matrix).tolist(),
        "array<array<double>>",
    )[declared_index]
    context_odds = F.zip_with(prior, declaration_likelihoods, lambda x, y: x * y)
    joint = F.zip_with(
        context_odds,
        "log_likelihoods",
        lambda odds, log_likelihood: odds * F.exp(log_likelihood),
    )

    unknown_declared_lang = F.when(declared_index == 0, F.col("declared_lang"))
    unknown_score = FOREIGN_ODDS * F.zeroifnull(F.exp("foreign"))
    declaration_factor = (
        F.when(declared_index > 0, 1 / DECLARATION_ODDS)
        .when(unknown_declared_lang.isNotNull(), DECLARATION_ODDS)
        .otherwise(1)
    )
    combined = with_priors.withColumn(
        "joint", F.array_append(joint, unknown_score * declaration_factor)
    )

    def predict_language(scores: Column, fallback: Column) -> Column:
        best_index = F.array_position(scores, F.array_max(scores)).cast("int")
        return F.coalesce(
            F.try_element_at(languages, best_index), fallback, F.lit(UNDETERMINED)
        )

    text_scores = F.array_append(
        F.transform("log_likelihoods", lambda log_likelihood: F.exp(log_likelihood)),
        unknown_score,
    )
    has_text = F.col("foreign").isNotNull()
    has_evidence = has_text | (declared_index > 0) | F.col("host").isNotNull()
    return combined.select(
        F.col("key").alias(key),
        "host",
        "declared_lang",
        F.when(has_text, predict_language(text_scores, F.lit(None))).alias("text_lang"),
        F.when(has_evidence, predict_language(F.col("joint"), unknown_declared_lang))
        .otherwise(UNDETERMINED)
        .alias("lang"),
        F.when(
            has_evidence, F.round(F.array_max("joint") / _total(F.col("joint")), 6)
        ).alias("probability"),
    )


def _estimate_declaration_likelihoods(confusion_matrix: np.ndarray) -> np.ndarray:
    """Estimate ``P(declaration | language)``, with a prior that 90% of declarations are correct."""
    num_languages = confusion_matrix.shape[1]
    smoothed_counts = (
        confusion_matrix[1:] + 9 * np.eye(num_languages) + 1 / num_languages
    )
    return np.vstack(
        [np.ones(num_languages), smoothed_counts / smoothed_counts.sum(axis=0)]
    )


def _compute_host_priors(
    scored: DataFrame, model: TextModel, corpus_votes: np.ndarray, smoothing: float
) -> DataFrame:
    """Return each host's ``pages`` count, summed ``host_votes``, and ``domain_prior`` estimated from all other hosts."""
    hosts = _tally(scored.filter(F.col("host").isNotNull()), F.col("host"), model)
    levels = {
        "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 1),
        "suffix": F.substring_index("host", ".", -1),
    }
    hosts = with_totals = materialize(hosts.withColumns(levels))
    for level in levels:
        totals = materialize(
            _tally(hosts, F.col(level), model).toDF(
                level, f"{level}_hosts", f"{level}_votes"
            )
        )
        with_totals = skew_aware_left_join(
            with_totals, totals, level, f"{level}_hosts", "host"
        )

    def compute_base_prior(boosted_language: str | None) -> list[float]:
        odds = corpus_votes * [
            SUFFIX_ODDS if language == boosted_language else 1
            for language in model.languages
        ]
        return (odds / odds.sum()).tolist()

    priors_by_suffix = {
        suffix: compute_base_prior(language)
        for suffix, language in SUFFIX_LANGUAGES.items()
    }
    suffix_prior = F.try_element_at(
        _json_literal(priors_by_suffix, "map<string, array<double>>"), F.col("suffix")
    )
    prior = F.coalesce(suffix_prior, _json_literal(compute_base_prior(None)))
    prior = _smooth_votes(
        F.col("suffix_votes"), F.col("domain_votes"), prior, smoothing
    )
    prior = _smooth_votes(F.col("domain_votes"), F.col("votes"), prior, smoothing)
    return materialize(
        with_totals.select(
            "host",
            "pages",
            F.col("votes").alias("host_votes"),
            prior.alias("domain_prior"),
        )
    )


def _tally(rows: DataFrame, group_key: Column, model: TextModel) -> DataFrame:
    sums = ", ".join(f"sum(votes[{index}])" for index in range(len(model.languages)))
    return rows.groupBy(group_key).agg(
        F.count("*").alias("pages"), F.expr(f"array({sums})").alias("votes")
    )


def _smooth_votes(
    votes: Column, own_votes: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Return the Dirichlet posterior mean for ``votes`` minus ``own_votes``, with a prior centred on ``parent_prior``."""
    other_votes = F.zip_with(
        votes, own_votes, lambda all_votes, own: F.greatest(all_votes - own, F.lit(0.0))
    )
    counts = F.zip_with(
        other_votes,
        parent_prior,
        lambda count, probability: count + smoothing * probability,
    )
    return F.aggregate(
        other_votes,
        F.lit(float(smoothing)),
        lambda total, count: total + count,
        lambda total: _divide_array(counts, total),
    )


def _divide_array(values: Column, divisor: Column) -> Column:
    return F.transform(values, lambda value: value / divisor)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _json_literal(value: list | dict, data_type: str = "array<double>") -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
