"""Quality filtering: classify each line as content or boilerplate, and filter documents by their share of content.

Labels come from a conditional random field (CRF) over surface features of the lines, so one model works for all
whitespace-delimited languages. Two fixed rules, on length and repetition, reject a document regardless of its labels.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.llm.line_crf import CONTENT, LineCrf, fit_crf
from karvan.llm.texts import (
    map_texts,
    segment_ids,
    split_words,
    segment_offsets,
    segment_sums,
    utf8_bytes,
)

SAMPLE_DOCUMENTS = 4_000
SAMPLE_RUNS = 10_000
RUN_LINES = 6
CHAIN_RUNS = 4

SYMBOLS = "#*$%&|<>"
FEATURES = (
    *("symbols", "no_letters", "capitals", "exclaimed", "digits", "echoes", "repeats"),
    *("length", "word_length", "duplicate", "bias"),
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_VERDICT_SCHEMA = (
    f"{' long, '.join(_COUNT_COLUMNS)} long, base_failed boolean, kept boolean, "
    "content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """A document's minimum word count, maximum percentage of repeated words and minimum share of content."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    model: LineCrf,
    limits: QualityThresholds = QualityThresholds(),
    keep: list[str] | None = None,
) -> DataFrame:
    """Compute quality metrics on each full ``text``, classify its lines and set the ``kept`` flag, without a shuffle.

    Returns the columns in ``keep`` (all by default), followed by:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of characters from ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words that are part of a repeated trigram.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``kept``: whether the document passes the filter.
    - ``content_share``: fraction of words in content lines.
    - ``boilerplate_lines``: 0-based indices of the boilerplate lines.

    Every input row is returned once, including duplicates and rows with null ids. A null or blank text fails, with all
    counts and its share set to zero. Lines without words are not labelled, and ties between labels resolve to content.
    Empty input returns no rows. Existing columns with the output names are overwritten.
    """

    def evaluate_batch(texts: pa.Array) -> dict:
        lines = _LineFeatures(texts)
        counts = {
            name: segment_sums(values, lines.per_text)
            for name, values in zip(_COUNT_COLUMNS, lines.counts)
        }
        is_content = model.decode(lines.features, lines.per_text) == CONTENT
        n_words = counts["n_words"]
        content_share = segment_sums(
            lines.words * is_content, lines.per_text
        ) / np.maximum(n_words, 1)
        failed = (n_words < limits.min_words) | (
            100 * counts["n_repeat_words"] > limits.max_repeat_percent * n_words
        )
        end_offsets = np.cumsum(segment_sums(~is_content, lines.per_text))
        return counts | {
            "base_failed": failed,
            "kept": ~failed & (content_share >= limits.min_content_share),
            "content_share": content_share,
            "boilerplate_lines": np.split(
                lines.numbers[~is_content].astype(np.int32), end_offsets[:-1]
            ),
        }

    return map_texts(docs, "text", evaluate_batch, _VERDICT_SCHEMA, keep)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_runs: int = SAMPLE_RUNS,
) -> LineCrf:
    """Fit the CRF on documents whose ``quality`` in ``labels`` is 1 (content) or 0 (boilerplate).

    Up to ``sample_documents`` documents are sampled by hash and split into runs of ``RUN_LINES`` consecutive lines.
    The features of up to ``sample_runs`` runs are collected to the driver. Labels are document-level, but low-quality
    documents also contain good lines, so a first CRF, fitted on individual lines, relabels those lines as content.
    The runs are shuffled and concatenated into new sequences so that the second CRF sees frequent label transitions.
    Unless both labels occur in the sample, the model classifies every line as content.
    """
    label_sample = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    ).select("doc_id", "quality")
    label_sample = label_sample.orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality"
    ).limit(sample_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(label_sample), "doc_id")
    runs = map_texts(
        sample,
        "text",
        _extract_line_runs,
        "run long, features array<double>",
        ["doc_id", "quality"],
    )
    shuffled = (
        runs.orderBy(F.xxhash64("doc_id", "run"), "quality", "features")
        .limit(sample_runs)
        .toArrow()
    )

    if len(pc.unique(shuffled["quality"])) < 2:
        return LineCrf.from_vector(np.zeros(len(FEATURES) + 4))
    n_lines = pc.list_value_length(shuffled["features"]).to_numpy() // len(FEATURES)
    features = (
        pc.list_flatten(shuffled["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    y_weak = np.repeat(shuffled["quality"].to_numpy().astype(np.int64), n_lines)
    lengths = np.ones(len(features), int)
    y_corrected = y_weak | fit_crf(features, lengths, y_weak).decode(features, lengths)
    return fit_crf(
        features,
        np.add.reduceat(n_lines, np.arange(0, len(n_lines), CHAIN_RUNS)),
        y_corrected,
    )


def _extract_line_runs(texts: pa.Array) -> dict:
    lines = _LineFeatures(texts)
    n_runs = -(-lines.per_text // RUN_LINES)
    text_ids = segment_ids(n_runs)
    run = np.arange(len(text_ids)) - segment_offsets(n_runs)[text_ids]
    starts = segment_offsets(lines.per_text)[text_ids] + run * RUN_LINES
    return {
        "origin": text_ids,
        "run": run,
        "features": np.split(lines.features.ravel(), starts * len(FEATURES))[1:],
    }


class _LineFeatures:
    """Line numbers, word counts, quality counts and CRF features for the non-blank lines in a batch of texts."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        lines_per_text = pc.list_value_length(lines).to_numpy()
        vocabulary, codes, n_words = split_words(lines.flatten())
        non_blank = np.flatnonzero(n_words)
        text_ids = segment_ids(lines_per_text)[non_blank]
        self.per_text = segment_sums(n_words > 0, lines_per_text)
        self.numbers = non_blank - segment_offsets(lines_per_text)[text_ids]
        self.words = n_words = n_words[non_blank]

        line_codes = lines.flatten().dictionary_encode().indices.to_numpy()[non_blank]
        is_duplicate = np.ones(len(non_blank), bool)
        is_duplicate[np.unique(text_ids << 32 | line_codes, return_index=True)[1]] = (
            False
        )
        repeats = segment_sums(
            _in_repeated_window(codes, np.repeat(text_ids, n_words)), n_words
        )
        is_adjacent_dup = np.diff(codes, prepend=-1) == 0
        is_adjacent_dup[segment_offsets(n_words)] = False
        adjacent_dups = segment_sums(is_adjacent_dup, n_words)

        counter = _WordByteCounts(vocabulary)
        n_symbols = counter.count(SYMBOLS.encode())
        n_chars = segment_sums(
            counter.count(set(range(256)) - set(range(0x80, 0xC0)))[codes], n_words
        )
        self.counts = (
            n_words,
            n_chars,
            segment_sums(n_symbols[codes], n_words),
            is_duplicate,
            repeats,
        )

        n_upper = counter.count(range(ord("A"), ord("Z") + 1))
        n_lower = counter.count(range(ord("a"), ord("z") + 1))
        flags = (
            n_symbols > 0,
            n_upper + n_lower + counter.count(range(0x80, 256)) == 0,
            (n_upper > 1) & (n_lower == 0),
            counter.count(b"!?") > 0,
            counter.count(b"0123456789") > 0,
        )
        ratios = [
            n / n_words
            for n in (
                *(segment_sums(flag[codes], n_words) for flag in flags),
                adjacent_dups,
                repeats,
            )
        ]
        # Both length features saturate, so length can't dominate for lines longer than any seen in training.
        lengths = n_words / (n_words + 20), n_chars / (n_chars + 6 * n_words)
        self.features = np.stack(
            [*ratios, *lengths, is_duplicate, np.ones(len(n_words))], axis=1
        )


class _WordByteCounts:
    """Counts occurrences of given byte values in each word of a vocabulary."""

    def __init__(self, vocabulary: pa.Array):
        self._data, self._lengths = utf8_bytes(vocabulary)

    def count(self, byte_values: Iterable[int]) -> np.ndarray:
        return segment_sums(
            np.isin(np.arange(256), list(byte_values))[self._data],
            self._lengths,
            np.int32,
        )


def _in_repeated_window(codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are part of a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    prefixes = text_ids[starts]
    # A trigram can repeat only if all its prefixes do, so prune the candidates one word at a time.
    for offset in range(3):
        ngram_ids = (
            pa.array(prefixes << 32 | codes[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        prefixes = ngram_ids[is_repeated].astype(np.int64)
    mask = np.zeros(len(codes), bool)
    for offset in range(3):
        mask[starts + offset] = True
    return mask
