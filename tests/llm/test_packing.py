"""Test token chunks against the tokenizer, packing plans against their bounds, and sequences by round trip."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from karvan.errors import ConfigurationError, ConvergenceError
from karvan.llm import cutting_stock, packing, queries, tokens
from karvan.llm.cutting_stock import find_best_patterns, plan_patterns, solve_relaxation
from karvan.llm.packing import assemble_sequences, pack_pieces
from karvan.sources.inputs import ParquetFolder
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text


def encode_texts(
    texts: list[str | None], tokenizer_path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or queries.get_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def validate_and_count_tokens(chunks: list, capacity: int) -> list[int]:
    """Return the token count per sequence, asserting contiguous sequence ids and offsets within capacity."""
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_token_ids_match_full_text_encoding(documents, monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 500)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 2000)
    rng = random.Random(0)
    parts = [
        *"    \n\t\r\x1c\x85\xa0\u1680\u2003\u3000.,!'-1é語😀",
        "the",
        "it",
        "'s",
        "'re",
        "s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)]
    tokenizer_path = str(Path(queries.get_tokenizer_path()).with_name(name))
    ids_by_doc = defaultdict(list)
    for chunk in sorted(
        tokens.tokenize_and_chunk(
            documents(enumerate(texts)), tokenizer_path, 16
        ).collect()
    ):
        assert chunk.start == len(ids_by_doc[chunk.doc_id])
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == encode_texts(texts, tokenizer_path)


def test_special_tokens_are_parsed_unless_special_as_text_is_set(documents):
    docs = documents([(1, "one <|endoftext|> two")])
    as_token, as_text = (
        np.frombuffer(
            tokens.tokenize_and_chunk(
                docs, queries.get_tokenizer_path(), 99, special_as_text=flag
            )
            .first()
            .ids,
            "<u4",
        )
        for flag in (False, True)
    )
    assert as_token.tolist() == [505, 220, 50256, 734, 0]
    assert len(as_text) == 10 and 50256 not in as_text


@pytest.mark.parametrize("seed", range(40))
def test_small_plans_against_exhaustive_search(seed):
    @cache
    def min_sequences(demand: tuple[int, ...]) -> int:
        residuals = {
            tuple(max(n - used, 0) for n, used in zip(demand, pattern))
            for pattern in patterns
        } - {demand}
        return 1 + min(map(min_sequences, residuals)) if residuals else 0

    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(2, 16), 4, replace=False))[::-1]
    counts = rng.integers(1, 5, 4)
    patterns = [
        pattern
        for pattern in product(*(range(20 // size + 1) for size in sizes))
        if sizes @ pattern <= 20
    ]
    optimum = min_sequences(tuple(counts))
    assert (
        solve_relaxation(sizes, counts, 20, absolute_gap=0)[1].sum() <= optimum + 1e-3
    )
    assert (
        optimum
        <= sum(
            uses for _, uses in plan_patterns(np.bincount(np.repeat(sizes, counts)), 20)
        )
        <= optimum + 1
    )

    prices = rng.random(4)
    best_values = [
        max(prices @ pattern for pattern in patterns if pattern[i]) for i in range(4)
    ]
    assert find_best_patterns(sizes, prices, 20) @ prices == pytest.approx(best_values)


def test_relaxation_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(cutting_stock, "MAX_PRICINGS", 1)
    with pytest.raises(ConvergenceError):
        plan_patterns(
            np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12) * 1000, 100
        )


def test_assembly_handles_null_ids_duplicates_and_empty_table(frame):
    schema = "doc_id long, start long, length long, ids binary"
    packed = pack_pieces(frame(schema, [(None, 0, 1, b"\1\0")] * 2), 3)
    assert assemble_sequences(packed, 3, id_bytes=2).collect() == [
        (0, b"\1\0\1\0\0\0", [None, None], [1, 1])
    ]
    assert assemble_sequences(packed.limit(0), 3).count() == 0


def test_relaxation_matches_textbook_optimum():
    # Chvátal's cutting stock example, whose LP optimum is 452.25 rolls.
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, uses = solve_relaxation(sizes, demand, 100, absolute_gap=0)
    assert uses.sum() == pytest.approx(452.25, abs=0.05)
    assert uses @ patterns == pytest.approx(demand, abs=1e-3)


def test_plan_outperforms_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences here, although the chunks fit exactly into 9,000.
    demand = np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12) * 1000
    assert sum(uses for _, uses in plan_patterns(demand, 100)) == 9000


@pytest.mark.parametrize("scale", [1, 10**9])
@pytest.mark.parametrize("seed", range(4))
def test_plan_satisfies_demand_exactly(seed, scale):
    demand = (
        np.bincount(
            np.random.default_rng(seed).lognormal(3 + seed / 2, 1, 3000).astype(int)
            % 128
            + 1
        )
        * scale
    )
    plan = plan_patterns(demand, 128)
    assert all(sum(pattern) <= 128 for pattern, _ in plan)
    assert (
        sum(
            np.bincount(pattern, minlength=len(demand)) * uses for pattern, uses in plan
        )
        == demand
    ).all()
    assert sum(uses for _, uses in plan) * 128 <= 1.01 * demand @ np.arange(len(demand))


def test_documents_round_trip_through_packed_sequences(documents):
    texts = [generate_text(seed, seed % 40 + 1) for seed in range(300)] + ["same"] * 150
    chunks = tokens.tokenize_and_chunk(
        documents(enumerate(texts)), queries.get_tokenizer_path(), 50, id_bytes=2
    )
    packed = pack_pieces(chunks, 50, length_classes=16)
    rows = sorted(packed.collect())
    validate_and_count_tokens(rows, 50)
    assert rows == sorted(
        pack_pieces(chunks.repartition(3), 50, length_classes=16).collect()
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 50, pad_id=7, id_bytes=2).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in rows:
        ids_by_doc[row.doc_id] += np.frombuffer(sequences[row.sequence_id].ids, "<u2")[
            row.offset :
        ][: row.length].tolist()
    assert list(ids_by_doc.values()) == encode_texts(texts)
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u2")[sum(row.lengths) :].tolist() == [7] * (
            50 - sum(row.lengths)
        )


def test_edge_case_rows_and_empty_table(odd_documents, documents):
    chunks = tokens.tokenize_and_chunk(
        odd_documents, queries.get_tokenizer_path(), 1024
    )
    with_name_collisions = chunks.withColumns(
        {name: F.lit("theirs") for name in ("piece", "row", "offset")}
    )
    rows = pack_pieces(with_name_collisions, 1024).collect()
    assert sum(validate_and_count_tokens(rows, 1024)) == sum(
        map(len, encode_texts([row[1] for row in EDGE_CASE_ROWS]))
    )
    assert [(row.length, row.piece) for row in rows if row.doc_id in (1, 2)] == [
        (1, "theirs")
    ] * 2
    assert (
        pack_pieces(
            tokens.tokenize_and_chunk(documents(), queries.get_tokenizer_path(), 8), 8
        ).count()
        == 0
    )


def test_duplicate_chunks_are_spread_across_salts(spark, monkeypatch):
    def salted_spy(chunks, classes):
        results.append(original_salted(chunks, classes))
        return results[-1]

    results, original_salted = [], packing._salted
    monkeypatch.setattr(packing, "_salted", salted_spy)
    chunks = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "0L AS start", "1 + id % 3 AS length"
    )
    assert sum(validate_and_count_tokens(pack_pieces(chunks, 6).collect(), 6)) == 12_000
    assert results[-1][1].max() < 20


def test_rejects_chunks_with_invalid_length(frame):
    with pytest.raises(ConfigurationError, match="3 pieces"):
        pack_pieces(
            frame(
                "doc_id long, start long, length long",
                [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)],
            ),
            8,
        )


def test_query_packs_sample_data_with_high_utilization(spark, data_dir):
    doc_ids, texts = zip(
        *ParquetFolder(spark, data_dir)["documents"].select("doc_id", "text").collect()
    )
    ids_by_doc = dict(zip(doc_ids, encode_texts(texts)))
    rows = queries.pack_documents(spark, data_dir).collect()
    token_counts = validate_and_count_tokens(rows, 1024)
    assert (
        sum(token_counts)
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 1024 * len(token_counts)
    )
    for row in rows:
        chunk = np.array(
            ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(chunk),
            len(ids_by_doc[row.doc_id]),
        )
