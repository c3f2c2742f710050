"""Test the Jaccard join, count tree and blocking keys against brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from karvan.llm import jaccard_join, queries
from karvan.llm.count_tree import (
    CountTree,
    build_count_vectors,
    is_similar,
    filter_shared_elements,
)
from karvan.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from karvan.llm.shingles import LEVEL_MASK, Similarity
from karvan.runtime import materialize
from karvan.sources.inputs import ParquetFolder
from tests.comparing import assert_rows
from tests.llm import plain
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate texts by slightly mutating earlier ones, so that many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(i, n_words).split() for i, n_words in enumerate((2, 12, 60, 200))
    ]
    for i in range(240):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = [f"New{i}"] * rng.randint(0, 1)
        texts.append(words)
    ids = rng.sample(range(-500, 500), len(texts))
    joined = (rng.choice([" ", "\n", " \t"]).join(words) for words in texts)
    return {
        doc_id: text.upper() if doc_id % 5 else text
        for doc_id, text in zip(ids, joined)
    }


def expected_groups(texts: dict[int, str], similarity: Similarity) -> list[tuple]:
    sets = {
        doc_id: plain.shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    groups = plain.components(sets, plain.find_jaccard_pairs(sets, similarity.percent))
    return [(doc_id, len(sets[doc_id]), groups[doc_id]) for doc_id in sets]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_sets_at_threshold_share_quarter_of_keys_at_some_level(percent):
    rng = np.random.default_rng(percent)
    similarity = Similarity(3, percent)
    for union_size in [*range(1, 400), 5000]:
        elements = rng.integers(2**64, size=union_size, dtype=np.uint64)
        diff_size = union_size - -(-union_size * percent // 100)
        for offset in (0, diff_size // 2):
            left = np.sort(elements[offset:])
            right = np.sort(elements[: union_size - diff_size + offset])
            shared_keys = np.intersect1d(
                similarity.meeting_keys(left), similarity.meeting_keys(right)
            )
            levels, counts = np.unique(shared_keys & LEVEL_MASK, return_counts=True)
            assert (4 * counts >= 2**levels).any()


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
def test_texts_sharing_only_one_passage_are_rarely_candidates(documents, similarity):
    docs = documents(
        (i, f"{generate_text(-1, 100)} {generate_text(i + 2, 150 + i % 200)}")
        for i in range(600)
    )
    assert jaccard_join._Forest(docs, similarity, 512, materialize).members.count() < 30


def test_count_tree_returns_exactly_the_pairs_within_bound():
    rng = np.random.default_rng(0)
    bases = [rng.integers(2**62, size=size) for size in (5, 40, 45, 300, 2000)]
    sets = [base[rng.random(len(base)) < 0.93] for base in bases for _ in range(50)]
    sizes = np.array([len(elements) for elements in sets])
    vectors = build_count_vectors(np.concatenate(sets), sizes)
    indices = np.arange(len(sets))
    candidates = {
        pair
        for leaf in CountTree(vectors, sizes, indices).survivors(indices, 88)
        for pair in zip(*leaf)
    }
    for a, b in combinations(indices, 2):
        bound = int(np.minimum(vectors[a], vectors[b]).sum())
        assert ((a, b) in candidates) == is_similar(bound, sizes[a], sizes[b], 88)
        assert b - a > 3 or bound >= len(np.intersect1d(sets[a], sets[b]))
    assert len(sets) < len(candidates) < len(sets) ** 2 / 5


def test_shared_element_counts_distinguish_large_sets():
    rng = np.random.default_rng(0)
    template = rng.integers(2**62, size=2760)
    sets = [
        np.append(template, rng.integers(2**62, size=n_unique))
        for n_unique in [100, 100, *[240] * 98]
    ]
    sizes = np.array([len(elements) for elements in sets])
    indices = np.arange(100)
    tree = CountTree(
        build_count_vectors(*filter_shared_elements(np.concatenate(sets), sizes)),
        sizes,
        indices,
    )
    assert {
        (a, b) for leaf in tree.survivors(indices, 90) for a, b in zip(*leaf) if a < b
    } == {(0, 1)}


@pytest.mark.parametrize(
    ("similarity", "block_sets", "sampling"),
    [(Similarity(3, 90), 512, 32), (Similarity(3, 90), 4, 1), (Similarity(), 9, 3)],
)
def test_groups_match_brute_force(
    documents, monkeypatch, similarity, block_sets, sampling
):
    monkeypatch.setattr(jaccard_join, "HOT_KEY_SAMPLING", sampling)
    monkeypatch.setattr(jaccard_join, "HOT_KEY_LOAD", 0.005)
    texts = generate_near_duplicates(block_sets)
    actual = find_near_duplicate_groups(
        documents(texts.items()), similarity, block_sets
    )
    assert_rows(actual, expected_groups(texts, similarity))


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of sets that each join pass sends to its tiles."""

    def links_spy(forest, tiles):
        counts.append(tiles.count())
        return original_links(forest, tiles)

    counts = []
    original_links = jaccard_join._Forest.links
    monkeypatch.setattr(jaccard_join._Forest, "links", links_spy)
    return counts


def test_near_duplicates_in_single_tree_have_linear_cost(documents, sent):
    # The original has the smallest id and every shared key, so all documents are assigned to its tree.
    original = generate_text(1, 80)
    docs = documents(
        [(0, original), *((i, f"{original} visit{i}") for i in range(1, 3000))]
    )
    groups = find_near_duplicate_groups(docs, Similarity(3, 90), block_sets=128)
    assert_rows(groups.groupBy("component_id").count(), [(0, 3000)])
    assert sum(sent) < 1.2 * 3000


def test_templated_pages_avoid_all_pairs_comparison(documents, sent):
    # Pages share 84% of their shingles. Only the last twenty are near-duplicates, each of one early page.
    pages = [
        f"{generate_text(-1, 130)} " + " ".join(f"w{i}x{j}" for j in range(12))
        for i in range(2000)
    ]
    docs = documents(enumerate([*pages, *(f"{page} more" for page in pages[:20])]))
    groups = find_near_duplicate_groups(docs, Similarity(3, 90), block_sets=64)
    assert_rows(
        groups.select("doc_id", "component_id"), [(i, i % 2000) for i in range(2020)]
    )
    # Each page is compared with the forty near-duplicates once. All pairs would cost 27 times the first pass.
    assert sent[1] < 2 * sent[0]


def test_templated_pages_still_match_bare_template(documents, monkeypatch):
    # A page matches only the bare template, and only if it adds at most 10 shingles to the template's 90.
    monkeypatch.setattr(jaccard_join, "CROWDED_BLOCKS", 0)
    suffixes = [" ".join(f"w{i}x{j}" for j in range(6 + i % 6)) for i in range(300)]
    texts = dict(
        enumerate(f"{generate_text(-1, 92)} {suffix}" for suffix in [*suffixes, ""])
    )
    actual = find_near_duplicate_groups(
        documents(texts.items()), Similarity(3, 90), block_sets=16
    )
    assert_rows(actual, expected_groups(texts, Similarity(3, 90)))
    assert actual.filter("component_id = 0").count() == 251


def test_large_similar_groups_avoid_all_pairs_comparison(documents, sent):
    variants = [
        f"{generate_text(1, 130)} {generate_text(seed, 12)}" for seed in (2, 3, 4)
    ]
    docs = documents((i, f"{variants[i % 3]} visit{i}") for i in range(3000))
    groups = find_near_duplicate_groups(docs, Similarity(3, 90), block_sets=256)
    assert_rows(
        groups.select("doc_id", "component_id"), [(i, i % 3) for i in range(3000)]
    )
    assert sent[1] < sent[0] / 10


def test_heavily_duplicated_row_is_compared_once(documents, sent):
    rows = [
        (1, generate_text(1, 80)),
        (3, generate_text(3, 80)),
        *[(2, f"{generate_text(3, 80)} again")] * 2000,
    ]
    assert_rows(
        drop_near_duplicates(documents(rows)).select("doc_id", "text"),
        [rows[0], rows[2]],
    )
    assert sum(sent) == 2


def test_pairs_match_brute_force(documents):
    texts = generate_near_duplicates(0)
    sets = {doc_id: plain.shingles(text, 5) for doc_id, text in texts.items()}
    min_ids = {
        elements: doc_id for doc_id, elements in sorted(sets.items(), reverse=True)
    }
    pairs = plain.find_jaccard_pairs(
        {doc_id: elements for elements, doc_id in min_ids.items()}, 80
    )
    pairs |= {
        (min_ids[elements], n)
        for n, elements in sets.items()
        if elements and min_ids[elements] != n
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in pairs
    ]
    assert_rows(find_similar_pairs(documents(texts.items()), block_sets=16), expected)


def test_threshold_boundary_and_short_texts(documents):
    words = generate_text(1, 12).split()
    texts = [
        " ".join(words),
        " ".join(words[:11]),
        " ".join(words[:10]),
        "É b",
        "É\nB ",
        "é b",
        "É",
        "",
        "",
    ]
    actual = find_near_duplicate_groups(documents(enumerate(texts)), Similarity(3, 90))
    sizes = [10, 9, 8, 1, 1, 1, 1, 0, 0]
    groups = [0, 0, 2, 3, 3, 5, 6, 7, 8]
    assert_rows(actual, zip(range(9), sizes, groups))


def test_edge_case_rows_and_empty_table(odd_documents, documents):
    expected = [
        (row[0], len(plain.shingles(row[1], 5)), row[0]) for row in EDGE_CASE_ROWS
    ]
    assert_rows(find_near_duplicate_groups(odd_documents), expected)
    deduplicated = drop_near_duplicates(odd_documents).select("doc_id", "text", "row")
    assert_rows(deduplicated, {(*row[:2], "theirs") for row in EDGE_CASE_ROWS})
    assert find_near_duplicate_groups(documents()).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    texts = dict(
        ParquetFolder(spark, data_dir)["documents"].select("doc_id", "text").collect()
    )
    assert_rows(
        queries.near_duplicate_documents(spark, data_dir),
        expected_groups(texts, Similarity(3, 90)),
    )
