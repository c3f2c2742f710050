"""Brute-force reference implementations of the operators in pure Python."""

import base64
import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def shingles(text: str | None, ngram_size: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size + 1, bool(words)))
    )


def find_jaccard_pairs(
    sets_by_id: dict[int, frozenset], percent: int
) -> set[tuple[int, int]]:
    return {
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sorted(sets_by_id.items()), 2)
        if a
        and b
        and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    }


def quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def find_generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def k_means(
    rows: list[tuple],
    clusters: int,
    dimensions: int,
    rounds: int,
    scale: int,
    seed: int,
) -> tuple[list, list]:
    """Return the centroids and each valid row's ID, cluster and squared distance, using exact integer arithmetic."""
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled_rows = sorted(
        valid_rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in shuffled_rows[:clusters]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, point)), n)
            for n, point in enumerate(centroids)
        )[::-1]

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in valid_rows:
            members[find_nearest_centroid(vector)[0]].append(vector)
        centroids = [
            [sum(xs) // len(group) for xs in zip(*group)] or point
            for group, point in zip(members, centroids)
        ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in valid_rows
    ]


def merkle_leaf(*fields) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each input node's proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)]
    root, parent_proofs = merkle_tree([sha256(*group) for group in groups], fan_out)
    steps = [
        [("".join(group[:i]), "".join(group[i + 1 :])) for i in range(len(group))]
        for group in groups
    ]
    return root, [
        [step, *proof]
        for group_steps, proof in zip(steps, parent_proofs)
        for step in group_steps
    ]


def merkle_proofs(docs: list, fan_out: int) -> list[tuple]:
    """Return each document's ID, leaf hash, subroot, root and inclusion proof."""
    groups = {}
    for doc in docs:
        leaf = merkle_leaf(doc.doc_id, doc.source, doc.lang, doc.n_chars, doc.text)
        groups.setdefault(doc.source, []).append(
            (doc.doc_id is not None, doc.doc_id, leaf)
        )
    ordered = [
        sorted(groups[source])
        for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    ]
    subtrees = [merkle_tree([leaf for *_, leaf in group], fan_out) for group in ordered]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            ordered, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]


def page_records(
    pages: list[tuple[int, str | None]], min_revisit_bytes: int = 0
) -> list[tuple]:
    """Return each page's ID, payload size in bytes, digest, record type and, for revisits, the original page ID."""
    first_ids, records = {}, []
    for page_id, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_ids.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return records


def without_boilerplate(
    rows: list[tuple[int, str, str]], min_sites: int, keep_first: bool
) -> list[tuple[int, str]]:
    sites_by_line = {}
    for doc_id, text, site in rows:
        for line in text.split("\n"):
            sites_by_line.setdefault(line.strip(), {})[doc_id] = site

    def should_keep(line: str, doc_id: int) -> bool:
        sites = sites_by_line[line.strip()]
        return (
            not line.strip()
            or len(set(sites.values())) < min_sites
            or keep_first
            and doc_id == min(sites)
        )

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(line, doc_id)),
        )
        for doc_id, text, _ in rows
    ]
