"""Convert a regular expression into a Boolean query over the trigrams that any matching text must contain.

The analysis walks the parse tree built by Python's ``re`` module. Unsupported constructs add no constraint, so a
query may return false positives but never false negatives. Trigrams are taken over ASCII-lowercased UTF-8 bytes.
"""

import re
from collections.abc import Iterable, Iterator
from re import _parser as syntax
from typing import NamedTuple

MAX_EXACT_STRINGS = 12


class TrigramQuery(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``parts``, each an integer-encoded trigram or a nested query."""

    needs_all: bool
    parts: tuple["int | Query", ...]

    def trigrams(self) -> Iterator[int]:
        for part in self.parts:
            yield from part.trigrams() if isinstance(part, TrigramQuery) else [part]


MATCH_ALL = TrigramQuery(True, ())

# The analysis result for a subexpression: the small set of exact strings it can match, or else a trigram query.
type _Knowledge = set[bytes] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a pattern compiled with ``re.ASCII``. Returns ``MATCH_ALL`` if no trigram is required."""
    return _to_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def _analyze_sequence(nodes: Iterable[tuple]) -> _Knowledge:
    exact_strings, clauses = {b""}, []
    for node in nodes:
        analysis = _analyze_node(*node)
        if isinstance(analysis, TrigramQuery):
            clauses, exact_strings = [*clauses, _to_query(exact_strings), analysis], {
                b""
            }
        elif len(exact_strings) * len(analysis) > MAX_EXACT_STRINGS:
            clauses, exact_strings = [*clauses, _to_query(exact_strings)], analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return (
        _and_query([*clauses, _to_query(exact_strings)]) if clauses else exact_strings
    )


def _analyze_node(opcode, operand) -> _Knowledge:
    match opcode:
        case syntax.LITERAL:
            return {chr(operand).encode(errors="surrogatepass").lower()}
        case syntax.RANGE if operand[1] - operand[0] < MAX_EXACT_STRINGS:
            return _merge_alternatives(
                [
                    _analyze_node(syntax.LITERAL, code)
                    for code in range(operand[0], operand[1] + 1)
                ]
            )
        case syntax.IN:
            return _merge_alternatives([_analyze_node(*member) for member in operand])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.SUBPATTERN if not operand[1] & re.UNICODE:
            return _analyze_sequence(operand[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = operand
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{b""}, _analyze_sequence(body)])
            analysis = _analyze_sequence(list(body) * min(min_repeats, 3))
            return analysis if min_repeats == max_repeats <= 3 else _to_query(analysis)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
    return MATCH_ALL


def _merge_alternatives(options: list[_Knowledge]) -> _Knowledge:
    if (
        all(isinstance(option, set) for option in options)
        and len(union := set().union(*options)) <= MAX_EXACT_STRINGS
    ):
        return union
    return _or_query(map(_to_query, options))


def _to_query(known: _Knowledge) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _or_query(
        _and_query(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in sorted(known)
    )


def _and_query(parts: Iterable[int | TrigramQuery]) -> TrigramQuery:
    return _combine_queries(True, (part for part in parts if part != MATCH_ALL))


def _or_query(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = list(parts)
    return MATCH_ALL if MATCH_ALL in parts else _combine_queries(False, parts)


def _combine_queries(
    needs_all: bool, parts: Iterable[int | TrigramQuery]
) -> TrigramQuery:
    parts = tuple(dict.fromkeys(parts))
    return (
        parts[0]
        if len(parts) == 1 and isinstance(parts[0], TrigramQuery)
        else TrigramQuery(needs_all, parts)
    )
