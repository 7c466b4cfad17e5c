"""Convert a regular expression to a query over the trigrams that its matches must contain.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The query may produce
false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

# Stop tracking a subpattern's exact match set once it grows beyond this many strings.
_MAX_EXACT_STRINGS = 16

# Nested or intersected classes, \v, octal escapes and the flags u and x: Python's parser accepts
# these, but interprets them differently from the Java regex engine that Spark uses.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"(?<!\\)\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]"
)


class Query(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``terms``. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[str | Query]

    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Build the query that a text, with A-Z lowercased, must satisfy to match the Java pattern.

    Returns ``MATCH_ALL`` if no trigram is required or the pattern uses Java-specific syntax.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyse_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


# The result of analysing a subpattern: its exact match set, or a trigram query as a fallback.
_MatchInfo = set[str] | Query


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    queries = set(queries)
    if len(queries) == 1:
        return queries.pop()
    if not needs_all and MATCH_ALL in queries:
        return MATCH_ALL
    terms = (
        query.terms if query.needs_all == needs_all else {query} for query in queries
    )
    return Query(needs_all, frozenset().union(*terms))


def _to_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )
    return _combine_queries(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    queries, exact_set = [], {""}
    for match_info in (part for node in nodes for part in _analyse_node(*node)):
        if isinstance(match_info, Query):
            queries += [_to_query(exact_set), match_info]
            exact_set = {""}
        elif len(exact_set) * len(match_info) > _MAX_EXACT_STRINGS:
            queries.append(_to_query(exact_set))
            exact_set = match_info
        else:
            exact_set = {
                prefix + suffix for prefix in exact_set for suffix in match_info
            }
    return (
        _combine_queries(True, [*queries, _to_query(exact_set)])
        if queries
        else exact_set
    )


def _analyse_node(opcode, value) -> list[_MatchInfo]:
    """Return the match info for each consecutive part of a parsed regex node."""
    if opcode is _parser.LITERAL:
        return [_analyse_char_class([(opcode, value)])]
    if opcode is _parser.IN:
        return [_analyse_char_class(value)]
    if opcode in (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT):
        return []
    if opcode is _parser.SUBPATTERN:
        return [part for node in value[-1] for part in _analyse_node(*node)]
    if opcode is _parser.BRANCH:
        return [
            _analyse_alternation([_analyse_sequence(branch) for branch in value[1]])
        ]
    if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT):
        min_repeats = value[0]
        max_repeats = value[1]
        body = _analyse_sequence(value[2])
        if (min_repeats, max_repeats) == (0, 1):
            return [_analyse_alternation([{""}, body])]
        unroll_count = min(min_repeats, 3)
        return [body] * unroll_count + [MATCH_ALL] * (max_repeats > unroll_count)
    return [MATCH_ALL]


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _combine_queries(False, map(_to_query, branches))


def _analyse_char_class(members: list[tuple]) -> _MatchInfo:
    chars: set[str] = set()
    for opcode, value in members:
        if opcode not in (_parser.LITERAL, _parser.RANGE):
            return MATCH_ALL
        low, high = value if opcode is _parser.RANGE else (value, value)
        if high > 127:
            return MATCH_ALL
        chars.update(chr(code).lower() for code in range(low, high + 1))
    return chars if len(chars) <= _MAX_EXACT_STRINGS else MATCH_ALL
