"""Extract the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The resulting query may produce false
positives, but never false negatives. Trigrams are lowercase ASCII.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
# Patterns run on the JVM, which differs from Python on nested classes, class intersections and some escapes.
_UNSUPPORTED_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\[0-9v]|\\b\{|\{,|\(\?[a-z-]*x", re.DOTALL
)


@dataclass(frozen=True)
class AllOf:
    """A query that matches if all of its subqueries match."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """A query that matches if any of its subqueries matches."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())
"""The query for a pattern with no required trigrams."""


def build_trigram_query(pattern: str) -> Query:
    """Build the Boolean trigram query for a pattern, or return ``MATCH_ALL`` if it cannot be analysed safely."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except (re.error, Warning):
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    return AllOf(
        frozenset(
            inner
            for part in parts
            for inner in (part.parts if isinstance(part, AllOf) else [part])
        )
    )


def _any_of(parts: Iterable[Query]) -> Query:
    options = frozenset(parts)
    if MATCH_ALL in options:
        return MATCH_ALL
    return next(iter(options)) if len(options) == 1 else AnyOf(options)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a set of exact matches to a trigram query. An existing query is returned unchanged."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in known
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Concatenate exact-match sets, flushing them to a required subquery at an inexact node or the size limit."""
    required, strings = [], {""}
    for result in map(_analyse_node, nodes):
        if not isinstance(result, set):
            required, strings = [*required, _as_query(strings), result], {""}
        elif len(strings) * len(result) <= _MAX_EXACT_STRINGS:
            strings = {prefix + suffix for prefix in strings for suffix in result}
        else:
            required, strings = [*required, _as_query(strings)], result
    return _all_of([*required, _as_query(strings)]) if required else strings


def _analyse_node(node: tuple) -> set[str] | Query:
    match node:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (first, last) if last < 128:
            return {chr(code).lower() for code in range(first, last + 1)}
        case syntax.IN, members:
            return _analyse_alternation(
                [_analyse_node(member) for member in members], _MAX_CHAR_CLASS_SIZE
            )
        case syntax.BRANCH, (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches], _MAX_EXACT_STRINGS
            )
        case (syntax.SUBPATTERN, (*_, body)) | (syntax.ATOMIC_GROUP, body):
            return _analyse_sequence(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            max_repeats,
            body,
        ):
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternation(
                    [_analyse_sequence(body), {""}], _MAX_EXACT_STRINGS
                )
            result = _analyse_sequence(list(body) * min(min_repeats, 3))
            return result if min_repeats == max_repeats <= 3 else _as_query(result)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _analyse_alternation(
    options: list[set[str] | Query], max_strings: int
) -> set[str] | Query:
    if (
        all(isinstance(option, set) for option in options)
        and len(strings := set().union(*options)) <= max_strings
    ):
        return strings
    return _any_of(map(_as_query, options))
