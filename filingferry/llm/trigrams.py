"""A trigram index and queries that prefilter texts before regular expression matching.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012).
"""

import operator
import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of literal strings that a subpattern is expanded into.
_MAX_EXACT_SET_SIZE = 16

# Syntax that Java and Python parse differently: nested or intersected classes, and comments mode.
_JAVA_SYNTAX_PATTERN = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&)|\(\?[a-z]*x")

ExactSet = frozenset[str] | None
_EMPTY_STRING_SET = frozenset([""])


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR query over ``parts``, which are case-insensitive trigrams or subqueries."""

    needs_all: bool
    parts: tuple["TrigramQuery | str", ...]

    def vocabulary(self) -> set[str]:
        """Return the trigrams needed to evaluate the query, or an empty set for ``MATCH_ALL``."""
        trigram_sets = (
            _case_variants(p) if isinstance(p, str) else p.vocabulary()
            for p in self.parts
        )
        return set().union(*trigram_sets)

    def holds(self, trigrams: Column) -> Column:
        """Return a predicate for whether a text's lowercase ``trigrams`` satisfy the query."""
        conditions = [
            (
                F.array_contains(trigrams, part)
                if isinstance(part, str)
                else part.holds(trigrams)
            )
            for part in self.parts
        ]
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, F.lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, ())


def build_postings(texts: DataFrame) -> DataFrame:
    """Build an inverted index of ``(key, text)`` rows: one ``(trigram, key)`` per byte trigram.

    A filter on ``trigram`` runs in the same loop, so only the required posting lists are built.
    """
    content = F.col("content")
    return (
        texts.select("key", F.col("text").cast("binary").alias("content"))
        .filter(F.length(content) >= 3)
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length(content) - 2)))
        .select(
            F.substring(content, F.col("start"), 3).cast("string").alias("trigram"),
            "key",
        )
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, falling back to :data:`MATCH_ALL`."""
    if _JAVA_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _to_query(*_analyze_sequence(syntax.parse(pattern, re.ASCII)))
    except (re.error, ValueError):
        return MATCH_ALL


def _case_variants(trigram: str) -> set[str]:
    return {
        "".join(chars) for chars in product(*zip(trigram, trigram.upper(), strict=True))
    }


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)


def _to_query(exact_set: ExactSet, fallback: TrigramQuery = MATCH_ALL) -> TrigramQuery:
    """Convert a subpattern's exact match set to a query, or return ``fallback`` if unknown."""
    if exact_set is None:
        return fallback
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(exact_set)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> tuple[ExactSet, TrigramQuery]:
    current_set, clauses = _EMPTY_STRING_SET, []
    for node in nodes:
        exact_set, query = _analyze_node(*node)
        if (
            exact_set is not None
            and len(current_set) * len(exact_set) <= _MAX_EXACT_SET_SIZE
        ):
            current_set = frozenset(
                prefix + suffix for prefix in current_set for suffix in exact_set
            )
        else:
            clauses += [_to_query(current_set), query]
            current_set = exact_set or _EMPTY_STRING_SET
    return (
        (None, _all_of([*clauses, _to_query(current_set)]))
        if clauses
        else (current_set, MATCH_ALL)
    )


def _analyze_node(opcode: int, argument) -> tuple[ExactSet, TrigramQuery]:
    match opcode:
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY_STRING_SET, MATCH_ALL
        case syntax.LITERAL if " " <= chr(argument) <= "~":
            return frozenset([chr(argument).lower()]), MATCH_ALL
        case syntax.RANGE if argument[1] - argument[0] < _MAX_EXACT_SET_SIZE:
            return _analyze_alternation(
                [[(syntax.LITERAL, c)] for c in range(argument[0], argument[1] + 1)]
            )
        case syntax.IN:
            return _analyze_alternation([[member] for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(argument[1])
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([[], body])
            return None, _to_query(*_analyze_sequence(list(body) * min(min_count, 3)))
    return None, MATCH_ALL


def _analyze_alternation(branches: list) -> tuple[ExactSet, TrigramQuery]:
    results = [_analyze_sequence(branch) for branch in branches]
    if all(exact_set is not None for exact_set, _ in results):
        merged_set = frozenset().union(*(exact_set for exact_set, _ in results))
        if len(merged_set) <= _MAX_EXACT_SET_SIZE:
            return merged_set, MATCH_ALL
    return None, _any_of(_to_query(*result) for result in results)
