"""An inverted trigram index, and conversion of regular expressions to Boolean queries over it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): a text can only match
`pass(word|wd)` if it contains `pas`, `ass`, `ssw`, and so on. Text is lowercased before indexing,
so one index serves both case-sensitive and case-insensitive patterns. Postings are bitmaps over
blocks of ids, so they are intersected 64 documents at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

from pyspark.sql import DataFrame

from waybill.functions.sql import literal
from waybill.llm.corpus import select_texts
from waybill.llm.id_sets import build_id_bitmaps
from waybill.operators.frames import project

# Subpatterns that match more than this many literal strings are not expanded.
_MAX_EXPANSIONS = 12
_CHUNK_BYTES = 1024
_REPEAT_OPCODES = (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean `AND` or `OR` over `parts`, each of which is a trigram or a nested query."""

    operator: str
    parts: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            part.trigrams() if isinstance(part, TrigramQuery) else {part}
            for part in self.parts
        )
        return set().union(*trigram_sets)

    def sql(self) -> str:
        """Build the SQL aggregate that reduces a block's postings to a bitmap of matching ids."""
        bitmaps = sorted(
            (
                part.sql()
                if isinstance(part, TrigramQuery)
                else f"bit_or(if(trigram = {literal(part)}, id_bits, 0L))"
            )
            for part in self.parts
        )
        return (
            f"({(' & ' if self.operator == 'AND' else ' | ').join(bitmaps) or '~0L'})"
        )


MATCH_ALL = TrigramQuery("AND", frozenset())


def build_trigram_postings(documents: DataFrame) -> DataFrame:
    """Build an `id_bits` bitmap of matching documents per three-byte `trigram` and `id_block`.

    Filters on `trigram` are pushed below the shuffle, so computing the postings for a few queries
    is cheap even if the full index was never materialized.
    """
    # Binary data can be sliced in constant time, and chunking bounds array sizes for long texts.
    starts = f"sequence(1, greatest(length(data), 1), {_CHUNK_BYTES})"
    chunks = f"transform({starts}, at -> substring(data, at, {_CHUNK_BYTES + 2}))"
    all_chunks = f"transform(array(binary(lower(text))), data -> {chunks})[0]"
    chunks_df = project(
        select_texts(documents), "doc_id", chunk=f"explode({all_chunks})"
    )
    positions_df = project(
        chunks_df.filter("length(chunk) > 2"),
        "*",
        at="explode(sequence(1, length(chunk) - 2))",
    )
    trigrams_df = project(
        positions_df, "doc_id", trigram="string(substring(chunk, at, 3))"
    )
    return build_id_bitmaps(trigrams_df, "trigram")


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required.

    The pattern is parsed by Python's `re`, so it must either have the same semantics in Python and
    Java or fail to parse in Python.
    """
    try:
        return _sequence_to_query(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def _sequence_to_query(sequence: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of adjacent nodes to literals, requiring the trigrams of one literal per run."""
    queries, prefixes = [], {""}
    for node in sequence:
        literals = _expand_literals(node)
        if literals is None:
            queries += [_literals_to_query(prefixes), _node_to_query(node)]
            prefixes = {""}
        elif len(prefixes) * len(literals) > _MAX_EXPANSIONS:
            queries.append(_literals_to_query(prefixes))
            prefixes = literals
        else:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
    return _combine_queries("AND", [*queries, _literals_to_query(prefixes)])


def _node_to_query(node: tuple) -> TrigramQuery:
    opcode, args = node
    if opcode is _parser.SUBPATTERN or (opcode in _REPEAT_OPCODES and args[0] > 0):
        return _sequence_to_query(args[-1])
    if opcode is _parser.BRANCH:
        return _combine_queries(
            "OR", [_sequence_to_query(branch) for branch in args[1]]
        )
    return MATCH_ALL


def _expand_literals(node: tuple) -> set[str] | None:
    """Return all lowercased strings a node can match, or None unless they are a small ASCII set."""
    opcode, args = node
    if opcode is _parser.LITERAL:
        return {chr(args).lower()} if args < 128 else None
    if opcode in (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT):
        return {""}
    if opcode is _parser.SUBPATTERN:
        alternatives = [args[-1]]
    elif opcode is _parser.BRANCH:
        alternatives = args[1]
    elif opcode is _parser.IN:
        alternatives = [[member] for member in args]
    elif opcode in _REPEAT_OPCODES and args[1] <= _MAX_EXPANSIONS:
        alternatives = [
            list(args[2]) * n_repeats for n_repeats in range(args[0], args[1] + 1)
        ]
    else:
        return None

    literals: set[str] = set()
    for alternative in alternatives:
        prefixes = {""}
        for suffixes in map(_expand_literals, alternative):
            if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS:
                return None
            prefixes = {prefix + suffix for prefix in prefixes for suffix in suffixes}
        literals |= prefixes
    return literals if len(literals) <= _MAX_EXPANSIONS else None


def _literals_to_query(literals: set[str]) -> TrigramQuery:
    trigram_sets = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in literals
    )
    return _combine_queries(
        "OR", [TrigramQuery("AND", frozenset(trigrams)) for trigrams in trigram_sets]
    )


def _combine_queries(operator: str, queries: list[TrigramQuery]) -> TrigramQuery:
    """Flatten the queries under `operator`, dropping `OR` branches that another branch subsumes."""
    if operator == "OR":
        if MATCH_ALL in queries:
            return MATCH_ALL
        conjunctions = [query.parts for query in queries if query.operator == "AND"]
        queries = [
            query
            for query in queries
            if query.operator == "OR"
            or not any(parts < query.parts for parts in conjunctions)
        ]
    distinct_queries = set(queries) - {MATCH_ALL}
    if len(distinct_queries) == 1:
        return distinct_queries.pop()
    part_sets = (
        query.parts if query.operator == operator else {query}
        for query in distinct_queries
    )
    return TrigramQuery(operator, frozenset().union(*part_sets))
