"""Secret detection and redaction using only built-in Spark functions.

Each rule's regex is converted to a Boolean trigram query. Intersecting the posting lists of those
trigrams yields a small set of candidate documents, and the regex runs only on those. A rule with
no required trigram falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from waybill.functions.sql import is_in, literal
from waybill.llm.id_sets import ID_BIT, ID_BLOCK
from waybill.llm.spans import wrap_original_row, bind_once, replace_spans, prefix_scan
from waybill.llm.trigram_index import (
    MATCH_ALL,
    TrigramQuery,
    build_trigram_postings,
    build_trigram_query,
)
from waybill.operators.frames import aggregate, project
from waybill.operators.lookups import MAX_BROADCAST_BYTES, key_set


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting one kind of secret.

    Reports the leftmost non-overlapping matches of `pattern` whose capture `group` is at least
    `min_length` characters long.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each document's `doc_id` and secret `spans`, an array of `kind`, `start` and `end`.

    A span covers the full match, as zero-based code point offsets with an exclusive end. Spans are
    sorted by start and then by rule, and spans from different rules may overlap. Pass `postings`
    to reuse a precomputed `build_trigram_postings` index of the documents.

    Null or empty text has no spans. Duplicate rows are preserved. Rows with a null id are dropped,
    and extra columns are ignored.
    """
    return _scan(documents.select("doc_id", "text"), rules, postings).select(
        "doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace detected secrets with `marker`, merging overlapping or adjacent spans.

    Other columns are unchanged, as is text that is null or contains no secrets.
    """
    return replace_spans(_scan(documents, rules, None), marker)


def _scan(
    documents: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Return each document's `doc_id`, `text`, `original` row and matched `spans`."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    index_queries = {
        rule_index: query
        for rule_index, query in enumerate(queries)
        if query != MATCH_ALL
    }
    df = wrap_original_row(documents)
    if index_queries:
        postings = build_trigram_postings(documents) if postings is None else postings
        candidates = key_set(
            _find_candidate_blocks(postings, index_queries), MAX_BROADCAST_BYTES
        )
        df = project(df, "*", id_block=ID_BLOCK).join(candidates, "id_block", "left")

    spans_by_rule = [
        (
            f"if((candidates_{rule_index} & {ID_BIT}) != 0, {_match_spans(rule, rule_index)}, array())"
            if rule_index in index_queries
            else _match_spans(rule, rule_index)
        )
        for rule_index, rule in enumerate(rules)
    ]
    kinds = f"array({', '.join(literal(rule.kind) for rule in rules)})"
    span = (
        f"named_struct('kind', {kinds}[hit.rule], 'start', hit.start, 'end', hit.end)"
    )
    spans = f"transform(sort_array(concat({', '.join(spans_by_rule)})), hit -> {span})"
    return project(df, "doc_id", "text", "original", spans=spans)


def _find_candidate_blocks(
    postings: DataFrame, queries: dict[int, TrigramQuery]
) -> DataFrame:
    """Return the id blocks that contain a candidate, with one candidate bitmap per query."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    filtered_postings = postings.filter(is_in("trigram", query_trigrams))
    bitmaps = {
        f"candidates_{rule_index}": query.sql() for rule_index, query in queries.items()
    }
    return aggregate(filtered_postings, ["id_block"], **bitmaps).filter(
        f"({' | '.join(bitmaps)}) != 0"
    )


def _match_spans(rule: SecretRule, rule_index: int) -> str:
    """Build SQL for the `start`, `rule` and `end` of each of a rule's matches in `text`.

    Spark returns the matched strings but not their offsets, so offsets are derived from the
    lengths of the matches and the gaps between them.
    """
    pattern = literal(rule.pattern)
    gaps = f"slice(split(text, {pattern}), 1, size(matched))"
    end_deltas = f"zip_with({gaps}, matched, (gap, hit) -> length(gap) + length(hit))"
    span = f"named_struct('start', ends[i] - length(matched[i]), 'rule', {rule_index}, 'end', ends[i])"
    captures = (
        f"regexp_extract_all(text, {pattern}, {rule.group})"
        if rule.group
        else "matched"
    )
    span_or_null = f"if(length(hit) >= {rule.min_length}, {span}, NULL)"
    nullable_spans = f"transform({captures}, (hit, i) -> {span_or_null})"
    spans = bind_once(
        "ends", prefix_scan("{} + {}", end_deltas), f"array_compact({nullable_spans})"
    )
    all_matches = f"regexp_extract_all(text, {pattern}, 0)"
    return bind_once("matched", all_matches, f"if(size(matched) = 0, array(), {spans})")
