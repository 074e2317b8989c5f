"""Test the trigram-filtered secret scan against a full scan with Python's re module."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    random_text,
)
from waybill.llm import queries
from waybill.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from waybill.llm.trigram_index import (
    MATCH_ALL,
    TrigramQuery,
    build_trigram_postings,
    build_trigram_query,
)

# All credentials here are fake test values.
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef"
ROWS = EDGE_CASE_ROWS + [
    (20, f'😀é Token = "{HEX}99" and {ACCESS_KEY}﻿, AKIASHORT'),
    (21, "token: secret: ABCDEFGHIJKLM apiKEY='abcdefghijkl' passwd=abcdefghijk"),
    (22, f"{HEX[1:]} {HEX}{ACCESS_KEY}"),
    (22, f"{HEX[1:]} {HEX}{ACCESS_KEY}"),
    (23, "toKen=abcdefghijklmnop ſecret=abcdefghijklmnop"),
    (24, f"ghp_{'x' * 36} https://user:made-up@example.com xoxb-0000000000-example"),
    (
        25,
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- after",
    ),
    (26, " ".join([HEX, "é"] * 3000)),
    *((30 + n, f"{'z' * (1020 + n)}{ACCESS_KEY}") for n in range(6)),
    (40, f"{random_text(40, 30_000)} PASSWORD : made.up.for.the.test"),
]


def reference_spans(text, rules=DEFAULT_RULES):
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in matches]


def collect_spans(df):
    return sort_rows((row.doc_id, list(map(tuple, row.spans))) for row in df.collect())


def holds(query, text):
    results = (
        holds(p, text) if isinstance(p, TrigramQuery) else p in text.lower()
        for p in query.parts
    )
    return all(results) if query.operator == "AND" else any(results)


def test_spans_match_full_scan(spark):
    expected = [
        (doc_id, reference_spans(text)) for doc_id, text in ROWS if doc_id is not None
    ]
    assert collect_spans(scan_secrets(create_documents_df(spark, ROWS))) == sort_rows(
        expected
    )


def test_scans_only_candidates_unless_rule_has_no_trigram(spark):
    documents_df = create_documents_df(spark, [(1, "needle 123"), (2, "needle 456")])
    rules = [SecretRule("word", "needle"), SecretRule("number", "[0-9]+")]
    spans_df = scan_secrets(
        documents_df, rules, build_trigram_postings(documents_df.where("doc_id = 1"))
    )
    assert collect_spans(spans_df) == [
        (1, [("word", 0, 6), ("number", 7, 10)]),
        (2, [("number", 7, 10)]),
    ]


def test_postings_are_intersected_by_doc_id(spark):
    ids = range(-70, 70)
    indexed_df = create_documents_df(
        spark, [(n, ["needle", "need", "edle"][n % 3]) for n in ids]
    )
    documents_df = create_documents_df(spark, [(n, "needle") for n in ids])
    spans_df = scan_secrets(
        documents_df, [SecretRule("word", "needle")], build_trigram_postings(indexed_df)
    )
    assert sorted(n for n, spans in collect_spans(spans_df) if spans) == [
        n for n in ids if n % 3 == 0
    ]


def test_redaction_replaces_only_merged_secret_spans(spark):
    def reference_redact(text):
        secret_positions = {
            pos for _, start, end in reference_spans(text) for pos in range(start, end)
        }
        output_parts = (
            (
                "[SECRET]" * (pos - 1 not in secret_positions)
                if pos in secret_positions
                else character
            )
            for pos, character in enumerate(text or "")
        )
        return text and "".join(output_parts)

    documents_df = create_documents_df(spark, ROWS)
    expected = [
        row.asDict() | {"text": reference_redact(row.text)}
        for row in documents_df.where("doc_id IS NOT NULL").collect()
    ]
    redacted_df = redact_secrets(documents_df)
    assert sort_rows(row.asDict() for row in redacted_df.collect()) == sort_rows(
        expected
    )


def test_empty_table_has_no_secrets(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]+", "ab", "abc|d", "(abc)?", "a[^b]c", r"\p{L}abc"]
)
def test_pattern_without_required_trigram_yields_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_filters_on_required_trigrams():
    query = build_trigram_query(r"(?i)api_?key\s*=|AKIA[A-Z]+")
    assert [
        holds(query, text) for text in ("API_KEY", "apikey", "akia", "api key", "aki")
    ] == [
        *(True, True, True),
        *(False, False),
    ]


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "ab",
        "abc",
        "[ab]",
        "[^a]",
        ".",
        "(ab|bca)",
        "(abc|a)",
        "(?=ab)",
        r"\b",
    ]
    for _ in range(1500):
        atoms = rng.choices(parts, k=rng.randint(1, 5))
        quantifiers = rng.choices(
            ["", "", "", "?", "*", "+", "{2}", "{1,3}"], k=len(atoms)
        )
        pattern = "".join(
            f"(?:{atom}){quantifier}" for atom, quantifier in zip(atoms, quantifiers)
        )
        query = build_trigram_query(pattern)
        for match in re.finditer(pattern, "".join(rng.choices("abc", k=300))):
            assert holds(query, match[0]), pattern


def test_secret_spans_query_returns_all_spans_without_python_udfs(
    spark, corpus_folder, corpus_rows
):
    result_df = queries.secret_spans(spark, corpus_folder)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    for doc_id, text in corpus_rows:
        spans = reference_spans(text)
        assert rows_by_id[doc_id].spans == ",".join(
            ":".join(map(str, span)) for span in spans
        )
        assert rows_by_id[doc_id].n_assign == sum(
            kind == "assign" for kind, _, _ in spans
        )
