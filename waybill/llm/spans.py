"""Replacing spans of texts with built-in functions, in time nearly linear in the text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.sql import literal
from waybill.llm.corpus import sanitized_text


def wrap_original_row(documents: DataFrame) -> DataFrame:
    """`doc_id` and `text`, and the `original` row in a struct, where its names clash with none."""
    return documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        F.struct("*").alias("original"),
    )


def replace_spans(rows: DataFrame, marker: str) -> DataFrame:
    """The originals of `editable` rows, with `marker` for each stretch that their `spans` cover.

    Spans have a `start` and an `end` in code points, are sorted by start, and may overlap. A row
    without spans stays as it was, even if its text is null.
    """
    # UTF-32 can be sliced by code point in constant time.
    gap = _decode_utf32(
        "substring(wide, 4 * covered + 1, 4 * int(span.start - covered))"
    )
    piece = f"if(i = 0 OR span.start > covered, {gap} || {literal(marker)}, '')"
    pieces = f"transform(found, (span, i) -> {bind_once('covered', 'if(i = 0, 0, reach[i - 1])', piece)})"
    rest = _decode_utf32("substring(wide, 4 * element_at(reach, -1) + 1)")
    joined = bind_once(
        "wide", "encode(text, 'UTF-32')", f"array_join({pieces}, '') || {rest}"
    )
    replaced = bind_once("reach", prefix_scan("greatest({}, {})", "found.end"), joined)
    new_text = bind_once(
        "found", "spans", f"if(size(found) > 0, {replaced}, original.text)"
    )
    return rows.select(
        [
            (
                F.expr(new_text) if name.lower() == "text" else F.col("original")[name]
            ).alias(name)
            for name in rows.schema["original"].dataType.names
        ]
    )


def bind_once(name: str, value: str, body: str) -> str:
    """The `body`, in which `name` stands for a value that is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(operation: str, numbers: str) -> str:
    """The running result of an operation over a non-empty array, in logarithmically many passes."""
    passes = "sequence(0, int(log2(size(numbers))) + 1)"
    combined = operation.format(
        "number", "coalesce(get(so_far, k - shiftleft(1, pass)), 0)"
    )
    one_pass = f"transform(so_far, (number, k) -> {combined})"
    start = "cast(numbers AS array<int>)"
    return bind_once(
        "numbers",
        numbers,
        f"aggregate({passes}, {start}, (so_far, pass) -> {one_pass})",
    )


def _decode_utf32(wide: str) -> str:
    """A byte order mark goes first, because the decoder would take a leading U+FEFF for one."""
    return f"decode(concat(X'0000FEFF', {wide}), 'UTF-32')"
