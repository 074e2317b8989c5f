"""Synthetic text generators and DataFrame helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "spans",
    "original",
    "row",
    "digest",
    "stream",
    "ids",
    "a.b",
)


def random_text(seed: int, n_words: int, letters: str = "aeioubdgklmnrst") -> str:
    """Generate sentences of random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    words = ("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words))
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


EDGE_CASE_ROWS: Rows = [
    (-(2**62), "An id far below zero"),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "x"),
    (5, "Tied Text here"),
    (6, "tied text HERE"),
    (7, random_text(7, 80)),
    (7, random_text(7, 80)),
    (None, "a row without an id"),
    (8, "﻿École école İ ΟΔΟΣ 日本語　😀\x00 é J̌ a\xa0 b\x85\nc\x1cd   !"),
    (
        9,
        "it's <|endoftext|> I'll  go.'s\n\nOn<|startoftext|>x <|ENDOFTEXT|> 12.5, (a?!) \n b\n",
    ),
    (10, "1234 5678 ..."),
    (11, "la " * 400),
    (12, "y" * 9000),
    (13, random_text(13, 60_000)),
    (2**62 + 1, "An id far above what a double holds"),
]
NON_NULL_EDGE_CASE_ROWS = [
    (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and optional `lang`, plus `CONFLICTING_COLUMNS`."""
    rows = list(rows)
    columns = {
        "score": pa.array([None] * len(rows), pa.string()),
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS[1:]
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
