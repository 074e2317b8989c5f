"""Shared fixtures for tokenizers and the exported corpus."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from waybill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from waybill.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return read_tokenizer(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def corpus_folder(data_folder: Path) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the `documents` and `labels` views registered."""
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.read_parquet(f"{corpus_folder}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def corpus_rows(corpus: duckdb.DuckDBPyConnection) -> list[tuple[int, str]]:
    return corpus.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
    ).fetchall()
