"""End-to-end pipeline tests: each stage takes effect and clean documents pass through."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import create_documents_df, replace_random_words, random_text
from waybill.llm.tokenizing import load_tokenizer

# The password is a dummy test value.
ROWS = [
    (1, random_text(1, 3000)),
    (2, random_text(2, 200)),
    (3, random_text(2, 200).upper()),
    (4, replace_random_words(random_text(1, 3000), 5, 0)),
    (5, f"{random_text(5, 40)} password=made-up-for-the-test end"),
    (6, "12345 !!!"),
    (7, None),
    (8, random_text(8, 20)),
    (8, random_text(8, 20)),
    (None, random_text(9, 20)),
]
EXPECTED_DOCUMENTS = {
    1: random_text(1, 3000),
    3: random_text(2, 200).upper(),
    5: f"{random_text(5, 40)} [SECRET] end",
    8: random_text(8, 20),
}


@pytest.mark.parametrize(
    ("rows", "expected"), [(ROWS, EXPECTED_DOCUMENTS), ([], {})], ids=["odd", "empty"]
)
def test_pipeline_packs_only_cleaned_documents(
    spark, byte_tokenizer, tmp_path, rows, expected
):
    documents_df = create_documents_df(spark, [(*row, "xx") for row in rows])
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = load_tokenizer(byte_tokenizer)
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected


def test_redaction_updates_n_chars(spark):
    documents_df = create_documents_df(spark, ROWS[4:5]).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    redacted_df = corpus_pipeline.remove_secrets(spark, documents_df, "")
    assert (
        redacted_df.dtypes == documents_df.dtypes
        and redacted_df.first().n_chars == len(EXPECTED_DOCUMENTS[5])
    )
