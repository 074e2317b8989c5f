"""Convert raw documents to packed training sequences in five materialized stages.

Run it with `spark-submit corpus_pipeline.py TABLES OUTPUT`, where TABLES holds `documents.parquet`.
Every stage except the last preserves its input columns. All stages drop rows with a null id,
treat null text as empty, and return an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import stored
from waybill.llm.exact_duplicates import drop_exact_duplicates
from waybill.llm.language import filter_by_language_score, train_language_model
from waybill.llm.near_duplicates import drop_near_duplicates
from waybill.llm.packing import pack_documents
from waybill.llm.queries import BYTE_TOKENIZER, HOLDOUT_CONDITION, read_documents
from waybill.llm.secret_scan import redact_secrets
from waybill.llm.tokenizing import read_tokenizer
from waybill.session import get_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose top language score is below 0.5."""
    return filter_by_language_score(
        docs, train_language_model(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present, without dropping documents."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and position in a packed sequence of up to 2,048 tokens."""
    pieces_df = pack_documents(docs, read_tokenizer(BYTE_TOKENIZER), end_id=1)
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in `sf_dir`, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
