"""The corpus operators as functions of `(spark, folder)`, over the folder's `documents.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.sql import is_in, literal
from waybill.llm.corpus import stored
from waybill.llm.exact_duplicates import exact_duplicate_groups
from waybill.llm.language import identify_languages, train_language_model
from waybill.llm.near_duplicates import near_duplicate_groups
from waybill.llm.packing import pack_documents
from waybill.llm.quality import score_quality
from waybill.llm.secret_scan import BASE_RULES, scan_secrets
from waybill.llm.token_files import read_token_files, write_token_files
from waybill.llm.tokenizing import read_tokenizer
from waybill.llm.word_table import decode_documents, build_word_index
from waybill.operators.frames import project
from waybill.operators.sizing import estimate_size_bytes, repartition_small_scan
from waybill.session import new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Hold out 25% of the documents from training so that models can be evaluated on them.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"

_MIN_BYTES_PER_PART = 16 * 2**20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on `labels.parquet`."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    scored = score_quality(read_documents(spark, folder), labels, threshold=0.7)
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 85% on three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, folder), shingle_words=3, min_percent=85
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, returning base-rule counts and digest, plus all spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [rule.kind for rule in BASE_RULES]
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = {literal(kind)})))"
        for kind in kinds
    }
    base_spans = f"filter(spans, s -> {is_in('s.kind', kinds)})"
    return project(
        scan_secrets(read_documents(spark, folder)),
        "doc_id",
        **counts,
        base_sha256=f"sha2({format_spans(base_spans)}, 256)",
        spans=format_spans("spans"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write Huffman-coded token files, then read back each document's offset and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    tokenizer = read_tokenizer(BYTE_TOKENIZER)
    write_token_files(read_documents(spark, folder), tokenizer, output_dir, end_id=0)
    decoded = read_token_files(spark, output_dir)
    return project(decoded, "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the `lang` column."""
    documents = read_documents(spark, folder)
    model = train_language_model(documents.filter(f"NOT {HOLDOUT_CONDITION}"))
    predictions = identify_languages(documents, model)
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, ignoring ASCII case."""
    groups = exact_duplicate_groups(read_documents(spark, folder))
    return project(groups, "* EXCEPT (digest)", text_sha256="lower(hex(digest))")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_documents(spark, folder), read_tokenizer(BYTE_TOKENIZER), end_id=1
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def word_bpe_round_trip(
    spark: SparkSession, folder: str, max_parts: int = 4
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text.

    The corpus is processed in up to `max_parts` parts, so only one part's shuffle files exist at
    a time.
    """
    tokenizer = read_tokenizer(WORD_TOKENIZER)
    documents = read_documents(spark, folder)
    n_parts = min(max_parts, estimate_size_bytes(documents) // _MIN_BYTES_PER_PART + 1)
    index = build_word_index(documents, tokenizer)
    digests = [
        project(
            decode_documents(index.encode(part, n_parts, bundled=True), tokenizer),
            "doc_id",
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(array_join(cast(ids AS array<string>), ' '), 256)",
            decoded_sha256="sha2(text, 256)",
        )
        for part in range(n_parts)
    ]
    return stored(*digests)
