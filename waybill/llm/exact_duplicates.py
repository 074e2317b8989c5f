"""Exact deduplication, aggregated in three stages so that large groups do not skew a single task.

A first pass computes only digests. Texts with a unique digest have no duplicates and are never
shuffled. The rest are aggregated within each batch of a task, then by digest and salt, and
finally across salts. Every stage compares the full content and uses the digest only to co-locate
rows, so hash collisions cannot produce false duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import map_slices, stored, select_texts
from waybill.llm.id_sets import IdSet
from waybill.operators.frames import aggregate, project
from waybill.operators.skew import salted_join

_LOCAL_BATCH_BYTES = 16 * 2**20


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def exact_duplicate_groups(
    documents: DataFrame, n_salts: int = 256, digest: Callable[[bytes], bytes] = sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the binary `digest` for each document.

    Texts are duplicates if they are identical after ASCII lowercasing, and the highest id in each
    group is kept. Null and empty texts form one group. Repeated input rows are counted and returned
    once per occurrence. Rows with a null id and all other columns are ignored.
    """

    def digest_texts(batch: pa.RecordBatch) -> dict:
        digests = [digest(content) for content in _normalize_texts(batch).to_pylist()]
        return {"doc_id": batch["doc_id"], "digest": digests}

    texts_df = select_texts(documents)
    digests_df = stored(
        map_slices(texts_df, digest_texts, "doc_id long, digest binary", budget=2**22)
    )
    duplicate_digests_df = stored(
        aggregate(digests_df, ["digest"], n_rows="count(*)").filter("n_rows > 1")
    )
    candidate_ids = IdSet(
        salted_join(
            digests_df, duplicate_digests_df, ["digest"], "left_semi", sizes="n_rows"
        )
    )

    local_groups_df = _group_within_batches(candidate_ids.members(texts_df), digest)
    salted_groups_df = stored(_aggregate_within_salts(local_groups_df, n_salts))
    candidates_df = project(
        salted_groups_df.join(
            _aggregate_across_salts(salted_groups_df), ["digest", "salt_winner"]
        ),
        "digest",
        "keep_id",
        "group_size",
        doc_id="explode(members)",
    )
    unique_df = candidate_ids.others(digests_df)
    grouped_df = candidates_df.unionByName(
        project(unique_df, "*", keep_id="doc_id", group_size="1L")
    )
    return grouped_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return each group's kept row with all its columns, once even if the input repeats it."""
    groups_df = exact_duplicate_groups(documents).filter("group_size > 1")
    duplicate_ids_df = stored(
        aggregate(groups_df, ["doc_id"], n_kept="count_if(kept)").filter("n_kept != 1")
    )
    repeated_ids = IdSet(duplicate_ids_df.filter("n_kept > 1"))
    repeated_df = repeated_ids.members(
        documents.select("doc_id", F.struct("*").alias("row"))
    )
    deduplicated_df = aggregate(repeated_df, ["doc_id"], row="any_value(row)").select(
        "row.*"
    )
    return IdSet(duplicate_ids_df).others(documents).union(deduplicated_df)


def _normalize_texts(batch: pa.RecordBatch) -> pa.Array:
    return pc.ascii_lower(batch["text"]).cast(pa.binary())


def _group_within_batches(
    texts_df: DataFrame, digest: Callable[[bytes], bytes]
) -> DataFrame:
    """Return one row per distinct content in each batch, with its document ids in `members`."""

    def group_by_content(batch: pa.RecordBatch) -> dict:
        ids_by_content: dict[bytes, list[int]] = {}
        for doc_id, content in zip(
            batch["doc_id"].to_pylist(), _normalize_texts(batch).to_pylist()
        ):
            ids_by_content.setdefault(content, []).append(doc_id)
        return {
            "digest": [digest(content) for content in ids_by_content],
            "content": list(ids_by_content),
            "members": list(ids_by_content.values()),
        }

    schema = "digest binary, content binary, members array<long>"
    return map_slices(texts_df, group_by_content, schema, budget=_LOCAL_BATCH_BYTES)


def _aggregate_within_salts(local_groups_df: DataFrame, n_salts: int) -> DataFrame:
    """Add the maximum id and row count per content and salt to each local group.

    Only one row per content and salt retains the content.
    """
    salted_df = project(
        local_groups_df, "*", salt=f"pmod(xxhash64(array_max(members)), {n_salts})"
    )
    window_spec = "PARTITION BY digest, salt, content"
    return project(
        salted_df,
        "digest",
        "members",
        salt_winner=f"max(array_max(members)) OVER ({window_spec})",
        salt_size=f"sum(size(members)) OVER ({window_spec})",
        winning_content=f"if(row_number() OVER ({window_spec} ORDER BY salt) = 1, content, NULL)",
    )


def _aggregate_across_salts(salted_groups_df: DataFrame) -> DataFrame:
    """Map each `salt_winner` to the global `keep_id`. Each group has at most one row per salt."""
    window_spec = "PARTITION BY digest, winning_content"
    return project(
        salted_groups_df.filter("winning_content IS NOT NULL"),
        "digest",
        "salt_winner",
        keep_id=f"max(salt_winner) OVER ({window_spec})",
        group_size=f"sum(salt_size) OVER ({window_spec})",
    )
