"""Exact bitmap sets of document ids, for filtering documents without shuffling their text.

Each row of a set is a bitmap over a *block* of 64 consecutive ids. With dense ids, any subset of
about 70 million documents is therefore small enough to broadcast. The size is still checked, and
larger sets fall back to a shuffle join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators import lookups
from waybill.operators.frames import aggregate

key_set = partial(lookups.key_set, max_broadcast_bytes=lookups.MAX_BROADCAST_BYTES)

ID_BLOCK = "shiftright(bigint(doc_id), 6)"
ID_BIT = "shiftleft(1L, int(bigint(doc_id) & 63))"


def build_id_bitmaps(rows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `doc_id` values into an `id_bits` bitmap, grouped by `keys` and `id_block`."""
    return aggregate(
        rows, [*keys, f"{ID_BLOCK} AS id_block"], id_bits=f"bit_or({ID_BIT})"
    )


class IdSet:
    """The set of `doc_id` values in a DataFrame, materialized once."""

    def __init__(self, rows: DataFrame) -> None:
        self._blocks = key_set(build_id_bitmaps(rows))

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set, preserving all columns."""
        return self._join(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is non-null and not in the set, preserving all columns."""
        return self._join(rows.filter("doc_id IS NOT NULL"), "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        doc_id = rows["doc_id"].cast("long")
        blocks = self._blocks
        in_block = F.shiftright(doc_id, 6) == blocks["id_block"]
        is_bit_set = (
            F.bit_get(blocks["id_bits"], doc_id.bitwiseAND(63).cast("int")) == 1
        )
        return rows.join(blocks, in_block & is_bit_set, how)
