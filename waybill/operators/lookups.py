"""Semi and anti joins for looking up a batch's keys in a potentially much larger table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.sql import is_in
from waybill.operators.frames import aggregate, project
from waybill.operators.sizing import is_small
from waybill.session import materialize

# Kept low because the driver re-collects a broadcast for every action, and a batch runs dozens.
BROADCAST_BYTES = 2 * 2**20
# Limit for key sets used by few actions, where a broadcast avoids shuffling wide or skewed rows.
MAX_BROADCAST_BYTES = 64 * 2**20
_OVERHEAD_BYTES_PER_KEY = 32
# Pushing down more keys would match nearly every row group, if only through false positives.
_MAX_PUSHED_KEYS = 1000
_BLOOM_FILTER_WORDS = 2**18


class KeyBloomFilter:
    """A Bloom filter (2 MB at most) of the keys that occur `at_least` times or more in `keys`.

    Splits a table without a shuffle into `candidates`, which may match, and `others`, which
    definitely do not. The filter has a fixed size, so more keys mean more false positives.
    """

    def __init__(self, keys: DataFrame, at_least: int = 1) -> None:
        self._hash = (
            f"xxhash64({', '.join(f'string({name})' for name in keys.columns)})"
        )
        hashes = project(keys, key_hash=self._hash)
        if at_least > 1:
            hashes = aggregate(hashes, ["key_hash"], n="count(*)").filter(
                f"n >= {at_least}"
            )
        word_index, bitmask = self._place("key_hash")
        words = aggregate(
            hashes, [f"{word_index} AS filter_word"], filter_bits=f"bit_or({bitmask})"
        )
        self._words = F.broadcast(materialize(words))

    def candidates(self, rows: DataFrame) -> DataFrame:
        return self._tested(rows).filter("is_candidate").drop("is_candidate")

    def others(self, rows: DataFrame) -> DataFrame:
        return self._tested(rows).filter("NOT is_candidate").drop("is_candidate")

    def _tested(self, rows: DataFrame) -> DataFrame:
        """Add an `is_candidate` column by probing the filter with a left join.

        A semi join would be pushed below the projection that parses a key, and would re-parse the
        key for every bit.
        """
        word_index, bitmask = self._place(self._hash)
        joined = rows.join(self._words, F.expr(f"filter_word = {word_index}"), "left")
        return project(
            joined,
            *rows.columns,
            is_candidate=f"(~nvl(filter_bits, 0) & {bitmask}) = 0",
        )

    @staticmethod
    def _place(key_hash: str) -> tuple[str, str]:
        """Return SQL for the index of a hash's 64-bit word and for its three-bit mask."""
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        return f"({key_hash} & {_BLOOM_FILTER_WORDS - 1})", f"({' | '.join(bits)})"


def key_set(keys: DataFrame, max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize the distinct rows of `keys` for use in semi and anti joins.

    If its measured size is small enough, the set is broadcast so the large table is not shuffled.
    Otherwise it gets a sort-merge join hint, regardless of the optimizer's size estimate.
    """
    distinct_keys = materialize(keys.distinct())
    size_bytes = _measure_key_bytes(distinct_keys)
    if size_bytes is None:
        # A provably empty relation lets the optimizer eliminate the join, and often the scan.
        return distinct_keys.filter("false")
    return (
        F.broadcast(distinct_keys)
        if size_bytes <= max_broadcast_bytes
        else distinct_keys.hint("merge")
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in `keys`, joining on all of its columns."""
    return rows.join(keys, keys.columns, "left_semi")


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like `semi_join` for a `key_set` of any size, but shuffles few non-matching rows."""
    if is_small(rows) or (_measure_key_bytes(keys) or 0) <= BROADCAST_BYTES:
        return semi_join(rows, keys)
    # Keys are distinct, so an inner join is safe. A semi join would be pushed below the filter.
    return KeyBloomFilter(keys).candidates(rows).join(keys, keys.columns)


def pushdown_semi_join(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Like `bloom_semi_join`, but pushes a small `key_set` down to the table scan as a predicate.

    The scan can then skip row groups using their statistics and Bloom filters.
    """
    column = keys.columns[0]
    values = [value for [value] in keys.select(column).take(_MAX_PUSHED_KEYS + 1)]
    if len(values) <= _MAX_PUSHED_KEYS:
        return semi_join(stored.filter(is_in(column, values)), keys)
    return bloom_semi_join(stored, keys)


def anti_join_existing(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch rows that have no match in `existing`, joining on all of its columns.

    A large `existing` table is first filtered to the batch's keys. Usually few of them match, so
    neither that table nor the batch's wide rows need a shuffle.
    """
    if not is_small(existing):
        batch_keys = key_set(batch.select(*existing.columns), MAX_BROADCAST_BYTES)
        existing = key_set(semi_join(existing, batch_keys), MAX_BROADCAST_BYTES)
    return batch.join(existing, existing.columns, "left_anti")


def _measure_key_bytes(keys: DataFrame) -> int | None:
    key_bytes = f"octet_length(concat_ws('', {', '.join(keys.columns)}))"
    [[size_bytes]] = keys.selectExpr(
        f"sum({key_bytes} + {_OVERHEAD_BYTES_PER_KEY})"
    ).collect()
    return size_bytes
