"""Helpers for lineage lists stored as comma-separated strings."""

from __future__ import annotations


def split_list(text: str) -> str:
    """Split a comma-separated list into an array, dropping empty items. Null gives an empty array."""
    return f"array_remove(split(coalesce({text}, ''), ','), '')"


def join_list(items: str) -> str:
    """Join an array of strings or numbers into a comma-separated list."""
    return f"array_join(cast({items} AS array<string>), ',')"


def sorted_union(left: str, right: str, *, ascending: bool) -> str:
    """Return the sorted, deduplicated union of two arrays. Strings sort in byte order."""
    return f"sort_array(array_union({left}, {right}), {ascending})"


def merge_lists(left: str, right: str, *, ascending: bool) -> str:
    """Merge two comma-separated lists into one sorted, deduplicated list."""
    return join_list(
        sorted_union(split_list(left), split_list(right), ascending=ascending)
    )
