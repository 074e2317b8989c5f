"""Parquet layout options for efficient key lookups and bounded memory use on read."""

from __future__ import annotations

from waybill.tables import PATH_LIST, ROOT_KEY, Table

# By default the writer buffers up to 10,000 rows between page size checks.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}

# A read batch holds thousands of rows but never spans row groups. Snappy compresses at most 22:1,
# so without dictionary encoding such a row group decompresses to under 200 MB plus a few rows.
_REPEATED_LIST_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": str(8 * 2**20),
    f"parquet.enable.dictionary#{PATH_LIST}": "false",
}


def get_parquet_options(table: Table) -> dict[str, str]:
    """Return the Parquet writer options for a table.

    String keys get Bloom filters because min/max statistics are ineffective for pruning on them.
    """
    options = {"compression": "zstd", "parquet.bloom.filter.adaptive.enabled": "true"}
    for column in {table.key[0], ROOT_KEY}:
        if table.columns.get(column) == "string":
            options |= {
                f"parquet.bloom.filter.enabled#{column}": "true",
                f"parquet.bloom.filter.fpp#{column}": "0.0001",
                f"parquet.bloom.filter.candidates.number#{column}": "10",
            }
    if PATH_LIST in table.columns:
        options |= _LARGE_ROW_OPTIONS
    return options | _REPEATED_LIST_OPTIONS if table.repeats_lists else options
