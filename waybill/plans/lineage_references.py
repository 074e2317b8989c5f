"""Lineage references: compact list entries that point to a range of files in a lineage table.

Events with the same shipment, stream, name and status form a *series*: under either curation rule,
their files end up in the same lineage lists. The reference `rows:<series>:<first>:<last>`
identifies a series' files within an offset range. References are merged like ordinary paths, so a
list grows by one entry per batch and series while still identifying its row's exact source files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.lists import split_list
from waybill.functions.sql import literal
from waybill.operators.frames import aggregate, project
from waybill.streams import STATUS, Stream
from waybill.tables import PATH_LIST, ROOT_KEY, SOURCE_PATH

_IS_REFERENCE = f"item RLIKE {literal('^rows:[0-9a-f]{32}:[0-9]+:[0-9]+$')}"
# Offsets per range join bucket. Bucketing spreads a hot series across partitions to reduce skew.
_RANGE_BUCKET_SIZE = 2**14


def series_expr(stream: Stream) -> str:
    """Return the SQL expression for a typed event's series id."""
    key_cols = (
        ["shipment_status_uuid", "event_name"] if stream.name == STATUS.name else []
    )
    return f"md5(concat({', '.join([ROOT_KEY, *key_cols])}))"


def build_lineage_references(events: DataFrame) -> DataFrame:
    """Build one `reference` per `series`, covering the source files of its events."""
    reference = "concat_ws(':', 'rows', series, min(raw_offset_id), max(raw_offset_id))"
    return aggregate(events, ["series"], reference=reference)


def direct_file_paths_expr(path_list: str) -> str:
    """Return a SQL expression for the file paths in a lineage list, excluding references."""
    return f"filter({split_list(path_list)}, item -> NOT {_IS_REFERENCE})"


def resolve_lineage_references(rows: DataFrame, lineage_rows: DataFrame) -> DataFrame:
    """Expand each reference in the path list to one row per `file_path`, dropping the list."""
    other_cols = [name for name in rows.columns if name != PATH_LIST]
    references = f"explode(filter({split_list(PATH_LIST)}, item -> {_IS_REFERENCE}))"
    ranges = project(
        project(rows, *other_cols, item=references).distinct(),
        *other_cols,
        series="split_part(item, ':', 2)",
        first_offset="bigint(split_part(item, ':', 3))",
        last_offset="bigint(split_part(item, ':', 4))",
    )
    buckets = f"explode(sequence(first_offset DIV {_RANGE_BUCKET_SIZE}, last_offset DIV {_RANGE_BUCKET_SIZE}))"
    files = project(
        lineage_rows,
        "series",
        "raw_offset_id",
        file_path=SOURCE_PATH,
        stretch=f"raw_offset_id DIV {_RANGE_BUCKET_SIZE}",
    )
    joined = project(ranges, "*", stretch=buckets).join(files, ["series", "stretch"])
    in_range = joined.filter("raw_offset_id BETWEEN first_offset AND last_offset")
    return in_range.select(*other_cols, "file_path")
