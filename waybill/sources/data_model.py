"""The curated layer's declared data model, which jobs read as configuration."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from waybill.functions.sql import is_in

# A model has one row per table column. Models over this limit are rejected, not truncated.
MAX_ATTRIBUTES = 10_000

# Maps model data types to Spark SQL types.
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "TIMESTAMPTZ": "timestamp",
}


class Attribute(NamedTuple):
    """A column definition for an entity in the data model."""

    attribute_key: str
    entity_name: str
    attribute_name: str
    data_type: str
    mandatory: bool
    key_type: str | None
    source_mapping: str | None


def read_attributes(model: DataFrame, entities: Iterable[str]) -> list[Attribute]:
    """Return the attributes declared for the given entities in the `model_attributes` table."""
    attributes = model.filter(is_in("entity_name", entities)).select(*Attribute._fields)
    rows = attributes.take(MAX_ATTRIBUTES + 1)
    if len(rows) > MAX_ATTRIBUTES:
        raise ValueError(f"the model declares more than {MAX_ATTRIBUTES} attributes")
    return [Attribute(*row) for row in rows]
