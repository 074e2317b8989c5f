"""JSON payload queries: validation reports, typed views and undeclared fields."""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.schema_check import Schema
from waybill.plans import validation
from waybill.queries import inputs
from waybill.reports import payloads
from waybill.sources.data_model import read_attributes
from waybill.streams import PRODUCTS
from waybill.tables import (
    CLEANSED_STATUS,
    LANDING_FILES,
    MODEL_ATTRIBUTES,
    RAW_PRODUCTS,
    RAW_STATUS,
)


def validate_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """List all event schema violations outside product lines, without ingesting any files."""
    return validation.get_field_errors(
        inputs.read_for_parsing(spark, folder, LANDING_FILES)
    )


def validate_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List the invalid lines and line fields in the pending products files."""
    return validation.get_line_errors(
        inputs.read_for_parsing(spark, folder, LANDING_FILES)
    )


def validate_with_supplied_schema(
    spark: SparkSession,
    folder: str,
    schema: Schema | None = None,
    event_type: str = PRODUCTS.name,
) -> DataFrame:
    """Validate every pending file in a stream's folder against the given JSON Schema.

    Defaults to the stricter products schema bundled with this package.
    """
    if schema is None:
        schema = json.loads(
            files(__name__).joinpath("strict_products.schema.json").read_text()
        )
    landing_files = inputs.read_for_parsing(spark, folder, LANDING_FILES)
    return validation.verdicts(landing_files, event_type, schema)


def typed_status_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the raw status log into typed columns with deterministic keys."""
    return payloads.parse_status_columns(
        inputs.read_for_parsing(spark, folder, RAW_STATUS)
    )


def event_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the raw products log into one typed row per line, with deterministic keys."""
    return payloads.explode_keyed_lines(
        inputs.read_for_parsing(spark, folder, RAW_PRODUCTS)
    )


def unknown_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find payload fields not declared in the schema, and the offset where each first appears."""
    return payloads.find_undeclared_fields(
        inputs.read_raw_logs(spark, folder, for_parsing=True)
    )


def map_payloads_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Extract header and status attributes from cleansed status events using the model mappings."""
    model = inputs.read_table(spark, folder, MODEL_ATTRIBUTES)
    attributes = read_attributes(model, ["shipment", "shipment_status"])
    cleansed = inputs.read_for_parsing(spark, folder, CLEANSED_STATUS)
    return payloads.extract_mapped_attributes(cleansed, attributes)
