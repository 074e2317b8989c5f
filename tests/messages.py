"""Helpers that build synthetic landing files for small, hand-written test scenarios."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.frames import create_local_df
from waybill.streams import PRODUCTS, STATUS
from waybill.tables import LANDING_FILES

File = dict[str, Any]

DAY = date(2026, 4, 4)


def at_hour(hour: float) -> datetime:
    return datetime(2026, 4, 4, tzinfo=UTC) + timedelta(hours=hour)


def landing_file(stream: str, name: str, content: str, arrival: float = 0) -> File:
    return {
        "file_path": f"pending/{stream}/dt={DAY}/{name}.json",
        "event_type": stream,
        "dt": DAY,
        "arrived_at": at_hour(arrival),
        "content": content,
    }


def _make_event_json(
    event_id: str, shipment: str, hour: float, name: str, kind: str, **extra_fields: Any
) -> str:
    data = {
        "shipment_id": "t1",
        "shipment_business_id": shipment,
        "shipment_type": kind,
    }
    header = {
        "event_id": event_id,
        "event_name": name,
        "event_timestamp": at_hour(hour).isoformat(),
    }
    return json.dumps(header | {"event_data": data | extra_fields}, indent=2)


def make_status_file(
    name: str,
    event_id: str,
    shipment: str,
    status: str = "start",
    *,
    hour: float = 0,
    kind: str = "wholesale",
    arrival: float = 0,
) -> File:
    status_fields = {"status": status, "status_timestamp": at_hour(hour).isoformat()}
    content = _make_event_json(event_id, shipment, hour, status, kind, **status_fields)
    return landing_file(STATUS.name, name, content, arrival)


def make_products_file(
    name: str,
    event_id: str,
    shipment: str,
    products: dict[str, int],
    *,
    hour: float = 0,
    kind: str = "ecommerce",
    arrival: float = 0,
) -> File:
    line_items = [
        {"product_id": product_id, "product_quantity": qty}
        for product_id, qty in products.items()
    ]
    content = _make_event_json(
        event_id, shipment, hour, "allocated", kind, products=line_items
    )
    return landing_file(PRODUCTS.name, name, content, arrival)


def create_files_df(spark: SparkSession, files: list[File]) -> DataFrame:
    return create_local_df(spark, files, LANDING_FILES.schema)


def deliver(root: Path, files: list[File]) -> None:
    for file in files:
        path = root / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["content"])


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only `columns` if given."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=repr)
