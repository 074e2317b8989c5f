"""Synthetic test tables designed to maximize collisions and edge cases.

Ids, timestamps and names have low cardinality, so ties, duplicate event ids and product key
collisions are common. The data is skewed, with a third of the events on one shipment, and some
files are deliberately corrupted.
"""

from __future__ import annotations

import json
import random
import uuid
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow
from pyarrow import parquet

from waybill import tables
from waybill.functions.keys import KEY_NAMESPACE
from waybill.streams import SHIPMENT_STATUSES, SHIPMENT_TYPES, STATUS, STREAMS
from waybill.tables import Table

Row = dict[str, Any]

# ("a", "bc") and ("ab", "c") share a key. The last two ids sort differently in UTF-8 and UTF-16.
EDGE_CASE_BUSINESS_IDS = [
    "a",
    "ab",
    "abc",
    "A",
    "a ",
    "",
    "\u00e9",
    "e\u0301",
    'q"\\',
    "\uffee",
    "\U0001f4e6",
]
EDGE_CASE_PRODUCT_IDS = ["bc", "c", "", "bcd", "cd", "d", "p,1", "P"]
EVENT_NAMES = ["moved", "Moved", "moved ", ""]
FILE_NAMES = [
    "f",
    "F",
    "x,y",
    "z,,a",
    "_under",
    ".dot",
    "a b+%20",
    "c:d",
    "[g]*",
    "\u00fc",
    "\U0001f4e6",
]
INVALID_VALUES = [
    None,
    5,
    True,
    [],
    {},
    "",
    "Start",
    "2026-02-30T00:00:00Z",
    "2026-10-01 00:00:00Z",
]
INVALID_PRODUCT_LINES = [
    None,
    "line",
    [],
    {},
    {"product_id": 1, "product_quantity": "7"},
    {"product_id": None, "product_quantity": 2.5},
    {"Product_id": "p", "product_quantity": 2**31},
    {"product_id": "p", "product_quantity": True},
]
EXTRA_FIELDS = {
    "trace.id": "t",
    "carrier_code": "c\u00e9",
    "producer": {"app": "x", "n": [1, None]},
    "Status": None,
    "weight": 1.5,
    "tags": [],
    "insured": False,
}

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
}
_NOT_EXPORTED = ("rules", "meta_source_file_paths")


def key(*parts: str) -> str:
    return str(uuid.uuid5(KEY_NAMESPACE, "".join(parts)))


def export_tables(folder: Path, rows: dict[Table, list[Row]]) -> Path:
    """Write one Parquet file per exported table, including tables with no rows."""
    for table in tables.EXPORTED_TABLES:
        columns = [
            (n, _ARROW_TYPES[t])
            for n, t in table.columns.items()
            if n not in _NOT_EXPORTED
        ]
        arrow_table = pyarrow.Table.from_pylist(
            rows.get(table, []), pyarrow.schema(columns)
        )
        parquet.write_table(arrow_table, folder / f"{table.name}.parquet")
    return folder


def generate_edge_case_rows(seed: int) -> dict[Table, list[Row]]:
    """Generate edge-case rows for every exported table."""
    generator = _RowGenerator(seed)
    rows = {tables.LANDING_FILES: [generator.landing_file() for _ in range(400)]}
    for stream in STREAMS:
        rows[stream.raw] = [
            generator.raw(stream.name, n) for n in generator.sample(range(1, 700), 330)
        ]
        id_pairs = zip(
            generator.sample(range(1, 600), 300), generator.sample(range(400), 300)
        )
        rows[stream.cleansed] = [
            generator.cleansed(stream.name, n, f"e{e}") for n, e in id_pairs
        ]
    for table in tables.CURATED_TABLES:
        rows[table] = generator.curated(table)
    rows[tables.QUARANTINE] = [
        generator.rejection(n) for n in generator.sample(range(1, 300), 120)
    ]
    rows[tables.RUN_HISTORY] = [
        generator.batch(n) for n in generator.sample(range(1, 900), 150)
    ]
    rows[tables.MODEL_ATTRIBUTES] = generator.model()
    return rows


class _RowGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self._paths: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def time(self) -> datetime:
        days = self.choice([-30, -14, -1, 0, 0, 1, 6, 7])
        micros = self.choice([0, 0, -1, 500_000])
        return datetime(2026, 10, 1, tzinfo=UTC) + timedelta(
            days=days, microseconds=micros
        )

    def time_text(self) -> str:
        tz = timezone(timedelta(minutes=self.choice([0, 0, 330, -480])))
        return self.time().astimezone(tz).isoformat().replace("+00:00", "Z")

    def business_id(self) -> str:
        return self.choice(
            ["hot", self.choice(EDGE_CASE_BUSINESS_IDS), f"s{self.randrange(90)}"]
        )

    def new_path(self, event_type: str, day: Any = "2026-08-01") -> str:
        file_name = f"{self.choice(FILE_NAMES)}{len(self._paths)}"
        self._paths.append(f"pending/{event_type}/dt={day}/{file_name}.json")
        return self._paths[-1]

    def path(self, event_type: str) -> str:
        """Return a new path, or occasionally reuse an existing one from any stream or table."""
        candidates = self.choice([self._paths, self._paths[-20:]])
        return (
            self.choice(candidates) if self.chance(0.3) else self.new_path(event_type)
        )

    def path_list(self, *paths: str) -> str:
        extra_paths = self.choices(
            ["", *self.sample(self._paths, 3)], k=self.randrange(4)
        )
        return ",".join([*paths, *extra_paths])

    def extras(self) -> Row:
        fields = {
            name: value for name, value in EXTRA_FIELDS.items() if self.chance(0.1)
        }
        return fields | ({"carrier_code": 7} if self.chance(0.05) else {})

    def event(self, event_type: str, stored: bool = False) -> Row:
        data = {
            "shipment_id": self.choice(["t1", "t1", "t1", "T1"]),
            "shipment_business_id": self.business_id(),
            "shipment_type": self.choice([*SHIPMENT_TYPES, "return", "return"]),
            **self.extras(),
        }
        if event_type == STATUS.name:
            data["status"] = self.choice(SHIPMENT_STATUSES)
            data["status_timestamp"] = (
                "2026-10-01" if stored and self.chance(0.2) else self.time_text()
            )
        else:
            quantities = [
                1,
                1,
                0,
                -3,
                4.0,
                2**31 - 1,
                -(2**31),
                *([2**31, 10**20] if stored else []),
            ]
            data["products"] = [
                {
                    "product_id": product_id,
                    "product_quantity": self.choice(quantities),
                    **self.extras(),
                }
                for product_id in self.choices(
                    EDGE_CASE_PRODUCT_IDS, k=self.randrange(5)
                )
            ]
        return {
            "event_id": f"e{self.choice([0, self.randrange(400), self.randrange(400)])}",
            "event_name": self.choice(EVENT_NAMES),
            "event_timestamp": self.time_text(),
            "event_data": data,
            **self.extras(),
        }

    def spoil(self, event: Row) -> None:
        data = event["event_data"]
        if "products" in data and self.chance(0.5):
            data["products"].insert(
                self.randrange(3), self.choice(INVALID_PRODUCT_LINES)
            )
        for target in self.choices([event, data], k=self.randrange(3)):
            field_name = self.choice(list(target))
            if self.chance(0.3):
                target[field_name.upper()] = target.pop(field_name)
            else:
                target[field_name] = self.choice(INVALID_VALUES)

    def content(self, event: Row) -> str:
        if self.chance(0.3):
            self.spoil(event)
        text = json.dumps(
            event, indent=self.choice([None, 2]), ensure_ascii=self.chance(0.5)
        )
        corrupted = [
            "",
            " \n",
            "null",
            "7",
            f"[{text}]",
            text * 2,
            text + "]",
            text[:-1],
            "no json",
        ]
        return (
            self.choice(corrupted)
            if self.chance(0.1)
            else text.replace("\n", "\r\n") + "\n"
        )

    def landing_file(self) -> Row:
        event_type = self.choice(
            [stream.name for stream in STREAMS] * 10 + ["Shipment_status"]
        )
        partition_date = self.time().date()
        return {
            "file_path": self.new_path(event_type, partition_date),
            "event_type": event_type,
            "dt": partition_date,
            "arrived_at": self.time(),
            "content": self.content(self.event(event_type)),
        }

    def loaded(self, event_type: str, event: Row) -> Row:
        return {
            "event_id": event["event_id"],
            "event_name": event["event_name"],
            "event_tmst": datetime.fromisoformat(event["event_timestamp"]),
            "event_type": event_type,
            "meta_insert_tmst": self.time(),
            tables.SOURCE_PATH: self.path(event_type),
        }

    def raw(self, event_type: str, offset: int) -> Row:
        event = self.event(event_type, stored=True)
        return self.loaded(event_type, event) | {
            "offset_id": offset,
            "payload": json.dumps(event),
        }

    def rejection(self, quarantine_id: int) -> Row:
        event_type = self.choice(STREAMS).name
        event = self.event(event_type)
        return self.loaded(event_type, event) | {
            "quarantine_id": quarantine_id,
            "payload": self.content(event),
            "error_message": self.choice(
                ["bad", "bad\nmore", "bad\r\nmore", "", "\nlate"]
            ),
            "traceback_message": "",
        }

    def cleansed(self, event_type: str, offset: int, event_id: str) -> Row:
        event = self.event(event_type, stored=True) | {"event_id": event_id}
        data = event["event_data"]
        data["shipment_uuid"] = key(data["shipment_business_id"])
        if event_type == STATUS.name:
            data["shipment_status_uuid"] = key(
                data["shipment_business_id"], data["status"]
            )
        for line in data.get("products", []):
            line["shipment_product_uuid"] = key(
                data["shipment_business_id"], line["product_id"]
            )
        row = self.loaded(event_type, event)
        offsets = [offset, *self.choices(range(1, 130), k=self.choice([0, 2, 60]))]
        return row | {
            "payload_cln": json.dumps(event),
            "raw_offset_id": offset,
            "raw_offset_id_lst": ",".join(map(str, offsets)),
            "meta_update_tmst": self.choice([None, self.time()]),
            tables.PATH_LIST: self.path_list(row[tables.SOURCE_PATH]),
        }

    def curated(self, table: Table) -> list[Row]:
        rows_by_key = {}
        for _ in range(220):
            business_id = self.business_id()
            product_id = self.choice(EDGE_CASE_PRODUCT_IDS)
            status = self.choice([*SHIPMENT_STATUSES, "start", "complete", "Start", ""])
            values = {
                "shipment_uuid": key(business_id),
                "shipment_product_uuid": key(business_id, product_id),
                "shipment_status_uuid": key(
                    business_id, status, self.choice(["", "", "again"])
                ),
                "shipment_business_id": self.choice([business_id, business_id, "twin"]),
                "shipment_technical_id": "t0",
                "shipment_type": self.choice(
                    ["return", "return", "Return", "unknown", ""]
                ),
                "product_id": self.choice([product_id, f"p{self.randrange(60)}"]),
                "product_qty": self.choice([1, 1, 0, -2, 2**31 - 1]),
                "shipment_status": status,
                "shipment_status_tmst": self.time(),
                tables.LATEST_PATH: self.choice(["", *self.sample(self._paths, 5)]),
                tables.EVENT_TYPE_LIST: self.choice(
                    ["", "shipment_status", "x,,shipment_products,x"]
                ),
                tables.PATH_LIST: self.path_list(
                    *self.sample(self._paths, 400 * (business_id == "hot"))
                ),
                tables.ROOT_KEY: key(
                    business_id if self.chance(0.8) else self.business_id()
                ),
                "meta_source_tmst": self.time(),
                "meta_raw_offset_id": self.randrange(1, 300),
                "meta_latest_sp_offset_id": self.randrange(1, 200),
                "meta_latest_ss_offset_id": self.randrange(1, 400),
            }
            row = {
                n: v for n, v in values.items() if n in table.key or self.chance(0.88)
            }
            row |= {"meta_insert_tmst": self.time(), "meta_update_tmst": self.time()}
            rows_by_key[row[table.key[0]]] = row
        return [
            row
            for row in rows_by_key.values()
            for _ in range(self.choice([1, 1, 1, 3]))
        ]

    def batch(self, history_id: int) -> Row:
        stage = self.choice(["cleanse", "curate"])
        environment = self.choice(["dev"] * 4 + ["DEV"])
        status = self.choice(tables.RUN_STATUSES)
        from_id = self.randrange(110)
        id_span = self.choice([-3, 0, 4, 12] + [500] * (status == "failed"))
        return {
            "history_id": history_id,
            "run_id": self.randrange(1, 20),
            "batch_id": self.randrange(1, 4),
            "job_name": f"{stage}_{self.choice(STREAMS).name}_{environment}",
            "status": status,
            "started_at": self.time(),
            "finished_at": self.time(),
            "starting_from_id_exclusive": self.randrange(from_id + 1),
            "from_id_exclusive": from_id,
            "to_id_inclusive": None if self.chance(0.1) else from_id + id_span,
            "rows_read": self.choice([None, 0, 7]),
            "rows_written": self.choice([None, 0, 9]),
            "error_message": self.choice([None, f"error {history_id}"]),
        }

    def model(self) -> list[Row]:
        mappings = [
            None,
            "event_timestamp",
            "event_data.status_timestamp",
            "event_data.carrier_code",
        ]
        mappings += [
            "producer.app",
            "trace.id",
            "event_data",
            "EVENT_ID",
            "event_id.x",
            "it's [0]",
        ]
        return [
            {
                "attribute_key": f"{entity}.{name}",
                "entity_name": entity,
                "attribute_name": name,
                "attribute_order": order,
                "data_type": self.choice(
                    ["VARCHAR", "INTEGER", "BIGINT", "TIMESTAMPTZ", "TEXT"]
                ),
                "mandatory": self.chance(0.6),
                "key_type": self.choice([None, None, "PRIMARY", "NATURAL", "FOREIGN"]),
                "source_mapping": self.choice(mappings),
            }
            for entity, table in zip(
                ["shipment", "shipment_product", "shipment_status"],
                tables.CURATED_TABLES,
            )
            for order, name in enumerate(
                [*list(table.columns)[:-2], "Shipment_UUID", "o'clock ${x}"]
            )
        ]
