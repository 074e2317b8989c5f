"""Curated-layer data quality checks, validation against the data model, and table profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from waybill.functions.sql import is_in, literal
from waybill.operators.checks import (
    TableChecks,
    run_checks,
    count_values,
    find_orphan_rows,
)
from waybill.operators.frames import aggregate, create_local_df, project, union_all
from waybill.sources.data_model import SPARK_TYPES, Attribute
from waybill.streams import SHIPMENT_STATUSES, SHIPMENT_TYPES, STREAMS
from waybill.tables import (
    CUR_PRODUCT,
    CUR_SHIPMENT,
    CUR_STATUS,
    CURATED_TABLES,
    LATEST_PATH,
    RUN_HISTORY,
    RUN_STATUSES,
    Table,
)

TableFrames = Mapping[Table, DataFrame]

ENTITIES = {table.name.removeprefix("cur_"): table for table in CURATED_TABLES}
CHILD_TABLES = (CUR_PRODUCT, CUR_STATUS)
UNIQUE_COLUMNS = {
    CUR_SHIPMENT: ("shipment_uuid", "shipment_business_id"),
    CUR_PRODUCT: ("shipment_product_uuid",),
    CUR_STATUS: ("shipment_status_uuid", "meta_raw_offset_id"),
}
ACCEPTED_VALUES = {
    CUR_SHIPMENT: ("shipment_type", SHIPMENT_TYPES),
    CUR_STATUS: ("shipment_status", SHIPMENT_STATUSES),
    RUN_HISTORY: ("status", RUN_STATUSES),
}
_PARENT_KEY = "shipment_uuid"


def get_required_columns(table: Table) -> list[str]:
    """Return a curated table's columns except the header offsets, as a header needs only one stream."""
    optional = {stream.header_offset for stream in STREAMS}
    return [name for name in table.columns if name not in optional]


def count_nulls(tables: TableFrames) -> DataFrame:
    """Count the nulls in every required curated column."""
    checks = [
        TableChecks(t.name, tables[t], not_null=get_required_columns(t))
        for t in CURATED_TABLES
    ]
    results = run_checks(checks)
    return project(
        results,
        "table_name",
        "column_name",
        "n_rows",
        n_nulls="n_failures",
        passed="n_failures = 0",
    )


def find_duplicate_values(tables: TableFrames) -> DataFrame:
    """Find duplicate values in curated columns that must be unique."""
    counts = union_all(
        count_values(t.name, tables[t], columns)
        for t, columns in UNIQUE_COLUMNS.items()
    )
    return counts.filter("n_rows > 1").withColumnRenamed("value", "key_value")


def find_orphan_children(tables: TableFrames) -> DataFrame:
    """Find product and status rows that reference a shipment with no header."""
    children = union_all(
        project(
            tables[t],
            f"{literal(t.name)} AS table_name",
            f"{t.key[0]} AS row_uuid",
            _PARENT_KEY,
        )
        for t in CHILD_TABLES
    )
    child_counts = aggregate(children, children.columns, n_rows="count(*)")
    orphans = find_orphan_rows(
        child_counts, _PARENT_KEY, tables[CUR_SHIPMENT].select(_PARENT_KEY)
    )
    return orphans.select(*child_counts.columns)


def breaches(tables: TableFrames, run_time: datetime) -> DataFrame:
    """Return one row per curated row and column that violates a not-null or foreign key constraint.

    `touched` is true if the run at `run_time` wrote the row. Offset columns may be null here.
    """

    def build_violations(
        table: Table, df: DataFrame, column_name_expr: str, rule: str
    ) -> DataFrame:
        return project(
            df,
            table_name=literal(table.name),
            row_uuid=table.key[0],
            column_name=column_name_expr,
            rule=literal(rule),
            touched=f"meta_update_tmst <=> {literal(run_time)}",
            meta_source_latest_file_path=LATEST_PATH,
        )

    def find_nulls(table: Table) -> DataFrame:
        required_columns = (
            name for name in table.columns if not name.endswith("_offset_id")
        )
        null_checks = ", ".join(
            f"if({name} IS NULL, {literal(name)}, NULL)" for name in required_columns
        )
        return build_violations(
            table,
            tables[table],
            f"explode(array_compact(array({null_checks})))",
            "not_null",
        )

    def find_orphans(table: Table) -> DataFrame:
        children = tables[table].select(
            *table.key, _PARENT_KEY, "meta_update_tmst", LATEST_PATH
        )
        orphans = find_orphan_rows(
            children, _PARENT_KEY, tables[CUR_SHIPMENT].select(_PARENT_KEY)
        )
        return build_violations(table, orphans, literal(_PARENT_KEY), "relationships")

    return union_all(
        [*map(find_nulls, CURATED_TABLES), *map(find_orphans, CHILD_TABLES)]
    ).distinct()


def count_enum_values(tables: TableFrames) -> DataFrame:
    """Count each value in the enum columns and flag whether it is an accepted value."""
    return union_all(
        project(
            count_values(table.name, tables[table], [column]),
            "*",
            accepted=is_in("value", accepted_values),
        )
        for table, (column, accepted_values) in ACCEPTED_VALUES.items()
    ).withColumnRenamed("value", "found_value")


def model_tests(tables: TableFrames) -> DataFrame:
    """Return the result of every declared test on the two staging and three curated models."""
    offset_columns = ["raw_offset_id"]
    checks = [
        TableChecks(s.staged.name, tables[s.staged], offset_columns, offset_columns)
        for s in STREAMS
    ]
    for table in CURATED_TABLES:
        foreign_keys = [_PARENT_KEY] if table in CHILD_TABLES else []
        checks.append(
            TableChecks(
                table.name,
                tables[table],
                get_required_columns(table),
                table.key,
                foreign_keys,
            )
        )
    results = run_checks(checks, tables[CUR_SHIPMENT].select(_PARENT_KEY))
    return results.withColumnRenamed("table_name", "model")


def compare_tables_to_model(
    tables: TableFrames, attributes: Sequence[Attribute]
) -> DataFrame:
    """Compare the curated tables, read with their stored schemas, to the declared attributes.

    Return each column's `finding` and its violation counts for the model's constraints.
    """
    findings, checks = [], []
    for entity, table in ENTITIES.items():
        stored_types = dict(tables[table].dtypes)
        declared = {a.attribute_name: a for a in attributes if a.entity_name == entity}
        for name in declared | stored_types:
            finding = _classify_column(declared.get(name), stored_types.get(name))
            findings.append(
                {"table_name": entity, "column_name": name, "finding": finding}
            )
        matched = {
            name: attribute
            for name, attribute in declared.items()
            if name in stored_types
        }
        checks.append(
            TableChecks(
                entity,
                tables[table],
                not_null=[name for name, a in matched.items() if a.mandatory],
                unique=[
                    name
                    for name, a in matched.items()
                    if a.key_type in ("PRIMARY", "NATURAL")
                ],
                relationships=[
                    name for name, a in matched.items() if a.key_type == "FOREIGN"
                ],
            )
        )
    headers = tables[CUR_SHIPMENT]
    parent_key = _PARENT_KEY if _PARENT_KEY in headers.columns else "NULL"
    results = run_checks(checks, headers.selectExpr(f"string({parent_key})"))
    schema = "table_name string, column_name string, finding string"
    return aggregate(
        union_all([create_local_df(headers.sparkSession, findings, schema), results]),
        ["table_name AS entity_name", "column_name AS attribute_name"],
        finding="max(finding)",
        n_nulls="max(n_failures) FILTER (WHERE test = 'not_null')",
        n_repeated="max(n_failures) FILTER (WHERE test = 'unique')",
        n_orphans="max(n_failures) FILTER (WHERE test = 'relationships')",
    )


def summarize_tables(tables: TableFrames) -> DataFrame:
    """Return the row count, key count and time range of each table, including empty tables."""
    profiles = []
    for table, df in tables.items():
        key_column = table.key[0] if table in CURATED_TABLES else "event_id"
        time_column = "meta_source_tmst" if table in CURATED_TABLES else "event_tmst"
        profiles.append(
            project(
                df,
                table_name=literal(table.name),
                n_rows="count(*)",
                n_keys=f"count(DISTINCT {key_column})",
                first_event_tmst=f"min({time_column})",
                last_event_tmst=f"max({time_column})",
                last_insert_tmst="max(meta_insert_tmst)",
            )
        )
    return union_all(profiles)


def _classify_column(attribute: Attribute | None, stored_type: str | None) -> str:
    if attribute is None:
        return "extra_column"
    if stored_type is None:
        return "missing_column"
    return "ok" if SPARK_TYPES.get(attribute.data_type) == stored_type else "wrong_type"
