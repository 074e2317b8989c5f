"""Compare each query with its SQL definition on exported, dirty, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow
import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import export_tables
from tests.comparing import assert_same_rows, run_sql
from waybill.operators import sizing, skew
from waybill.plans import curated
from waybill.queries.catalog import discover_queries, load_sql_definitions
from waybill.sources.warehouse import Warehouse

Results = dict[str, Future[tuple[pyarrow.Table, pyarrow.Table]]]

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()
# Columns whose values depend on micro-batch boundaries.
NONDETERMINISTIC_COLUMNS = {"stream_ingest": ["offset_id"]}


def run_queries_concurrently(
    spark: SparkSession, folder: Path, query_names: set[str]
) -> Results:
    """Run the queries concurrently, slow ones first, since a single query leaves most cores idle."""

    def run_query(name: str) -> tuple[pyarrow.Table, pyarrow.Table]:
        return QUERIES[name](spark, str(folder)).toArrow(), run_sql(
            DEFINITIONS[name], folder
        )

    ordered_names = sorted(
        query_names, key=lambda name: (not name.startswith("stream"), name)
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in ordered_names}


@pytest.fixture(scope="module", params=["exported", "odd", "awkward", "empty"])
def results(
    request, spark, harsh_spark, data_folder, awkward_folder, tmp_path_factory
) -> Results:
    """Return query results for the selected tests only, so that `-k` skips the other queries."""
    tests = (test for test in request.session.items if test.module is request.module)
    query_names = {test.callspec.params["name"] for test in tests}
    if request.param == "exported":
        return run_queries_concurrently(spark, data_folder / "sf0.01", query_names)
    if request.param == "odd":
        if not (data_folder / "odd").exists():
            pytest.skip("there are no exports with nulls and repeated rows")
        return run_queries_concurrently(spark, data_folder / "odd", query_names)
    if request.param == "empty":
        return run_queries_concurrently(
            spark, export_tables(tmp_path_factory.mktemp("empty"), {}), query_names
        )
    with pytest.MonkeyPatch.context() as patch:
        # Lower the size and hot-key thresholds to exercise the code paths used for large tables.
        patch.setattr(Warehouse, "small_bytes", 0)
        patch.setattr(sizing, "SMALL_BYTES", 0)
        patch.setattr(skew, "HOT_KEY_WEIGHT", 4)
        patch.setattr(skew, "SHARDS_PER_HOT_KEY", 5)
        patch.setattr(curated, "BYTES_PER_SHARD", 500)
        return run_queries_concurrently(harsh_spark, awkward_folder, query_names)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_its_sql_definition(results, name):
    actual, expected = results[name].result()
    assert_same_rows(
        actual.drop_columns(NONDETERMINISTIC_COLUMNS.get(name, [])), expected
    )
