"""Connected components of a graph whose nodes are strings or numbers.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in path length.
Each step is an aggregation and a salted join, so the neighbours of a high-degree node are never
collected in a single task. Between iterations, each task also contracts the edges in its own
partition, in chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy
import pyarrow
from pyarrow import compute
from pyspark.sql import DataFrame

from waybill.operators.frames import aggregate, project
from waybill.operators.sizing import SMALL_BYTES, estimate_size_bytes
from waybill.operators.skew import salted_join
from waybill.session import materialize_as_parquet, materialize

_CONTRACTION_PARTITION_BYTES = 32 * 2**20


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its component as `parent`, omitting the minimum itself.

    `edges` must have two non-null columns of the same type. Edge direction and duplicates are
    ignored.
    """
    src_col, dst_col = edges.columns
    parent_edges = project(
        edges.filter(f"{src_col} != {dst_col}"),
        node=f"greatest({src_col}, {dst_col})",
        parent=f"least({src_col}, {dst_col})",
    )
    while True:
        parent_edges = materialize_as_parquet(_contract_partitions(parent_edges))
        if _is_star_forest(parent_edges):
            return parent_edges
        parent_edges = _small_star(
            materialize(_large_star(parent_edges).distinct())
        ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], least_parent="min(parent)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], "left")
    return project(joined, "node", parent="coalesce(least_parent, parent)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _get_min_parents(edges), ["node"])
    return project(
        joined, node="if(parent = least_parent, node, parent)", parent="least_parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (name, has_parent)"
    )
    node_status = aggregate(
        endpoints, ["name"], unsettled="any(has_parent) AND count(*) > 1"
    )
    return node_status.filter("unsettled").isEmpty()


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""

    def build_stars(batches: list[pyarrow.RecordBatch]) -> pyarrow.RecordBatch:
        endpoints = pyarrow.concat_batches(batches).columns
        nodes = pyarrow.concat_arrays(endpoints).unique().sort()
        left, right = (
            compute.index_in(column, nodes).to_numpy() for column in endpoints
        )
        root = numpy.arange(len(nodes))
        while (root[left] != root[right]).any():
            root_pairs = numpy.sort([root[left], root[right]], axis=0)
            numpy.minimum.at(root, root_pairs[1], root_pairs[0])
            while (root[root] != root).any():
                root = root[root]
        children = numpy.flatnonzero(root != numpy.arange(len(nodes)))
        return pyarrow.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )

    def contract(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= _CONTRACTION_PARTITION_BYTES:
                yield build_stars(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield build_stars(buffer)

    # Contracting more edges per task reduces the number of iterations.
    n_partitions = min(estimate_size_bytes(edges) // SMALL_BYTES + 1, 2**31 - 1)
    node_type = edges.schema["node"].dataType.simpleString()
    return edges.coalesce(n_partitions).mapInArrow(
        contract, f"node {node_type}, parent {node_type}"
    )
