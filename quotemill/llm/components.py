"""Group duplicates into connected components using the edges between them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.llm.frames import lookup_join, salted_lookup_join
from quotemill.operators.components import connected_components
from quotemill.session import Materializer, materialize

EDGE_SCHEMA = "node bigint, parent bigint"

# Maximum number of edges that a task buffers in memory.
EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` always maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    union_find = UnionFind(len(nodes))
    union_find.unite(*endpoints.reshape(2, -1))
    parents = nodes[union_find.roots]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)


def components(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return an edge from each ``node`` to the smallest node in its connected component, excluding self-loops.

    ``edges`` must be materialized and match `EDGE_SCHEMA`. Each task first contracts its edges locally, so the
    distributed star algorithm only has to merge components that span several tasks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    n_tasks = max(1, math.ceil(edges.count() / links_per_task))
    return connected_components(
        edges.select("node", "parent")
        .coalesce(n_tasks)
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def resolve_duplicates(
    edges: DataFrame, ids: DataFrame, store: Materializer
) -> DataFrame:
    """Return every ``row`` except the first of each component, with that first row's ``id`` as ``component_id``."""
    star_edges = store(components(edges))
    duplicate_counts = store(star_edges.groupBy("parent").count())
    roots = store(
        lookup_join(
            ids.selectExpr("row AS parent", "id AS component_id"),
            duplicate_counts,
            "parent",
        )
    )
    duplicates = salted_lookup_join(
        star_edges, roots, ["parent"], "count", spread_by="node"
    )
    return materialize(
        duplicates.selectExpr("node AS row", "component_id", "true AS is_duplicate")
    )
