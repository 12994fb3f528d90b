"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

The upper levels of the tree are DataFrames. An oversized cell is split around centres sampled from its members, and
candidate cell pairs are expanded into child pairs and pruned by their covering radii. A cell that fits in one task
becomes a `CoverTree` whose radii halve at each level, and each remaining pair of trees is traversed in one task.

Pruning efficiency depends on the data. Vectors that are clustered or have a low intrinsic dimension are cheap to
process. For uniformly distributed high-dimensional vectors, no exact method prunes well and the cost is quadratic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.sql import literal, aliased_columns, with_columns
from quotemill.llm.batches import (
    matrix_to_list_column,
    list_column_to_matrix,
    concat_ranges,
)
from quotemill.llm.components import UnionFind, resolve_duplicates
from quotemill.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_tree,
    chord_distance,
    l2_normalize,
    find_similar_node_pairs,
    deserialize_tree,
)
from quotemill.llm.frames import wrap_with_row_id, lookup_join, salted_lookup_join
from quotemill.session import Materializer, materialize, working_tables

# Maximum number of vectors in one task's tree, and maximum number of children per upper-level cell.
TREE_SIZE = 8_192
FAN_OUT = 64

IS_VALID_VECTOR = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x <> 0)"


def _deduplicate_vectors(
    df: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct valid vector's first ``row`` and count (``weight``), and edges to it from its duplicates."""
    valid_df = df.selectExpr("row", "doc.embedding AS vector").filter(IS_VALID_VECTOR)
    points = store(
        valid_df.groupBy("vector").agg(
            *aliased_columns(row="min(row)", weight="count(*)")
        )
    )
    duplicate_groups = store(
        points.filter("weight > 1").withColumnRenamed("row", "parent")
    )
    duplicates = salted_lookup_join(valid_df, duplicate_groups, ["vector"], "weight")
    return points, duplicates.filter("row > parent").selectExpr("row AS node", "parent")


def _assign_to_nearest_centre(members: pa.Table, centres: pa.Table) -> pa.Table:
    """Assign each member to its nearest centre's cell. A hash of both breaks ties, so every cell can be split."""
    points = l2_normalize(list_column_to_matrix(members["vector"]))
    pivots = l2_normalize(list_column_to_matrix(centres["vector"]))
    distances = chord_distance(points @ pivots.T)
    jitter = (
        (members["draw"].to_numpy()[:, None] * (centres["child"].to_numpy() | 1))
        / 2.0**63
        * DISTANCE_TOLERANCE
    )
    nearest = (distances + jitter).argmin(axis=1)
    assignments = {
        "cell": centres["child"].take(nearest),
        "distance": distances[np.arange(len(points)), nearest],
        **{name: members[name] for name in ("row", "weight", "vector")},
    }
    return pa.table(assignments)


def _normalize_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = [
            matrix_to_list_column(l2_normalize(vector.values.to_numpy()[None]))
            for vector in batch["vector"]
        ]
        yield pa.record_batch(
            {
                "parent": batch["cell"],
                "cell": batch["child"],
                "centre": pa.concat_arrays(unit_vectors),
            }
        )


def _split_cells(
    members: DataFrame, tree_size: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split cells of known ``size``. Return the reassigned members and each new cell's centre, radius and size."""
    hashed = with_columns(
        members, draw="xxhash64(cell, row)", batches=f"ceil(size / {tree_size})"
    )
    ranked = with_columns(
        hashed, nth="row_number() OVER (PARTITION BY cell ORDER BY draw, row)"
    )
    sampled = ranked.filter(f"nth <= {FAN_OUT} AND nth <= 2 * batches")
    centres = store(sampled.selectExpr("cell", "batches", "draw AS child", "vector"))
    replicated_centres = centres.selectExpr(
        "cell AS offered_to",
        "explode(sequence(0, batches - 1)) AS batch",
        "child",
        "vector",
    )
    batched = with_columns(hashed, batch="pmod(draw, batches)").groupBy("cell", "batch")
    schema = f"cell bigint, distance double, row bigint, weight bigint, vector {dict(members.dtypes)['vector']}"
    assignments = store(
        batched.cogroup(replicated_centres.groupBy("offered_to", "batch")).applyInArrow(
            _assign_to_nearest_centre, schema
        )
    )
    cell_stats = assignments.groupBy("cell").agg(
        *aliased_columns(size="count(*)", radius="max(distance)")
    )
    normalized_centres = centres.mapInArrow(
        _normalize_centres, "parent bigint, cell bigint, centre array<double>"
    )
    return assignments.drop("distance"), store(
        cell_stats.join(normalized_centres, "cell")
    )


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Expand cell pairs into child pairs, keeping those whose bounding balls are close enough to contain a match."""
    for side in ("a", "b"):
        children = cells.selectExpr(
            f"parent AS {side}", f"struct(cell, centre, radius) AS {side}_child"
        )
        pairs = pairs.join(children, side)
    squared_diffs = (
        "zip_with(a_child.centre, b_child.centre, (x, y) -> (x - y) * (x - y))"
    )
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    prune_bound = f"a_child.radius + b_child.radius + {literal(float(chord_distance(threshold)) + DISTANCE_TOLERANCE)}"
    unique_pairs = pairs.filter("a <> b OR a_child.cell <= b_child.cell")
    candidate_pairs = unique_pairs.filter(
        f"a_child.cell = b_child.cell OR {distance} <= {prune_bound}"
    )
    return candidate_pairs.selectExpr("a_child.cell AS a", "b_child.cell AS b")


def _build_cell_tree(members: pa.Table) -> pa.Table:
    members = members.sort_by("row")
    tree = build_tree(
        members["row"].to_numpy(),
        members["weight"].to_numpy(),
        list_column_to_matrix(members["vector"]),
    )
    return pa.table({"cell": members["cell"][:1], "tree": [tree.to_bytes()]})


def _map_tree_pairs(
    points: DataFrame,
    visit: Callable[[CoverTree, CoverTree, float], Iterator[pa.RecordBatch]],
    schema: str,
    threshold: float,
    tree_size: int,
    store: Materializer,
) -> DataFrame:
    """Call ``visit`` for each pair of trees not pruned by the upper levels, including each tree paired with itself."""
    if not -1 < threshold < 1:
        raise ValueError("threshold must lie between -1 and 1")
    members = points.selectExpr(
        "bigint(size(vector)) AS cell", "row", "weight", "vector"
    )
    roots = members.groupBy("cell").agg(*aliased_columns(size="count(*)"))
    cells = store(
        with_columns(roots, radius="2D", centre="CAST(NULL AS ARRAY<DOUBLE>)")
    )
    pairs = cells.selectExpr("cell AS a", "cell AS b")
    leaf_members = members.limit(0)
    while not (
        oversized := cells.filter(f"size > {tree_size}").select("cell", "size")
    ).isEmpty():
        leaf_members = leaf_members.union(
            salted_lookup_join(members, oversized, ["cell"], "size", "left_anti")
        )
        members, children = _split_cells(
            salted_lookup_join(members, oversized, ["cell"], "size"), tree_size, store
        )
        cells = children.unionByName(
            with_columns(cells.filter(f"size <= {tree_size}"), parent="cell")
        )
        pairs = store(_expand_cell_pairs(pairs, cells, threshold))
    trees = store(
        leaf_members.union(members)
        .groupBy("cell")
        .applyInArrow(_build_cell_tree, "cell bigint, tree binary")
    )

    def process_tree_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree_pair = [
            deserialize_tree(serialized.as_py())
            for batch in batches
            for serialized in batch["tree"]
        ]
        return visit(tree_pair[0], tree_pair[-1], threshold)

    pair_cells = store(
        pairs.selectExpr("a", "b", "explode(array_distinct(array(a, b))) AS cell")
    )
    return (
        lookup_join(trees, pair_cells, "cell")
        .groupBy("a", "b")
        .applyInArrow(process_tree_pair, schema)
    )


def _add_to_ranges(
    deltas: np.ndarray, starts: np.ndarray, stops: np.ndarray, amounts: np.ndarray | int
) -> None:
    """Record range additions in a difference array, to be resolved later by a single cumulative sum."""
    np.add.at(deltas, starts, amounts)
    np.subtract.at(deltas, stops, amounts)


def _summarise_edges(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the total weight of each point's matches, including self-matches, and a spanning forest of the edges."""
    trees, right_offset = (
        ([left], 0) if left is right else ([left, right], len(left.ids))
    )
    ids = np.concatenate([tree.ids for tree in trees])
    weights = np.concatenate([tree.weights for tree in trees])
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    match_weights = np.zeros(len(ids) + 1, np.int64)
    chain_deltas = np.zeros(len(ids) + 1, np.int64)
    union_find = UnionFind(len(ids))
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        left_start = left.start[left_nodes]
        right_start = right.start[right_nodes] + right_offset
        left_stop = left_start + left.size[left_nodes]
        right_stop = right_start + right.size[right_nodes]
        _add_to_ranges(
            match_weights,
            left_start,
            left_stop,
            prefix_sums[right_stop] - prefix_sums[right_start],
        )
        if left is not right:
            _add_to_ranges(
                match_weights,
                right_start,
                right_stop,
                prefix_sums[left_stop] - prefix_sums[left_start],
            )
        # Connect all points of two matching nodes: union their first points, then each point with the next in its node.
        union_find.unite(left_start, right_start)
        _add_to_ranges(
            chain_deltas,
            np.r_[left_start, right_start],
            np.r_[left_stop, right_stop] - 1,
            1,
        )
    chain_indices = np.flatnonzero(np.cumsum(chain_deltas))
    union_find.unite(chain_indices, chain_indices + 1)
    match_weights = np.cumsum(match_weights)[:-1]
    yield pa.record_batch(
        {"node": ids, "parent": ids[union_find.roots], "linked": match_weights}
    ).filter(match_weights > 0)


def _list_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[pa.RecordBatch]:
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        for node in np.unique(left_nodes):
            matched_nodes = right_nodes[left_nodes == node]
            right_ids = right.ids[
                concat_ranges(right.start[matched_nodes], right.size[matched_nodes])
            ]
            for left_id in left.ids[left.start[node] :][: left.size[node]]:
                matched_ids = (
                    right_ids[right_ids > left_id] if left is right else right_ids
                )
                yield pa.record_batch(
                    {
                        "node": np.maximum(matched_ids, left_id),
                        "parent": np.minimum(matched_ids, left_id),
                    }
                )


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Group rows whose ``embedding`` values have a cosine similarity of at least ``threshold``, in double precision.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows it matches), ``component_id`` (the smallest id
    in its connected component) and ``kept``, which is true for one row per component. Pairs are never enumerated.

    A vector that is null, empty or zero, or contains a null or non-finite value, matches nothing and is kept. Vectors
    of different lengths never match. Repeated rows match like any other exact duplicates, and one is kept. A row with a
    null id represents its component only if all ids in the component are null; ``component_id`` is then null. Other
    columns are ignored, and empty input produces empty output.
    """
    indexed_df = wrap_with_row_id(vectors, "vec_id")
    ids = indexed_df.selectExpr("row", "doc.vec_id AS id")
    with working_tables(vectors.sparkSession) as store:
        points, exact_duplicates = _deduplicate_vectors(indexed_df, store)
        exact_duplicates = store(exact_duplicates)
        schema = "node bigint, parent bigint, linked bigint"
        edge_summary = store(
            _map_tree_pairs(
                points, _summarise_edges, schema, threshold, tree_size, store
            )
        )
        duplicates = resolve_duplicates(
            edge_summary.filter("node <> parent")
            .drop("linked")
            .union(exact_duplicates),
            ids,
            store,
        )
        match_counts = store(
            edge_summary.groupBy(*aliased_columns(parent="node"))
            .agg(*aliased_columns(n_links="sum(linked) - 1"))
            .filter("n_links > 0")
        )
        canonical_counts = store(
            match_counts.join(exact_duplicates.groupBy("parent").count(), "parent")
        )
        propagated_counts = salted_lookup_join(
            exact_duplicates, canonical_counts, ["parent"], "count", spread_by="node"
        )
        match_counts = materialize(
            match_counts.union(propagated_counts.select("node", "n_links")).toDF(
                "row", "n_links"
            )
        )
    return (
        ids.join(duplicates, "row", "left")
        .join(match_counts, "row", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "IF(is_duplicate, component_id, id) AS component_id",
            "is_duplicate IS NULL AS kept",
        )
    )


def find_similar_pairs(
    vectors: DataFrame, threshold: float = 0.9, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return the pairs matched by `find_near_duplicate_vectors` as rows of ``vec_id``, ``earlier_id`` and ``is_copy``.

    Exact duplicates are not expanded into all pairs: each has one row pointing to the first occurrence, and only that
    occurrence is paired with other vectors.
    """
    indexed_df = wrap_with_row_id(vectors, "vec_id")
    with working_tables(vectors.sparkSession) as store:
        points, exact_duplicates = _deduplicate_vectors(indexed_df, store)
        similar_pairs = _map_tree_pairs(
            points,
            _list_pairs,
            "node bigint, parent bigint",
            threshold,
            tree_size,
            store,
        )
        pairs = materialize(
            with_columns(similar_pairs, is_copy="false").union(
                with_columns(exact_duplicates, is_copy="true")
            )
        )
    for join_key, id_column in (("node", "vec_id"), ("parent", "earlier_id")):
        pairs = pairs.join(
            indexed_df.selectExpr(f"row AS {join_key}", f"doc.vec_id AS {id_column}"),
            join_key,
        )
    return pairs.select("vec_id", "earlier_id", "is_copy")
