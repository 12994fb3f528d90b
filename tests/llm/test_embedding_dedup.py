import math

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import cover_tree
from quotemill.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_similar_pairs,
)
from tests.llm.support import by_id, find_connected_components, with_clashing_columns


def table(spark, vectors, ids=None, element=pa.float32()):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(element))}
        )
    )


def generate_clusters(seed, count, dimensions):
    """Generate clusters with zero to high noise, so many cosine similarities fall near any threshold."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 25, dimensions))[
        rng.zipf(1.5, count) % (count // 25)
    ]
    noise = rng.choice([0, 1e-7, 0.05, 0.3, 0.4, 2], (count, 1)) * rng.normal(
        size=(count, dimensions)
    )
    return ((centroids + noise) * rng.choice([0.5, 1, 1, 30], (count, 1))).astype(
        np.float32
    )


def build_adjacency_matrix(vectors, threshold=0.9):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T >= threshold


def build_cover_tree(vectors):
    return cover_tree.build_tree(
        np.arange(len(vectors)), np.ones(len(vectors), int), vectors
    )


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = build_cover_tree(generate_clusters(0, 500, 4))
    unit_vectors = cover_tree.l2_normalize(tree.vectors)
    for node in np.flatnonzero(tree.radius > 1e-4):
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        covered = unit_vectors[tree.start[node] :][: tree.size[node]]
        scale = 2 ** (math.ceil(math.log2(tree.radius[node])) - 1)
        assert np.linalg.norm(covered - covered[0], axis=1).max() == pytest.approx(
            tree.radius[node], abs=1e-7
        )
        assert (
            tree.start[children[0]] == tree.start[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert len(children) > 1 and tree.radius[children].max() <= scale + 1e-7


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize("threshold", [0.2, 0.9, 0.999])
def test_traversal_reports_every_pair_once(dimensions, threshold):
    vectors = generate_clusters(dimensions, 700, dimensions)
    left = build_cover_tree(vectors[:600])
    right = build_cover_tree(vectors[100:])
    pair_counts = np.zeros((600, 600), int)
    for node_pairs in cover_tree.find_similar_node_pairs(left, right, threshold):
        for left_node, right_node in zip(*node_pairs):
            rows = left.ids[left.start[left_node] :]
            columns = right.ids[right.start[right_node] :]
            pair_counts[
                np.ix_(rows[: left.size[left_node]], columns[: right.size[right_node]])
            ] += 1
    assert np.array_equal(
        pair_counts, build_adjacency_matrix(vectors, threshold)[:600, 100:]
    )


def test_dense_cluster_yields_single_node_pair():
    tree = build_cover_tree(1 + 0.02 * np.random.default_rng(0).normal(size=(1000, 16)))
    assert (
        sum(
            len(left_nodes)
            for left_nodes, _ in cover_tree.find_similar_node_pairs(tree, tree, 0.9)
        )
        == 1
    )


@pytest.mark.parametrize(("dimensions", "tree_size"), [(64, 8192), (6, 60)])
def test_link_counts_and_components_match_brute_force(spark, dimensions, tree_size):
    vectors = generate_clusters(1, 600, dimensions)
    adjacency = build_adjacency_matrix(vectors)
    components = find_connected_components(range(600), np.argwhere(adjacency).tolist())
    assert by_id(
        find_near_duplicate_vectors(table(spark, vectors), 0.9, tree_size), "vec_id"
    ) == [
        {
            "vec_id": vec_id,
            "n_links": adjacency[vec_id].sum() - 1,
            "component_id": component_id,
            "kept": vec_id == component_id,
        }
        for vec_id, component_id in components.items()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_pairs_match_brute_force_without_expanding_exact_duplicates(spark):
    vectors = np.unique(generate_clusters(2, 150, 5), axis=0)
    pairs = find_similar_pairs(
        table(spark, [*vectors, vectors[3]]), tree_size=50
    ).collect()
    expected = [
        (higher_id, lower_id, False)
        for higher_id, lower_id in np.argwhere(
            np.tril(build_adjacency_matrix(vectors), -1)
        ).tolist()
    ]
    assert sorted(pairs) == [*expected, (len(vectors), 3, True)]


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0, 0],
        [1, None, 0, 0],
        [1, math.nan, 0, 0],
        [math.inf, 0, 0, 0],
    ] * 2
    vectors = [
        [1, 0, 0, 0],
        [9, 3, 3, 1],
        [1e300, 0, -0.0, 0],
        [1e-310, 0, 0, 0],
        [1, 0, 0],
        *invalid_vectors,
    ]
    input_df = with_clashing_columns(
        table(spark, vectors, element=pa.float64()), "n_links", "vector"
    )
    result = by_id(
        find_near_duplicate_vectors(input_df.filter("vec_id NOT IN (2, 3)")), "vec_id"
    )
    assert [row["n_links"] for row in result] == [1, 1, *[0] * 13]
    assert [row["kept"] for row in result] == [True, False, *[True] * 13]
    extremes = by_id(
        find_near_duplicate_vectors(
            input_df.filter("vec_id IN (0, 2, 3)"), tree_size=2
        ),
        "vec_id",
    )
    assert [(row["n_links"], row["component_id"]) for row in extremes] == [(2, 0)] * 3


def test_duplicate_rows_and_null_ids(spark):
    result = find_near_duplicate_vectors(
        table(spark, [[1, 0], [1, 0], [1, 0], [0, 1]], ids=[None, 3, 3, None])
    ).collect()
    assert set(result) == {
        (3, 2, 3, True),
        (3, 2, 3, False),
        (None, 2, 3, False),
        (None, 0, None, True),
    }


def test_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []
