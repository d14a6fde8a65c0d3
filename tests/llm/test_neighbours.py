"""Test k-means tree nearest-neighbour search against brute force."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from chartlake.llm.kmeans_tree import KMeansTree
from chartlake.llm.neighbours import build_index, search
from chartlake.llm.queries import nearest_neighbours
from chartlake.session import create_local_df
from tests.llm.support import data_folder, read_table_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def unit(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def recall_at_k(result, points, query_ids, k):
    cosines = unit(points) @ unit(points).T
    neighbours = defaultdict(list)
    np.fill_diagonal(cosines, -np.inf)
    for query_id, rank, vec_id, score in sorted(result.collect()):
        neighbours[query_id].append(vec_id)
        assert rank == len(neighbours[query_id])
        assert score == pytest.approx(cosines[query_id, vec_id], abs=1e-12)
    assert {query: len(set(ids)) for query, ids in neighbours.items()} == dict.fromkeys(
        query_ids, k
    )
    assert all(
        ids == sorted(ids, key=lambda n: -cosines[q, n])
        for q, ids in neighbours.items()
    )
    return np.mean(
        [np.isin(ids, np.argsort(-cosines[q])[:k]) for q, ids in neighbours.items()]
    )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = unit(np.random.default_rng(1).normal(size=(500, 8)))
    tree = KMeansTree(points, leaf_points=10, branching=4)
    assigned_leaves = tree.leaves_of(points)
    for point, leaf in zip(points[:20], assigned_leaves):
        order = list(tree.best_bins_first(point))
        assert order[0] == leaf and sorted(order) == sorted(set(assigned_leaves))


def test_nearest_neighbours_query_meets_recall_target(spark):
    points = np.array(
        [row["embedding"] for row in read_table_rows("embeddings", "sf0.1")]
    )
    result = nearest_neighbours(spark, data_folder("sf0.1"))
    assert recall_at_k(result, points, range(0, len(points), 50), 5) >= 0.9


def test_clustered_vectors_need_few_leaf_visits(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=3000)] + rng.normal(
        0, 0.1, (3000, 16)
    )
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors, 5, recall=0.95, sample_rows=1000, cell_rows=100)
    assert index.rows.count() == 3000 and index.probe_recall >= 0.95
    assert index.layout.visits <= np.count_nonzero(index.layout.leaf_rows) / 8
    result = search(index, vectors.filter("vec_id % 10 = 0"))
    assert recall_at_k(result, points, range(0, 3000, 10), 5) >= 0.9


def test_splits_hot_vector_across_cells_and_breaks_ties_by_lowest_id(spark):
    other_vectors = np.random.default_rng(1).normal(size=(200, 7)).tolist()
    hot_vector = [0.1, 0.7, -0.3, 0.9, 0.2, 0.4, 0.6]
    vectors = make_vectors_df(spark, enumerate([hot_vector] * 400 + other_vectors))
    index = build_index(vectors, 3, cell_rows=50)
    assert index.rows.groupBy("cell").count().selectExpr("max(count)").first()[0] < 100
    single_visit_index = replace(index, layout=replace(index.layout, visits=1))
    result = search(single_visit_index, vectors.filter("vec_id IN (1, 399)")).orderBy(
        "query_id", "rank"
    )
    assert [row.vec_id for row in result.collect()] == [0, 2, 3, 0, 1, 2]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [1e-300, 1e-300]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
    ]
    vectors = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = sorted(
        row[:3] for row in search(build_index(vectors, 5), vectors).collect()
    )
    expected = {0: [1, 2, 2], 1: [0, 2, 2], 2: [1, 0]}
    assert actual == [
        (q, rank, n) for q, ids in expected.items() for rank, n in enumerate(ids, 1)
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors = make_vectors_df(spark, rows)
    assert search(build_index(vectors, 5), vectors).isEmpty()
