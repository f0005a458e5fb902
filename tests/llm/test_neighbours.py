import math
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import kd_tree, neighbours, queries
from newsloom.llm.kd_tree import KdTree
from newsloom.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from tests.support import read_exported_rows, rows, collect_tuples


def table(spark, pairs):
    df = spark.createDataFrame(list(pairs), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return df.selectExpr("*", "'clash' AS id", "'clash' AS vector", "'clash' AS score")


def recall(result_df, vectors, k):
    results_by_query, hits = defaultdict(list), 0
    for query, _, neighbour, score in collect_tuples(result_df):
        assert score == pytest.approx(vectors[query] @ vectors[neighbour], abs=1e-12)
        results_by_query[query].append((-score, neighbour))
    for query, ranked in results_by_query.items():
        assert ranked == sorted(ranked) and len(ranked) == k
        exact = [
            row for row in np.argsort(-(vectors @ vectors[query])) if row != query
        ][:k]
        hits += len({neighbour for _, neighbour in ranked} & set(exact))
    return hits / (k * len(results_by_query))


def search_partition(vectors, query_ids, k):
    """Run a single task's top-``k`` search over ``vectors`` for the rows in ``query_ids``."""
    ids = np.arange(len(vectors))
    block = pa.table({"id": ids, "key": ids, "vector": vectors.tolist()})
    search = neighbours._BlockSearch(k, 12, chi_square_quantile(0.95, 12), seed=0)
    return search.run(block.take(list(query_ids)), block).to_pylist()


@pytest.mark.parametrize(("degrees", "value"), [(1, 3.841), (6, 12.592), (12, 21.026)])
def test_chi_square_quantiles_match_tabulated_values(degrees, value):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(value, abs=1e-3)


def test_traversal_visits_each_point_once_with_valid_lower_bounds():
    points = np.random.default_rng(0).standard_normal((5001, 3))
    visited, bounds = [], []
    for bound, indices, distances in KdTree.of(points).walk(points[0]):
        expected = np.square(points[indices[indices >= 0]] - points[0]).sum(axis=1)
        assert (
            distances[indices >= 0] == pytest.approx(expected)
            and expected.min() >= bound
        )
        visited = [*visited, *indices[indices >= 0]]
        bounds = [*bounds, bound]
    assert sorted(visited) == list(range(5001)) and bounds == sorted(bounds)


def test_traversal_batches_queries_and_respects_per_query_radii(monkeypatch):
    monkeypatch.setattr(kd_tree, "ORIGINS_PER_VISIT", 50)
    points = np.random.default_rng(0).standard_normal((5001, 3))
    tree = KdTree.of(points)
    radii = np.full(400, math.inf)
    visit_counts = np.zeros((400, 5001), int)
    batch_sizes = []
    for visits in tree.walk(points[:400], radii):
        for visit in visits:
            visit_counts[np.ix_(visit.origins, visit.rows)] += 1
            batch_sizes.append(len(visit.origins))
        radii[0] = 0.1
    in_radius = np.square(points - points[0]).sum(axis=1) <= 0.1
    assert (
        (visit_counts[1:] == 1).all()
        and visit_counts[0, in_radius].all()
        and visit_counts[0].sum() < 2500
    )
    assert max(batch_sizes) == 50 and len(batch_sizes) < sum(batch_sizes) / 10


def test_batched_search_matches_individual_queries(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 9)) * rng.uniform(0.2, 3, (1500, 1))
    vectors[::5] = 4 * vectors[0]
    query_ids = range(0, 1500, 37)
    expected = [
        row for query in query_ids for row in search_partition(vectors, [query], 7)
    ]
    monkeypatch.setattr(neighbours, "_RANKED_TOGETHER", 100)
    monkeypatch.setattr(neighbours, "_MERGED_QUERIES", 8)
    assert search_partition(vectors, query_ids, 7) == expected


def test_traversal_does_not_allocate_full_query_leaf_distance_matrix():
    points = np.random.default_rng(3).standard_normal((16_384, 3))
    tree = KdTree.of(points)
    query_points = points[:4096]
    tracemalloc.start()
    try:
        next(tree.walk(query_points))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * len(query_points) * len(tree.rows)


def test_recall_with_multiple_blocks_and_unequal_norms(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 1500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 80)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.2, 3, (3000, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        recall(find_nearest_neighbours(queries_df, vectors_df, 10), vectors, 10) >= 0.95
    )
    assert (
        recall(
            find_nearest_neighbours(queries_df, vectors_df, 10, confidence=0.05),
            vectors,
            10,
        )
        < 0.9
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    vectors_df = table(spark, [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 10)])
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), vectors_df
    )
    assert collect_tuples(result_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
    ]
    assert not rows(find_nearest_neighbours(vectors_df.limit(0), vectors_df))
    assert not rows(find_nearest_neighbours(vectors_df, vectors_df.limit(0)))


def test_vectors_with_same_id_are_ranked_separately_and_exclude_each_other(spark):
    vectors_df = table(
        spark, [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 2.0]), (2, [1.0, 4.0])]
    )
    result_df = find_nearest_neighbours(vectors_df.filter("vec_id = 1"), vectors_df)
    assert collect_tuples(result_df) == [
        (1, 1, 2, 3.0),
        (1, 1, 2, 4.0),
        (1, 2, 2, 1.0),
        (1, 2, 2, 2.0),
    ]


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = table(spark, ((n, [0.1, 0.7, 0.3]) for n in range(600)))
    result_df = find_nearest_neighbours(vectors_df.filter("vec_id = 1"), vectors_df, 3)
    assert collect_tuples(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_query_recall(spark, data_dir):
    embedding_rows = sorted(
        read_exported_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    assert recall(queries.run_neighbour_search(spark, data_dir), vectors, 20) >= 0.95
