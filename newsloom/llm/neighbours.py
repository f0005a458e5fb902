"""Approximate nearest-neighbour search by inner product, based on SRS (Sun et al., 2014).

Vectors are reduced by Gaussian random projection and indexed in a kd-tree. The Gaussian is
2-stable, so the ratio of projected to true squared distance follows a chi-square distribution. Each
query traverses the tree best first and scores candidates exactly. It stops once any vector closer
than its k-th best would, with the chosen confidence, already have been visited. Queries in a task
advance in lockstep, so matrix products are batched across those that reach the same leaf.

Inner product search is reduced to Euclidean search by scaling the vectors into the unit ball and
appending a coordinate that gives each unit norm.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from newsloom.llm.kd_tree import KdTree, LeafVisit
from newsloom.operators.ordering import top_k_per_group
from newsloom.session import materialize_with_metrics

# Target vectors and queries per task. Blocks are smaller if they would exceed ``BLOCK_BYTES``.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
BLOCK_BYTES = 64 << 20

# Number of candidates to buffer before ranking, and the batch size for scoring them.
_RANKED_TOGETHER = 16_384
_SCORING_BATCH_SIZE = 512

# Number of queries whose top-k lists are re-sorted in one merge.
_MERGED_QUERIES = 256

# Tolerance for squared distances and scores on the unit sphere, so rounding does not drop ties.
_TOLERANCE = 1e-9

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF with ``dof`` degrees of freedom by bisection."""

    def cdf(x: float) -> float:
        half_x = x / 2
        powers = (dof / 2 + n for n in range(20 * dof + 200))
        log_terms = (
            power * math.log(half_x) - half_x - math.lgamma(power + 1)
            for power in powers
        )
        return math.fsum(map(math.exp, log_terms))

    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _scale_to_unit_ball(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Scale vectors so the largest norm is 1 (``axis=None``) or every norm is 1 (``axis=1``)."""
    vectors = vectors / np.abs(vectors).max(axis=axis, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).max(
        axis=axis, keepdims=True
    )


class _TopK:
    """Track the ``rows`` and ``scores`` of each query's top ``k`` vectors, by descending score.

    Empty slots have a score of ``-inf`` and an out-of-range row index, so they always sort last.
    """

    def __init__(self, query_rows: pa.Table, vector_rows: pa.Table, k: int) -> None:
        self.queries = _to_matrix(query_rows)
        self.vectors = _to_matrix(vector_rows)
        self.query_ids = query_rows["id"].to_numpy()
        self.vector_ids = vector_rows["id"].to_numpy()
        shape = (len(query_rows), min(k, len(vector_rows)))
        # Use the smallest index dtype to save memory and speed up sorting.
        self._number = np.min_scalar_type(max(len(query_rows), len(vector_rows)))
        self.rows = np.full(shape, len(vector_rows), self._number)
        self.scores = np.full(shape, -math.inf)

    def taken(self) -> np.ndarray:
        """Return a boolean mask of the occupied slots."""
        return self.rows < len(self.vectors)

    def candidates(
        self, visits: Iterable[LeafVisit], radii: np.ndarray, margins: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (query, row) pairs that are within ``radii`` and may enter the top k.

        A matrix product can round the scores of identical vectors differently, so it only prunes
        pairs that fall below the k-th best score by more than ``margins``.
        """
        pairs, count = [], 0
        for query, _, row, distances in visits:
            in_radius = distances <= radii[query, None]
            active_queries = np.flatnonzero(in_radius.any(axis=1))
            active_rows = np.flatnonzero(in_radius.any(axis=0))
            query = query[active_queries].astype(self._number)
            row = row[active_rows].astype(self._number)
            min_scores = self.scores[query, -1] - margins[query]
            pruned = self.queries[query] @ self.vectors[row].T < min_scores[:, None]
            query_idx, row_idx = np.unravel_index(np.flatnonzero(~pruned), pruned.shape)
            is_candidate = in_radius[active_queries[query_idx], active_rows[row_idx]]
            pairs.append((query[query_idx[is_candidate]], row[row_idx[is_candidate]]))
            count += np.count_nonzero(is_candidate)
            if count >= _RANKED_TOGETHER:
                yield np.hstack(pairs)
                pairs, count = [], 0
        if count:
            yield np.hstack(pairs)

    def offer(self, query: np.ndarray, row: np.ndarray) -> None:
        """Score the pairs exactly and update each query's top k, breaking ties by lowest row."""
        score = np.empty(len(row))
        for start in range(0, len(row), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            score[batch] = np.einsum(
                "nd,nd->n", self.vectors[row[batch]], self.queries[query[batch]]
            )
        eligible = (score >= self.scores[query, -1]) & (
            self.vector_ids[row] != self.query_ids[query]
        )
        batch_ids = query.astype(int) // _MERGED_QUERIES
        for batch_id in np.unique(batch_ids[eligible]):
            batch = eligible & (batch_ids == batch_id)
            self._merge(query[batch], row[batch], score[batch])

    def _merge(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        updated_queries = np.unique(query)
        k = self.rows.shape[1]
        query = np.append(updated_queries.repeat(k), query)
        row = np.append(self.rows[updated_queries], row)
        score = np.append(self.scores[updated_queries], score)
        order = np.lexsort([row, -score, query])
        top_indices = order[
            np.searchsorted(query[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.rows[updated_queries], self.scores[updated_queries] = (
            row[top_indices],
            score[top_indices],
        )


@dataclass(frozen=True)
class _BlockSearch:
    """Nearest-neighbour search for one query block against one vector block."""

    k: int
    projections: int
    quantile: float
    seed: int

    def _project(
        self, queries: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the projected queries and vectors, and each query's maximum possible score."""
        shape = (vectors.shape[1] + 1, self.projections)
        projection = np.random.default_rng(self.seed).standard_normal(shape)
        unit_queries = _scale_to_unit_ball(queries, axis=1)
        scaled_vectors = _scale_to_unit_ball(vectors, axis=None)
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled_vectors).sum(axis=1), 0))
        max_scores = (unit_queries * queries).sum(axis=1) * (
            scaled_vectors * vectors
        ).sum(axis=1).max()
        return (
            unit_queries @ projection[:-1],
            np.column_stack([scaled_vectors, extra_coord]) @ projection,
            max_scores,
        )

    def run(self, query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        """Return each query's top ``k`` neighbours in this vector block."""
        if not len(query_rows) or not len(vector_rows):
            return _RESULT_SCHEMA.empty_table()
        vector_rows = vector_rows.sort_by([("id", "ascending"), ("key", "ascending")])
        query_points, points, max_scores = self._project(
            _to_matrix(query_rows), _to_matrix(vector_rows)
        )
        top_k = _TopK(query_rows, vector_rows, self.k)
        radii = np.full(len(query_points), math.inf)
        margins = _TOLERANCE * max_scores + np.finfo(float).tiny
        for visits in KdTree.of(points).walk(query_points, radii):
            for query, row in top_k.candidates(visits, radii, margins):
                top_k.offer(query, row)
            is_full = top_k.taken()[:, -1]
            kth_scores = top_k.scores[is_full, -1]
            radii[is_full] = self.quantile * (
                2 - 2 * kth_scores / max_scores[is_full] + _TOLERANCE
            )

        query, slot = np.nonzero(top_k.taken())
        row = top_k.rows[query, slot]
        score = top_k.scores[query, slot]
        keys = query_rows["key"].take(query)
        columns = [top_k.query_ids[query], keys, top_k.vector_ids[row], score]
        return pa.table(columns, schema=_RESULT_SCHEMA)


def _prepare_vectors(rows: DataFrame, rows_per_block: int) -> tuple[DataFrame, int]:
    """Deduplicate and materialise the valid vectors, and return them with their block count."""
    finite_expr = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = (
        rows.selectExpr(
            "bigint(vec_id) AS id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
        )
        .filter(f"id IS NOT NULL AND {finite_expr} AND exists(vector, x -> x != 0)")
        .distinct()
        .selectExpr("*", "size(vector) AS dimension", "xxhash64(id, vector) AS key")
    )
    materialized_df, metrics = materialize_with_metrics(
        valid_df, rows="count(*)", bytes="coalesce(sum(8L * dimension), 0)"
    )
    return materialized_df, math.ceil(
        max(metrics["rows"] / rows_per_block, metrics["bytes"] / BLOCK_BYTES, 1)
    )


def _replicate_to_block_grid(
    rows: DataFrame, block_col: str, blocks: int, other: str, other_blocks: int
) -> GroupedData:
    replicated_df = rows.selectExpr(
        "*",
        f"int(pmod(key, {blocks})) AS {block_col}",
        f"explode(sequence(0, {other_blocks - 1})) AS {other}",
    )
    group_cols = ["dimension", "query_block", "vector_block"]
    # Groups are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    return replicated_df.repartition(2 * blocks * other_blocks, *group_cols).groupBy(
        *group_cols
    )


def find_nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int = 20,
    num_projections: int = 12,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact double-precision ``score``, breaking ties by lowest id. Each true
    neighbour is found with probability at least ``confidence``. If there are at most ``k``
    candidates, all are returned.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros, or contains a null
    or non-finite value. Only vectors of the same dimension are compared. Rows are deduplicated;
    distinct vectors sharing an id are searched and ranked separately. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    search = _BlockSearch(
        k, num_projections, chi_square_quantile(confidence, num_projections), seed
    )
    valid_queries_df, query_blocks = _prepare_vectors(queries_df, BLOCK_QUERIES)
    valid_vectors_df, vector_blocks = _prepare_vectors(vectors_df, BLOCK_VECTORS)
    block_pairs = _replicate_to_block_grid(
        valid_queries_df, "query_block", query_blocks, "vector_block", vector_blocks
    ).cogroup(
        _replicate_to_block_grid(
            valid_vectors_df, "vector_block", vector_blocks, "query_block", query_blocks
        )
    )
    candidates_df = block_pairs.applyInArrow(
        lambda left, right: search.run(left, right),
        "query_id BIGINT, query BIGINT, vec_id BIGINT, score DOUBLE",
    )
    ranked_df = top_k_per_group(
        candidates_df, ["query_id", "query"], ["score DESC", "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
