"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Queries visit leaves in
best-bin-first order. The visit count is calibrated by increasing it until probe queries reach the
target recall. Leaves are concatenated and partitioned into equal-sized cells, so small leaves share
a task and oversized leaves are split across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from chartlake.llm.arrays import lengths_to_offsets, concat_ranges, iter_sorted_groups
from chartlake.llm.expressions import hash_fraction
from chartlake.llm.kmeans_tree import KMeansTree
from chartlake.session import scratch_table

_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096
# Matrix product rounding depends on position, so scores this close to a cut-off are recomputed.
_ROUNDING_TOLERANCE = 1e-9
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexLayout:
    """The k-means tree, its row count per node, and the number of leaves to visit per query."""

    tree: KMeansTree
    dimension: int
    leaf_rows: np.ndarray
    cell_rows: int
    visits: int = 1

    def route(self, batch: pa.RecordBatch, min_rows: int) -> pa.RecordBatch:
        """Replicate each query to every `cell` that overlaps the `leaves` it visits."""
        leaf_offsets = lengths_to_offsets(self.leaf_rows)
        first_cell = leaf_offsets[:-1] // self.cell_rows
        cell_count = (leaf_offsets[1:] - 1) // self.cell_rows - first_cell + 1
        query_indices, cells, leaf_lists = [], [], []
        for query_idx, vector in enumerate(
            _normalize_embeddings(batch["embedding"], self.dimension)
        ):
            leaves = np.sort(np.fromiter(self._visited(vector, min_rows), np.int64))
            leaf_cells = concat_ranges(first_cell[leaves], cell_count[leaves])
            query_cells, cell_starts = np.unique(leaf_cells, return_index=True)
            leaf_lists += np.split(np.repeat(leaves, cell_count[leaves]), cell_starts)[
                1:
            ]
            cells += query_cells.tolist()
            query_indices += [query_idx] * len(query_cells)
        return (
            batch.take(pa.array(query_indices, pa.int64()))
            .append_column("cell", pa.array(cells, pa.int64()))
            .append_column("leaves", pa.array(leaf_lists, pa.list_(pa.int64())))
        )

    def filled_leaves(self, vector: np.ndarray) -> Iterator[int]:
        return (
            leaf for leaf in self.tree.best_bins_first(vector) if self.leaf_rows[leaf]
        )

    def _visited(self, vector: np.ndarray, min_rows: int) -> Iterator[int]:
        for visit_count, leaf in enumerate(self.filled_leaves(vector), 1):
            yield leaf
            min_rows -= self.leaf_rows[leaf]
            if visit_count >= self.visits and min_rows <= 0:
                return


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `rows` (`vec_id`, `embedding`, `leaf`, `cell`) calibrated for `k` neighbours."""

    rows: DataFrame
    layout: IndexLayout
    k: int
    probe_recall: float


def build_index(
    vectors: DataFrame,
    k: int,
    recall: float = 0.98,
    sample_rows: int = 32_768,
    probe_rows: int = 512,
    branching_factor: int = 16,
    cell_rows: int = 2048,
) -> VectorIndex:
    """Build an index over (`vec_id`, `embedding`) rows, targeting the given `recall` at `k`.

    The tree is fitted on at most `sample_rows` rows and has about sqrt(row count) leaves. The visit
    count is calibrated by a brute-force search for a separate sample of `probe_rows` rows.

    Rows are excluded if the id is null, or if the vector is null, is zero, has a null or non-finite
    component, or differs from the most common dimension. Empty input gives an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    dimension, row_count = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(size("embedding") == dimension)

    sample = _normalize_embeddings(
        _sample_vectors(valid_vectors, row_count, sample_rows, "fit")["embedding"],
        dimension,
    )
    tree = KMeansTree(
        sample,
        max(math.ceil(len(sample) / math.sqrt(row_count + 1)), 4),
        branching_factor,
    )

    @arrow_udf("long")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_normalize_embeddings(embeddings, dimension)))

    rows = scratch_table(valid_vectors.withColumn("leaf", assign_leaf("embedding")))
    leaf_rows = np.zeros(tree.nodes, np.int64)
    for leaf, leaf_size in rows.groupBy("leaf").count().collect():
        leaf_rows[leaf] = leaf_size
    leaf_offset = lit(lengths_to_offsets(leaf_rows))[col("leaf")]
    leaf_size = lit(leaf_rows)[col("leaf")]
    cell = floor((leaf_offset + pmod(xxhash64("vec_id"), leaf_size)) / cell_rows)

    layout = IndexLayout(tree, dimension, leaf_rows, cell_rows)
    probes = _sample_vectors(valid_vectors, row_count, probe_rows, "probe")
    visit_ranks = _find_neighbour_visit_ranks(rows, layout, probes, k)
    visits = 1
    while np.count_nonzero(visit_ranks <= visits) < recall * len(visit_ranks):
        visits += visits // 20 + 1
    probe_recall = float(np.mean(visit_ranks <= visits)) if len(visit_ranks) else 1.0
    return VectorIndex(
        rows.withColumn("cell", cell), replace(layout, visits=visits), k, probe_recall
    )


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity, with ties broken by the smaller id. Rows
    with the query's own id are excluded. Enough leaves are visited to cover `k` other rows, if that
    many exist. Queries that are invalid for indexing return no rows. Duplicate queries are
    deduplicated, and different queries with the same id share one ranking. Duplicate index rows
    are all returned.
    """
    layout, k = index.layout, index.k

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 16):
                yield layout.route(batch[start : start + 16], k + 1)

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = None
        for (cell_id, is_query), parts in iter_sorted_groups(
            batches, ["cell", "is_query"]
        ):
            if not is_query:
                cell = _Cell(cell_id, pa.concat_batches(list(parts)), layout.dimension)
            elif cell and cell.number == cell_id:
                for part in parts:
                    for start in range(0, len(part), _QUERY_BATCH_SIZE):
                        yield cell.search(part[start : start + _QUERY_BATCH_SIZE], k)

    queries = (
        _filter_valid_vectors(queries)
        .filter(size("embedding") == layout.dimension)
        .distinct()
    )
    vector_type = queries.schema["embedding"].dataType.simpleString()
    routed_queries = queries.mapInArrow(
        route_queries,
        f"vec_id long, embedding {vector_type}, cell long, leaves array<long>",
    )
    candidates = (
        index.rows.withColumn("is_query", lit(0))
        .unionByName(
            routed_queries.withColumn("is_query", lit(1)), allowMissingColumns=True
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "is_query", "leaf")
        .mapInArrow(search_cells, _SEARCH_RESULT_SCHEMA)
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.selectExpr("CAST(vec_id AS long)", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )


def _sample_vectors(
    vectors: DataFrame, row_count: int, limit: int, salt: str
) -> dict[str, pa.Array]:
    sample_key = hash_fraction("vec_id", lit(salt))
    sample = (
        vectors.filter(sample_key * row_count < limit)
        .orderBy(sample_key)
        .limit(limit)
        .toArrow()
    )
    return {name: sample[name].combine_chunks() for name in sample.column_names}


def _normalize_embeddings(embeddings: pa.Array, dimension: int) -> np.ndarray:
    vectors = np.array(embeddings.flatten(), np.float64).reshape(
        len(embeddings), dimension
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


class _Block:
    """An in-memory block of vectors that supports exact search."""

    def __init__(self, rows: pa.RecordBatch | dict[str, pa.Array], dimension: int):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _normalize_embeddings(rows["embedding"], dimension)

    def best(
        self, queries: "_Block", approx_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, row indices and exact scores of each query's top `k`.

        Only pairs with a finite value in `approx_scores` are considered.
        """
        approx_scores[queries.ids[:, None] == self.ids] = -np.inf
        kth = max(len(self.ids) - k, 0)
        cut_off = (
            np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth], -1)
            - _ROUNDING_TOLERANCE
        )
        query_idx, row_idx = np.nonzero(approx_scores >= cut_off[:, None])
        scores = np.empty(len(row_idx))
        for start in range(0, len(row_idx), _PAIR_BATCH_SIZE):
            part = slice(start, start + _PAIR_BATCH_SIZE)
            scores[part] = (
                queries.vectors[query_idx[part]] * self.vectors[row_idx[part]]
            ).sum(axis=1)
        order = np.lexsort((self.ids[row_idx], -scores, query_idx))
        order = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return query_idx[order], row_idx[order], scores[order]


class _Cell(_Block):
    """The rows of a cell, sorted by leaf. A query is scored only against the leaves it visits."""

    def __init__(self, number: int, rows: pa.RecordBatch, dimension: int):
        super().__init__(rows, dimension)
        self.number = number
        leaves, starts = np.unique(rows["leaf"].to_numpy(), return_index=True)
        self._leaves = list(
            zip(leaves, map(slice, starts, [*starts[1:], None]), strict=True)
        )

    def search(self, batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        queries = _Block(batch, self.vectors.shape[1])
        visited_leaves = batch["leaves"].flatten().to_numpy()
        query_by_visit = np.repeat(
            np.arange(len(batch)), batch["leaves"].value_lengths().to_numpy()
        )
        approx_scores = np.full((len(batch), len(self.ids)), -np.inf)
        for leaf, rows in self._leaves:
            leaf_queries = query_by_visit[visited_leaves == leaf]
            approx_scores[leaf_queries, rows] = (
                queries.vectors[leaf_queries] @ self.vectors[rows].T
            )
        query_idx, row_idx, scores = self.best(queries, approx_scores, k)
        columns = [queries.ids[query_idx], self.ids[row_idx], scores]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _find_neighbour_visit_ranks(
    rows: DataFrame, layout: IndexLayout, probe_rows: dict[str, pa.Array], k: int
) -> np.ndarray:
    """Return the number of leaf visits needed to find each true neighbour of each probe."""
    probes = _Block(probe_rows, layout.dimension)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), layout.cell_rows):
                part = batch[start : start + layout.cell_rows]
                block = _Block(part, layout.dimension)
                probe_idx, row_idx, scores = block.best(
                    probes, probes.vectors @ block.vectors.T, k
                )
                columns = [
                    probe_idx,
                    block.ids[row_idx],
                    scores,
                    part["leaf"].take(row_idx),
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score", "leaf"])

    ground_truth = _select_top_k(
        rows.mapInArrow(brute_force_search, f"{_SEARCH_RESULT_SCHEMA}, leaf long"), k
    )
    visit_ranks = []
    for probe_idx, leaves in (
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    ):
        visit_order = layout.filled_leaves(probes.vectors[probe_idx])
        rank_by_leaf = {leaf: rank for rank, leaf in enumerate(visit_order, 1)}
        visit_ranks += (rank_by_leaf[leaf] for leaf in leaves)
    return np.array(visit_ranks)
