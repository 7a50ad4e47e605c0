"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree with calibrated recall.

The tree is fitted on a sample and every row is assigned to one leaf. Queries traverse the tree in best-bin-first
order, and the number of leaves to visit is calibrated so that a sample of queries reaches the target recall. Leaves
are packed into *cells* of bounded size, and each task searches one cell for a bounded block of its queries.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speclake.llm.arrays import find_run_starts
from speclake.llm.batches import Columns, map_batches
from speclake.llm.kmeans_tree import KMeansTree, fit_tree
from speclake.operators.joins import HotKeys, join_lookup
from speclake.operators.ordering import top_per_group
from speclake.session import create_local_table, shuffle_partitions
from speclake.sources.scratch import materialize, release

# Approximate upper bounds on the rows and queries that a task compares at a time.
CELL_ROWS = 4096
BLOCK_QUERIES = 1024
FOUND = "query_id bigint, vec_id bigint, leaf bigint, score double"


class VectorIndex(NamedTuple):
    """A k-means tree, the materialized table of `vec_id`, `vector` and `leaf`, and the row count per leaf."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: dict[int, int]


class Calibration(NamedTuple):
    """The number of leaves to visit, and the resulting recall on the sampled queries against brute-force search."""

    visits: int
    recall: float


def build_index(
    embeddings: DataFrame,
    *,
    branching: int = 16,
    leaf_size: int = 48,
    sample_rows: int = 50_000,
) -> VectorIndex:
    """Index all rows of `vec_id` and `embedding` in a tree fitted on a sample of about `sample_rows` rows.

    `leaf_size` is measured in sampled rows. Rows are skipped if the id is null, or if the vector is null, empty or
    zero, has a null or non-finite component, or differs from the most common dimension. Duplicate rows are all indexed.
    """
    valid = _filter_valid_vectors(embeddings)
    length_counts = valid.groupBy(F.size("vector").alias("length")).count()
    dimensions, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid = valid.where(F.size("vector") == dimensions)
    sample = (
        _to_matrix(_sample_by_hash(valid, count, sample_rows)["vector"])
        if count
        else np.zeros((1, dimensions))
    )
    tree = fit_tree(sample, branching, leaf_size)

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(vectors)))

    rows = materialize(
        valid.withColumn("leaf", F.arrow_udf(assign_leaves, "bigint")("vector"))
    )
    return VectorIndex(tree, rows, _count_rows_per_leaf(rows))


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_queries: int = 256,
) -> Calibration:
    """Find the minimum number of leaf visits at which a sample of the queries reaches the target `recall`.

    Ground truth comes from one brute-force pass over all rows. The target is raised by two sample standard errors.
    """
    valid_queries = _prepare_queries(index, queries)
    sample = _sample_by_hash(valid_queries, valid_queries.count(), sample_queries)
    true_leaves = defaultdict(list)
    for row in (
        _brute_force_search(index, sample, k).collect() if sample.num_rows else ()
    ):
        true_leaves[row.query_id].append(row.leaf)
    required_visits = []
    for query_id, vector in zip(
        sample["vec_id"].to_pylist(), _to_matrix(sample["vector"])
    ):
        leaf_ranks = {
            leaf: rank
            for rank, leaf in enumerate(
                _iter_non_empty_leaves(index.tree, index.leaf_sizes, vector), 1
            )
        }
        required_visits += [leaf_ranks[leaf] for leaf in true_leaves[query_id]]
    if not required_visits:
        return Calibration(len(index.leaf_sizes), 1.0)
    target_recall = min(
        1.0, recall + 2 * (recall * (1 - recall) / len(required_visits)) ** 0.5
    )
    visits = int(np.quantile(required_visits, target_recall, method="higher"))
    return Calibration(visits, float(np.mean(np.array(required_visits) <= visits)))


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, visits: int
) -> DataFrame:
    """Return each query's `k` nearest rows in its visited leaves: `query_id`, `rank`, `vec_id` and distance `score`.

    `queries` has the same schema and validity rules as the indexed table; for duplicate ids, the smallest vector is
    used. Rows with the query's own id are excluded. A query continues past `visits` leaves until it has `k` candidates
    or exhausts the index. Distances are exact in double precision, and ties are broken by the smaller id.
    """
    index = _prune_duplicate_vectors(index, k)
    tree = index.tree
    leaf_sizes = index.leaf_sizes
    leaf_cells = _cells(index.leaf_sizes)

    def select_leaves_by_cell(vector: np.ndarray) -> dict[int, list[int]]:
        leaf_iter = _iter_non_empty_leaves(tree, leaf_sizes, vector)
        leaves = list(islice(leaf_iter, visits))
        by_cell = defaultdict(list)
        while (
            sum(map(leaf_sizes.get, leaves)) <= k
            and (leaf := next(leaf_iter, None)) is not None
        ):
            leaves.append(leaf)
        for leaf in leaves:
            for cell in leaf_cells[leaf]:
                by_cell[cell].append(leaf)
        return by_cell

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, batch.num_rows, 64)
        ):
            routes = enumerate(map(select_leaves_by_cell, _to_matrix(chunk["vector"])))
            rows, *route_columns = zip(
                *(
                    (row, cell, leaves)
                    for row, route in routes
                    for cell, leaves in route.items()
                )
            )
            yield *chunk.take(list(rows)).columns, *route_columns

    def search_cell(cell_queries: pa.Table, rows: pa.Table) -> pa.Table:
        return pa.table(
            _search_batch(cell_queries, rows, k),
            ["query_id", "vec_id", "leaf", "score"],
        )

    valid_queries = _prepare_queries(index, queries)
    num_blocks = valid_queries.count() // (64 * BLOCK_QUERIES) + 1
    # Queries are small but compute-heavy, so without an explicit repartition Spark would run them all in one task.
    valid_queries = valid_queries.repartition(
        shuffle_partitions(queries.sparkSession), "vec_id", "vector"
    )
    routed = map_batches(
        valid_queries,
        route_queries,
        "vec_id bigint, vector array<double>, cell bigint, leaves array<bigint>",
    )
    routed = routed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)))
    cell_ranges = [
        (leaf, cells.start, len(cells)) for leaf, cells in leaf_cells.items()
    ]
    cell_lookup = create_local_table(
        queries.sparkSession,
        cell_ranges,
        "leaf bigint, first_cell bigint, cells bigint",
    )
    cell_rows = index.rows.join(F.broadcast(cell_lookup), "leaf").select(
        *index.rows.columns,
        (F.col("first_cell") + F.pmod(F.xxhash64("vec_id"), F.col("cells"))).alias(
            "cell"
        ),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1))).alias(
            "block"
        ),
    )
    matches = (
        routed.groupBy("cell", "block")
        .cogroup(cell_rows.groupBy("cell", "block"))
        .applyInArrow(search_cell, FOUND)
    )
    return _top_k_per_query(matches, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    is_searchable = (F.size("vector") == index.tree.centres.shape[1]) & F.lit(
        bool(index.leaf_sizes)
    )
    return (
        _filter_valid_vectors(queries)
        .where(is_searchable)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _count_rows_per_leaf(rows: DataFrame) -> dict[int, int]:
    return dict(sorted(map(tuple, rows.groupBy("leaf").count().collect())))


def _prune_duplicate_vectors(index: VectorIndex, k: int) -> VectorIndex:
    """Drop duplicate vectors from the index that cannot affect the result of a search for `k` neighbours.

    Ties are broken by the smaller id, so only the first `k` + 1 ids of identical vectors matter, allowing for the
    query's own. Without pruning, the work is quadratic in the number of duplicates. Tasks prune before the shuffle.
    """
    keyed = index.rows.withColumn("digest", F.xxhash64("vector"))
    hot_digests = materialize(
        keyed.groupBy("digest").count().where(F.col("count") > k + 1).select("digest")
    )
    if hot_digests.isEmpty():
        release(hot_digests)
        return index
    join_hot = partial(
        join_lookup,
        keyed,
        hot_digests,
        ["digest"],
        hot=HotKeys(keyed, ["digest"]),
        salt_by="vec_id",
    )
    id_rank = F.dense_rank().over(
        Window.partitionBy("leaf", "vector").orderBy("vec_id")
    )
    retained = (
        join_hot("left_semi")
        .withColumn("place", id_rank)
        .where(F.col("place") <= k + 1)
    )
    rows = (
        join_hot("left_anti")
        .drop("digest")
        .unionByName(materialize(retained.drop("digest", "place")))
    )
    return VectorIndex(index.tree, rows, _count_rows_per_leaf(rows))


def _sample_by_hash(vectors: DataFrame, count: int, size: int) -> pa.Table:
    """Return the `size` rows with the lowest hashes out of `count`, prefiltering at the scan to limit the sort."""
    unit_hash = F.shiftrightunsigned(F.xxhash64("vec_id", "vector"), 11) / 2.0**53
    candidates = vectors.where(unit_hash * count <= size + 5 * size**0.5 + 20)
    return candidates.orderBy(unit_hash).limit(size).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return array.flatten().to_numpy().reshape(len(array), -1 if len(array) else 0)


def _iter_non_empty_leaves(
    tree: KMeansTree, leaf_sizes: dict[int, int], query: np.ndarray
) -> Iterator[int]:
    return filter(leaf_sizes.__contains__, tree.best_bins(query))


def _cells(leaf_sizes: dict[int, int]) -> dict[int, range]:
    """Map each leaf to its cells. Small adjacent leaves share a cell, and a large leaf is split across several."""
    cells, num_cells, free_rows = {}, 0, 0
    for leaf, size in leaf_sizes.items():
        if size <= free_rows:
            cells[leaf], free_rows = range(num_cells - 1, num_cells), free_rows - size
        else:
            cells[leaf] = range(num_cells, num_cells - (-size // CELL_ROWS))
            num_cells = cells[leaf].stop
            free_rows = CELL_ROWS - size
    return cells


def _brute_force_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_search_batch(queries, pa.table(batch), k) for batch in batches)

    return _top_k_per_query(map_batches(index.rows, search_partition, FOUND), k)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], ["score", "vec_id"], k, "rank")


def _search_batch(queries: pa.Table, rows: pa.Table, k: int) -> list[np.ndarray]:
    """Return the `FOUND` columns for each query's `k` nearest rows, limited to its `leaves` if that column exists."""
    rows = rows.sort_by("leaf")
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    results = [(ids[:0], ids[:0], ids[:0], np.empty(0))]
    for start in range(0, queries.num_rows if rows.num_rows else 0, BLOCK_QUERIES):
        block = queries.slice(start, BLOCK_QUERIES)
        points = _to_matrix(block["vector"])
        approx_sq_dists = _approximate_squared_distances(block, points, leaves, vectors)
        # Dot products are fast but lose precision, so recompute exact distances for all rows that may be in the top k.
        tolerances = 1e-12 * (
            np.square(points).sum(axis=1) + np.square(vectors).sum(axis=1).max()
        )
        for query_id, point, sq_dists, tolerance in zip(
            block["vec_id"].to_pylist(), points, approx_sq_dists, tolerances
        ):
            candidates = np.flatnonzero((sq_dists != np.inf) & (ids != query_id))
            if len(candidates) > k:
                candidates = candidates[
                    sq_dists[candidates]
                    <= np.partition(sq_dists[candidates], k - 1)[k - 1] + tolerance
                ]
            distances = np.sqrt(np.square(vectors[candidates] - point).sum(axis=1))
            top_k = np.lexsort((ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    leaves[candidates[top_k]],
                    distances[top_k],
                )
            )
    return [np.concatenate(column) for column in zip(*results)]


def _approximate_squared_distances(
    queries: pa.Table, points: np.ndarray, leaves: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return squared query-to-row distances, with infinity for unvisited leaves. Rows must be sorted by leaf."""

    def compute_pairwise(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.square(left).sum(axis=1)[:, None]
            + np.square(right).sum(axis=1)
            - 2 * left @ right.T
        )

    if "leaves" not in queries.column_names:
        return compute_pairwise(points, vectors)
    leaf_lists = queries["leaves"].combine_chunks()
    visited_leaves = leaf_lists.flatten().to_numpy()
    query_indices = np.repeat(np.arange(len(points)), leaf_lists.value_lengths())
    sq_dists = np.full((len(points), len(vectors)), np.inf)
    starts = find_run_starts(leaves)
    for start, end in zip(starts, [*starts[1:], len(leaves)]):
        leaf_queries = query_indices[visited_leaves == leaves[start]]
        sq_dists[leaf_queries, start:end] = compute_pairwise(
            points[leaf_queries], vectors[start:end]
        )
    return sq_dists
