"""Test nearest neighbour search against brute force."""

import numpy as np
import pandas as pd
import pytest

from speclake.llm import neighbours
from speclake.llm.kmeans_tree import fit_tree
from speclake.llm.neighbours import build_index, calibrate, find_nearest_neighbours
from speclake.llm.queries import embedding_neighbours
from speclake.session import create_local_table
from tests.support import data_folder, sorted_rows, settings

SCHEMA = "vec_id bigint, embedding array<double>, leaf string, score string"


def make_embeddings(spark, rows):
    return create_local_table(spark, [(*row, "own", "own") for row in rows], SCHEMA)


def brute_force_neighbours(rows, query_ids, k) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    results = []
    for query_id in query_ids:
        distances = np.sqrt(
            np.square(vectors - vectors[ids == query_id][0]).sum(axis=1)
        )
        nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        results += [
            (query_id, rank, ids[i], distances[i]) for rank, i in enumerate(nearest, 1)
        ]
    return results


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2], row[3]) for row in actual}
        & {(row[0], row[2], row[3]) for row in expected}
    ) / len(expected)


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    vectors = np.random.default_rng(1).normal(size=(600, 6))
    tree = fit_tree(vectors, branching=4, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for vector, query_leaf in zip(vectors[:50], tree.leaves_of(vectors)):
        visited = list(tree.best_bins(vector))
        assert visited[0] == query_leaf and sorted(visited) == leaves


def test_meets_target_recall_on_sample_embeddings(spark):
    data_dir = data_folder("sf0.1")
    pdf = pd.read_parquet(f"{data_dir}/embeddings.parquet")
    expected = brute_force_neighbours(
        list(zip(pdf.vec_id, pdf.embedding)), pdf.vec_id[pdf.vec_id % 100 == 0], 10
    )
    actual = sorted_rows(embedding_neighbours(spark, data_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95


def test_calibration_generalizes_to_other_queries_and_prunes_most_leaves(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 8)).repeat(75, axis=0) * 4 + rng.normal(
        size=(3000, 8)
    )
    rows = list(enumerate(vectors.tolist()))
    index = build_index(make_embeddings(spark, rows), leaf_size=16, sample_rows=1000)
    queries = make_embeddings(spark, rows[::10])
    calibration = calibrate(index, queries, 10, recall=0.95, sample_queries=80)
    assert sum(index.leaf_sizes.values()) == 3000
    assert calibration.recall >= 0.95 and calibration.visits < len(index.leaf_sizes) / 4
    actual = sorted_rows(
        find_nearest_neighbours(index, queries, 10, calibration.visits)
    )
    assert recall(actual, brute_force_neighbours(rows, range(0, 3000, 10), 10)) >= 0.92


def test_handles_ties_duplicates_and_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 16)
    valid_rows = [(n, [1.0, 1.0]) for n in range(60, 0, -1)] + [
        (n, [1e6 + n * 1e-7, 1e6]) for n in range(100, 130)
    ]
    valid_rows += [(200, [5.0, 0.0]), (201, [5.0, 1.0]), (201, [5.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    embeddings = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 300), (None, [1.0, 1.0])]
    )
    index = build_index(embeddings, leaf_size=4)
    actual = sorted_rows(
        find_nearest_neighbours(index, embeddings, 5, visits=len(index.leaf_sizes))
    )
    assert actual == brute_force_neighbours(
        valid_rows, sorted({row[0] for row in valid_rows}), 5
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_searches_only_lowest_ids_of_large_duplicate_group(
    spark, monkeypatch, broadcast_bytes
):
    searched_counts = []
    original_cells = neighbours._cells
    monkeypatch.setattr(
        neighbours,
        "_cells",
        lambda sizes: searched_counts.append(sum(sizes.values()))
        or original_cells(sizes),
    )
    duplicates = [(n, [1.0, 1.0]) for n in [0, 0, 0, 0, 1, *range(3000)]]
    rows = duplicates + [(5000 + n, [2.0 + n, 1.0]) for n in range(20)]
    query_ids = [0, 1, 3, 2999, 5000, 5019]
    index = build_index(make_embeddings(spark, rows), leaf_size=4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        queries = make_embeddings(spark, [row for row in rows if row[0] in query_ids])
        actual = sorted_rows(
            find_nearest_neighbours(index, queries, 3, visits=len(index.leaf_sizes))
        )
    assert actual == brute_force_neighbours(rows, query_ids, 3)
    assert searched_counts == [sum(vec_id < 4 or vec_id >= 5000 for vec_id, _ in rows)]


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(n, [float(n), 1.0]) for n in range(6)]
    embeddings = make_embeddings(spark, rows)
    assert sorted_rows(
        find_nearest_neighbours(
            build_index(embeddings, leaf_size=1), embeddings, 10, visits=1
        )
    ) == brute_force_neighbours(rows, range(6), 10)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    index = build_index(make_embeddings(spark, rows))
    queries = make_embeddings(spark, [(0, [1.0])])
    assert (
        find_nearest_neighbours(
            index, queries, 10, calibrate(index, queries, 10).visits
        ).collect()
        == []
    )
