"""Tests for approximate nearest-neighbour search against brute-force search."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from martlet.llm import jobs
from martlet.llm.kmeans_tree import KMeansTree
from martlet.llm.neighbours import IndexConfig, VectorIndex
from tests.support import to_tuples


def make_vector_table(spark, rows):
    """Build a DataFrame of vectors with extra columns whose names collide with those the index uses."""
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(3)
    return vectors.selectExpr(
        "*", "'x' AS leaf", "'x' AS score", "'x' AS draw", "'x' AS query_id"
    )


def compute_recall(result, ids, vectors, count):
    """Validate the ranks and scores in ``result`` and return its recall@k, where k is ``count``."""
    matches_by_query = defaultdict(list)
    index_by_id = {vec_id: row for row, vec_id in enumerate(ids)}
    hits = 0
    for query_id, rank, vec_id, score, *_ in sorted(to_tuples(result)):
        assert rank == len(matches_by_query[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(
            vectors[index_by_id[query_id]] @ vectors[index_by_id[vec_id]], abs=1e-12
        )
        matches_by_query[query_id].append((-score, vec_id))
    for query_id, matches in matches_by_query.items():
        assert len(matches) == count and matches == sorted(matches)
        nearest = [
            ids[row]
            for row in np.argsort(-vectors @ vectors[index_by_id[query_id]])
            if ids[row] != query_id
        ]
        hits += len(set(nearest[:count]) & {vec_id for _, vec_id in matches})
    assert set(matches_by_query) == {vec_id for vec_id in ids if vec_id % 20 == 0}
    return hits / count / len(matches_by_query)


def test_job_meets_recall_target(spark, medium_source):
    table = pq.read_table(f"{medium_source}/embeddings.parquet").to_pydict()
    result = jobs.nearest_neighbours(spark, medium_source)
    assert result.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(result, table["vec_id"], np.array(table["embedding"]), 20)
        >= 0.95
    )


def test_clustered_vectors_with_varying_norms_need_few_leaf_visits(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))[
        np.where(np.arange(6000) % 3, rng.integers(40, size=6000), 0)
    ]
    vectors = (centres + 0.3 * rng.normal(size=centres.shape)) * rng.uniform(
        0.5, 1.5, (6000, 1)
    )
    table = make_vector_table(spark, list(enumerate(vectors.tolist())))
    index = VectorIndex(
        table, IndexConfig(sample_rows=2000, leaf_rows=30, task_rows=90)
    )
    queries = table.filter("vec_id % 20 = 0")
    calibration = index.calibrate(queries, 10, sample_queries=60)
    assert (
        index.rows.count() == 6000
        and calibration.leaf_visits < index.tree.leaf_count / 4
    )
    assert (
        compute_recall(
            index.search(queries, 10, calibration.leaf_visits), range(6000), vectors, 10
        )
        >= 0.9
    )


def test_ties_between_identical_vectors_prefer_smaller_id(spark):
    table = make_vector_table(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300, 0, -1)]
    )
    result = VectorIndex(table, IndexConfig(task_rows=64)).search(
        table, 2, leaf_visits=1
    )
    top_two_ids = {
        query_id: [vec_id for vec_id in (1, 2, 3) if vec_id != query_id][:2]
        for query_id in range(1, 301)
    }
    expected = [
        (query_id, rank + 1, ids[rank])
        for query_id, ids in top_two_ids.items()
        for rank in (0, 1)
    ]
    assert sorted(to_tuples(result.drop("score"))) == expected


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        *[(3, [0.0, 1.0])] * 2,
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    table = make_vector_table(spark, rows)
    result = VectorIndex(table, IndexConfig(leaf_rows=1)).search(
        table, 20, leaf_visits=1
    )
    assert sorted(to_tuples(result)) == [
        *[(1, 1, 3, 2.0), (1, 2, 3, 2.0), (1, 3, 2, -3.0)],
        *[(2, 1, 3, 0.0), (2, 2, 3, 0.0), (2, 3, 1, -3.0)],
        *[(3, 1, 1, 2.0), (3, 1, 1, 2.0), (3, 2, 2, 0.0), (3, 2, 2, 0.0)],
    ]


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], "true"), ([(1, [1.0])], "true"), ([(1, [1.0]), (2, [2.0])], "false")],
)
def test_search_returns_no_rows_without_candidates_or_queries(spark, rows, asked):
    table = make_vector_table(spark, rows)
    index = VectorIndex(table)
    queries = table.filter(asked)
    result = index.search(queries, 5, index.calibrate(queries, 5).leaf_visits)
    assert (result.columns, result.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_traversal_visits_every_leaf_once():
    sample = np.random.default_rng(1).normal(size=(2000, 8))
    tree = KMeansTree(sample, leaf_count=100, branching=4)
    assert (
        sorted(tree.best_bins(sample[0]))
        == sorted(set(tree.leaves_of(sample)))
        == list(range(tree.leaf_count))
    )
