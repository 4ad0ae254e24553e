"""Top-k inner product search between a block of queries and a block of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martlet.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from martlet.llm.tasks import Columns

TOP_K_SCHEMA = "query_row long, query_id long, best array<struct<score: double, vec_id: long, leaf: int>>"

_MAX_SCORES_PER_BATCH = 1 << 21


def to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``embedding`` column to a float64 matrix. All embeddings must have the same length."""
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def best_matches(queries: pa.Table, vectors: pa.Table, count: int) -> Columns:
    """Return the top ``count`` vectors by inner product for each query, excluding those with the query's id.

    If ``queries`` has a ``leaves`` column, each query searches only the leaves it lists.
    """
    if not len(queries) or not len(vectors):
        return {"query_row": [], "query_id": [], "best": []}
    vectors = vectors.sort_by("leaf")
    vector_matrix = to_embedding_matrix(vectors)
    ids = vectors["vec_id"].to_numpy()
    leaves = vectors["leaf"].to_numpy()
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(vector_matrix))
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_matrix = to_embedding_matrix(batch)
        scores = (
            _score_probed_leaves(batch, query_matrix, vector_matrix, leaves)
            if "leaves" in batch.column_names
            else query_matrix @ vector_matrix.T
        )
        scores[batch["query_id"].to_numpy()[:, None] == ids] = -np.inf
        rows, columns, exact_scores = _exact_top_k(
            scores, query_matrix, vector_matrix, ids, count
        )
        matches = pa.StructArray.from_arrays(
            [exact_scores, ids[columns], leaves[columns]], ["score", "vec_id", "leaf"]
        )
        results.append(to_list_array(matches, np.bincount(rows, minlength=len(batch))))
    return {
        "query_row": queries["query_row"],
        "query_id": queries["query_id"],
        "best": pa.concat_arrays(results),
    }


def _score_probed_leaves(
    queries: pa.Table,
    query_matrix: np.ndarray,
    vector_matrix: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Compute inner products within the leaves that each query probes. All other scores are ``-inf``."""
    probe_lists = queries["leaves"].combine_chunks()
    probed_leaves = probe_lists.flatten().to_numpy()
    query_indices = parent_indices(probe_lists.value_lengths().to_numpy())
    scores = np.full((len(query_matrix), len(vector_matrix)), -np.inf)
    for start, length in zip(*find_runs(leaves)):
        rows = query_indices[probed_leaves == leaves[start]]
        scores[rows, start : start + length] = (
            query_matrix[rows] @ vector_matrix[start : start + length].T
        )
    return scores


def _exact_top_k(
    scores: np.ndarray,
    query_matrix: np.ndarray,
    vector_matrix: np.ndarray,
    ids: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and scores of the top ``count`` entries in each row.

    Rounding in a matrix product depends on a vector's position in the matrix. Scores above the cutoff or within
    rounding error of it are therefore recomputed in a fixed summation order, so that identical vectors tie
    exactly and the smaller id ranks first.
    """
    cutoff = np.partition(scores, -min(count, len(vector_matrix)), axis=1)[
        :, -min(count, len(vector_matrix))
    ]
    tolerance = (
        4
        * vector_matrix.shape[1]
        * np.finfo(np.float64).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(vector_matrix).max()
    )
    rows, columns = np.nonzero(
        (scores >= (cutoff - tolerance)[:, None]) & (scores > -np.inf)
    )
    exact_scores = np.zeros(len(rows))
    for query_coords, vector_coords in zip(query_matrix.T, vector_matrix.T):
        exact_scores += query_coords[rows] * vector_coords[columns]
    order = np.lexsort((ids[columns], -exact_scores, rows))
    order = order[
        np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows] < count
    ]
    return rows[order], columns[order], exact_scores[order]
