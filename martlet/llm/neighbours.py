"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is assigned to a leaf. A sample of the queries is
answered by brute force, and the number of leaves visited per query is increased until the sample reaches the target
recall. Consecutive leaves form shards of bounded size (``shelf``), and each query is routed to the shards it visits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from martlet.functions.expressions import named_exprs
from martlet.llm.arrays import to_list_array, parent_indices, batch_slices, find_runs
from martlet.llm.documents import get_shuffle_partitions
from martlet.llm.inner_products import TOP_K_SCHEMA, to_embedding_matrix, best_matches
from martlet.llm.kmeans_tree import KMeansTree
from martlet.llm.tasks import Columns, make_struct_udf, map_cogroups, map_partitions
from martlet.sources.scratch import stage

_RESULT_COLUMNS = {
    "query_id": "long",
    "rank": "int",
    "vec_id": "long",
    "score": "double",
}
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class IndexConfig:
    """Sizing parameters for an index. None of them limits the number of rows indexed or searched.

    The tree is fitted on at most ``sample_rows`` vectors, with ``branching`` children per node and about ``leaf_rows``
    vectors per leaf; leaves grow if there would be fewer than eight sampled vectors for each. A search task holds at
    most about ``task_rows`` vectors and as many queries; larger shards and query sets are hash-partitioned.
    """

    sample_rows: int = 32_768
    branching: int = 16
    leaf_rows: int = 64
    task_rows: int = 16_384


@dataclass(frozen=True)
class Calibration:
    """The ``recall`` measured on the sampled queries when visiting ``leaf_visits`` leaves per query."""

    leaf_visits: int
    recall: float


_EMPTY_CALIBRATION = Calibration(leaf_visits=1, recall=1.0)


class VectorIndex:
    """A k-means tree index over the valid rows of a ``vec_id, embedding`` DataFrame.

    A row is excluded, as a query or a candidate, if its id is null or its vector is null, empty, zero or contains
    a null or non-finite component. Vectors are zero-padded to the longest indexed one. Rows with a duplicate id
    are separate candidates and queries, and never match each other. Other columns are ignored,
    and an empty index or query set returns no rows.
    """

    def __init__(self, vectors: DataFrame, config: IndexConfig = IndexConfig()):
        self._spark = vectors.sparkSession
        self._shape = config
        valid_vectors = _filter_valid_vectors(vectors)
        self.size, self._width = valid_vectors.selectExpr(
            "count(*)", "max(size(embedding))"
        ).first()
        if not self.size:
            return
        valid_vectors = self._padded(valid_vectors)
        sample = to_embedding_matrix(
            _sample_by_hash(valid_vectors, self.size, config.sample_rows)
        )
        leaf_count = math.ceil(min(self.size / config.leaf_rows, len(sample) / 8))
        self.tree = KMeansTree(sample, leaf_count, config.branching)
        self._shared_tree = tree = self._spark.sparkContext.broadcast(self.tree)

        def assign_leaves(embeddings: pa.Array) -> Columns:
            return {
                "leaf": tree.value.leaves_of(
                    to_embedding_matrix(pa.table({"embedding": embeddings}))
                )
            }

        leaf = make_struct_udf(self._spark, assign_leaves, "leaf int")("embedding")[
            "leaf"
        ]
        self.rows = stage(
            valid_vectors.select(
                "*",
                leaf.alias("leaf"),
                *named_exprs(row="monotonically_increasing_id()"),
            )
        )
        self._leaf_rows = _counts(self.rows, "leaf", self.tree.leaf_count)

    def calibrate(
        self,
        queries: DataFrame,
        count: int,
        recall: float = 0.95,
        sample_queries: int = 256,
    ) -> Calibration:
        """Find the fewest leaf visits at which ``sample_queries`` sampled queries reach ``recall`` against brute force.

        Mean recall must exceed the target by two standard errors, so that the result generalizes beyond the sample.
        """
        if not self.size:
            return _EMPTY_CALIBRATION
        valid_queries = self._as_queries(queries)
        sample = _sample_by_hash(valid_queries, valid_queries.count(), sample_queries)
        if not len(ground_truth := self._true_leaves(sample, count)):
            return _EMPTY_CALIBRATION
        query_rows, leaves = (column.to_numpy() for column in ground_truth.columns)
        leaf_ranks = np.argsort(
            [list(self.tree.best_bins(query)) for query in to_embedding_matrix(sample)],
            axis=1,
        )
        hits = np.zeros(leaf_ranks.shape)
        np.add.at(hits, (query_rows, leaf_ranks[query_rows, leaves]), 1)
        hits = hits[hits.any(axis=1)].cumsum(axis=1)
        recalls = hits / hits[:, -1:]
        lower_bounds = recalls.mean(axis=0) - 2 * recalls.std(axis=0) / math.sqrt(
            len(recalls)
        )
        cutoff_rank = int(np.argmax(lower_bounds >= min(recall, 1.0)))
        return Calibration(cutoff_rank + 1, float(recalls[:, cutoff_rank].mean()))

    def search(self, queries: DataFrame, count: int, leaf_visits: int) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's top ``count`` in its first ``leaf_visits`` leaves.

        A query visits additional leaves until it has enough candidates, and never matches its own id. ``score``
        is the inner product in double precision, and ties go to the smaller ``vec_id``.
        """
        if not self.size:
            return self._spark.range(0).select(
                *(
                    lit(None).cast(dtype).alias(name)
                    for name, dtype in _RESULT_COLUMNS.items()
                )
            )
        task_rows = min(
            self._shape.task_rows,
            self.size // math.isqrt(get_shuffle_partitions(queries)) + 1,
        )
        leaf_to_shard = parent_indices(
            [
                shard.stop - shard.start
                for shard in batch_slices(self._leaf_rows, task_rows)
            ]
        )
        visits = stage(
            self._visits(self._as_queries(queries), leaf_to_shard, count, leaf_visits)
        )

        # Hash-partition each shard's vectors (``slice``) and queries (``lane``); a task gets one partition of each.
        shard_sizes = np.bincount(leaf_to_shard, self._leaf_rows), _counts(
            visits, "shelf", leaf_to_shard[-1] + 1
        )
        vector_splits, query_splits = (
            np.maximum(np.ceil(sizes / task_rows), 1).astype(np.int64)[leaf_to_shard]
            for sizes in shard_sizes
        )
        layout = pa.table(
            {
                "leaf": np.arange(len(leaf_to_shard)),
                "shelf": leaf_to_shard,
                "slices": vector_splits,
                "lanes": query_splits,
            }
        )
        layout = broadcast(self._spark.createDataFrame(layout))
        vector_keys = named_exprs(
            slice="pmod(xxhash64(row), slices)", lane="explode(sequence(0L, lanes - 1))"
        )
        query_keys = named_exprs(
            slice="explode(sequence(0L, slices - 1))",
            lane="pmod(xxhash64(query_row), lanes)",
        )
        keyed_vectors = self.rows.join(layout, "leaf").select(
            "shelf", *vector_keys, "vec_id", "embedding", "leaf"
        )
        keyed_queries = visits.join(
            layout.drop("shelf"), expr("leaves[0] = leaf")
        ).select(*visits.columns, *query_keys)
        partial_top_k = map_cogroups(
            keyed_queries,
            keyed_vectors,
            ["shelf", "slice", "lane"],
            partial(best_matches, count=count),
            TOP_K_SCHEMA,
        )
        return _merge_top_k(partial_top_k, count).select(*_RESULT_COLUMNS)

    def _true_leaves(self, queries: pa.Table, count: int) -> pa.Table:
        """Return ``query_row, leaf`` for the exact neighbours of a small set of ``queries``, found by brute force."""
        broadcast_queries = self._spark.sparkContext.broadcast(
            queries.append_column("query_row", [np.arange(len(queries))])
        )

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                best_matches(broadcast_queries.value, pa.table(batch), count)
                for batch in batches
            )

        return (
            _merge_top_k(
                map_partitions(self.rows, score_partition, TOP_K_SCHEMA), count
            )
            .select("query_row", "leaf")
            .toArrow()
        )

    def _visits(
        self,
        queries: DataFrame,
        leaf_to_shard: np.ndarray,
        count: int,
        leaf_visits: int,
    ) -> DataFrame:
        """Return one row per query and shard, with the ``leaves`` to search in that shard."""
        tree = self._shared_tree
        leaf_rows = self._leaf_rows.tolist()

        def select_leaves(query: np.ndarray) -> list[int]:
            leaves, num_candidates = [], 0
            for leaf in tree.value.best_bins(query):
                if len(leaves) >= leaf_visits and num_candidates > count:
                    break
                leaves.append(leaf)
                num_candidates += leaf_rows[leaf]
            return sorted(leaves)

        def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for input_batch in batches:
                for batch in pa.table(input_batch).to_batches(_QUERY_BATCH_SIZE):
                    leaves_by_query = list(
                        map(select_leaves, to_embedding_matrix(batch))
                    )
                    leaves, query_indices = np.concatenate(
                        leaves_by_query
                    ), parent_indices(list(map(len, leaves_by_query)))
                    run_starts, run_lengths = find_runs(
                        query_indices, leaf_to_shard[leaves]
                    )
                    routed = {
                        name: batch[name].take(query_indices[run_starts])
                        for name in batch.schema.names
                    }
                    yield routed | {
                        "shelf": leaf_to_shard[leaves[run_starts]],
                        "leaves": to_list_array(leaves, run_lengths),
                    }

        numbered = queries.select(
            "*", *named_exprs(query_row="monotonically_increasing_id()")
        )
        query_schema = ", ".join(f"{name} {dtype}" for name, dtype in numbered.dtypes)
        return map_partitions(
            numbered, route_queries, f"{query_schema}, shelf long, leaves array<int>"
        )

    def _padded(self, df: DataFrame) -> DataFrame:
        zeros = f"array_repeat(0F, {self._width} - size(embedding))"
        return df.select(
            "vec_id",
            *named_exprs(embedding=f"slice(embedding || {zeros}, 1, {self._width})"),
        )

    def _as_queries(self, df: DataFrame) -> DataFrame:
        valid_queries = self._padded(_filter_valid_vectors(df)).filter(
            "exists(embedding, part -> part != 0)"
        )
        return valid_queries.withColumnRenamed("vec_id", "query_id")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    dtype = "FLOAT" if dict(vectors.dtypes)["embedding"] == "array<float>" else "DOUBLE"
    typed = vectors.select(
        *named_exprs(
            vec_id="CAST(vec_id AS BIGINT)",
            embedding=f"CAST(embedding AS ARRAY<{dtype}>)",
        )
    )
    # Spark treats NaN as the largest value. A null component makes array_contains null, which also drops the row.
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    no_nan_or_null = f"NOT array_contains(embedding, {dtype}('NaN'))"
    return typed.filter(
        f"vec_id IS NOT NULL AND {no_nan_or_null} AND {max_abs} > 0 AND {max_abs} < double('Infinity')"
    )


def _sample_by_hash(df: DataFrame, row_count: int, limit: int) -> pa.Table:
    """Sample up to ``limit`` of the ``row_count`` rows by hash, independently of row order."""
    candidates = df.select("*", *named_exprs(draw="xxhash64(*)")).filter(
        f"pmod(draw, {max(row_count, 1)}) < {2 * limit + 64}"
    )
    sample = candidates.orderBy("draw").limit(limit).drop("draw").toArrow()
    return sample if len(sample) else df.limit(1).toArrow()


def _counts(df: DataFrame, column: str, length: int) -> np.ndarray:
    """Count the rows per value of ``column``, whose values must be below ``length``."""
    values, counts = (
        array.to_numpy() for array in df.groupBy(column).count().toArrow().columns
    )
    return np.bincount(values, counts, length).astype(np.int64)


def _merge_top_k(partial_top_k: DataFrame, count: int) -> DataFrame:
    """Merge each query's partial top-k lists. Spark limits them to ``count`` per task before the shuffle."""
    rank = named_exprs(
        rank="row_number() OVER (PARTITION BY query_row ORDER BY score DESC, vec_id)"
    )
    return (
        partial_top_k.selectExpr("query_row", "query_id", "inline(best)")
        .select("*", *rank)
        .filter(f"rank <= {count}")
    )
