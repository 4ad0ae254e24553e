"""Nearest-neighbour matching of customers to the loyal customer with the most similar behaviour.

Standardized features are quantized into small grid cells, whose count plateaus as the mart grows. Loyal cells are
range-partitioned into candidate blocks and the rest into query partitions (the ``parcel`` column). Each query
partition is joined only to blocks whose bounding box could contain a closer match than the nearest block
representative, so the search is exact at cell level. Blocks are streamed, so a task holds at most one query
partition and one block in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martlet.functions.expressions import named_exprs
from martlet.models.behaviour import standardized
from martlet.models.clusters import FEATURES
from martlet.operators.joins import join_stored_lookup, salted_join
from martlet.operators.skew import find_hot_keys
from martlet.sources.scratch import stage

# Quantization adds at most two cell diagonals (0.008) to a match's distance.
CELL_WIDTH = 0.0016

# Bounding boxes are broadcast, so the block count is capped; beyond it, blocks grow in size instead.
MAX_BLOCKS = 16_384

# Target number of cells per query partition.
PARCEL_CELLS = 16_384

# Sort order for range partitioning. Lowest-cardinality features first keeps blocks narrow on all but the last axis.
_FEATURE_DIMENSIONS = (
    "installments",
    "money_transfer",
    "log_orders",
    "cancel_share",
    "log_lifetime_days",
    "log_order_cost",
)
_DISTANCE_BATCH_SIZE = 1 << 17
_CELL_ROUTING_BATCH_SIZE = 128

# Sentinel block ID for query cells, so that they sort before the candidate blocks.
_OWN_BLOCK = -1


def lookalikes(
    customers: DataFrame, loyal_users: DataFrame, block_cells: int = 1024
) -> DataFrame:
    """Return the nearest loyal row and its distance for each mart row whose user is not in ``loyal_users``."""
    scaled = standardized(customers, FEATURES)
    cell = f"array({', '.join(f'rint({scaled[axis]} / {CELL_WIDTH}D) + 0D' for axis in _FEATURE_DIMENSIONS)})"
    coordinates = named_exprs(
        point=f"array({', '.join(scaled.values())})",
        cell=cell,
        cell_id=f"array_join({cell}, ' ')",
    )
    flagged = customers.join(
        loyal_users.selectExpr("user_id", "true AS is_loyal"), "user_id", "left"
    )
    points = stage(flagged.select("user_id", "region", "is_loyal", *coordinates))
    non_loyal = points.filter("is_loyal IS NULL")

    loyal_cells = stage(
        points.filter("is_loyal")
        .groupBy("cell")
        .agg(*named_exprs(model="min(struct(user_id, region, point))"))
    )
    nearest = _find_nearest_cells(
        non_loyal.select("cell").distinct(), loyal_cells.select("cell"), block_cells
    )
    nearest = stage(
        nearest.selectExpr(
            "array_join(cell, ' ') AS cell_id", "array_join(found, ' ') AS found_id"
        )
    )
    loyal_cells = loyal_cells.selectExpr("array_join(cell, ' ') AS found_id", "model")
    matches = stage(
        salted_join(
            nearest, loyal_cells, "found_id", find_hot_keys(nearest, "found_id")
        )
    )

    sq_dist = " + ".join(
        f"pow(point[{axis}] - model.point[{axis}], 2)" for axis in range(len(scaled))
    )
    match_cols = named_exprs(
        loyal_user_id="model.user_id",
        loyal_region="model.region",
        distance=f"sqrt({sq_dist})",
    )
    return (
        join_stored_lookup(non_loyal, matches, "cell_id")
        .filter("model IS NOT NULL")
        .select("user_id", "region", *match_cols)
    )


def _find_nearest_cells(
    query_df: DataFrame, candidate_df: DataFrame, block_cells: int
) -> DataFrame:
    """Find the nearest candidate cell for each query cell, returning the columns ``cell`` and ``found``."""
    if not (
        num_blocks := min(math.ceil(candidate_df.count() / block_cells), MAX_BLOCKS)
    ):
        return query_df.selectExpr("cell", "cell AS found").limit(0)
    blocks = _range_partition_cells(candidate_df, num_blocks, "block")
    axes = range(len(_FEATURE_DIMENSIONS))
    bounds = {
        bound: f"array({', '.join(f'{bound}(cell[{axis}])' for axis in axes)})"
        for bound in ("min", "max")
    }
    by_block = blocks.groupBy("block").agg(
        *named_exprs(cells="sort_array(collect_list(cell))", **bounds)
    )
    block_summaries = by_block.selectExpr(
        "block", *bounds, "cells[int(size(cells) div 2)]"
    ).collect()
    spatial_index = query_df.sparkSession.sparkContext.broadcast(
        [np.array(column) for column in zip(*block_summaries)]
    )

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Split each batch into chunks of consecutive rows with the same ``parcel`` and ``block``."""
        for batch in batches:
            partition_ids = batch["parcel"].to_numpy()
            block_ids = batch["block"].to_numpy()
            cells = batch["cell"].flatten().to_numpy().reshape(-1, len(axes))
            starts = np.flatnonzero(
                np.diff(partition_ids, prepend=-1)
                | np.diff(block_ids, prepend=_OWN_BLOCK)
            )
            for start, end in pairwise([*starts, len(cells)]):
                yield partition_ids[start], block_ids[start], cells[start:end]

    def find_nearest(
        cells: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's first nearest candidate and squared distance. Integer coordinates keep products exact."""
        sq_norms = np.square(candidates).sum(axis=1)
        doubled = 2 * candidates.T
        chunks = np.array_split(
            cells, len(cells) * len(candidates) // _DISTANCE_BATCH_SIZE + 1
        )
        nearest = candidates[
            np.concatenate(
                [(sq_norms - chunk @ doubled).argmin(axis=1) for chunk in chunks]
            )
        ]
        return nearest, np.square(cells - nearest).sum(axis=1)

    def select_candidate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_ids, lower_bounds, upper_bounds, representatives = spatial_index.value
        for partition_id, _, chunk in iter_chunks(batches):
            block_mask = np.zeros(len(block_ids), bool)
            for cells in np.array_split(
                chunk, len(chunk) // _CELL_ROUTING_BATCH_SIZE + 1
            ):
                axis_dists = np.maximum(
                    lower_bounds - cells.max(axis=0), cells.min(axis=0) - upper_bounds
                ).clip(0)
                block_mask |= (
                    np.square(axis_dists).sum(axis=1)
                    <= find_nearest(cells, representatives)[1].max()
                )
            pairs = {
                "parcel": np.full(block_mask.sum(), partition_id, np.int32),
                "block": block_ids[block_mask].astype(np.int32),
            }
            yield pa.RecordBatch.from_pydict(pairs)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_query), chunks in groupby(
            iter_chunks(batches), lambda chunk: (chunk[0], chunk[1] == _OWN_BLOCK)
        ):
            if is_query:
                cells = np.concatenate([chunk for _, _, chunk in chunks])
                continue
            best_matches, initial_sq_dists = find_nearest(
                cells, spatial_index.value[-1]
            )
            # Ties go to the first candidate in sort order, so add 1 to let an equidistant one replace the representative.
            best_sq_dists = initial_sq_dists + 1
            for _, _, candidates in chunks:
                box_sq_dists = np.square(
                    cells - cells.clip(candidates.min(axis=0), candidates.max(axis=0))
                ).sum(axis=1)
                query_idx = np.flatnonzero(box_sq_dists < best_sq_dists)
                nearest, sq_dists = find_nearest(cells[query_idx], candidates)
                is_closer = sq_dists < best_sq_dists[query_idx]
                (
                    best_matches[query_idx[is_closer]],
                    best_sq_dists[query_idx[is_closer]],
                ) = (nearest[is_closer], sq_dists[is_closer])
            yield pa.RecordBatch.from_pydict(
                {"cell": list(cells), "found": list(best_matches)}
            )

    query_df = stage(query_df)
    num_partitions = query_df.count() // PARCEL_CELLS + 1
    query_partitions = _range_partition_cells(
        query_df, num_partitions, "parcel"
    ).selectExpr("*", f"{_OWN_BLOCK} AS block")
    block_assignments = stage(
        query_partitions.mapInArrow(
            select_candidate_blocks, "parcel int, block int"
        ).distinct()
    )
    colocated_df = query_partitions.unionByName(
        blocks.join(block_assignments, "block")
    ).repartition(num_partitions, "parcel")
    sorted_df = colocated_df.sortWithinPartitions("parcel", "block", "cell")
    return sorted_df.mapInArrow(
        search_blocks, "cell array<double>, found array<double>"
    )


def _range_partition_cells(cells: DataFrame, count: int, name: str) -> DataFrame:
    """Stage ``cells`` as ``count`` sorted range partitions of similar size, with the partition ID in column ``name``."""
    partitioned = cells.repartitionByRange(count, "cell").sortWithinPartitions("cell")
    return stage(partitioned.selectExpr("cell", f"spark_partition_id() AS {name}"))
