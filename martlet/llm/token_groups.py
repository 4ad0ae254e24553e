"""Exact set-similarity self-join using a token-group matrix, based on Li, Yu and Koudas, "LES3" (2021).

Similar sets are partitioned into groups of bounded size, each stored with the union of its tokens. A query's
overlap with that union is an upper bound on its overlap with any member, so queries that fail the bound are pruned.
The matrix is sparse: it indexes the members' rarest tokens to find the candidate groups worth checking.
Queries are shuffled with their group, and each pair of sets is compared once, with the larger set as the query.

Members of a group are similar, so each is *delta-encoded* against the tokens present in a majority of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martlet.functions.expressions import named_exprs
from martlet.llm.arrays import (
    to_bytes_array,
    lengths_to_offsets,
    find_sorted,
    parent_indices,
    batch_slices,
    concat_ranges,
    find_runs,
)
from martlet.llm.documents import get_shuffle_partitions
from martlet.llm.shingles import SimilarityConfig
from martlet.llm.tasks import Columns, map_partitions
from martlet.operators.joins import salted_join
from martlet.operators.skew import find_hot_keys
from martlet.sources.scratch import Scratch

# Sentinel ``family`` value for a set with no known connection to any other set.
NO_FAMILY = "-1L"

_TOKENS_PER_MEMBER = 512
_TOKENS_PER_PRODUCT = 4096

# Dtypes of a group's packed arrays. Member ``i`` represents ``copies[i]`` documents with ``sizes[i]`` tokens each,
# including unshared tokens. ``usual`` masks the majority tokens in the sorted ``token_union``. The member differs
# from them by ``departures[i]`` added or removed tokens, whose union indices are listed in ``places`` by member.
_GROUP_DTYPES = {
    "nodes": "i8",
    "sizes": "i8",
    "copies": "i8",
    "token_union": "i8",
    "usual": "?",
    "departures": "i4",
    "places": "i4",
}
_GROUP_STRUCT_EXPR = f"struct({', '.join(_GROUP_DTYPES)})"
_GROUPS_SCHEMA = ", ".join(
    [
        "group_id long, last_node long, family long, anchor long, least_size long, most_size long"
    ]
    + ["query_tokens array<long>, member_tokens array<long>"]
    + [f"{field} binary" for field in _GROUP_DTYPES]
)

Group = dict[str, np.ndarray]


def link_sets(
    sets: DataFrame, similarity: SimilarityConfig, group_size: int, scratch: Scratch
) -> DataFrame:
    """Return ``node, neighbour, links`` for sets with columns ``node, n_shingles, copies, anchor, tokens``.

    Matching pairs are not materialized. Each batch of group comparisons returns one row per linked set:
    ``neighbour`` represents its connected component within the batch, and ``links`` counts its matching documents there.
    """
    groups = build_groups(
        sets.select("*", *named_exprs(family=NO_FAMILY)), similarity, group_size
    )
    groups = scratch.stage(groups, like=sets)
    return open_groups(
        groups, find_candidate_pairs(*get_prefix_tokens(groups)), similarity
    )


def build_groups(
    sets: DataFrame, similarity: SimilarityConfig, group_size: int
) -> DataFrame:
    """Return one row per group of similarly sized sets with the same ``family`` and ``anchor``."""
    sort_keys = ["family", "anchor", "n_shingles", "node"]
    sorted_sets = sets.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_partitions(
        sorted_sets,
        partial(_split_into_groups, similarity=similarity, group_size=group_size),
        _GROUPS_SCHEMA,
    )


def get_prefix_tokens(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explode each group's query prefixes into probes and its member prefixes into token-group matrix entries."""
    probe_exprs = named_exprs(
        query_group="group_id", query_family="family", token="explode(query_tokens)"
    )
    matrix = groups.selectExpr(
        "group_id", "family", "least_size", "explode(member_tokens) AS token"
    )
    return groups.select("most_size", "last_node", *probe_exprs), matrix


def find_candidate_pairs(probes: DataFrame, matrix: DataFrame) -> DataFrame:
    """Find pairs of distinct groups where query and member prefixes overlap and some query is the larger set."""
    prefix_matches = salted_join(
        probes, matrix, "token", hot_left=find_hot_keys(probes, "token")
    )
    has_larger_query = "array(most_size, last_node) > array(least_size, group_id)"
    return (
        prefix_matches.filter(f"query_group != group_id AND {has_larger_query}")
        .select("query_group", "group_id")
        .distinct()
    )


def open_groups(
    groups: DataFrame,
    pairs: DataFrame,
    similarity: SimilarityConfig,
    hot_groups: Sequence = (),
) -> DataFrame:
    """Find links within each group and between candidate ``pairs``, salting the join for ``hot_groups``."""
    queries = groups.select(
        *named_exprs(query_group="group_id", queries=_GROUP_STRUCT_EXPR)
    )
    members = groups.select("group_id", *named_exprs(members=_GROUP_STRUCT_EXPR))
    # Each pair is only a few bytes but takes milliseconds to process, so partitions must not be coalesced by size.
    pairs = pairs.repartition(get_shuffle_partitions(pairs), "query_group")
    cross_group_pairs = salted_join(
        pairs.join(queries, "query_group"), members, "group_id", hot_left=hot_groups
    )
    comparisons = groups.select(
        *named_exprs(queries=_GROUP_STRUCT_EXPR, members=_GROUP_STRUCT_EXPR)
    ).union(cross_group_pairs.select("queries", "members"))
    return map_partitions(
        comparisons,
        partial(_compare_group_pairs, ratio=similarity.ratio),
        "node long, neighbour long, links long",
    )


def _split_into_groups(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, group_size: int
) -> Iterator[Columns]:
    """Split sorted sets into groups of at most ``group_size`` members, or fewer if the sets are large."""
    for batch in batches:
        tokens = [
            np.frombuffer(packed, np.int64)
            for packed in to_bytes_array(batch["tokens"])
        ]
        sets = {
            "nodes": batch["node"].to_numpy(),
            "sizes": batch["n_shingles"].to_numpy(),
            "copies": batch["copies"].to_numpy(),
            "shared": np.fromiter(map(len, tokens), np.int64),
        }
        prefix_lengths = {
            "query_tokens": similarity.query_prefix(sets["sizes"], sets["shared"]),
            "member_tokens": similarity.member_prefix(sets["sizes"], sets["shared"]),
        }
        weights, group_starts, groups = (
            np.maximum(sets["shared"], _TOKENS_PER_MEMBER),
            [],
            [],
        )
        for run_start, run_length in zip(
            *find_runs(batch["family"].to_numpy(), batch["anchor"].to_numpy())
        ):
            for chunk in batch_slices(
                weights[run_start : run_start + run_length],
                group_size * _TOKENS_PER_MEMBER,
            ):
                group_starts.append(run_start + chunk.start)
                groups.append(
                    _build_group_row(
                        slice(run_start + chunk.start, run_start + chunk.stop),
                        sets,
                        tokens,
                        prefix_lengths,
                    )
                )
        group_keys = {
            column: batch[column].take(group_starts) for column in ("family", "anchor")
        }
        yield group_keys | {
            column: [group[column] for group in groups] for column in groups[0]
        }


def _build_group_row(
    members: slice, sets: Group, tokens: list[np.ndarray], prefix_lengths: Group
) -> dict:
    group, flat_tokens = {
        field: values[members] for field, values in sets.items()
    }, np.concatenate(tokens[members])
    group |= _encode_deltas(flat_tokens, group["shared"])
    starts = lengths_to_offsets(group["shared"])[:-1]
    return (
        {"group_id": group["nodes"][0], "last_node": group["nodes"][-1]}
        | {"least_size": group["sizes"][0], "most_size": group["sizes"][-1]}
        | {
            column: np.unique(flat_tokens[concat_ranges(starts, lengths[members])])
            for column, lengths in prefix_lengths.items()
        }
        | {
            field: group[field].astype(dtype).tobytes()
            for field, dtype in _GROUP_DTYPES.items()
        }
    )


def _encode_deltas(flat_tokens: np.ndarray, counts: np.ndarray) -> Group:
    """Return the union of the sets concatenated in ``flat_tokens`` and their deltas from the majority tokens."""
    union, union_indices, frequencies = np.unique(
        flat_tokens, return_inverse=True, return_counts=True
    )
    majority_mask = 2 * frequencies > len(counts)
    majority_cells = np.arange(len(counts))[:, None] << 32 | np.flatnonzero(
        majority_mask
    )
    delta_cells = np.setxor1d(
        parent_indices(counts) << 32 | union_indices,
        majority_cells.ravel(),
        assume_unique=True,
    )
    delta_counts = np.bincount(delta_cells >> 32, minlength=len(counts))
    return {
        "token_union": union,
        "usual": majority_mask,
        "departures": delta_counts,
        "places": delta_cells & 0xFFFFFFFF,
    }


def _compare_group_pairs(
    batches: Iterator[pa.RecordBatch], ratio: tuple[int, int]
) -> Iterator[Columns]:
    for batch in batches:
        pairs = zip(
            map(_unpack_group, batch["queries"]), map(_unpack_group, batch["members"])
        )
        yield _aggregate_by_node(
            *np.hstack(
                [_find_links(queries, members, *ratio) for queries, members in pairs]
            )
        )


def _aggregate_by_node(
    nodes: np.ndarray, neighbours: np.ndarray, link_counts: np.ndarray
) -> Columns:
    """Return one row per node with its total link count and the minimum node id in its connected component."""
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    edges = np.array([node_indices, np.searchsorted(unique_nodes, neighbours)])
    roots = np.arange(len(unique_nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
    totals = np.zeros(len(unique_nodes), np.int64)
    np.add.at(totals, node_indices, link_counts)
    return {"node": unique_nodes, "neighbour": unique_nodes[roots], "links": totals}


def _unpack_group(packed: pa.StructScalar) -> Group:
    """Deserialize a group's arrays and add each delta's member index and sign (1 if added, -1 if removed)."""
    group = {
        field: np.frombuffer(content, _GROUP_DTYPES[field])
        for field, content in packed.as_py().items()
    }
    return group | {
        "owners": parent_indices(group["departures"]),
        "signs": 1 - 2 * group["usual"][group["places"]],
    }


def _find_links(
    queries: Group, members: Group, numerator: int, denominator: int
) -> np.ndarray:
    """Compare ``members`` with ``queries`` that pass the overlap bound; return nodes, neighbours and link counts."""
    is_shared, union_indices = find_sorted(
        members["token_union"], queries["token_union"]
    )
    overlap_bound = _count_member_tokens(queries, np.flatnonzero(is_shared))
    sizes = queries["sizes"][:, None]
    nodes = queries["nodes"][:, None]
    is_larger = (sizes > members["sizes"]) | (
        (sizes == members["sizes"]) & (nodes > members["nodes"])
    )
    is_candidate = (
        overlap_bound * denominator >= numerator * queries["sizes"]
    ) & is_larger.any(axis=1)
    if not is_candidate.any():
        return np.empty((3, 0), np.int64)

    overlap = _compute_overlaps(
        queries,
        is_candidate,
        np.flatnonzero(is_shared),
        members,
        union_indices[is_shared],
    )
    adjacency = is_larger[is_candidate] & (
        overlap * denominator
        >= numerator * (sizes[is_candidate] + members["sizes"] - overlap)
    )
    rows = np.flatnonzero(is_candidate)[adjacency.any(axis=1)]
    columns = np.flatnonzero(adjacency.any(axis=0))
    adjacency = adjacency[adjacency.any(axis=1)][:, columns]
    linked_nodes = queries["nodes"][rows], members["nodes"][columns]
    link_counts = (
        adjacency @ members["copies"][columns],
        queries["copies"][rows] @ adjacency,
    )
    return np.array(
        [
            np.concatenate(arrays)
            for arrays in (
                linked_nodes,
                _propagate_min_labels(adjacency, *linked_nodes),
                link_counts,
            )
        ]
    )


def _compute_overlaps(
    queries: Group,
    is_candidate: np.ndarray,
    query_token_indices: np.ndarray,
    members: Group,
    member_token_indices: np.ndarray,
) -> np.ndarray:
    """Compute the exact overlap of each candidate query with each member, over tokens common to both groups.

    Each set is its group's majority vector plus a delta vector, so an overlap expands into four dot products.
    Only the delta-by-delta product depends on both sets.
    """
    query_majority = queries["usual"][query_token_indices]
    member_majority = members["usual"][member_token_indices]
    overlap = (
        _count_member_tokens(queries, query_token_indices[member_majority])[
            is_candidate, None
        ]
        + _count_member_tokens(members, member_token_indices[query_majority])
        - np.count_nonzero(query_majority & member_majority)
    )
    in_both_deltas = (
        _token_mask(queries, queries["places"])[query_token_indices]
        & _token_mask(members, members["places"])[member_token_indices]
    )
    for query_block, member_block in zip(
        _iter_delta_blocks(queries, query_token_indices[in_both_deltas]),
        _iter_delta_blocks(members, member_token_indices[in_both_deltas]),
    ):
        overlap += (query_block[is_candidate] @ member_block.T).astype(np.int64)
    return overlap


def _token_mask(group: Group, token_indices: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(group["token_union"]), bool)
    mask[token_indices] = True
    return mask


def _count_member_tokens(group: Group, token_indices: np.ndarray) -> np.ndarray:
    """Count how many of the union's tokens at ``token_indices`` each member contains."""
    deltas = group["signs"] * _token_mask(group, token_indices)[group["places"]]
    net_deltas = np.bincount(group["owners"], deltas, len(group["nodes"])).astype(
        np.int64
    )
    return np.count_nonzero(group["usual"][token_indices]) + net_deltas


def _iter_delta_blocks(group: Group, token_indices: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the members' signed deltas at ``token_indices`` in blocks of up to ``_TOKENS_PER_PRODUCT`` columns."""
    columns = np.full(len(group["token_union"]), -1)
    columns[token_indices] = np.arange(len(token_indices))
    columns = columns[group["places"]]
    for start in range(0, len(token_indices), _TOKENS_PER_PRODUCT):
        block = np.zeros(
            (len(group["nodes"]), min(_TOKENS_PER_PRODUCT, len(token_indices) - start)),
            np.float32,
        )
        in_block = (columns >= start) & (columns < start + _TOKENS_PER_PRODUCT)
        block[group["owners"][in_block], columns[in_block] - start] = group["signs"][
            in_block
        ]
        yield block


def _propagate_min_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, column_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum label in the connected component of each row and column of ``adjacency``."""
    sentinel = np.iinfo(np.int64).max
    while True:
        row_labels = np.minimum(
            row_labels,
            np.where(adjacency, column_labels, sentinel).min(axis=1, initial=sentinel),
        )
        new_column_labels = np.where(adjacency, row_labels[:, None], sentinel).min(
            axis=0, initial=sentinel
        )
        if np.array_equal(new_column_labels, column_labels):
            return row_labels, column_labels
        column_labels = new_column_labels
