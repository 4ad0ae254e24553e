"""Exact deduplication by two-pass Bloom filtering, using only DataFrame operations.

The first pass builds a filter of the text hashes that may be duplicated. The second probes it: rows that
miss are unique and skip the shuffle, and only the remaining candidates are grouped by SHA-256.

Texts are compared after collapsing each run of whitespace to a single space. Null is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.functions.expressions import named_exprs
from martlet.llm.documents import (
    DOC_ID_EXPR,
    NORMALIZED_TEXT_EXPR,
    deduplicate_by_key,
    get_shuffle_partitions,
    unwrap_documents,
    wrap_documents,
)
from martlet.operators.bloom import (
    LANE_OFFSETS,
    PAGE_BLOCKS,
    BloomFilter,
    compute_insertions,
)
from martlet.sources.scratch import Scratch, coalesce_for_write, stage

_DIGEST_EXPR = f"unhex(sha2({NORMALIZED_TEXT_EXPR}, 256))"
_BLOCKS_PER_ROW = 4


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    The texts are read once. Exactly one row per group is marked ``kept``: the one with the smallest ``doc_id``,
    nulls last. Identical rows each count towards ``group_size``, and one of them is kept. Null and empty texts
    form one group, texts are never truncated, other columns are ignored, and an empty table returns no rows.
    """
    digests = stage(
        docs.select(
            *named_exprs(
                doc_id=DOC_ID_EXPR,
                digest=_DIGEST_EXPR,
                row_id="monotonically_increasing_id()",
            )
        )
    )
    unique, candidates = build_duplicate_filter(digests, digests.count()).split(
        digests, ["digest"]
    )
    singletons = unique.select(
        "doc_id", *named_exprs(keep_id="doc_id", group_size="1L", kept="true"), "digest"
    )
    return (
        singletons.unionByName(_resolve_duplicate_groups(candidates))
        .select("*", *named_exprs(text_sha256="lower(hex(digest))"))
        .drop("digest")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns regardless of their names."""
    wrapped_docs = wrap_documents(docs, digest=_DIGEST_EXPR)
    unique, candidates = build_duplicate_filter(wrapped_docs, docs.count()).split(
        wrapped_docs, ["digest"]
    )
    return unwrap_documents(unique).union(
        coalesce_for_write(
            unwrap_documents(deduplicate_by_key(candidates, "digest")), like=docs
        )
    )


def build_duplicate_filter(df: DataFrame, row_count: int) -> BloomFilter:
    """Build a Bloom filter of the ``digest`` values that may occur more than once.

    Each task inserts its digests and counts the insertions per block; the blocks are then merged across tasks.
    Inserting a digest a second time sets no new bits, so its block ends up with fewer set bits than insertions
    in every lane. All other blocks are cleared.
    """
    n_blocks = max(PAGE_BLOCKS, 1 << (_BLOCKS_PER_ROW * row_count).bit_length())
    blocks = (
        compute_insertions(df, ["digest"], n_blocks)
        .groupBy("block")
        .agg(*named_exprs(bits="bit_or(bits)", inserted="count(*)"))
    )
    lane_bit_counts = ", ".join(
        f"bit_count(shiftrightunsigned(bits, {offset}) & 65535)"
        for offset in LANE_OFFSETS
    )
    with Scratch(df.sparkSession) as scratch:
        return BloomFilter(
            scratch.stage(
                blocks.filter(f"greatest({lane_bit_counts}) < inserted"), like=df
            )
        )


def _resolve_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Compute ``keep_id``, ``group_size`` and ``kept`` for each candidate.

    Groups are salted to handle skew, so even the largest is spread across all tasks.
    """
    salted = candidates.select(
        "*",
        *named_exprs(
            salt=f"pmod(xxhash64(row_id), {get_shuffle_partitions(candidates)})"
        ),
    )
    partial_aggs = salted.groupBy("digest", "salt").agg(
        *named_exprs(
            part_first="min(struct(doc_id IS NULL, doc_id, row_id))",
            part_size="count(*)",
        )
    )
    digest_window = "OVER (PARTITION BY digest)"
    group_exprs = named_exprs(
        keeper=f"min(part_first) {digest_window}",
        group_size=f"sum(part_size) {digest_window}",
    )
    joined = salted.join(
        partial_aggs.select("digest", "salt", *group_exprs), ["digest", "salt"]
    )
    return joined.selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_id = keeper.row_id AS kept",
        "digest",
    )
