"""A split-block Bloom filter built from DataFrame operations, for filtering rows before a shuffle.

The low bits of a 64-bit hash select a block, which is one ``bigint``. The hash's top 16 bits select one bit in each
of the block's four lanes. The filter is broadcast as pages, each an array of consecutive blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from martlet.functions.expressions import named_exprs
from martlet.sources.scratch import stage

# Session setting: maximum blocks per filter, at 8 bytes each. At 8 keys per block, the false positive rate is 3%.
MAX_BLOCKS_SETTING = "spark.martlet.bloomFilterBlocks"
DEFAULT_MAX_BLOCKS = 1 << 24

LANE_OFFSETS = (0, 16, 32, 48)
PAGE_BLOCKS = 32

_KEYS_PER_BLOCK = 3


class BloomFilter:
    """A key set with false positives but no false negatives, built from materialized ``compute_insertions`` output.

    The block count is capped by the session setting to bound the broadcast size, and block indexes wrap around.
    This only passes more false positives to the exact check downstream, so the cap never affects results.
    """

    def __init__(self, inserted: DataFrame):
        max_blocks = int(
            inserted.sparkSession.conf.get(MAX_BLOCKS_SETTING, str(DEFAULT_MAX_BLOCKS))
        )
        self._width = max(
            PAGE_BLOCKS,
            1 << min(inserted.count() // _KEYS_PER_BLOCK, max_blocks // 2).bit_length(),
        )
        block_exprs = ", ".join(
            f"bit_or(if(slot = {slot}, bits, 0L))" for slot in range(PAGE_BLOCKS)
        )
        paged = inserted.select(
            "bits",
            *named_exprs(
                filter_page=self._page("block"), slot=f"block % {PAGE_BLOCKS}"
            ),
        )
        self._pages = stage(
            paged.groupBy("filter_page").agg(
                *named_exprs(filter_blocks=f"array({block_exprs})")
            ),
            like=inserted,
        )

    @classmethod
    def of(cls, keys: DataFrame, on: Sequence[str]) -> BloomFilter:
        """Build a filter from the ``on`` columns of ``keys``. This scans ``keys`` twice."""
        return cls(compute_insertions(keys, on))

    def split(self, df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by key into (definitely absent, possibly present) rows, without shuffling it."""
        hash_expr = _key_hash_expr(on)
        probed = df.join(
            broadcast(self._pages),
            expr(f"{self._page(hash_expr)} = filter_page"),
            "left",
        )
        is_absent = f"({_bit_mask_expr(hash_expr)} & ~coalesce(filter_blocks[int({hash_expr} & {PAGE_BLOCKS - 1})], 0L)) != 0"
        return probed.filter(is_absent).select(*df.columns), probed.filter(
            f"NOT ({is_absent})"
        ).select(*df.columns)

    def _page(self, hash_expr: str) -> str:
        return f"shiftright({hash_expr} & {self._width - 1}L, {PAGE_BLOCKS.bit_length() - 1})"


def compute_insertions(
    df: DataFrame, on: Sequence[str], num_blocks: int = 1 << 48
) -> DataFrame:
    """Return the ``block`` index and ``bits`` mask for each row's key. ``num_blocks`` must be a power of two."""
    hashes = df.select(*named_exprs(hashed=_key_hash_expr(on)))
    return hashes.select(
        *named_exprs(block=f"hashed & {num_blocks - 1}L", bits=_bit_mask_expr("hashed"))
    )


def _key_hash_expr(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"


def _bit_mask_expr(hash_expr: str) -> str:
    bit_positions = (
        f"{offset} + int(shiftrightunsigned({hash_expr}, {48 + offset // 4}) & 15)"
        for offset in LANE_OFFSETS
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"
