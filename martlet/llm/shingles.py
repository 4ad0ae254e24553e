"""Build each document's set of word shingles, ordered by ascending document frequency.

Shingles are represented as 64-bit hashes, called *tokens*. Texts are staged in compressed blocks. Each block
emits one frequency request per distinct token, so even a very common shingle costs only one entry per block.
Requests are sharded by hash range, and each shard sums the block counts and returns one byte per token.
Tokens that occur in only one document count towards the set size but do not need to be stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_hexdigest

from martlet.functions.expressions import named_exprs
from martlet.llm.arrays import (
    to_bytes_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from martlet.llm.documents import TEXT_EXPR, get_shuffle_partitions, select_texts
from martlet.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    map_texts,
)
from martlet.llm.words import HASH_MULTIPLIER, Words
from martlet.sources.scratch import Scratch

TEXT_HASH_EXPR = f"xxhash64({TEXT_EXPR})"

_BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_SHARD = 12 << 20

# Shards key tokens on 32 bits. A collision inflates a count, which can add work but never drops a match.
_FREQUENCY_REQUEST_DTYPE = np.dtype([("cell", "u4"), ("holders", "u1")])
_SETS_SCHEMA = "doc_id long, text_hash long, n_shingles long, twins string, anchor long, tokens binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and the minimum Jaccard similarity for two documents to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid floating-point rounding errors."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def query_prefix(self, sizes: np.ndarray, shared_counts: np.ndarray) -> np.ndarray:
        """Return prefix filter lengths: how many of a set's rarest shared tokens guarantee overlap with any match."""
        numerator, denominator = self.ratio
        return shared_counts + (-numerator * sizes) // denominator + 1

    def member_prefix(self, sizes: np.ndarray, shared_counts: np.ndarray) -> np.ndarray:
        """Return prefix filter lengths for matching sets of equal or greater size, which require more overlap."""
        numerator, denominator = self.ratio
        return np.maximum(
            shared_counts + (-2 * numerator * sizes) // (numerator + denominator) + 1, 0
        )


def build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``row_id, doc_id, text_hash, n_shingles, twins, anchor, tokens`` for each row, staged in ``scratch``.

    The last three columns are null if a document has too few shared tokens to match any other. Otherwise
    ``tokens`` holds its packed shared tokens, rarest first. Documents with the same shared tokens and set size
    have the same similarity to every other document and get the same ``twins`` digest. ``anchor`` is the minimum
    hash among the most frequent tokens of the query prefix, and similar documents tend to share it.
    """
    with Scratch(docs.sparkSession) as temp_scratch:
        serialized = map_texts(
            select_texts(docs, text_hash=TEXT_HASH_EXPR),
            _serialize_block,
            "content binary, text_bytes long",
            _BLOCK_BYTES,
        )
        blocks = temp_scratch.stage(
            serialized.select("*", *named_exprs(block="monotonically_increasing_id()"))
        )
        text_bytes = blocks.selectExpr("coalesce(sum(text_bytes), 0)").first()[0]
        num_shards = max(
            2 * get_shuffle_partitions(docs),
            math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD),
        )

        emit_requests = partial(
            _emit_frequency_requests, similarity=similarity, shards=num_shards
        )
        requests = map_partitions(
            blocks, emit_requests, "shard int, block long, questions binary"
        )
        log_freqs = map_groups(
            requests,
            "shard",
            _compute_log_frequencies,
            "shard int, block long, commonness binary",
        )
        sets = map_cogroups(
            blocks,
            log_freqs,
            ["block"],
            partial(_build_ordered_sets, similarity=similarity),
            _SETS_SCHEMA,
        )
        return scratch.stage(
            sets.select(*named_exprs(row_id="monotonically_increasing_id()"), "*")
        )


class _ShingleBlock:
    """The shingles of one block of documents.

    ``tokens`` holds the sorted distinct hashes. ``owners`` and ``places`` hold the row index and token index of
    each distinct (document, token) pair.
    """

    def __init__(self, content: pa.Scalar, shingle_words: int):
        self.rows = pa.ipc.open_stream(content.as_py()).read_next_batch()
        words = Words(pc.ascii_lower(self.rows["text"]))
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.starts, counts)
        doc_indices = parent_indices(counts)

        fingerprints = words.fingerprints()
        lengths = words.counts[doc_indices]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(shingle_words):
            hashes = hashes * HASH_MULTIPLIER + fingerprints.take(
                starts + offset, mode="clip"
            ) * (offset < lengths)
        self.tokens, token_indices = np.unique(hashes, return_inverse=True)
        pairs = np.sort(doc_indices << 32 | token_indices)
        pairs = pairs[find_runs(pairs)[0]]
        self.owners = pairs >> 32
        self.places = pairs & 0xFFFFFFFF


def _serialize_block(batch: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return {
        "content": [sink.getvalue().to_pybytes()],
        "text_bytes": [batch["text"].nbytes],
    }


def _emit_frequency_requests(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, shards: int
) -> Iterator[Columns]:
    for batch in batches:
        for content, block_id in zip(batch["content"], batch["block"].to_pylist()):
            block = _ShingleBlock(content, similarity.shingle_words)
            requests = np.empty(len(block.tokens), _FREQUENCY_REQUEST_DTYPE)
            requests["cell"], requests["holders"] = block.tokens, np.minimum(
                np.bincount(block.places), 255
            )
            shard_ids = (block.tokens >> np.uint64(32)) * np.uint64(
                shards
            ) >> np.uint64(32)
            run_starts, run_lengths = find_runs(shard_ids)
            payloads = [
                requests[start : start + length].tobytes()
                for start, length in zip(run_starts, run_lengths)
            ]
            yield {
                "shard": shard_ids[run_starts],
                "block": [block_id] * len(payloads),
                "questions": payloads,
            }


def _compute_log_frequencies(shard: pa.Table) -> Columns:
    """Compute ``ceil(log2(document frequency))`` for each requested token. 0 means it occurs in one document."""
    payloads = to_bytes_array(shard["questions"])
    requests = np.frombuffer(b"".join(payloads), _FREQUENCY_REQUEST_DTYPE)
    key_indices = np.unique(requests["cell"], return_inverse=True)[1]
    log_freqs = np.ceil(np.log2(np.bincount(key_indices, requests["holders"]))).astype(
        np.uint8
    )[key_indices]
    offsets = lengths_to_offsets(
        [len(payload) // _FREQUENCY_REQUEST_DTYPE.itemsize for payload in payloads]
    )
    responses = [chunk.tobytes() for chunk in np.split(log_freqs, offsets[1:-1])]
    return {"shard": shard["shard"], "block": shard["block"], "commonness": responses}


def _build_ordered_sets(
    blocks: pa.Table, answers: pa.Table, similarity: SimilarityConfig
) -> Columns:
    block = _ShingleBlock(blocks["content"][0], similarity.shingle_words)
    log_freqs = np.frombuffer(
        b"".join(to_bytes_array(answers.sort_by("shard")["commonness"])), np.uint8
    )[block.places]
    sizes = np.bincount(block.owners, minlength=len(block.rows))
    shared_counts = np.bincount(block.owners[log_freqs > 0], minlength=len(block.rows))
    prefix_lengths = similarity.query_prefix(sizes, shared_counts)
    offsets = lengths_to_offsets(sizes)

    sets = {column: [None] * len(sizes) for column in ("twins", "anchor", "tokens")}
    for row in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
        order = (
            offsets[row]
            + np.argsort(log_freqs[offsets[row] : offsets[row + 1]], kind="stable")[
                -shared_counts[row] :
            ]
        )
        tokens = block.tokens[block.places[order]].view(np.int64)
        sorted_freqs = log_freqs[order]
        sets["tokens"][row] = tokens.tobytes()
        sets["twins"][row] = xxh3_128_hexdigest(tokens, seed=int(sizes[row]))
        sets["anchor"][row] = int(
            tokens[np.searchsorted(sorted_freqs, sorted_freqs[prefix_lengths[row] - 1])]
        )
    return {
        "doc_id": block.rows["doc_id"],
        "text_hash": block.rows["text_hash"],
        "n_shingles": sizes,
    } | sets
