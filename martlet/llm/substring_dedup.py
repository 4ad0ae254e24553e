"""Exact substring deduplication using super-k-mer partitioning.

Tasks split their texts into super-k-mers and bucket them by minimiser (see ``superkmers``). Each bucket sorts
its windows to count them exactly and returns the duplicate spans. Only documents that may contain such a span
are shuffled for the join; a Bloom filter lets the rest bypass it.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from martlet.functions.expressions import named_exprs
from martlet.llm.arrays import to_bytes_array
from martlet.llm.documents import (
    DOC_ID_EXPR,
    TEXT_EXPR,
    get_shuffle_partitions,
    select_texts,
)
from martlet.llm.superkmers import (
    BUCKET_PAYLOAD_SCHEMA,
    SPAN_SCHEMA,
    Partitioner,
    repeated_spans,
)
from martlet.llm.tasks import (
    Columns,
    split_by_text_size,
    map_groups,
    map_partitions,
    map_texts,
)
from martlet.llm.words import Words, hash_word_windows
from martlet.operators.bloom import BloomFilter
from martlet.operators.joins import union_by_name
from martlet.sources.scratch import stage

# Maximum number of hot n-grams excluded as minimisers. Exclusion affects partitioning only, never the result.
MAX_HOT_SEQUENCES = 1_000_000

_BATCH_BYTES = 4 << 20
_SAMPLED_OCCURRENCES = 20
_DOC_KEY = ["owner_id", "owner_hash"]
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_duplicate_substrings(
    docs: DataFrame,
    window_words: int = 50,
    minimiser_words: int = 5,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id, text, n_words, n_removed, removed`` for each row.

    A word is removed if it is in a window of ``window_words`` words that also occurs elsewhere in the input,
    including in the same document. All occurrences are removed, and the remaining text keeps its whitespace.
    ``removed`` lists half-open ranges of word indices. ``bucket_bytes`` is the target text size per bucket.

    Null text is treated as empty, and text shorter than a window is unchanged. Long text is processed in full.
    Identical rows count as duplicates of each other, while rows that share only an id, or have a null id, are
    separate documents. Other columns are ignored, and empty input returns no rows.
    """
    if window_words < 1 or minimiser_words < 1:
        raise ValueError("windows and minimisers need at least one word")
    # Ids may be null or duplicated, so spans are joined back to documents on a 96-bit hash key.
    texts = select_texts(
        docs,
        owner_id=f"xxhash64({DOC_ID_EXPR}, {TEXT_EXPR})",
        owner_hash=f"hash({TEXT_EXPR})",
    )
    partitioner = plan_partitioner(
        texts, window_words, min(minimiser_words, window_words), bucket_bytes
    )
    # Row order determines which copy of a string is shuffled, so sort to keep task retries deterministic.
    sorted_texts = texts.drop("doc_id").sortWithinPartitions(*_DOC_KEY)
    payloads = map_partitions(
        sorted_texts,
        lambda batches: partitioner.parcels(split_by_text_size(batches, _BATCH_BYTES)),
        BUCKET_PAYLOAD_SCHEMA,
    )
    spans = map_groups(
        payloads,
        "bucket",
        partial(repeated_spans, window_words=window_words),
        SPAN_SCHEMA,
    )
    spans = stage(
        spans.groupBy(*_DOC_KEY).agg(
            *named_exprs(spans="collect_set(array(start, stop))")
        ),
        like=docs,
    )

    unmatched, candidates = BloomFilter.of(spans, _DOC_KEY).split(texts, _DOC_KEY)
    texts_with_spans = union_by_name(
        [unmatched, candidates.join(spans, _DOC_KEY, "left")]
    )
    return map_texts(
        texts_with_spans.drop(*_DOC_KEY), _remove_spans, _RESULT_SCHEMA, _BATCH_BYTES
    )


def plan_partitioner(
    texts: DataFrame, window_words: int, minimiser_words: int, bucket_bytes: int
) -> Partitioner:
    """Choose the bucket count and sample the texts for hot n-grams that could each fill a bucket."""
    text_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_buckets = max(
        4 * get_shuffle_partitions(texts), math.ceil(text_bytes / bucket_bytes)
    )
    # A super-k-mer starts roughly every half window, and a word averages about six bytes.
    strings_per_bucket = max(
        _SAMPLED_OCCURRENCES, text_bytes / num_buckets / (3 * window_words)
    )

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        hashes = hash_word_windows(Words(batch["text"]).fingerprints(), minimiser_words)
        return dict(
            zip(
                ("sequence", "occurrences"),
                np.unique(hashes.view(np.int64), return_counts=True),
            )
        )

    sample = texts.select("text").sample(
        fraction=_SAMPLED_OCCURRENCES / strings_per_bucket, seed=0
    )
    counts = map_texts(
        sample, count_ngrams, "sequence long, occurrences long", _BATCH_BYTES
    )
    totals = (
        counts.groupBy("sequence")
        .agg(*named_exprs(total="sum(occurrences)"))
        .filter(f"total >= {_SAMPLED_OCCURRENCES}")
    )
    hot_hashes = (
        totals.orderBy(desc("total"))
        .limit(MAX_HOT_SEQUENCES)
        .toArrow()["sequence"]
        .to_numpy()
    )
    return Partitioner(
        window_words, minimiser_words, num_buckets, np.sort(hot_hashes.view(np.uint64))
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = to_bytes_array(batch["text"])
    removed = [[] for _ in range(len(batch))]
    for row in np.flatnonzero(batch["spans"].is_valid()):
        spans = _merge_spans(
            batch["spans"][row].values.flatten().to_numpy().reshape(-1, 2)
        )
        texts[row], removed[row] = _remove_words(texts[row], spans), list(
            map(tuple, spans.tolist())
        )
    return {
        "doc_id": batch["doc_id"],
        "text": texts,
        "n_words": Words(batch["text"]).counts,
        "n_removed": [sum(stop - start for start, stop in spans) for spans in removed],
        "removed": removed,
    }


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort ``spans`` and merge those that overlap or are adjacent."""
    starts, stops = np.sort(spans, axis=0).T
    gaps = starts[1:] > stops[:-1]
    return np.column_stack(
        [starts[np.append(True, gaps)], stops[np.append(gaps, True)]]
    )


def _remove_words(text: bytes, spans: np.ndarray) -> bytes:
    """Remove the words in ``spans`` from ``text``, along with their trailing whitespace."""
    word_bounds = np.flatnonzero(
        np.diff(_IS_SPACE[np.frombuffer(text, np.uint8)], prepend=True)
    )
    keep_bounds = [0, *np.append(word_bounds[::2], len(text))[spans.ravel()], len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(keep_bounds[::2], keep_bounds[1::2])
    )
