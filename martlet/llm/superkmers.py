"""Split texts into word-level super-k-mers, serialize them by bucket, and count their windows.

A window's *minimiser* is the smallest hash among its word n-grams. It depends only on the window's words, so
bucketing by minimiser co-locates identical windows. Consecutive windows usually share a minimiser, and each such
run is shuffled as a single string, a super-k-mer. Based on Deorowicz et al., "KMC 2" (2015).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import zstandard

from martlet.llm.arrays import (
    to_bytes_array,
    find_sorted,
    parent_indices,
    concat_ranges,
    find_runs,
)
from martlet.llm.tasks import Columns
from martlet.llm.words import HASH_MULTIPLIER, Words, hash_word_windows

BUCKET_PAYLOAD_SCHEMA = "bucket int, labels binary, strings binary"
SPAN_SCHEMA = "owner_id long, owner_hash int, start int, stop int"

# Metadata shuffled with each string: its source location and three flags. ``recurring``: its minimiser occurs
# more than once within it. ``repeated``: it is a known duplicate. ``bare``: only the metadata is sent.
_METADATA_DTYPE = np.dtype(
    [
        ("minimiser", "u4"),
        ("owner_id", "i8"),
        ("owner_hash", "i4"),
        ("start", "i4"),
        ("windows", "i4"),
        ("recurring", "?"),
        ("repeated", "?"),
        ("bare", "?"),
    ]
)
_EXCLUDED_HASH = np.iinfo(np.uint64).max
_MAX_CACHED_STRINGS = 50_000


@dataclass(frozen=True)
class Partitioner:
    """Assigns windows to buckets. ``hot`` holds the sorted hashes excluded as minimisers to avoid skew."""

    window_words: int
    minimiser_words: int
    buckets: int
    hot: np.ndarray

    def parcels(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield one row of compressed super-k-mers per batch and bucket.

        A string seen more than once in a task is a known duplicate. It is sent to its bucket once so that other
        occurrences of its windows can be detected. Later copies send only metadata, salted across all buckets.
        """
        sent_duplicates: set[bytes] = set()
        for batch in batches:
            metadata, minimisers, strings = self._cut(batch)
            strings = _deduplicate_strings(metadata, strings, sent_duplicates)
            partition_keys = (
                minimisers
                + metadata["bare"]
                * np.arange(len(metadata), dtype=np.uint64)
                * HASH_MULTIPLIER
            )
            yield _pack_by_bucket(
                (partition_keys >> np.uint64(16)) % np.uint64(self.buckets),
                metadata,
                strings,
            )

    def _cut(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, Iterator[bytes]]:
        words = Words(batch["text"])
        window_counts = np.maximum(words.counts - self.window_words + 1, 0)
        window_starts = concat_ranges(words.starts, window_counts)
        doc_indices = parent_indices(window_counts)
        minimisers, min_at_end = self._minimisers(words.fingerprints(), window_starts)
        run_starts, run_lengths = find_runs(doc_indices, minimisers)

        metadata = np.zeros(len(run_starts), _METADATA_DTYPE)
        min_at_end[run_starts] = False
        metadata["recurring"][parent_indices(run_lengths)[min_at_end]] = True

        window_starts = window_starts[run_starts]
        doc_indices = doc_indices[run_starts]
        minimisers = minimisers[run_starts]
        metadata["minimiser"], metadata["start"], metadata["windows"] = (
            minimisers,
            window_starts - words.starts[doc_indices],
            run_lengths,
        )
        for column in ("owner_id", "owner_hash"):
            metadata[column] = batch[column].to_numpy()[doc_indices]
        text, offsets = words.joined()
        byte_ranges = zip(
            offsets[window_starts].tolist(),
            (offsets[window_starts + run_lengths + self.window_words - 1] - 1).tolist(),
        )
        return metadata, minimisers, (text[start:stop] for start, stop in byte_ranges)

    def _minimisers(
        self, fingerprints: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimiser and whether it equals the hash of the window's last n-gram.

        If all of a window's n-grams are hot, fall back to the hash of the whole window.
        """
        hashes = hash_word_windows(fingerprints, self.minimiser_words)
        hashes[find_sorted(self.hot, hashes)[0]] = _EXCLUDED_HASH
        min_hashes = hashes
        last_offset = self.window_words - self.minimiser_words
        for step in _doubling_steps(last_offset + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        min_hashes = min_hashes[window_starts]
        min_at_end = min_hashes == hashes[window_starts + last_offset]
        if (all_hot := min_hashes == _EXCLUDED_HASH).any():
            min_hashes[all_hot] = hash_word_windows(fingerprints, self.window_words)[
                window_starts[all_hot]
            ]
        return min_hashes, min_at_end


def repeated_spans(parcels: pa.Table, window_words: int) -> Columns:
    """Return the word ranges covered by duplicate windows in one bucket."""
    decompress = zstandard.ZstdDecompressor().decompress
    metadata = np.frombuffer(
        b"".join(map(decompress, to_bytes_array(parcels["labels"]))), _METADATA_DTYPE
    )
    strings = chain.from_iterable(
        decompress(payload).split(b"\n")
        for payload in to_bytes_array(parcels["strings"])
    )

    # A string with a unique minimiser can only have internal duplicates, which requires the minimiser to recur in it.
    _, group_ids, group_sizes = np.unique(
        metadata["minimiser"], return_inverse=True, return_counts=True
    )
    is_candidate = ((group_sizes[group_ids] > 1) | metadata["recurring"]) & ~metadata[
        "bare"
    ]
    words = Words(
        pa.array(compress(strings, is_candidate), pa.large_binary()).view(
            pa.large_string()
        )
    )

    spans = np.concatenate(
        [
            metadata[metadata["repeated"]],
            _find_duplicate_runs(metadata[is_candidate], words, window_words),
        ]
    )
    stops = spans["start"] + spans["windows"] + window_words - 1
    return {
        "owner_id": spans["owner_id"],
        "owner_hash": spans["owner_hash"],
        "start": spans["start"],
        "stop": stops,
    }


def _find_duplicate_runs(
    metadata: np.ndarray, words: Words, window_words: int
) -> np.ndarray:
    """Return metadata for each run of duplicate windows in ``words``, skipping strings flagged ``repeated``."""
    window_starts = concat_ranges(words.starts, metadata["windows"])
    string_indices = parent_indices(metadata["windows"])
    ranks = _rank_windows(words.numbers(), window_words)[window_starts]
    duplicates = np.flatnonzero(
        (np.bincount(ranks)[ranks] > 1) & ~metadata["repeated"][string_indices]
    )
    run_starts, run_lengths = find_runs(
        string_indices[duplicates], duplicates - np.arange(len(duplicates))
    )
    window_starts = window_starts[duplicates[run_starts]]
    string_indices = string_indices[duplicates[run_starts]]
    runs = metadata[string_indices]
    runs["start"] += window_starts - words.starts[string_indices]
    runs["windows"] = run_lengths
    return runs


def _rank_windows(word_ids: np.ndarray, window_words: int) -> np.ndarray:
    """Rank windows by prefix doubling. Two windows share a rank if and only if they are identical."""
    ranks = word_ids
    for step in _doubling_steps(window_words):
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
    return ranks


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one item to ``width`` items, at most doubling it each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _deduplicate_strings(
    metadata: np.ndarray, strings: Iterable[bytes], sent_duplicates: set[bytes]
) -> np.ndarray:
    """Replace already seen strings with empty bytes. Updates ``metadata`` and ``sent_duplicates`` in place."""
    first_seen: dict[bytes, int] = {}
    index_iter = (
        -1 if string in sent_duplicates else first_seen.setdefault(string, i)
        for i, string in enumerate(strings)
    )
    first_indices = np.fromiter(index_iter, np.int64)
    metadata["bare"] = first_indices != np.arange(len(first_indices))
    metadata["repeated"] = metadata["bare"] | (
        np.bincount(first_indices + 1)[first_indices + 1] > 1
    )

    deduplicated = np.full(len(metadata), b"", object)
    deduplicated[~metadata["bare"]] = np.fromiter(first_seen, object)
    if len(sent_duplicates) > _MAX_CACHED_STRINGS:
        sent_duplicates.clear()
    sent_duplicates.update(deduplicated[metadata["repeated"]])
    return deduplicated


def _pack_by_bucket(
    bucket_ids: np.ndarray, metadata: np.ndarray, strings: np.ndarray
) -> Columns:
    zstd_compress = zstandard.ZstdCompressor(level=3).compress
    order = np.argsort(bucket_ids, kind="stable")
    run_starts, run_lengths = find_runs(bucket_ids[order])
    indices_by_bucket = [
        order[start : start + length] for start, length in zip(run_starts, run_lengths)
    ]
    return {
        "bucket": bucket_ids[order[run_starts]],
        "labels": [
            zstd_compress(metadata[indices].tobytes()) for indices in indices_by_bucket
        ],
        "strings": [
            zstd_compress(b"\n".join(strings[indices])) for indices in indices_by_bucket
        ],
    }
