"""Split batches of texts into words and hash word n-grams.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from martlet.llm.arrays import to_bytes_array, to_list_array, lengths_to_offsets

# An odd 64-bit multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Flattened words of ``texts``. Text ``i`` has ``counts[i]`` words, starting at index ``starts[i]``."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        self.values = word_lists.values
        self.starts = offsets[:-1]
        self.counts = np.diff(offsets)

    def numbers(self) -> np.ndarray:
        """Return a dictionary-encoded id per word. Ids are collision-free but only valid within this batch."""
        return self.values.dictionary_encode().indices.to_numpy().astype(np.int64)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across batches."""
        encoded = self.values.dictionary_encode()
        dictionary_hashes = np.fromiter(
            map(xxh3_64_intdigest, to_bytes_array(encoded.dictionary)), np.uint64
        )
        return dictionary_hashes[encoded.indices.to_numpy()]

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return the space-joined words and their byte offsets, plus the offset where a next word would start."""
        text = pc.binary_join(
            to_list_array(self.values, [len(self.values)]),
            pa.scalar(" ", self.values.type),
        )
        return to_bytes_array(text)[0], lengths_to_offsets(
            pc.binary_length(self.values).to_numpy() + 1
        )


def hash_word_windows(fingerprints: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` words."""
    n_windows = max(0, len(fingerprints) - window_size + 1)
    hashes = fingerprints[:n_windows].copy()
    for offset in range(1, window_size):
        hashes *= HASH_MULTIPLIER
        hashes += fingerprints[offset : offset + n_windows]
    return hashes
