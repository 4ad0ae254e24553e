"""Bit-sliced Bloom filters of character n-grams, one slice per language.

Each cell of the table is a bitmask of languages. The AND of an n-gram's three cells identifies every language
whose filter contains it, so a single lookup tests all languages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martlet.llm.arrays import lengths_to_offsets, parent_indices
from martlet.llm.words import HASH_MULTIPLIER

UNDETERMINED = "und"
LONGEST_NGRAM = 4

_CELL_INDEX_BITS = 20
_NUM_HASHES = 3
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def hash_ngrams(
    texts: pa.Array, window: int = 1 << 17
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their text indices, in one batch per n-gram length and ``window`` of characters.

    N-grams are taken from lowercased runs of letters. Those of two or more characters may include the run's boundaries.
    """
    lowered = pc.utf8_lower(texts).to_numpy(zero_copy_only=False)
    code_points = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(text) + 1 for text in lowered])
    for start in range(0, len(code_points), window):
        text_indices = parent_indices(np.diff(offsets.clip(start, start + window)))
        for hashes, valid in _hashes_by_length(
            code_points[start : start + window + LONGEST_NGRAM - 1]
        ):
            positions = np.flatnonzero(valid[:window])
            yield hashes[positions], text_indices[positions]


def build_bloom_filter(hashes: np.ndarray) -> bytes:
    """Build a bit-packed Bloom filter from one language's n-gram hashes."""
    bits = np.zeros(1 << _CELL_INDEX_BITS, bool)
    for cells in _cell_indices(hashes):
        bits[cells] = True
    return np.packbits(bits).tobytes()


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, where ``planes[p][cell]`` holds the bits of languages ``8p`` to ``8p + 7``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def from_slices(cls, slices: dict[str, bytes]) -> LanguageFilters:
        """Interleave per-language Bloom filters into a bit-sliced table."""
        languages = tuple(sorted(slices))
        planes = np.zeros(((len(languages) + 7) // 8, 1 << _CELL_INDEX_BITS), np.uint8)
        fp_rates = np.zeros(len(languages))
        for index, language in enumerate(languages):
            bits = np.unpackbits(np.frombuffer(slices[language], np.uint8))
            planes[index // 8] |= bits << (7 - index % 8)
            fp_rates[index] = bits.mean() ** _NUM_HASHES
        return cls(languages, planes, fp_rates)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        ngram_counts = np.zeros((len(texts), 1))
        hits = np.zeros((len(self.planes), len(texts), 8))
        for hashes, text_indices in hash_ngrams(texts):
            ngram_counts[:, 0] += np.bincount(text_indices, minlength=len(texts))
            cells = list(_cell_indices(hashes))
            for plane, plane_hits in zip(self.planes, hits):
                masks = np.bitwise_and.reduce([plane[probe] for probe in cells])
                mask_counts = np.bincount(
                    text_indices << 8 | masks, minlength=len(texts) << 8
                )
                plane_hits += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))

        # N-grams absent from a language still match at its filter's false-positive rate, so correct for that.
        hit_rates = np.hstack(hits)[:, : len(self.languages)] / np.maximum(
            ngram_counts, 1
        )
        scores = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        labels = np.where(
            ngram_counts[:, 0] > 0,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return labels, scores.max(axis=1).clip(0, 1)


def _hashes_by_length(
    code_points: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every start position and a mask of the valid n-grams."""
    is_letter = _letter_mask()[code_points]
    code_points = (code_points * is_letter + np.uint64(1)) * HASH_MULTIPLIER
    hashes = _mix_hashes(code_points)
    valid = np.ones(len(code_points) - 1, bool)
    yield hashes, is_letter
    hashes = _mix_hashes(hashes[:-1] + code_points[1:])
    yield hashes, is_letter[:-1] | is_letter[1:]
    for length in range(3, LONGEST_NGRAM + 1):
        hashes = _mix_hashes(hashes[:-1] + code_points[length - 1 :])
        valid = valid[:-1] & is_letter[length - 2 : -1]
        yield hashes, valid


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(29))) * HASH_MULTIPLIER


def _cell_indices(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for probe in range(1, _NUM_HASHES + 1):
        yield (hashes.view(np.int64) >> (64 - probe * _CELL_INDEX_BITS)) & (
            (1 << _CELL_INDEX_BITS) - 1
        )


@cache
def _letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
