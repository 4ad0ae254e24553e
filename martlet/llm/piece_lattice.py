"""Segment a batch of text into subword pieces by suffix-array matching.

The batch is one byte string. Its suffixes are sorted, and a binary search per vocabulary piece finds all its
occurrences. These form the lattice edges, which are sorted by position and relaxed. The text splits into independent
spans at positions that no edge crosses, and each relaxation step is vectorized across all spans.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martlet.llm.arrays import concat_ranges, find_runs
from martlet.llm.piece_rules import UNSET, UnigramRule, BpeRule

# Neither byte occurs in UTF-8. The first prevents matches across texts; the second is the upper bound of a prefix search.
SEPARATOR = b"\xfe"
_UPPER_BOUND_BYTE = b"\xff"

_SHARED_STEPS = 64
_KEY_BYTES = 8


class Lattice:
    """A segmentation lattice over a vocabulary of byte pieces, with a ``rule`` that selects the best path."""

    def __init__(self, vocab: dict[bytes, int], rule: UnigramRule | BpeRule):
        pieces = sorted(vocab)
        self._rule = rule
        self._width = max(_KEY_BYTES, 1 + max(map(len, pieces)))
        self._lowest = np.array(pieces, f"S{self._width}")
        self._beyond = np.array(
            [piece + _UPPER_BOUND_BYTE for piece in pieces], f"S{self._width}"
        )
        self._ids = np.array([vocab[piece] for piece in pieces], np.int32)
        # The extra last entry is for UNSET, which represents a single byte that no piece covers.
        self._lengths = np.ones(self._ids.max() + 2, np.int32)
        self._lengths[self._ids] = [len(piece) for piece in pieces]

    def segment(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids of ``text`` and their byte offsets, with ``UNSET`` for each byte that no piece covers."""
        starts, piece_ids = self._edges(text)
        is_span_start = self._uncrossed(len(text), starts, piece_ids)
        last_piece = self._relaxed(starts, piece_ids, is_span_start)

        # Backtrack from the end of every span using pointer doubling.
        on_path = is_span_start
        backpointers = np.maximum(
            np.arange(len(last_piece), dtype=np.int32) - self._lengths[last_piece], 0
        )
        while not on_path[reached := backpointers[on_path]].all():
            on_path[reached] = True
            backpointers = backpointers[backpointers]
        boundaries = np.flatnonzero(on_path)
        return last_piece[boundaries[1:]], boundaries[:-1]

    def _edges(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every occurrence of a piece."""
        suffix_array, suffixes = self._sorted_suffixes(text)
        range_starts = np.searchsorted(suffixes, self._lowest)
        counts = np.searchsorted(suffixes, self._beyond) - range_starts
        return suffix_array[concat_ranges(range_starts, counts)], np.repeat(
            self._ids, counts
        )

    def _sorted_suffixes(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and the sorted suffixes, truncated to a width that covers the longest piece."""
        windows = sliding_window_view(
            np.frombuffer(text + SEPARATOR * self._width, np.uint8), self._width
        )[:-1]
        # Presort by the leading bytes as an integer, so the much slower string sort gets nearly sorted input.
        prefix_order = np.argsort(
            windows[:, :_KEY_BYTES].copy().view(">u8").ravel().astype(np.uint64)
        )
        suffixes = windows[prefix_order].view(f"S{self._width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        return prefix_order[order].astype(np.int32), suffixes[order]

    def _uncrossed(
        self, size: int, starts: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        max_ends = np.zeros(size + 1, np.int32)
        np.maximum.at(max_ends, starts + 1, starts + self._lengths[piece_ids])
        return np.maximum.accumulate(max_ends) <= np.arange(size + 1)

    def _relaxed(
        self, starts: np.ndarray, piece_ids: np.ndarray, is_span_start: np.ndarray
    ) -> np.ndarray:
        positions = np.arange(len(is_span_start))
        steps = np.minimum(
            positions - np.maximum.accumulate(positions * is_span_start), _SHARED_STEPS
        ).astype(np.uint8)[starts]
        order = np.argsort(steps, kind="stable")
        last_piece = np.full(len(is_span_start), UNSET, np.int32)
        scores = np.zeros(len(is_span_start))
        for run_start, run_length in zip(*find_runs(steps[order])):
            edges = order[run_start : run_start + run_length]
            if steps[edges[0]] == _SHARED_STEPS:
                edges = edges[np.argsort(starts[edges])]
            edge_starts = starts[edges]
            edge_pieces = piece_ids[edges]
            edge_ends = edge_starts + self._lengths[edge_pieces]
            if steps[edges[0]] == _SHARED_STEPS:
                self._rule.relax_in_turn(
                    last_piece, scores, edge_starts, edge_ends, edge_pieces
                )
            else:
                self._rule.relax(
                    last_piece,
                    scores,
                    edge_starts,
                    edge_ends,
                    edge_pieces,
                    is_span_start[edge_starts],
                )
        return last_piece
