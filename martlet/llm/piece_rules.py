"""Lattice edge relaxation rules for SentencePiece unigram and BPE models.

Edges are relaxed in order of start position. Afterwards, ``last_piece[position]`` holds the final piece in the
correct segmentation of the text up to that position. Edges flagged ``is_initial`` start a text fragment and
have no predecessor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from martlet.llm.arrays import lengths_to_offsets, find_sorted

UNSET = -1

_NEVER = -np.inf


class UnigramRule:
    """Viterbi relaxation for unigram models: keep the incoming edge with the highest cumulative score."""

    def __init__(self, scores: np.ndarray):
        self._scores = scores

    def relax(self, last_piece, best_scores, starts, ends, pieces, is_initial) -> None:
        """Relax a batch of edges. End positions must be unique, and no edge may start where another ends."""
        path_scores = (
            np.where(is_initial, 0, best_scores[starts]) + self._scores[pieces]
        )
        improved = (last_piece[ends] == UNSET) | (path_scores > best_scores[ends])
        last_piece[ends[improved]], best_scores[ends[improved]] = (
            pieces[improved],
            path_scores[improved],
        )

    def relax_in_turn(self, last_piece, best_scores, starts, ends, pieces) -> None:
        """Relax edges sequentially, for the tail of a fragment too long to be batched with others."""
        for start, end, piece in zip(
            memoryview(starts), memoryview(ends), memoryview(pieces)
        ):
            path_score = best_scores[start] + self._scores[piece]
            if last_piece[end] == UNSET or path_score > best_scores[end]:
                last_piece[end], best_scores[end] = piece, path_score


class BpeRule:
    """Relaxation for BPE models, whose scores are merge priorities and cannot be summed.

    A segmentation matches the BPE output if and only if every adjacent pair is compatible, meaning that BPE
    encodes their concatenation as the same two pieces (Berglund and van der Merwe, "Formalizing BPE
    Tokenization", 2023). Each position therefore keeps the incoming edge compatible with the preceding piece.
    """

    def __init__(self, pieces: dict[str, int], scores: np.ndarray):
        self._ids, self._size = pieces, len(scores)
        self._texts = {piece_id: text for text, piece_id in pieces.items()}
        self._score_of = {
            text: float(scores[piece_id]) for text, piece_id in pieces.items()
        }

        # Merge history of each piece in isolation: its first and last symbols before each merge, and the merge score.
        histories = [
            list(self._history(self._texts.get(piece_id, "?")))
            for piece_id in range(self._size)
        ]
        self.formable = {
            text: piece_id
            for text, piece_id in pieces.items()
            if histories[piece_id][-1][0] == piece_id
        }
        self._first_step = lengths_to_offsets([len(history) for history in histories])[
            :-1
        ]
        steps = [step for history in histories for step in history]
        self._leftmost, self._rightmost, self._next_score = map(np.array, zip(*steps))

        merges = sorted(
            (pieces[text[:split]] * self._size + pieces[text[split:]], score)
            for text, score in self._score_of.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        )
        self._pairs, self._pair_scores = map(np.array, zip(*merges))

    def relax(self, last_piece, best_scores, starts, ends, pieces, is_initial) -> None:
        """Relax a batch of edges. End positions must be unique, and no edge may start where another ends."""
        accepted = is_initial.copy()
        candidates = np.flatnonzero(~is_initial & (last_piece[ends] == UNSET))
        pairs, inverse = np.unique(
            last_piece[starts[candidates]] * np.int64(self._size) + pieces[candidates],
            return_inverse=True,
        )
        accepted[candidates] = self._stay_apart(*np.divmod(pairs, self._size))[inverse]
        last_piece[ends[accepted]] = pieces[accepted]

    def relax_in_turn(self, last_piece, best_scores, starts, ends, pieces) -> None:
        """Relax edges sequentially, for the tail of a fragment too long to be batched with others."""

        @cache
        def is_compatible(left: int, right: int) -> bool:
            *_, final_step = self._history(self._texts[left] + self._texts[right])
            return final_step[:2] == (left, right)

        last_piece_view = memoryview(last_piece)
        for start, end, piece in zip(
            memoryview(starts), memoryview(ends), memoryview(pieces)
        ):
            if last_piece_view[end] == UNSET and is_compatible(
                last_piece_view[start], piece
            ):
                last_piece_view[end] = piece

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in priority order and flag the pairs where no merge crosses the boundary."""
        compatible = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pending):
            mergeable, indices = find_sorted(
                self._pairs, self._rightmost[left] * self._size + self._leftmost[right]
            )
            cross_score = self._pair_scores[indices]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            separate = ~(
                mergeable & (cross_score > left_score) & (cross_score >= right_score)
            )
            finished = (left_score == _NEVER) & (right_score == _NEVER)
            compatible[pending[separate & finished]] = True
            active = separate & ~finished
            pending = pending[active]
            left = (left + (left_score >= right_score))[active]
            right = (right + (left_score < right_score))[active]
        return compatible

    def _history(self, text: str) -> Iterator[tuple[int, int, float]]:
        symbols = list(text)
        while True:
            scores = [
                self._score_of.get(left + right, _NEVER)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=_NEVER)
            yield self._ids.get(symbols[0], UNSET), self._ids.get(
                symbols[-1], UNSET
            ), best_score
            if best_score == _NEVER:
                return
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
