"""SentencePiece encoder and decoder for Arrow batches.

The ``sentencepiece`` package parses the model file and applies its normalisation rules. Segmentation is
implemented in ``piece_lattice`` and produces the same token ids as that package.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from martlet.llm.arrays import (
    to_bytes_array,
    to_list_array,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from martlet.llm.piece_lattice import SEPARATOR, Lattice
from martlet.llm.piece_rules import UNSET, UnigramRule, BpeRule

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceModel:
    """A unigram or BPE model loaded from the bytes of a SentencePiece model file."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        vocab_ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in vocab_ids
            if not any(check(piece_id) for check in special_checks)
        )
        pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        fallback_ids = {
            int(model.id_to_piece(piece_id)[1:-1], 16): piece_id
            for piece_id in vocab_ids
            if model.is_byte(piece_id)
        }

        id_to_bytes = {piece_id: text.encode() for text, piece_id in pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in fallback_ids.items()
        }
        id_to_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in vocab_ids],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [fallback_ids.get(byte, model.unk_id()) for byte in range(256)], np.int32
        )
        self._prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""

        scores = np.array([model.get_score(piece_id) for piece_id in vocab_ids])
        rule = UnigramRule(scores) if _is_unigram(model) else BpeRule(pieces, scores)
        usable_pieces = {
            text.encode(): piece_id
            for text, piece_id in getattr(rule, "formable", pieces).items()
        }
        self._lattice = Lattice(usable_pieces, rule)
        self._joinable = _joinable_pairs(usable_pieces)
        self._check_against_package(
            [model.id_to_piece(piece_id) for piece_id in vocab_ids]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens.

        The normalised batch is split between bytes that are never adjacent in a vocabulary piece, since no
        piece can span such a boundary. The resulting fragments are deduplicated before indexing.
        """
        space_mark = _SPACE_MARK.encode()
        normalised = [
            text.replace(space_mark, b" ")
            for text in map(self._model.normalize, to_bytes_array(texts))
        ]
        content = b"".join(normalised)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        byte_values = np.frombuffer(content, np.uint8)
        is_boundary = np.ones(len(byte_values) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        ids, lengths = self._encode_fragments(fragments.dictionary)
        indices = fragments.indices.to_numpy()
        ids = ids[concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])]
        return self._as_lists(
            ids,
            lengths_to_offsets(lengths[indices])[
                np.searchsorted(offsets, text_offsets)
            ],
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list. Control ids are skipped; null or out-of-range ids map to the unknown piece."""
        ids = id_lists.flatten().fill_null(UNSET).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        piece_bytes = to_list_array(
            self._surfaces.take(ids), id_lists.value_lengths().fill_null(0).to_numpy()
        )
        joined = to_bytes_array(
            pc.binary_join(piece_bytes, pa.scalar(b"", pa.large_binary()))
        )
        return [
            text.removeprefix(self._prefix).decode(errors="replace") for text in joined
        ]

    def _encode_fragments(
        self, fragments: pa.Array, index_bytes: int = 1 << 18
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``fragments`` and the token count of each fragment."""
        all_ids = [np.empty(0, np.int32)]
        all_lengths = [np.empty(0, np.int64)]
        for batch_slice in batch_slices(
            pc.binary_length(fragments).to_numpy(), index_bytes
        ):
            text = SEPARATOR.join(to_bytes_array(fragments[batch_slice])) + SEPARATOR
            ids, positions = self._lattice.segment(text)
            first_bytes = np.frombuffer(text, np.uint8)[positions]
            is_separator = first_bytes == SEPARATOR[0]
            all_ids.append(
                np.where(ids == UNSET, self._byte_ids[first_bytes], ids)[~is_separator]
            )
            all_lengths.append(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1)
        return np.concatenate(all_ids), np.concatenate(all_lengths)

    def _as_lists(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Split ``ids`` at ``offsets``. Without byte fallback, consecutive unknown bytes collapse into one piece."""
        unk_indices = np.flatnonzero(ids == self._model.unk_id())
        drop_indices = np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], offsets)
        return to_list_array(
            np.delete(ids, drop_indices),
            np.diff(offsets - np.searchsorted(drop_indices, offsets)),
        )

    def _check_against_package(self, texts: list[str]) -> None:
        if not self.encode(pa.array(texts)).equals(
            pa.array(self._model.encode(texts), pa.list_(pa.int32()))
        ):
            raise ValueError(
                "the model has features, such as user-defined symbols, that this encoder does not follow"
            )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, since ``sentencepiece`` does not expose the model type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _joinable_pairs(pieces: dict[bytes, int]) -> np.ndarray:
    """Build a lookup table, indexed by 16-bit byte pair, of whether the bytes are adjacent in any piece."""
    joinable = np.zeros(1 << 16, bool)
    joinable[
        [left << 8 | right for piece in pieces for left, right in zip(piece, piece[1:])]
    ] = True
    return joinable
