"""Tokenizer wrappers that return character offsets for each token."""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that GPT-2-style tokenizers apply before BPE merges.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Start (inclusive) and stop (exclusive) character offsets of each token in a text.
Offsets = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``tokenizers`` JSON file, or of a ``tiktoken`` rank file with its split ``pattern``."""

    content: bytes
    pattern: str = GPT2_PATTERN

    def offsets(self, text: str) -> Offsets:
        """Encode the full ``text`` and return token offsets, widening partial characters to whole characters."""
        return _get_encoder(self)(text)


@lru_cache(maxsize=2)
def _get_encoder(vocabulary: Vocabulary) -> Callable[[str], Offsets]:
    return (
        _build_json_encoder(vocabulary)
        if vocabulary.content.lstrip().startswith(b"{")
        else _build_tiktoken_encoder(vocabulary)
    )


def _build_json_encoder(vocabulary: Vocabulary) -> Callable[[str], Offsets]:
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_offsets(text: str) -> Offsets:
        starts, stops = (
            np.array(tokenizer.encode(text, add_special_tokens=False).offsets, np.int64)
            .reshape(-1, 2)
            .T
        )
        # Some tokenizers trim whitespace from their offsets, which can produce empty spans.
        return np.minimum(starts, len(text) - 1), np.clip(stops, starts + 1, len(text))

    return get_offsets


def _build_tiktoken_encoder(vocabulary: Vocabulary) -> Callable[[str], Offsets]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "split", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    lengths_by_rank = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths_by_rank[list(ranks.values())] = list(map(len, ranks))

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive whitespace characters, so pre-tokenize here instead.
            fallback_encoding = tiktoken.Encoding(
                "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
            )
            parts = regex.findall(vocabulary.pattern, text)
            return np.concatenate(
                [
                    fallback_encoding.encode_to_numpy(part, disallowed_special=())
                    for part in parts
                ]
            )

    def get_offsets(text: str) -> Offsets:
        byte_lengths = lengths_by_rank[encode(text)]
        byte_stops = np.cumsum(byte_lengths)
        if text.isascii():
            return byte_stops - byte_lengths, byte_stops
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_stops - byte_lengths] - 1,
            cumulative_chars[byte_stops - 1],
        )

    return get_offsets
