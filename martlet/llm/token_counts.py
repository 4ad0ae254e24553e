"""Count tokens per field or section by encoding each full document once.

Encoding sections separately produces different tokens from those the model will see. Instead, token character
offsets are matched against section intervals, and a token that crosses a boundary is attributed by a rule:

``first``, ``last``
    to the section containing its first or last character;
``majority``
    to the section containing more of its characters, with ties going to the earlier section;
``proportional``
    to both sections, in proportion to its characters in each.

Under every rule, counts for sections that partition a document sum to its total. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martlet.functions.expressions import literal, named_exprs
from martlet.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from martlet.llm.documents import DOC_ID_EXPR, select_texts
from martlet.llm.tasks import Columns, map_texts
from martlet.llm.token_offsets import GPT2_PATTERN, Vocabulary
from martlet.llm.vocabularies import read_tokenizer

# Patterns that mark the end of a section.
SENTENCE_BOUNDARY = r"[.!?]\s+|\n\s*"
PARAGRAPH_BOUNDARY = r"\n\s*\n\s*"

# Each rule maps the fraction of a token's characters before a boundary to the weight given to the earlier section.
ATTRIBUTION_RULES: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "first": np.ceil,
    "last": np.floor,
    "majority": lambda fraction: fraction >= 0.5,
    "proportional": lambda fraction: fraction,
}

_BATCH_BYTES = 2 << 20
_SPANS_SCHEMA = "array<struct<name: string, start: long, stop: long>>"
_RESULT_SCHEMA = """doc_id long, n_tokens long, n_crossing long,
    sections array<struct<name: string, start: long, stop: long, tokens: double>>"""

# Sections of a batch: the count per document, followed by flattened names, start offsets and stop offsets.
_Sections = tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]


class TokenCounter:
    """Count tokens with the tokenizer at ``path``, pre-tokenizing with ``pattern`` for ``tiktoken`` rank files.

    Each method returns ``doc_id, n_tokens, n_crossing, sections`` for every row. ``sections`` lists ``name``,
    ``start``, ``stop`` (half-open, in code points) and ``tokens``. ``n_crossing`` counts the boundary-crossing
    tokens attributed by ``rule``. Special-token strings are treated as plain text. Null or empty text has no
    tokens, and text is never truncated. Rows are processed independently, so null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input returns no rows.
    """

    def __init__(self, path: str, rule: str = "majority", pattern: str = GPT2_PATTERN):
        if rule not in ATTRIBUTION_RULES:
            raise ValueError(
                f"unknown rule {rule!r}; choose from {list(ATTRIBUTION_RULES)}"
            )
        self._path = path
        self._rule = rule
        self._pattern = pattern

    def by_span(self, docs: DataFrame) -> DataFrame:
        """Count tokens per interval in the ``spans`` column, an array of ``name, start, stop`` structs.

        Spans may overlap or leave gaps. Null bounds default to the start or end of the text, out-of-range bounds
        are clamped, and a reversed interval is empty. A null array yields no sections.
        """
        spans_expr = f"CAST(transform(spans, span -> struct(span.name, span.start, span.stop)) AS {_SPANS_SCHEMA})"
        return self._count(select_texts(docs, spans=spans_expr), _sections_from_spans)

    def by_field(
        self, df: DataFrame, fields: Sequence[str], separator: str = "\n"
    ) -> DataFrame:
        """Count tokens per field after concatenating ``fields``. A separator counts toward the preceding field."""
        values = [
            f"coalesce(make_valid_utf8(CAST(`{field}` AS STRING)), '')"
            for field in fields
        ]
        parts = [f"{value} || {literal(separator)}" for value in values[:-1]] + values[
            -1:
        ]
        bounds = [
            " + ".join(["0", *(f"length({part})" for part in parts[:count])])
            for count in range(len(parts) + 1)
        ]
        spans = (
            f"named_struct('name', {literal(field)}, 'start', {start}, 'stop', {stop})"
            for field, start, stop in zip(fields, bounds, bounds[1:])
        )
        doc_exprs = named_exprs(
            doc_id=DOC_ID_EXPR,
            text=f"concat({', '.join(parts)})",
            spans=f"array({', '.join(spans)})",
        )
        return self.by_span(df.select(*doc_exprs))

    def by_section(
        self, docs: DataFrame, boundary_pattern: str = PARAGRAPH_BOUNDARY
    ) -> DataFrame:
        """Count tokens per unnamed section, splitting after each match of the regex ``boundary_pattern``."""
        return self._count(
            select_texts(docs),
            lambda _, texts: _sections_from_pattern(
                texts, re.compile(boundary_pattern)
            ),
        )

    def _count(
        self,
        docs: DataFrame,
        find_sections: Callable[[pa.RecordBatch, np.ndarray], _Sections],
    ) -> DataFrame:
        spark, rule = docs.sparkSession, self._rule
        vocabulary = spark.sparkContext.broadcast(
            Vocabulary(read_tokenizer(spark, self._path), self._pattern)
        )

        def count_batch(batch: pa.RecordBatch) -> Columns:
            texts = batch["text"].to_numpy(zero_copy_only=False)
            return {"doc_id": batch["doc_id"]} | _assign_tokens_to_sections(
                texts, find_sections(batch, texts), vocabulary.value, rule
            )

        return map_texts(docs, count_batch, _RESULT_SCHEMA, _BATCH_BYTES)


def _sections_from_spans(batch: pa.RecordBatch, texts: np.ndarray) -> _Sections:
    counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
    names, starts, stops = batch["spans"].flatten().flatten()
    lengths = np.repeat([len(text) for text in texts], counts)
    starts = starts.fill_null(0).to_numpy().clip(0, lengths)
    return (
        counts,
        names,
        starts,
        stops.fill_null(np.iinfo(np.int64).max).to_numpy().clip(starts, lengths),
    )


def _sections_from_pattern(
    texts: np.ndarray, boundary_pattern: re.Pattern
) -> _Sections:
    bounds_per_text = [
        sorted(
            {0, *(match.end() for match in boundary_pattern.finditer(text)), len(text)}
        )
        for text in texts
    ]
    starts = np.fromiter(
        (start for bounds in bounds_per_text for start in bounds[:-1]), np.int64
    )
    stops = np.fromiter(
        (stop for bounds in bounds_per_text for stop in bounds[1:]), np.int64
    )
    return (
        np.array([len(bounds) - 1 for bounds in bounds_per_text]),
        pa.nulls(len(starts), pa.string()),
        starts,
        stops,
    )


def _assign_tokens_to_sections(
    texts: np.ndarray, sections: _Sections, vocabulary: Vocabulary, rule: str
) -> Columns:
    """Assign tokens to sections using character offsets into the batch's concatenated texts."""
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    token_offsets = [vocabulary.offsets(text) for text in texts]
    token_counts = [len(starts) for starts, _ in token_offsets]
    text_indices = parent_indices(token_counts)
    token_starts, token_stops = (
        np.concatenate(bounds) + text_offsets[text_indices]
        for bounds in zip(*token_offsets)
    )
    crosses_boundary = np.zeros(len(text_indices), bool)

    def count_tokens_before(boundaries: np.ndarray) -> np.ndarray:
        n_complete = np.searchsorted(token_stops, boundaries, "right")
        n_started = np.searchsorted(token_starts, boundaries)
        totals = n_complete.astype(np.float64)
        for step in range((n_started - n_complete).max(initial=0)):
            crossed = np.flatnonzero(n_complete + step < n_started)
            token_indices = n_complete[crossed] + step
            crosses_boundary[token_indices] = True
            totals[crossed] += ATTRIBUTION_RULES[rule](
                (boundaries[crossed] - token_starts[token_indices])
                / (token_stops - token_starts)[token_indices]
            )
        return totals

    section_counts, names, starts, stops = sections
    base_offsets = np.repeat(text_offsets[:-1], section_counts)
    tokens_per_section = count_tokens_before(
        stops + base_offsets
    ) - count_tokens_before(starts + base_offsets)
    section_structs = pa.StructArray.from_arrays(
        [names, starts, stops, tokens_per_section], ["name", "start", "stop", "tokens"]
    )
    return {
        "n_tokens": token_counts,
        "n_crossing": np.bincount(text_indices[crosses_boundary], minlength=len(texts)),
        "sections": to_list_array(section_structs, section_counts),
    }
