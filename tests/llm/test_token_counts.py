"""Tests for token attribution against a token-by-token reference implementation."""

import os
import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from martlet.llm import jobs
from martlet.llm.token_counts import ATTRIBUTION_RULES, TokenCounter
from tests.llm.corpus import make_documents, get_executed_plan, random_text
from tests.support import assert_same_rows, to_tuples

EQUIVALENT_JSON_TOKENIZER = "byte_bpe_50k.json"
SPANS_SCHEMA = (
    "doc_id long, text string, spans array<struct<name: string, start: int, stop: int>>"
)


@pytest.fixture(scope="module")
def tokenizer():
    json_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{EQUIVALENT_JSON_TOKENIZER}"
    )
    json_tokenizer.encode_special_tokens = True
    return json_tokenizer


def count_span_tokens(offsets, start, stop, rule):
    total = 0
    for token_start, token_end in offsets:
        position_by_rule = {
            "first": token_start,
            "last": token_end - 1,
            "majority": (token_start + token_end - 1) // 2,
        }
        positions = (
            [position_by_rule[rule]]
            if rule in position_by_rule
            else range(token_start, token_end)
        )
        total += sum(start <= position < stop for position in positions) / len(
            positions
        )
    return total


@pytest.mark.parametrize(
    ("rule", "path"),
    [
        *((rule, jobs.BYTE_RANKS) for rule in ATTRIBUTION_RULES),
        ("proportional", EQUIVALENT_JSON_TOKENIZER),
    ],
)
def test_each_rule_attributes_every_token_once(spark, tokenizer, rule, path):
    rng, rows = random.Random(2), []
    for doc_id in range(40):
        text = f"{random_text(doc_id, 6)} international 日本語 \N{GRINNING FACE}<|endoftext|>\n\n{random_text(-doc_id, 3)}"
        boundaries = [0, *sorted(rng.choices(range(len(text)), k=12)), len(text)]
        rows.append(
            (
                doc_id,
                text,
                [
                    ("part", start, stop)
                    for start, stop in zip(boundaries, boundaries[1:])
                ],
            )
        )
    for row in (
        TokenCounter(path, rule)
        .by_span(spark.createDataFrame(rows, SPANS_SCHEMA))
        .collect()
    ):
        _, text, spans = rows[row.doc_id]
        offsets, counts = tokenizer.encode(text).offsets, [
            section.tokens for section in row.sections
        ]
        assert counts == pytest.approx(
            [count_span_tokens(offsets, start, stop, rule) for _, start, stop in spans]
        )
        assert row.n_tokens == len(offsets) == pytest.approx(sum(counts))
        assert row.n_crossing == sum(
            any(token_start < start < token_end for _, start, _ in spans)
            for token_start, token_end in offsets
        )


def test_job_document_totals_match_tokenizer(spark, small_source, tokenizer):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_source}/documents.parquet").to_pylist()
    }
    result = jobs.token_counts(spark, small_source)
    assert "Exchange" not in get_executed_plan(result)
    actual = {
        row.doc_id: (row.n_tokens, sum(row.sentence_tokens)) for row in result.collect()
    }
    assert actual == {
        doc_id: (len(tokenizer.encode(text)),) * 2 for doc_id, text in texts.items()
    }


def test_fields_are_concatenated_before_tokenization(spark):
    docs = spark.createDataFrame(
        [(1, "A title", "its body"), (2, None, "x")],
        "doc_id long, title string, text string",
    )
    result = TokenCounter(jobs.BYTE_RANKS).by_field(
        docs, ["title", "text"], separator=" "
    )
    assert sorted(
        to_tuples(
            result.select("n_tokens", "n_crossing", "sections.name", "sections.tokens")
        )
    ) == [
        (1, 1, ["title", "text"], [1.0, 0.0]),
        (4, 1, ["title", "text"], [2.0, 2.0]),
    ]


def test_handles_null_invalid_and_overlapping_spans(spark):
    spans = [
        ("all", None, None),
        ("beyond", -5, 99),
        ("reversed", 5, 2),
        ("overlap", 3, 7),
        None,
    ]
    docs = spark.createDataFrame(
        [(1, "one two three", spans), (2, "one", None), (3, None, spans[:1])],
        SPANS_SCHEMA,
    )
    result = (
        TokenCounter(jobs.BYTE_RANKS).by_span(docs).select("doc_id", "sections.tokens")
    )
    assert sorted(to_tuples(result)) == [(1, [3, 3, 0, 1, 3]), (2, []), (3, [0])]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(None, "one\n\ntwo")] * 2,
        (3, " word" * 500_000),
        (4, " " * 1_100_000 + "x"),
    ]
    counter = TokenCounter(jobs.BYTE_RANKS)
    result = counter.by_section(make_documents(spark, rows)).select(
        "doc_id", "sections.tokens"
    )
    expected = [
        (1, []),
        (2, []),
        *[(None, [3.0, 1.0])] * 2,
        (3, [500_000.0]),
        (4, [1_100_000.0]),
    ]
    assert_same_rows(to_tuples(result), expected)
    assert counter.by_section(make_documents(spark, [])).count() == 0
