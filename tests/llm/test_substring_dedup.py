"""Tests for substring deduplication against a brute-force count of every word window."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from martlet.llm import jobs
from martlet.llm.substring_dedup import plan_partitioner, remove_duplicate_substrings
from martlet.llm.superkmers import Partitioner, repeated_spans
from martlet.llm.words import Words, hash_word_windows
from tests.llm.corpus import (
    assert_matches_reference_sql,
    make_documents,
    random_text,
    words_of,
)
from tests.support import assert_same_rows, to_tuples


def brute_force_removed_positions(texts, width):
    """Return, for each text, the positions of the words covered by a duplicate window."""
    windows_by_doc = [
        list(zip(*(words[offset:] for offset in range(width))))
        for words in map(words_of, texts)
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(width)
        }
        for windows in windows_by_doc
    ]


def collect_shuffle_payloads(partitioner, texts, batch_rows, tasks):
    table = pa.table(
        {
            "text": pa.array(texts),
            "owner_id": range(len(texts)),
            "owner_hash": np.zeros(len(texts), "i4"),
        }
    )
    batches = table.to_batches(batch_rows)
    payloads = [
        pa.table(payload)
        for task in range(tasks)
        for payload in partitioner.parcels(batches[task::tasks])
    ]
    return [payload for payload in payloads if len(payload)]


@search(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    letters=st.lists(st.text("abc", max_size=40), min_size=1, max_size=6),
    width=st.integers(1, 9),
    minimiser_words=st.integers(1, 3),
    hot_words=st.integers(0, 9),
)
def test_bucketed_search_finds_all_duplicate_windows(
    letters, width, minimiser_words, hot_words
):
    texts = [" ".join(text) for text in letters]
    minimiser_words = min(minimiser_words, width)
    hot_hashes = np.unique(
        hash_word_windows(
            Words(pa.array(texts)).fingerprints()[:hot_words], minimiser_words
        )
    )
    removed_positions = [set() for _ in texts]
    if payloads := collect_shuffle_payloads(
        Partitioner(width, minimiser_words, 3, hot_hashes), texts, batch_rows=2, tasks=2
    ):
        payloads = pa.concat_tables(payloads)
        for bucket in set(payloads["bucket"].to_pylist()):
            spans = repeated_spans(
                payloads.filter(payloads["bucket"].to_numpy() == bucket), width
            )
            for owner_id, start, stop in zip(
                spans["owner_id"], spans["start"], spans["stop"]
            ):
                removed_positions[owner_id].update(range(start, stop))
    assert removed_positions == brute_force_removed_positions(texts, width)


def test_job_matches_reference_sql(spark, medium_source):
    assert_matches_reference_sql(
        jobs.substring_dedup(spark, medium_source), "substring_dedup", medium_source
    )


def test_edge_case_rows_match_brute_force(spark):
    shared_text = random_text(1, 12)
    long_text = random_text(2, 700_000)
    rows = [
        (1, f"{random_text(3, 9)} {shared_text} {random_text(4, 20)}"),
        (None, shared_text.replace(" ", "\t\n")),
        (None, random_text(5, 30)),
        (1, random_text(6, 40)),
        (2, shared_text.rsplit(" ", 1)[0]),
        (3, shared_text.upper()),
        (4, "echo " * 13),
        (5, "once " * 12),
        *[(6, random_text(7, 15))] * 2,
        *[(7, None), (8, ""), (9, " \n ")],
        (10, f"{long_text} {shared_text} end"),
    ]
    expected = []
    for (doc_id, text), removed in zip(
        rows, brute_force_removed_positions([text for _, text in rows], 12)
    ):
        words = words_of(text)
        expected.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(words),
                len(removed),
            )
        )
    actual = to_tuples(
        remove_duplicate_substrings(make_documents(spark, rows), window_words=12)
    )
    assert_same_rows(
        [
            (doc_id, words_of(text), total, removed)
            for doc_id, text, total, removed, _ in actual
        ],
        expected,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " Één\ttwee\n\nx y z drie  vier\n"), (2, "x y  z")]
    assert sorted(
        to_tuples(
            remove_duplicate_substrings(make_documents(spark, rows), window_words=3)
        )
    ) == [
        (1, " Één\ttwee\n\ndrie  vier\n", 7, 3, [{"start": 2, "stop": 5}]),
        (2, "", 3, 3, [{"start": 0, "stop": 3}]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).count() == 0


def test_shared_boilerplate_does_not_cause_bucket_skew(spark):
    boilerplate = random_text(0, 30)
    rng = random.Random(0)
    texts = [
        f"{random_text(seed, rng.randint(20, 60))} {boilerplate} {random_text(-seed - 5000, 40)}"
        for seed in range(1, 3000)
    ]
    partitioner = plan_partitioner(
        make_documents(spark, list(enumerate(texts))), 35, 5, bucket_bytes=40_000
    )
    bucket_sizes = Counter()
    for payload in pa.concat_tables(
        collect_shuffle_payloads(partitioner, texts, batch_rows=300, tasks=5)
    ).to_pylist():
        bucket_sizes[payload["bucket"]] += len(zstandard.decompress(payload["strings"]))
    assert max(bucket_sizes.values()) < 2 * bucket_sizes.total() / partitioner.buckets
