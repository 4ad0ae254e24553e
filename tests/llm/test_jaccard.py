"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from martlet.llm import families, jobs
from martlet.llm.jaccard import drop_near_duplicates, find_near_duplicates
from martlet.llm.shingles import SimilarityConfig
from martlet.llm.token_groups import open_groups
from martlet.sources.scratch import Scratch
from tests.llm.corpus import (
    assert_matches_reference_sql,
    assert_rows_preserved,
    make_documents,
    random_text,
    words_of,
)
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, settings, to_tuples


def brute_force_clusters(rows, similarity):
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in words_of(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = [{node} for node in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= Fraction(str(similarity.threshold)) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            for node in (merged := components[i] | components[j]):
                components[node] = merged
    representatives = [
        min(members, key=lambda node: (rows[node][0] is None, rows[node][0] or 0, node))
        for members in components
    ]
    return [
        (
            rows[node][0],
            len(shingle_sets[node]),
            rows[rep][0],
            degrees[node],
            node == rep,
        )
        for node, rep in enumerate(representatives)
    ]


def make_near_duplicate_corpus():
    """Generate clusters of edited copies, including chains of edits, shared boilerplate and templated text."""
    rng = random.Random(5)
    texts = [random_text(seed, 10 + 7 * seed) for seed in range(15)]
    for _ in range(260):
        words = rng.choice([texts[14], texts[-1], rng.choice(texts)]).split()
        position = rng.randrange(len(words))
        inserted = rng.choices(
            ["a", "The", random_text(rng.random(), 1)], k=rng.randint(0, 2)
        )
        words[position : position + rng.randint(0, 2)] = inserted
        texts.append(" ".join(words))
    texts += [
        f"{random_text(100, 50)} {random_text(200 + length, length)}"
        for length in range(20)
    ]
    texts += [
        f"{random_text(101, length)} number {number}"
        for length in (5, 60)
        for number in range(4)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "group_size", "session"),
    [
        (SimilarityConfig(), 256, {}),
        (SimilarityConfig(3, 0.9), 4, LARGE_DATA_SETTINGS),
        (SimilarityConfig(1, 0.5), 1, {}),
    ],
)
def test_finds_all_similar_pairs(spark, similarity, group_size, session):
    rows = make_near_duplicate_corpus()
    with settings(spark, session):
        actual = to_tuples(
            find_near_duplicates(make_documents(spark, rows), similarity, group_size)
        )
    assert_same_rows(actual, brute_force_clusters(rows, similarity))


@pytest.fixture
def meetings(monkeypatch):
    """Record how many group pairs are compared in each round of connecting a dense cluster."""
    pair_counts = []

    def spy_open_groups(groups, pairs, *args):
        pair_counts.append(pairs.count())
        return open_groups(groups, pairs, *args)

    monkeypatch.setattr(families, "open_groups", spy_open_groups)
    return pair_counts


def test_pruning_edges_in_dense_clusters_keeps_same_rows(spark, meetings):
    rng = random.Random(7)
    rows = make_near_duplicate_corpus()
    for doc_id in range(1000, 1400):
        words = f"{random_text(300, 70)} {random_text(301 + doc_id % 2, 12)}".split()
        for _ in range(rng.choice([1, 1, 1, 2, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(["ba", "ko"])
        rows.append((doc_id, " ".join(words)))
    docs = make_documents(spark, rows)
    similarity = SimilarityConfig(2, 0.85)
    expected_rows = [
        row
        for row, assignment in zip(rows, brute_force_clusters(rows, similarity))
        if assignment[-1]
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows_preserved(
            drop_near_duplicates(docs, similarity, group_size=2), docs, expected_rows
        )
    assert len(meetings) == 2


def test_dense_cluster_is_connected_with_few_comparisons_per_group(spark, meetings):
    rows = [
        (node, 41, 1, 0, np.array([100 + node, *range(40)], np.int64).tobytes())
        for node in range(2000)
    ]
    shingle_sets = spark.createDataFrame(
        rows, "node long, n_shingles long, copies long, anchor long, tokens binary"
    )
    with Scratch(spark) as scratch:
        edges = families.connect_sets(
            scratch.stage(shingle_sets), SimilarityConfig(), 8, scratch
        ).collect()
    assert {edge.node for edge in edges if edge.neighbour == 0} == set(range(2000))
    assert 0 < sum(meetings) < 3 * 2000 / 8


def test_job_matches_reference_sql(spark, medium_source):
    assert_matches_reference_sql(
        jobs.jaccard_components(spark, medium_source),
        "jaccard_components",
        medium_source,
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 120_000)
    short_text = random_text(2, 12)
    expected_rows = [
        (1, None),
        (1, None),
        (2, ""),
        (3, "Two Words"),
        (4, "É"),
        (5, "é"),
        (6, short_text),
        (7, long_text),
    ]
    expected_rows += [
        (None, "alone"),
        (3, "same id, other text"),
        (8, "twice the same row"),
        (9, short_text + " not quite enough"),
    ]
    duplicate_rows = [
        (13, "two\nwords"),
        (None, "TWO WORDS"),
        (16, short_text + " just enough"),
        (17, f"x {long_text}"),
        expected_rows[-2],
    ]
    docs = make_documents(spark, expected_rows + duplicate_rows)
    assert_same_rows(
        to_tuples(find_near_duplicates(docs)),
        brute_force_clusters(expected_rows + duplicate_rows, SimilarityConfig()),
    )
    assert_rows_preserved(drop_near_duplicates(docs), docs, expected_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
