"""Tests for source mixing against a pure-Python reference for weighted budget allocation."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from martlet.llm import jobs
from martlet.llm.mixing import MixConfig, apply_mix, plan_mix
from tests.llm.corpus import (
    assert_rows_preserved,
    assert_native_plan,
    make_documents,
    random_text,
    words_of,
)
from tests.support import LARGE_DATA_SETTINGS, settings

SOURCES = ["b", "B", "é", None, "", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
ROWS = [
    (doc_id, random_text(doc_id, 1 + doc_id % 17), None, SOURCES[doc_id**2 % 13 % 7])
    for doc_id in range(400)
]
ROWS += [(400, None, None, "é"), (401, "", None, "silent"), (None, "no id", None, "B")]
ROWS += [(402, "a row twice", None, "é")] * 2


def compute_expected_targets(sizes, weights, budget, epochs):
    """Allocate the budget by weight, capping each source at ``epochs`` times its size and redistributing the excess."""
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            capped := {
                source: epochs * sizes[source]
                for source in uncapped
                if shares[source] > epochs * sizes[source]
            }
        ):
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())
    return targets


def assert_meets_targets(plan, rows, weights, budget, epochs):
    sizes = Counter()
    max_doc_sizes = defaultdict(int)
    sampled_sizes = Counter()
    for (_, text, _, source), occurrences in Counter(rows).items():
        sizes[source] += occurrences * len(words_of(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], occurrences * len(words_of(text))
        )
    if not isinstance(weights, dict):
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                weights * len(sizes),
            )
        )
    targets = compute_expected_targets(sizes, defaultdict(int, weights), budget, epochs)
    assert len(plan) == len(rows)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets.get(row.source, 0)),
        )
        assert row.taken == row.size * row.copies and row.copies <= epochs
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets.get(source, 0))
        <= (max_doc_sizes[source] + 1) / 2
        for source in sizes
    )


def test_job_meets_source_targets(spark, medium_source):
    table = pq.read_table(
        f"{medium_source}/documents.parquet",
        columns=["doc_id", "text", "lang", "source"],
    )
    plan = jobs.source_mix(spark, medium_source)
    assert_native_plan(plan)
    assert_meets_targets(
        plan.collect(), list(zip(*table.to_pydict().values())), (3, 1, 2), 1.5, 2
    )


def test_increasing_budgets_give_nested_samples_that_meet_targets(spark):
    budgets = (0.0, 0.2, 0.9, 1.5, 5.0)
    plan = plan_mix(
        make_documents(spark, ROWS), MixConfig((3, 1, 2), budgets, max_epochs=2)
    ).collect()
    copies_by_doc = defaultdict(list)
    for budget in budgets:
        assert_meets_targets(
            budget_plan := [row for row in plan if row.budget == budget],
            ROWS,
            (3, 1, 2),
            budget,
            2,
        )
        for row in budget_plan:
            copies_by_doc[row.doc_id].append(row.copies)
    assert all(counts == sorted(counts) for counts in copies_by_doc.values())


def test_apply_mix_matches_plan_regardless_of_threshold_refinement(spark):
    rows = [*ROWS, (403, random_text(0, 100_000), None, "long")]
    weights = {"b": 1, None: 2, "B": 4, "long": 50}
    plan = plan_mix(
        make_documents(spark, rows), MixConfig(weights, (0.6,), max_epochs=3)
    ).collect()
    assert_meets_targets(plan, rows, weights, 0.6, 3)
    copies_by_doc = {row.doc_id: row.copies for row in plan}
    docs = make_documents(spark, rows[::-1], partitions=5)
    with settings(spark, LARGE_DATA_SETTINGS):
        mixed = apply_mix(docs, MixConfig(weights, (0.6,), max_epochs=3, exact_rows=0))
        assert_rows_preserved(
            mixed, docs, [row for row in rows for _ in range(copies_by_doc[row[0]])]
        )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents(spark, []), jobs.STANDARD_MIX).count() == 0


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))
