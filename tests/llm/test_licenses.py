"""Tests for licence scanning against a brute-force comparison of every passage with every template."""

import random
import re

import pyarrow.parquet as pq
import pytest

from martlet.llm import jobs
from martlet.llm.license_templates import DEFAULT_TEMPLATES, TERMS, Template
from martlet.llm.licenses import drop_restricted, scan_licenses
from tests.llm.corpus import (
    assert_rows_preserved,
    assert_native_plan,
    make_documents,
    get_executed_plan,
    random_text,
)
from tests.support import assert_same_rows, to_tuples

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-Reserved",
}


def extract_bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def brute_force_best_match(text, min_dice):
    scores = []
    for template in DEFAULT_TEMPLATES:
        text_bigrams = extract_bigrams(text)
        template_bigrams = extract_bigrams(template.text)
        dice = (
            2
            * len(text_bigrams & template_bigrams)
            / (len(text_bigrams) + len(template_bigrams))
        )
        scores.append((dice, TERMS.index(template.terms), template.license))
    dice, _, license_id = max(scores)
    return (license_id, dice) if dice >= min_dice else (None, None)


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng, rows = random.Random(1), []
    # The licence texts are deliberately corrupted for this test.
    for doc_id, template in enumerate(
        [*DEFAULT_TEMPLATES[:14] * 8, *DEFAULT_TEMPLATES]
    ):
        noise_rate, words = rng.random() * 0.3, re.findall(r"[^\W_]+", template.text)
        corrupted_words = [
            rng.choice(["", "zzz"]) if rng.random() < noise_rate else word
            for word in words
        ]
        rows.append((doc_id, " ".join(corrupted_words)))
    result = scan_licenses(make_documents(spark, rows), min_dice=min_dice).select(
        "doc_id", "license", "dice"
    )
    assert_same_rows(
        to_tuples(result),
        [(doc_id, *brute_force_best_match(text, min_dice)) for doc_id, text in rows],
    )


def test_job_detects_corpus_notices_without_false_positives(spark, medium_source):
    result = jobs.license_scan(spark, medium_source)
    assert_native_plan(result)
    assert "Exchange" not in get_executed_plan(result)
    licenses_by_doc = {
        row.doc_id: {match.license for match in row.matches} for row in result.collect()
    }
    for row in pq.read_table(f"{medium_source}/documents.parquet").to_pylist():
        assert licenses_by_doc[row["doc_id"]] >= {
            NOTICES[line] for line in row["text"].splitlines() if line in NOTICES
        }
        assert not licenses_by_doc[row["doc_id"]] or re.search(
            "(?i)licens|reserved", row["text"]
        )


def test_scans_headers_inline_notices_and_edge_case_rows(spark):
    mit_text = max(
        (template.text for template in DEFAULT_TEMPLATES if template.license == "MIT"),
        key=len,
    )
    lgpl_header = next(
        template.text
        for template in DEFAULT_TEMPLATES
        if template.license == "LGPL-2.1"
    )
    long_text = random_text(0, 200_000)
    # The copyright holders are fictitious.
    rows = [
        (1, f"Copyright (c) 2020 Example Authors\n\n{mit_text}"),
        (
            2,
            "# tool.py\n#\n# "
            + lgpl_header.replace("\n", "\n# ")
            + f"\n#\n{random_text(1, 300)}",
        ),
        (
            3,
            "Released under the MIT licence. Copyright 1999 Example Inc. ALL RIGHTS RESERVED",
        ),
        (4, f"{long_text}\nLicensed under CC BY-NC 4.0."),
        (5, "This work is licensed under the Example License."),
        *[
            (6, None),
            (7, ""),
            (None, "Licensed under CC BY 4.0"),
            (None, "Licensed under CC BY 4.0"),
        ],
    ]
    docs = make_documents(spark, rows)
    actual = scan_licenses(docs).collect()
    licenses = [
        "MIT",
        "LGPL-2.1",
        "LicenseRef-Reserved",
        "CC-BY-NC-4.0",
        None,
        None,
        None,
        "CC-BY-4.0",
        "CC-BY-4.0",
    ]
    assert_same_rows(
        [row[:2] for row in actual],
        [(row[0], license_id) for row, license_id in zip(rows, licenses)],
    )
    matches = {row.doc_id: row.matches for row in actual}
    assert [(match.terms, match.offset) for match in matches[3]][:2] == [
        ("reserved", 60),
        ("permissive", 0),
    ]
    assert matches[4][0].offset == len(long_text) + 1
    assert_rows_preserved(
        drop_restricted(docs, ["permissive"]), docs, [rows[0], *rows[4:]]
    )


def test_ties_prefer_stricter_template_and_empty_input_returns_no_rows(spark):
    templates = [
        Template("Loose", "permissive", "do as you like"),
        Template("Firm", "copyleft", "do as you must"),
    ]
    assert to_tuples(
        scan_licenses(make_documents(spark, [(1, "do as you")]), templates).select(
            "license"
        )
    ) == [("Firm",)]
    assert scan_licenses(make_documents(spark, []), templates).count() == 0
