"""Tests for language identification: held-out accuracy, Bloom filter scoring and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martlet.llm import jobs
from martlet.llm.language import (
    TrainingConfig,
    identify_languages,
    filter_by_language,
    train_language_filters,
)
from martlet.llm.language_filters import (
    LanguageFilters,
    build_bloom_filter,
    hash_ngrams,
)
from tests.llm.corpus import (
    assert_rows_preserved,
    make_documents,
    get_executed_plan,
    random_text,
)
from tests.support import assert_same_rows, to_tuples

# Eleven synthetic languages, each with its own syllables, so the bitmask needs more than one byte.
SYLLABLES = {
    f"l{index:02}": tuple(
        random.Random(index).sample(
            [c + v for c in "bdfgklmnprstvz" for v in "aeiouäé"], 12
        )
    )
    for index in range(11)
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (seed, random_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    rows += [(None, None, "l00"), (1, "unlabelled", None), (2, "1234", "digits")]
    return train_language_filters(
        make_documents(spark, rows), TrainingConfig(sample_docs=20)
    )


def test_held_out_accuracy_on_corpus(spark, medium_source):
    table = pq.read_table(f"{medium_source}/documents.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["lang"]))
    predictions = jobs.language_id(spark, medium_source).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_no_leakage_from_held_out_labels_or_source_column(
    spark, small_source, tmp_path
):
    docs = spark.read.parquet(f"{small_source}/documents.parquet")
    masked_lang_expr = "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    docs.selectExpr("doc_id", "text", masked_lang_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        to_tuples(jobs.language_id(spark, str(tmp_path))),
        to_tuples(jobs.language_id(spark, small_source)),
    )


def test_handles_unseen_texts_and_edge_case_rows(spark, filters):
    mixed_language_text = f"{random_text(1, 50_000, SYLLABLES['l01'])} {random_text(2, 90_000, SYLLABLES['l09'])}"
    known_rows = [
        (5, random_text(99, 25, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    known_rows += [(None, mixed_language_text, "l09"), known_rows[0]]
    non_alphabetic_rows = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + ½ = Ⅳ \N{GRINNING FACE}", "und"),
    ]
    docs = make_documents(
        spark, [*known_rows, *non_alphabetic_rows, (4, "только кириллица", "foreign")]
    )
    assert filters.languages == tuple(SYLLABLES)

    predictions = identify_languages(docs.filter("lang != 'foreign'"), filters)
    assert_same_rows(
        [row[:2] for row in to_tuples(predictions)],
        [(row[0], row[2]) for row in known_rows + non_alphabetic_rows],
    )
    assert_rows_preserved(filter_by_language(docs, filters), docs, known_rows)
    assert_rows_preserved(
        filter_by_language(docs, filters, wanted=["l10"]), docs, [known_rows[10]]
    )


def test_filtering_evaluates_prediction_udf_once(spark, filters):
    plan = get_executed_plan(
        filter_by_language(make_documents(spark, [(1, "a")]), filters)
    )
    assert plan.count("ArrowEvalPython") == plan.count("run(") == 1


def test_handles_unlabeled_training_data(spark):
    docs = make_documents(spark, [(1, "words"), (2, "123")])
    empty_filters = train_language_filters(docs)
    assert sorted(to_tuples(identify_languages(docs, empty_filters))) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert_rows_preserved(filter_by_language(docs, empty_filters), docs, [(1, "words")])
    assert identify_languages(make_documents(spark, []), empty_filters).count() == 0


def sorted_ngram_hashes(text, **options):
    return np.sort(
        np.concatenate(
            [hashes for hashes, _ in hash_ngrams(pa.array([text]), **options)]
        )
    )


@pytest.mark.parametrize("window", [1, 2, 7])
def test_windowing_does_not_drop_or_duplicate_ngrams(window):
    assert np.array_equal(
        sorted_ngram_hashes(random_text(0, 20), window=window),
        sorted_ngram_hashes(random_text(0, 20)),
    )


def test_ngrams_do_not_cross_word_or_document_boundaries():
    counts = [
        np.bincount(doc_indices, minlength=3).tolist()
        for _, doc_indices in hash_ngrams(pa.array(["Ab, c", "", "déf"]))
    ]
    assert counts == [[3, 0, 3], [5, 0, 4], [3, 0, 3], [1, 0, 2]]


def test_scoring_corrects_for_false_positives_of_saturated_filter():
    text = random_text(
        0, 3000, [c + v for c in "bcdfghjklmnpqrstvwxz" for v in "aeiouy"]
    )
    random_hashes = np.random.default_rng(0).integers(0, 2**64, 600_000, np.uint64)
    sampled_hashes = np.unique(sorted_ngram_hashes(text))[::3]
    language_filters = LanguageFilters.from_slices(
        {
            "crowded": build_bloom_filter(random_hashes),
            "true": build_bloom_filter(sampled_hashes),
        }
    )
    assert language_filters.false_positive_rates[0] > 0.5
    assert language_filters.predict(pa.array([text]))[0].tolist() == ["true"]


def test_ties_are_broken_by_language_name():
    bloom_filter = build_bloom_filter(sorted_ngram_hashes("alike"))
    languages, scores = LanguageFilters.from_slices(
        {"b": bloom_filter, "a": bloom_filter}
    ).predict(pa.array(["alike"]))
    assert (languages.tolist(), scores.tolist()) == (["a"], [1.0])
