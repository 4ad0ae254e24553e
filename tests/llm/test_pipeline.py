"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from martlet.sources.scratch import stage
from tests.llm.corpus import make_documents, random_text


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (doc_id, random_text(doc_id, 60 + doc_id), "xx", f"site{doc_id % 3}")
        for doc_id in range(30)
    ]
    clean += [
        (30, random_text(30, 150_000), None, None),
        (None, random_text(31, 40), "xx", "site0"),
    ]
    invalid = [
        (40, None, "xx", "site0"),
        (41, "", None, "site1"),
        (42, "12 34", "xx", None),
    ]
    invalid.append((43, "иное письмо", None, "site2"))
    duplicates = [(50, clean[1][1].replace(" ", "\n"), "xx", "site0"), clean[2]]
    near_duplicates = [
        (60, clean[3][1] + " baba", "xx", "site1"),
        (61, clean[3][1] + " baba koko", "xx", "site2"),
    ]
    docs = make_documents(spark, clean + invalid + duplicates + near_duplicates)

    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for _, transform in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, ""))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    assert filtered == Counter(row[0] for row in clean + duplicates + near_duplicates)
    assert exact_deduped == Counter(row[0] for row in clean + near_duplicates)
    assert near_deduped == Counter(row[0] for row in clean)
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    assert encoded == mixed and docs.filter("NOT round_trip").isEmpty()


def test_pipeline_tokenizes_corpus(spark, small_source):
    encoded_rows = corpus_pipeline.run(spark, small_source).collect()
    assert len(encoded_rows) > 200 and all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in encoded_rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
