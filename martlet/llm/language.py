"""Language identification using bitmask n-gram filters trained on the corpus's own labels.

Each language's filter contains its characteristic character n-grams. A text is assigned the language whose
filter matches the most of its n-grams, after subtracting the expected false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from martlet.functions.expressions import literal, sql_literals, named_exprs
from martlet.llm.arrays import batch_slices
from martlet.llm.documents import (
    DOC_ID_EXPR,
    TEXT_EXPR,
    unwrap_documents,
    wrap_documents,
)
from martlet.llm.language_filters import (
    UNDETERMINED,
    LanguageFilters,
    build_bloom_filter,
    hash_ngrams,
)
from martlet.llm.tasks import Columns, make_struct_udf, map_groups, map_texts
from martlet.sources.scratch import Scratch

# Each language adds 128 KB to the broadcast model.
MAX_LANGUAGES = 1024

_COUNT_BATCH_BYTES = 2 << 20
_PREDICT_BATCH_BYTES = 128 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training language filters.

    A language with more than ``sample_docs`` labelled documents is downsampled by hash to about that many.
    An n-gram is added to a filter if its relative frequency in the language is at least ``min_share``, which
    bounds the filter's load, and it is at most ``max_disadvantage`` times as frequent in any other language,
    which excludes foreign quotations and boilerplate.
    """

    sample_docs: int = 5_000
    min_share: float = 1e-5
    max_disadvantage: float = 3.0


def train_language_filters(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageFilters:
    """Train a filter for each language in the ``lang`` column. Rows with no label or no letters add no n-grams."""
    labelled = docs.select(
        *named_exprs(doc_id=DOC_ID_EXPR, text=TEXT_EXPR, lang="CAST(lang AS STRING)")
    ).filter("lang IS NOT NULL")
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the lang column holds more than {MAX_LANGUAGES} labels")
    if not doc_counts:
        return LanguageFilters.from_slices({})

    sample = labelled.filter(
        f"pmod(xxhash64(doc_id, text), {_language_lookup_sql(doc_counts)}) < {config.sample_docs}"
    )
    ngram_counts = map_texts(
        sample.drop("doc_id"),
        _count_ngrams,
        "lang string, ngram long, uses long",
        _COUNT_BATCH_BYTES,
    )
    with Scratch(docs.sparkSession) as scratch:
        ngram_counts = scratch.stage(
            ngram_counts.groupBy("lang", "ngram").agg(*named_exprs(uses="sum(uses)")),
            like=labelled,
        )
        totals = broadcast(
            ngram_counts.groupBy("lang").agg(*named_exprs(total="sum(uses)"))
        )
        share_exprs = named_exprs(
            share="uses / total",
            best_share="max(uses / total) OVER (PARTITION BY ngram)",
        )
        is_characteristic = f"share >= greatest({literal(config.min_share)}, best_share / {literal(config.max_disadvantage)})"
        selected_ngrams = (
            ngram_counts.join(totals, "lang")
            .select("lang", "ngram", *share_exprs)
            .filter(is_characteristic)
        )
        slices = map_groups(
            selected_ngrams.select("lang", "ngram"),
            "lang",
            _build_language_filter,
            "lang string, bits binary",
        )
        return LanguageFilters.from_slices(dict(slices.collect()))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language from its full text, without a shuffle, and return ``doc_id, lang_pred, score``.

    ``score`` is the fraction of the text's n-grams that are characteristic of the language. Text that is null,
    empty or has no letters gets ``und`` with score 0, as does every text if no languages were trained. Ties are
    broken by language name. Rows are scored independently, so null ids and duplicate rows are preserved.
    Other columns are ignored, and an empty table returns no rows.
    """
    predictions = docs.select(
        *named_exprs(doc_id=DOC_ID_EXPR),
        _prediction_column(docs, filters).alias("prediction"),
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and scores at least ``min_score``, preserving all columns.

    ``wanted`` defaults to all trained languages. Texts with no letters are always dropped. If no languages were
    trained, scoring is skipped and all other rows are kept.
    """
    if not filters.languages:
        return docs.filter(rf"{TEXT_EXPR} RLIKE r'\p{{L}}'")
    wrapped_docs = wrap_documents(docs, text=TEXT_EXPR).withColumn(
        "prediction", _prediction_column(docs, filters)
    )
    languages = [
        language
        for language in (filters.languages if wanted is None else wanted)
        if language != UNDETERMINED
    ]
    is_accepted = col("prediction.lang_pred").isin(languages) & (
        col("prediction.score") >= min_score
    )
    return unwrap_documents(wrapped_docs.filter(is_accepted))


def _prediction_column(docs: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: pa.Array) -> Columns:
        slices = batch_slices(pc.binary_length(texts).to_numpy(), _PREDICT_BATCH_BYTES)
        languages, scores = zip(
            *(
                broadcast_filters.value.predict(texts[batch_slice])
                for batch_slice in slices
            )
        )
        return {"lang_pred": np.concatenate(languages), "score": np.concatenate(scores)}

    return make_struct_udf(
        docs.sparkSession, predict, "lang_pred string, score double"
    )(expr(TEXT_EXPR))


def _language_lookup_sql(values_by_language: dict[str, int]) -> str:
    return f"map_from_arrays(array({sql_literals(values_by_language)}), array({sql_literals(values_by_language.values())}))[lang]"


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    languages = batch["lang"].unique()
    counts_by_language = []
    for language in languages:
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        partial_counts = [
            np.unique(hashes.view(np.int64), return_counts=True)
            for hashes, _ in hash_ngrams(texts)
        ]
        counts_by_language.append(np.hstack(partial_counts))
    hashes, counts = np.hstack(counts_by_language)
    labels = languages.take(
        np.repeat(
            np.arange(len(languages)),
            [language_counts.shape[1] for language_counts in counts_by_language],
        )
    )
    return {"lang": labels, "ngram": hashes, "uses": counts}


def _build_language_filter(chosen: pa.Table) -> Columns:
    return {
        "lang": chosen["lang"][:1],
        "bits": [build_bloom_filter(chosen["ngram"].to_numpy())],
    }
