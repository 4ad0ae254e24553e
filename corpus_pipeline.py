"""Corpus preprocessing pipeline: filter documents by language, deduplicate, mix sources and tokenize.

Each stage reads the full output of the previous one. Results are written as Parquet between stages, so losing an
executor only triggers recomputation in the current stage. All stages but the last preserve their input columns.
Every stage handles nulls in any column, texts of any length, duplicate rows, extra columns and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.cli import main
from martlet.llm.exact_dedup import drop_exact_duplicates
from martlet.llm.jaccard import drop_near_duplicates
from martlet.llm.jobs import PIECE_MODEL, STANDARD_MIX
from martlet.llm.language import filter_by_language, train_language_filters
from martlet.llm.mixing import apply_mix
from martlet.llm.pieces import encode_pieces
from martlet.llm.shingles import SimilarityConfig
from martlet.sources.scratch import Scratch, transient


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the labelled languages, dropping texts that are null or have no letters."""
    return filter_by_language(docs, train_language_filters(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping a single row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 over five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its share of the standard mix."""
    return apply_mix(docs, STANDARD_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into SentencePiece ids, verified by a round-trip decode. Null texts produce no ids."""
    return encode_pieces(docs, PIECE_MODEL)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on ``documents.parquet`` in ``sf_dir``, freeing each stage's input after its write."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch = Scratch(spark)
    for _, stage_fn in PIPELINE_STAGES:
        with scratch, transient(spark):
            scratch = Scratch(spark)
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
