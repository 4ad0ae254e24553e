"""The corpus operators as jobs over a folder that holds ``documents.parquet`` and ``embeddings.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.functions.expressions import literal, named_exprs
from martlet.llm.documents import NORMALIZED_TEXT_EXPR
from martlet.llm.exact_dedup import find_exact_duplicates
from martlet.llm.jaccard import find_near_duplicates
from martlet.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_filters,
)
from martlet.llm.licenses import scan_licenses
from martlet.llm.mixing import MixConfig, plan_mix
from martlet.llm.neighbours import VectorIndex
from martlet.llm.pieces import encode_pieces
from martlet.llm.shingles import SimilarityConfig
from martlet.llm.substring_dedup import remove_duplicate_substrings
from martlet.llm.token_counts import SENTENCE_BOUNDARY, TokenCounter

# Tokenizer files, relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

STANDARD_MIX = MixConfig(weights=(3, 1, 2), budgets=(1.5,), max_epochs=2)


def license_scan(spark: SparkSession, source: str, min_dice: float = 0.8) -> DataFrame:
    """Detect the licences in each document and return them with the matching passages."""
    return scan_licenses(_read_documents(spark, source), min_dice=min_dice)


def substring_dedup(
    spark: SparkSession, source: str, window_words: int = 35
) -> DataFrame:
    """Remove duplicate substrings and return each document's word counts and a hash of its remaining text."""
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, source), window_words
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        *named_exprs(kept_sha256=f"sha2(trim({NORMALIZED_TEXT_EXPR}), 256)"),
    )


def nearest_neighbours(
    spark: SparkSession,
    source: str,
    count: int = 20,
    query_every: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find the nearest neighbours of each vector whose id is divisible by ``query_every``, at a calibrated recall."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    index = VectorIndex(vectors)
    queries = vectors.filter(f"vec_id % {query_every} = 0")
    calibration = index.calibrate(queries, count, recall)
    neighbours = index.search(queries, count, calibration.leaf_visits)
    return neighbours.select(
        "*", *named_exprs(calibrated_recall=literal(calibration.recall))
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose texts match after whitespace normalization, and mark the one to keep in each group."""
    return find_exact_duplicates(_read_documents(spark, source))


def jaccard_components(
    spark: SparkSession, source: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their word shingles."""
    return find_near_duplicates(
        _read_documents(spark, source), SimilarityConfig(shingle_words, threshold)
    )


def piece_encoding(
    spark: SparkSession, source: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode every document with a SentencePiece model, and check that the encoding round-trips."""
    return encode_pieces(_read_documents(spark, source), model)


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer: str = BYTE_RANKS,
    rule: str = "majority",
) -> DataFrame:
    """Count tokens per document and per sentence."""
    counts = TokenCounter(tokenizer, rule).by_section(
        _read_documents(spark, source), SENTENCE_BOUNDARY
    )
    sentence_exprs = named_exprs(
        n_sentences="size(sections)", sentence_tokens="sections.tokens"
    )
    return counts.select("doc_id", "n_tokens", "n_crossing", *sentence_exprs)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return plan_mix(_read_documents(spark, source), STANDARD_MIX).drop("budget")


def language_id(
    spark: SparkSession, source: str, sample_docs: int = TrainingConfig.sample_docs
) -> DataFrame:
    """Train language filters on two thirds of the documents, and predict the language of every document."""
    docs = _read_documents(spark, source)
    held_out_expr = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"
    filters = train_language_filters(
        docs.filter(f"NOT ({held_out_expr})"), TrainingConfig(sample_docs)
    )
    return identify_languages(docs, filters).select(
        "doc_id", *named_exprs(held_out=held_out_expr), "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")
