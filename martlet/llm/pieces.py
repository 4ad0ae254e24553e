"""SentencePiece encoding and decoding of a corpus. Neither operation requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from martlet.functions.expressions import named_exprs
from martlet.llm.arrays import batch_slices
from martlet.llm.documents import DOC_ID_EXPR, select_texts
from martlet.llm.piece_model import PieceModel
from martlet.llm.tasks import Columns, map_partitions, map_texts
from martlet.llm.vocabularies import read_tokenizer

_BATCH_BYTES = 3 << 20
_BATCH_IDS = 2 << 20

_load_cached_model = lru_cache(maxsize=2)(PieceModel)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id, n_tokens, token_ids, round_trip``.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false when the model's
    normalisation is lossy, as with U+2581, which SentencePiece uses for a space. Control strings such as
    ``<s>`` are treated as plain text. Null or empty text produces no tokens, and long text is never truncated.
    Merge ties are broken leftmost first. Rows are encoded independently, so null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    model = _broadcast_model(docs.sparkSession, model_path)

    def encode(batch: pa.RecordBatch) -> Columns:
        ids = model.value.encode(batch["text"])
        round_trip = pc.equal(
            pa.array(model.value.decode(ids), batch["text"].type), batch["text"]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.value_lengths(),
            "token_ids": ids,
            "round_trip": round_trip,
        }

    schema = "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean"
    return map_texts(select_texts(docs), encode, schema, _BATCH_BYTES)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each ``doc_id, token_ids`` row to ``doc_id, text``.

    A null or empty list decodes to an empty string. Control ids are skipped, null or out-of-range ids decode to
    the model's unknown-piece marker, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in batch_slices(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy(), _BATCH_IDS
            ):
                yield {
                    "doc_id": batch["doc_id"][row_slice],
                    "text": model.value.decode(batch["token_ids"][row_slice]),
                }

    ids_df = encoded_df.select(
        *named_exprs(doc_id=DOC_ID_EXPR, token_ids="CAST(token_ids AS ARRAY<BIGINT>)")
    )
    return map_partitions(ids_df, decode, "doc_id long, text string")


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(
        _load_cached_model(read_tokenizer(spark, model_path))
    )
