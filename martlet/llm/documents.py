"""Schema conventions, SQL expressions and helpers for the document tables used by the corpus operators.

A document table has an integer ``doc_id`` and a ``text`` column. Both may contain nulls and duplicates.
Reporting operators read only the columns they need. Filtering operators wrap each full row in a struct,
so other columns are returned unchanged regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.functions.expressions import named_exprs

DOC_ID_EXPR = "CAST(doc_id AS BIGINT)"
TEXT_EXPR = "coalesce(make_valid_utf8(CAST(text AS STRING)), '')"

# The pattern skips single spaces, which account for nearly all whitespace and need no replacement.
NORMALIZED_TEXT_EXPR = (
    rf"regexp_replace({TEXT_EXPR}, r'[\x20\x09-\x0D]{{2,}}|[\x09-\x0D]', ' ')"
)
WORD_COUNT_EXPR = rf"CAST(regexp_count({TEXT_EXPR}, r'[^\x20\x09-\x0D]+') AS BIGINT)"


def select_texts(docs: DataFrame, **extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_exprs``. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    return docs.select(*named_exprs(doc_id=DOC_ID_EXPR, text=TEXT_EXPR, **extra_exprs))


def wrap_documents(docs: DataFrame, **extra_exprs: str) -> DataFrame:
    """Wrap each row in a ``document`` struct and add ``extra_exprs``, evaluated on the original columns."""
    return docs.select(*named_exprs(document="struct(*)", **extra_exprs))


def unwrap_documents(wrapped_docs: DataFrame) -> DataFrame:
    """Restore the original columns from the output of ``wrap_documents``."""
    return wrapped_docs.select("document.*")


def deduplicate_by_key(wrapped_docs: DataFrame, *keys: str) -> DataFrame:
    """Keep the wrapped row with the smallest ``doc_id`` per key, using partial aggregation before the shuffle.

    Null ids sort last. Ties are broken by a hash of the row, so the result is deterministic.
    """
    sort_key = "struct(document.doc_id IS NULL, document.doc_id, xxhash64(CAST(document AS STRING)))"
    return wrapped_docs.groupBy(*keys).agg(
        *named_exprs(document=f"min_by(document, {sort_key})")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
