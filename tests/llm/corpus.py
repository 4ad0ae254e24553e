"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa

from martlet.definitions import build_definition_sql
from tests.support import assert_same_rows, to_tuples

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "document digest filter_block hashed row_id salt kept size draw copies source_key threshold text_hash "
    "owner_id spans matches passage words whole prediction score tokens token_ids a.b"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def make_documents(spark, rows, partitions=3):
    """Create a DataFrame of ``(doc_id, text, lang, source)`` rows plus ``CLASHING_COLUMNS``. Trailing fields are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def assert_rows_preserved(result_df, input_df, expected_rows):
    """Assert that ``result_df`` contains exactly ``expected_rows``, with every column of ``input_df`` unchanged."""
    assert result_df.dtypes == input_df.dtypes
    assert Counter(to_tuples(result_df)) == Counter(
        (*row, *[None] * (4 - len(row)), *CLASHING_COLUMNS) for row in expected_rows
    )


def assert_matches_reference_sql(result_df, name, source):
    """Assert that ``result_df`` has the same schema and rows as the reference SQL for ``name`` run on ``source``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{source}/documents.parquet')"
        )
        expected = connection.sql(build_definition_sql(name)).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed,
    num_words,
    syllables=("ba", "ko", "li", "mu", "ne", "sa", "ti", "vo", "ré", "zü"),
):
    """Generate ``num_words`` random words from the given syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
