"""Helpers for building small synthetic test corpora."""

import re
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.operators.relational import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "size count name digest rank start end starts ends spans score pattern place row id hash lot "
    "host path part bucket copies point cell unit first kept lines span _key _salt _position"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two",
    "one two",
    "ñandú 😀 a b \x00 z",
    "x" * 9000,
]

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly".split(),
    "de": "sch ung keit ver ge ß ü ei tz pf ch lich".split(),
    "es": "ción ñ ó ll rr ado os as que í ja bo".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: Random, words: int, lang: str = "en") -> str:
    word_syllables = (
        rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def edited(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def table(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return literal_table(spark, rows, StructType.fromDDL(schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clutter") for name in CONFLICTING_COLUMNS})


def write_documents(folder, rows) -> str:
    """Write (doc_id, text, lang, source) rows to ``documents.parquet`` in the given folder."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    records = [dict(zip(column_types, row), n_chars=len(row[1] or "")) for row in rows]
    arrow_table = pa.Table.from_pylist(
        records, pa.schema(column_types | {"n_chars": pa.int64()})
    )
    pq.write_table(arrow_table, f"{folder}/documents.parquet")
    return str(folder)


def stored_rows(folder: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the result matches a DuckDB query on the query's columns, ignoring row order."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(sql)
        assert sorted(
            map(tuple, result_df.select(expected.columns).collect())
        ) == sorted(expected.fetchall())
