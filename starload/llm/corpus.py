"""Corpus table readers and helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.lookups import fits_broadcast
from starload.operators.relational import top_per_key

# A word is a run of any characters other than the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches every whitespace run except single spaces, which are already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ID and keep one row per ID.

    The choice of row is deterministic and depends only on row values. IDs are checked for
    duplicates first, so a table with unique IDs is not shuffled.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if (
        non_null_df.groupBy(F.col(key).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null_df
    struct_df = non_null_df.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    return top_per_key(struct_df, ["id"], [F.to_json("row")], 1, "place").select(
        "row.*"
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` narrow rows fit the session's broadcast threshold.

    Otherwise hint a shuffle hash join, which avoids sorting the text side of the join.
    """
    return df.hint(
        "broadcast" if fits_broadcast(df.sparkSession, row_count) else "shuffle_hash"
    )
