"""Small, general-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``groupBy`` and ``agg``."""
    return [
        (F.col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of literal rows, using Arrow to keep Python workers out of the plan."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every input task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str
) -> DataFrame:
    """Return the latest row per key. Null times rank as latest; ties use the highest ``tiebreak_col``."""
    latest_first = [F.desc_nulls_first(time_col), F.desc(tiebreak_col)]
    return top_per_key(df, keys, latest_first, 1, "_place").drop("_place")
