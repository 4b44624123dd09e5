"""Bucketed, sorted copies of dimensions that later lookups can join without a shuffle or sort."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.lookups import Lookup, lookup_by_key, is_tiny
from starload.plans.notes import TableProperty
from starload.session import session_settings, get_shuffle_partitions
from starload.sources.catalog import Namespace, Storage
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse


def bucketed(
    warehouse: Warehouse, table: Table, buckets: int | None = None
) -> DataFrame:
    """Read a dimension from a copy bucketed by its surrogate key.

    The copy is written on first use, rebuilt whenever the dimension has changed, and reused across
    sessions. A join runs one task per bucket, so the bucket count of a new copy defaults to the
    session's number of shuffle partitions.
    """
    spark = warehouse.spark
    property_key = TableProperty.BUCKETED.on(table)
    # Every load writes new folders, so their names identify a table state even across warehouses.
    fingerprint = sha256(repr(warehouse.contents(table).parts).encode()).hexdigest()[
        :16
    ]
    namespace = Namespace(
        spark, f"buckets_{fingerprint}", warehouse.root.uri("buckets")
    )
    metadata = warehouse.progress(property_key) or {}
    if metadata.get("state") != fingerprint or buckets not in (
        None,
        metadata["buckets"],
    ):
        table_dfs = {table: warehouse.read(table)}
        storage = namespace.replace(
            table_dfs, buckets or get_shuffle_partitions(spark)
        )[table.name]
        warehouse.publish(
            {}, {property_key: {"state": fingerprint, **storage._asdict()}}
        )
    elif not namespace.holds(table):
        namespace.declare(table, Storage(metadata["folder"], metadata["buckets"]))
    return namespace.read(table)


def bucketed_lookup(
    warehouse: Warehouse, table: Table, columns: Sequence[str]
) -> Lookup:
    """Build an attribute lookup by surrogate key, as a bucketed join unless the dimension is tiny.

    A broadcast would send the whole dimension through the driver on every run.
    """
    dim_df = bucketed(warehouse, table)
    row_count = warehouse.contents(table).rows
    lookup = lookup_by_key(
        F.col(table.key), dim_df, table.key, table.unknown(*columns), row_count
    )
    return replace(
        lookup,
        bucketed=True,
        size=row_count if is_tiny(warehouse.spark, row_count) else None,
    )


@contextmanager
def sorted_buckets(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark use the sort order of bucket files instead of re-sorting them."""
    with session_settings(
        spark, {"spark.sql.legacy.bucketedTableScan.outputOrdering": True}
    ):
        yield
