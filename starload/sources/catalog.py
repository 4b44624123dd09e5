"""Typed tables registered in the Spark catalog, so any SQL client can query them by name.

All are external Parquet tables. With a metastore they persist across sessions; with Spark's
in-memory catalog, each new session re-registers them at the same locations. Data files are never
deleted.
"""

import re
import uuid
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.constraints import (
    ConstraintError,
    first_violation,
    find_key_violations,
)
from starload.operators.relational import union_by_name
from starload.session import run_in_parallel
from starload.sources.tables import Table


class Storage(NamedTuple):
    """A table's location and, if it is bucketed and sorted by its key, the number of buckets."""

    folder: str
    buckets: int | None = None


class Namespace:
    """A catalog namespace that stores new tables under ``root``.

    Fact tables are partitioned by their existing date key, so single-day reads benefit from
    partition pruning without an extra partition column.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain name for a namespace")
        self.spark = spark
        self.name = name
        self._root = root
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_sql_string(root)}"
        )

    def qualified(self, table: Table) -> str:
        return f"{self.name}.{table.name}"

    def holds(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def replace(
        self, tables: Mapping[Table, DataFrame], buckets: int | None = None
    ) -> dict[str, Storage]:
        """Replace the contents of the tables and return the new storage location of each.

        All data is first written to staging tables in new folders. These are then renamed into
        place in the order given, so readers still see the previous data if any write fails.
        """
        for table in tables:
            self._require_external(table)
        run_id = uuid.uuid4().hex
        storage_by_name = {
            t.name: Storage(f"{self._root}/{t.name}/{run_id}", buckets) for t in tables
        }
        staging_names = {table: f"{self.qualified(table)}_{run_id}" for table in tables}

        def write_staging_table(table: Table) -> None:
            self._create(table, staging_names[table], storage_by_name[table.name])
            self._insert(
                table, staging_names[table], table.conform(tables[table]), buckets
            )

        try:
            run_in_parallel(
                self.spark, (partial(write_staging_table, table) for table in tables)
            )
            for table, name in staging_names.items():
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
                self.spark.sql(f"ALTER TABLE {name} RENAME TO {self.qualified(table)}")
        finally:
            for name in staging_names.values():
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        return storage_by_name

    def declare(self, table: Table, storage: Storage) -> None:
        """Register the table over existing data files without reading or copying any rows."""
        self._require_external(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        self._create(table, self.qualified(table), storage)
        if table.dated_by:
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows, matching columns by name, and return the number appended.

        Parquet tables enforce only types and widths, so constraints are validated first. The whole
        batch is rejected if any row violates a rule, duplicates a key or has an orphaned foreign
        key. The duplicate check reads existing keys only within the batch's key range.
        """
        if sorted(name.lower() for name in df.columns) != sorted(table.columns):
            raise ConstraintError(
                f"{table.name} has the columns {', '.join(table.columns)}"
            )
        typed_df = table.conform(df)
        key = F.col(table.key)
        metrics = (
            F.count("*"),
            F.min(key),
            F.max(key),
            F.max(first_violation(table.rules)),
        )
        ((row_count, min_key, max_key, violated_rule),) = typed_df.agg(
            *metrics
        ).collect()
        if violated_rule:
            raise ConstraintError(
                f"rows for {table.name} break the rule {violated_rule}"
            )
        if row_count:
            combined_df = union_by_name(
                [typed_df, self.read(table).filter(key.between(min_key, max_key))]
            )
            parent_keys = {
                fk: self.read(parent).select(parent.key)
                for fk, parent in table.foreign_keys.items()
            }
            if violation := find_key_violations(
                combined_df, table.key, parent_keys
            ).first():
                raise ConstraintError(
                    f"{table.name}.{violation[0]} has repeated or orphaned keys"
                )
            self._insert(table, self.qualified(table), df)
        return row_count

    def _require_external(self, table: Table) -> None:
        name = self.qualified(table)
        if (
            self.holds(table)
            and self.spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ConstraintError(
                f"{name} is not an external table; dropping it could lose data"
            )

    def _create(self, table: Table, name: str, storage: Storage) -> None:
        columns_ddl = ", ".join(
            f"{col_name} {data_type.simpleString()}"
            for col_name, data_type in table.columns.items()
        )
        layout_ddl = f"PARTITIONED BY ({table.dated_by})" if table.dated_by else ""
        if storage.buckets:
            layout_ddl += f" CLUSTERED BY ({table.key}) SORTED BY ({table.key})"
            layout_ddl += f" INTO {storage.buckets} BUCKETS"
        location_ddl = f"LOCATION {_quote_sql_string(storage.folder)}"
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {layout_ddl} {location_ddl}"
        )

    def _insert(
        self, table: Table, name: str, df: DataFrame, buckets: int | None = None
    ) -> None:
        """Insert rows, writing one file per bucket or, unless it is large, per date partition.

        A bucket is fully sorted only if it is written as a single file.
        """
        if buckets:
            df = df.repartition(buckets, table.key)
        elif table.dated_by:
            df = df.hint("rebalance", table.dated_by)
        self.spark.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {{rows}}", rows=df)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
