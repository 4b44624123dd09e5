"""Warehouse maintenance: integrity checks, rejected row summaries and unreferenced folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import MONEY_TYPE, total
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.dimensions import HISTORIES
from starload.plans.full_load import full_load
from starload.plans.loading import check_key_constraints
from starload.plans.model import STAR, sdr_amount_column
from starload.sources.operational import Source, Sources
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse


def preview(warehouse: Warehouse, table: Table, limit: int = 15) -> DataFrame:
    """Return the first rows of a table, ordered by its key."""
    return warehouse.read(table).orderBy(table.key).limit(limit)


def find_unreferenced_folders(
    warehouse: Warehouse, tables: Sequence[Table]
) -> list[str]:
    """List the folders that no published table references, without deleting them.

    Some are superseded and may still have readers; others belong to a load in progress.
    """
    unreferenced = []
    for table in tables:
        referenced = {
            part.folder.split("/")[1] for part in warehouse.contents(table).parts
        }
        names = (
            name for name in warehouse.root.names(table.name) if name not in referenced
        )
        unreferenced += [warehouse.root / f"{table.name}/{name}" for name in names]
    return unreferenced


def find_integrity_violations(
    warehouse: Warehouse, tables: Sequence[Table] = STAR
) -> DataFrame:
    """Count duplicate and orphaned keys across a stored star schema. Empty if there are none."""

    def check_table(table: Table) -> DataFrame:
        violations = check_key_constraints(
            warehouse, table, warehouse.read(table), HISTORIES.get(table)
        )
        return violations.withColumn("table_name", F.lit(table.name))

    by_column = union_by_name(map(check_table, tables)).groupBy(
        "table_name", "column_name"
    )
    return by_column.agg(F.sum("faults").alias("faults"))


def summarise_rejects(
    warehouse: Warehouse, tables: Sequence[Table] = STAR
) -> DataFrame:
    """Count stored rejects by table, reason and column, and sum the charges of rejected facts."""

    def read_rejects(table: Table) -> DataFrame:
        charge = F.get_json_object("record", f"$.{sdr_amount_column(table)}").cast(
            MONEY_TYPE
        )
        return warehouse.read(table.rejects).withColumns(
            {"table_name": F.lit(table.name), "charge": charge}
        )

    return (
        union_by_name(map(read_rejects, tables))
        .groupBy("table_name", "reason", "column_name")
        .agg(*alias_columns(rejected_rows=F.count("*"), total_sdr=total("charge")))
    )


def rejected_rows_by_reason(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run a full load and summarise the rejected rows by reason, for source data owners to fix."""
    warehouse = Warehouse.open(spark, target)
    full_load(Sources.open(spark, source), warehouse)
    return summarise_rejects(warehouse)
