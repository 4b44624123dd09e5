"""Import a star schema written by another system so that later loads can continue from it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import Calendar, date_of
from starload.functions.numbers import total
from starload.operators.history import VERSION, number_versions
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.calendar import record_calendar
from starload.plans.dimensions import DIMENSIONS, HISTORIES, Dimension
from starload.plans.full_load import replace_tables
from starload.plans.incremental import read_versions
from starload.plans.loading import load_keyed
from starload.plans.model import (
    DIM_TIEMPO,
    FACT_ENVIO_TAP,
    FACT_ROAMING,
    STAR,
    sdr_amount_column,
)
from starload.plans.notes import TableProperty
from starload.plans.runs import Phase, Run, StepReport
from starload.sources.operational import TableProvider, require_columns
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse


def import_star(
    origin: TableProvider, warehouse: Warehouse, tables: Sequence[Table] = STAR
) -> Run:
    """Replace the star schema with a copy of the plain tables in a directory or database.

    The source is never modified. All keys, IDs and closed versions are preserved; watermarks and
    next surrogate keys are derived from the rows. An unknown member is added to any dimension that
    lacks one. If any row violates a column, primary key or foreign key constraint, nothing is
    imported.
    """
    for table in tables:
        require_columns(warehouse.spark, origin, table.name, list(table.columns))

    def build_phases(staging: Warehouse) -> list[Phase]:
        steps = {
            table: partial(_import_table, origin, staging, table) for table in tables
        }
        fact_steps = {table: steps.pop(table) for table in tables if table.foreign_keys}
        return [steps, fact_steps]

    return replace_tables(warehouse, "adopt", tables, build_phases)


def _import_table(
    origin: TableProvider, warehouse: Warehouse, table: Table
) -> StepReport:
    df = origin.read(warehouse.spark, table.name, table.schema)
    history = HISTORIES.get(table)
    if table.unknown_member:
        if df.filter(F.col(table.key) == table.unknown_member[table.key]).isEmpty():
            df = union_by_name([df, table.unknown_row(warehouse.spark)])
    report = load_keyed(warehouse, table, df, history)
    if table.name == DIM_TIEMPO.name:
        dates_df = warehouse.read(table).filter(
            F.col(table.key) != table.unknown_member[table.key]
        )
        if all(date_range := dates_df.agg(F.min("fecha"), F.max("fecha")).first()):
            record_calendar(warehouse, Calendar(*date_range))
    if history:
        record_last_change(warehouse, table)
    return report


def record_last_change(warehouse: Warehouse, table: Table) -> None:
    """Record the last change date of a dimension whose history was written by another system.

    Assumes that every version after a member's first starts on the day it was created.
    """
    history = HISTORIES[table]
    versions_df = number_versions(warehouse.read(table), history.natural_key, table.key)
    max_start_date = F.max(date_of(history.start)).cast("string")
    ((last_change_date,),) = (
        versions_df.filter(F.col(VERSION) > 1).agg(max_start_date).collect()
    )
    warehouse.publish({}, {TableProperty.LAST_CHANGE.on(table): last_change_date})


def summarise_version_usage(warehouse: Warehouse) -> DataFrame:
    """Return each stored dimension version with the count and total charges of its facts."""
    fact_tables = {"usage": FACT_ROAMING, "tap": FACT_ENVIO_TAP}

    def summarise_dimension(dimension: Dimension) -> DataFrame:
        table = dimension.table
        history = dimension.history
        versions_df = read_versions(warehouse, dimension).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.natural_key).cast("string").alias("natural_key"),
            VERSION,
            *alias_columns(stored_key=table.key, valid_from=date_of(history.start)),
            date_of(history.end).alias("valid_to"),
        )
        for prefix, fact_table in fact_tables.items():
            if table.key in fact_table.foreign_keys:
                agg_exprs = {
                    f"{prefix}_facts": F.count("*"),
                    f"{prefix}_sdr": total(sdr_amount_column(fact_table)),
                }
                facts_by_key = warehouse.read(fact_table).groupBy(
                    *alias_columns(stored_key=table.key)
                )
                versions_df = versions_df.join(
                    facts_by_key.agg(*alias_columns(**agg_exprs)), "stored_key", "left"
                )
        return versions_df

    return union_by_name(map(summarise_dimension, DIMENSIONS)).fillna(0)
