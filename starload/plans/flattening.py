"""Denormalize usage facts and dimension attributes into a flat table for tools that cannot join."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.lookups import Lookup, attach, lookup_by_key
from starload.plans.bucketing import bucketed_lookup, sorted_buckets
from starload.plans.facts import INITIAL_USAGE
from starload.plans.full_load import full_load
from starload.plans.model import (
    DIM_OPERADOR,
    DIM_TARIFA,
    DIM_TASA_CAMBIO,
    DIM_TIEMPO,
    FACT_ROAMING,
    UNKNOWN_KEY,
    UNKNOWN_MONTH,
    USAGE_MEASURES,
)
from starload.plans.runs import StepReport, run_phases
from starload.session import run_in_parallel
from starload.sources.operational import Source, Sources
from starload.sources.schemas import LONG
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse

_ATTRIBUTES = {
    DIM_TIEMPO: ("fecha", "anio_mes", "es_fin_semana"),
    DIM_OPERADOR: (
        "nk_id_operador",
        "nombre_operador",
        "status",
        "nk_id_pais",
        "nombre_pais",
    ),
    DIM_TARIFA: ("nk_id_tarifa", "tipo_trafico", "costo_unidad", "moneda"),
    DIM_TASA_CAMBIO: ("nk_id_tasa", "moneda_destino", "factor_cambio"),
}

FLAT_USAGE = Table(
    "flat_usage",
    {
        "id_hecho": LONG,
        **{
            name: table.columns[name]
            for table, names in _ATTRIBUTES.items()
            for name in names
        },
        **USAGE_MEASURES,
    },
    dated_by="fecha",
    monthly=True,
)


def build_flat_rows(warehouse: Warehouse, month: int) -> DataFrame:
    """Return one denormalized row per fact in ``month`` (yyyyMM). Undated facts fall under 190001.

    The operator and tariff dimensions grow with the business, so they use bucketed joins. Tariffs
    are joined first and the two small dimensions last, to keep fact rows narrow during shuffles.
    """

    def build_lookup(table: Table) -> Lookup:
        defaults = table.unknown(*_ATTRIBUTES[table])
        size = warehouse.contents(table).rows
        return lookup_by_key(
            F.col(table.key), warehouse.read(table), table.key, defaults, size
        )

    large_dims = (DIM_TARIFA, DIM_OPERADOR)
    lookup_tasks = (
        partial(bucketed_lookup, warehouse, table, _ATTRIBUTES[table])
        for table in large_dims
    )
    lookups = [
        *run_in_parallel(warehouse.spark, lookup_tasks),
        build_lookup(DIM_TASA_CAMBIO),
        build_lookup(DIM_TIEMPO),
    ]
    partitions = [month, UNKNOWN_KEY] if month == UNKNOWN_MONTH else [month]
    facts = warehouse.read(FACT_ROAMING, shards=partitions)
    return FLAT_USAGE.conform(
        attach(facts, *lookups, spread_by=F.col(FACT_ROAMING.key))
    )


def flatten_month(warehouse: Warehouse, month: int) -> StepReport:
    """Atomically overwrite one monthly partition of the flat table without reading the others."""
    table = FLAT_USAGE

    def replace_month() -> StepReport:
        old_contents = warehouse.contents(table)
        replaced_count = (
            warehouse.read(table, shards=[month]).count()
            if month in old_contents.shards
            else 0
        )
        with sorted_buckets(warehouse.spark):
            written = warehouse.write(table, build_flat_rows(warehouse, month)).contents
        contents = (
            old_contents.without(old_contents.parts_of([month]), replaced_count)
            + written
        )
        warehouse.publish({table: contents})
        return StepReport(
            table.name, written.rows, rows_added=written.rows, stored_rows=contents.rows
        )

    (report,) = run_phases(warehouse, "flatten", [{table: replace_month}]).steps
    return report


def months_with_usage(warehouse: Warehouse) -> list[int]:
    partitions = warehouse.contents(FACT_ROAMING).shards
    return sorted(
        {UNKNOWN_MONTH if month == UNKNOWN_KEY else month for month in partitions}
    )


def flatten_star_for_reporting(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build the flat table in one run per month and return it. An empty target is loaded first."""
    warehouse = Warehouse.open(spark, target)
    if not warehouse.contents(DIM_TIEMPO).rows:
        full_load(Sources.open(spark, source), warehouse, facts=[INITIAL_USAGE])
    for month in months_with_usage(warehouse):
        flatten_month(warehouse, month)
    return warehouse.read(FLAT_USAGE)
