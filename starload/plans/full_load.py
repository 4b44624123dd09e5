"""Initial load: rebuild all or part of the star schema from the current source data."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import Calendar
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.calendar import calendar_days, record_calendar, get_stored_calendar
from starload.plans.dimensions import DIMENSIONS, OPERATOR, RATE, TARIFF, Dimension
from starload.plans.facts import (
    INITIAL_FACTS,
    INITIAL_TRANSMISSIONS,
    INITIAL_USAGE,
    FactRules,
    with_natural_keys,
)
from starload.plans.loading import (
    EMPTY_CONTENTS,
    Portion,
    describe_tables,
    load_static_dimension,
    load_facts,
    load_validated,
)
from starload.plans.model import (
    CALENDAR,
    DIM_TIEMPO,
    FACT_ENVIO_TAP,
    FACT_ROAMING,
    STAR,
)
from starload.plans.notes import TableProperty
from starload.plans.runs import Phase, Run, StepReport, run_phases
from starload.plans.screening import validation_outcome
from starload.scratch import materialize
from starload.session import in_background
from starload.sources.operational import Source, Sources
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse

log = logging.getLogger(__name__)


def replace_tables(
    warehouse: Warehouse,
    job: str,
    star_tables: Sequence[Table],
    build_phases: Callable[[Warehouse], list[Phase]],
    run_date: date | None = None,
) -> Run:
    """Atomically replace tables of a star schema. Readers see the old data until the run succeeds.

    Surrogate keys restart, which invalidates any fact table that references a replaced dimension.
    If the run does not reload such a table, it is truncated in the same transaction.
    """
    with warehouse.all_or_nothing() as txn:
        txn.declare(*star_tables)
        phases = build_phases(txn)
        replaced = {table for phase in phases for table in phase}
        stale = {
            table
            for table in star_tables
            if replaced & set(table.foreign_keys.values())
        } - replaced
        for table in stale:
            if txn.contents(table).rows:
                log.warning(
                    "%s is emptied, because its dimensions are replaced", table.name
                )
                txn.publish({table: EMPTY_CONTENTS, table.rejects: EMPTY_CONTENTS})
        txn.publish(
            {},
            {
                prop.on(table): None
                for table in replaced | stale
                for prop in TableProperty
            },
        )
        txn.publish(
            {},
            {
                TableProperty.LOADED_ON.on(t): run_date and str(run_date)
                for t in replaced
            },
        )
        return run_phases(txn, job, phases, run_date)


def load_calendar(
    warehouse: Warehouse, table: Table = DIM_TIEMPO, calendar: Calendar = CALENDAR
) -> StepReport:
    report = load_static_dimension(
        warehouse, table, calendar_days(warehouse.spark, calendar)
    )
    record_calendar(warehouse, calendar)
    return report


def seed_dimension(
    warehouse: Warehouse, dimension: Dimension, extract: DataFrame
) -> StepReport:
    """Replace a dimension with each member's first version, assigning keys in natural key order."""
    history = dimension.history
    validated = dimension.screen_seed(extract)
    return load_validated(
        warehouse,
        dimension.table,
        validated,
        order_by=[history.natural_key],
        history=history,
    )


def full_load(
    sources: Sources,
    warehouse: Warehouse,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    facts: Sequence[FactRules] = INITIAL_FACTS,
    run_date: date | None = None,
    calendar: Calendar | None = None,
) -> Run:
    """Replace the given dimensions and then the given facts; by default, the whole star schema.

    Facts dated outside ``calendar`` are rejected. It defaults to the warehouse's stored calendar.
    """
    calendar = calendar or get_stored_calendar(warehouse)
    sources.verify(*(name for spec in (*dimensions, *facts) for name in spec.reads))

    def build_phases(txn: Warehouse) -> list[Phase]:
        dimension_phase = {
            dimension.table: partial(
                seed_dimension, txn, dimension, dimension.extract(sources)
            )
            for dimension in dimensions
        }
        if facts:
            dimension_phase[DIM_TIEMPO] = partial(load_calendar, txn, calendar=calendar)
        fact_phase = {
            rules.table: lambda future=future: load_facts(txn, future.result())
            for rules, future in zip(facts, batch_futures)
        }
        return [dimension_phase, fact_phase]

    def prepare_batch(rules: FactRules) -> Portion:
        return Portion.counted(rules, rules.screen(rules.extract(sources), calendar))

    with in_background(
        warehouse.spark, (partial(prepare_batch, rules) for rules in facts)
    ) as batch_futures:
        return replace_tables(warehouse, "full_load", STAR, build_phases, run_date)


def find_missing_dimensions(
    warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> list[Dimension]:
    """Return the dimensions not yet stored, which can be loaded without invalidating any facts."""
    return [dim for dim in dimensions if not warehouse.contents(dim.table).rows]


def ensure_dimensions(
    sources: Sources, warehouse: Warehouse, *dimensions: Dimension
) -> None:
    """Load any of the given dimensions that are missing, leaving existing data unchanged."""
    if missing := find_missing_dimensions(warehouse, dimensions):
        full_load(sources, warehouse, missing, [])


def _load_warehouse(
    spark: SparkSession, source: Source, target: Target, *load_args: Sequence
) -> Warehouse:
    warehouse = Warehouse.open(spark, target)
    full_load(Sources.open(spark, source), warehouse, *load_args)
    return warehouse


def load_dim_operador(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the partner operators with their countries, and return the stored dimension."""
    return _load_warehouse(spark, source, target, [OPERATOR], []).read(OPERATOR.table)


def load_dim_tarifa(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the tariffs with their service labels and validity, and return the stored dimension."""
    return _load_warehouse(spark, source, target, [TARIFF], []).read(TARIFF.table)


def load_dim_tasa_cambio(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the full exchange rate history, and return the stored dimension."""
    return _load_warehouse(spark, source, target, [RATE], []).read(RATE.table)


def load_fact_roaming(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load all data, voice and event usage after its dimensions, and return the stored facts."""
    warehouse = _load_warehouse(spark, source, target, DIMENSIONS, [INITIAL_USAGE])
    return with_natural_keys(warehouse, FACT_ROAMING)


def load_fact_envio_tap(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load all billing-file transmissions after the operators, and return the stored facts."""
    warehouse = _load_warehouse(
        spark, source, target, [OPERATOR], [INITIAL_TRANSMISSIONS]
    )
    return with_natural_keys(warehouse, FACT_ENVIO_TAP)


def warehouse_full_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the star schema, quarantining invalid rows, and return control totals per table."""
    return describe_tables(_load_warehouse(spark, source, target), STAR).drop("min_key")


def warehouse_strict_load(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Load the star schema only if all source rows are valid; return counts by table and outcome.

    The ``written`` column indicates whether the load ran. If it did not, the target is unchanged.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    calendar = calendar or get_stored_calendar(warehouse)
    sources.verify(
        *(name for spec in (*DIMENSIONS, *INITIAL_FACTS) for name in spec.reads)
    )
    validated = {dim.table: dim.screen_seed(dim.extract(sources)) for dim in DIMENSIONS}
    validated |= {
        rules.table: rules.screen(rules.extract(sources), calendar)
        for rules in INITIAL_FACTS
    }
    outcomes = union_by_name(
        df.select(
            *alias_columns(table_name=F.lit(table.name), outcome=validation_outcome())
        )
        for table, df in validated.items()
    )
    report = materialize(
        outcomes.groupBy("table_name", "outcome").agg(F.count("*").alias("source_rows"))
    )
    all_valid = report.filter("outcome <> 'accepted'").isEmpty()
    if all_valid:
        full_load(sources, warehouse, calendar=calendar)
    else:
        log.warning("the strict load is refused: some source rows break a rule")
    return report.withColumn("written", F.lit(all_valid))
