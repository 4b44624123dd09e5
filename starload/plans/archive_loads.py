"""Historical loads from archived extracts and point-in-time views of the source feeds.

They bootstrap a new warehouse with its history and demonstrate the incremental rules on real
data. Each starts with an initial load, so it overwrites the existing contents of its target.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import total
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.dimensions import DIMENSIONS, OPERATOR, RATE, TARIFF, Dimension
from starload.plans.facts import (
    INITIAL_TRANSMISSIONS,
    INITIAL_USAGE,
    INCREMENTAL_TRANSMISSIONS,
    INCREMENTAL_USAGE,
    VERSIONED_TRANSMISSIONS,
    FactRules,
    with_natural_keys,
)
from starload.plans.full_load import full_load
from starload.plans.incremental import (
    append_facts,
    backfill,
    catch_up_dimension,
    refresh,
    read_versions,
)
from starload.plans.model import DIM_TIEMPO, FACT_ENVIO_TAP, FACT_ROAMING
from starload.plans.runs import Run, read_run_log, run_phases
from starload.session import run_in_parallel
from starload.sources.operational import Source, Sources
from starload.sources.schemas import ARCHIVES
from starload.sources.warehouse import Contents, Target, Warehouse

# Inclusive arrival-date cutoff for the initial load when replaying history from the archives.
INITIAL_LOAD_DAY = date(2024, 1, 15)


def with_earliest_extracts(
    sources: Sources, dimensions: Sequence[Dimension] = DIMENSIONS
) -> Sources:
    """Return the sources with each master table pinned to its own earliest archived extract."""
    source_names = [dimension.source for dimension in dimensions]
    extract_days = run_in_parallel(
        sources.spark, (partial(sources.extract_days, name) for name in source_names)
    )
    return sources.from_extracts(
        {
            name: min(days, default=None)
            for name, days in zip(source_names, extract_days)
        }
    )


def load_from_archives(
    sources: Sources,
    warehouse: Warehouse,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    facts: Sequence[FactRules] = (),
) -> Run:
    """Run the initial load from the earliest extracts, then apply all later extracts.

    Facts load in a separate draft that sees only the initial dimension versions, so they can run
    in parallel with the dimension catch-up. All changes are published atomically.
    """
    initial_sources = with_earliest_extracts(sources, dimensions)
    with warehouse.all_or_nothing() as draft:
        draft.publish({rules.table: Contents() for rules in facts})
        full_load(initial_sources, draft, dimensions, [])
        steps = {
            dimension.table: partial(
                catch_up_dimension, sources, draft, dimension, seeded_on
            )
            for dimension in dimensions
            if (seeded_on := initial_sources.extracts[dimension.source])
        }
        with draft.all_or_nothing() as fact_draft:
            jobs = [partial(run_phases, draft, "catch_up", [steps])]
            if facts:
                jobs.append(partial(full_load, initial_sources, fact_draft, [], facts))
            return run_in_parallel(warehouse.spark, jobs)[0]


def _build_history(
    spark: SparkSession, source: Source, target: Target, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.open(spark, target)
    load_from_archives(Sources.open(spark, source), warehouse, [dimension])
    return read_versions(warehouse, dimension)


def refresh_dim_operador(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build operator history from the archived extracts, versioning on status changes only."""
    return _build_history(spark, source, target, OPERATOR)


def refresh_dim_tarifa(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build tariff history from the archived extracts, versioning on price or service changes.

    A tariff whose only version has an end date is treated as new and reopened.
    """
    return _build_history(spark, source, target, TARIFF)


def refresh_dim_tasa_cambio(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build exchange rate history from the latest rate per currency pair in each archived extract.

    Rates are versioned by id, so a newer rate never closes an older one.
    """
    return _build_history(spark, source, target, RATE)


def _load_and_append_facts(
    sources: Sources, warehouse: Warehouse, rules: FactRules
) -> DataFrame:
    table = rules.table
    existing_parts = warehouse.contents(table).parts
    run_phases(
        warehouse, "append", [{table: partial(append_facts, sources, warehouse, rules)}]
    )
    appended = Contents(warehouse.contents(table).parts[len(existing_parts) :])
    return with_natural_keys(
        warehouse, table, warehouse.read(table, appended), versions=True
    )


def append_fact_roaming(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    loaded_on: date = INITIAL_LOAD_DAY,
) -> DataFrame:
    """Load usage as of ``loaded_on``, append the later days, and return the appended facts."""
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    load_from_archives(
        sources.registered_by(loaded_on), warehouse, DIMENSIONS, [INITIAL_USAGE]
    )
    return _load_and_append_facts(sources, warehouse, INCREMENTAL_USAGE)


def append_fact_envio_tap(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    loaded_on: date = INITIAL_LOAD_DAY,
) -> DataFrame:
    """Load TAP files as of ``loaded_on``, append the later days, and return the appended facts."""
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    initial_sources = sources.registered_by(loaded_on)
    load_from_archives(initial_sources, warehouse, [OPERATOR], [INITIAL_TRANSMISSIONS])
    return _load_and_append_facts(sources, warehouse, INCREMENTAL_TRANSMISSIONS)


def replay_nightly_runs(
    sources: Sources, warehouse: Warehouse, run_dates: Sequence[date]
) -> Iterator[Run]:
    """Lazily run the initial load as of the first date, then a refresh as of each later date."""
    for run_date in run_dates[:1]:
        yield full_load(sources.as_of(run_date), warehouse, run_date=run_date)
    for run_date in run_dates[1:]:
        yield refresh(sources.as_of(run_date), warehouse.reopen(), run_date)


def warehouse_incremental_runs(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Replay the load history, one run per archived extract, and return the run log."""
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    runs = list(
        replay_nightly_runs(sources, warehouse, sources.extract_days(*ARCHIVES))
    )
    run_log_df = read_run_log(warehouse, runs).filter(
        F.col("table_name") != DIM_TIEMPO.name
    )
    return run_log_df.select(
        "run_date",
        "table_name",
        "rows_added",
        "versions_closed",
        "stored_rows",
        "mark",
        "sdr_added",
        "unknown_key_rows",
    )


def backfill_late_usage(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    loaded_on: date = date(2024, 2, 29),
    mark: int = 20240131,
) -> DataFrame:
    """Load usage as of ``loaded_on``, backfill after watermark ``mark``, and compare each day."""
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    full_load(sources.registered_by(loaded_on), warehouse, facts=[INITIAL_USAGE])
    before_df = warehouse.read(FACT_ROAMING).select(
        "sk_fecha", *alias_columns(before="monto_sdr")
    )
    backfill(sources, warehouse, mark, [INCREMENTAL_USAGE])
    after_df = warehouse.read(FACT_ROAMING).select(
        "sk_fecha", *alias_columns(after="monto_sdr")
    )
    aggregations = alias_columns(
        rows_before=F.count("before"),
        sdr_before=total("before"),
        rows_after=F.count("after"),
        sdr_after=total("after"),
    )
    return union_by_name([before_df, after_df]).groupBy("sk_fecha").agg(*aggregations)


def backfill_late_transmissions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    loaded_on: date = date(2024, 2, 29),
    mark: int = 20231231,
) -> DataFrame:
    """Load and append TAP files as of ``loaded_on``, then backfill after watermark ``mark``.

    Each day is reloaded with the rules it was originally loaded with. Returns all stored facts.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    load_from_archives(sources, warehouse, [OPERATOR])
    full_load(
        sources.registered_by(INITIAL_LOAD_DAY),
        warehouse,
        [],
        [VERSIONED_TRANSMISSIONS],
    )
    append_facts(sources.registered_by(loaded_on), warehouse, INCREMENTAL_TRANSMISSIONS)
    backfill(sources, warehouse, mark, [INCREMENTAL_TRANSMISSIONS])
    return with_natural_keys(warehouse, FACT_ENVIO_TAP, versions=True)
