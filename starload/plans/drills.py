"""Recovery drills: inject failures into a real load, restart it, and report what readers saw.

Run these to validate a new storage system before hosting the warehouse on it.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import date_key
from starload.functions.numbers import MONEY_TYPE
from starload.operators.constraints import count_keys
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.archive_loads import INITIAL_LOAD_DAY, with_earliest_extracts
from starload.plans.dimensions import DIMENSIONS
from starload.plans.full_load import full_load
from starload.plans.incremental import refresh
from starload.plans.loading import describe_tables
from starload.plans.model import (
    DIM_TARIFA,
    DIM_TASA_CAMBIO,
    FACT_ROAMING,
    FACTS,
    sdr_amount_column,
)
from starload.plans.runs import LoadError
from starload.sources.operational import Source, Sources
from starload.sources.schemas import ARCHIVES
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse, PendingWrite


class InjectedFailure(RuntimeError):
    """A failure raised deliberately by a recovery drill."""


class _FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails on writes to the given tables.

    If a table has a condition, the matching rows are written first to simulate a partial write.
    """

    def __init__(
        self, warehouse: Warehouse, failure_points: Mapping[Table, Column | None]
    ):
        super().__init__(warehouse.spark, warehouse.root.path)
        self._stops = {
            table.name: condition for table, condition in failure_points.items()
        }

    def write(self, table: Table, rows: DataFrame, **metrics: Column) -> PendingWrite:
        if table.name not in self._stops:
            return super().write(table, rows, **metrics)
        if self._stops[table.name] is not None:
            super().write(table, rows.filter(self._stops[table.name]))
        raise InjectedFailure(f"drill: stopped while writing {table.name}")


@contextmanager
def stopping(
    warehouse: Warehouse, failure_points: Mapping[Table, Column | None]
) -> Iterator[Warehouse]:
    """Yield a fault-injecting view of the warehouse and suppress the injected load failure."""
    try:
        yield _FaultInjectingWarehouse(warehouse, failure_points)
    except LoadError as error:
        if not isinstance(error.__cause__, InjectedFailure):
            raise


def warehouse_reload_restart(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    initial_load_date: date = INITIAL_LOAD_DAY,
) -> DataFrame:
    """Fail a reload between the dimension and fact phases, then rerun it to completion.

    Returns the table statistics a new reader sees ``before`` the reload, while it is ``stopped``,
    and ``after`` the rerun. The first two must match.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    tables = [*(dimension.table for dimension in DIMENSIONS), *FACTS]

    def capture_stats(stage: str) -> DataFrame:
        stats = describe_tables(warehouse.reopen(), tables).withColumn(
            "moment", F.lit(stage)
        )
        return stats.select(
            "moment", "table_name", "stored_rows", "max_key", "total_sdr"
        )

    full_load(
        with_earliest_extracts(sources).registered_by(initial_load_date), warehouse
    )
    before_reload = capture_stats("before")
    with stopping(warehouse, dict.fromkeys(FACTS)) as failing_warehouse:
        full_load(sources, failing_warehouse)
    after_failure = capture_stats("stopped")
    full_load(sources, warehouse)
    return union_by_name([before_reload, after_failure, capture_stats("after")])


def warehouse_refresh_restart(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Fail a refresh twice, run it to completion, then rerun it to check idempotency.

    Failures are injected after the operator load and during the usage append. Returns the final
    row count, distinct key count and charges per table and day, which must match those of a single
    uninterrupted refresh from the first archived extract to the last.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    if extract_dates := sources.extract_days(*ARCHIVES):
        full_load(sources.as_of(extract_dates[0]), warehouse)
        latest_sources = sources.as_of(extract_dates[-1])
        fail_after_operators = dict.fromkeys([DIM_TARIFA, DIM_TASA_CAMBIO, *FACTS])
        fail_during_usage = {FACT_ROAMING: F.col("cantidad_eventos") == 1}
        for failure_points in (fail_after_operators, fail_during_usage):
            with stopping(warehouse, failure_points) as failing_warehouse:
                refresh(latest_sources, failing_warehouse, extract_dates[-1])
        refresh(latest_sources, warehouse.reopen(), extract_dates[-1])
        refresh(latest_sources, warehouse.reopen(), extract_dates[-1])
    return rows_per_day(warehouse)


def rows_per_day(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct key count and charges per table and day.

    Dimension versions are grouped by their start date.
    """

    def select_keys(table: Table, day_key: Column, **extra_columns: str) -> DataFrame:
        group_columns = alias_columns(
            table_name=F.lit(table.name), date_key=day_key.cast("int")
        )
        return warehouse.read(table).select(
            *group_columns, *alias_columns(key=table.key, **extra_columns)
        )

    rows = union_by_name(
        [
            *(
                select_keys(dim.table, date_key(dim.history.start))
                for dim in DIMENSIONS
            ),
            *(
                select_keys(fact, fact.day_key(), total_sdr=sdr_amount_column(fact))
                for fact in FACTS
            ),
        ]
    )
    counts = count_keys(
        rows, "key", by=["table_name", "date_key"], summing=["total_sdr"]
    )
    return counts.withColumnRenamed("rows", "stored_rows").withColumn(
        "total_sdr", F.col("total_sdr").cast(MONEY_TYPE)
    )
