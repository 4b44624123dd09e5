"""Roll back bad incremental runs without a full reload, which would lose the warehouse's history.

Keys increase monotonically, and every refresh checkpoints each table's prior state. The rows added
by a run can therefore be identified from the stored tables alone, even after compaction.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import (
    ONE_DAY,
    OPEN_END,
    date_from_key,
    date_key,
    key_from_date,
)
from starload.functions.numbers import total
from starload.operators.constraints import ConstraintError
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.archive_loads import replay_nightly_runs
from starload.plans.dimensions import HISTORIES
from starload.plans.incremental import refresh
from starload.plans.loading import write_checked
from starload.plans.model import FACTS, has_unknown_key, sdr_amount_column
from starload.plans.notes import TableProperty
from starload.plans.runs import LoadError, StepReport, run_phases
from starload.plans.upkeep import find_integrity_violations
from starload.sources.operational import Source, Sources
from starload.sources.schemas import ARCHIVES, REGISTERED_AT
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse


def roll_back(warehouse: Warehouse, bad_date: date) -> list[date]:
    """Roll back every refresh on or after ``bad_date`` and return their run dates.

    Deletes their versions, facts and rejected rows, reopens the versions they closed, and resets
    high watermarks and next keys. The initial load is kept. All tables are committed atomically,
    and only if the key integrity checks pass. Rolling back past a job that modified earlier data,
    such as a backfill of older dates or a spliced extract, raises an error.
    """
    tables = [*HISTORIES, *FACTS]
    checkpoints = {
        table: warehouse.progress(TableProperty.BEFORE_RUNS.on(table)) or {}
        for table in tables
    }
    run_dates = sorted(
        {day for table_checkpoints in checkpoints.values() for day in table_checkpoints}
    )
    if not (rollback_dates := [day for day in run_dates if day >= str(bad_date)]):
        return []
    for table in tables:
        if rollback_dates[0] not in checkpoints[table] or warehouse.progress(
            TableProperty.STREAM.on(table)
        ):
            raise LoadError(
                f"other jobs have changed {table.name} since the run of {rollback_dates[0]}"
            )

    def roll_back_table(txn: Warehouse, table: Table) -> StepReport:
        retained_checkpoints = {
            day: state
            for day, state in checkpoints[table].items()
            if day < rollback_dates[0]
        }
        last_run = max(
            retained_checkpoints,
            default=txn.progress(TableProperty.LOADED_ON.on(table)),
        )
        previous_day = date.fromisoformat(rollback_dates[0]) - ONE_DAY
        rollback_fn = _roll_back_versions if table in HISTORIES else _roll_back_facts
        checkpoint = checkpoints[table][rollback_dates[0]]
        rows_before = txn.contents(table).rows
        rollback_fn(
            txn,
            table,
            checkpoint["last_key"],
            date.fromisoformat(last_run) if last_run else previous_day,
        )
        if (rows_after := txn.contents(table).rows) != checkpoint["rows"]:
            raise LoadError(
                f"older rows of {table.name} were reworked after {rollback_dates[0]}"
            )
        properties = {
            TableProperty.BEFORE_RUNS: retained_checkpoints,
            TableProperty.LAST_CHANGE: checkpoint["changed"],
        }
        properties[TableProperty.LAST_REJECTS] = None
        txn.publish({}, {prop.on(table): value for prop, value in properties.items()})
        return StepReport(
            table.name, rows_added=rows_after - rows_before, stored_rows=rows_after
        )

    with warehouse.all_or_nothing() as txn:
        steps = {table: partial(roll_back_table, txn, table) for table in tables}
        run_phases(txn, "roll_back", [steps], bad_date)
        if violation := find_integrity_violations(txn).first():
            raise ConstraintError(
                f"undoing would leave unsound keys in {violation[0]}.{violation[1]}"
            )
    return [*map(date.fromisoformat, rollback_dates)]


def _roll_back_versions(
    warehouse: Warehouse, table: Table, last_key: int, last_run: date
) -> None:
    """Delete the versions above ``last_key`` and reopen the versions they superseded.

    A version loaded with its own end date stays closed, even if that is the day before a run.
    """
    history, key = HISTORIES[table], F.col(table.key)
    changes = {table.rejects: warehouse.through(table.rejects, key_from_date(last_run))}
    if warehouse.contents(table).last_key > last_key:
        retained_df = warehouse.read(table, for_upkeep=True).filter(key <= last_key)
        is_latest = key == F.max(key).over(Window.partitionBy(history.natural_key))
        reopened_end = F.when(is_latest & F.col("is_replaced"), F.lit(OPEN_END))
        end_date = F.coalesce(
            reopened_end.cast(table.columns[history.end]), history.end
        )
        write_result = write_checked(
            warehouse, table, retained_df.withColumn(history.end, end_date), history
        )
        changes[table] = replace(write_result.contents, last_key=last_key)
    warehouse.publish(changes)


def _roll_back_facts(
    warehouse: Warehouse, table: Table, last_key: int, last_run: date
) -> None:
    """Delete the facts above ``last_key`` and the rejected rows that arrived after ``last_run``.

    Runs append whole days past the high watermark, so no retained fact file is rewritten.
    """
    contents = warehouse.contents(table)
    added_df = warehouse.read(table).filter(F.col(table.key) > last_key)
    ((min_date_key,),) = added_df.agg(F.min(table.dated_by)).collect()
    if min_date_key and min_date_key > 0:
        watermark = key_from_date(date_from_key(min_date_key) - ONE_DAY)
        contents = replace(
            warehouse.through(table, watermark), last_key=last_key, last_day=watermark
        )
    arrival_date = F.get_json_object("record", f"$.{REGISTERED_AT}").cast("date")
    retained_rejects = warehouse.read(table.rejects).filter(
        arrival_date <= F.lit(last_run)
    )
    reject_contents = warehouse.write(table.rejects, retained_rejects).contents
    warehouse.publish({table: contents, table.rejects: reject_contents})


def control_totals_by_day(warehouse: Warehouse) -> DataFrame:
    """Return control totals for facts by date and for dimension versions by start date."""

    def aggregate_by_day(table: Table) -> DataFrame:
        if history := HISTORIES.get(table):
            day = date_key(history.start)
            aggregates = {"open_versions": F.count_if(history.is_open())}
        else:
            day = table.day_key()
            aggregates = {"unknown_key_rows": F.count_if(has_unknown_key(table))}
            aggregates["total_sdr"] = total(sdr_amount_column(table))
        group_keys = alias_columns(
            table_name=F.lit(table.name), date_key=day.cast("int")
        )
        return (
            warehouse.read(table)
            .groupBy(*group_keys)
            .agg(*alias_columns(stored_rows=F.count("*"), **aggregates))
        )

    return union_by_name(map(aggregate_by_day, (*HISTORIES, *FACTS)))


def roll_back_bad_run(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    bad_date: date = date(2024, 3, 10),
) -> DataFrame:
    """Replay all nightly runs, roll back those from ``bad_date`` on, and rerun those after it.

    Returns the control totals of the stored tables after each of the three stages.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    list(replay_nightly_runs(sources, warehouse, sources.extract_days(*ARCHIVES)))
    totals_by_stage = {"loaded": control_totals_by_day(warehouse)}
    rollback_dates = roll_back(warehouse, bad_date)
    totals_by_stage["undone"] = control_totals_by_day(warehouse)
    for day in (day for day in rollback_dates if day > bad_date):
        refresh(sources.as_of(day), warehouse, day)
    totals_by_stage["resumed"] = control_totals_by_day(warehouse)
    return union_by_name(
        df.select(F.lit(stage).alias("moment"), "*")
        for stage, df in totals_by_stage.items()
    )
