"""Extend a loaded warehouse's calendar and reprocess the facts rejected as out of range."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.dates import Calendar
from starload.functions.numbers import total
from starload.operators.relational import literal_table, alias_columns, union_by_name
from starload.plans.calendar import calendar_days, record_calendar, get_stored_calendar
from starload.plans.facts import INCREMENTAL_FACTS, FactRules, get_replay_rules
from starload.plans.full_load import full_load
from starload.plans.loading import Portion, add_facts, get_high_watermark, write_checked
from starload.plans.model import (
    DIM_TIEMPO,
    FACT_ENVIO_TAP,
    FACT_ROAMING,
    FACTS,
    sdr_amount_column,
)
from starload.plans.notes import TableProperty
from starload.plans.runs import LoadError, Run, StepReport, run_phases
from starload.plans.screening import source_rows
from starload.scratch import materialize, temp_folder
from starload.sources.operational import Source, Sources
from starload.sources.tables import Table, get_reject_months
from starload.sources.warehouse import Contents, Target, Warehouse

log = logging.getLogger(__name__)

_OFF_CALENDAR_FILTER = "reason = 'off_calendar'"


def widen_calendar(warehouse: Warehouse, first_day: date, last_day: date) -> Run:
    """Extend the calendar to cover at least the given range, and recover rejects now within it.

    Only missing days are added. Rows rejected for out-of-range dates are revalidated from the
    reject table using the rules of their table's initial load, so no source is read. Valid rows
    become facts with new ids; the rest stay in the reject table without being duplicated. Existing
    members and facts are unchanged, and the operation is atomic and idempotent.

    Later loads validate dates against the extended calendar. Like any future-dated fact, a
    recovered one advances the high watermark, which logs a warning. Days below the new watermark
    must then be loaded by :func:`~starload.plans.changed_days.reload_changed_days` or a backfill.
    """
    if not warehouse.contents(DIM_TIEMPO).rows:
        raise LoadError(f"{warehouse.root.path} has not had its initial load")
    requested = Calendar(first_day, last_day)
    stored = get_stored_calendar(warehouse)
    calendar = Calendar(
        min(requested.first, stored.first), max(requested.last, stored.last)
    )
    with warehouse.all_or_nothing() as draft:
        calendar_steps = {DIM_TIEMPO: partial(_add_missing_days, draft, calendar)}
        fact_steps = {
            rules.table: partial(_reprocess_rejects, draft, rules)
            for rules in INCREMENTAL_FACTS
        }
        return run_phases(draft, "widen_calendar", [calendar_steps, fact_steps])


def _add_missing_days(warehouse: Warehouse, calendar: Calendar) -> StepReport:
    table = DIM_TIEMPO
    stored = warehouse.contents(DIM_TIEMPO)
    days_df = calendar_days(warehouse.spark, calendar)
    missing_df = days_df.join(
        warehouse.read(table).select(table.key), table.key, "left_anti"
    )
    if stored.rows <= calendar.days:
        warehouse.publish(
            {table: stored + write_checked(warehouse, table, missing_df).contents}
        )
    record_calendar(warehouse, calendar)
    row_count = warehouse.contents(table).rows
    return StepReport(
        table.name, rows_added=row_count - stored.rows, stored_rows=row_count
    )


@dataclass(frozen=True)
class _EmptyOrigin:
    """A stub origin that returns empty tables, used to derive the schema of a load's extract."""

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return literal_table(spark, [], schema)


def _reprocess_rejects(warehouse: Warehouse, rules: FactRules) -> StepReport:
    table, spark = rules.table, warehouse.spark
    if first_load := warehouse.progress(TableProperty.FIRST_LOAD.on(table)):
        rules = get_replay_rules(table, first_load["rules"])
    fact_contents = warehouse.contents(table)
    reject_contents = warehouse.contents(table.rejects)
    parts = reject_contents.parts_of(get_reject_months(get_stored_calendar(warehouse)))
    candidates_df = warehouse.read(table.rejects, Contents(tuple(parts)))
    source_schema = rules.extract(Sources(spark, _EmptyOrigin())).schema
    with temp_folder(spark) as folder:
        parsed_df = materialize(
            source_rows(candidates_df.filter(_OFF_CALENDAR_FILTER), source_schema),
            folder,
        )
        batch = Portion.of(warehouse, rules, parsed_df)
        if not (recovered_count := batch.task_sizes.total()):
            return StepReport(table.name, stored_rows=fact_contents.rows)
        other_rejects = warehouse.write(
            table.rejects, candidates_df.filter(f"NOT {_OFF_CALENDAR_FILTER}")
        ).contents
        retained_rejects = (
            reject_contents.without(
                parts, recovered_count + batch.rejected + other_rejects.rows
            )
            + other_rejects
        )
        watermark = get_high_watermark(warehouse, table)
        report = add_facts(warehouse, [batch], fact_contents, retained_rejects)
    if report.mark > watermark:
        log.warning(
            "%s: the mark rises from %d to %d", table.name, watermark, report.mark
        )
    report.mark = max(report.mark, watermark)
    return report


def extend_calendar(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    first_day: date = date(2019, 1, 1),
    last_day: date = date(2036, 12, 31),
) -> DataFrame:
    """Extend the calendar and return its days with fact counts and recovered-fact totals.

    Runs the initial load first if the target has not had one.
    """
    warehouse = Warehouse.open(spark, target)
    if not warehouse.contents(DIM_TIEMPO).rows:
        full_load(Sources.open(spark, source), warehouse)
    last_keys = {table: warehouse.contents(table).last_key for table in FACTS}
    widen_calendar(warehouse, first_day, last_day)

    def read_fact_metrics(table: Table) -> DataFrame:
        recovered_sdr = F.when(
            F.col(table.key) > last_keys[table], F.col(sdr_amount_column(table))
        )
        columns = {
            "sk_fecha": table.dated_by,
            table.name: F.lit(1),
            "recovered": recovered_sdr,
        }
        return warehouse.read(table).select(*alias_columns(**columns))

    aggregations = alias_columns(
        usage_facts=F.count(FACT_ROAMING.name),
        tap_facts=F.count(FACT_ENVIO_TAP.name),
        recovered_facts=F.count("recovered"),
        recovered_sdr=total("recovered"),
    )
    daily_df = (
        union_by_name(map(read_fact_metrics, FACTS))
        .groupBy("sk_fecha")
        .agg(*aggregations)
    )
    return warehouse.read(DIM_TIEMPO).join(daily_df, "sk_fecha", "left").fillna(0)
