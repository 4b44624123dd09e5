"""Usage retention policy: archive old months and keep their totals in a summary table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starload.functions.dates import day_of_key
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.facts import INITIAL_USAGE
from starload.plans.full_load import full_load
from starload.plans.loading import get_high_watermark
from starload.plans.merges import merge_totals
from starload.plans.model import (
    DIM_OPERADOR,
    DIM_TIEMPO,
    FACT_ROAMING,
    UNKNOWN_KEY,
    USAGE_MEASURES,
)
from starload.plans.notes import TableProperty
from starload.plans.runs import StepReport, run_phases
from starload.plans.star import month_of
from starload.sources.operational import Source, Sources
from starload.sources.schemas import INT, LONG
from starload.sources.tables import Table
from starload.sources.warehouse import Contents, Target, Warehouse

_SUM_TYPES = {
    "facts": LONG,
    **{
        name: DecimalType(38, dtype.scale) if isinstance(dtype, DecimalType) else LONG
        for name, dtype in USAGE_MEASURES.items()
    },
}

ARCHIVED_USAGE = replace(FACT_ROAMING, name="fact_roaming_archive")
ARCHIVE_SUMMARY = Table(
    "fact_roaming_summary",
    {"anio_mes": INT, "sk_operador": LONG, "sk_tarifa": LONG, **_SUM_TYPES},
    sharded_by=partial(F.col, "anio_mes"),
)


def archive_usage(warehouse: Warehouse, cutoff_month: int) -> StepReport:
    """Archive the facts before ``cutoff_month`` (yyyyMM) and merge their totals into the summary.

    Ids and values are preserved. Undated facts stay live, and later partitions are not read. The
    archive and summary are written first and committed atomically with the delete, so a failed run
    can be retried. The high watermark and next id never decrease, and reloads do not restore
    archived dates.
    """
    if not (100 < cutoff_month < 10**6 and 1 <= cutoff_month % 100 <= 12):
        raise ValueError(f"{cutoff_month} is not a month in the form yyyyMM")
    with warehouse.all_or_nothing() as txn:
        step = partial(_move_to_archive, txn, cutoff_month)
        (report,) = run_phases(txn, "archive", [{ARCHIVED_USAGE: step}]).steps
    return report


def read_live_and_archived(warehouse: Warehouse) -> DataFrame:
    """Return all usage facts since the last full load, both live and archived."""
    archives = (
        [ARCHIVED_USAGE]
        if warehouse.progress(TableProperty.ARCHIVED.on(FACT_ROAMING))
        else []
    )
    return union_by_name(map(warehouse.read, [FACT_ROAMING, *archives]))


def _move_to_archive(warehouse: Warehouse, cutoff_month: int) -> StepReport:
    live = warehouse.contents(FACT_ROAMING)
    state_key = TableProperty.ARCHIVED.on(FACT_ROAMING)
    if not (previous_state := warehouse.progress(state_key)):
        # A full load restores previously archived facts under new keys, so any old archive is stale.
        warehouse.publish({ARCHIVED_USAGE: Contents(), ARCHIVE_SUMMARY: Contents()})
    archive = warehouse.contents(ARCHIVED_USAGE)
    newly_archived = Contents()
    if expired_months := [
        month for month in live.shards if UNKNOWN_KEY < month < cutoff_month
    ]:
        expired_df = warehouse.read(
            FACT_ROAMING, shards=expired_months, for_upkeep=True
        )
        newly_archived = warehouse.write(ARCHIVED_USAGE, expired_df).contents
        group_keys = [
            name for name in ARCHIVE_SUMMARY.columns if name not in _SUM_TYPES
        ]
        facts = _to_summary_rows(warehouse.read(ARCHIVED_USAGE, newly_archived))
        merge_totals(warehouse, ARCHIVE_SUMMARY, facts, group_keys, _sum_aggregates())
        new_state = {
            "month": max(
                cutoff_month, previous_state["month"] if previous_state else 0
            ),
            "mark": get_high_watermark(warehouse, FACT_ROAMING),
        }
        retained = live.without(live.parts_of(expired_months), newly_archived.rows)
        warehouse.publish(
            {ARCHIVED_USAGE: archive + newly_archived, FACT_ROAMING: retained},
            {state_key: new_state},
        )
    total_rows = archive.rows + newly_archived.rows
    return StepReport(
        ARCHIVED_USAGE.name,
        newly_archived.rows,
        rows_added=newly_archived.rows,
        stored_rows=total_rows,
    )


def _to_summary_rows(facts: DataFrame) -> DataFrame:
    return facts.select("*", month_of(day_of_key("sk_fecha")), F.lit(1).alias("facts"))


def _sum_aggregates() -> dict[str, Column]:
    return {name: F.sum(name).cast(dtype) for name, dtype in _SUM_TYPES.items()}


def summarise_usage_by_tier(warehouse: Warehouse) -> DataFrame:
    """Return totals per month and operator for each storage tier: live, archive and summary."""
    tiers = {
        "live": _to_summary_rows(warehouse.read(FACT_ROAMING)),
        "archive": _to_summary_rows(warehouse.read(ARCHIVED_USAGE)),
        "summary": warehouse.read(ARCHIVE_SUMMARY),
    }
    aggregates = alias_columns(stored_rows=F.count("*"), **_sum_aggregates())
    totals_by_key = union_by_name(
        df.groupBy(F.lit(tier).alias("place"), "anio_mes", "sk_operador").agg(
            *aggregates
        )
        for tier, df in tiers.items()
    )
    return (
        totals_by_key.join(warehouse.read(DIM_OPERADOR), "sk_operador")
        .groupBy("place", "anio_mes", "nk_id_operador")
        .agg(*alias_columns(stored_rows=F.sum("stored_rows"), **_sum_aggregates()))
    )


def archive_old_usage(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff_months: Sequence[int] = (202401, 202402),
) -> DataFrame:
    """Archive usage before each cutoff month and return the totals. An empty target is loaded first."""
    warehouse = Warehouse.open(spark, target)
    if not warehouse.contents(DIM_TIEMPO).rows:
        full_load(Sources.open(spark, source), warehouse, facts=[INITIAL_USAGE])
    for month in cutoff_months:
        archive_usage(warehouse, month)
    return summarise_usage_by_tier(warehouse)
