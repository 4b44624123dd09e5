"""Ingest overlapping usage deliveries without a watermark or record ids."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import date_key
from starload.operators.membership import replicate_rows, find_surplus_rows
from starload.plans.compaction import compact_if_needed
from starload.plans.model import UNKNOWN_KEY
from starload.plans.runs import StepReport, run_phases
from starload.plans.usage import STAGED_USAGE, to_staging_schema
from starload.scratch import materialize_with_metrics, temp_folder
from starload.sources.operational import USAGE_TIME
from starload.sources.schemas import DATE
from starload.sources.warehouse import Warehouse

LANDED_USAGE = replace(
    STAGED_USAGE,
    name="landed_usage",
    dated_by=USAGE_TIME,
    monthly=True,
    carried={"delivered_on": DATE},
)


def ingest_delivery(
    warehouse: Warehouse, usage_df: DataFrame, delivered_on: date
) -> StepReport:
    """Stage a delivery of usage records and append the rows not already stored.

    Rows are compared null-safely on all staged columns, with ``EXCEPT ALL`` semantics: a row that
    is delivered three times and stored once is appended twice. Legitimate duplicates are preserved
    as long as each delivery contains all copies of its records to date, and redelivery is a no-op.

    Only the delivery's months are scanned, and stored rows are prefiltered at the scan to probable
    matches. New rows are published atomically; if there are none, nothing is written.
    """
    step = partial(
        _append_new_rows, warehouse, to_staging_schema(usage_df), delivered_on
    )
    (report,) = run_phases(
        warehouse, "land", [{LANDED_USAGE: step}], delivered_on
    ).steps
    compact_if_needed(warehouse, LANDED_USAGE)
    return report


def read_delivered_usage(warehouse: Warehouse) -> DataFrame:
    """Return the stored rows added by deliveries, with ``delivered_on`` as the first column."""
    df = warehouse.read(LANDED_USAGE, for_upkeep=True).dropna(subset="delivered_on")
    return df.select("delivered_on", *LANDED_USAGE.columns)


def _append_new_rows(
    warehouse: Warehouse, delivery_df: DataFrame, delivered_on: date
) -> StepReport:
    table = LANDED_USAGE
    day_key = date_key(USAGE_TIME, UNKNOWN_KEY)
    count_before = warehouse.contents(table).rows
    with temp_folder(warehouse.spark) as folder:
        aggregations = {"rows": F.count("*"), "days": F.collect_set(day_key)}
        delivery_df, metrics = materialize_with_metrics(
            delivery_df, folder, **aggregations
        )
        stored_df = warehouse.read(
            table, shards={key // 100 for key in metrics["days"]}
        )
        surplus_df = find_surplus_rows(
            delivery_df,
            stored_df.filter(day_key.isin(metrics["days"])),
            metrics["rows"],
        )
        surplus_df, surplus_metrics = materialize_with_metrics(
            surplus_df, folder, most=F.max("copies")
        )
        if surplus_metrics["most"]:
            new_df = replicate_rows(surplus_df, surplus_metrics["most"])
            warehouse.append(
                table, new_df.withColumn("delivered_on", F.lit(delivered_on))
            )
    count_after = warehouse.contents(table).rows
    return StepReport(
        table.name,
        metrics["rows"],
        rows_added=count_after - count_before,
        stored_rows=count_after,
    )
