"""Record-level reconciliation of stored usage against its sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import Calendar
from starload.functions.numbers import MONEY_TYPE
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.facts import screen_usage
from starload.plans.model import CALENDAR, FACT_ROAMING, USAGE_MEASURES
from starload.plans.screening import accepted
from starload.sources.operational import Sources


def reconcile_usage(
    sources: Sources, facts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return usage that is missing or duplicated in a fact table, or no rows if it reconciles.

    Records have no id, so they are compared by date and measures. Each output row has the source
    and stored record counts, and the table's excess charges (negative if records are missing).
    """
    key_cols = ["sk_fecha", *USAGE_MEASURES]
    is_stored = F.col("is_stored")
    typed_cols = (
        F.col(name).cast(FACT_ROAMING.schema[name].dataType) for name in key_cols
    )
    expected = accepted(screen_usage(sources.usage(), calendar)).select(*typed_cols)
    combined = union_by_name(
        [expected, facts.select(*key_cols, F.lit(True).alias("is_stored"))]
    )
    counts = alias_columns(
        source_rows=F.count_if(is_stored.isNull()), stored_rows=F.count(is_stored)
    )
    surplus = F.col("monto_sdr") * (F.col("stored_rows") - F.col("source_rows"))
    mismatches = (
        combined.groupBy(key_cols).agg(*counts).filter("source_rows <> stored_rows")
    )
    return mismatches.withColumn("surplus_sdr", surplus.cast(MONEY_TYPE))
