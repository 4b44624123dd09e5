"""Approximate counts of active operators and tariffs per period, from daily HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starload.operators.relational import alias_columns
from starload.plans.usage import dated_usage
from starload.sources.operational import Source
from starload.sources.schemas import DATE, LONG, TEXT
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse

# 2**14 registers: at most 16 KiB per sketch, and a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

DAILY_ACTIVITY = Table(
    "daily_activity",
    {
        "fecha": DATE,
        "service": TEXT,
        "records": LONG,
        "operators": BinaryType(),
        "tariffs": BinaryType(),
    },
)


def _hll_sketch(column: str) -> Column:
    # Hash the values first: sketches ignore empty strings, which count as ids here.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )


def build_daily_sketches(usage: DataFrame) -> DataFrame:
    """Aggregate dated usage into one row of HyperLogLog sketches per day and service."""
    return usage.groupBy("fecha", "service").agg(
        *alias_columns(
            records=F.count("*"),
            operators=_hll_sketch("id_operador"),
            tariffs=_hll_sketch("id_tarifa_aplicada"),
        )
    )


def estimate_active_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct operators and tariffs by day, month and all time, per service and overall."""
    day = F.col("fecha").cast("string")
    sketch_cols = "operators", "tariffs"
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in sketch_cols
    }
    return (
        sketches.withColumn(
            "period", F.explode(F.array(day, day.substr(1, 7), F.lit("all")))
        )
        .withColumn("service", F.explode(F.array("service", F.lit("all"))))
        .groupBy("period", "service")
        .agg(*alias_columns(records=F.sum("records"), **estimates))
    )


def approx_active_members(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write the daily sketches, then estimate every period from the stored sketches alone."""
    sketches = build_daily_sketches(dated_usage(spark, source, missing_operator=None))
    return estimate_active_members(
        Warehouse.open(spark, target).replace(DAILY_ACTIVITY, sketches)
    )
