"""Data profiling of the large feeds: nulls, cardinality, skew, duplicates and arrival delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from starload.functions.dates import month_key, seconds_between
from starload.functions.numbers import MONEY_TYPE, zero_if_null, total
from starload.functions.text import clean_text, fill_null
from starload.operators.relational import alias_columns, union_by_name
from starload.operators.statistics import heavy_hitters
from starload.plans.model import UNKNOWN_KEY
from starload.plans.usage import with_usage_dates, clean_operator_id
from starload.sources.operational import USAGE_TIME, Source, Sources
from starload.sources.schemas import FEEDS, REGISTERED_AT

DELAY_PERCENTILES = (50, 90, 95, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_DELAY_ACCURACY = 2000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts per column, computed in a single scan.

    Each column's values are counted in a separate grouping set. The column is null in all other
    sets, so its metrics come from the groups in which it is not null.
    """
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns).count()
    row_count = F.expr(f"coalesce(sum(count), 0) div {len(df.columns)}")
    profiles = []
    for field in df.schema:
        value, count = F.col(field.name), F.col("count")
        non_null_count = F.when(value.isNotNull(), count)
        unclean_count = negative_count = F.lit(None).cast("long")
        if isinstance(field.dataType, StringType):
            unclean_count = total(
                F.when(value != clean_text(field.name), count), "long"
            )
        if isinstance(field.dataType, NumericType):
            negative_count = total(F.when(value < 0, count), "long")
        metrics = alias_columns(
            column_name=F.lit(field.name),
            row_count=row_count,
            null_count=row_count - total(non_null_count, "long"),
            distinct_count=F.count(value),
            top_count=zero_if_null(F.max(non_null_count)),
            unclean_count=unclean_count,
            negative_count=negative_count,
        )
        profiles.append(F.struct(*metrics))
    return value_counts.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def profile_fact_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every raw column of the three usage feeds and the transmission log."""
    sources = Sources.open(spark, source)
    return union_by_name(
        profile_columns(sources.table(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in FEEDS
    )


def repeated_usage_records(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate usage records. Loads keep every copy, which overbills by ``excess_sdr``."""
    usage = Sources.open(spark, source).usage()
    metrics = alias_columns(
        copies=F.count("*"),
        first_registered=F.min(REGISTERED_AT),
        last_registered=F.max(REGISTERED_AT),
    )
    return (
        usage.groupBy(*(name for name in usage.columns if name != REGISTERED_AT))
        .agg(*metrics)
        .filter("copies > 1")
        .withColumn(
            "excess_sdr",
            (zero_if_null("monto_sdr") * (F.col("copies") - 1)).cast(MONEY_TYPE),
        )
    )


def approx_arrival_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate arrival delay percentiles per service and month of arrival."""
    delay = F.floor(seconds_between(USAGE_TIME, REGISTERED_AT)).cast("long")
    fractions = [percentile / 100 for percentile in DELAY_PERCENTILES]
    delay_by_percentile = F.map_from_arrays(
        F.lit(list(DELAY_PERCENTILES)),
        F.percentile_approx(delay, fractions, _DELAY_ACCURACY),
    )
    return (
        with_usage_dates(Sources.open(spark, source).usage())
        .groupBy("service", month_key(REGISTERED_AT).alias("anio_mes"))
        .agg(*alias_columns(records=F.count("*"), delays=delay_by_percentile))
        .select("*", F.explode("delays").alias("percentile", "delay_seconds"))
        .select("service", "anio_mes", "percentile", "records", "delay_seconds")
    )


def approx_heavy_operator_tariffs(
    spark: SparkSession, source: Source, one_in: int = 200
) -> DataFrame:
    """Find the operator-tariff pairs that account for at least ``1 / one_in`` of a feed's records."""
    tariff_id = fill_null("id_tarifa_aplicada", UNKNOWN_KEY).alias("id_tarifa")
    pairs = (
        Sources.open(spark, source)
        .usage()
        .select("service", clean_operator_id(), tariff_id)
    )
    frequent_pairs = heavy_hitters(
        pairs, "service", ["id_operador", "id_tarifa"], one_in
    )
    return frequent_pairs.withColumnRenamed("group_records", "service_records")
