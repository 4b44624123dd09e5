"""Revenue reports by calendar period, country, service, operator and tariff."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import explode_date_range, month_key
from starload.functions.numbers import (
    MONEY_TYPE,
    QUANTITY_TYPE,
    zero_if_null,
    safe_divide,
    total,
)
from starload.functions.text import fill_null
from starload.operators.history import VERSION
from starload.operators.ordered import with_global_running_sums
from starload.operators.relational import alias_columns, top_per_key
from starload.plans.dimensions import OPERATOR
from starload.plans.model import UNKNOWN_CODE
from starload.plans.star import Star, StarSource, month_of
from starload.plans.usage import dated_usage
from starload.sources.operational import Source, Sources

ALL = "all"

_MEASURE_TOTALS = {
    "volumen_kb": QUANTITY_TYPE,
    "duracion_min": QUANTITY_TYPE,
    "monto_sdr": MONEY_TYPE,
    "monto_local_usd": MONEY_TYPE,
    "cantidad_eventos": "long",
}


def _aggregate_by_operator_month_and_type(star: Star, facts_df: DataFrame) -> DataFrame:
    sums = {name: F.sum(name) for name in _MEASURE_TOTALS}
    return (
        star.with_tariff(facts_df, "tipo_trafico")
        .groupBy("sk_operador", month_of("fecha"), "tipo_trafico")
        .agg(*alias_columns(records=F.count("*"), **sums))
    )


def monthly_usage_by_country_service(
    spark: SparkSession, source: StarSource
) -> DataFrame:
    """Aggregate usage and charges by month, operator country and traffic type (the main report)."""
    star = Star.open(spark, source)
    totals_df = _aggregate_by_operator_month_and_type(star, star.usage())
    sums = {name: total(name, data_type) for name, data_type in _MEASURE_TOTALS.items()}
    return (
        star.with_operator(totals_df, "nk_id_operador", "nk_id_pais", "nombre_pais")
        .groupBy("anio_mes", "nk_id_pais", "nombre_pais", "tipo_trafico")
        .agg(
            *alias_columns(
                records=F.sum("records"),
                operators=F.count_distinct("nk_id_operador"),
                **sums,
            )
        )
    )


def _period_labels(year_month: Column) -> Column:
    """Return the month, quarter, year and ``ALL`` labels of a yyyyMM key, or null if it is null."""
    year = F.floor(year_month / 100).cast("string")
    month = year_month % 100
    month_label = F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
    quarter_label = F.concat(year, F.lit("-Q"), F.ceil(month / 3))
    return F.when(
        year_month.isNotNull(), F.array(month_label, quarter_label, year, F.lit(ALL))
    )


def revenue_subtotals(spark: SparkSession, source: StarSource) -> DataFrame:
    """Roll up revenue by month, quarter, year and all time, cubed by country and traffic type.

    An operator is counted only in its first active month of each period. Tracking the previous
    active month turns the distinct count into a sum, so periods can be exploded after the data has
    been aggregated to a small size.
    """
    star = Star.open(spark, source)
    totals_df = _aggregate_by_operator_month_and_type(
        star, star.usage().filter(F.col("fecha").isNotNull())
    )
    cube_cols = ["nk_id_pais", "tipo_trafico"]
    month_window = Window.partitionBy("nk_id_operador", *cube_cols).orderBy("anio_mes")
    record_count = F.sum("records").alias("records")
    amount_sums = alias_columns(
        monto_sdr=total("monto_sdr"), monto_local_usd=total("monto_local_usd")
    )
    already_counted = F.array_contains(
        _period_labels(F.col("previous")), F.col("period")
    )
    distinct_operators = F.sum(F.when(already_counted, 0).otherwise(F.col("operators")))
    return (
        star.with_operator(totals_df, "nk_id_operador", "nk_id_pais")
        .groupBy("nk_id_operador", *cube_cols, "anio_mes")
        .agg(record_count, *amount_sums)
        .withColumn("nk_id_pais", F.explode(F.array("nk_id_pais", F.lit(ALL))))
        .withColumn("tipo_trafico", F.explode(F.array("tipo_trafico", F.lit(ALL))))
        .withColumn("previous", F.lag("anio_mes").over(month_window))
        .groupBy(*cube_cols, "anio_mes", "previous")
        .agg(record_count, F.count("*").alias("operators"), *amount_sums)
        .withColumn("period", F.explode(_period_labels(F.col("anio_mes"))))
        .groupBy("period", *cube_cols)
        .agg(record_count, distinct_operators.alias("operators"), *amount_sums)
    )


def top_operators_by_country(
    spark: SparkSession, source: StarSource, top_n: int = 3
) -> DataFrame:
    """Return the top operators by revenue per country and month, with their revenue share."""
    star = Star.open(spark, source)
    revenue = total("monto_local_usd").alias("monto_local_usd")
    facts_df = star.usage().filter(F.col("fecha").isNotNull())
    monthly_df = facts_df.groupBy("sk_operador", month_of("fecha")).agg(revenue)
    group_cols = ["anio_mes", "nk_id_pais"]
    operator_totals_df = (
        star.with_operator(
            monthly_df, "nk_id_operador", "nombre_operador", "nk_id_pais"
        )
        .filter(F.col("nk_id_operador") != UNKNOWN_CODE)
        .groupBy(*group_cols, "nk_id_operador")
        .agg(F.max("nombre_operador").alias("nombre_operador"), revenue)
    )
    country_totals_df = operator_totals_df.groupBy(*group_cols).agg(
        F.sum("monto_local_usd").alias("country_usd")
    )
    rank_order = [F.desc("monto_local_usd"), "nk_id_operador"]
    return (
        top_per_key(operator_totals_df, group_cols, rank_order, top_n, "place")
        .join(country_totals_df, group_cols)
        .select(
            *group_cols,
            "place",
            "nk_id_operador",
            "nombre_operador",
            "monto_local_usd",
            safe_divide("monto_local_usd", "country_usd").alias("country_share"),
        )
    )


def operator_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly USD revenue, month-over-month growth and year-to-date total per operator."""
    monthly_df = (
        dated_usage(spark, source)
        .groupBy("id_operador", F.trunc("fecha", "month").alias("month"))
        .agg(total("monto_local_usd").alias("revenue_usd"))
    )
    month_window = Window.partitionBy("id_operador").orderBy("month")
    ytd_window = Window.partitionBy("id_operador", F.year("month")).orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(month_window), 1) == F.col(
        "month"
    )
    revenue = F.col("revenue_usd")
    previous_revenue = F.col("previous_usd")
    return monthly_df.withColumn(
        "previous_usd",
        zero_if_null(F.when(is_consecutive, F.lag(revenue).over(month_window))),
    ).select(
        "id_operador",
        month_key("month").alias("anio_mes"),
        revenue,
        previous_revenue,
        *alias_columns(
            growth=safe_divide(revenue - previous_revenue, F.abs(previous_revenue)),
            year_to_date_usd=F.sum(revenue).over(ytd_window),
        ),
    )


def country_daily_trend(spark: SparkSession, source: StarSource) -> DataFrame:
    """Build a gap-filled daily series per country with rolling 7-day revenue and mean traffic."""
    star = Star.open(spark, source)
    operator_daily_df = (
        star.usage()
        .filter(F.col("fecha").isNotNull())
        .groupBy("sk_operador", F.col("fecha").alias("active_day"))
        .agg(*alias_columns(records=F.count("*"), usd=F.sum("monto_local_usd")))
    )
    next_active_day = F.lead("active_day").over(
        Window.partitionBy("nk_id_pais").orderBy("active_day")
    )
    country_daily_df = (
        star.with_operator(operator_daily_df, "nk_id_pais")
        .groupBy("nk_id_pais", "active_day")
        .agg(*alias_columns(records=F.sum("records"), revenue_usd=total("usd")))
        .withColumn("quiet_until", F.coalesce(next_active_day - 1, "active_day"))
    )
    is_active = F.col("fecha") == F.col("active_day")
    metrics = {
        name: zero_if_null(F.when(is_active, F.col(name)))
        for name in ("records", "revenue_usd")
    }
    week_window = Window.partitionBy("nk_id_pais").orderBy("fecha").rowsBetween(-6, 0)
    return (
        country_daily_df.withColumn(
            "fecha", explode_date_range("active_day", "quiet_until")
        )
        .select("nk_id_pais", "fecha", *alias_columns(**metrics))
        .withColumns(
            {
                "week_usd": F.sum("revenue_usd").over(week_window),
                "week_mean_records": F.avg("records").over(week_window),
            }
        )
    )


def tariff_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all applied tariffs by revenue and add their cumulative share of the total."""
    tariff_totals_df = (
        Sources.open(spark, source)
        .usage()
        .filter(F.col("id_tarifa_aplicada").isNotNull())
        .groupBy(F.col("id_tarifa_aplicada").alias("id_tarifa"))
        .agg(*alias_columns(records=F.count("*"), revenue_sdr=total("monto_sdr")))
    )
    ranked_df, grand_totals = with_global_running_sums(
        tariff_totals_df,
        [F.desc("revenue_sdr"), "id_tarifa"],
        {"place": F.lit(1), "running_sdr": "revenue_sdr"},
    )
    return ranked_df.withColumn(
        "running_share", safe_divide("running_sdr", F.lit(grand_totals["running_sdr"]))
    )


def usage_by_status_then_and_now(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly charges by the operator's status on the usage date and current status."""
    daily_df = (
        dated_usage(spark, source, missing_operator=None)
        .groupBy("id_operador", "fecha")
        .agg(*alias_columns(records=F.count("*"), monto_sdr=F.sum("monto_sdr")))
    )
    latest_version_window = Window.partitionBy("nk_id_operador").orderBy(
        F.desc(VERSION)
    )
    versions_df = OPERATOR.versions(Sources.open(spark, source)).withColumn(
        "status_now", F.first("status").over(latest_version_window)
    )
    # Usage that predates the first version still joins to it, but only to get the current status.
    version_started = F.col("fecha") >= F.col(OPERATOR.history.start)
    join_condition = (
        (F.col("id_operador") == F.col("nk_id_operador"))
        & (version_started | (F.col(VERSION) == 1))
        & (F.col("fecha") <= F.col(OPERATOR.history.end))
    )
    return (
        daily_df.join(versions_df, join_condition, "left")
        .groupBy(
            *alias_columns(
                anio_mes=month_key("fecha"),
                status_then=fill_null(
                    F.when(version_started, F.col("status")), UNKNOWN_CODE
                ),
                status_now=fill_null("status_now", UNKNOWN_CODE),
            )
        )
        .agg(
            *alias_columns(
                records=F.sum("records"),
                operators=F.count_distinct("id_operador"),
                monto_sdr=total("monto_sdr"),
            )
        )
    )
