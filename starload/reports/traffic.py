"""Reports on the volume and timing of network traffic from partner operators' subscribers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import (
    date_of,
    explode_date_range,
    start_of_day,
    month_key,
)
from starload.functions.numbers import QUANTITY_TYPE, zero_if_null, safe_divide, total
from starload.operators.ordered import running_in_time
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.calendar import calendar_attributes, calendar_days
from starload.plans.dimensions import OPERATOR
from starload.plans.star import Star, StarSource
from starload.plans.usage import dated_usage
from starload.scratch import materialize
from starload.sources.operational import USAGE_TIME, Source, Sources


def count_daily_records(spark: SparkSession, source: Source) -> DataFrame:
    """Count ``records`` per operator and day. The date range bounds the rows per operator."""
    usage_df = dated_usage(spark, source)
    return usage_df.groupBy("id_operador", "fecha").agg(F.count("*").alias("records"))


def operator_service_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot data, voice and event usage to one row per operator, including those with no usage."""

    def sum_for_service(service: str, col_name: str) -> Column:
        return F.sum(F.when(F.col("service") == service, F.col(col_name)))

    traffic_df = (
        dated_usage(spark, source)
        .groupBy("id_operador")
        .agg(
            *alias_columns(
                data_kb=sum_for_service("GPRS", "quantity"),
                voice_min=sum_for_service("PORTAL", "quantity"),
                event_count=F.count_if(F.col("service") == "CAMEL"),
                data_sdr=sum_for_service("GPRS", "monto_sdr"),
                voice_sdr=sum_for_service("PORTAL", "monto_sdr"),
                event_sdr=sum_for_service("CAMEL", "monto_sdr"),
                last_day=F.max("fecha"),
            )
        )
    )
    unknown_defaults = OPERATOR.table.unknown("nk_id_operador", "status")
    known_operators_df = OPERATOR.members(Sources.open(spark, source))
    operators_df = union_by_name(
        [known_operators_df, OPERATOR.table.unknown_row(spark)]
    )
    return (
        operators_df.join(
            traffic_df, F.col("nk_id_operador") == F.col("id_operador"), "full"
        )
        .fillna(unknown_defaults)
        .groupBy(*unknown_defaults)
        .agg(
            *alias_columns(
                data_kb=total("data_kb", QUANTITY_TYPE),
                voice_min=total("voice_min", QUANTITY_TYPE),
                event_count=total("event_count", "long"),
                data_sdr=total("data_sdr"),
                voice_sdr=total("voice_sdr"),
                event_sdr=total("event_sdr"),
                last_day=F.max("last_day"),
            )
        )
    )


def usage_calendar(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each calendar day from the first usage date to the last, with its traffic totals."""
    facts_df = Star.open(spark, source).usage()
    metrics = alias_columns(records=F.count("*"), monto_sdr=total("monto_sdr"))
    daily_df = materialize(facts_df.groupBy("fecha").agg(*metrics))
    calendar_df = calendar_days(spark)
    min_date, max_date = (
        daily_df.agg(agg_func("fecha")).scalar() for agg_func in (F.min, F.max)
    )
    return (
        calendar_df.filter(F.col("fecha").between(min_date, max_date))
        .join(daily_df, "fecha", "left")
        .select(
            *calendar_df.columns,
            *alias_columns(
                records=zero_if_null("records"), monto_sdr=zero_if_null("monto_sdr")
            ),
        )
    )


def usage_by_kind_of_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average daily traffic by service and day of week, grouping month ends separately."""
    daily_df = (
        dated_usage(spark, source)
        .groupBy("service", "fecha")
        .agg(
            *alias_columns(
                records=F.count("*"),
                quantity=F.sum("quantity"),
                usd=F.sum("monto_local_usd"),
            )
        )
    )
    calendar_cols = calendar_attributes(F.col("fecha"))
    day_type_cols = {
        name: calendar_cols[name]
        for name in ("dia_semana", "es_fin_mes", "es_fin_semana")
    }
    day_count = F.count("*")
    return daily_df.groupBy("service", *alias_columns(**day_type_cols)).agg(
        *alias_columns(
            active_days=day_count,
            records=F.sum("records"),
            records_per_day=safe_divide(F.sum("records"), day_count),
            quantity_per_day=safe_divide(total("quantity"), day_count),
            usd_per_day=safe_divide(total("usd"), day_count),
        )
    )


def _explode_interval_events(increment_at: Column, decrement_at: Column) -> Column:
    """Generate two ``(at, change)`` rows: +1 at ``increment_at`` and -1 at ``decrement_at``."""
    return F.stack(F.lit(2), increment_at, F.lit(1), decrement_at, F.lit(-1)).alias(
        "at", "change"
    )


def _aggregate_peaks(
    events_df: DataFrame,
    partition_cols: list[str],
    group_cols: list,
    descending: bool = False,
) -> DataFrame:
    """Aggregate +1 events per group: their ``count``, the peak ``level`` and its earliest time."""
    levels_df = running_in_time(
        events_df,
        partition_cols,
        "at",
        {"level": (F.sum, "change")},
        descending=descending,
    )
    peak = F.min(F.struct((-F.col("level")).alias("depth"), "at"))
    metrics = alias_columns(count=F.count("*"), level=-peak["depth"], at=peak["at"])
    return levels_df.filter("change > 0").groupBy(*group_cols).agg(*metrics)


def operator_busy_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Find each operator's busiest 60-minute sliding window per month, starting at any record.

    In descending time order, a record enters the window at its own timestamp and leaves it an hour
    earlier. Each window's record count is therefore a running sum, which avoids a self-join.
    """
    usage_time = F.col(USAGE_TIME)
    events_df = dated_usage(spark, source).select(
        "id_operador",
        _explode_interval_events(usage_time, usage_time - F.expr("INTERVAL 1 HOUR")),
    )
    month = month_key("at").alias("anio_mes")
    return _aggregate_peaks(
        events_df, ["id_operador"], ["id_operador", month], descending=True
    ).select(
        "id_operador",
        "anio_mes",
        *alias_columns(starts_at="at", busy_records="level", month_records="count"),
    )


def peak_concurrent_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the peak number of concurrent calls per operator and day.

    A call that crosses midnight restarts on each later day, so days are processed independently.
    """
    start = F.col(USAGE_TIME)
    end = F.col("end")
    group_cols = ["id_operador", "fecha"]
    events_df = (
        dated_usage(spark, source)
        .filter("service = 'PORTAL' AND quantity > 0")
        .withColumn("end", start + F.make_dt_interval(secs=F.col("quantity") * 60))
        .withColumn(
            "fecha",
            explode_date_range(
                "fecha", date_of(end - F.expr("INTERVAL 1 MICROSECOND"))
            ),
        )
        .select(
            *group_cols,
            _explode_interval_events(F.greatest(start, start_of_day("fecha")), end),
        )
    )
    metrics = alias_columns(calls="count", peak_calls="level", peak_at="at")
    return _aggregate_peaks(events_df, group_cols, group_cols).select(
        *group_cols, *metrics
    )


def operator_silent_periods(
    spark: SparkSession, source: Source, min_days: int = 3
) -> DataFrame:
    """Find gaps between an operator's active days, which suggest outages or missing feeds."""
    day_window = Window.partitionBy("id_operador").orderBy(F.unix_date("fecha"))
    next_active_day = F.lead("fecha").over(day_window)
    gaps_df = count_daily_records(spark, source).select(
        "id_operador",
        *alias_columns(
            first_day=F.col("fecha") + 1,
            last_day=next_active_day - 1,
            silent_days=F.datediff(next_active_day, "fecha") - 1,
            records_week_before=F.sum("records").over(day_window.rangeBetween(-6, 0)),
        ),
    )
    return gaps_df.filter(F.col("silent_days") >= min_days)


def operator_traffic_spikes(
    spark: SparkSession, source: Source, min_score: float = 6, min_days: int = 14
) -> DataFrame:
    """Find days more than ``min_score`` median absolute deviations above the operator's median."""

    def lower_median(values: Column) -> Column:
        return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))

    daily_counts = F.col("days.records")
    median = F.col("median_records")
    median_abs_deviation = lower_median(
        F.transform(daily_counts, lambda count: F.abs(count - median))
    )
    return (
        count_daily_records(spark, source)
        .groupBy("id_operador")
        .agg(F.collect_list(F.struct("fecha", "records")).alias("days"))
        .filter(F.size("days") >= min_days)
        .withColumn("median_records", lower_median(daily_counts))
        .withColumn("spread", F.greatest(median_abs_deviation, F.lit(1)))
        .select("id_operador", F.inline("days"), median, "spread")
        .withColumn("score", safe_divide(F.col("records") - median, "spread"))
        .filter(F.col("score") > min_score)
    )
