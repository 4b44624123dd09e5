"""Audits of the load rules: the records they skip, fail to match or resolve ambiguously."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import date_key, date_of, start_of_day
from starload.functions.numbers import safe_divide, total
from starload.functions.text import clean_text, fill_null
from starload.operators.intervals import coverage_depth, steps_to_intervals
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.dimensions import OPERATOR, RATE, TARIFF
from starload.plans.facts import dollar_rate_in_force, latest_sdr_rate
from starload.plans.loading import EMPTY_WATERMARK
from starload.plans.model import CALENDAR, UNKNOWN_CODE
from starload.plans.usage import with_usage_dates
from starload.scratch import materialize_with_count
from starload.session import run_in_parallel
from starload.sources.operational import USAGE_FEEDS, USAGE_TIME, Source, Sources
from starload.sources.schemas import REGISTERED_AT


def usage_lost_by_mark(spark: SparkSession, source: Source) -> DataFrame:
    """Count the records that a nightly watermark-based load misses, per arrival date and service."""
    arrivals = (
        Sources.open(spark, source)
        .usage()
        .groupBy(
            "service",
            *alias_columns(
                registered_on=date_of(REGISTERED_AT),
                is_untimed=F.isnull(USAGE_TIME),
                day=F.when(CALENDAR.holds(USAGE_TIME), date_of(USAGE_TIME)),
            ),
        )
        .agg(*alias_columns(records=F.count("*"), sdr=F.sum("monto_sdr")))
    )
    # All services share one watermark, so the daily rows are replicated to every service's partition.
    prior_days_window = (
        Window.partitionBy("timeline")
        .orderBy(F.unix_date("registered_on"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_watermark = (
        arrivals.withColumn("timeline", F.explode(F.lit(list(USAGE_FEEDS))))
        .withColumn("latest", F.max("day").over(prior_days_window))
        .filter("timeline = service")
        .withColumn("mark", date_key("latest", EMPTY_WATERMARK).cast("int"))
    )
    is_late = date_key("day") <= F.col("mark")
    conditions = {
        "untimed": F.col("is_untimed"),
        "off_calendar": F.isnull("day") & ~F.col("is_untimed"),
        "late": is_late,
        "loaded": ~is_late,
    }
    counts = {
        name: total(F.when(cond, F.col("records")), "long")
        for name, cond in conditions.items()
    }
    late_sdr = total(F.when(is_late, F.col("sdr")))
    metrics = alias_columns(records=F.sum("records"), **counts, late_sdr=late_sdr)
    return with_watermark.groupBy("registered_on", "service", "mark").agg(*metrics)


def backfill_recovery_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how much usage a nightly backfill recovers, per service and lookback period.

    ``days_back`` is the number of days from a record's event date to its arrival, or 0 for early
    records. ``recovered_share`` is the share of the service's records arriving within that period.
    """
    days_back = F.greatest(F.datediff(date_of(REGISTERED_AT), "fecha"), F.lit(0)).alias(
        "days_back"
    )
    service_window = Window.partitionBy("service")
    records = F.sum("records")
    charges = F.sum("monto_sdr")
    running_window = service_window.orderBy("days_back")
    return (
        with_usage_dates(Sources.open(spark, source).usage())
        .groupBy("service", days_back)
        .agg(*alias_columns(records=F.count("*"), monto_sdr=total("monto_sdr")))
        .withColumns(
            {
                "recovered_share": safe_divide(
                    records.over(running_window), records.over(service_window)
                ),
                "still_missing_sdr": charges.over(service_window)
                - charges.over(running_window),
            }
        )
    )


def overcount_by_natural_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the monthly overcount from joining dimensions on natural instead of surrogate keys.

    Such a join fans out each record to every version of its operator and of its tariff.
    """
    sources = Sources.open(spark, source)
    lookups = []
    for dimension, join_key in (
        (OPERATOR, "id_operador"),
        (TARIFF, "id_tarifa_aplicada"),
    ):
        natural_key = dimension.table.natural_key
        count_col = f"{join_key}_versions"
        counts = (
            dimension.versions(sources)
            .groupBy(natural_key)
            .agg(F.count("*").alias(count_col))
        )
        multi_version, row_count = materialize_with_count(
            counts.filter(F.col(count_col) > 1)
        )
        lookups.append(
            lookup_by_key(
                F.col(join_key), multi_version, natural_key, {count_col: 1}, row_count
            )
        )
    fan_out = F.col("id_operador_versions") * F.col("id_tarifa_aplicada_versions")
    return (
        attach(with_usage_dates(sources.usage()), *lookups)
        .groupBy("anio_mes")
        .agg(
            *alias_columns(
                records=F.count("*"),
                joined_rows=F.sum(fan_out),
                monto_sdr=total("monto_sdr"),
                joined_sdr=total(F.col("monto_sdr") * fan_out),
            )
        )
    )


def unknown_operator_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify, per operator id, why the incremental load would map usage to the unknown operator.

    An operator's versions are contiguous, so only the first version's start date needs checking.
    """
    sources = Sources.open(spark, source)
    cleaned_id = clean_text("id_operador")
    id_cols = alias_columns(
        nk_id_operador=cleaned_id, well_spelt=cleaned_id == F.col("id_operador")
    )
    daily_usage = (
        with_usage_dates(sources.usage())
        .groupBy("fecha", *id_cols)
        .agg(*alias_columns(records=F.count("*"), monto_sdr=F.sum("monto_sdr")))
    )
    first_versions = OPERATOR.versions(sources).filter("version_no = 1")
    valid_from = F.col(OPERATOR.history.start)
    cause = (
        F.when(fill_null("nk_id_operador", "") == "", "missing")
        .when(valid_from.isNull(), "unlisted")
        .when(F.col("fecha") < valid_from, "too_early")
        .otherwise("misspelt")
    )
    is_resolved = fill_null(F.col("well_spelt") & (F.col("fecha") >= valid_from), False)
    return (
        daily_usage.join(first_versions, "nk_id_operador", "left")
        .filter(~is_resolved)
        .groupBy(
            *alias_columns(
                id_operador=fill_null("nk_id_operador", UNKNOWN_CODE), cause=cause
            )
        )
        .agg(
            *alias_columns(
                records=F.sum("records"),
                monto_sdr=total("monto_sdr"),
                first_day=F.min("fecha"),
                last_day=F.max("fecha"),
            )
        )
    )


def rate_rule_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare, per day, the rates that the initial and incremental loads assign to the same usage.

    Rates change only at midnight, so each day's records after midnight are pre-aggregated into one
    row before either rule is applied.
    """
    sources = Sources.open(spark, source)
    just_after_midnight = start_of_day("fecha") + F.expr("INTERVAL 1 MICROSECOND")
    usage_totals = (
        with_usage_dates(sources.usage())
        .groupBy("fecha", F.least(USAGE_TIME, just_after_midnight).alias(USAGE_TIME))
        .agg(*alias_columns(records=F.count("*"), monto_sdr=F.sum("monto_sdr")))
    )
    rates = RATE.members(sources).select(
        "*", *alias_columns(asof_rate="nk_id_tasa", interval_rate="nk_id_tasa")
    )
    rate_count = sources.table(RATE.source).count()
    rules = {"asof_rate": latest_sdr_rate, "interval_rate": dollar_rate_in_force}
    lookups = run_in_parallel(
        spark, (partial(rule, rates, name, rate_count) for name, rule in rules.items())
    )
    rates_agree = (F.col("asof_rate") == F.col("interval_rate")).alias("agree")
    return (
        attach(usage_totals, *lookups)
        .groupBy("fecha", "asof_rate", "interval_rate", rates_agree)
        .agg(*alias_columns(records=F.sum("records"), monto_sdr=total("monto_sdr")))
    )


def tariff_history_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find overlaps, gaps and reversed validity periods in each tariff's version history."""
    history = TARIFF.history
    keys = [history.natural_key]
    periods = TARIFF.versions(Sources.open(spark, source)).select(
        *keys, *alias_columns(first_day=history.start, last_day=history.end)
    )
    issue = F.when(F.col("depth") == 0, "gap").when(F.col("depth") > 1, "overlap")
    intervals = steps_to_intervals(
        coverage_depth(periods, keys).withColumn("issue", issue), keys, "issue"
    )
    reversed_periods = periods.filter("last_day < first_day").withColumn(
        "issue", F.lit("reversed")
    )
    findings = union_by_name(
        [intervals.filter(F.col("issue").isNotNull()), reversed_periods]
    )
    return findings.select(*keys, "issue", "first_day", "last_day")
