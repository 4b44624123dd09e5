"""Reports on billing (TAP) files: delivery performance and reconciliation against usage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_END, month_key, seconds_between
from starload.functions.numbers import MONEY_TYPE, safe_divide, total
from starload.functions.text import clean_text, fill_null
from starload.operators.ordered import running_in_time
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.model import CALENDAR, FAILED, PENDING, REJECTED, SENT, UNKNOWN_CODE
from starload.plans.star import Star, StarSource, month_of
from starload.plans.usage import clean_operator_id
from starload.sources.operational import Source, Sources
from starload.sources.schemas import REGISTERED_AT, TRANSMISSIONS

_OUTCOMES = {"sent": SENT, "pending": PENDING, "failed": FAILED, "rejected": REJECTED}


def read_dated_files(
    sources: Sources, missing_operator: str | None = UNKNOWN_CODE
) -> DataFrame:
    """Read transmissions created within the calendar range, cleaning the operator id and status."""
    transmissions = sources.table(TRANSMISSIONS).filter(
        CALENDAR.holds("fecha_creacion")
    )
    return transmissions.withColumns(
        {
            "id_operador": clean_operator_id(missing_operator),
            "estado_envio": clean_text("estado_envio"),
        }
    )


def was_sent() -> Column:
    return F.col("estado_envio") == SENT


def has_failed() -> Column:
    return F.col("estado_envio").isin(FAILED, REJECTED)


def tap_delivery_scorecard(spark: SparkSession, source: StarSource) -> DataFrame:
    """Summarize file outcomes, retries and undelivered amounts per operator and creation month."""
    star = Star.open(spark, source)
    status = F.col("estado_envio")
    counts = {
        "files": F.count("*"),
        **{name: F.count_if(status == code) for name, code in _OUTCOMES.items()},
        "other": F.count_if(~status.isin(*_OUTCOMES.values())),
        "retried": F.count_if(F.col("intento_transmision") > 1),
    }
    totals = (
        star.transmissions()
        .groupBy("sk_operador", month_of("created"))
        .agg(
            *alias_columns(
                **counts,
                undelivered=F.sum(F.when(~was_sent(), F.col("monto_total_sdr"))),
            )
        )
    )
    completed_count = F.col("sent") + F.col("failed") + F.col("rejected")
    return (
        star.with_operator(totals, "nk_id_operador")
        .groupBy("nk_id_operador", "anio_mes")
        .agg(
            *alias_columns(
                **{name: F.sum(name) for name in counts},
                success_rate=safe_divide(F.sum("sent"), F.sum(completed_count)),
                undelivered_sdr=total("undelivered"),
            )
        )
    )


def tap_send_lag(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute the distribution of days from file creation to sending, by creation and send month."""
    lags = (
        Star.open(spark, source)
        .transmissions()
        .dropna(subset=["created", "sent"])
        .groupBy(
            *alias_columns(
                created_month=month_key("created"),
                sent_month=month_key("sent"),
                lag_days=F.datediff("sent", "created"),
            )
        )
        .agg(
            *alias_columns(files=F.count("*"), monto_total_sdr=total("monto_total_sdr"))
        )
    )
    month_window = Window.partitionBy("created_month")
    files = F.sum("files")
    cumulative_share = safe_divide(
        files.over(month_window.orderBy("lag_days")), files.over(month_window)
    )
    return lags.withColumn("share_within", cumulative_share)


def tap_daily_backlog(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute the count, amount and maximum age of unsent files per country and day.

    To avoid exploding each file into one row per day it waits, the backlog is a running sum of
    daily deltas: positive on the creation date and negative on the send date.
    """
    star = Star.open(spark, source)
    facts = star.transmissions().filter(F.col("created").isNotNull())
    operator_totals = (
        facts.groupBy(
            "sk_operador", "created", fill_null("sent", OPEN_END).alias("leaves")
        )
        .agg(*alias_columns(files=F.count("*"), sdr=F.sum("monto_total_sdr")))
        .filter("created < leaves")
    )
    files, sdr = F.col("files"), F.col("sdr")
    deltas = F.array(
        F.struct(*alias_columns(day="created", files=files, sdr=sdr, leaves="leaves")),
        F.struct(
            *alias_columns(day="leaves", files=-files, sdr=-sdr, leaves=F.lit(None))
        ),
    )
    country_window = Window.partitionBy("nk_id_pais").orderBy("day")
    daily_deltas = (
        star.with_operator(operator_totals, "nk_id_pais")
        .select("nk_id_pais", F.inline(deltas))
        .groupBy("nk_id_pais", "day")
        .agg(*alias_columns(files=F.sum(files), sdr=F.sum(sdr), leaves=F.max("leaves")))
        .withColumn("all_leave", F.max("leaves").over(country_window))
        .withColumn("since", F.greatest("day", F.lag("all_leave").over(country_window)))
        .withColumn(
            "until",
            F.least(F.col("all_leave") - 1, facts.agg(F.max("created")).scalar()),
        )
    )
    # A day's files are the oldest in the backlog from when all earlier files are sent until its own are.
    # Explode each row into those dates, plus a null-dated row that adds its deltas to the running sum.
    dates_as_oldest = F.expr("if(since <= until, sequence(since, until), array())")
    is_delta_row = F.isnull("shown")
    running_window = Window.partitionBy("nk_id_pais").orderBy(
        F.coalesce("shown", "day")
    )
    backlog = daily_deltas.withColumn(
        "shown", F.explode(F.concat(dates_as_oldest, F.lit([None])))
    ).select(
        "nk_id_pais",
        *alias_columns(
            fecha="shown",
            open_files=F.sum(F.when(is_delta_row, files)).over(running_window),
            open_sdr=F.sum(F.when(is_delta_row, sdr))
            .over(running_window)
            .cast(MONEY_TYPE),
            oldest_age_days=F.datediff("shown", "day"),
        ),
    )
    return backlog.filter(F.col("fecha").isNotNull())


def tap_failure_streaks(
    spark: SparkSession, source: Source, min_failures: int = 3
) -> DataFrame:
    """Find streaks of failed or rejected files per operator, keyed by the next successful file."""
    created = F.col("fecha_creacion")
    # Sort a success before failures with the same timestamp, so it ends only earlier streaks.
    sort_key = F.when(was_sent(), created - F.expr("INTERVAL 1 MICROSECOND")).otherwise(
        created
    )
    completed_files = read_dated_files(Sources.open(spark, source)).filter(
        was_sent() | has_failed()
    )
    with_recovery_time = running_in_time(
        completed_files.withColumn("place", sort_key),
        ["id_operador"],
        "place",
        {"recovered_at": (F.min, F.when(was_sent(), created))},
        descending=True,
    )
    metrics = {
        "first_created": F.min(created),
        "last_created": F.max(created),
        "failures": F.count("*"),
        "monto_total_sdr": total("monto_total_sdr"),
    }
    return (
        with_recovery_time.filter(has_failed())
        .groupBy("id_operador", "recovered_at")
        .agg(*alias_columns(**metrics))
        .filter(F.col("failures") >= min_failures)
        .select("id_operador", *metrics, "recovered_at")
    )


def usage_tap_reconciliation(spark: SparkSession, source: StarSource) -> DataFrame:
    """Reconcile usage against sent files per operator and month, with a running unbilled balance."""
    star = Star.open(spark, source)
    usage = star.usage().select(
        "sk_operador",
        month_of("fecha"),
        *alias_columns(usage_records=F.lit(1), usage_sdr="monto_sdr"),
    )
    billed = (
        star.transmissions()
        .filter(was_sent())
        .select(
            "sk_operador",
            month_of("created"),
            *alias_columns(
                billed_records="cantidad_cdrs_incluidos", billed_sdr="monto_total_sdr"
            ),
        )
    )
    sums = alias_columns(
        usage_records=total("usage_records", "long"),
        usage_sdr=total("usage_sdr"),
        billed_records=total("billed_records", "long"),
        billed_sdr=total("billed_sdr"),
    )
    totals = (
        union_by_name([usage, billed]).groupBy("sk_operador", "anio_mes").agg(*sums)
    )
    running_window = Window.partitionBy("nk_id_operador").orderBy("anio_mes")
    return (
        star.with_operator(totals, "nk_id_operador")
        .groupBy("nk_id_operador", "anio_mes")
        .agg(*sums)
        .withColumn("unbilled_sdr", F.col("usage_sdr") - F.col("billed_sdr"))
        .withColumn("balance_sdr", F.sum("unbilled_sdr").over(running_window))
    )


def with_next_file(usage: DataFrame, files: DataFrame, file_col: Column) -> DataFrame:
    """Add ``next_file``: the operator's minimum ``file_col`` created at or after the record arrived.

    Both sides are large, so this forward as-of join is implemented as a union and a running minimum.
    """
    cutoffs = files.select(
        "id_operador", *alias_columns(fecha_registro="fecha_creacion", _file=file_col)
    )
    timeline = running_in_time(
        union_by_name([usage, cutoffs]),
        ["id_operador"],
        REGISTERED_AT,
        {"next_file": (F.min, "_file")},
        descending=True,
    )
    return timeline.filter(F.col("_file").isNull()).drop("_file")


def usage_billing_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Measure, per operator, the delay from usage arrival to the creation of the next sent file."""
    sources = Sources.open(spark, source)
    has_operator = F.col("id_operador").isNotNull()
    arrivals = (
        sources.usage()
        .filter(has_operator)
        .select(clean_operator_id(), REGISTERED_AT, "monto_sdr")
    )
    sent_files = read_dated_files(sources, missing_operator=None).filter(
        has_operator & was_sent()
    )
    is_unbilled = F.isnull("next_file")
    return (
        with_next_file(arrivals, sent_files, F.col("fecha_creacion"))
        .withColumn("wait", seconds_between(REGISTERED_AT, "next_file"))
        .groupBy("id_operador")
        .agg(
            *alias_columns(
                records=F.count("*"),
                waiting_records=F.count_if(is_unbilled),
                waiting_sdr=total(F.when(is_unbilled, F.col("monto_sdr"))),
                mean_wait_hours=safe_divide(F.sum("wait"), F.count("wait") * 3600),
                max_wait_hours=safe_divide(F.max("wait"), F.lit(3600)),
            )
        )
    )
