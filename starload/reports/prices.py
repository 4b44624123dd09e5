"""Reports on tariff price history and usage charges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_START, date_of, explode_date_range
from starload.functions.numbers import MONEY_TYPE, total
from starload.operators.history import VERSION, truncate_at_next_version
from starload.operators.intervals import forward_fill
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns
from starload.operators.statistics import exact_percentiles
from starload.plans.dimensions import RATE, TARIFF
from starload.plans.star import Star, StarSource, month_of
from starload.plans.usage import with_usage_dates
from starload.sources.operational import USAGE_TIME, Source, Sources


def tariffs_at_month_ends(spark: SparkSession, source: Source) -> DataFrame:
    """Return tariff prices at each month end the archive spans, with the previous month's price."""
    sources = Sources.open(spark, source)
    history = TARIFF.history
    days = sources.extract_days(TARIFF.source) or [OPEN_START]
    max_month_offset = (
        (days[-1].year - days[0].year) * 12 + days[-1].month - days[0].month
    )
    tariff_window = Window.partitionBy("nk_id_tarifa").orderBy("month")
    is_consecutive = F.lag("month").over(tariff_window) == F.col("month") - 1
    return (
        truncate_at_next_version(TARIFF.versions(sources, days[0]), history, VERSION)
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(max_month_offset))))
        .withColumn("fecha", F.last_day(F.add_months(F.lit(days[0]), "month")))
        .filter(F.col("fecha").between(F.col(history.start), F.col(history.end)))
        .select(
            "fecha",
            "nk_id_tarifa",
            VERSION,
            "tipo_trafico",
            "costo_unidad",
            "moneda",
            F.when(is_consecutive, F.lag("costo_unidad").over(tariff_window)).alias(
                "previous_cost"
            ),
        )
    )


def price_change_impact(
    spark: SparkSession, source: Source, days: int = 14
) -> DataFrame:
    """Compare each tariff's traffic and charges in the ``days`` before and after a price change."""
    sources = Sources.open(spark, source)
    change_cols = alias_columns(
        nk_id_tarifa="nk_id_tarifa",
        version_no=VERSION,
        changed_on=TARIFF.history.start,
        old_cost=F.lag("costo_unidad").over(
            Window.partitionBy("nk_id_tarifa").orderBy(VERSION)
        ),
        new_cost="costo_unidad",
    )
    changes = (
        TARIFF.versions(sources).select(*change_cols).filter("old_cost <> new_cost")
    )
    daily_usage = (
        sources.usage()
        .groupBy(
            *alias_columns(nk_id_tarifa="id_tarifa_aplicada", fecha=date_of(USAGE_TIME))
        )
        .agg(*alias_columns(records=F.count("*"), sdr=F.sum("monto_sdr")))
    )
    changed_on = F.col("changed_on")
    is_before = F.col("fecha") < changed_on
    return (
        changes.withColumn(
            "fecha", explode_date_range(changed_on - days, changed_on + (days - 1))
        )
        .join(daily_usage, ["nk_id_tarifa", "fecha"], "left")
        .groupBy(*changes.columns)
        .agg(
            *alias_columns(
                records_before=total(F.when(is_before, F.col("records")), "long"),
                records_after=total(F.when(~is_before, F.col("records")), "long"),
                sdr_before=total(F.when(is_before, F.col("sdr"))),
                sdr_after=total(F.when(~is_before, F.col("sdr"))),
            )
        )
    )


def charge_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, p90, p99 and maximum charge per service and month."""
    charges = with_usage_dates(Sources.open(spark, source).usage()).filter(
        F.col("monto_sdr").isNotNull()
    )
    percentiles = {"p50_sdr": 50, "p90_sdr": 90, "p99_sdr": 99, "max_sdr": 100}
    # With four decimal places, a bucket one SDR wide has at most 10,000 distinct amounts.
    bucket = F.col("monto_sdr").cast("int")
    return exact_percentiles(
        charges, ["service", "anio_mes"], "monto_sdr", bucket, percentiles
    )


def charges_in_tariff_currency(spark: SparkSession, source: StarSource) -> DataFrame:
    """Sum monthly charges per operator and tariff currency, converting each at its daily rate."""
    star = Star.open(spark, source)
    quote_cols = alias_columns(
        moneda="moneda_destino", first_day=date_of("fecha_desde")
    )
    sdr_rates = star.members(RATE).filter("moneda_origen = 'SDR'")
    quotes = sdr_rates.select("nk_id_tasa", "factor_cambio", *quote_cols)
    join_key = F.struct("moneda", "fecha")
    daily_rates = (
        forward_fill(
            quotes, ["moneda"], "nk_id_tasa", F.lit(star.calendar.last), "fecha"
        )
        .filter(F.col("fecha") >= F.lit(star.calendar.first))
        .withColumn("currency_day", join_key)
    )
    estimated_rows = quotes.select("moneda").distinct().count() * star.calendar.days
    facts = attach(
        star.with_tariff(star.usage().filter(F.col("fecha").isNotNull()), "moneda"),
        lookup_by_key(
            join_key,
            daily_rates,
            "currency_day",
            {"factor_cambio": None},
            estimated_rows,
        ),
    )
    charge = F.col("monto_sdr")
    converted = F.when(F.col("moneda") == "SDR", charge).otherwise(
        F.round(charge * F.col("factor_cambio"), 4)
    )
    totals = facts.groupBy("sk_operador", month_of("fecha"), "moneda").agg(
        *alias_columns(
            records=F.count("*"),
            monto_sdr=F.sum(charge),
            convertible=F.count(converted),
            converted_amount=F.sum(converted),
        )
    )
    return (
        star.with_operator(totals, "nk_id_operador")
        .groupBy("anio_mes", "nk_id_operador", "moneda")
        .agg(
            *alias_columns(
                records=F.sum("records"),
                monto_sdr=total("monto_sdr"),
                unconverted=F.sum("records") - F.sum("convertible"),
                converted_amount=F.sum("converted_amount").cast(MONEY_TYPE),
            )
        )
    )
