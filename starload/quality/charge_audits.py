"""Audits of charge amounts, which the loads copy without verifying."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import MONEY_TYPE, total
from starload.functions.text import recode
from starload.operators.history import VERSION
from starload.operators.lookups import attach, lookup_by_version
from starload.operators.relational import alias_columns
from starload.operators.statistics import stratified_sample
from starload.operators.timelines import as_of
from starload.plans.dimensions import RATE, TARIFF
from starload.plans.model import SERVICE_LABELS
from starload.plans.usage import with_usage_dates, dated_usage, clean_operator_id
from starload.scratch import materialize_with_count
from starload.sources.operational import USAGE_TIME, Source, Sources
from starload.sources.schemas import REGISTERED_AT

# Differences up to this amount are treated as rounding error.
TOLERANCE = Decimal("0.01")


def mispriced_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return records whose charge differs from quantity times the SDR price valid on their date."""
    versions, version_count = materialize_with_count(
        TARIFF.versions(Sources.open(spark, source))
    )
    price_columns = dict.fromkeys(["nk_id_tarifa", VERSION, "costo_unidad", "moneda"])
    tariff_id = F.col("id_tarifa_aplicada")
    price_lookup = lookup_by_version(
        tariff_id,
        "fecha",
        versions,
        TARIFF.history,
        VERSION,
        price_columns,
        version_count,
    )
    expected = F.round(F.col("quantity") * F.col("costo_unidad"), 4)
    difference = F.col("monto_sdr") - expected
    return (
        attach(dated_usage(spark, source), price_lookup)
        .filter((F.col("moneda") == "SDR") & (F.abs(difference) > TOLERANCE))
        .select(
            "service",
            "id_operador",
            USAGE_TIME,
            "nk_id_tarifa",
            VERSION,
            "quantity",
            "monto_sdr",
            *alias_columns(
                expected_sdr=expected.cast(MONEY_TYPE),
                difference_sdr=difference.cast(MONEY_TYPE),
            ),
        )
    )


def usd_conversion_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile recorded USD with SDR charges converted at the as-of rate, by operator and month.

    A record is mismatched when the difference exceeds both the tolerance and one percent.
    """
    rates = RATE.members(Sources.open(spark, source))
    usd_rates = rates.filter("moneda_origen = 'SDR' AND moneda_destino = 'USD'")
    rate_columns = dict.fromkeys(["nk_id_tasa", "factor_cambio"])
    rate_lookup = as_of("fecha", usd_rates, "fecha_desde", rate_columns)
    usage = attach(dated_usage(spark, source), rate_lookup)
    expected = F.col("expected")
    abs_diff = F.abs(F.col("monto_local_usd") - expected)
    return (
        usage.dropna(subset=["factor_cambio", "monto_sdr", "monto_local_usd"])
        .withColumn("expected", F.round(F.col("monto_sdr") * F.col("factor_cambio"), 4))
        .groupBy("id_operador", "anio_mes")
        .agg(
            *alias_columns(
                compared=F.count("*"),
                mismatched=F.count_if(
                    (abs_diff > TOLERANCE) & (abs_diff * 100 > F.abs(expected))
                ),
                recorded_usd=total("monto_local_usd"),
                expected_usd=total(expected),
            )
        )
    )


def tariff_use_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count usage per tariff: in total, outside its validity period, and for the wrong service."""
    sources = Sources.open(spark, source)
    daily_usage = (
        with_usage_dates(sources.usage())
        .groupBy(F.col("id_tarifa_aplicada").alias("nk_id_tarifa"), "service", "fecha")
        .agg(*alias_columns(records=F.count("*"), sdr=F.sum("monto_sdr")))
    )
    violations = {
        "before_start": F.col("fecha") < F.col(TARIFF.history.start),
        "after_end": F.col("fecha") > F.col(TARIFF.history.end),
        "wrong_service": recode("service", SERVICE_LABELS) != F.col("tipo_trafico"),
    }
    record_count = F.col("records")
    counts = {
        name: total(F.when(condition, record_count), "long")
        for name, condition in violations.items()
    }
    return (
        TARIFF.members(sources)
        .join(daily_usage, "nk_id_tarifa", "left")
        .groupBy("nk_id_tarifa", "tipo_trafico")
        .agg(
            *alias_columns(
                records=total("records", "long"),
                **counts,
                suspect_sdr=total(
                    F.when(F.greatest(*violations.values()), F.col("sdr"))
                ),
                last_used=F.max("fecha"),
            )
        )
    )


def usage_audit_sample(
    spark: SparkSession, source: Source, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible usage sample, stratified by service and operator, for manual audits."""
    usage = Sources.open(spark, source).usage()
    records = usage.select(
        "service",
        clean_operator_id(),
        "id_tarifa_aplicada",
        USAGE_TIME,
        "monto_sdr",
        REGISTERED_AT,
    )
    return stratified_sample(records, ["service", "id_operador"], per_stratum, seed)
