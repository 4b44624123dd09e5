"""Revalue usage with point-in-time exchange rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_END, start_of_day
from starload.functions.numbers import MONEY_TYPE
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns
from starload.operators.timelines import KeyedTimelines, as_of, within_period
from starload.plans.dimensions import RATE, TARIFF
from starload.plans.facts import SDR_TO_USD
from starload.plans.model import UNKNOWN_KEY
from starload.plans.screening import SOURCE_ROW, is_accepted
from starload.scratch import materialize_with_count
from starload.sources.operational import USAGE_TIME, Source, Sources


def read_exact_quotes(sources: Sources, pair_filter: str) -> DataFrame:
    """Read the valid rates matching ``pair_filter``, without truncating their bounds to dates."""
    source_row = F.col(SOURCE_ROW)
    factor_type = RATE.table.columns["factor_cambio"]
    rates_df = (
        RATE.screen_seed(RATE.extract(sources))
        .filter(is_accepted())
        .filter(pair_filter)
    )
    return rates_df.select(
        "nk_id_tasa",
        "moneda_destino",
        *alias_columns(
            factor_cambio=F.col("factor_cambio").try_cast(factor_type),
            fecha_desde=source_row["fecha_desde"],
            fecha_hasta=F.coalesce(source_row["fecha_hasta"], start_of_day(OPEN_END)),
        ),
    )


def with_point_in_time_rates(usage_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Add ``interval_rate``, ``asof_rate`` and the applicable ``factor_cambio`` to each record.

    ``interval_rate`` is the highest rate id whose validity period contains the record's timestamp.
    ``asof_rate`` is the id of the most recent quote as of that timestamp. Each is -1 if nothing
    matches. The factor comes from the interval match and falls back to the as-of match, so gaps
    between periods are forward-filled from the last quote.
    """
    quotes_df, quote_count = materialize_with_count(quotes_df)

    def prepare_lookup(prefix: str) -> tuple[DataFrame, dict]:
        renames = {"nk_id_tasa": f"{prefix}_rate", "factor_cambio": f"{prefix}_factor"}
        return quotes_df.withColumnsRenamed(renames), dict(
            zip(renames.values(), (UNKNOWN_KEY, None))
        )

    (interval_df, interval_defaults), (asof_df, asof_defaults) = prepare_lookup(
        "interval"
    ), prepare_lookup("asof")
    rated_df = attach(
        usage_df,
        within_period(
            USAGE_TIME,
            interval_df,
            "fecha_desde",
            "fecha_hasta",
            interval_defaults,
            quote_count,
        ),
        as_of(USAGE_TIME, asof_df, "fecha_desde", asof_defaults, quote_count),
    )
    factor_cols = "interval_factor", "asof_factor"
    return rated_df.withColumn("factor_cambio", F.coalesce(*factor_cols)).drop(
        *factor_cols
    )


def revalue_usage_intraday(spark: SparkSession, source: Source) -> DataFrame:
    """Revalue each usage record in USD at its point-in-time rate and compare to the recorded USD.

    Records keep their raw values and are not filtered by date. ``revalued_usd`` and
    ``difference_usd`` are both null if the rate or the charge is missing.
    """
    sources = Sources.open(spark, source)
    revalued_usd = F.round(F.col("monto_sdr") * F.col("factor_cambio"), 4)
    return with_point_in_time_rates(
        sources.usage(), read_exact_quotes(sources, SDR_TO_USD)
    ).select(
        "service",
        "id_operador",
        USAGE_TIME,
        "monto_sdr",
        "interval_rate",
        "asof_rate",
        "factor_cambio",
        revalued_usd.cast(MONEY_TYPE).alias("revalued_usd"),
        (revalued_usd - F.col("monto_local_usd"))
        .cast(MONEY_TYPE)
        .alias("difference_usd"),
    )


def with_currency_rates(usage_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Add the quote for each record's ``moneda`` and the ``rate_rule`` that selected it.

    In order of precedence, the rule is ``in_force`` (the highest rate id whose validity period
    contains the record's timestamp), ``last_quote`` (the most recent quote as of that timestamp)
    or ``no_rate``. The quote columns ``nk_id_tasa``, ``factor_cambio`` and ``fecha_desde`` are null
    if nothing matches.
    """
    quotes_df, quote_count = materialize_with_count(quotes_df)
    quote = F.struct("nk_id_tasa", "factor_cambio", "fecha_desde")
    join_key = "moneda_destino"
    rule_cols = ("in_force", "last_quote")
    period_cols = ("fecha_desde", "fecha_hasta")
    lookup_df = quotes_df.withColumns(dict.fromkeys(rule_cols, quote))
    for timelines in (
        KeyedTimelines.within_period(
            lookup_df, join_key, *period_cols, {"in_force": None}, quote_count
        ),
        KeyedTimelines.as_of(
            lookup_df, join_key, "fecha_desde", {"last_quote": None}, quote_count
        ),
    ):
        usage_df = timelines.attach(usage_df, F.col("moneda"), USAGE_TIME)
    rate_rule = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in rule_cols), F.lit("no_rate")
    )
    rated_df = usage_df.withColumns(
        {"rate_rule": rate_rule, "quote": F.coalesce(*rule_cols)}
    )
    return rated_df.select("*", "quote.*").drop("quote", *rule_cols)


def convert_usage_intraday(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each usage record to its tariff's currency at the point-in-time rate.

    ``rate_rule`` records how the rate was selected (see :func:`with_currency_rates`), and
    ``quoted_at`` is when it took effect. Charges on SDR tariffs are unchanged (``same_currency``).
    Records with no matching valid tariff get a null currency and amount (``no_tariff``).
    """
    sources = Sources.open(spark, source)
    tariffs_df, tariff_count = materialize_with_count(
        TARIFF.members(sources).select("nk_id_tarifa", "moneda")
    )
    currency_lookup = lookup_by_key(
        F.col("id_tarifa_aplicada"),
        tariffs_df,
        "nk_id_tarifa",
        {"moneda": None},
        tariff_count,
    )
    quotes_df = read_exact_quotes(
        sources, "moneda_origen = 'SDR' AND moneda_destino <> 'SDR'"
    )
    charge = F.col("monto_sdr")
    is_sdr = F.col("moneda") == "SDR"
    rule_override = F.when(is_sdr, "same_currency").when(
        F.isnull("moneda"), "no_tariff"
    )
    converted_amount = F.when(is_sdr, charge).otherwise(
        F.round(charge * F.col("factor_cambio"), 4)
    )
    return with_currency_rates(
        attach(sources.usage(), currency_lookup), quotes_df
    ).select(
        "service",
        "id_operador",
        USAGE_TIME,
        "monto_sdr",
        "moneda",
        rule_override.otherwise(F.col("rate_rule")).alias("rate_rule"),
        "nk_id_tasa",
        "factor_cambio",
        *alias_columns(
            quoted_at="fecha_desde", converted_amount=converted_amount.cast(MONEY_TYPE)
        ),
    )
