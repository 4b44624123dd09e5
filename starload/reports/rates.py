"""Exchange rate reports: validity timelines, daily rates and cross rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import date_of
from starload.functions.text import fill_null
from starload.operators.graphs import shortest_paths
from starload.operators.intervals import forward_fill, max_per_interval
from starload.operators.relational import alias_columns
from starload.plans.dimensions import CURRENCY_PAIR, NOT_AVAILABLE, RATE
from starload.plans.model import UNKNOWN_KEY
from starload.sources.operational import Source, Sources
from starload.sources.schemas import EXTRACT_DAY, RATES


def _read_quotes(spark: SparkSession, source: Source) -> DataFrame:
    rates = RATE.members(Sources.open(spark, source))
    return rates.withColumn("first_day", date_of("fecha_desde"))


def _latest_start_date(quotes: DataFrame) -> Column:
    return quotes.agg(F.max("first_day")).scalar()


def latest_rate_per_pair(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw rate a refresh selects per pair and extract, and how many new rates it skips."""
    archive = Sources.open(spark, source).archive(RATES)
    extract_day = F.col(EXTRACT_DAY)
    first_seen = F.min(extract_day).over(Window.partitionBy("id_tasa"))
    is_new = (extract_day == first_seen) & (
        extract_day > archive.agg(F.min(extract_day)).scalar()
    )
    latest_rate = F.max(
        F.struct(
            F.isnull("fecha_desde"),
            "fecha_desde",
            "id_tasa",
            "factor_cambio",
            "fecha_hasta",
            "new",
        )
    )
    return (
        archive.withColumn("new", is_new.cast("int"))
        .groupBy(extract_day, *CURRENCY_PAIR)
        .agg(*alias_columns(newest=latest_rate, new_rates=F.sum("new")))
        .select(
            extract_day,
            "newest.id_tasa",
            *CURRENCY_PAIR,
            "newest.factor_cambio",
            "newest.fecha_desde",
            "newest.fecha_hasta",
            (F.col("new_rates") - F.col("newest.new")).alias("passed_over"),
        )
    )


def rate_validity_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Build a validity timeline per pair. Overlaps resolve to the highest rate id; gaps get -1."""
    periods = _read_quotes(spark, source).withColumns(
        {
            "last_day": date_of("fecha_hasta"),
            "rate": F.struct("nk_id_tasa", "factor_cambio"),
        }
    )
    return max_per_interval(periods, CURRENCY_PAIR, "rate").select(
        *CURRENCY_PAIR,
        "first_day",
        "last_day",
        fill_null("rate.nk_id_tasa", UNKNOWN_KEY).alias("nk_id_tasa"),
        "rate.factor_cambio",
    )


def daily_rate_table(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill quotes to one rate per pair and day, with its age and day-over-day change."""
    quotes = _read_quotes(spark, source)
    daily_rates = forward_fill(
        quotes, CURRENCY_PAIR, "nk_id_tasa", _latest_start_date(quotes), "fecha"
    )
    factor = F.col("factor_cambio")
    previous_factor = F.lag(factor).over(
        Window.partitionBy(*CURRENCY_PAIR).orderBy("fecha")
    )
    return daily_rates.select(
        *CURRENCY_PAIR,
        "fecha",
        "nk_id_tasa",
        factor,
        *alias_columns(
            age_days=F.datediff("fecha", "first_day"),
            day_change=factor - previous_factor,
        ),
    )


def cross_rates_to_usd(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each currency's USD rate per quote date, using the shortest path through the quotes."""
    from_currency, to_currency = map(F.col, CURRENCY_PAIR)
    quotes = _read_quotes(spark, source).filter(
        (F.col("factor_cambio") > 0)
        & (from_currency != to_currency)
        & (from_currency != NOT_AVAILABLE)
        & (to_currency != NOT_AVAILABLE)
    )
    undirected_quotes = quotes.withColumns(
        {
            "low": F.least(from_currency, to_currency),
            "high": F.greatest(from_currency, to_currency),
        }
    )
    daily_rates = forward_fill(
        undirected_quotes,
        ["low", "high"],
        "nk_id_tasa",
        _latest_start_date(quotes),
        "fecha",
    )
    quote_dates = quotes.select(F.col("first_day").alias("fecha")).distinct()
    factor = F.col("factor_cambio").cast("double")
    edge_pair = F.array(
        F.struct(*alias_columns(node=from_currency, next=to_currency, weight=factor)),
        F.struct(
            *alias_columns(node=to_currency, next=from_currency, weight=1 / factor)
        ),
    )
    edges = daily_rates.join(quote_dates, "fecha", "left_semi").select(
        "fecha", F.inline(edge_pair)
    )
    return shortest_paths(edges, ["fecha"], "USD").select(
        "fecha",
        *alias_columns(
            moneda="node", hops="hops", next_currency="next", usd_factor="product"
        ),
    )
