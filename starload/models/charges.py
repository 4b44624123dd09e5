"""Estimate the expected charge of a usage record from historical charges only."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import date_of, start_of_day
from starload.functions.numbers import zero_if_null, safe_divide
from starload.operators.lookups import Lookup, attach, lookup_by_hashed_key
from starload.operators.relational import alias_columns
from starload.plans.usage import clean_operator_id
from starload.scratch import materialize_with_count
from starload.sources.operational import Source, Sources
from starload.sources.schemas import REGISTERED_AT

# Grouping keys for the price lookups, in fallback order from most to least specific.
_GROUPING_LEVELS = {
    "tariff": ("service", "id_tarifa_aplicada"),
    "operator": ("service", "id_operador"),
    "service": ("service",),
}

# Unit prices are bucketed on a log scale into bands about 2% wide.
_PRICE_BAND_WIDTH = 0.02
_MIN_PRICE = 1e-9

# Bands further than this from the median band (about twice or half its price) are outliers.
_PLAUSIBLE_BANDS = 35

# Prices change over time, so a record's weight decays exponentially with this half-life.
_HALF_LIFE_DAYS = 5

_SUM_COLUMNS = ("votes", "records", "charged", "used")


def _aggregate_price_bands(history_df: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate historical usage by service, operator, tariff and unit price band."""
    charge = F.col("monto_sdr").cast("double")
    quantity = F.col("quantity").cast("double")
    unit_price = F.greatest(charge / quantity, F.lit(_MIN_PRICE))
    age_days = F.datediff(F.lit(as_of_date), date_of(REGISTERED_AT))
    band = F.floor(F.log(unit_price) / _PRICE_BAND_WIDTH).alias("band")
    measures = (
        0.5 ** (age_days / _HALF_LIFE_DAYS),
        F.lit(1),
        charge * F.signum(quantity),
        F.abs(quantity),
    )
    return (
        history_df.filter(charge.isNotNull() & (quantity != 0))
        .groupBy("service", "id_operador", "id_tarifa_aplicada", band)
        .agg(
            *(
                F.sum(measure).alias(name)
                for name, measure in zip(_SUM_COLUMNS, measures)
            )
        )
    )


def _build_modal_price_lookup(
    bands_df: DataFrame, level: str, band_count: int
) -> Lookup:
    """Build a lookup of the unit price and mean charge in each group's modal price band.

    The modal band is the non-outlier band with the highest recency-weighted count. Mispriced
    records are spread across other bands, so they do not bias the price as they would a mean.
    """
    keys = _GROUPING_LEVELS[level]
    modal_aggs = {
        f"{level}_price": F.max_by(
            safe_divide("charged", "used"), F.struct("votes", "band")
        ),
        f"{level}_charge": F.max_by(
            safe_divide("charged", "records"), F.struct("votes", "band")
        ),
    }
    group_key = F.struct(*keys)
    window = Window.partitionBy(*keys)
    record_count = F.sum("records")
    is_upper_half = 2 * record_count.over(window.orderBy("band")) >= record_count.over(
        window
    )
    prices_df = (
        bands_df.dropna(subset=list(keys))
        .groupBy(*keys, "band")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumn("upper_band", F.when(is_upper_half, F.col("band")))
        .withColumn("median_band", F.min("upper_band").over(window))
        .filter(F.abs(F.col("band") - F.col("median_band")) <= _PLAUSIBLE_BANDS)
        .groupBy(*keys)
        .agg(*alias_columns(**modal_aggs))
        .withColumn("group", group_key)
    )
    return lookup_by_hashed_key(
        group_key, prices_df, "group", dict.fromkeys(modal_aggs), band_count
    )


def estimate_usage_charges(
    spark: SparkSession, source: Source, score_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Learn prices from usage registered before ``score_from`` and estimate charges for the rest.

    The estimate is quantity times the learned unit price, or a typical charge if quantity is null.
    """
    columns = (
        "service",
        clean_operator_id(),
        "id_tarifa_aplicada",
        "quantity",
        "monto_sdr",
        REGISTERED_AT,
    )
    usage_df = Sources.open(spark, source).usage().select(*columns)
    is_history = F.col(REGISTERED_AT) < start_of_day(score_from)
    bands_df, band_count = materialize_with_count(
        _aggregate_price_bands(usage_df.filter(is_history), score_from)
    )
    priced_df = attach(
        usage_df.filter(~is_history),
        *(
            _build_modal_price_lookup(bands_df, level, band_count)
            for level in _GROUPING_LEVELS
        ),
    )
    price = F.coalesce(*(f"{level}_price" for level in _GROUPING_LEVELS))
    estimate = F.coalesce(
        F.col("quantity") * price, *(f"{level}_charge" for level in _GROUPING_LEVELS)
    )
    return priced_df.select(
        *usage_df.columns, zero_if_null(estimate).alias("estimated_sdr")
    )
