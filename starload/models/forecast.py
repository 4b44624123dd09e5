"""Forecast each operator's daily traffic.

The level is an exponentially weighted average of all past days, with spikes capped. Weekends and
weekdays have separate levels, extrapolated with a linear trend; both adjustments are regularised,
so they apply only where the operator has enough traffic to support them. The forecast is the
median of a Poisson distribution at the resulting level, since the median minimises absolute error.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import is_weekend
from starload.functions.numbers import zero_if_null
from starload.operators.relational import alias_columns
from starload.reports.traffic import count_daily_records
from starload.scratch import materialize
from starload.sources.operational import Source

# Half-life of a day's weight. The full history is used, with no cutoff.
_HALF_LIFE_DAYS = 21

# Strength, in days, of the prior that shrinks weekend and weekday levels towards the overall level.
_PRIOR_DAYS = 2

# Prior scale of the daily trend, as a fraction of the level.
_TYPICAL_TREND = 0.002


def _decay_weight(age: Column | int) -> Column | float:
    return 0.5 ** (age / _HALF_LIFE_DAYS)


class _Span(NamedTuple):
    """Decay-weighted statistics over every day of the history, including days with no records."""

    weight: float
    weekend_weight: float
    mean_age: float
    age_variance: float

    @classmethod
    def of(cls, first_day: date, days: int) -> "_Span":
        weights = {age: _decay_weight(age) for age in range(1, days + 1)}
        total_weight = sum(weights.values())
        weekend_weights = (
            w
            for age, w in weights.items()
            if (first_day - timedelta(age)).weekday() >= 5
        )
        mean = sum(age * w for age, w in weights.items()) / total_weight
        variance = (
            sum((age - mean) ** 2 * w for age, w in weights.items()) / total_weight
        )
        return cls(total_weight, sum(weekend_weights), mean, variance)


def _summarise_history(
    daily_df: DataFrame, span: _Span, first_day: date, days: int
) -> DataFrame:
    """Aggregate each operator's weighted history and its counts by day offset from ``first_day``."""
    age = F.datediff(F.lit(first_day), "fecha")
    records = F.col("records")
    weighted_records = F.col("counted")
    weight = F.when(age > 0, _decay_weight(age)).otherwise(0.0)
    mean = F.sum(weight * records).over(Window.partitionBy("id_operador")) / span.weight
    spike_cap = 2 * mean + 3 * F.sqrt(mean) + 1
    offset_entry = F.when(age.between(1 - days, 7), F.struct(-age, records))
    return (
        daily_df.withColumn("counted", weight * F.least(records, spike_cap))
        .groupBy("id_operador")
        .agg(
            *alias_columns(
                oldest=F.max(age),
                overall=F.sum(weighted_records),
                weekend=zero_if_null(
                    F.sum(F.when(is_weekend("fecha"), weighted_records))
                ),
                tilt=F.sum(weighted_records * (span.mean_age - age)),
                by_offset=F.map_from_entries(F.collect_list(offset_entry)),
            )
        )
        .filter("oldest > 0")
    )


def _level(span: _Span, offset: Column) -> Column:
    overall_sum = F.col("overall")
    weekend_sum = F.col("weekend")
    prior = overall_sum * (_PRIOR_DAYS / span.weight)
    weekend_level = (weekend_sum + prior) / (span.weekend_weight + _PRIOR_DAYS)
    weekday_level = (overall_sum - weekend_sum + prior) / (
        span.weight - span.weekend_weight + _PRIOR_DAYS
    )
    trend = F.col("tilt") / (overall_sum * span.age_variance + 0.5 / _TYPICAL_TREND**2)
    growth = F.greatest(1 + trend * (span.mean_age + offset), F.lit(0))
    return F.when(is_weekend("fecha"), weekend_level).otherwise(weekday_level) * growth


def operator_traffic_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2024, 3, 18),
    days: int = 14,
) -> DataFrame:
    """Forecast daily record counts per operator from ``first_day``, using only earlier usage.

    ``actual`` is the observed count. ``baseline`` is the seasonal naive forecast: the count on the
    same weekday in the last week of the history.
    """
    daily_df = materialize(count_daily_records(spark, source))
    offset = F.col("offset")
    ((history_days,),) = daily_df.agg(
        F.datediff(F.lit(first_day), F.min("fecha"))
    ).collect()
    span = _Span.of(first_day, max(history_days or 0, 1))
    return (
        _summarise_history(daily_df, span, first_day, days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("fecha", F.date_add(F.lit(first_day), offset))
        .select(
            "id_operador",
            "fecha",
            *alias_columns(
                actual=zero_if_null(F.try_element_at("by_offset", offset)),
                baseline=zero_if_null(F.try_element_at("by_offset", offset % 7 - 7)),
                forecast=F.floor(_level(span, offset) + 1 / 3).cast("double"),
            ),
        )
    )
