"""Predict billing file failures from the features available at creation time.

The log-odds of failure are the sum of three terms. A logistic regression on hour, weekday and file
size provides the baseline. Its residuals are modelled as a country effect and an operator effect,
each shrunk towards zero when data is sparse. An unseen operator therefore falls back to its
country's risk, and the model scales to any number of operators.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import date_of, start_of_day
from starload.functions.numbers import zero_if_null
from starload.functions.text import clean_text
from starload.operators.lookups import attach, lookup_by_hashed_key
from starload.operators.relational import literal_table, alias_columns, union_by_name
from starload.plans.usage import clean_operator_id
from starload.reports.billing import read_dated_files, has_failed, was_sent
from starload.scratch import materialize_with_count
from starload.sources.operational import Source, Sources
from starload.sources.schemas import OPERATORS

# Prior variance of the log-odds between countries, and between operators within a country.
_COUNTRY_VARIANCE = 0.25
_OPERATOR_VARIANCE = 0.5

_HOURS, _WEEKDAYS = 24, 7
_FEATURES = ["hour", "weekday", "size_unknown", "size"]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _with_features(files_df: DataFrame) -> DataFrame:
    record_count = F.col("cantidad_cdrs_incluidos")
    return files_df.withColumns(
        {
            "failed": F.when(has_failed(), True).when(was_sent(), False),
            "hour": F.hour("fecha_creacion"),
            "weekday": F.weekday(date_of("fecha_creacion")),
            "size_unknown": record_count.isNull().cast("int"),
            "size": F.round(F.log2(F.greatest(record_count, F.lit(1))) * 2) / 2,
        }
    )


def _fit_baseline_log_odds(history_df: DataFrame) -> Column:
    """Fit the baseline model and return its log-odds as a column expression.

    A native expression keeps scoring inside whole-stage codegen. The model is trained on counts
    per feature combination, of which there are at most a few thousand.
    """
    counts_df = history_df.groupBy(
        *_FEATURES, F.col("failed").cast("double").alias("label")
    ).count()
    # Add one synthetic example per class so the fit is defined even if the history lacks a class.
    prior_rows = [(0, 0, 1, 0.0, label, 1) for label in (0.0, 1.0)]
    prior_df = literal_table(history_df.sparkSession, prior_rows, counts_df.schema)

    def one_hot(column: str, num_categories: int) -> Column:
        return F.expr(
            f"transform(sequence(0, {num_categories - 1}), value -> double(value = {column}))"
        )

    features = F.concat(
        one_hot("hour", _HOURS),
        one_hot("weekday", _WEEKDAYS),
        F.array("size_unknown", "size"),
    )
    training_df = union_by_name([counts_df, prior_df]).withColumn(
        "features", array_to_vector(features)
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
        training_df
    )
    *category_coefs, size_unknown_coef, size_coef = (
        model.coefficients.toArray().tolist()
    )
    return (
        F.get(F.lit(category_coefs[:_HOURS]), "hour")
        + F.get(F.lit(category_coefs[_HOURS:]), "weekday")
        + F.col("size_unknown") * size_unknown_coef
        + F.col("size") * size_coef
        + model.intercept
    )


def _estimate_operator_effects(
    scored_df: DataFrame, operators_df: DataFrame
) -> tuple[DataFrame, int]:
    """Estimate each operator's ``effect``, including its country's, with one Newton step on the residuals."""
    probability = _sigmoid(F.col("log_odds"))
    residuals_df = scored_df.groupBy("id_operador").agg(
        *alias_columns(
            excess=F.sum(F.col("failed").cast("int") - probability),
            information=F.sum(probability * (1 - probability)),
        )
    )
    countries_df = operators_df.groupBy(clean_operator_id()).agg(
        F.min(clean_text("id_pais")).alias("country")
    )
    operator_stats_df, operator_count = materialize_with_count(
        residuals_df.join(countries_df, "id_operador", "full")
    )

    # Downweight large operators: each is a single sample of its country, regardless of file count.
    residual = zero_if_null("excess")
    information = zero_if_null("information")
    damping = 1 + information * _OPERATOR_VARIANCE
    pooled_effect = F.sum(residual / damping) / (
        F.sum(information / damping) + 1 / _COUNTRY_VARIANCE
    )
    country_effects_df = operator_stats_df.groupBy("country").agg(
        pooled_effect.alias("shared")
    )
    country_lookup = lookup_by_hashed_key(
        F.col("country"), country_effects_df, "country", {"shared": 0.0}, operator_count
    )

    country_effect = F.col("shared")
    effect = country_effect + (residual - information * country_effect) / (
        information + 1 / _OPERATOR_VARIANCE
    )
    return (
        attach(operator_stats_df, country_lookup).select(
            "id_operador", effect.alias("effect")
        ),
        operator_count,
    )


def tap_failure_model(
    spark: SparkSession, source: Source, score_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Train on files created before ``score_from`` and predict the failure probability of the rest."""
    sources = Sources.open(spark, source)
    files_df = _with_features(read_dated_files(sources))
    is_history = F.col("fecha_creacion") < start_of_day(score_from)
    is_training = is_history & F.col("failed").isNotNull()
    scored_df = files_df.withColumn(
        "log_odds", _fit_baseline_log_odds(files_df.filter(is_training))
    )
    effects_df, operator_count = _estimate_operator_effects(
        scored_df.filter(is_training), sources.table(OPERATORS)
    )
    operator_lookup = lookup_by_hashed_key(
        F.col("id_operador"), effects_df, "id_operador", {"effect": 0.0}, operator_count
    )
    return attach(scored_df.filter(~is_history), operator_lookup).select(
        "id_operador",
        "fecha_creacion",
        "cantidad_cdrs_incluidos",
        "failed",
        _sigmoid(F.col("log_odds") + F.col("effect")).alias("failure_probability"),
    )
