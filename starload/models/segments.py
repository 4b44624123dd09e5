"""Segment partner operators by their network usage patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import is_weekend
from starload.operators.relational import alias_columns
from starload.plans.usage import dated_usage
from starload.scratch import materialize
from starload.session import run_in_parallel
from starload.sources.operational import USAGE_TIME, Source

_NIGHT_END_HOUR = 6

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_NUM_RESTARTS = 4


def operator_segments(
    spark: SparkSession, source: Source, segments: int = 5, min_records: int = 30
) -> DataFrame:
    """Cluster operators by their share of usage per service, on weekends and at night.

    Operators with fewer than ``min_records`` records get a null segment, as their shares are too
    noisy. The number of segments is capped at the number of distinct feature vectors.
    """
    conditions = {
        "data_share": F.col("service") == "GPRS",
        "voice_share": F.col("service") == "PORTAL",
        "event_share": F.col("service") == "CAMEL",
        "weekend_share": is_weekend("fecha"),
        "night_share": F.hour(USAGE_TIME) < _NIGHT_END_HOUR,
    }
    shares = {
        name: F.count_if(condition) / F.count("*")
        for name, condition in conditions.items()
    }
    operators_df = materialize(
        dated_usage(spark, source, missing_operator=None)
        .filter(F.col("id_operador").isNotNull())
        .groupBy("id_operador")
        .agg(*alias_columns(records=F.count("*"), **shares))
    )
    features_df = operators_df.withColumn("features", array_to_vector(F.array(*shares)))
    has_min_records = F.col("records") >= min_records
    training_df = features_df.filter(has_min_records)
    num_clusters = training_df.select(*shares).distinct().limit(segments).count()
    if num_clusters <= 1:
        return operators_df.withColumn("segment", F.when(has_min_records, 1))

    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed).fit, training_df)
        for seed in range(_NUM_RESTARTS)
    )
    best_model = min(
        run_in_parallel(spark, fit_tasks), key=lambda model: model.summary.trainingCost
    )
    segment = F.when(has_min_records, F.col("prediction") + 1).alias("segment")
    return best_model.transform(features_df).select(*operators_df.columns, segment)
