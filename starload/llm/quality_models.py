"""Quality model persistence and score threshold selection for corpus filtering."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.attention import AttentionNetwork
from starload.llm.passages import NUM_FEATURES
from starload.llm.quality import QualityModel
from starload.operators.relational import alias_columns, union_by_name

_MODEL_SCHEMA = "passage_words int, features int, hidden int, weights array<double>"
_MAX_STEPS = 100_000


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the model to a new folder, so that later batches can be scored on the same scale."""
    row = (
        model.passage_words,
        *model.network.encoder.shape,
        model.network.flat().tolist(),
    )
    spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a saved model with its exact weights. Raise ``ValueError`` on a feature count mismatch."""
    ((passage_words, num_features, hidden_size, weights),) = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
    )
    if num_features != NUM_FEATURES:
        raise ValueError(
            f"{path} expects {num_features} features of a passage, not {NUM_FEATURES}"
        )
    network = AttentionNetwork.untrained(num_features, hidden_size, 0).with_weights(
        np.array(weights)
    )
    return QualityModel(network, passage_words)


def compute_threshold_curve(
    scored: DataFrame, label_col: str = "quality", steps: int = 100
) -> DataFrame:
    """Evaluate the filter ``score >= threshold`` at ``steps + 1`` evenly spaced thresholds.

    ``kept`` and ``kept_share`` cover all rows. ``precision`` and ``recall`` of label 1 cover rows
    whose ``label_col`` is 0 or 1; these labels should be held out from training. All metrics are
    exact, and a ratio with a zero denominator is null. Rows are pre-aggregated per step before the
    shuffle, so tied scores do not create a hot key and the running sums read one row per step.

    Thresholds are inclusive and duplicate rows are all counted. Rows without a score in [0, 1] are
    ignored, as are other columns. For empty input, ``kept`` is 0 at every threshold.
    """
    if not 1 <= steps <= _MAX_STEPS:
        raise ValueError(f"a curve has from 1 to {_MAX_STEPS} steps")
    score = F.col("score")
    label = F.col(label_col).try_cast("double")
    # Floating-point multiplication can round a score across its threshold, so compare the score
    # with the nearest threshold directly.
    nearest_step = F.round(score * steps).cast("long")
    step = nearest_step - (score < nearest_step / steps).cast("long")
    binned = scored.filter(score.between(0, 1)).select(
        *alias_columns(step=step, label=label, row=F.lit(1))
    )
    all_steps = scored.sparkSession.range(steps + 1).toDF("step")

    counts = {"kept": F.count("row"), "bad": F.expr("count_if(label = 0)")}
    counts["good"] = F.expr("count_if(label = 1)")
    running_window = Window.orderBy(F.desc("step"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kept_count, false_positives, true_positives = (
        F.sum(name).over(running_window) for name in counts
    )
    curve_columns = alias_columns(
        threshold=F.col("step") / steps,
        kept=kept_count,
        kept_share=F.try_divide(kept_count, F.sum("kept").over(total_window)),
        precision=F.try_divide(true_positives, true_positives + false_positives),
        recall=F.try_divide(true_positives, F.sum("good").over(total_window)),
    )
    return (
        union_by_name([binned, all_steps])
        .groupBy("step")
        .agg(*alias_columns(**counts))
        .select(*curve_columns)
    )
