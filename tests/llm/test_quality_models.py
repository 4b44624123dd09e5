from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from starload.llm.attention import AttentionNetwork
from starload.llm.passages import NUM_FEATURES
from starload.llm.quality import QualityModel
from starload.llm.quality_models import (
    load_quality_model,
    save_quality_model,
    compute_threshold_curve,
)
from tests.llm.corpus import table

SCORED_SCHEMA = "score double, quality int"


def test_saved_model_round_trips_and_is_never_overwritten(spark, tmp_path):
    model = QualityModel(AttentionNetwork.untrained(NUM_FEATURES, 5, 7), 32)
    path = str(tmp_path / "m")
    save_quality_model(spark, model, path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_quality_model(spark, model, path)
    loaded = load_quality_model(spark, path)
    assert loaded.passage_words == 32 and all(
        map(np.array_equal, loaded.network, model.network)
    )

    save_quality_model(
        spark, QualityModel(AttentionNetwork.untrained(3, 5, 7), 32), f"{path}2"
    )
    with pytest.raises(ValueError, match="expects 3 features"):
        load_quality_model(spark, f"{path}2")


def test_threshold_curve_matches_brute_force(spark):
    rng = Random(0)
    thresholds = [step / 100 for step in range(101)]
    scores = [
        float(np.nextafter(t, direction)) for t in thresholds for direction in (0, t, 1)
    ]
    rows = [(score, rng.choice([0, 1, 1, 2, None])) for score in scores + [0.5] * 300]
    rows.append((1.0, 1))
    invalid_rows = [(None, 1), (float("nan"), 1), (1.5, 0)]
    scored_df = table(spark, rows + invalid_rows, SCORED_SCHEMA).selectExpr(
        "*", "1 AS step", "2 AS kept"
    )

    def compute_metrics(threshold: float) -> tuple:
        retained = [label for score, label in rows if score >= threshold]
        true_pos = retained.count(1)
        total_pos = sum(label == 1 for _, label in rows)
        return (
            len(retained),
            len(retained) / len(rows),
            true_pos / (true_pos + retained.count(0)),
            true_pos / total_pos,
        )

    assert sorted(compute_threshold_curve(scored_df).collect()) == [
        (t, *compute_metrics(t)) for t in thresholds
    ]


def test_empty_input_returns_zero_counts_and_null_metrics(spark):
    curve = compute_threshold_curve(table(spark, [], SCORED_SCHEMA), steps=1)
    assert sorted(curve.collect()) == [(t, 0, None, None, None) for t in (0, 1)]
