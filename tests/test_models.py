"""Tests that the models outperform simple baselines on held-out data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from starload.models.charges import estimate_usage_charges
from starload.models.failures import tap_failure_model
from starload.models.forecast import operator_traffic_forecast
from starload.models.segments import operator_segments
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_rows,
    run_crosscheck,
    collect_records,
    sorted_rows,
    write_sources,
)

SHARE_COLUMNS = [
    "data_share",
    "voice_share",
    "event_share",
    "weekend_share",
    "night_share",
]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(spark, folder: str) -> float:
    scored = to_pandas(tap_failure_model(spark, folder)).dropna(subset="failed")
    failed = scored["failed"].astype(bool)
    ranks = scored["failure_probability"].rank()
    return (ranks[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()


def forecast_error_ratio(spark, folder: str) -> float:
    forecasts = to_pandas(operator_traffic_forecast(spark, folder))
    errors = (
        forecasts[["forecast", "baseline"]].sub(forecasts["actual"], axis=0).abs().sum()
    )
    return errors["forecast"] / errors["baseline"]


def charge_error_ratio(spark, folder: str) -> float:
    dtypes = {"quantity": float, "monto_sdr": float}
    usage = (
        run_crosscheck(folder, "all_usage")
        .to_pandas()
        .dropna(subset=list(dtypes))
        .astype(dtypes)
    )
    totals = (
        usage[usage["fecha_registro"] < "2024-03-01"]
        .groupby("service")[list(dtypes)]
        .sum()
    )
    scored = to_pandas(estimate_usage_charges(spark, folder)).dropna(
        subset=list(dtypes)
    )
    scored = scored.astype(dtypes)
    baseline = scored["quantity"] * scored["service"].map(
        totals["monto_sdr"] / totals["quantity"]
    )
    actual = scored["monto_sdr"]
    return (scored["estimated_sdr"] - actual).abs().sum() / (
        baseline - actual
    ).abs().sum()


def segment_quality(spark, folder: str) -> tuple[int, float, float]:
    """Return clustering metrics for the operator segments.

    The metrics are the number of segments, the fraction of operators closest to their own
    centroid, and the ratio of within-cluster to total sum of squares.
    """
    operators = to_pandas(operator_segments(spark, folder))
    assert (operators["segment"].isna() == (operators["records"] < 30)).all()
    assigned = operators.dropna(subset="segment")
    centroids = assigned.groupby("segment")[SHARE_COLUMNS].mean()
    points = assigned[SHARE_COLUMNS].to_numpy()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_dist = distances[
        np.arange(len(assigned)), centroids.index.get_indexer(assigned["segment"])
    ]
    total_ss = ((points - points.mean(axis=0)) ** 2).sum()
    return (
        len(centroids),
        (assigned_dist == distances.min(axis=1)).mean(),
        assigned_dist.sum() / total_ss,
    )


def test_failure_model_meets_auc_threshold_on_holdout(
    spark, sample_folder, large_folder
):
    assert area_under_curve(spark, sample_folder) >= 0.6
    assert area_under_curve(spark, large_folder) >= 0.68


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder, large_folder):
    assert forecast_error_ratio(spark, sample_folder) <= 0.97
    assert forecast_error_ratio(spark, large_folder) <= 0.97


def test_charge_estimates_beat_flat_rate_baseline(spark, sample_folder):
    assert charge_error_ratio(spark, sample_folder) <= 0.7


def test_segments_have_low_within_cluster_variance(spark, large_folder):
    num_segments, nearest_centroid_share, unexplained_variance = segment_quality(
        spark, large_folder
    )
    assert num_segments == 5
    assert nearest_centroid_share >= 0.9
    assert unexplained_variance <= 0.3


@pytest.mark.parametrize(
    ("model", "column", "low", "high"),
    [
        (tap_failure_model, "failure_probability", 0, 1),
        (operator_traffic_forecast, "forecast", 0, 1e9),
        (estimate_usage_charges, "estimated_sdr", -1e30, 1e30),
        (operator_segments, "night_share", 0, 1),
    ],
)
def test_handles_edge_cases_and_empty_input(
    spark, odd_folder, empty_folder, model, column, low, high
):
    values = [row[column] for row in collect_records(model(spark, odd_folder))]
    assert values and all(low <= value <= high for value in values)
    assert model(spark, empty_folder).isEmpty()


def test_models_have_no_target_leakage(spark, odd_folder, tmp_path):
    tables = make_edge_case_tables(seed=1)
    cutoff = datetime(2024, 3, 1)
    tables["byte_gprs_sv"] = [
        (*row[:4], "7", "7", row[6]) if row[6] >= cutoff else row
        for row in tables["byte_gprs_sv"]
    ]
    tables["byte_envio_tap_log"] = [
        (
            (*row[:2], None, "ERR", *row[4:6], 9, row[7])
            if str(row[1]) >= str(cutoff)
            else row
        )
        for row in tables["byte_envio_tap_log"]
    ]
    altered_folder = write_sources(tmp_path / "altered", **tables)
    tables["byte_camel_sv"] += [("HOT", 1, "2024-03-18", "1", "1", "2024-03-18")] * 500
    high_traffic_folder = write_sources(tmp_path / "busier", **tables)
    for model, folder, column in [
        (tap_failure_model, altered_folder, "failure_probability"),
        (estimate_usage_charges, altered_folder, "estimated_sdr"),
        (operator_traffic_forecast, high_traffic_folder, "forecast"),
    ]:
        predictions = (
            sorted_rows(model(spark, source), column) for source in (folder, odd_folder)
        )
        assert_rows(*predictions)


def test_forecast_includes_actual_and_baseline_values(spark, tmp_path):
    days = ["2024-03-12"] * 2 + ["2024-03-19"] * 3 + ["2024-03-31"]
    events = [("a", 1, day, "1", "1", day) for day in days]
    events.append(("too new", 1, "2024-03-18", "1", "1", "2024-03-18"))
    result = operator_traffic_forecast(
        spark, write_sources(tmp_path, byte_camel_sv=events)
    )
    by_day = {
        day.day: (a, b)
        for day, a, b in sorted_rows(result, "fecha", "actual", "baseline")
    }
    assert result.count() == 14
    assert by_day == dict.fromkeys(range(18, 32), (0, 0)) | {
        19: (3, 2),
        26: (0, 2),
        31: (1, 0),
    }


def test_old_history_affects_forecast(spark, tmp_path):
    def sum_forecast(num_old_records: int) -> float:
        days = ["2023-12-18"] * num_old_records + [
            f"2024-03-{n:02}" for n in range(1, 18)
        ] * 900
        folder = write_sources(
            tmp_path / str(num_old_records),
            byte_camel_sv=[("a", 1, d, 1, 1, d) for d in days],
        )
        return sum(
            row["forecast"]
            for row in collect_records(operator_traffic_forecast(spark, folder))
        )

    assert sum_forecast(1) != sum_forecast(800)


@pytest.mark.parametrize("kinds", [1, 2, 3, 4])
def test_handles_fewer_distinct_operator_profiles_than_segments(spark, tmp_path, kinds):
    events = [
        (
            f"op{operator}",
            1,
            datetime(2024, 1, 2, 1 if n < operator % kinds else 12),
            1,
            1,
        )
        for operator in range(2 * kinds - 1)
        for n in range(30)
    ]
    result = operator_segments(spark, write_sources(tmp_path, byte_camel_sv=events))
    assert {segment for (segment,) in sorted_rows(result, "segment")} == set(
        range(1, kinds + 1)
    )
