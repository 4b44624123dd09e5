"""Tests that matching usage to billing files returns the same rows regardless of partitioning."""

import pytest
from pyspark.sql import functions as F

from starload.operators.ordered import running_in_time
from starload.operators.skew import SAMPLE_FRACTION_CONF
from starload.reports.matching import match_usage_to_tap_files
from tests.support import sorted_rows


def test_default_plan_shuffles_once_and_skew_plan_returns_same_rows(
    spark, odd_folder, settings, plan_of
):
    settings(SAMPLE_FRACTION_CONF, 0)
    baseline = match_usage_to_tap_files(spark, odd_folder)
    plan = plan_of(baseline)
    assert plan.count("Exchange") == 1 and "Join" not in plan
    settings(SAMPLE_FRACTION_CONF, 1)
    skew_aware = match_usage_to_tap_files(spark, odd_folder)
    assert "Join" in plan_of(skew_aware)
    assert skew_aware.dtypes == baseline.dtypes and sorted_rows(
        skew_aware
    ) == sorted_rows(baseline)


@pytest.mark.parametrize("fraction", [0, 1])
def test_running_totals_have_one_row_per_timestamp(spark, settings, fraction):
    settings(SAMPLE_FRACTION_CONF, fraction)
    time_expr = "TIMESTAMP_NTZ '2024-01-01' + if(id < 200, id % 100, 42) * INTERVAL 1 MINUTE AS time"
    df = spark.range(500).selectExpr("'A' AS key", time_expr)
    result = running_in_time(
        df, ["key"], "time", {"seen": (F.sum, F.lit(1))}, per_instant=True
    )
    totals = [2 * (minute + 1) + 300 * (minute >= 42) for minute in range(100)]
    assert sorted_rows(result, "seen", "seen_before") == list(
        zip(totals, [None, *totals])
    )
