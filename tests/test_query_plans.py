"""Tests for physical plan properties that affect scalability."""

from datetime import date

import pytest

from starload.cli import REPORTS
from starload.operators.lookups import BROADCAST_ROWS_CONF
from starload.plans.dimensions import OPERATOR
from starload.quality.charge_audits import usage_audit_sample
from starload.reports.revenue import (
    monthly_usage_by_country_service,
    top_operators_by_country,
)
from starload.sources.operational import Sources
from starload.sources.schemas import EVENTS


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_execution(
    spark, odd_folder, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, odd_folder))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "InPandas",
        "ExistingRDD",
    ):
        assert operator not in plan


def test_reports_prune_unused_columns(spark, odd_folder, plan_of):
    plan = plan_of(top_operators_by_country(spark, odd_folder))
    assert (
        "struct<id_operador:string,fecha_hora_evento:timestamp_ntz,monto_local_usd"
        in plan
    )
    assert "fecha_registro" not in plan and "tarifas" not in plan


def test_watermark_is_pushed_down_and_prunes_partitions(
    spark, odd_folder, plan_of, tmp_path
):
    landed = Sources.open(spark, odd_folder).land(str(tmp_path), [EVENTS])
    plan = plan_of(landed.timed_from(date(2024, 3, 1)).table(EVENTS))
    assert "GreaterThanOrEqual(fecha_hora_evento,2024-03-01T00:00)" in plan
    assert ">= 2024-03-01)]" in plan.partition("PartitionFilters")[2]


def test_window_group_limit_is_applied_before_shuffle(spark, odd_folder, plan_of):
    for report in (top_operators_by_country, usage_audit_sample):
        lines = plan_of(report(spark, odd_folder)).splitlines()
        assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_operator_dimension_scans_source_once(spark, odd_folder, plan_of):
    plan = plan_of(OPERATOR.members(Sources.open(spark, odd_folder)))
    assert plan.count("operadores.parquet") == 1


def test_dimension_above_row_limit_is_not_broadcast(
    spark, odd_folder, plan_of, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    sort_merge_join = "SortMergeJoin [sk_tarifa"
    assert sort_merge_join not in plan_of(
        monthly_usage_by_country_service(spark, odd_folder)
    )
    settings(BROADCAST_ROWS_CONF, 5)
    assert sort_merge_join in plan_of(
        monthly_usage_by_country_service(spark, odd_folder)
    )
