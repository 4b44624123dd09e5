"""Test that streaming jobs produce correct output, even if they crash during a micro-batch."""

from dataclasses import replace
from datetime import date

import pytest
from starload.plans.incremental import refresh
from starload.plans.model import DIM_TARIFA, FACT_ENVIO_TAP, FACT_ROAMING, STAR
from starload.plans.runs import LoadError
from starload.sources.operational import Sources
from starload.streaming import monitors
from starload.streaming.jobs import LandingFolder, StreamJob, replay
from tests.support import sorted_rows, write_sources


class CrashAfterPublishJob(StreamJob):
    def apply_once(self, warehouse, batch, batch_id):
        super().apply_once(warehouse, batch, batch_id)
        raise RuntimeError("crash before Spark notes that the batch is done")


def with_crash_before_publish(job: StreamJob) -> StreamJob:
    def apply_then_crash(warehouse, batch):
        job.apply(warehouse, batch)
        raise RuntimeError("crash with the batch written")

    return replace(job, apply=apply_then_crash)


def land_sources(
    sources: Sources, landing: LandingFolder, job: StreamJob, condition
) -> Sources:
    for name in job.reads:
        sources.table(name).filter(condition).write.mode("append").parquet(
            landing.path(name)
        )
    return Sources(sources.spark, landing)


def test_records_are_either_aggregated_or_quarantined(spark, odd_folder, warehouse):
    totals_df = monitors.stream_hourly_usage(spark, odd_folder, warehouse)
    aggregated_count = sum(count for (count,) in sorted_rows(totals_df, "records"))
    sources = Sources.open(spark, odd_folder)
    assert (
        aggregated_count + warehouse.read(monitors.UNTIMELY_USAGE_TABLE).count()
        == sources.usage().count()
    )
    with pytest.raises(LoadError, match="already run"):
        replay(monitors.HOURLY_USAGE_JOB, sources, warehouse)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.fixture
def few(spark, tmp_path) -> Sources:
    """Return sources with 20 events, each with its own operator and day, plus one on 9999-12-31."""
    events = [
        (f"op{n}", 1, f"2024-01-{n:02}", "2", "3", f"2024-01-{n:02}")
        for n in range(1, 21)
    ]
    events.append(("op1", 1, "9999-12-31 22:00", "2", "3", "9999-12-31 23:59:59"))
    operators = [("op1", "Alfa", "activo")]
    return Sources.open(
        spark, write_sources(tmp_path, byte_camel_sv=events, operadores=operators)
    )


def test_batch_writes_only_changed_balances(spark, few, warehouse):
    job = monitors.UNBILLED_BALANCE_JOB
    table = monitors.BALANCES_TABLE

    def apply_usage(start: int, end: int) -> int:
        """Apply one record per operator ID in [start, end) and return the number of rows written."""
        usage_df = spark.range(start, end).selectExpr(
            "string(id) AS id_operador", "1 AS usage_records", "2.5 AS usage_sdr"
        )
        before = warehouse.contents(table)
        job.apply(
            warehouse,
            job.rows(few).limit(0).unionByName(usage_df, allowMissingColumns=True),
        )
        return warehouse.read(
            table, warehouse.contents(table).without(before.parts, 0)
        ).count()

    def count_operators_by_balance() -> dict:
        return dict(
            monitors.read_current_balances(warehouse)
            .groupBy("balance_sdr")
            .count()
            .collect()
        )

    assert [
        apply_usage(0, 1000),
        apply_usage(960, 1010),
        apply_usage(999, 1000),
        apply_usage(0, 0),
    ] == [1000, 50, 1, 0]
    assert count_operators_by_balance() == {2.5: 970, 5: 39, 7.5: 1}
    assert [apply_usage(0, 600), apply_usage(0, 600)] == [600, 1010]
    assert warehouse.contents(table).rows == warehouse.read(table).count() == 1010
    assert count_operators_by_balance() == {2.5: 370, 5: 39, 7.5: 601}


def test_single_row_batch_rewrites_one_shard(few, warehouse):
    job = monitors.HOURLY_USAGE_JOB
    table = monitors.HOURLY_TOTALS_TABLE
    job.apply(warehouse, job.rows(few))
    before = warehouse.contents(table)
    job.apply(warehouse, job.rows(few.registered_by(date(2024, 1, 1))))
    after = warehouse.contents(table)
    assert len(before.parts) > 8 and len(set(before.parts) - set(after.parts)) == 1
    assert after.rows == before.rows == warehouse.read(table).count()


def test_deduplicates_without_state_store(spark, few, warehouse):
    assert monitors.stream_drop_redelivered_usage(spark, few, warehouse).count() == 21
    assert not warehouse.root.exists(
        f"{monitors.DROP_REDELIVERED_JOB.checkpoint}/state"
    )
    monitors.DROP_REDELIVERED_JOB.apply(warehouse, few.usage())
    assert warehouse.contents(monitors.FIRST_DELIVERIES_TABLE).rows == 21
