"""Tests for warehouse loads, using small inputs with hand-computed expected results."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_END, OPEN_START
from starload.plans.adoption import import_star
from starload.plans.archive_loads import with_earliest_extracts
from starload.plans.compaction import compact
from starload.plans.dimensions import OPERATOR, RATE, TARIFF
from starload.plans.drills import stopping
from starload.plans.facts import (
    INITIAL_USAGE,
    INCREMENTAL_USAGE,
    screen_usage,
    with_natural_keys,
)
from starload.plans.full_load import full_load, warehouse_strict_load
from starload.plans.incremental import (
    append_facts,
    backfill,
    refresh,
    refresh_dimension,
)
from starload.plans.loading import Portion, get_high_watermark, load_facts
from starload.plans.merges import (
    CURRENT_TARIFFS,
    DAILY_USAGE,
    merge_usage_batch,
    summarise_usage,
    upsert_tariffs,
)
from starload.plans.model import (
    CLOSED_SHARD,
    DIM_OPERADOR,
    DIM_TARIFA,
    FACT_ENVIO_TAP,
    FACT_ROAMING,
    FACTS,
    STAR,
)
from starload.plans.repairs import repair_usage_keys
from starload.plans.runs import LoadError, read_run_log
from starload.plans.upkeep import find_integrity_violations, rejected_rows_by_reason
from starload.plans.usage import stage_usage
from starload.quality.reconciliation import reconcile_usage
from starload.sources.operational import ParquetFolder, SourceError, Sources
from starload.sources.warehouse import Warehouse
from tests.support import run_crosscheck, collect_records, sorted_rows, write_sources

RUN_DATE = date(2024, 1, 20)
EVE = date(2024, 1, 19)


def event(time: str | None, operator: str = "A") -> tuple:
    return operator, 1, time, "2", "3", "2024-01-01"


def make_transmission(created_at: str) -> tuple:
    return "A", created_at, None, " env", None, None, None, "2024-01-01"


FIRST = {
    "operadores": [
        ("A", "Alfa", "activo"),
        ("B", "Beta", "activo"),
        ("C", "Gamma", "activo"),
    ],
    "tarifas": [
        (1, "gprs", "0.1", "SDR", "2023-01-01", "2024-01-25"),
        (2, "gprs", "0.1", "SDR", "2023-01-01"),
        (3, "gprs", "0.1", "SDR", "2023-01-01"),
    ],
    "tasa_de_cambio": [(1, "SDR", "USD", "1.3", "2024-01-03 08:00")],
    "byte_camel_sv": [event("2024-01-15 10:00"), event(None), event("2036-02-07")],
    "byte_envio_tap_log": [make_transmission("2024-01-15")],
}
UPDATED_SOURCES = {
    "operadores": [
        ("A", "Alfa", "inactivo"),
        ("B", "Bravo", " ACTIVO"),
        ("D", "Delta", "activo"),
    ],
    "tarifas": [
        (1, "gprs", "0.1", "SDR", "2023-01-01", "2024-01-25"),
        (2, "GPRS", "0.10004", "EUR"),
        (3, "gprs", "0.10005", "SDR"),
        (4, None),
    ],
    "tasa_de_cambio": [
        (n, "SDR", "USD", "1.3", f"2024-01-0{2 + n} 08:00") for n in (1, 2, 3)
    ],
    "byte_camel_sv": [
        *FIRST["byte_camel_sv"],
        *map(event, ["2024-01-15 23:00", "2024-01-19 23:59", "2024-01-20 00:00"]),
    ],
    "byte_envio_tap_log": [
        make_transmission("2024-01-15"),
        make_transmission("2024-01-16"),
    ],
}


@pytest.fixture
def first(spark, tmp_path) -> Sources:
    return Sources.open(spark, write_sources(tmp_path / "first", **FIRST))


@pytest.fixture
def later(spark, tmp_path) -> Sources:
    return Sources.open(spark, write_sources(tmp_path / "later", **UPDATED_SOURCES))


@pytest.fixture
def loaded(first, warehouse):
    full_load(first, warehouse)
    return warehouse


def list_files(warehouse) -> set[Path]:
    return set(Path(warehouse.root.path).rglob("*"))


def versions(warehouse, dimension, *columns: str) -> list[tuple]:
    history = dimension.history
    members = warehouse.read(dimension.table)
    known_members = members.filter(F.col(dimension.table.key) > 0)
    return sorted_rows(
        known_members, history.natural_key, history.start, history.end, *columns
    )


def test_refresh_applies_scd2_changes_and_resolves_fact_keys(loaded, later):
    reports = {step.table_name: step for step in refresh(later, loaded, RUN_DATE).steps}

    assert versions(loaded, OPERATOR, "nombre_operador", "sk_operador") == [
        ("A", OPEN_START, EVE, "ALFA", 1),
        ("A", RUN_DATE, OPEN_END, "ALFA", 4),
        ("B", OPEN_START, OPEN_END, "BETA", 2),
        ("C", OPEN_START, OPEN_END, "GAMMA", 3),
        ("D", RUN_DATE, OPEN_END, "DELTA", 5),
    ]
    assert versions(loaded, TARIFF, "costo_unidad") == [
        (1, date(2023, 1, 1), date(2024, 1, 25), Decimal("0.1")),
        (1, RUN_DATE, OPEN_END, Decimal("0.1")),
        (2, date(2023, 1, 1), OPEN_END, Decimal("0.1")),
        (3, date(2023, 1, 1), EVE, Decimal("0.1")),
        (3, RUN_DATE, OPEN_END, Decimal("0.1001")),
    ]
    rate_ends = [(rate, end.date()) for rate, _, end in versions(loaded, RATE)]
    assert rate_ends == [(1, OPEN_END), (3, OPEN_END)]
    assert reports["dim_operador"].changes == {"2024-01-20": {"new": 1, "changed": 1}}
    assert (reports["dim_tarifa"].extracted, reports["dim_tarifa"].rejected) == (4, 1)

    usage = with_natural_keys(loaded, FACT_ROAMING, versions=True)
    assert sorted_rows(
        usage, "sk_fecha", "operator_version", "tariff_version", "nk_id_tasa"
    ) == [
        (-1, 1, 1, -1),
        (20240115, 1, 1, 1),
        (20240119, 1, 1, 1),
        (20240120, 2, 2, 3),
    ]
    files = sorted_rows(
        loaded.read(FACT_ENVIO_TAP), "id_hecho", "estado_envio", "intento_transmision"
    )
    assert files == [(1, "ENV", 0), (2, " env", 1)]
    assert find_integrity_violations(loaded).isEmpty()

    stored = [loaded.contents(table) for table in STAR]
    rejected = [sorted_rows(loaded.read(table.rejects)) for table in STAR]
    files = list_files(loaded)
    refresh(later, loaded, RUN_DATE)
    assert {path.parent.name for path in list_files(loaded) - files} == {"runs"}
    assert [loaded.contents(table) for table in STAR] == stored
    assert [sorted_rows(loaded.read(table.rejects)) for table in STAR] == rejected


def test_version_superseded_on_same_day_matches_no_facts(first, loaded, later):
    refresh_dimension(later, loaded, OPERATOR, RUN_DATE)
    refresh_dimension(first, loaded, OPERATOR, RUN_DATE)
    assert ("A", RUN_DATE, EVE) in versions(loaded, OPERATOR)
    append_facts(later, loaded, INCREMENTAL_USAGE)
    usage = with_natural_keys(loaded, FACT_ROAMING, versions=True)
    assert sorted_rows(usage, "sk_fecha", "operator_version")[2:] == [
        (20240119, 1),
        (20240120, 3),
    ]
    with pytest.raises(ValueError, match="after 2024-01-19"):
        refresh_dimension(later, loaded, OPERATOR, EVE)
    with pytest.raises(LoadError, match="has history"):
        backfill(later, loaded, 20240101, [INITIAL_USAGE])


def test_append_without_new_rows_writes_nothing(loaded, later):
    assert append_facts(later, loaded, INCREMENTAL_USAGE).rows_added == 2
    files = list_files(loaded)
    rerun = append_facts(later, loaded, INCREMENTAL_USAGE)
    assert (rerun.rows_added, rerun.mark, list_files(loaded)) == (0, 20240120, files)

    (rejected,) = collect_records(loaded.read(FACT_ROAMING.rejects))
    assert (rejected["reason"], rejected["column_name"]) == (
        "off_calendar",
        "fecha_transaccion",
    )
    assert (
        json.loads(rejected["record"])["fecha_transaccion"]
        == "2036-02-07T00:00:00.000000"
    )


def test_backfill_recovers_late_rows_and_keeps_older_ids(loaded, later):
    refresh(later, loaded, RUN_DATE)
    undated = sorted_rows(loaded.read(FACT_ROAMING).filter("sk_fecha = -1"))
    for _ in range(2):
        backfill(later, loaded, 20240114)
        days = [day for (day,) in sorted_rows(loaded.read(FACT_ROAMING), "sk_fecha")]
        assert days == [-1, 20240115, 20240115, 20240119, 20240120]
    assert sorted_rows(loaded.read(FACT_ROAMING).filter("sk_fecha = -1")) == undated
    assert loaded.read(FACT_ROAMING.rejects).count() == 1
    assert find_integrity_violations(loaded).isEmpty()


def test_nightly_runs_preserve_closed_versions_and_do_not_accumulate_rejects(
    first, loaded, later
):
    refresh(later, loaded, RUN_DATE)
    closed_files = set(loaded.read(DIM_OPERADOR, shards=[CLOSED_SHARD]).inputFiles())
    refresh_dimension(first, loaded, OPERATOR, date(2024, 1, 21))
    assert closed_files and closed_files < set(loaded.read(DIM_OPERADOR).inputFiles())
    assert loaded.contents(DIM_OPERADOR).rows == loaded.read(DIM_OPERADOR).count() == 7
    assert [part.through for part in loaded.contents(FACT_ROAMING.rejects).parts] == [
        None
    ]


def test_backfill_of_unchanged_sources_changes_only_ids(spark, odd_folder, warehouse):
    sources = Sources.open(spark, odd_folder)
    full_load(
        with_earliest_extracts(sources).timed_through(date(2024, 1, 15)), warehouse
    )
    refresh(sources, warehouse, date(2024, 1, 16))

    def read_facts_without_ids() -> list:
        return [sorted_rows(warehouse.read(table).drop(table.key)) for table in FACTS]

    before = read_facts_without_ids()
    assert all(step.rows_added for step in backfill(sources, warehouse, 20200101).steps)
    assert read_facts_without_ids() == before


def test_key_repair_for_late_arriving_members_is_idempotent(
    spark, later, warehouse, tmp_path
):
    events = [event("2024-01-02", " d"), event(None, "D"), event("2023-12-01", "ghost")]
    folder = write_sources(tmp_path / "early", **FIRST | {"byte_camel_sv": events})
    full_load(Sources.open(spark, folder), warehouse)
    refresh(later, warehouse, RUN_DATE)
    compact(warehouse, FACT_ROAMING)
    before = warehouse.read(FACT_ROAMING)
    december = warehouse.read(FACT_ROAMING, shards=[202312])

    repaired = sorted_rows(
        repair_usage_keys(warehouse), "sk_fecha", "sk_operador", "tariff_repaired"
    )
    assert repaired == [(-1, 5, False), (20240102, 5, False)]
    after = warehouse.read(FACT_ROAMING)
    assert sorted_rows(after.drop("sk_operador")) == sorted_rows(
        before.drop("sk_operador")
    )
    assert set(december.inputFiles()) < set(after.inputFiles())
    files = list_files(warehouse)
    assert repair_usage_keys(warehouse).isEmpty() and list_files(warehouse) == files


def test_reconciliation_detects_missing_and_duplicate_usage(first, loaded):
    facts = loaded.read(FACT_ROAMING)
    assert reconcile_usage(first, facts).isEmpty()
    dated = facts.filter("sk_fecha > 0")
    mismatches = reconcile_usage(first, dated.union(dated))
    actual = sorted_rows(
        mismatches, "sk_fecha", "source_rows", "stored_rows", "surplus_sdr"
    )
    assert actual == [(-1, 1, 0, -2), (20240115, 1, 2, 2)]


def test_imported_star_schema_matches_original_after_refresh(
    spark, first, loaded, later, tmp_path
):
    refresh_dimension(later, loaded, OPERATOR, RUN_DATE)
    export_folder = ParquetFolder(str(tmp_path / "plain"))
    imported = Warehouse.open(spark)
    for table in STAR:
        loaded.read(table).filter(F.col(table.key) > 0).write.parquet(
            export_folder.path(table.name)
        )
    import_star(export_folder, imported)
    with pytest.raises(ValueError, match="after 2024-01-19"):
        refresh_dimension(first, imported, OPERATOR, EVE)
    for warehouse in (loaded, imported):
        refresh(later, warehouse, date(2024, 1, 21))
    for table in STAR:
        assert sorted_rows(imported.read(table)) == sorted_rows(loaded.read(table))

    orphan = loaded.read(FACT_ENVIO_TAP).filter("id_hecho = 2")
    orphan = orphan.withColumn("sk_operador", F.col("sk_operador") + 99)
    orphan.write.mode("append").parquet(export_folder.path(FACT_ENVIO_TAP.name))
    with pytest.raises(LoadError, match="sk_operador"):
        import_star(export_folder, imported)
    assert imported.reopen().contents(FACT_ROAMING).rows == 4


def test_failed_refresh_preserves_committed_tables_and_watermark(loaded, later):
    with stopping(loaded, {DIM_TARIFA: None}) as failing_warehouse:
        refresh(later, failing_warehouse, RUN_DATE)
    steps = read_run_log(loaded.reopen()).filter("job = 'refresh'")
    assert sorted_rows(
        steps.selectExpr("table_name", "error IS NOT NULL AS failed")
    ) == [
        ("dim_operador", False),
        ("dim_tarifa", True),
        ("dim_tasa_cambio", False),
    ]
    assert (loaded.contents(DIM_OPERADOR).rows, loaded.contents(DIM_TARIFA).rows) == (
        6,
        4,
    )

    with stopping(
        loaded, {FACT_ROAMING: F.col("sk_fecha") == 20240120}
    ) as failing_warehouse:
        refresh(later, failing_warehouse, RUN_DATE)
    assert get_high_watermark(loaded.reopen(), FACT_ROAMING) == 20240115


def test_facts_with_orphaned_keys_are_never_published(first, loaded):
    def inject_invalid_date_key(usage, calendar):
        return screen_usage(usage, calendar).withColumn("sk_fecha", F.lit(20240230))

    stored = [loaded.contents(table) for table in STAR]
    with pytest.raises(LoadError, match="sk_fecha"):
        full_load(
            first,
            loaded,
            facts=[replace(INITIAL_USAGE, screen=inject_invalid_date_key)],
        )
    assert [loaded.reopen().contents(table) for table in STAR] == stored


def test_initial_ids_are_contiguous_when_scan_partitioning_changes(first, loaded):
    batch = Portion.of(loaded, INITIAL_USAGE, first.usage())
    load_facts(loaded, batch._replace(task_sizes=Counter({7: 2})))
    assert sorted_rows(loaded.read(FACT_ROAMING), "id_hecho") == [(1,), (2,)]


def test_replacing_dimension_truncates_only_dependent_facts(loaded, later):
    full_load(later, loaded, [TARIFF], [])
    assert (loaded.read(FACT_ROAMING).count(), loaded.read(FACT_ENVIO_TAP).count()) == (
        0,
        1,
    )


def test_refresh_requires_initial_load(first, warehouse):
    with pytest.raises(LoadError, match="initial load"):
        refresh(first, warehouse, RUN_DATE)


def test_strict_load_writes_all_or_nothing(spark, first, warehouse, tmp_path):
    assert set(
        sorted_rows(warehouse_strict_load(spark, first, warehouse), "written")
    ) == {(False,)}
    assert not list_files(warehouse)
    valid_folder = write_sources(
        tmp_path / "fit", **FIRST | {"byte_camel_sv": [event(None, "nobody")]}
    )
    assert set(
        sorted_rows(warehouse_strict_load(spark, valid_folder, warehouse), "written")
    ) == {(True,)}
    assert sorted_rows(warehouse.read(FACT_ROAMING), "sk_fecha", "sk_operador") == [
        (-1, -1)
    ]


def test_stored_rejects_match_strict_load_report(spark, odd_folder):
    stored = rejected_rows_by_reason(spark, odd_folder).groupBy("table_name", "reason")
    outcomes = sorted_rows(run_crosscheck(odd_folder, "warehouse_strict_load"))
    expected = [row[:3] for row in outcomes if row[1] != "accepted"]
    assert sorted_rows(stored.agg(F.sum("rejected_rows"))) == expected


def test_missing_tables_and_columns_fail_before_anything_is_written(
    spark, first, warehouse
):
    with pytest.raises(SourceError, match="cannot read"):
        full_load(Sources.open(spark, f"{first.origin.folder}/nowhere"), warehouse)
    events_path = first.origin.path("byte_camel_sv")
    pq.write_table(pq.read_table(events_path).drop_columns("monto_sdr"), events_path)
    with pytest.raises(SourceError, match="byte_camel_sv lacks the columns monto_sdr"):
        stage_usage(spark, first, warehouse)
    assert not list_files(warehouse)


def test_merge_rewrites_only_affected_month_partitions(
    spark, first, warehouse, tmp_path
):
    folder = write_sources(tmp_path / "february", byte_camel_sv=[event("2024-02-01")])
    january, february = (
        summarise_usage(s.usage()) for s in (first, Sources.open(spark, folder))
    )
    assert merge_usage_batch(warehouse, 2, january)
    files = set(warehouse.read(DAILY_USAGE).inputFiles())
    assert merge_usage_batch(warehouse, 3, february)
    assert files < set(warehouse.read(DAILY_USAGE).inputFiles())
    assert merge_usage_batch(warehouse, 1, january)
    assert not merge_usage_batch(warehouse, 2, january)
    summary = sorted_rows(
        warehouse.read(DAILY_USAGE), "records", "batches", "last_batch"
    )
    assert (summary, warehouse.contents(DAILY_USAGE).rows) == (
        [(1, 1, 3), (2, 2, 2)],
        2,
    )


def test_upsert_reports_changes_and_is_idempotent(first, later, warehouse):
    def upsert(sources: Sources, day: int) -> tuple:
        changes = upsert_tariffs(
            warehouse, sources.table("tarifas"), date(2024, 1, day)
        )
        return changes["inserted"], changes["updated"], changes["flagged"]

    assert upsert(first, 1) == (3, 0, 0)
    assert upsert(later, 2) == (1, 2, 0)
    assert upsert(first, 3) == (0, 2, 1)
    stored = sorted_rows(warehouse.read(CURRENT_TARIFFS))
    assert upsert(first, 3) == (0, 0, 0)
    assert sorted_rows(warehouse.read(CURRENT_TARIFFS)) == stored
    with pytest.raises(ValueError, match="older"):
        upsert(later, 2)
