"""Tests for maintenance jobs on a populated warehouse, run individually and in sequence."""

from datetime import date

import pytest

from starload.cli import main
from starload.functions.dates import Calendar
from starload.operators.constraints import ConstraintError
from starload.operators.relational import literal_table
from starload.plans.calendar_extension import widen_calendar
from starload.plans.changed_days import reload_changed_days
from starload.plans.compaction import compact
from starload.plans.dimensions import OPERATOR, TARIFF
from starload.plans.drills import stopping
from starload.plans.facts import INITIAL_USAGE, INCREMENTAL_USAGE
from starload.plans.file_updates import merge_transmissions, read_tracked_transmissions
from starload.plans.full_load import full_load
from starload.plans.incremental import (
    append_facts,
    backfill,
    refresh,
    refresh_dimension,
)
from starload.plans.loading import get_high_watermark
from starload.plans.model import (
    DIM_TARIFA,
    DIM_TIEMPO,
    FACT_ENVIO_TAP,
    FACT_ROAMING,
    FACTS,
    STAR,
)
from starload.plans.repairs import (
    find_unrepairable_facts,
    rekey_facts,
    rekey_usage_tariffs,
    repair_usage_keys,
    store_edited_history,
)
from starload.plans.retention import ARCHIVE_SUMMARY, ARCHIVED_USAGE, archive_usage
from starload.plans.rollback import roll_back
from starload.plans.runs import LoadError
from starload.plans.upkeep import find_integrity_violations
from starload.sources.schemas import TRANSMISSIONS
from tests.support import sorted_rows
from tests.test_late_data import event

OPERATORS = [("A", "Alfa", "activo")]
TARIFFS = [(1, "gprs", "1", "SDR", "2024-01-01", "2024-12-31")]


def snapshot_tables(warehouse) -> list:
    tables = [tbl for table in STAR for tbl in (table, table.rejects)]
    return [
        (warehouse.contents(table).rows, sorted_rows(warehouse.read(table)))
        for table in tables
    ]


def test_full_load_calendar_applies_to_incremental_loads(sources_of, warehouse):
    events = [event("2031-05-01"), event("2030-12-31")]
    calendar = Calendar(date(2031, 1, 1), date(2032, 12, 31))
    rates = [(1, "SDR", "USD", "1.3", "2024-01-01")]
    sources = sources_of(byte_camel_sv=events, tasa_de_cambio=rates)
    full_load(sources, warehouse, facts=[INITIAL_USAGE], calendar=calendar)
    new_sources = sources_of(
        byte_camel_sv=[*events, event("2032-12-31 23:59"), event("2033-01-01")]
    )
    append_facts(new_sources, warehouse.reopen(), INCREMENTAL_USAGE)
    facts_df = warehouse.read(FACT_ROAMING)
    assert sorted_rows(facts_df, "sk_fecha", "sk_tasa") == [
        (20310501, 1),
        (20321231, 1),
    ]
    assert sorted_rows(warehouse.read(FACT_ROAMING.rejects), "date_key") == [
        (20301231,),
        (20330101,),
    ]


def test_calendar_extension_recovers_only_valid_in_range_rejects(sources_of, warehouse):
    events = [
        event(ts) for ts in ("2024-01-15", "2019-12-31", "2019-12-31", "1970-01-01")
    ]
    files = [
        ("A", created, sent, status, 1, "1", 1, "2024-01-01")
        for created, sent, status in [
            (None, "2019-06-01", "env"),
            ("2019-06-01", "1970-01-01", "env"),
            ("2019-06-01", None, "x" * 31),
        ]
    ]
    sources = sources_of(
        byte_camel_sv=events, byte_envio_tap_log=files, operadores=OPERATORS
    )
    full_load(sources, warehouse)
    before = {table: warehouse.contents(table) for table in STAR}
    with stopping(warehouse, {FACT_ENVIO_TAP: None}) as failing_warehouse:
        widen_calendar(failing_warehouse, date(2019, 1, 1), date(2025, 1, 1))
    assert {table: warehouse.reopen().contents(table) for table in STAR} == before

    assert (
        main(["extend-calendar", warehouse.root.path, "2019-01-01", "2025-01-01"]) == 0
    )
    assert warehouse.reopen().contents(DIM_TIEMPO).rows == before[DIM_TIEMPO].rows + 365
    assert all(
        set(old.parts) <= set(warehouse.contents(t).parts) for t, old in before.items()
    )
    facts = sorted_rows(
        warehouse.read(FACT_ROAMING), "id_hecho", "sk_fecha", "sk_operador"
    )
    assert facts == [(1, 20240115, 1), (2, 20191231, 1), (3, 20191231, 1)]
    assert sorted_rows(warehouse.read(FACT_ENVIO_TAP), "sk_fecha_envio") == [
        (20190601,)
    ]
    rejects = [
        sorted_rows(warehouse.read(table.rejects), "column_name") for table in FACTS
    ]
    assert rejects == [
        [("fecha_transaccion",)],
        [("estado_envio",), ("fecha_envio_ftp",)],
    ]
    assert [warehouse.contents(table.rejects).rows for table in FACTS] == [1, 2]
    assert find_integrity_violations(warehouse).isEmpty()

    rerun_report = widen_calendar(warehouse, date(2019, 1, 1), date(2025, 1, 1))
    assert [step.rows_added for step in rerun_report.steps] == [0, 0, 0]


def test_rekey_applies_edited_history_and_survives_reload(spark, sources_of, warehouse):
    times = [None, "2023-12-31", "2024-02-29", "2024-03-01", "2024-03-31", "2024-04-01"]
    sources = sources_of(byte_camel_sv=map(event, times), tarifas=TARIFFS)
    full_load(sources, warehouse, facts=[INITIAL_USAGE])
    march_rows = [(2, 1, "SMS", 5, "SDR", date(2024, 3, 1), date(2024, 3, 31))]
    edited_df = warehouse.read(DIM_TARIFA).union(
        literal_table(spark, march_rows, DIM_TARIFA.schema)
    )
    with pytest.raises(ConstraintError, match="lacks 1 of the stored versions"):
        store_edited_history(warehouse, TARIFF, edited_df.filter("sk_tarifa <> 1"))

    store_edited_history(warehouse, TARIFF, edited_df)
    unchanged_parts = warehouse.contents(FACT_ROAMING).parts_of([-1, 202402, 202404])
    actual = sorted_rows(
        rekey_usage_tariffs(warehouse), "sk_fecha", "costo_unidad", "moved"
    )
    assert [row[1:] for row in actual] == [
        (1, 0),
        (0, 1),
        (1, 0),
        (5, 1),
        (5, 1),
        (1, 0),
    ]
    assert set(unchanged_parts) < set(warehouse.contents(FACT_ROAMING).parts)
    assert rekey_facts(warehouse, TARIFF).count == 0
    assert reload_changed_days(sources, warehouse, [INCREMENTAL_USAGE]) == {
        FACT_ROAMING: []
    }


def test_backfill_preserves_repaired_dimension_keys(sources_of, warehouse, caplog):
    events = [
        event("2024-01-05"),
        event("2024-01-15"),
        event("2024-01-16", operator=None),
    ]
    full_load(sources_of(byte_camel_sv=events), warehouse, facts=[INITIAL_USAGE])
    sources = sources_of(byte_camel_sv=events, tarifas=TARIFFS, operadores=OPERATORS)
    for dimension in (OPERATOR, TARIFF):
        refresh_dimension(sources, warehouse, dimension, date(2024, 2, 1))
    assert repair_usage_keys(warehouse).count() == 3
    assert sorted_rows(find_unrepairable_facts(warehouse), "sk_fecha") == [(20240116,)]
    assert "1 facts lack both a member and an id" in caplog.text

    repaired_rows = sorted_rows(warehouse.read(FACT_ROAMING).drop("id_hecho"))
    backfill(sources, warehouse, 20240110, [INCREMENTAL_USAGE])
    assert sorted_rows(warehouse.read(FACT_ROAMING).drop("id_hecho")) == repaired_rows


def test_rollback_restores_all_tables(sources_of, warehouse):
    expiring_tariff = (2, "gprs", "1", "SDR", "2024-01-01", "2024-01-19")
    tariffs = [(1, "gprs", "1", "SDR", "2024-01-01"), expiring_tariff]
    events = [event("2024-01-15"), event("2036-02-07")]
    initial_sources = sources_of(tarifas=tariffs, byte_camel_sv=events)
    full_load(initial_sources, warehouse, run_date=date(2024, 1, 15))
    before = snapshot_tables(warehouse)
    late_reject = "A", 1, "2036-02-07", "1", "1", "2024-01-18"
    bad_sources = sources_of(
        tarifas=[(1, "gprs", "9", "SDR"), expiring_tariff, (3, None)],
        byte_camel_sv=[*events, event("2024-01-20"), late_reject],
    )
    refresh(bad_sources, warehouse, date(2024, 1, 20))
    after = snapshot_tables(warehouse)
    for table in (DIM_TARIFA, FACT_ROAMING):
        compact(warehouse, table)

    with stopping(warehouse, {DIM_TARIFA: None}) as failing_warehouse:
        roll_back(failing_warehouse, date(2024, 1, 1))
    assert snapshot_tables(warehouse.reopen()) == after
    assert roll_back(warehouse, date(2024, 1, 1)) == [date(2024, 1, 20)]
    assert (
        snapshot_tables(warehouse) == before
        and roll_back(warehouse, date(2024, 1, 1)) == []
    )

    refresh(bad_sources, warehouse, date(2024, 1, 20))
    assert snapshot_tables(warehouse) == after
    backfill(bad_sources, warehouse, 20240101, [INCREMENTAL_USAGE])
    with pytest.raises(LoadError, match="reworked"):
        roll_back(warehouse, date(2024, 1, 20))


def test_archived_facts_are_not_lost_duplicated_or_reloaded(sources_of, warehouse):
    events = [event(ts) for ts in (None, "2023-12-31", "2023-12-31", "2024-01-15")]
    sources = sources_of(byte_camel_sv=events)
    full_load(sources, warehouse, facts=[INITIAL_USAGE])
    facts = sorted_rows(warehouse.read(FACT_ROAMING))
    with stopping(warehouse, {ARCHIVE_SUMMARY: None}) as failing_warehouse:
        archive_usage(failing_warehouse, 202402)
    reports = [
        archive_usage(warehouse.reopen(), month) for month in (202402, 202402, 202401)
    ]
    assert [report.rows_added for report in reports] == [3, 0, 0]
    assert (
        sorted_rows(warehouse.read(FACT_ROAMING).union(warehouse.read(ARCHIVED_USAGE)))
        == facts
    )
    summary_df = warehouse.read(ARCHIVE_SUMMARY)
    assert sorted_rows(summary_df, "anio_mes", "facts") == [(202312, 2), (202401, 1)]

    assert get_high_watermark(warehouse, FACT_ROAMING) == 20240115
    with pytest.raises(LoadError, match="archived"):
        backfill(sources, warehouse, 20240101)
    new_sources = sources_of(byte_camel_sv=[*events, event("2024-02-01")])
    assert reload_changed_days(new_sources, warehouse, [INCREMENTAL_USAGE]) == {
        FACT_ROAMING: [20240201]
    }
    assert sorted_rows(warehouse.read(FACT_ROAMING), "id_hecho")[-1] == (5,)


def test_merge_minimizes_updates_for_duplicate_transmissions(sources_of, warehouse):
    def make_log_df(*statuses: str):
        rows = [
            (None, "2024-01-15", None, status, 5, None, 1, "2024-01-15")
            for status in statuses
        ]
        return sources_of(byte_envio_tap_log=rows).table(TRANSMISSIONS)

    full_load(sources_of(), warehouse)
    merge_transmissions(warehouse, make_log_df("PEN", "PEN", "PEN", "ERR"), 1)
    original_ids = sorted_rows(warehouse.read(FACT_ENVIO_TAP), "id_hecho")
    updates_df = make_log_df("pen ", "ENV", "ENV", "RECH", "RECH", "x" * 31)
    report = merge_transmissions(warehouse, updates_df, 2)
    assert (report.changes, report.rejected) == ({"2": {"new": 1, "changed": 3}}, 1)
    facts_df = read_tracked_transmissions(warehouse)
    contents = warehouse.contents(FACT_ENVIO_TAP)
    assert sorted_rows(facts_df.filter("inserted_in = 1"), "id_hecho") == original_ids
    assert sorted_rows(facts_df, "estado_envio", "inserted_in", "updated_in") == [
        *[("ENV", 1, 2)] * 2,
        ("PEN", 1, None),
        ("RECH", 1, 2),
        ("RECH", 2, None),
    ]
    merge_transmissions(warehouse, updates_df, 3)
    assert warehouse.contents(FACT_ENVIO_TAP) == contents
