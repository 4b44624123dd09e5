"""Tests for jobs with no exact SQL equivalent: estimates, samples, cross rates, matching, migration."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest

from starload.legacy import model as legacy
from starload.legacy.loads import legacy_load
from starload.legacy.migration import migrate, reconcile_migration
from starload.plans.facts import with_natural_keys
from starload.plans.incremental import backfill, refresh
from starload.plans.model import DIM_OPERADOR, DIM_TARIFA, FACT_ENVIO_TAP, FACT_ROAMING
from starload.plans.runs import LoadError
from starload.plans.upkeep import find_integrity_violations
from starload.quality.charge_audits import usage_audit_sample
from starload.quality.profiles import approx_arrival_delay
from starload.reports.activity import approx_active_members
from starload.reports.matching import match_usage_to_tap_files
from starload.reports.rates import cross_rates_to_usd
from starload.sources.operational import Sources
from tests.support import (
    assert_rows,
    assert_same_table,
    run_crosscheck,
    collect_records,
    sorted_rows,
    write_sources,
)


def test_approx_active_members_are_close_to_exact_counts(spark, folder):
    estimates = sorted_rows(approx_active_members(spark, folder))
    exact = sorted_rows(run_crosscheck(folder, "exact_active_members"))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for estimated, expected in zip(estimates, exact):
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
        assert [count == 0 for count in estimated[3:]] == [
            count == 0 for count in expected[3:]
        ]


def test_arrival_delay_percentiles_are_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in collect_records(run_crosscheck(folder, "dated_usage")):
        arrival = row["fecha_registro"]
        delay = (arrival - row["fecha_transaccion"]) // timedelta(seconds=1)
        groups[row["service"], arrival.year * 100 + arrival.month].append(delay)
    result = sorted_rows(approx_arrival_delay(spark, folder))
    assert len(result) == 4 * len(groups)
    for service, month, percentile, count, delay in result:
        delays = sorted(groups[service, month])
        min_rank = bisect_left(delays, delay) + 1
        max_rank = bisect_right(delays, delay)
        tolerance = count / 500 + 1
        assert count == len(delays) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_audit_sample_draws_source_records_from_every_stratum(spark, folder):
    columns = "id_tarifa_aplicada", "fecha_transaccion", "monto_sdr", "fecha_registro"
    usage = sorted_rows(
        run_crosscheck(folder, "all_usage"), "service", "partner", *columns
    )
    sizes = Counter(row[:2] for row in usage)
    sample = sorted_rows(usage_audit_sample(spark, folder))
    assert Counter(row[:-1] for row in sample) <= Counter(usage)
    assert Counter(row[:2] for row in sample) == {
        key: min(n, 20) for key, n in sizes.items()
    }
    assert all(row[-1] == sizes[row[:2]] for row in sample)


def test_cross_rates_use_shortest_conversion_path(spark, folder):
    columns = (
        "fecha_desde",
        "nk_id_tasa",
        "moneda_origen",
        "moneda_destino",
        "factor_cambio",
    )
    rates = sorted_rows(run_crosscheck(folder, "load_dim_tasa_cambio"), *columns)
    quotes = defaultdict(list)
    for valid_from, _, origin, destination, factor in rates:
        if factor > 0 and origin != destination and "N/D" not in (origin, destination):
            quotes[valid_from.date()].append((origin, destination, float(factor)))

    edges, expected = {}, []
    for day, new_quotes in quotes.items():
        for origin, destination, factor in new_quotes:
            edges[origin, destination], edges[destination, origin] = factor, 1 / factor
        usd_rates = {"USD": 1.0}
        frontier = {"USD"}
        hops = 0
        while frontier:
            previous_frontier = frontier
            frontier = set()
            hops = hops + 1
            for (currency, next_currency), multiplier in sorted(edges.items()):
                if next_currency in previous_frontier and currency not in usd_rates:
                    usd_rates[currency] = multiplier * usd_rates[next_currency]
                    frontier.add(currency)
                    expected.append(
                        (day, currency, hops, next_currency, usd_rates[currency])
                    )
    assert_rows(sorted_rows(cross_rates_to_usd(spark, folder)), expected)


def test_matches_usage_records_to_tap_files(spark, tmp_path):
    def event(
        day: int, sdr: int, operator: str | None = "a", arrival: int | None = None
    ) -> tuple:
        return (
            operator,
            1,
            datetime(2024, 1, day),
            sdr,
            sdr,
            datetime(2024, 1, arrival or day),
        )

    def tap_file(day: int, status: str, count: int, sdr: int) -> tuple:
        return (
            "A",
            datetime(2024, 1, day, 5),
            None,
            status,
            count,
            sdr,
            1,
            datetime(2024, 2, 1),
        )

    folder = write_sources(
        tmp_path,
        byte_camel_sv=[
            *(event(day, sdr=day) for day in (1, 2, 3, 5, 7, 8, 10, 20)),
            event(1, sdr=1, arrival=4),
            event(9, sdr=9, operator=None),
        ],
        byte_envio_tap_log=[
            tap_file(2, "ERR", 2, 1 + 2),
            tap_file(4, "ENV", 2, 1 + 2),
            tap_file(5, "RECH", 2, 3 + 5),
            tap_file(8, "ENV", 1, 8),
            tap_file(10, "ENV", 2, 9 + 10),
        ],
    )
    matched_df = match_usage_to_tap_files(spark, folder).selectExpr(
        "int(monto_sdr)", "copies", "day(file_created)", "file_delivered", "match"
    )
    assert sorted_rows(matched_df) == [
        (1, 2, 2, True, "exact"),
        (2, 1, 2, True, "exact"),
        (3, 1, 5, False, "exact"),
        (5, 1, 5, False, "exact"),
        (7, 1, None, None, "missing_file"),
        (8, 1, 8, True, "exact"),
        (9, 1, None, None, "no_operator"),
        (10, 1, 10, True, "approximate"),
        (20, 1, None, None, "not_billed_yet"),
    ]


def test_matching_accounts_for_every_record(spark, folder):
    matched = collect_records(match_usage_to_tap_files(spark, folder))
    assert (
        sum(row["copies"] for row in matched)
        == run_crosscheck(folder, "all_usage").num_rows
    )
    rows_by_file = defaultdict(list)
    for row in matched:
        if row["file_created"]:
            file_key = (
                row["id_operador"],
                row["file_created"],
                row["file_records"],
                row["file_sdr"],
            )
            rows_by_file[file_key].append(row)
    for (_, _, count, sdr), rows in rows_by_file.items():
        totals = len(rows), sum(row["monto_sdr"] or 0 for row in rows)
        shortfall = [
            None if logged is None else logged - n
            for logged, n in zip((count, sdr), totals)
        ]
        assert count is None or len(rows) <= count
        assert all(
            [row["short_records"], row["short_sdr"]] == shortfall for row in rows
        )
        assert all(
            (row["match"] == "exact") == (totals == (count, sdr)) for row in rows
        )


def test_matching_accuracy_against_ground_truth(spark, tmp_path):
    # The tariff ID serves as a record ID. Some records have no operator and some files are unlogged.
    rng, events, log, expected = Random(0), [], [], {}
    for operator in "ABCDEFGH":
        now = datetime(2024, 1, 1)
        for _ in range(40):
            batch = []
            for _ in range(rng.randint(8, 30)):
                now += timedelta(minutes=rng.randint(1, 240))
                operator_id = operator if rng.random() > 0.02 else None
                batch.append(
                    (
                        operator_id,
                        len(events) + len(batch),
                        now,
                        rng.randint(1, 9999),
                        1,
                        now,
                    )
                )
            created, is_logged = (
                now + timedelta(hours=rng.uniform(0, 9)),
                rng.random() > 0.05,
            )
            events += batch
            expected |= {
                event[1]: created if is_logged else None for event in batch if event[0]
            }
            if is_logged:
                log.append(
                    (
                        operator,
                        created,
                        None,
                        "ENV",
                        len(batch),
                        sum(e[3] for e in batch),
                    )
                )

    folder = write_sources(tmp_path, byte_camel_sv=events, byte_envio_tap_log=log)
    matched = collect_records(match_usage_to_tap_files(spark, folder))
    actual = {row["id_tarifa_aplicada"]: row for row in matched}
    num_correct = sum(
        ts is not None and actual[n]["file_created"] == ts for n, ts in expected.items()
    )
    assert num_correct >= 0.96 * sum(
        row["file_created"] is not None for row in actual.values()
    )
    assert num_correct >= 0.96 * sum(ts is not None for ts in expected.values())
    unlogged = [actual[n]["missing_before"] for n, ts in expected.items() if ts is None]
    assert sum(group is not None for group in unlogged) >= 0.8 * len(unlogged)


def test_migration_matches_direct_load_when_legacy_load_is_lossless(
    spark, warehouse, tmp_path
):
    ts = "2024-01-05 09:00"
    folder = write_sources(
        tmp_path / "sources",
        pais=[("es", " España", " +34")],
        operadores=[("a", " Alfa", "activo", "es"), ("b", None, "activo", None)],
        tarifas=[
            (1, "gprs", "0.5", "sdr", "2023-01-01"),
            (2, "sms", "1", None, "2023-01-01"),
        ],
        tasa_de_cambio=[(7, "SDR", "USD", "1.3", "2024-01-05 12:00")],
        byte_camel_sv=[("A", 1, ts, "2", "3", ts), ("ghost", 2, None, None, "3", ts)],
        byte_envio_tap_log=[
            ("b", ts, ts, "env", 5, "2", 1, ts),
            ("a", ts, None, "PEN", 5, "2", 2, ts),
            ("a", ts, None, None, 5, "2", 2, ts),
        ],
    )
    sources = Sources.open(spark, folder)
    legacy_wh = legacy.open_legacy_warehouse(spark, warehouse)
    legacy_load(sources, legacy_wh)
    migrate(legacy_wh, warehouse, sources.table("tasa_de_cambio"))
    for table in (DIM_OPERADOR, DIM_TARIFA):
        assert_same_table(
            warehouse.read(table), run_crosscheck(folder, f"load_{table.name}")
        )
    for table, statement in (
        (FACT_ROAMING, "usage_facts"),
        (FACT_ENVIO_TAP, "transmission_facts"),
    ):
        facts_df = with_natural_keys(warehouse, table).drop("id_hecho")
        assert_same_table(facts_df, run_crosscheck(folder, statement))

    migrate(legacy_wh, warehouse)
    assert set(sorted_rows(warehouse.read(FACT_ROAMING), "sk_tasa")) == {(-1,)}


def test_migration_preserves_fact_ids_and_charges(spark, odd_folder, warehouse):
    legacy_wh = legacy.open_legacy_warehouse(spark, warehouse)
    with pytest.raises(LoadError, match="no warehouse"):
        migrate(legacy_wh, warehouse)
    legacy_load(Sources.open(spark, odd_folder), legacy_wh)
    migrate(legacy_wh, warehouse)
    totals_df = reconcile_migration(legacy_wh, warehouse).filter(
        "table_name LIKE 'fact%'"
    )
    assert sorted_rows(totals_df, "old_rows", "old_sdr") == sorted_rows(
        totals_df, "new_rows", "new_sdr"
    )
    legacy_df = legacy_wh.read(legacy.FACT_ROAMING)
    columns = "id_hecho", "monto_sdr"
    assert sorted_rows(warehouse.read(FACT_ROAMING), *columns) == sorted_rows(
        legacy_df, *columns
    )
    assert find_integrity_violations(warehouse).isEmpty()


def test_refresh_after_migration_does_not_drop_or_duplicate_files(
    spark, warehouse, tmp_path
):
    days = [(6, 20), (10, 11), (15, 16), (25, 26)]
    log = [
        ("a", f"2024-01-{created:02}", f"2024-01-{sent}", "ENV", created)
        for created, sent in days
    ]
    sources = Sources.open(
        spark, write_sources(tmp_path / "sources", byte_envio_tap_log=log)
    )
    legacy_wh = legacy.open_legacy_warehouse(spark, warehouse)
    legacy_load(sources.timed_through(date(2024, 1, 8)), legacy_wh)
    migrate(legacy_wh, warehouse, cut_over=20240108)
    for day in (date(2024, 1, 12), date(2024, 1, 30)):
        refresh(sources.timed_through(day), warehouse, day)
    stored = sorted_rows(warehouse.read(FACT_ENVIO_TAP), "cantidad_cdrs_incluidos")
    assert stored == [(created,) for created, _ in days]
    with pytest.raises(LoadError, match="migrated facts through 20240120"):
        backfill(sources, warehouse, 20240110)
