"""Tests for late, duplicate and out-of-order deliveries, changed days, extracts and streams."""

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from starload.cli import main
from starload.functions.dates import OPEN_END, OPEN_START
from starload.operators.lookups import BROADCAST_ROWS_CONF
from starload.operators.membership import (
    bloom_prefilter,
    replicate_rows,
    find_surplus_rows,
)
from starload.plans.changed_days import digest_table, reload_changed_days
from starload.plans.deliveries import (
    LANDED_USAGE,
    read_delivered_usage,
    ingest_delivery,
)
from starload.plans.dimensions import OPERATOR, RATE, TARIFF
from starload.plans.drills import stopping
from starload.plans.facts import INITIAL_USAGE, INCREMENTAL_USAGE
from starload.plans.full_load import full_load
from starload.plans.incremental import append_facts, backfill, refresh_dimension
from starload.plans.model import DIM_OPERADOR, DIM_TARIFA, FACT_ROAMING
from starload.plans.runs import LoadError
from starload.plans.splicing import (
    LATE_OPERATORS,
    LATE_RATES,
    LATE_TARIFFS,
    read_history_as_of,
    register_applied_extracts,
    backfill_extract,
    splice_late_extracts,
    splice_late_rates,
    splice_late_tariffs,
    read_version_states,
)
from starload.sources.operational import Sources
from starload.sources.schemas import LONG
from tests.support import (
    assert_same_table,
    run_crosscheck,
    collect_records,
    sorted_rows,
    write_sources,
)
from tests.test_operators import table


def event(time: str | None, charge: str = "2", operator: str | None = "A") -> tuple:
    return operator, 1, time, charge, "3", "2024-01-01"


@pytest.mark.parametrize("stored_rows", [100_000, 2_000_000])
def test_bloom_prefilter_prunes_stored_rows_without_shuffle(
    spark, plan_of, stored_rows
):
    exprs = "id", "if(id % 2 = 0, NULL, string(id)) AS text"
    stored, batch = (
        spark.range(*ids).selectExpr(*exprs) for ids in ([stored_rows], [-5000, 5000])
    )
    filtered = bloom_prefilter(stored, batch, ["id", "text"], 10_000)
    matches, false_positives = filtered.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert matches == 5000 and false_positives < stored_rows / 400
    assert "Exchange" not in plan_of(filtered).partition("Range (0")[0]


@pytest.mark.parametrize("broadcast_rows", [0, 3, 1000])
def test_surplus_rows_match_except_all_for_any_bloom_filter_size(
    spark, settings, broadcast_rows
):
    settings(BROADCAST_ROWS_CONF, broadcast_rows)
    rng, values = Random(0), [None, *range(12)]
    batch, stored = (
        table(spark, (rng.choices(values, k=2) for _ in range(300)), a=LONG, b=LONG)
        for _ in range(2)
    )
    actual = replicate_rows(find_surplus_rows(batch, stored, 300), 300).drop("copy")
    assert sorted_rows(actual) == sorted_rows(batch.exceptAll(stored))


def test_replicate_rows_distributes_large_counts_across_tasks(spark):
    copies = replicate_rows(table(spark, [(7, 750_001)], a=LONG, copies=LONG), 750_001)
    aggregates = F.count("*"), F.sum("copy"), F.count_distinct("task")
    count, total, tasks = (
        copies.withColumn("task", F.spark_partition_id()).agg(*aggregates).first()
    )
    assert (count, total) == (750_001, 750_001 * 375_001) and tasks > 3


def test_deduplicates_overlapping_deliveries_but_keeps_genuine_repeats(
    sources_of, warehouse
):
    first = [event("2024-01-15 10:00"), event(None, operator=None), event("2023-12-01")]
    second = [
        first[0],
        event("2024-01-15 10:00", operator=" a"),
        first[1],
        event("2024-02-01"),
    ]
    deliveries = [
        sources_of(byte_camel_sv=rows).usage() for rows in (first, second, [])
    ]
    assert ingest_delivery(warehouse, deliveries[0], date(2024, 3, 4)).rows_added == 3
    with stopping(warehouse, {LANDED_USAGE: F.lit(True)}) as failing_warehouse:
        ingest_delivery(failing_warehouse, deliveries[1], date(2024, 3, 11))
    report = ingest_delivery(warehouse.reopen(), deliveries[1], date(2024, 3, 11))
    assert (report.extracted, report.rows_added, report.stored_rows) == (4, 2, 5)
    added = read_delivered_usage(warehouse).filter("delivered_on = '2024-03-11'")
    times = [datetime(2024, 1, 15, 10), datetime(2024, 2, 1)]
    assert sorted_rows(added, "fecha_transaccion") == [*zip(times)]

    folders = warehouse.root.names(LANDED_USAGE.name)
    assert not any(
        ingest_delivery(warehouse, df, date(2024, 3, 18)).rows_added
        for df in deliveries
    )
    assert warehouse.root.names(LANDED_USAGE.name) == folders


def test_reloads_only_changed_days(sources_of, warehouse):
    unchanged = [
        event(time) for time in ("2023-12-01", "2024-01-05", "2024-01-05", "1970-01-01")
    ]
    before = [event("2024-01-06"), event("2024-01-07"), *[event("2024-02-01")] * 2]
    before += [event("2036-02-07")]
    after = [
        event("2024-01-06", "2.0001"),
        event("2024-02-01"),
        event("2024-03-01"),
        event(None),
    ]
    after += [event("2019-12-31")] * 2
    full_load(
        sources_of(byte_camel_sv=unchanged + before), warehouse, facts=[INITIAL_USAGE]
    )
    is_unchanged = F.col("sk_fecha").isin(20231201, 20240105)
    stored = warehouse.contents(FACT_ROAMING)
    unchanged_facts = sorted_rows(warehouse.read(FACT_ROAMING).filter(is_unchanged))

    corrected = sources_of(byte_camel_sv=after + unchanged[::-1])
    with stopping(warehouse, {FACT_ROAMING: None}) as failing_warehouse:
        reload_changed_days(corrected, failing_warehouse, [INCREMENTAL_USAGE])
    assert warehouse.reopen().contents(FACT_ROAMING) == stored
    days = reload_changed_days(corrected, warehouse, [INCREMENTAL_USAGE])[FACT_ROAMING]
    assert days == [-1, 20240106, 20240107, 20240201, 20240301]

    facts = warehouse.read(FACT_ROAMING)
    contents = warehouse.contents(FACT_ROAMING)
    assert sorted_rows(facts.filter(is_unchanged)) == unchanged_facts
    assert contents.parts_of([202312]) == stored.parts_of([202312])
    assert sorted_rows(facts.filter(~is_unchanged), "sk_fecha") == [
        *zip(days[:2] + days[3:])
    ]
    assert contents.rows == len(set(sorted_rows(facts, "id_hecho"))) == 7
    rejected = warehouse.read(FACT_ROAMING.rejects)
    assert sorted_rows(rejected, "date_key") == [(19700101,), (20191231,), (20191231,)]

    assert reload_changed_days(corrected, warehouse, [INCREMENTAL_USAGE]) == {
        FACT_ROAMING: []
    }
    digest_folders = sorted_rows(warehouse.read(digest_table(FACT_ROAMING)), "folder")
    assert {folder for (folder,) in digest_folders} == {
        part.folder for part in contents.parts
    }
    backfill(corrected, warehouse, 20240105, [INCREMENTAL_USAGE])
    assert reload_changed_days(corrected, warehouse, [INCREMENTAL_USAGE]) == {
        FACT_ROAMING: []
    }


def test_history_is_correct_and_keys_are_stable_after_each_extract(spark, odd_folder):
    states = splice_late_extracts(spark, odd_folder)
    expected = run_crosscheck(odd_folder, "spliced_operator_states")
    assert_same_table(states.drop("sk_operador", "key_since"), expected)

    rows = collect_records(states)
    previous_by_key = {}
    for arrival in range(1, 5):
        snapshot = [
            row for row in rows if row["known_from"] <= arrival <= row["known_to"]
        ]
        by_key = {row["sk_operador"]: row for row in snapshot}
        assert len(by_key) == len(snapshot)
        new_keys = {key for key, row in by_key.items() if row["key_since"] == arrival}
        assert new_keys == by_key.keys() - previous_by_key.keys()
        for key, previous in previous_by_key.items():
            current = by_key[key]
            start = previous["fecha_inicio_vigencia"]
            assert current["nk_id_operador"] == previous["nk_id_operador"]
            assert (
                current["fecha_inicio_vigencia"]
                <= start
                <= current["fecha_fin_vigencia"]
            )
        previous_by_key = by_key


@pytest.mark.parametrize("order", [(3, 2, 1, 0), (1, 3, 0, 2)])
def test_validity_periods_are_independent_of_extract_order(
    spark, odd_folder, warehouse, order
):
    sources = Sources.open(spark, odd_folder)
    previous_key_pairs = set()
    for day in map(sources.extract_days(OPERATOR.source).__getitem__, order):
        backfill_extract(warehouse, OPERATOR.extract(sources.as_of(day)), day)
        key_pairs = set(
            sorted_rows(warehouse.read(DIM_OPERADOR), "sk_operador", "nk_id_operador")
        )
        assert previous_key_pairs <= key_pairs
        previous_key_pairs = key_pairs
    expected = run_crosscheck(odd_folder, "refresh_dim_operador")
    periods = warehouse.read(DIM_OPERADOR).drop("sk_operador")
    assert_same_table(periods, expected.drop_columns(["sk_operador", "version_no"]))
    outcomes = sorted_rows(
        run_crosscheck(odd_folder, "screened_operators"), "fecha_corte", "outcome"
    )
    reject_reasons = [
        (outcome,) for day, outcome in outcomes if day and outcome != "accepted"
    ]
    assert sorted_rows(warehouse.read(DIM_OPERADOR.rejects), "reason") == sorted(
        reject_reasons
    )


def test_late_tariff_extracts_match_in_order_history(spark, odd_folder, warehouse):
    states = splice_late_tariffs(spark, odd_folder, warehouse)
    expected = run_crosscheck(odd_folder, "refresh_dim_tarifa")
    history = read_history_as_of(warehouse, 4, LATE_TARIFFS)
    assert_same_table(
        history.drop("sk_tarifa"), expected.drop_columns(["sk_tarifa", "version_no"])
    )
    key_pairs = sorted_rows(states, "sk_tarifa", "nk_id_tarifa")
    assert (
        sorted(set(key_pairs))
        == sorted_rows(history, "sk_tarifa", "nk_id_tarifa")
        != key_pairs
    )


def test_late_tariff_extract_respects_initial_version_dates(spark, warehouse, tmp_path):
    days = [date(2024, 1, 10), date(2024, 1, 20), date(2024, 1, 30)]
    prior_days = [day - timedelta(1) for day in days]
    past = date(2023, 1, 1)
    future = date(2024, 6, 1)
    histories = {
        1: (past, None, (1, 2, 1)),
        2: (past, future, (1, 1, 1)),
        3: (future, None, (1, 2, 2)),
        4: (days[1], None, (1, 2, 2)),
    }
    archive = [
        (tariff, "GPRS", price, "SDR", start, end, day)
        for tariff, (start, end, prices) in histories.items()
        for price, day in zip(prices, days)
    ]
    folder = write_sources(tmp_path / "sources", tarifas_cortes=archive)
    sources = Sources.open(spark, folder)
    full_load(sources.as_of(days[0]), warehouse, [TARIFF], [])
    refresh_dimension(sources.as_of(days[2]), warehouse, TARIFF, days[2])
    command = [
        "splice",
        folder,
        warehouse.root.path,
        str(days[1]),
        "--tariffs",
        "--others-applied",
    ]
    assert main(command) == 0

    columns = (
        "sk_tarifa",
        "nk_id_tarifa",
        "costo_unidad",
        TARIFF.history.start,
        TARIFF.history.end,
    )
    assert sorted_rows(warehouse.reopen().read(DIM_TARIFA), *columns)[1:] == [
        (1, 1, 1, past, prior_days[1]),
        (2, 2, 1, past, future),
        (3, 3, 1, future, prior_days[1]),
        (4, 4, 1, days[1], prior_days[1]),
        (5, 2, 1, days[1], OPEN_END),
        (6, 3, 2, days[1], OPEN_END),
        (7, 4, 2, days[1], OPEN_END),
        (8, 1, 2, days[1], prior_days[2]),
        (9, 1, 1, days[2], OPEN_END),
    ]
    with pytest.raises(LoadError, match="was seeded on"):
        backfill_extract(warehouse, TARIFF.extract(sources), past, LATE_TARIFFS)


def test_late_rate_extracts_match_in_order_history(spark, odd_folder, warehouse):
    states = splice_late_rates(spark, odd_folder, warehouse)
    expected = run_crosscheck(odd_folder, "refresh_dim_tasa_cambio")
    history = read_history_as_of(warehouse, 4, LATE_RATES)
    assert_same_table(
        history.drop("sk_tasa"), expected.drop_columns(["sk_tasa", "version_no"])
    )
    key_pairs = sorted_rows(states, "sk_tasa", "nk_id_tasa")
    assert sorted(set(key_pairs)) == sorted_rows(history, "sk_tasa", "nk_id_tasa")


def test_rate_is_backfilled_only_from_extracts_where_it_is_latest(
    spark, warehouse, tmp_path
):
    days = [date(2024, 1, 10), date(2024, 1, 20), date(2024, 1, 30)]
    archive = [
        (1, "SDR", "USD", n, "2024-01-01", None, day) for n, day in enumerate(days, 1)
    ]
    archive.append((2, "SDR", "USD", 7, "2024-01-25", None, days[2]))
    folder = write_sources(tmp_path / "sources", tasa_de_cambio_cortes=archive)
    sources = Sources.open(spark, folder)
    full_load(sources.as_of(days[0]), warehouse, facts=[INITIAL_USAGE])
    refresh_dimension(sources.as_of(days[2]), warehouse, RATE, days[2])
    command = ["splice", folder, warehouse.root.path, str(days[1])]
    assert main([*command, "--exchange-rates", "--tariffs"]) == 1
    assert main([*command, "--exchange-rates", "--others-applied"]) == 0

    columns = (
        "sk_tasa",
        "nk_id_tasa",
        "factor_cambio",
        "date(fecha_desde)",
        "date(fecha_hasta)",
    )
    assert sorted_rows(warehouse.reopen().read(RATE.table).selectExpr(*columns))[
        1:
    ] == [
        (1, 1, 1, date(2024, 1, 1), date(2024, 1, 19)),
        (2, 2, 7, days[2], OPEN_END),
        (3, 1, 2, days[1], OPEN_END),
    ]
    new_events = [event("2024-01-19"), event("2024-01-25"), event("2024-01-31")]
    usage = Sources.open(
        spark, write_sources(tmp_path / "later", byte_camel_sv=new_events)
    )
    append_facts(usage, warehouse, INCREMENTAL_USAGE)
    keys = sorted_rows(warehouse.read(FACT_ROAMING), "sk_fecha", "sk_tasa")
    assert keys == [(20240119, 1), (20240125, 3), (20240131, 2)]


def test_backfills_late_extract_after_regular_refreshes(sources_of, warehouse):
    days = [date(2024, 1, 10), date(2024, 1, 20), date(2024, 1, 30)]
    histories = {"A": ("on", "off", "on"), "B": ("on", "off", "off")}
    archive = [
        (n, n, status, None, day)
        for n in histories
        for status, day in zip(histories[n], days)
    ]
    sources = sources_of(operadores_cortes=archive)
    full_load(sources.as_of(days[0]), warehouse, [OPERATOR], [])
    refresh_dimension(sources.as_of(days[2]), warehouse, OPERATOR, days[2])
    before = sorted_rows(warehouse.read(DIM_OPERADOR))
    late_extract = OPERATOR.extract(sources.as_of(days[1]))
    with pytest.raises(LoadError, match="not recalled"):
        backfill_extract(warehouse, late_extract, days[1])

    register_applied_extracts(
        warehouse, OPERATOR.archive(sources).filter(F.col("fecha_corte") != days[1])
    )
    with stopping(warehouse, {LATE_OPERATORS.superseded: None}) as failing_warehouse:
        backfill_extract(failing_warehouse, late_extract, days[1])
    assert sorted_rows(warehouse.reopen().read(DIM_OPERADOR)) == before
    backfill_extract(warehouse, late_extract, days[1])
    assert backfill_extract(warehouse, late_extract, days[1]).rows_added == 0

    prior_days = [day - timedelta(1) for day in days]
    columns = (
        "sk_operador",
        "status",
        "fecha_inicio_vigencia",
        "fecha_fin_vigencia",
        "key_since",
    )
    assert sorted_rows(
        read_version_states(warehouse).filter("known_from = 2 AND known_to = 2"),
        *columns,
    ) == [
        (1, "ON", OPEN_START, prior_days[1], 1),
        (2, "ON", OPEN_START, prior_days[1], 1),
        (3, "OFF", days[1], OPEN_END, 1),
        (4, "OFF", days[1], prior_days[2], 2),
        (5, "ON", days[2], OPEN_END, 2),
    ]
    assert sorted_rows(read_history_as_of(warehouse, 1)) == before
