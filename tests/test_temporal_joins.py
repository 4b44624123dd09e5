"""Tests for point-in-time and SCD Type 2 lookups: brute-force comparisons and query plans."""

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_END
from starload.operators.history import HistorySpec, resolve_effective_periods
from starload.operators.intervals import to_segment_tree_nodes
from starload.operators.lookups import BROADCAST_ROWS_CONF, attach, lookup_by_version
from starload.operators.relational import literal_table
from starload.operators.skew import SAMPLE_FRACTION_CONF
from starload.operators.timelines import KeyedTimelines, as_of, within_period
from starload.plans.adoption import import_star
from starload.plans.corrections import CORRECTIONS
from starload.plans.facts import INCREMENTAL_USAGE
from starload.plans.full_load import full_load
from starload.plans.incremental import append_facts
from starload.plans.model import DIM_TARIFA, DIM_TASA_CAMBIO, FACT_ROAMING, STAR
from starload.reports.revaluation import convert_usage_intraday
from starload.sources.operational import ParquetFolder, Sources
from starload.sources.schemas import DATE, LONG, TEXT, TIME
from tests.support import assert_rows, sorted_rows, write_sources
from tests.test_operators import table

TICK = timedelta(microseconds=1)


def rate_lookups(rates_df, row_count=None):
    return (
        as_of("time", rates_df, "start", {"latest": -1}, row_count),
        within_period("time", rates_df, "start", "end", {"holding": -1}, row_count),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
@pytest.mark.parametrize("count", [0, 1, 600])
def test_lookups_match_brute_force_at_microsecond_precision(
    spark, settings, broadcast_rows, count
):
    settings(BROADCAST_ROWS_CONF, broadcast_rows)
    rng = Random(count)
    # The first anchor falls in the session time zone's DST gap.
    anchors = [datetime(2024, 3, 10, 0, 30)] * 6 + [
        datetime(1970, 1, 1),
        datetime(2999, 12, 31),
    ]
    anchors += [datetime(2, 1, 1), datetime(9998, 1, 1)]

    def random_ts() -> datetime:
        ticks = rng.randint(-9, 9) * rng.choice([1, 10**6, 3**21])
        return rng.choice(anchors) + ticks * TICK

    quotes = [(n, n, random_ts(), random_ts()) for n in rng.sample(range(count), count)]
    bounds = {bound for quote in quotes for bound in quote[2:]} | set(anchors)
    times = [
        bound + offset * TICK for bound in bounds for offset in (-1, 0, 1)
    ] + anchors[:1] * 500
    null_starts = [(999, 999, None, anchors[0]), (998, 998, None, None)]
    rates_df = table(
        spark, quotes + null_starts, latest=LONG, holding=LONG, start=TIME, end=TIME
    )
    result_df = attach(
        table(spark, zip([*times, None]), time=TIME), *rate_lookups(rates_df)
    )
    expected = [
        (
            ts,
            max(
                ((start, n) for n, _, start, _ in quotes if start <= ts),
                default=(0, -1),
            )[1],
            max((n for n, _, start, end in quotes if start <= ts <= end), default=-1),
        )
        for ts in times
    ]
    assert_rows(sorted_rows(result_df), [*expected, (None, -1, -1)])


@pytest.mark.parametrize(
    ("broadcast_rows", "count"), [(0, 400), (10_000, 400), (10_000, 0)]
)
def test_keyed_lookups_match_brute_force(spark, settings, broadcast_rows, count):
    settings(BROADCAST_ROWS_CONF, broadcast_rows)
    settings(SAMPLE_FRACTION_CONF, 1.0)
    rng = Random(3)
    keys = [*["hot"] * 30, *map(str, range(40)), "", None]
    anchors = [datetime(2024, 3, 10, 0, 30)] * 8 + [
        datetime(2, 1, 1),
        datetime(2999, 12, 31),
    ]

    def random_ts() -> datetime:
        return (
            rng.choice(anchors) + rng.randint(-20, 20) * rng.choice([1, 3**21]) * TICK
        )

    quotes = [(n, n, rng.choice(keys), random_ts(), random_ts()) for n in range(count)]
    facts = [
        (key, ts + n * TICK)
        for _, _, key, *bounds in quotes
        for ts in bounds
        for n in (-1, 0, 1)
    ]
    facts += [(key, ts) for key in (*keys, "unlisted") for ts in (random_ts(), None)]
    rates_df = table(
        spark, quotes, latest=LONG, holding=LONG, owner=TEXT, start=TIME, end=TIME
    )
    result_df = table(spark, facts, owner=TEXT, time=TIME)
    for timelines in (
        KeyedTimelines.as_of(rates_df, "owner", "start", {"latest": -1}),
        KeyedTimelines.within_period(
            rates_df, "owner", "start", "end", {"holding": -1}
        ),
    ):
        result_df = timelines.attach(result_df, F.col("owner"), "time")

    def brute_force_lookup(key: str | None, ts: datetime | None) -> tuple[int, int]:
        candidates = [
            q for q in quotes if ts and key is not None and q[2] == key and q[3] <= ts
        ]
        latest = max(((start, n) for n, _, _, start, _ in candidates), default=(0, -1))[
            1
        ]
        return latest, max((n for n, *_, end in candidates if ts <= end), default=-1)

    assert_rows(
        sorted_rows(result_df), [(*fact, *brute_force_lookup(*fact)) for fact in facts]
    )


def test_skewed_key_lookup_does_not_shuffle_or_sort_facts(spark, plan_of):
    start = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND AS start"
    rates_df = spark.range(30_000).selectExpr(
        "id AS latest", "if(id % 3 = 0, -1, id) AS owner", start
    )
    timelines = KeyedTimelines.as_of(rates_df, "owner", "start", {"latest": -1}, 30_000)
    facts_df = rates_df.selectExpr(
        "latest AS id", "owner", "start + INTERVAL 2 SECONDS AS time"
    )
    result_df = timelines.attach(facts_df, F.col("owner"), "time")
    assert result_df.filter("id = latest").count() == 30_000
    facts_plan = plan_of(result_df).partition("Range (")[0]
    assert facts_plan.count("BroadcastHashJoin") == 2
    assert "Sort" not in facts_plan and "Exchange" not in facts_plan


def test_intraday_conversion_selects_rate_by_currency_and_timestamp(spark, sources_of):
    currencies = enumerate(["eur", "USD", "SDR", "XXX"], start=1)
    records = [
        (1, "11:59:59.999999"),
        (1, "12:00"),
        (1, "13:00:00.000001"),
        (2, "15:00"),
    ]
    records += [(3, "12:00"), (4, "12:00"), (5, "12:00")]
    sources = sources_of(
        tarifas=[
            (n, "gprs", "1", currency, "2024-01-01") for n, currency in currencies
        ],
        tasa_de_cambio=[
            (1, "SDR", "EUR", "2", "2024-01-01"),
            (2, "SDR", "EUR", "3", "2024-01-15 12:00", "2024-01-15 13:00"),
            (3, "SDR", "USD", "5", "2024-01-15 09:00", "2024-01-15 10:00"),
        ],
        byte_camel_sv=[
            (str(n), t, f"2024-01-15 {time}", "10")
            for n, (t, time) in enumerate(records)
        ],
    )
    result_df = convert_usage_intraday(spark, sources)
    assert [
        row[1:]
        for row in sorted_rows(
            result_df, "id_operador", "rate_rule", "converted_amount"
        )
    ] == [
        ("in_force", 20),
        ("in_force", 30),
        ("in_force", 20),
        ("last_quote", 50),
        ("same_currency", 10),
        ("no_rate", None),
        ("no_tariff", None),
    ]


def test_segment_tree_covers_interval_exactly_with_logarithmic_node_count(spark):
    bounds = [-(2**62), -77, -64, -1, 0, 1, 5, 64, 1000, 2**55 + 3]
    intervals = [(low, high, low, high) for low in bounds for high in bounds]
    intervals_df = table(spark, intervals, low=LONG, high=LONG, _start=LONG, _stop=LONG)
    nodes = sorted_rows(
        to_segment_tree_nodes(intervals_df, 64), "low", "high", "_level", "_block"
    )
    for low, high, *_ in intervals:
        segments = sorted(
            (b << level, level) for *span, level, b in nodes if span == [low, high]
        )
        ends = [low, *(start + (1 << level) for start, level in segments)]
        assert [*(start for start, _ in segments), max(low, high)] == ends
        assert len(segments) <= 2 * max(high - low, 0).bit_length()


def test_bucket_size_is_bounded_for_skewed_timestamps(spark):
    ticks = "if(id % 3 = 0, id, id * 100000000)"
    start = f"TIMESTAMP_NTZ '2024-01-01' + {ticks} * INTERVAL 1 MICROSECOND"
    rates_df = spark.range(40_000).selectExpr("id AS latest", f"{start} AS start")
    lookup = as_of("time", rates_df, "start", {"latest": -1}, 40_000)
    max_size, total_size = lookup.members.selectExpr(
        "max(size(_starts))", "sum(size(_starts))"
    ).first()
    assert total_size == 40_000 and max_size <= 300
    result_df = attach(rates_df.selectExpr("latest AS id", "start AS time"), lookup)
    assert result_df.filter("id = latest").count() == 40_000


def test_lookups_avoid_fact_sort_shuffle_and_nested_loop_join(spark, plan_of):
    quotes = [
        (n, n, datetime(2024, 1, 1, n), datetime(2999, 12, 31)) for n in range(20)
    ]
    rates_df = table(spark, quotes, latest=LONG, holding=LONG, start=TIME, end=TIME)
    facts_df = spark.range(9).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 HOUR AS time"
    )
    plan = plan_of(
        attach(facts_df, *rate_lookups(rates_df, 20)).filter("latest = holding")
    )
    facts_plan = plan.partition("Range (")[0]
    assert facts_plan.count("BroadcastHashJoin") == 2 and "NestedLoop" not in plan
    assert "Sort" not in facts_plan and "Exchange" not in facts_plan


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_version_lookup_returns_highest_key_effective_on_date(
    spark, settings, broadcast_rows
):
    settings(BROADCAST_ROWS_CONF, broadcast_rows)
    rng = Random(1)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(12)]
    members = [str(n) for n in range(150)]
    versions = [
        (key, rng.choice(members), rng.choice(days[1:]), rng.choice([*days, OPEN_END]))
        for key in range(500)
    ]
    dim_df = table(spark, versions, key=LONG, member=TEXT, start=DATE, end=DATE)
    facts = [
        (member, day) for member in (*members, None) for day in (*days, OPEN_END, None)
    ]
    spec = HistorySpec("member", (), "start", "end")
    lookup = lookup_by_version(
        F.col("id"), "day", dim_df, spec, "key", {"key": -1}, len(versions)
    )

    def get_effective_key(member: str | None, day: date | None) -> int:
        matches = (
            key
            for key, m, start, end in versions
            if m == member and start <= day <= end
        )
        return max(matches, default=-1) if day else -1

    result_df = attach(table(spark, facts, id=TEXT, day=DATE), lookup)
    assert_rows(
        sorted_rows(result_df), [(*fact, get_effective_key(*fact)) for fact in facts]
    )


def test_append_respects_imported_nested_and_intraday_periods(
    spark, warehouse, tmp_path
):
    times = [
        "2024-02-29 09:00",
        "2024-03-15 14:59:59.999999",
        "2024-03-15 15:00",
        "2024-05-01",
    ]
    tables = {
        "tarifas": [
            (1, "gprs", "1", "SDR", "2024-01-01", "2024-12-31"),
            (2, "gprs", "1", "SDR", "2024-03-01", "2024-03-31"),
        ],
        "tasa_de_cambio": [(1, "SDR", "USD", "1.3", "2024-03-15", "2024-04-30")],
    }
    full_load(
        Sources.open(spark, write_sources(tmp_path / "first", **tables)), warehouse
    )
    edits = {
        DIM_TARIFA: {"nk_id_tarifa": F.least("nk_id_tarifa", F.lit(1))},
        DIM_TASA_CAMBIO: {"fecha_desde": F.expr("fecha_desde + INTERVAL 15 HOURS")},
    }
    external = ParquetFolder(str(tmp_path / "foreign"))
    for tbl in STAR:
        warehouse.read(tbl).withColumns(edits.get(tbl, {})).write.parquet(
            external.path(tbl.name)
        )
    import_star(external, warehouse)

    events = [("A", 1, ts, amount, "0", ts) for amount, ts in enumerate(times)]
    new_sources = Sources.open(
        spark, write_sources(tmp_path / "later", byte_camel_sv=events)
    )
    append_facts(new_sources, warehouse, INCREMENTAL_USAGE)
    keys = sorted_rows(
        warehouse.read(FACT_ROAMING), "monto_sdr", "sk_tarifa", "sk_tasa"
    )
    assert keys == [(0, 1, -1), (1, 2, -1), (2, 2, 1), (3, 1, -1)]


@pytest.mark.parametrize("inner", [3, 40])
def test_segment_tree_is_used_only_for_many_nested_versions(spark, plan_of, inner):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(2 * inner + 1)]
    versions = [(0, "A", days[0], days[-1]), (0, "B", days[0], OPEN_END)]
    versions += [(n, "A", days[n], days[n]) for n in range(1, len(days), 2)]
    dim_df = table(spark, versions, key=LONG, member=TEXT, start=DATE, end=DATE)
    periods_df = resolve_effective_periods(
        dim_df, HistorySpec("member", (), "start", "end"), "key"
    )
    expected = [(n % 2 * n, "A", day, day) for n, day in enumerate(days)]
    assert_rows(sorted_rows(periods_df, *dim_df.columns), [*expected, versions[1]])
    assert ("_level" in plan_of(periods_df)) == (inner == 40)


def test_key_corrections_after_history_edit_use_single_join(
    spark, warehouse, settings, plan_of
):
    settings(BROADCAST_ROWS_CONF, 0)
    rng = Random(2)
    days = {20240100 + n: date(2024, 1, n) for n in range(1, 13)}
    bounds = [*days.values(), OPEN_END]
    versions = {
        key: (rng.randrange(40), *rng.choices(bounds, k=2)) for key in range(1, 120)
    }
    rows = [
        (key, member, "X", 0, "SDR", *period)
        for key, (member, *period) in versions.items()
    ]
    warehouse.replace(DIM_TARIFA, literal_table(spark, rows, DIM_TARIFA.schema))
    facts = [
        (key, day) for key in (-1, 999, *versions) for day in rng.sample([-1, *days], 6)
    ]

    def get_corrected_key(key: int, day: int) -> int | None:
        if key not in versions or day < 0:
            return None
        periods = {
            n: period
            for n, (member, *period) in versions.items()
            if member == versions[key][0]
        }
        new_key = max(
            (n for n, (start, end) in periods.items() if start <= days[day] <= end),
            default=-1,
        )
        return None if new_key == key else new_key

    facts_df = table(spark, facts, sk_tarifa=LONG, sk_fecha=LONG)
    corrections_df = CORRECTIONS[DIM_TARIFA.name](warehouse, FACT_ROAMING, facts_df)
    assert (
        sum("Join [sk_tarifa" in line for line in plan_of(corrections_df).splitlines())
        == 1
    )
    assert "nk_id_tarifa" not in plan_of(corrections_df)
    assert_rows(
        sorted_rows(corrections_df),
        [(*fact, get_corrected_key(*fact)) for fact in facts],
    )
