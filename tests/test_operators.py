"""Test the generic operators against brute-force implementations on small random inputs."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate

import hypothesis
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_END
from starload.operators import lookups
from starload.operators.constraints import count_keys, find_key_violations
from starload.operators.graphs import connected_components
from starload.operators.history import HistorySpec, collapse_versions
from starload.operators.intervals import max_per_interval
from starload.operators.keys import assign_keys
from starload.operators.ordered import running_in_time, with_global_running_sums
from starload.operators.relational import latest_per_key, literal_table
from starload.operators.skew import SAMPLE_FRACTION_CONF, find_hot_keys
from starload.operators.statistics import exact_percentiles, stratified_sample
from starload.operators.timelines import as_of, within_period
from starload.sources.schemas import DATE, LONG, TEXT, TIME, schema_of
from tests.support import assert_rows, sorted_rows

few_examples = hypothesis.settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)

small_ints = st.integers(-3, 6)
days = st.dates(date(2024, 1, 1), date(2024, 2, 5))


def row_lists(*fields):
    return st.lists(st.tuples(*fields), min_size=10, max_size=40)


def table(spark, rows, **columns):
    return literal_table(spark, rows, schema_of(**columns))


def at_midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


@pytest.mark.parametrize("code", ["FALLBACK", "NO_CODEGEN"])
@pytest.mark.parametrize("partitions", [1, 13])
def test_keys_are_consecutive_across_partitions_and_codegen_modes(
    spark, settings, partitions, code
):
    settings("spark.sql.codegen.factoryMode", code)
    settings("spark.sql.codegen.wholeStage", code != "NO_CODEGEN")
    df = spark.range(1000, numPartitions=partitions).withColumn("odd", F.col("id") % 2)
    predicate = (F.col("id") > 300) & (F.col("id") % 7 != 0)
    result = assign_keys(df, "key", after=2**40, where=predicate, tally=["odd"])
    count = df.filter(predicate).count()
    assert sorted_rows(result.numbered, "key") == [
        (2**40 + n,) for n in range(1, count + 1)
    ]
    assert result.numbered_tally.total() == count
    assert result.other_tally.total() == result.others.count() == 1000 - count


def test_assign_keys_respects_order_by(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = assign_keys(
        spark.range(500).repartition(5), "key", order_by=[F.desc("id")]
    )
    assert sorted_rows(result.numbered, "id", "key") == [
        (n, 500 - n) for n in range(500)
    ]


@few_examples
@given(
    row_lists(st.integers(-70, 70), st.sampled_from([-1, 0, 63, 64, 2**40])),
    st.sets(small_ints),
)
def test_counts_duplicate_and_orphan_keys(spark, rows, parent_keys):
    facts_df = table(spark, rows, id=LONG, parent=LONG)
    keys = {key for key, _ in rows}
    assert sorted_rows(count_keys(facts_df, "id")) == [(len(rows), len(keys))]
    violations = Counter()
    parents_df = table(spark, zip(parent_keys), key=LONG)
    for column, count in sorted_rows(
        find_key_violations(facts_df, "id", {"parent": parents_df})
    ):
        violations[column] += count
    orphans = {parent for _, parent in rows} - parent_keys
    assert violations == Counter(id=len(rows) - len(keys), parent=len(orphans))


def test_latest_per_key_treats_null_time_as_latest(spark):
    rows = [
        ("a", date(2024, 1, 5), 1),
        ("a", None, 2),
        ("a", None, 3),
        (None, date.min, 4),
    ]
    latest_df = latest_per_key(
        table(spark, rows, key=TEXT, day=DATE, id=LONG), ["key"], "day", "id"
    )
    assert sorted_rows(latest_df, "id") == [(3,), (4,)]


@few_examples
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("ab"), days), st.none() | small_ints, min_size=10
    )
)
def test_collapse_versions_matches_applying_snapshots_sequentially(spark, snapshots):
    versions, open_versions = [], {}
    for (member, day), state in sorted(snapshots.items()):
        current = open_versions.get(member)
        if current is None or current[1] != state:
            if current:
                current[3] = day - timedelta(1)
            open_versions[member] = [member, state, day, OPEN_END]
            versions.append(open_versions[member])
    rows = [
        (member, state, day, OPEN_END) for (member, day), state in snapshots.items()
    ]
    df = table(spark, rows, id=TEXT, state=LONG, start=DATE, end=DATE)
    collapsed_df = collapse_versions(
        df, HistorySpec("id", ("state",), "start", "end"), "start"
    )
    assert_rows(sorted_rows(collapsed_df, *df.columns), map(tuple, versions))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
@few_examples
@given(periods=row_lists(days, days))
def test_as_of_and_within_period_lookups(spark, settings, broadcast_rows, periods):
    settings(lookups.BROADCAST_ROWS_CONF, broadcast_rows)
    settings(SAMPLE_FRACTION_CONF, 1)
    quotes = [(n, n, *map(at_midnight, period)) for n, period in enumerate(periods)]
    times = [
        datetime(2024, 1, day, 0, 0, 0, micros)
        for day in range(3, 32)
        for micros in (0, 1)
    ]
    times += [times[9]] * 30
    rates_df = table(spark, quotes, latest=LONG, holding=LONG, start=TIME, end=TIME)
    result = lookups.attach(
        table(spark, zip([*times, None]), time=TIME),
        as_of("time", rates_df, "start", {"latest": -1}, len(quotes)),
        within_period("time", rates_df, "start", "end", {"holding": -1}, len(quotes)),
    )
    expected = [
        (
            time,
            max(
                ((start, n) for n, _, start, _ in quotes if start <= time),
                default=(0, -1),
            )[1],
            max((n for n, _, start, end in quotes if start <= time <= end), default=-1),
        )
        for time in times
    ]
    assert_rows(sorted_rows(result), [*expected, (None, -1, -1)])


def test_join_distributes_hot_key_across_partitions(spark, settings):
    settings(lookups.BROADCAST_ROWS_CONF, 10)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    dim_df = spark.range(1000).selectExpr("id", "id + 1 AS found")
    assert [len(keys) for keys in find_hot_keys(facts_df, F.xxhash64("key"))] == [1]

    joined_df = lookups.attach(
        facts_df, lookups.lookup_by_key(F.col("key"), dim_df, "id", {"found": -1}, 1000)
    )
    counts_df = joined_df.groupBy(
        F.spark_partition_id(), F.expr("found = key + 1 AS right")
    ).count()
    sizes = [
        size
        for size, is_correct in sorted_rows(counts_df, "count", "right")
        if is_correct
    ]
    assert sum(sizes) == 90_000
    assert max(sizes) < 25_000


@pytest.mark.parametrize("descending", [False, True])
@few_examples
@given(
    steps=row_lists(
        st.sampled_from(["hot", "hot", None, *"abc"]), st.integers(0, 30), small_ints
    )
)
def test_running_in_time_with_hot_keys_and_tied_timestamps(
    spark, settings, descending, steps
):
    settings(SAMPLE_FRACTION_CONF, 1)
    rows = [
        (key, datetime(2024, 1, 1, 0, n // 2, 0, n % 2), value)
        for key, n, value in steps
    ]
    rows += [rows[0]] * 15
    aggregates = {"sum": (F.sum, "value"), "min": (F.min, "value")}
    df = table(spark, rows, key=TEXT, time=TIME, value=LONG)
    expected = []
    for key, time, value in rows:
        window_values = [
            v
            for k, t, v in rows
            if k == key and (t >= time if descending else t <= time)
        ]
        expected.append((key, time, value, sum(window_values), min(window_values)))
    result = running_in_time(df, ["key"], "time", aggregates, descending=descending)
    assert_rows(sorted_rows(result), expected)


@pytest.mark.parametrize(
    "seconds",
    ["id", "id / 30000", "if(id % 3 = 0, 0, id)"],
    ids=["spread", "burst", "one instant"],
)
def test_running_in_time_distributes_hot_key_across_partitions(
    spark, settings, seconds
):
    settings("spark.sql.adaptive.enabled", "false")
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key",
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, {seconds}) AS time",
    )
    result = running_in_time(df, ["key"], "time", {"seen": (F.sum, F.lit(1))}).filter(
        "seen > 0"
    )
    sizes = [
        size
        for (size,) in sorted_rows(
            result.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(sizes) == 90_000
    assert max(sizes) < 18_000


def test_global_running_sums_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, id % 17 - 5) AS value")
    result, totals = with_global_running_sums(
        df, [F.desc("value"), "id"], {"n": F.lit(1), "sum": "value"}
    )
    values = sorted((value for (value,) in sorted_rows(df, "value")), reverse=True)
    assert sorted_rows(result, "n", "sum") == list(
        enumerate(accumulate(values), start=1)
    )
    assert totals == {"n": 300, "sum": sum(values)}


@few_examples
@given(row_lists(days, days))
def test_max_per_interval(spark, periods):
    rows = [("k", first, last, n) for n, (first, last) in enumerate(periods)]
    df = table(spark, rows, key=TEXT, first_day=DATE, last_day=DATE, value=LONG)
    max_by_day = {
        first + timedelta(offset): n
        for _, first, last, n in rows
        for offset in range((last - first).days + 1)
    }
    expected = []
    for offset in range(
        (max(max_by_day) - min(max_by_day)).days + 1 if max_by_day else 0
    ):
        day = min(max_by_day) + timedelta(offset)
        first = (
            expected.pop()[1]
            if expected and expected[-1][3] == max_by_day.get(day)
            else day
        )
        expected.append(("k", first, day, max_by_day.get(day)))
    assert sorted_rows(max_per_interval(df, ["key"], "value")) == expected


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = [n * 37 % 211 for n in range(211)]
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(300, 400))]
    edges += [(500, 501), (501, 502), (502, 500), (600, 600)]
    expected = [(n, 0) for n in range(1, 211)] + [
        (n, 300) for n in [*range(301, 400), 999]
    ]
    result = connected_components(table(spark, edges, a=LONG, b=LONG))
    assert_rows(
        sorted_rows(result, "node", "root"), [*expected, (501, 500), (502, 500)]
    )


@few_examples
@given(row_lists(st.sampled_from("ab"), st.integers(-30, 30)))
def test_exact_percentiles(spark, rows):
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for k, value in rows if k == key)
        ranks = (-(-len(values) * percent // 100) for percent in percentiles.values())
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    df = table(spark, rows, key=TEXT, value=LONG)
    bucket = F.expr("value div 10")
    assert_rows(
        sorted_rows(exact_percentiles(df, ["key"], "value", bucket, percentiles)),
        expected,
    )


def test_stratified_sample_is_unbiased_for_duplicate_rows(spark):
    df = spark.range(60_000).selectExpr(
        "id % 500 AS stratum", "if(id < 20000, -1, id) AS value"
    )
    sample = sorted_rows(stratified_sample(df, ["stratum"], 20, seed=1))
    assert set(Counter(stratum for stratum, _, _ in sample).values()) == {20}
    duplicate_count = sum(value == -1 for _, value, _ in sample)
    assert duplicate_count / len(sample) == pytest.approx(1 / 3, abs=0.02)
    assert (
        sorted_rows(stratified_sample(df.repartition(3), ["stratum"], 20, seed=1))
        == sample
    )
    assert sorted_rows(stratified_sample(df, ["stratum"], 20, seed=2)) != sample


def test_large_strata_are_sampled_uniformly_after_prefiltering(spark, monkeypatch):
    monkeypatch.setattr("starload.operators.statistics._CELL_ROWS", 32)
    df = spark.range(600_000).selectExpr(
        "id % 200 AS stratum", "if(id < 2e5, -1, id) AS value"
    )
    sample = sorted_rows(stratified_sample(df, ["stratum"], 20, seed=1))
    assert set(Counter(stratum for stratum, _, _ in sample).values()) == {20}
    bucket_counts = Counter(value // 200_000 for _, value, _ in sample)
    assert [n / len(sample) for n in bucket_counts.values()] == pytest.approx(
        [1 / 3] * 3, abs=0.03
    )
    assert len({value for _, value, _ in sample}) == len(sample) - bucket_counts[-1] + 1
    assert (
        sorted_rows(stratified_sample(df.repartition(3), ["stratum"], 20, seed=1))
        == sample
    )


def test_hot_key_in_one_input_split_is_distributed_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", 64)
    facts_df = spark.range(0, 600_000, 1, 3).selectExpr(
        "if(id < 200000, 0, id % 5000) AS member"
    )
    dim_df = spark.range(5000).selectExpr("id", "id + 1 AS found")
    lookup = lookups.lookup_by_key(F.col("member"), dim_df, "id", {"found": None})
    joined_df = lookups.attach(facts_df, lookup, spread_by=lookups.scan_position())
    counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(found = member + 1)")
    )
    sizes = [size for _, size in counts_df.collect()]
    assert sum(sizes) == 600_000 and max(sizes) < 2 * 600_000 / 64
