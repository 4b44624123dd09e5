"""Bitemporal SCD Type 2 dimensions built from extracts that can arrive out of order.

A regular refresh only appends to the history. A late-arriving extract can also split a version,
shorten it, or move its start earlier. The start of the version after a split depends on snapshots
that created no version when they were loaded, so the raw extracts are retained, one shard per day.

A version's dates give its valid time, and arrival numbers (the sequence in which extracts were
loaded) give its transaction time. The dimension table holds the current state of each version;
states superseded by later arrivals are stored in a separate table.
"""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.files import Folder
from starload.functions.dates import (
    OPEN_END,
    OPEN_START,
    date_from_key,
    date_key,
    key_from_date,
)
from starload.functions.text import clean_text
from starload.operators.history import collapse_versions
from starload.operators.keys import NumberingResult, assign_keys
from starload.operators.lookups import fits_broadcast
from starload.operators.relational import alias_columns, union_by_name
from starload.operators.timelines import bisect
from starload.plans.compaction import compact_if_needed
from starload.plans.dimensions import OPERATOR, RATE, TARIFF, Dimension
from starload.plans.loading import EMPTY_CONTENTS, write_checked
from starload.plans.model import UNKNOWN_KEY
from starload.plans.notes import TableProperty
from starload.plans.runs import LoadError, StepReport, run_phases
from starload.plans.screening import accepted, rejects, compact_source_row
from starload.scratch import materialize_with_count, temp_folder
from starload.session import run_in_parallel
from starload.sources.operational import Source, Sources
from starload.sources.schemas import DATE, EXTRACT_DAY, INT, SCHEMAS, TEXT
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse


class Spliced(NamedTuple):
    """A dimension that supports late extracts, with its raw extract and superseded state tables.

    With ``own_dates``, the first extract seeds versions using the source's validity dates, which
    may start or end on any day; otherwise the seed versions are valid from ``OPEN_START``.
    With ``rivals``, whether a row is accepted depends on the other rows in the same extract.
    """

    dimension: Dimension
    extracts: Table
    superseded: Table
    own_dates: bool
    rivals: bool

    @classmethod
    def of(
        cls,
        dimension: Dimension,
        extracts_name: str,
        own_dates: bool,
        rivals: bool = False,
    ) -> "Spliced":
        table = dimension.table
        shard_key = partial(date_key, EXTRACT_DAY)
        raw_columns = {
            field.name: field.dataType
            for name in dimension.reads
            for field in SCHEMAS[name]
        }
        extracts = Table(
            extracts_name, {**raw_columns, EXTRACT_DAY: DATE}, sharded_by=shard_key
        )
        superseded = Table(
            f"{table.name}_superseded", {**table.columns, "known_to": INT}
        )
        return cls(dimension, extracts, superseded, own_dates, rivals)

    @property
    def table(self) -> Table:
        return self.dimension.table

    @property
    def arrivals(self) -> str:
        return TableProperty.ARRIVALS.on(self.table)


LATE_OPERATORS = Spliced.of(OPERATOR, "operator_extracts", own_dates=False)
LATE_TARIFFS = Spliced.of(TARIFF, "tariff_extracts", own_dates=True)
LATE_RATES = Spliced.of(RATE, "rate_extracts", own_dates=True, rivals=True)

# Sort key within a member's history: OPEN_START for seed versions, otherwise the start date.
_SINCE = "since"


def backfill_extract(
    warehouse: Warehouse, extract: DataFrame, day: date, of: Spliced = LATE_OPERATORS
) -> StepReport:
    """Merge an extract into the history as if it had arrived in chronological order.

    Each existing surrogate key goes to the same member's version that now covers its previous start
    date, so facts keep their member; additional versions get new keys. An operator extract older
    than all others becomes the new seed. A key that then starts before its member's first version
    moves to that version or, if that version is taken or missing, stays on a version with an empty
    validity interval. A tariff or rate extract older than the seed is rejected, because it would
    change the dates of every first version.

    All changes are published atomically. An extract for an already recorded day is a no-op.
    """
    table = of.table
    last_keys = warehouse.progress(of.arrivals) or [0]
    contents = warehouse.contents(table)
    if last_keys[-1] != contents.last_key:
        raise LoadError(
            f"{table.name} has versions from extracts that were not recalled"
        )

    def run_backfill() -> StepReport:
        with warehouse.all_or_nothing() as txn:
            recorded_days = _get_recorded_days(txn, of)
            if day in recorded_days:
                return StepReport(table.name, stored_rows=contents.rows)
            if of.own_dates and recorded_days and day < recorded_days[0]:
                raise LoadError(
                    f"{table.name} was seeded on {recorded_days[0]}, which is after {day}"
                )
            return _backfill_dimension(
                txn, of, extract.withColumn(EXTRACT_DAY, F.lit(day)), day, recorded_days
            )

    (report,) = run_phases(warehouse, "splice", [{table: run_backfill}], day).steps
    compact_if_needed(warehouse, table, of.superseded)
    return report


def register_applied_extracts(
    warehouse: Warehouse, extracts: DataFrame, of: Spliced = LATE_OPERATORS
) -> None:
    """Record the extracts applied by regular loads so that late extracts can be backfilled.

    The versions created by those loads count as one arrival. Already recorded days are skipped.
    """
    with warehouse.all_or_nothing() as txn:
        is_recorded = F.col(EXTRACT_DAY).isin(_get_recorded_days(txn, of))
        txn.append(of.extracts, extracts.filter(~is_recorded))
        last_keys = txn.progress(of.arrivals) or []
        last_key = txn.contents(of.table).last_key
        if last_keys[-1:] != [last_key]:
            txn.publish({}, {of.arrivals: [*last_keys, last_key]})


def read_version_states(
    warehouse: Warehouse, of: Spliced = LATE_OPERATORS
) -> DataFrame:
    """Return every current and superseded version state with its transaction-time range.

    ``known_from`` and ``known_to`` are inclusive, 1-based arrival numbers. ``key_since`` is the
    arrival that first stored the version's surrogate key.
    """
    table = of.table
    last_keys = warehouse.progress(of.arrivals) or []
    current = warehouse.read(table).withColumn("known_to", F.lit(len(last_keys)))
    states = union_by_name([current, warehouse.read(of.superseded)]).filter(
        F.lit(bool(last_keys))
    )
    first_keys = [UNKNOWN_KEY, *(key + 1 for key in last_keys[:-1])]
    first_keys_sql = f"array({', '.join(map(str, first_keys))})"
    prev_known_to = F.lag("known_to").over(
        Window.partitionBy(table.key).orderBy("known_to")
    )
    known_from = F.coalesce(prev_known_to + 1, "key_since").alias("known_from")
    with_key_since = bisect(
        states, first_keys_sql, table.key, len(first_keys), "key_since"
    )
    return with_key_since.select(*table.columns, known_from, "known_to", "key_since")


def read_history_as_of(
    warehouse: Warehouse, arrival: int, of: Spliced = LATE_OPERATORS
) -> DataFrame:
    """Return a snapshot of the dimension after the given arrival."""
    is_visible = F.lit(arrival).between(F.col("known_from"), F.col("known_to"))
    return (
        read_version_states(warehouse, of).filter(is_visible).select(*of.table.columns)
    )


def splice_late_extracts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    of: Spliced = LATE_OPERATORS,
) -> DataFrame:
    """Replay the archived extracts with every second one delayed, and return all version states.

    The first, third and so on are loaded in order; the rest follow, newest first.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    days = sources.extract_days(of.dimension.source)
    for day in (*days[::2], *reversed(days[1::2])):
        extract = of.dimension.extract(
            sources.from_extracts({of.dimension.source: day})
        )
        backfill_extract(warehouse, extract, day, of)
    return read_version_states(warehouse, of)


def splice_late_tariffs(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run :func:`splice_late_extracts` for tariffs and return the bitemporal price history."""
    return splice_late_extracts(spark, source, target, LATE_TARIFFS)


def splice_late_rates(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run :func:`splice_late_extracts` for exchange rates and return their bitemporal history.

    As in a refresh, extracts after the first contribute only the latest rate per currency pair.
    """
    return splice_late_extracts(spark, source, target, LATE_RATES)


def _get_recorded_days(warehouse: Warehouse, of: Spliced) -> list[date]:
    """Return the recorded days in order. Clear extracts and superseded states after a reload."""
    if not warehouse.progress(of.arrivals):
        warehouse.publish({of.extracts: EMPTY_CONTENTS, of.superseded: EMPTY_CONTENTS})
    return [*map(date_from_key, warehouse.contents(of.extracts).shards)]


def _get_last_seed_key(warehouse: Warehouse, of: Spliced) -> int:
    """Return the highest surrogate key assigned by the first extract."""
    recorded_key = warehouse.progress(TableProperty.SEEDED_KEYS.on(of.table))
    return (
        (warehouse.progress(of.arrivals) or [0])[0]
        if recorded_key is None
        else recorded_key
    )


def _backfill_dimension(
    warehouse: Warehouse,
    of: Spliced,
    extract: DataFrame,
    day: date,
    recorded_days: list[date],
) -> StepReport:
    table = of.table
    last_keys = warehouse.progress(of.arrivals) or []
    before = warehouse.contents(table)
    extract_contents = warehouse.write(of.extracts, extract).contents
    warehouse.publish({of.extracts: warehouse.contents(of.extracts) + extract_contents})
    first_day = min([day, *recorded_days])

    def update_versions() -> int:
        with temp_folder(warehouse.spark) as folder:
            delta = _stage_changes(warehouse, of, day, first_day, folder)
            _write_delta(warehouse, of, delta, len(last_keys))
        return delta.other_tally.total()

    # If this extract becomes the seed, revalidate the previous seed under the non-seed rules.
    days_to_validate = [day, *recorded_days[:1]] if day == first_day else [day]
    quarantine = partial(
        _quarantine_rejects, warehouse, of, days_to_validate, first_day
    )
    superseded_count, rejected_count = run_in_parallel(
        warehouse.spark, [update_versions, quarantine]
    )

    after = warehouse.contents(table)
    properties = {
        of.arrivals: [*last_keys, after.last_key],
        TableProperty.BEFORE_RUNS.on(table): None,
    }
    if recorded_days:
        properties[TableProperty.SEEDED_KEYS.on(table)] = _get_last_seed_key(
            warehouse, of
        )
        properties[TableProperty.LAST_CHANGE.on(table)] = str(max(day, *recorded_days))
    warehouse.publish({}, properties)
    added_count = after.rows - before.rows
    return StepReport(
        table.name,
        extract_contents.rows,
        rejected_count,
        added_count,
        superseded_count,
        after.rows,
    )


def _read_extracts(warehouse: Warehouse, of: Spliced, *days: date) -> DataFrame:
    return warehouse.read(of.extracts, shards=[*map(key_from_date, days)])


def _validate_extracts(of: Spliced, extracts: DataFrame, first_day: date) -> DataFrame:
    return of.dimension.screen(extracts, F.col(EXTRACT_DAY) == F.lit(first_day))


def _quarantine_rejects(
    warehouse: Warehouse, of: Spliced, days: list[date], first_day: date
) -> int:
    """Store the rejected rows for the given days, replacing earlier ones, and return the count."""
    table = of.table.rejects
    day_keys = [*map(key_from_date, days)]
    validated = _validate_extracts(of, _read_extracts(warehouse, of, *days), first_day)
    new_rejects = warehouse.write(
        table, rejects(compact_source_row(validated), date_key(EXTRACT_DAY))
    ).contents
    if len(days) > 1:
        # Rejects from an initial load have no date, so they are stored under UNKNOWN_KEY.
        retained = warehouse.read(table).filter(
            ~table.day_key().isin(UNKNOWN_KEY, *day_keys)
        )
        warehouse.replace(table, retained)
    warehouse.publish({table: warehouse.contents(table) + new_rejects})
    return new_rejects.rows


def _stage_changes(
    warehouse: Warehouse, of: Spliced, day: date, first_day: date, folder: Folder
) -> NumberingResult:
    """Stage new versions with new keys (``numbered``) and updates to stored ones (``others``).

    Only members whose row in the extract differs from the version valid on that day are recomputed,
    and only from that day on: their earlier versions already summarise all earlier extracts.
    With ``own_dates``, a closed version does not show whether its end date came from the source or
    from a successor. A member is therefore skipped only if it matches an open version, and the rest
    are recomputed from all their snapshots.
    """
    table, history = of.table, of.dimension.history
    key = table.key
    natural_key = history.natural_key
    start = history.start
    end = history.end

    def with_sort_key(versions: DataFrame, is_seeded: Column) -> DataFrame:
        return versions.withColumn(
            _SINCE, F.when(is_seeded, OPEN_START).otherwise(F.col(start))
        )

    has_source_dates = F.lit(of.own_dates) & (
        F.col(key) <= _get_last_seed_key(warehouse, of)
    )
    stored = warehouse.read(table).filter(f"{key} <> {UNKNOWN_KEY}")
    stored = with_sort_key(
        stored.filter(has_source_dates | (F.col(start) <= F.col(end))), has_source_dates
    )
    recorded_days = map(date_from_key, warehouse.contents(of.extracts).shards)
    days_to_read = [d for d in recorded_days if of.own_dates or d >= day]
    extracts = _read_extracts(warehouse, of, *days_to_read)
    candidates = []
    changed = None
    if day != first_day:
        incoming = accepted(
            _validate_extracts(of, _read_extracts(warehouse, of, day), first_day)
        )
        effective = stored.filter(F.lit(day).between(F.col(start), F.col(end)))
        effective = effective.filter(history.is_open()) if of.own_dates else effective
        changed = incoming.join(effective, [natural_key, *history.tracked], "left_anti")
        changed, count = materialize_with_count(
            changed.select(*alias_columns(member=natural_key)), folder
        )
        changed = (
            F.broadcast(changed) if fits_broadcast(warehouse.spark, count) else changed
        )
        stored = stored.join(
            changed, F.col(natural_key) == F.col("member"), "left_semi"
        )
        if not of.own_dates:
            earlier = stored.filter(F.col(start) < F.lit(day)).drop(key)
            candidates = [
                earlier.withColumns({EXTRACT_DAY: F.col(start), end: F.lit(OPEN_END)})
            ]
    candidates.append(_get_member_snapshots(of, extracts, first_day, changed))
    versions = collapse_versions(union_by_name(candidates), history, EXTRACT_DAY)
    versions = with_sort_key(
        versions, F.lit(of.own_dates) & (F.col(EXTRACT_DAY) == F.lit(first_day))
    )
    return assign_keys(
        _with_stored_keys(of.dimension, versions, stored),
        key,
        after=warehouse.contents(table).last_key,
        where=F.isnull(key),
        order_by=[natural_key, start],
        folder=folder,
    )


def _get_member_snapshots(
    of: Spliced, extracts: DataFrame, first_day: date, members: DataFrame | None
) -> DataFrame:
    """Return the valid extract rows for the given members, or for all members if None.

    Rows are filtered before validation, except with ``rivals``, which needs the whole extract.
    """

    def filter_to_members(df: DataFrame, join_key: Column) -> DataFrame:
        return (
            df
            if members is None
            else df.join(members, join_key == F.col("member"), "semi")
        )

    if of.rivals:
        valid_rows = accepted(_validate_extracts(of, extracts, first_day))
        return filter_to_members(valid_rows, F.col(of.table.natural_key))
    id_field = of.extracts.schema[0]
    join_key = (
        clean_text(id_field.name) if id_field.dataType == TEXT else F.col(id_field.name)
    )
    return accepted(
        _validate_extracts(of, filter_to_members(extracts, join_key), first_day)
    )


def _with_stored_keys(
    dimension: Dimension, versions: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return new and changed versions, each with its existing key and ``old`` state, if any."""
    key, natural_key, *attributes = types = dimension.table.columns
    state = F.struct(
        *(F.col(name).try_cast(types[name]).alias(name) for name in attributes)
    )
    new_and_old = [
        versions.select(natural_key, _SINCE, state.alias("new")),
        stored.select(natural_key, _SINCE, key, state.alias("old")),
    ]
    window = Window.partitionBy(natural_key)
    new_start = F.when(F.isnotnull("new"), F.col(_SINCE))
    matched_start = F.coalesce(
        F.max(new_start).over(window.orderBy(_SINCE)), F.min(new_start).over(window)
    )
    candidate_keys = F.collect_list(
        F.when(F.isnotnull(key), F.struct(_SINCE, key, "old"))
    )
    old, end = F.col("col.old"), dimension.history.end
    empty_version = old.withField(
        end, F.date_sub(old[dimension.history.start], 1).cast(types[end])
    )
    return (
        union_by_name(new_and_old)
        .withColumn("home", matched_start)
        .groupBy(natural_key, "home")
        .agg(
            *alias_columns(
                new=F.max("new"), claims=F.sort_array(candidate_keys, asc=False)
            )
        )
        .select(natural_key, "new", F.posexplode_outer("claims"))
        .withColumn(
            "new",
            F.coalesce(F.when(F.zeroifnull("pos") == 0, F.col("new")), empty_version),
        )
        .filter(~old.eqNullSafe(F.col("new")))
        .select(f"col.{key}", natural_key, "new.*", "col.old")
    )


def _write_delta(
    warehouse: Warehouse, of: Spliced, delta: NumberingResult, previous_arrival: int
) -> None:
    table, history = of.table, of.dimension.history
    is_empty = not warehouse.contents(table).rows

    def archive_superseded() -> None:
        states = delta.others.select(table.key, history.natural_key, "old.*")
        warehouse.append(
            of.superseded, states.withColumn("known_to", F.lit(previous_arrival))
        )

    def rewrite_dimension() -> None:
        unchanged = warehouse.read(table).join(delta.others, table.key, "left_anti")
        unchanged = table.unknown_row(warehouse.spark) if is_empty else unchanged
        merged = union_by_name([unchanged, delta.others, delta.numbered])
        warehouse.publish(
            {table: write_checked(warehouse, table, merged, history).contents}
        )

    if delta.other_tally:
        run_in_parallel(warehouse.spark, [rewrite_dimension, archive_superseded])
    elif delta.numbered_tally or is_empty:
        rewrite_dimension()
