"""Incremental load: update the SCD Type 2 dimensions, then append facts after the high watermark.

Each table is committed independently as soon as its step finishes, and each step derives its
remaining work from the stored tables. An interrupted run can therefore simply be restarted.
"""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.files import Folder
from starload.functions.dates import ONE_DAY, date_from_key, date_key, key_from_date
from starload.operators.history import VERSION, collapse_versions, number_versions
from starload.operators.keys import NumberingResult, assign_keys
from starload.operators.lookups import coalesce_if_tiny
from starload.operators.relational import union_by_name
from starload.plans.compaction import compact_if_needed
from starload.plans.dimensions import DIMENSIONS, Dimension
from starload.plans.facts import INCREMENTAL_FACTS, FactRules, get_replay_rules
from starload.plans.loading import (
    Portion,
    add_facts,
    get_high_watermark,
    nothing_added,
    write_checked,
)
from starload.plans.model import DIM_TIEMPO, OPEN_SHARD
from starload.plans.notes import TableProperty
from starload.plans.runs import LoadError, Run, StepReport, run_phases
from starload.plans.screening import (
    RECORD,
    accepted,
    is_accepted,
    rejects,
    compact_source_row,
)
from starload.scratch import materialize, materialize_with_metrics, temp_folder
from starload.session import in_background, run_in_parallel
from starload.sources.operational import Sources
from starload.sources.schemas import EXTRACT_DAY
from starload.sources.tables import Table
from starload.sources.warehouse import Contents, Warehouse, WriteConflict

log = logging.getLogger(__name__)


def apply_extracts(
    warehouse: Warehouse,
    dimension: Dimension,
    validated_df: DataFrame,
    after: date | None = None,
) -> StepReport:
    """Apply one or more days of validated extracts to a stored dimension in a single pass.

    Closed and new versions are committed together, and only the open shard is rewritten. If
    ``after`` is given, the rejected rows replace the stored rejects for the days after it.
    Nothing is written when neither the versions nor the rejects change.
    """
    table = dimension.table
    old_contents = warehouse.contents(dimension.table)
    with temp_folder(warehouse.spark) as folder:
        extracts, metrics = _stage_validated_extracts(validated_df, folder)
        fingerprint = (
            [str(after), metrics["rejected"], metrics["digest"]]
            if metrics["rejected"]
            else None
        )

        def write_rejects() -> Contents:
            retained = warehouse.contents(table.rejects)
            if (
                after
                and fingerprint
                and fingerprint
                == warehouse.progress(TableProperty.LAST_REJECTS.on(table))
            ):
                return retained
            retained = (
                warehouse.through(table.rejects, key_from_date(after))
                if after
                else retained
            )
            rejects_df = rejects(extracts, date_key(EXTRACT_DAY))
            return (
                retained + warehouse.write(table.rejects, rejects_df).contents
                if fingerprint
                else retained
            )

        def write_versions() -> tuple[Contents, Counter]:
            delta = _stage_changes(
                warehouse, dimension, accepted(extracts), metrics["rows"], folder
            )
            return _apply_delta(warehouse, dimension, delta), delta.numbered_tally

        (contents, tally), all_rejects = run_in_parallel(
            warehouse.spark, [write_versions, write_rejects]
        )

    changes = _count_changes_per_day(tally)
    properties = {TableProperty.LAST_REJECTS.on(table): fingerprint}
    if changes:
        properties[TableProperty.LAST_CHANGE.on(table)] = max(changes)
        if warehouse.progress(TableProperty.SEEDED_KEYS.on(table)) is None:
            properties[TableProperty.SEEDED_KEYS.on(table)] = old_contents.last_key
    warehouse.publish({table: contents, table.rejects: all_rejects}, properties)
    return StepReport(
        table.name,
        extracted=metrics["rows"],
        rejected=metrics["rejected"],
        rows_added=contents.rows - old_contents.rows,
        versions_closed=sum(counts["changed"] for counts in changes.values()),
        stored_rows=contents.rows,
        changes=changes,
    )


def _stage_validated_extracts(
    validated_df: DataFrame, folder: Folder
) -> tuple[DataFrame, dict]:
    """Materialize the validated rows and collect the row count, reject count and reject digest."""
    digest = F.bit_xor(F.when(~is_accepted(), F.xxhash64(RECORD)))
    metrics = {"rows": F.count("*"), "rejected": F.count(RECORD), "digest": digest}
    return materialize_with_metrics(compact_source_row(validated_df), folder, **metrics)


def _stage_changes(
    warehouse: Warehouse,
    dimension: Dimension,
    extracts: DataFrame,
    size: int,
    folder: Folder,
) -> NumberingResult:
    """Stage new versions, assigning surrogate keys in order of extract day and natural key.

    The result's ``others`` holds the stored versions that the new ones close.
    """
    table = dimension.table
    history = dimension.history
    open_versions = warehouse.read(table, shards=[OPEN_SHARD]).filter(history.is_open())
    combined_df = coalesce_if_tiny(
        union_by_name([open_versions, extracts]), warehouse.contents(table).rows + size
    )
    versions = collapse_versions(combined_df, history, EXTRACT_DAY)
    is_new = F.col(table.key).isNull()
    return assign_keys(
        versions.filter(is_new | F.col("is_replaced")),
        table.key,
        after=warehouse.contents(table).last_key,
        where=is_new,
        order_by=[EXTRACT_DAY, history.natural_key],
        tally=[EXTRACT_DAY, "replaces_version"],
        folder=folder,
    )


def _apply_delta(
    warehouse: Warehouse, dimension: Dimension, delta: NumberingResult
) -> Contents:
    table = dimension.table
    old_contents = warehouse.contents(dimension.table)
    if old_contents.rows and not delta.numbered_tally:
        return old_contents
    stored_df = warehouse.read(table, shards=[OPEN_SHARD]).join(
        delta.others, table.key, "left_anti"
    )
    unchanged_df = (
        stored_df if old_contents.rows else table.unknown_row(warehouse.spark)
    )
    merged_df = union_by_name([unchanged_df, delta.others, delta.numbered])
    new_contents = write_checked(
        warehouse, table, merged_df, dimension.history
    ).contents
    rewritten_count = (
        new_contents.rows - delta.numbered_tally.total() if old_contents.rows else 0
    )
    return (
        old_contents.without(old_contents.parts_of([OPEN_SHARD]), rewritten_count)
        + new_contents
    )


def _count_changes_per_day(tally: Counter) -> dict[str, dict[str, int]]:
    days = sorted({day for day, _ in tally})
    return {
        str(day): {"new": tally[day, False], "changed": tally[day, True]}
        for day in days
    }


def check_extract_order(warehouse: Warehouse, table: Table, day: date) -> None:
    """Raise ``ValueError`` if the extract is older than the dimension's latest change."""
    last_change = warehouse.progress(TableProperty.LAST_CHANGE.on(table))
    if last_change and day < date.fromisoformat(last_change):
        raise ValueError(
            f"{table.name} has versions from {last_change}, which is after {day}"
        )


def refresh_dimension(
    sources: Sources, warehouse: Warehouse, dimension: Dimension, run_date: date
) -> StepReport:
    """Apply the source's current rows as the extract for ``run_date``. This is idempotent."""
    check_extract_order(warehouse, dimension.table, run_date)
    validated_df = dimension.screen_refresh(dimension.extract(sources), run_date)
    return apply_extracts(warehouse, dimension, validated_df, run_date - ONE_DAY)


def catch_up_dimension(
    sources: Sources, warehouse: Warehouse, dimension: Dimension, seed_date: date
) -> StepReport:
    """Apply all pending archived extracts to the dimension, each as of its own extract day.

    This is equivalent to one refresh per extract, at the cost of a single refresh.
    """
    table = dimension.table
    last_change = warehouse.progress(TableProperty.LAST_CHANGE.on(table))
    applied_through = date.fromisoformat(last_change) if last_change else seed_date
    pending_df = dimension.archive(sources).filter(
        F.col(EXTRACT_DAY) > F.lit(applied_through)
    )
    validated_df = dimension.screen(pending_df, F.lit(False))
    return apply_extracts(warehouse, dimension, validated_df, applied_through)


def read_versions(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Read a dimension, adding ``version_no`` after its surrogate and natural keys."""
    key, natural_key, *attributes = dimension.table.columns
    versions = number_versions(warehouse.read(dimension.table), natural_key, key)
    return versions.select(key, natural_key, VERSION, *attributes)


def read_after_watermark(sources: Sources, rules: FactRules, mark: int) -> DataFrame:
    """Read the source rows dated after the watermark, excluding rows with a null timestamp."""
    if mark < 0:
        return rules.extract(sources).filter(F.col(rules.time).isNotNull())
    return rules.extract(sources.timed_from(date_from_key(mark) + ONE_DAY))


def append_facts(
    sources: Sources, warehouse: Warehouse, rules: FactRules
) -> StepReport:
    """Append the days after the table's high watermark. Late-arriving rows are not picked up.

    Rejected rows after the watermark are reprocessed by every run but stored only once. Tables
    loaded by a stream are skipped.
    """
    return _plan_append(sources, warehouse, rules)()


def _plan_append(
    sources: Sources,
    warehouse: Warehouse,
    rules: FactRules,
    folder: Folder | None = None,
) -> Callable[[], StepReport]:
    """Find the rows to append and return the step that appends them. Planning reads no dimensions.

    The new rows are scanned for counting, sampling, key assignment and reject extraction. If
    ``folder`` is given, they are staged there first, so a much larger source is scanned only once.
    """
    table = rules.table
    planned_contents = warehouse.contents(rules.table)
    mark = get_high_watermark(warehouse, table)
    noop_step = partial(nothing_added, warehouse, table, mark)
    if stream := warehouse.progress(TableProperty.STREAM.on(table)):
        log.info("%s: left to the stream %s", table.name, stream)
        return noop_step
    log.info("%s: loading the days after %d", table.name, mark)

    def prepare_batch() -> Portion:
        source_df = read_after_watermark(sources, rules, mark)
        return Portion.of(
            warehouse, rules, materialize(source_df, folder) if folder else source_df
        )

    trim_rejects = partial(warehouse.through, table.rejects, mark)
    batch, retained_rejects = run_in_parallel(
        warehouse.spark, [prepare_batch, trim_rejects]
    )
    stored_reject_count = warehouse.contents(table.rejects).rows - retained_rejects.rows

    def append() -> StepReport:
        if warehouse.contents(table) != planned_contents:
            raise WriteConflict(f"another job has changed {table.name}")
        return add_facts(warehouse, [batch], planned_contents, retained_rejects)

    return (
        append
        if batch.task_sizes.total() or batch.rejected != stored_reject_count
        else noop_step
    )


def refresh(sources: Sources, warehouse: Warehouse, run_date: date) -> Run:
    """Run one incremental load. Facts are loaded only after all dimensions have succeeded."""
    if not warehouse.contents(DIM_TIEMPO).rows:
        raise LoadError(f"{warehouse.root.path} has not had its initial load")
    sources.verify(
        *(name for load in (*DIMENSIONS, *INCREMENTAL_FACTS) for name in load.reads)
    )
    dimension_steps = {
        dimension.table: partial(
            refresh_dimension, sources, warehouse, dimension, run_date
        )
        for dimension in DIMENSIONS
    }
    _record_rollback_point(
        warehouse,
        [*dimension_steps, *(rules.table for rules in INCREMENTAL_FACTS)],
        run_date,
    )
    with temp_folder(warehouse.spark) as folder:
        planners = (
            partial(_plan_append, sources, warehouse, rules, folder)
            for rules in INCREMENTAL_FACTS
        )
        with in_background(warehouse.spark, planners) as futures:
            fact_steps = {
                rules.table: lambda future=future: future.result()()
                for rules, future in zip(INCREMENTAL_FACTS, futures)
            }
            run = run_phases(
                warehouse, "refresh", [dimension_steps, fact_steps], run_date
            )
    compact_if_needed(warehouse, *dimension_steps, *fact_steps)
    return run


def _record_rollback_point(
    warehouse: Warehouse, tables: Sequence[Table], run_date: date
) -> None:
    """Record each table's state before the first run for ``run_date``, to allow a rollback."""
    properties = {}
    for table in tables:
        contents = warehouse.contents(table)
        property_key = TableProperty.BEFORE_RUNS.on(table)
        last_change = warehouse.progress(TableProperty.LAST_CHANGE.on(table))
        rollback_point = {
            "last_key": contents.last_key,
            "rows": contents.rows,
            "changed": last_change,
        }
        properties[property_key] = {str(run_date): rollback_point} | (
            warehouse.progress(property_key) or {}
        )
    warehouse.publish({}, properties)


def get_last_frozen_day(warehouse: Warehouse, table: Table) -> int | None:
    """Return the last date key with migrated or archived facts, which must not be reloaded.

    Raises ``LoadError`` for a table loaded by a stream, which cannot be reloaded at all.
    """
    if stream := warehouse.progress(TableProperty.STREAM.on(table)):
        raise LoadError(
            f"{table.name} is loaded by the stream {stream}, late rows included"
        )
    days = []
    if cut_over := warehouse.progress(TableProperty.CUT_OVER.on(table)):
        days += [cut_over["mark"], cut_over["last_day"]]
    if archived := warehouse.progress(TableProperty.ARCHIVED.on(table)):
        days.append(key_from_date(date_from_key(100 * archived["month"] + 1) - ONE_DAY))
    return max(days, default=None)


def plan_reload(
    sources: Sources, warehouse: Warehouse, rules: FactRules, mark: int | None = None
) -> list[tuple[FactRules, DataFrame]]:
    """Split the source rows (all, or those after ``mark``) into date ranges with their reload rules.

    When ``rules`` are incremental, the days covered by the initial load use that load's rules.
    """

    def plan_range(
        rules: FactRules, sources: Sources, mark: int | None
    ) -> tuple[FactRules, DataFrame]:
        source_df = (
            rules.extract(sources)
            if mark is None
            else read_after_watermark(sources, rules, mark)
        )
        return replace(rules, again=True), source_df

    initial_load = warehouse.progress(TableProperty.FIRST_LOAD.on(rules.table))
    if not initial_load:
        log.warning(
            "%s was taken over, so its first rules are not known", rules.table.name
        )
    elif rules in INCREMENTAL_FACTS and initial_load["mark"] > max(mark or 0, 0):
        initial_sources = sources.timed_through(date_from_key(initial_load["mark"]))
        initial_rules = get_replay_rules(rules.table, initial_load["rules"])
        return [
            plan_range(initial_rules, initial_sources, mark),
            plan_range(rules, sources, initial_load["mark"]),
        ]
    return [plan_range(rules, sources, mark)]


def backfill(
    sources: Sources,
    warehouse: Warehouse,
    mark: int,
    facts: Sequence[FactRules] = INCREMENTAL_FACTS,
) -> Run:
    """Reload all days after an earlier watermark, leaving the files of older facts untouched.

    With the default rules, the days covered by the initial load use that load's rules, and key
    corrections are reapplied, so previously stored records are reproduced unchanged.
    """
    sources.verify(*(name for rules in facts for name in rules.reads))
    for table in (rules.table for rules in facts):
        if (
            last_frozen_day := get_last_frozen_day(warehouse, table)
        ) and mark < last_frozen_day:
            raise LoadError(
                f"{table.name} has archived or migrated facts through {last_frozen_day}"
            )

    def reload_days(rules: FactRules) -> StepReport:
        reload_plan = plan_reload(sources, warehouse, rules, mark)
        retained = (
            warehouse.through(table, mark)
            for table in (rules.table, rules.table.rejects)
        )
        return add_facts(
            warehouse,
            [Portion.of(warehouse, *segment) for segment in reload_plan],
            *retained,
        )

    steps = {rules.table: partial(reload_days, rules) for rules in facts}
    return run_phases(warehouse, "backfill", [steps])
