"""Detect and reload days whose facts differ from the source, without relying on a watermark.

A watermark only detects new days. Digests also detect late, corrected, duplicated and deleted
records on any day, at the cost of one source scan and very little shuffling. Stored folders are
immutable, so their digests are computed once and cached.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starload.functions.numbers import total
from starload.operators.digests import Digest, DigestTree, digests
from starload.operators.relational import literal_table, alias_columns, union_by_name
from starload.plans.facts import INCREMENTAL_FACTS, INCREMENTAL_USAGE, FactRules
from starload.plans.incremental import get_last_frozen_day, plan_reload
from starload.plans.loading import (
    EMPTY_CONTENTS,
    Portion,
    add_facts,
    resolve_dimension_keys,
    validate_source_rows,
)
from starload.plans.model import UNKNOWN_KEY
from starload.plans.runs import StepReport, run_phases
from starload.plans.screening import accepted, rejects, compact_source_row
from starload.scratch import materialize, temp_folder
from starload.session import run_in_parallel
from starload.sources.operational import Sources
from starload.sources.schemas import LONG, TEXT
from starload.sources.tables import Table
from starload.sources.warehouse import Contents, Part, Warehouse

log = logging.getLogger(__name__)


def digest_table(table: Table) -> Table:
    """Return the definition of the table that caches ``table``'s digests per folder and day."""
    columns = {
        "folder": TEXT,
        "day": LONG,
        "rows": LONG,
        "checksum": DecimalType(38, 0),
    }
    return Table(f"{table.name}_digests", columns)


def reload_changed_days(
    sources: Sources,
    warehouse: Warehouse,
    facts: Sequence[FactRules] = INCREMENTAL_FACTS,
) -> dict[Table, list[int]]:
    """Replace, insert or delete only the changed days, and return their date keys per table.

    A day is unchanged if its stored facts match the current output of the rules on all keys and
    measures. Duplicate counts matter; row order and ids do not. Facts without a date fall under
    day -1. With the default rules, days from a table's initial load are compared using that
    load's rules.

    Each table is published atomically. Facts on unchanged days keep their ids, and only folders
    containing a changed day are rewritten. Rejected rows are updated the same way. Migrated or
    archived days are skipped.
    """
    sources.verify(*(name for rules in facts for name in rules.reads))
    reloaded_days = {}

    def reload(rules: FactRules) -> StepReport:
        with warehouse.all_or_nothing() as draft:
            reloaded_days[rules.table], report = _reload_table(sources, draft, rules)
        log.info(
            "%s: these days differed: %s", rules.table.name, reloaded_days[rules.table]
        )
        return report

    run_phases(
        warehouse, "reload", [{rules.table: partial(reload, rules) for rules in facts}]
    )
    return reloaded_days


def reload_and_compare(
    sources: Sources, warehouse: Warehouse, rules: FactRules = INCREMENTAL_USAGE
) -> DataFrame:
    """Reload the changed usage days and return before and after metrics for every day."""
    table = rules.table
    snapshots = {"before": warehouse.read(rules.table)}
    changed_days = reload_changed_days(sources, warehouse, [rules])[table]
    snapshots["after"] = warehouse.read(table)
    fact_struct = F.struct("sk_operador", "monto_sdr")
    aggregations = {
        **{f"rows_{side}": F.count(side) for side in snapshots},
        **{
            f"unknown_{side}": F.count_if(F.col(f"{side}.sk_operador") == UNKNOWN_KEY)
            for side in snapshots
        },
        **{f"sdr_{side}": total(f"{side}.monto_sdr") for side in snapshots},
    }
    return (
        union_by_name(
            df.select("sk_fecha", fact_struct.alias(side))
            for side, df in snapshots.items()
        )
        .groupBy("sk_fecha", F.col("sk_fecha").isin(changed_days).alias("reloaded"))
        .agg(*alias_columns(**aggregations))
    )


class _StoredDays:
    """Digests of a table's stored rows, per folder and day."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse, self._table = warehouse, table
        parts = warehouse.contents(table).parts
        cache_table = digest_table(table)
        parts_by_folder = {part.folder: part for part in parts}
        cached_digests = {
            (folder, day): Digest(row_count, int(checksum))
            for folder, day, row_count, checksum in warehouse.read(
                cache_table
            ).collect()
            if folder in parts_by_folder
        }
        if new_folders := parts_by_folder.keys() - {
            folder for folder, _ in cached_digests
        }:
            uncached = Contents(
                tuple(parts_by_folder[folder] for folder in sorted(new_folders))
            )
            uncached_df = warehouse.read(table, uncached, for_upkeep=True)
            digests_by_path = digests(
                uncached_df,
                _comparison_table(table).columns,
                _parent_path(),
                table.day_key(),
            )
            for (path, day), digest in digests_by_path.items():
                cached_digests[path[path.rindex(f"/{table.name}/") + 1 :], day] = digest
            cache_rows = (
                (*key, entry.rows, Decimal(entry.checksum))
                for key, entry in cached_digests.items()
            )
            warehouse.replace(
                cache_table,
                literal_table(warehouse.spark, cache_rows, cache_table.schema),
            )
        self._held: list[tuple[Part, int, Digest]] = [
            (part, day, digest)
            for (folder, day), digest in cached_digests.items()
            if (part := parts_by_folder[folder]).through is None or day <= part.through
        ]

    def tree(self) -> DigestTree:
        return DigestTree((day, digest) for _, day, digest in self._held)

    def without(self, days: Collection[int]) -> Contents:
        """Return the contents minus ``days``, rewriting their folders' other rows with ids intact."""
        warehouse, table, days = self._warehouse, self._table, set(days)
        affected_parts = {part for part, day, _ in self._held if day in days}
        day_counts = [
            (day, digest.rows)
            for part, day, digest in self._held
            if part in affected_parts
        ]
        rewritten = EMPTY_CONTENTS
        if any(day not in days for day, _ in day_counts):
            df = warehouse.read(
                table, Contents(tuple(sorted(affected_parts))), for_upkeep=True
            )
            rewritten = warehouse.write(
                table, df.filter(~table.day_key().isin(days))
            ).contents
        return (
            warehouse.contents(table).without(
                affected_parts, sum(count for _, count in day_counts)
            )
            + rewritten
        )


def _parent_path() -> Column:
    """Return the folder path of a row's file. Avoids a regex because it runs on every fact."""
    file_name = F.substring_index("file_path", "/", -1)
    return F.left("file_path", F.length("file_path") - F.length(file_name) - 1)


def _comparison_table(table: Table) -> Table:
    columns = {
        name: data_type
        for name, data_type in table.columns.items()
        if name != table.key
    }
    return replace(table, columns=columns, carried={})


def _expected_digests(table: Table, rows: DataFrame) -> DigestTree:
    comparison_table = _comparison_table(table)
    daily_digests = digests(
        comparison_table.conform(rows), comparison_table.columns, table.day_key()
    )
    return DigestTree((day, digest) for (day,), digest in daily_digests.items())


def _facts(sources: Sources, warehouse: Warehouse, rules: FactRules) -> DataFrame:
    return union_by_name(
        resolve_dimension_keys(
            warehouse,
            span_rules,
            accepted(validate_source_rows(warehouse, span_rules, df)),
        )
        for span_rules, df in plan_reload(sources, warehouse, rules)
    )


def _rejected(sources: Sources, warehouse: Warehouse, rules: FactRules) -> DataFrame:
    return union_by_name(
        rejects(
            compact_source_row(validate_source_rows(warehouse, *span)),
            rules.table.day_key(),
        )
        for span in plan_reload(sources, warehouse, rules)
    )


def _reload_table(
    sources: Sources, warehouse: Warehouse, rules: FactRules
) -> tuple[list[int], StepReport]:
    table = rules.table
    last_frozen_day = get_last_frozen_day(warehouse, rules.table)

    def compare(target: Table, expected_df: DataFrame) -> tuple[list[int], Contents]:
        jobs = partial(_expected_digests, target, expected_df), partial(
            _StoredDays, warehouse, target
        )
        expected, stored = run_in_parallel(warehouse.spark, jobs)
        days = [
            day
            for day in stored.tree().differing_days(expected)
            if not last_frozen_day or day > last_frozen_day
        ]
        return days, stored.without(days)

    def compare_facts() -> tuple[list[int], Contents]:
        return compare(table, _facts(sources, warehouse, rules))

    def refresh_rejects() -> Contents:
        with temp_folder(warehouse.spark) as folder:
            rejected_df = materialize(_rejected(sources, warehouse, rules), folder)
            days, contents = compare(table.rejects, rejected_df)
            if days:
                changed_df = rejected_df.filter(table.rejects.day_key().isin(days))
                contents += warehouse.write(table.rejects, changed_df).contents
                warehouse.publish({table.rejects: contents})
        return contents

    (days, retained_facts), reject_contents = run_in_parallel(
        warehouse.spark, [compare_facts, refresh_rejects]
    )
    if not days:
        return days, StepReport(table.name, stored_rows=retained_facts.rows)
    spans = plan_reload(sources.timed_on(days), warehouse, rules)
    batches = [Portion.of(warehouse, *span)._replace(rejected=0) for span in spans]
    return days, add_facts(warehouse, batches, retained_facts, reject_contents)
