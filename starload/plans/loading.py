"""Write-audit-publish logic shared by all table loads: assign keys, write, validate, then publish."""

from collections import Counter
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import total
from starload.operators.constraints import (
    ConstraintError,
    find_key_violations,
    find_duplicate_keys,
)
from starload.operators.history import HistorySpec
from starload.operators.keys import assign_keys_from_counts, assign_keys
from starload.operators.lookups import attach, coalesce_if_tiny, scan_position
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.calendar import get_stored_calendar
from starload.plans.corrections import reapply_corrections
from starload.plans.facts import FactRules
from starload.plans.model import UNKNOWN_KEY, has_unknown_key, sdr_amount_column
from starload.plans.notes import TableProperty
from starload.plans.runs import StepReport
from starload.plans.screening import (
    VIOLATED_RULE,
    RECORD,
    accepted,
    is_accepted,
    rejects,
    compact_source_row,
)
from starload.scratch import temp_folder
from starload.session import run_in_parallel
from starload.sources.tables import Table
from starload.sources.warehouse import Contents, Warehouse, PendingWrite

# The high watermark of an empty fact table.
EMPTY_WATERMARK = 19000101

EMPTY_CONTENTS = Contents()


def check_key_constraints(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    history: HistorySpec | None = None,
) -> DataFrame:
    """Return the key constraint violations in ``df`` as rows of ``column_name`` and ``faults``.

    Primary keys must be unique, foreign keys must exist, and each dimension member may have at
    most one open version.
    """
    parent_keys = {
        column: warehouse.read(parent).select(parent.key)
        for column, parent in table.foreign_keys.items()
    }
    violations = [find_key_violations(df, table.key, parent_keys)]
    if history:
        duplicates_df = find_duplicate_keys(
            df.filter(history.is_open()), history.natural_key
        )
        violation_columns = alias_columns(
            column_name=F.lit(history.natural_key), faults=F.col("row_count") - 1
        )
        violations.append(duplicates_df.select(*violation_columns))
    return union_by_name(violations)


def write_checked(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    history: HistorySpec | None = None,
) -> PendingWrite:
    """Write rows without publishing them, and raise if the written files violate a constraint."""
    metrics = {}
    if table.foreign_keys:
        metrics = {
            "mark": F.max(table.dated_by),
            "sdr_added": total(sdr_amount_column(table)),
            "unknown_key_rows": F.count_if(has_unknown_key(table)),
        }
    written = warehouse.write(table, df, **metrics)
    written_df = coalesce_if_tiny(
        warehouse.read(table, written.contents), written.contents.rows
    )
    if violation := check_key_constraints(
        warehouse, table, written_df, history
    ).first():
        raise ConstraintError(
            f"{table.name}.{violation.column_name} has repeated or orphaned keys"
        )
    return written


def load_static_dimension(
    warehouse: Warehouse, table: Table, members_df: DataFrame
) -> StepReport:
    """Overwrite a generated dimension whose members already have keys."""
    dimension_df = union_by_name([members_df, table.unknown_row(warehouse.spark)])
    contents = write_checked(warehouse, table, dimension_df).contents
    warehouse.publish({table: contents})
    return StepReport(table.name, rows_added=contents.rows, stored_rows=contents.rows)


def load_keyed(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    history: HistorySpec | None = None,
) -> StepReport:
    """Overwrite a table with rows that already have keys. Any invalid row fails the step."""
    contents, metrics = write_checked(warehouse, table, df, history)
    warehouse.publish({table: contents, table.rejects: EMPTY_CONTENTS})
    row_count = contents.rows
    return StepReport(
        table.name, row_count, rows_added=row_count, stored_rows=row_count, **metrics
    )


def load_validated(
    warehouse: Warehouse,
    table: Table,
    validated_df: DataFrame,
    *,
    order_by: Sequence[str] = (),
    history: HistorySpec | None = None,
) -> StepReport:
    """Overwrite a table with the accepted rows, keyed from 1, and its rejects table with the rest."""
    return _replace(
        warehouse, table, compact_source_row(validated_df), order_by, history
    )


def _replace(
    warehouse: Warehouse,
    table: Table,
    compact_df: DataFrame,
    order_by: Sequence[str] = (),
    history: HistorySpec | None = None,
) -> StepReport:
    """Overwrite a table, staging the rows to assign gapless keys and read the source only once."""
    columns = [
        name for name in (*table.columns, *table.carried) if name in compact_df.columns
    ]
    with temp_folder(warehouse.spark) as folder:
        staged = assign_keys(
            compact_df.select(*columns, VIOLATED_RULE, RECORD),
            table.key,
            where=is_accepted(),
            order_by=order_by,
            folder=folder,
        )
        keyed_df = staged.numbered
        if table.unknown_member:
            keyed_df = union_by_name([keyed_df, table.unknown_row(warehouse.spark)])
        unkeyed_df = staged.others if staged.other_tally else None
        report = _write_and_publish(
            warehouse,
            table,
            keyed_df,
            unkeyed_df,
            EMPTY_CONTENTS,
            EMPTY_CONTENTS,
            history,
        )
    report.extracted -= bool(table.unknown_member)
    return report


def _write_and_publish(
    warehouse: Warehouse,
    table: Table,
    keyed_df: DataFrame,
    unkeyed_df: DataFrame | None,
    retained: Contents,
    retained_rejects: Contents,
    history: HistorySpec | None = None,
) -> StepReport:
    """Write ``keyed_df`` and the rejects in ``unkeyed_df``, and publish them with the retained data."""

    def write_rejects() -> Contents:
        if unkeyed_df is None:
            return EMPTY_CONTENTS
        day_key = table.day_key() if table.dated_by else F.lit(UNKNOWN_KEY)
        return warehouse.write(table.rejects, rejects(unkeyed_df, day_key)).contents

    written, new_rejects = run_in_parallel(
        warehouse.spark,
        [lambda: write_checked(warehouse, table, keyed_df, history), write_rejects],
    )
    contents = retained + written.contents
    warehouse.publish({table: contents, table.rejects: retained_rejects + new_rejects})
    return StepReport(
        table.name,
        extracted=written.contents.rows + new_rejects.rows,
        rejected=new_rejects.rows,
        rows_added=written.contents.rows,
        stored_rows=contents.rows,
        **written.figures,
    )


def validate_source_rows(
    warehouse: Warehouse, rules: FactRules, source_df: DataFrame
) -> DataFrame:
    """Validate source rows against the rules, checking their dates against the stored calendar."""
    return rules.screen(source_df, get_stored_calendar(warehouse))


def resolve_dimension_keys(
    warehouse: Warehouse, rules: FactRules, prepared_df: DataFrame
) -> DataFrame:
    """Look up the stored dimensions' surrogate keys for rows that come directly from a scan.

    The source IDs that the table carries are kept only where no dimension member matched.
    """
    keyed_df = attach(prepared_df, *rules.lookups(warehouse), spread_by=scan_position())
    unmatched_ids = {
        name: F.when(F.col(name.replace("id_", "sk_")) == UNKNOWN_KEY, F.col(name))
        for name in rules.table.carried
    }
    keyed_df = keyed_df.withColumns(unmatched_ids)
    return (
        reapply_corrections(warehouse, rules.table, keyed_df)
        if rules.again
        else keyed_df
    )


class Portion(NamedTuple):
    """A batch of validated source rows, with accepted counts per partition and a reject count."""

    rules: FactRules
    screened: DataFrame
    task_sizes: Counter
    rejected: int

    @classmethod
    def of(
        cls, warehouse: Warehouse, rules: FactRules, source_df: DataFrame
    ) -> "Portion":
        return cls.counted(rules, validate_source_rows(warehouse, rules, source_df))

    @classmethod
    def counted(cls, rules: FactRules, validated_df: DataFrame) -> "Portion":
        """Count accepted and rejected rows, reading only the columns that the rules check."""
        count_exprs = F.count_if(is_accepted()), F.count(VIOLATED_RULE)
        counts = (
            validated_df.groupBy(F.spark_partition_id()).agg(*count_exprs).collect()
        )
        partition_sizes = Counter(
            {partition_id: accepted_count for partition_id, accepted_count, _ in counts}
        )
        return cls(
            rules,
            validated_df,
            partition_sizes,
            sum(rejected_count for *_, rejected_count in counts),
        )


def add_facts(
    warehouse: Warehouse,
    batches: Sequence[Portion],
    retained: Contents,
    retained_rejects: Contents,
) -> StepReport:
    """Publish a fact table's retained contents plus the batches, each loaded with its own rules.

    IDs are derived from the partition counts, so the facts are written once, without staging.
    """
    table = batches[0].rules.table
    last_key = retained.last_key
    fact_dfs = []
    for rules, validated_df, partition_sizes, _ in batches:
        keyed_df = assign_keys_from_counts(
            accepted(validated_df), table.key, partition_sizes, last_key
        )
        fact_dfs.append(resolve_dimension_keys(warehouse, rules, keyed_df))
        last_key += partition_sizes.total()
    dfs_with_rejects = [
        compact_source_row(batch.screened) for batch in batches if batch.rejected
    ]
    unkeyed_df = union_by_name(dfs_with_rejects) if dfs_with_rejects else None
    report = _write_and_publish(
        warehouse,
        table,
        union_by_name(fact_dfs),
        unkeyed_df,
        retained,
        retained_rejects,
    )
    if report.mark is None:
        report.mark = get_high_watermark(warehouse, table)
    return report


def load_facts(warehouse: Warehouse, batch: Portion) -> StepReport:
    """Overwrite a fact table with a batch, and record which rules were used to load it.

    The facts are written once, with IDs from 1 derived from the batch's partition counts. They are
    staged and rewritten only if the scan's partitioning changed after counting, which leaves gaps.
    """
    rules, table = batch.rules, batch.rules.table
    with warehouse.all_or_nothing() as txn:
        report = add_facts(txn, [batch], EMPTY_CONTENTS, EMPTY_CONTENTS)
        if txn.contents(table).last_key != report.rows_added:
            report = _replace(
                txn,
                table,
                resolve_dimension_keys(txn, rules, compact_source_row(batch.screened)),
            )
        report.mark = EMPTY_WATERMARK if report.mark is None else report.mark
        txn.publish(
            {},
            {
                TableProperty.FIRST_LOAD.on(table): {
                    "rules": rules.name,
                    "mark": report.mark,
                }
            },
        )
    return report


def nothing_added(warehouse: Warehouse, fact_table: Table, mark: int) -> StepReport:
    """Build the report for a step that found no new facts."""
    row_count = warehouse.contents(fact_table).rows
    return StepReport(
        fact_table.name,
        stored_rows=row_count,
        mark=mark,
        sdr_added=Decimal(0),
        unknown_key_rows=0,
    )


def get_high_watermark(warehouse: Warehouse, fact_table: Table) -> int:
    """Return the latest date key of the stored and archived facts. Normally reads only one month.

    The dates of migrated facts do not show how far their source was loaded, so the cutover
    watermark is used for those facts instead.
    """
    cut_over, archived = (
        warehouse.progress(p.on(fact_table))
        for p in (TableProperty.CUT_OVER, TableProperty.ARCHIVED)
    )
    watermarks = [archived["mark"]] if archived else []
    for month in reversed(warehouse.contents(fact_table).shards):
        facts_df = warehouse.read(fact_table, shards=[month])
        if cut_over:
            if month < cut_over["mark"] // 100:
                break
            facts_df = facts_df.filter(F.col(fact_table.key) > cut_over["last_key"])
        ((mark,),) = facts_df.agg(F.max(fact_table.dated_by)).collect()
        if mark is not None:
            return max([mark, *watermarks])
    return max([cut_over["mark"] if cut_over else EMPTY_WATERMARK, *watermarks])


def control_totals(table: Table, **extra_metrics: Column) -> list[Column]:
    """Build a table's control total aggregates, with ``extra_metrics`` after the row count."""
    metrics = {
        "table_name": F.lit(table.name),
        "stored_rows": F.count("*"),
        **extra_metrics,
        "min_key": F.min(table.key).cast("long"),
        "max_key": F.max(table.key).cast("long"),
    }
    if table.foreign_keys:
        metrics["unknown_key_rows"] = F.count_if(has_unknown_key(table))
        metrics["total_sdr"] = total(sdr_amount_column(table))
    return alias_columns(**metrics)


def describe_tables(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return one row of control totals per table, computed from the stored rows."""

    def describe(table: Table) -> DataFrame:
        rejected_count = F.lit(warehouse.contents(table.rejects).rows).cast("long")
        return warehouse.read(table).agg(
            *control_totals(table, rejected_rows=rejected_count)
        )

    return union_by_name(map(describe, tables))
