"""Upsert billing-file facts from a log whose rows change as pending files are sent.

Append-only loads store each file in the state in which it first appears. This load reads the full
log on every run and updates in place the facts of files whose state has changed.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.files import Folder
from starload.operators.keys import assign_keys, number_within
from starload.operators.lookups import attach, lookup_by_key, lookup_by_hashed_key
from starload.operators.membership import replicate_rows
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.compaction import compact_if_needed
from starload.plans.facts import INITIAL_TRANSMISSIONS, FactRules, with_natural_keys
from starload.plans.loading import (
    EMPTY_CONTENTS,
    resolve_dimension_keys,
    validate_source_rows,
    write_checked,
)
from starload.plans.model import FACT_ENVIO_TAP
from starload.plans.notes import TableProperty
from starload.plans.repairs import update_facts
from starload.plans.runs import LoadError, StepReport, run_phases
from starload.plans.screening import SOURCE_ROW, accepted, rejects, compact_source_row
from starload.scratch import materialize_with_metrics, temp_folder
from starload.session import run_in_parallel
from starload.sources.schemas import INT, LONG, REGISTERED_AT, SCHEMAS, TRANSMISSIONS
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse

# The log has no primary key. These immutable columns form a composite key that identifies a file.
_IDENTITY_COLUMNS = (
    "id_operador",
    "fecha_creacion",
    "cantidad_cdrs_incluidos",
    "monto_total_sdr",
    REGISTERED_AT,
)

# Tracking tables: the billing file behind each fact, and the later runs that updated the fact.
FILES = Table(
    "fact_envio_tap_files",
    {
        "id_hecho": LONG,
        **{name: SCHEMAS[TRANSMISSIONS][name].dataType for name in _IDENTITY_COLUMNS},
        "inserted_in": INT,
    },
)
UPDATES = Table("fact_envio_tap_updates", {"id_hecho": LONG, "updated_in": INT})

_ID, *_STATE = FACT_ENVIO_TAP.columns
_TRACKED_PROPERTY = TableProperty.TRACKED.on(FACT_ENVIO_TAP)


def merge_transmissions(
    warehouse: Warehouse,
    transmissions: DataFrame,
    run: int,
    rules: FactRules = INITIAL_TRANSMISSIONS,
) -> StepReport:
    """Upsert the transmission log into the fact table, updating as few facts as possible.

    Each duplicate of a file has its own fact, and fact ids never change. Facts are retained for
    files that are no longer in the log. Inserts and updates are committed atomically under the
    ``run`` number, and reruns are idempotent. Raises ``LoadError`` if other loads have appended to
    the table.
    """
    table = FACT_ENVIO_TAP
    if (warehouse.progress(_TRACKED_PROPERTY) or 0) != warehouse.contents(
        table
    ).last_key:
        raise LoadError(f"{table.name} has facts whose files are not on record")
    with warehouse.all_or_nothing() as txn:
        if not txn.progress(_TRACKED_PROPERTY):
            txn.publish({FILES: EMPTY_CONTENTS, UPDATES: EMPTY_CONTENTS})
        step = partial(
            _upsert_facts,
            txn,
            rules,
            validate_source_rows(txn, rules, transmissions),
            run,
        )
        (report,) = run_phases(txn, "merge_transmissions", [{table: step}]).steps
        txn.publish({}, {_TRACKED_PROPERTY: txn.contents(table).last_key})
    compact_if_needed(warehouse, table, FILES, UPDATES)
    return report


def read_tracked_transmissions(warehouse: Warehouse) -> DataFrame:
    """Return each stored fact with the run that inserted it and the last to update it, if any."""
    table = FACT_ENVIO_TAP
    size = warehouse.contents(UPDATES).rows
    last_updates = (
        warehouse.read(UPDATES)
        .groupBy(_ID)
        .agg(*alias_columns(updated_in=F.max("updated_in")))
    )
    facts = with_natural_keys(warehouse, table)
    tracked_facts = facts.join(warehouse.read(FILES).select(_ID, "inserted_in"), _ID)
    return attach(
        tracked_facts,
        lookup_by_key(F.col(_ID), last_updates, _ID, {"updated_in": None}, size),
    )


def _upsert_facts(
    warehouse: Warehouse, rules: FactRules, validated: DataFrame, run: int
) -> StepReport:
    table = rules.table

    def write_rejects() -> int:
        rejected_rows = rejects(compact_source_row(validated), table.day_key())
        if (count := rejected_rows.count()) != warehouse.contents(table.rejects).rows:
            warehouse.replace(table.rejects, rejected_rows)
        return count

    def write_changes() -> tuple[int, int]:
        with temp_folder(warehouse.spark) as temp_dir:
            changes = _compute_changes(warehouse, rules, validated, temp_dir)
            last_key = warehouse.contents(table).last_key
            is_new = F.isnull(_ID)
            keyed = assign_keys(
                changes, _ID, after=last_key, where=is_new, folder=temp_dir
            )
            if keyed.other_tally:
                _apply_updates(warehouse, keyed.others, run)
            if keyed.numbered_tally:
                _insert(warehouse, keyed.numbered, run)
        return keyed.numbered_tally.total(), keyed.other_tally.total()

    (inserted, updated), rejected = run_in_parallel(
        warehouse.spark, [write_changes, write_rejects]
    )
    report = StepReport(table.name, rejected=rejected, rows_added=inserted)
    report.stored_rows = warehouse.contents(table).rows
    report.changes = {str(run): {"new": inserted, "changed": updated}}
    return report


def _compute_changes(
    warehouse: Warehouse, rules: FactRules, validated: DataFrame, temp_dir: Folder
) -> DataFrame:
    """Return each ``file`` and ``state`` without a fact, plus the id of a fact to update, if any.

    Incoming and stored rows are first compared by count. Each file's missing states and surplus
    facts are then numbered and joined on that slot number. Unmatched states have a null id.
    """
    table = rules.table
    state = F.struct(
        *(F.col(name).cast(table.schema[name].dataType).alias(name) for name in _STATE)
    )
    file_key = F.struct(
        *(F.col(SOURCE_ROW)[name].alias(name) for name in _IDENTITY_COLUMNS)
    )
    incoming = resolve_dimension_keys(
        warehouse, rules, accepted(validated.withColumn("file", file_key))
    )
    files = warehouse.read(FILES).select(
        _ID, F.struct(*_IDENTITY_COLUMNS).alias("file")
    )
    facts = warehouse.read(table, for_upkeep=True).select(
        _ID, "file_path", state.alias("state")
    )
    stored = facts.join(files, _ID)

    rows_by_sign = {1: incoming.withColumn("state", state), -1: stored}
    signed = union_by_name(
        df.select("file", "state", *alias_columns(step=F.lit(sign)))
        for sign, df in rows_by_sign.items()
    )
    count_diffs = (
        signed.groupBy("file", "state")
        .agg(F.sum("step").alias("step"))
        .filter("step <> 0")
    )
    copies = F.abs("step")
    window = Window.partitionBy("file", F.col("step") > 0).orderBy("state")
    slots = count_diffs.withColumns(
        {"copies": copies, "before": F.sum(copies).over(window) - copies}
    )
    metric_exprs = {
        "most": F.zeroifnull(F.max("step")),
        "spare": F.count_if(F.col("step") < 0),
    }
    slots, metrics = materialize_with_metrics(slots, temp_dir, **metric_exprs)

    slot = (F.col("before") + F.col("copy")).alias("slot")
    missing = replicate_rows(slots.filter("step > 0"), metrics["most"]).select(
        "file", "state", slot
    )
    join_key = F.struct("file", "state")
    defaults = dict.fromkeys(["copies", "before"])
    surplus = slots.filter("step < 0").withColumn("group", join_key)
    stale_facts = attach(
        stored,
        lookup_by_hashed_key(join_key, surplus, "group", defaults, metrics["spare"]),
    )
    stale_facts = number_within(
        stale_facts.dropna(subset="copies"), ["file", "state"], _ID, "copy", temp_dir
    )
    stale_facts = stale_facts.filter("copy <= copies").select(
        "file", slot, _ID, "file_path"
    )
    return missing.join(stale_facts, ["file", "slot"], "left")


def _apply_updates(warehouse: Warehouse, changes: DataFrame, run: int) -> None:
    new_values = {f"new_{name}": f"state.{name}" for name in _STATE}
    update_facts(
        warehouse,
        FACT_ENVIO_TAP,
        changes.select(_ID, "file_path", *alias_columns(**new_values)),
    )
    warehouse.append(UPDATES, changes.withColumn("updated_in", F.lit(run)))


def _insert(warehouse: Warehouse, changes: DataFrame, run: int) -> None:
    new_contents = write_checked(
        warehouse, FACT_ENVIO_TAP, changes.select(_ID, "state.*")
    ).contents
    warehouse.publish(
        {FACT_ENVIO_TAP: warehouse.contents(FACT_ENVIO_TAP) + new_contents}
    )
    warehouse.append(
        FILES, changes.select(_ID, "file.*", F.lit(run).alias("inserted_in"))
    )
