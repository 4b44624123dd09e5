"""Rekey stored facts for late-arriving dimension members and edited dimension history.

Only the folders that contain a corrected fact are rewritten, and they are published atomically.
Ids and measures never change, repairs are idempotent, and a later reload of the same dates
reapplies the correction.
"""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from starload.operators.constraints import ConstraintError
from starload.operators.history import number_versions
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.adoption import record_last_change
from starload.plans.archive_loads import load_from_archives
from starload.plans.corrections import (
    LATE_MEMBERS,
    CORRECTIONS,
    record_correction,
    apply_proposed_values,
)
from starload.plans.dimensions import DIMENSIONS, TARIFF, Dimension
from starload.plans.facts import INITIAL_USAGE, with_natural_keys
from starload.plans.loading import EMPTY_CONTENTS, write_checked
from starload.plans.model import DIM_TARIFA, FACT_ROAMING, UNKNOWN_KEY
from starload.plans.notes import TableProperty
from starload.scratch import materialize_with_count, temp_folder
from starload.sources.operational import Source, Sources
from starload.sources.tables import Table
from starload.sources.warehouse import Contents, Target, Warehouse, part_folder_column

log = logging.getLogger(__name__)

_REPAIR_FLAGS = {"sk_operador": "operator_repaired", "sk_tarifa": "tariff_repaired"}


class CorrectionResult(NamedTuple):
    """The number of updated facts and the folders that were rewritten.

    ``facts`` holds all rows in those folders, with a ``changed_<column>`` flag per proposed column.
    """

    count: int
    facts: DataFrame
    rewritten: Contents


def with_file_hash(facts: DataFrame) -> DataFrame:
    """Replace the file metadata of facts read with ``for_upkeep`` by an 8-byte hash of the path."""
    if "file_path" not in facts.columns:
        return facts
    return facts.withColumn("file_hash", F.xxhash64("file_path")).drop(
        "file_path", "file_size"
    )


def update_facts(
    warehouse: Warehouse,
    table: Table,
    proposed_df: DataFrame,
    candidate_filter: Column | None = None,
) -> CorrectionResult:
    """Apply the non-null ``new_`` values of facts read with ``for_upkeep`` to the stored table.

    If given, ``candidate_filter`` must cover all updated facts; the rest are copied without a join.
    """
    update_columns = [name for name in proposed_df.columns if name.startswith("new_")]
    change_flags = {
        name.replace("new_", "changed_", 1): F.isnotnull(name)
        for name in update_columns
    }
    flagged_table = replace(
        table, carried={**table.carried, **dict.fromkeys(change_flags, BooleanType())}
    )
    updates = with_file_hash(proposed_df.dropna(how="all", subset=update_columns))
    contents = warehouse.contents(table)
    rewritten = EMPTY_CONTENTS
    with temp_folder(warehouse.spark) as folder:
        updates, update_count = materialize_with_count(
            updates.select(table.key, *update_columns, "file_hash"), folder
        )
        if update_count:
            affected = _find_folders_containing(warehouse, table, updates)
            facts, passthrough_dfs = (
                with_file_hash(warehouse.read(table, affected, for_upkeep=True)),
                [],
            )
            if candidate_filter is not None:
                facts, passthrough_dfs = facts.filter(candidate_filter), [
                    facts.filter(~candidate_filter.eqNullSafe(True))
                ]
            update_lookup = lookup_by_key(
                F.col(table.key),
                updates,
                table.key,
                dict.fromkeys(update_columns),
                update_count,
            )
            facts = union_by_name(
                [attach(facts, update_lookup, spread_by=F.lit(0)), *passthrough_dfs]
            ).withColumns(change_flags)
            rewritten = write_checked(
                warehouse, flagged_table, apply_proposed_values(table, facts)
            ).contents
            unaffected = contents.without(set(affected.parts), rewritten.rows)
            warehouse.publish({table: unaffected + rewritten})
    return CorrectionResult(
        update_count,
        warehouse.read(flagged_table, rewritten, for_upkeep=True),
        rewritten,
    )


def _find_folders_containing(
    warehouse: Warehouse, table: Table, facts: DataFrame
) -> Contents:
    files = warehouse.read(table, for_upkeep=True).select("file_path").distinct()
    join_condition = F.xxhash64("file_path") == F.col("file_hash")
    matched_files = files.join(facts.select("file_hash").distinct(), join_condition)
    folders = {
        name
        for (name,) in matched_files.select(part_folder_column(table))
        .distinct()
        .collect()
    }
    parts = warehouse.contents(table).parts
    return Contents(tuple(part for part in parts if part.folder in folders))


def _apply_correction(
    warehouse: Warehouse,
    table: Table,
    name: str,
    candidate_filter: Column | None = None,
) -> CorrectionResult:
    facts = with_file_hash(warehouse.read(table, for_upkeep=True))
    candidates = facts if candidate_filter is None else facts.filter(candidate_filter)
    with warehouse.all_or_nothing() as txn:
        result = update_facts(
            txn, table, CORRECTIONS[name](txn, table, candidates), candidate_filter
        )
        record_correction(txn, table, name)
    log.info("%s: %d facts have new keys", table.name, result.count)
    return result


def repair_usage_keys(warehouse: Warehouse) -> DataFrame:
    """Rekey facts from the unknown member to their late-arriving member and return those facts.

    Each fact gets the version valid on its date, falling back to the member's first version.
    Resolved keys never change. Loads store unmatched ids with the facts, so no source is read.
    Logs a warning with the number of facts returned by :func:`find_unrepairable_facts`.
    """
    table = FACT_ROAMING
    if unrepairable_count := find_unrepairable_facts(warehouse).count():
        log.warning(
            "%s: %d facts lack both a member and an id to find it by",
            table.name,
            unrepairable_count,
        )
    has_source_id = F.greatest(*map(F.isnotnull, table.carried))
    rewritten_df = _apply_correction(
        warehouse, table, LATE_MEMBERS, has_source_id
    ).facts
    flags = {flag: F.col(f"changed_{key}") for key, flag in _REPAIR_FLAGS.items()}
    return rewritten_df.filter(F.greatest(*flags.values())).select(
        *table.columns, *alias_columns(**flags)
    )


def find_unrepairable_facts(warehouse: Warehouse) -> DataFrame:
    """Return the usage facts that have an unknown operator or tariff and no stored source id for it.

    Either the id was null, or the fact was adopted or migrated. In the latter cases,
    :func:`~starload.plans.recovery.recover_source_ids` can recover it while the source data exists.
    """
    table = FACT_ROAMING
    return (
        warehouse.read(table, for_upkeep=True)
        .filter(lacks_source_id())
        .select(*table.columns)
    )


def lacks_source_id() -> Column:
    """Return whether a usage fact read with ``for_upkeep`` has an unknown key with no source id."""
    key_id_pairs = zip(_REPAIR_FLAGS, FACT_ROAMING.carried)
    return F.greatest(
        *(
            (F.col(key) == UNKNOWN_KEY) & F.isnull(source_id)
            for key, source_id in key_id_pairs
        )
    )


def store_edited_history(
    warehouse: Warehouse, dimension: Dimension, versions: DataFrame
) -> None:
    """Overwrite a dimension with an edited copy whose validity periods may nest or overlap.

    Versions may be added, and their dates and attributes changed. Facts reference the existing
    surrogate keys, so the copy is rejected if any is missing or maps to a different natural key.
    """
    table = dimension.table
    previous_contents = warehouse.contents(dimension.table)
    edited_contents = write_checked(
        warehouse, table, versions, dimension.history
    ).contents
    join_keys = [table.key, table.natural_key]
    if (
        missing_count := warehouse.read(table)
        .join(warehouse.read(table, edited_contents), join_keys, "left_anti")
        .count()
    ):
        raise ConstraintError(
            f"the edited {table.name} lacks {missing_count} of the stored versions"
        )
    with warehouse.all_or_nothing() as txn:
        seeded_property = TableProperty.SEEDED_KEYS.on(table)
        properties = {
            seeded_property: txn.progress(seeded_property) or previous_contents.last_key
        }
        txn.publish(
            {table: edited_contents},
            properties | {TableProperty.BEFORE_RUNS.on(table): None},
        )
        record_last_change(txn, table)


def rekey_facts(
    warehouse: Warehouse, dimension: Dimension, table: Table = FACT_ROAMING
) -> CorrectionResult:
    """Rekey each fact to the highest operator or tariff version that is valid on its date.

    An enclosing version applies again after a nested one ends, and a date with no valid version
    maps to the unknown member. Facts without a date or a member are unchanged. Only the star
    schema's own columns are needed, so adopted schemas require no special handling.
    """
    return _apply_correction(warehouse, table, dimension.table.name)


def rekey_usage_tariffs(warehouse: Warehouse) -> DataFrame:
    """Run :func:`rekey_facts` for tariffs and return all facts with their price and a ``moved`` flag."""
    table, (_, rekeyed_df, rewritten) = DIM_TARIFA, rekey_facts(warehouse, TARIFF)
    unaffected = warehouse.contents(FACT_ROAMING).without(
        set(rewritten.parts), rewritten.rows
    )
    versions = number_versions(
        warehouse.read(table), "nk_id_tarifa", table.key, "tariff_version"
    )
    tariff_defaults = {
        **table.unknown("nk_id_tarifa"),
        "tariff_version": 1,
        **table.unknown("costo_unidad"),
    }
    tariff_lookup = lookup_by_key(
        F.col(table.key),
        versions,
        table.key,
        tariff_defaults,
        warehouse.contents(table).rows,
    )
    stored_facts = union_by_name([warehouse.read(FACT_ROAMING, unaffected), rekeyed_df])
    facts = attach(stored_facts, tariff_lookup, spread_by=F.col(FACT_ROAMING.key))
    is_rekeyed = F.col("changed_sk_tarifa").eqNullSafe(True).alias("moved")
    return facts.select(
        "id_hecho", "sk_fecha", *tariff_defaults, "monto_sdr", is_rekeyed
    )


def repair_unknown_keys(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load usage against the first extracts, apply the later ones, and return the repaired facts."""
    warehouse = Warehouse.open(spark, target)
    load_from_archives(
        Sources.open(spark, source), warehouse, DIMENSIONS, [INITIAL_USAGE]
    )
    return repair_and_describe(warehouse)


def repair_and_describe(warehouse: Warehouse) -> DataFrame:
    """Run :func:`repair_usage_keys` and return the repaired facts with natural keys and versions."""
    facts = repair_usage_keys(warehouse)
    repaired_df = with_natural_keys(warehouse, FACT_ROAMING, facts, versions=True)
    dimension_columns = (
        "nk_id_operador",
        "operator_version",
        "nk_id_tarifa",
        "tariff_version",
    )
    return repaired_df.select(
        "id_hecho", "sk_fecha", *dimension_columns, "monto_sdr", *_REPAIR_FLAGS.values()
    )
