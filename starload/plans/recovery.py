"""Recover the source ids of usage facts that were stored without them, such as adopted facts.

These orphan facts reference the unknown member and carry no natural key, so key repair cannot
resolve them. Source records have no unique id to join on either. Instead, facts and records are
matched on the date, the measures and whichever dimension members the fact has resolved. Together
these form the *match key* (the ``kind`` column). Facts with the same match key are
interchangeable, so they can be paired with that key's records in any order.
"""

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.files import Folder
from starload.functions.text import clean_id
from starload.operators.keys import number_within
from starload.operators.lookups import Lookup, attach, lookup_by_key
from starload.operators.membership import (
    bloom_prefilter,
    replicate_rows,
    find_surplus_rows,
)
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.facts import INITIAL_USAGE
from starload.plans.loading import validate_source_rows
from starload.plans.model import (
    DIM_OPERADOR,
    DIM_TARIFA,
    FACT_ROAMING,
    UNKNOWN_KEY,
    USAGE_MEASURES,
)
from starload.plans.repairs import lacks_source_id, update_facts, with_file_hash
from starload.plans.screening import accepted
from starload.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    temp_folder,
)
from starload.sources.operational import Sources
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MATCH_COLUMNS = ["sk_fecha", *USAGE_MEASURES]
# Tariff ids have no formatting variants, so they match more reliably and are tried first.
_ID_DIMENSIONS = {"id_tarifa": DIM_TARIFA, "id_operador": DIM_OPERADOR}


def recover_source_ids(sources: Sources, warehouse: Warehouse) -> int:
    """Backfill the source ids of unknown operators and tariffs and return the updated fact count.

    Keys and measures are unchanged; :func:`~starload.plans.repairs.repair_usage_keys` can then
    rekey the facts, now or once their members arrive. Records that match non-orphan facts are
    excluded first, so a fact duplicated by an earlier load gets no id. A match key is resolved if
    it has as many remaining records as facts, or more records that all share the same ids.
    Ambiguous matches are skipped. The operation is idempotent.

    Only dates with orphan facts are read, and only rows that pass a Bloom filter are shuffled.
    """
    table = FACT_ROAMING
    sources.verify(*INITIAL_USAGE.reads)
    with temp_folder(warehouse.spark) as folder:
        orphans = with_file_hash(warehouse.read(table, for_upkeep=True)).filter(
            lacks_source_id()
        )
        orphans = _with_source_ids(warehouse, orphans).select(
            table.key, "file_hash", *_MATCH_COLUMNS, *_ID_DIMENSIONS
        )
        metric_exprs = {"rows": F.count("*"), "days": F.collect_set(table.dated_by)}
        orphans, metrics = materialize_with_metrics(orphans, folder, **metric_exprs)
        if not metrics["rows"]:
            return 0
        unmatched_records = _find_unmatched_records(
            sources, warehouse, orphans, metrics["rows"], metrics["days"], folder
        )
        matched_facts = _match_facts_to_records(unmatched_records, orphans, folder)
        new_ids = {
            f"new_{name}": F.when(F.col(f"lacks_{name}"), F.col("ids")[name])
            for name in _ID_DIMENSIONS
        }
        updated_count = update_facts(
            warehouse, table, matched_facts.withColumns(new_ids), lacks_source_id()
        ).count
    log.info(
        "%s: %d of %d facts have their source ids back",
        table.name,
        updated_count,
        metrics["rows"],
    )
    return updated_count


def _match_key(*ids: str) -> Column:
    """Hash the date key, the measures and the given id columns, ignoring nulls."""
    return F.unhex(
        F.md5(F.to_json(F.struct(*_MATCH_COLUMNS, *ids), {"ignoreNullFields": "true"}))
    )


def _normalise_for_matching(rows: DataFrame) -> DataFrame:
    """Cast to the fact table's types and clean operator ids, nulling any too long for the dimension."""
    cleaned_id = clean_id("id_operador")
    max_length = DIM_OPERADOR.columns[DIM_OPERADOR.natural_key].length
    casts = {
        name: F.col(name).try_cast(FACT_ROAMING.columns[name])
        for name in _MATCH_COLUMNS
    }
    return rows.withColumns(
        {**casts, "id_operador": F.when(F.length(cleaned_id) <= max_length, cleaned_id)}
    )


def _with_source_ids(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Look up natural keys for facts read with ``for_upkeep``, falling back to their stored ids."""

    def natural_key_lookup(table: Table) -> Lookup:
        known_members = warehouse.read(table).filter(F.col(table.key) != UNKNOWN_KEY)
        row_count = warehouse.contents(table).rows
        return lookup_by_key(
            F.col(table.key),
            known_members,
            table.key,
            {table.natural_key: None},
            row_count,
        )

    source_ids = {
        name: F.coalesce(table.natural_key, name)
        for name, table in _ID_DIMENSIONS.items()
    }
    enriched_facts = attach(
        facts,
        *map(natural_key_lookup, _ID_DIMENSIONS.values()),
        spread_by=F.col(FACT_ROAMING.key),
    )
    return _normalise_for_matching(enriched_facts.withColumns(source_ids)).select(
        facts.columns
    )


def _find_unmatched_records(
    sources: Sources,
    warehouse: Warehouse,
    orphans: DataFrame,
    size: int,
    days: Collection[int],
    folder: Folder,
) -> DataFrame:
    """Return candidate records for orphan facts, with the number of ``copies`` no other fact matches."""
    usage = accepted(
        validate_source_rows(warehouse, INITIAL_USAGE, sources.timed_on(days).usage())
    )
    records = bloom_prefilter(
        _normalise_for_matching(usage).select(*_MATCH_COLUMNS, *_ID_DIMENSIONS),
        orphans,
        _MATCH_COLUMNS,
        size,
    )
    records, record_count = materialize_with_count(records, folder)
    stored_facts = warehouse.read(
        FACT_ROAMING, shards={day // 100 for day in days}, for_upkeep=True
    )
    identified_facts = bloom_prefilter(
        stored_facts.filter(~lacks_source_id()), orphans, _MATCH_COLUMNS, size
    )
    return find_surplus_rows(
        records, _with_source_ids(warehouse, identified_facts), record_count
    )


def _group_by_match_key(
    spare: DataFrame, orphans: DataFrame, folder: Folder
) -> DataFrame:
    """Return each record's ``ids``, ``copies``, match key (``kind``) and that key's fact ``count``."""
    fact_counts, key_count = materialize_with_count(
        orphans.groupBy(*alias_columns(kind=_match_key(*_ID_DIMENSIONS))).count(),
        folder,
    )
    candidate_keys = {
        f"by_{name}": F.when(F.isnotnull(name), _match_key(name))
        for name in _ID_DIMENSIONS
    }
    candidate_keys["by_measures"] = _match_key()
    lookup_df = fact_counts.withColumns(dict.fromkeys(candidate_keys, F.col("count")))

    def fact_count_lookup(name: str) -> Lookup:
        lookup = lookup_by_key(
            F.col(f"kind_{name}"), lookup_df, "kind", {name: None}, key_count
        )
        return replace(
            lookup,
            locate=lambda rows: rows.withColumn(f"kind_{name}", candidate_keys[name]),
        )

    match_key = F.coalesce(
        *(
            F.when(F.isnotnull(name), candidate)
            for name, candidate in candidate_keys.items()
        )
    )
    return (
        attach(materialize(spare, folder), *map(fact_count_lookup, candidate_keys))
        .dropna(how="all", subset=[*candidate_keys])
        .select(
            "copies",
            *alias_columns(
                ids=F.struct(*_ID_DIMENSIONS),
                kind=match_key,
                count=F.coalesce(*candidate_keys),
            ),
        )
    )


def _match_facts_to_records(
    spare: DataFrame, orphans: DataFrame, folder: Folder
) -> DataFrame:
    """Return the orphan facts with a resolvable match key, each with a source record's ``ids``.

    If all records for a match key share the same ids, a lookup is enough. Only for the remaining
    keys are facts and records numbered and joined one-to-one on row number.
    """
    records = _group_by_match_key(spare, orphans, folder)
    records, record_metrics = materialize_with_metrics(
        records, folder, most=F.max("copies")
    )
    resolvable_keys = (
        records.groupBy("kind", "count")
        .agg(
            *alias_columns(
                records=F.sum("copies"), variants=F.count("*"), ids=F.min("ids")
            )
        )
        .filter("records = count OR (records > count AND variants = 1)")
        .selectExpr("kind", "ids", "variants > 1 AS is_mixed")
    )
    resolvable_keys, key_counts = materialize_with_metrics(
        resolvable_keys, folder, all=F.count("*"), mixed=F.count_if("is_mixed")
    )
    fact_key = FACT_ROAMING.key
    missing_id_flags = {f"lacks_{name}": F.isnull(name) for name in _ID_DIMENSIONS}
    facts = orphans.select(
        fact_key,
        "file_hash",
        *alias_columns(kind=_match_key(*_ID_DIMENSIONS), **missing_id_flags),
    )
    ids_lookup = lookup_by_key(
        F.col("kind"),
        resolvable_keys,
        "kind",
        {"ids": None, "is_mixed": None},
        key_counts["all"],
    )
    matched_facts = attach(facts, ids_lookup, spread_by=F.col(fact_key)).dropna(
        subset="is_mixed"
    )
    if not key_counts["mixed"]:
        return matched_facts

    matched_facts = materialize(
        matched_facts.withColumn("kind", F.expr("if(is_mixed, kind, NULL)")), folder
    )
    mixed_keys = resolvable_keys.filter("is_mixed")
    mixed_lookup = lookup_by_key(
        F.col("kind"), mixed_keys, "kind", {"is_mixed": False}, key_counts["mixed"]
    )
    mixed_records = replicate_rows(
        attach(records, mixed_lookup).filter("is_mixed"), record_metrics["most"]
    )
    mixed_records = number_within(
        mixed_records.select("kind", "ids"), ["kind"], "ids", "turn", folder
    )
    mixed_facts = number_within(
        matched_facts.filter("is_mixed").drop("ids"), ["kind"], fact_key, "turn", folder
    )
    return union_by_name(
        [
            matched_facts.filter("NOT is_mixed"),
            mixed_facts.join(mixed_records, ["kind", "turn"]),
        ]
    )
