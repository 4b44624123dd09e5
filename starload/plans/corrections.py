"""Compute and record corrections to the foreign keys of stored facts, and reapply them on reload.

A correction proposes values in a ``new_<key>`` column, which is null where the key is unchanged.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import date_key, day_of_key
from starload.functions.text import clean_id
from starload.operators.history import resolve_effective_periods
from starload.operators.lookups import (
    Lookup,
    attach,
    lookup_by_key,
    lookup_by_version,
    coalesce_if_tiny,
)
from starload.operators.relational import alias_columns
from starload.plans.dimensions import OPERATOR, TARIFF, Dimension
from starload.plans.model import UNKNOWN_KEY
from starload.plans.notes import TableProperty
from starload.scratch import materialize_with_count
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse

Correction = Callable[[Warehouse, Table, DataFrame], DataFrame]

LATE_MEMBERS = "late_members"


def _propose_late_member_keys(
    warehouse: Warehouse, table: Table, facts: DataFrame
) -> DataFrame:
    """Resolve each unmatched id to the version effective on the fact's date, or else its first."""

    def build_lookups(dimension: Dimension, natural_key: Column) -> list[Lookup]:
        key = dimension.table.key
        history = dimension.history
        dated_key = f"dated_{key}"
        first_key = f"first_{key}"
        versions_df, row_count = _read_known_versions(warehouse, dimension, dated_key)
        earliest_df = versions_df.groupBy(history.natural_key).agg(
            F.min(dated_key).alias(first_key)
        )
        fact_date = day_of_key(table.dated_by)
        return [
            lookup_by_version(
                natural_key,
                fact_date,
                versions_df,
                history,
                dated_key,
                {dated_key: None},
                row_count,
            ),
            lookup_by_key(
                natural_key,
                earliest_df,
                history.natural_key,
                {first_key: None},
                row_count,
            ),
        ]

    lookups = [
        *build_lookups(OPERATOR, clean_id("id_operador")),
        *build_lookups(TARIFF, F.col("id_tarifa")),
    ]
    keys = OPERATOR.table.key, TARIFF.table.key
    proposed_keys = {
        f"new_{key}": F.coalesce(f"dated_{key}", f"first_{key}") for key in keys
    }
    return attach(facts, *lookups).select(
        *facts.columns, *alias_columns(**proposed_keys)
    )


def _propose_effective_version_keys(
    dimension: Dimension, warehouse: Warehouse, table: Table, facts: DataFrame
) -> DataFrame:
    """Propose the highest version effective on each fact's date, or the unknown key if none is.

    Applies only to facts with a known member and date.
    """
    key = dimension.table.key
    date_col = table.dated_by
    remap_df, row_count = materialize_with_count(
        _build_key_remapping(dimension, warehouse, facts, date_col)
    )
    remap_df = remap_df.withColumnRenamed("_to", f"new_{key}")
    in_range = f"{date_col} BETWEEN _first AND _last"
    return attach(
        facts,
        Lookup(F.col(key), remap_df, {f"new_{key}": None}, row_count, F.expr(in_range)),
    )


def _build_key_remapping(
    dimension: Dimension, warehouse: Warehouse, facts: DataFrame, date_col: str
) -> DataFrame:
    """Build a mapping from ``_key`` to ``_to`` for the date keys ``_first`` through ``_last``.

    Ranges are computed per surrogate key, over the dates on which facts reference it, so the
    facts themselves need only one lookup.
    """
    key = dimension.table.key
    history = dimension.history
    natural_key = dimension.history.natural_key
    known_df, row_count = _read_known_versions(warehouse, dimension, "_to")
    date_bounds = alias_columns(
        _from=day_of_key(F.min(date_col)), _until=day_of_key(F.max(date_col))
    )
    key_ranges_df = (
        facts.filter(F.col(date_col) > 0)
        .groupBy(*alias_columns(_key=key))
        .agg(*date_bounds)
    )
    member_ranges_df = key_ranges_df.join(
        known_df.select(*alias_columns(_key="_to", _member=natural_key)), "_key"
    )
    versions_df = known_df.select(natural_key, "_to", history.start, history.end)
    periods_df = resolve_effective_periods(
        coalesce_if_tiny(versions_df, row_count), history, "_to"
    )

    start, end, min_date, max_date = map(
        F.col, (history.start, history.end, "_from", "_until")
    )
    overlaps = (
        (F.col("_member") == F.col(natural_key))
        & (start <= max_date)
        & (end >= min_date)
    )
    window = Window.partitionBy("_member", "_key").orderBy(start)
    unknown_key = F.lit(UNKNOWN_KEY)
    gap_before = (
        F.coalesce(F.lag(end).over(window) + 1, min_date),
        start - 1,
        unknown_key,
    )
    is_last = F.lead(start).over(window).isNull()
    final_gap = F.when(is_last, F.coalesce(end + 1, min_date)), max_date, unknown_key
    effective_range = F.greatest(start, min_date), F.least(end, max_date), F.col("_to")
    intervals = (
        F.struct(
            *alias_columns(
                _first=range_start, _last=range_end, _to=version_key.cast("long")
            )
        )
        for range_start, range_end, version_key in (
            gap_before,
            effective_range,
            final_gap,
        )
    )
    return (
        member_ranges_df.join(periods_df, overlaps, "left")
        .withColumn("_stretches", F.array(*intervals))
        .select("_key", F.inline("_stretches"))
        .filter("_first <= _last AND _to <> _key")
        .withColumns({bound: date_key(bound) for bound in ("_first", "_last")})
    )


def _read_known_versions(
    warehouse: Warehouse, dimension: Dimension, key_alias: str
) -> tuple[DataFrame, int]:
    table = dimension.table
    known_df = warehouse.read(table).filter(F.col(table.key) != UNKNOWN_KEY)
    return (
        known_df.withColumnRenamed(table.key, key_alias),
        warehouse.contents(table).rows,
    )


# Corrections that remap facts between versions of a dimension are keyed by its table name.
CORRECTIONS: dict[str, Correction] = {
    LATE_MEMBERS: _propose_late_member_keys,
    **{
        dim.table.name: partial(_propose_effective_version_keys, dim)
        for dim in (OPERATOR, TARIFF)
    },
}


def apply_proposed_values(
    table: Table, facts: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Apply the proposed values, setting a carried natural key to null once it is resolved."""
    updates = {}
    columns = [*table.columns, *table.carried]
    for name in (name for name in columns if f"new_{name}" in facts.columns):
        new_value = (
            F.col(f"new_{name}")
            if condition is None
            else F.when(condition, F.col(f"new_{name}"))
        )
        updates[name] = F.coalesce(new_value, name)
        if (
            name in table.columns
            and (natural_key := name.replace("sk_", "id_")) in table.carried
        ):
            updates[natural_key] = F.when(new_value.isNull(), F.col(natural_key))
    return facts.withColumns(updates).drop(*(f"new_{name}" for name in columns))


def record_correction(warehouse: Warehouse, table: Table, name: str) -> None:
    """Record that the named correction has been applied through the table's current last day."""
    property_key = TableProperty.CORRECTED.on(table)
    other_entries = [
        entry for entry in warehouse.progress(property_key) or [] if entry[0] != name
    ]
    warehouse.publish(
        {}, {property_key: [*other_entries, [name, warehouse.contents(table).last_day]]}
    )


def reapply_corrections(
    warehouse: Warehouse, table: Table, facts: DataFrame
) -> DataFrame:
    """Reapply recorded corrections to reloaded facts, in order, each for the days it covered."""
    for name, last_day in warehouse.progress(TableProperty.CORRECTED.on(table)) or []:
        proposed_df = CORRECTIONS[name](warehouse, table, facts)
        facts = apply_proposed_values(table, proposed_df, table.day_key() <= last_day)
    return facts
