"""Fact-to-dimension lookups by key or by version, and the join strategies that apply them.

A lookup never adds or drops a fact row. Facts have no unique key to deduplicate on, so multiple
matches are resolved on the dimension side before the join.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from starload.functions.dates import date_of
from starload.functions.text import fill_null
from starload.operators.history import HistorySpec, resolve_effective_periods
from starload.operators.relational import literal_table, alias_columns
from starload.operators.skew import find_hot_keys

# Session config: the maximum number of rows that a lookup may broadcast.
BROADCAST_ROWS_CONF = "spark.starload.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Up to this row count, processing a dimension in one task is faster than scheduling a shuffle.
_TINY_TABLE_ROWS = 25_000

# Salted keys are assigned to tasks at random, so keep each piece small enough to share a task.
_PIECES_PER_SPLIT = 4

_SPLITS_SCHEMA = StructType().add("_hash", LongType()).add("_ways", IntegerType())


@dataclass(frozen=True)
class Lookup:
    """Specification of a lookup that matches each fact to at most one row of ``members``.

    ``members`` contains ``_key`` and the output columns, which are the keys of ``defaults``;
    unmatched facts get the default values. ``size`` is an upper bound on the row count of
    ``members``. It is None if the row count or row width is unbounded, which disables broadcasting.

    ``locate`` adds any columns that the join key needs to the facts, and ``resolve`` derives the
    output columns from the joined member. If ``bucketed`` is set, the members are stored
    hash-bucketed by key and are never shuffled.
    """

    key: Column
    members: DataFrame
    defaults: Mapping[str, object]
    size: int | None
    condition: Column | None = None
    locate: Callable[[DataFrame], DataFrame] = lambda facts: facts
    resolve: Callable[[DataFrame], DataFrame] = lambda joined_df: joined_df
    bucketed: bool = False

    @property
    def matches(self) -> Column:
        keys_match = self.key == F.col("_key")
        return keys_match if self.condition is None else keys_match & self.condition

    @property
    def key_hash(self) -> Column:
        return F.xxhash64(
            self.key.cast(self.members.schema["_key"].dataType.simpleString())
        )


def lookup_by_key(
    key: Column,
    members: DataFrame,
    member_key: str,
    defaults: Mapping[str, object],
    max_rows: int | None = None,
) -> Lookup:
    """Build a lookup that matches the fact's key to the unique ``member_key`` column."""
    return Lookup(
        key,
        members.select(F.col(member_key).alias("_key"), *defaults),
        defaults,
        max_rows,
    )


def lookup_by_hashed_key(
    key: Column,
    members: DataFrame,
    member_key: str,
    defaults: Mapping[str, object],
    max_rows: int,
) -> Lookup:
    """Like :func:`lookup_by_key`, but join on a 128-bit hash to support string keys of any length."""

    def hash_key(value: Column) -> Column:
        hash_parts = alias_columns(
            low=F.xxhash64(value), high=F.xxhash64(F.lit(1), value)
        )
        return F.when(value.isNotNull(), F.struct(*hash_parts))

    hashed_df = members.withColumn(member_key, hash_key(F.col(member_key)))
    return lookup_by_key(hash_key(key), hashed_df, member_key, defaults, max_rows)


def lookup_by_version(
    key: Column,
    time_col: Column | str,
    versions_df: DataFrame,
    history: HistorySpec,
    order_by: str,
    defaults: Mapping[str, object],
    max_rows: int,
) -> Lookup:
    """Build a lookup for the member version in effect on the fact's date.

    Periods may overlap, nest, have gaps or be reversed. If several versions match, the last by
    ``order_by`` is used. ``max_rows`` is an upper bound on the number of versions.
    """
    members = resolve_effective_periods(
        coalesce_if_tiny(versions_df, max_rows), history, order_by
    ).select(
        *alias_columns(
            _key=history.natural_key, _first=history.start, _last=history.end
        ),
        *defaults,
    )
    is_effective = date_of(time_col).between(F.col("_first"), F.col("_last"))
    return Lookup(key, members, defaults, 2 * max_rows, is_effective)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that may be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(spark: SparkSession, row_count: int | None) -> bool:
    """Return whether ``row_count`` narrow rows are within the broadcast limit."""
    return row_count is not None and row_count <= broadcast_limit(spark)


def is_tiny(spark: SparkSession, row_count: int) -> bool:
    """Return whether repeatedly gathering this many rows in one place is cheaper than a shuffle."""
    return row_count <= _TINY_TABLE_ROWS and fits_broadcast(spark, row_count)


def coalesce_if_tiny(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a dimension known to be tiny into one partition, so later steps need no shuffle."""
    return df.coalesce(1) if is_tiny(df.sparkSession, max_rows) else df


def scan_position() -> Column:
    """Return a row's position in its input split. Deterministic only before the first shuffle."""
    return F.monotonically_increasing_id()


def attach(
    facts: DataFrame, *lookups: Lookup, spread_by: Column | None = None
) -> DataFrame:
    """Add the output columns of every lookup to the facts.

    Dimensions within the broadcast limit are broadcast. Larger ones use a shuffle join, with each
    hot key spread across tasks in proportion to its share of the facts; a single scan finds the
    hot keys of all lookups. If a dimension is bucketed, only the facts are shuffled.

    ``spread_by`` is the salt source that distinguishes rows with the same key, and must be
    deterministic across task retries. It defaults to the row's values and partition ID; use
    :func:`scan_position` to spread exact duplicates as well.
    """
    shuffle_flags = [
        not fits_broadcast(facts.sparkSession, lookup.size) for lookup in lookups
    ]
    result_df, hot_key_splits = facts, iter(())
    if shuffle_lookups := list(compress(lookups, shuffle_flags)):
        keyed_df = reduce(lambda df, lookup: lookup.locate(df), shuffle_lookups, facts)
        hot_key_splits = iter(
            find_hot_keys(keyed_df, *(lookup.key_hash for lookup in shuffle_lookups))
        )
        salt_cols = (
            [F.spark_partition_id(), *facts.columns]
            if spread_by is None
            else [spread_by]
        )
        result_df = facts.withColumn("_spread", F.hash(*salt_cols))
    for lookup, needs_shuffle in zip(lookups, shuffle_flags):
        keyed_df = lookup.locate(result_df)
        if needs_shuffle:
            join_fn = _bucketed_join if lookup.bucketed else _salted_join
            joined_df = join_fn(keyed_df, lookup, next(hot_key_splits))
        else:
            joined_df = keyed_df.join(
                F.broadcast(lookup.members), lookup.matches, "left"
            )
        output_cols = {
            name: fill_null(name, default) for name, default in lookup.defaults.items()
        }
        result_df = lookup.resolve(joined_df).select(
            *result_df.columns, *alias_columns(**output_cols)
        )
    return result_df.drop("_spread")


def _salted_join(
    facts: DataFrame, lookup: Lookup, hot_key_splits: Mapping[int, int]
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their members for each salt value."""
    if not hot_key_splits:
        return facts.join(lookup.members, lookup.matches, "left")
    salt_counts = [
        (key_hash, splits * _PIECES_PER_SPLIT)
        for key_hash, splits in hot_key_splits.items()
    ]
    hot_keys_df = F.broadcast(
        literal_table(facts.sparkSession, salt_counts, _SPLITS_SCHEMA)
    )
    num_salts = fill_null("_ways", 1)
    salted_df = (
        facts.withColumn("_hash", lookup.key_hash)
        .join(hot_keys_df, "_hash", "left")
        .select(*facts.columns, F.pmod("_spread", num_salts).alias("_salt"))
    )
    replicated_df = (
        lookup.members.withColumn("_hash", F.xxhash64("_key"))
        .join(hot_keys_df, "_hash", "left")
        .select(
            *lookup.members.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_copy"),
        )
    )
    return salted_df.join(
        replicated_df, lookup.matches & (F.col("_salt") == F.col("_copy")), "left"
    )


def _bucketed_join(
    facts: DataFrame, lookup: Lookup, hot_key_splits: Mapping[int, int]
) -> DataFrame:
    """Run a sort-merge join that shuffles each fact to the bucket storing its member.

    Bucketed members cannot be replicated for salting. Instead, the members of the hot keys (fewer
    than twice the number of tasks) are broadcast and joined first. Their facts are then shuffled
    on a pseudo-random key and match nothing in the sort-merge join.
    """
    members = lookup.members
    output_cols = list(lookup.defaults)
    hot_members = members.filter(F.xxhash64("_key").isin([*hot_key_splits]))
    hot_members = hot_members.select(
        *alias_columns(_served_key="_key", _served=F.struct(*output_cols))
    )
    salt_key = F.col("_spread").cast(members.schema["_key"].dataType)
    routed_df = (
        facts.join(F.broadcast(hot_members), lookup.key == F.col("_served_key"), "left")
        .withColumn("_is_rare", ~lookup.key_hash.isin([*hot_key_splits]))
        .withColumn("_route", F.when(F.col("_is_rare"), lookup.key).otherwise(salt_key))
    )
    join_condition = (F.col("_route") == F.col("_key")) & F.col("_is_rare")
    joined_df = routed_df.join(members.hint("merge"), join_condition, "left")
    return joined_df.withColumns(
        {name: F.coalesce(f"_served.{name}", name) for name in output_cols}
    )
