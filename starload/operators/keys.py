"""Assign gapless surrogate keys in parallel."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.files import Folder
from starload.operators.lookups import attach, lookup_by_hashed_key
from starload.scratch import materialize

# ``monotonically_increasing_id`` puts the row index in the low 33 bits and the partition ID above.
_ROW_BITS = 33


@dataclass(frozen=True)
class NumberingResult:
    """The result of :func:`assign_keys`. The tallies are row counts grouped by the ``tally`` columns."""

    numbered: DataFrame
    others: DataFrame
    numbered_tally: Counter
    other_tally: Counter


def _task_and_ordinal() -> tuple[Column, Column]:
    position = F.col("_position")
    return F.shiftright(position, _ROW_BITS).cast("int"), position.bitwiseAND(
        (1 << _ROW_BITS) - 1
    )


def _surrogate_key(partition_sizes: Counter, after: int) -> Column:
    """Compute each key as the partition's cumulative offset plus the row index.

    Rows beyond a partition's expected size get keys above the ranges of all partitions.
    """
    partition_id, row_index = _task_and_ordinal()
    sizes = (partition_sizes[i] for i in range(max(partition_sizes, default=0) + 1))
    offsets = ",".join(map(str, accumulate(sizes, initial=after + 1)))
    offsets = F.split(F.lit(offsets), ",").cast("array<bigint>")
    key = F.get(offsets, partition_id) + row_index
    overflow_start = after + 1 + partition_sizes.total()
    return F.when(key < F.get(offsets, partition_id + 1), key).otherwise(
        overflow_start + F.col("_position")
    )


def assign_keys_from_counts(
    rows: DataFrame, key_col: str, partition_sizes: Counter, after: int
) -> DataFrame:
    """Assign consecutive keys from precomputed partition row counts, without staging the rows.

    If the scan is partitioned differently than when it was counted, keys have gaps but stay unique.
    """
    indexed_df = rows.withColumn("_position", F.monotonically_increasing_id())
    return indexed_df.withColumn(key_col, _surrogate_key(partition_sizes, after)).drop(
        "_position"
    )


def assign_keys(
    rows: DataFrame,
    key_col: str,
    *,
    after: int = 0,
    where: Column | None = None,
    order_by: Sequence[Column | str] = (),
    tally: Sequence[str] = (),
    folder: Folder | None = None,
) -> NumberingResult:
    """Assign consecutive keys starting at ``after + 1`` to the rows that satisfy ``where``.

    Each partition indexes its rows as they are written to shared storage, and is then offset by the
    row count of the preceding partitions. The input is computed once, so executor loss cannot change
    a key. There is no sort or shuffle unless ``order_by`` requests a specific key order.
    """
    needs_key = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    # The counter increments only for the rows on which it is evaluated.
    position = F.when(needs_key, F.monotonically_increasing_id())
    ordered_df = rows.orderBy(*order_by) if order_by else rows
    staged_df = materialize(ordered_df.withColumn("_position", position), folder)

    partition_id, row_index = _task_and_ordinal()
    partition_sizes = Counter()
    numbered_tally = Counter()
    other_tally = Counter()
    counts_df = staged_df.groupBy(partition_id, *tally).agg(
        F.count("*"), F.max(row_index) + 1
    )
    for partition, *group, count, end_index in counts_df.collect():
        if partition is None:
            other_tally[tuple(group)] += count
        else:
            numbered_tally[tuple(group)] += count
            partition_sizes[partition] = max(partition_sizes[partition], end_index)
    if partition_sizes.total() != numbered_tally.total():
        raise RuntimeError(f"the rows for {key_col} were not counted off without gaps")

    numbered_df = staged_df.filter("_position IS NOT NULL").withColumn(
        key_col, _surrogate_key(partition_sizes, after)
    )
    unnumbered_df = staged_df.filter("_position IS NULL")
    return NumberingResult(
        numbered_df.drop("_position"),
        unnumbered_df.drop("_position"),
        numbered_tally,
        other_tally,
    )


def number_within(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str,
    folder: Folder | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order``.

    Unlike a window function, this spreads a hot key across partitions.
    """
    numbering = assign_keys(rows, name, order_by=[*keys, order], folder=folder)
    group_key = F.struct(*keys)
    offsets_df = numbering.numbered.groupBy(group_key.alias("_group")).agg(
        F.min(name).alias("_first")
    )
    offset_lookup = lookup_by_hashed_key(
        group_key,
        offsets_df,
        "_group",
        {"_first": None},
        numbering.numbered_tally.total(),
    )
    row_number = F.col(name) - F.col("_first") + 1
    return (
        attach(numbering.numbered, offset_lookup)
        .withColumn(name, row_number)
        .drop("_first")
    )
