"""Compact the small files produced by appends, without changing any rows."""

from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.numbers import total
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.model import sdr_amount_column
from starload.scratch import materialize_with_count, temp_folder
from starload.sources.tables import Table
from starload.sources.warehouse import Contents, Part, Warehouse, part_folder_column

SMALL_FILE_BYTES = 16 << 20

# Target file size for large days, as a multiple of the small-file threshold. The margin keeps the
# output files safely above that threshold.
_SMALL_FILES_PER_FILE = 8
_MAX_UNCOMPACTED_PARTS = 24


def compact(
    warehouse: Warehouse, table: Table, small_bytes: int = SMALL_FILE_BYTES
) -> int:
    """Merge folders until no day spans two small files, and return the number of folders merged.

    All folders that loads have appended to a shard are merged. A previously compacted folder is
    rewritten only if a day in one of its small files has since gained rows. The result is published
    atomically, with watermarks and next surrogate keys unchanged. Compacting again is a no-op.
    """
    parts = warehouse.contents(table).parts
    parts_per_shard = Counter(part.shard for part in parts)
    candidates = [part for part in parts if parts_per_shard[part.shard] > 1]
    to_merge = _find_uncompacted_parts(candidates, beyond=1)
    if table.dated_by and any(part.compacted for part in candidates):
        to_merge = _add_overlapping_parts(
            warehouse, table, candidates, to_merge, small_bytes
        )
    _merge_parts(warehouse, table, to_merge, small_bytes)
    return len(to_merge)


def compact_if_needed(warehouse: Warehouse, *tables: Table) -> None:
    """Compact shards with too many uncompacted folders after a load, including reject tables."""
    for table in (target for table in tables for target in (table, table.rejects)):
        parts = warehouse.contents(table).parts
        _merge_parts(
            warehouse,
            table,
            _find_uncompacted_parts(parts, _MAX_UNCOMPACTED_PARTS),
            SMALL_FILE_BYTES,
        )


def audit_compaction(warehouse: Warehouse, table: Table, before: Contents) -> DataFrame:
    """Compare daily row counts, charges and file counts with ``before``, and count changed ids."""
    snapshots = {"before": before, "after": warehouse.contents(table)}
    combined_df = union_by_name(
        warehouse.read(table, contents, for_upkeep=True).withColumn("side", F.lit(side))
        for side, contents in snapshots.items()
    )

    def when_side(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    day = F.col(table.dated_by).alias("date_key")
    metrics_df = combined_df.groupBy(F.lit(table.name).alias("table_name"), day).agg(
        *(
            F.count(when_side(side, table.key)).alias(f"rows_{side}")
            for side in snapshots
        ),
        *(
            total(when_side(side, sdr_amount_column(table))).alias(f"sdr_{side}")
            for side in snapshots
        ),
        *(
            F.count_distinct(when_side(side, "file_path")).alias(f"files_{side}")
            for side in snapshots
        ),
    )
    row_counts = (F.count(when_side(side, table.key)).alias(side) for side in snapshots)
    mismatched_df = (
        combined_df.groupBy(*table.columns).agg(*row_counts).filter("before <> after")
    )
    changed_df = mismatched_df.groupBy(day).agg(
        F.count_distinct(table.key).alias("changed_rows")
    )
    column_order = [*metrics_df.columns[:-2], "changed_rows", *metrics_df.columns[-2:]]
    return (
        metrics_df.join(changed_df, "date_key", "left")
        .fillna({"changed_rows": 0})
        .select(column_order)
    )


def _find_uncompacted_parts(parts: Collection[Part], beyond: int) -> set[Part]:
    parts_per_shard = Counter(part.shard for part in parts if not part.compacted)
    return {
        part
        for part in parts
        if not part.compacted and parts_per_shard[part.shard] > beyond
    }


def _add_overlapping_parts(
    warehouse: Warehouse,
    table: Table,
    parts: list[Part],
    to_merge: set[Part],
    small_bytes: int,
) -> set[Part]:
    """Expand ``to_merge`` with parts whose small files share a day with another small file.

    Parts already selected count as small, since merging them may produce small files.
    """
    df = warehouse.read(table, Contents(tuple(parts)), for_upkeep=True)
    min_file_sizes = (
        df.groupBy(table.day_key(), part_folder_column(table))
        .min("file_size")
        .collect()
    )
    parts_by_folder = {part.folder: part for part in parts}
    while True:
        parts_by_day = defaultdict(set)
        for day, folder, size in min_file_sizes:
            if size < small_bytes or parts_by_folder[folder] in to_merge:
                parts_by_day[day].add(parts_by_folder[folder])
        expanded = to_merge.union(
            *(day_parts for day_parts in parts_by_day.values() if len(day_parts) > 1)
        )
        if expanded == to_merge:
            return to_merge
        to_merge = expanded


def _merge_parts(
    warehouse: Warehouse, table: Table, parts: set[Part], small_bytes: int
) -> None:
    """Rewrite the parts repartitioned by day, splitting large days into one task per output file."""
    if not parts:
        return
    df = warehouse.read(table, Contents(tuple(sorted(parts))), for_upkeep=True)
    day = F.coalesce(table.day_key(), F.lit(-1)) if table.dated_by else F.lit(-1)
    file_counts_df = df.groupBy("file_path", "file_size", day.alias("day")).count()
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy("file_path"))
    num_files = F.floor(F.sum("bytes") / (small_bytes * _SMALL_FILES_PER_FILE))
    bytes_by_day = file_counts_df.select(
        "day", *alias_columns(bytes=row_fraction * F.col("file_size"))
    ).groupBy("day")
    large_days_df = bytes_by_day.agg(num_files.alias("files")).filter("files > 1")
    with temp_folder(warehouse.spark) as folder:
        large_days_df, large_day_count = materialize_with_count(large_days_df, folder)
        df = attach(
            df, lookup_by_key(day, large_days_df, "day", {"files": 1}, large_day_count)
        )
        salt = F.pmod(F.hash(*table.columns), F.col("files"))
        merged = warehouse.write(table, df.repartition(day, salt)).contents
    merged = replace(
        merged, parts=tuple(part._replace(compacted=True) for part in merged.parts)
    )
    warehouse.publish(
        {table: warehouse.contents(table).without(parts, merged.rows) + merged}
    )
