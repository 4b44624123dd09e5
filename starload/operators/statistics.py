"""Exact percentiles, heavy hitters and stratified sampling for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.relational import alias_columns, top_per_key
from starload.scratch import materialize, materialize_with_count

_HASH_BUCKETS = 1 << 14

# A sampling cell with more than _CELL_ROWS rows is split into that many subcells. Each pass splits
# at most _CELLS_CUT_AT_ONCE cells.
_CELL_ROWS, _CELLS_CUT_AT_ONCE = 1024, 50_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    band: Column,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's row count (``records``) and nearest-rank percentiles of a non-null column.

    ``band`` is a coarse, monotonically non-decreasing function of the value. The first pass counts
    rows per band and finds the band containing each target rank. Only those bands are then sorted,
    with equal values pre-aggregated into counts.
    """
    banded_df = df.select(*keys, value_col, band.alias("band"))
    group_window = Window.partitionBy(*keys)
    row_count = F.col("count")
    target_bands_df = (
        banded_df.groupBy(*keys, "band")
        .count()
        .withColumn("records", F.sum(row_count).over(group_window))
        .withColumn(
            "below", F.sum(row_count).over(group_window.orderBy("band")) - row_count
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles.values()))))
        .withColumn("rank", F.expr("(records * percent + 99) div 100 - below"))
        .filter(F.col("rank").between(1, row_count))
        .drop("count")
    )
    partition_cols = [*keys, "records", "percent", "rank"]
    rank_reached = F.sum(row_count).over(
        Window.partitionBy(*partition_cols).orderBy(value_col)
    ) >= F.col("rank")
    percentile_aggs = {
        name: F.min(
            F.when(F.col("reached") & (F.col("percent") == percent), F.col(value_col))
        )
        for name, percent in percentiles.items()
    }
    return (
        banded_df.groupBy(*keys, "band", value_col)
        .count()
        .join(target_bands_df, [*keys, "band"])
        .withColumn("reached", rank_reached)
        .groupBy(*keys, "records")
        .agg(*alias_columns(**percentile_aggs))
    )


def heavy_hitters(
    df: DataFrame, group_col: str, item_cols: Sequence[str], one_in: int
) -> DataFrame:
    """Return the items that account for at least ``1 / one_in`` of their group's rows.

    The number of groups must be small. The first pass counts rows in a fixed number of hash
    buckets. A heavy hitter always falls in a heavy bucket, and a group has at most ``one_in`` of
    those, so the second pass counts only their items and the long tail is never shuffled. The
    ``records`` and ``group_records`` counts are exact.
    """
    bucketed_df = df.withColumn(
        "bucket", F.pmod(F.xxhash64(*item_cols), F.lit(_HASH_BUCKETS))
    )
    is_heavy = F.col("records") * one_in >= F.col("group_records")
    record_count = F.count("*").alias("records")
    heavy_buckets_df = (
        bucketed_df.groupBy(group_col, "bucket")
        .agg(record_count)
        .withColumn(
            "group_records", F.sum("records").over(Window.partitionBy(group_col))
        )
        .filter(is_heavy)
        .drop("records")
    )
    return (
        bucketed_df.join(F.broadcast(heavy_buckets_df), [group_col, "bucket"])
        .groupBy(group_col, *item_cols, "group_records")
        .agg(record_count)
        .filter(is_heavy)
        .select(group_col, *item_cols, "records", "group_records")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum uniformly without replacement; add ``stratum_records``.

    Draws are derived from row hashes, so the sample does not depend on file layout or retries.
    A large stratum is hash-partitioned into cells, and its draws are first allocated to the cells
    by row count; rows in cells with no draws are dropped during the scan. Shuffle volume therefore
    grows with the number of strata, but only logarithmically with their size.
    """
    counts_df = materialize(
        df.groupBy(*strata).agg(F.count("*").alias("stratum_records"))
    )
    stratum_hash = F.xxhash64(F.lit(seed), *strata, *map(F.isnull, strata))
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    candidates_df = df.withColumns(
        {"_cell": stratum_hash, "_draws": F.lit(sample_size), "_digest": row_hash}
    )
    cells_df = counts_df.select(
        *alias_columns(_cell=stratum_hash, _copies="stratum_records")
    )
    while True:
        oversized_df = cells_df.filter(F.col("_copies") > _CELL_ROWS).orderBy(
            F.desc("_copies"), "_cell"
        )
        oversized_df, num_oversized = materialize_with_count(
            oversized_df.limit(_CELLS_CUT_AT_ONCE).select("_cell")
        )
        if not num_oversized:
            break
        candidates_df, subcells_df = _narrowed(candidates_df, oversized_df, sample_size)
        cells_df = cells_df.join(oversized_df, "_cell", "left_anti").unionByName(
            subcells_df
        )

    distinct_df = candidates_df.groupBy(*candidates_df.columns).agg(
        F.count("*").alias("_copies")
    )
    return (
        _sample_without_replacement(distinct_df, sample_size)
        .join(counts_df, list(strata))
        .select(*df.columns, "stratum_records")
    )


def _narrowed(
    candidates_df: DataFrame, oversized_df: DataFrame, sample_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized cells; return the remaining candidates and the subcells that can split again."""
    subcell_id = F.xxhash64(
        "_cell", F.pmod(F.xxhash64("_cell", "_digest"), F.lit(_CELL_ROWS))
    )
    flagged_df = candidates_df.join(
        F.broadcast(oversized_df.withColumn("_cut", F.lit(True))), "_cell", "left"
    )
    flagged_df = flagged_df.withColumn("_part", F.when(F.col("_cut"), subcell_id))
    by_subcell = flagged_df.filter("_cut").groupBy("_cell", "_draws", "_part")
    counts_df = by_subcell.agg(
        *alias_columns(
            _copies=F.count("*"), _varied=F.min("_digest") < F.max("_digest")
        )
    )
    draws_df = _sample_without_replacement(
        counts_df.withColumn("_digest", F.col("_part")), sample_size
    )
    selected_df = draws_df.groupBy("_part", "_copies", "_varied").agg(
        F.count("*").alias("_won")
    )
    selected_df = materialize(selected_df)

    remaining_df = (
        flagged_df.join(
            F.broadcast(selected_df.select("_part", "_won")), "_part", "left"
        )
        .filter("_cut IS NULL OR _won IS NOT NULL")
        .withColumn("_cell", F.coalesce("_part", "_cell"))
        .withColumn("_draws", F.coalesce("_won", "_draws"))
    )
    splittable_df = selected_df.filter("_varied").select(
        F.col("_part").alias("_cell"), "_copies"
    )
    return remaining_df.select(candidates_df.columns), splittable_df


def _sample_without_replacement(items_df: DataFrame, sample_size: int) -> DataFrame:
    """Draw ``_draws`` copies per cell, capped at ``sample_size``, and return one row per draw.

    Every copy of an item gets an exponentially distributed arrival time, and the earliest arrivals
    are selected. Copies are represented by a count, so only their first arrivals are generated.
    """

    def interarrival_time(arrival_index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("_digest", arrival_index), 11) + 1
        ) / float(1 << 53)
        return -F.log(uniform) / (F.col("_copies") - arrival_index + 1)

    arrival_time = F.aggregate(
        F.sequence(F.lit(1), "_arrival"),
        F.lit(0.0),
        lambda acc, i: acc + interarrival_time(i),
    )
    arrival_indices = F.sequence(F.lit(1), F.least("_copies", "_draws").cast("int"))
    arrivals_df = items_df.withColumn(
        "_arrival", F.explode(arrival_indices)
    ).withColumn(
        "_waited",
        F.when(F.col("_arrival") == 1, interarrival_time(F.lit(1))).otherwise(
            arrival_time
        ),
    )
    earliest_df = top_per_key(
        arrivals_df, ["_cell"], ["_waited", "_digest"], sample_size, "_place"
    )
    return earliest_df.filter("_place <= _draws")
