"""Skew-resistant running aggregates.

A window partitioned by key sorts all rows of a key in a single task. These operators instead split
the rows into slices along the sort order. Each slice is scanned independently, starting from a
carry-in value that aggregates the preceding slices, so only one summary row per slice has to be
combined.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starload.functions.dates import time_bucket
from starload.operators.relational import literal_table, alias_columns, union_by_name
from starload.operators.skew import find_hot_keys
from starload.scratch import materialize

# Hot keys are split into five-minute slices, and slices containing a burst into much finer ones.
_SLICE_SECONDS = 300
_BURST_SLICE_SECONDS = 0.001

# ``F.sum``, ``F.min`` or ``F.max``: an aggregate that can be applied to its own partial results.
Combiner = Callable[[Column | str], Column]


def _is_in(column: str, values: Collection[int]) -> Column:
    return (
        F.expr(f"{column} IN ({', '.join(map(str, values))})")
        if values
        else F.lit(False)
    )


def running_in_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, tuple[Combiner, Column | str]],
    *,
    descending: bool = False,
    per_instant: bool = False,
) -> DataFrame:
    """Add running aggregates per key, up to and including each row's non-null timestamp.

    Regular keys use a plain window, and hot keys are sliced by time. A timestamp with too many rows
    for any slice is pre-aggregated into one summary row, whose result is joined back to those rows.

    With ``per_instant``, return one row per key and timestamp instead. Each row has the aggregates
    and ``<name>_before`` columns, which exclude the current timestamp and are null for the first.
    """
    coarse_slice = time_bucket(time_col, _SLICE_SECONDS)
    fine_slice = time_bucket(time_col, _BURST_SLICE_SECONDS)
    hash_cols = {
        "_key": F.xxhash64(*keys),
        "_span": F.xxhash64(*keys, coarse_slice),
        "_instant": F.xxhash64(*keys, time_col),
    }
    hot_keys, bursts, hot_instants = find_hot_keys(df, *hash_cols.values())
    is_hot_key, is_burst, is_hot_instant = map(
        _is_in, hash_cols, (hot_keys, bursts, hot_instants)
    )
    slice_cols = {
        "_coarse": F.when(is_hot_key, coarse_slice),
        "_fine": F.when(is_hot_key & is_burst, fine_slice),
    }
    input_cols = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}
    sort_order = F.desc_nulls_first if descending else F.asc_nulls_first
    sliced_df = df.select("*", *alias_columns(**hash_cols, **input_cols)).withColumns(
        slice_cols
    )

    def aggregate_over_window(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    def aggregate_slices(condition: Column, *extra_keys: str) -> DataFrame:
        return (
            sliced_df.filter(condition)
            .groupBy(*keys, *slice_cols, *extra_keys)
            .agg(*alias_columns(**agg_exprs))
        )

    input_dfs = [sliced_df.filter(~is_hot_instant).withColumn("_is_row", F.lit(True))]
    if hot_keys:
        # Carry-in rows have a null timestamp, so they sort first within their slice.
        key_window = Window.partitionBy(*keys).orderBy(*map(sort_order, slice_cols))
        preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
        input_dfs.append(
            aggregate_over_window(aggregate_slices(is_hot_key), preceding_slices)
        )
    if hot_instants:
        input_dfs.append(
            aggregate_slices(is_hot_instant, time_col).withColumn(
                "_is_row", F.lit(False)
            )
        )
    slice_window = Window.partitionBy(*keys, *slice_cols).orderBy(sort_order(time_col))
    running_df = aggregate_over_window(union_by_name(input_dfs), slice_window)

    if per_instant:
        before_cols = {
            f"{name}_before": F.lag(name).over(slice_window) for name in aggregates
        }
        is_first = ~F.lag(time_col).over(slice_window).eqNullSafe(F.col(time_col))
        first_rows_df = running_df.withColumns(
            {**before_cols, "_is_first": is_first}
        ).filter("_is_first")
        return first_rows_df.select(*keys, time_col, *aggregates, *before_cols)

    result_dfs = [running_df.filter("_is_row")]
    if hot_instants:
        join_key = F.struct(*keys, time_col).alias("_at")
        hot_aggs_df = running_df.filter("NOT _is_row").select(join_key, *aggregates)
        hot_rows_df = sliced_df.filter(is_hot_instant).select(*df.columns, join_key)
        result_dfs.append(hot_rows_df.join(F.broadcast(hot_aggs_df), "_at"))
    return union_by_name(
        result_df.select(*df.columns, *aggregates) for result_df in result_dfs
    )


def with_global_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Mapping[str, Column | str],
) -> tuple[DataFrame, dict]:
    """Return ``df`` with global running sums added, along with the grand totals.

    The ordering must have no ties and the values must be non-null. Slices are Spark range
    partitions. Their bounds come from a sample, so the partitioned rows are materialized before
    they are summed. There is one carry-in offset per task.
    """
    sliced_df = materialize(
        df.repartitionByRange(*order_by).select(
            "*", F.spark_partition_id().alias("_slice"), *alias_columns(**sum_cols)
        )
    )
    subtotals_df = sliced_df.groupBy("_slice").agg(
        *(F.sum(name).alias(f"_{name}") for name in sum_cols)
    )
    totals, offsets = dict.fromkeys(sum_cols, 0), []
    for row in sorted(subtotals_df.collect()):
        offsets.append((row["_slice"], *totals.values()))
        totals = {name: acc + row[f"_{name}"] for name, acc in totals.items()}

    offsets_df = F.broadcast(
        literal_table(df.sparkSession, offsets, subtotals_df.schema)
    )
    slice_window = Window.partitionBy("_slice").orderBy(*order_by)
    running_sums = {
        name: F.col(f"_{name}") + F.sum(name).over(slice_window) for name in sum_cols
    }
    return (
        sliced_df.join(offsets_df, "_slice").select(
            *df.columns, *alias_columns(**running_sums)
        ),
        totals,
    )
