"""Build daily timelines from periods that may overlap or have gaps.

Periods run from ``first_day`` to ``last_day`` inclusive; a period that ends before it starts is
empty. Rows are grouped by key and day before any window function, so a window partition has at most
one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import explode_date_range
from starload.operators.relational import alias_columns, top_per_key

# Any two dates are fewer than 2**32 days apart.
_DATE_BITS = 32


def _filter_valid_periods(periods_df: DataFrame) -> DataFrame:
    return periods_df.filter(F.col("first_day") <= F.col("last_day"))


def steps_to_intervals(
    steps_df: DataFrame, keys: Sequence[str], state_col: str
) -> DataFrame:
    """Merge steps, each setting ``state_col`` from its ``day`` onwards, into constant-state intervals.

    The last step for a key only closes the preceding interval.
    """
    window = Window.partitionBy(*keys).orderBy("day")
    changes_df = steps_df.withColumn(
        "_before", F.lag(F.struct(state_col)).over(window)
    ).filter(~F.struct(state_col).eqNullSafe(F.col("_before")))
    bounds = alias_columns(first_day="day", last_day=F.lead("day").over(window) - 1)
    return changes_df.select(*keys, *bounds, state_col).filter(
        F.col("last_day").isNotNull()
    )


def coverage_depth(periods_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return steps of ``depth``, the number of a key's periods active from each ``day`` onwards."""
    boundary_events = F.array(
        F.struct(*alias_columns(day="first_day", step=F.lit(1))),
        F.struct(*alias_columns(day=F.col("last_day") + 1, step=F.lit(-1))),
    )
    events_by_day = (
        _filter_valid_periods(periods_df)
        .select(*keys, F.inline(boundary_events))
        .groupBy(*keys, "day")
    )
    depth = F.sum("step").over(Window.partitionBy(*keys).orderBy("day"))
    return events_by_day.agg(F.sum("step").alias("step")).select(
        *keys, "day", depth.alias("depth")
    )


def to_segment_tree_nodes(ranges_df: DataFrame, bits: int) -> DataFrame:
    """Decompose each integer range ``[_start, _stop)`` into segment tree nodes.

    A node is an aligned ``_block`` of ``2 ** _level`` integers. A range has at most two nodes per
    level, and none on levels whose blocks are wider than the range.
    """
    start_block = "-shiftright(-_start, _level)"
    end_block = "shiftright(_stop, _level)"
    # A block at either end is needed unless its sibling is also within the range.
    boundary_blocks = f"if({start_block} & 1 = 1, {start_block}, NULL), if({end_block} & 1 = 1, {end_block} - 1, NULL)"
    return (
        ranges_df.selectExpr("*", f"explode(sequence(0, {bits - 1})) AS _level")
        .filter(f"{start_block} < {end_block}")
        .selectExpr(
            "* EXCEPT (_start, _stop)", f"explode(array({boundary_blocks})) AS _block"
        )
        .filter("_block IS NOT NULL")
    )


def max_at_boundaries(
    ranges_df: DataFrame, keys: Sequence[str], value_col: str, bits: int
) -> DataFrame:
    """Return the maximum ``value_col`` covering each ``_bound`` of a key's ranges, or null in a gap.

    Comparing every boundary with every range would be quadratic. Instead, the maximum is aggregated
    per node from :func:`to_segment_tree_nodes`, and each boundary is joined to the one node per
    level that contains it.
    """
    node_keys = [*keys, "_level", "_block"]
    nodes_df = (
        to_segment_tree_nodes(ranges_df, bits)
        .groupBy(*node_keys)
        .agg(F.max(value_col).alias(value_col))
    )
    return (
        ranges_df.selectExpr(*keys, "explode(array(_start, _stop)) AS _bound")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {bits - 1})) AS _level")
        .selectExpr("*", "shiftright(_bound, _level) AS _block")
        .join(nodes_df.hint("shuffle_hash"), node_keys, "left")
        .groupBy(*keys, "_bound")
        .agg(F.max(value_col).alias(value_col))
    )


def max_per_interval(
    periods_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return disjoint intervals, each with the maximum ``value_col`` covering it, or null in a gap."""
    first_day, last_day = (
        F.unix_date(column).cast("long") for column in ("first_day", "last_day")
    )
    ranges_df = _filter_valid_periods(periods_df).select(
        *keys, value_col, *alias_columns(_start=first_day, _stop=last_day + 1)
    )
    steps_df = max_at_boundaries(ranges_df, keys, value_col, _DATE_BITS)
    return steps_to_intervals(
        steps_df.withColumn("day", F.date_from_unix_date("_bound")), keys, value_col
    )


def with_last_day(
    df: DataFrame, keys: Sequence[str], tiebreak_col: str, horizon: Column
) -> DataFrame:
    """Add ``last_day``: the day before the key's next ``first_day``, capped at ``horizon``.

    Rows with the same key and ``first_day`` are deduplicated, keeping the highest ``tiebreak_col``.
    """
    deduped_df = top_per_key(
        df, [*keys, "first_day"], [F.desc(tiebreak_col)], 1, "_place"
    )
    day_before_next = (
        F.lead("first_day").over(Window.partitionBy(*keys).orderBy("first_day")) - 1
    )
    return (
        deduped_df.drop("_place")
        .withColumn("last_day", day_before_next)
        .withColumn("last_day", F.least("last_day", horizon))
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak_col: str,
    horizon: Column,
    date_col: str,
) -> DataFrame:
    """Return one row per key and day up to ``horizon``, carrying the latest record forward."""
    periods_df = with_last_day(df, keys, tiebreak_col, horizon)
    return periods_df.withColumn(
        date_col, explode_date_range("first_day", "last_day")
    ).drop("last_day")
