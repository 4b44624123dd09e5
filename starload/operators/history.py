"""SCD Type 2 history: one row per member for each period of unchanged tracked attributes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_END
from starload.operators.intervals import max_per_interval, steps_to_intervals
from starload.operators.relational import alias_columns, union_by_name

VERSION = "version_no"

# Up to this many versions, pairwise comparison is cheaper than a segment tree over all dates.
_FEW_VERSIONS_THRESHOLD = 32


@dataclass(frozen=True)
class HistorySpec:
    """The columns that define an SCD Type 2 table. Start and end dates are both inclusive."""

    natural_key: str
    tracked: tuple[str, ...]
    start: str
    end: str

    def is_open(self) -> Column:
        return F.col(self.end) == F.lit(OPEN_END)


def collapse_versions(
    candidates_df: DataFrame, spec: HistorySpec, order_col: str
) -> DataFrame:
    """Collapse successive snapshots of each member into versions.

    A candidate is dropped if the previous row is open and matches it on all tracked columns.
    Otherwise it becomes a version, and closes an open predecessor on the day before its own start.
    Existing versions are included with a null ``order_col``, so any number of extracts can be
    applied in one shuffle, and a member never has more rows than there are extracts.

    Adds ``replaces_version`` and ``is_replaced``, which flag whether a version supersedes another
    and whether it is superseded.
    """
    window = Window.partitionBy(spec.natural_key).orderBy(F.asc_nulls_first(order_col))
    tracked_values = F.struct(*spec.tracked)
    versions_df = candidates_df.withColumn(
        "_open_state", F.lag(F.when(spec.is_open(), tracked_values)).over(window)
    ).filter(~tracked_values.eqNullSafe(F.col("_open_state")))

    close_date = F.when(spec.is_open(), F.date_sub(F.lead(spec.start).over(window), 1))
    return versions_df.withColumns(
        {
            spec.end: F.coalesce(close_date, spec.end),
            "replaces_version": F.col("_open_state").isNotNull(),
            "is_replaced": close_date.isNotNull(),
        }
    ).drop("_open_state")


def number_versions(
    versions_df: DataFrame, key: str, order_col: str, output_col: str = VERSION
) -> DataFrame:
    """Add a 1-based version number for each member."""
    return versions_df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(key).orderBy(order_col))
    )


def resolve_effective_periods(
    versions_df: DataFrame, spec: HistorySpec, order_col: str
) -> DataFrame:
    """Resolve overlaps so that each day belongs to the latest covering version by ``order_col``.

    A version that ends after a later one becomes effective again, and so yields several rows; the
    output has fewer than twice as many rows as the input. Versions that are never effective are
    dropped. An initial pass detects members with nested versions, since all others need only
    :func:`truncate_at_next_version`. Of the nested members, only those with many versions need a
    segment tree.
    """
    key = spec.natural_key
    start = spec.start
    end = spec.end
    valid_df = versions_df.filter(F.col(start) <= F.col(end))
    has_gap_after = ~(_next_start(spec, order_col) - 1 <= F.col(end)).eqNullSafe(True)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_nested = has_gap_after & (F.max(end).over(preceding_window) > F.col(end))
    flagged_df = valid_df.withColumn("_is_inner", is_nested)
    if not flagged_df.filter("_is_inner").count():
        return truncate_at_next_version(valid_df, spec, order_col)

    member_window = Window.partitionBy(key)
    count_if_nested = F.when(
        F.max("_is_inner").over(member_window), F.count("*").over(member_window)
    ).otherwise(0)
    flagged_df = flagged_df.withColumn("_nested", count_if_nested)
    attributes = F.struct(order_col, *valid_df.drop(key, start, end, order_col).columns)
    period_cols = alias_columns(_version=attributes, first_day=start, last_day=end)
    covering_periods_sql = (
        "filter(_periods, period -> day BETWEEN period.first_day AND period.last_day)"
    )
    steps_df = (
        flagged_df.filter(F.col("_nested").between(1, _FEW_VERSIONS_THRESHOLD))
        .withColumn(
            "_periods", F.collect_list(F.struct(*period_cols)).over(member_window)
        )
        .select(key, "_periods", F.explode(F.array(start, F.col(end) + 1)).alias("day"))
        .selectExpr(
            key, "day", f"array_max({covering_periods_sql})._version AS _version"
        )
    )
    interval_dfs = [steps_to_intervals(steps_df, [key], "_version")]
    many_versions_df = flagged_df.filter(
        F.col("_nested") > _FEW_VERSIONS_THRESHOLD
    ).select(key, *period_cols)
    if many_versions_df.count():
        interval_dfs.append(max_per_interval(many_versions_df, [key], "_version"))
    resolved_df = union_by_name(interval_dfs).filter("_version IS NOT NULL")
    non_nested_df = flagged_df.filter("_nested = 0").select(valid_df.columns)
    return truncate_at_next_version(non_nested_df, spec, order_col).unionByName(
        resolved_df.select(
            key, *alias_columns(**{start: "first_day", end: "last_day"}), "_version.*"
        )
    )


def truncate_at_next_version(
    versions_df: DataFrame, spec: HistorySpec, order_col: str
) -> DataFrame:
    """End each version before any later one starts, and drop versions whose period becomes empty.

    This resolves all overlaps provided that later versions are contiguous, as those produced by
    :func:`collapse_versions` are.
    """
    last_day = F.least(spec.end, _next_start(spec, order_col) - 1)
    truncated_df = versions_df.withColumn(spec.end, last_day)
    return truncated_df.filter(F.col(spec.start) <= F.col(spec.end))


def _next_start(spec: HistorySpec, order_col: str) -> Column:
    newest_first = Window.partitionBy(spec.natural_key).orderBy(F.desc(order_col))
    return F.min(spec.start).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
