"""As-of and interval lookups with microsecond precision.

Both reduce the dimension to a timeline: a step function in which each value is valid until the
next step. Steps are stored in sorted arrays, one per time bucket. Each fact finds its bucket by
binary search, is hash-joined to that bucket, and finds its step with a second binary search. Facts
are never sorted or duplicated, and the cost per fact is logarithmic in the number of steps.

Bucket boundaries are quantiles of the step times. Buckets therefore stay balanced when steps are
clustered, need no calendar, and each start with a step, so none depends on the previous bucket.

For a separate timeline per key, such as one per currency, see :class:`KeyedTimelines`.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.intervals import max_at_boundaries
from starload.operators.lookups import Lookup, attach, coalesce_if_tiny
from starload.operators.relational import alias_columns
from starload.scratch import materialize

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"

# Quantiles are computed as doubles, which have microsecond precision only within this range.
_IS_PRECISE = "_at BETWEEN TIMESTAMP_NTZ '1700-01-01' AND TIMESTAMP_NTZ '2250-01-01'"


def as_of(
    time_col: str,
    quotes_df: DataFrame,
    start_col: str,
    defaults: Mapping[str, object],
    max_rows: int | None = None,
) -> Lookup:
    """Build an as-of lookup for the latest quote with ``start_col <= time_col``.

    Ties use the highest value in the first output column. Facts with a null time and quotes with a
    null start never match. ``max_rows`` is an upper bound on the number of quotes; if omitted, the
    quotes are counted.
    """
    return _timeline_lookup(
        time_col,
        _Steps.of_quotes(quotes_df, [], start_col, defaults, max_rows),
        defaults,
    )


def within_period(
    time_col: str,
    periods_df: DataFrame,
    start_col: str,
    end_col: str,
    defaults: Mapping[str, object],
    max_rows: int | None = None,
) -> Lookup:
    """Build an interval lookup for the period with ``start_col <= time_col <= end_col``.

    Periods may overlap or nest; if several match, the highest in the first output column is used.
    Periods that are reversed or have a null bound never match. The result can only change at a
    period boundary, where a segment tree over all microseconds computes it. Each period produces
    a logarithmic number of rows, regardless of its length or how many others it overlaps.
    """
    return _timeline_lookup(
        time_col,
        _Steps.of_periods(periods_df, [], start_col, end_col, defaults, max_rows),
        defaults,
    )


class KeyedTimelines:
    """Per-key timelines for looking up facts by key and timestamp.

    Each key's steps are split into blocks at the shared bucket boundaries, and a per-key index
    lists the start of each block. Blocks and indexes are bounded by roughly the square root of the
    total step count, even if one key has all the steps, and a key has no row for a bucket in which
    it has no steps. Each fact binary-searches its key's index and then one block, each after an
    equi-join that salts hot keys.

    Keys must be narrow, since they may be broadcast. A null key or timestamp never matches.
    """

    def __init__(self, steps: "_Steps", key: str, defaults: Mapping[str, object]):
        self._buckets = steps.buckets
        self._size = steps.size
        self._defaults = defaults
        self._blocks = materialize(steps.blocks([key]).withColumnRenamed(key, "_owner"))

    @classmethod
    def as_of(
        cls,
        quotes_df: DataFrame,
        key: str,
        start_col: str,
        defaults: Mapping[str, object],
        max_rows: int | None = None,
    ) -> "KeyedTimelines":
        """Build per-key timelines with the matching rules of :func:`as_of`."""
        return cls(
            _Steps.of_quotes(quotes_df, [key], start_col, defaults, max_rows),
            key,
            defaults,
        )

    @classmethod
    def within_period(
        cls,
        periods_df: DataFrame,
        key: str,
        start_col: str,
        end_col: str,
        defaults: Mapping[str, object],
        max_rows: int | None = None,
    ) -> "KeyedTimelines":
        """Build per-key timelines with the matching rules of :func:`within_period`."""
        return cls(
            _Steps.of_periods(
                periods_df, [key], start_col, end_col, defaults, max_rows
            ),
            key,
            defaults,
        )

    def attach(self, facts: DataFrame, key: Column, time_col: str) -> DataFrame:
        """Add the values in effect for each fact's key and timestamp, or the defaults if none."""
        blocks_df = self._blocks
        time_expr = f"{time_col}::TIMESTAMP_NTZ"
        key = key.cast(blocks_df.schema["_owner"].dataType)
        block_starts_df = coalesce_if_tiny(blocks_df, self._size).select(
            *alias_columns(
                _key="_owner", _at=F.col("_starts")[0], _value=F.struct("_bucket")
            )
        )
        max_blocks = len(self._buckets.edges) + 1
        index_df = _collect_step_arrays(block_starts_df, ["_key"], max_blocks)
        block_lookup = _step_lookup(
            key, index_df, time_expr, max_blocks, {"_bucket": -1}, self._size
        )

        block_key = F.struct(key.alias("_owner"), "_bucket")
        keyed_blocks_df = blocks_df.select(
            F.struct("_owner", "_bucket").alias("_key"), "_starts", "_values"
        )
        max_steps = self._buckets.most_steps
        step_lookup = _step_lookup(
            block_key, keyed_blocks_df, time_expr, max_steps, self._defaults, self._size
        )
        return attach(attach(facts, block_lookup), step_lookup).drop("_bucket")


def bisect(
    df: DataFrame, array_expr: str, value_expr: str, max_length: int, output_col: str
) -> DataFrame:
    """Add a column counting the elements ``<= value_expr`` in the sorted array ``array_expr``.

    Both are SQL expressions, and the array has at most ``max_length`` elements. The result is 0 if
    either is null. The binary search is unrolled into one projection per iteration, so it stays
    within whole-stage codegen.
    """
    input_cols = df.columns
    position = "0"
    search_exprs = []
    for level in reversed(range(max_length.bit_length())):
        stride = 1 << level
        can_advance = f"get({array_expr}, {position} + {stride - 1}) <= {value_expr}"
        search_exprs.append(
            f"{position} + if({can_advance}, {stride}, 0) AS _after_{stride}"
        )
        position = f"_after_{stride}"
    # The explode blocks predicate pushdown, which would double a filter's size at each projection.
    return df.selectExpr("*", *search_exprs).select(
        *input_cols, F.expr(f"explode(array({position})) {output_col}")
    )


def _epoch_micros_sql(time_expr: str) -> str:
    """Return SQL for the wall-clock microseconds since the epoch, independent of time zone."""
    return f"bigint(CAST({time_expr} - {_EPOCH} AS DECIMAL(20, 6)) * 1000000)"


class _Buckets(NamedTuple):
    """Bucket start timestamps and an upper bound on the number of steps per bucket."""

    edges: list[str]
    most_steps: int

    @classmethod
    def of(cls, timestamps_df: DataFrame, max_rows: int) -> "_Buckets":
        """Compute about ``sqrt(max_rows)`` quantile buckets, each with about that many steps."""
        num_buckets = math.isqrt(max_rows) + 1
        accuracy = 8 * num_buckets
        fractions = ", ".join(f"{i / num_buckets}D" for i in range(num_buckets))
        precise_time_expr = f"if({_IS_PRECISE}, _at, NULL)"
        quantiles_expr = (
            f"percentile_approx({precise_time_expr}, array({fractions}), {accuracy})"
        )
        ((row_count, precise_count, edges),) = timestamps_df.selectExpr(
            "count(*)",
            f"count_if({_IS_PRECISE})",
            f"CAST({quantiles_expr} AS ARRAY<STRING>)",
        ).collect()
        max_between_edges = (
            math.ceil(precise_count / num_buckets + 4 * precise_count / accuracy) + 2
        )
        return cls(
            list(dict.fromkeys(edges or [])),
            max_between_edges + row_count - precise_count,
        )

    def place(self, df: DataFrame, time_expr: str, output_col: str) -> DataFrame:
        edges_expr = (
            f"CAST(array({', '.join(map(repr, self.edges))}) AS ARRAY<TIMESTAMP_NTZ>)"
        )
        return bisect(df, edges_expr, time_expr, len(self.edges), output_col)


class _Steps(NamedTuple):
    """A step function of at most ``size`` rows (``_value`` effective from ``_at``) and its buckets."""

    rows: DataFrame
    buckets: _Buckets
    size: int

    @classmethod
    def of_quotes(
        cls,
        quotes_df: DataFrame,
        keys: Sequence[str],
        start_col: str,
        value_cols: Iterable[str],
        max_rows: int | None,
    ) -> "_Steps":
        max_rows = quotes_df.count() if max_rows is None else max_rows
        step_cols = alias_columns(
            _at=F.col(start_col).cast("timestamp_ntz"), _value=F.struct(*value_cols)
        )
        entries_df = (
            coalesce_if_tiny(quotes_df, max_rows)
            .select(*keys, *step_cols)
            .filter("_at IS NOT NULL")
        )
        steps_df = entries_df.groupBy(*keys, "_at").agg(F.max("_value").alias("_value"))
        return cls(steps_df, _Buckets.of(entries_df, max_rows), max_rows)

    @classmethod
    def of_periods(
        cls,
        periods_df: DataFrame,
        keys: Sequence[str],
        start_col: str,
        end_col: str,
        value_cols: Iterable[str],
        max_rows: int | None,
    ) -> "_Steps":
        max_rows = periods_df.count() if max_rows is None else max_rows
        bounds = {
            "_start": f"{start_col}::TIMESTAMP_NTZ",
            "_stop": f"{end_col}::TIMESTAMP_NTZ + {_ONE_MICROSECOND}",
        }
        valid_df = coalesce_if_tiny(periods_df, max_rows).filter(
            f"{start_col} <= {end_col}"
        )
        timestamps_df = valid_df.selectExpr(
            f"explode(array({', '.join(bounds.values())})) AS _at"
        )
        intervals_df = valid_df.selectExpr(
            *keys,
            *(
                f"{_epoch_micros_sql(time_expr)} AS {name}"
                for name, time_expr in bounds.items()
            ),
            f"struct({', '.join(value_cols)}) AS _value",
        )
        max_values_df = max_at_boundaries(intervals_df, keys, "_value", bits=64)
        steps_df = max_values_df.selectExpr(
            *keys, f"{_EPOCH} + _bound * {_ONE_MICROSECOND} AS _at", "_value"
        )
        return cls(steps_df, _Buckets.of(timestamps_df, 2 * max_rows), 2 * max_rows)

    def blocks(self, keys: Sequence[str]) -> DataFrame:
        bucketed_df = self.buckets.place(self.rows, "_at", "_bucket")
        return _collect_step_arrays(
            bucketed_df, [*keys, "_bucket"], self.buckets.most_steps
        )


def _collect_step_arrays(
    steps: DataFrame, keys: Sequence[str], max_length: int
) -> DataFrame:
    """Collect each key's steps into a sorted ``_starts`` array and a parallel ``_values`` array."""
    overflow_error = (
        "raise_error('the dimension has changed since its buckets were cut')"
    )
    return (
        steps.groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(_at, _value))) AS _steps"))
        .selectExpr(
            *keys,
            f"if(size(_steps) <= {max_length}, _steps._at, {overflow_error}) AS _starts",
            "_steps._value AS _values",
        )
    )


def _step_lookup(
    key: Column,
    step_arrays_df: DataFrame,
    time_expr: str,
    max_length: int,
    defaults: Mapping[str, object],
    max_rows: int,
) -> Lookup:
    """Build a lookup for the last step at or before ``time_expr`` in the arrays of the fact's key."""

    def resolve(joined_df: DataFrame) -> DataFrame:
        indexed_df = bisect(joined_df, "_starts", time_expr, max_length, "_step")
        return indexed_df.selectExpr(
            "*", *(f"get(_values, _step - 1).{name} AS {name}" for name in defaults)
        )

    return Lookup(key, step_arrays_df, defaults, max_rows, resolve=resolve)


def _timeline_lookup(
    time_col: str, steps: _Steps, defaults: Mapping[str, object]
) -> Lookup:
    time_expr = f"{time_col}::TIMESTAMP_NTZ"
    bucket_col = f"_bucket_of_{next(iter(defaults))}"
    buckets = steps.buckets
    blocks_df = steps.blocks([]).withColumnRenamed("_bucket", "_key")
    lookup = _step_lookup(
        F.col(bucket_col),
        blocks_df,
        time_expr,
        buckets.most_steps,
        defaults,
        steps.size,
    )
    return replace(
        lookup, locate=lambda facts: buckets.place(facts, time_expr, bucket_col)
    )
