"""Column and key constraint checks, equivalent to those a database enforces on insert."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starload.functions.dates import Calendar
from starload.functions.numbers import total
from starload.operators.relational import alias_columns, union_by_name

# Integer ``key`` values are bucketed into blocks of 64, with one bit per value in a block's bitmap.
_BITMAP_BLOCK_SQL = "shiftright(key, 6)"
_BITMAP_BIT_SQL = "shiftleft(1L, int(key & 63))"


class ConstraintError(RuntimeError):
    """Raised when rows about to be published violate a table constraint."""


@dataclass(frozen=True)
class Rule:
    """A column validation rule, defined by a SQL condition that is true for invalid values."""

    kind: str
    column: str
    broken_if: str

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.column}"


def not_reserved(column: str, reserved_value: str | int) -> Rule:
    return Rule("reserved_id", column, f"{column} = {reserved_value!r}")


def required(*columns: str) -> list[Rule]:
    return [Rule("missing", column, f"{column} IS NULL") for column in columns]


def max_length(column: str, max_chars: int) -> Rule:
    return Rule("too_long", column, f"length({column}) > {max_chars}")


def fits_decimal(column: str, target_type: DecimalType) -> Rule:
    """Require that an already rounded value does not overflow the target type's integer digits."""
    return Rule(
        "overflow",
        column,
        f"abs({column}) >= {10 ** (target_type.precision - target_type.scale)}",
    )


def within_calendar(column: str, calendar: Calendar) -> Rule:
    """Require that a timestamp falls within the calendar's range. Nulls pass."""
    return Rule("off_calendar", column, f"NOT ({calendar.condition(column)})")


def first_violation(rules: Iterable[Rule]) -> Column:
    """Return the label of the first rule a row violates, or null if the row is valid."""
    cases = " ".join(f"WHEN {rule.broken_if} THEN '{rule.label}'" for rule in rules)
    return F.expr(f"CASE {cases} END")


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def count_keys(
    df: DataFrame, key: str, by: Sequence[str] = (), summing: Sequence[str] = ()
) -> DataFrame:
    """Return exact ``rows`` and ``distinct_keys`` counts per group for an integer key.

    Keys are aggregated into bitmaps. Generated keys are consecutive within a file, so this
    shuffles 1/64 of the data that ``count_distinct`` would.
    """
    sums = [F.sum(column).alias(column) for column in summing]
    counts = alias_columns(
        rows=total("rows", "long"), distinct_keys=total(F.bit_count("mask"), "long")
    )
    return (
        df.withColumnRenamed(key, "key")
        .groupBy(*by, F.expr(_BITMAP_BLOCK_SQL))
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"bit_or({_BITMAP_BIT_SQL}) AS mask"),
            *sums,
        )
        .groupBy(*by)
        .agg(*counts, *sums)
    )


def find_key_violations(
    df: DataFrame, primary_key: str, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return partial violation counts (``faults``) to be summed by ``column_name``.

    A violation is a duplicate primary key or an orphaned foreign key value; the result is empty if
    there are none. ``parent_keys`` maps each foreign key to a single-column DataFrame of its valid
    values. All keys are integers and are compared as bitmaps, which takes one scan, one small
    shuffle and no joins.
    """
    key_columns = [primary_key, *parent_keys]
    used_keys_df = df.selectExpr(
        f"posexplode(array({', '.join(key_columns)})) AS (position, key)"
    )
    parent_key_dfs = (
        keys_df.selectExpr(
            f"{position} AS position",
            f"{keys_df.columns[0]} AS key",
            "true AS is_parent",
        )
        for position, keys_df in enumerate(parent_keys.values(), start=1)
    )
    violation_count = F.expr(
        "if(position = 0, rows - bit_count(used), bit_count(used & ~existing))"
    )
    return (
        union_by_name(
            [used_keys_df.withColumn("is_parent", F.lit(False)), *parent_key_dfs]
        )
        .groupBy("position", F.expr(_BITMAP_BLOCK_SQL))
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"bit_or(if(is_parent, 0, {_BITMAP_BIT_SQL})) AS used"),
            F.expr(f"bit_or(if(is_parent, {_BITMAP_BIT_SQL}, 0)) AS existing"),
        )
        .select(
            *alias_columns(
                column_name=F.get(F.lit(key_columns), "position"),
                faults=violation_count,
            )
        )
        .filter("faults > 0")
    )
