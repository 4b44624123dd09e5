"""Warehouse table definitions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType, VarcharType

from starload.functions.dates import Calendar, date_key, key_from_date
from starload.operators.constraints import Rule, max_length, required
from starload.operators.relational import literal_table
from starload.sources.schemas import LONG, TEXT, schema_of

# Rejected rows can have any date. Months outside this range are clamped to the first or last shard.
_PLAUSIBLE_MONTH_RANGE = (200001, 209912)


def _reject_month() -> Column:
    min_month, max_month = map(F.lit, _PLAUSIBLE_MONTH_RANGE)
    return F.least(F.greatest(F.floor(F.col("date_key") / 100), min_month), max_month)


def get_reject_months(calendar: Calendar) -> set[int]:
    """Return the shards that can hold rejected rows with no date or a date within the calendar."""
    min_month, max_month = _PLAUSIBLE_MONTH_RANGE
    first, last = (key_from_date(day) // 100 for day in (calendar.first, calendar.last))
    return {min_month, *range(min(first, max_month), min(last, max_month) + 1)}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns and constraints.

    A table with a primary ``key`` belongs to a star schema, and all its columns are non-nullable.
    ``dated_by`` names the date, timestamp or yyyyMMdd column that holds a row's date. A table can
    be partitioned into numbered shards so that jobs read only those they need: by month if
    ``monthly`` is set, or by the ``sharded_by`` expression. ``carried`` columns are auxiliary
    columns stored for table maintenance and read only on request.
    """

    name: str
    columns: Mapping[str, DataType]
    key: str | None = None
    natural_key: str | None = None
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    unknown_member: Mapping[str, object] | None = None
    dated_by: str | None = None
    monthly: bool = False
    sharded_by: Callable[[], Column] | None = None
    carried: Mapping[str, DataType] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The storage schema. VARCHAR is stored as STRING, with lengths enforced by rules."""
        return schema_of(
            **{
                name: TEXT if isinstance(data_type, VarcharType) else data_type
                for name, data_type in self.columns.items()
            }
        )

    @property
    def width_rules(self) -> list[Rule]:
        return [
            max_length(name, data_type.length)
            for name, data_type in self.columns.items()
            if isinstance(data_type, VarcharType)
        ]

    @property
    def rules(self) -> list[Rule]:
        """The constraints that every stored row must satisfy."""
        return (
            [*required(*self.columns), *self.width_rules]
            if self.key
            else self.width_rules
        )

    @property
    def rejects(self) -> "Table":
        """The quarantine table for rejected source rows, each stored in full as JSON."""
        columns = {
            "reason": TEXT,
            "column_name": TEXT,
            "date_key": LONG,
            "record": TEXT,
        }
        name = f"{self.name}_rejected"
        return Table(name, columns, dated_by="date_key", sharded_by=_reject_month)

    def unknown(self, *columns: str) -> dict[str, object]:
        """Return the unknown member's values for the given columns."""
        return {name: self.unknown_member[name] for name in columns}

    def unknown_row(self, spark: SparkSession) -> DataFrame:
        """Return the unknown member as a single-row DataFrame."""
        return literal_table(spark, [self.unknown(*self.columns).values()], self.schema)

    def day_key(self) -> Column:
        """Return an expression for a row's yyyyMMdd date key."""
        is_date_key = isinstance(self.columns[self.dated_by], IntegralType)
        return F.col(self.dated_by) if is_date_key else date_key(self.dated_by)

    def shard(self) -> Column | None:
        """Return the shard expression, or None if unsharded. Months are yyyyMM, or -1 if unknown."""
        if self.monthly:
            return F.coalesce(F.floor(self.day_key() / 100), F.lit(-1))
        return self.sharded_by() if self.sharded_by else None

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns by name to match the schema, followed by any carried columns."""
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return df.selectExpr(
            *casts, *(name for name in self.carried if name in df.columns)
        )
