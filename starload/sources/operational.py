"""Operational table readers with explicit schemas and point-in-time views."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.dates import ONE_DAY, date_key, date_of, start_of_day
from starload.operators.relational import union_by_name
from starload.session import run_in_parallel
from starload.sources.schemas import (
    ARCHIVES,
    CALLS,
    DATA_SESSIONS,
    EVENTS,
    EXTRACT_DAY,
    REGISTERED_AT,
    SCHEMAS,
    TRANSMISSIONS,
)

USAGE_TIME = "fecha_transaccion"


class UsageFeed(NamedTuple):
    """A service's source table and the names of its event time and quantity columns."""

    table: str
    time: str
    quantity: str | None


USAGE_FEEDS = {
    "GPRS": UsageFeed(DATA_SESSIONS, "fecha_hora_conexion", "total_volumen_kb"),
    "PORTAL": UsageFeed(CALLS, "fecha_hora_llamada", "duracion_facturada_min"),
    "CAMEL": UsageFeed(EVENTS, "fecha_hora_evento", None),
}

# Event time column of each feed.
FEED_TIME_COLUMNS = {feed.table: feed.time for feed in USAGE_FEEDS.values()}
FEED_TIME_COLUMNS[TRANSMISSIONS] = "fecha_creacion"

# Optional partition column holding a feed's event date. Spark does not skip Parquet row groups
# for TIMESTAMP_NTZ filters, so incremental reads rely on partition pruning to stay small.
FEED_PARTITION = "dia"


class SourceError(RuntimeError):
    """Raised when a source table is unreadable or is missing a column."""


class TableProvider(Protocol):
    """Interface for reading tables by name."""

    def read(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> DataFrame: ...

    def columns(self, spark: SparkSession, table: str) -> list[str]: ...


def require_columns(
    spark: SparkSession, provider: TableProvider, table: str, columns: Sequence[str]
) -> None:
    """Raise ``SourceError`` unless the table is readable and has the given columns."""
    actual_columns = {column.lower() for column in provider.columns(spark, table)}
    if missing := [name for name in columns if name not in actual_columns]:
        raise SourceError(f"{table} lacks the columns {', '.join(missing)}")


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one Parquet file or dataset per table, named ``<table>.parquet``."""

    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path(table))

    def columns(self, spark: SparkSession, table: str) -> list[str]:
        try:
            return spark.read.parquet(self.path(table)).columns
        except AnalysisException as error:
            raise SourceError(f"cannot read {self.path(table)}") from error


@dataclass(frozen=True)
class Sources:
    """A view of the operational tables, either current (the default) or as of an earlier date."""

    spark: SparkSession
    origin: TableProvider
    first_day: date | None = None
    last_day: date | None = None
    extracts: Mapping[str, date | None] = field(default_factory=dict)
    last_timed_day: date | None = None
    timed_days: frozenset[int] | None = None

    @classmethod
    def open(cls, spark: SparkSession, source: "Source") -> "Sources":
        """Open a Parquet folder as ``Sources``. An existing instance is returned unchanged."""
        return (
            source
            if isinstance(source, cls)
            else cls(spark, ParquetFolder(str(source)))
        )

    def timed_from(self, day: date | None) -> "Sources":
        """Exclude feed rows whose event time is null or before the given day."""
        return replace(self, first_day=day)

    def timed_through(self, day: date) -> "Sources":
        """Exclude feed rows whose event time is after the given day. Null event times are kept."""
        return replace(self, last_timed_day=min(day, self.last_timed_day or day))

    def timed_on(self, date_keys: Iterable[int]) -> "Sources":
        """Filter feeds to the given yyyyMMdd event dates; -1 matches a null event time."""
        return replace(self, timed_days=frozenset(date_keys))

    def registered_by(self, day: date) -> "Sources":
        """Exclude feed rows that arrived after the given day."""
        return replace(self, last_day=day)

    def from_extracts(self, extract_dates: Mapping[str, date | None]) -> "Sources":
        """Read each named master table from its archived extract for the given date."""
        return replace(self, extracts={**self.extracts, **extract_dates})

    def as_of(self, day: date) -> "Sources":
        """Return a point-in-time view of the sources as of the end of the given day."""
        return self.registered_by(day).from_extracts(dict.fromkeys(ARCHIVES, day))

    def table(self, name: str) -> DataFrame:
        if name in self.extracts:
            extract_filter = F.col(EXTRACT_DAY) == F.lit(self.extracts[name])
            return self.archive(name).filter(extract_filter).drop(EXTRACT_DAY)
        df = self.origin.read(self.spark, name, SCHEMAS[name])
        return (
            self._narrowed(df, FEED_TIME_COLUMNS[name])
            if name in FEED_TIME_COLUMNS
            else df
        )

    def _narrowed(self, df: DataFrame, time_column: str) -> DataFrame:
        if self.first_day is not None:
            df = df.filter(F.col(time_column) >= start_of_day(self.first_day))
            if FEED_PARTITION in df.columns:
                df = df.filter(F.col(FEED_PARTITION) >= F.lit(self.first_day))
        if self.last_timed_day is not None:
            for column in {time_column, FEED_PARTITION}.intersection(df.columns):
                df = df.filter(
                    F.isnull(column) | (date_of(column) <= F.lit(self.last_timed_day))
                )
        if self.timed_days is not None:
            for column in {time_column, FEED_PARTITION}.intersection(df.columns):
                df = df.filter(date_key(column, -1).isin(sorted(self.timed_days)))
        if self.last_day is not None:
            df = df.filter(F.col(REGISTERED_AT) < start_of_day(self.last_day + ONE_DAY))
        return df.drop(FEED_PARTITION)

    def archive(self, name: str) -> DataFrame:
        """Return all archived extracts of a master table."""
        return self.table(ARCHIVES[name])

    def extract_days(self, *names: str) -> list[date]:
        """Return the distinct extract dates of the given master tables, in ascending order."""
        dates_df = union_by_name(
            self.archive(name).select(EXTRACT_DAY) for name in names
        ).distinct()
        return sorted(day for (day,) in dates_df.collect())

    def usage(self) -> DataFrame:
        """Union the three usage feeds without cleaning them, adding a ``service`` column.

        ``quantity`` is a session's kilobytes, a call's minutes, or 1 for an event.
        """
        return union_by_name(
            self._aligned(service, feed) for service, feed in USAGE_FEEDS.items()
        )

    def _aligned(self, service: str, feed: UsageFeed) -> DataFrame:
        quantity: Column = F.col(feed.quantity) if feed.quantity else F.lit(1)
        return self.table(feed.table).select(
            F.lit(service).alias("service"),
            "id_operador",
            "id_tarifa_aplicada",
            F.col(feed.time).alias(USAGE_TIME),
            quantity.cast("decimal(12,2)").alias("quantity"),
            "monto_sdr",
            "monto_local_usd",
            REGISTERED_AT,
        )

    def verify(self, *names: str) -> None:
        """Raise ``SourceError`` unless every table is readable and has all its declared columns.

        Reading with an explicit schema alone would silently fill a missing column with nulls.
        """
        physical_names = (
            ARCHIVES[name] if name in self.extracts else name for name in names
        )
        run_in_parallel(
            self.spark, (partial(self._verify, name) for name in physical_names)
        )

    def _verify(self, name: str) -> None:
        require_columns(self.spark, self.origin, name, SCHEMAS[name].names)

    def unpartitioned_feeds(self) -> list[str]:
        """Return the feeds not partitioned by day, which need a full scan for any date range."""
        get_columns = partial(self.origin.columns, self.spark)
        return [
            name
            for name in FEED_TIME_COLUMNS
            if FEED_PARTITION not in get_columns(name)
        ]

    def land(self, folder: str, names: Sequence[str]) -> "Sources":
        """Snapshot tables to a new Parquet folder, partitioning feeds by day, and return the copy.

        A live database changes during a load. The snapshot ensures every step sees the same rows.
        """
        self.verify(*names)
        snapshot = ParquetFolder(folder)

        def copy_table(name: str) -> None:
            df, partition_by = self.table(name), []
            if name in FEED_TIME_COLUMNS:
                partition_by = [FEED_PARTITION]
                df = df.withColumn(FEED_PARTITION, date_of(FEED_TIME_COLUMNS[name]))
            df.hint("rebalance", *partition_by).write.parquet(
                snapshot.path(name), None, partition_by
            )

        run_in_parallel(self.spark, (partial(copy_table, name) for name in names))
        return Sources(self.spark, snapshot)


Source = str | Sources
