"""Star schema interface for reports, read from a loaded warehouse or derived from the sources.

A derived star gives the same results as a full load without writing anything, and resolves only
the dimensions that a report uses.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import date_of, day_of_key, key_from_date, month_key
from starload.functions.text import fill_null
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns
from starload.plans.calendar import get_stored_calendar
from starload.plans.dimensions import OPERATOR, TARIFF, Dimension
from starload.plans.facts import screen_transmissions, screen_usage
from starload.plans.model import (
    CALENDAR,
    FACT_ENVIO_TAP,
    FACT_ROAMING,
    TRANSMISSION_MEASURES,
    UNKNOWN_KEY,
    UNKNOWN_MONTH,
    USAGE_MEASURES,
)
from starload.plans.screening import accepted
from starload.sources.operational import USAGE_TIME, Source, Sources
from starload.sources.schemas import TRANSMISSIONS
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse


def month_of(day: Column | str) -> Column:
    """Return the month key for a fact's date, or ``UNKNOWN_MONTH`` if the date is null."""
    return fill_null(month_key(day), UNKNOWN_MONTH).alias("anio_mes")


class Star(ABC):
    """Facts with date keys resolved to dates, and dimensions that join on the ``sk_`` keys."""

    calendar = CALENDAR

    @staticmethod
    def open(spark: SparkSession, source: "StarSource") -> "Star":
        """Open a star schema over a warehouse or a set of sources; a folder may contain either."""
        if isinstance(source, Star):
            return source
        if isinstance(source, Sources) or not Warehouse.exists(spark, source):
            return DerivedStar(Sources.open(spark, source))
        return StoredStar(Warehouse.open(spark, source))

    @abstractmethod
    def usage(self) -> DataFrame:
        """Return usage facts: ``fecha``, ``sk_operador``, ``sk_tarifa`` and the measures."""

    @abstractmethod
    def transmissions(self) -> DataFrame:
        """Return billing-file facts: ``created``, ``sent``, ``sk_operador``, status, measures."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return the rows of a dimension, excluding the unknown member."""

    @abstractmethod
    def size(self, dimension: Dimension) -> int:
        """Return an upper bound on the number of members."""

    def with_tariff(self, facts: DataFrame, *columns: str) -> DataFrame:
        """Add tariff attributes to unaggregated facts using a skew-tolerant lookup."""
        defaults = TARIFF.table.unknown(*columns)
        key = F.col("sk_tarifa")
        members = self.members(TARIFF)
        return attach(
            facts, lookup_by_key(key, members, "sk_tarifa", defaults, self.size(TARIFF))
        )

    def with_operator(self, totals: DataFrame, *columns: str) -> DataFrame:
        """Add operator attributes to aggregates. Group by operator first to avoid join skew."""
        members = self.members(OPERATOR).select("sk_operador", *columns)
        defaults = OPERATOR.table.unknown(*columns)
        return totals.join(members, "sk_operador", "left").fillna(defaults)


class StoredStar(Star):
    """A star read from a loaded warehouse. ``since`` filters facts and prunes earlier months."""

    def __init__(self, warehouse: Warehouse, since: date | None = None):
        self._warehouse = warehouse
        self._since = since
        self.calendar = get_stored_calendar(warehouse)

    def _facts(self, table: Table) -> DataFrame:
        if self._since is None:
            return self._warehouse.read(table)
        start_key = key_from_date(self._since)
        stored_months = self._warehouse.contents(table).shards
        months = [month for month in stored_months if month >= start_key // 100]
        return self._warehouse.read(table, shards=months).filter(
            table.day_key() >= start_key
        )

    def usage(self) -> DataFrame:
        return self._facts(FACT_ROAMING).select(
            day_of_key("sk_fecha").alias("fecha"),
            "sk_operador",
            "sk_tarifa",
            *USAGE_MEASURES
        )

    def transmissions(self) -> DataFrame:
        date_columns = alias_columns(
            created=day_of_key("sk_fecha_creacion"), sent=day_of_key("sk_fecha_envio")
        )
        return self._facts(FACT_ENVIO_TAP).select(
            *date_columns, "sk_operador", "estado_envio", *TRANSMISSION_MEASURES
        )

    def members(self, dimension: Dimension) -> DataFrame:
        table = dimension.table
        return self._warehouse.read(table).filter(F.col(table.key) != UNKNOWN_KEY)

    def size(self, dimension: Dimension) -> int:
        return self._warehouse.contents(dimension.table).rows


class DerivedStar(Star):
    """A star derived from the sources, using natural keys in place of surrogate keys.

    Keys with no matching dimension row resolve to the unknown member.
    """

    def __init__(self, sources: Sources):
        self._sources = sources

    def usage(self) -> DataFrame:
        keys = alias_columns(
            fecha=date_of(USAGE_TIME), sk_operador="id_operador", sk_tarifa="id_tarifa"
        )
        return accepted(screen_usage(self._sources.usage())).select(
            *keys, *USAGE_MEASURES
        )

    def transmissions(self) -> DataFrame:
        facts = accepted(screen_transmissions(self._sources.table(TRANSMISSIONS)))
        date_columns = alias_columns(
            created=date_of("fecha_creacion"), sent=date_of("fecha_envio_ftp")
        )
        return facts.select(
            *date_columns,
            *alias_columns(sk_operador="id_operador"),
            "estado_envio",
            *TRANSMISSION_MEASURES
        )

    def members(self, dimension: Dimension) -> DataFrame:
        natural_key = F.col(dimension.history.natural_key)
        return dimension.members(self._sources).withColumn(
            dimension.table.key, natural_key
        )

    def size(self, dimension: Dimension) -> int:
        return self._sources.table(dimension.source).count()


StarSource = Source | Warehouse | Star
