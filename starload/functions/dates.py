"""Date keys, calendar attributes and wall-clock timestamp arithmetic.

Timestamps are timezone-naive (``TIMESTAMP_NTZ``) and are never converted to instants, so results
do not depend on the session time zone or its daylight-saving gaps.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.text import fill_null

# Sentinel validity bounds for dimension versions with an open-ended start or end.
OPEN_START = date(1900, 1, 1)
OPEN_END = date(2999, 12, 31)

ONE_DAY = timedelta(days=1)

# Spanish month and weekday names, starting from January and Monday.
MONTH_NAMES = (
    "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre"
).split()
DAY_NAMES = "Lunes Martes Miércoles Jueves Viernes Sábado Domingo".split()


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a calendar cannot run from {self.first} back to {self.last}"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def condition(self, time: str) -> str:
        """Return a SQL predicate, suitable for pushdown, that checks ``time`` is in the range."""
        start = f"TIMESTAMP_NTZ '{self.first}'"
        end = f"TIMESTAMP_NTZ '{self.last + ONE_DAY}'"
        return f"{time} >= {start} AND {time} < {end}"

    def holds(self, time: str) -> Column:
        return F.expr(self.condition(time))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def start_of_day(day: date | Column | str) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    day = F.lit(day.isoformat()) if isinstance(day, date) else day
    return date_of(day).cast("timestamp_ntz")


def date_of(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(time).cast("date")


def date_key(time: Column | str, missing: int | None = None) -> Column:
    """Return the integer yyyyMMdd date key, or ``missing`` if the timestamp is null."""
    day = date_of(time)
    key = month_key(day).cast("long") * 100 + F.dayofmonth(day)
    return key if missing is None else fill_null(key, missing)


def month_key(time: Column | str) -> Column:
    """Return the integer yyyyMM month key."""
    day = date_of(time)
    return F.year(day) * 100 + F.month(day)


def day_of_key(key: Column | str) -> Column:
    """Convert a yyyyMMdd key to a date. The unknown member's negative key maps to null."""
    key = _to_column(key)
    year = (key / 10000).cast("int")
    month = (key / 100).cast("int") % 100
    return F.when(key > 0, F.make_date(year, month, key % 100))


def key_from_date(day: date) -> int:
    """Convert a Python date to a yyyyMMdd key."""
    return day.year * 10000 + day.month * 100 + day.day


def date_from_key(key: int) -> date:
    """Convert a yyyyMMdd key to a Python date."""
    return date(key // 10000, key // 100 % 100, key % 100)


def month_name(day: Column | str) -> Column:
    return F.element_at(F.lit(MONTH_NAMES), F.month(day))


def day_name(day: Column | str) -> Column:
    return F.element_at(F.lit(DAY_NAMES), F.weekday(day) + 1)


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def is_month_end(day: Column | str) -> Column:
    return _to_column(day) == F.last_day(day)


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or none if ``start > end``."""
    start, end = _to_column(start), _to_column(end)
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end`` as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(20,6)")


def time_bucket(time: Column | str, width_seconds: float) -> Column:
    """Return a timestamp's fixed-width bucket index, which is non-decreasing in ``time``."""
    return F.floor(
        seconds_between(start_of_day(OPEN_START), time).cast("double") / width_seconds
    )
