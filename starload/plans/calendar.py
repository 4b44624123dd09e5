"""The calendar dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import dates
from starload.operators.relational import alias_columns
from starload.plans.model import CALENDAR, DIM_TIEMPO
from starload.plans.notes import TableProperty
from starload.sources.warehouse import Warehouse


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar dimension's column expressions for a date, keyed by column name."""
    return {
        "sk_fecha": dates.date_key(day).cast("int"),
        "fecha": day,
        "anio": F.year(day),
        "mes": F.month(day),
        "dia": F.dayofmonth(day),
        "nombre_mes": dates.month_name(day),
        "dia_semana": dates.day_name(day),
        "trimestre": F.quarter(day),
        "anio_mes": dates.month_key(day),
        "es_fin_semana": dates.is_weekend(day),
        "es_fin_mes": dates.is_month_end(day),
    }


def calendar_days(
    spark: SparkSession, calendar: dates.Calendar = CALENDAR
) -> DataFrame:
    """Generate one row per calendar day, excluding the unknown member."""
    day = F.date_add(F.lit(calendar.first), F.col("id").cast("int"))
    return spark.range(calendar.days, numPartitions=1).select(
        *alias_columns(**calendar_attributes(day))
    )


def get_stored_calendar(warehouse: Warehouse) -> dates.Calendar:
    """Return the warehouse's valid date range. Loads reject facts dated outside it."""
    date_range = warehouse.progress(TableProperty.DAYS.on(DIM_TIEMPO))
    return (
        dates.Calendar(*map(date.fromisoformat, date_range)) if date_range else CALENDAR
    )


def record_calendar(warehouse: Warehouse, calendar: dates.Calendar) -> None:
    """Persist the calendar dimension's current date range for later loads."""
    warehouse.publish(
        {},
        {TableProperty.DAYS.on(DIM_TIEMPO): [str(calendar.first), str(calendar.last)]},
    )
