"""Views over the union of the usage feeds, and the usage staging table."""

from pyspark.sql import Column, DataFrame, SparkSession

from starload.functions.dates import date_of, month_key
from starload.functions.text import clean_id, fill_null
from starload.plans.facts import usage_measures
from starload.plans.model import CALENDAR, UNKNOWN_CODE, UNKNOWN_KEY, USAGE_MEASURES
from starload.sources.operational import USAGE_TIME, Source, Sources
from starload.sources.schemas import LONG, TEXT, TIME, USAGE_TABLES
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse

STAGED_USAGE = Table(
    "staged_usage",
    {
        "service": TEXT,
        "id_operador": TEXT,
        "id_tarifa": LONG,
        USAGE_TIME: TIME,
        **USAGE_MEASURES,
    },
)


def clean_operator_id(default: str | None = UNKNOWN_CODE) -> Column:
    """Return the cleaned operator id of a feed row."""
    return clean_id("id_operador", default).alias("id_operador")


def with_usage_dates(usage: DataFrame) -> DataFrame:
    """Filter records to the calendar range and add their date ``fecha`` and month ``anio_mes``."""
    return usage.filter(CALENDAR.holds(USAGE_TIME)).withColumns(
        {"fecha": date_of(USAGE_TIME), "anio_mes": month_key(USAGE_TIME)}
    )


def dated_usage(
    spark: SparkSession, source: Source, missing_operator: str | None = UNKNOWN_CODE
) -> DataFrame:
    """Read usage with date columns and cleaned operator ids, the input to most traffic reports."""
    usage = with_usage_dates(Sources.open(spark, source).usage())
    return usage.withColumn("id_operador", clean_operator_id(missing_operator))


def to_staging_schema(usage: DataFrame) -> DataFrame:
    """Conform usage records to the staging table schema."""
    id_columns = {
        "id_operador": clean_operator_id(default=None),
        "id_tarifa": fill_null("id_tarifa_aplicada", UNKNOWN_KEY),
    }
    return STAGED_USAGE.conform(usage.withColumns(id_columns | usage_measures()))


def stage_usage(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stage the usage feeds in one table that, unlike facts, keeps timestamps and source ids."""
    sources = Sources.open(spark, source)
    sources.verify(*USAGE_TABLES)
    return Warehouse.open(spark, target).replace(
        STAGED_USAGE, to_staging_schema(sources.usage())
    )
