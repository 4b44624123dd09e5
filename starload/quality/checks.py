"""Pre-load checks for source rows that would violate the warehouse's column and key constraints."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import date_key, date_of
from starload.functions.numbers import total
from starload.functions.text import clean_id, clean_text
from starload.operators.constraints import Rule, find_duplicate_keys
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.dimensions import (
    DEFAULT_CURRENCY,
    NOT_AVAILABLE,
    OPERATOR,
    OPERATOR_RULES,
    RATE,
    RATE_RULES,
    TARIFF,
    TARIFF_RULES,
    Dimension,
)
from starload.plans.facts import screen_transmissions, transmission_rules
from starload.plans.model import CALENDAR, FACT_ENVIO_TAP
from starload.sources.operational import USAGE_FEEDS, Source, Sources
from starload.sources.schemas import (
    ARCHIVES,
    COUNTRIES,
    EXTRACT_DAY,
    FEEDS,
    OPERATORS,
    RATES,
    TRANSMISSIONS,
    USAGE_TABLES,
)
from starload.sources.tables import Table

_COLUMN_RULE_KINDS = ("missing", "too_long", "overflow")


def check_column_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each null, length and range rule. A row may violate several."""
    sources = Sources.open(spark, source)

    def count_violations(
        table: Table, validated: DataFrame, rules: list[Rule]
    ) -> DataFrame:
        rule_results = [
            F.struct(
                *alias_columns(
                    table_name=F.lit(table.name),
                    column_name=F.lit(rule.column),
                    rule=F.lit(rule.kind),
                    checked_rows=F.count("*"),
                    violations=F.count_if(F.expr(rule.broken_if)),
                )
            )
            for rule in rules
            if rule.kind in _COLUMN_RULE_KINDS
        ]
        return validated.agg(F.array(*rule_results).alias("findings")).select(
            F.inline("findings")
        )

    rules_by_dimension = {
        OPERATOR: OPERATOR_RULES,
        TARIFF: TARIFF_RULES,
        RATE: RATE_RULES,
    }
    dimension_counts = [
        count_violations(
            dimension.table, dimension.screen_seed(dimension.extract(sources)), rules
        )
        for dimension, rules in rules_by_dimension.items()
    ]
    transmissions = screen_transmissions(sources.table(TRANSMISSIONS))
    return union_by_name(
        [
            *dimension_counts,
            count_violations(FACT_ENVIO_TAP, transmissions, transmission_rules()),
        ]
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the natural keys that are duplicated after text cleaning."""
    sources = Sources.open(spark, source)

    def select_keys(table: str, *key_columns: Column) -> DataFrame:
        key_text = F.concat_ws("|", *(column.cast("string") for column in key_columns))
        keyed_rows = sources.table(table).filter(key_columns[-1].isNotNull())
        return keyed_rows.select(
            *alias_columns(table_name=F.lit(table), key_text=key_text)
        )

    currency_pair = clean_text("moneda_origen", NOT_AVAILABLE), clean_text(
        "moneda_destino", DEFAULT_CURRENCY
    )
    all_keys = union_by_name(
        [
            select_keys(COUNTRIES, clean_text("id_pais")),
            select_keys(OPERATORS, clean_text("id_operador")),
            select_keys(
                ARCHIVES[OPERATORS], clean_text("id_operador"), F.col(EXTRACT_DAY)
            ),
            select_keys(RATES, *currency_pair, date_of("fecha_desde")),
        ]
    )
    return find_duplicate_keys(all_keys, "table_name", "key_text")


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the feeds' operators, tariffs and dates that have no dimension row, with their charges.

    Values are aggregated before the join, so frequent ids do not cause skew.
    """
    sources = Sources.open(spark, source)

    def count_references(
        columns: list[tuple[str, str]], key_expr: Callable[[str], Column]
    ) -> DataFrame:
        references = union_by_name(
            sources.table(table).select(
                *alias_columns(
                    table_name=F.lit(table),
                    column_name=F.lit(column),
                    missing_value=key_expr(column),
                    sdr="monto_total_sdr" if table == TRANSMISSIONS else "monto_sdr",
                )
            )
            for table, column in columns
        )
        return (
            references.filter(F.col("missing_value").isNotNull())
            .groupBy("table_name", "column_name", "missing_value")
            .agg(*alias_columns(row_count=F.count("*"), total_sdr=total("sdr")))
        )

    def find_orphans(references: DataFrame, dimension: Dimension) -> DataFrame:
        value = F.col("missing_value")
        natural_key = dimension.table.natural_key
        return (
            references.filter(value != dimension.table.unknown_member[natural_key])
            .join(dimension.members(sources), value == F.col(natural_key), "left_anti")
            .withColumn("missing_value", value.cast("string"))
        )

    def out_of_range_date_key(time_column: str) -> Column:
        return F.when(
            ~CALENDAR.holds(time_column), F.format_string("%08d", date_key(time_column))
        )

    time_columns = [(feed.table, feed.time) for feed in USAGE_FEEDS.values()]
    time_columns += [
        (TRANSMISSIONS, "fecha_creacion"),
        (TRANSMISSIONS, "fecha_envio_ftp"),
    ]
    operators = count_references([(table, "id_operador") for table in FEEDS], clean_id)
    tariffs = count_references(
        [(table, "id_tarifa_aplicada") for table in USAGE_TABLES], F.col
    )
    orphan_dates = count_references(time_columns, out_of_range_date_key)
    return union_by_name(
        [find_orphans(operators, OPERATOR), find_orphans(tariffs, TARIFF), orphan_dates]
    )
