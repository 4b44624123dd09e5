"""Loads for the legacy star schema. Each overwrites its table; there is no incremental mode."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import (
    Calendar,
    OPEN_END,
    OPEN_START,
    date_key,
    start_of_day,
)
from starload.functions.text import (
    clean_id,
    clean_text,
    fill_null,
    lookup_label,
    recode,
)
from starload.legacy import model
from starload.operators.constraints import fits_decimal, not_reserved, within_calendar
from starload.operators.relational import literal_table
from starload.plans.dimensions import (
    NOT_AVAILABLE,
    reject_duplicate_operators,
    with_country,
)
from starload.plans.facts import (
    FactRules,
    member_lookup,
    screen_usage,
    transmission_measures,
    with_natural_keys,
)
from starload.plans.full_load import load_calendar, replace_tables
from starload.plans.loading import (
    Portion,
    describe_tables,
    load_static_dimension,
    load_facts,
    load_validated,
)
from starload.plans.model import CALENDAR, UNKNOWN_CODE, UNKNOWN_KEY, UNKNOWN_NAME
from starload.plans.runs import Phase, Run, StepReport
from starload.plans.screening import screen
from starload.sources.operational import USAGE_TIME, Source, Sources
from starload.sources.schemas import (
    COUNTRIES,
    OPERATORS,
    TARIFFS,
    TRANSMISSIONS,
    USAGE_TABLES,
)
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse

# Fallback date for transmissions with no timestamp, unless the caller passes a run date.
DEFAULT_RUN_DATE = date(2024, 4, 1)

SERVICE_KEYS = {service: key for key, service in enumerate(model.SERVICES, start=1)}


def status_label() -> Column:
    return recode(clean_text("estado_envio", model.DEFAULT_STATUS), model.STATUS_NAMES)


def screen_statuses(sources: Sources) -> DataFrame:
    """Validate the log's distinct status labels. An empty log counts as one null-status row."""
    statuses_df = sources.table(TRANSMISSIONS).select("estado_envio")
    if statuses_df.isEmpty():
        statuses_df = literal_table(sources.spark, [[None]], statuses_df.schema)
    labels_df = statuses_df.select(status_label().alias("estado_envio")).distinct()
    known_labels_df = labels_df.filter(F.col("estado_envio") != UNKNOWN_NAME)
    return screen(
        known_labels_df,
        {"estado_envio": "estado_envio"},
        model.DIM_ESTADO_ENVIO.width_rules,
    )


def screen_operators(sources: Sources) -> DataFrame:
    """Validate operators. Only IDs and status are cleaned; names and prefix are just null-filled."""
    column_exprs = {
        "nk_id_operador": clean_text("id_operador"),
        "nombre_operador": fill_null("nombre_operador", model.DEFAULT_NAME),
        "status": clean_text("status", "INACTIVO"),
        "nk_id_pais": clean_text("id_pais", NOT_AVAILABLE),
        "nombre_pais": fill_null("nombre_pais", model.DEFAULT_NAME),
        "prefijo_telefonico": fill_null("prefijo_telefonico", UNKNOWN_CODE),
    }
    rules = [
        not_reserved("nk_id_operador", UNKNOWN_CODE),
        *model.DIM_OPERADOR.width_rules,
    ]
    operators_df = with_country(sources, sources.table(OPERATORS))
    return reject_duplicate_operators(screen(operators_df, column_exprs, rules))


def screen_tariffs(sources: Sources) -> DataFrame:
    """Validate tariffs, filling nulls and mapping type and currency codes to business names."""
    column_exprs = {
        "nk_id_tarifa": "id_tarifa",
        "tipo_trafico": recode(
            clean_text("tipo_trafico", UNKNOWN_CODE), model.TARIFF_TYPE_NAMES
        ),
        "costo_unidad": fill_null(F.round("costo_unidad", 4), 0),
        "moneda": recode(clean_text("moneda", UNKNOWN_CODE), model.CURRENCY_NAMES),
        "fecha_inicio_vigencia": fill_null("fecha_inicio_vigencia", OPEN_START),
        "fecha_fin_vigencia": fill_null("fecha_fin_vigencia", OPEN_END),
    }
    rules = [
        not_reserved("nk_id_tarifa", UNKNOWN_KEY),
        *model.DIM_TARIFA.width_rules,
        fits_decimal("costo_unidad", model.DIM_TARIFA.columns["costo_unidad"]),
    ]
    return screen(sources.table(TARIFFS), column_exprs, rules)


def screen_usage_by_service(usage: DataFrame, calendar: Calendar) -> DataFrame:
    """Validate usage and derive the service key from each record's source feed, not its tariff."""
    screened_df = screen_usage(usage, calendar, undated=model.UNKNOWN_DATE_KEY)
    return screened_df.withColumn("sk_servicio", lookup_label("service", SERVICE_KEYS))


def screen_transmissions(
    log_df: DataFrame, calendar: Calendar = CALENDAR, *, run_date: date
) -> DataFrame:
    """Validate transmissions, dating each by send time, then creation time, then ``run_date``."""
    event_time = F.coalesce("fecha_envio_ftp", "fecha_creacion", start_of_day(run_date))
    column_exprs = {
        "fecha": event_time,
        "sk_fecha": date_key(event_time),
        "id_operador": clean_id("id_operador"),
        "estado_envio": status_label(),
        **transmission_measures(default_attempts=1),
    }
    return screen(log_df, column_exprs, [within_calendar("fecha", calendar)])


_VALIDATED_DIMENSIONS = {
    model.DIM_ESTADO_ENVIO: (screen_statuses, (TRANSMISSIONS,)),
    model.DIM_OPERADOR: (screen_operators, (OPERATORS, COUNTRIES)),
    model.DIM_TARIFA: (screen_tariffs, (TARIFFS,)),
}


def _build_fact_rules(run_date: date) -> list[FactRules]:
    usage_rules = FactRules(
        model.FACT_ROAMING,
        USAGE_TABLES,
        Sources.usage,
        USAGE_TIME,
        screen_usage_by_service,
        lambda warehouse: [
            member_lookup(warehouse, model.DIM_OPERADOR, "id_operador"),
            member_lookup(warehouse, model.DIM_TARIFA, "id_tarifa"),
        ],
    )
    transmission_rules = FactRules(
        model.FACT_ENVIO_TAP,
        (TRANSMISSIONS,),
        lambda sources: sources.table(TRANSMISSIONS),
        "fecha",
        partial(screen_transmissions, run_date=run_date),
        lambda warehouse: [
            member_lookup(warehouse, model.DIM_OPERADOR, "id_operador"),
            member_lookup(warehouse, model.DIM_ESTADO_ENVIO, "estado_envio"),
        ],
    )
    return [usage_rules, transmission_rules]


def _load_dimension(sources: Sources, warehouse: Warehouse, table: Table) -> StepReport:
    if table is model.DIM_TIEMPO:
        return load_calendar(warehouse, table)
    if table is model.DIM_SERVICIO:
        members = [
            (SERVICE_KEYS[service], name) for service, name in model.SERVICES.items()
        ]
        return load_static_dimension(
            warehouse, table, literal_table(sources.spark, members, table.schema)
        )
    screen_source, _ = _VALIDATED_DIMENSIONS[table]
    return load_validated(
        warehouse, table, screen_source(sources), order_by=[table.natural_key]
    )


def _load_facts(sources: Sources, warehouse: Warehouse, rules: FactRules) -> StepReport:
    return load_facts(warehouse, Portion.of(warehouse, rules, rules.extract(sources)))


def legacy_load(
    sources: Sources,
    warehouse: Warehouse,
    tables: Collection[Table] = model.STAR,
    run_date: date = DEFAULT_RUN_DATE,
) -> Run:
    """Overwrite the given tables and the dimensions they reference."""
    targets = {
        *tables,
        *(parent for table in tables for parent in table.foreign_keys.values()),
    }
    dimensions = [
        table for table in model.STAR if table in targets and not table.foreign_keys
    ]
    fact_rules = [
        rules for rules in _build_fact_rules(run_date) if rules.table in targets
    ]
    dimension_inputs = [
        names for table, (_, names) in _VALIDATED_DIMENSIONS.items() if table in targets
    ]
    sources.verify(
        *{
            name
            for names in (*dimension_inputs, *(f.reads for f in fact_rules))
            for name in names
        }
    )

    def build_phases(staging: Warehouse) -> list[Phase]:
        return [
            {
                table: partial(_load_dimension, sources, staging, table)
                for table in dimensions
            },
            {
                rules.table: partial(_load_facts, sources, staging, rules)
                for rules in fact_rules
            },
        ]

    return replace_tables(warehouse, "legacy_load", model.STAR, build_phases, run_date)


def _load_tables(
    spark: SparkSession, source: Source, target: Target, *tables: Table
) -> Warehouse:
    warehouse = model.open_legacy_warehouse(spark, target)
    legacy_load(Sources.open(spark, source), warehouse, tables)
    return warehouse


def load_dim_estado_envio(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Derive the status dimension from the transmission log, and return the stored rows."""
    return _load_tables(spark, source, target, model.DIM_ESTADO_ENVIO).read(
        model.DIM_ESTADO_ENVIO
    )


def load_dim_operador(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the operators with their countries, and return the stored rows."""
    return _load_tables(spark, source, target, model.DIM_OPERADOR).read(
        model.DIM_OPERADOR
    )


def load_dim_tarifa(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the tariffs with codes mapped to business names, and return the stored rows."""
    return _load_tables(spark, source, target, model.DIM_TARIFA).read(model.DIM_TARIFA)


def load_fact_roaming(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load all usage with a service key in place of a rate key, and return the stored facts."""
    return with_natural_keys(
        _load_tables(spark, source, target, model.FACT_ROAMING), model.FACT_ROAMING
    )


def load_fact_envio_tap(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load all transmissions with one date and a status key, and return the stored facts."""
    warehouse = _load_tables(spark, source, target, model.FACT_ENVIO_TAP)
    return with_natural_keys(warehouse, model.FACT_ENVIO_TAP)


def warehouse_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load all seven tables, and return control totals for each."""
    warehouse = _load_tables(spark, source, target, *model.STAR)
    return describe_tables(warehouse, model.STAR).drop("rejected_rows")
