"""Transform usage records and billing-file transmissions into facts.

Initial and incremental loads use different rules, because dimensions gain history between them:

* The initial load cleans ids, looks up the single version of each member, and uses the SDR rate
  with the latest start date, regardless of target currency.
* Incremental loads use raw ids and statuses, look up the version in effect on the fact's date, and
  use the SDR-to-USD rate whose validity period contains the fact.

Amounts are always copied from the source. Tariffs and rates are attached for reference and never
used to recalculate them.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_START, Calendar, date_key, date_of
from starload.functions.numbers import zero_if_null
from starload.functions.text import clean_id, fill_null
from starload.operators import lookups
from starload.operators.constraints import ConstraintError, Rule, within_calendar
from starload.operators.history import number_versions
from starload.operators.lookups import Lookup
from starload.operators.timelines import as_of, within_period
from starload.plans.dimensions import OPERATOR, TARIFF, Dimension
from starload.plans.model import (
    CALENDAR,
    DIM_OPERADOR,
    DIM_TARIFA,
    DIM_TASA_CAMBIO,
    FACT_ENVIO_TAP,
    FACT_ROAMING,
    UNKNOWN_KEY,
    UNKNOWN_NAME,
)
from starload.plans.notes import TableProperty
from starload.plans.screening import screen
from starload.session import run_in_parallel
from starload.sources.operational import USAGE_TIME, Sources
from starload.sources.schemas import TRANSMISSIONS, USAGE_TABLES
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse

SDR_TO_USD = "moneda_origen = 'SDR' AND moneda_destino = 'USD'"

_VERSION_COLUMNS = {
    "sk_operador": "operator_version",
    "sk_tarifa": "tariff_version",
    "sk_tasa": "rate_version",
}


@dataclass(frozen=True)
class FactRules:
    """Rules for transforming source rows into fact table rows.

    ``screen`` takes the rows and the calendar used to validate their dates. ``again`` marks rules
    that reload days, which also reapplies the key corrections previously made for those days.
    """

    table: Table
    reads: tuple[str, ...]
    extract: Callable[[Sources], DataFrame]
    time: str
    screen: Callable[[DataFrame, Calendar], DataFrame]
    lookups: Callable[[Warehouse], list[Lookup]]
    name: str = "initial"
    again: bool = False


def usage_measures() -> dict[str, Column]:
    """Return the five usage measures. Those that do not apply to a record's service are zero."""
    service = F.col("service")
    return {
        "volumen_kb": zero_if_null(F.when(service == "GPRS", F.col("quantity"))),
        "duracion_min": zero_if_null(F.when(service == "PORTAL", F.col("quantity"))),
        "monto_sdr": zero_if_null("monto_sdr"),
        "monto_local_usd": zero_if_null("monto_local_usd"),
        "cantidad_eventos": (service == "CAMEL").cast("int"),
    }


def screen_usage(
    usage: DataFrame,
    calendar: Calendar = CALENDAR,
    clean: bool = True,
    undated: int = UNKNOWN_KEY,
) -> DataFrame:
    column_exprs = {
        "service": "service",
        USAGE_TIME: USAGE_TIME,
        "sk_fecha": date_key(USAGE_TIME, undated),
        "id_operador": clean_id("id_operador") if clean else "id_operador",
        "id_tarifa": "id_tarifa_aplicada",
        **usage_measures(),
    }
    return screen(usage, column_exprs, [within_calendar(USAGE_TIME, calendar)])


def transmission_measures(default_attempts: int) -> dict[str, Column]:
    return {
        "cantidad_cdrs_incluidos": zero_if_null("cantidad_cdrs_incluidos"),
        "monto_total_sdr": zero_if_null("monto_total_sdr"),
        "intento_transmision": fill_null("intento_transmision", default_attempts),
        "cantidad_envios": F.lit(1),
    }


def transmission_rules(calendar: Calendar = CALENDAR) -> list[Rule]:
    date_rules = (
        within_calendar(column, calendar)
        for column in ("fecha_creacion", "fecha_envio_ftp")
    )
    return [*FACT_ENVIO_TAP.width_rules, *date_rules]


def screen_transmissions(
    transmissions: DataFrame,
    calendar: Calendar = CALENDAR,
    clean: bool = True,
    default_attempts: int = 0,
) -> DataFrame:
    normalize = clean_id if clean else F.col
    column_exprs = {
        "fecha_creacion": "fecha_creacion",
        "fecha_envio_ftp": "fecha_envio_ftp",
        "sk_fecha_creacion": date_key("fecha_creacion", UNKNOWN_KEY),
        "sk_fecha_envio": date_key("fecha_envio_ftp", UNKNOWN_KEY),
        "id_operador": normalize("id_operador"),
        "estado_envio": fill_null(normalize("estado_envio"), UNKNOWN_NAME),
        **transmission_measures(default_attempts),
    }
    return screen(transmissions, column_exprs, transmission_rules(calendar))


def member_lookup(warehouse: Warehouse, table: Table, key: str) -> Lookup:
    """Build a surrogate key lookup for a dimension that has one row per member."""
    if warehouse.progress(TableProperty.LAST_CHANGE.on(table)):
        raise ConstraintError(
            f"{table.name} has history, so its members must be found by version"
        )
    return seed_lookup(warehouse, table, key)


def as_seeded(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return a dimension's seed rows, excluding versions added later."""
    max_seed_key = warehouse.progress(TableProperty.SEEDED_KEYS.on(table))
    df = warehouse.read(table)
    return df if max_seed_key is None else df.filter(F.col(table.key) <= max_seed_key)


def seed_lookup(warehouse: Warehouse, table: Table, key: str) -> Lookup:
    """Build a lookup for the surrogate keys of the initial load, ignoring rows added since."""
    members = as_seeded(warehouse, table)
    size = warehouse.contents(table).rows
    return lookups.lookup_by_key(
        F.col(key), members, table.natural_key, table.unknown(table.key), size
    )


def version_lookup(
    warehouse: Warehouse, dimension: Dimension, key: str, time: Column | str
) -> Lookup:
    """Build a surrogate key lookup for the member version in effect on the fact's date."""
    table = dimension.table
    history = dimension.history
    versions = warehouse.read(table)
    size = warehouse.contents(table).rows
    defaults = table.unknown(table.key)
    return lookups.lookup_by_version(
        F.col(key), time, versions, history, table.key, defaults, size
    )


def recipient(warehouse: Warehouse, undated: date) -> list[Lookup]:
    """Build a lookup for the operator version on a file's creation date, or ``undated`` if null."""
    lookup_date = fill_null(date_of("fecha_creacion"), undated)
    return [version_lookup(warehouse, OPERATOR, "id_operador", lookup_date)]


def latest_sdr_rate(rates: DataFrame, value: str, size: int | None = None) -> Lookup:
    """Build an as-of lookup for the latest SDR rate, ignoring target currency and end date."""
    sdr_rates = rates.filter(F.col("moneda_origen") == "SDR")
    return as_of(USAGE_TIME, sdr_rates, "fecha_desde", {value: UNKNOWN_KEY}, size)


def dollar_rate_in_force(
    rates: DataFrame, value: str, size: int | None = None
) -> Lookup:
    """Build a lookup for the SDR-to-USD rate in effect at the record's timestamp."""
    periods = rates.filter(SDR_TO_USD)
    defaults = {value: UNKNOWN_KEY}
    return within_period(
        USAGE_TIME, periods, "fecha_desde", "fecha_hasta", defaults, size
    )


def _read_stored_rates(warehouse: Warehouse, read: Callable = Warehouse.read) -> tuple:
    table = DIM_TASA_CAMBIO
    return read(warehouse, table), table.key, warehouse.contents(table).rows


def _effective_rate_lookup(warehouse: Warehouse) -> Lookup:
    """Build a rate lookup that resolves overlaps by latest extract, then by highest id.

    Surrogate keys follow that order unless an extract arrived late. Its versions then have the
    highest keys, but versions from more recent extracts must still take precedence.
    """
    table, (rates, key, size) = DIM_TASA_CAMBIO, _read_stored_rates(warehouse)
    if len(warehouse.progress(TableProperty.ARRIVALS.on(table)) or []) < 2:
        return dollar_rate_in_force(rates, key, size)
    is_incremental = F.col(key) > warehouse.progress(
        TableProperty.SEEDED_KEYS.on(table)
    )
    precedence = F.when(
        is_incremental, F.struct("fecha_desde", table.natural_key)
    ).alias("turn")
    periods = rates.filter(SDR_TO_USD).withColumn("_rate", F.struct(precedence, key))
    period_lookup = within_period(
        USAGE_TIME, periods, "fecha_desde", "fecha_hasta", {"_rate": None}, size
    )

    def resolve(joined: DataFrame) -> DataFrame:
        return period_lookup.resolve(joined).withColumn(key, F.col("_rate")[key])

    return replace(period_lookup, defaults=table.unknown(key), resolve=resolve)


def _effective_version_lookups(warehouse: Warehouse) -> list[Lookup]:
    """Build the usage lookups in parallel, since each one inspects its dimension first."""
    steps = [
        partial(version_lookup, warehouse, OPERATOR, "id_operador", USAGE_TIME),
        partial(version_lookup, warehouse, TARIFF, "id_tarifa", USAGE_TIME),
        partial(_effective_rate_lookup, warehouse),
    ]
    return run_in_parallel(warehouse.spark, steps)


# Rate keys are assigned in order of run and then rate id, so the highest key is the correct
# tie-breaker when rates tie or overlap.
INITIAL_USAGE = FactRules(
    FACT_ROAMING,
    USAGE_TABLES,
    Sources.usage,
    USAGE_TIME,
    screen_usage,
    lambda warehouse: [
        member_lookup(warehouse, DIM_OPERADOR, "id_operador"),
        member_lookup(warehouse, DIM_TARIFA, "id_tarifa"),
        latest_sdr_rate(*_read_stored_rates(warehouse)),
    ],
)
INCREMENTAL_USAGE = replace(
    INITIAL_USAGE,
    name="later",
    screen=partial(screen_usage, clean=False),
    lookups=_effective_version_lookups,
)

INITIAL_TRANSMISSIONS = FactRules(
    FACT_ENVIO_TAP,
    (TRANSMISSIONS,),
    lambda sources: sources.table(TRANSMISSIONS),
    "fecha_creacion",
    screen_transmissions,
    lambda warehouse: [member_lookup(warehouse, DIM_OPERADOR, "id_operador")],
)
INCREMENTAL_TRANSMISSIONS = replace(
    INITIAL_TRANSMISSIONS,
    name="later",
    screen=partial(screen_transmissions, clean=False, default_attempts=1),
    lookups=lambda warehouse: [
        version_lookup(warehouse, OPERATOR, "id_operador", "fecha_creacion"),
    ],
)
# Initial load of transmissions when the operator dimension already has history.
VERSIONED_TRANSMISSIONS = replace(
    INITIAL_TRANSMISSIONS,
    name="versioned",
    lookups=partial(recipient, undated=OPEN_START),
)

INITIAL_FACTS = (INITIAL_USAGE, INITIAL_TRANSMISSIONS)
INCREMENTAL_FACTS = (INCREMENTAL_USAGE, INCREMENTAL_TRANSMISSIONS)

_INITIAL_REPLAY_RULES = (
    replace(
        INITIAL_USAGE,
        lookups=lambda warehouse: [
            seed_lookup(warehouse, DIM_OPERADOR, "id_operador"),
            seed_lookup(warehouse, DIM_TARIFA, "id_tarifa"),
            latest_sdr_rate(*_read_stored_rates(warehouse, as_seeded)),
        ],
    ),
    replace(
        INITIAL_TRANSMISSIONS,
        lookups=lambda warehouse: [seed_lookup(warehouse, DIM_OPERADOR, "id_operador")],
    ),
    VERSIONED_TRANSMISSIONS,
)


def get_replay_rules(table: Table, name: str) -> FactRules:
    """Return the rules that reproduce the facts of an initial load run with the named rules."""
    return next(
        rules
        for rules in _INITIAL_REPLAY_RULES
        if (rules.table, rules.name) == (table, name)
    )


def with_natural_keys(
    warehouse: Warehouse,
    table: Table,
    facts: DataFrame | None = None,
    *,
    versions: bool = False,
) -> DataFrame:
    """Replace the facts' surrogate keys with natural keys and, optionally, version numbers."""
    facts = warehouse.read(table) if facts is None else facts
    key_lookups = []
    columns = []
    for column in facts.columns:
        dim_table = table.foreign_keys.get(column)
        if dim_table is None or dim_table.natural_key is None:
            columns.append(column)
            continue
        members = warehouse.read(dim_table)
        defaults = dim_table.unknown(dim_table.natural_key)
        if versions:
            members = number_versions(
                members, dim_table.natural_key, column, _VERSION_COLUMNS[column]
            )
            defaults[_VERSION_COLUMNS[column]] = 1
        size = warehouse.contents(dim_table).rows
        key_lookups.append(
            lookups.lookup_by_key(F.col(column), members, column, defaults, size)
        )
        columns += defaults
    return lookups.attach(facts, *key_lookups).select(columns)
