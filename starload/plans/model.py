"""The roaming star schema: a date dimension, three SCD Type 2 dimensions and two fact tables.

Table and column names are Spanish, as in the operational system. ``sk_`` marks a surrogate key
and ``nk_`` a natural key. Every dimension has an unknown member, which facts reference when no
matching member exists.
"""

from datetime import date, datetime, time
from decimal import Decimal
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, VarcharType

from starload.functions.dates import OPEN_END, OPEN_START, Calendar
from starload.sources.schemas import DATE, INT, LONG, TEXT, TIME
from starload.sources.tables import Table

# Default date range of a new warehouse's calendar.
CALENDAR = Calendar(date(2020, 1, 1), date(2030, 12, 31))

UNKNOWN_KEY = -1
UNKNOWN_CODE = "N/A"
UNKNOWN_NAME = "DESCONOCIDO"
UNKNOWN_MONTH = 190001

# Maps each service to its tariff type.
SERVICE_LABELS = {
    "GPRS": "GPRS - DATOS MÓVILES",
    "PORTAL": "PORTAL - VOZ",
    "CAMEL": "CAMEL - EVENTOS",
}

# Status codes of a billing file.
SENT = "ENV"
PENDING = "PEN"
FAILED = "ERR"
REJECTED = "RECH"

# Closed dimension versions are immutable, so they are stored separately from open versions.
CLOSED_SHARD, OPEN_SHARD = 0, 1

# Whether the version was closed by a later version rather than by its own end date.
_END_REASON_COLUMNS = {"is_replaced": BooleanType()}


def _open_closed_shard(end: str) -> Column:
    return F.when(F.col(end) == F.lit(OPEN_END), OPEN_SHARD).otherwise(CLOSED_SHARD)


DIM_TIEMPO = Table(
    "dim_tiempo",
    {
        "sk_fecha": INT,
        "fecha": DATE,
        "anio": INT,
        "mes": INT,
        "dia": INT,
        "nombre_mes": VarcharType(20),
        "dia_semana": VarcharType(20),
        "trimestre": INT,
        "anio_mes": INT,
        "es_fin_semana": BooleanType(),
        "es_fin_mes": BooleanType(),
    },
    key="sk_fecha",
    unknown_member={
        "sk_fecha": UNKNOWN_KEY,
        "fecha": OPEN_START,
        "anio": OPEN_START.year,
        "mes": OPEN_START.month,
        "dia": OPEN_START.day,
        "nombre_mes": UNKNOWN_NAME,
        "dia_semana": UNKNOWN_NAME,
        "trimestre": 0,
        "anio_mes": UNKNOWN_MONTH,
        "es_fin_semana": False,
        "es_fin_mes": False,
    },
)

DIM_OPERADOR = Table(
    "dim_operador",
    {
        "sk_operador": LONG,
        "nk_id_operador": VarcharType(10),
        "nombre_operador": VarcharType(100),
        "status": VarcharType(20),
        "nk_id_pais": VarcharType(5),
        "nombre_pais": VarcharType(100),
        "prefijo_telefonico": VarcharType(10),
        "fecha_inicio_vigencia": DATE,
        "fecha_fin_vigencia": DATE,
    },
    key="sk_operador",
    natural_key="nk_id_operador",
    unknown_member={
        "sk_operador": UNKNOWN_KEY,
        "nk_id_operador": UNKNOWN_CODE,
        "nombre_operador": UNKNOWN_NAME,
        "status": UNKNOWN_CODE,
        "nk_id_pais": UNKNOWN_CODE,
        "nombre_pais": UNKNOWN_NAME,
        "prefijo_telefonico": UNKNOWN_CODE,
        "fecha_inicio_vigencia": OPEN_START,
        "fecha_fin_vigencia": OPEN_END,
    },
    sharded_by=partial(_open_closed_shard, "fecha_fin_vigencia"),
    carried=_END_REASON_COLUMNS,
)

DIM_TARIFA = Table(
    "dim_tarifa",
    {
        "sk_tarifa": LONG,
        "nk_id_tarifa": LONG,
        "tipo_trafico": VarcharType(30),
        "costo_unidad": DecimalType(10, 4),
        "moneda": VarcharType(3),
        "fecha_inicio_vigencia": DATE,
        "fecha_fin_vigencia": DATE,
    },
    key="sk_tarifa",
    natural_key="nk_id_tarifa",
    unknown_member={
        "sk_tarifa": UNKNOWN_KEY,
        "nk_id_tarifa": UNKNOWN_KEY,
        "tipo_trafico": UNKNOWN_CODE,
        "costo_unidad": Decimal(0),
        "moneda": UNKNOWN_CODE,
        "fecha_inicio_vigencia": OPEN_START,
        "fecha_fin_vigencia": OPEN_END,
    },
    sharded_by=partial(_open_closed_shard, "fecha_fin_vigencia"),
    carried=_END_REASON_COLUMNS,
)

DIM_TASA_CAMBIO = Table(
    "dim_tasa_cambio",
    {
        "sk_tasa": LONG,
        "nk_id_tasa": LONG,
        "moneda_origen": VarcharType(3),
        "moneda_destino": VarcharType(3),
        "factor_cambio": DecimalType(12, 6),
        "fecha_desde": TIME,
        "fecha_hasta": TIME,
    },
    key="sk_tasa",
    natural_key="nk_id_tasa",
    unknown_member={
        "sk_tasa": UNKNOWN_KEY,
        "nk_id_tasa": UNKNOWN_KEY,
        "moneda_origen": UNKNOWN_CODE,
        "moneda_destino": UNKNOWN_CODE,
        "factor_cambio": Decimal(1),
        "fecha_desde": datetime.combine(OPEN_START, time.min),
        "fecha_hasta": datetime.combine(OPEN_END, time.min),
    },
    sharded_by=partial(_open_closed_shard, "fecha_hasta"),
    carried=_END_REASON_COLUMNS,
)

USAGE_MEASURES = {
    "volumen_kb": DecimalType(12, 2),
    "duracion_min": DecimalType(8, 2),
    "monto_sdr": DecimalType(10, 4),
    "monto_local_usd": DecimalType(10, 4),
    "cantidad_eventos": INT,
}

FACT_ROAMING = Table(
    "fact_roaming",
    {
        "id_hecho": LONG,
        "sk_fecha": INT,
        "sk_operador": LONG,
        "sk_tarifa": LONG,
        "sk_tasa": LONG,
        **USAGE_MEASURES,
    },
    key="id_hecho",
    foreign_keys={
        "sk_fecha": DIM_TIEMPO,
        "sk_operador": DIM_OPERADOR,
        "sk_tarifa": DIM_TARIFA,
        "sk_tasa": DIM_TASA_CAMBIO,
    },
    dated_by="sk_fecha",
    monthly=True,
    # Unmatched source IDs, kept so that facts can be linked to late-arriving dimension members.
    carried={"id_operador": TEXT, "id_tarifa": LONG},
)

TRANSMISSION_MEASURES = {
    "cantidad_cdrs_incluidos": INT,
    "monto_total_sdr": DecimalType(12, 4),
    "intento_transmision": INT,
    "cantidad_envios": INT,
}

FACT_ENVIO_TAP = Table(
    "fact_envio_tap",
    {
        "id_hecho": LONG,
        "sk_fecha_creacion": INT,
        "sk_fecha_envio": INT,
        "sk_operador": LONG,
        "estado_envio": VarcharType(30),
        **TRANSMISSION_MEASURES,
    },
    key="id_hecho",
    foreign_keys={
        "sk_fecha_creacion": DIM_TIEMPO,
        "sk_fecha_envio": DIM_TIEMPO,
        "sk_operador": DIM_OPERADOR,
    },
    dated_by="sk_fecha_creacion",
    monthly=True,
)

FACTS = (FACT_ROAMING, FACT_ENVIO_TAP)
STAR = (DIM_TIEMPO, DIM_OPERADOR, DIM_TARIFA, DIM_TASA_CAMBIO, *FACTS)


def sdr_amount_column(fact_table: Table) -> str:
    """Return the name of the fact table column that holds the charge in SDR."""
    return "monto_sdr" if "monto_sdr" in fact_table.columns else "monto_total_sdr"


def has_unknown_key(fact_table: Table) -> Column:
    """Return a condition that is true when any foreign key references an unknown member."""
    return F.greatest(
        *(
            F.col(column) == dimension.unknown_member[dimension.key]
            for column, dimension in fact_table.foreign_keys.items()
        )
    )
