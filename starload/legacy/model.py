"""Definitions of the seven tables in the legacy star schema."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import VarcharType

from starload.plans import model as current
from starload.plans.model import UNKNOWN_KEY, UNKNOWN_NAME
from starload.sources.schemas import INT, LONG
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse

UNKNOWN_DATE_KEY = 19000101

# Members of the service dimension, in surrogate key order.
SERVICES = {
    "GPRS": "GPRS - Datos Móviles",
    "PORTAL": "PORTAL - Voz",
    "CAMEL": "CAMEL - Eventos",
}

# Business names of tariff types, currencies and transmission statuses.
TARIFF_TYPE_NAMES = {
    "GPRS": "Datos Móviles",
    "PORTAL": "Llamadas de Voz",
    "CAMEL": "Servicios Inteligentes",
}
CURRENCY_NAMES = {"EUR": "Euros", "SDR": "Derechos Especiales de Giro"}
STATUS_NAMES = {
    "PEN": "PENDIENTE DE ENVÍO",
    "ENV": "ENVIADO EXITOSAMENTE",
    "ERR": "ERROR DE TRANSMISIÓN",
    "RECH": "RECHAZADO",
}

# Defaults for a missing transmission status and a missing name.
DEFAULT_STATUS = "SIN ESTADO"
DEFAULT_NAME = "Desconocido"

DIM_TIEMPO = replace(
    current.DIM_TIEMPO,
    unknown_member={**current.DIM_TIEMPO.unknown_member, "sk_fecha": UNKNOWN_DATE_KEY},
)

DIM_SERVICIO = Table(
    "dim_servicio",
    {"sk_servicio": LONG, "tipo_servicio": VarcharType(20)},
    key="sk_servicio",
    unknown_member={"sk_servicio": UNKNOWN_KEY, "tipo_servicio": UNKNOWN_NAME},
)

DIM_ESTADO_ENVIO = Table(
    "dim_estado_envio",
    {"sk_estado_envio": LONG, "estado_envio": VarcharType(30)},
    key="sk_estado_envio",
    natural_key="estado_envio",
    unknown_member={"sk_estado_envio": UNKNOWN_KEY, "estado_envio": UNKNOWN_NAME},
)

DIM_OPERADOR = replace(
    current.DIM_OPERADOR,
    columns={
        name: VarcharType(10) if name == "status" else data_type
        for name, data_type in current.DIM_OPERADOR.columns.items()
        if not name.endswith("_vigencia")
    },
    sharded_by=None,
)

DIM_TARIFA = replace(
    current.DIM_TARIFA,
    columns={**current.DIM_TARIFA.columns, "moneda": VarcharType(30)},
    sharded_by=None,
)

_USAGE_KEYS = {
    "sk_operador": DIM_OPERADOR,
    "sk_tarifa": DIM_TARIFA,
    "sk_servicio": DIM_SERVICIO,
}
_TRANSMISSION_KEYS = {"sk_operador": DIM_OPERADOR, "sk_estado_envio": DIM_ESTADO_ENVIO}


def _build_fact_table(name: str, dimensions: dict[str, Table], measures: dict) -> Table:
    return Table(
        name,
        {
            "id_hecho": LONG,
            "sk_fecha": INT,
            **dict.fromkeys(dimensions, LONG),
            **measures,
        },
        key="id_hecho",
        foreign_keys={"sk_fecha": DIM_TIEMPO, **dimensions},
        dated_by="sk_fecha",
        monthly=True,
    )


FACT_ROAMING = _build_fact_table("fact_roaming", _USAGE_KEYS, current.USAGE_MEASURES)
FACT_ENVIO_TAP = _build_fact_table(
    "fact_envio_tap", _TRANSMISSION_KEYS, current.TRANSMISSION_MEASURES
)

STAR = (
    DIM_TIEMPO,
    DIM_SERVICIO,
    DIM_ESTADO_ENVIO,
    DIM_OPERADOR,
    DIM_TARIFA,
    FACT_ROAMING,
    FACT_ENVIO_TAP,
)


def open_legacy_warehouse(spark: SparkSession, target: Target = None) -> Warehouse:
    """Open the legacy warehouse, which uses its own subdirectory to avoid table name collisions."""
    return Warehouse(spark, Warehouse.open(spark, target).root / "legacy")
