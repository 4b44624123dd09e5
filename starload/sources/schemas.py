"""Schema definitions for the operational tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE, TIME = DateType(), TimestampNTZType()

COUNTRIES = "pais"
OPERATORS = "operadores"
TARIFFS = "tarifas"
RATES = "tasa_de_cambio"
DATA_SESSIONS = "byte_gprs_sv"
CALLS = "byte_portal_sv"
EVENTS = "byte_camel_sv"
TRANSMISSIONS = "byte_envio_tap_log"

USAGE_TABLES = (DATA_SESSIONS, CALLS, EVENTS)
FEEDS = (*USAGE_TABLES, TRANSMISSIONS)

# Each master table has an archive of its earlier full extracts.
ARCHIVES = {name: f"{name}_cortes" for name in (OPERATORS, TARIFFS, RATES)}

# Columns holding the extract date of an archived row and the arrival time of a feed row.
EXTRACT_DAY = "fecha_corte"
REGISTERED_AT = "fecha_registro"


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _usage_schema(**extra_columns: DataType) -> StructType:
    return schema_of(
        id_operador=TEXT,
        id_tarifa_aplicada=LONG,
        **extra_columns,
        monto_sdr=DecimalType(10, 4),
        monto_local_usd=DecimalType(10, 4),
        fecha_registro=TIME,
    )


SCHEMAS = {
    COUNTRIES: schema_of(id_pais=TEXT, nombre_pais=TEXT, prefijo_telefonico=TEXT),
    OPERATORS: schema_of(
        id_operador=TEXT, nombre_operador=TEXT, status=TEXT, id_pais=TEXT
    ),
    TARIFFS: schema_of(
        id_tarifa=LONG,
        tipo_trafico=TEXT,
        costo_unidad=DecimalType(14, 6),
        moneda=TEXT,
        fecha_inicio_vigencia=DATE,
        fecha_fin_vigencia=DATE,
    ),
    RATES: schema_of(
        id_tasa=LONG,
        moneda_origen=TEXT,
        moneda_destino=TEXT,
        factor_cambio=DecimalType(18, 8),
        fecha_desde=TIME,
        fecha_hasta=TIME,
    ),
    DATA_SESSIONS: _usage_schema(
        fecha_hora_conexion=TIME, total_volumen_kb=DecimalType(12, 2)
    ),
    CALLS: _usage_schema(
        fecha_hora_llamada=TIME, duracion_facturada_min=DecimalType(8, 2)
    ),
    EVENTS: _usage_schema(fecha_hora_evento=TIME),
    TRANSMISSIONS: schema_of(
        id_operador=TEXT,
        fecha_creacion=TIME,
        fecha_envio_ftp=TIME,
        estado_envio=TEXT,
        cantidad_cdrs_incluidos=INT,
        monto_total_sdr=DecimalType(12, 4),
        intento_transmision=INT,
        fecha_registro=TIME,
    ),
}
SCHEMAS |= {
    archive: StructType([*SCHEMAS[name], StructField(EXTRACT_DAY, DATE)])
    for name, archive in ARCHIVES.items()
}
