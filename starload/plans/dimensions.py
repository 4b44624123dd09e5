"""Transform operator, tariff and exchange rate extracts into dimension members.

The first extract *seeds* a dimension, and its members keep the validity dates from the source.
Later extracts can only open new versions, effective from the extract date, so their source
validity dates are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_END, OPEN_START, date_of, start_of_day
from starload.functions.text import clean_text, fill_null, recode, trim_text
from starload.operators.constraints import fits_decimal, not_reserved, required
from starload.operators.history import (
    VERSION,
    HistorySpec,
    collapse_versions,
    number_versions,
)
from starload.operators.relational import (
    latest_per_key,
    alias_columns,
    union_by_name,
    top_per_key,
)
from starload.plans.model import (
    DIM_OPERADOR,
    DIM_TARIFA,
    DIM_TASA_CAMBIO,
    SERVICE_LABELS,
    UNKNOWN_CODE,
    UNKNOWN_KEY,
    UNKNOWN_NAME,
)
from starload.plans.screening import (
    VIOLATED_RULE,
    SOURCE_ROW,
    accepted,
    is_accepted,
    screen,
)
from starload.sources.operational import Sources
from starload.sources.schemas import COUNTRIES, EXTRACT_DAY, OPERATORS, RATES, TARIFFS
from starload.sources.tables import Table

NOT_AVAILABLE = "N/D"
DEFAULT_CURRENCY = "USD"
CURRENCY_PAIR = ("moneda_origen", "moneda_destino")

OPERATOR_RULES = [
    not_reserved("nk_id_operador", UNKNOWN_CODE),
    *DIM_OPERADOR.width_rules,
]
TARIFF_RULES = [
    not_reserved("nk_id_tarifa", UNKNOWN_KEY),
    *required("tipo_trafico", "costo_unidad", "fecha_inicio_vigencia"),
    *DIM_TARIFA.width_rules,
    fits_decimal("costo_unidad", DIM_TARIFA.columns["costo_unidad"]),
]
RATE_RULES = [
    not_reserved("nk_id_tasa", UNKNOWN_KEY),
    *required("factor_cambio", "fecha_desde"),
    *DIM_TASA_CAMBIO.width_rules,
    fits_decimal("factor_cambio", DIM_TASA_CAMBIO.columns["factor_cambio"]),
]


@dataclass(frozen=True)
class Dimension:
    """A type 2 slowly changing dimension.

    ``complete`` enriches rows of the first table in ``reads`` with columns from the others.
    ``screen`` cleans and validates the result, given a condition that identifies seed rows.
    """

    table: Table
    reads: tuple[str, ...]
    history: HistorySpec
    screen: Callable[[DataFrame, Column], DataFrame]
    complete: Callable[[Sources, DataFrame], DataFrame] = lambda _, df: df

    @property
    def source(self) -> str:
        return self.reads[0]

    def extract(self, sources: Sources) -> DataFrame:
        """Return the current source rows."""
        return self.complete(sources, sources.table(self.source))

    def archive(self, sources: Sources) -> DataFrame:
        """Return the rows of all archived extracts."""
        return self.complete(sources, sources.archive(self.source))

    def screen_seed(self, extract: DataFrame) -> DataFrame:
        return self.screen(
            extract.withColumn(EXTRACT_DAY, F.lit(OPEN_START)), F.lit(True)
        )

    def screen_refresh(self, extract: DataFrame, run_date: date) -> DataFrame:
        return self.screen(
            extract.withColumn(EXTRACT_DAY, F.lit(run_date)), F.lit(False)
        )

    def members(self, sources: Sources) -> DataFrame:
        """Return the members of a full load, without surrogate keys or the unknown member."""
        return self._attributes(accepted(self.screen_seed(self.extract(sources))))

    def versions(
        self, sources: Sources, first_extract_date: date | None = None
    ) -> DataFrame:
        """Build the version history from all archived extracts.

        The result excludes surrogate keys and the unknown member. Pass ``first_extract_date``, if
        known, to avoid looking it up.
        """
        first_extract_date = first_extract_date or min(
            sources.extract_days(self.source), default=OPEN_START
        )
        is_seed = F.col(EXTRACT_DAY) == F.lit(first_extract_date)
        candidates = accepted(self.screen(self.archive(sources), is_seed))
        versions = collapse_versions(candidates, self.history, EXTRACT_DAY)
        numbered = number_versions(versions, self.history.natural_key, EXTRACT_DAY)
        return self._attributes(numbered, VERSION)

    def _attributes(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        # Use try_cast: Spark could move a plain cast before the filter that drops overflowing values.
        fields = (field for field in self.table.schema if field.name != self.table.key)
        typed_columns = (F.col(field.name).try_cast(field.dataType) for field in fields)
        return df.select(*typed_columns, *extra_columns)


def _validity_bounds(
    is_seed: Column, start: Column, end: Column
) -> tuple[Column, Column]:
    return (
        F.when(is_seed, start).otherwise(F.col(EXTRACT_DAY)),
        fill_null(F.when(is_seed, end), OPEN_END),
    )


def with_country(sources: Sources, operators: DataFrame) -> DataFrame:
    """Add the country name and dialing prefix to operators, joining on the raw country id."""
    return operators.join(sources.table(COUNTRIES), "id_pais", "left")


def reject_duplicate_operators(
    validated: DataFrame, *partition_columns: str
) -> DataFrame:
    """Deduplicate valid operators by cleaned id, keeping the smallest raw id and rejecting the rest.

    Accepted and rejected rows are separate union branches, so Spark can prune the branch that a
    downstream filter excludes.
    """
    keys = [*partition_columns, "nk_id_operador"]
    raw_id = F.col(f"{SOURCE_ROW}.id_operador")
    valid = validated.filter(is_accepted())
    deduplicated = top_per_key(valid, keys, [raw_id], 1, "place").drop(
        "place", VIOLATED_RULE
    )
    duplicate_keys = (
        valid.groupBy(*keys)
        .agg(*alias_columns(kept_id=F.min(raw_id), spellings=F.count("*")))
        .filter("spellings > 1")
    )
    rejected = (
        validated.join(duplicate_keys, keys, "left")
        .filter(~is_accepted() | (raw_id != F.col("kept_id")))
        .withColumn(
            VIOLATED_RULE, fill_null(VIOLATED_RULE, "duplicate_key:nk_id_operador")
        )
    )
    return union_by_name([deduplicated, rejected.select(validated.columns)])


def screen_operators(extract: DataFrame, is_seed: Column) -> DataFrame:
    """Clean and validate operators. The source has no dates, so seed rows get unbounded validity."""
    start, end = _validity_bounds(is_seed, F.lit(OPEN_START), F.lit(OPEN_END))
    prefix = trim_text("prefijo_telefonico", "000")
    column_exprs = {
        EXTRACT_DAY: EXTRACT_DAY,
        "nk_id_operador": clean_text("id_operador"),
        "nombre_operador": clean_text("nombre_operador", "OPERADOR DESCONOCIDO"),
        "status": clean_text("status", UNKNOWN_NAME),
        "nk_id_pais": clean_text("id_pais", NOT_AVAILABLE),
        "nombre_pais": clean_text("nombre_pais", "PAÍS DESCONOCIDO"),
        "prefijo_telefonico": F.when(is_seed, prefix).otherwise(F.upper(prefix)),
        "fecha_inicio_vigencia": start,
        "fecha_fin_vigencia": end,
    }
    return reject_duplicate_operators(
        screen(extract, column_exprs, OPERATOR_RULES), EXTRACT_DAY
    )


def screen_tariffs(extract: DataFrame, is_seed: Column) -> DataFrame:
    """Clean and validate tariffs.

    Costs are rounded to the stored scale first, so changes below that scale never create a version.
    """
    start, end = _validity_bounds(
        is_seed, F.col("fecha_inicio_vigencia"), F.col("fecha_fin_vigencia")
    )
    column_exprs = {
        EXTRACT_DAY: EXTRACT_DAY,
        "nk_id_tarifa": "id_tarifa",
        "tipo_trafico": recode(clean_text("tipo_trafico"), SERVICE_LABELS),
        "costo_unidad": F.round("costo_unidad", 4),
        "moneda": clean_text("moneda", DEFAULT_CURRENCY),
        "fecha_inicio_vigencia": start,
        "fecha_fin_vigencia": end,
    }
    return screen(extract, column_exprs, TARIFF_RULES)


def screen_rates(extract: DataFrame, is_seed: Column) -> DataFrame:
    """Clean and validate exchange rates.

    The seed extract keeps every rate. Later extracts keep only the latest per raw currency pair.
    """
    dedup_keys = [EXTRACT_DAY, *CURRENCY_PAIR]
    latest_rates = latest_per_key(
        extract.filter(~is_seed), dedup_keys, "fecha_desde", "id_tasa"
    )
    start, end = _validity_bounds(
        is_seed, date_of("fecha_desde"), date_of("fecha_hasta")
    )
    column_exprs = {
        EXTRACT_DAY: EXTRACT_DAY,
        "nk_id_tasa": "id_tasa",
        "moneda_origen": clean_text("moneda_origen", NOT_AVAILABLE),
        "moneda_destino": clean_text("moneda_destino", DEFAULT_CURRENCY),
        "factor_cambio": F.round("factor_cambio", 6),
        "fecha_desde": start_of_day(start),
        "fecha_hasta": start_of_day(end),
    }
    return screen(
        union_by_name([extract.filter(is_seed), latest_rates]), column_exprs, RATE_RULES
    )


_VALIDITY_COLUMNS = ("fecha_inicio_vigencia", "fecha_fin_vigencia")

OPERATOR = Dimension(
    DIM_OPERADOR,
    (OPERATORS, COUNTRIES),
    HistorySpec("nk_id_operador", ("status",), *_VALIDITY_COLUMNS),
    screen_operators,
    with_country,
)
TARIFF = Dimension(
    DIM_TARIFA,
    (TARIFFS,),
    HistorySpec("nk_id_tarifa", ("costo_unidad", "tipo_trafico"), *_VALIDITY_COLUMNS),
    screen_tariffs,
)
RATE = Dimension(
    DIM_TASA_CAMBIO,
    (RATES,),
    HistorySpec("nk_id_tasa", ("factor_cambio",), "fecha_desde", "fecha_hasta"),
    screen_rates,
)
DIMENSIONS = (OPERATOR, TARIFF, RATE)
HISTORIES = {dimension.table: dimension.history for dimension in DIMENSIONS}
