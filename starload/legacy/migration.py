"""Compare the legacy star schema with the current one, and migrate a legacy warehouse.

The legacy model discarded some information, which the migration cannot recover:

* A null operator status was stored as inactive, and a null tariff cost as zero.
* An operator with a status over ten characters was rejected, so its facts have no operator.
* A transmission stored a single date. It becomes the creation date, and also the send date if the
  status indicates that the file reached the partner.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import day_of_key
from starload.functions.numbers import total
from starload.functions.text import clean_text, fill_null, recode
from starload.legacy import loads
from starload.legacy import model as old
from starload.operators.lookups import Lookup, attach, lookup_by_key
from starload.operators.relational import literal_table, alias_columns, union_by_name
from starload.plans import model as new
from starload.plans.dimensions import OPERATOR, RATE, TARIFF
from starload.plans.facts import latest_sdr_rate
from starload.plans.full_load import load_calendar, replace_tables, seed_dimension
from starload.plans.loading import EMPTY_WATERMARK, describe_tables, load_keyed
from starload.plans.notes import TableProperty
from starload.plans.runs import LoadError, Phase, Run, StepReport
from starload.plans.screening import accepted
from starload.plans.star import DerivedStar, month_of
from starload.sources.operational import USAGE_TIME, Source, Sources
from starload.sources.schemas import RATES, SCHEMAS, TRANSMISSIONS
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse


def compare_models_tap_totals(
    spark: SparkSession, source: Source, run_date: date = loads.DEFAULT_RUN_DATE
) -> DataFrame:
    """Return operator-months whose file counts, charges or attempts differ between the models."""
    sources = Sources.open(spark, source)
    metric_types = {"files": "long", "sdr": "decimal(38,4)", "attempts": "long"}

    def aggregate_monthly(
        prefix: str,
        facts_df: DataFrame,
        operator_col: str,
        date_col: str,
        operators_df: DataFrame,
    ):
        agg_exprs = (
            F.count("*"),
            F.sum("monto_total_sdr"),
            F.sum("intento_transmision"),
        )
        totals_df = facts_df.groupBy(
            F.col(operator_col).alias("id"), month_of(date_col)
        ).agg(
            *(
                expr.alias(f"{prefix}_{name}")
                for name, expr in zip(metric_types, agg_exprs)
            )
        )
        operator_ids_df = operators_df.select("nk_id_operador")
        return totals_df.join(
            operator_ids_df, F.col("id") == F.col("nk_id_operador"), "left"
        )

    star = DerivedStar(sources)
    screened_df = loads.screen_transmissions(
        sources.table(TRANSMISSIONS), run_date=run_date
    )
    old_facts_df = accepted(screened_df)
    old_operators_df = accepted(loads.screen_operators(sources))
    monthly_dfs = [
        aggregate_monthly(
            "old", old_facts_df, "id_operador", "fecha", old_operators_df
        ),
        aggregate_monthly(
            "new",
            star.transmissions(),
            "sk_operador",
            "created",
            star.members(OPERATOR),
        ),
    ]
    agg_exprs = [
        total(f"{prefix}_{name}", data_type).alias(f"{prefix}_{name}")
        for name, data_type in metric_types.items()
        for prefix in ("old", "new")
    ]
    return (
        union_by_name(monthly_dfs)
        .groupBy(
            *alias_columns(
                nk_id_operador=fill_null("nk_id_operador", new.UNKNOWN_CODE)
            ),
            "anio_mes",
        )
        .agg(*agg_exprs)
        .filter(" OR ".join(f"old_{name} <> new_{name}" for name in metric_types))
    )


def _label_to_code(label_col: str, labels_by_code: dict[str, str]) -> Column:
    return recode(label_col, {label: code for code, label in labels_by_code.items()})


def _read_known_members(legacy: Warehouse, table: Table) -> DataFrame:
    return legacy.read(table).filter(F.col(table.key) != new.UNKNOWN_KEY)


def _extract_operators(legacy: Warehouse) -> DataFrame:
    """Read legacy operators, resetting legacy defaults to null so the current defaults apply."""

    def clean_name(column: str) -> Column:
        # Uppercasing can lengthen a string, so truncate it to keep the operator from being rejected.
        max_length = F.lit(new.DIM_OPERADOR.columns[column].length)
        return F.left(clean_text(F.nullif(column, F.lit(old.DEFAULT_NAME))), max_length)

    return _read_known_members(legacy, old.DIM_OPERADOR).select(
        *alias_columns(
            id_operador="nk_id_operador",
            nombre_operador=clean_name("nombre_operador"),
            status="status",
            id_pais="nk_id_pais",
            nombre_pais=clean_name("nombre_pais"),
            prefijo_telefonico=F.nullif("prefijo_telefonico", F.lit(new.UNKNOWN_CODE)),
        )
    )


def _extract_tariffs(legacy: Warehouse) -> DataFrame:
    """Read legacy tariffs, mapping business names back to codes."""
    return _read_known_members(legacy, old.DIM_TARIFA).select(
        *alias_columns(
            id_tarifa="nk_id_tarifa",
            tipo_trafico=_label_to_code("tipo_trafico", old.TARIFF_TYPE_NAMES),
            moneda=F.nullif(
                _label_to_code("moneda", old.CURRENCY_NAMES), F.lit(new.UNKNOWN_CODE)
            ),
        ),
        "costo_unidad",
        "fecha_inicio_vigencia",
        "fecha_fin_vigencia",
    )


def _remap_fact_keys(
    legacy: Warehouse, warehouse: Warehouse, old_fact: Table, new_fact: Table
) -> DataFrame:
    """Remap legacy foreign keys to the migrated dimensions. Rejected members map to unknown."""

    def build_key_lookup(key: str) -> Lookup:
        old_dim = old_fact.foreign_keys[key]
        new_dim = new_fact.foreign_keys[key]
        key_map_df = legacy.read(old_dim).select(
            old_dim.natural_key, F.col(key).alias("old_key")
        )
        key_map_df = key_map_df.join(warehouse.read(new_dim), old_dim.natural_key)
        row_count = legacy.contents(old_dim).rows
        return lookup_by_key(
            F.col(f"old_{key}"), key_map_df, "old_key", new_dim.unknown(key), row_count
        )

    foreign_keys = [
        key for key in ("sk_operador", "sk_tarifa") if key in old_fact.columns
    ]
    facts_df = legacy.read(old_fact).withColumnsRenamed(
        {key: f"old_{key}" for key in foreign_keys}
    )
    facts_df = facts_df.replace(old.UNKNOWN_DATE_KEY, new.UNKNOWN_KEY, "sk_fecha")
    return attach(facts_df, *map(build_key_lookup, foreign_keys))


def _migrate_usage_facts(legacy: Warehouse, warehouse: Warehouse) -> DataFrame:
    """Remap usage facts and look up their exchange rates.

    Rates take effect at midnight, so the date alone finds the same rate as a regular load.
    """
    facts_df = _remap_fact_keys(legacy, warehouse, old.FACT_ROAMING, new.FACT_ROAMING)
    facts_df = facts_df.withColumn(USAGE_TIME, day_of_key("sk_fecha"))
    return attach(
        facts_df, latest_sdr_rate(warehouse.read(new.DIM_TASA_CAMBIO), "sk_tasa")
    )


def _migrate_transmission_facts(legacy: Warehouse, warehouse: Warehouse) -> DataFrame:
    status_code = _label_to_code(
        "estado_envio", {**old.STATUS_NAMES, new.UNKNOWN_NAME: old.DEFAULT_STATUS}
    )
    statuses_df = legacy.read(old.DIM_ESTADO_ENVIO).withColumn(
        "estado_envio", status_code
    )
    key = old.DIM_ESTADO_ENVIO.key
    row_count = legacy.contents(old.DIM_ESTADO_ENVIO).rows
    facts_df = attach(
        _remap_fact_keys(legacy, warehouse, old.FACT_ENVIO_TAP, new.FACT_ENVIO_TAP),
        lookup_by_key(
            F.col(key), statuses_df, key, {"estado_envio": new.UNKNOWN_NAME}, row_count
        ),
    )
    date_key = F.col("sk_fecha")
    reached_partner = F.col("estado_envio").isin(new.SENT, new.REJECTED)
    sent_date_key = F.when(reached_partner, date_key).otherwise(new.UNKNOWN_KEY)
    return facts_df.withColumns(
        {"sk_fecha_creacion": date_key, "sk_fecha_envio": sent_date_key}
    )


def migrate(
    legacy: Warehouse,
    warehouse: Warehouse,
    rates_df: DataFrame | None = None,
    cut_over: int | None = None,
) -> Run:
    """Overwrite the current star schema with migrated legacy data, preserving fact IDs.

    The legacy model has no exchange rates. If ``rates_df`` is omitted, all usage gets the unknown
    rate.

    ``cut_over`` is the last date (yyyyMMdd) whose usage and files are in the legacy warehouse, and
    defaults to the latest usage date. It is published with the tables as the watermark for
    incremental refreshes. File dates are unsuitable for this because most of them are send dates.
    """
    spark = warehouse.spark
    if not legacy.holds(old.FACT_ROAMING):
        raise LoadError(f"{legacy.root.path} holds no warehouse of the older model")
    if cut_over is None:
        last_days = (
            legacy.contents(t).last_day for t in (old.FACT_ROAMING, old.FACT_ENVIO_TAP)
        )
        cut_over = next(
            (day for day in last_days if day > EMPTY_WATERMARK), EMPTY_WATERMARK
        )
    extracts = {
        OPERATOR: _extract_operators(legacy),
        TARIFF: _extract_tariffs(legacy),
        RATE: (
            literal_table(spark, [], SCHEMAS[RATES]) if rates_df is None else rates_df
        ),
    }

    def build_phases(staging: Warehouse) -> list[Phase]:
        def migrate_fact_table(
            table: Table, transform: Callable[[Warehouse, Warehouse], DataFrame]
        ) -> StepReport:
            report = load_keyed(staging, table, transform(legacy, staging))
            stats = staging.contents(table)
            cut_over_state = {
                "mark": cut_over,
                "last_key": stats.last_key,
                "last_day": stats.last_day,
            }
            staging.publish({}, {TableProperty.CUT_OVER.on(table): cut_over_state})
            return replace(report, mark=cut_over)

        dimension_steps = {
            dimension.table: partial(seed_dimension, staging, dimension, extract_df)
            for dimension, extract_df in extracts.items()
        }
        fact_transforms = {
            new.FACT_ROAMING: _migrate_usage_facts,
            new.FACT_ENVIO_TAP: _migrate_transmission_facts,
        }
        return [
            {**dimension_steps, new.DIM_TIEMPO: partial(load_calendar, staging)},
            {
                table: partial(migrate_fact_table, table, transform)
                for table, transform in fact_transforms.items()
            },
        ]

    return replace_tables(warehouse, "migrate", new.STAR, build_phases)


def facts_by_origin(warehouse: Warehouse) -> DataFrame:
    """Aggregate a migrated warehouse's facts by day, operator and origin (migrated or appended)."""

    def aggregate_facts(table: Table) -> DataFrame:
        is_migrated = (
            F.col(table.key)
            <= warehouse.progress(TableProperty.CUT_OVER.on(table))["last_key"]
        )
        origin = F.when(is_migrated, "migrated").otherwise("appended")
        group_cols = alias_columns(
            table_name=F.lit(table.name), origin=origin, date_key=table.dated_by
        )
        agg_exprs = alias_columns(
            facts=F.count("*"), sdr=F.sum(new.sdr_amount_column(table))
        )
        return warehouse.read(table).groupBy(*group_cols, "sk_operador").agg(*agg_exprs)

    return (
        union_by_name(map(aggregate_facts, new.FACTS))
        .join(warehouse.read(new.DIM_OPERADOR), "sk_operador")
        .groupBy("table_name", "origin", "date_key", "nk_id_operador")
        .agg(*alias_columns(facts=F.sum("facts"), total_sdr=total("sdr")))
    )


def reconcile_migration(legacy: Warehouse, warehouse: Warehouse) -> DataFrame:
    """Compare each current table's row count and charges with the legacy table of the same name."""
    legacy_stats_df = describe_tables(legacy, old.STAR).select(
        "table_name", *alias_columns(old_rows="stored_rows", old_sdr="total_sdr")
    )
    return (
        describe_tables(warehouse, new.STAR)
        .join(legacy_stats_df, "table_name", "left")
        .select(
            "table_name",
            "old_rows",
            F.col("stored_rows").alias("new_rows"),
            "rejected_rows",
            "unknown_key_rows",
            "old_sdr",
            F.col("total_sdr").alias("new_sdr"),
        )
    )
