"""Streaming aggregations, alerts and deduplication for the input feeds.

Results are stored in warehouse tables, and each micro-batch writes only the affected days or
balances. The running totals used for alerts are kept in Spark's state store. In both cases,
map-side partial aggregation prevents any one operator ID from becoming a hot key.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starload.functions.dates import date_key, start_of_day, seconds_between
from starload.functions.numbers import zero_if_null, total
from starload.functions.text import clean_text
from starload.operators.lookups import attach, lookup_by_key, lookup_by_hashed_key
from starload.operators.membership import bloom_prefilter
from starload.operators.ordered import running_in_time
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.dimensions import OPERATOR
from starload.plans.full_load import ensure_dimensions
from starload.plans.merges import (
    REVISION,
    repartition_by_shard,
    get_latest_totals,
    merge_totals,
    append_revised_totals,
)
from starload.plans.model import CALENDAR, DIM_OPERADOR, SENT, UNKNOWN_KEY
from starload.plans.usage import with_usage_dates, clean_operator_id
from starload.scratch import materialize, materialize_with_count, temp_folder
from starload.session import run_in_parallel
from starload.sources.operational import USAGE_TIME, Source, Sources
from starload.sources.schemas import (
    DATE,
    FEEDS,
    LONG,
    REGISTERED_AT,
    TEXT,
    TIME,
    TRANSMISSIONS,
    USAGE_TABLES,
)
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse
from starload.streaming.jobs import StreamJob, replay

# A record is on time if it arrives between 1 hour before and 72 hours after its event time.
ON_TIME_SECONDS = (-3600, 72 * 3600)

DAILY_LIMIT_SDR = Decimal(200)

_OPERATOR_DAY = ["id_operador", "fecha"]
_MONEY = DecimalType(38, 4)
_RAW_USAGE_COLUMNS = {
    "service": TEXT,
    "id_operador": TEXT,
    "id_tarifa_aplicada": LONG,
    USAGE_TIME: TIME,
    "quantity": DecimalType(12, 2),
    "monto_sdr": DecimalType(10, 4),
    "monto_local_usd": DecimalType(10, 4),
    REGISTERED_AT: TIME,
}


def _day_shard_key(time: str) -> Column:
    return F.when(CALENDAR.holds(time), date_key(time)).otherwise(UNKNOWN_KEY)


UNTIMELY_USAGE_TABLE = Table("untimely_usage", _RAW_USAGE_COLUMNS)
FIRST_DELIVERIES_TABLE = Table(
    "first_deliveries",
    _RAW_USAGE_COLUMNS,
    dated_by=USAGE_TIME,
    sharded_by=partial(_day_shard_key, USAGE_TIME),
)
HOURLY_TOTALS_TABLE = Table(
    "hourly_usage",
    {
        "hour_start": TIME,
        "nk_id_pais": TEXT,
        "service": TEXT,
        "records": LONG,
        "quantity": DecimalType(38, 2),
        "monto_sdr": _MONEY,
    },
    dated_by="hour_start",
    sharded_by=partial(_day_shard_key, "hour_start"),
)
ALERTS_TABLE = Table(
    "high_usage_alerts",
    {
        "id_operador": TEXT,
        "fecha": DATE,
        "alerted_at": TIME,
        "records": LONG,
        "running_sdr": _MONEY,
    },
)
BALANCES_TABLE = Table(
    "unbilled_balance",
    {
        "id_operador": TEXT,
        "usage_records": LONG,
        "usage_sdr": _MONEY,
        "billed_records": LONG,
        "billed_sdr": _MONEY,
        "balance_sdr": _MONEY,
        "updated_at": TIME,
        REVISION: LONG,
    },
)


def _update_hourly_totals(warehouse: Warehouse, batch: DataFrame) -> None:
    delay_seconds = seconds_between(USAGE_TIME, REGISTERED_AT)
    is_on_time = F.coalesce(delay_seconds.between(*ON_TIME_SECONDS), F.lit(False))
    current_operators_df = warehouse.read(DIM_OPERADOR).filter(
        OPERATOR.history.is_open()
    )
    dim_row_count = warehouse.contents(DIM_OPERADOR).rows
    defaults = DIM_OPERADOR.unknown("nk_id_pais")
    country_lookup = lookup_by_key(
        clean_operator_id(),
        current_operators_df,
        "nk_id_operador",
        defaults,
        dim_row_count,
    )
    hour_start = start_of_day(USAGE_TIME) + F.make_dt_interval(hours=F.hour(USAGE_TIME))
    on_time_df = batch.filter(is_on_time).withColumns(
        {"hour_start": hour_start, "records": F.lit(1)}
    )
    group_keys = ["hour_start", "nk_id_pais", "service"]
    aggs = {
        "records": F.sum("records"),
        **{name: total(name) for name in ("quantity", "monto_sdr")},
    }
    hourly_df = (
        attach(on_time_df, country_lookup)
        .groupBy(*group_keys)
        .agg(*alias_columns(**aggs))
    )

    def merge_on_time_totals() -> None:
        with temp_folder(warehouse.spark) as folder:
            merge_totals(
                warehouse,
                HOURLY_TOTALS_TABLE,
                materialize(hourly_df, folder),
                group_keys,
                aggs,
            )

    quarantine_untimely = partial(
        warehouse.append, UNTIMELY_USAGE_TABLE, batch.filter(~is_on_time)
    )
    run_in_parallel(warehouse.spark, [merge_on_time_totals, quarantine_untimely])


def _append_deduplicated_usage(warehouse: Warehouse, batch: DataFrame) -> None:
    """Deduplicate the batch, keeping the earliest arrival, and append records not already stored.

    The target table is the job's only state. Duplicates share the original's event time, so only
    the day shards present in the batch are read, however late a duplicate arrives. Stored rows are
    prefiltered with a Bloom filter built from the batch to reduce the shuffle.
    """
    table = FIRST_DELIVERIES_TABLE
    dedup_keys = [name for name in table.columns if name != REGISTERED_AT]
    record_key = F.struct(*dedup_keys).alias("record")
    shard_counts_df = batch.groupBy(table.shard()).count()
    shard_counts = dict(shard_counts_df.collect())
    existing_df = warehouse.read(table, shards=shard_counts)
    existing_keys_df = bloom_prefilter(
        existing_df, table.conform(batch), dedup_keys, sum(shard_counts.values())
    ).select(record_key)
    deduplicated_df = batch.groupBy(record_key).agg(
        F.min(REGISTERED_AT).alias(REGISTERED_AT)
    )
    new_df = deduplicated_df.join(existing_keys_df, "record", "left_anti").select(
        "record.*", REGISTERED_AT
    )
    warehouse.append(table, repartition_by_shard(table, new_df))


def _build_charges_and_totals_stream(streams: Sources) -> DataFrame:
    """Union each batch's charges with the updated running totals of the affected operator-days."""
    charges_df = with_usage_dates(streams.usage()).select(
        clean_operator_id(),
        "fecha",
        REGISTERED_AT,
        zero_if_null("monto_sdr").alias("sdr"),
    )
    aggs = alias_columns(total_records=F.count("*"), total_sdr=F.sum("sdr"))
    return union_by_name([charges_df.groupBy(*_OPERATOR_DAY).agg(*aggs), charges_df])


def _emit_alerts(warehouse: Warehouse, batch: DataFrame, limit: Decimal) -> None:
    """Append alerts, sorting only the operator-days that may first reach the limit in the batch."""
    operator_day = F.struct(*_OPERATOR_DAY)
    prior_totals = {
        "earlier_records": F.max("total_records") - F.count("sdr"),
        "earlier_sdr": F.max("total_sdr") - F.sum("sdr"),
    }
    sdr_upper_bound = F.max("total_sdr") - F.sum(F.least("sdr", F.lit(0)))
    with temp_folder(warehouse.spark) as folder:
        batch_df = materialize(batch, folder)
        candidates_df, candidate_count = materialize_with_count(
            batch_df.groupBy(*_OPERATOR_DAY)
            .agg(*alias_columns(**prior_totals, at_most=sdr_upper_bound))
            .filter(F.col("at_most") >= limit)
            .join(warehouse.read(ALERTS_TABLE), _OPERATOR_DAY, "left_anti")
            .select(operator_day.alias("operator_day"), *prior_totals),
            folder,
        )
        if candidate_count:
            defaults = dict.fromkeys(prior_totals)
            prior_lookup = lookup_by_hashed_key(
                operator_day, candidates_df, "operator_day", defaults, candidate_count
            )
            charges_df = attach(batch_df.dropna(subset="sdr"), prior_lookup).dropna(
                subset="earlier_sdr"
            )
            warehouse.append(ALERTS_TABLE, _find_first_breaches(charges_df, limit))


def _find_first_breaches(charges_df: DataFrame, limit: Decimal) -> DataFrame:
    running_aggs = {"batch_records": (F.sum, F.lit(1)), "batch_sdr": (F.sum, "sdr")}
    alert_columns = alias_columns(
        alerted_at=REGISTERED_AT,
        records=F.col("earlier_records") + F.col("batch_records"),
        running_sdr=F.col("earlier_sdr") + F.col("batch_sdr"),
    )
    return (
        running_in_time(charges_df, _OPERATOR_DAY, REGISTERED_AT, running_aggs)
        .withColumn("moment", F.struct(*alert_columns))
        .filter(F.col("moment.running_sdr") >= limit)
        .groupBy(*_OPERATOR_DAY)
        .agg(F.min("moment").alias("first"))
        .select(*_OPERATOR_DAY, "first.*")
    )


def _build_ledger_stream(streams: Sources) -> DataFrame:
    """Union usage records and sent billing files into a single stream of ledger entries."""
    common_columns = [clean_operator_id(), F.col(REGISTERED_AT).alias("updated_at")]
    usage_df = streams.usage().select(
        *common_columns, *alias_columns(usage_records=F.lit(1), usage_sdr="monto_sdr")
    )
    sent_df = streams.table(TRANSMISSIONS).filter(clean_text("estado_envio") == SENT)
    billed_columns = alias_columns(
        billed_records="cantidad_cdrs_incluidos", billed_sdr="monto_total_sdr"
    )
    return union_by_name([usage_df, sent_df.select(*common_columns, *billed_columns)])


def _update_balances(warehouse: Warehouse, batch: DataFrame) -> None:
    aggs = {
        "usage_records": total("usage_records", "long"),
        "usage_sdr": total("usage_sdr"),
        "billed_records": total("billed_records", "long"),
        "billed_sdr": total("billed_sdr"),
        "balance_sdr": total("usage_sdr") - total("billed_sdr"),
        "updated_at": F.max("updated_at"),
    }
    append_revised_totals(warehouse, BALANCES_TABLE, batch, ["id_operador"], aggs)


def read_current_balances(warehouse: Warehouse) -> DataFrame:
    """Return each operator's balance as of the last committed batch."""
    return get_latest_totals(warehouse.read(BALANCES_TABLE), ["id_operador"])


def build_high_usage_alerts_job(limit: Decimal = DAILY_LIMIT_SDR) -> StreamJob:
    """Build the high-usage alert job.

    Batches must be in arrival order, and records with the same arrival time must share a batch.
    """
    process_batch = partial(_emit_alerts, limit=limit)
    return StreamJob(
        "high_usage_alerts",
        USAGE_TABLES,
        _build_charges_and_totals_stream,
        process_batch,
        "update",
        appends=(ALERTS_TABLE,),
    )


HOURLY_USAGE_JOB = StreamJob(
    "hourly_usage",
    USAGE_TABLES,
    Sources.usage,
    _update_hourly_totals,
    appends=(UNTIMELY_USAGE_TABLE,),
)
UNBILLED_BALANCE_JOB = StreamJob(
    "unbilled_balance",
    FEEDS,
    _build_ledger_stream,
    _update_balances,
    appends=(BALANCES_TABLE,),
)
DROP_REDELIVERED_JOB = StreamJob(
    "drop_redelivered",
    USAGE_TABLES,
    Sources.usage,
    _append_deduplicated_usage,
    appends=(FIRST_DELIVERIES_TABLE,),
)


def _run_replay(
    spark: SparkSession, source: Source, target: Target, job: StreamJob
) -> Warehouse:
    warehouse = Warehouse.open(spark, target)
    replay(job, Sources.open(spark, source), warehouse)
    return warehouse


def stream_hourly_usage(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Aggregate hourly traffic and charges by country and service.

    Records that arrive too early or too late are quarantined in a separate table.
    """
    warehouse = Warehouse.open(spark, target)
    ensure_dimensions(Sources.open(spark, source), warehouse, OPERATOR)
    return _run_replay(spark, source, warehouse, HOURLY_USAGE_JOB).read(
        HOURLY_TOTALS_TABLE
    )


def stream_drop_redelivered_usage(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Deduplicate usage records, regardless of how late the duplicates arrive."""
    return _run_replay(spark, source, target, DROP_REDELIVERED_JOB).read(
        FIRST_DELIVERIES_TABLE
    )


def stream_high_usage_alerts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    limit: Decimal = DAILY_LIMIT_SDR,
) -> DataFrame:
    """Emit one alert per operator and day when cumulative charges first reach the limit."""
    return _run_replay(spark, source, target, build_high_usage_alerts_job(limit)).read(
        ALERTS_TABLE
    )


def stream_unbilled_balance(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Compute each operator's usage charges minus the amount covered by its sent billing files."""
    return read_current_balances(
        _run_replay(spark, source, target, UNBILLED_BALANCE_JOB)
    )
