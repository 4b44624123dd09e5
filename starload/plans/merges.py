"""Tables that are maintained incrementally by merging in each new batch."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType

from starload.functions.dates import month_key
from starload.functions.numbers import zero_if_null, total
from starload.operators.membership import bloom_prefilter
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.usage import with_usage_dates, clean_operator_id
from starload.scratch import materialize, materialize_with_count, temp_folder
from starload.sources.operational import Source, Sources
from starload.sources.schemas import (
    DATE,
    EXTRACT_DAY,
    INT,
    LONG,
    REGISTERED_AT,
    SCHEMAS,
    TARIFFS,
    TEXT,
)
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse

log = logging.getLogger(__name__)

# Keys under which the warehouse stores each table's load progress.
_MERGED_BATCHES_KEY = "daily_usage.batches"
_LAST_EXTRACT_KEY = "current_tariffs.extract"

# Column in a revised totals table that holds the number of the batch that wrote the row.
REVISION = "revision"

DAILY_USAGE = Table(
    "daily_usage",
    {
        "fecha": DATE,
        "id_operador": TEXT,
        "service": TEXT,
        "records": LONG,
        "monto_sdr": DecimalType(38, 4),
        "monto_local_usd": DecimalType(38, 4),
        "batches": INT,
        "last_batch": INT,
    },
    dated_by="fecha",
    monthly=True,
)

CURRENT_TARIFFS = Table(
    "current_tariffs",
    {
        **{field.name: field.dataType for field in SCHEMAS[TARIFFS]},
        "first_seen": DATE,
        "last_seen": DATE,
        "is_removed": BooleanType(),
        "updates": INT,
    },
)


def merge_totals(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
) -> None:
    """Upsert a batch into a totals table, inserting new keys and adding to existing ones.

    ``aggregates`` are computed over each key's stored row and batch rows. Only the shards affected
    by the batch are read and rewritten.
    """
    shards = get_affected_shards(table, batch_df)
    stored_df = warehouse.read(table, shards=shards).withColumn(
        "was_stored", F.lit(True)
    )
    grouped = union_by_name([stored_df, batch_df]).groupBy(*keys)
    merged_df = grouped.agg(
        *alias_columns(**aggregates, was_stored=F.max("was_stored"))
    )
    new_contents, metrics = warehouse.write(
        table, repartition_by_shard(table, merged_df), replaced=F.count("was_stored")
    )
    old_contents = warehouse.contents(table)
    warehouse.publish(
        {
            table: old_contents.without(
                old_contents.parts_of(shards), metrics["replaced"]
            )
            + new_contents
        }
    )


def append_revised_totals(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
) -> None:
    """Merge-on-read variant of :func:`merge_totals`, for when a small batch would touch every shard.

    Only the updated totals for the batch's keys are written, under the next ``revision``, and only
    the stored rows that pass a Bloom filter of those keys are shuffled. If a batch could leave as
    many superseded rows as current ones, the table is compacted instead. This keeps the table under
    twice its compacted size, and the write volume proportional to the batch sizes. Read the table
    with :func:`get_latest_totals`.
    """
    property_key = f"{table.name}.revisions"
    old_contents = warehouse.contents(table)
    revision, superseded_count = warehouse.progress(property_key, [0, 0])
    with temp_folder(warehouse.spark) as folder:
        changes_df, change_count = materialize_with_count(
            batch_df.groupBy(*keys).agg(*alias_columns(**aggregates)), folder
        )
        if not change_count:
            return
        should_compact = 2 * superseded_count + change_count >= old_contents.rows
        stored_df = warehouse.read(table)
        stored_df = get_latest_totals(
            (
                stored_df
                if should_compact
                else bloom_prefilter(stored_df, changes_df, keys, change_count)
            ),
            keys,
        )
        dfs_by_flag = {"was_stored": stored_df, "is_changed": changes_df}
        merged_df = (
            union_by_name(
                df.withColumn(flag, F.lit(True)) for flag, df in dfs_by_flag.items()
            )
            .groupBy(*keys)
            .agg(
                *alias_columns(
                    **aggregates, **{flag: F.max(flag) for flag in dfs_by_flag}
                )
            )
            .filter(F.lit(should_compact) | F.col("is_changed"))
            .withColumn(REVISION, F.lit(revision + 1))
        )
        new_contents, metrics = warehouse.write(
            table, merged_df, replaced=F.count("was_stored")
        )
    contents, superseded_count = (
        (new_contents, 0)
        if should_compact
        else (old_contents + new_contents, superseded_count + metrics["replaced"])
    )
    warehouse.publish(
        {table: contents}, {property_key: [revision + 1, superseded_count]}
    )


def get_latest_totals(revisions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision of each key from rows written by :func:`append_revised_totals`."""
    value_columns = [
        name for name in revisions_df.columns if name not in (*keys, REVISION)
    ]
    latest_values = (
        F.max_by(name, F.zeroifnull(REVISION)).alias(name) for name in value_columns
    )
    return revisions_df.groupBy(*keys).agg(*latest_values)


def get_affected_shards(table: Table, df: DataFrame) -> list[int]:
    return [shard for (shard,) in df.select(table.shard()).distinct().collect()]


def repartition_by_shard(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance a date-partitioned table's rows by shard to avoid writing many small files."""
    if not table.dated_by:
        return df
    return df.withColumn("shard", table.shard()).hint("rebalance", "shard")


def _usage_aggregates() -> dict[str, Column]:
    amounts = {name: total(name) for name in ("monto_sdr", "monto_local_usd")}
    return {"records": F.sum("records"), **amounts}


def summarise_usage(usage_df: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate usage by day, operator and service, the grain at which batches are merged."""
    records_df = with_usage_dates(usage_df).withColumn("records", F.lit(1))
    return records_df.groupBy("fecha", clean_operator_id(), "service", *extra_keys).agg(
        *alias_columns(**_usage_aggregates())
    )


def merge_usage_batch(
    warehouse: Warehouse, batch_id: int, summary_df: DataFrame
) -> bool:
    """Merge an aggregated batch into the daily summary, unless its ID has already been merged."""
    merged_batches = warehouse.progress(_MERGED_BATCHES_KEY, [])
    if batch_id in merged_batches:
        log.info("daily_usage: batch %d was merged before and is skipped", batch_id)
        return False
    batch_df = summary_df.withColumns(
        {"batches": F.lit(1), "last_batch": F.lit(batch_id)}
    )
    aggregates = {
        **_usage_aggregates(),
        "batches": F.sum("batches"),
        "last_batch": F.max("last_batch"),
    }
    with warehouse.all_or_nothing() as txn:
        merge_totals(
            txn, DAILY_USAGE, batch_df, ["fecha", "id_operador", "service"], aggregates
        )
        txn.publish({}, {_MERGED_BATCHES_KEY: [*merged_batches, batch_id]})
    log.info("daily_usage: batch %d is merged", batch_id)
    return True


def merge_daily_usage_summary(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build the summary by day, operator and service from one batch per arrival month.

    Late-arriving records are added to their event date. The feeds are read once for all batches.
    The last batch is submitted twice to simulate a lost acknowledgement, and the retry is skipped.
    """
    usage_df = Sources.open(spark, source).usage()
    warehouse = Warehouse.open(spark, target)
    summary_df = summarise_usage(usage_df, month_key(REGISTERED_AT).alias("batch"))
    with temp_folder(spark) as folder:
        batches_df = materialize(summary_df, folder, partition_by="batch")
        months = sorted(
            month for (month,) in batches_df.select("batch").distinct().collect()
        )
        for month in months + months[-1:]:
            merge_usage_batch(
                warehouse, month, batches_df.filter(F.col("batch") == month)
            )
    return warehouse.read(DAILY_USAGE)


def upsert_tariffs(
    warehouse: Warehouse, extract_df: DataFrame, extract_date: date
) -> dict[str, int]:
    """Upsert a full extract into the current tariffs, soft-deleting tariffs missing from it.

    Returns the counts of rows inserted, updated and newly flagged as removed.
    """
    last_applied = warehouse.progress(_LAST_EXTRACT_KEY)
    if last_applied and extract_date < date.fromisoformat(last_applied):
        raise ValueError(
            f"the extract of {extract_date} is older than the stored one of {last_applied}"
        )
    attributes = F.struct(*SCHEMAS[TARIFFS].names[1:])
    stored_df = warehouse.read(CURRENT_TARIFFS).select(
        "id_tarifa",
        attributes.alias("old"),
        "first_seen",
        "last_seen",
        "is_removed",
        "updates",
    )
    old, new = F.col("old"), F.col("new")
    in_extract = new.isNotNull()
    is_updated = in_extract & old.isNotNull() & ~new.eqNullSafe(old)
    joined_df = stored_df.join(
        extract_df.select("id_tarifa", attributes.alias("new")), "id_tarifa", "full"
    )
    merged_df = joined_df.select(
        "id_tarifa",
        *alias_columns(
            current=F.coalesce(new, old),
            first_seen=F.coalesce("first_seen", F.lit(extract_date)),
            last_seen=F.when(in_extract, F.lit(extract_date)).otherwise(
                F.col("last_seen")
            ),
            is_removed=~in_extract,
            updates=zero_if_null("updates") + is_updated.cast("int"),
            inserted=old.isNull(),
            updated=is_updated,
            flagged=~in_extract & ~F.col("is_removed"),
        ),
    ).select("*", "current.*")
    count_exprs = {
        change: F.count_if(change) for change in ("inserted", "updated", "flagged")
    }
    contents, metrics = warehouse.write(CURRENT_TARIFFS, merged_df, **count_exprs)
    warehouse.publish(
        {CURRENT_TARIFFS: contents}, {_LAST_EXTRACT_KEY: extract_date.isoformat()}
    )
    log.info("current_tariffs: extract of %s applied, %s", extract_date, metrics)
    return metrics


def upsert_current_tariffs(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert all pending archived extracts into a table of one raw row per tariff, and return it."""
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, target)
    archive_df = sources.archive(TARIFFS)
    last_applied = warehouse.progress(_LAST_EXTRACT_KEY, "")
    for day in sources.extract_days(TARIFFS):
        if day.isoformat() > last_applied:
            upsert_tariffs(
                warehouse, archive_df.filter(F.col(EXTRACT_DAY) == F.lit(day)), day
            )
    return warehouse.read(CURRENT_TARIFFS)
