"""Streaming jobs with exactly-once warehouse writes, and helpers to replay historical data."""

import json
import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starload.functions.dates import date_of
from starload.operators.relational import union_by_name
from starload.plans.compaction import compact_if_needed
from starload.plans.runs import LoadError, StepReport
from starload.scratch import temp_folder
from starload.session import run_in_parallel, session_settings
from starload.sources.operational import ParquetFolder, Sources
from starload.sources.schemas import REGISTERED_AT
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ROWS_PER_PARTITION = 1_000_000

# Starting a query temporarily overrides the session config, so concurrent starts are serialized.
_QUERY_START_LOCK = threading.Lock()

# Keep state on disk in RocksDB, checkpoint only the changelog, and disable row count tracking,
# which costs an extra read.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LandingFolder(ParquetFolder):
    """A landing folder whose tables are read as Parquet file streams."""

    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path(table))


@dataclass(frozen=True)
class StreamJob:
    """A job that streams ``rows`` from the ``reads`` tables and calls ``apply`` per micro-batch.

    Each batch's output is committed atomically with its batch ID, so a batch that Spark retries
    after a restart is detected and skipped. Batch IDs are only valid within one checkpoint, so the
    job fails if the checkpoint has changed. Tables in ``appends`` are compacted as their folders
    accumulate.
    """

    name: str
    reads: tuple[str, ...]
    rows: Callable[[Sources], DataFrame]
    apply: Callable[[Warehouse, DataFrame], StepReport | None]
    output_mode: str = "append"
    arrival: str = REGISTERED_AT
    appends: tuple[Table, ...] = ()

    @property
    def last_batch(self) -> str:
        return f"{self.name}.last_batch"

    @property
    def checkpoint(self) -> str:
        return f"streams/{self.name}"

    def apply_once(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        query_id = json.loads(warehouse.root.read_text(f"{self.checkpoint}/metadata"))[
            "id"
        ]
        if warehouse.reopen().progress(f"{self.name}.query_id", query_id) != query_id:
            raise LoadError(f"{self.name} has stored batches under another checkpoint")
        if batch_id <= warehouse.progress(self.last_batch, -1):
            # Already committed, but Spark's state store only advances if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.all_or_nothing() as transaction:
            report = self.apply(transaction, batch_df)
            transaction.publish(
                {}, {self.last_batch: batch_id, f"{self.name}.query_id": query_id}
            )
        compact_if_needed(warehouse, *self.appends)
        log.info("%s: batch %d is stored. %s", self.name, batch_id, report or "")

    def start(
        self,
        streams: Sources,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, using ``availableNow`` if no trigger interval is given.

        The first start permanently fixes the number of shuffle ``partitions``, which defaults to
        the session's setting.
        """
        spark = streams.spark
        settings = {
            name: spark.conf.get(name, value) for name, value in _STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = partitions
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.rows(streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", warehouse.root / self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(partial(self.apply_once, warehouse))
        )
        # A query captures the session config at start, so the overrides can be reverted afterwards.
        with _QUERY_START_LOCK, session_settings(spark, settings):
            return writer.start()


def _balanced_span_bounds(
    rows_per_day: Sequence[tuple[int, int]], num_spans: int
) -> list[int]:
    """Return the start days of spans with similar row counts, followed by the exclusive end day."""
    start_days = {}
    cumulative_rows = 0
    total_rows = sum(count for _, count in rows_per_day)
    for day, count in rows_per_day:
        start_days.setdefault(cumulative_rows * num_spans // total_rows, day)
        cumulative_rows += count
    return [*start_days.values(), *(day + 1 for day, _ in rows_per_day[-1:])]


class Delivery(NamedTuple):
    """The streaming sources after a span of days has landed, and a partition count for all spans."""

    streams: Sources
    partitions: int
    is_last: bool


def simulate_deliveries(
    sources: Sources,
    arrival_columns: Mapping[str, str],
    num_spans: int = 3,
    backlog_through: date | None = None,
) -> Iterator[Delivery]:
    """Write stored tables to a landing folder one span of days at a time, in arrival order.

    Spans have roughly equal row counts. The first extends at least through ``backlog_through``.
    """
    spark = sources.spark
    days = {
        name: F.unix_date(date_of(column)).alias("day")
        for name, column in arrival_columns.items()
    }
    tables = {name: sources.table(name) for name in arrival_columns}
    arrival_days_df = union_by_name(
        df.select(days[name]) for name, df in tables.items()
    )
    rows_per_day = sorted(arrival_days_df.groupBy("day").count().collect())
    min_partitions = sum(count for _, count in rows_per_day) // _ROWS_PER_PARTITION
    partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    bounds = _balanced_span_bounds(rows_per_day, num_spans)
    if backlog_through:
        bounds[1:-1] = [
            bound
            for bound in bounds[1:-1]
            if bound > (backlog_through - date(1970, 1, 1)).days
        ]

    with temp_folder(spark) as folder:
        landing = LandingFolder(folder.path)

        def write_span(name: str, span: tuple[int, int]) -> None:
            span_df = tables[name].filter(
                (days[name] >= span[0]) & (days[name] < span[1])
            )
            span_df.write.mode("append").parquet(landing.path(name))

        for span in pairwise(bounds):
            run_in_parallel(spark, (partial(write_span, name, span) for name in tables))
            yield Delivery(Sources(spark, landing), partitions, span[1] == bounds[-1])


def replay(
    job: StreamJob,
    sources: Sources,
    warehouse: Warehouse,
    num_spans: int = 3,
    backlog_through: date | None = None,
) -> None:
    """Replay stored tables through a streaming job in their original arrival order.

    The job is restarted for each delivery from :func:`simulate_deliveries`, so only persisted
    state carries over between deliveries.
    """
    if warehouse.progress(job.last_batch) is not None:
        raise LoadError(f"{job.name} has already run in {warehouse.root.path}")
    arrival_columns = dict.fromkeys(job.reads, job.arrival)
    for streams, partitions, _ in simulate_deliveries(
        sources, arrival_columns, num_spans, backlog_through
    ):
        job.start(streams, warehouse, partitions=partitions).awaitTermination()
