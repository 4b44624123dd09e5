"""Exact deduplication with stateful streaming, using only built-in functions.

State is stored in RocksDB and never expires. For each digest it holds the id and storage position
of the first document seen, but not its text. When a later document has a known digest, both texts
are read back and compared byte for byte, so hash collisions cannot affect the result.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.files import Folder
from starload.llm.corpus import broadcast_if_small, normalize_whitespace, text_or_empty
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns, union_by_name
from starload.scratch import materialize, new_scratch_path, temp_folder
from starload.session import session_settings

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Batches are large and infrequent, so executors need not keep state stores open between them.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}

_POSITION_TYPE = "struct<file:string,row:long>"
_DECISIONS_SCHEMA = f"doc_id long, place {_POSITION_TYPE}, digest string, first_id long, first_place {_POSITION_TYPE}, clash string"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


# Maximum number of files in the text scan's file filter; above this, only the join filters rows.
_MOST_FILES_NAMED = 10_000


class DedupStream:
    """Incrementally deduplicates the Parquet files in ``source`` as new files are added.

    Texts are compared after whitespace normalization. A null text is treated as empty, and columns
    other than ``doc_id`` and ``text`` are ignored. State and decisions are persisted in ``folder``,
    so a later run reads only new files and the old files needed for comparison. Source files must
    be immutable once written.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        *,
        batch_bytes: int = 1 << 40,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = Folder(spark, folder or new_scratch_path(spark, "dedup"))
        self._batch_bytes = batch_bytes
        self._digest = digest
        self._schema = spark.read.parquet(source).select("doc_id", "text").schema

    def catch_up(self) -> "DedupStream":
        """Process all new files in micro-batches of about ``batch_bytes``."""
        reader = self._spark.readStream.schema(self._schema)
        reader = reader.option("maxBytesPerTrigger", self._batch_bytes)
        # Files must never age out of the stream, and the source may be a single file.
        reader = reader.options(maxFileAge="36500d", recursiveFileLookup=True)
        reader = reader.option("basePath", self._source.rpartition("/")[0] or ".")
        new_docs = reader.parquet(self._source).select(
            F.col("doc_id").cast("long"),
            *alias_columns(place=_place(), digest=self._digest(_normalized_text())),
        )
        entry = F.struct(
            F.current_timestamp().alias("batch_time"), _dedup_sort_key().alias("doc")
        )
        entries = new_docs.select("digest", entry.alias("entry"))
        state = entries.groupBy("digest").agg(F.min("entry")["doc"].alias("first"))
        # Each micro-batch contains the new documents and the state rows for their digests.
        writer = union_by_name([new_docs, state]).writeStream.outputMode("update")
        writer = writer.foreachBatch(self._decide).trigger(availableNow=True)
        with session_settings(self._spark, _ROCKSDB_STATE_CONFIG):
            writer.start(
                checkpointLocation=self._folder / "checkpoint"
            ).awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``place``, ``digest`` and the state lookup result for each input row.

        ``first_id`` and ``first_place`` identify the first document with the same digest. ``clash``
        is null if their texts are equal, and holds this document's text on a hash collision.
        """
        committed_batches = [
            name for name in self._folder.names("batches") if name.isdigit()
        ]
        paths = [
            self._folder / self._folder.read_text(f"batches/{name}")
            for name in committed_batches
        ]
        return self._spark.read.schema(_DECISIONS_SCHEMA).parquet(*paths)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per input row.

        Among duplicates the smallest id is kept, regardless of arrival order. Null ids sort last,
        and exactly one of the rows with the same id and text is kept. Empty input returns no rows.
        """
        text_key = F.struct("first_place", "clash")
        decisions = self.decisions()
        groups = decisions.groupBy(text_key.alias("text")).agg(
            *alias_columns(keeper=F.min(_dedup_sort_key()), group_size=F.count("*"))
        )
        group_lookup = lookup_by_key(
            text_key, groups, "text", {"keeper": None, "group_size": None}
        )
        return attach(decisions, group_lookup).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("place") == F.col("keeper.place")).alias("kept"),
            "digest",
        )

    def _decide(self, batch_df: DataFrame, number: int) -> None:
        with temp_folder(self._spark) as work_dir:
            # Materializing the batch commits its state, so it must precede the replay check.
            rows = materialize(batch_df, work_dir)
            if self._folder.exists(f"batches/{number}"):
                return
            state_lookup = lookup_by_key(
                F.col("digest"), rows.filter("place IS NULL"), "digest", {"first": None}
            )
            new_docs = attach(
                rows.filter("place IS NOT NULL").drop("first"), state_lookup
            )
            first_columns = alias_columns(
                first_id="first.doc_id", first_place="first.place"
            )
            new_docs = materialize(
                new_docs.select("doc_id", "place", "digest", *first_columns), work_dir
            )

            is_candidate = F.col("place") != F.col("first_place")
            decisions = union_by_name(
                [
                    new_docs.filter(~is_candidate),
                    self._compare(new_docs.filter(is_candidate), work_dir),
                ]
            )
            output_path = f"decisions/{uuid.uuid4().hex}"
            decisions.write.parquet(self._folder / output_path)
            self._folder.create_text(f"batches/{number}", output_path)

    def _compare(self, candidates: DataFrame, work_dir: Folder) -> DataFrame:
        """Add ``clash`` to the duplicate candidates by rereading and comparing both texts."""
        positions = candidates.select(
            F.explode(F.array("place", "first_place")).alias("wanted")
        )
        position_hashes = positions.select(
            F.xxhash64("wanted").alias("wanted")
        ).distinct()
        reader = candidates.sparkSession.read.schema(self._schema)
        source_docs = reader.parquet(self._source, recursiveFileLookup=True)
        file_counts = positions.groupBy("wanted.file").count().orderBy("file")
        count_by_file = dict(file_counts.limit(_MOST_FILES_NAMED + 1).collect())
        if len(count_by_file) <= _MOST_FILES_NAMED:
            source_docs = source_docs.filter(_file().isin(list(count_by_file)))
            num_positions = sum(count_by_file.values())
        else:
            num_positions = positions.count()
        source_docs = source_docs.select(_place().alias("place"), "text")
        join_condition = F.xxhash64("place") == F.col("wanted")
        matched_docs = source_docs.join(
            broadcast_if_small(position_hashes, num_positions), join_condition, "semi"
        )
        texts = materialize(
            matched_docs.select("place", _normalized_text().alias("text")), work_dir
        )

        originals = texts.withColumnRenamed("text", "original")
        original_lookup = lookup_by_key(
            F.col("first_place"), originals, "place", {"original": None}
        )
        pairs = attach(candidates, original_lookup).join(texts, "place")
        missing_file_error = F.raise_error(
            F.concat(F.lit("file is missing: "), "first_place.file")
        )
        is_collision = F.col("text").cast("binary") != F.coalesce(
            "original", missing_file_error
        ).cast("binary")
        return pairs.select(
            *candidates.columns, F.when(is_collision, F.col("text")).alias("clash")
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return :meth:`DedupStream.groups` for a DataFrame by staging it as Parquet and streaming it.

    The input is bounded, so the staged copy and stream state are deleted and only the materialized
    groups remain.
    """
    spark = docs.sparkSession
    with temp_folder(spark) as work_dir:
        staged_docs = docs.select("doc_id", text_or_empty().alias("text"))
        staged_docs.write.parquet(work_dir / "documents", compression="zstd")
        stream = DedupStream(spark, work_dir / "documents", work_dir / "stream")
        return materialize(stream.catch_up().groups())


def _normalized_text() -> Column:
    return normalize_whitespace(text_or_empty())


def _file() -> Column:
    # Streaming and batch reads format an empty URI authority differently.
    return F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/"))


def _place() -> Column:
    return F.struct(*alias_columns(file=_file(), row="_metadata.row_index"))


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "place")
