"""Warehouse storage: immutable Parquet folders tracked by versioned manifests.

Plain Parquet has no atomic overwrite or append. Each load therefore writes new folders that are
invisible to readers, then commits them by adding one small, numbered manifest. A load that fails
before the commit has no visible effect. Jobs can write to different tables concurrently; if two
change the same table, the later commit is rejected. This requires exclusive file creation, which
local filesystems and HDFS support. On an object store, run one writer at a time.
"""

import copy
import json
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.files import Folder
from starload.operators.constraints import ConstraintError, first_violation
from starload.operators.relational import literal_table, alias_columns, union_by_name
from starload.scratch import new_scratch_path
from starload.sources.schemas import LONG, TEXT, schema_of
from starload.sources.tables import Table

MANIFESTS = "manifests"

_FILE_COLUMNS = schema_of(file_path=TEXT, file_size=LONG)


class Part(NamedTuple):
    """A data folder of a table or shard. Rows dated after ``through`` are logically deleted."""

    folder: str
    shard: int | None = None
    through: int | None = None
    compacted: bool = False


@dataclass(frozen=True)
class Contents:
    """A table's parts, row count, and high-water marks for its primary key and date key."""

    parts: tuple[Part, ...] = ()
    rows: int = 0
    last_key: int = 0
    last_day: int = 0

    def __add__(self, other: "Contents") -> "Contents":
        max_keys = max(self.last_key, other.last_key), max(
            self.last_day, other.last_day
        )
        return Contents(self.parts + other.parts, self.rows + other.rows, *max_keys)

    @property
    def shards(self) -> list[int]:
        return sorted({part.shard for part in self.parts if part.shard is not None})

    def parts_of(self, shards: Collection[int] | None) -> list[Part]:
        """Return the parts that may hold rows of ``shards``, or all parts if it is None."""
        selected_shards = {None, *(self.shards if shards is None else shards)}
        return [part for part in self.parts if part.shard in selected_shards]

    def without(self, parts: Collection[Part], rows: int) -> "Contents":
        """Return a copy with ``parts`` removed and the row count reduced by ``rows``."""
        remaining_parts = tuple(part for part in self.parts if part not in parts)
        return replace(self, parts=remaining_parts, rows=self.rows - rows)


class PendingWrite(NamedTuple):
    """Uncommitted folders and the metrics observed while writing them."""

    contents: Contents
    figures: dict


class Manifest(NamedTuple):
    """A version of the committed warehouse state: table contents and job progress."""

    version: int
    tables: dict[str, Contents]
    progress: dict[str, object]

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        payload = json.loads(text)
        tables = {
            name: Contents(tuple(Part(*part) for part in entry.pop("parts")), **entry)
            for name, entry in payload["tables"].items()
        }
        return cls(payload["version"], tables, payload["progress"])

    def to_json(self) -> str:
        return json.dumps(self._asdict(), default=asdict)


class WriteConflict(RuntimeError):
    """Raised when another job has modified a table since this job read it."""


def part_folder_column(table: Table) -> Column:
    """Extract each row's ``Part.folder`` from its file path. Requires a ``for_upkeep`` read."""
    return F.regexp_extract("file_path", f".*/({table.name}/.*)/", 1)


def _manifest_path(version: int) -> str:
    return f"{MANIFESTS}/{version:010d}.json"


def _changed_entries(new: Mapping, old: Mapping) -> dict:
    return {name: value for name, value in new.items() if value != old.get(name)}


class Warehouse:
    """Reads and writes tables under one root, using the snapshot from its last open or commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._lock = threading.RLock()
        self._is_draft = False
        self._manifest = Manifest(0, {}, {})
        self.reopen()

    @classmethod
    def open(cls, spark: SparkSession, target: "Target" = None) -> "Warehouse":
        """Open the warehouse at ``target``, or a new one in the shared scratch folder if None."""
        if isinstance(target, Warehouse):
            return target
        return cls(
            spark, new_scratch_path(spark, "warehouse") if target is None else target
        )

    @staticmethod
    def exists(spark: SparkSession, target: "str | Warehouse") -> bool:
        """Return whether the target is a warehouse rather than an ordinary folder."""
        return isinstance(target, Warehouse) or Folder(spark, target).exists(MANIFESTS)

    def reopen(self) -> "Warehouse":
        """Reload the latest manifest, picking up commits from other writers."""
        with self._lock:
            version = self._manifest.version
            if not version:
                stems = (
                    name.removesuffix(".json") for name in self.root.names(MANIFESTS)
                )
                version = max(map(int, filter(str.isdigit, stems)), default=0)
            while self.root.exists(_manifest_path(version + 1)):
                version += 1
            if version:
                self._manifest = Manifest.from_json(
                    self.root.read_text(_manifest_path(version))
                )
        return self

    def holds(self, table: Table) -> bool:
        return table.name in self._manifest.tables

    def contents(self, table: Table) -> Contents:
        return self._manifest.tables.get(table.name, Contents())

    def progress(self, name: str, default=None):
        """Return a progress value committed with a job's tables, such as its last batch ID."""
        return self._manifest.progress.get(name, default)

    def read(
        self,
        table: Table,
        contents: Contents | None = None,
        *,
        shards: Collection[int] | None = None,
        for_upkeep: bool = False,
    ) -> DataFrame:
        """Read the table's committed rows, or those of ``contents``, optionally pruned to ``shards``.

        ``for_upkeep`` adds the carried columns, and each row's ``file_path`` and ``file_size``.
        """
        paths_by_cutoff: dict[int | None, list[str]] = {}
        for part in (self.contents(table) if contents is None else contents).parts_of(
            shards
        ):
            paths_by_cutoff.setdefault(part.through, []).append(self.root / part.folder)
        schema = StructType(
            [*table.schema, *(schema_of(**table.carried) if for_upkeep else ())]
        )
        file_fields = _FILE_COLUMNS if for_upkeep else ()
        dfs = []
        for cutoff, paths in paths_by_cutoff.items():
            rows = self.spark.read.schema(schema).parquet(*paths)
            if for_upkeep:
                rows = rows.select(
                    "*", *(f"_metadata.{field.name}" for field in file_fields)
                )
            dfs.append(
                rows if cutoff is None else rows.filter(table.day_key() <= cutoff)
            )
        return union_by_name(
            dfs or [literal_table(self.spark, [], StructType([*schema, *file_fields]))]
        )

    def through(self, table: Table, watermark: int) -> Contents:
        """Return a monthly table's contents truncated at ``watermark``, without rewriting files."""
        contents = self.contents(table)
        if contents.last_day <= watermark:
            return contents
        # The first shard may also contain rows from all earlier months.
        start_month = max(watermark // 100, min(contents.shards, default=0))
        recent_df = self.read(
            table, shards=[month for month in contents.shards if month >= start_month]
        )
        counts_df = recent_df.groupBy(table.shard()).agg(
            F.count_if(table.day_key() > watermark), F.count("*")
        )
        shard_counts = {
            month: (dropped, total)
            for month, dropped, total in counts_df.collect()
            if dropped
        }
        parts = []
        for part in contents.parts:
            dropped, total = shard_counts.get(part.shard, (0, None))
            if not dropped and (part.shard is not None or not shard_counts):
                parts.append(part)
            elif dropped != total:
                cutoff = (
                    watermark if part.through is None else min(watermark, part.through)
                )
                parts.append(part._replace(through=cutoff))
        total_dropped = sum(dropped for dropped, _ in shard_counts.values())
        return replace(contents, parts=tuple(parts), rows=contents.rows - total_dropped)

    def write(self, table: Table, rows: DataFrame, **metrics: Column) -> PendingWrite:
        """Write rows to a new, uncommitted folder and validate the table's column constraints.

        ``metrics`` are aggregates over ``rows``. They are computed in the same pass as the write
        and the validation.
        """
        folder = f"{table.name}/{uuid.uuid4().hex}"
        internal_metrics = {"_rows": F.count("*")}
        if table.key:
            internal_metrics["_last_key"] = F.max(table.key)
        if table.dated_by:
            internal_metrics["_last_day"] = F.max(table.day_key())
        if table.rules:
            internal_metrics["_broken"] = F.max(first_violation(table.rules))
        observation = Observation()
        rows = table.conform(
            rows.observe(observation, *alias_columns(**internal_metrics, **metrics))
        )
        if (shard := table.shard()) is not None:
            sort_columns = filter(None, ("shard", table.dated_by))
            sorted_df = rows.withColumn("shard", shard).sortWithinPartitions(
                *sort_columns
            )
            sorted_df.write.partitionBy("shard").parquet(self.root / folder)
            shard_dirs = [
                name for name in self.root.names(folder) if name.startswith("shard=")
            ]
            parts = [
                Part(f"{folder}/{name}", int(name.removeprefix("shard=")))
                for name in shard_dirs
            ]
        else:
            rows.write.parquet(self.root / folder)
            parts = [Part(folder)]

        observed = observation.get
        if observed.get("_broken"):
            raise ConstraintError(
                f"rows for {table.name} break the rule {observed['_broken']}"
            )
        max_keys = (
            max(observed.get(name) or 0, 0) for name in ("_last_key", "_last_day")
        )
        contents = Contents(
            tuple(parts) if observed["_rows"] else (), observed["_rows"], *max_keys
        )
        return PendingWrite(contents, {name: observed[name] for name in metrics})

    def publish(
        self,
        tables: Mapping[Table, Contents],
        progress: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically commit the given table contents and job progress."""
        contents_by_name = {table.name: contents for table, contents in tables.items()}
        self._commit(self._manifest, contents_by_name, progress or {})

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored rows."""
        self.publish({table: self.write(table, rows).contents})
        return self.read(table)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        self.publish({table: self.contents(table) + self.write(table, rows).contents})

    def declare(self, *tables: Table) -> None:
        """Create each table as empty if it does not already exist."""
        self.publish({table: Contents() for table in tables if not self.holds(table)})

    def create_views(self, *tables: Table) -> None:
        """Register each table as a temporary view for ``spark.sql``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    @contextmanager
    def all_or_nothing(self) -> Iterator["Warehouse"]:
        """Yield a transaction that reads its own writes and commits them atomically on success."""
        transaction = copy.copy(self)
        transaction._is_draft, base = True, transaction._manifest
        yield transaction
        self._commit(base, transaction._manifest.tables, transaction._manifest.progress)

    def _commit(self, base: Manifest, tables: Mapping, progress: Mapping) -> None:
        """Merge changes since ``base`` into the latest manifest, failing on a write conflict."""
        tables = _changed_entries(tables, base.tables)
        progress = _changed_entries(progress, base.progress)
        if not tables and not progress:
            return
        with self._lock:
            latest = self._manifest
            conflicts = tables.keys() & _changed_entries(latest.tables, base.tables)
            conflicts |= progress.keys() & _changed_entries(
                latest.progress, base.progress
            )
            if conflicts:
                raise WriteConflict(
                    f"another job has changed {', '.join(sorted(conflicts))}"
                )
            merged = Manifest(
                latest.version + 1, latest.tables | tables, latest.progress | progress
            )
            try:
                if not self._is_draft:
                    self.root.create_text(
                        _manifest_path(merged.version), merged.to_json()
                    )
                self._manifest = merged
            except FileExistsError:
                self.reopen()._commit(base, tables, progress)


Target = str | Warehouse | None
