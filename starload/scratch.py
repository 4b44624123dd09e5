"""Materialize intermediate tables on the cluster's shared storage.

Materializing a table truncates its lineage, protects it against executor loss, and lets Spark plan
downstream joins from its actual size.
"""

import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload.files import Folder, TemporaryFolder


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="starload-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for results read after the job returns."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temp_folder(spark: SparkSession) -> TemporaryFolder:
    """Return a temporary folder for tables that are needed only within a ``with`` block."""
    return TemporaryFolder(spark, get_shared_folder(spark))


def materialize(
    rows: DataFrame, folder: Folder | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = folder / uuid.uuid4().hex if folder else new_scratch_path(spark, "table")
    # Only Spark reads these files, so the more compact Parquet v2 encodings are safe to use.
    rows.write.option("parquet.writer.version", "v2").parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, folder: Folder | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *aggregates), folder), observation.get


def materialize_with_count(
    rows: DataFrame, folder: Folder | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    materialized_df, metrics = materialize_with_metrics(rows, folder, rows=F.count("*"))
    return materialized_df, metrics["rows"]
