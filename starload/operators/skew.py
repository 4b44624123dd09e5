"""Detect hot keys that have too many rows for a single task."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import get_shuffle_partitions

# Session config: the fraction of rows sampled for skew detection.
SAMPLE_FRACTION_CONF = "spark.starload.skewSample"
DEFAULT_SAMPLE_FRACTION = 0.01


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample the configured fraction of rows for hot key detection."""
    fraction = df.sparkSession.conf.get(
        SAMPLE_FRACTION_CONF, str(DEFAULT_SAMPLE_FRACTION)
    )
    return df.sample(float(fraction), seed=0)


def find_hot_keys(df: DataFrame, *key_hashes: Column) -> list[dict[int, int]]:
    """For each hash expression, find the values that would fill more than half a shuffle partition.

    Each result maps a hash value to its number of splits, and has fewer entries than twice the
    number of shuffle partitions. Sampling only affects where rows are processed, never which rows.
    """
    return frequent_in_sample(sample_for_skew(df), *key_hashes)


def frequent_in_sample(
    sample_df: DataFrame, *key_hashes: Column
) -> list[dict[int, int]]:
    """Like :func:`find_hot_keys`, but on an existing sample, for keys that are costly to compute."""
    num_slots = 2 * get_shuffle_partitions(sample_df.sparkSession)
    # The literal appears once per sampled row, so its count is the sample size.
    hashes_df = sample_df.select(F.posexplode(F.array(F.lit(0), *key_hashes)))
    counts_df = hashes_df.groupBy("pos", "col").count().orderBy(F.desc("count"), "pos")
    top_counts = counts_df.limit(1 + num_slots * len(key_hashes)).collect()

    hot_keys = [{} for _ in key_hashes]
    for position, key_hash, count in top_counts[1:]:
        num_splits = math.ceil(count * num_slots / top_counts[0]["count"])
        if num_splits > 1 and count > 1:
            hot_keys[position - 1][key_hash] = num_splits
    return hot_keys
