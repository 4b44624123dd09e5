"""Find batch rows missing from a much larger table, with shuffle cost proportional to the batch."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.lookups import broadcast_limit
from starload.operators.relational import union_by_name

# Number of 64-bit words per Bloom filter block; each row sets one bit in every word. The false
# positive rate is about 1 in 1,000 at the target rows per block, and 1 in 3 at the maximum.
_WORDS_PER_BLOCK = 8
_ROWS_PER_BLOCK, _MOST_ROWS_PER_BLOCK = 32, 128

_COPIES_PER_CHUNK = 100_000


def bloom_prefilter(
    df: DataFrame, batch_df: DataFrame, columns: Sequence[str], batch_size: int
) -> DataFrame:
    """Return the rows of ``df`` that match a batch row on ``columns``, plus a few false positives.

    A split-block Bloom filter is built in parallel from the batch (at most ``batch_size`` rows),
    broadcast, and applied during the scan of ``df``. It uses two bytes per row regardless of row
    width. The block count is capped at the broadcast limit; if the batch would saturate the filter,
    ``df`` is returned unfiltered. Column types must match on both sides, and nulls compare equal.
    """
    num_blocks = min(
        math.ceil(batch_size / _ROWS_PER_BLOCK) or 1, broadcast_limit(df.sparkSession)
    )
    if not num_blocks or batch_size > num_blocks * _MOST_ROWS_PER_BLOCK:
        return df
    masks = [
        f"shiftleft(1L, int(shiftright(_hash, {6 * word}) & 63))"
        for word in range(_WORDS_PER_BLOCK)
    ]

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        block_id = F.pmod(F.xxhash64("_hash"), F.lit(num_blocks))
        return input_df.withColumn("_hash", F.xxhash64(*columns)).withColumn(
            "_block", block_id
        )

    word_aggs = (
        F.expr(f"bit_or({mask}) AS _word_{word}") for word, mask in enumerate(masks)
    )
    bloom_df = add_hash_columns(batch_df).groupBy("_block").agg(*word_aggs)
    all_bits_set = " AND ".join(
        f"_word_{word} & {mask} <> 0" for word, mask in enumerate(masks)
    )
    return (
        add_hash_columns(df)
        .join(F.broadcast(bloom_df), "_block")
        .filter(all_bits_set)
        .select(df.columns)
    )


def find_surplus_rows(
    batch_df: DataFrame, stored_df: DataFrame, batch_size: int
) -> DataFrame:
    """Return the distinct rows that occur more often in the batch than in the stored table.

    ``copies`` holds the exact difference: stored rows that pass the Bloom filter are compared on
    all batch columns. Both sides are partially aggregated before the shuffle, so a heavily
    duplicated row does not become a hot key.
    """
    columns = batch_df.columns
    dfs_by_sign = {
        1: batch_df,
        -1: bloom_prefilter(stored_df.select(columns), batch_df, columns, batch_size),
    }
    signed_df = union_by_name(
        df.withColumn("copies", F.lit(sign)) for sign, df in dfs_by_sign.items()
    )
    return (
        signed_df.groupBy(columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )


def replicate_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies from 1 in ``copy``.

    ``max_copies`` is an upper bound on ``copies``. Copies are generated in chunks, which are
    repartitioned across tasks if a row may need more than one.
    """
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK})) AS _made"
    )
    if max_copies > _COPIES_PER_CHUNK:
        chunks_df = chunks_df.repartition(
            math.ceil(max_copies / _COPIES_PER_CHUNK), *chunks_df.columns
        )
    copy_expr = f"explode(sequence(_made + 1, least(copies, _made + {_COPIES_PER_CHUNK}))) AS copy"
    return chunks_df.selectExpr("*", copy_expr).drop("copies", "_made")
