"""Batching of token sequences, using length buckets that minimize padding."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.llm.corpus import text_or_empty
from starload.llm.tokens import Tokenizer
from starload.operators.keys import assign_keys
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import literal_table, alias_columns, union_by_name
from starload.scratch import materialize, temp_folder

_LAYOUT_SCHEMA = "n_tokens int, bucket int, padded_length int, batch_size int, first_rank long, first_batch long"


def find_optimal_bucket_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``buckets`` buckets that minimize padding.

    ``cost[j]`` is the minimum padded size of the sequences with the ``j`` shortest lengths. The
    optimal start of the last bucket is non-decreasing in ``j``, so each dynamic programming layer
    is computed by divide and conquer.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cumulative_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(1, min(buckets, len(lengths))):
        prev_cost, cost, starts = cost, cost.copy(), np.zeros(len(cost), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                candidate_costs = prev_cost[candidates] + lengths[end - 1] * (
                    cumulative_counts[end] - cumulative_counts[candidates]
                )
                starts[end] = best_start = min_start + int(candidate_costs.argmin())
                cost[end] = candidate_costs.min()
                stack += [
                    (low, end - 1, min_start, best_start),
                    (end + 1, high, best_start, max_start),
                ]
        backpointers.append(starts)

    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bounds[::-1]


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer | None = None,
    *,
    max_length: int = 2048,
    token_budget: int = 65536,
    buckets: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Split documents into sequences and assign them to batches, returning one row per sequence.

    Each text is split into sequences of ``max_length`` tokens plus a remainder. Bucket bounds are
    chosen from the sequence length histogram, which has at most ``max_length`` entries. Each bucket
    is then shuffled by ``seed`` and divided, in parallel, into batches whose padded size fits
    ``token_budget``. Only the last batch of a bucket may be partially filled.

    The output columns are ``doc_id``, ``text_hash``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``. Duplicate rows and rows with a null id are all
    packed. Null or empty text produces one row with 0 tokens and no bucket or batch. Empty input
    returns no rows, and other columns are ignored.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError("need at least one bucket, and 0 < max_length <= token_budget")
    spark = docs.sparkSession
    with temp_folder(spark) as temp_dir:
        token_counts_df = materialize(
            _count_document_tokens(docs, tokenizer or Tokenizer.load()), temp_dir
        )
        # Give duplicate rows distinct row numbers so they are shuffled into different batches.
        numbered_df = assign_keys(
            token_counts_df, "row", order_by=token_counts_df.columns, folder=temp_dir
        ).numbered
        starts = F.sequence(
            F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(max_length)
        )
        length = F.least(F.col("size") - F.col("token_start"), F.lit(max_length)).cast(
            "int"
        )
        sequences_df = numbered_df.withColumn(
            "token_start", F.explode(starts)
        ).withColumn("n_tokens", length)

        has_tokens = F.col("n_tokens") > 0
        histogram = dict(
            sequences_df.filter(has_tokens).groupBy("n_tokens").count().collect()
        )
        layout = _compute_bucket_layout(
            histogram, find_optimal_bucket_bounds(histogram, buckets), token_budget
        )
        layout_df = F.broadcast(
            literal_table(spark, layout, StructType.fromDDL(_LAYOUT_SCHEMA))
        )
        sort_keys = [
            "bucket",
            F.xxhash64(F.lit(seed), "row", "token_start"),
            "row",
            "token_start",
        ]
        bucketed_df = sequences_df.join(layout_df, "n_tokens", "left")
        ranked = assign_keys(bucketed_df, "rank", where=has_tokens, order_by=sort_keys)
    return union_by_name([ranked.numbered, ranked.others]).select(
        *("doc_id", "text_hash", "token_start", "n_tokens", "bucket", "padded_length"),
        F.expr("first_batch + (rank - first_rank) div batch_size").alias("batch_id"),
        F.expr("int((rank - first_rank) % batch_size)").alias("slot"),
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return docs.select(
        F.col("doc_id").cast("long"),
        *alias_columns(text_hash=F.xxhash64(text), text=text),
    )


def _count_document_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tokenizer.encode(batches):
            token_counts = chunk["ids"].value_lengths().cast(pa.int64())
            yield chunk.drop_columns("ids").append_column("size", token_counts)

    return _select_texts(docs).mapInArrow(
        count_tokens, "doc_id long, text_hash long, size long"
    )


def _compute_bucket_layout(
    histogram: Mapping[int, int], bounds: list[int], token_budget: int
) -> Iterator[tuple]:
    """Yield each length with its bucket's id, padded length, batch size, first rank and first batch."""
    first_rank, first_batch = 1, 0
    for bucket, (lower, upper) in enumerate(zip([0, *bounds], bounds)):
        lengths = [length for length in histogram if lower < length <= upper]
        batch_size = token_budget // upper
        for length in lengths:
            yield length, bucket, upper, batch_size, first_rank, first_batch
        num_sequences = sum(histogram[length] for length in lengths)
        first_rank += num_sequences
        first_batch += -(-num_sequences // batch_size)


def fill_batches(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Build padded training batches from a plan produced by :func:`pack_sequences`.

    Returns one row per ``batch_id``, with the sequence ``lengths`` and padded ``tokens``, both in
    slot order. The number of token ids in a row never exceeds the token budget.
    """
    tokenizer = tokenizer or Tokenizer.load()
    plan = plan.filter("batch_id IS NOT NULL")
    stride = plan.agg(F.max("n_tokens")).first()[0] or 1
    join_key = F.struct("doc_id", "text_hash", "token_start")
    starts = F.sequence(F.lit(0), F.size("ids").cast("long"), F.lit(stride))
    sequences_df = (
        _select_texts(docs)
        .distinct()
        .mapInArrow(tokenizer.encode, "doc_id long, text_hash long, ids array<int>")
        .withColumn("token_start", F.explode(starts))
        .select(
            *alias_columns(
                address=join_key, ids=F.slice("ids", F.col("token_start") + 1, stride)
            )
        )
    )
    padding = F.array_repeat(
        F.lit(tokenizer.padding_id), F.expr("padded_length - n_tokens")
    )
    padded_sequence = F.struct(
        "slot", "n_tokens", F.concat("ids", padding).alias("ids")
    )
    return (
        attach(plan, lookup_by_key(join_key, sequences_df, "address", {"ids": None}))
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(padded_sequence)).alias("sequences"))
        .select(
            "batch_id",
            *alias_columns(lengths="sequences.n_tokens", tokens="sequences.ids"),
        )
    )
