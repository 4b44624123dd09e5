"""Document quality classifier, trained on document-level labels, with per-passage attribution."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.text import lookup_label
from starload.llm.attention import AttentionNetwork, Bags
from starload.llm.batches import expand_counts, chunk_by_text_size
from starload.llm.corpus import broadcast_if_small, text_or_empty
from starload.llm.passages import NUM_FEATURES, Passages
from starload.operators.relational import alias_columns, top_per_key
from starload.scratch import materialize, temp_folder

_RESULT_SCHEMA = "score double, passages array<struct<start:int,end:int,weight:double>>"

_HIDDEN = 24
_BATCH_BAGS = 64
_STEPS_PER_ROUND = 120
_RATE, _PENALTY = 0.02, 2e-4
_PASSAGE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class QualityModel:
    """A trained network and the maximum passage length, in words, used to train it."""

    network: AttentionNetwork
    passage_words: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    sample_documents: int = 10_000,
    passage_words: int = 64,
    rounds: int = 4,
    shard_bytes: int = 4 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train on the full text of about ``sample_documents`` documents, and at most twice that many.

    ``labels`` has ``doc_id`` and a ``label_col`` of 0 or 1. Passages are unlabelled: the network
    learns which of a document's passages explain its label (multiple-instance learning). The
    sample is class-balanced, and the bias is then corrected to the prior odds of all labelled
    documents.

    The sample stays on the executors, in shards of about ``shard_bytes``. In each of the ``rounds``
    every shard trains a copy of the network on its own documents, and the weights are averaged.
    The model depends on the rows and the seed, but not on row order or partitioning.

    Ids that are null, have no matching document or have conflicting labels are ignored, as are
    labels other than 0 and 1, including null. Duplicate ids count once, and null text is treated
    as empty. With fewer than two classes, training is skipped and every text gets the same score:
    the smoothed fraction of label 1.
    """
    if min(sample_documents // 2, passage_words, shard_bytes) < 1:
        raise ValueError(
            "a sample needs two documents, a passage a word and a shard a byte"
        )
    model = QualityModel(
        AttentionNetwork.untrained(NUM_FEATURES, _HIDDEN, seed), passage_words
    )
    with temp_folder(docs.sparkSession) as folder:
        valid_labels = materialize(
            _select_valid_labels(docs, labels, label_col, seed), folder
        )
        label_stats = (
            valid_labels.groupBy("label").agg(F.count("*"), F.min("lot")).collect()
        )
        counts = {0: 0, 1: 0} | {label: count for label, count, _ in label_stats}
        odds = (counts[1] + 0.5) / (counts[0] + 0.5)
        if len(label_stats) == 2:
            sample = materialize(
                _sample_by_label(docs, valid_labels, label_stats, sample_documents),
                folder,
            )
            aggregates = F.sum(F.octet_length("text") + 1), F.avg("label")
            ((sample_bytes, positive_rate),) = sample.agg(*aggregates).collect()
            odds /= positive_rate / (1 - positive_rate)
            shard = F.pmod(
                F.xxhash64("doc_id"), F.lit(math.ceil(sample_bytes / shard_bytes))
            )
            for round_index in range(rounds):
                learning_rate = _RATE * (1 - round_index / rounds)
                model = _train_round(
                    model,
                    sample.withColumn("shard", shard),
                    learning_rate,
                    [seed, round_index],
                )
    return replace(
        model, network=model.network._replace(bias=model.network.bias + math.log(odds))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``passages`` columns, computed only from each row's ``text``.

    Every passage is encoded, so long texts are not truncated. The encodings are pooled with gated
    attention, and the score is the probability of label 1 predicted from their weighted mean.
    ``passages`` lists each passage's ``start`` and ``end`` in code points and its attention
    ``weight``, which shows its influence on the score; a text's weights sum to 1.

    Null, empty or blank text is scored as a single passage with no words. There is no shuffle and
    each input row yields one output row, so identical texts get identical scores and null or
    duplicate ids have no effect. Empty input returns no rows. Existing ``score`` and ``passages``
    columns are replaced.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    input_df = docs.drop(*result_schema.names).withColumn(
        "text", F.col("text").cast("string")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            columns = [*chunk.columns, *_score_texts(chunk["text"], model)]
            yield pa.record_batch(columns, [*chunk.column_names, *result_schema.names])

    return input_df.mapInArrow(
        score_batches, StructType([*input_df.schema, *result_schema])
    )


def _select_valid_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, seed: int
) -> DataFrame:
    """Return ids with a document and a consistent label, plus a sampling key ``lot`` in [0, 1)."""
    numeric_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("double").alias("label")
    )
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) / 2**52
    return (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select(
            "doc_id", *alias_columns(label=F.col("label").cast("int"), lot=sample_key)
        )
    )


def _sample_by_label(
    docs: DataFrame, valid_labels: DataFrame, label_stats: list[Row], sample_size: int
) -> DataFrame:
    """Return a stratified sample: the ids with the smallest ``lot`` per label, one text per id."""
    min_sample_key = lookup_label(
        "label", {label: min_key for label, _, min_key in label_stats}
    )
    label_count = lookup_label(
        "label", {label: count for label, count, _ in label_stats}
    )
    # Estimate each id's rank within its label. The estimate is exact for the first id, which
    # guarantees that both labels appear in the sample.
    approx_rank = (F.col("lot") - min_sample_key) * label_count
    sampled = (
        valid_labels.filter(approx_rank < sample_size / 2)
        .orderBy(approx_rank, "doc_id")
        .limit(2 * sample_size)
        .drop("lot")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    joined = texts.join(broadcast_if_small(sampled, 2 * sample_size), "doc_id")
    return top_per_key(joined, ["doc_id"], [F.xxhash64("text")], 1, "place").drop(
        "place"
    )


def _train_round(
    model: QualityModel, sample: DataFrame, learning_rate: float, seeds: list[int]
) -> QualityModel:
    """Train a copy of the model on each shard and average the copies, weighted by document count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        rng = np.random.default_rng([*seeds, shard["shard"][0].as_py()])
        batches = _iter_training_batches(
            shard.sort_by("doc_id"), model.passage_words, rng
        )
        weights = model.network.trained(batches, learning_rate, _PENALTY).flat()
        return pa.table(
            {"shard": shard["shard"][:1], "bags": [len(shard)], "weights": [weights]}
        )

    shards = sample.groupBy("shard")
    trained = shards.applyInArrow(
        train_shard, "shard long, bags long, weights array<double>"
    )
    _, doc_counts, weights = zip(*sorted(trained.collect()))
    return replace(
        model, network=model.network.with_weights(np.average(weights, 0, doc_counts))
    )


def _iter_training_batches(
    shard: pa.Table, passage_words: int, rng: np.random.Generator
) -> Iterator[Bags]:
    """Yield random mini-batches of whole documents."""
    passages = Passages.of(shard["text"].combine_chunks(), passage_words)
    features = np.vstack(
        [block.astype(np.float32) for block in _iter_feature_blocks(passages)]
    )
    bag_sizes = passages.per_text
    labels = shard["label"].to_numpy()
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    for _ in range(_STEPS_PER_ROUND):
        doc_idx = rng.choice(
            len(bag_sizes), min(_BATCH_BAGS, len(bag_sizes)), replace=False
        )
        bag_idx, offsets = expand_counts(bag_sizes[doc_idx])
        yield Bags(
            features[bag_starts[doc_idx][bag_idx] + offsets],
            bag_sizes[doc_idx],
            labels[doc_idx],
        )


def _iter_feature_blocks(passages: Passages) -> Iterator[np.ndarray]:
    for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
        yield passages.features(start, start + _PASSAGE_BATCH_SIZE)


def _score_texts(texts: pa.Array, model: QualityModel) -> list[pa.Array]:
    passages = Passages.of(texts, model.passage_words)
    encoded = np.vstack(
        [model.network.encode(block) for block in _iter_feature_blocks(passages)]
    )
    scores, attention = model.network.judge(encoded, passages.per_text)
    passage_structs = pa.StructArray.from_arrays(
        [*passages.spans(), attention], ["start", "end", "weight"]
    )
    offsets = np.append(0, np.cumsum(passages.per_text)).astype(np.int32)
    return [
        pa.array(scores.round(9)),
        pa.ListArray.from_arrays(offsets, passage_structs),
    ]
