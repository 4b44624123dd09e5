from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starload.llm.attention import AttentionNetwork, Bags
from starload.llm.passages import Passages
from starload.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def spoilt(rng: Random, words: int) -> str:
    """Generate prose with one synthetic low-quality passage inserted at a random position."""
    insert_pos = rng.randrange(words)
    noise = " ".join(f"{word.upper()}$$" for word in prose(rng, 50).split())
    return " ".join([prose(rng, insert_pos), noise, prose(rng, words - insert_pos)])


def make_labelled_documents(rng: Random, count: int) -> list[tuple[int, str, int]]:
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    texts = [
        (prose if label else spoilt)(rng, rng.randint(100, 900)) for label in labels
    ]
    return list(zip(range(count), texts, labels))


@pytest.fixture(scope="module")
def training(spark):
    return table(
        spark,
        make_labelled_documents(Random(1), 300),
        "doc_id long, text string, quality int",
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(training, training, shard_bytes=300_000, rounds=2)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    base_network = AttentionNetwork.untrained(5, 3, 0)
    weights = rng.normal(size=len(base_network.flat()))
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 5, 3]), np.array([1, 0, 1]))

    def loss(flat_weights: np.ndarray) -> float:
        network = base_network.with_weights(flat_weights)
        scores, _ = network.judge(network.encode(bags.features), bags.sizes)
        return -np.log(np.where(bags.labels, scores, 1 - scores)).mean()

    steps = 1e-6 * np.eye(len(weights))
    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert base_network.with_weights(weights).gradient(bags).flat() == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_attention_locates_low_quality_passage_in_unseen_documents(spark, model):
    held_out_rows = [
        *make_labelled_documents(Random(2), 200),
        (200, spoilt(Random(3), 3000), 0),
    ]
    scored_df = score_quality(
        table(spark, held_out_rows, "doc_id long, text string, label int"), model
    )
    rows = scored_df.collect()
    assert sum((row.score >= 0.5) == row.label for row in rows) >= 0.98 * len(rows)
    for row in (row for row in rows if not row.label):
        top_passage = max(row.passages, key=lambda passage: passage.weight)
        assert "$$" in row.text[top_passage.start : top_passage.end]


def test_scores_match_per_document_reference(spark, model):
    rng = Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        " lead",
        spoilt(rng, 200),
        prose(rng, 200_000, "es"),
        "tie",
        "tie",
    ]
    docs = with_conflicting_columns(
        table(spark, [*enumerate(texts), (None, "no id"), (0, None)])
    )
    scored_df = score_quality(docs.withColumn("passages", F.lit(0)), model)
    assert sorted(scored_df.columns) == sorted(
        ["doc_id", "text", *CONFLICTING_COLUMNS, "passages"]
    )
    rows, network = scored_df.collect(), model.network
    assert len(rows) == len(texts) + 2
    for row in rows:
        passages = Passages.of(pa.array([row.text], pa.string()), model.passage_words)
        hidden = network.encode(passages.features(0, len(passages)))
        gated = np.tanh(hidden @ network.content) / (1 + np.exp(-hidden @ network.gate))
        weights = np.exp(gated @ network.focus) / np.exp(gated @ network.focus).sum()
        logit = weights @ hidden @ network.classifier + network.bias[0]
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-8)
        assert [passage.weight for passage in row.passages] == pytest.approx(weights)
        assert (row.passages[0].start, row.passages[-1].end) == (0, len(row.text or ""))
        assert all(prev.end == curr.start for prev, curr in pairwise(row.passages))


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(spark, training, model):
    extra_docs = table(
        spark, [(900, "both"), (901, "null"), (902, "other"), (None, "no id")]
    )
    docs = with_conflicting_columns(
        training.drop("quality").union(training.drop("quality")).union(extra_docs)
    )
    invalid_labels = [(900, 0), (900, 1), (901, None), (902, 7), (None, 1), (903, 0)]
    labels = (
        training.drop("text")
        .union(training.drop("text"))
        .union(table(spark, invalid_labels, LABELS_SCHEMA))
    )
    refitted_model = fit_quality_model(
        docs.repartition(5),
        with_conflicting_columns(labels),
        shard_bytes=300_000,
        rounds=2,
    )
    assert refitted_model.network.flat() == pytest.approx(model.network.flat())


def test_balanced_sampling_preserves_class_prior(spark):
    rows = [(doc_id, None, int(doc_id % 10 > 0)) for doc_id in range(2000)]
    null_text_df = table(spark, rows, "doc_id long, text string, quality int")
    model = fit_quality_model(null_text_df, null_text_df, sample_documents=40, rounds=2)
    assert score_quality(null_text_df, model).first().score == pytest.approx(
        0.9, abs=0.02
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1)], 0.75), ([(1, 0), (2, 0)], 1 / 6)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, training, labels, score
):
    model = fit_quality_model(training, table(spark, labels, LABELS_SCHEMA))
    ((actual,),) = score_quality(training, model).select("score").distinct().collect()
    assert actual == pytest.approx(score)


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [])
    assert score_quality(
        docs, fit_quality_model(docs, table(spark, [], LABELS_SCHEMA))
    ).isEmpty()
