"""Vector space partitioning learned from a sample (Dong et al., "Learning Space Partitions")."""

from dataclasses import dataclass

import numpy as np

from starload.llm.batches import expand_counts

_GRAPH_DEGREE, _ROWS_AT_ONCE = 10, 256
_SMOOTHING_STEPS, _REFINING_STEPS = 30, 8
_HIDDEN_UNITS = 128
_BATCH = 256
_STEPS = 600
_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer that scores each partition for an L2-normalized vector."""

    centre: np.ndarray
    spread: float
    layers: list[np.ndarray]

    @property
    def partitions(self) -> int:
        return len(self.layers[-1])

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return _forward(
            self.layers, (_normalize_vectors(vectors) - self.centre) / self.spread
        )[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's partition ids in descending order of probability."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Router:
    """Split the sample's k-NN graph into ``2 ** depth`` partitions and train a router on them.

    Training uses soft labels: the distribution of partitions over a vector and its neighbours.
    """
    neighbours = build_neighbour_graph(sample)
    partition_ids = partition_graph(neighbours, depth, rng)
    labels = np.column_stack([partition_ids, partition_ids[neighbours]])
    inputs = _normalize_vectors(sample)
    mean = inputs.mean(axis=0)
    std = max(float((inputs - mean).std()), 1e-6)
    inputs = (inputs - mean) / std

    layers = []
    for fan_in, fan_out in (
        (inputs.shape[1], _HIDDEN_UNITS),
        (_HIDDEN_UNITS, 1 << depth),
    ):
        weights = rng.normal(0, 0.3 / fan_in**0.5, (fan_in, fan_out)).astype(np.float32)
        layers += [weights, np.zeros(fan_out, np.float32)]
    moments = [np.zeros((2, *layer.shape), np.float32) for layer in layers]
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(inputs), size=_BATCH)
        gradients = _compute_gradients(layers, inputs[batch_idx], labels[batch_idx])
        # Adam update, with the learning rate decaying linearly to zero.
        learning_rate = (
            _RATE * (1 - step / _STEPS) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for layer, (first_moment, second_moment), gradient in zip(
            layers, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Router(mean, std, layers)


def build_neighbour_graph(sample: np.ndarray) -> np.ndarray:
    """Return the indices of each row's nearest neighbours by inner product, excluding itself."""
    degree = min(_GRAPH_DEGREE, len(sample) - 1)
    queries = _normalize_vectors(sample)
    targets = (sample / np.abs(sample).max()).astype(np.float32)
    blocks = []
    for start in range(0, len(sample), _ROWS_AT_ONCE):
        distances = -queries[start : start + _ROWS_AT_ONCE] @ targets.T
        np.fill_diagonal(distances[:, start:], np.inf)
        blocks.append(np.argpartition(distances, degree, axis=1)[:, :degree].copy())
    return np.vstack(blocks)


def partition_graph(
    neighbours: np.ndarray, depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Split the graph into balanced partitions with few cut edges, using recursive bisection.

    Smoothing random values along the edges reveals a sparse cut in each partition. The partition
    is split at the median, then refined by moving nodes towards their neighbours' majority side.
    """
    num_nodes = len(neighbours)
    sources = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    src = np.append(sources, neighbours)
    dst = np.append(neighbours, sources)
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(depth):
        is_internal = partition_ids[src] == partition_ids[dst]
        src = src[is_internal]
        dst = dst[is_internal]
        sizes = np.bincount(partition_ids)
        degrees = np.maximum(np.bincount(src, minlength=num_nodes), 1)
        values = rng.normal(size=num_nodes)
        for _ in range(_SMOOTHING_STEPS):
            values = 0.2 * values + np.bincount(src, values[dst], num_nodes) / degrees
            values -= (np.bincount(partition_ids, values) / np.maximum(sizes, 1))[
                partition_ids
            ]
        is_upper = _upper_half_mask(values, partition_ids, sizes)
        affinity = is_upper - 0.5
        for _ in range(_REFINING_STEPS):
            affinity = (
                0.5 * affinity
                + np.bincount(src, is_upper[dst] - 0.5, num_nodes) / degrees
            )
            is_upper = _upper_half_mask(affinity, partition_ids, sizes)
        partition_ids = 2 * partition_ids + is_upper
    return partition_ids


def _upper_half_mask(
    values: np.ndarray, partition_ids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    sorted_partition_ids, ranks = expand_counts(sizes)
    is_upper = np.empty(len(values), bool)
    is_upper[np.lexsort((values, partition_ids))] = (
        2 * ranks >= sizes[sorted_partition_ids]
    )
    return is_upper


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    layers: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the mean cross-entropy loss with respect to each layer."""
    hidden, logits = _forward(layers, inputs)
    grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    grad_logits /= grad_logits.sum(axis=1, keepdims=True)
    np.subtract.at(
        grad_logits,
        (np.arange(len(labels))[:, None], labels),
        np.float32(1 / labels.shape[1]),
    )
    grad_logits /= len(inputs)
    grad_hidden = grad_logits @ layers[2].T * (hidden > 0)
    return [
        inputs.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
