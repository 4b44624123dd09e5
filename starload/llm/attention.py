"""Gated attention network for multiple instance learning, trained on bag-level labels.

Follows Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning".
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Adam decay rates (beta1, beta2) for the first and second moments of the gradients.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Bags(NamedTuple):
    """A batch of labelled, non-empty bags, with instance features stored contiguously by bag."""

    features: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray


class AttentionNetwork(NamedTuple):
    """An instance encoder, a gated attention head, and a linear classifier of the pooled bag."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, hidden_dim: int, seed: int
    ) -> "AttentionNetwork":
        """Initialize a network with uniform attention that predicts 0.5 for every bag."""
        sample_normal = np.random.default_rng(seed).normal
        content, gate = sample_normal(0, hidden_dim**-0.5, (2, hidden_dim, hidden_dim))
        encoder_bias, focus, classifier = np.zeros((3, hidden_dim))
        encoder = sample_normal(0, 0.1, (num_features, hidden_dim))
        return cls(encoder, encoder_bias, content, gate, focus, classifier, np.zeros(1))

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([weights.ravel() for weights in self])

    def with_weights(self, flat_weights: np.ndarray) -> "AttentionNetwork":
        """Return a network of the same shape whose weights are views of ``flat_weights``."""
        chunks = np.split(
            flat_weights, np.cumsum([weights.size for weights in self])[:-1]
        )
        return self._make(
            chunk.reshape(weights.shape) for chunk, weights in zip(chunks, self)
        )

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.encoder + self.encoder_bias)

    def judge(
        self, encoded: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each instance's attention weight."""
        _, _, attention, pooled = self._pool(encoded, sizes)
        return _sigmoid(pooled @ self.classifier + self.bias), attention

    def gradient(self, bags: Bags) -> "AttentionNetwork":
        """Compute the gradient of the bags' mean log loss with respect to every weight."""
        encoded = self.encode(bags.features)
        sizes = bags.sizes
        content, gate, attention, pooled = self._pool(encoded, sizes)
        errors = (_sigmoid(pooled @ self.classifier + self.bias) - bags.labels) / len(
            sizes
        )

        weighted_errors = attention * np.repeat(errors, sizes)
        grad_logits = weighted_errors * (
            (encoded - np.repeat(pooled, sizes, axis=0)) @ self.classifier
        )
        grad_product = np.outer(grad_logits, self.focus)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_preactivation = (
            grad_encoded + np.outer(weighted_errors, self.classifier)
        ) * (1 - encoded**2)
        return self._replace(
            encoder=bags.features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            focus=(content * gate).T @ grad_logits,
            classifier=pooled.T @ errors,
            bias=errors.sum(keepdims=True),
        )

    def trained(
        self, batches: Iterable[Bags], learning_rate: float, l2_penalty: float
    ) -> "AttentionNetwork":
        """Return a copy trained with one Adam step per batch and an L2 penalty on the encoder."""
        params = self.flat()
        network = self.with_weights(params)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step, bags in enumerate(batches, start=1):
            grads = network.gradient(bags)
            flat_grad = grads._replace(
                encoder=grads.encoder + l2_penalty * network.encoder
            ).flat()
            first_moment += (1 - _MEAN_DECAY) * (flat_grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (flat_grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
            params -= (
                learning_rate * first_moment / (1 - _MEAN_DECAY**step) / denominator
            )
        return network

    def _pool(self, encoded: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return content and gate activations, per-bag softmax weights, and pooled embeddings."""
        starts = np.cumsum(sizes) - sizes
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.focus
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        return (
            content,
            gate,
            attention,
            np.add.reduceat(attention[:, None] * encoded, starts),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
