"""A linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from dataclasses import dataclass

import numpy as np

from starload.llm.batches import expand_counts

_SWEEP_SPACING, _ROUNDING = 256, 1e-12


@dataclass(frozen=True)
class SparseFeatures:
    """Feature IDs in CSR layout: item ``i`` has the features ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class CrfModel:
    """Emission weights per label and feature, and transition weights per pair of labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: SparseFeatures) -> np.ndarray:
        """Compute each item's emission score per label. Every item needs at least one feature."""
        label_scores = [
            np.add.reduceat(row[features.ids], features.bounds[:-1])
            for row in self.weights
        ]
        return np.stack(label_scores, axis=1)

    def probabilities(
        self, scores: np.ndarray, lengths: np.ndarray, score_indices: np.ndarray
    ) -> np.ndarray:
        """Compute each item's marginal label probabilities, given its whole sequence.

        Sequences are concatenated, and ``score_indices`` maps each item to its row in ``scores``.
        """
        forward, backward = self._forward_backward(
            _emission_potentials(scores).take(score_indices, axis=0), lengths
        )
        return _normalize(forward * backward)

    def marginals(
        self, scores: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label marginals for each row of scores, and the expected transition counts."""
        emissions = _emission_potentials(scores)
        transition_potentials = np.exp(self.transitions)
        forward, backward = self._forward_backward(emissions, lengths)
        non_initial = np.flatnonzero(expand_counts(lengths)[1])
        prev_forward = forward[non_initial - 1]
        weighted_backward = emissions[non_initial] * backward[non_initial]
        prev_forward /= (prev_forward @ transition_potentials * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return (
            _normalize(forward * backward),
            prev_forward.T @ weighted_backward * transition_potentials,
        )

    def _forward_backward(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transition_potentials = np.exp(self.transitions)
        backward = _forward_messages(
            emissions[::-1].copy(), lengths[::-1], transition_potentials.T
        )[::-1]
        return (
            _forward_messages(emissions, lengths, transition_potentials) * emissions,
            backward,
        )


def _emission_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)


def _normalize(weights: np.ndarray) -> np.ndarray:
    weights /= weights @ np.ones((weights.shape[1], 1))
    return weights


def _forward_messages(
    emissions: np.ndarray, lengths: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each item from the preceding items in its sequence.

    To vectorize long sequences, sweeps start at regular offsets and advance together. Each sweep
    continues into the next segment and overwrites its messages until they agree within tolerance.
    """
    sequence_ids, offsets = expand_counts(lengths)
    has_next = offsets + 1 < lengths[sequence_ids]
    messages = np.ones_like(emissions)
    cursors = np.flatnonzero(offsets % _SWEEP_SPACING == 0)
    for step in range(1, lengths.max(initial=0)):
        if not len(cursors := cursors[has_next[cursors]]):
            break
        new_messages = _normalize(
            (messages.take(cursors, 0) * emissions.take(cursors, 0))
            @ transition_potentials
        )
        cursors += 1
        if step > _SWEEP_SPACING:
            unconverged = (
                np.abs(new_messages - messages[cursors]) > _ROUNDING * new_messages
            ).any(axis=1)
            cursors = cursors[unconverged]
            new_messages = new_messages[unconverged]
        messages[cursors] = new_messages
    return messages


class CrfTrainer:
    """Maximizes the conditional likelihood of labelled sequences with mini-batch AdaGrad."""

    def __init__(
        self,
        num_labels: int,
        features: int,
        rate: float = 0.2,
        transition_rate: float = 0.5,
    ):
        weights = np.zeros((num_labels, features), np.float32)
        self.model = CrfModel(weights, np.zeros((num_labels, num_labels)))
        self._rate = rate
        self._transition_rate = transition_rate
        self._squares = np.ones_like(self.model.weights)
        self._transition_squares = np.ones_like(self.model.transitions)

    def step(
        self, features: SparseFeatures, labels: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one AdaGrad update. The gradient is the observed minus the expected counts."""
        model = self.model
        probabilities, expected_transitions = model.marginals(
            model.scores(features), lengths
        )
        active_ids, inverse_indices = np.unique(features.ids, return_inverse=True)
        for label, (weights, squared_grads) in enumerate(
            zip(model.weights, self._squares)
        ):
            residuals = (labels == label) - probabilities[:, label]
            gradient = np.bincount(
                inverse_indices, np.repeat(residuals, np.diff(features.bounds))
            )
            squared_grads[active_ids] += gradient**2
            weights[active_ids] += (
                self._rate * gradient / np.sqrt(squared_grads[active_ids])
            )

        non_initial = np.flatnonzero(expand_counts(lengths)[1])
        gradient = -expected_transitions
        np.add.at(gradient, (labels[non_initial - 1], labels[non_initial]), 1)
        self._transition_squares += gradient**2
        model.transitions[:] += (
            self._transition_rate * gradient / np.sqrt(self._transition_squares)
        )
