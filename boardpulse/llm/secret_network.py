"""A character-level CNN, implemented in NumPy, that separates secrets from false positives.

Character embeddings pass through a convolution and a ReLU. Max pooling over the whole window detects features
such as a key prefix or the preceding name, and mean pooling over the candidate measures its randomness.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from boardpulse.llm.secret_rules import CONTEXT_AFTER, CONTEXT_BEFORE, Candidate

_VALUE_CHARS = 40
_WINDOW_SIZE = CONTEXT_BEFORE + _VALUE_CHARS + CONTEXT_AFTER
# Context characters are encoded as ASCII codes. Characters of the candidate value have this offset added.
_IN_VALUE_FLAG = 128
_DIMENSIONS, _WIDTH, _FILTERS = 12, 5, 32
_EPOCHS, _BATCH, _LEARNING_RATE = 5, 64, 0.01
_WINDOWS_PER_BATCH = 512
_HOLDOUT_INTERVAL = 4


def encode_windows(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-size encoded windows that fully cover each candidate, and each window's candidate index."""
    in_value_table = bytes((code + _IN_VALUE_FLAG) % 256 for code in range(256))
    windows, candidate_indices = [], []
    for index, candidate in enumerate(candidates):
        before, value, after = (part.encode("ascii", "replace") for part in candidate)
        before = before[-CONTEXT_BEFORE:].rjust(CONTEXT_BEFORE, b"\0")
        for start in range(0, max(len(value), 1), _VALUE_CHARS):
            start = max(min(start, len(value) - _VALUE_CHARS), 0)
            encoded_value = value[start : start + _VALUE_CHARS].translate(
                in_value_table
            )
            windows.append(
                (before + encoded_value + after[:CONTEXT_AFTER]).ljust(
                    _WINDOW_SIZE, b"\0"
                )
            )
            candidate_indices.append(index)
    return np.frombuffer(b"".join(windows), np.uint8).reshape(
        -1, _WINDOW_SIZE
    ), np.array(candidate_indices, np.int64)


class Network:
    """CNN weights with forward and backward passes over a batch of windows."""

    def __init__(self, rng: np.random.Generator):
        embedding = rng.normal(0, 0.3, (2 * _IN_VALUE_FLAG, _DIMENSIONS))
        # Initialise the first dimensions to the character class, so rare characters behave like others in their class.
        for dimension, char_class in enumerate(
            (string.ascii_lowercase, string.ascii_uppercase, string.digits)
        ):
            embedding[:, dimension] = [
                chr(code % _IN_VALUE_FLAG) in char_class
                for code in range(2 * _IN_VALUE_FLAG)
            ]
        embedding[:, 3] = np.arange(2 * _IN_VALUE_FLAG) >= _IN_VALUE_FLAG
        weights = {
            "embedding": embedding,
            "filters": rng.normal(
                0, (2 / (_WIDTH * _DIMENSIONS)) ** 0.5, (_WIDTH * _DIMENSIONS, _FILTERS)
            ),
            "filter_bias": np.zeros(_FILTERS),
            "output": rng.normal(0, 0.1, 2 * _FILTERS),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, windows: np.ndarray) -> np.ndarray:
        batches = (
            windows[start : start + _WINDOWS_PER_BATCH]
            for start in range(0, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [np.zeros(0), *(self._forward(batch)[-1] for batch in batches)]
        )

    def fit(
        self, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise the log loss with Adam, decaying the learning rate linearly to 0."""
        batches = [
            indices
            for _ in range(_EPOCHS)
            for indices in np.array_split(
                rng.permutation(len(labels)), max(len(labels) // _BATCH, 1)
            )
        ]
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, indices in enumerate(batches, start=1):
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / len(batches))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                windows[indices], labels[indices]
            ).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight."""
        patches, activations, pool_weights, pooled, logits = self._forward(windows)
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(pooled.dtype)
        grad_pooled = grad_logits[:, None, None] * self.weights["output"]
        grad_conv = pool_weights[:, :, None] * grad_pooled[:, :, _FILTERS:]
        max_indices = activations.argmax(axis=1, keepdims=True)
        np.put_along_axis(
            grad_conv,
            max_indices,
            np.take_along_axis(grad_conv, max_indices, 1)
            + grad_pooled[:, :, :_FILTERS],
            1,
        )
        grad_conv = (grad_conv * (activations > 0)).reshape(-1, _FILTERS)
        grad_patches = (grad_conv @ self.weights["filters"].T).reshape(
            len(windows), -1, _WIDTH, _DIMENSIONS
        )
        grad_embedded = np.zeros((*windows.shape, _DIMENSIONS), pooled.dtype)
        for shift in range(_WIDTH):
            grad_embedded[:, shift : shift + grad_patches.shape[1]] += grad_patches[
                :, :, shift
            ]
        grads_by_dim = grad_embedded.reshape(-1, _DIMENSIONS).T
        return {
            "embedding": np.stack(
                [
                    np.bincount(windows.ravel(), grad, 2 * _IN_VALUE_FLAG)
                    for grad in grads_by_dim
                ],
                axis=1,
            ),
            "filters": patches.T @ grad_conv,
            "filter_bias": grad_conv.sum(axis=0),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.weights["embedding"][windows].reshape(len(windows), -1)
        patches = sliding_window_view(embedded, _WIDTH * _DIMENSIONS, axis=1)[
            :, ::_DIMENSIONS
        ]
        patches = patches.reshape(-1, _WIDTH * _DIMENSIONS)
        conv_output = patches @ self.weights["filters"] + self.weights["filter_bias"]
        activations = np.maximum(conv_output, 0).reshape(len(windows), -1, _FILTERS)
        value_mask = (
            windows[:, _WIDTH // 2 : -(_WIDTH // 2)] >= _IN_VALUE_FLAG
        ).astype(conv_output.dtype)
        pool_weights = value_mask / np.maximum(value_mask.sum(axis=1, keepdims=True), 1)
        pooled = np.concatenate(
            [activations.max(axis=1), (pool_weights[:, None] @ activations)[:, 0]],
            axis=1,
        )
        return (
            patches,
            activations,
            pool_weights,
            pooled,
            pooled @ self.weights["output"] + self.weights["output_bias"],
        )


@dataclass(frozen=True)
class SecretClassifier:
    """A trained network with its calibration and decision thresholds for bare and assigned candidates."""

    network: Network
    slope: float
    intercept: float
    thresholds: tuple[float, float]

    @classmethod
    def train(
        cls, candidates: Sequence[Candidate], labels: np.ndarray, min_recall: float
    ) -> "SecretClassifier":
        """Fit the network on 75% of the findings, then fit calibration and thresholds on the holdout set.

        Each threshold is 0.5, lowered if needed to reach ``min_recall`` on held-out secrets of that candidate type.
        """
        if min(labels.sum(), (~labels).sum()) < _HOLDOUT_INTERVAL:
            raise ValueError(
                f"training needs at least {_HOLDOUT_INTERVAL} secrets and as many harmless findings"
            )
        rng = np.random.default_rng(0)
        holdout_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            holdout_mask[
                rng.permutation(np.flatnonzero(class_mask))[::_HOLDOUT_INTERVAL]
            ] = True
        windows, candidate_indices = encode_windows(candidates)
        network = Network(rng)
        train_mask = ~holdout_mask[candidate_indices]
        network.fit(windows[train_mask], labels[candidate_indices[train_mask]], rng)

        holdout, labels = [
            candidates[row] for row in np.flatnonzero(holdout_mask)
        ], labels[holdout_mask]
        logits = _candidate_logits(network, holdout)
        slope, intercept = _fit_platt_scaling(logits, labels)
        probs = sigmoid(slope * logits + intercept)
        is_assigned = np.array([candidate.assigned for candidate in holdout])

        def select_threshold(type_mask: np.ndarray) -> float:
            secret_probs = (
                probs[labels & type_mask]
                if (labels & type_mask).any()
                else probs[labels]
            )
            return min(
                0.5, float(np.quantile(secret_probs, 1 - min_recall, method="lower"))
            )

        return cls(
            network,
            slope,
            intercept,
            (select_threshold(~is_assigned), select_threshold(is_assigned)),
        )

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return sigmoid(
            self.slope * _candidate_logits(self.network, candidates) + self.intercept
        )

    def flags(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return a boolean mask of the candidates classified as secrets."""
        return self.probabilities(candidates) >= np.array(
            [self.thresholds[candidate.assigned] for candidate in candidates]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _candidate_logits(network: Network, candidates: Sequence[Candidate]) -> np.ndarray:
    """Return the maximum logit across each candidate's windows."""
    windows, candidate_indices = encode_windows(candidates)
    logits = np.full(len(candidates), -np.inf)
    np.maximum.at(logits, candidate_indices, network.logits(windows))
    return logits


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the logits by Newton's method, using the smoothed labels of Platt (1999)."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    features = np.stack([logits, np.ones_like(logits)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(features @ coefficients)
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, features.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])
