"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one hidden layer. The output is a class-factored softmax: a
softmax over token classes times a softmax within the class (Goodman, 2001). It is exactly
normalised, and the cost per prediction scales with about the square root of the vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gaugeline.llm.arrays import counts_to_offsets, concat_ranges, run_offsets

_LEARNING_RATE = 0.11
_MOMENTUM = 0.9
_SMOOTHING = 0.99
_MIN_STEPS, _MIN_BATCH, _MAX_BATCH = 128, 32, 4096
_SCORING_BATCH_SIZE = 1000


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. The context is ``reach`` tokens on each side of the masked token."""

    classes: int = 64
    class_tokens: int = 128
    reach: int = 2
    embedding: int = 16
    hidden: int = 32

    def __post_init__(self) -> None:
        if not 2 <= self.tokens < 2**16:
            raise ValueError("the vocabulary and the edge mark must fit in 16 bits")

    @property
    def tokens(self) -> int:
        """The vocabulary size, which is also the id of the padding token at text boundaries."""
        return self.classes * self.class_tokens

    def layers(self) -> list[tuple[int, ...]]:
        """Return the shapes of the embedding table, then of each layer's weights and biases."""
        return [
            (self.tokens + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden,),
            (self.classes, self.hidden),
            (self.classes, 1),
            (self.classes, self.class_tokens, self.hidden),
            (self.classes, self.class_tokens, 1),
        ]

    def windows(self, tokens: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
        """Build one row per token: the target token, then its context within the same text."""
        positions = concat_ranges(
            counts_to_offsets(text_lengths + self.reach)[:-1] + self.reach, text_lengths
        )
        padded = np.full(
            len(tokens) + (len(text_lengths) + 1) * self.reach, self.tokens, np.uint16
        )
        padded[positions] = tokens
        offsets = [0, *range(-self.reach, 0), *range(1, self.reach + 1)]
        return np.column_stack([padded[positions + offset] for offset in offsets])


class WindowNetwork:
    """A network whose layers are views of a flat ``weights`` vector, for transfer and averaging."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None) -> None:
        offsets = counts_to_offsets([math.prod(layer) for layer in shape.layers()])
        self.shape = shape
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        (
            self.embeddings,
            self.hidden_weights,
            self.hidden_bias,
            self.class_weights,
            self.class_bias,
            self.token_weights,
            self.token_bias,
        ) = map(np.reshape, np.split(self.weights, offsets[1:-1]), shape.layers())

    @classmethod
    def untrained(
        cls, shape: NetworkShape, token_counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network that predicts the unigram distribution of ``token_counts``."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        fan_in = len(network.hidden_weights)
        network.hidden_weights[:] = rng.normal(
            0, fan_in**-0.5, network.hidden_weights.shape
        )
        smoothed = (token_counts + 0.01).reshape(network.token_bias.shape)
        network.class_bias[:] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        network.token_bias[:] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each masked token given its context."""
        order = np.argsort(windows[:, 0], kind="stable")
        log_probs = np.empty(len(windows))
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            rows = order[start : start + _SCORING_BATCH_SIZE]
            _, _, class_logits, token_logits = self._forward(windows[rows])
            class_targets, token_targets = np.divmod(
                windows[rows, 0], self.shape.class_tokens
            )
            log_probs[rows] = _log_softmax_at_target(
                class_logits, class_targets
            ) + _log_softmax_at_target(token_logits, token_targets)
        return log_probs

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the layout of ``weights``."""
        windows = windows[np.argsort(windows[:, 0], kind="stable")]
        inputs, hidden, class_logits, token_logits = self._forward(windows)
        class_targets, token_targets = np.divmod(windows[:, 0], self.shape.class_tokens)
        class_errors = _cross_entropy_gradient(class_logits, class_targets)
        token_errors = _cross_entropy_gradient(token_logits, token_targets)

        grad = WindowNetwork(self.shape)
        grad.class_weights[:] = class_errors @ hidden
        grad.class_bias[:] = class_errors.sum(axis=1, keepdims=True)
        hidden_errors = class_errors.T @ self.class_weights
        for token_class, rows in self._classes(windows):
            errors = token_errors[:, rows]
            grad.token_weights[token_class] = errors @ hidden[rows]
            grad.token_bias[token_class] = errors.sum(axis=1, keepdims=True)
            hidden_errors[rows] += errors.T @ self.token_weights[token_class]
        hidden_errors *= 1 - hidden * hidden
        grad.hidden_weights[:] = inputs.T @ hidden_errors
        grad.hidden_bias[:] = hidden_errors.sum(axis=0)
        embedding_dim = self.shape.embedding
        flat_indices = windows[:, 1:, None].astype(np.intp) * embedding_dim + np.arange(
            embedding_dim
        )
        input_errors = hidden_errors @ self.hidden_weights.T
        np.add.at(grad.embeddings.ravel(), flat_indices.ravel(), input_errors.ravel())
        return grad.weights / np.float32(len(windows))

    def train(self, windows: np.ndarray, rng: np.random.Generator) -> None:
        """Run one epoch of Adam over the shuffled windows, with linear learning rate decay."""
        batch_size = min(max(len(windows) // _MIN_STEPS, _MIN_BATCH), _MAX_BATCH)
        batches = np.array_split(
            rng.permutation(len(windows)), math.ceil(len(windows) / batch_size)
        )
        learning_rate = _LEARNING_RATE * (batch_size / _MAX_BATCH) ** 0.25
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        for step, rows in enumerate(batches, 1):
            grad = self.gradient(windows[rows])
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SMOOTHING) * (grad * grad - second_moment)
            bias_correction = math.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
            decay = 1 - (step - 1) / len(batches)
            # The epsilon term stops a token seen once from being updated as much as a frequent one.
            self.weights -= (
                learning_rate
                * bias_correction
                * decay
                * first_moment
                / (np.sqrt(second_moment) + 0.1 / batch_size)
            )

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden activations, class logits and token logits.

        ``windows`` must be sorted by target token. The logits have one column per window.
        """
        inputs = self.embeddings.take(windows[:, 1:], axis=0).reshape(len(windows), -1)
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_bias)
        class_logits = self.class_weights @ hidden.T + self.class_bias
        token_logits = np.empty((self.shape.class_tokens, len(windows)), hidden.dtype)
        for token_class, rows in self._classes(windows):
            logits = self.token_weights[token_class] @ hidden[rows].T
            np.add(logits, self.token_bias[token_class], out=token_logits[:, rows])
        return inputs, hidden, class_logits, token_logits

    def _classes(self, windows: np.ndarray) -> Iterator[tuple[int, slice]]:
        class_ids = windows[:, 0] // self.shape.class_tokens
        offsets = run_offsets(class_ids).tolist()
        return zip(class_ids[offsets[:-1]].tolist(), map(slice, offsets, offsets[1:]))


def _log_softmax_at_target(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-softmax of each column at its target row. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _cross_entropy_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the softmax of each column minus its one-hot target. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    logits[targets, np.arange(len(targets))] -= 1
    return logits
