"""A bidirectional GRU for per-byte classification (Cho et al., 2014).

Gates and candidates use the softsign ``x / (1 + |x|)``, at a quarter of the cost of ``tanh``. Both
directions are computed together, using arrays with axes ``(gate, direction, window, unit)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# This byte never occurs in UTF-8. It pads short windows and its input weights stay zero, so
# the backward direction reaches the end of the text in its initial state.
PADDING = 0xFF

_VOCAB_SIZE = 256
_NUM_GATES = 3


@dataclass
class ByteGRU:
    """Weights for the update gate, reset gate, candidate state and softmax output layer."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, num_classes: int, units: int, rng: np.random.Generator) -> ByteGRU:
        """Initialise random weights, biasing the update gates towards keeping the hidden state."""
        inputs = rng.normal(0, 0.3, (_NUM_GATES, 2, _VOCAB_SIZE, units))
        inputs[0] -= np.linspace(0, 4, units)
        inputs[:, :, PADDING] = 0
        recurrent = rng.normal(0, units**-0.5, (_NUM_GATES, 2, units, units))
        outputs = rng.normal(0, units**-0.5, (2, num_classes, units))
        return cls(
            *map(np.float32, (inputs, recurrent, outputs, np.zeros((num_classes, 1))))
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return ``(class, position, window)`` probabilities for ``(position, window)`` bytes.

        Probabilities are zero at padded positions.
        """
        return self._softmax(self._states(windows, self._steps(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean cross-entropy loss through time, given one label per window."""
        steps = list(self._steps(windows))
        states = self._states(windows, steps)
        valid_mask = windows != PADDING
        d_logits = self._softmax(states, windows)
        d_logits[labels, :, np.arange(len(labels))] -= valid_mask.T
        d_logits = d_logits.reshape(len(d_logits), -1) / max(int(valid_mask.sum()), 1)
        d_output_states = (d_logits.T @ self.outputs).reshape(2, *windows.shape, -1)
        d_output_states[1] = d_output_states[1, ::-1].copy()

        d_inputs = np.empty(
            (len(steps), _NUM_GATES, *d_output_states[:, 0].shape), d_logits.dtype
        )
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t in reversed(range(len(steps))):
            _, prev_state, gates, candidate_recurrent_proj, candidate = steps[t]
            d_state = d_state + d_output_states[:, t]
            d_preactivations = d_inputs[t]
            d_preactivations[2] = d_state * gates[0] * (1 - abs(candidate)) ** 2
            d_preactivations[1] = d_preactivations[2] * candidate_recurrent_proj
            d_preactivations[0] = d_state * (candidate - prev_state)
            d_preactivations[:2] *= 2 * np.minimum(gates, 1 - gates) ** 2
            d_recurrent_proj = d_preactivations.copy()
            d_recurrent_proj[2] *= gates[1]
            d_recurrent += prev_state.mT @ d_recurrent_proj
            d_state = d_state * (1 - gates[0]) + (
                d_recurrent_proj @ self.recurrent.mT
            ).sum(axis=0)
        d_bias = d_logits.sum(axis=1, keepdims=True)
        return [
            self._by_symbol(d_inputs, windows),
            d_recurrent,
            d_logits @ states,
            d_bias,
        ]

    def _steps(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's hidden state and the intermediates needed for backpropagation."""
        units = self.inputs.shape[-1]
        embedding_table = self.inputs.reshape(_NUM_GATES, -1, units)
        state = np.zeros((2, windows.shape[1], units), embedding_table.dtype)
        for indices in _bidirectional_indices(windows):
            preactivations = embedding_table.take(indices, axis=1)
            recurrent_proj = state @ self.recurrent
            preactivations[:2] += recurrent_proj[:2]
            gates = _softsign(preactivations[:2])
            gates *= 0.5
            gates += 0.5
            preactivations[2] += gates[1] * recurrent_proj[2]
            candidate = _softsign(preactivations[2])
            prev_state, state = state, candidate - state
            state *= gates[0]
            state += prev_state
            yield state, prev_state, gates, recurrent_proj[2], candidate

    def _states(
        self, windows: np.ndarray, steps: Iterator[tuple[np.ndarray, ...]]
    ) -> np.ndarray:
        """Collect the hidden states into an array with axes ``(direction, byte, unit)``."""
        states = np.empty((2, *windows.shape, self.inputs.shape[-1]), self.inputs.dtype)
        for t, (state, *_) in enumerate(steps):
            states[0, t], states[1, -1 - t] = state
        return states.reshape(2, windows.size, -1)

    def _softmax(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        scores = self.outputs[0] @ states[0].T
        scores += self.outputs[1] @ states[1].T
        scores += self.bias
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING).ravel() / scores.sum(axis=0)
        return scores.reshape(-1, *windows.shape)

    def _by_symbol(self, d_inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        indices = _bidirectional_indices(windows).ravel()
        terms = d_inputs.transpose(1, 4, 0, 2, 3).reshape(-1, len(indices))
        totals = np.array(
            [np.bincount(indices, term, 2 * _VOCAB_SIZE) for term in terms]
        )
        totals = totals.reshape(_NUM_GATES, -1, 2, _VOCAB_SIZE).transpose(0, 2, 3, 1)
        totals[:, :, PADDING] = 0
        return totals


def train(
    windows: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int = 0
) -> ByteGRU:
    """Train with Adam on batches of 64 windows, sampling each class with equal probability."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = ByteGRU.random(len(class_counts), units, rng)
    sample_weights = 1 / class_counts[labels]
    batches = rng.choice(
        len(labels), (steps, 64), p=sample_weights / sample_weights.sum()
    )
    adam_state = [
        (w, np.zeros_like(w), np.zeros_like(w)) for w in vars(network).values()
    ]
    for step, batch in enumerate(batches, 1):
        gradients = network.gradients(windows[:, batch], labels[batch])
        norm = max(
            1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        learning_rate = (
            0.1 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for (weights, first_moment, second_moment), gradient in zip(
            adam_state, gradients
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * (np.square(gradient / norm) - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding table indices with axes ``(time step, direction, window)``."""
    return np.stack([windows, windows[::-1] + np.intp(_VOCAB_SIZE)], axis=1)


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply the softsign activation in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values
