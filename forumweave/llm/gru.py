"""A bidirectional GRU for per-byte classification (Cho et al., 2014).

Inputs are batches of windows with shape (position, window), padded with ``PADDING``. Both
directions are computed in the same vectorized operations. The gates use hard sigmoids, which are
much cheaper than the logistic function.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from forumweave.llm.adam import Adam

PADDING = 256

_VOCAB_SIZE = PADDING + 1
_RESET, _KEEP, _CANDIDATE = range(3)
_BATCH_SIZE = 64
_INITIAL_LEARNING_RATE = 0.04


class ByteGru(NamedTuple):
    """The weights of the network."""

    inputs: np.ndarray  # shape: (gate, direction * symbol, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    output: np.ndarray  # shape: (direction, unit, class)
    bias: np.ndarray  # shape: (class,)

    @classmethod
    def initial(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> ByteGru:
        inputs = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden_size))
        inputs[_RESET] += 0.5
        inputs[_KEEP] += np.linspace(0.2, 0.8, hidden_size)
        recurrent = rng.normal(
            0, 0.3 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        output = rng.normal(0, 1 / hidden_size**0.5, (2, hidden_size, num_classes))
        weights = (inputs, recurrent, output, np.zeros(num_classes))
        return cls(*(array.astype(np.float32) for array in weights))

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (position, class, window), zero at padded positions."""
        return self._classify(self._states(_bidirectional_inputs(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Backpropagate the mean cross-entropy loss through time, given one label per window."""
        symbols, tape = _bidirectional_inputs(windows), []
        states = self._states(symbols, tape)
        valid_mask = windows != PADDING
        d_logits = self._classify(states, windows).transpose(0, 2, 1).copy()
        d_logits[:, np.arange(len(labels)), labels] -= valid_mask
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1) / int(valid_mask.sum())
        d_from_output = d_logits @ self.output.mT

        d_inputs = np.empty((len(symbols), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(symbols))):
            prev_state, gates, hidden_proj, candidate = tape[step]
            d_state = d_state + d_from_output[step]
            d_preact = d_inputs[step]
            d_preact[_CANDIDATE] = d_state * (1 - gates[_KEEP]) * (1 - candidate**2)
            d_preact[_KEEP] = d_state * (prev_state - candidate)
            d_preact[_RESET] = d_preact[_CANDIDATE] * hidden_proj
            d_preact[:_CANDIDATE] *= (gates > 0) & (gates < 1)
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[_CANDIDATE] *= gates[_RESET]
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state * gates[_KEEP] + (d_hidden_proj @ self.recurrent.mT).sum(
                0
            )

        d_embeddings = [
            [
                np.bincount(symbols.ravel(), unit.ravel(), 2 * _VOCAB_SIZE)
                for unit in gate
            ]
            for gate in d_inputs.transpose(1, 4, 0, 2, 3)
        ]
        d_output = (states.mT @ d_logits).sum(0)
        return ByteGru(
            np.array(d_embeddings).mT, d_recurrent, d_output, d_logits[:, 0].sum((0, 1))
        )

    def _states(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the hidden states after each step, with shape (step, direction, window, unit)."""
        inputs = self.inputs.copy()
        inputs[_KEEP, PADDING::_VOCAB_SIZE] = np.inf
        states = np.empty((*symbols.shape, inputs.shape[-1]), inputs.dtype)
        prev_state = np.zeros_like(states[0])
        for step_symbols, state in zip(symbols, states, strict=True):
            input_proj = inputs.take(step_symbols, axis=1)
            hidden_proj = prev_state @ self.recurrent
            gates = input_proj[:_CANDIDATE]
            candidate = input_proj[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            gates.clip(0, 1, out=gates)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=state)
            state *= gates[_KEEP]
            state += candidate
            if tape is not None:
                tape.append((prev_state, gates, hidden_proj[_CANDIDATE], candidate))
            prev_state = state
        return states

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        forward, backward = self.output
        logits = (
            forward.T @ states[:, 0].mT
            + backward.T @ states[::-1, 1].mT
            + self.bias[:, None]
        )
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits * (
            (windows != PADDING)[:, None] / exp_logits.sum(1, keepdims=True)
        )


def train(
    windows: np.ndarray, labels: np.ndarray, hidden_size: int, num_steps: int
) -> ByteGru:
    """Train a GRU on windows with zero-based ``labels``, using class-balanced sampling."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    model = ByteGru.initial(hidden_size, len(class_counts), rng)
    optimiser = Adam(model)
    batches = rng.choice(
        len(labels),
        (num_steps, _BATCH_SIZE),
        p=1 / class_counts[labels] / len(class_counts),
    )
    for step, batch_indices in enumerate(batches):
        gradients = model.gradients(windows[:, batch_indices], labels[batch_indices])
        norm = max(
            1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        )
        clipped = [gradient / norm for gradient in gradients]
        optimiser.step(clipped, _INITIAL_LEARNING_RATE * (1 - step / num_steps))
    return model


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights for each step and direction."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )
