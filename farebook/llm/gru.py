"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a text.

Input byte windows have shape (step, window). Internal arrays have shape
(gate, direction, window, unit), so both directions are computed in the same NumPy calls.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding byte for short windows. It never occurs in UTF-8 and leaves the hidden state unchanged.
PAD = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_N_BYTES = 256


class _StepCache(NamedTuple):
    """Activations of one time step. ``recalled`` is the recurrent term of the candidate state."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class ByteGru(NamedTuple):
    """Weights of a byte-level GRU. Gradients use the same structure."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def untrained(
        cls, n_units: int, n_labels: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize small random weights, biasing the update gates toward the previous state."""
        inputs = rng.normal(0, 0.3, (3, 2 * _N_BYTES, n_units))
        inputs[_UPDATE] += 0.5
        inputs[_UPDATE, PAD::_N_BYTES] = 1e4
        recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (3, 2, n_units, n_units))
        outputs = rng.normal(0, 0.1, (2, n_labels, n_units))
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities with shape (step, label, window); 0 for padding."""
        logits = [
            self.outputs @ step.after.mT
            for step in self._run(_to_input_indices(windows))
        ]
        return _masked_softmax(np.stack(logits), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Backpropagate mean per-byte cross-entropy through time, given one label per window."""
        input_ids = _to_input_indices(windows)
        steps = list(self._run(input_ids))
        prev_hidden, gates, recurrent_term, hidden = (
            np.stack(field) for field in zip(*steps)
        )
        update, reset, candidate = gates.swapaxes(0, 1)

        d_logits = _masked_softmax(self.outputs @ hidden.mT, windows)
        d_logits[:, labels, np.arange(len(labels))] -= windows != PAD
        d_logits /= max(np.count_nonzero(windows != PAD), 1)
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_hidden = d_logits.mT @ self.outputs

        # Derivatives of the new hidden state with respect to each gate's input and recurrent term.
        dh_dcandidate = (1 - update) * (1 - candidate**2)
        dh_dupdate = (prev_hidden - candidate) * 2 * update * (1 - update)
        dh_dreset = dh_dcandidate * recurrent_term * 2 * reset * (1 - reset)
        dh_dinput = np.stack([dh_dupdate, dh_dreset, dh_dcandidate])
        d_recurrent = np.stack([dh_dupdate, dh_dreset, dh_dcandidate * reset], axis=1)
        transposed = np.ascontiguousarray(self.recurrent.mT)
        d_carry = 0
        for t in reversed(range(len(steps))):
            d_hidden[t] += d_carry
            d_recurrent[t] *= d_hidden[t]
            d_carry = d_hidden[t] * update[t] + (d_recurrent[t] @ transposed).sum(0)

        return ByteGru(
            _sum_by_symbol(dh_dinput * d_hidden, input_ids),
            (prev_hidden[:, None].mT @ d_recurrent).sum(0),
            (d_logits @ hidden).sum(0),
        )

    def _run(self, input_ids: np.ndarray) -> Iterator[_StepCache]:
        hidden = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_ids in input_ids:
            gates = self.inputs.take(step_ids, axis=1)
            recurrent_terms = hidden @ self.recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to use NumPy's fast tanh.
            sigmoid_gates += recurrent_terms[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * recurrent_terms[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            next_hidden = hidden - candidate
            next_hidden *= gates[_UPDATE]
            next_hidden += candidate
            yield _StepCache(hidden, gates, recurrent_terms[_CANDIDATE], next_hidden)
            hidden = next_hidden


def _to_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return input weight row indices as (step, direction, window); direction 1 runs backward."""
    forward = windows.astype(np.intp)
    return np.stack([forward, forward[::-1] + _N_BYTES], axis=1)


def _masked_softmax(directional_logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    logits = directional_logits[:, 0] + directional_logits[::-1, 1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * ((windows != PAD) / exp_logits.sum(axis=1))[:, None]


def _sum_by_symbol(values: np.ndarray, input_ids: np.ndarray) -> np.ndarray:
    n_units = values.shape[-1]
    flat_indices = (input_ids[..., None] * n_units + np.arange(n_units)).ravel()
    sums = [
        np.bincount(flat_indices, gate.ravel(), 2 * _N_BYTES * n_units)
        for gate in values
    ]
    return np.reshape(sums, (len(values), -1, n_units)).astype(values.dtype)
