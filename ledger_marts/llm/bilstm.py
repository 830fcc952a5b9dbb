"""A small bidirectional LSTM in NumPy that outputs one logit per sequence element.

Sequences are concatenated into one matrix and processed in parallel without padding, so a very
long page adds no overhead to the other sequences.
"""

from collections.abc import Sequence

import numpy as np

Weights = dict[str, np.ndarray]


class BiLstm:
    """An input projection, forward and backward LSTMs, and a linear output layer over all three."""

    def __init__(self, width: int, hidden: int = 24, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shapes = {
            "project": (width, hidden),
            "enter": (2, hidden, 4 * hidden),
            "recur": (2, hidden, 4 * hidden),
            "read": (3 * hidden, 1),
        }
        weights = {
            name: rng.normal(0, shape[-2] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        # Use small initial weights so that features unseen in training have little effect.
        weights["project"] /= 10
        # Gate order is input, forget, output, candidate; the forget gate bias is initialized to 1.
        weights["gate_bias"] = np.tile(
            np.repeat([0.0, 1.0, 0.0, 0.0], hidden), (2, 1, 1)
        )
        weights |= {"project_bias": np.zeros(hidden), "read_bias": np.zeros(1)}
        self.weights: Weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def logits(self, inputs: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return a logit per row of the concatenated sequences; above 0 is the positive class."""
        return self._forward(inputs, lengths)[0]

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        steps: int = 600,
        batch_size: int = 24,
        learning_rate: float = 0.01,
        weight_decay: float = 0.05,
    ) -> "BiLstm":
        """Minimize cross-entropy using AdamW with learning rate decay and a fixed random seed."""
        rng = np.random.default_rng(0)
        exp_avg, exp_avg_sq = (
            {n: np.zeros_like(w) for n, w in self.weights.items()} for _ in range(2)
        )
        for step in range(1, steps + 1 if sequences else 0):
            batch_indices = rng.integers(len(sequences), size=batch_size)
            gradients = self.gradients(
                np.concatenate([sequences[i] for i in batch_indices], dtype=np.float32),
                [len(sequences[i]) for i in batch_indices],
                np.concatenate([labels[i] for i in batch_indices]),
            )
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
                update = (
                    exp_avg[name] / (1 - 0.9**step) / denom
                    + weight_decay * self.weights[name]
                )
                self.weights[name] -= (
                    learning_rate * min(1, 2 - 2 * step / steps) * update
                )
        return self

    def gradients(
        self, inputs: np.ndarray, lengths: Sequence[int], labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy using backpropagation through time."""
        weights, tape = self.weights, []
        logits, features = self._forward(inputs, lengths, tape)
        d_logits = ((_sigmoid(logits) - labels) / len(inputs)).astype(logits.dtype)[
            :, None
        ]
        projected = np.split(features, 3, axis=1)[0]
        d_projected, *d_outputs = np.split(d_logits @ weights["read"].T, 3, axis=1)
        d_outputs = np.stack(d_outputs)
        hidden = projected.shape[1]
        d_gates = np.zeros((2, len(inputs), 4 * hidden), logits.dtype)
        d_state, d_cell = np.zeros((2, 2, len(lengths), hidden), logits.dtype)
        d_recurrent = np.zeros_like(weights["recur"])
        for (
            index,
            state,
            cell,
            (i_gate, f_gate, o_gate, candidate),
            tanh_cell,
        ) in reversed(tape):
            num_active = state.shape[1]
            d_out = d_outputs[index] + d_state[:, :num_active]
            d_new_cell = d_cell[:, :num_active] + d_out * o_gate * (1 - tanh_cell**2)
            gate_grads = [
                d_new_cell * candidate * i_gate * (1 - i_gate),
                d_new_cell * cell * f_gate * (1 - f_gate),
                d_out * tanh_cell * o_gate * (1 - o_gate),
                d_new_cell * i_gate * (1 - candidate**2),
            ]
            d_gates[index] = d_step = np.concatenate(gate_grads, axis=2)
            d_recurrent += state.mT @ d_step
            d_state[:, :num_active], d_cell[:, :num_active] = (
                d_step @ weights["recur"].mT,
                d_new_cell * f_gate,
            )
        d_projected = (d_projected + (d_gates @ weights["enter"].mT).sum(0)) * (
            1 - projected**2
        )
        return {
            "project": inputs.T @ d_projected,
            "project_bias": d_projected.sum(0),
            "enter": projected.T @ d_gates,
            "recur": d_recurrent,
            "gate_bias": d_gates.sum(1, keepdims=True),
            "read": features.T @ d_logits,
            "read_bias": d_logits.sum(0),
        }

    def _forward(
        self, inputs: np.ndarray, lengths: Sequence[int], tape: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = self.weights
        projected = np.tanh(inputs @ weights["project"] + weights["project_bias"])
        hidden = projected.shape[1]
        # Sort by descending length so that the active sequences always form a prefix of the batch.
        order = np.argsort(-np.asarray(lengths), kind="stable")
        ends = np.cumsum(lengths)[order]
        lengths = np.asarray(lengths)[order]
        starts = np.stack([ends - lengths, ends - 1])
        strides = np.array([[1], [-1]])
        directions = np.arange(2)[:, None]
        state, cell = np.zeros((2, 2, len(lengths), hidden), projected.dtype)
        outputs = np.zeros((2, len(inputs), hidden), projected.dtype)
        for timestep in range(lengths.max(initial=0)):
            num_active = np.count_nonzero(lengths > timestep)
            rows = starts[:, :num_active] + timestep * strides
            state = state[:, :num_active]
            cell = cell[:, :num_active]
            gates = projected[rows] @ weights["enter"] + weights["gate_bias"]
            gates += state @ weights["recur"]
            activations, candidate = _sigmoid(gates[..., : 3 * hidden]), np.tanh(
                gates[..., 3 * hidden :]
            )
            i_gate, f_gate, o_gate = (
                activations[..., i * hidden : (i + 1) * hidden] for i in range(3)
            )
            new_cell = f_gate * cell + i_gate * candidate
            tanh_cell = np.tanh(new_cell)
            if tape is not None:
                tape.append(
                    (
                        (directions, rows),
                        state,
                        cell,
                        (i_gate, f_gate, o_gate, candidate),
                        tanh_cell,
                    )
                )
            state, cell = o_gate * tanh_cell, new_cell
            outputs[directions, rows] = state
        features = np.hstack([projected, *outputs])
        return (features @ weights["read"] + weights["read_bias"]).ravel(), features


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
