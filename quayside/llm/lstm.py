"""A NumPy bidirectional LSTM for binary sequence labelling, with one logit per time step."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import SparseRows, sigmoid

_DIRECTION_INDEX = np.arange(2)[:, None]


@dataclass(frozen=True)
class Sequences:
    """A batch of sequences: one sparse feature row per time step, plus sequence start offsets."""

    features: SparseRows
    offsets: np.ndarray

    def schedule(self) -> list[np.ndarray]:
        """Return the forward and backward row indices for each time step, longest sequence first.

        Sequences advance together and leave the batch as they end, so no padding is needed.
        """
        lengths = np.diff(self.offsets)
        order = np.argsort(-lengths, kind="stable")
        endpoints = np.stack([self.offsets[order], self.offsets[order + 1] - 1])
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        return [
            endpoints[:, :count] + [[step], [-step]]
            for step, count in enumerate(batch_sizes)
        ]


@dataclass(frozen=True)
class BiLstm:
    """Feature embeddings, one LSTM per direction (stacked on axis 0), and a linear output layer."""

    embeddings: np.ndarray
    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_biases: np.ndarray
    output_weights: np.ndarray

    @classmethod
    def initial(
        cls, num_features: int, embedding_dim: int, hidden_size: int, seed: int
    ) -> "BiLstm":
        """Create an untrained model. Embeddings start at zero so unseen features have no effect."""
        rng = np.random.default_rng(seed)

        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.standard_normal((2, fan_in, fan_out), np.float32) * fan_in**-0.5

        # Gate order: input, forget, output, candidate. A bias of 1 starts the forget gates open.
        biases = np.zeros((2, 1, 4 * hidden_size), np.float32)
        biases[..., hidden_size : 2 * hidden_size] = 1
        embeddings = np.zeros((num_features, embedding_dim), np.float32)
        gate_weights = init_weights(embedding_dim, 4 * hidden_size), init_weights(
            hidden_size, 4 * hidden_size
        )
        return cls(embeddings, *gate_weights, biases, init_weights(hidden_size, 1))

    def _states(
        self,
        inputs: np.ndarray,
        schedule: list[np.ndarray],
        record_step: Callable[[tuple], None],
    ) -> np.ndarray:
        hidden_size = self.state_weights.shape[1]
        states = np.zeros((2, len(inputs), hidden_size), inputs.dtype)
        state = cell = np.zeros_like(states)
        for rows in schedule:
            prev_state = state[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            gate_logits = (
                inputs[rows] @ self.input_weights + prev_state @ self.state_weights
            )
            gates = sigmoid(gate_logits + self.gate_biases)
            input_gate, forget_gate, output_gate, candidate = (
                gates[..., k * hidden_size : (k + 1) * hidden_size] for k in range(4)
            )
            cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
            tanh_cell = np.tanh(cell)
            states[_DIRECTION_INDEX, rows] = state = output_gate * tanh_cell
            record_step((rows, prev_state, prev_cell, gates, tanh_cell))
        return states

    def margins(self, sequences: Sequences) -> np.ndarray:
        """Return the log-odds for each time step, conditioned on its whole sequence."""
        inputs = np.tanh(sequences.features.times(self.embeddings))
        states = self._states(inputs, sequences.schedule(), lambda step: None)
        return (states @ self.output_weights).sum(axis=0)[:, 0]

    def gradients(self, sequences: Sequences, labels: np.ndarray) -> "BiLstm":
        """Compute the gradients of the summed log loss using backpropagation through time.

        Steps with a NaN label provide context but are masked out of the loss.
        """
        features = sequences.features
        tape = []
        hidden_size = self.state_weights.shape[1]
        inputs = np.tanh(features.times(self.embeddings))
        states = self._states(inputs, sequences.schedule(), tape.append)
        probabilities = sigmoid((states @ self.output_weights).sum(axis=0))
        errors = np.nan_to_num(probabilities - labels[:, None])
        d_outputs = errors @ self.output_weights.mT

        d_gate_logits = np.zeros((2, len(inputs), 4 * hidden_size), inputs.dtype)
        prev_states, d_state_next, d_cell_next = (
            np.zeros_like(states) for _ in range(3)
        )
        for rows, prev_state, prev_cell, gates, tanh_cell in reversed(tape):
            input_gate, forget_gate, output_gate, candidate = (
                gates[..., k * hidden_size : (k + 1) * hidden_size] for k in range(4)
            )
            active = np.s_[:, : rows.shape[1]]
            d_state = d_outputs[_DIRECTION_INDEX, rows] + d_state_next[active]
            d_cell = d_state * output_gate * (1 - tanh_cell**2) + d_cell_next[active]
            d_gates = [
                d_cell * (2 * candidate - 1),
                d_cell * prev_cell,
                d_state * tanh_cell,
            ]
            d_step_logits = (
                np.concatenate([*d_gates, 2 * d_cell * input_gate], axis=2)
                * gates
                * (1 - gates)
            )
            (
                d_gate_logits[_DIRECTION_INDEX, rows],
                prev_states[_DIRECTION_INDEX, rows],
            ) = (d_step_logits, prev_state)
            d_state_next[active] = d_step_logits @ self.state_weights.mT
            d_cell_next[active] = d_cell * forget_gate

        d_embedded = (d_gate_logits @ self.input_weights.mT).sum(axis=0) * (
            1 - inputs**2
        )
        dense_features = np.zeros((len(self.embeddings), len(inputs)), inputs.dtype)
        np.add.at(
            dense_features,
            (features.columns.values, features.columns.owners),
            features.weights,
        )
        return BiLstm(
            dense_features @ d_embedded,
            inputs.T @ d_gate_logits,
            prev_states.mT @ d_gate_logits,
            d_gate_logits.sum(axis=1, keepdims=True),
            states.mT @ errors,
        )

    def train(
        self,
        batches: Iterable[tuple[Sequences, np.ndarray]],
        learning_rates: np.ndarray,
    ) -> None:
        """Apply one in-place Adam update per batch, using the corresponding learning rate."""
        parameters = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates.tolist(), batches), 1):
            gradients = vars(self.gradients(*batch)).values()
            bias_corrected_lr = lr * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for param, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= bias_corrected_lr * m / (np.sqrt(v) + 1e-3)
