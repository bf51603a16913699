"""NumPy implementation of a bidirectional LSTM with a linear-chain CRF output layer.

Arrays are laid out as (time, direction, feature, window), so one matrix multiplication advances both directions for
a batch of windows. The gate order is input, forget, output, candidate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """Model weights, or their gradients, which have the same shapes."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls,
        vocab_size: int,
        n_tags: int,
        embed_dim: int,
        hidden: int,
        rng: np.random.Generator,
    ) -> Network:
        """Initialize random weights. Each gate's inputs are the previous state, the embedding and a bias input of 1."""
        gates = rng.normal(
            0, (hidden + embed_dim) ** -0.5, (2, 4 * hidden, hidden + embed_dim + 1)
        )
        gates[:, :, -1] = np.repeat([0, 1, 0, 0], hidden)
        output = rng.normal(0, hidden**-0.5, (2, n_tags, hidden))
        weights = (
            rng.normal(0, 1, (embed_dim, vocab_size)),
            gates,
            output,
            np.zeros((n_tags, 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores (time, tag, window) for symbols (time, window), storing only the current state."""
        (n_steps, n_windows), hidden = symbols.shape, self.output.shape[2]
        inputs = np.ones((2, self.gates.shape[2], n_windows), np.float32)
        gates = np.empty((2, 4 * hidden, n_windows), np.float32)
        cell = np.zeros((2, hidden, n_windows), np.float32)
        scores = np.tile(self.output_bias, (n_steps, 1, n_windows))
        inputs[:, :hidden] = 0
        for step in range(n_steps):
            for direction, position in enumerate((step, ~step)):
                np.take(
                    self.embedding,
                    symbols[position],
                    axis=1,
                    out=inputs[direction, hidden:-1],
                    mode="clip",
                )
            _lstm_step(
                np.matmul(self.gates, inputs, out=gates), cell, inputs[:, :hidden]
            )
            forward_scores, backward_scores = self.output @ inputs[:, :hidden]
            scores[step] += forward_scores
            scores[~step] += backward_scores
        return scores

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Network]:
        """Compute the mean negative log likelihood of the tags and its gradient via backpropagation through time."""
        (n_steps, n_windows), hidden, dtype = (
            symbols.shape,
            self.output.shape[2],
            self.gates.dtype,
        )
        input_ids = np.stack([symbols, symbols[::-1]], axis=1)
        inputs = np.ones((n_steps + 1, 2, self.gates.shape[2], n_windows), dtype)
        inputs[0, :, :hidden], inputs[:-1, :, hidden:-1] = 0, np.moveaxis(
            self.embedding[:, input_ids], 0, 2
        )
        gates = np.empty((n_steps, 2, 4 * hidden, n_windows), dtype)
        cells = np.zeros((n_steps + 1, 2, hidden, n_windows), dtype)
        for step in range(n_steps):
            cells[step + 1] = cells[step]
            np.matmul(self.gates, inputs[step], out=gates[step])
            _lstm_step(gates[step], cells[step + 1], inputs[step + 1, :, :hidden])
        states = inputs[1:, :, :hidden]
        projected = self.output @ states
        scores = projected[:, 0] + projected[::-1, 1] + self.output_bias
        loss, d_scores, d_transitions = crf_loss(scores, self.transitions, tags)

        d_projected = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = _batch_transpose(self.output) @ d_projected
        d_inputs = np.zeros_like(inputs)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cell_activations = _softsign(cells[1:])
        d_state_d_cell = output_gate * _softsign_derivative(cell_activations)
        d_gates = np.stack(
            [
                candidate * _softsign_derivative(2 * input_gate - 1) / 2,
                cells[:-1] * _softsign_derivative(2 * forget_gate - 1) / 2,
                cell_activations * _softsign_derivative(2 * output_gate - 1) / 2,
                input_gate * _softsign_derivative(candidate),
            ],
            axis=2,
        )
        d_cell = np.zeros_like(cells[0])
        for step in reversed(range(n_steps)):
            d_state = d_states[step] + d_inputs[step + 1, :, :hidden]
            d_cell += d_state * d_state_d_cell[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
            np.matmul(
                _batch_transpose(self.gates),
                d_gates[step].reshape(2, -1, n_windows),
                out=d_inputs[step],
            )
            d_cell *= forget_gate[step]
        d_embedded = np.moveaxis(d_inputs[:-1, :, hidden:-1], 2, 0)
        return loss, Network(
            np.array(
                [
                    np.bincount(input_ids.ravel(), row.ravel(), self.embedding.shape[1])
                    for row in d_embedded
                ],
                dtype,
            ),
            (d_gates.reshape(gates.shape) @ _batch_transpose(inputs[:-1])).sum(axis=0),
            (d_projected @ _batch_transpose(states)).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        )


def crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean negative log likelihood and its score and transition gradients using forward-backward."""
    n_windows = tags.shape[1]
    max_score = scores.max(axis=1, keepdims=True)
    exp_trans = np.exp(transitions.astype(np.float64))
    exp_scores = np.exp(scores - max_score, dtype=np.float64)
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    normalizers = np.empty(max_score.shape)
    for step in range(len(scores)):
        unnormalized = exp_scores[step] * (
            exp_trans.T @ forward[step - 1] if step else 1
        )
        normalizers[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / normalizers[step]
    exp_scores /= normalizers
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_trans @ (exp_scores[step] * backward[step])
    one_hot = np.moveaxis(np.eye(len(transitions))[tags], 2, 1)
    observed_counts = (one_hot[:-1] @ _batch_transpose(one_hot[1:])).sum(axis=0)
    expected_counts = exp_trans * (
        forward[:-1] @ _batch_transpose(exp_scores[1:] * backward[1:])
    ).sum(axis=0)
    loss = (
        (np.log(normalizers) + max_score).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    gradients = forward * backward - one_hot, expected_counts - observed_counts
    return loss / n_windows, *(
        (gradient / n_windows).astype(scores.dtype) for gradient in gradients
    )


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the best tags (time, window) from scores (time, tag, window), assuming tag 0 before and after a window."""
    # Scores are relative to the all-zero tag path, which scores exactly 0. Only windows that beat it are backtracked.
    trellis = scores - scores[:, :1]
    rel_transitions = transitions - transitions[0, 0]
    tiled_transitions = np.repeat(rel_transitions[:, :, None], scores.shape[2], axis=2)
    best_incoming = tiled_transitions[0]
    path_scores = np.empty_like(tiled_transitions)
    for step in range(len(scores)):
        trellis[step] += best_incoming
        best_incoming = np.add(
            tiled_transitions, trellis[step][:, None], out=path_scores
        ).max(axis=0)
    tags = np.zeros(scores.shape[::2], np.int8)
    tagged_windows = np.flatnonzero(best_incoming[0] > 0)
    trellis = trellis[:, :, tagged_windows]
    tag = np.zeros_like(tagged_windows)
    for step in reversed(range(len(scores) if len(tagged_windows) else 0)):
        tags[step, tagged_windows] = tag = (
            trellis[step] + rel_transitions[:, tag]
        ).argmax(axis=0)
    return tags


def _lstm_step(gates: np.ndarray, cell: np.ndarray, state: np.ndarray) -> None:
    """Run one LSTM step in place. Gates use ``(1 + softsign(x)) / 2``, so one softsign call covers all four blocks."""
    hidden = cell.shape[1]
    _softsign(gates, out=gates)
    gates[:, : 3 * hidden] += 1
    gates[:, : 3 * hidden] *= 0.5
    input_gate, forget_gate, output_gate, candidate = (
        gates[:, i * hidden : (i + 1) * hidden] for i in range(4)
    )
    cell *= forget_gate
    cell += input_gate * candidate
    np.multiply(output_gate, _softsign(cell), out=state)


def _softsign(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Apply softsign, which is shaped like tanh but much cheaper to compute."""
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=denominator if out is None else out)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)
