"""A small bidirectional LSTM that scores every position in a batch of sequences.

Gates and cell states use clipped activations (hard sigmoid and hard tanh). These cost a ninth as much as the
smooth versions, which makes character-level inference over a whole corpus affordable. Arrays are laid out as
(time, direction, feature, batch), so each time step is one matrix multiplication and a few row-wise operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ZERO, _ONE = np.float32(0), np.float32(1)


@dataclass(frozen=True)
class BiLstm:
    """BiLSTM weights. `gates` maps (hidden state, embedding, 1) to the input, forget, output and candidate values."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls,
        vocab_size: int,
        embed_dim: int,
        hidden_size: int,
        num_tags: int,
        rng: np.random.Generator,
    ) -> BiLstm:
        gates = rng.normal(0, 0.1, (2, 4 * hidden_size, hidden_size + embed_dim + 1))
        gates[:, :, -1] = np.repeat([0.5, 0.8, 0.5, 0.0], hidden_size)
        params = (
            rng.normal(0, 0.5, (embed_dim, vocab_size)),
            gates,
            rng.normal(0, 0.3, (2, num_tags, hidden_size)),
            np.zeros(num_tags),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.output, self.bias]

    def scores(
        self, input_ids: np.ndarray, cache: list | None = None, margin: int = 0
    ) -> np.ndarray:
        """Run the forward pass on (time, batch) `input_ids` and return (time, tag, batch) scores.

        If `cache` is given, the activations needed by `gradients` are appended to it. The `margin` positions at
        each end only provide context and are not scored, so each direction stops before the opposite margin.
        """
        (seq_len, batch_size), hidden_size, dtype = (
            input_ids.shape,
            self.output.shape[2],
            self.gates.dtype,
        )
        embedded = self.embedding.take(input_ids, axis=1)
        inputs = np.ones((2, self.gates.shape[2], batch_size), dtype)
        gates, (cell, cell_update) = np.empty(
            (2, 4 * hidden_size, batch_size), dtype
        ), np.zeros((2, 2, hidden_size, batch_size), dtype)
        hidden, (input_gate, forget_gate, output_gate, candidate) = inputs[
            :, :hidden_size
        ], np.split(gates, 4, axis=1)
        sigmoid_gates = gates[:, : 3 * hidden_size]
        outputs = np.empty((2, len(self.bias), batch_size), dtype)
        scores = np.empty((seq_len - 2 * margin, len(self.bias), batch_size), dtype)
        hidden[:], scores[:] = 0, self.bias[:, None]
        for step in range(seq_len - margin):
            inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
                embedded[:, step],
                embedded[:, -1 - step],
            )
            np.matmul(self.gates, inputs, out=gates)
            sigmoid_gates.clip(_ZERO, _ONE, out=sigmoid_gates)
            candidate.clip(-_ONE, _ONE, out=candidate)
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=cell_update)
            cell.clip(-_ONE, _ONE, out=cell)
            if cache is not None:
                cache.append((inputs.copy(), gates.copy(), cell.copy()))
            np.multiply(output_gate, cell, out=hidden)
            if step >= margin:
                np.matmul(self.output, hidden, out=outputs)
                scores[step - margin] += outputs[0]
                scores[margin - 1 - step] += outputs[1]
        return scores

    def gradients(
        self, input_ids: np.ndarray, cache: list, grad_scores: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate `grad_scores` through time and return the loss gradient for each of `parameters`."""
        inputs, gates, cells = (np.stack(activations) for activations in zip(*cache))
        hidden_size, (input_gate, forget_gate, output_gate, candidate) = cells.shape[
            2
        ], np.split(gates, 4, axis=2)
        grad_outputs = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_from_output = self.output.swapaxes(1, 2) @ grad_outputs
        # A gate's local derivative is the value it multiplies, or zero where the gate is clipped.
        grad_gates = np.stack(
            [candidate, np.roll(cells, 1, axis=0), cells, input_gate], axis=2
        )
        grad_gates[0, :, 1] = 0
        grad_gates *= ((gates != 0) & (np.abs(gates) < 1)).reshape(grad_gates.shape)
        unclipped = np.abs(cells) < 1
        grad_inputs = np.zeros((len(inputs) + 1, *inputs.shape[1:]), inputs.dtype)
        grad_cell = np.zeros_like(cells[0])
        gate_weights_t = self.gates.swapaxes(1, 2).copy()
        for step in reversed(range(len(inputs))):
            grad_hidden = (
                grad_from_output[step] + grad_inputs[step + 1, :, :hidden_size]
            )
            grad_cell = (grad_cell + grad_hidden * output_gate[step]) * unclipped[step]
            grad_gates[step] *= np.stack(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
            )
            np.matmul(
                gate_weights_t,
                grad_gates[step].reshape(gates.shape[1:]),
                out=grad_inputs[step],
            )
            grad_cell *= forget_gate[step]
        grad_embedded = (
            grad_inputs[:-1, 0, hidden_size:-1] + grad_inputs[-2::-1, 1, hidden_size:-1]
        )
        vocab_size = self.embedding.shape[1]
        return [
            np.stack(
                [
                    np.bincount(input_ids.ravel(), row.ravel(), vocab_size)
                    for row in grad_embedded.swapaxes(0, 1)
                ]
            ),
            (grad_gates.reshape(gates.shape) @ inputs.swapaxes(2, 3)).sum(axis=0),
            (grad_outputs @ (output_gate * cells).swapaxes(2, 3)).sum(axis=0),
            grad_scores.sum(axis=(0, 2)),
        ]
