"""A unidirectional NumPy LSTM over a batch of variable-length sequences, concatenated row-wise."""

from typing import NamedTuple

import numpy as np


class ForwardCache(NamedTuple):
    """Values cached for backpropagation: row indices per time step, and gates, state and previous state per row."""

    steps: list[np.ndarray]
    gates: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray
    cell_before: np.ndarray
    hidden_before: np.ndarray


def initial_weights(
    n_inputs: int, n_hidden: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize the weights. Rows: inputs, hidden state, bias. Columns: input, forget, output and candidate gates."""
    weights = rng.normal(
        0, (n_inputs + n_hidden) ** -0.5, (n_inputs + n_hidden + 1, 4 * n_hidden)
    )
    weights[-1] = np.repeat([0, 1, 0, 0], n_hidden)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: np.ndarray, inputs: np.ndarray, lengths: np.ndarray, reverse: bool
) -> ForwardCache:
    """Run a batched forward pass, right to left if ``reverse``. Sequences are sorted longest first to avoid padding."""
    n_hidden = weights.shape[1] // 4
    n_inputs = inputs.shape[1]
    order = np.argsort(-lengths, kind="stable")
    start_rows = (np.cumsum(lengths) - (1 if reverse else lengths))[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    steps = [
        start_rows[:n] + (-t if reverse else t)
        for t, n in enumerate(batch_sizes.tolist())
    ]

    gates = inputs @ weights[:n_inputs] + weights[-1]
    cache = ForwardCache(
        steps, gates, *np.zeros((4, len(inputs), n_hidden), weights.dtype)
    )
    cell = hidden = np.zeros((len(lengths), n_hidden), weights.dtype)
    for rows in steps:
        cell = cell[: len(rows)]
        hidden = hidden[: len(rows)]
        cache.cell_before[rows], cache.hidden_before[rows] = cell, hidden
        gate = gates[rows] + hidden @ weights[n_inputs:-1]
        gate[:, :-n_hidden], gate[:, -n_hidden:] = sigmoid(
            gate[:, :-n_hidden]
        ), np.tanh(gate[:, -n_hidden:])
        input_gate, forget_gate, output_gate, candidate = _split_gates(gate)
        cell = forget_gate * cell + input_gate * candidate
        hidden = output_gate * np.tanh(cell)
        gates[rows], cache.cell[rows], cache.hidden[rows] = gate, cell, hidden
    return cache


def backward(
    weights: np.ndarray,
    inputs: np.ndarray,
    cache: ForwardCache,
    d_hidden_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate each row's hidden-state gradient through time and return the weight and input gradients."""
    recurrent = weights[inputs.shape[1] : -1]
    d_gates = np.zeros_like(cache.gates)
    d_hidden_next, d_cell_next = np.zeros(
        (2, max(map(len, cache.steps), default=0), len(recurrent)), weights.dtype
    )
    for rows in reversed(cache.steps):
        input_gate, forget_gate, output_gate, candidate = _split_gates(
            cache.gates[rows]
        )
        tanh_cell = np.tanh(cache.cell[rows])
        d_hidden = d_hidden_states[rows] + d_hidden_next[: len(rows)]
        d_cell = d_hidden * output_gate * (1 - tanh_cell**2) + d_cell_next[: len(rows)]
        d_in = d_cell * candidate * input_gate * (1 - input_gate)
        d_forget = d_cell * cache.cell_before[rows] * forget_gate * (1 - forget_gate)
        d_out = d_hidden * tanh_cell * output_gate * (1 - output_gate)
        d_gates[rows] = d_step = np.hstack(
            [d_in, d_forget, d_out, d_cell * input_gate * (1 - candidate**2)]
        )
        d_hidden_next[: len(rows)], d_cell_next[: len(rows)] = (
            d_step @ recurrent.T,
            d_cell * forget_gate,
        )
    d_weights = np.vstack(
        [inputs.T @ d_gates, cache.hidden_before.T @ d_gates, d_gates.sum(axis=0)]
    )
    return d_weights, d_gates @ weights[: inputs.shape[1]].T


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, -1).swapaxes(0, 1)
