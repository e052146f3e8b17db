"""A bidirectional GRU that classifies every byte in a window (Cho et al., 2014).

    update    = sigmoid(input[0, byte] + state @ recurrent[0])
    reset     = sigmoid(input[1, byte] + state @ recurrent[1])
    candidate = tanh(input[2, byte] + reset * (state @ recurrent[2]))
    state    += update * (candidate - state)

Each time step processes both directions for a batch of windows. Windows are indexed as `[position, window]`, and
per-step activations as `[gate, direction, window, unit]`.
"""

import numpy as np

from dewlake.llm.arrays import run_starts
from dewlake.llm.learning import Weights, init_weight_matrix

PADDING = 256
_VOCAB_SIZE = 257


def initial_weights(
    rng: np.random.Generator, hidden_size: int, num_classes: int
) -> Weights:
    """Initialize random weights. Padding zeroes the update gate, so it never changes the state or gets a gradient."""
    input_weights = rng.normal(0, 0.3, (3, 2, _VOCAB_SIZE, hidden_size)).astype(
        np.float32
    )
    input_weights[0] += np.linspace(-3, 2, hidden_size, dtype=np.float32)
    input_weights[0, :, PADDING] = -60
    return {
        "input": input_weights.reshape(3, 2 * _VOCAB_SIZE, hidden_size),
        "recurrent": init_weight_matrix(rng, 3, 2, hidden_size, hidden_size),
        "output": init_weight_matrix(rng, 2, hidden_size, num_classes),
        "bias": np.zeros(num_classes, np.float32),
    }


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities indexed as `[position, class, window]`. Padded positions are all zero."""
    return _compute_class_probabilities(
        weights,
        windows,
        _compute_hidden_states(weights, _bidirectional_inputs(windows)),
    )


def gradients(weights: Weights, windows: np.ndarray, labels: np.ndarray) -> Weights:
    """Backpropagate the mean cross-entropy loss through time. `labels` can be per position or per window."""
    symbols = _bidirectional_inputs(windows)
    activations = []
    states = _compute_hidden_states(weights, symbols, activations)
    grad_logits = _compute_class_probabilities(weights, windows, states)
    grad_logits[
        np.arange(len(windows))[:, None], labels, np.arange(windows.shape[1])
    ] -= (windows != PADDING)
    grad_logits /= np.count_nonzero(windows != PADDING)
    grad_step_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1).mT
    grad_from_output = grad_step_logits @ weights["output"].mT

    grad_inputs, grad_hidden_proj = np.empty(
        (2, len(symbols), 3, *states.shape[1:]), states.dtype
    )
    recurrent_transposed = np.ascontiguousarray(weights["recurrent"].mT)
    grad_state = np.zeros_like(states[0])
    for step in reversed(range(len(symbols))):
        (update, reset, candidate), candidate_proj = activations[step]
        grad_state += grad_from_output[step]
        grad_candidate = grad_state * update * (1 - candidate * candidate)
        grad_inputs[step, 0] = (
            grad_state * (candidate - states[step]) * update * (1 - update)
        )
        grad_inputs[step, 1] = grad_candidate * candidate_proj * reset * (1 - reset)
        grad_inputs[step, 2] = grad_candidate
        grad_hidden_proj[step, :2], grad_hidden_proj[step, 2] = (
            grad_inputs[step, :2],
            grad_candidate * reset,
        )
        grad_state = grad_state * (1 - update) + (
            grad_hidden_proj[step] @ recurrent_transposed
        ).sum(axis=0)

    return {
        "input": _sum_by_symbol(symbols, grad_inputs),
        "recurrent": (states[:-1, None].mT @ grad_hidden_proj).sum(axis=0),
        "output": (states[1:].mT @ grad_step_logits).sum(axis=0),
        "bias": grad_logits.sum(axis=(0, 2)),
    }


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _compute_hidden_states(
    weights: Weights, symbols: np.ndarray, activations: list | None = None
) -> np.ndarray:
    """Return the initial zero state and the state after each step. `activations` caches values for backpropagation."""
    # sigmoid(x) = 0.5 + 0.5 * tanh(x / 2). Halve the gate weights once to avoid halving every pre-activation.
    gate_scales = np.array([0.5, 0.5, 1], weights["input"].dtype)[:, None, None]
    embeddings = weights["input"] * gate_scales
    recurrent = weights["recurrent"] * gate_scales[:, None]
    states = np.empty(
        (len(symbols) + 1, *symbols.shape[1:], embeddings.shape[-1]), embeddings.dtype
    )
    states[0] = 0
    for step_symbols, prev_state, next_state in zip(symbols, states, states[1:]):
        gates = embeddings.take(step_symbols, axis=1)
        hidden_proj = prev_state @ recurrent
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, prev_state, out=next_state)
        next_state *= update
        next_state += prev_state
        if activations is not None:
            activations.append((gates, hidden_proj[2]))
    return states


def _compute_class_probabilities(
    weights: Weights, windows: np.ndarray, states: np.ndarray
) -> np.ndarray:
    direction_logits = weights["output"].mT @ states[1:].mT
    logits = (
        direction_logits[:, 0] + direction_logits[::-1, 1] + weights["bias"][:, None]
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=1))[:, None]


def _sum_by_symbol(symbols: np.ndarray, grad_inputs: np.ndarray) -> np.ndarray:
    hidden_size = grad_inputs.shape[-1]
    order = np.argsort(symbols.astype(np.int16), axis=None, kind="stable")
    sorted_symbols = symbols.ravel()[order]
    sorted_grads = np.moveaxis(grad_inputs, 1, -2).reshape(-1, 3, hidden_size)[order]
    group_starts = run_starts(sorted_symbols)
    sums = np.zeros((2 * _VOCAB_SIZE, 3, hidden_size), grad_inputs.dtype)
    sums[sorted_symbols[group_starts]] = [
        group.sum(axis=0) for group in np.split(sorted_grads, group_starts[1:])
    ]
    return sums.swapaxes(0, 1)
