"""NumPy implementation of a bidirectional GRU for per-byte classification (Cho et al., 2014).

Texts are split into windows of `WINDOW_SIZE` bytes, which are processed in batches. Gate arrays
are indexed by gate (update, reset, candidate), direction, window and hidden unit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from waybill.llm.ragged import RaggedArray, prefix_mask

WINDOW_SIZE = 64
# Pads the last window of each text. It never occurs in valid UTF-8, and its update gate is
# always 0, so padding leaves the hidden state unchanged.
PAD_BYTE = 0xFF

_WINDOWS_PER_BATCH = 768


class GruWeights(NamedTuple):
    """GRU parameters: input weights, recurrent weights, output weights and output bias."""

    from_byte: np.ndarray
    from_state: np.ndarray
    to_label: np.ndarray
    label_bias: np.ndarray


def init_weights(n_labels: int, n_hidden: int, rng: np.random.Generator) -> GruWeights:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    input_weights = sample_normal(0.3, 3, 2 * 256, n_hidden)
    # Bias the update gates toward 0 so the hidden state initially retains a few words of context.
    input_weights[0] -= 0.7
    input_weights[0, [PAD_BYTE, 256 + PAD_BYTE]] = -1e4
    recurrent_weights = sample_normal(0.5 / np.sqrt(n_hidden), 3, 2, n_hidden, n_hidden)
    return GruWeights(
        input_weights,
        recurrent_weights,
        sample_normal(0.1, 2, n_labels, n_hidden),
        sample_normal(0, n_labels, 1),
    )


def split_into_windows(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded rows of `WINDOW_SIZE` bytes, and each row's source text index."""
    n_windows = -(-texts.counts // WINDOW_SIZE)
    windows = np.full(n_windows.sum() * WINDOW_SIZE, PAD_BYTE, np.uint8)
    windows[prefix_mask(n_windows * WINDOW_SIZE, texts.counts)] = texts.values
    return windows.reshape(-1, WINDOW_SIZE), np.repeat(
        np.arange(len(n_windows)), n_windows
    )


def predict_positions(weights: GruWeights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities indexed by label, position and window, with 0 at padded positions."""
    states = _compute_hidden_states(weights, _input_indices(windows))
    return _output_probabilities(weights, states) * (windows.T != PAD_BYTE)


def pooled_probabilities(weights: GruWeights, texts: RaggedArray) -> np.ndarray:
    """Return label probabilities per text, mean-pooled over positions. Empty texts get 0."""
    windows, text_indices = split_into_windows(texts)
    totals = np.zeros((len(texts.counts), len(weights.label_bias)))
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        np.add.at(
            totals,
            text_indices[batch],
            predict_positions(weights, windows[batch]).sum(axis=1).T,
        )
    return np.minimum(totals / np.maximum(texts.counts, 1)[:, None], 1)


def compute_gradients(
    weights: GruWeights, windows: np.ndarray, labels: np.ndarray
) -> GruWeights:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    inputs, cache = _input_indices(windows), []
    states = _compute_hidden_states(weights, inputs, cache)
    is_text = windows.T != PAD_BYTE
    d_logits = _output_probabilities(weights, states)
    d_logits[labels, :, np.arange(len(windows))] -= 1
    d_logits *= is_text / is_text.sum()
    d_dir_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(2, len(d_logits), -1)
    d_outputs = (d_dir_logits.swapaxes(1, 2) @ weights.to_label).reshape(
        states[:, 1:].shape
    )

    d_input_proj = np.empty((3, *d_outputs.shape), states.dtype)
    d_hidden_proj = np.empty_like(d_input_proj)
    recurrent_weights_t = np.ascontiguousarray(weights.from_state.swapaxes(2, 3))
    d_state = np.zeros_like(states[:, 0])
    for step in reversed(range(len(cache))):
        (update, reset, candidate), gated_hidden_proj = cache[step]
        d_state += d_outputs[:, step]
        d_candidate = d_state * update
        d_preactivation = d_candidate * (1 - candidate * candidate)
        d_input_proj[0, :, step] = (
            2 * d_candidate * (1 - update) * (candidate - states[:, step])
        )
        d_input_proj[1, :, step] = 2 * d_preactivation * gated_hidden_proj * (1 - reset)
        d_input_proj[2, :, step] = d_preactivation
        d_hidden_proj[:, :, step] = d_input_proj[:, :, step]
        d_hidden_proj[2, :, step] *= reset
        d_state += (d_hidden_proj[:, :, step] @ recurrent_weights_t).sum(
            axis=0
        ) - d_candidate

    n_hidden = states.shape[-1]
    unique_inputs, inverse = np.unique(inputs, return_inverse=True)
    one_hot = (inverse.ravel() == np.arange(len(unique_inputs))[:, None]).astype(
        states.dtype
    )
    d_input_weights = np.zeros_like(weights.from_byte)
    d_input_weights[:, unique_inputs] = one_hot @ d_input_proj.reshape(3, -1, n_hidden)
    prev_states, next_states = (
        part.reshape(2, -1, n_hidden) for part in (states[:, :-1], states[:, 1:])
    )
    d_recurrent_weights = prev_states.swapaxes(1, 2) @ d_hidden_proj.reshape(
        3, 2, -1, n_hidden
    )
    return GruWeights(
        d_input_weights,
        d_recurrent_weights,
        d_dir_logits @ next_states,
        d_dir_logits[0].sum(axis=1, keepdims=True),
    )


def train(
    texts: RaggedArray,
    labels: np.ndarray,
    n_hidden: int,
    n_steps: int,
    batch_size: int = 48,
    learning_rate: float = 0.03,
) -> GruWeights:
    """Train the GRU with Adam. Texts must be non-empty and labels must be zero-based."""
    rng = np.random.default_rng(0)
    weights = init_weights(labels.max() + 1, n_hidden, rng)
    windows, text_indices = split_into_windows(texts)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(windows), size=batch_size)
        grads = compute_gradients(weights, windows[batch], labels[text_indices[batch]])
        clip_divisor = max(1.0, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        step_size = learning_rate * min(1, 2 * (1 - step / (n_steps + 1)))
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * (np.square(grad / clip_divisor) - v)
            denom = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            param -= step_size * m / (1 - 0.9**step) / denom
    return weights


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into `from_byte`, indexed by direction, step and window."""
    forward_indices = windows.T.astype(np.intp)
    return np.stack([forward_indices, 256 + forward_indices[::-1]])


def _compute_hidden_states(
    weights: GruWeights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return hidden states by direction and step, including the initial zero state.

    If `cache` is given, each step's gate activations are appended to it for backpropagation.
    """
    _, n_steps, n_windows = inputs.shape
    shape = (2, n_steps + 1, n_windows, weights.from_state.shape[-1])
    states = np.empty(shape, weights.from_state.dtype)
    states[:, 0] = 0
    for step in range(n_steps):
        state = states[:, step]
        gates = weights.from_byte.take(inputs[:, step], axis=1)
        hidden_proj = state @ weights.from_state
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        hidden_proj[2] *= gates[1]
        candidate += hidden_proj[2]
        np.tanh(candidate, out=candidate)
        delta = candidate - state
        delta *= gates[0]
        np.add(state, delta, out=states[:, step + 1])
        if cache is not None:
            cache.append((gates, hidden_proj[2]))
    return states


def _output_probabilities(weights: GruWeights, states: np.ndarray) -> np.ndarray:
    """Return the softmax of both directions' summed logits, by label, position and window."""
    _, n_steps, n_windows, n_hidden = states.shape
    dir_logits = weights.to_label @ states.reshape(2, -1, n_hidden).swapaxes(1, 2)
    forward_logits, backward_logits = dir_logits.reshape(2, -1, n_steps, n_windows)[
        :, :, 1:
    ]
    scores = forward_logits + backward_logits[:, ::-1] + weights.label_bias[:, :, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores
