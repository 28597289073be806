"""A bidirectional GRU (Cho et al. 2014) with attention pooling.

The network takes a batch of equal-length sequences and outputs one logit per sequence. The batch
axis is last, so each time step is a few operations on contiguous rows. ``inputs`` has shape
(steps, features, batch). ``mask`` has shape (steps, batch) and is false for trailing padding.
"""

from __future__ import annotations

import numpy as np

from moodline.llm.learning import Parameters, sigmoid


def init_network(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Parameters:
    """Initialize random weights. Axis 0 is the direction; row order is update, reset, candidate."""
    network = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": rng.normal(0, 0.1, 2 * n_hidden),
        "output": rng.normal(0, 0.1, 2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in network.items()}


def logits(network: Parameters, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return one logit per sequence. A fully padded sequence gets the output bias."""
    return _apply_attention(
        network, _compute_hidden_states(network, inputs, mask), mask
    )[0]


def compute_gradients(
    network: Parameters, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Return the gradients of the mean log loss with respect to the parameters and the inputs."""
    cache: list[tuple[np.ndarray, ...]] = []
    states = _compute_hidden_states(network, inputs, mask, cache)
    outputs, weights, values = _apply_attention(network, states, mask)

    d_logits = (sigmoid(outputs) - labels.astype(outputs.dtype)) / len(labels)
    d_values = d_logits * weights
    d_scores = d_values * (values - (weights * values).sum(axis=0))
    d_states = network["output"][:, None] * d_values[:, None]
    d_states += network["attention"][:, None] * d_scores[:, None]

    n_hidden = network["recurrent"].shape[2]
    d_states = np.stack([d_states[:, :n_hidden], d_states[::-1, n_hidden:]], axis=1)
    d_input_proj = np.empty((len(inputs), 2, 3 * n_hidden, len(labels)), inputs.dtype)
    d_recurrent = np.zeros_like(network["recurrent"])
    d_state = 0
    for step in reversed(range(len(inputs))):
        prev_state, update, reset, candidate, hidden_proj = cache[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj[step] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_recurrent += d_hidden_proj @ prev_state.mT
        d_state = d_state * (1 - update) + network["recurrent"].mT @ d_hidden_proj

    d_inputs = network["input"].mT @ d_input_proj
    return {
        "input": (d_input_proj @ _stack_bidirectional(inputs).mT).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "attention": np.einsum("thb,tb->h", states, d_scores),
        "output": np.einsum("thb,tb->h", states, d_values),
        "output_bias": d_logits.sum(keepdims=True),
    }, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(sequences: np.ndarray) -> np.ndarray:
    return np.stack([sequences, sequences[::-1]], axis=1)


def _compute_hidden_states(
    network: Parameters, inputs: np.ndarray, mask: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return both directions' hidden states at each step. Padding leaves the state unchanged."""
    n_hidden = network["recurrent"].shape[2]
    state = np.zeros((2, n_hidden, inputs.shape[2]), inputs.dtype)
    states = np.empty((len(inputs), 2 * n_hidden, inputs.shape[2]), inputs.dtype)
    step_mask = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
    for step, features in enumerate(_stack_bidirectional(inputs)):
        input_proj = network["input"] @ features
        input_proj += network["gate_bias"]
        hidden_proj = network["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        update = gates[:, :n_hidden] * step_mask[step]
        reset = gates[:, n_hidden:]
        # Compute tanh via sigmoid, at less than half the cost of np.tanh.
        candidate = (
            2
            * sigmoid(
                2
                * (
                    input_proj[:, 2 * n_hidden :]
                    + reset * hidden_proj[:, 2 * n_hidden :]
                )
            )
            - 1
        )
        if cache is not None:
            cache.append(
                (state, update, reset, candidate, hidden_proj[:, 2 * n_hidden :])
            )
        state = state + update * (candidate - state)
        states[step, :n_hidden], states[-1 - step, n_hidden:] = state
    return states


def _apply_attention(
    network: Parameters, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logits and the per-step attention weights and values."""
    scores = np.where(mask, network["attention"] @ states, -1e4)
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    values = network["output"] @ states
    return (weights * values).sum(axis=0) + network["output_bias"], weights, values
