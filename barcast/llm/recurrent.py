"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, windows, features), and ``mask`` (steps, windows) marks the non-padding
steps. Hidden states keep windows on the last axis so that each gate is a contiguous block.
"""

import numpy as np

from barcast.llm.arrays import sigmoid
from barcast.llm.training import Parameters

HIDDEN_SIZE = 12

_DIRECTIONS = (slice(None), slice(None, None, -1))
_UPDATE = slice(0, HIDDEN_SIZE)
_RESET = slice(HIDDEN_SIZE, 2 * HIDDEN_SIZE)
_GATES = slice(0, 2 * HIDDEN_SIZE)
_CANDIDATE = slice(2 * HIDDEN_SIZE, 3 * HIDDEN_SIZE)


def initial_parameters(n_features: int, rng: np.random.Generator) -> Parameters:
    """Initialise hidden weights randomly and the scorer to zero, so predictions start at 0.5."""
    parameters = {
        "input": rng.normal(0, n_features**-0.5, (2, 3 * HIDDEN_SIZE, n_features)),
        "recurrent": rng.normal(
            0, 0.5 * HIDDEN_SIZE**-0.5, (2, 3 * HIDDEN_SIZE, HIDDEN_SIZE)
        ),
        "attention": rng.normal(0, 0.1, 2 * HIDDEN_SIZE),
        "scorer": np.zeros(2 * HIDDEN_SIZE),
        "scorer_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def log_odds(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the logit for each window."""
    return _attention_pool(
        parameters, _compute_hidden_states(parameters, inputs), mask
    )[0]


def gradients(
    parameters: Parameters,
    inputs: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> tuple[Parameters, np.ndarray]:
    """Compute parameter and input gradients of the mean weighted cross-entropy over windows."""
    caches = ([], [])
    states = _compute_hidden_states(parameters, inputs, caches)
    logits, attention, step_logits = _attention_pool(parameters, states, mask)
    d_logits = (weights * (sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)
    d_step_logits = attention * d_logits
    d_attn_logits = d_step_logits * (step_logits - logits)
    d_states = parameters["scorer"][:, None] * d_step_logits[:, None]
    d_states += parameters["attention"][:, None] * d_attn_logits[:, None]
    grads = {
        "input": np.zeros_like(parameters["input"]),
        "recurrent": np.zeros_like(parameters["recurrent"]),
        "attention": np.einsum("thb,tb->h", states, d_attn_logits),
        "scorer": np.einsum("thb,tb->h", states, d_step_logits),
        "scorer_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = np.zeros_like(inputs)
    for direction, order in enumerate(_DIRECTIONS):
        d_hidden = d_states[
            order, direction * HIDDEN_SIZE : (direction + 1) * HIDDEN_SIZE
        ]
        d_input_proj, d_recurrent = _backprop_through_time(
            parameters["recurrent"][direction], caches[direction], d_hidden
        )
        grads["recurrent"][direction] = d_recurrent
        grads["input"][direction] = (d_input_proj @ inputs[order]).sum(axis=0)
        d_inputs[order] += (
            d_input_proj.transpose(0, 2, 1) @ parameters["input"][direction]
        )
    return grads, d_inputs


def _compute_hidden_states(
    parameters: Parameters, inputs: np.ndarray, caches: tuple | None = None
) -> np.ndarray:
    """Return hidden states for both directions, saving activations to ``caches`` for backprop."""
    n_steps, n_windows, _ = inputs.shape
    states = np.empty((n_steps, 2, HIDDEN_SIZE, n_windows), inputs.dtype)
    for direction, order in enumerate(_DIRECTIONS):
        state = np.zeros((HIDDEN_SIZE, n_windows), inputs.dtype)
        for step in range(n_steps)[order]:
            input_proj = parameters["input"][direction] @ inputs[step].T
            hidden_proj = parameters["recurrent"][direction] @ state
            gates = sigmoid(input_proj[_GATES] + hidden_proj[_GATES])
            candidate = np.tanh(
                input_proj[_CANDIDATE] + gates[_RESET] * hidden_proj[_CANDIDATE]
            )
            if caches:
                caches[direction].append(
                    (state, gates, candidate, hidden_proj[_CANDIDATE])
                )
            state = states[step, direction] = candidate + gates[_UPDATE] * (
                state - candidate
            )
    return states.reshape(n_steps, 2 * HIDDEN_SIZE, n_windows)


def _attention_pool(
    parameters: Parameters, states: np.ndarray, mask: np.ndarray
) -> tuple:
    """Return pooled logits, attention weights and per-step logits.

    The scorer is linear, so it can be applied before pooling.
    """
    attn_logits = np.where(mask, parameters["attention"] @ states, -np.inf)
    attention = np.exp(attn_logits - attn_logits.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = parameters["scorer"] @ states + parameters["scorer_bias"]
    return (attention * step_logits).sum(axis=0), attention, step_logits


def _backprop_through_time(
    recurrent_weights: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple:
    """Return gradients of the input projections and recurrent weights for one direction."""
    d_input_proj = np.empty(
        (len(cache), 3 * HIDDEN_SIZE, d_states.shape[2]), d_states.dtype
    )
    d_recurrent = np.zeros_like(recurrent_weights)
    d_state = 0
    for step in reversed(range(len(cache))):
        prev_state, gates, candidate, candidate_proj = cache[step]
        d_state = d_state + d_states[step]
        d_preact = d_input_proj[step]
        d_preact[_CANDIDATE] = d_state * (1 - gates[_UPDATE]) * (1 - candidate**2)
        d_preact[_UPDATE] = d_state * (prev_state - candidate)
        d_preact[_RESET] = d_preact[_CANDIDATE] * candidate_proj
        d_preact[_GATES] *= gates * (1 - gates)
        d_hidden_proj = np.concatenate(
            [d_preact[_GATES], d_preact[_CANDIDATE] * gates[_RESET]]
        )
        d_recurrent += d_hidden_proj @ prev_state.T
        d_state = d_state * gates[_UPDATE] + recurrent_weights.T @ d_hidden_proj
    return d_input_proj, d_recurrent
