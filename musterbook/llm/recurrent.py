"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, feature, window), so each time step is a single matrix multiplication
across all windows. The first axis of the recurrent weights is the direction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for ``input_size`` features and ``hidden_size`` units per direction."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Run the forward pass and return each window's logit and a backward function.

    The backward function takes the gradient of the loss with respect to the logits and returns the
    gradients with respect to the weights and the inputs.
    """
    caches = [
        _forward_direction(weights, direction, inputs[order])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = np.concatenate(
        [cache[0][1:][order] for cache, order in zip(caches, _DIRECTIONS)], axis=1
    )
    scores = weights["attention"] @ states
    step_logits = weights["output"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = grad_logits * attention
        grad_scores = grad_step_logits * (step_logits - pooled)
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_scores[:, None]
        )
        direction_grads = []
        grad_inputs = np.zeros_like(inputs)
        for direction, (order, grad_hidden) in enumerate(
            zip(_DIRECTIONS, np.split(grad_states, 2, axis=1))
        ):
            grad_input_proj, grad_hidden_proj = _backprop_through_time(
                weights["recurrent"][direction], *caches[direction], grad_hidden[order]
            )
            grad_inputs[order] += weights["input"][direction].T @ grad_input_proj
            direction_grads.append(
                {
                    "input": np.tensordot(
                        grad_input_proj, inputs[order], ([0, 2], [0, 2])
                    ),
                    "recurrent": np.tensordot(
                        grad_hidden_proj, caches[direction][0][:-1], ([0, 2], [0, 2])
                    ),
                    "gate_bias": grad_input_proj.sum(axis=(0, 2))[:, None],
                }
            )
        gradients = {
            name: np.stack([grads[name] for grads in direction_grads])
            for name in direction_grads[0]
        }
        gradients["attention"] = np.einsum("tfw,tw->f", states, grad_scores)
        gradients["output"] = np.einsum("tfw,tw->f", states, grad_step_logits)
        gradients["output_bias"] = grad_logits.sum(keepdims=True)
        return gradients, grad_inputs

    return pooled + weights["output_bias"], backward


def _forward_direction(
    weights: Weights, direction: int, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one direction's hidden states and its reset, update and candidate activations.

    The hidden states include the initial zero state.
    """
    recurrent_weights = weights["recurrent"][direction]
    hidden_size = recurrent_weights.shape[1]
    states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[2]), inputs.dtype)
    gates = np.empty((len(inputs), 3 * hidden_size, inputs.shape[2]), inputs.dtype)
    for step, step_gates in enumerate(gates):
        np.matmul(weights["input"][direction], inputs[step], out=step_gates)
        step_gates += weights["gate_bias"][direction]
        hidden_proj = recurrent_weights @ states[step]
        reset_update = step_gates[: 2 * hidden_size]
        candidate = step_gates[2 * hidden_size :]
        reset_update += hidden_proj[: 2 * hidden_size]
        np.tanh(reset_update, out=reset_update)
        reset_update *= 0.5
        reset_update += 0.5
        candidate += reset_update[:hidden_size] * hidden_proj[2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        states[step + 1] = candidate + reset_update[hidden_size:] * (
            states[step] - candidate
        )
    return states, gates


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    states: np.ndarray,
    gates: np.ndarray,
    grad_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to the gates' input and hidden-state projections."""
    hidden_size = recurrent_weights.shape[1]
    reset, update, candidate = np.split(gates, 3, axis=1)
    d_candidate = (1 - update) * (1 - candidate**2)
    d_reset = (
        d_candidate
        * (recurrent_weights[2 * hidden_size :] @ states[:-1])
        * 2
        * reset
        * (1 - reset)
    )
    d_update = (states[:-1] - candidate) * 2 * update * (1 - update)
    grad_input_proj = np.stack([d_reset, d_update, d_candidate], axis=1)
    grad_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset], axis=1)
    grad_hidden = np.zeros_like(states[0])
    for step in reversed(range(len(gates))):
        grad_hidden += grad_states[step]
        grad_input_proj[step] *= grad_hidden
        grad_hidden_proj[step] *= grad_hidden
        grad_hidden = grad_hidden * update[
            step
        ] + recurrent_weights.T @ grad_hidden_proj[step].reshape(3 * hidden_size, -1)
    return grad_input_proj.reshape(gates.shape), grad_hidden_proj.reshape(gates.shape)


class Adam:
    """Adam optimizer with a learning rate that decays linearly to zero over ``steps``.

    Updates ``weights`` in place. ``slow`` maps weight names to learning rate multipliers, which may
    vary by row.
    """

    def __init__(
        self, weights: Weights, steps: int, learning_rate: float, slow: Weights
    ) -> None:
        self._weights = weights
        self._planned = steps
        self._steps = 0
        self._rates = {
            name: np.broadcast_to(learning_rate * slow.get(name, 1), values.shape)
            for name, values in weights.items()
        }
        self._means = dict.fromkeys(weights, 0.0)
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, sparse_rows: Mapping[str, np.ndarray]) -> None:
        """Apply one optimization step.

        For a table listed in ``sparse_rows``, the gradient covers only the given rows. These are
        updated without momentum, so the rest of the table adds no cost to the step.
        """
        self._steps += 1
        scale = (1 - 0.999**self._steps) ** 0.5 * (
            1 - self._steps / (self._planned + 1)
        )
        for name, grad in gradients.items():
            rows = sparse_rows.get(name, slice(None))
            second_moment = self._squares[name]
            second_moment[rows] += 0.001 * (grad**2 - second_moment[rows])
            if name not in sparse_rows:
                self._means[name] += 0.1 * (grad - self._means[name])
                grad = self._means[name] / (1 - 0.9**self._steps)
            update = (
                self._rates[name][rows]
                * scale
                * grad
                / (np.sqrt(second_moment[rows]) + 1e-8)
            )
            self._weights[name][rows] -= update
