"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, direction, feature, window). The backward direction processes the steps in
reverse, so both directions can run in the same loop.
"""

from itertools import pairwise

import numpy as np

from shelfcast.llm.learning import Parameters

ATTENTION_MASK_VALUE = np.float32(-1e9)


def init_parameters(
    n_inputs: int, n_hidden: int, rng: np.random.Generator
) -> Parameters:
    """Initialize each direction's reset, update and candidate gates, plus attention and output."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    biases = {"gate_bias": np.zeros((2, 3 * n_hidden, 1)), "output_bias": np.zeros(1)}
    return {
        name: values.astype(np.float32) for name, values in (weights | biases).items()
    }


def _flip_backward_direction(per_direction: np.ndarray) -> np.ndarray:
    """Reverse the backward direction's steps, converting between processing and text order."""
    return np.stack([per_direction[:, 0], per_direction[::-1, 1]], axis=1)


class ForwardPass:
    """A forward pass over equal-length windows; `logits` has one value per window.

    `inputs` has shape (step, window, feature). Attention masks out steps where `is_word` is false.
    """

    def __init__(self, parameters: Parameters, inputs: np.ndarray, is_word: np.ndarray):
        n_steps, n_windows, _ = inputs.shape
        n_hidden = parameters["recurrent"].shape[2]
        self._parameters = parameters
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._gates = parameters["input"] @ self._inputs.mT
        self._gates += parameters["gate_bias"]
        self._states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
        for gates, (state, next_state) in zip(
            self._gates, pairwise(self._states), strict=True
        ):
            hidden_proj = parameters["recurrent"] @ state
            reset_update = gates[:, : 2 * n_hidden]
            candidate = gates[:, 2 * n_hidden :]
            reset_update += hidden_proj[:, : 2 * n_hidden]
            # Compute sigmoid(2x) in place as (1 + tanh(x)) / 2.
            np.tanh(reset_update, out=reset_update)
            reset_update += 1
            reset_update *= 0.5
            candidate += reset_update[:, :n_hidden] * hidden_proj[:, 2 * n_hidden :]
            np.tanh(candidate, out=candidate)
            np.add(
                candidate,
                reset_update[:, n_hidden:] * (state - candidate),
                out=next_state,
            )
        self._context = _flip_backward_direction(self._states[1:]).reshape(
            n_steps, 2 * n_hidden, n_windows
        )
        energies = np.where(
            is_word, parameters["attention"] @ self._context, ATTENTION_MASK_VALUE
        )
        self._attention = np.exp(energies - energies.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._readings = parameters["output"] @ self._context
        self._pooled = (self._attention * self._readings).sum(axis=0)
        self.logits = self._pooled + parameters["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate through time and return the parameter gradients and input gradients."""
        parameters = self._parameters
        n_hidden = self._states.shape[2]
        grad_step_logits = grad_logits * self._attention
        grad_energies = grad_step_logits * (self._readings - self._pooled)
        grad_context = parameters["output"][:, None] * grad_step_logits[:, None]
        grad_context += parameters["attention"][:, None] * grad_energies[:, None]
        grad_outputs = _flip_backward_direction(
            grad_context.reshape(self._states[1:].shape)
        )

        prev_states = self._states[:-1]
        reset, update, candidate = np.split(self._gates, 3, axis=2)
        hidden_proj = parameters["recurrent"][:, 2 * n_hidden :] @ prev_states
        candidate_deriv = (1 - update) * (1 - candidate**2)
        reset_deriv = candidate_deriv * hidden_proj * 2 * reset * (1 - reset)
        update_deriv = (prev_states - candidate) * 2 * update * (1 - update)
        grad_gates = np.concatenate(
            [reset_deriv, update_deriv, candidate_deriv], axis=2
        )
        grad_hidden_proj = np.concatenate(
            [reset_deriv, update_deriv, candidate_deriv * reset], axis=2
        )
        grad_state = np.zeros_like(prev_states[0])
        for step in reversed(range(len(prev_states))):
            grad_state += grad_outputs[step]
            grad_state_per_gate = np.concatenate([grad_state] * 3, axis=1)
            grad_gates[step] *= grad_state_per_gate
            grad_hidden_proj[step] *= grad_state_per_gate
            grad_state = (
                grad_state * update[step]
                + parameters["recurrent"].mT @ grad_hidden_proj[step]
            )

        gradients = {
            "input": (grad_gates @ self._inputs).sum(axis=0),
            "recurrent": (grad_hidden_proj @ prev_states.mT).sum(axis=0),
            "gate_bias": grad_gates.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tfw,tw->f", self._context, grad_energies),
            "output": np.einsum("tfw,tw->f", self._context, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, _flip_backward_direction(
            grad_gates.mT @ parameters["input"]
        ).sum(axis=1)
