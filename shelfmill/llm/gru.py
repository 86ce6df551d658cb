"""Forward and backward passes of a bidirectional GRU with attention pooling, in NumPy.

The last array axis is the batch dimension, with one entry per window. Both directions are computed in the same step.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Randomly initialise both directions' reset, update and candidate gates, and the attention and output layers."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * n_hidden, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def run(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    training: bool = False,
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Compute one logit per window from `inputs` (step, input, window). `attention_mask` is False for padding.

    Also return a backward function, valid only when `training`, that maps the logit gradients to the weight and
    input gradients.
    """
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["recurrent"].shape[-1]
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
    activations = []
    for step in range(n_steps):
        input_proj = (
            weights["input"] @ bidirectional_inputs[step] + weights["gate_bias"]
        )
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
        reset, update, candidate_proj = (
            gates[:, :n_hidden],
            gates[:, n_hidden:],
            hidden_proj[:, -n_hidden:],
        )
        candidate = np.tanh(input_proj[:, -n_hidden:] + reset * candidate_proj)
        states[step + 1] = candidate + update * (states[step] - candidate)
        if training:
            activations.append((reset, update, candidate_proj, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = np.where(attention_mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_attention_scores = d_step_logits * (step_logits - pooled)
        d_outputs = weights["output"][:, None] * d_step_logits[:, None]
        d_outputs += weights["attention"][:, None] * d_attention_scores[:, None]
        d_states = np.stack(
            [d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1
        )

        d_input_proj, d_hidden_proj = np.empty(
            (2, n_steps, 2, 3 * n_hidden, n_windows), inputs.dtype
        )
        d_state = np.zeros_like(states[0])
        for step, (reset, update, candidate_proj, candidate) in reversed(
            list(enumerate(activations))
        ):
            d_state += d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            np.concatenate(
                [d_reset, d_update, d_candidate], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_reset, d_update, d_candidate * reset],
                axis=1,
                out=d_hidden_proj[step],
            )
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj[step]

        d_bidirectional_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ bidirectional_inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tsw,tw->s", outputs, d_attention_scores),
            "output": np.einsum("tsw,tw->s", outputs, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_bidirectional_inputs[:, 0] + d_bidirectional_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """Adam optimiser with decoupled weight decay (Loshchilov and Hutter, 2019). Updates `weights` in place."""

    def __init__(self, weights: Weights, decay: float):
        self._weights = weights
        self._decay = decay
        self._n_steps = 0
        self._moments = {
            name: np.zeros((2, *param.shape), param.dtype)
            for name, param in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._n_steps += 1
        bias_correction = (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param = self._weights[name]
            param -= learning_rate * (
                bias_correction * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
                + self._decay * param
            )
