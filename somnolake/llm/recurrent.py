"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape ``(steps, batch, features)``. Internally, the batch is the last axis and both directions run
together, so every operation works on long contiguous rows.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise each direction's update gate, reset gate and candidate weights, and the attention and output heads."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "heads": np.zeros((2, 2 * hidden_size)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return one logit per sequence. ``mask`` marks the non-padding steps; each sequence needs at least one."""
    return _attention_pool(
        weights, _concat_directions(_run_gru(weights, inputs, mask)), mask
    )[0]


def logits_with_gradient(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a backward function that maps logit gradients to weight and input gradients."""
    cache: list[tuple] = []
    states = _run_gru(weights, inputs, mask, cache)
    outputs = _concat_directions(states)
    pooled, attention, step_logits = _attention_pool(weights, outputs, mask)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_heads = np.stack(
            [d_step_logits * (step_logits - pooled + weights["bias"]), d_step_logits],
            axis=1,
        )
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        gradients["heads"] += (d_heads @ outputs.mT).sum(axis=0)
        gradients["bias"] += d_logits.sum()
        d_forward, d_backward = np.split(weights["heads"].T @ d_heads, 2, axis=1)
        d_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_inputs, d_state = np.zeros_like(inputs), 0
        for step in reversed(range(len(inputs))):
            positions = [step, -1 - step]
            prev_state = states[step]
            update, reset, hidden_proj, candidate = cache[step]
            d_state = (d_state + d_outputs[step]) * mask[positions, None]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            gradients["input"] += d_input_proj @ inputs[positions]
            gradients["recurrent"] += d_hidden_proj @ prev_state.mT
            gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            for position, d_input in zip(positions, d_input_proj.mT @ weights["input"]):
                d_inputs[position] += d_input
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
        return gradients, d_inputs

    return pooled, backward


def _run_gru(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, cache: list | None = None
) -> np.ndarray:
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
    float_mask = mask.astype(inputs.dtype)
    for step in range(seq_len):
        positions = [step, -1 - step]
        prev_state = states[step]
        input_proj = weights["input"] @ inputs[positions].mT + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ prev_state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        hidden_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * hidden_proj)
        np.multiply(
            prev_state + update * (candidate - prev_state),
            float_mask[positions, None],
            out=states[step + 1],
        )
        if cache is not None:
            cache.append((update, reset, hidden_proj, candidate))
    return states


def _concat_directions(states: np.ndarray) -> np.ndarray:
    """Concatenate the forward and backward hidden states, aligned in input order."""
    return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)


def _attention_pool(
    weights: Weights, outputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pool per-step logits with masked attention. The output layer is linear, so it can be applied before pooling."""
    scores, step_logits = (weights["heads"] @ outputs).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        (attention * step_logits).sum(axis=0) + weights["bias"],
        attention,
        step_logits,
    )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights, self.steps = weights, 0
        self.means, self.squares = (
            {name: np.zeros_like(values) for name, values in weights.items()}
            for _ in range(2)
        )

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Perform one optimisation step."""
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            denominator = np.sqrt(self.squares[name] / (1 - 0.99**self.steps)) + 1e-6
            self.weights[name] -= (
                learning_rate * self.means[name] / (1 - 0.9**self.steps) / denominator
            )
