"""A bidirectional GRU (Cho et al., 2014) with attention pooling and a logistic output, in NumPy.

Inputs have shape (steps, batch size, features). There are no separate gate biases: non-padding
inputs include a constant feature and padding is all zeros, so a zero hidden state stays zero
across padding.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights, with a negative output bias to suit a rare positive class."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "bias": np.full(1, -2, np.float32),
    }


class ForwardPass:
    """Compute ``logits`` for a batch. Set ``learning`` to cache activations for backpropagation."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        attention_mask: np.ndarray,
        learning=False,
    ):
        self._weights = weights
        self._inputs = inputs
        self._gates = ([], [])
        steps, batch_size, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[-1]
        states = np.empty((steps, 2, hidden_size, batch_size), inputs.dtype)
        for direction, order in enumerate((range(steps), reversed(range(steps)))):
            state = np.zeros((hidden_size, batch_size), inputs.dtype)
            for step in order:
                input_proj = (weights["input"][direction] @ inputs[step].T).reshape(
                    3, hidden_size, batch_size
                )
                hidden_proj = (weights["recurrent"][direction] @ state).reshape(
                    3, hidden_size, batch_size
                )
                reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
                candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
                if learning:
                    self._gates[direction].append(
                        (step, state, reset, update, candidate, hidden_proj[2])
                    )
                states[step, direction] = state = candidate + update * (
                    state - candidate
                )

        self._states = states.reshape(steps, 2 * hidden_size, batch_size)
        attention_scores = np.where(
            attention_mask, weights["attention"] @ self._states, -np.inf
        )
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so it can be applied to each hidden state before pooling.
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the weight and input gradients."""
        weights, (steps, batch_size, _) = self._weights, self._inputs.shape
        d_step_logits = self._attention * d_logits
        d_attention_scores = d_step_logits * (self._votes - self._pooled)
        grads = {
            "input": np.zeros_like(weights["input"]),
            "recurrent": np.zeros_like(weights["recurrent"]),
            "attention": np.einsum("sn,shn->h", d_attention_scores, self._states),
            "output": np.einsum("sn,shn->h", d_step_logits, self._states),
            "bias": d_logits.sum(keepdims=True),
        }
        d_states = d_step_logits[:, None] * weights["output"][:, None]
        d_states += d_attention_scores[:, None] * weights["attention"][:, None]
        d_states = d_states.reshape(steps, 2, -1, batch_size)
        d_inputs = np.zeros_like(self._inputs)

        for direction, gates in enumerate(self._gates):
            d_recurrent = 0
            for step, prev_state, reset, update, candidate, hidden_proj in reversed(
                gates
            ):
                d_state = d_states[step, direction] + d_recurrent
                d_candidate = d_state * (1 - update) * (1 - candidate**2)
                d_update = d_state * (prev_state - candidate) * update * (1 - update)
                d_reset = d_candidate * hidden_proj * reset * (1 - reset)
                d_input_proj = np.concatenate([d_reset, d_update, d_candidate])
                d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset])
                grads["input"][direction] += d_input_proj @ self._inputs[step]
                grads["recurrent"][direction] += d_hidden_proj @ prev_state.T
                d_inputs[step] += d_input_proj.T @ weights["input"][direction]
                d_recurrent = (
                    d_state * update + weights["recurrent"][direction].T @ d_hidden_proj
                )
        return grads, d_inputs


class Adam:
    """Adam optimiser (Kingma and Ba, ICLR 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, (exp_avg, exp_avg_sq) in self._moments.items():
            exp_avg += 0.1 * (grads[name] - exp_avg)
            exp_avg_sq += 0.01 * (grads[name] ** 2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rate * exp_avg / (1 - 0.9**self._steps) / denom
            )
