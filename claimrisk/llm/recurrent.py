"""NumPy implementations of bidirectional LSTM and GRU layers, backpropagation and Adam.

Arrays have shape (time step, feature, batch), with one window per batch element. With the batch
axis last, one time step over both directions and hundreds of windows takes a single matrix
multiplication and a few operations on contiguous memory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

import numpy as np

Parameters = dict[str, np.ndarray]


def normal(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return rng.normal(0, scale, shape).astype(np.float32)


def _to_gates(activations: np.ndarray) -> None:
    """Rescale activations from [-1, 1] to [0, 1] in place. For tanh this is a logistic sigmoid."""
    activations *= 0.5
    activations += 0.5


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * gate * (1 - gate)


def _algebraic_sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute x / sqrt(1 + x^2), which resembles tanh but is several times faster on some CPUs."""
    denominator = np.square(values)
    denominator += 1
    return np.divide(values, np.sqrt(denominator, out=denominator), out=denominator)


def _algebraic_sigmoid_derivative(activations: np.ndarray) -> np.ndarray:
    complement = np.maximum(1 - activations**2, 0)
    return complement * np.sqrt(complement)


class Bidirectional(ABC):
    """Base class for bidirectional RNN layers. Caches the last forward pass if ``learning`` is set.

    For each direction, ``weights`` maps the previous output, a constant 1 for the bias and the
    input to four pre-activations per hidden unit.
    """

    def __init__(self, weights: np.ndarray, learning: bool = False) -> None:
        self.weights, self.learning = weights, learning
        self.hidden = weights.shape[1] // 4

    @abstractmethod
    def _step(
        self, preacts: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Run one time step and return the output, next state and cache for ``_step_back``."""

    @abstractmethod
    def _step_back(
        self, cache: tuple, d_output: np.ndarray, d_state: np.ndarray
    ) -> tuple:
        """Return the gradients with respect to the four pre-activations and the previous state."""

    def _four(self, preacts: np.ndarray) -> np.ndarray:
        return preacts.reshape(2, 4, self.hidden, -1).swapaxes(0, 1)

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        """Return both directions' outputs at every step, concatenated along the feature axis."""
        (steps, input_size, batch_size), hidden_size = inputs.shape, self.hidden
        cell_inputs = np.empty(
            (steps + 1, 2, hidden_size + 1 + input_size, batch_size), self.weights.dtype
        )
        cell_inputs[0, :, :hidden_size], cell_inputs[:, :, hidden_size] = 0, 1
        (
            cell_inputs[:-1, 0, hidden_size + 1 :],
            cell_inputs[:-1, 1, hidden_size + 1 :],
        ) = (inputs, inputs[::-1])
        state, self._seen, self._memos = (
            np.zeros_like(cell_inputs[0, :, :hidden_size]),
            cell_inputs,
            [],
        )
        for step in range(steps):
            cell_inputs[step + 1, :, :hidden_size], state, cache = self._step(
                self.weights @ cell_inputs[step], state
            )
            if self.learning:
                self._memos.append(cache)
        return np.concatenate(
            [cell_inputs[1:, 0, :hidden_size], cell_inputs[:0:-1, 1, :hidden_size]],
            axis=1,
        )

    def backward(self, d_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``d_outputs`` through time and return the input and weight gradients."""
        hidden_size, cell_inputs = self.hidden, self._seen
        d_outputs = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )
        d_cell_inputs = np.zeros_like(cell_inputs)
        d_weights = np.zeros_like(self.weights)
        d_state = np.zeros_like(d_outputs[0])
        weights_t = self.weights.swapaxes(1, 2)
        for step in reversed(range(len(d_outputs))):
            d_output = d_outputs[step] + d_cell_inputs[step + 1, :, :hidden_size]
            d_preacts, d_state = self._step_back(self._memos[step], d_output, d_state)
            d_preacts = np.concatenate(d_preacts, axis=1)
            d_weights += d_preacts @ cell_inputs[step].swapaxes(1, 2)
            d_cell_inputs[step] = weights_t @ d_preacts
        d_inputs = d_cell_inputs[:-1, :, hidden_size + 1 :]
        return d_inputs[:, 0] + d_inputs[::-1, 1], d_weights


class Lstm(Bidirectional):
    """Long short-term memory (Hochreiter and Schmidhuber 1997) with a forget gate.

    Uses the faster ``_algebraic_sigmoid`` activation, as it runs on every character of a corpus.
    """

    @staticmethod
    def initial(
        rng: np.random.Generator, input_size: int, hidden_size: int
    ) -> np.ndarray:
        weights = normal(
            rng,
            0.6 / np.sqrt(input_size + hidden_size),
            2,
            4 * hidden_size,
            hidden_size + 1 + input_size,
        )
        # Initialize the forget gate biases for memory timescales from a few steps to a few dozen.
        weights[:, hidden_size : 2 * hidden_size, hidden_size] = np.linspace(
            0, 1.5, hidden_size
        )
        return weights

    def _step(self, preacts, state):
        preacts = _algebraic_sigmoid(preacts)
        _to_gates(preacts[:, : 3 * self.hidden])
        input_gate, forget_gate, output_gate, candidate = self._four(preacts)
        cell = forget_gate * state
        cell += input_gate * candidate
        cell_act = _algebraic_sigmoid(cell)
        return (
            output_gate * cell_act,
            cell,
            (input_gate, forget_gate, output_gate, candidate, state, cell_act),
        )

    def _step_back(self, cache, d_output, d_state):
        input_gate, forget_gate, output_gate, candidate, prev_state, cell_act = cache
        d_cell = d_state + d_output * output_gate * _algebraic_sigmoid_derivative(
            cell_act
        )
        d_preacts = (
            d_cell * candidate * _algebraic_sigmoid_derivative(2 * input_gate - 1) / 2,
            d_cell
            * prev_state
            * _algebraic_sigmoid_derivative(2 * forget_gate - 1)
            / 2,
            d_output
            * cell_act
            * _algebraic_sigmoid_derivative(2 * output_gate - 1)
            / 2,
            d_cell * input_gate * _algebraic_sigmoid_derivative(candidate),
        )
        return d_preacts, d_cell * forget_gate


class Gru(Bidirectional):
    """Gated recurrent units (Cho et al. 2014).

    The reset gate applies only to the previous output, so the candidate state combines two
    pre-activations: a projection of the input and a projection of the previous output.
    """

    @staticmethod
    def _separate(weights: np.ndarray) -> np.ndarray:
        hidden_size = weights.shape[1] // 4
        weights[:, 2 * hidden_size : 3 * hidden_size, :hidden_size] = 0
        weights[:, 3 * hidden_size :, hidden_size + 1 :] = 0
        return weights

    @staticmethod
    def initial(
        rng: np.random.Generator, input_size: int, hidden_size: int
    ) -> np.ndarray:
        scale = 1 / np.sqrt(input_size + hidden_size)
        return Gru._separate(
            normal(rng, scale, 2, 4 * hidden_size, hidden_size + 1 + input_size)
        )

    def _step(self, preacts, state):
        gates = preacts[:, : 2 * self.hidden]
        _to_gates(np.tanh(gates, out=gates))
        reset_gate, update_gate, input_proj, state_proj = self._four(preacts)
        candidate = np.tanh(input_proj + reset_gate * state_proj)
        output = candidate + update_gate * (state - candidate)
        return output, output, (reset_gate, update_gate, state_proj, candidate, state)

    def _step_back(self, cache, d_output, d_state):
        reset_gate, update_gate, state_proj, candidate, prev_state = cache
        d_output = d_output + d_state
        d_candidate = d_output * (1 - update_gate) * (1 - candidate**2)
        d_reset = d_candidate * state_proj * _gate_derivative(reset_gate)
        d_update = d_output * (prev_state - candidate) * _gate_derivative(update_gate)
        return (
            d_reset,
            d_update,
            d_candidate,
            d_candidate * reset_gate,
        ), d_output * update_gate

    def backward(self, d_outputs):
        d_inputs, d_weights = super().backward(d_outputs)
        return d_inputs, self._separate(d_weights)


def lookup_embeddings(embeddings: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Map (step, batch) symbols to columns of ``embeddings``, shaped (step, feature, batch)."""
    return embeddings.take(symbols, axis=1).swapaxes(0, 1)


def sum_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum each feature (first axis) of ``values`` within each of ``num_groups`` groups."""
    sums = [
        np.bincount(group_ids.ravel(), feature.ravel(), num_groups)
        for feature in values
    ]
    return np.array(sums, values.dtype)


class Adam:
    """Adam (Kingma and Ba 2015) with gradient clipping and learning rate decay to 0 by ``steps``."""

    def __init__(
        self, parameters: Parameters, rate: float, steps: int, clip: float = 1.0
    ) -> None:
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.clip = clip
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self._done = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self.rate * min(1, 2 * (1 - self._done / self.steps))
        self._done += 1
        learning_rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        grad_norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
            ** 0.5
        )
        for name, gradient in gradients.items():
            gradient = gradient * (self.clip / max(grad_norm, self.clip))
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self.parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
