"""Task-local GRU language model with a class-factored softmax.

The cell follows Cho et al. (2014). The output layer follows Goodman, "Classes for Fast Maximum
Entropy Training" (2001): a symbol is encoded as `class * slots + slot`, and its probability is
P(class) * P(slot | class). Symbol 0 marks the end of a document and the start of the next.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from clickledger.llm import ragged

END = 0

_TOKENS_PER_WINDOW = 4096
_MIN_UPDATES = 100
_MAX_LOGIT = 60.0


@dataclass(frozen=True)
class NetworkShape:
    """Layer dimensions of a network."""

    hidden: int = 16
    classes: int = 32
    slots: int = 8


class Network:
    """GRU whose parameters are views of one flat vector, `values`, that tasks share and average."""

    def __init__(self, shape: NetworkShape, values: np.ndarray | None = None):
        hidden = shape.hidden
        classes = shape.classes
        slots = shape.slots
        shapes = [(classes * slots, hidden), (3, hidden, hidden), (3, hidden, hidden)]
        shapes += [(3, 1, hidden), (hidden, classes), (classes,)]
        shapes += [(classes, hidden, slots), (classes, slots)]
        offsets = ragged.lengths_to_offsets([np.prod(dims) for dims in shapes])
        self.shape = shape
        self.values = (
            np.zeros(offsets[-1], np.float32) if values is None else np.float32(values)
        )
        (
            self.embedding,
            self.from_input,  # this and the next two stack the update gate, reset gate, candidate
            self.from_state,
            self.gate_bias,
            self.class_weights,
            self.class_bias,
            self.slot_weights,
            self.slot_bias,
        ) = map(np.reshape, np.split(self.values, offsets[1:-1]), shapes)

    def __reduce__(self) -> tuple:
        return Network, (self.shape, self.values)

    @classmethod
    def from_counts(cls, shape: NetworkShape, symbol_counts: np.ndarray) -> "Network":
        """Initialize a network that predicts the unigram distribution regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(0)
        network.embedding[:] = rng.normal(0, 0.5, network.embedding.shape)
        for weights in (network.from_input, network.from_state):
            weights[:] = rng.normal(0, shape.hidden**-0.5, weights.shape)
        network.gate_bias[0, 0] = np.linspace(
            -1, 4, shape.hidden
        )  # short to long time scales
        counts = symbol_counts.reshape(shape.classes, shape.slots) + 1e-9
        network.class_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
        network.slot_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, window: int = _TOKENS_PER_WINDOW
    ) -> np.ndarray:
        """Return the natural log-likelihood of each document. Documents must end with `END`.

        Documents are batched in time-major order. The output layer runs once per `window` tokens.
        The hidden state carries across windows, so every token is conditioned on its full prefix.
        """
        order, step_offsets = ragged.time_major_order(offsets)
        inputs = np.roll(symbols, 1)[order]
        targets = symbols[order]
        table = self._input_table()
        state = np.zeros((len(offsets) - 1, self.shape.hidden), np.float32)
        log_probs = np.empty(len(symbols), np.float32)
        states = []
        pos = 0
        for start, end in pairwise(step_offsets.tolist()):
            state, _ = self._step(
                table.take(inputs[start:end], axis=1), state[: end - start]
            )
            states.append(state)
            if end - pos >= window or end == len(symbols):
                log_probs[order[pos:end]] = self._predict(
                    np.concatenate(states), targets[pos:end]
                )
                states, pos = [], end
        return ragged.segment_sum(log_probs, offsets, np.float64)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean loss and the final hidden state.

        `inputs` and `targets` have shape (steps, streams). Backpropagation is truncated at the
        window's first step, and the state is reset at the start of each document.
        """
        hidden = self.shape.hidden
        gates = self._input_table().take(inputs, axis=1)
        carry_mask = (inputs != END)[:, :, None].astype(np.float32)
        h_prev, h_next, h_proj = np.empty((3, *inputs.shape, hidden), np.float32)
        for step in range(len(inputs)):
            np.multiply(state, carry_mask[step], out=h_prev[step])
            state, h_proj[step] = self._step(gates[:, step], h_prev[step])
            h_next[step] = state

        grads = Network(self.shape)
        h_grad = h_next.reshape(-1, hidden)
        self._predict(h_grad, targets.ravel(), grads)
        h_grad = h_grad.reshape(h_next.shape)

        update, reset, candidate = gates
        candidate_deriv = (1 - update) * (1 - candidate * candidate)
        deltas = np.empty_like(gates)
        np.multiply(candidate_deriv, reset, out=deltas[2])
        np.multiply(deltas[2] * h_proj, 1 - reset, out=deltas[1])
        np.multiply(h_prev - candidate, update * (1 - update), out=deltas[0])
        deltas[:2] *= 2
        weights_t = np.ascontiguousarray(self.from_state.mT)
        for step in reversed(range(len(inputs))):
            deltas[:, step] *= h_grad[step]
            if step:
                prev_grad = (deltas[:, step] @ weights_t).sum(axis=0) + h_grad[
                    step
                ] * update[step]
                h_grad[step - 1] += prev_grad * carry_mask[step]

        flat_deltas = deltas.reshape(3, -1, hidden)
        grads.from_state[:] = h_prev.reshape(-1, hidden).T @ flat_deltas
        np.multiply(h_grad, candidate_deriv, out=deltas[2])
        grads.from_input[:] = (
            self.embedding.take(inputs.ravel(), axis=0).T @ flat_deltas
        )
        grads.gate_bias[:] = np.ones((1, inputs.size), np.float32) @ flat_deltas
        for unit, column in enumerate((flat_deltas @ self.from_input.mT).sum(axis=0).T):
            grads.embedding[:, unit] = np.bincount(
                inputs.ravel(), column, len(self.embedding)
            )
        return grads.values / inputs.size, state

    def _input_table(self) -> np.ndarray:
        return self.embedding @ self.from_input + self.gate_bias

    def _step(
        self, gates: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the candidate's recurrent term. Activates `gates` in place."""
        h_proj = state @ self.from_state
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += h_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5  # 0.5 * tanh(x) + 0.5 == sigmoid(2x)
        candidate += gates[1] * h_proj[2]
        np.tanh(candidate, out=candidate)
        return candidate + gates[0] * (state - candidate), h_proj[2]

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: "Network | None" = None
    ) -> np.ndarray:
        """Return the log-probability of each target.

        If `grads` is given, write the output layer's gradient to it and overwrite each state
        with the gradient of the loss with respect to that state.
        """
        order = np.argsort(targets.astype(np.uint16), kind="stable")
        classes, slots = np.divmod(targets[order], self.shape.slots)
        bounds = np.searchsorted(classes, np.arange(self.shape.classes + 1)).tolist()
        class_slices = [
            (i, slice(a, b)) for i, (a, b) in enumerate(pairwise(bounds)) if a < b
        ]
        h_sorted = states.take(order, axis=0)

        class_out = h_sorted @ self.class_weights
        class_out += self.class_bias
        slot_out = self.slot_bias.take(classes, axis=0)
        for class_id, rows in class_slices:
            slot_out[rows] += h_sorted[rows] @ self.slot_weights[class_id]
        train = grads is not None
        log_probs = np.empty(len(targets), np.float32)
        log_probs[order] = _softmax(class_out, classes, train) + _softmax(
            slot_out, slots, train
        )
        if train:
            ones = np.ones(len(targets), np.float32)
            grads.class_weights[:], grads.class_bias[:] = (
                h_sorted.T @ class_out,
                ones @ class_out,
            )
            h_grad = class_out @ self.class_weights.T
            for class_id, rows in class_slices:
                grads.slot_weights[class_id] = h_sorted[rows].T @ slot_out[rows]
                grads.slot_bias[class_id] = ones[rows] @ slot_out[rows]
                h_grad[rows] += slot_out[rows] @ self.slot_weights[class_id].T
            states[order] = h_grad
        return log_probs


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, start: Network, learning_rate: float, steps: int):
        self.network = Network(start.shape, start.values.copy())
        self.tokens = 0
        self._learning_rate = learning_rate
        self._steps = steps
        self._updates = 0
        self._mean, self._square = np.zeros((2, len(start.values)), np.float32)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over whole documents, split into parallel streams and windows."""
        num_streams = (
            min(_TOKENS_PER_WINDOW, len(symbols) // _MIN_UPDATES) // self._steps or 1
        )
        # Pad the last stream by wrapping around to the start, so that no symbol is dropped.
        targets = np.resize(symbols, (num_streams, -(-len(symbols) // num_streams)))
        inputs = np.resize(np.roll(symbols, 1), targets.shape)
        state = np.zeros((num_streams, self.network.shape.hidden), np.float32)
        for offset in range(0, targets.shape[1], self._steps):
            window = [
                seq[:, offset : offset + self._steps].T.copy()
                for seq in (inputs, targets)
            ]
            gradient, state = self.network.gradient(*window, state)
            self._update(gradient)
        self.tokens += len(symbols)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        rate = (
            self._learning_rate
            * (1 - 0.99**self._updates) ** 0.5
            / (1 - 0.9**self._updates)
        )
        self.network.values -= rate * self._mean / (np.sqrt(self._square) + 1e-5)


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return target log-probabilities. Overwrites `logits`, with the gradient if `compute_grad`."""
    target_indices = np.arange(len(targets)) * logits.shape[1] + targets
    if logits.max() > _MAX_LOGIT:
        logits -= logits.max(axis=1, keepdims=True)
    target_logits = logits.take(target_indices)
    exp_sums = np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32)
    if compute_grad:
        logits *= (1 / exp_sums)[:, None]
        logits.ravel()[target_indices] -= 1
    return target_logits - np.log(exp_sums)
