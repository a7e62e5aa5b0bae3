"""NumPy implementation of a small gated recurrent unit (GRU) network with a class-factored softmax.

The cell follows Cho et al. (2014). The output layer predicts a class and then one of its members
(Goodman, 2001), so a prediction costs classes + members logits instead of their product. Sequences
are batched into parallel lanes and processed one window of time steps at a time, with the hidden
state carried over between windows.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from visitlake.llm.batches import concat_ranges

# End-of-sequence symbol. As an input, it resets the hidden state for the next sequence.
END = 0
_PADDING = -1

_SCORING_BATCH_SIZE = 1 << 13
_MAX_GRADIENT_NORM = 1.0
_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.99, 1e-5


class NetworkShape(NamedTuple):
    """Network dimensions. The defaults allow training on and scoring a full corpus on CPUs."""

    hidden_units: int = 8
    classes: int = 16
    members: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.members


class _Layers(NamedTuple):
    """Per-layer views of a flat vector. Gate rows are ordered update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray


def _get_layer_shapes(shape: NetworkShape) -> list[tuple[int, ...]]:
    width, classes, members = shape
    gate_shapes = [
        (width, shape.symbols),
        (3 * width, width),
        (3 * width, width),
        (3 * width, 1),
    ]
    output_shapes = [
        (classes, width),
        (classes, 1),
        (classes, members, width),
        (classes, members, 1),
    ]
    return gate_shapes + output_shapes


def _unpack_layers(vector: np.ndarray, shape: NetworkShape) -> _Layers:
    layer_shapes = _get_layer_shapes(shape)
    parts = np.split(vector, np.cumsum(list(map(math.prod, layer_shapes))))
    return _Layers(*map(np.reshape, parts, layer_shapes))


def initialize_weights(
    frequencies: np.ndarray, shape: NetworkShape, seed: int
) -> np.ndarray:
    """Return initial weights that predict the unigram `frequencies`, which must be positive."""
    size = sum(map(math.prod, _get_layer_shapes(shape)))
    width = shape.hidden_units
    weights = (
        np.random.default_rng(seed).normal(0, width**-0.5, size).astype(np.float32)
    )
    layers = _unpack_layers(weights, shape)
    by_class = frequencies.reshape(shape.classes, -1, 1)
    layers.gate_bias[:] = layers.to_class[:] = layers.to_member[:] = 0
    layers.gate_bias[:width] = 1
    layers.class_bias[:] = np.log(by_class.sum(axis=1) / by_class.sum())
    layers.member_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
    return weights


class Network:
    """A GRU network that holds its own copy of the flat `weights` vector."""

    def __init__(self, weights: np.ndarray, shape: NetworkShape):
        self.weights = weights.copy()
        self.shape = shape
        self.width = shape.hidden_units
        self.layers = _unpack_layers(self.weights, shape)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability given the earlier symbols in its sequence.

        The sequences are concatenated and delimited by `offsets`. Each must end with END.
        """
        lengths = np.diff(offsets)
        starts, lanes, n_steps = _pack_sequences(lengths)
        positions = concat_ranges(starts, lengths)
        packed = np.full(lanes * n_steps, _PADDING, np.int16)
        packed[positions] = symbols

        state = np.zeros((self.width, lanes), self.weights.dtype)
        log_probs = []
        for inputs, targets in _windows(
            packed.reshape(lanes, n_steps), _SCORING_BATCH_SIZE // lanes
        ):
            states, _ = self._forward(inputs, state)
            log_probs.append(self._output(states, targets)[0])
            state = states[-1]
        return np.concatenate(log_probs).T.ravel()[positions]

    def train(
        self,
        streams: Iterable[np.ndarray],
        lanes: int,
        window: int,
        learning_rate: float,
    ) -> int:
        """Run one Adam step per window of each stream and return the number of symbols processed."""
        exp_avg = np.zeros_like(self.weights)
        exp_avg_sq = np.zeros_like(self.weights)
        n_symbols = n_updates = 0
        for stream in streams:
            padded = np.pad(stream, (0, -len(stream) % lanes), constant_values=_PADDING)
            state = np.zeros((self.width, lanes), self.weights.dtype)
            for inputs, targets in _windows(padded.reshape(lanes, -1), window):
                _, gradient, state = self.backpropagate(inputs, targets, state)
                gradient /= max(
                    lanes * window, np.linalg.norm(gradient) / _MAX_GRADIENT_NORM
                )
                n_updates += 1
                exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
                exp_avg_sq += (1 - _SMOOTHING) * (gradient * gradient - exp_avg_sq)
                denominator = (
                    np.sqrt(exp_avg_sq / (1 - _SMOOTHING**n_updates)) + _EPSILON
                )
                self.weights -= (
                    learning_rate / (1 - _MOMENTUM**n_updates) * exp_avg / denominator
                )
            n_symbols += len(stream)
        return n_symbols

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's total loss, its gradient (truncated at `state`) and the final state."""
        width, layers = self.width, self.layers
        gradient = np.zeros_like(self.weights)
        grads = _unpack_layers(gradient, self.shape)
        states, (embedded, cache) = self._forward(inputs, state)
        scores, d_states = self._output(states, targets, grads)

        d_input_proj = np.empty(
            (len(inputs), 3 * width, inputs.shape[1]), gradient.dtype
        )
        d_state = 0
        for step in reversed(range(len(inputs))):
            carry_mask, prev_state, gates, state_proj, candidate = cache[step]
            update = gates[:width]
            reset = gates[width:]
            d_gates = d_input_proj[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_gates[:width] = d_state * (prev_state - candidate)
            d_gates[width:-width] = d_candidate * state_proj
            d_gates[:-width] *= gates * (1 - gates)
            d_gates[-width:] = d_candidate * reset
            grads.from_state[:] += d_gates @ prev_state.T
            d_state = (d_state * update + layers.from_state.T @ d_gates) * carry_mask
            d_gates[-width:] = d_candidate

        grads.gate_bias[:, 0] = d_input_proj.sum(axis=0).sum(axis=1)
        grads.from_input[:] = (d_input_proj @ embedded.transpose(0, 2, 1)).sum(axis=0)
        d_embedded = layers.from_input.T @ d_input_proj
        symbols = inputs.ravel().astype(np.intp)
        for unit, unit_grad in enumerate(grads.embedding):
            unit_grad[:] = np.bincount(
                symbols, d_embedded[:, unit].ravel(), len(unit_grad)
            )
        return -float(scores.sum()), gradient, states[-1]

    def _forward(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Map (step, lane) inputs to (step, unit, lane) states and a cache for backpropagation."""
        width, layers = self.width, self.layers
        embedded = layers.embedding.take(inputs, axis=1).transpose(1, 0, 2)
        input_proj = layers.from_input @ embedded
        input_proj += layers.gate_bias
        states = np.empty(embedded.shape, state.dtype)
        cache = []
        for step, carry_mask in enumerate((inputs != END).astype(state.dtype)):
            prev_state = state * carry_mask
            state_proj = layers.from_state @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[step, :-width] + state_proj[:-width])
            )
            candidate = np.tanh(
                input_proj[step, -width:] + gates[width:] * state_proj[-width:]
            )
            state = np.add(
                candidate, gates[:width] * (prev_state - candidate), out=states[step]
            )
            cache.append(
                (carry_mask, prev_state, gates, state_proj[-width:], candidate)
            )
        return states, (embedded, cache)

    def _output(
        self, states: np.ndarray, targets: np.ndarray, grads: _Layers | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Score the targets. Given `grads`, fill its output layers and also return state gradients."""
        layers, flat = self.layers, targets.ravel()
        order = np.argsort(flat, kind="stable")[np.count_nonzero(flat == _PADDING) :]
        symbols = flat.take(order)
        classes = symbols // self.shape.members
        members = symbols - classes * self.shape.members
        bounds = classes.searchsorted(
            np.arange(self.shape.classes + 1, dtype=flat.dtype)
        ).tolist()
        class_slices = list(enumerate(map(slice, bounds, bounds[1:])))
        hidden = states.transpose(0, 2, 1).reshape(-1, self.width).take(order, axis=0)

        class_logits = layers.to_class @ hidden.T
        class_logits += layers.class_bias
        member_logits = np.empty((self.shape.members, len(order)), states.dtype)
        for class_id, rows in class_slices:
            logits = layers.to_member[class_id] @ hidden[rows].T
            np.add(logits, layers.member_bias[class_id], out=member_logits[:, rows])
        scores = np.zeros(len(flat), states.dtype)
        compute_grad = grads is not None
        class_log_probs = _softmax(class_logits, classes, compute_grad)
        scores[order] = class_log_probs + _softmax(member_logits, members, compute_grad)
        if not compute_grad:
            return scores.reshape(targets.shape), None

        grads.to_class[:], grads.class_bias[:, 0] = (
            class_logits @ hidden,
            class_logits.sum(axis=1),
        )
        # The extra row of zeros is the gradient for padded positions.
        d_hidden = np.zeros((len(order) + 1, self.width), states.dtype)
        np.matmul(class_logits.T, layers.to_class, out=d_hidden[:-1])
        for class_id, rows in class_slices:
            d_logits = member_logits[:, rows]
            grads.to_member[class_id] = d_logits @ hidden[rows]
            grads.member_bias[class_id, :, 0] = d_logits.sum(axis=1)
            d_hidden[rows] += d_logits.T @ layers.to_member[class_id]
        inverse_order = np.full(len(flat), len(order))
        inverse_order[order] = np.arange(len(order))
        d_states = d_hidden.take(inverse_order.reshape(targets.shape), axis=0)
        return scores.reshape(targets.shape), d_states.transpose(0, 2, 1)


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return the log probability of each column's target.

    Overwrites `logits` in place. If `compute_grad` is set, it then holds the gradient of the loss.
    """
    indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    flat = logits.reshape(-1)
    logits -= logits.max(axis=0)
    target_logits = flat.take(indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        flat[indices] -= 1
    return target_logits - np.log(sum_exp)


def _windows(
    symbols: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split (lane, step) symbols into windows of (step, lane) inputs and targets."""
    targets = np.ascontiguousarray(symbols.T)
    inputs = np.full_like(targets, END)
    inputs[1:] = np.maximum(targets[:-1], END)
    for start in range(0, len(targets), window_size):
        yield inputs[start : start + window_size], targets[start : start + window_size]


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Pack sequences, longest first, into the shortest lane. Return (starts, lanes, n_steps)."""
    lanes = int(min(lengths.sum() // lengths.max(), _SCORING_BATCH_SIZE // 8))
    lane_heap = [(0, lane) for lane in range(lanes)]
    positions = np.empty((len(lengths), 2), np.int64)
    for sequence in np.argsort(-lengths, kind="stable"):
        offset, lane = positions[sequence] = lane_heap[0]
        heapq.heapreplace(lane_heap, (offset + int(lengths[sequence]), lane))
    n_steps = max(lane_heap)[0]
    return positions[:, 1] * n_steps + positions[:, 0], lanes, n_steps
