"""A gated recurrent network over numbered units, with a class-factored softmax, in NumPy.

Unit ``u`` is member ``u % class_size`` of class ``u // class_size``, so a prediction costs two
small softmaxes instead of one over all units. Many streams of units advance side by side, a window
at a time. The state is carried from window to window, and gradients stop at a window's start.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from loanloom.llm.arrays import Ragged, sizes_to_offsets, concat_ranges

_SCORING_STREAMS = 512
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class NetworkShape:
    """The sizes of a network."""

    hidden: int = 16
    classes: int = 48
    class_size: int = 48

    @property
    def units(self) -> int:
        """The number of units that the network predicts. As an input, it marks a new sequence."""
        return self.classes * self.class_size

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        """The weight arrays. The last input of each layer is a constant 1, for its bias."""
        width = self.hidden
        return {
            "embedding": (self.units + 1, width),
            "from_input": (3 * width, width + 1),
            "from_state": (3 * width, width),
            "to_class": (self.classes, width + 1),
            "to_member": (self.classes, self.class_size, width + 1),
        }

    @property
    def size(self) -> int:
        """The number of weights."""
        return sum(map(math.prod, self.layers.values()))

    def split(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """The layers as views of one flat vector."""
        layers = self.layers
        parts = np.split(
            vector, np.cumsum([math.prod(size) for size in layers.values()])[:-1]
        )
        return {name: part.reshape(layers[name]) for name, part in zip(layers, parts)}

    def initial_weights(self, frequencies: np.ndarray) -> np.ndarray:
        """Weights that predict each unit by its frequency alone, whatever came before."""
        weights = np.zeros(self.size, np.float32)
        layers = self.split(weights)
        random = np.random.default_rng(0)
        for name in ("embedding", "from_input", "from_state"):
            layers[name][:] = random.normal(0, self.hidden**-0.5, layers[name].shape)
        # The update gates start with memories from one step to some dozens.
        layers["from_input"][: self.hidden, -1] = np.linspace(-1, 4, self.hidden)
        by_class = frequencies.reshape(self.classes, self.class_size)
        layers["to_class"][:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        layers["to_member"][..., -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return weights


class ForwardPass:
    """One forward pass over steps by streams of ``inputs`` and ``targets``, from a given state."""

    def __init__(
        self,
        layers: dict[str, np.ndarray],
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self._layers, self._inputs = layers, inputs
        self.last_state = self._recur(state)
        self._predict(targets.ravel())

    def _recur(self, state: np.ndarray) -> np.ndarray:
        layers, (steps, streams), width = self._layers, self._inputs.shape, len(state)
        self._embedded = np.ones((steps, streams, width + 1), state.dtype)
        self._embedded[..., :-1] = layers["embedding"].take(self._inputs, axis=0)
        self._continues = (self._inputs != len(layers["embedding"]) - 1).astype(
            state.dtype
        )
        self._gates = layers["from_input"] @ self._embedded.transpose(0, 2, 1)
        self._recalled = np.empty_like(self._gates)
        self._before = np.empty((steps, width, streams), state.dtype)
        after = np.ones((steps, width + 1, streams), state.dtype)
        for step, (gates, recalled) in enumerate(zip(self._gates, self._recalled)):
            before = np.multiply(state, self._continues[step], out=self._before[step])
            np.matmul(layers["from_state"], before, out=recalled)
            both = gates[: 2 * width]
            proposal = gates[2 * width :]
            both += recalled[: 2 * width]
            _sigmoid_inplace(both)
            proposal += both[width:] * recalled[2 * width :]
            np.tanh(proposal, out=proposal)
            state = np.subtract(before, proposal, out=after[step, :-1])
            state *= both[:width]
            state += proposal
        self._states = after.transpose(0, 2, 1).reshape(steps * streams, width + 1)
        return state

    def _predict(self, targets: np.ndarray) -> None:
        to_class = self._layers["to_class"]
        to_member = self._layers["to_member"]
        classes, members = np.divmod(targets, to_member.shape[1])
        self._order = classes.astype(np.uint16).argsort(kind="stable")
        self._sorted = self._states.take(self._order, axis=0)
        bounds = sizes_to_offsets(
            np.bincount(classes, minlength=len(to_class))
        ).tolist()
        self._spans = [(n, slice(*span)) for n, span in enumerate(pairwise(bounds))]
        every = np.arange(len(targets))
        self._true_class = classes[self._order].astype(np.intp) * len(every) + every
        self._true_member = members[self._order].astype(np.intp) * len(every) + every
        member_logits = np.empty((to_member.shape[1], len(targets)), to_member.dtype)
        for number, span in self._spans:
            np.matmul(
                to_member[number], self._sorted[span].T, out=member_logits[:, span]
            )
        self._class_odds = _softmax(to_class @ self._sorted.T)
        self._member_odds = _softmax(member_logits)

    def log_likelihoods(self) -> np.ndarray:
        """The natural logarithm of each target's probability, as steps by streams."""
        odds = self._class_odds.take(self._true_class).astype(np.float64)
        odds *= self._member_odds.take(self._true_member)
        result = np.empty(len(odds))
        result[self._order] = np.log(np.maximum(odds, np.finfo(np.float64).tiny))
        return result.reshape(self._inputs.shape)

    def backpropagate(self, gradients: dict[str, np.ndarray]) -> None:
        """Fill ``gradients`` for the sum of negative log-likelihoods. This uses the window up."""
        layers = self._layers
        class_errors = self._class_odds
        member_errors = self._member_odds
        class_errors.reshape(-1)[self._true_class] -= 1
        member_errors.reshape(-1)[self._true_member] -= 1
        gradients["to_class"][:] = class_errors @ self._sorted
        by_class = class_errors.T @ layers["to_class"]
        for number, span in self._spans:
            gradients["to_member"][number] = member_errors[:, span] @ self._sorted[span]
            by_class[span] += member_errors[:, span].T @ layers["to_member"][number]
        places = np.empty_like(self._order)
        places[self._order] = np.arange(len(places))
        errors = by_class.take(places, axis=0).reshape(*self._inputs.shape, -1)[
            ..., :-1
        ]
        self._back_through_time(errors.transpose(0, 2, 1).copy(), gradients)

    def _back_through_time(
        self, errors: np.ndarray, gradients: dict[str, np.ndarray]
    ) -> None:
        """Overwrite the gates and the recalled values with their errors, last step first."""
        layers, width = self._layers, errors.shape[1]
        carried = np.zeros_like(errors[0])
        for step in reversed(range(len(errors))):
            gates = self._gates[step]
            recalled = self._recalled[step]
            update, reset, proposal = gates.reshape(3, width, -1)
            error = errors[step] + carried
            passed = error * update
            taken = error - passed
            update *= taken * (self._before[step] - proposal)
            proposal[:] = taken * (1 - proposal * proposal)
            through_reset = proposal * reset
            reset[:] = through_reset * recalled[2 * width :] * (1 - reset)
            recalled[: 2 * width], recalled[2 * width :] = (
                gates[: 2 * width],
                through_reset,
            )
            carried = (passed + layers["from_state"].T @ recalled) * self._continues[
                step
            ]
        gradients["from_state"][:] = (
            self._recalled @ self._before.transpose(0, 2, 1)
        ).sum(axis=0)
        gradients["from_input"][:] = (self._gates @ self._embedded).sum(axis=0)
        input_errors = layers["from_input"][:, :-1].T @ self._gates
        inputs = self._inputs.ravel().astype(np.intp)
        embedding = gradients["embedding"]
        for column in range(width):
            weights = input_errors[:, column].ravel()
            embedding[:, column] = np.bincount(inputs, weights, len(embedding))


def _sigmoid_inplace(values: np.ndarray) -> None:
    """The logistic function, in place, by way of tanh, which cannot overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def _shift_inputs(sequences: Ragged, shape: NetworkShape) -> np.ndarray:
    """The unit before each one, and the mark of a new sequence before the first."""
    inputs = np.roll(sequences.values, 1)
    inputs[sequences.offsets[:-1]] = shape.units
    return inputs


def log_likelihoods(
    shape: NetworkShape, weights: np.ndarray, sequences: Ragged
) -> np.ndarray:
    """The natural log-likelihood of each whole sequence. None may be empty."""
    sizes = sequences.sizes
    streams = int(min(_SCORING_STREAMS, -(-sizes.sum() // sizes.max())))
    # Longest first into the emptiest stream, so that all streams end at about the same step.
    filled = [(0, stream) for stream in range(streams)]
    firsts = np.empty(len(sizes), np.int64)
    for row in np.argsort(-sizes).tolist():
        step, stream = filled[0]
        firsts[row] = step * streams + stream
        heapq.heapreplace(filled, (step + int(sizes[row]), stream))
    places = firsts.repeat(sizes) + streams * concat_ranges(0, sizes)
    inputs, targets = np.zeros((2, max(filled)[0], streams), sequences.values.dtype)
    inputs.reshape(-1)[places] = _shift_inputs(sequences, shape)
    targets.reshape(-1)[places] = sequences.values

    layers = shape.split(weights)
    scores = np.empty(inputs.shape)
    state = np.zeros((shape.hidden, streams), weights.dtype)
    steps = _SCORING_BATCH_SIZE // streams
    for start in range(0, len(inputs), steps):
        part = slice(start, start + steps)
        window = ForwardPass(layers, state, inputs[part], targets[part])
        state, scores[part] = window.last_state, window.log_likelihoods()
    return sequences.reduce(np.add, scores.take(places))


class Trainer:
    """Improves a copy of ``weights`` by truncated backpropagation and Adam."""

    def __init__(
        self,
        shape: NetworkShape,
        weights: np.ndarray,
        rate: float,
        window: int,
        streams: int,
    ) -> None:
        self.weights = weights.copy()
        self._shape = shape
        self._rate = rate
        self._window = window
        self._streams = streams
        self._gradient, self._mean, self._square = np.zeros(
            (3, len(weights)), weights.dtype
        )
        self._updates = 0

    def learn(self, sequences: Ragged) -> None:
        """Go once through ``sequences``, laid end to end and cut into streams of equal length."""
        shape, total = self._shape, len(sequences.values)
        streams = min(self._streams, -(-total // self._window))
        # The last stream is filled up with a few units from the start.
        size = (streams, -(-total // streams))
        inputs = np.resize(_shift_inputs(sequences, shape), size).T.copy()
        targets = np.resize(sequences.values, size).T.copy()
        layers = shape.split(self.weights)
        gradients = shape.split(self._gradient)
        state = np.zeros((shape.hidden, streams), self.weights.dtype)
        for start in range(0, len(inputs), self._window):
            part = slice(start, start + self._window)
            window = ForwardPass(layers, state, inputs[part], targets[part])
            state = window.last_state
            window.backpropagate(gradients)
            self._update()

    def _update(self) -> None:
        self._updates += 1
        # The small constant keeps idle weights' averages off the slow subnormal numbers.
        self._gradient += 1e-12
        self._mean += 0.1 * (self._gradient - self._mean)
        self._square += 0.01 * (self._gradient * self._gradient - self._square)
        rate = (
            self._rate * math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        )
        self.weights -= rate * self._mean / (np.sqrt(self._square) + 1e-2)
