"""A gated recurrent network that predicts a stream of units, for one task's share of the text.

Unit 0 ends a document, and reading it clears the state. The output is factored: a softmax over
classes, then one over the slots of the unit's class. Unit ``u`` is in class ``u % classes``. The
recurrence keeps its lanes on the last axis, as numpy is fastest along long rows.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np

from wagemill.llm.arrays import lengths_to_offsets, concat_ranges

END = 0

Weights = dict[str, np.ndarray]

_MAX_LANES = 512
_SCORING_BATCH_SIZE = 1 << 13
_LOG2_E = math.log2(math.e)
_MAX_SAFE_LOGIT = 110
_HALF = np.array(0.5, np.float32)


def init_weights(counts: np.ndarray, classes: int, hidden: int, seed: int) -> Weights:
    """Small random weights, with output biases that make the network start as a unigram model."""
    random = np.random.default_rng(seed)
    by_class = (counts + 0.5).reshape(-1, classes).T
    gate_bias = np.zeros((3 * hidden, 1))
    # From the start, some cells hold on to the past for a word, and others for dozens.
    gate_bias[hidden : 2 * hidden, 0] = np.linspace(-2, 3, hidden)
    weights = {
        "embedding": random.normal(0, 0.3, (hidden, len(counts))),
        "input": random.normal(0, hidden**-0.5, (3 * hidden, hidden)),
        "recurrent": random.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
        "gate_bias": gate_bias,
        "class": np.zeros((classes, hidden)),
        "class_bias": np.log(by_class.sum(axis=1) / by_class.sum())[:, None],
        "slot": np.zeros((*by_class.shape, hidden)),
        "slot_bias": np.log(by_class / by_class.sum(axis=1, keepdims=True))[:, :, None],
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _embed_inputs(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Each input's embedding along the last axis, and then a one that picks up the bias."""
    table = weights["embedding"]
    return np.vstack([table, np.ones_like(table[:1])]).T.copy().take(inputs, axis=0)


def _gru_forward(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, list]:
    """Run the cell over ``inputs``, which has a row per step and a column per lane.

    Returns the state after each step, and what each leaves for the backward pass. The gates use
    ``sigmoid(x) = (1 + tanh(x / 2)) / 2``, with the inner half folded into their weights.
    """
    hidden, steps = len(state), []
    halving = np.repeat(np.array([0.5, 0.5, 1], state.dtype), hidden)[:, None]
    incoming = halving * _with_bias(weights["input"], weights["gate_bias"])
    recurrent = halving * weights["recurrent"]
    driven = incoming @ _embed_inputs(weights, inputs).transpose(0, 2, 1)
    states = np.empty((len(inputs), *state.shape), state.dtype)
    restarts = (inputs == END).any(axis=1).tolist()
    for at, (gates, candidate) in enumerate(
        zip(driven[:, :-hidden], driven[:, -hidden:])
    ):
        before = (
            state * (inputs[at] != END).astype(state.dtype) if restarts[at] else state
        )
        feedback = recurrent.dot(before)
        recalled = feedback[-hidden:]
        gates += feedback[:-hidden]
        np.tanh(gates, gates)
        gates *= _HALF
        gates += _HALF
        candidate += gates[:hidden] * recalled
        np.tanh(candidate, candidate)
        state = np.subtract(before, candidate, states[at])
        state *= gates[hidden:]
        state += candidate
        steps.append((before, gates, recalled, candidate))
    return states, steps


def _with_bias(matrix: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return np.concatenate([matrix, bias], axis=-1)


class _HierarchicalSoftmax:
    """Both softmaxes at some positions. These are sorted by class, for one product per class."""

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        self._weights, self._shape = weights, states.shape
        slots, classes = np.divmod(targets.ravel(), len(weights["class"]))
        self._order = np.argsort(classes.astype(np.int16), kind="stable")
        self._bounds = lengths_to_offsets(
            np.bincount(classes, minlength=len(weights["class"]))
        ).tolist()
        rows = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
        rows[:, :, :-1] = states.transpose(0, 2, 1)
        self._rows = rows.reshape(targets.size, -1).take(self._order, axis=0)
        columns = np.arange(targets.size)
        self._chosen = [
            labels[self._order] * targets.size + columns for labels in (classes, slots)
        ]

        # Scores are in bits, as powers of two are the cheaper ones.
        to_class = _LOG2_E * _with_bias(weights["class"], weights["class_bias"])
        to_slot = _LOG2_E * _with_bias(weights["slot"], weights["slot_bias"])
        of_slot = np.empty((to_slot.shape[1], targets.size), states.dtype)
        for number, some in self._by_class():
            np.matmul(to_slot[number], self._rows[some].T, out=of_slot[:, some])
        self._odds = (to_class @ self._rows.T, of_slot)
        self._totals = []
        total = 0
        for scores, chosen, matrix in zip(
            self._odds, self._chosen, (to_class, to_slot)
        ):
            # States lie between -1 and 1, so the weights tell whether a score could overflow.
            if np.abs(matrix).sum(axis=-1).max() > _MAX_SAFE_LOGIT:
                scores -= scores.max(axis=0)
            picked = scores.take(chosen)
            self._totals.append(np.exp2(scores, scores).sum(axis=0))
            total += picked - np.log2(self._totals[-1])
        self.log_probabilities = np.empty_like(total)
        self.log_probabilities[self._order] = total / _LOG2_E

    def _by_class(self) -> Iterator[tuple[int, slice]]:
        return enumerate(map(slice, self._bounds[:-1], self._bounds[1:]))

    def backward(self) -> tuple[Weights, np.ndarray]:
        """The gradients of the negative log-likelihood for the output weights and the states."""
        for odds, total, chosen in zip(self._odds, self._totals, self._chosen):
            odds *= 1 / total
            odds.ravel()[chosen] -= 1
        of_class, of_slot = self._odds
        of_rows = of_class.T @ self._weights["class"]
        per_class = []
        for number, some in self._by_class():
            per_class.append(of_slot[:, some] @ self._rows[some])
            of_rows[some] += of_slot[:, some].T @ self._weights["slot"][number]
        gradients = {}
        for name, joined in (
            ("class", of_class @ self._rows),
            ("slot", np.array(per_class)),
        ):
            gradients[name], gradients[f"{name}_bias"] = (
                joined[..., :-1],
                joined[..., -1:],
            )
        places = np.empty_like(self._order)
        places[self._order] = np.arange(len(places))
        steps, hidden, lanes = self._shape
        of_states = of_rows.take(places, axis=0).reshape(steps, lanes, hidden)
        return gradients, of_states.transpose(0, 2, 1)


def window_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Backpropagate through one window. Returns its loss, the gradients and the last state."""
    hidden = len(state)
    states, steps = _gru_forward(weights, inputs, state)
    output = _HierarchicalSoftmax(weights, states, targets)
    gradients, of_states = output.backward()

    embedded = _embed_inputs(weights, inputs)
    carried = np.zeros_like(state)
    of_embedded = np.empty((hidden, *inputs.shape), state.dtype)
    of_drive = np.empty((3 * hidden, state.shape[1]), state.dtype)
    of_reset, of_update, of_candidate = np.split(of_drive, 3)
    of_incoming = of_recurrent = 0
    for at, (before, gates, recalled, candidate) in reversed(list(enumerate(steps))):
        closed = 1 - gates
        carried += of_states[at].copy()
        np.multiply(carried * closed[hidden:], 1 - candidate * candidate, of_candidate)
        np.multiply(of_candidate, recalled, of_reset)
        np.multiply(carried, before - candidate, of_update)
        closed *= gates
        of_drive[:-hidden] *= closed
        of_incoming += of_drive @ embedded[at]
        np.matmul(weights["input"].T, of_drive, out=of_embedded[:, at])
        of_candidate *= gates[:hidden]
        of_recurrent += of_drive @ before.T
        carried *= gates[hidden:]
        carried += weights["recurrent"].T @ of_drive
        carried[:, inputs[at] == END] = 0

    units = inputs.ravel().astype(np.intp)
    count = weights["embedding"].shape[1]
    rows = [np.bincount(units, row.ravel(), count) for row in of_embedded]
    gradients |= {
        "embedding": np.array(rows, state.dtype),
        "input": of_incoming[:, :-1],
        "gate_bias": of_incoming[:, -1:],
        "recurrent": of_recurrent,
    }
    return -output.log_probabilities.sum(), gradients, states[-1]


class Trainer:
    """Adam with backpropagation truncated to windows. The state runs on between windows."""

    def __init__(self, weights: Weights, window: int, rate: float) -> None:
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._window = window
        self._rate = rate
        self._updates = 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def learn(self, units: np.ndarray, min_updates: int = 48) -> None:
        """Learn from every unit of some whole documents, cut into lanes that run side by side."""
        lanes = int(np.clip(len(units) // (self._window * min_updates), 4, _MAX_LANES))
        shape = (lanes, -(-len(units) // lanes))
        inputs, targets = (
            np.resize(row, shape).T.copy() for row in (np.roll(units, 1), units)
        )
        state = np.zeros((self.weights["class"].shape[1], lanes), np.float32)
        for at in range(0, len(inputs), self._window):
            some = slice(at, at + self._window)
            _, gradients, state = window_gradients(
                self.weights, inputs[some], targets[some], state
            )
            self._update(gradients, self._window * lanes)

    def _update(self, gradients: Weights, positions: int) -> None:
        self._updates += 1
        # Gradients over fewer positions are noisier, and get smaller steps.
        rate = self._rate * min(1, positions / 1024) ** 0.5
        rate *= (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        for name, (mean, square) in self._moments.items():
            gradient = np.clip(gradients[name] / positions, -1, 1)
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            self.weights[name] -= rate * mean / (np.sqrt(square) + 1e-5)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack whole documents into lanes of even length. Returns each one's lane and first step."""
    count = int(np.clip(-(-lengths.sum() // lengths.max()), 1, _MAX_LANES))
    filled = [(0, lane) for lane in range(count)]
    lanes, starts = np.empty((2, len(lengths)), np.int64)
    for doc in np.argsort(-lengths, kind="stable").tolist():
        starts[doc], lanes[doc] = start, lane = filled[0]
        heapq.heapreplace(filled, (start + int(lengths[doc]), lane))
    return lanes, starts


def log_likelihoods(
    weights: Weights, units: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The natural log-probability of each of some documents, whose units lie end to end.

    A document stays in one lane, and its state is carried from window to window to its end.
    """
    lanes, starts = _pack_sequences(lengths)
    width = lanes.max() + 1
    cells = concat_ranges(starts, lengths) * width + np.repeat(lanes, lengths)
    targets = np.full(((starts + lengths).max(), width), END, units.dtype)
    targets.ravel()[cells] = units
    inputs = np.roll(targets, 1, axis=0)

    state = np.zeros((weights["class"].shape[1], width), weights["class"].dtype)
    window = min(_SCORING_BATCH_SIZE // width, 1024)
    scored = []
    for at in range(0, len(targets), window):
        states, _ = _gru_forward(weights, inputs[at : at + window], state)
        scored.append(
            _HierarchicalSoftmax(
                weights, states, targets[at : at + window]
            ).log_probabilities
        )
        state = states[-1]
    return np.add.reduceat(
        np.concatenate(scored)[cells], lengths_to_offsets(lengths)[:-1], dtype=float
    )
