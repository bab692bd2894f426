"""A small bidirectional LSTM with a conditional random field on top, which labels every character of a text.

Written in numpy. A text is read as classes of characters: digits count as one class, upper case as lower case.
Labels are 0 for no span, and for each kind of span one label for its first and one for its other characters.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
OTHER_LETTER, OTHER = 128, 129
CLASSES = np.arange(130)
CLASSES[48:58] = 48
CLASSES[65:91] += 32
NEVER = -1e4


def character_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where((points >= 0xC0) & (points < 0x2000), OTHER_LETTER, OTHER)
    return np.where(points < 128, CLASSES[np.minimum(points, 127)], letters)


def run_lstm(inputs: np.ndarray, table: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(outputs, gates, cells) over time; ``inputs`` has one row of character classes for each step."""
    steps, rows = inputs.shape
    size = len(recurrent)
    out, cells = (np.zeros((steps + 1, rows, size), table.dtype) for _ in range(2))
    gates = np.empty((steps, rows, 4 * size), table.dtype)
    for t in range(steps):
        g = table[inputs[t]] + out[t] @ recurrent
        # One tanh serves all gates, for sigmoid(x) = (1 + tanh(x / 2)) / 2.
        g[:, : 3 * size] *= 0.5
        np.tanh(g, out=g)
        g[:, : 3 * size] = 0.5 * g[:, : 3 * size] + 0.5
        gates[t] = g
        keep, new, show, value = np.split(g, 4, axis=1)
        cells[t + 1] = keep * cells[t] + new * value
        out[t + 1] = show * np.tanh(cells[t + 1])
    return out, gates, cells


def lstm_gradients(wanted: np.ndarray, inputs: np.ndarray, table: np.ndarray, recurrent: np.ndarray, run: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent weights, from those of the outputs."""
    out, gates, cells = run
    steps, size = len(inputs), len(recurrent)
    d_gates = np.empty_like(gates)
    d_out, d_cell = np.zeros_like(out[0]), np.zeros_like(out[0])
    for t in reversed(range(steps)):
        keep, new, show, value = np.split(gates[t], 4, axis=1)
        d_out = d_out + wanted[t]
        bent = np.tanh(cells[t + 1])
        d_cell = d_cell + d_out * show * (1 - bent**2)
        d_gates[t] = np.concatenate([
            d_cell * cells[t] * keep * (1 - keep), d_cell * value * new * (1 - new),
            d_out * bent * show * (1 - show), d_cell * new * (1 - value**2),
        ], axis=1)
        d_cell = d_cell * keep
        d_out = d_gates[t] @ recurrent.T
    flat = d_gates.reshape(-1, 4 * size)
    one_hot = np.zeros((len(table), inputs.size), table.dtype)
    one_hot[inputs.ravel(), np.arange(inputs.size)] = 1
    return one_hot @ flat, out[:-1].reshape(-1, size).T @ flat


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Weights: an input table and recurrent weights per direction, output weights and bias, and label transitions."""

    def __init__(self, kinds: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.labels = 2 * kinds + 1
        scale = 0.3
        self.weights = [draw.normal(scale=scale, size=s).astype(np.float32) for s in (
            (130, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (130, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (2 * HIDDEN, self.labels), (1, self.labels), (self.labels, self.labels))]
        self.allowed = np.zeros((self.labels, self.labels), np.float32)
        for k in range(kinds):  # a span goes on only after it began
            before = np.ones(self.labels, bool)
            before[[2 * k + 1, 2 * k + 2]] = False
            self.allowed[before, 2 * k + 2] = NEVER

    @property
    def transitions(self) -> np.ndarray:
        return self.weights[6] + self.allowed

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """(step, row, label) scores of each character, before transitions."""
        ahead, behind, out, bias = self.weights[:2], self.weights[2:4], self.weights[4], self.weights[5]
        forward = run_lstm(inputs, *ahead)[0][1:]
        backward = run_lstm(inputs[::-1], *behind)[0][:0:-1]
        return forward @ out[:HIDDEN] + backward @ out[HIDDEN:] + bias[0]

    def loss_and_gradients(self, inputs: np.ndarray, gold: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of the gold labels (step, row), by the forward-backward algorithm."""
        steps, rows = inputs.shape
        forward, backward = run_lstm(inputs, *self.weights[:2]), run_lstm(inputs[::-1], *self.weights[2:4])
        states = np.concatenate([forward[0][1:], backward[0][:0:-1]], axis=2)
        emit = (states @ self.weights[4] + self.weights[5][0]).astype(float)
        move = self.transitions.astype(float)
        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[0] = emit[0]
        for t in range(1, steps):
            alpha[t] = emit[t] + log_sum(alpha[t - 1][:, :, None] + move, 1)
        for t in reversed(range(steps - 1)):
            beta[t] = log_sum(move + (emit[t + 1] + beta[t + 1])[:, None, :], 2)
        total = log_sum(alpha[-1], 1)
        d_emit = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + move + (emit[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
        d_move = pairs.sum((0, 1))
        at = np.arange(rows)
        score = emit[np.arange(steps)[:, None], at, gold].sum() + move[gold[:-1], gold[1:]].sum()
        d_emit[np.arange(steps)[:, None], at, gold] -= 1
        np.subtract.at(d_move, (gold[:-1], gold[1:]), 1)
        d_emit = (d_emit / rows).astype(np.float32)
        d_states = d_emit @ self.weights[4].T
        flat = d_emit.reshape(-1, self.labels)
        return float((total.sum() - score) / rows), [
            *lstm_gradients(d_states[:, :, :HIDDEN], inputs, *self.weights[:2], forward),
            *lstm_gradients(d_states[::-1, :, HIDDEN:], inputs[::-1], *self.weights[2:4], backward),
            states.reshape(-1, 2 * HIDDEN).T @ flat, flat.sum(0, keepdims=True), (d_move / rows).astype(np.float32),
        ]

    def fit(self, inputs: np.ndarray, gold: np.ndarray, passes: int = 12, rows: int = 64, rate: float = 0.01, seed: int = 0) -> "Tagger":
        """Adam over shuffled batches; ``inputs`` and ``gold`` are (example, step)."""
        draw = np.random.default_rng(seed)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        batches = passes * -(-len(inputs) // rows)
        n = 0
        for _ in range(passes):
            order = draw.permutation(len(inputs))
            for some in np.array_split(order, -(-len(inputs) // rows)):
                _, gradients = self.loss_and_gradients(inputs[some].T, gold[some].T)
                n += 1
                size = max(1.0, float(np.sqrt(sum((g**2).sum() for g in gradients))) / 5)
                for i, g in enumerate(gradients):
                    g = g / size
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.99 * second[i] + 0.01 * g**2
                    step = rate * (1 - 0.9 * n / batches) * (first[i] / (1 - 0.9**n)) / (np.sqrt(second[i] / (1 - 0.99**n)) + 1e-6)
                    self.weights[i] = (self.weights[i] - step).astype(np.float32)
        return self

    def best_labels(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """The best label sequence (Viterbi) of each stretch of (step, label) scores, stretches of like length together."""
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(scores)
        order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
        for start in range(0, len(order), 512):
            some = order[start : start + 512]
            lengths = np.array([len(scores[i]) for i in some])
            back = np.zeros((lengths[0], len(some), self.labels), np.uint8)
            best = np.stack([scores[i][0] for i in some])
            for t in range(1, lengths[0]):
                live = int((lengths > t).sum())  # longest first
                reach = best[:live, :, None] + self.transitions
                back[t, :live] = reach.argmax(1)
                best[:live] = reach.max(1) + np.stack([scores[i][t] for i in some[:live]])
            for n, i in enumerate(some):
                labels = np.empty(lengths[n], np.int64)
                labels[-1] = best[n].argmax()
                for t in range(lengths[n] - 1, 0, -1):
                    labels[t - 1] = back[t, n, labels[t]]
                out[i] = labels
        return out
