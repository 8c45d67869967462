"""A bidirectional gated recurrent network with attention pooling, in numpy.

It reads a window of words.  A word's input vector is the sum of an embedding of
the word and embeddings of its character trigrams, all hashed into one table, so
unseen words are judged by their spelling.  An attention-weighted mean of the
states gives the window's logit.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np

BUCKETS = 1 << 15
INPUT = 16
HIDDEN = 8
EDGES = " \t\n\r.,;:!?\"'()[]{}<>|*_-…«»“”‘’"


class _Rows(dict):
    """Table rows by string, remembered because trigrams recur in most words."""

    def __missing__(self, text: str) -> int:
        if len(self) > 1 << 17:
            self.clear()
        row = self[text] = crc32(text.encode("utf-8", "surrogatepass")) % BUCKETS
        return row


_rows = _Rows()


def word_features(word: str) -> list[int]:
    """Table rows of a word, first, and of its character trigrams."""
    marked = f"^{word.strip(EDGES).lower()}$"
    return [crc32(marked.encode("utf-8", "surrogatepass")) % BUCKETS,
            *[_rows[marked[i:i + 3]] for i in range(max(len(marked) - 2, 1))]]


@dataclass
class Words:
    """The features of a list of words, flat, with each word's first position."""

    rows: np.ndarray
    weights: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Words:
        features = [word_features(word) for word in words]
        sizes = np.array([len(f) for f in features])
        starts = np.cumsum(sizes) - sizes
        weights = np.repeat(((sizes - 1) ** -0.5).astype(np.float32), sizes)
        weights[starts] = 1.0
        return cls(np.fromiter(chain.from_iterable(features), dtype=np.int64, count=len(weights)), weights, starts)

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.rows)))

    def only(self, chosen: np.ndarray) -> Words:
        """The features of some of the words."""
        sizes = self.sizes()[chosen]
        starts = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - starts, sizes)
        return Words(self.rows[places], self.weights[places], starts)

    def vectors(self, table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[self.rows] * self.weights[:, None], self.starts, axis=0)


def new_parameters(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"table": ((BUCKETS, INPUT), 0.1), "inputs": ((2, INPUT, 3 * HIDDEN), INPUT ** -0.5),
              "states": ((2, HIDDEN, 3 * HIDDEN), HIDDEN ** -0.5), "biases": ((2, 1, 3 * HIDDEN), 0.0),
              "attention": ((2 * HIDDEN,), 0.1), "output": ((2 * HIDDEN,), 0.3), "bias": ((1,), 0.0)}
    return {name: (rng.standard_normal(shape) * scale).astype(np.float32) for name, (shape, scale) in shapes.items()}


def gate_inputs(p: dict[str, np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """What words add to the gates in either direction: (words, 2, 3 * HIDDEN)."""
    return np.moveaxis(vectors @ p["inputs"] + p["biases"], 0, 1)


def forward(p: dict[str, np.ndarray], gates: np.ndarray, lengths: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The logits of windows.  ``gates``: (steps, windows, 2, 3 * HIDDEN); ``trace`` collects what ``backward`` needs."""
    steps, n = gates.shape[:2]
    state = np.zeros((2, n, HIDDEN), dtype=gates.dtype)
    states = np.empty((steps, n, 2 * HIDDEN), dtype=gates.dtype)
    padded = lengths.min() < steps
    for t in range(steps):
        back = steps - 1 - t
        given = np.stack((gates[t, :, 0], gates[back, :, 1]))
        real = np.stack((t < lengths, back < lengths))[:, :, None] if padded else True
        own = state @ p["states"]
        both = 1 / (1 + np.exp(-(given[..., :2 * HIDDEN] + own[..., :2 * HIDDEN])))
        keep, reset = both[..., :HIDDEN], both[..., HIDDEN:]
        new = 1 - 2 / (np.exp(2 * np.clip(given[..., 2 * HIDDEN:] + reset * own[..., 2 * HIDDEN:], -15, 15)) + 1)
        before, state = state, new + keep * (state - new)
        if padded:
            state = np.where(real, state, before)
        states[t, :, :HIDDEN], states[back, :, HIDDEN:] = state[0], state[1]
        if trace is not None:
            trace.append((before, own, keep, reset, new, real))
    scores = np.where(np.arange(steps)[:, None] < lengths, states @ p["attention"], np.float32(-1e9))
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", attention, states)
    if trace is not None:
        trace.append((states, attention, pooled))
    return pooled @ p["output"] + p["bias"][0]


def backward(p: dict[str, np.ndarray], trace: list, slope: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of all parameters behind the gates' inputs, and of those inputs."""
    states, attention, pooled = trace[-1]
    steps, n = attention.shape
    to_pooled = slope[:, None] * p["output"]
    by_state = np.einsum("nh,tnh->tn", to_pooled, states)
    to_score = attention * (by_state - (attention * by_state).sum(axis=0))
    to_states = attention[..., None] * to_pooled + to_score[..., None] * p["attention"]
    grads = {"output": slope @ pooled, "bias": slope.sum(keepdims=True),
             "attention": np.einsum("tn,tnh->h", to_score, states), "states": np.zeros_like(p["states"])}
    to_gates = np.empty((steps, n, 2, 3 * HIDDEN), dtype=states.dtype)
    carried = np.zeros((2, n, HIDDEN), dtype=states.dtype)
    for t in range(steps - 1, -1, -1):
        back = steps - 1 - t
        before, own, keep, reset, new, real = trace[t]
        carried = carried + np.stack((to_states[t, :, :HIDDEN], to_states[back, :, HIDDEN:]))
        live = np.where(real, carried, 0)
        to_new = live * (1 - keep) * (1 - new * new)
        to_keep = live * (before - new) * keep * (1 - keep)
        to_reset = to_new * own[..., 2 * HIDDEN:] * reset * (1 - reset)
        given = np.concatenate((to_keep, to_reset, to_new), axis=-1)
        to_gates[t, :, 0], to_gates[back, :, 1] = given[0], given[1]
        to_own = np.concatenate((to_keep, to_reset, to_new * reset), axis=-1)
        grads["states"] += before.transpose(0, 2, 1) @ to_own
        carried = np.where(real, live * keep, carried) + to_own @ p["states"].transpose(0, 2, 1)
    return grads, to_gates


def loss_gradients(p: dict[str, np.ndarray], words: Words, windows: np.ndarray, lengths: np.ndarray,
                   labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy of windows (steps, windows) of word numbers, and all gradients."""
    vectors = words.vectors(p["table"])
    trace: list = []
    logits = forward(p, gate_inputs(p, vectors)[windows], lengths, trace)
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
    slope = ((1 / (1 + np.exp(-logits)) - labels) / len(labels)).astype(vectors.dtype)
    grads, to_gates = backward(p, trace, slope)
    by_word = _row_sums(windows.ravel(), to_gates.reshape(windows.size, -1), len(vectors))
    by_side = np.moveaxis(by_word.reshape(-1, 2, 3 * HIDDEN), 1, 0)
    grads["inputs"] = vectors.T @ by_side
    grads["biases"] = by_side.sum(axis=1, keepdims=True)
    to_vectors = (by_side @ p["inputs"].transpose(0, 2, 1)).sum(axis=0)
    grads["table"] = _row_sums(words.rows, np.repeat(to_vectors, words.sizes(), axis=0) * words.weights[:, None], BUCKETS)
    return loss, grads


def _row_sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of the values that belong to each of ``n`` rows."""
    return np.stack([np.bincount(rows, column, n) for column in values.T], axis=1).astype(values.dtype)


def train(windows: list[list[str]], labels: np.ndarray, steps: int, batch: int = 128, rate: float = 0.01,
          seed: int = 0) -> dict[str, np.ndarray]:
    """Parameters fitted with Adam to ``steps`` batches of labelled windows."""
    p = new_parameters(seed)
    if not windows:
        return p
    words, numbers, lengths = number_windows(windows)
    rng = np.random.default_rng(seed)
    first = {name: np.zeros_like(v) for name, v in p.items()}
    second = {name: np.zeros_like(v) for name, v in p.items()}
    order = np.empty(0, dtype=np.int64)
    for step in range(1, steps + 1):
        if len(order) < min(batch, len(windows)):
            order = rng.permutation(len(windows))
        chosen, order = order[:batch], order[batch:]
        own, own_numbers = np.unique(numbers[:, chosen], return_inverse=True)
        _, grads = loss_gradients(p, words.only(own), own_numbers.reshape(len(numbers), -1), lengths[chosen],
                                  labels[chosen].astype(np.float32))
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for name, g in grads.items():
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            p[name] -= pace * first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)
    return p


def number_windows(windows: list[list[str]]) -> tuple[Words, np.ndarray, np.ndarray]:
    """Distinct words, word numbers (steps, windows) padded with 0, and lengths."""
    number: dict[str, int] = {}
    lengths = np.array([len(w) for w in windows])
    numbers = np.zeros((lengths.max(), len(windows)), dtype=np.int64)
    for i, window in enumerate(windows):
        numbers[:len(window), i] = [number.setdefault(word, len(number)) for word in window]
    return Words.of(list(number)), numbers, lengths
