"""A hidden Markov model over word classes: training counts and exact likelihood.

Sequences are arrays of class numbers laid end to end. Many of them take each step of
a recursion together, longest first, so that the running ones are always the first
rows of a matrix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Training cuts longer sequences into stretches of this length; scoring never cuts.
STRETCH = 200
#: Stretches counted together, which bounds the memory of the forward and backward tables.
AT_ONCE = 2000


class Model(NamedTuple):
    """Probabilities of the first state, of each next state, and of each state's classes."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


class Counts(NamedTuple):
    """Expected numbers of starts, steps and emissions, shaped like the model."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def first_model(classes: np.ndarray, states: int, seed: int = 11) -> Model:
    """States that all emit classes as often as they occur, each a little different."""
    random = np.random.default_rng(seed)
    emit = classes * random.gamma(2.0, size=(states, len(classes)))
    step = np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)
    return Model(np.full(states, 1 / states), step, emit / emit.sum(1, keepdims=True))


def _running(sizes: np.ndarray) -> np.ndarray:
    """How many sequences are longer than each step, for sizes in descending order."""
    return len(sizes) - np.searchsorted(sizes[::-1], np.arange(int(sizes[0])), "right")


def log_likelihood(model: Model, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log probability of each non-empty sequence by the scaled forward recursion."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, emit = bounds[:-1][order], np.ascontiguousarray(model.emit.T)
    total = np.zeros(len(order))
    state = np.broadcast_to(model.start, (len(order), len(model.start)))
    for t, n in enumerate(_running(sizes[order]) if len(order) else []):
        state = (state[:n] @ model.step if t else state) * emit[classes[starts[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log(scale)
        state /= scale[:, None]
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(model: Model, classes: np.ndarray, bounds: np.ndarray) -> Counts:
    """The Baum-Welch counts of these sequences under the model."""
    heads = np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(bounds, bounds[1:])] or [np.empty(0, np.int64)])
    sizes = np.diff(np.append(heads, bounds[-1]))
    states, n_classes = model.emit.shape
    total = Counts(np.zeros(states), np.zeros((states, states)), np.zeros((states, n_classes)))
    for k in range(0, len(heads), AT_ONCE):
        order = k + np.argsort(-sizes[k: k + AT_ONCE], kind="stable")
        for sum_, own in zip(total, _stretch_counts(model, classes, heads[order], sizes[order])):
            sum_ += own
    return total


def _stretch_counts(model: Model, classes: np.ndarray, heads: np.ndarray, sizes: np.ndarray) -> Counts:
    """Counts of the stretches that begin at ``heads``, with sizes in descending order."""
    emit, running = np.ascontiguousarray(model.emit.T), _running(sizes)
    rows = [heads[:n] + t for t, n in enumerate(running)]
    forward, emitted, scales = [], [], []
    for t, row in enumerate(rows):
        emitted.append(emit[classes[row]])
        state = (forward[-1][: len(row)] @ model.step if t else model.start) * emitted[-1]
        scales.append(state.sum(1, keepdims=True))
        forward.append(state / scales[-1])
    step, later = np.zeros_like(model.step), np.ones_like(forward[-1])
    shares = [forward[-1]] * len(rows)
    for t in range(len(rows) - 1, -1, -1):
        shares[t] = forward[t] * later
        if t:
            ahead = emitted[t] * later / scales[t]
            step += forward[t - 1][: len(ahead)].T @ ahead
            later = np.ones_like(forward[t - 1])
            later[: len(ahead)] = ahead @ model.step.T
    seen, shared = classes[np.concatenate(rows)], np.concatenate(shares)
    emissions = np.stack([np.bincount(seen, own, model.emit.shape[1]) for own in shared.T])
    return Counts(shares[0].sum(0), step * model.step, emissions)


def fitted(counts: Counts, classes: np.ndarray, belief: float = 20.0) -> Model:
    """The model that follows from counts; each state starts from ``belief`` emissions as in ``classes``."""
    emit, step = counts.emit + belief * classes, counts.step + 0.1
    start = counts.start + 0.1
    return Model(start / start.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))
