"""A character tagger: a bidirectional LSTM with conditional-random-field transitions, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tagger(NamedTuple):
    """``cells``: input and recurrent weights of the forward and the backward pass."""

    cells: tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    output: np.ndarray
    transitions: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run_cell(chars: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: bool):
    """Hidden states (time, batch, units) of one pass; with ``keep``, also what its gradient needs."""
    units = len(recurrent)
    h = c = np.zeros((chars.shape[1], units), inputs.dtype)
    states, trace = np.empty((*chars.shape, units), inputs.dtype), []
    for t, at in enumerate(chars):
        gates = inputs[at] + h @ recurrent
        i, f, o = np.split(_sigmoid(gates[:, :3 * units]), 3, axis=1)
        g = np.tanh(gates[:, 3 * units:])
        before, c = c, f * c + i * g
        tanh_c = np.tanh(c)
        if keep:
            trace.append((h, before, i, f, o, g, tanh_c))
        h = o * tanh_c
        states[t] = h
    return states, trace


def _cell_gradient(chars, inputs, recurrent, trace, d_states):
    d_inputs, d_recurrent = np.zeros_like(inputs), np.zeros_like(recurrent)
    rows = np.eye(len(inputs), dtype=inputs.dtype)
    dh = dc = 0.0
    for t in range(len(chars) - 1, -1, -1):
        h, before, i, f, o, g, tanh_c = trace[t]
        dh = dh + d_states[t]
        dc = dc + dh * o * (1 - tanh_c ** 2)
        d_gates = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f),
                             dh * tanh_c * o * (1 - o), dc * i * (1 - g ** 2)])
        d_inputs += rows[chars[t]].T @ d_gates
        d_recurrent += h.T @ d_gates
        dh, dc = d_gates @ recurrent.T, dc * f
    return d_inputs, d_recurrent


def emissions(tagger: Tagger, chars: np.ndarray) -> np.ndarray:
    """Tag scores (time, batch, tags) of character classes (time, batch)."""
    ahead, _ = _run_cell(chars, *tagger.cells[0], keep=False)
    back, _ = _run_cell(chars[::-1], *tagger.cells[1], keep=False)
    return np.concatenate([ahead, back[::-1]], axis=2) @ tagger.output


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _tag_gradient(scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray):
    """Gradient of the negative log-likelihood of ``tags`` by scores and transitions."""
    steps, batch, kinds = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + transitions, 1)
    for t in range(steps - 2, -1, -1):
        back[t] = _log_sum(transitions + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    whole = _log_sum(ahead[-1], 1)
    d_scores = np.exp(ahead + back - whole[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + transitions + (scores[1:] + back[1:])[:, :, None, :]
                   - whole[:, None, None]).sum((0, 1))
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    d_scores[np.arange(steps)[:, None], np.arange(batch), tags] -= 1
    return d_scores / batch, pairs / batch


def fit(chars: np.ndarray, tags: np.ndarray, classes: int, kinds: int, *, units: int = 16,
        passes: int = 6, batch: int = 128, rate: float = 0.02, seed: int = 0) -> Tagger:
    """Train on equally long texts (text, time) with a tag for every character, by Adam."""
    rng = np.random.default_rng(seed)
    shapes = [(classes, 4 * units), (units, 4 * units)] * 2 + [(2 * units, kinds), (kinds, kinds)]
    weights = [rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(chars)), max(1, len(chars) // batch)):
            x, y = chars[rows].T, tags[rows].T
            ahead, trace = _run_cell(x, weights[0], weights[1], keep=True)
            back, back_trace = _run_cell(x[::-1], weights[2], weights[3], keep=True)
            states = np.concatenate([ahead, back[::-1]], axis=2)
            d_scores, d_transitions = _tag_gradient(states @ weights[4], weights[5], y)
            d_states = d_scores @ weights[4].T
            gradients = [
                *_cell_gradient(x, weights[0], weights[1], trace, d_states[:, :, :units]),
                *_cell_gradient(x[::-1], weights[2], weights[3], back_trace, d_states[::-1, :, units:]),
                np.einsum("tbu,tbk->uk", states, d_scores), d_transitions]
            step += 1
            for w, (first, second), gradient in zip(weights, moments, gradients):
                gradient = np.clip(gradient, -1, 1)
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient ** 2 - second)
                w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    a, b, c, d, output, transitions = weights
    return Tagger(((a, b), (c, d)), output, transitions)


def best_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The likeliest tag sequence (time, batch) under scores (time, batch, tags)."""
    total, came = scores[0], np.zeros(scores.shape, np.int8)
    for t in range(1, len(scores)):
        paths = total[:, :, None] + transitions
        came[t] = paths.argmax(1)
        total = scores[t] + paths.max(1)
    tags = np.empty(scores.shape[:2], np.int8)
    tags[-1] = total.argmax(1)
    for t in range(len(scores) - 1, 0, -1):
        tags[t - 1] = came[t][np.arange(scores.shape[1]), tags[t]]
    return tags
