"""A small gated recurrent language model in NumPy.

Tokens are numbers: ``classes * members`` frequent words, then one for each shape of
rare word.  The output softmax first picks a class, then a word of it; a rare word's
class is its shape, and the choice within it is left to counts.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
CLASSES = 64
MEMBERS = 64
WORDS = CLASSES * MEMBERS
#: Steps between the updates of training.
WINDOW = 32
#: Documents are learned in so many lanes at most, each of so many tokens at least.
LANES = 256
LANE_TOKENS = 12 * WINDOW


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _softmax(x: np.ndarray, chosen: np.ndarray, gradient: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each row's chosen column, and the gradient of its negative if asked for; changes ``x``."""
    every = np.arange(len(x))
    top = x.max()
    # One number for all rows is faster, and as good while none of them lies far below it.
    x -= top if top - x.min() < 60 else x.max(axis=1, keepdims=True)
    log = x[every, chosen]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], dtype=x.dtype)
    if gradient:
        x /= total[:, None]
        x[every, chosen] -= 1
    return log - np.log(total), x


class Moments:
    """Running mean and square of the gradients, which set the size of each step."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.mean = {k: np.zeros_like(v) for k, v in parts.items()}
        self.square = {k: np.zeros_like(v) for k, v in parts.items()}
        self.updates = 0

    def descend(self, parts: dict[str, np.ndarray], gradient: dict[str, np.ndarray], rows: dict[str, np.ndarray], rate: float, tokens: int) -> None:
        """Moves ``parts`` against a gradient that is a sum over so many tokens.

        ``rows`` names the rows that a part's gradient belongs to; the others rest.
        """
        self.updates += 1
        scale = rate * np.float32(np.sqrt(1 - 0.99**self.updates) / (1 - 0.9**self.updates))
        for k, g in gradient.items():
            at = rows.get(k, slice(None))
            g /= tokens
            mean, square = self.mean[k][at], self.square[k][at]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.mean[k][at], self.square[k][at] = mean, square
            parts[k][at] -= scale * mean / (np.sqrt(square) + 1e-6)


class GatedNetwork:
    """Predicts each token of a document from those before it."""

    def __init__(self, counts: np.ndarray, shapes: np.ndarray, seed: int = 1):
        """``counts`` of the frequent words, most frequent first, and of rare words by shape."""
        rng = np.random.default_rng(seed)
        draw = lambda *size: rng.normal(0, 0.1, size).astype(np.float32)
        words = np.zeros(WORDS)
        words[: len(counts)] = counts
        members = words.reshape(CLASSES, MEMBERS)
        log = lambda x: np.log(np.maximum(x, 1e-6)).astype(np.float32)
        self.parts = {
            "input": draw(WORDS + len(shapes), 3 * HIDDEN),
            "hidden": draw(HIDDEN, 3 * HIDDEN),
            "class": draw(HIDDEN, CLASSES + len(shapes)),
            "class_bias": log(np.append(members.sum(axis=1), shapes) + 0.5),
            "word": draw(CLASSES, HIDDEN, MEMBERS),
            "word_bias": log(members),
        }

    def step(self, token: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after a token, and what the way back needs."""
        x, u = self.parts["input"][token], state @ self.parts["hidden"]
        gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
        keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + use * u[:, 2 * HIDDEN :])
        return new + keep * (state - new), keep, use, new, u[:, 2 * HIDDEN :]

    def log_probability(self, state: np.ndarray, target: np.ndarray, gradient: dict | None = None) -> np.ndarray:
        """Natural log of each target's probability (for rare words, of their shape's).

        With ``gradient`` given, adds the loss's gradients there and returns that of the states.
        """
        parts = self.parts
        group = np.where(target < WORDS, target // MEMBERS, target - WORDS + CLASSES)
        out, error = _softmax(state @ parts["class"] + parts["class_bias"], group, gradient is not None)
        if gradient is not None:
            gradient["class"] += state.T @ error
            gradient["class_bias"] += error.sum(axis=0)
            back = error @ parts["class"].T
        order = np.argsort(group.astype(np.int16), kind="stable")  # short numbers sort faster
        cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
        order = order[: cuts[-1]]  # rare words have no choice within their class
        states, words = state[order], target[order] % MEMBERS
        logs, errors = np.empty(len(order), dtype=out.dtype), np.empty_like(states)
        for c in np.flatnonzero(np.diff(cuts)):
            rows = slice(cuts[c], cuts[c + 1])
            logs[rows], error = _softmax(states[rows] @ parts["word"][c] + parts["word_bias"][c], words[rows], gradient is not None)
            if gradient is not None:
                gradient["word"][c] += states[rows].T @ error
                gradient["word_bias"][c] += error.sum(axis=0)
                errors[rows] = error @ parts["word"][c].T
        out[order] += logs
        if gradient is not None:
            back[order] += errors
        return out if gradient is None else back

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.parts.values()])

    def with_weights(self, weights: np.ndarray) -> GatedNetwork:
        """A network of the same shape with weights from such a row."""
        other = object.__new__(GatedNetwork)
        cuts = np.cumsum([v.size for v in self.parts.values()])[:-1]
        other.parts = {k: x.reshape(v.shape).astype(np.float32) for (k, v), x in zip(self.parts.items(), np.split(weights, cuts))}
        return other

    def copy(self) -> GatedNetwork:
        return self.with_weights(self.weights())

    def train(self, tokens: np.ndarray, end: int, passes: int = 3, rate: float = 0.02) -> None:
        """Several passes over documents in one row, each closed by ``end``, at a falling rate."""
        moments = Moments(self.parts)
        for i in range(passes):
            self.learn(tokens, end, moments, rate * (1 - i / passes))

    def learn(self, tokens: np.ndarray, end: int, moments: Moments, rate: float) -> None:
        """Truncated backpropagation over documents in one row, each closed by ``end``.

        The row is cut into lanes that advance together; every token is predicted.
        """
        if not len(tokens):
            return
        lanes = int(np.clip(len(tokens) // LANE_TOKENS, 1, LANES))
        steps = -(-len(tokens) // lanes)
        # A lane begins with the token before it, the first one with the last document's end.
        rows = tokens[(steps * np.arange(lanes) + np.arange(-1, steps)[:, None]) % len(tokens)]
        state = np.zeros((lanes, HIDDEN), dtype=np.float32)
        for first in range(0, steps, WINDOW):
            last = min(first + WINDOW, steps)
            inside = (rows[first:last] != end)[:, :, None]  # a document begins without memory
            trail, states = [], []
            for t in range(first, last):
                before = state * inside[t - first]
                state, *rest = self.step(rows[t], before)
                trail.append((before, *rest))
                states.append(state)
            gradient = {k: np.zeros_like(v) for k, v in self.parts.items() if k != "input"}
            back = self.log_probability(np.concatenate(states), rows[first + 1 : last + 1].ravel(), gradient).reshape(last - first, lanes, HIDDEN)
            carried = np.zeros((lanes, HIDDEN), dtype=np.float32)
            inputs = np.empty((last - first, lanes, 3 * HIDDEN), dtype=np.float32)
            for t in range(last - first - 1, -1, -1):
                before, keep, use, new, u = trail[t]
                error = back[t] + carried
                d_new = error * (1 - keep) * (1 - new * new)
                d_gates = np.concatenate([error * (before - new) * keep * (1 - keep), d_new * u * use * (1 - use)], axis=1)
                inputs[t] = np.concatenate([d_gates, d_new], axis=1)
                d_u = np.concatenate([d_gates, d_new * use], axis=1)
                gradient["hidden"] += before.T @ d_u
                carried = (error * keep + d_u @ self.parts["hidden"].T) * inside[t]
            token = rows[first:last].ravel()
            order = np.argsort(token.astype(np.int16), kind="stable")
            start = np.flatnonzero(np.diff(token[order], prepend=-1))
            gradient["input"] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], start)
            moments.descend(self.parts, gradient, {"input": token[order][start]}, rate, lanes * (last - first))

    def score(self, tokens: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
        """Log probability of whole documents ``tokens[starts[i]:starts[i + 1]]``, each closed by ``end``.

        All documents advance together; those that are over drop out.
        """
        length = np.diff(starts)
        order = np.argsort(-length, kind="stable")
        begin, length = starts[:-1][order], length[order]
        out = np.zeros(len(order))
        state = np.zeros((len(order), HIDDEN), dtype=np.float32)
        token = np.full(len(order), end)
        states, targets, docs, held = [], [], [], 0
        for t in range(int(length.max(initial=0))):
            active = int(np.searchsorted(-length, -t, side="left"))
            state = self.step(token[:active], state[:active])[0]
            token = tokens[begin[:active] + t]
            states.append(state)
            targets.append(token)
            docs.append(active)
            held += active
            if held >= 50_000 or t + 1 == length[0]:
                which = np.concatenate([np.arange(n) for n in docs])
                out += np.bincount(which, self.log_probability(np.concatenate(states), np.concatenate(targets)), len(out))
                states, targets, docs, held = [], [], [], 0
        result = np.empty_like(out)
        result[order] = out
        return result
