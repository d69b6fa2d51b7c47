"""A small character tagger: bidirectional LSTM with CRF transitions, in numpy.

Texts are fixed-width windows of character-class numbers. Tag 0 is outside;
kind k has tags 2k + 1 (first character) and 2k + 2 (further characters).
"""

from __future__ import annotations

import numpy as np

HIDDEN = 12
BATCH, STEPS, RATE = 48, 450, 0.03


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    """Weights for both directions are stacked on the first axis and run side by side."""

    def __init__(self, classes: int, kinds: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        tags, h = 2 * kinds + 1, HIDDEN
        make = lambda *shape: rng.normal(0, 0.2, shape)
        self.weights = {"input": make(2, classes, 4 * h), "state": make(2, h, 4 * h), "bias": np.zeros((2, 1, 4 * h)),
                        "output": make(2 * h, tags), "tag": np.zeros(tags), "step": np.zeros((tags, tags))}
        tag = np.arange(tags)
        further = (tag > 0) & (tag % 2 == 0)      # these follow a tag of their own kind only
        self.barred = further[None] & (tag[None] != tag[:, None]) & (tag[None] != tag[:, None] + 1)
        self.barred |= further[None] & (tag[:, None] == 0)

    def _steps(self) -> np.ndarray:
        return np.where(self.barred, -1e4, self.weights["step"])

    def _run(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores (window, place, tag), and what each step needs for its gradient."""
        w, n, h = self.weights, len(x), HIDDEN
        both = np.stack([x, x[:, ::-1]])
        state, cell, trace = np.zeros((2, n, h)), np.zeros((2, n, h)), []
        out = np.empty((2, x.shape[1], n, h))
        for t in range(x.shape[1]):
            gates = np.stack([w["input"][d][both[d, :, t]] for d in (0, 1)]) + state @ w["state"] + w["bias"]
            keep, add, show = np.split(_sigmoid(gates[..., :3 * h]), 3, axis=-1)
            new = np.tanh(gates[..., 3 * h:])
            before, cell = cell, keep * cell + add * new
            shown = np.tanh(cell)
            trace.append((state, before, keep, add, show, new, shown))
            state = show * shown
            out[:, t] = state
        joined = np.concatenate([out[0], out[1][::-1]], axis=-1).transpose(1, 0, 2)
        return joined @ w["output"] + w["tag"], [joined, trace]

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, (n, width), h = self.weights, x.shape, HIDDEN
        scores, (joined, trace) = self._run(x)
        follow, chance = np.exp(self._steps()), np.exp(scores - scores.max(2, keepdims=True))
        ahead, back, scale = np.empty_like(scores), np.ones_like(scores), np.ones((n, width, 1))
        now = chance[:, 0]
        for t in range(width):                      # scaled at each place, so that nothing underflows
            now = now if not t else now @ follow * chance[:, t]
            scale[:, t] = now.sum(1, keepdims=True)
            ahead[:, t] = now = now / scale[:, t]
        for t in range(width - 2, -1, -1):
            back[:, t] = (chance[:, t + 1] * back[:, t + 1] / scale[:, t + 1]) @ follow.T
        error = ahead * back                        # chance of each tag, less the true one
        np.put_along_axis(error, y[..., None], np.take_along_axis(error, y[..., None], 2) - 1, 2)
        into = (chance * back / scale)[:, 1:].reshape(-1, scores.shape[2])
        pair = follow * (ahead[:, :-1].reshape(into.shape).T @ into)
        np.subtract.at(pair, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["step"] = np.where(self.barred, 0, pair)
        grads["output"], grads["tag"] = joined.reshape(-1, 2 * h).T @ error.reshape(-1, scores.shape[2]), error.sum((0, 1))
        into = (error @ w["output"].T).transpose(1, 0, 2)
        into = np.stack([into[..., :h], into[::-1, :, h:]])
        state, cell = np.zeros((2, n, h)), np.zeros((2, n, h))
        every = np.empty((2, width, n, 4 * h))
        for t in range(width - 1, -1, -1):
            was, before, keep, add, show, new, shown = trace[t]
            state = state + into[:, t]
            cell = cell + state * show * (1 - shown ** 2)
            gates = np.concatenate([cell * before * keep * (1 - keep), cell * new * add * (1 - add),
                                    state * shown * show * (1 - show), cell * add * (1 - new ** 2)], axis=-1)
            every[:, t] = gates
            grads["state"] += was.transpose(0, 2, 1) @ gates
            state, cell = gates @ w["state"].transpose(0, 2, 1), cell * keep
        grads["bias"] = every.sum((1, 2))[:, None]
        kinds = np.eye(w["input"].shape[1])
        for d, order in ((0, x), (1, x[:, ::-1])):
            grads["input"][d] = kinds[order.T.ravel()].T @ every[d].reshape(-1, 4 * h)
        return {k: v / n for k, v in grads.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, seed: int = 0) -> Tagger:
        """Fit to windows and their tags by Adam, on batches drawn from a seed."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for t in range(1, steps + 1):
            batch = rng.integers(0, len(x), BATCH)
            for k, g in self._gradients(x[batch], y[batch]).items():
                g = np.clip(g, -5, 5)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                rate = RATE * (1 - t / (steps + 1)) / (1 - 0.9 ** t)
                self.weights[k] -= rate * mean[k] / (np.sqrt(square[k] / (1 - 0.99 ** t)) + 1e-8)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most likely tags of each window (Viterbi)."""
        scores, _ = self._run(x)
        steps, (n, width) = self._steps(), x.shape
        best, came = scores[:, 0], np.zeros(scores.shape, np.int64)
        for t in range(1, width):
            ways = best[:, :, None] + steps
            came[:, t] = ways.argmax(1)
            best = scores[:, t] + ways.max(1)
        tags = np.empty((n, width), np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(width - 1, 0, -1):
            tags[:, t - 1] = came[np.arange(n), t, tags[:, t]]
        return tags
