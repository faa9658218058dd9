"""A character-level bidirectional LSTM with a CRF on top, in numpy."""

from __future__ import annotations

import numpy as np

# ASCII characters have a row of their own, all others share one; the last row pads windows.
OTHER, PAD, SYMBOLS = 128, 129, 130


def encode(text: str) -> np.ndarray:
    """Character numbers of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, OTHER).astype(np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Tagger:
    """Tags windows of characters. All windows have one length; arrays are (time, window, ...)."""

    def __init__(self, tags: int, hidden: int = 24, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        shapes = {"out": (2 * hidden, tags), "bias": (tags,), "next": (tags, tags)}
        for d in ("forward", "backward"):
            shapes |= {f"{d}_in": (SYMBOLS, 4 * hidden), f"{d}_state": (hidden, 4 * hidden)}
        self.weights = {
            k: rng.normal(0, 0.0 if k in ("bias", "next") else hidden**-0.5, s).astype(np.float32)
            for k, s in shapes.items()
        }
        for d in ("forward", "backward"):
            self.weights[f"{d}_in"][:, hidden : 2 * hidden] += 1  # remember by default

    def _run(self, direction: str, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        n, w = self.hidden, self.weights
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, trace = np.empty((*x.shape, n), np.float32), []
        for t in range(len(x)):
            z = w[f"{direction}_in"][x[t]] + h @ w[f"{direction}_state"]
            gates, fresh = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, c = (h, c), gates[:, n : 2 * n] * c + gates[:, :n] * fresh
            squashed = np.tanh(c)
            h = gates[:, 2 * n :] * squashed
            states[t] = h
            if keep:
                trace.append((*before, gates, fresh, squashed))
        return states, trace

    def _run_back(self, direction: str, x: np.ndarray, trace: list, grad: np.ndarray, out: dict) -> None:
        n, state = self.hidden, self.weights[f"{direction}_state"]
        d_in, d_state = np.zeros_like(self.weights[f"{direction}_in"]), np.zeros_like(state)
        dh = dc = np.zeros_like(grad[0])
        for t in reversed(range(len(x))):
            h, c, gates, fresh, squashed = trace[t]
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.hstack([dc * fresh, dc * c, dh * squashed]) * gates * (1 - gates)
            dz = np.hstack([dz, dc * i * (1 - fresh**2)])
            np.add.at(d_in, x[t], dz)
            d_state += h.T @ dz
            dh, dc = dz @ state.T, dc * f
        out[f"{direction}_in"], out[f"{direction}_state"] = d_in, d_state

    def _scores(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray, list]:
        ahead, a = self._run("forward", x, keep)
        back, b = self._run("backward", x[::-1], keep)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, [a, b]

    def _crf(self, scores: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss, and its gradients for the scores and the transitions."""
        steps, windows, k = scores.shape
        follow, every = self.weights["next"], np.arange(windows)
        a, b = np.empty_like(scores), np.zeros_like(scores)
        a[0] = scores[0]
        for t in range(1, steps):
            a[t] = _sum_exp(a[t - 1][:, :, None] + follow, 1) + scores[t]
        for t in reversed(range(steps - 1)):
            b[t] = _sum_exp(follow + (scores[t + 1] + b[t + 1])[:, None, :], 2)
        total = _sum_exp(a[-1], 1)
        grad = np.exp(a + b - total[:, None])
        pairs = np.exp(a[:-1, :, :, None] + follow + (scores[1:] + b[1:])[:, :, None, :] - total[:, None, None])
        d_next = pairs.sum(axis=(0, 1))
        np.subtract.at(d_next, (y[:-1], y[1:]), 1)
        gold = follow[y[:-1], y[1:]].sum(0)
        for t in range(steps):
            gold = gold + scores[t, every, y[t]]
            grad[t, every, y[t]] -= 1
        return float((total - gold).mean()), grad / windows, d_next / windows

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.01) -> float:
        """Fit to windows `x` with tags `y`, both (window, time); returns the last epoch's loss."""
        rng, step, loss = np.random.default_rng(1), 0, 0.0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        power = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order, losses = rng.permutation(len(x)), []
            for at in range(0, len(x), batch):
                xs, ys = x[order[at : at + batch]].T, y[order[at : at + batch]].T
                scores, states, (ahead, back) = self._scores(xs, keep=True)
                value, d_scores, d_next = self._crf(scores, ys)
                losses.append(value)
                grads = {"next": d_next, "bias": d_scores.sum((0, 1)),
                         "out": np.tensordot(states, d_scores, ((0, 1), (0, 1)))}
                d_states = d_scores @ self.weights["out"].T
                self._run_back("forward", xs, ahead, d_states[:, :, : self.hidden], grads)
                self._run_back("backward", xs[::-1], back, d_states[::-1, :, self.hidden :], grads)
                step += 1
                size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
                for k, g in grads.items():  # Adam, on gradients of at most length 5
                    g = g * min(1, 5 / (size + 1e-9))
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    power[k] = 0.99 * power[k] + 0.01 * g**2
                    fixed = np.sqrt(power[k] / (1 - 0.99**step)) + 1e-8
                    self.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / fixed).astype(np.float32)
            loss = float(np.mean(losses))
        return loss

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window of `x` (window, time)."""
        scores = self._scores(x.T)[0]
        steps, windows, _ = scores.shape
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, steps):
            options = best[:, :, None] + self.weights["next"]
            came[t] = options.argmax(1)
            best = options.max(1) + scores[t]
        tags, every = np.empty((steps, windows), np.int8), np.arange(windows)
        tags[-1] = best.argmax(1)
        for t in reversed(range(1, steps)):
            tags[t - 1] = came[t, every, tags[t]]
        return tags.T
