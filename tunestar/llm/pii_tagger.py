"""A small character tagger: bidirectional LSTM with CRF transitions, in numpy.

Texts are cut into windows of one length, so all sequences of a batch run
side by side.  Arrays are laid out as (step, window, unit).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 96
STRIDE = 48
HIDDEN = 16
SYMBOLS = 131   # ASCII, other letters, other characters, and padding
PADDING = 130
KINDS = ("email", "ip", "card", "phone")
TAGS = 1 + 2 * len(KINDS)   # outside; begin and inside of each kind


def symbols(text: str) -> np.ndarray:
    """One small integer per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points, np.where(points < 0x2000, 128, 129)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _allowed() -> np.ndarray:
    """Penalties that keep an inside tag behind a tag of its kind."""
    ban = np.zeros((TAGS, TAGS), np.float32)
    for kind in range(len(KINDS)):
        inside = 2 + 2 * kind
        ban[:, inside] = -1e4
        ban[[inside - 1, inside], inside] = 0
    return ban


@dataclass
class Tagger:
    """The weights: per direction input codes, recurrence and bias of the four gates; then output and transitions."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        new = {}
        for side in ("left", "right"):
            new[f"{side}_in"] = rng.normal(0, 0.3, (SYMBOLS, 4 * HIDDEN))
            new[f"{side}_in"][:, HIDDEN:2 * HIDDEN] += 1.0   # remember by default
            new[f"{side}_back"] = rng.normal(0, 1 / np.sqrt(HIDDEN), (HIDDEN, 4 * HIDDEN))
        new["out"] = rng.normal(0, 0.2, (2 * HIDDEN, TAGS))
        new["bias"] = np.zeros(TAGS)
        new["moves"] = np.zeros((TAGS, TAGS))
        return Tagger({k: v.astype(np.float32) for k, v in new.items()})

    def _run(self, side: str, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        source, back = self.weights[f"{side}_in"], self.weights[f"{side}_back"]
        state = np.zeros((codes.shape[1], HIDDEN), np.float32)
        memory = np.zeros_like(state)
        states = np.empty((*codes.shape, HIDDEN), np.float32)
        for step, row in enumerate(codes):
            gates = source[row] + state @ back
            opened = _sigmoid(gates[:, :3 * HIDDEN])
            new = np.tanh(gates[:, 3 * HIDDEN:])
            write, hold, show = np.split(opened, 3, axis=1)
            before, memory = memory, hold * memory + write * new
            seen = np.tanh(memory)
            if keep is not None:
                keep.append((row, state, before, write, hold, show, new, seen))
            state = show * seen
            states[step] = state
        return states

    def emissions(self, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Scores of every tag at every character; ``codes`` is (step, window)."""
        traces = {side: [] if keep is not None else None for side in ("left", "right")}
        both = np.concatenate([self._run("left", codes, traces["left"]),
                               self._run("right", codes[::-1], traces["right"])[::-1]], axis=2)
        if keep is not None:
            keep.update(traces, both=both)
        return both @ self.weights["out"] + self.weights["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tags of each row of ``windows``."""
        scores = self.emissions(windows.T)
        moves = self.weights["moves"] + _allowed()
        best, came = scores[0] + _allowed()[0], np.empty(scores.shape, np.int8)
        for step in range(1, len(scores)):
            options = best[:, :, None] + moves
            came[step] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[step]
        tags = np.empty(scores.shape[:2], np.int8)
        tags[-1] = best.argmax(axis=1)
        for step in range(len(scores) - 1, 0, -1):
            tags[step - 1] = came[step, np.arange(len(windows)), tags[step]]
        return tags.T

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of ``tags`` (step, window) and its gradients."""
        trace: dict = {}
        scores = self.emissions(codes, trace)
        steps, count, _ = scores.shape
        moves = self.weights["moves"] + _allowed()

        def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        error = np.exp(ahead + behind - total[:, None])
        window = np.arange(count)
        grads = {"moves": np.zeros((TAGS, TAGS), np.float32)}
        loss = float(total.sum())
        for t in range(steps):
            loss -= float(scores[t, window, tags[t]].sum())
            error[t, window, tags[t]] -= 1
            if t:
                pair = ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t] - total[:, None])[:, None, :]
                grads["moves"] += np.exp(pair).sum(axis=0)
                np.add.at(grads["moves"], (tags[t - 1], tags[t]), -1)
                loss -= float(moves[tags[t - 1], tags[t]].sum())
        flat = error.reshape(-1, TAGS)
        grads["out"] = trace["both"].reshape(-1, 2 * HIDDEN).T @ flat
        grads["bias"] = flat.sum(axis=0)
        upper = (flat @ self.weights["out"].T).reshape(steps, count, 2 * HIDDEN)
        grads |= self._back("left", trace["left"], upper[:, :, :HIDDEN])
        grads |= self._back("right", trace["right"], upper[::-1, :, HIDDEN:])
        return loss / count, {k: v / count for k, v in grads.items()}

    def _back(self, side: str, trace: list, upper: np.ndarray) -> dict[str, np.ndarray]:
        back = self.weights[f"{side}_back"]
        source_grad, back_grad = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(back)
        state_grad = memory_grad = np.zeros_like(upper[0])
        for step in range(len(trace) - 1, -1, -1):
            row, state, before, write, hold, show, new, seen = trace[step]
            state_grad = state_grad + upper[step]
            memory_grad = memory_grad + state_grad * show * (1 - seen * seen)
            gates = np.concatenate([memory_grad * new * write * (1 - write), memory_grad * before * hold * (1 - hold),
                                    state_grad * seen * show * (1 - show), memory_grad * write * (1 - new * new)], axis=1)
            np.add.at(source_grad, row, gates)
            back_grad += state.T @ gates
            state_grad, memory_grad = gates @ back.T, memory_grad * hold
        return {f"{side}_in": source_grad, f"{side}_back": back_grad}


def train(windows: np.ndarray, tags: np.ndarray, rounds: int = 250, batch: int = 32, rate: float = 0.01,
          seed: int = 17) -> Tagger:
    """Fit a tagger to labelled windows (rows) with Adam."""
    tagger = Tagger.fresh(seed)
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step in range(1, rounds + 1):
        rows = rng.integers(0, len(windows), batch)
        _, grads = tagger.gradients(windows[rows].T, tags[rows].T)
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        for name, grad in grads.items():
            grad = grad / max(1.0, norm / 5)
            mean[name] = 0.9 * mean[name] + 0.1 * grad
            square[name] = 0.99 * square[name] + 0.01 * grad * grad
            step_size = rate * min(1.0, 2.0 * (1 - step / (rounds + 1)))
            tagger.weights[name] -= (step_size * (mean[name] / (1 - 0.9 ** step))
                                     / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return tagger
