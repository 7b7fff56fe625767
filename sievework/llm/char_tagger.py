"""A small tagger of characters: a bidirectional LSTM whose labels a CRF ties together, in NumPy.

Arrays have one column per window, so that each step works on many windows at once. Both directions run together:
the second one sees its window from the end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters with an input class of their own; above them come other letters, and all else.
PLAIN = 128
CLASSES = PLAIN + 3
END = PLAIN + 2
_CLASS = np.minimum(np.arange(0x250), PLAIN).astype(np.int32)


def classes(text: str) -> np.ndarray:
    """The input class of each code point."""
    return _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), len(_CLASS) - 1)]


@dataclass
class Tagger:
    """``inputs`` (2, 4H, classes), ``recurrent`` (2, 4H, H), ``output`` (labels, 2H), ``bias`` (labels, classes), ``moves`` (labels, labels)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @classmethod
    def fresh(cls, labels: int, hidden: int, seed: int) -> Tagger:
        rng = np.random.Generator(np.random.PCG64(seed))
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        inputs = draw(2, 4 * hidden, CLASSES)
        inputs[:, hidden : 2 * hidden] += 0.7  # remember at first
        return cls(inputs, draw(2, 4 * hidden, hidden), draw(labels, 2 * hidden), np.zeros((labels, CLASSES), np.float32), np.zeros((labels, labels), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias, self.moves]

    def run(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Scores (steps, labels, windows) of every label at every character; ``windows`` is (steps, windows)."""
        steps, count = windows.shape
        hidden = self.recurrent.shape[2]
        state, cell = np.zeros((2, hidden, count), np.float32), np.zeros((2, hidden, count), np.float32)
        states, kept = np.empty((steps, 2 * hidden, count), np.float32), []
        gates = np.empty((2, 4 * hidden, count), np.float32)
        for t in range(steps):
            np.take(self.inputs[0], windows[t], axis=1, out=gates[0], mode="clip")
            np.take(self.inputs[1], windows[steps - 1 - t], axis=1, out=gates[1], mode="clip")
            gates += self.recurrent @ state
            np.tanh(gates, out=gates)
            # The first three gates are logistic, by way of the same function.
            gates[:, : 3 * hidden] *= 0.5
            gates[:, : 3 * hidden] += 0.5
            before = cell
            cell = gates[:, hidden : 2 * hidden] * cell + gates[:, :hidden] * gates[:, 3 * hidden :]
            bent = np.tanh(cell)
            if keep:
                kept.append((gates.copy(), before, bent, state))
            state = gates[:, 2 * hidden : 3 * hidden] * bent
            states[t, :hidden], states[steps - 1 - t, hidden:] = state
        scores = self.output @ states
        scores += self.bias[:, windows].transpose(1, 0, 2)
        return scores, [states, kept]

    def _back(self, windows: np.ndarray, traces: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights but for ``moves``, from the slope of the loss by each score."""
        states, kept = traces
        steps, count = windows.shape
        hidden = self.recurrent.shape[2]
        inputs, recurrent, bias = np.zeros_like(self.inputs), np.zeros_like(self.recurrent), np.zeros_like(self.bias)
        output = np.einsum("tlb,thb->lh", slope, states, optimize=True)
        for label in range(len(bias)):
            bias[label] = np.bincount(windows.ravel(), slope[:, label].ravel(), CLASSES)
        onto = self.output.T @ slope
        d_state, d_cell = np.zeros((2, hidden, count), np.float32), np.zeros((2, hidden, count), np.float32)
        hot = np.zeros((count, CLASSES), np.float32)
        rows = np.arange(count)
        for t in range(steps - 1, -1, -1):
            gates, before, bent, state = kept[t]
            d_state = d_state + np.stack([onto[t, :hidden], onto[steps - 1 - t, hidden:]])
            d_cell = d_cell + d_state * gates[:, 2 * hidden : 3 * hidden] * (1 - bent**2)
            d_gates = np.concatenate([d_cell * gates[:, 3 * hidden :], d_cell * before, d_state * bent, d_cell * gates[:, :hidden]], axis=1)
            logistic = gates[:, : 3 * hidden]
            d_gates[:, : 3 * hidden] *= 2 * logistic * (1 - logistic)
            d_gates[:, 3 * hidden :] *= 1 - gates[:, 3 * hidden :] ** 2
            for way, seen in enumerate((windows[t], windows[steps - 1 - t])):
                hot[rows, seen] = 1
                inputs[way] += d_gates[way] @ hot
                hot[rows, seen] = 0
            recurrent += d_gates @ state.transpose(0, 2, 1)
            d_state = self.recurrent.transpose(0, 2, 1) @ d_gates
            d_cell = d_cell * gates[:, hidden : 2 * hidden]
        return [inputs, recurrent, output, bias]

    def _loss(self, scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean negative log likelihood of the label sequences, and its slopes by scores and moves."""
        steps, kinds, count = scores.shape
        total = lambda x, axis: (top := x.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - top).sum(axis=axis))
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + total(ahead[t - 1][:, None] + self.moves[:, :, None], 0)
        for t in range(steps - 2, -1, -1):
            behind[t] = total(self.moves[:, :, None] + (scores[t + 1] + behind[t + 1])[None], 1)
        whole = total(ahead[-1], 0)
        slope = np.exp(ahead + behind - whole)
        pairs = np.exp(ahead[:-1, :, None] + self.moves[None, :, :, None] + (scores[1:] + behind[1:])[:, None] - whole).sum(axis=(0, 3))
        at, column = np.arange(steps)[:, None], np.arange(count)
        truth = scores[at, labels, column].sum() + self.moves[labels[:-1], labels[1:]].sum()
        slope[at, labels, column] -= 1
        np.subtract.at(pairs, (labels[:-1].ravel(), labels[1:].ravel()), 1)
        return float(whole.sum() - truth) / count, slope / count, pairs / count

    def learn(self, windows: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 128, rate: float = 0.02, seed: int = 1) -> list[float]:
        """Fit all weights by Adam steps over shuffled batches; returns each epoch's mean loss."""
        rng = np.random.Generator(np.random.PCG64(seed))
        first, second = [np.zeros_like(w) for w in self.weights()], [np.zeros_like(w) for w in self.weights()]
        losses, step, steps = [], 0, epochs * -(-windows.shape[1] // batch)
        for _ in range(epochs):
            order, seen = rng.permutation(windows.shape[1]), []
            for k in range(0, len(order), batch):
                pick = order[k : k + batch]
                scores, traces = self.run(windows[:, pick], keep=True)
                loss, slope, moves = self._loss(scores, labels[:, pick])
                seen.append(loss)
                step += 1
                pace = rate * (1 - step / (steps + 1))
                for w, g, m, v in zip(self.weights(), [*self._back(windows[:, pick], traces, slope.astype(np.float32)), moves], first, second, strict=True):
                    g = np.clip(g, -1, 1)
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            losses.append(float(np.mean(seen)))
        return losses

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best label sequence of each window (steps, windows); label 0 is 'nothing'.

        Where no character's scores could win back what leaving label 0 costs, that label is best throughout, and
        the window needs no search.
        """
        scores, _ = self.run(windows)
        gain = max(0.0, float(self.moves.max() - self.moves[0, 0]))
        open_ = np.flatnonzero((scores[:, 1:].max(axis=1) - scores[:, 0] + 2 * gain).max(axis=0) >= 0)
        labels = np.zeros(windows.shape, np.int8)
        if len(open_):
            best = scores[:, :, open_]
            for t in range(1, len(best)):
                best[t] += (best[t - 1][:, None] + self.moves[:, :, None]).max(axis=0)
            now = best[-1].argmax(axis=0)
            labels[-1, open_] = now
            for t in range(len(best) - 2, -1, -1):
                now = (best[t] + self.moves[:, now]).argmax(axis=0)
                labels[t, open_] = now
        return labels
