"""Gated recurrent language model in numpy, trained by truncated backpropagation.

The most frequent words form the network's vocabulary, in classes of equal size:
it predicts the next word's class, then the word within the class. All other
words share one entry and are told apart by their frequency.
"""

from __future__ import annotations

import numpy as np

CLASSES = MEMBERS = 32
WORDS = CLASSES * MEMBERS
#: The entry of all words outside the vocabulary, and that of a text's end, which also starts every text.
OTHER, END = 0, 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _bounded(x: np.ndarray) -> np.ndarray:
    """Scores within a range whose exponentials and their squares stay normal numbers."""
    return np.clip(x, -15, 15, out=x)


def _sums(x: np.ndarray) -> np.ndarray:
    return x @ np.ones(x.shape[1], np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(_bounded(x), out=x)
    x *= (1 / _sums(x))[:, None]
    return x


def _log_softmax_at(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The logarithm of the softmax of each row, at one column of it."""
    chosen = _bounded(x)[np.arange(len(x)), column]
    return chosen - np.log(_sums(np.exp(x, out=x)))


class RecurrentLM:
    """One layer of gated recurrent units with a class-factored softmax."""

    def __init__(self, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "input": normal(WORDS, 3 * hidden), "recurrent": normal(hidden, 3 * hidden),
            "class": normal(hidden, CLASSES), "class_bias": np.zeros(CLASSES, np.float32),
            "word": normal(CLASSES, hidden, MEMBERS), "word_bias": np.zeros((CLASSES, MEMBERS), np.float32),
        }
        self.squares = {k: np.full_like(w, 1e-3) for k, w in self.weights.items()}

    def flat(self) -> np.ndarray:
        """All weights in one array."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> RecurrentLM:
        """Take over the weights that ``flat`` returned."""
        start = 0
        for w in self.weights.values():
            w[...] = flat[start : start + w.size].reshape(w.shape)
            start += w.size
        return self

    def _step(self, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        n = self.hidden
        own, back = self.weights["input"][word], state @ self.weights["recurrent"]
        gates = _sigmoid(own[:, : 2 * n] + back[:, : 2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(own[:, 2 * n :] + reset * back[:, 2 * n :])
        return new + keep * (state - new), keep, reset, new, back[:, 2 * n :]

    def _by_class(self, words: np.ndarray):
        """The positions of each class's words, for the classes that occur."""
        of = words // MEMBERS
        order = np.argsort(of, kind="stable")
        bounds = np.searchsorted(of[order], np.arange(CLASSES + 1))
        return ((c, order[a:b]) for c, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if a < b)

    def _log_probability(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        w = self.weights
        out = _log_softmax_at(states @ w["class"] + w["class_bias"], words // MEMBERS)
        for c, at in self._by_class(words):
            out[at] += _log_softmax_at(states[at] @ w["word"][c] + w["word_bias"][c], words[at] % MEMBERS)
        return out

    def score(self, texts: list[np.ndarray], together: int = 512, window: int = 64) -> np.ndarray:
        """The natural log-probability of each text, a non-empty array of words.

        Texts of like length run side by side; their state passes from window to window.
        """
        total = np.zeros(len(texts))
        by_length = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
        for first in range(0, len(texts), together):
            rows = by_length[first : first + together]
            sizes = np.array([len(texts[k]) for k in rows])
            state, last = np.zeros((len(rows), self.hidden), np.float32), np.full(len(rows), END)
            for start in range(0, sizes[0], window):
                n = np.searchsorted(-sizes, -start)
                state, last, rows, sizes = state[:n], last[:n], rows[:n], sizes[:n]
                words = np.zeros((n, window), np.int64)
                for k, row in enumerate(rows):
                    part = texts[row][start : start + window]
                    words[k, : len(part)] = part
                states = np.zeros((n, window, self.hidden), np.float32)
                for t in range(min(window, sizes[0] - start)):
                    state = states[:, t] = self._step(last, state)[0]
                    last = words[:, t]
                real = np.arange(start, start + window) < sizes[:, None]
                found = np.zeros(real.shape)
                found[real] = self._log_probability(states[real], words[real])
                total[rows] += found.sum(axis=1)
        return total

    def train(self, texts: list[np.ndarray], together: int = 512, window: int = 32, rate: float = 0.15) -> None:
        """One pass over all words of the ``texts``, updating the weights after each window.

        Texts are cut into pieces of eight windows. State passes between the windows of a piece.
        """
        size = 8 * window
        pieces = [np.append(END if s == 0 else t[s - 1], t[s : s + size]) for t in texts for s in range(0, len(t), size)]
        pieces.sort(key=lambda p: -len(p))
        starts = np.random.default_rng(1).permutation(range(0, len(pieces), together))
        for first in starts:
            rows = pieces[first : first + together]
            words = np.full((len(rows), len(rows[0])), -1)
            for k, row in enumerate(rows):
                words[k, : len(row)] = row
            state = np.zeros((len(rows), self.hidden), np.float32)
            for start in range(0, words.shape[1] - 1, window):
                n = int((words[:, start + 1] >= 0).sum())
                state = self._train_window(words[:n, start : start + window + 1], state[:n], rate)

    def _train_window(self, words: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        w, n = self.weights, self.hidden
        seen, wanted = np.maximum(words[:, :-1], 0).T, words[:, 1:].T
        steps, states = [], np.zeros((*seen.shape, n), np.float32)
        for t, word in enumerate(seen):
            steps.append((state, *self._step(word, state)[1:]))
            before, keep, _, new, _ = steps[-1]
            state = states[t] = new + keep * (before - new)
        real = wanted >= 0
        inside, goals = states[real], wanted[real]
        change = {k: np.zeros_like(x) for k, x in w.items() if k != "input"}
        off = _softmax(inside @ w["class"] + w["class_bias"])
        off[np.arange(len(goals)), goals // MEMBERS] -= 1
        change["class"], change["class_bias"] = inside.T @ off, off.sum(axis=0)
        pull = off @ w["class"].T
        for c, at in self._by_class(goals):
            off = _softmax(inside[at] @ w["word"][c] + w["word_bias"][c])
            off[np.arange(len(at)), goals[at] % MEMBERS] -= 1
            change["word"][c], change["word_bias"][c] = inside[at].T @ off, off.sum(axis=0)
            pull[at] += off @ w["word"][c].T
        into = np.zeros_like(states)
        into[real] = pull
        own, flow = np.zeros((*seen.shape, 3 * n), np.float32), np.zeros_like(state)
        for t in range(len(seen) - 1, -1, -1):
            before, keep, reset, new, back = steps[t]
            flow = flow + into[t]
            to_new = flow * (1 - keep) * (1 - new * new)
            own[t, :, :n] = flow * (before - new) * keep * (1 - keep)
            own[t, :, n : 2 * n] = to_new * back * reset * (1 - reset)
            own[t, :, 2 * n :] = to_new
            through = own[t].copy()
            through[:, 2 * n :] *= reset
            change["recurrent"] += before.T @ through
            flow = flow * keep + through @ w["recurrent"].T
        share = 1 / np.sqrt(len(goals))  # keeps steps alike for windows of any size
        for k, x in change.items():
            x *= share
            self.squares[k] += x * x
            w[k] -= rate * x / np.sqrt(self.squares[k])
        order = np.argsort(seen.ravel(), kind="stable")
        used, first = np.unique(seen.ravel()[order], return_index=True)
        x = np.add.reduceat(own.reshape(-1, 3 * n)[order], first) * share
        self.squares["input"][used] += x * x
        w["input"][used] -= rate * x / np.sqrt(self.squares["input"][used])
        return state
