"""A small gated recurrent network that predicts the next word, in NumPy.

The output softmax is factored into classes: first the class of the next word, then the word among
its class. Words are numbered by falling frequency, and classes are runs of such numbers, so a
class is a block of rows. Training runs back through windows of fixed length; the state is carried
from window to window, in training as in scoring, and starts anew with each document.
"""

from __future__ import annotations

import io

import numpy as np

#: Size of the state, parallel lanes and steps of a training window, and the learning rate.
STATE, LANES, WINDOW, RATE = 24, 128, 24, 0.1


def _log_chances(x: np.ndarray, chosen: np.ndarray, learn: bool) -> np.ndarray:
    """The log-softmax of each row at its chosen column; to learn, ``x`` turns into the gradients of their sum."""
    x -= x.max(axis=1, keepdims=True)
    at = np.arange(0, x.size, x.shape[1]) + chosen
    found = x.take(at)
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    found -= np.log(total)
    if learn:
        x *= (-1 / total)[:, None]
        x.reshape(-1)[at] += 1
    return found


class GatedNetwork:
    """The model's weights; ``counts`` are those of the words, highest first, and all above 0."""

    def __init__(self, counts: np.ndarray, state: int = STATE, seed: int = 1):
        rng, size = np.random.default_rng(seed), len(counts)
        weight = np.sqrt(counts / counts.sum())
        classes = max(1, int(np.sqrt(size)))
        # Frequent words share their class with few others, so most predictions are cheap.
        self.word_class = np.minimum(np.cumsum(weight) / weight.sum() * classes, classes - 1).astype(np.int64)
        self.word_class = np.unique(self.word_class, return_inverse=True)[1].astype(np.min_scalar_type(classes))  # short numbers sort fast
        self.bounds = np.searchsorted(self.word_class, np.arange(self.word_class[-1] + 2))
        mass = np.add.reduceat(counts, self.bounds[:-1])
        self.weights = {
            "inputs": rng.normal(0, 0.1, (size, 3 * state)),
            "state": rng.normal(0, 1 / np.sqrt(state), (state, 3 * state)),
            "classes": np.vstack([np.zeros((state, len(mass))), np.log(mass / mass.sum())]),
            "words": np.hstack([np.zeros((size, state)), np.log(counts / mass[self.word_class])[:, None]]),
        }
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}
        self.squares = {name: np.full_like(w, 1e-3) for name, w in self.weights.items()}

    def to_bytes(self) -> bytes:
        """The weights, for :meth:`load`."""
        out = io.BytesIO()
        np.savez(out, **self.weights)
        return out.getvalue()

    def load(self, data: bytes) -> GatedNetwork:
        """Take over the weights of a network for the same words."""
        self.weights = dict(np.load(io.BytesIO(data)))
        return self

    def to_vector(self) -> np.ndarray:
        """All that training changes as one vector: the weights, then the squares that set their learning rates."""
        return np.concatenate([w.ravel() for part in (self.weights, self.squares) for w in part.values()])

    def take(self, values: np.ndarray) -> GatedNetwork:
        """Go on from such a vector of a network for the same words, or from the mean of several."""
        at = 0
        for part in (self.weights, self.squares):
            for name, w in part.items():
                part[name] = values[at:at + w.size].reshape(w.shape).astype(np.float32)
                at += w.size
        return self

    @property
    def size(self) -> int:
        return self.weights["state"].shape[0]

    def _halved(self, name: str, rows=slice(None)) -> np.ndarray:
        """Rows of the weights that lead into a state; both gates take half their input, as sigmoid(x) = tanh(x / 2) / 2 + 1 / 2."""
        weights = self.weights[name][rows] * 1
        weights[:, :2 * self.size] *= 0.5
        return weights

    def _next(self, x: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        n, h = self.size, state @ weights
        gates = x[:, :2 * n] + h[:, :2 * n]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset, old = gates[:, :n], gates[:, n:], h[:, 2 * n:]
        new = reset * old
        new += x[:, 2 * n:]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, keep, reset, old, new

    def step(self, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after reading a word in each lane, with what the way back needs."""
        return self._next(self._halved("inputs", word), state, self._halved("state"))

    def predict(self, states: np.ndarray, target: np.ndarray, learn: bool = False):
        """The natural log-probability of each target after its state; to learn, the gradients of their sum too."""
        target_class = self.word_class[target]
        order = np.argsort(target_class, kind="stable")  # the targets of a class lie together from here on
        target, target_class = target[order], target_class[order]
        cuts = np.searchsorted(target_class, np.arange(len(self.bounds)))
        h = np.ones((len(states), self.size + 1), states.dtype)
        h[:, :-1] = states[order]
        scores = h @ self.weights["classes"]
        found = _log_chances(scores, target_class, learn)
        if learn:
            back, words = scores @ self.weights["classes"].T, np.zeros_like(self.weights["words"])
        for c in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
            first, last = self.bounds[c], self.bounds[c + 1]
            if last - first == 1:
                continue
            at, weights = slice(cuts[c], cuts[c + 1]), self.weights["words"][first:last]
            inner = h[at] @ weights.T
            found[at] += _log_chances(inner, target[at] - first, learn)
            if learn:
                back[at] += inner @ weights
                words[first:last] = inner.T @ h[at]
        in_order = np.empty_like(found)
        in_order[order] = found
        if not learn:
            return in_order
        back_in_order = np.empty_like(states)
        back_in_order[order] = back[:, :-1]
        return in_order, back_in_order, {"classes": h.T @ scores, "words": words}

    def gradients(self, read: np.ndarray, target: np.ndarray, starts: np.ndarray, state: np.ndarray):
        """Log-likelihood of one window (steps by lanes), gradients, and the state after it.

        Where ``starts`` is true a document begins, and the state is empty.
        """
        n, shape = self.size, (*read.shape, -1)
        x, weights = self._halved("inputs", read.ravel()).reshape(shape), self._halved("state")
        begins, steps, states = starts.any(axis=1).tolist(), [], []
        for t in range(len(read)):
            if begins[t]:
                state = np.where(starts[t][:, None], state.dtype.type(0), state)
            after, *kept = self._next(x[t], state, weights)
            steps.append((state, *kept))
            states.append(after)
            state = after
        found, back, gradients = self.predict(np.concatenate(states), target.ravel(), learn=True)
        back = back.reshape(shape)
        before, keep, reset, old, new = (np.stack(part) for part in zip(*steps))
        # What a change of the state after each step means for the input of its gates and of its new part.
        to_keep, to_new, to_reset = (before - new) * keep * (1 - keep), (1 - keep) * (1 - new * new), old * reset * (1 - reset)
        through, inner = np.empty_like(x), np.empty_like(back)
        carried, weights = np.zeros_like(state), np.ascontiguousarray(self.weights["state"].T)
        for t in reversed(range(len(read))):
            g = back[t] + carried
            np.multiply(g, to_new[t], out=inner[t])
            np.multiply(g, to_keep[t], out=through[t, :, :n])
            np.multiply(inner[t], to_reset[t], out=through[t, :, n:2 * n])
            np.multiply(inner[t], reset[t], out=through[t, :, 2 * n:])
            carried = through[t] @ weights
            g *= keep[t]
            carried += g
            if begins[t]:
                carried[starts[t]] = 0
        gradients["state"] = before.reshape(-1, n).T @ through.reshape(-1, 3 * n)
        through[:, :, 2 * n:] = inner
        return found.sum(), gradients | {"inputs": through.reshape(-1, 3 * n)}, state

    def learn(self, words: np.ndarray, starts: np.ndarray, passes: int = 1, lanes: int = LANES, window: int = WINDOW) -> None:
        """Train on the words of documents in a row; ``starts`` flags the first word of each.

        The word before a document's first is the last one of the document before, its end.
        """
        lanes = max(1, min(lanes, len(words) // window))
        length = len(words) // lanes
        read = np.r_[words[-1:], words[:-1]][:lanes * length].reshape(lanes, length).T
        target, starts = (x[:lanes * length].reshape(lanes, length).T for x in (words, starts))
        for _ in range(passes):
            state = np.zeros((lanes, self.size), np.float32)
            for t in range(0, length, window):
                part = slice(t, t + window)
                _, gradients, state = self.gradients(read[part], target[part], starts[part], state)
                self._update(gradients, read[part].ravel())

    def _update(self, gradients: dict[str, np.ndarray], read: np.ndarray) -> None:
        order = np.argsort(read.astype(np.min_scalar_type(len(self.word_class))), kind="stable")
        ordered = read[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        gradients["inputs"] = np.add.reduceat(gradients["inputs"][order], first)
        for name, g in gradients.items():
            at = ordered[first] if name == "inputs" else slice(None)
            g *= float(1 / np.sqrt(len(read)))
            np.clip(g, -1, 1, out=g)
            squares = self.squares[name][at]
            squares += g * g
            self.squares[name][at] = squares
            g *= RATE
            g /= np.sqrt(squares)
            self.weights[name][at] += g

    def score(self, words: np.ndarray, sizes: np.ndarray, end: int, window_words: int = 1 << 14) -> np.ndarray:
        """The natural log-likelihood of each document; ``words`` holds their words in a row, ``sizes`` how many.

        All documents are read in step, the longest ones last, and each from an empty state.
        """
        order = np.argsort(-sizes, kind="stable")
        first, longest = (np.cumsum(sizes) - sizes)[order], sizes[order]
        active = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), side="left")  # documents longer than t
        total = np.zeros(len(sizes))
        state, read = np.zeros((len(sizes), self.size), np.float32), np.full(len(sizes), end)
        inputs, weights = self._halved("inputs"), self._halved("state")
        states, targets, held = [], [], 0
        for t, n in enumerate(active.tolist()):
            state = self._next(inputs.take(read[:n], axis=0), state[:n], weights)[0]
            read = words[first[:n] + t]
            states.append(state)
            targets.append(read)
            held += n
            if held >= window_words or t == len(active) - 1:
                found = self.predict(np.concatenate(states), np.concatenate(targets))
                lane = np.concatenate([np.arange(len(s)) for s in states])
                total += np.bincount(lane, weights=found, minlength=len(total))
                states, targets, held = [], [], 0
        scores = np.empty(len(sizes))
        scores[order] = total
        return scores
