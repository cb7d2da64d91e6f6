"""A gated recurrent network that predicts the next word, in numpy.

The output is factored: first the class of the word, then the word within its
class, so that a prediction costs two small softmaxes.  Training cuts
backpropagation off at the window, while the state runs on through the text.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 32
CLASSES = 32
WINDOW = 32
#: Texts scored side by side.
SCORED = 512

Weights = dict[str, np.ndarray]


def new_weights(counts: np.ndarray) -> Weights:
    """A network whose first predictions are the words' shares; ``counts`` has CLASSES * n entries."""
    random, shares = np.random.default_rng(7), (counts + 1).reshape(CLASSES, -1)
    size = shares.shape[1]
    weights = {
        "input": random.normal(0, 0.1, (counts.size, 3 * HIDDEN)),
        "state": random.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
        "class": np.zeros((HIDDEN, CLASSES)),
        "class_bias": np.log(shares.sum(axis=1) / shares.sum()),
        "word": np.zeros((CLASSES, HIDDEN, size)),
        "word_bias": np.log(shares / shares.sum(axis=1, keepdims=True)),
    }
    return {k: v.astype(np.float32) for k, v in weights.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(w: Weights, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """State after one more word each, with what the way back needs."""
    from_input, from_state = w["input"][given], state @ w["state"]
    gates = sigmoid(from_input[:, : 2 * HIDDEN] + from_state[:, : 2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(from_input[:, 2 * HIDDEN :] + reset * from_state[:, 2 * HIDDEN :])
    return new + keep * (state - new), keep, reset, new, from_state[:, 2 * HIDDEN :]


def log_shares(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax of each column at its chosen row; leaves each column's softmax, less 1 there, in ``scores``."""
    columns = np.arange(len(chosen))
    scores -= scores.max(axis=0)
    out = scores[chosen, columns]
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    scores /= total
    scores[chosen, columns] -= 1
    return out - np.log(total)


def predict(w: Weights, states: np.ndarray, words: np.ndarray, gradient: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each word after its state; with ``gradient``, adds to it and returns that of the states."""
    classes, places = np.divmod(words, w["word"].shape[2])
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    states, classes, places = states[order], classes[order], places[order]
    error = w["class"].T @ states.T + w["class_bias"][:, None]
    logs = log_shares(error, classes)
    back = None
    if gradient is not None:
        gradient["class"] += (error @ states).T
        gradient["class_bias"] += error.sum(axis=1)
        back = error.T @ w["class"].T
    bounds = np.searchsorted(classes, np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(bounds)):
        some = slice(bounds[c], bounds[c + 1])
        error = w["word"][c].T @ states[some].T + w["word_bias"][c][:, None]
        logs[some] += log_shares(error, places[some])
        if gradient is not None:
            gradient["word"][c] += (error @ states[some]).T
            gradient["word_bias"][c] += error.sum(axis=1)
            back[some] += error.T @ w["word"][c].T
    placed = np.empty_like(order)
    placed[order] = np.arange(len(order))
    return logs[placed], None if back is None else back[placed]


def sum_by_word(words: np.ndarray, rows: np.ndarray, n_words: int) -> np.ndarray:
    """Sum of the rows of each word, one block of words after the other."""
    out, size = np.zeros((n_words, rows.shape[1]), rows.dtype), n_words // CLASSES
    blocks, places = np.divmod(words, size)
    order = np.argsort(blocks.astype(np.uint8), kind="stable")
    bounds = np.searchsorted(blocks[order], np.arange(CLASSES + 1))
    rows, is_word = rows[order], np.eye(size, dtype=rows.dtype)[places[order]]
    for c in np.flatnonzero(np.diff(bounds)):
        some = slice(bounds[c], bounds[c + 1])
        out[c * size : (c + 1) * size] = is_word[some].T @ rows[some]
    return out


def learn_window(w: Weights, given: np.ndarray, words: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradient over one window of texts side by side (time first), and the state it ends with."""
    gradient = {k: np.zeros_like(v) for k, v in w.items() if k not in ("input", "state")}
    steps, lines = given.shape
    states = np.empty((steps + 1, lines, HIDDEN), w["state"].dtype)
    keep, reset, new, candidate = np.empty((4, steps, lines, HIDDEN), states.dtype)
    states[0] = state
    for t, now in enumerate(given):
        states[t + 1], keep[t], reset[t], new[t], candidate[t] = step(w, now, states[t])
    before, flat, mask = states[:-1], states[1:].reshape(-1, HIDDEN), real.ravel()
    _, some = predict(w, flat[mask], words.ravel()[mask], gradient)
    back = np.zeros_like(flat)
    back[mask] = some
    back = back.reshape(steps, lines, HIDDEN)
    # How much of what reaches a state goes on to each gate and to the candidate.
    rest = 1 - keep
    by_new = rest * (1 - new * new)
    share = np.empty((steps, lines, 3, HIDDEN), states.dtype)
    np.multiply(before - new, keep * rest, out=share[:, :, 0])
    np.multiply(by_new, reset, out=share[:, :, 2])
    np.multiply(share[:, :, 2], candidate * (1 - reset), out=share[:, :, 1])
    back_by_state = np.ascontiguousarray(w["state"].T)
    for t in range(steps - 1, -1, -1):
        share[t] *= back[t][:, None]
        if t:
            back[t - 1] += back[t] * keep[t]
            back[t - 1] += share[t].reshape(lines, -1) @ back_by_state
    gradient["state"] = before.reshape(-1, HIDDEN).T @ share.reshape(-1, 3 * HIDDEN)
    np.multiply(back, by_new, out=share[:, :, 2])
    gradient["input"] = sum_by_word(given.ravel(), share.reshape(-1, 3 * HIDDEN), len(w["input"]))
    for g in gradient.values():
        g /= max(1, mask.sum())
    return gradient, states[-1]


class Adam:
    """Steps of a size that follows each weight's usual gradient."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradient: Weights) -> None:
        self.steps += 1
        size = max(1.0, np.sqrt(sum(float(np.vdot(g, g)) for g in gradient.values())))
        # Both sums start at 0; their weights up to now turn them into averages.
        total, total_square = (1 - 0.9**self.steps) / 0.1, (1 - 0.99**self.steps) / 0.01
        rate, least = np.float32(self.rate * total_square**0.5 / total), np.float32(1e-8 * total_square**0.5)
        for k, g in gradient.items():
            mean, square = self.mean[k], self.square[k]
            if size > 1:
                g *= np.float32(1 / size)
            mean *= np.float32(0.9)
            mean += g
            g *= g
            square *= np.float32(0.99)
            square += g
            np.sqrt(square, out=g)
            g += least
            np.divide(mean, g, out=g)
            g *= rate
            self.weights[k] -= g


def score(w: Weights, texts: list[np.ndarray], start: int) -> np.ndarray:
    """Natural log probability of each whole text, its state carried from window to window."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    out = np.zeros(len(texts))
    for at in range(0, len(order), SCORED):
        group = order[at : at + SCORED]
        lengths = np.array([len(texts[i]) for i in group])
        flat, first = np.concatenate([texts[i] for i in group]).astype(np.int64), np.cumsum(lengths) - lengths
        state = np.zeros((len(group), HIDDEN), np.float32)
        last = np.full(len(group), start)
        for begin in range(0, int(lengths.max(initial=0)), WINDOW):
            open_ = int((lengths > begin).sum())
            words = flat[(first[:open_] + begin + np.arange(WINDOW)[:, None]).clip(max=len(flat) - 1)]
            state, last = state[:open_], last[:open_]
            states, owners, wanted = [], [], []
            for t in range(WINDOW):
                n = int((lengths > begin + t).sum())
                if not n:
                    break
                state = step(w, last[:n], state[:n])[0]
                last = words[t, :n]
                states.append(state)
                owners.append(np.arange(n))
                wanted.append(last)
            logs, _ = predict(w, np.concatenate(states), np.concatenate(wanted))
            out[group] += np.bincount(np.concatenate(owners), logs, minlength=len(group))
    return out
