"""A small causal self-attention model over subword ids, trained and run in numpy.

It predicts the class of the next token: frequent tokens are classes of their own, the others
share classes with tokens that follow similar ones. A token's probability is that of its class
times its share of the class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH = 16  # numbers per token
WINDOW = 32  # tokens that attend to each other
CONTEXT = 8  # of these, tokens at the start of a later window that were scored in the one before
CLASSES = 128
END = 1
BATCH = 128  # windows scored together, few enough to stay in a processor's cache


@dataclass
class Attention:
    """``place`` maps token ids to rows of ``embed`` (0: not seen in training)."""

    place: np.ndarray
    classes: np.ndarray
    share: np.ndarray
    weights: dict[str, np.ndarray]

    def log_probabilities(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural log-probability of every token; texts begin at ``starts`` and end with an end token.

        Each token is scored once, by the window that gives it the most context.
        """
        before = np.empty_like(ids)
        before[1:], before[starts] = ids[:-1], END
        sizes = np.diff(np.append(starts, len(ids)))
        step = WINDOW - CONTEXT
        windows = 1 + -(-np.maximum(sizes - WINDOW, 0) // step)
        text = np.repeat(np.arange(len(starts)), windows)
        number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        first = starts[text] + number * step
        last = starts[text] + sizes[text]
        rows, target = self.place[before], self.classes[ids]
        out = self.share[ids].astype(np.float32)
        w = self.weights
        one = np.ones((len(w["embed"]), 1), np.float32)  # adds up the attention and carries the bias
        table = np.hstack([w["embed"] @ w["query"], w["embed"] @ w["key"], w["embed"] @ w["value"], one, w["embed"]])
        into = np.vstack([w["out"], w["bias"]])
        steps = np.arange(WINDOW)
        h = np.ones((BATCH * WINDOW, WIDTH + 1), np.float32)
        for part in range(0, len(first), BATCH):
            at = first[part:part + BATCH, None] + steps
            inside = at < last[part:part + BATCH, None]
            fresh = np.flatnonzero(inside & ((steps >= CONTEXT) | (number[part:part + BATCH, None] == 0)))
            at = np.minimum(at, len(ids) - 1)
            q, k, v, x = np.split(table.take(rows[at], axis=0), [WIDTH, 2 * WIDTH, 3 * WIDTH + 1], axis=2)
            attention = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
            attention += MASK
            np.exp(np.minimum(attention, 30, out=attention), out=attention)
            mixed = attention @ v
            h[:at.size, :WIDTH] = (mixed[..., :-1] / mixed[..., -1:] + x).reshape(-1, WIDTH)
            logits = h[fresh] @ into
            np.clip(logits, -80, 80, out=logits)  # keeps every exponential finite
            at = at.ravel()[fresh]
            chosen = logits[np.arange(len(at)), target[at]]
            np.exp(logits, out=logits)
            out[at] += chosen - np.log(logits @ ONES)
        return out


# no token sees a later one; nearer tokens weigh more
_DISTANCE = np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :]
ONES = np.ones(CLASSES, np.float32)
MASK = np.where(_DISTANCE >= 0, -0.2 * _DISTANCE, -1e9).astype(np.float32)


def _forward(w: dict[str, np.ndarray], rows: np.ndarray):
    """Class scores after every token of every window, and what the backward pass needs."""
    x = w["embed"][rows]
    q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
    attention = q @ k.transpose(0, 2, 1) + MASK
    np.exp(np.minimum(attention, 30, out=attention), out=attention)
    attention /= attention.sum(2, keepdims=True)
    h = x + attention @ v
    return h.reshape(-1, WIDTH).dot(w["out"]).reshape(*rows.shape, -1) + w["bias"], (x, q, k, v, attention, h)


def _gradients(w: dict[str, np.ndarray], rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    logits, (x, q, k, v, attention, h) = _forward(w, rows)
    p = np.exp(logits - logits.max(2, keepdims=True))
    p /= p.sum(2, keepdims=True)
    np.put_along_axis(p, target[..., None], np.take_along_axis(p, target[..., None], 2) - 1, 2)
    p /= target.size
    flat = lambda a: a.reshape(-1, a.shape[-1])
    dh = p @ w["out"].T
    da = dh @ v.transpose(0, 2, 1)
    dv = attention.transpose(0, 2, 1) @ dh
    ds = attention * (da - (da * attention).sum(2, keepdims=True))
    dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
    dx = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
    embed = np.zeros_like(w["embed"])
    np.add.at(embed, rows, dx)
    return {"out": flat(h).T @ flat(p), "bias": flat(p).sum(0), "query": flat(x).T @ flat(dq),
            "key": flat(x).T @ flat(dk), "value": flat(x).T @ flat(dv), "embed": embed}


def _classes(n: np.ndarray, follows: np.ndarray, rng) -> np.ndarray:
    """A class for every row: the most frequent ones alone, the others by the tokens they follow."""
    alone = min(CLASSES // 2, len(n))
    order = np.argsort(-n, kind="stable")
    found = np.zeros(len(n), np.int64)
    found[order[:alone]] = np.arange(alone)
    rest = order[alone:]
    if len(rest):
        follows = np.sqrt(follows[rest] / np.maximum(follows[rest].sum(1, keepdims=True), 1))
        centres = follows[rng.choice(len(rest), min(CLASSES - alone, len(rest)), replace=False)]
        for _ in range(10):
            nearest = (follows @ centres.T - (centres**2).sum(1) / 2).argmax(1)
            for c in range(len(centres)):
                if (nearest == c).any():
                    centres[c] = follows[nearest == c].mean(0)
        found[rest] = alone + nearest
    return found


def untrained(known: np.ndarray, n: np.ndarray, follows: np.ndarray, vocabulary_size: int, seed: int = 0) -> Attention:
    """A model with random weights for the token ids ``known``, which occur ``n`` times.

    ``follows`` has a row for each of them: how often it comes after each of the most frequent
    tokens, and after any other.
    """
    rng = np.random.default_rng(seed)
    n = np.append(0, n)  # row 0 stands for all unseen tokens
    place = np.zeros(vocabulary_size, np.int64)
    place[known] = np.arange(1, len(n))
    row_class = _classes(n, np.vstack([np.zeros(follows.shape[1]), follows]), rng)
    classes = row_class[place]
    count = n[place] + 0.1  # unseen tokens share what is left of their class
    share = np.log(count / np.bincount(classes, count, CLASSES)[classes])
    scale = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    return Attention(place, classes, share, {
        "embed": scale(len(n), WIDTH), "query": scale(WIDTH, WIDTH), "key": scale(WIDTH, WIDTH),
        "value": scale(WIDTH, WIDTH), "out": scale(WIDTH, CLASSES), "bias": np.zeros(CLASSES, np.float32)})


@dataclass
class Learned:
    """Weights that several trainers reached from the same start, added up.

    A token's numbers count as often as a trainer met the token, so trainers that never saw it
    don't hold it back; all other weights count once for each trainer.
    """

    sums: dict[str, np.ndarray]
    met: np.ndarray
    trainers: int

    def __add__(self, other: Learned) -> Learned:
        return Learned({k: v + other.sums[k] for k, v in self.sums.items()}, self.met + other.met, self.trainers + other.trainers)

    def mean(self, start: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        mean = {k: (v / self.trainers).astype(np.float32) for k, v in self.sums.items() if k != "embed"}
        embed = self.sums["embed"] / np.maximum(self.met, 1)[:, None]
        return mean | {"embed": np.where(self.met[:, None] > 0, embed, start["embed"]).astype(np.float32)}


def learn(model: Attention, ids: np.ndarray, steps: range, of: int, batch: int = 64) -> Learned | None:
    """Takes ``steps``, a part of ``of`` steps in all, over a stream of ids in which every text ends with the end id.

    Each step learns from windows at random places. None if the stream is shorter than a window.
    """
    if len(ids) < WINDOW + 1:
        return None
    rng = np.random.default_rng([steps.start, len(ids)])
    rows, target = model.place[ids], model.classes[ids]
    w = {k: v.copy() for k, v in model.weights.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    met = np.zeros(len(w["embed"]))
    for t, step in enumerate(steps, 1):
        at = rng.integers(0, len(rows) - WINDOW, batch)[:, None] + np.arange(WINDOW)
        rate = 0.02 * (1 - step / of) + 0.001
        seen, near = np.unique(rows[at], return_inverse=True)  # only these tokens' numbers change
        met += np.bincount(rows[at].ravel(), minlength=len(met))
        for k, g in _gradients(w | {"embed": w["embed"][seen]}, near.reshape(at.shape), target[at + 1]).items():
            part = seen if k == "embed" else slice(None)
            mean[k][part] += 0.1 * (g - mean[k][part])
            square[k][part] += 0.01 * (g * g - square[k][part])
            change = rate * (mean[k][part] / (1 - 0.9**t)) / (np.sqrt(square[k][part] / (1 - 0.99**t)) + 1e-8)
            w[k][part] = np.clip(w[k][part] - change, -4, 4)
    return Learned({k: v * met[:, None] if k == "embed" else v.astype(np.float64) for k, v in w.items()}, met, 1)
