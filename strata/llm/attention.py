"""A small causal self-attention model over subword pieces, trained and run in numpy.

Each piece has a query, a key, a value and a vector of its own.  A place in the
text mixes the values of the pieces up to it, adds its own vector, and from the
result predicts first the class of the next piece and then the piece within the
class.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from strata.llm.embeddings import spherical_kmeans

#: Places that a window sees, and how many of them, the last ones, it predicts from.
WINDOW, SCORED = 20, 16
KEY_SIZE, HIDDEN, CLASSES = 8, 32, 32
#: Windows in one step of the training.
BATCH = 256

_BACK = np.arange(WINDOW - SCORED, WINDOW)[:, None] - np.arange(WINDOW)
_LATER = np.where(_BACK < 0, np.float32(-1e9), np.float32(0))


class Attention(NamedTuple):
    """The weights, with one row for each piece, and the members of each class."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    distance: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    piece: np.ndarray
    piece_bias: np.ndarray
    class_of: np.ndarray


def windows(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over sequences laid end to end: their first place and their sequence.

    A window scores the places after its first ``WINDOW - SCORED``, so each place
    is scored once; the first window of a sequence starts before it.
    """
    counts = -(-lengths // SCORED)
    owner = np.repeat(np.arange(len(starts)), counts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[owner] + step * SCORED - (WINDOW - SCORED), owner


def _softmax(x: np.ndarray) -> np.ndarray:
    # The limit only keeps exp() finite.  A product with ones sums short rows faster than sum().
    x = np.minimum(x, 80)
    np.exp(x, out=x)
    x /= (x @ np.ones(x.shape[-1], x.dtype))[..., None]
    return x


def _attend(model: Attention, seen: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attention weights and hidden values of the scored places; ``before`` marks places ahead of the text."""
    now = seen[:, WINDOW - SCORED :]
    scores = model.query[now] @ model.key[seen].transpose(0, 2, 1)
    scores += model.distance[np.maximum(_BACK, 0)] + _LATER
    scores += np.where(before, np.float32(-1e9), np.float32(0))[:, None]
    weights = _softmax(scores)
    return weights, weights @ model.value[seen] + model.own[now]


def next_log_probs(model: Attention, pieces: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of each piece given those before it.

    ``pieces`` holds sequences end to end, each led by the piece that stands for
    its start; the result has 0 for that one.
    """
    found = np.zeros(len(pieces), np.float32)
    members = [np.flatnonzero(model.class_of == c) for c in range(CLASSES)]
    outputs = [(np.ascontiguousarray(model.piece[m].T), model.piece_bias[m]) for m in members]
    place, class_of = np.zeros(len(model.class_of), np.int64), model.class_of.astype(np.uint8)
    for m in members:
        place[m] = np.arange(len(m))
    first, owner = windows(starts, lengths - 1)
    for k in range(0, len(first), 512):
        at = first[k : k + 512, None] + np.arange(WINDOW)
        text = owner[k : k + 512]
        before, last = at < starts[text][:, None], starts[text] + lengths[text] - 1
        _, hidden = _attend(model, pieces[np.clip(at, 0, len(pieces) - 1)], before)
        target = at[:, WINDOW - SCORED :] + 1
        inside = target <= last[:, None]
        target, hidden = target[inside], np.maximum(hidden[inside], 0)
        right = pieces[target]
        group = class_of[right]
        total = _chosen(hidden @ model.classes + model.class_bias, group)
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            rows = order[ends[c] : ends[c + 1]]
            if len(rows):
                weights, bias = outputs[c]
                total[rows] += _chosen(hidden[rows] @ weights + bias, place[right[rows]])
        found[target] = total
    return found


def _chosen(logits: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """The log probability of one choice in each row."""
    right = logits[np.arange(len(choice)), choice]
    np.exp(logits, out=logits)
    return right - np.log(logits @ np.ones(logits.shape[1], logits.dtype))


def pair_counts(pieces: np.ndarray, size: int) -> np.ndarray:
    """How often each piece is followed by each other one, as a flat square of ``size`` rows."""
    return np.bincount(pieces[:-1].astype(np.int64) * size + pieces[1:], minlength=size * size)


def _classes(pairs: np.ndarray) -> np.ndarray:
    """Classes of pieces that stand between similar neighbours."""
    both = np.sqrt(np.hstack([pairs, pairs.T]) + 1e-3)
    both /= np.linalg.norm(both, axis=1, keepdims=True)
    centres = spherical_kmeans(both, CLASSES)
    return (both @ centres.T).argmax(1)


def new_attention(pairs: np.ndarray, size: int, seed: int = 2) -> Attention:
    """A model to start training from: classes and frequencies from :func:`pair_counts`, all else random."""
    dice, pairs = np.random.default_rng(seed), pairs.reshape(size, size)

    def normal(*shape: int) -> np.ndarray:
        return dice.normal(0, 0.1, shape).astype(np.float32)

    counts, class_of = pairs.sum(0) + 0.5, _classes(pairs)
    return Attention(
        normal(size, KEY_SIZE), normal(size, KEY_SIZE), normal(size, HIDDEN), normal(size, HIDDEN),
        np.zeros(WINDOW, np.float32), normal(HIDDEN, CLASSES),
        np.log(np.bincount(class_of, counts, CLASSES) + 1e-3).astype(np.float32),
        normal(size, HIDDEN), np.log(counts).astype(np.float32), class_of,
    )


class Trainer:
    """Trains a copy of a model by the gradient of its windows, with a step size of its own for each weight."""

    def __init__(self, model: Attention, rate: float = 0.01, seed: int = 2) -> None:
        self.model = Attention(*(w.copy() for w in model))
        self.means, self.squares = ([np.zeros_like(w) for w in model[:-1]] for _ in range(2))
        self.rate, self.steps, self.dice = rate, 0, np.random.default_rng(seed)

    def train(self, pieces: np.ndarray, starts: np.ndarray, lengths: np.ndarray, steps: int | None = None) -> None:
        """Train on every window of some sequences once, in random order, or for a number of steps."""
        first, owner = windows(starts, lengths - 1)
        order = self.dice.permutation(len(first))
        for step in range(-(-len(order) // BATCH) if steps is None else steps):
            chosen = order[step * BATCH % len(order) :][:BATCH]
            at, text = first[chosen][:, None] + np.arange(WINDOW), owner[chosen]
            target = at[:, WINDOW - SCORED :] + 1
            slopes = _slopes(
                self.model, pieces[np.clip(at, 0, len(pieces) - 1)], at < starts[text][:, None],
                pieces[np.minimum(target, len(pieces) - 1)], target <= (starts[text] + lengths[text] - 1)[:, None],
            )
            self.steps += 1
            rate = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            for w, slope, mean, square in zip(self.model, slopes, self.means, self.squares):
                mean *= 0.9
                mean += 0.1 * slope
                square *= 0.99
                slope *= slope
                slope *= 0.01
                square += slope
                np.sqrt(square, out=slope)
                slope += 1e-7
                np.divide(mean, slope, out=slope)
                slope *= rate
                w -= slope


def train_attention(
    pieces: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int, steps: int | None = None, seed: int = 2
) -> Attention:
    """A new model trained on sequences laid end to end, each led by its start piece."""
    trainer = Trainer(new_attention(pair_counts(pieces, size), size, seed), seed=seed)
    trainer.train(pieces, starts, lengths, steps)
    return trainer.model


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each value to its row of the total."""
    rows = rows.ravel()
    order = np.argsort(rows, kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    total[rows[order[first]]] += np.add.reduceat(values.reshape(len(rows), -1)[order], first)


def _slopes(
    model: Attention, seen: np.ndarray, before: np.ndarray, right: np.ndarray, inside: np.ndarray
) -> list[np.ndarray]:
    """The gradient of the mean loss of some windows, in the order of the model's weights."""
    slopes = [np.zeros_like(w) for w in model[:-1]]
    query, key, value, own, distance, classes, class_bias, piece, piece_bias = slopes
    attention, hidden = _attend(model, seen, before)
    active = np.maximum(hidden[inside], 0)
    group = model.class_of[right[inside]]
    miss = _softmax(active @ model.classes + model.class_bias)
    miss[np.arange(len(group)), group] -= 1
    classes += active.T @ miss
    class_bias += miss.sum(0)
    back = miss @ model.classes.T
    # Places and pieces in the order of their classes, so that each class is one stretch of both.
    order, by_class = np.argsort(group.astype(np.uint8), kind="stable"), np.argsort(model.class_of, kind="stable")
    ends, edges = (np.searchsorted(c, np.arange(CLASSES + 1)) for c in (group[order], model.class_of[by_class]))
    place = np.empty_like(by_class)
    place[by_class] = np.arange(len(by_class)) - edges[model.class_of[by_class]]
    ordered, wanted, drawn = active[order], place[right[inside][order]], np.empty_like(active)
    weights, bias = model.piece[by_class], model.piece_bias[by_class]
    for c in np.unique(group):
        rows, members = slice(ends[c], ends[c + 1]), slice(edges[c], edges[c + 1])
        miss = _softmax(ordered[rows] @ weights[members].T + bias[members])
        miss[np.arange(len(miss)), wanted[rows]] -= 1
        piece[by_class[members]] = miss.T @ ordered[rows]
        piece_bias[by_class[members]] = miss.sum(0)
        drawn[rows] = miss @ weights[members]
    back[order] += drawn
    whole = np.zeros_like(hidden)
    whole[inside] = back * (active > 0) / len(group)
    for slope in (classes, class_bias, piece, piece_bias):
        slope /= len(group)
    now = seen[:, WINDOW - SCORED :]
    _add_rows(own, now, whole)
    _add_rows(value, seen, attention.transpose(0, 2, 1) @ whole)
    drawn = whole @ model.value[seen].transpose(0, 2, 1)
    drawn = attention * (drawn - (attention * drawn).sum(-1, keepdims=True))
    _add_rows(query, now, drawn @ model.key[seen])
    _add_rows(key, seen, drawn.transpose(0, 2, 1) @ model.query[now])
    np.add.at(distance, np.maximum(_BACK, 0), drawn.sum(0))
    return slopes
