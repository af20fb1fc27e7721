"""A causal self-attention model of subword ids, trained and applied in numpy.

Each id belongs to a unit: the most frequent ids have their own, and the others share some. One
layer of attention over the last units predicts the class of the next unit, and then the unit within the
class. The id's share of its unit, and whether the id ends a word, come from corpus counts. A text is scored in overlapping windows, so that each id is scored once,
with what the overlap holds as context.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

WINDOW = 32
OVERLAP = 6
WIDTH = 32
SHARED_UNITS = 32
WINDOWS_AT_ONCE = 64
#: Units of a class; the most frequent units form the first class.
CLASS_SIZE = 16
#: Keeps running means that would fade to zero in the range of fast arithmetic.
TINY = np.float32(1e-30)
#: The unit before a text starts and after it ends.
EDGE = 0


def units_of(counts: np.ndarray, n_units: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit of each id, and the log probabilities within it of the id inside a word and of the id as the last of a word.

    `counts` has a row for each of the two. Ids of similar frequency share a unit.
    """
    counts = counts + 0.5
    both = counts.sum(axis=0)
    order = np.argsort(-both, kind="stable")
    own = n_units - 1 - SHARED_UNITS
    unit = np.empty(len(both), np.int64)
    unit[order[:own]] = np.arange(1, own + 1)
    rest = np.cumsum(both[order[own:]])
    unit[order[own:]] = own + 1 + np.minimum(rest / rest[-1] * SHARED_UNITS, SHARED_UNITS - 1).astype(np.int64)
    return unit, np.log(counts / np.bincount(unit, both, n_units)[unit])


def softmax(logits: np.ndarray, allowed: np.ndarray | None = None) -> np.ndarray:
    """Probabilities along the last axis, 0 where `allowed` is; overwrites `logits`.

    Logits beyond 30 count as 30, so that no sum overflows and no product gets too small for fast arithmetic.
    """
    np.clip(logits, -30, 30, out=logits)
    np.exp(logits, out=logits)
    if allowed is not None:
        logits *= allowed
    logits /= logits @ np.ones((logits.shape[-1], 1), logits.dtype)
    return logits


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position, last position and number of context positions of the windows over each text's positions."""
    size = np.diff(bounds)
    step = WINDOW - OVERLAP
    n = 1 + -(-np.maximum(size - WINDOW, 0) // step)
    text = np.repeat(np.arange(len(size)), n)
    k = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    return bounds[text] + k * step, bounds[text + 1], np.where(k > 0, OVERLAP, 0)


@dataclass
class AttentionModel:
    """`unit` and `share` by id, as `units_of` gives them, and the weights of the layer."""

    unit: np.ndarray
    share: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, units: np.ndarray) -> dict[str, np.ndarray]:
        """All steps from units (windows x positions) to the hidden state that predicts the next unit."""
        w = self.weights
        x = np.take(w["units"], units, axis=0)
        x += w["places"][:units.shape[1]]
        query, key, value = ((x.reshape(-1, WIDTH) @ w[name]).reshape(x.shape) for name in ("query", "key", "value"))
        attention = softmax(query @ key.transpose(0, 2, 1), np.tri(units.shape[1], dtype=x.dtype))
        return {"x": x, "query": query, "key": key, "value": value, "attention": attention, "hidden": x + attention @ value}

    def predict(self, hidden: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[slice]]:
        """Probabilities of all classes, and of the units in the class of each target.

        The latter are sorted by class: the order of the targets and the part of each class follow.
        """
        w, of_class = self.weights, (target // CLASS_SIZE).astype(np.int16)
        order = np.argsort(of_class, kind="stable")
        ends = np.cumsum(np.bincount(of_class, minlength=w["classes"].shape[1])).tolist()
        parts = [slice(a, b) for a, b in zip([0, *ends], ends)]
        logits, ordered = np.take(w["member_bias"], of_class[order], axis=0), np.take(hidden, order, axis=0)
        for k, part in enumerate(parts):
            logits[part] += ordered[part] @ w["members"][k]
        return softmax(hidden @ w["classes"] + w["class_bias"]), softmax(logits), order, parts

    def unit_log_probabilities(self, units: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each target unit."""
        flat, rows = target.ravel(), np.arange(target.size)
        classes, members, order, _ = self.predict(self.forward(units)["hidden"].reshape(-1, WIDTH), flat)
        found = classes[rows, flat // CLASS_SIZE]
        found[order] *= members[rows, flat[order] % CLASS_SIZE]
        return np.log(np.maximum(found, 1e-30)).reshape(target.shape)

    def log_probabilities(self, ids: np.ndarray, last: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log probability of every id, and after each text's ids that of its end.

        `last` says which ids end a word.
        """
        texts = len(bounds) - 1
        target = np.insert(self.unit[ids], bounds[1:], EDGE)
        bounds = bounds + np.arange(texts + 1)
        before = np.concatenate([[EDGE], target])[:-1]
        result = np.zeros(len(target), np.float32)
        first, end, context = windows(bounds)
        for i in range(0, len(first), WINDOWS_AT_ONCE):
            part = slice(i, i + WINDOWS_AT_ONCE)
            place = first[part, None] + np.arange(WINDOW)
            inside = place < end[part, None]
            place = np.minimum(place, len(target) - 1)
            found = self.unit_log_probabilities(before[place], target[place])
            scored = inside & (np.arange(WINDOW) >= context[part, None])
            result[place[scored]] = found[scored]
        shares = np.insert(self.share[last.astype(np.int8), ids], bounds[1:] - np.arange(1, texts + 1), 0)
        return result + shares


def train_attention(ids: np.ndarray, bounds: np.ndarray, counts: np.ndarray, n_units: int = 256, steps: int = 1500,
                    batch: int = 64, rate: float = 0.01) -> AttentionModel:
    """A model trained on texts (their ids, and the offsets between texts), with the corpus's `counts` for `units_of`."""
    random = np.random.default_rng(0)
    shapes = {"units": (n_units, WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
              "value": (WIDTH, WIDTH), "classes": (WIDTH, n_units // CLASS_SIZE),
              "members": (n_units // CLASS_SIZE, WIDTH, CLASS_SIZE)}
    weights = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    model = AttentionModel(*units_of(counts, n_units), weights | {
        "class_bias": np.zeros(n_units // CLASS_SIZE, np.float32),
        "member_bias": np.zeros((n_units // CLASS_SIZE, CLASS_SIZE), np.float32)})
    target = np.insert(model.unit[ids], bounds[1:], EDGE)
    before = np.concatenate([[EDGE], target])[:-1]
    if len(target) < WINDOW:
        return model
    descent = Descent(model)
    for step in range(1, steps + 1):
        place = random.integers(0, len(target) - WINDOW + 1, batch)[:, None] + np.arange(WINDOW)
        descent.step(before[place], target[place], rate * (1 - step / (steps + 1)))
    return model


class Descent:
    """Steps down the slopes of a model's weights, scaled by running means of the slopes and their squares."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in model.weights.items()}

    def step(self, units: np.ndarray, target: np.ndarray, rate: float) -> None:
        self.steps += 1
        for name, slope in gradients(self.model, units, target).items():
            mean, square = self.moments[name]
            mean += 0.1 * (slope + TINY - mean)
            square += 0.01 * (slope * slope + TINY - square)
            scale = np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8
            self.model.weights[name] -= rate * mean / (1 - 0.9 ** self.steps) / scale


def train_further(model: AttentionModel, parts: Iterable[tuple[np.ndarray, np.ndarray]], batch: int = 64,
                  rate: float = 0.001) -> tuple[AttentionModel, int]:
    """A copy of the model after one pass over all texts, and their number of ids and ends.

    Each part holds the ids of some texts and the offsets between the texts.
    """
    random = np.random.default_rng(0)
    model = AttentionModel(model.unit, model.share, {name: w.copy() for name, w in model.weights.items()})
    descent, rest, total = Descent(model), np.full(1, EDGE), 0

    def learn(units: np.ndarray) -> np.ndarray:
        """Learns all full windows; returns what follows them, after the last unit learnt."""
        end = (len(units) - 1) // WINDOW * WINDOW
        before, target = units[:end].reshape(-1, WINDOW), units[1:end + 1].reshape(-1, WINDOW)
        if end:
            for some in np.array_split(random.permutation(len(before)), -(-len(before) // batch)):
                descent.step(before[some], target[some], rate)
        return units[end:]

    for ids, bounds in parts:
        units = np.insert(model.unit[ids], bounds[1:], EDGE)
        total += len(units)
        rest = learn(np.concatenate([rest, units]))
    if len(rest) > 1:
        learn(np.concatenate([rest, np.full(WINDOW + 1 - len(rest), EDGE)]))
    return model, total


def gradients(model: AttentionModel, units: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean negative log probability of the target units."""
    w, s, flat, rows = model.weights, model.forward(units), target.ravel(), np.arange(target.size)
    state = s["hidden"].reshape(-1, WIDTH)
    classes, members, order, parts = model.predict(state, flat)
    classes[rows, flat // CLASS_SIZE] -= 1
    members[rows, flat[order] % CLASS_SIZE] -= 1
    classes /= len(flat)
    members /= len(flat)
    found = {"classes": state.T @ classes, "class_bias": classes.sum(axis=0),
             "members": np.stack([state[order[part]].T @ members[part] for part in parts]),
             "member_bias": np.stack([members[part].sum(axis=0) for part in parts])}
    hidden = classes @ w["classes"].T
    for k, part in enumerate(parts):
        hidden[order[part]] += members[part] @ w["members"][k].T
    hidden = hidden.reshape(s["hidden"].shape)
    attention = hidden @ s["value"].transpose(0, 2, 1)
    attention = s["attention"] * (attention - (attention * s["attention"]).sum(axis=2, keepdims=True))
    inner = {"query": attention @ s["key"], "key": attention.transpose(0, 2, 1) @ s["query"],
             "value": s["attention"].transpose(0, 2, 1) @ hidden}
    x = hidden + sum(slope @ w[name].T for name, slope in inner.items())
    before = s["x"].reshape(-1, WIDTH)
    found |= {name: before.T @ slope.reshape(-1, WIDTH) for name, slope in inner.items()}
    order = np.argsort(units.ravel().astype(np.int16), kind="stable")
    used, first = np.unique(units.ravel()[order], return_index=True)
    found["units"] = np.zeros_like(w["units"])
    found["units"][used] = np.add.reduceat(np.take(x.reshape(-1, WIDTH), order, axis=0), first, axis=0)
    return found | {"places": x.sum(axis=0)}
