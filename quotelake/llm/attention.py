"""A small causal self-attention language model over subword ids, in numpy.

The model predicts a token in two steps: its group from all tokens before it,
then the token within the group from the one before it. Groups hold tokens
that occur in like places. For the group, one attention head looks back over
the last ``BLOCK`` to 2 ``BLOCK`` - 1 tokens; what it gathers is added to the
log odds of the next group given the current token. The step within the group
is a table of smoothed pair counts. Rare ids share a class, in which each has
a fixed probability.

Texts are scored in overlapping windows of two blocks: every token of the
second block is scored, the first only gives context, so each token of a text
counts exactly once, as does its end.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

BLOCK = 16
CLASSES, SHARED = 1024, 64  # all classes, and those of them that rarer ids share
SPLITS = 6  # two to this power groups
WIDTH = 16
WINDOWS = 64  # scored at once; few enough to stay in the cache
TRAINED = 256  # windows whose gradient is taken at once
SUMMED = 1024  # windows whose gradient is added to the tables at once
NEAR = 8  # classes whose gradients are added up at once
STEPS, RATE, KEEP = 32, 0.15, 0.95  # of the fit
STEEPEST = 60  # attention scores above it count as it, so that their exponentials stay finite
END = 0


@dataclass
class LanguageModel:
    class_of: np.ndarray  # by id; the end of a text has class 0 and no id
    within: np.ndarray  # natural log of an id's probability in its class
    group_of: np.ndarray  # by class
    member: np.ndarray  # natural log of a class's probability in its group, given the class before
    tables: dict[str, np.ndarray]

    def scores(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each text; ``ids`` holds the texts one after another."""
        targets, windows, text = self.windows(ids, lengths)
        total = np.zeros(len(lengths))
        for at in range(0, len(targets), WINDOWS):
            part = slice(at, at + WINDOWS)
            context, target = windows[part], targets[part]
            chance = forward(self.tables, context, self.group_of[target])[0] + self.member[context[:, BLOCK:], target]
            total += np.bincount(text[part], (chance * (target >= 0)).sum(axis=1), len(lengths))
        return (total + np.bincount(np.repeat(np.arange(len(lengths)), lengths), self.within[ids], len(lengths))) / np.log(10)

    def windows(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Target classes (-1 after the end) and context classes of each window, and the text it belongs to."""
        blocks = lengths // BLOCK + 1  # of a text's tokens and its end
        start = np.cumsum(blocks + 1) - blocks - 1  # each text has a block of ends before it
        place = np.repeat((start + 1) * BLOCK - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(ids))
        size = int((blocks + 1).sum()) * BLOCK
        target, context = np.full(size, -1, np.int16), np.zeros(size + 1, np.int16)
        target[place] = context[place + 1] = self.class_of[ids]
        target[(start + 1) * BLOCK + lengths] = END
        first = np.zeros(len(target) // BLOCK, bool)
        first[start] = True
        # A text that fills its last block leaves its last token in front of the next text's context.
        rows = context[:-1].reshape(-1, BLOCK)
        rows[first] = END
        scored = np.flatnonzero(~first)
        return target.reshape(-1, BLOCK)[scored], np.hstack([rows[scored - 1], rows[scored]]), np.repeat(np.arange(len(lengths)), blocks)


def forward(t: dict[str, np.ndarray], windows: np.ndarray, targets: np.ndarray) -> tuple:
    """Log probability of each target group, and what the gradient needs."""
    windows = windows.astype(np.intp)
    now = windows[:, BLOCK:]
    query, key, value = t["query"].take(now, 0), t["key"].take(windows, 0), t["value"].take(windows, 0)
    weight = query @ key.transpose(0, 2, 1)
    weight += t["distance"]
    np.exp(np.minimum(weight, STEEPEST, out=weight), out=weight)
    heed = np.maximum(row_sums(weight), 1e-30)[..., None]
    gathered = weight @ value
    gathered /= heed
    odds = t["next"].take(now, 0)
    odds += gathered @ t["out"]
    picked = np.take_along_axis(odds, targets[..., None], 2)[..., 0]
    np.exp(odds, out=odds)  # log odds stay small, so no maximum is taken off first
    total = row_sums(odds)
    return picked - np.log(total), odds, total, query, key, value, weight, heed, gathered


def row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, as a matrix product, which is faster for short rows."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], x.dtype)).reshape(x.shape[:-1])


def gradients(model: LanguageModel, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The gradient of the log probability of all tokens by every table, and last the number of tokens, in one vector.

    Vectors of different texts add up to that of all of them.
    """
    slopes, tokens = {name: np.zeros(table.shape) for name, table in model.tables.items()}, 0
    targets, windows, text = model.windows(ids, lengths)
    for first in range(0, len(targets), SUMMED):
        rows = []
        for at in range(first, min(first + SUMMED, len(targets)), TRAINED):
            part = slice(at, min(at + TRAINED, first + SUMMED))
            real = targets[part] >= 0
            tokens += real.sum()
            starts = np.diff(text[part], prepend=text[at]) > 0
            rows.append(add_slopes(slopes, model.tables, windows[part], model.group_of[targets[part]], real.astype(np.float32), starts))
        add_rows(windows[first : first + SUMMED, BLOCK:], rows, slopes)
    return np.concatenate([*(slope.ravel() for slope in slopes.values()), [tokens]])


def add_slopes(slopes: dict[str, np.ndarray], t: dict[str, np.ndarray], windows: np.ndarray, targets: np.ndarray, real: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Add the gradient of the ``real`` targets of consecutive windows, but return what is due to the class of each place in their second blocks.

    ``starts`` marks where a new text begins after the first.
    """
    _, odds, total, query, key, value, weight, heed, gathered = forward(t, windows, targets)
    weight /= heed
    odds *= (-real / total)[..., None]
    by_odds = odds.reshape(-1, odds.shape[-1])
    by_odds[np.arange(len(by_odds)), targets.ravel()] += real.ravel()
    by_gathered = (by_odds @ t["out"].T).reshape(gathered.shape)
    by_score = by_gathered @ value.transpose(0, 2, 1)
    by_score -= row_sums(by_gathered * gathered)[..., None]
    by_score *= weight
    slopes["out"] += gathered.reshape(-1, gathered.shape[-1]).T @ by_odds
    slopes["distance"] += by_score.sum(axis=0)

    rows = {"next": odds, "query": by_score @ key}
    for name, by in (("key", by_score.transpose(0, 2, 1) @ query), ("value", weight.transpose(0, 2, 1) @ by_gathered)):
        # A window's first block is the second one of the window before it, or ends alone, so each block is added up once.
        before, rows[name] = by[:, :BLOCK], by[:, BLOCK:]
        np.add.at(slopes[name], windows[0, :BLOCK], before[0])
        slopes[name][END] += before[starts].sum(axis=(0, 1))
        before[starts] = 0
        rows[name][:-1] += before[1:]
    return rows


def add_rows(classes: np.ndarray, parts: list[dict[str, np.ndarray]], tables: dict[str, np.ndarray]) -> None:
    """Add each row of the ``parts`` to its class's row of the table of the same name.

    Sorted by class, the rows of every ``NEAR`` neighbouring classes are added
    up by one matrix product, which is faster than one by one.
    """
    order = np.argsort(classes, axis=None, kind="stable")
    classes = classes.ravel()[order]
    ends = np.searchsorted(classes, np.arange(0, CLASSES + 1, NEAR, dtype=classes.dtype)).tolist()
    member = np.eye(NEAR, dtype=np.float32).take(classes % NEAR, 0)
    for name in parts[0]:
        rows = np.concatenate([part[name] for part in parts]).reshape(len(order), -1).take(order, 0)
        tables[name] += np.concatenate([member[a:b].T @ rows[a:b] for a, b in pairwise(ends)])


def grouped(profiles: np.ndarray, splits: int) -> np.ndarray:
    """Group numbers from halving the rows ``splits`` times along their main direction."""
    if not splits:
        return np.zeros(len(profiles), np.intp)
    centred = profiles - profiles.mean(axis=0)
    _, directions = np.linalg.eigh(centred @ centred.T)
    upper = np.argsort(np.argsort(directions[:, -1], kind="stable")) >= len(profiles) // 2
    out = np.empty(len(profiles), np.intp)
    for half in (False, True):
        out[upper == half] = grouped(profiles[upper == half], splits - 1) + half * (1 << splits - 1)
    return out


def with_classes(counts: np.ndarray) -> LanguageModel:
    """A model that knows only the classes, from how often each id occurs. Without any texts, all ids are equally likely."""
    vocabulary = len(counts)
    order = np.argsort(-counts, kind="stable")
    single = min(CLASSES - SHARED - 1, vocabulary)
    class_of = np.empty(vocabulary, np.int16)
    class_of[order[:single]] = np.arange(1, single + 1)
    class_of[order[single:]] = single + 1 + np.arange(vocabulary - single) % SHARED
    smooth = counts + 0.01
    within = np.log(smooth / np.bincount(class_of, smooth, CLASSES)[class_of]).astype(np.float32)
    return LanguageModel(class_of, within, np.zeros(0), np.zeros(0), {})


def class_pairs(model: LanguageModel, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often each class follows each: counts at ``CLASSES`` times the first plus the second."""
    targets, windows, _ = model.windows(ids, lengths)
    real = targets >= 0
    return np.bincount(windows[:, BLOCK:][real].astype(int) * CLASSES + targets[real], minlength=CLASSES**2)


def with_tables(model: LanguageModel, pairs: np.ndarray, seed: int = 0) -> LanguageModel:
    """``model`` with groups and tables from the class pairs; its attention is still to be fitted."""
    pairs = pairs.reshape(CLASSES, -1).astype(float)
    places = np.sqrt(np.hstack([pairs.T, pairs]) / (np.hstack([pairs.T, pairs]).sum(axis=1, keepdims=True) + 1))
    group_of = grouped(places, SPLITS)
    belongs = np.eye(1 << SPLITS)[group_of]
    share = (pairs.sum(axis=0) + 0.1) / (pairs.sum() + 0.1 * CLASSES)
    by_group = pairs @ belongs
    prior = share / (share @ belongs)[group_of]
    member = np.log((pairs + 4 * prior) / (by_group[:, group_of] + 4)).astype(np.float32)

    rng = np.random.default_rng(seed)
    small = [rng.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32) for _ in range(3)]
    ahead = np.arange(2 * BLOCK) > BLOCK + np.arange(BLOCK)[:, None]
    tables = {
        "query": small[0],
        "key": small[1],
        "value": small[2],
        "out": rng.normal(0, 0.1, (WIDTH, 1 << SPLITS)).astype(np.float32),
        "distance": np.where(ahead, -1e4, 0).astype(np.float32),
        "next": np.log((by_group + 5 * (share @ belongs)) / (by_group.sum(axis=1, keepdims=True) + 5)).astype(np.float32),
    }
    return LanguageModel(model.class_of, model.within, group_of, member, tables)


def fit(model: LanguageModel, summed: Callable[[LanguageModel, int], np.ndarray], steps: int = STEPS, rate: float = RATE) -> LanguageModel:
    """Fit the tables; ``summed`` gives the sum of ``gradients`` over the texts of a step, counted from 0."""
    tables = {name: table.copy() for name, table in model.tables.items()}
    ends = np.cumsum([table.size for table in tables.values()])
    mean = square = np.zeros(ends[-1])
    for step in range(1, steps + 1):
        vector = summed(replace(model, tables=tables), step - 1)
        slope = vector[:-1] / max(vector[-1], 1)
        mean, square = 0.9 * mean + 0.1 * slope, KEEP * square + (1 - KEEP) * slope**2  # Adam, with a falling rate
        move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - KEEP**step)) + 1e-8)
        move *= rate * (1 - step / (steps + 1))
        tables = {name: table + part.reshape(table.shape).astype(np.float32) for (name, table), part in zip(tables.items(), np.split(move, ends[:-1]), strict=True)}
    return replace(model, tables=tables)


def train(ids: np.ndarray, lengths: np.ndarray, vocabulary: int, steps: int = STEPS) -> LanguageModel:
    """Fit to texts in memory, given one after another; every step takes all of them."""
    model = with_classes(np.bincount(ids, minlength=vocabulary))
    model = with_tables(model, class_pairs(model, ids, lengths))
    return fit(model, lambda model, step: gradients(model, ids, lengths), steps)
