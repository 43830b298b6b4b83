"""A text-quality classifier: a generalised additive model with pairwise interactions.

Every feature is cut into bins, and the model is one table of values per
feature and one per chosen pair of features.  Training visits the tables in
turn, again and again, and adds a small step to each: a tree of two or three
cuts fitted to what the model still gets wrong.  A score is the sum of the
values in a text's bins, so each table can be read as that feature's effect.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.texts import map_batches

TABLE_MARKS, SHOUT_MARKS, OTHER_MARKS = b"|\t", b"!?", b"#$%&*@^~<>{}[]=_\\/+"
BINS, PAIR_BINS, PAIRS = 32, 8, 6
MOST_ROWS = 20_000


def text_features(text: str) -> list[float]:
    """Length, shares of kinds of characters, and how much of the text repeats; zeros for an empty text."""
    raw = text.encode("utf-8", "surrogatepass")
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    upper, lower = count[65:91].sum(), count[97:123].sum()
    size, n = max(1, len(raw)), max(1, len(words))
    return [
        np.log1p(len(words)), (size - count[[32, 10]].sum()) / n, upper / max(1, upper + lower), count[48:58].sum() / size,
        *(count[list(marks)].sum() / size for marks in (TABLE_MARKS, SHOUT_MARKS, OTHER_MARKS, b".,;:")),
        count[128:].sum() / size, count[10] / size, 1 - len(set(words)) / n if words else 0.0,
        sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines) if lines else 0.0]


def _cut(gain: np.ndarray, weight: np.ndarray, cuts: int) -> np.ndarray:
    """The step for each bin of a tree with so many cuts between neighbouring bins, each where it helps most."""
    bounds = [0, len(gain)]
    for _ in range(cuts):
        best = (1e-9, None)
        for a, b in zip(bounds, bounds[1:]):
            g, h = np.cumsum(gain[a:b]), np.cumsum(weight[a:b])
            left = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
            if len(left) and left.max() > best[0]:
                best = (left.max(), a + int(left.argmax()) + 1)
        if best[1] is None:
            break
        bounds = sorted([*bounds, best[1]])
    step = np.zeros(len(gain))
    for a, b in zip(bounds, bounds[1:]):
        step[a:b] = gain[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def _cut_pair(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts the first feature once and then each half by the second; its worth and steps."""
    best = (0.0, np.zeros_like(gain))
    for at in range(1, len(gain)):
        step = np.vstack([np.tile(_cut(g.sum(0), h.sum(0), 1), (len(g), 1))
                          for g, h in ((gain[:at], weight[:at]), (gain[at:], weight[at:]))])
        worth = float((gain * step).sum() - (weight * step ** 2).sum() / 2)
        if worth > best[0]:
            best = (worth, step)
    return best


@dataclass
class AdditiveModel:
    """Tables of log-odds by bin."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        odds = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            odds += table[np.searchsorted(edges, column, side="right")]
        for (i, j), table in self.pairs.items():
            odds += table[np.searchsorted(self.pair_edges[i], x[:, i], side="right"),
                          np.searchsorted(self.pair_edges[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-odds))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Inner bounds of bins that hold about as many distinct values each, so that rare values get bins too."""
    values = np.unique(column)
    both = np.concatenate([np.quantile(values, np.linspace(0, 1, bins // 2 + 1)[1:]),
                           np.quantile(column, np.linspace(0, 1, bins // 2 + 1)[1:-1])])
    return np.unique(both)


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15) -> AdditiveModel:
    """Fit the tables.  Without rows, or with one label only, the model is the smoothed share of label 1."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return model
    model.edges = [_edges(c, BINS) for c in x.T]
    model.pair_edges = [_edges(c, PAIR_BINS) for c in x.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, x.T)]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(model.pair_edges, x.T)]
    odds = np.full(len(y), model.base)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    def on_pair(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = (len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1)
        cell = coarse[i] * shape[1] + coarse[j]
        return _cut_pair(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in left()))

    for _ in range(rounds):
        for table, at in zip(model.tables, bins):
            step = rate * _cut(*(np.bincount(at, v, len(table)) for v in left()), cuts=2)
            table += step
            odds += step[at]
    worth = {pair: on_pair(*pair)[0] for pair in combinations(range(x.shape[1]), 2)}
    for i, j in sorted(worth, key=worth.get, reverse=True)[:PAIRS]:
        model.pairs[i, j] = np.zeros((len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1))
    for _ in range(rounds // 5):
        for (i, j), table in model.pairs.items():
            step = rate * on_pair(i, j)[1]
            table += step
            odds += step[coarse[i], coarse[j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                most_rows: int = MOST_ROWS) -> AdditiveModel:
    """Fit to at most ``most_rows`` labelled texts, chosen by the hash of their id.

    ``labels`` has ``id_col`` and ``label`` (0 or 1; rows with null are left out).
    """
    chosen = labels.where(F.col("label").isNotNull()).select(id_col, "label").orderBy(F.xxhash64(id_col), id_col).limit(most_rows)
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    found = map_batches(
        texts.select(F.struct(id_col, "label").alias("row"), text_col), "row", text_col,
        lambda: lambda batch: (list(map(text_features, batch)),), "features array<double>",
    ).select("row.label", "features").toPandas()
    return fit(np.array(found["features"].tolist()), found["label"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score``, the probability of label 1, of every row's whole text."""
    return map_batches(docs, id_col, text_col,
                       lambda: lambda batch: (model.score(np.array(list(map(text_features, batch)))),), "score double")
