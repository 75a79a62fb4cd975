"""Text quality by a generalised additive model with pairwise interactions.

Every document gets some measures of its form. The model is a sum of lookup
tables, one for each measure and one for each of the strongest pairs, learnt by
boosting: shallow trees on one measure at a time, in turn, then on the pairs.
A score is the sum of a document's table entries, turned into a probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
FEATURES = (
    "log_words",  # number of words, logarithm
    "word_chars",  # mean characters of a word
    "distinct_words",  # share of distinct words, as a power of the length
    "commonest_word",  # share of the most frequent word
    "repeated_next",  # share of words equal to the word before
    "symbols",  # share of SYMBOLS among the characters
    "exclamations",
    "capitals",
    "digits",
    "sentence_marks",  # share of . , ; : ?
    "repeated_lines",  # share of lines equal to an earlier one
    "line_words",  # words for each line, logarithm
)
MAX_TRAINING_ROWS = 50_000


def _class_table() -> np.ndarray:
    """Row of counts each byte belongs to: symbols, exclamation marks, capitals, digits, sentence marks, others."""
    table = np.full(256, 5)
    for k, chars in enumerate((SYMBOLS, "!", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?")):
        table[list(chars.encode())] = k
    return table


_CLASSES = _class_table()


def measure(text: str) -> list[float]:
    """The FEATURES of a text, all 0 if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, counts, lines = len(words), Counter(words), [x for x in text.split("\n") if x.strip()]
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    symbols, exclamations, capitals, digits, marks, _ = np.bincount(_CLASSES[raw], minlength=6) / len(raw)
    same = sum(map(str.__eq__, words, words[1:]))
    return [
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        float(np.log1p(len(counts)) / np.log1p(n)),
        max(counts.values()) / n,
        same / n,
        symbols,
        exclamations,
        capitals,
        digits,
        marks,
        1 - len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))),
    ]


def features(text: Column) -> Column:
    """The measures of each whole text as an array of doubles; null counts as empty."""

    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t) for t in texts], dtype=object)

    return measures(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class AdditiveModel:
    """Lookup tables over binned measures; scores are in log odds."""

    edges: list[np.ndarray]  # of the bins of each measure
    intercept: float
    tables: np.ndarray  # measure, bin
    pairs: list[tuple[int, int, np.ndarray]]  # two measures, and a table over their coarse bins

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)])

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 of rows of measures."""
        bins = self.bins(x)
        odds = self.intercept + sum(t[b] for t, b in zip(self.tables, bins))
        for i, j, table in self.pairs:
            odds = odds + table[bins[i] // COARSE, bins[j] // COARSE]
        return 1 / (1 + np.exp(-odds))


BINS, COARSE = 32, 4  # bins of a measure, and how many of them are one in a pair's table


def _tree(gradient: np.ndarray, weight: np.ndarray, splits: int, ridge: float = 1.0) -> np.ndarray:
    """Step for each bin of a tree that cuts the ordered bins up to ``splits`` times, each time where it gains most."""
    cuts, n = [0, len(gradient)], len(gradient)
    g, w = np.concatenate(([0], np.cumsum(gradient))), np.concatenate(([0], np.cumsum(weight)))
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + ridge)
    for _ in range(splits):
        at = np.setdiff1d(np.arange(1, n), cuts)
        low, high = (np.array(cuts)[np.searchsorted(cuts, at) + k] for k in (-1, 0))
        gains = worth(low, at) + worth(at, high) - worth(low, high)
        if not len(at) or gains.max() <= 1e-9:
            break
        cuts = sorted([*cuts, int(at[gains.argmax()])])
    steps = [(g[b] - g[a]) / (w[b] - w[a] + ridge) for a, b in zip(cuts, cuts[1:])]
    return np.repeat(steps, np.diff(cuts))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 6) -> AdditiveModel:
    """Learn a model from rows of measures and 0/1 labels. Without both labels, it scores the share of 1, smoothed."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    intercept = float(np.log(share / (1 - share)))
    n = x.shape[1]
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, k], quantiles)) if len(x) else np.zeros(0) for k in range(n)]
    model = AdditiveModel(edges, intercept, np.zeros((n, BINS)), [])
    if not 0 < y.sum() < len(y):
        return model
    bins, odds = model.bins(x), np.full(len(y), intercept)

    def push(cell: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        size = int(np.prod(shape))
        sums = (np.bincount(cell, v, size).reshape(shape) for v in (y - p, p * (1 - p)))
        return tuple(sums)

    for _ in range(rounds):
        for k in range(n):
            step = rate * _tree(*push(bins[k], (BINS,)), splits=2)
            model.tables[k] += step
            odds += step[bins[k]]
    # the pairs whose cells leave most of the gradient unexplained
    side = BINS // COARSE
    cells = {(i, j): bins[i] // COARSE * side + bins[j] // COARSE for i in range(n) for j in range(i)}
    left = {pair: push(cell, (side * side,)) for pair, cell in cells.items()}
    chosen = sorted(left, key=lambda pair: -(left[pair][0] ** 2 / (left[pair][1] + 1)).sum())[:n_pairs]
    tables = {pair: np.zeros((side, side)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            gradient, weight = push(cells[pair], (side, side))
            # a tree that cuts the first measure once, then the second on either side
            rows = _tree(gradient.sum(1), weight.sum(1), splits=1)
            step = np.zeros((side, side))
            for value in np.unique(rows):
                part = rows == value
                step[part] = rate * _tree(gradient[part].sum(0), weight[part].sum(0), splits=1)
            tables[pair] += step
            odds += step.reshape(-1)[cells[pair]]
    model.pairs.extend((i, j, tables[i, j]) for i, j in chosen)
    return model


def fit_on(labelled: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Learn from a table of ``features`` and 0/1 labels.

    At most ``max_rows`` rows train the model: those whose measures have the
    lowest hash, so that a rerun takes the same ones. Rows without a label are left out.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select("features", F.col(label).alias("y"))
    sample = rows.orderBy(F.xxhash64("features", "y")).limit(max_rows).collect()
    x = np.array([r["features"] for r in sample], float).reshape(len(sample), len(FEATURES))
    return fit(x, np.array([r["y"] for r in sample], float))


def score(features: Column, model: AdditiveModel) -> Column:
    """Probability of label 1 of each array of measures."""

    @F.pandas_udf("double")
    def probability(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(rows.to_list())) if len(rows) else [], dtype=float)

    return probability(features)
