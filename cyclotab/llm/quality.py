"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table over its bins, and so have a few
pairs of features. Cyclic boosting learns the tables: turn by turn, one shallow
tree per feature moves its table a small step along the gradient. A text's
score is the sum of its table entries, so it can be read off and explained.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.llm.common import give_back_memory, is_held_out, read_table

FEATURES = ("words", "word_length", "repeated_next", "distinct_words", "top_word", "short_words", "symbol_words",
            "upper_case", "digits", "sentence_marks", "exclamations", "symbols", "repeated_lines")

#: Largest number of labelled texts that the model is fitted on, on the driver.
FIT_ROWS = 20_000
KEEP_SCORE = 0.7

_BYTES = np.arange(256)
_UPPER, _DIGIT = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57)
_MARKS, _SHOUTS = np.isin(_BYTES, list(b".,;:?")), _BYTES == ord("!")
_SYMBOLS = np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~"))


def features(text: str | None) -> np.ndarray:
    """The values of FEATURES for one whole text; a null text counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    if not n:
        return np.zeros(len(FEATURES))
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    by_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = lengths.sum()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return np.array([
        np.log1p(n), letters / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        np.log1p(len(counts)) / np.log1p(n), max(counts.values()) / n, (lengths <= 3).mean(),
        sum(c for w, c in counts.items() if not w[-1:].isalnum() and w[-1] < 128 and w[-1] not in b".,;:?!\"')") / n,
        by_byte[_UPPER].sum() / letters, by_byte[_DIGIT].sum() / letters, by_byte[_MARKS].sum() / n,
        by_byte[_SHOUTS].sum() / n, by_byte[_SYMBOLS].sum() / n, 1 - len(set(lines)) / len(lines)])


@dataclass
class AdditiveModel:
    """Bin edges and tables per feature, and tables for pairs of features."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        at = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[at[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The cut of a row of bins into two that explains most of the gradient."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    k = int(gains.argmax())
    return float(gains[k]), k + 1


def _tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """A shallow tree over one feature's bins, as the step for every bin."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        gain, cut, part = max((*_best_cut(g[a:b], h[a:b]), (a, b)) for a, b in parts)
        if gain <= 1e-9:
            break
        parts.remove(part)
        parts += [(part[0], part[0] + cut), (part[0] + cut, part[1])]
    step = np.zeros(len(g))
    for a, b in parts:
        step[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return step


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of the first feature with a cut of the second on either side,
    so that two features are found that tell something only together."""
    top = np.cumsum(g, 0)[:-1], np.cumsum(h, 0)[:-1]
    sides = []
    for side_g, side_h in (top, (g.sum(0) - top[0], h.sum(0) - top[1])):
        left_g, left_h = np.cumsum(side_g, 1)[:, :-1], np.cumsum(side_h, 1)[:, :-1]
        sides.append(_gain(left_g, left_h) + _gain(side_g.sum(1)[:, None] - left_g, side_h.sum(1)[:, None] - left_h))
    gains = sides[0].max(1) + sides[1].max(1)
    cut = int(gains.argmax())
    step = np.zeros_like(g)
    for rows, side in zip((slice(0, cut + 1), slice(cut + 1, None)), sides, strict=True):
        at = int(side[cut].argmax()) + 1
        for part in (slice(0, at), slice(at, None)):
            step[rows, part] = g[rows, part].sum() / (h[rows, part].sum() + 1.0)
    return float(gains[cut]), step


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 40, pairs: int = 8,
        bins: int = 32, leaves: int = 4, rate: float = 0.15) -> AdditiveModel:
    """Learn the tables from feature values ``x`` and labels ``y`` (0 or 1).
    With no rows, every text scores one half."""
    if not len(y):
        return AdditiveModel([np.empty(0)] * len(FEATURES), 0.0, [np.zeros(1)] * len(FEATURES))
    model = AdditiveModel([np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1]))
                           for j in range(x.shape[1])])
    at = model.bins(x)
    sizes = [len(e) + 1 for e in model.edges]
    share = (y.sum() + 1) / (len(y) + 2)
    model.base = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(k) for k in sizes]
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, k in enumerate(sizes):
            g, h = slopes()
            step = rate * _tree(np.bincount(at[:, j], g, k), np.bincount(at[:, j], h, k), leaves)
            model.tables[j] += step
            total += step[at[:, j]]

    def pair_step(i: int, j: int) -> tuple[float, np.ndarray]:
        g, h = slopes()
        cell, shape = at[:, i] * sizes[j] + at[:, j], (sizes[i], sizes[j])
        return _pair_tree(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))

    ranked = sorted(combinations([j for j, k in enumerate(sizes) if k > 1], 2), key=lambda ij: -pair_step(*ij)[0])[:pairs]
    model.pairs = {(i, j): np.zeros((sizes[i], sizes[j])) for i, j in ranked}
    for _ in range(pair_rounds):
        for i, j in ranked:
            step = rate * pair_step(i, j)[1]
            model.pairs[i, j] += step
            total += step[at[:, i], at[:, j]]
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` labelled texts outside the held-out quarter,
    chosen by a hash of their id. Rows without text id or label are left out;
    the texts and labels are the only inputs."""

    @F.pandas_udf("array<double>")
    def values(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    chosen = (labels.select(F.col("doc_id").alias("labelled"), F.col("quality").alias("target"))
              .where(~is_held_out("labelled") & F.col("target").isin(0, 1) & F.col("labelled").isNotNull())
              .orderBy(F.xxhash64("labelled"), "labelled", "target").limit(rows))
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
             .select("doc_id", values("text").alias("x"), "target").toPandas())
    found = found.sort_values(["doc_id", "target"], kind="stable")
    x = np.array(found["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, found["target"].to_numpy(float))


def score_texts(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """``docs`` with each whole text's probability of good quality. Empty and
    null texts get the score of a text without words. A column of that name
    that ``docs`` already has is replaced."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([features(t) for t in texts]).reshape(-1, len(FEATURES))))
        give_back_memory()

    return docs.withColumn(column, score("text"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
