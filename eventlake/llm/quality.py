"""Document quality learned from preferences (Bradley-Terry ranking).

Each pair of a good and a poor document says that the good one is preferred.  The score is a
weighted sum of text features; the weights minimise the logistic loss on feature differences over
all pairs.  The cut between kept and rejected documents is a quantile of the learned scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.logistic import sigmoid

# Words of a stretch in which repeated words are counted.
STRETCH = 40
# The probability that marks the cut between kept and rejected documents.
CUT = 0.3
FEATURES = 10
# Features are added up as whole parts of this, so that sums don't depend on their order.
UNIT = 1 << 16
# Scores this close together count as equal in the loss of a pair.
STEP = 1.0 / 16.0
# Weights that a Newton step moves by less than this have settled; steps of the score let them waver a little.
SETTLED = 1e-3
ROWS_IN_PART = 100_000


def features_of(text: str | None) -> list[float]:
    """Shares that tell prose from junk, each between 0 and 1; all 0 for a text without words.

    The last one is above 0 for every text with words.
    """
    words = (text or "").split()
    if not words:
        return [0.0] * FEATURES
    n = len(words)
    letters = sum(map(str.isalpha, text))
    shouted = sum(map(str.isupper, words))
    plain = sum(map(str.isalnum, words))
    wordless = sum(not w[0].isalnum() and not any(map(str.isalnum, w)) for w in words)
    twice = sum(map(eq, words, words[1:]))
    distinct = sum(len(set(words[i : i + STRETCH])) for i in range(0, n, STRETCH))
    marked = sum(len(w) > 2 and not w[-1].isalnum() and not w[-2].isalnum() for w in words)
    lines = [line for line in text.split("\n") if line.strip()]
    characters = sum(map(len, words))
    return [
        1.0 - letters / characters,
        shouted / n,
        1.0 - plain / n,
        wordless / n,
        twice / n,
        1.0 - distinct / n,
        marked / n,
        1.0 - len(set(lines)) / max(1, len(lines)),
        min(1.0, characters / n / 30.0),
        1.0 / n,
    ]


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the features, the ``cut`` on their sum and the ``scale`` of the logistic curve."""

    weights: np.ndarray
    cut: float
    scale: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """0 to 1, rising with the score; exactly ``CUT`` at the cut, and 0 for a text without words."""
        steps = (features @ self.weights - self.cut) / self.scale + np.log(CUT / (1.0 - CUT))
        return np.where(features[:, -1] > 0, sigmoid(steps), 0.0)


def with_features(documents: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and the ``features`` of each ``text`` in parts of ``UNIT``; null for one without words."""

    @F.pandas_udf("array<long>")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([[round(x * UNIT) for x in features_of(t)] if t and t.strip() else None for t in texts])

    return documents.select(*keep, measure("text").alias("features"))


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learn from a table of ``text`` and ``label`` (1 is good); texts without words teach nothing."""
    return fit_preferences(with_features(labelled, "label"))


def fit_preferences(measured: DataFrame, penalty: float = 1e-3) -> QualityModel:
    """Learn weights from all pairs of a good and a poor document in a table of ``features`` and ``label``.

    Each Newton step reads all documents once.  Their features are added up by steps of the score, and
    the loss of a pair follows from the steps that its two documents are in.  Without documents of both
    kinds nothing can be preferred: every document scores 0.5.
    """
    kept = measured.persist()
    # Features take few bytes next to the texts they were read from: few tasks add them up faster.
    parts = 1 + kept.count() // ROWS_IN_PART
    measured = kept.where(F.col("features").isNotNull()).coalesce(parts).persist()
    try:
        sums = _add_up(measured, np.zeros(FEATURES))
        if len(sums) < 2:
            return QualityModel(np.zeros(FEATURES), np.log(CUT / (1.0 - CUT)), 1.0)
        poor, good = (int(row[2]) for row in sums)
        _, total, products = _moments(sums, np.full(FEATURES, 1.0 / UNIT))
        mean = total.sum(axis=0) / (good + poor)
        spread = np.sqrt(np.maximum(np.diag(products.sum(axis=0)) / (good + poor) - mean**2, 0.0))
        # Features are shares; one that hardly varies among these documents must not decide on other texts.
        scale = 1.0 / (UNIT * (spread + 0.02))
        weights = np.zeros(FEATURES)
        for _ in range(30):
            slope, bend = _preference_slopes(sums, weights, scale)
            change = np.linalg.solve(bend + penalty * np.eye(FEATURES), slope - penalty * weights)
            weights = weights + change
            if np.abs(change).max() < SETTLED:
                break
            sums = _add_up(measured, weights * scale)
        return _with_cut(measured, weights * scale * UNIT, good, poor)
    finally:
        measured.unpersist()
        kept.unpersist()


def _add_up(measured: DataFrame, weights: np.ndarray) -> np.ndarray:
    """A row for each label and step of the score: both, the count, and sums of features and their products."""
    first, second = np.triu_indices(FEATURES)
    names = [f"sum_{i}" for i in range(1 + FEATURES + len(first))]

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            x = np.array(rows["features"].tolist(), dtype=np.int64).reshape(-1, FEATURES)
            values = np.hstack([np.ones((len(x), 1), dtype=np.int64), x, x[:, first] * x[:, second]])
            step = np.floor((x * weights).sum(axis=1) / STEP).astype(np.int64)
            keys = [rows["label"].to_numpy(), step]
            yield pd.DataFrame(values, columns=names).groupby(keys).sum().rename_axis(["label", "step"]).reset_index()

    partial = measured.mapInPandas(add, "label int, step long, " + ", ".join(f"{name} long" for name in names))
    sums = partial.groupBy("label", "step").agg(*[F.sum(name) for name in names]).collect()
    return np.array(sorted(map(tuple, sums)), dtype=np.int64).reshape(-1, 2 + len(names))


def _moments(sums: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, sums of the scaled features and sums of their products, for each row of ``_add_up``."""
    first, second = np.triu_indices(FEATURES)
    products = np.zeros((len(sums), FEATURES, FEATURES))
    products[:, first, second] = products[:, second, first] = sums[:, 3 + FEATURES :]
    return sums[:, 2].astype(float), sums[:, 3 : 3 + FEATURES] * scale, products * np.outer(scale, scale)


def _preference_slopes(sums: np.ndarray, weights: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the mean log likelihood of all preferences; the second with its sign turned."""
    (n, x, xx), (m, y, yy) = (_moments(sums[sums[:, 0] == label], scale) for label in (1, 0))
    doubt = sigmoid((y @ weights / m)[None, :] - (x @ weights / n)[:, None])
    bend = doubt * (1.0 - doubt)
    pairs = n.sum() * m.sum()
    slope = (doubt @ m) @ x - (n @ doubt) @ y
    mixed = x.T @ bend @ y
    own = np.tensordot(bend @ m, xx, 1) + np.tensordot(n @ bend, yy, 1)
    return slope / pairs, (own - mixed - mixed.T) / pairs


def _with_cut(measured: DataFrame, weights: np.ndarray, good: int, poor: int) -> QualityModel:
    """The model whose cut has as many of the documents below it as are poor."""

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series((np.array(features.tolist()).reshape(-1, FEATURES) * (weights / UNIT)).sum(axis=1))

    scores = measured.select("label", score("features").alias("score")).persist()
    try:
        cut = (score_at(scores, poor - 1) + score_at(scores, poor)) / 2.0
        apart = score_at(scores.where("label = 1"), good // 2) - score_at(scores.where("label = 0"), poor // 2)
    finally:
        scores.unpersist()
    return QualityModel(weights, cut, max(apart / 10.0, 1e-6))


def score_at(scores: DataFrame, rank: int) -> float:
    """The ``score`` with ``rank`` rows before it in ascending order.

    Counts in a thousand ranges tell which range holds it; that one is divided again until one value is left.
    """
    score = F.col("score")
    low, high = scores.agg(F.min(score), F.max(score)).first()
    while low < high:
        place = F.least(F.floor((score - low) / ((high - low) / 1000.0)), F.lit(999))
        ranges = scores.where(score.between(low, high)).groupBy(place.alias("place"))
        for _, count, low, high in sorted(ranges.agg(F.count(score), F.min(score), F.max(score)).collect()):
            if rank < count:
                break
            rank -= count
    return low


def quality_of(model: QualityModel, text: Column) -> Column:
    """The score of each whole text, 0 to 1; documents below ``CUT`` are rejected."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            features = np.array([features_of(t) for t in texts], dtype=float).reshape(-1, FEATURES)
            yield pd.Series(model.probabilities(features))

    return score(text)
