"""Quality classifier from positive and unlabelled documents.

Only documents marked good are trusted. All others, marked or not, are unlabelled web
text, a mixture of good and bad. A small network is fitted by the non-negative
estimate of the risk: the loss of calling unlabelled text bad, less the part that good
text must have in it, where that difference may not fall below zero.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.samples import FIT_ROWS, labelled_sample, text_sample

FEATURES = (
    "log words", "mean word length", "upper-case share", "digit share", "sign share", "full-stop share", "distinct word share",
    "most frequent word's share", "repeated neighbour share", "repeated line share", "words ending in signs", "words without letters",
)


def text_features(text: str | None) -> list[float]:
    """What :data:`FEATURES` names, over the whole text; all 0 for a null or blank text."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), sum(map(len, words))
    counts = Counter(words)
    ends = Counter(word[-1] for word in words)
    letters = sum(map(str.isalpha, text))
    digits = sum(map(str.isdigit, text))
    stops = text.count(".") + text.count(",")
    lines = [line for line in text.split("\n") if line]
    bare = sum(c for word, c in counts.items() if not any(map(str.isalpha, word)))
    return [
        float(np.log1p(n)), size / n, sum(map(str.isupper, text)) / max(1, letters), digits / size, (size - letters - digits - stops) / size,
        stops / n, len(counts) / n**0.8, max(counts.values()) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(set(lines)) / len(lines), sum(c for sign, c in ends.items() if not sign.isalnum() and sign not in ".,;:") / n, bare / n,
    ]


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_offset: np.ndarray
    out: np.ndarray
    out_offset: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row."""
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        z = np.tanh(x @ self.hidden + self.hidden_offset) @ self.out + self.out_offset
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text in unlabelled text, from the scores of both, kept off 0 and 1.

    Above any score, the unlabelled rows hold at least that share of what the good ones hold. The
    score where the two come closest, with an allowance for chance, has next to no bad text above it.
    """
    levels = np.unique(good)
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), levels) / len(scores)
    chance = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((above(unlabelled) + chance) / above(good))
    return float(np.clip(above(unlabelled)[best] / above(good)[best], 0.05, 0.95))


def fit_network(good: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 16, steps: int = 3000, seed: int = 5) -> QualityModel:
    """Minimise the non-negative risk by Adam over seeded batches of feature rows."""
    mean, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    rescale = lambda x: np.clip((x - mean) / spread, -8, 8)
    good, unlabelled = rescale(good), rescale(unlabelled)
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.3, (good.shape[1], units)), np.zeros(units), rng.normal(0, 0.3, units), np.zeros(1)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    half = 512
    for step in range(1, steps + 1):
        x = np.concatenate([good[rng.integers(0, len(good), half)], unlabelled[rng.integers(0, len(unlabelled), half)]])
        inner = np.tanh(x @ weights[0] + weights[1])
        p = 1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3][0], -30, 30)))
        # sigmoid loss: 1 - p for a good row, p for a bad one
        bad_risk = p[half:].mean() - prior * p[:half].mean()
        slope = p * (1 - p) / half
        if bad_risk >= 0:
            back = np.concatenate([-2 * prior * slope[:half], slope[half:]])
        else:  # the estimate has gone below what a risk can be: step back from it
            back = np.concatenate([prior * slope[:half], -slope[half:]])
        through = np.outer(back, weights[2]) * (1 - inner**2)
        for k, g in enumerate((x.T @ through, through.sum(0), inner.T @ back, np.array([back.sum()]))):
            g = g + 1e-4 * weights[k]
            means[k] = 0.9 * means[k] + 0.1 * g
            squares[k] = 0.999 * squares[k] + 0.001 * g * g
            weights[k] -= 0.01 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]))


def features_of(text: Column) -> Column:
    """:func:`text_features` of a text column as ``array<double>``."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(text.as_py()) for text in texts], pa.list_(pa.float64()))

    return features(text)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel | None:
    """Learn from at most about ``rows`` documents with ``labels.quality`` 1, and as many of all ``documents``.

    The former are the trusted ones, the latter the unlabelled text, whether they have a mark or not. A first network,
    fitted to one half of both, ranks the other half to estimate the class prior. None without a good document.
    """
    # in a fixed order, so that the model doesn't depend on which task ends first
    features = lambda sample: sorted(tuple(x) for x in sample.select(features_of(F.col("text")).alias("x")).toPandas()["x"])
    good = features(labelled_sample(documents, labels.where("quality = 1"), "quality", rows))
    if not good:
        return None
    good, unlabelled = np.array(good), np.array(features(text_sample(documents, rows)))
    ranking = fit_network(good[::2], unlabelled[::2], 0.5)
    apart = slice(1, None, 2) if min(len(good), len(unlabelled)) > 1 else slice(None)
    return fit_network(good, unlabelled, estimate_prior(ranking.score(good[apart]), ranking.score(unlabelled[apart])))


def score_quality(text: Column, model: QualityModel | None) -> Column:
    """Probability of good quality of a text column; 0.5 throughout without a model.

    A null text scores as an empty one.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([text_features(text.as_py()) for text in texts], float).reshape(-1, len(FEATURES))
        return pa.array(model.score(rows), pa.float64())

    return score(text)
