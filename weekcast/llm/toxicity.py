"""Toxicity: maximum-scoring segments of word log-odds.

Each word's score is its log-odds of standing in toxic rather than in clean
documents, with a Dirichlet prior that follows the overall word frequencies. A
linear scan finds all maximal segments, the passages whose words add up to more than any
longer or overlapping choice. How high a segment may score in a clean text
of the same length follows an extreme-value distribution; what lies above counts
as evidence, and a logistic curve turns the evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.samples import FIT_ROWS, labelled_sample

WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Segment:
    """A passage: its first word, the word after its last, and its score."""

    start: int
    end: int
    score: float


def maximal_segments(scored: list[tuple[int, float]], gap: float) -> list[Segment]:
    """All maximal scoring segments of a text, in linear time.

    ``scored`` has place and score of each word with a positive score; every other
    word costs ``gap``. Candidates lie on a stack, each with a link to the nearest
    earlier one that begins at a lower running total. A new candidate merges with
    that one if the joint passage beats both.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, running total before and after, link
    total, previous = 0.0, -1
    for place, score in scored:
        before = total - gap * (place - previous - 1)
        start, previous, total = place, place, before + score
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= total:
                break
            start, _, before, _, earlier = found[link]
            del found[link:]
            link = earlier
        found.append((start, place + 1, before, total, link))
    return [Segment(start, end, after - before) for start, end, before, after, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the cost of other words, and both calibrations.

    A clean text of ``n`` words has a best segment above ``s`` with probability
    ``1 - exp(-scale * n * exp(-decay * s))``.
    """

    scores: dict[str, float]
    gap: float
    decay: float
    scale: float
    slope: float
    offset: float

    def segments(self, text: str | None) -> tuple[list[Segment], float]:
        """Significant segments of a text and the evidence of all of them.

        A segment is significant if a clean text of this length would hold less than one that scores as high.
        """
        words = WORD.findall((text or "").lower())
        scored = [(place, self.scores[word]) for place, word in enumerate(words) if word in self.scores]
        if not scored:
            return [], 0.0
        least = math.log(max(math.e, self.scale * len(words)))
        found = [s for s in maximal_segments(scored, self.gap) if self.decay * s.score > least]
        return found, sum(self.decay * s.score - least for s in found)

    def probability(self, evidence: float) -> float:
        """Probability that a document with this evidence is toxic."""
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * math.log1p(evidence) + self.offset))))


def _word_counts(sample: DataFrame) -> DataFrame:
    """In how many documents of each class every word stands."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                own = list(set(WORD.findall(text.as_py().lower())))
                yield pa.RecordBatch.from_pydict({"word": pa.array(own, pa.string()), "toxic": pa.array([toxic.as_py()] * len(own), pa.int32())})

    return (
        sample.withColumn("toxic", F.col("toxic").cast("int")).mapInArrow(words, "word string, toxic int")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, prior: float = 100.0,
    errors: float = 2.0, least: float = 4.0, gap: float = 0.1,
) -> ToxicityModel:
    """Learn from ``labels.toxic`` (1 or 0) of at most about ``rows`` documents.

    ``prior`` is the weight of the Dirichlet prior in words, besides half a word for each. A word's
    score is its log-odds less ``errors`` standard errors. Words whose log-odds are below ``least``,
    or that score nothing, count as other words, so that many weak words don't add up. Without toxic examples the
    model finds nothing. A quarter of the documents only calibrates the
    probability, since words fit the documents that they were learned from too well.
    """
    labelled = labelled_sample(documents, labels, "toxic", rows)
    apart = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    sample = labelled.where(~apart)
    classes = {int(r["toxic"]): (r["n"], r["weight"]) for r in sample.groupBy("toxic").agg(F.count("*").alias("n"), F.max("weight").alias("weight")).collect()}
    (n_toxic, toxic_weight), (n_clean, clean_weight) = classes.get(1, (0, 1.0)), classes.get(0, (0, 1.0))
    counts = _word_counts(sample)
    sums = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    all_toxic, all_clean = float(sums["toxic"] or 0), float(sums["clean"] or 0)
    if not n_toxic or not all_clean:
        return ToxicityModel({}, gap, 1.0, 1.0, 0.0, -5.0 if n_clean or not n_toxic else 5.0)
    overall = F.lit(toxic_weight) * F.col("toxic") + F.lit(clean_weight) * F.col("clean")
    share = F.lit(0.5) + F.lit(prior / (toxic_weight * all_toxic + clean_weight * all_clean)) * overall
    toxic, clean = F.col("toxic") + share, F.col("clean") + share
    odds = F.log(toxic / (F.lit(all_toxic + prior) - toxic)) - F.log(clean / (F.lit(all_clean + prior) - clean))
    bound = odds - F.lit(errors) * F.sqrt(1 / toxic + 1 / clean)
    chosen = counts.where(odds >= least).withColumn("odds", bound).where("odds > 0.5").select("word", "odds", "clean").collect()
    scores = {r["word"]: float(r["odds"]) for r in chosen}
    # The best segment of n clean words follows an extreme-value law; its decay solves E[exp(decay * score)] = 1 over clean words.
    rates = np.array([(r["clean"] + 0.5) / all_clean for r in chosen])
    odds_of = np.array([r["odds"] for r in chosen])
    low, high = 1e-6, 50.0
    for _ in range(80):
        middle = (low + high) / 2
        mean = float(np.sum(rates * np.exp(np.minimum(700, middle * odds_of)))) + (1 - rates.sum()) * math.exp(-middle * gap)
        low, high = (low, middle) if mean > 1 else (middle, high)
    model = ToxicityModel(scores, gap, max(low, 1e-3), float(max(rates.sum(), 1e-6)), 1.0, 0.0)
    slope, offset = _logistic(*_evidence(labelled.where(apart), model))
    # the sample may hold a larger part of the toxic documents than of the clean ones, which only moves the offset
    return ToxicityModel(scores, gap, model.decay, model.scale, slope, offset + math.log(toxic_weight / clean_weight))


def _evidence(sample: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Evidence and label of the sample's documents; as many as the sample's bound."""
    found = sample.select(score_text(F.col("text"), model)["evidence"].alias("evidence"), F.col("toxic").cast("double")).toPandas()
    return np.log1p(found["evidence"].to_numpy()), found["toxic"].to_numpy()


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak pull to 0."""
    scale = max(float(np.std(x)), 1e-9)
    design = np.stack([x / scale, np.ones_like(x)], 1)
    weights = np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + np.diag([1e-2, 1e-2])
        weights += np.clip(np.linalg.solve(curve, design.T @ (y - p) - 1e-2 * weights), -2, 2)
    return float(weights[0] / scale), float(weights[1])


def score_text(text: Column, model: ToxicityModel) -> Column:
    """Score, evidence and significant passages of a text column.

    Gives ``struct<score double, evidence double, passages array<struct<start int, end int,
    score double>>>``; places count words. A null or empty text has no passage.
    """

    @F.arrow_udf("struct<score: double, evidence: double, passages: array<struct<start: int, end: int, score: double>>>")
    def score(texts: pa.Array) -> pa.Array:
        passages, evidence = [], []
        for value in texts:
            segments, own = model.segments(value.as_py())
            passages.append([{"start": s.start, "end": s.end, "score": s.score} for s in segments])
            evidence.append(own)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        columns = [pa.array([model.probability(e) for e in evidence], pa.float64()), pa.array(evidence, pa.float64()), pa.array(passages, kind)]
        return pa.StructArray.from_arrays(columns, ["score", "evidence", "passages"])

    return score(text)
