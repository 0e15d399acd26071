"""Bounded samples of documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.session import checkpointed

#: Labelled documents that a classifier is fitted on at most, about.
FIT_ROWS = 20_000


def _most_of_each(sizes: list[int], rows: int) -> float:
    """How many rows each label value may have at most, so that all together have ``rows``."""
    left = float(rows)
    for place, size in enumerate(sorted(sizes)):
        level = left / (len(sizes) - place)
        if size > level:
            return level
        left -= size
    return float("inf")


def text_sample(documents: DataFrame, rows: int = FIT_ROWS, seed: int = 7) -> DataFrame:
    """``text`` of about ``rows`` of all documents, labelled or not, drawn by a seeded hash; equal texts count once."""
    share = rows / max(1, documents.count())
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if share < 1:
        texts = texts.where(F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) < F.lit(share * (1 << 40)))
    return texts.select("text").dropDuplicates()


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int = FIT_ROWS, seed: int = 7) -> DataFrame:
    """``text``, ``label`` and ``weight`` of about ``rows`` documents, drawn by a seeded hash of ``doc_id``.

    ``labels`` has ``doc_id`` and the column ``label``; rows with a null in either
    don't count. All labelled documents are taken while there are fewer than ``rows``; beyond that, every
    label value gets up to an equal number, so that rare ones are learned too. ``weight`` is how many labelled documents a
    row stands for. Equal texts count once, with the label that most of them have (the greater one if there are as many of
    another). What is broadcast is bounded by ``rows``. The sample is written once, so all steps of a fit see the same rows.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label)
    sizes = known.groupBy(label).agg(F.count("*").alias("_size"))
    most = _most_of_each([r["_size"] for r in sizes.select("_size").collect()], rows)
    weight = F.lit(1.0)
    if most < float("inf"):
        weight = F.greatest(weight, F.col("_size") / F.lit(most))
        place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
        known = known.join(F.broadcast(sizes), label).where(place * weight < 1)
    drawn = F.broadcast(known.select("doc_id", F.col(label).alias("_label"), weight.alias("_weight")))
    each = (
        documents.select("doc_id", "text").join(drawn, "doc_id")
        .groupBy(F.coalesce("text", F.lit("")).alias("text"), F.col("_label").alias(label)).agg(F.sum("_weight").alias("all"), F.max("_weight").alias("weight"))
    )
    most_common = each.groupBy("text").agg(F.max(F.struct("all", label, "weight")).alias("_most"))
    return checkpointed(most_common.select("text", f"_most.{label}", "_most.weight"), "labelled-sample")
