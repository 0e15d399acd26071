"""Mixing sources to target weights by capped water-filling.

Each source may be repeated up to a number of epochs. The mix has as many words as the
corpus; they are dealt to the sources by weight, what exceeds a source's cap goes to
the others by weight, and so on until no source is above its cap. Every document is
then taken a whole number of times, and some once more, chosen by a seeded hash, so
that the source's words come to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import checkpointed

#: Hash ranges that a source is cut into to find where its extra documents end.
BLOCKS = 65_536


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the six ASCII white-space characters; null: 0."""
    blanks = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.coalesce(F.size(F.array_remove(F.split(blanks, " "), "")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give sources, in code-point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def fill_targets(sources: DataFrame, epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to sources with ``words`` and ``weight``: capped water-filling in closed form.

    With a common level L, a source gets the smaller of ``weight * L`` and ``epochs * words``.
    Sources reach their cap in the order of cap over weight, so running sums in that order give L. There is
    one row for each source; sources without words get 0.
    """
    everywhere = Window.partitionBy()
    order = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = F.col("words") * F.lit(float(epochs))
    level = (F.sum("words").over(everywhere) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("_cap", cap).withColumn("_ratio", F.col("_cap") / F.col("weight")).withColumn("_level", level)
        # the first source that isn't capped fixes the level for itself and all later ones
        .withColumn("_water", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(everywhere)["_level"])
        .withColumn("target", F.coalesce(F.least("_cap", F.col("weight") * F.col("_water")), F.col("_cap")))
        .drop("_cap", "_ratio", "_level", "_water")
    )


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), epochs: int = 3, seed: int = 17, number: str | None = None, blocks: int = BLOCKS
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``
    (0 to ``epochs``), one row for each input row, and the column ``number`` if it is given. Within a source, documents stand in the order of a
    seeded hash; those before the point where their words make up the fraction that is missing are
    taken once more. Only the hash range around that point is sorted, so a source of any size is
    spread over all tasks. Null sources are one source; a null text has size 0.
    """
    own = [number] if number else []
    keyed = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 40))
    sizes = checkpointed(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), *own)
        .withColumn("_key", keyed).withColumn("_block", F.floor(F.col("_key") * F.lit(blocks) / F.lit(float(1 << 40))).cast("int")),
        "mix-sizes",
    )
    filled = sizes.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    sources = fill_targets(cyclic_weights(filled.groupBy("source").agg(F.sum("_words").alias("words")), weights), epochs)
    ratio = F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(F.lit(0.0))
    sources = (
        sources.withColumn("_whole", F.least(F.floor(ratio + 1e-12), F.lit(epochs)).cast("int"))
        .withColumn("_extra", F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("words")))
        .select(F.col("source").alias("_source"), F.col("words").alias("source_size"), "target", "_whole", "_extra")
    )
    # the block of each source in which its extra words run out
    running = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        filled.withColumn("_before", F.coalesce(F.sum("_words").over(running), F.lit(0)))
        .join(sources.select("_source", "_extra"), F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("_before") <= F.col("_extra")) & (F.col("_before") + F.col("_words") > F.col("_extra")))
        .groupBy("_source").agg(F.max("_block").alias("_edge"), F.max("_before").alias("_before"))
        .withColumnRenamed("_source", "_edge_source")
    )
    bounds = sources.join(edges, F.col("_source").eqNullSafe(F.col("_edge_source")), "left").drop("_edge_source")
    rows = sizes.join(F.broadcast(bounds), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    in_edge = F.col("_block") == F.col("_edge")
    upto = Window.partitionBy("source").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a document across the point is taken if more than half of it lies before
    near = (
        rows.where(in_edge).withColumn("_end", F.col("_before") + F.sum("size").over(upto))
        .withColumn("_more", (F.col("_end") - F.col("size") / 2 <= F.col("_extra")) & (F.col("_extra") > 0)).drop("_end")
    )
    far = rows.where(~F.coalesce(in_edge, F.lit(False))).withColumn("_more", F.coalesce(F.col("_block") < F.col("_edge"), F.col("_extra") > 0))
    return near.unionByName(far).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("_whole") + F.col("_more").cast("int")).alias("copies"), *own
    )
