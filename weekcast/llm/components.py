"""Connected components of a graph of links, with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id in ``links`` (``a``, ``b``).

    Each round gives every id the smallest component of its neighbours and then that component's own
    component, so that a chain of n links takes about log n rounds. Nothing is gathered anywhere: neighbours are
    combined by a minimum, and each round is written to the shared work folder.
    """
    edges = checkpointed(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a <> b").distinct(), "links")
    state = checkpointed(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "components")
    while True:
        near = (
            edges.join(state.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("_near"))
        )
        closer = state.join(near, "id").select("id", F.col("component").alias("_before"), F.least("component", "_near").alias("_root"))
        roots = state.select(F.col("id").alias("_root"), F.col("component").alias("_up"))
        after = checkpointed(
            closer.join(roots, "_root", "left").select("id", "_before", F.least("_root", F.coalesce("_up", "_root")).alias("component")), "components"
        )
        state = after.drop("_before")
        if after.where("component <> _before").isEmpty():
            return state
