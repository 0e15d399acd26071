"""Positions within a group without putting the whole group into one task.

A plain ``row_number().over(Window.partitionBy(group))`` sorts every row of a
group in a single task; a request batch holding a large share of all lines
would then be ranked by one task. Here each group is cut into fixed-size
blocks of its ordering value: blocks are counted with a combinable
aggregate, a running sum over the (few) block counts of a group gives each
block's offset, and rows are ranked inside their block only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def position_in_group(df: DataFrame, group: list[str], order: str, tie: str,
                      name: str = "position", block: int = BLOCK) -> DataFrame:
    """Add the 1-based position of each row within ``group`` by ``(order, tie)``.

    ``order`` must be a whole-number column (a line number or an increasing
    id); rows with a null ``order`` come first, as in an ascending sort.
    """
    blk = F.when(F.col(order).isNull(), F.lit(-1)).otherwise(F.floor(F.col(order) / F.lit(block))).cast("long")
    keyed = df.withColumn("_blk", blk)
    counts = keyed.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*group, "_blk").orderBy(F.col(order).asc_nulls_first(), F.col(tie))
    return (
        keyed.join(offsets, [*group, "_blk"])
        .withColumn(name, (F.col("_off") + F.row_number().over(inside)).cast("int"))
        .drop("_blk", "_off")
    )
