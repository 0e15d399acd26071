"""Dealing documents to shards of nearly equal bytes, with equal texts kept together.

Texts fall into cells by a hash, so that a cell holds whole groups of equal texts. Cells stand in the
order of their numbers and are cut into runs, one for each shard: a binary search finds the smallest
capacity for which filling one shard after another needs no more shards than there are. A cell that is larger
than a fair share, such as one text copied very often, would force that capacity on all others and leave shards
empty; it gets a shard of its own first, and the search deals with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import checkpointed

#: Cells that texts are hashed into: the list that is cut, whatever the number of documents.
CELLS = 65_536
#: Documents that are put in order by one task, about.
PART_ROWS = 65_536
#: Bytes that a document takes besides its text.
OVERHEAD = 8


def cut_cells(sizes: DataFrame, shards: int) -> DataFrame:
    """``cell`` and ``shard`` for cells with a ``size``, such that the largest shard is as small as can be.

    Cells are atomic. Those above a fair share of what is left get shards of their own, largest first; the others
    are cut in the order of ``cell``. All cells pass through one row, so their number must be bounded.
    """
    by_size = Window.orderBy(F.col("size").desc(), "cell")
    before = F.coalesce(F.sum("size").over(by_size.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = sizes.select("cell", "size", (F.row_number().over(by_size) - 1).alias("place"), before.alias("before"), F.sum("size").over(Window.partitionBy()).alias("total"))
    alone = F.col("size") * (F.lit(shards) - F.col("place")) > F.col("total") - F.col("before")
    lists = ranked.withColumn("alone", alone).agg(
        F.array_sort(F.collect_list(F.when(F.col("alone"), F.struct("place", "cell")))).alias("large"),
        F.array_sort(F.collect_list(F.when(~F.col("alone"), F.struct("cell", "size")))).alias("rest"),
        F.coalesce(F.max(F.when(~F.col("alone"), F.col("size"))), F.lit(0)).alias("most"),
        F.coalesce(F.sum(F.when(~F.col("alone"), F.col("size"))), F.lit(0)).alias("sum"),
    ).withColumn("left", F.lit(shards) - F.size("large"))
    # filling one shard after another: how many shards a capacity needs
    needed = (
        "aggregate(rest, named_struct('n', 1, 'fill', 0L), (a, c) -> if(a.fill + c.size <= {capacity}, "
        "named_struct('n', a.n, 'fill', a.fill + c.size), named_struct('n', a.n + 1, 'fill', c.size))).n"
    )
    middle = "((s.low + s.high) div 2)"
    # a fair share plus the largest cell is always enough
    search = (
        "aggregate(sequence(1, 63), named_struct('low', greatest(most, sum div left), 'high', sum div left + most + 1), (s, i) -> "
        f"if(s.low >= s.high, s, if({needed.format(capacity=middle)} <= left, "
        f"named_struct('low', s.low, 'high', {middle}), named_struct('low', {middle} + 1, 'high', s.high)))).high"
    )
    # filling from the last shard back tells where each shard can start at the earliest
    earliest = (
        "aggregate(reverse(rest), named_struct('starts', cast(array() as array<int>), 'fill', 0L, 'last', 0), (a, c) -> if(a.fill + c.size <= capacity, "
        "named_struct('starts', a.starts, 'fill', a.fill + c.size, 'last', c.cell), "
        "named_struct('starts', array_append(a.starts, a.last), 'fill', c.size, 'last', c.cell))).starts"
    )
    # within these bounds a shard starts where its fair share of all bytes does, so that the last one isn't left short
    full = "a.fill + c.size > capacity"
    due = "a.n < left and a.fill > 0 and left * (2 * a.done + c.size) > 2 * a.n * sum and coalesce(c.cell >= get(earliest, left - a.n - 1), true)"
    starts = (
        "aggregate(rest, named_struct('starts', cast(array() as array<int>), 'n', 1, 'fill', 0L, 'done', 0L), (a, c) -> "
        f"if({full} or ({due}), "
        "named_struct('starts', array_append(a.starts, c.cell), 'n', a.n + 1, 'fill', c.size, 'done', a.done + c.size), "
        "named_struct('starts', a.starts, 'n', a.n, 'fill', a.fill + c.size, 'done', a.done + c.size))).starts"
    )
    dealt = lists.withColumn("capacity", F.expr(search)).withColumn("earliest", F.expr(earliest)).withColumn("starts", F.expr(starts))
    return dealt.select(F.expr(
        "inline(concat(transform(large, (c, i) -> named_struct('cell', c.cell, 'shard', i)), "
        "transform(rest, c -> named_struct('cell', c.cell, 'shard', size(large) + size(filter(starts, s -> s <= c.cell))))))"
    ))


def assign_shards(documents: DataFrame, shards: int = 24, cells: int = CELLS, part_rows: int = PART_ROWS) -> DataFrame:
    """Shard and place of each document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0), ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``OVERHEAD``; a null text counts as empty. Equal texts share a shard;
    apart from texts above a fair share, shards differ by little more than a cell. ``slot`` numbers a shard's documents
    without gaps from 0, in an order that depends on their texts and ids alone. One row is returned for each row of
    ``documents``, also for repeated ones; columns other than ``doc_id`` and ``text`` play no part.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = checkpointed(documents.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(cells)).cast("int").alias("cell"),
    ), "shard-sizes")
    filled = checkpointed(rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "shard-cells")
    parts = F.ceil(F.col("n") / F.lit(part_rows)).cast("int")
    dealt = checkpointed(cut_cells(filled, shards).join(filled.select("cell", parts.alias("parts")), "cell"), "shard-cuts")
    # a cell with very many documents is numbered in parts
    placed = rows.join(F.broadcast(dealt), "cell").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "cell", "part").agg(F.count("*").alias("n"))
    offsets = counts.select("cell", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("cell", "part").orderBy("doc_id", "text_crc32", "size")
    ranked = placed.withColumn("place", F.row_number().over(inside) - 1)
    return ranked.join(offsets, ["cell", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot")
    )
