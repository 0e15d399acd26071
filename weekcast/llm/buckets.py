"""Comparing the members of buckets without gathering a large bucket in one task.

A bucket with many members is cut into chunks, and every two chunks meet in a cell of
their own. Cells come sorted, one after another, to tasks that look at one cell at a time. ``sifted`` keeps
rows that a join won't need from being shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a bucket that are compared at once.
CHUNK = 1024

#: Words of 64 marks in a sieve: 4 MB to broadcast, however large the tables are.
SIEVE_WORDS = 1 << 18


def chunk_cells(members: DataFrame, bucket: str, size: str, identity: str, chunk: int = CHUNK) -> DataFrame:
    """Repeat each member once for every cell it belongs to; adds ``cell``, ``left`` and ``right``.

    ``size`` is the bucket's number of members. Cell (i, j), i <= j, compares chunk i with chunk j; ``left`` and
    ``right`` tell on which side a member stands (both in a cell of one chunk with itself).
    """
    chunks = F.ceil(F.col(size) / F.lit(chunk)).cast("int")
    own = F.pmod(F.xxhash64(identity, F.lit(3)), F.col("_chunks"))
    others = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return (
        members.withColumn("_chunks", chunks).withColumn("_own", own).withColumn("_other", others)
        .withColumn("cell", F.xxhash64(bucket, low, high))
        .withColumn("left", F.col("_own") <= F.col("_other")).withColumn("right", F.col("_own") >= F.col("_other"))
        .drop("_chunks", "_own", "_other")
    )


def sifted(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` doesn't occur in ``wanted``, before a join on ``key`` shuffles them.

    Every wanted key sets one of ``64 * SIEVE_WORDS`` marks. Rows whose mark isn't set are left out; some others pass, the more
    the more keys are wanted, so the join must follow.
    """
    place = F.xxhash64(key)
    word, mark = F.pmod(place, F.lit(SIEVE_WORDS)).cast("int"), F.shiftrightunsigned(place, 58).cast("int")
    marks = wanted.select(word.alias("_word"), mark.alias("_mark")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _mark))").alias("_marks"))
    return (
        rows.withColumn("_word", word).withColumn("_mark", mark).join(F.broadcast(marks), "_word")
        .where("shiftright(_marks, _mark) & 1 = 1").drop("_word", "_mark", "_marks")
    )


def by_cell(cells: DataFrame) -> DataFrame:
    """Bring the rows of each cell together, in the order of cells."""
    return cells.repartition(F.col("cell")).sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cells one at a time, from batches sorted by ``cell`` that may cut through them."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        cells = table["cell"].to_numpy()
        if not len(cells):
            continue
        starts = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1])
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            yield table.slice(start, end - start)
        rest = table.slice(starts[-1]).combine_chunks()
    if rest is not None:
        yield rest


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    roots = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        closer = np.where(linked, roots[None, :], len(linked)).min(1)
        closer = closer[closer]
        if (closer == roots).all():
            return roots
        roots = closer
