"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each unit vector into 64 sign bits that lose as little as they
can. The bits are cut into eight substrings, each with an index of its own. Two codes within a
Hamming radius must be close in at least one substring (pigeonhole principle), so probing the near values of
every substring finds them all; what is found is ranked by the cosine of the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.buckets import by_cell, whole_cells
from weekcast.llm.lattice import unit_vectors
from weekcast.session import checkpointed

BITS = 64
SUBSTRINGS = 8

#: Vectors that the rotation and the search radius are learned from at most.
SAMPLE = 4096

_BYTES = np.arange(256, dtype=np.uint8)
_APART = np.bitwise_count(_BYTES[:, None] ^ _BYTES[None, :])
_NEAR = [[np.flatnonzero(row <= radius) for row in _APART] for radius in range(9)]


@dataclass(frozen=True)
class BinaryCode:
    """A learned rotation and the Hamming radius that holds nearly all near neighbours."""

    rotation: np.ndarray
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """Codes as rows of eight bytes."""
        return np.packbits(_fit_width(unit, len(self.rotation)) @ self.rotation >= 0, axis=1)


def _fit_width(unit: np.ndarray, width: int) -> np.ndarray:
    return np.pad(unit, ((0, 0), (0, max(0, width - unit.shape[1]))))[:, :width]


def fit_code(unit: np.ndarray, recall: float = 0.98, neighbours: int = 5, rounds: int = 30, seed: int = 31) -> BinaryCode:
    """Learn a code from sample vectors.

    The rotation alternates between the best signs and the best rotation for them. The radius is the one within which
    the sample's own nearest neighbours lie in the share ``recall`` of cases; in a larger table neighbours are nearer.
    """
    width = max(BITS, unit.shape[1])
    unit = _fit_width(unit, width)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    if width > BITS:  # keep the directions of largest spread
        rotation = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    base, turn = rotation[:, :BITS], np.eye(BITS)
    for _ in range(rounds):
        seen = unit @ base
        u, _, v = np.linalg.svd(seen.T @ np.where(seen @ turn >= 0, 1.0, -1.0))
        turn = u @ v
    code = BinaryCode(base @ turn, BITS)
    if len(unit) <= neighbours:
        return code
    bits, asked = code.encode(unit), min(len(unit), 512)
    cosines = unit[:asked] @ unit.T
    cosines[np.arange(asked), np.arange(asked)] = -2
    nearest = np.argpartition(-cosines, neighbours, axis=1)[:, :neighbours]
    apart = np.bitwise_count(bits[:asked, None, :] ^ bits[nearest]).sum(2)
    return BinaryCode(code.rotation, int(np.quantile(apart, recall, method="higher")))


class CodeIndex:
    """Codes with one index for each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(codes[:, k], kind="stable") for k in range(SUBSTRINGS)]
        self.starts = [np.searchsorted(codes[order, k], np.arange(257)) for k, order in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes within ``radius`` bits of ``code``, ascending."""
        base, more = divmod(radius - SUBSTRINGS + 1, SUBSTRINGS)
        found = np.zeros(len(self.codes), bool)
        for k in range(SUBSTRINGS):
            reach = min(8, base + (k < more))  # these add up to radius - 7, so one substring must be that near
            if reach >= 0:
                order, starts = self.order[k], self.starts[k]
                for value in _NEAR[reach][code[k]]:
                    found[order[starts[value] : starts[value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def nearest_vectors(embeddings: DataFrame, is_query: Column, neighbours: int = 5, recall: float = 0.98, query_rows: int = 4096) -> DataFrame:
    """The nearest rows of every row for which ``is_query`` holds, by cosine.

    Takes ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller
    ``vec_id``. A query isn't its own neighbour, but another row with its id or vector may be. Unusable vectors
    (null, zero, or with null or non-finite components) take no part. If fewer rows than ``neighbours`` lie within the
    radius, it grows until there are enough.

    Queries and rows meet block by block, so that no task holds more than a block of each.
    """

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, unit = unit_vectors(batch["embedding"])
            usable = pa.array(usable)
            own = [batch[name].filter(usable) for name in ("row", "vec_id", "asks")]
            yield pa.RecordBatch.from_arrays([*own, pa.array([x.tobytes() for x in unit], pa.binary())], ["row", "vec_id", "asks", "unit"])

    rows = embeddings.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")).withColumn("row", F.monotonically_increasing_id())
    vectors = checkpointed(rows.mapInArrow(units, "row long, vec_id long, asks boolean, unit binary"), "unit-vectors")
    sizes = vectors.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0)).alias("asked")).first()
    share = min(1.0, SAMPLE / max(1, sizes["n"]))
    drawn = vectors.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < int(share * 1_000_000)).select("unit").toPandas()["unit"]
    sample = [np.frombuffer(x) for x in drawn]
    width = max(map(len, sample), default=1)
    code = fit_code(np.stack([np.pad(x, (0, width - len(x))) for x in sample]) if sample else np.zeros((0, width)), recall, neighbours)

    # Larger blocks of rows mean fewer copies of each query.
    row_blocks = -(-sizes["n"] // max(2048, min(65_536, sizes["n"] // 64))) or 1
    query_blocks = -(-sizes["asked"] // query_rows) or 1
    all_blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    entries = vectors.withColumn("_rows", F.pmod(F.xxhash64("row"), F.lit(row_blocks))).withColumn("_queries", all_blocks(query_blocks))
    asked = vectors.where("asks").withColumn("_queries", F.pmod(F.xxhash64("row"), F.lit(query_blocks))).withColumn("_rows", all_blocks(row_blocks))
    both = entries.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("_rows", F.col("_rows").cast("long")), allowMissingColumns=False)
    cells = by_cell(both.withColumn("cell", F.col("_rows") * F.lit(query_blocks) + F.col("_queries")).select("cell", "row", "vec_id", "asks", "unit"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_cells(batches):
            asks, ids, numbers = cell["asks"].to_numpy(), cell["vec_id"].to_numpy(), cell["row"].to_numpy()
            unit = np.stack([np.pad(x, (0, max(0, width - len(x)))) for x in map(np.frombuffer, cell["unit"].to_pylist())])
            there = np.flatnonzero(~asks)
            there = there[np.lexsort((numbers[there], ids[there]))]
            if not len(there):
                continue
            known, known_ids, known_rows = unit[there], ids[there], numbers[there]
            index = CodeIndex(code.encode(known))
            out = {"query": [], "query_id": [], "vec_id": [], "score": []}
            for query, bits in zip(np.flatnonzero(asks), code.encode(unit[asks]), strict=True):
                radius = code.radius
                while True:
                    found = index.within(bits, radius)
                    found = found[known_rows[found] != numbers[query]]
                    if len(found) >= neighbours or radius >= BITS:
                        break
                    radius = min(BITS, radius + 4)
                # row by row, so that equal vectors get equal scores
                scores = (known[found] * unit[query]).sum(1)
                best = np.argsort(-scores, kind="stable")[:neighbours]
                out["query"] += [numbers[query]] * len(best)
                out["query_id"] += [ids[query]] * len(best)
                out["vec_id"] += known_ids[found[best]].tolist()
                out["score"] += scores[best].tolist()
            yield pa.RecordBatch.from_pydict(out, pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (
        cells.mapInArrow(search, "query long, query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )
