"""Near-duplicate vectors by E8 lattice hashing.

Each table projects unit vectors at random to eight dimensions and rounds them to the E8
lattice, whose cells are rounder than cubes and so keep near vectors together. A
vector is entered in its own cell and in the nearest neighbouring ones; vectors that share a cell are compared by
their cosine. Within a connected group all pairs are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.buckets import CHUNK, by_cell, chunk_cells, local_roots, whole_cells
from weekcast.llm.components import connected_components
from weekcast.session import checkpointed

TABLES = 8
PROBES = 4

#: Edge of the lattice in units of the projected vectors' spread; a larger one finds less similar pairs and compares more.
WIDTH = 1.0


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row, doubled so that it is whole.

    E8 is D8 (whole coordinates with an even sum) together with D8 moved by one half in every coordinate.
    """

    def nearest_d8(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(1) % 2)
        off = x[odd] - near[odd]
        worst = np.abs(off).argmax(1)
        near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return near

    whole, half = nearest_d8(points), nearest_d8(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.rint(2 * np.where(nearer[:, None], whole, half)).astype(np.int64)


def shortest_e8() -> np.ndarray:
    """The 240 shortest E8 vectors, doubled: steps from a lattice point to its neighbours."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (-2, 2) for b in (-2, 2)]
    steps = np.zeros((len(pairs), 8), np.int64)
    for row, (i, j, a, b) in zip(steps, pairs, strict=True):
        row[i], row[j] = a, b
    signs = np.array([[1 - 2 * (n >> k & 1) for k in range(8)] for n in range(256)])
    return np.concatenate([steps, signs[signs.prod(1) == 1]])


def lattice_cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, width: float = WIDTH, seed: int = 23) -> np.ndarray:
    """Cell numbers of unit vectors: a row each, ``tables * (1 + probes)`` columns."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    steps, mix = shortest_e8(), rng.integers(1, 1 << 62, 9) * 2 + 1
    tags = np.arange(tables) * mix[8:]
    out = []
    for table in range(tables):
        points = unit @ rng.normal(0, 1 / width, (unit.shape[1], 8))
        home = nearest_e8(points)
        # a neighbour's distance grows as the step's own length less twice its part along the offset
        along = (points - home / 2) @ steps.T
        order = np.argpartition(-along, probes, axis=1)[:, :probes] if probes else np.empty((len(unit), 0), int)
        cells = np.concatenate([home[:, None, :], home[:, None, :] + steps[order]], 1)
        out.append((cells * mix[:8]).sum(2) + tags[table])
    return np.concatenate(out, 1)


def unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are usable vectors, and these scaled to length 1 in double precision.

    Null, empty and zero vectors, and those with null or non-finite components, aren't usable. If lengths
    differ, each is usable; shorter ones count as filled up with zeros.
    """
    rows = [x.values.to_numpy(zero_copy_only=False).astype(float) if x.is_valid else np.empty(0) for x in vectors]
    usable = np.array([len(x) > 0 and bool(np.isfinite(x).all()) and bool(x.any()) for x in rows], bool)
    kept = [row for row, ok in zip(rows, usable, strict=True) if ok]
    unit = np.zeros((len(kept), max(map(len, kept), default=1)))
    for into, row in zip(unit, kept, strict=True):
        row = row / np.abs(row).max()
        into[: len(row)] = row / np.sqrt((row * row).sum())
    return usable, unit


def _matrix(packed: pa.ChunkedArray) -> np.ndarray:
    rows = [np.frombuffer(x.as_py()) for x in packed]
    out = np.zeros((len(rows), max(map(len, rows))))
    for into, row in zip(out, rows, strict=True):
        into[: len(row)] = row
    return out


def link_vectors(embeddings: DataFrame, least: float = 0.95, chunk: int = CHUNK) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    Takes ``vec_id`` and ``embedding``; returns for every row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (whether that is itself). Unusable vectors
    (see :func:`unit_vectors`) link with nothing. Each row is a vector of its own,
    also where an id repeats.

    Large groups of copies: a cell's first vector is compared with all others; cells that this leaves in one
    component are done. Links are counted within components; those near the component's middle are linked with one another
    by the triangle inequality and are counted without comparing them.
    """

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, unit = unit_vectors(batch["embedding"])
            cells = lattice_cells(unit) if len(unit) else np.empty((0, 1), np.int64)
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"].filter(pa.array(usable)), "vec_id": batch["vec_id"].filter(pa.array(usable)),
                "unit": pa.array([x.tobytes() for x in unit], pa.binary()), "cells": pa.array(cells.tolist(), pa.list_(pa.int64())),
            })

    rows = checkpointed(embeddings.select("vec_id", "embedding").withColumn("row", F.monotonically_increasing_id()), "vectors")
    vectors = checkpointed(
        rows.select("row", "vec_id", "embedding").mapInArrow(units, "row long, vec_id long, unit binary, cells array<long>"), "unit-vectors"
    )
    entries = vectors.select("row", F.explode(F.array_distinct("cells")).alias("bucket"))
    heads = entries.groupBy("bucket").agg(F.min("row").alias("head"), F.count("*").alias("size")).where("size > 1")
    members = checkpointed(entries.join(heads, "bucket"), "cells")
    cosine = _cosine()
    named = vectors.select("row", "unit")
    to_head = (
        members.select("row", "head").where("row <> head").distinct().join(named, "row")
        .join(named.select(F.col("row").alias("head"), F.col("unit").alias("head_unit")), "head")
        .where(cosine("unit", "head_unit") >= least).select(F.col("row").alias("a"), F.col("head").alias("b"))
    )
    links = checkpointed(to_head, "links")
    known = connected_components(links).select(F.col("id").alias("row"), "component")
    placed = members.join(known, "row", "left").withColumn("component", F.coalesce("component", "row"))
    open_cells = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    more = by_cell(chunk_cells(placed.join(open_cells, "bucket"), "bucket", "size", "row", chunk).select("cell", "row").join(named, "row"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_cells(batches):
            if len(cell) < 2:
                continue
            unit, ids = _matrix(cell["unit"]), cell["row"].to_numpy()
            roots = local_roots(unit @ unit.T >= least)
            moved = np.flatnonzero(roots != np.arange(len(ids)))
            if len(moved):
                yield pa.RecordBatch.from_pydict({"a": pa.array(ids[moved]), "b": pa.array(ids[roots[moved]])})

    joined = links.union(more.select("cell", "row", "unit").mapInArrow(connect, "a long, b long"))
    components = checkpointed(connected_components(joined).select(F.col("id").alias("row"), "component"), "components")
    counts = _count_links(components.join(vectors.select("row", "vec_id", "unit"), "row"), least, chunk)
    names = components.join(vectors.select("row", "vec_id"), "row").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (
        rows.select("row", "vec_id").join(components, "row", "left").join(names, "component", "left").join(counts, "row", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _cosine():
    @F.arrow_udf("double")
    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([float(np.dot(np.frombuffer(x.as_py()), np.frombuffer(y.as_py()))) for x, y in zip(a, b, strict=True)], pa.float64())

    return cosine


def _count_links(members: DataFrame, least: float, chunk: int) -> DataFrame:
    """``row`` and ``n_links``: vectors of the same component with a cosine of ``least`` or more."""
    members = checkpointed(members, "members")
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for component, packed in zip(batch["component"].to_pylist(), batch["unit"], strict=True):
                vector = np.frombuffer(packed.as_py())
                sums[component] = sums[component] + vector if component in sums else vector
        yield pa.RecordBatch.from_pydict({"component": pa.array(list(sums), pa.int64()), "total": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))})

    large = members.join(sizes.where(F.col("size") > chunk), "component")
    middles = (
        large.select("component", "unit").mapInArrow(add_up, "component long, total array<double>")
        .select("component", F.posexplode("total").alias("place", "part")).groupBy("component", "place").agg(F.sum("part").alias("part"))
        .groupBy("component").agg(F.array_sort(F.collect_list(F.struct("place", "part")))["part"].alias("middle"))
    )

    @F.arrow_udf("boolean")
    def central(units: pa.Array, middle: pa.Array) -> pa.Array:
        # two vectors within half the angle of one direction are within the whole angle of each other
        half = np.cos(np.arccos(least) / 2) + 1e-9
        out = []
        for x, y in zip(units, middle, strict=True):
            direction = y.values.to_numpy() if y.is_valid else None
            out.append(direction is not None and float(np.dot(np.frombuffer(x.as_py()), direction)) >= half * float(np.linalg.norm(direction)))
        return pa.array(out, pa.bool_())

    placed = checkpointed(
        members.join(sizes, "component").join(middles, "component", "left").withColumn("core", central("unit", "middle")).drop("middle"), "placed"
    )
    cores = placed.groupBy("component").agg(F.sum(F.col("core").cast("long")).alias("n_core"), F.sum((~F.col("core")).cast("long")).alias("n_other"))
    # only components with members away from the middle have pairs to compare
    compared = placed.join(cores.where("n_other > 0"), "component")
    cells = by_cell(chunk_cells(compared, "component", "size", "row", chunk).select("cell", "row", "unit", "core", "left", "right"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_cells(batches):
            unit, core = _matrix(cell["unit"]), cell["core"].to_numpy()
            left, right = cell["left"].to_numpy(), cell["right"].to_numpy()
            linked = unit @ unit.T >= least
            np.fill_diagonal(linked, False)
            linked &= ~(core[:, None] & core[None, :])
            if not (left & right).all():
                linked &= left[:, None] != left[None, :]  # two chunks: only pairs across
            yield pa.RecordBatch.from_pydict({"row": cell["row"].combine_chunks(), "n": pa.array(linked.sum(1).astype(np.int64))})

    inside = placed.where("core").join(cores, "component").select("row", (F.col("n_core") - 1).alias("n"))
    return cells.mapInArrow(count, "row long, n long").union(inside).groupBy("row").agg(F.sum("n").alias("n_links"))
