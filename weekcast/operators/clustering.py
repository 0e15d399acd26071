"""Groups of similar shapes: k-means with many seeded starts that share every pass over the data."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Starts that are followed at once, and the distinct shapes that their first centres are drawn from, at most.
STARTS, START_SHAPES = 32, 5_000


def _first_centres(shapes: np.ndarray, groups: int, starts: int, seed: int) -> np.ndarray:
    """Centres for each start: shapes far from one another, drawn with chances that grow with the squared distance."""
    rng = np.random.default_rng(seed)
    out = np.empty((starts, groups, shapes.shape[1]))
    for start in out:
        start[0] = shapes[rng.integers(len(shapes))]
        far = ((shapes - start[0]) ** 2).sum(1)
        for place in range(1, groups):
            # the best of a few draws
            drawn = rng.choice(len(shapes), 4, p=far / far.sum())
            nearer = [np.minimum(far, ((shapes - shapes[i]) ** 2).sum(1)) for i in drawn]
            best = int(np.argmin([n.sum() for n in nearer]))
            start[place], far = shapes[drawn[best]], nearer[best]
    return out


def _nearest(shapes: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each shape, the first of equal ones, and its squared distance."""
    distance = ((shapes[:, None] - centres[None]) ** 2).sum(2)
    group = distance.argmin(1)
    return group, distance[np.arange(len(shapes)), group]


def _shapes(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch["shape"].to_pylist(), float)


def _pass(shapes: DataFrame, centres: np.ndarray) -> list:
    """For each start and group: members, their sum, their summed distance, and the member that is farthest from its centre."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rows = _shapes(batch), []
            for start, of_start in enumerate(centres):
                group, distance = _nearest(own, of_start) if len(own) else (np.empty(0, int), np.empty(0))
                for g in np.unique(group):
                    mine = group == g
                    at = np.flatnonzero(mine)[distance[mine].argmax()]
                    rows.append((start, int(g), int(mine.sum()), own[mine].sum(0).tolist(), float(distance[mine].sum()), float(distance[at]), own[at].tolist()))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=schema)

    names = ["start", "group", "n", "total", "cost", "far", "farthest"]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.float64(), pa.float64(), pa.list_(pa.float64())]
    schema = pa.schema(list(zip(names, types, strict=True)))
    parts = shapes.select("shape").mapInArrow(total, "start int, group int, n bigint, total array<double>, cost double, far double, farthest array<double>")
    sums = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(centres.shape[2])])
    return parts.groupBy("start", "group").agg(
        F.sum("n").alias("n"), sums.alias("total"), F.sum("cost").alias("cost"), F.max(F.struct("far", "farthest")).alias("far")
    ).collect()


def group_shapes(shapes: DataFrame, key: str, groups: int = 8, starts: int = STARTS, seed: int = 3, passes: int = 200) -> DataFrame:
    """``(key, group, distance, shape)``: shapes grouped around means, numbered from the largest group on.

    ``shapes``: ``(key, shape)``, written to a table beforehand, as each pass reads it. There are fewer groups if there are fewer distinct shapes. All starts
    are improved until no centre moves, and the one with the least summed distance wins. The driver holds centres only.
    """
    distinct = shapes.select("shape").distinct()
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64("shape")).limit(START_SHAPES).collect()], float)
    if not len(sample):
        return shapes.select(key, F.lit(0).alias("group"), F.lit(0.0).alias("distance"), "shape")
    centres = _first_centres(sample, min(groups, len(sample)), starts, seed)
    for _ in range(passes):
        moved, cost = centres.copy(), np.zeros(len(centres))
        found = _pass(shapes, centres)
        for row in found:
            moved[row["start"], row["group"]] = np.array(row["total"]) / row["n"]
            cost[row["start"]] += row["cost"]
        filled = {(row["start"], row["group"]) for row in found}
        for start, group in np.ndindex(centres.shape[:2]):
            if (start, group) not in filled:  # an empty group starts again at the shape that fits worst
                moved[start, group] = max(row["far"] for row in found if row["start"] == start)["farthest"]
        best = moved[cost.argmin()]
        resting = np.abs(moved - centres).max((1, 2)) <= 1e-12
        if resting.all():
            break
        # starts that have come to rest behind the best one are given up
        centres = moved[~resting | (cost <= cost.min())]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                group, distance = _nearest(_shapes(batch), best)
                yield pa.record_batch([batch[key], pa.array(group, pa.int32()), pa.array(distance), batch["shape"]], [key, "place", "distance", "shape"])

    kind = shapes.schema[key].dataType.simpleString()
    placed = shapes.select(key, "shape").mapInArrow(assign, f"{key} {kind}, place int, distance double, shape array<double>")
    sizes = placed.groupBy("place").agg(F.count("*").alias("n"), F.min(key).alias("first"))
    ranks = sizes.agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "first", "place"))).alias("order"))
    numbers = ranks.select(F.posexplode("order").alias("at", "of")).select("of.place", (F.col("at") + 1).alias("group"))
    return placed.join(numbers, "place").select(key, "group", "distance", "shape")
