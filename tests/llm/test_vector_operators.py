"""Vector search and grouping against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from weekcast.llm.hamming import CodeIndex, nearest_vectors
from weekcast.llm.lattice import link_vectors, nearest_e8, shortest_e8


def _vectors(n: int, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    own = rng.normal(size=(n, 32))
    copies = own[rng.integers(0, 10, n)] + 0.08 * rng.normal(size=(n, 32))
    return np.concatenate([own, copies, own[:20]])


def _frame(spark, vectors):
    # made-up unusable vectors follow the good ones
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [None] + [1.0] * 31]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3).withColumn("row", F.lit("x"))


def test_e8_points_are_the_nearest():
    points = np.random.default_rng(2).normal(0, 2, (200, 8))
    near = nearest_e8(points) / 2
    apart = ((points - near) ** 2).sum(1)
    steps = shortest_e8() / 2
    assert len(np.unique(steps, axis=0)) == 240
    assert (((points[:, None] - near[:, None] - steps[None]) ** 2).sum(2) >= apart[:, None] - 1e-9).all()


def test_links_match_all_pairs(spark):
    vectors = _vectors(150)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    lowest = np.arange(len(unit))
    for _ in range(len(unit)):
        lowest = np.where(linked, lowest[None], len(unit)).min(1)
    for chunk in (1024, 16):
        found = {r["vec_id"]: r for r in link_vectors(_frame(spark, vectors), chunk=chunk).collect()}
        assert len(found) == len(unit) + 6
        for i in range(len(unit) + 6):
            want = (int(linked[i].sum()) - 1, int(lowest[i])) if i < len(unit) else (0, i)
            assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (*want, want[1] == i)


def test_index_returns_every_code_within_the_radius():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 256, (500, 8), dtype=np.uint8)
    index = CodeIndex(codes)
    for radius in (0, 3, 7, 8, 20, 28, 64):
        apart = np.bitwise_count(codes ^ codes[7]).sum(1)
        assert index.within(codes[7], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_search_recall(spark):
    vectors = _vectors(600, seed=4)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = nearest_vectors(_frame(spark, vectors), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    asked = range(0, len(unit), 10)
    assert len(rows) == 5 * len(asked)
    hits = 0
    for at, query in enumerate(asked):
        scores = unit @ unit[query]
        scores[query] = -2
        own = rows[5 * at : 5 * at + 5]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and all(abs(r["score"] - scores[r["vec_id"]]) < 1e-12 for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-scores, kind="stable")[:5].tolist()))
    assert hits >= 0.9 * 5 * len(asked)


def test_search_over_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    found = nearest_vectors(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2]
    assert nearest_vectors(few.limit(0), F.lit(True)).collect() == []
    assert link_vectors(few.limit(0)).collect() == []
