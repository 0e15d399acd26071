"""Shards of equal bytes: against a search over all ways to cut, and on odd rows."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.llm.sharding import assign_shards, cut_cells


def _least_capacity(sizes: list[int], shards: int) -> int:
    """The smallest possible largest run, by trying every cut."""

    @cache
    def best(start: int, left: int) -> int:
        if left == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(max(sum(sizes[start:end]), best(end, left - 1)) for end in range(start + 1, len(sizes) + 1))

    return best(0, shards)


@pytest.mark.parametrize("seed", range(6))
def test_largest_shard_is_as_small_as_can_be(spark, seed):
    rng = np.random.default_rng(seed)
    sizes = [int(v) for v in rng.integers(30, 60, 14)]
    shards = int(rng.integers(2, 6))
    cut = cut_cells(spark.createDataFrame(list(enumerate(sizes)), "cell int, size bigint"), shards)
    shard_of = {r["cell"]: r["shard"] for r in cut.collect()}
    assert [shard_of[c] for c in range(len(sizes))] == sorted(shard_of.values())  # runs of cells in order
    filled = np.bincount([shard_of[c] for c in range(len(sizes))], weights=sizes, minlength=shards)
    assert len(filled) == shards and filled.max() == _least_capacity(sizes, shards)


def test_large_cells_get_their_own_shards(spark):
    sizes = [10, 500, 10, 10, 300, 10, 10, 10]
    shard_of = {r["cell"]: r["shard"] for r in cut_cells(spark.createDataFrame(list(enumerate(sizes)), "cell int, size bigint"), 4).collect()}
    assert shard_of == {1: 0, 4: 1, 0: 2, 2: 2, 3: 2, 5: 3, 6: 3, 7: 3}


def test_documents_are_whole_and_numbered(spark):
    # made-up rows: null, empty and very long texts, repeated rows, one text copied often, clashing extra columns
    texts = [None, "", "ä" * 20_000, "same"] + ["copy"] * 300 + [f"text {i}" for i in range(400)]
    rows = [(i, text, 1, 2) for i, text in enumerate(texts)] + [(5, "copy", 1, 2), (None, "x", None, None)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string, cell int, size int"), shards=5, part_rows=50).collect()
    assert len(found) == len(rows)
    shards: dict[int, list] = {}
    for r in found:
        shards.setdefault(r["shard"], []).append(r["slot"])
        if r["doc_id"] is not None:
            data = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    assert set(shards) <= set(range(5)) and all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    of_text: dict[int, set] = {}
    for r in found:
        of_text.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(len(of) == 1 for of in of_text.values())
    assert assign_shards(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_plan_has_no_python(spark, small_dir):
    plan = assign_shards(spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("n", F.lit(1)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
