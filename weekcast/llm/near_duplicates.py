"""Near-duplicate documents by SetSketch registers.

Texts with the same shingle set are one class, which its smallest id stands for. Bands of registers
put classes that may be alike into common buckets. In each bucket all are compared with the first;
what that leaves unconnected is compared within the bucket. Pairs whose
estimated similarity is within reach of the threshold are confirmed on the full shingle sets of their texts,
and a pair that is connected already isn't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.buckets import by_cell, chunk_cells, sifted, whole_cells
from weekcast.llm.components import connected_components
from weekcast.llm.shingles import REGISTERS, WORDS, estimate_similarity, register_rows, registers, shingle_set
from weekcast.session import checkpointed

#: Registers in a band: with 32 bands of 4, a pair at similarity 0.75 shares a bucket except once in 200,000 times.
BAND = 4

#: Members of a bucket whose texts are held at once.
CHUNK = 512

#: Standard errors by which an estimate may fall short of the threshold before a pair is given up.
MARGIN = 5.0

#: Names a text, so that it is found again however the documents are read.
_TEXT_KEY = "unhex(md5(text)) AS text_key"

_SKETCH = "n_shingles long, digest binary, registers binary"


def sketch_documents(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """``row``, ``doc_id``, ``text_key``, ``n_shingles``, ``digest`` (alike for equal sets only) and ``registers``; null for empty sets."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch["text"]:
                own = shingle_set(text.as_py(), words)
                sizes.append(len(own))
                twisted = (own ^ own >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
                digest = np.array([own.sum(dtype=np.uint64), (twisted ^ twisted >> np.uint64(32)).sum(dtype=np.uint64), len(own)], np.uint64)
                digests.append(digest.tobytes() if len(own) else None)
                sketches.append(registers(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                ["row", "doc_id", "text_key", "n_shingles", "digest", "registers"],
            )

    return documents.selectExpr("row", "doc_id", _TEXT_KEY, "text").mapInArrow(sketch, f"row long, doc_id long, text_key binary, {_SKETCH}")


def _promising(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Pairs (``a``, ``b``) whose estimated similarity may reach ``least``."""

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        found = estimate_similarity(register_rows(a), register_rows(b), size_a.to_numpy(), size_b.to_numpy())
        return pa.array(found.similarity + MARGIN * found.error >= least)

    needed = checkpointed(sifted(sketches.select("row", "registers", "n_shingles"), pairs.select(F.explode(F.array("a", "b")).alias("row")), "row"), "compared")
    side = lambda name: needed.select(F.col("row").alias(name), F.col("registers").alias(f"registers_{name}"), F.col("n_shingles").alias(f"size_{name}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(near("registers_a", "registers_b", "size_a", "size_b")).select("a", "b")
    )


def _texts(documents: DataFrame, classes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row`` and ``text`` of the classes whose ``row`` is in ``wanted``; copies of a text count once."""
    keys = checkpointed(sifted(classes.select("row", "text_key"), wanted, "row").join(wanted.distinct(), "row"), "text-keys")
    return sifted(documents.selectExpr(_TEXT_KEY, "text"), keys, "text_key").dropDuplicates(["text_key"]).join(keys, "text_key").select("row", "text")


def _confirmed(pairs: DataFrame, texts: DataFrame, least: float, words: int) -> DataFrame:
    """Pairs whose full shingle sets have at least the similarity ``least``."""

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        out, last, known = [], None, None
        for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
            if y != last:
                last, known = y, shingle_set(y, words)
            own = shingle_set(x, words)
            common = len(np.intersect1d(own, known, assume_unique=True))
            out.append(common >= least * (len(own) + len(known) - common) - 1e-9)
        return pa.array(out, pa.bool_())

    side = lambda name: texts.select(F.col("row").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(alike("text_a", "text_b")).select("a", "b")


def _partners(own: np.ndarray, sizes: np.ndarray, component: np.ndarray, at: int, band: int, least: float) -> np.ndarray:
    """Later members of a cell that may be alike to member ``at``, aren't connected with it, and share no earlier band with it."""
    others = at + 1 + np.flatnonzero(component[at + 1 :] != component[at])
    equal = own[others] == own[at]
    near = equal.mean(1) >= least - MARGIN * np.sqrt(least * (1 - least) / REGISTERS)
    others, equal = others[near], equal[near]
    others = others[equal.reshape(len(others), REGISTERS // BAND, BAND).all(2).argmax(1) == band]
    if not len(others):
        return others
    found = estimate_similarity(np.broadcast_to(own[at], (len(others), REGISTERS)), own[others], np.full(len(others), sizes[at]), sizes[others])
    return others[found.similarity + MARGIN * found.error >= least]


def _with_partners(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The members of each cell that have a partner there: only their texts are needed."""
    for cell in whole_cells(batches):
        own, sizes, component, band = register_rows(cell["registers"]), cell["n_shingles"].to_numpy(), cell["component"].to_numpy(), cell["band"][0].as_py()
        needed = np.zeros(len(own), bool)
        for at in range(len(own) - 1):
            others = _partners(own, sizes, component, at, band, least)
            needed[others] = True
            needed[at] |= len(others) > 0
        yield from cell.filter(pa.array(needed)).to_batches()


def _links_in_cells(batches: Iterator[pa.RecordBatch], least: float, words: int) -> Iterator[pa.RecordBatch]:
    """Links that connect what isn't connected yet, cell by cell.

    A pair is looked at only in the first band that it shares, and only while its members are apart. Estimates
    rule most pairs out; the others are confirmed on the full sets.
    """
    for cell in whole_cells(batches):
        own, ids, band = register_rows(cell["registers"]), cell["row"].to_numpy(), cell["band"][0].as_py()
        sizes, component, texts = cell["n_shingles"].to_numpy(), cell["component"].to_numpy().copy(), cell["text"]
        sets: dict[int, np.ndarray] = {}
        links = []
        for at in range(len(ids) - 1):
            for other in _partners(own, sizes, component, at, band, least).tolist():
                if component[other] == component[at]:
                    continue
                for k in (at, other):
                    if k not in sets:
                        sets[k] = shingle_set(texts[k].as_py(), words)
                common = len(np.intersect1d(sets[at], sets[other], assume_unique=True))
                if common >= least * (sizes[at] + sizes[other] - common) - 1e-9:
                    links.append((ids[at], ids[other]))
                    component[component == component[other]] = component[at]
        if links:
            yield pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def group_near_duplicates(
    documents: DataFrame, least: float = 0.75, words: int = WORDS, number: str | None = None, chunk: int = CHUNK
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``least``.

    Takes ``doc_id`` and ``text``; returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id``
    reachable by links), ``kept`` and ``row``. ``kept`` marks one row of each component: the one
    with the smallest ``doc_id``. Documents without words, or with a null text, link with nothing.
    Repeated rows are documents of their own, so one of them is kept.

    ``row`` is the column ``number`` of ``documents``, which must differ from row to row; without it rows are numbered
    here. Texts to confirm are read again from ``documents``, so these should come from a stored table.
    """
    row = F.col(number) if number else F.monotonically_increasing_id()
    everything = checkpointed(sketch_documents(documents.select("doc_id", "text", row.alias("row")), words), "sketches")
    first_of_each = F.min(F.struct("row", "text_key", "n_shingles", "registers")).alias("first")
    sketches = checkpointed(everything.where("n_shingles > 0").groupBy("digest").agg(first_of_each).select("digest", "first.*"), "classes")

    bands = F.expr(f"transform(sequence(0, {REGISTERS // BAND - 1}), i -> xxhash64(i, substring(registers, i * {2 * BAND} + 1, {2 * BAND})))")
    entries = sketches.select("row", F.posexplode(bands).alias("band", "bucket"))
    heads = entries.groupBy("bucket").agg(F.min("row").alias("head"), F.count("*").alias("size")).where("size > 1")
    members = checkpointed(entries.join(heads, "bucket"), "bands")
    to_head = checkpointed(members.where("row <> head").select(F.col("row").alias("a"), F.col("head").alias("b")).distinct(), "to-heads")
    first = checkpointed(_promising(to_head, sketches, least), "pairs")

    texts = checkpointed(_texts(documents, sketches, first.select(F.explode(F.array("a", "b")).alias("row"))), "texts")
    links = checkpointed(_confirmed(first, texts, least, words), "links")
    known = connected_components(links).select(F.col("id").alias("row"), "component")
    placed = checkpointed(members.join(known, "row", "left").withColumn("component", F.coalesce("component", "row")), "placed")
    open_buckets = placed.where("size > 2").groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = checkpointed(
        chunk_cells(placed.join(open_buckets.select("bucket"), "bucket"), "bucket", "size", "row", chunk).select("cell", "band", "row", "component"), "open-buckets"
    )
    if not rest.isEmpty():
        sketched = rest.join(sifted(sketches.select("row", "registers", "n_shingles"), rest, "row"), "row")
        apart = checkpointed(by_cell(sketched).mapInArrow(lambda cells: _with_partners(cells, least), sketched.schema), "apart")
        found = by_cell(apart.join(_texts(documents, sketches, apart.select("row")), "row")).mapInArrow(lambda cells: _links_in_cells(cells, least, words), "a long, b long")
        links = checkpointed(links.union(found), "links")
        known = connected_components(links).select(F.col("id").alias("row"), "component")

    whole = sketches.select("row", "digest").join(known, "row", "left").select("digest", F.coalesce("component", "row").alias("component"))
    grouped = everything.select("row", "doc_id", "n_shingles", "digest").join(whole, "digest", "left").withColumn("component", F.coalesce("component", F.col("row") * -1 - 1))
    firsts = grouped.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("_first"))
    return (
        grouped.join(firsts, "component")
        .select("row", "doc_id", "n_shingles", F.col("_first.doc_id").alias("component_id"), (F.col("row") == F.col("_first.row")).alias("kept"))
    )
