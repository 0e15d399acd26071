"""Phrases that occur together more often than their parts would by chance, by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, again and again. Single words are counted from the start;
a longer phrase joins in as soon as both phrases it consists of but for its last and its first word have been
seen often enough, and is counted for one full cycle of shards from there. Lengths are thus counted in the
same scans, and most long phrases are complete before a pass for their own length would have begun. The work ends when no
phrase is being counted any more.

While counting, a phrase is a hash of 60 bits. The scans know the frequent ones by a bit table of limited size. A bit set by
chance lets a phrase be counted too early, and two phrases may share a hash; both can only add phrases, as any run of as many scans as
there are shards holds every document once. A last scan writes the frequent phrases out and counts them exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import checkpointed, remove_own, run_dir

#: Shards that are scanned in turn.
SHARDS = 3
#: Bytes of text that are counted at once in a task.
SLICE_BYTES = 8 << 20
#: Bits of the table of frequent phrases: at least, for each phrase, and at most (32 MB).
LEAST_BITS, PHRASE_BITS, MOST_BITS = 1 << 20, 32, 1 << 28

# what a byte of a text is: 0 part of a word, 1 a blank, 2 the end of a piece
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = 1
_KINDS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2

_KEYS = pa.schema([("key", pa.int64()), ("n", pa.int64())])
_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])


class _Frequent:
    """Bit tables of the phrases that have been seen often enough: all of them, and those of the last cycle."""

    def __init__(self, known: np.ndarray, recent: np.ndarray):
        self.known, self.recent = known, recent

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = keys >> 3 & 8 * len(self.known) - 1
        byte, bit = places >> 3, (places & 7).astype(np.uint8)
        return (self.known[byte] >> bit & 1).astype(bool), (self.recent[byte] >> bit & 1).astype(bool)


def _split(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of the lower-cased texts: their number in a list of distinct words, that list, and the piece each stands in."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    kinds = _KINDS[data]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside]))
    encoded = words.cast(pa.string()).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, np.searchsorted(np.flatnonzero(kinds == 2), starts)


class _Slice:
    """The words of some texts in one language, and the keys of the phrases that start at each of them."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.ids, self.names, self.piece = _split(texts)
        seed = zlib.crc32(lang.encode() + b"\0")
        hashes = np.fromiter((zlib.crc32(name, seed) for name in self.names.cast(pa.binary()).to_pylist()), np.uint64, len(self.names))
        self.words = hashes[self.ids]

    def lengths(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the key of the phrase at each word, and whether it lies within one piece. A key ends in the length."""
        hashes = self.words
        for length in range(1, min(longest, len(self.ids)) + 1):
            if length > 1:
                hashes = hashes[:-1] * np.uint64(0x100000001B3) + self.words[length - 1 :]
            mixed = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
            keys = ((mixed ^ mixed >> np.uint64(29)) >> np.uint64(4) << np.uint64(3)).astype(np.int64) | length
            yield length, keys, self.piece[: len(keys)] == self.piece[length - 1 :]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values, which of them stands in each row, and how often each occurs; without sorting."""
    encoded = pa.array(values).dictionary_encode()
    own = encoded.indices.to_numpy()
    return encoded.dictionary.to_numpy(), own, np.bincount(own, minlength=len(encoded.dictionary))


def _count_keys(part: _Slice, with_words: bool, frequent: _Frequent | None, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are being counted."""
    known = recent = None
    for length, keys, whole in part.lengths(longest if frequent else 1):
        counted = None
        if length > 1:
            # a phrase is counted for one cycle after the later of its two parts became frequent
            counted = keys[whole & known[:-1] & known[1:] & (recent[:-1] | recent[1:])]
        elif with_words:
            counted = keys
        if counted is not None and len(counted):
            distinct, _, counts = _distinct(counted)
            yield pa.record_batch([distinct, counts], schema=_KEYS)
        if frequent is not None and length < longest:
            known, recent = frequent.look_up(keys)


def _count_phrases(lang: str, part: _Slice, frequent: _Frequent, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the frequent phrases, written out; no words at all are the phrase of length 0."""

    def counted(length: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        size = len(phrases)
        return pa.record_batch([pa.repeat(lang, size), phrases, pa.repeat(pa.scalar(length, pa.int32()), size), counts], schema=_PHRASES)

    yield counted(0, pa.array([""]), np.array([len(part.ids)]))
    for length, keys, whole in part.lengths(longest):
        at = np.flatnonzero(whole & frequent.look_up(keys)[0])
        distinct, own, counts = _distinct(keys[at])
        sample = np.empty(len(distinct), np.int64)
        sample[own] = at
        # phrases that share a key with another one are handed on one by one
        other = np.zeros(len(at), bool)
        for place in range(length):
            other |= part.ids[at + place] != part.ids[sample[own] + place]
        if other.any():
            counts = np.concatenate([counts - np.bincount(own[other], minlength=len(counts)), np.ones(other.sum(), np.int64)])
            sample = np.concatenate([sample, at[other]])
        words = [part.names.take(pa.array(part.ids[sample + place])) for place in range(length)]
        yield counted(length, pc.binary_join_element_wise(*words, " ") if length > 1 else words[0], counts)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Slice]]:
    """Texts of one language at a time, several together."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= SLICE_BYTES:
                yield from ((of, _Slice(of, texts)) for of, texts in held.items())
                held, size = {}, 0
    yield from ((of, _Slice(of, texts)) for of, texts in held.items())


def _bit_tables(reached: DataFrame, step: int, shards: int) -> _Frequent:
    """The phrases of ``reached`` as bits; at most ``MOST_BITS`` of each table come to the driver."""
    phrases, bits = reached.count(), LEAST_BITS
    while bits < min(MOST_BITS, phrases * PHRASE_BITS):
        bits *= 2
    place = F.shiftright("key", 3) % F.lit(bits) + 1  # bits are numbered from 1
    recent = F.when(F.col("step") >= step - shards, F.bitmap_bit_position("place"))
    tables = (
        reached.select(place.alias("place"), "step").groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("known"), F.bitmap_construct_agg(recent).alias("recent"))
    )
    known, recent = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for row in tables.toLocalIterator():
        start = (row["bucket"] - 1) * 4096
        for table, part in ((known, row["known"]), (recent, row["recent"])):
            table[start : start + 4096] |= np.frombuffer(part, np.uint8)
    return _Frequent(known, recent)


def _frequent_keys(texts: DataFrame, least: int, longest: int, shards: int) -> _Frequent:
    """Bit table of all phrases with ``least`` occurrences or more, and perhaps of some others, by cyclic scans of the shards."""
    spark = texts.sparkSession
    scans: list[str] = []
    reached, frequent, step = None, None, 0
    while True:
        shared = spark.sparkContext.broadcast(frequent)

        def count(batches: Iterator[pa.RecordBatch], with_words: bool = step < shards, shared=shared) -> Iterator[pa.RecordBatch]:
            for _, part in _slices(batches):
                yield from _count_keys(part, with_words, shared.value, longest)

        shard = texts.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(count, "key bigint, n bigint")
        scans.append(run_dir(spark, "phrase-counts"))
        shard.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(scans[-1])
        # the last scans, one for each shard, hold every document once
        sums = spark.read.schema("key bigint, n bigint").parquet(*scans[-shards:]).groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        now = sums.select("key", F.lit(step).alias("step"))
        if reached is not None:
            now = reached.unionByName(now).groupBy("key").agg(F.min("step").alias("step"))
        reached = checkpointed(now, "phrase-keys")
        if len(scans) >= shards:
            remove_own(spark, scans[-shards])
        step += 1
        frequent = _bit_tables(reached, step, shards)
        last = reached.where(F.col("key").bitwiseAND(F.lit(7)) < longest).agg(F.max("step")).first()[0]
        if step >= shards and (last is None or last < step - shards):
            break
    for scan in scans[1 - shards :] if shards > 1 else []:
        remove_own(spark, scan)
    return frequent


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5, shards: int = SHARDS) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f``: all phrases of up to ``longest`` words (7 at most) with ``least`` occurrences or more.

    The empty phrase (``words`` = 0) stands for all words of a language. Words are what blanks (space, tab) separate after A-Z
    have become lower case; a phrase doesn't reach across ``.,;:!?`` or the end of a line. Null texts have no
    words, and a null ``lang`` is ``und``.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "phrase-texts")
    (
        documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"))
        .where(F.col("text").isNotNull()).write.partitionBy("shard").parquet(folder)
    )
    texts = spark.read.schema("lang string, text string, shard int").parquet(folder)
    shared = spark.sparkContext.broadcast(_frequent_keys(texts, least, longest, shards))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in _slices(batches):
            yield from _count_phrases(lang, part, shared.value, longest)

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, words int, n bigint")
    found = checkpointed(counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f")).where(F.col("f") >= least), "frequent-phrases")
    remove_own(spark, folder)
    return found


def _joined(first: int | Column, length: Column) -> Column:
    return F.array_join(F.slice("_words", first, length), " ")


def surprise() -> Column:
    """floor(1000 a n / (l r)) of the columns of these names, exactly: products may pass 64 bits, decimals have 38 digits."""
    return F.expr(
        "(cast(1000 as decimal(4, 0)) * cast(a as decimal(16, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
    )


def mine_phrases(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, contained: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two parts), ``n`` (all words of
    the language) and ``score`` = floor(1000 a n / (l r)), at the cut with the lowest score. A phrase that lies
    in a longer one with at least ``contained`` percent of its occurrences is left out. Ties go to more occurrences, then to the phrase
    that sorts first; a corpus without frequent phrases gives no rows.
    """
    found = frequent_phrases(documents, least, longest)
    counts = found.where("words > 0").select("lang", "phrase", "f")
    phrases = found.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("_words"))
    cuts = phrases.withColumn("_cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "_cut", _joined(1, F.col("_cut")).alias("_left"), _joined(F.col("_cut") + 1, F.col("words") - F.col("_cut")).alias("_right")
    )
    left = counts.select("lang", F.col("phrase").alias("_left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("_right"), F.col("f").alias("r"))
    total = found.where("words = 0").select("lang", F.col("f").alias("n"))
    scored = (
        cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(total, "lang").withColumn("score", surprise())
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "_cut", "a", "l", "r", "n")).alias("_best"))
        .select("lang", "phrase", "_best.a", "_best.l", "_best.r", "_best.n", "_best.score")
    )
    # what holds for any longer phrase holds for one that is longer by a word
    shorter = F.explode(F.array(_joined(1, F.col("words") - 1), _joined(2, F.col("words") - 1))).alias("phrase")
    around = phrases.where("words > 2").select("lang", "a", shorter).groupBy("lang", "phrase").agg(F.max("a").alias("_around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(F.col("_around") * 100 < F.col("a") * contained, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
