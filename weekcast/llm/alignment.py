"""Aligning the tokens that two tokenizers make of the same texts.

Each distinct text is tokenised and aligned once, however many documents hold it, and counts with the number of its
documents in the corpus-wide counts of token pairs. Tokens are linked where their bytes overlap, and the places at which
tokens of both kinds end cut a text into groups that say the same in both vocabularies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.bpe import SPLIT_PATTERN, parse_ranks
from weekcast.session import checkpointed, remove_own, run_dir

#: Bytes of text that are aligned at once in a task.
SLICE_BYTES = 1 << 20
#: Pairs whose counts are sent to all tasks at once (13 bytes each); with more pairs, the links are read again for each part.
PART_PAIRS = 4_000_000

_ALIGNED = "text_key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>"
_ALIGNED_ARROW = pa.schema([
    ("text_key", pa.binary()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups_sha256", pa.string()), ("links", pa.list_(pa.int64())),
])


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a piece vocabulary (B)."""

    def __init__(self, ranks: bytes, model: bytes):
        """``ranks``: the rank file of A; ``model``: the SentencePiece model of B, which puts a space before a text."""
        import sentencepiece
        import tiktoken

        known = parse_ranks(ranks)
        self.a = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            self.a_bytes[rank] = token
        ids = range(self.b.get_piece_size())
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in ids
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        # each id as digits with the sign that may follow it
        count = max(len(self.a_bytes), len(self.b_bytes))
        self.count = count
        self.digits = [b"%d%c" % (i, sign) for sign in b",|;" for i in range(count)]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both kinds, or none if either doesn't give back the text's bytes after a space."""
        whole = " " + text
        a, b = self.a.encode_ordinary(whole), self.b.encode(text)
        data = whole.encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != data or b"".join(map(self.a_bytes.__getitem__, a)) != data:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """For each text: its tokens A and B, groups, the digest of the groups, and its links as pairs of ids."""
        found = [(place, tokens) for place, text in enumerate(texts) if text and (tokens := self.tokens(text)) is not None]
        out = [(0, 0, 0, "", np.empty(0, np.int64))] * len(texts)
        if not found:
            return out
        # all texts in a row: their ends are common to both kinds of tokens
        a, b = (np.concatenate([tokens[kind] for _, tokens in found]) for kind in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_starts, b_starts = a_ends - self.a_sizes[a], b_ends - self.b_sizes[b]
        # the tokens B that share bytes with each token A follow one another
        first = np.searchsorted(b_ends, a_starts, "right")
        linked = np.searchsorted(b_starts, a_ends, "left") - first
        before = np.concatenate([[0], np.cumsum(linked)])
        partner = np.arange(before[-1]) + np.repeat(first - before[:-1], linked)
        links = np.repeat(a, linked) << 32 | b[partner]
        # groups end where tokens of both kinds do
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_before, b_before = (np.concatenate([[0], np.cumsum(np.bincount(group, minlength=len(ends)))]) for group in (a_group, b_group))
        # written down, a group's tokens A come first, then its tokens B
        a_last, b_last = np.append(a_group[1:] != a_group[:-1], True), np.append(b_group[1:] != b_group[:-1], True)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + b_before[a_group]] = a + self.count * a_last
        written[np.arange(len(b)) + a_before[b_group + 1]] = b + 2 * self.count * b_last
        a_from = b_from = group_from = 0
        for place, (own_a, own_b) in found:
            a_to, b_to = a_from + len(own_a), b_from + len(own_b)
            group_to = a_group[a_to - 1] + 1
            signs = b"".join(map(self.digits.__getitem__, written[a_from + b_from : a_to + b_to].tolist()))
            digest = hashlib.sha256(signs[:-1]).hexdigest()
            out[place] = (len(own_a), len(own_b), int(group_to - group_from), digest, links[before[a_from] : before[a_to]])
            a_from, b_from, group_from = a_to, b_to, group_to
        return out


def _portions(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, since the links of a whole batch take up much memory."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows))


def text_key(text: Column) -> Column:
    """What stands for a text once it has been told from all others."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def align_texts(documents: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Every distinct text of ``documents``, aligned once: ``text_key``, ``copies``, measures, and ``links`` (A's id << 32 | B's id)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_pylist()
            start = size = 0
            for end, own in enumerate(sizes, 1):
                size += own
                if size < SLICE_BYTES and end < len(sizes):
                    continue
                part = batch.slice(start, end - start)
                rows = aligner.align(part["text"].to_pylist())
                n_a, n_b, n_groups, digests, links = zip(*rows, strict=True)
                offsets = np.concatenate([[0], np.cumsum([len(own) for own in links])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(links)))
                columns = [part["text_key"], part["copies"], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(n_groups, pa.int64()), pa.array(digests, pa.string()), lists]
                yield pa.record_batch(columns, schema=_ALIGNED_ARROW)
                start, size = end, 0

    distinct = documents.where(F.col("text") != "").groupBy("text").agg(F.count("*").alias("copies"))
    return distinct.select(text_key(F.col("text")).alias("text_key"), "copies", "text").mapInArrow(align, _ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` (links in all documents) and ``best`` (whether no other token A is linked with its token B more often)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            links = batch["links"]
            pairs = links.flatten().dictionary_encode()
            weights = np.repeat(batch["copies"].to_numpy(), links.value_lengths().to_numpy())
            # sums of whole numbers are exact up to 2^53
            counts = np.bincount(pairs.indices.to_numpy(), weights=weights, minlength=len(pairs.dictionary)).astype(np.int64)
            yield pa.record_batch([pairs.dictionary, pa.array(counts)], ["pair", "n"])

    counted = aligned.select("copies", "links").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))  # as many rows as there are tokens A, at most
    return counted.withColumn("best", F.col("n") == F.max("n").over(of_b))


def _measure(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``text_key``, ``n_best`` and ``count_sum`` of the texts over their links found in ``pairs``, a bounded part of all."""
    part = pairs.orderBy("pair").toArrow()
    keys, n, best = part["pair"].to_numpy(), part["n"].to_numpy(), np.asarray(part["best"].to_numpy(zero_copy_only=False), bool)
    shared = aligned.sparkSession.sparkContext.broadcast((keys, n, best))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in _portions(batches):
            lists = batch["links"]
            links = lists.flatten().dictionary_encode()
            wanted = links.dictionary.to_numpy()
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            hit = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
            own = links.indices.to_numpy()
            before = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])

            def total(values: np.ndarray) -> pa.Array:
                sums = np.concatenate([[0], np.cumsum(values[own])])
                return pa.array(sums[before[1:]] - sums[before[:-1]])

            counts = np.where(hit, n[at], 0) if len(keys) else np.zeros(len(wanted), np.int64)
            bests = (hit & best[at]).astype(np.int64) if len(keys) else counts
            yield pa.record_batch([batch["text_key"], total(bests), total(counts)], ["text_key", "n_best", "count_sum"])

    return aligned.select("text_key", "links").mapInArrow(measure, "text_key binary, n_best bigint, count_sum bigint")


def align_documents(documents: DataFrame, ranks: bytes, model: bytes, part_pairs: int = PART_PAIRS) -> DataFrame:
    """How the tokens A and B of each document go together: one row for each row of ``documents``.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent one of its token
    B, ties included), ``count_sum`` (corpus-wide counts of the pairs, summed over links) and ``groups_sha256``. Texts that are
    null or empty, and those that a tokenizer changes, have no tokens: zeros and an empty digest.
    """
    spark = documents.sparkSession
    aligned = checkpointed(align_texts(documents, ranks, model), "aligned")
    pairs = checkpointed(count_pairs(aligned), "pairs")
    parts = -(-max(1, pairs.count()) // part_pairs)
    of_part = F.pmod(F.xxhash64("pair"), F.lit(parts))
    measured = run_dir(spark, "links")
    for part in range(parts):
        _measure(aligned, pairs.where(of_part == part)).write.mode("append").parquet(measured)
    sums = spark.read.schema("text_key binary, n_best bigint, count_sum bigint").parquet(measured)
    sums = sums.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    texts = checkpointed(aligned.select("text_key", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "groups_sha256").join(sums, "text_key"), "aligned-texts")
    remove_own(spark, measured)
    zeros = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    # copies of one text may be a large share of the documents: adaptive execution splits their partition
    return documents.select("doc_id", text_key(F.col("text")).alias("text_key")).join(texts, "text_key", "left").select(
        "doc_id", *zeros, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
