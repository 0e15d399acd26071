"""Token ids of documents in raw binary files, with keyed access.

A store is a folder of shards. A shard has the ids of its documents one after another, as little-endian
unsigned numbers of two or four bytes, and an index beside them: a minimal perfect hash gives each key a slot of its own,
which holds a fingerprint of the key and where the document's ids lie. Shards follow
one another in the order of keys; a manifest lists them.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Documents in a shard, about.
SHARD_ROWS = 20_000

#: Words whose ids a worker remembers.
REMEMBERED = 500_000

_MANIFEST = "shard int, path string, documents long, tokens long, first_key long, last_key long"


def _mix(keys: np.ndarray, salt: int) -> np.ndarray:
    x = keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % (1 << 64))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys.

    Each level is a bit field; keys that hit a bit alone stay there, the others go on to the next level. A key's
    slot is the number of bits set before its own, over all levels.
    """

    levels: list[np.ndarray]
    before: list[np.ndarray]

    @classmethod
    def of_levels(cls, levels: list[np.ndarray]) -> PerfectHash:
        """From bit fields (boolean arrays)."""
        before, total = [], 0
        for level in levels:
            ranks = total + np.concatenate([[0], np.cumsum(level)])
            before.append(ranks[:-1])
            total = int(ranks[-1])
        return cls(levels, before)

    @classmethod
    def build(cls, keys: np.ndarray, room: float = 1.5) -> PerfectHash:
        """For distinct keys."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = max(1, int(room * len(keys)))
            places = (_mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls.of_levels(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that wasn't there at the start gets any slot, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for k, (level, before) in enumerate(zip(self.levels, self.before, strict=True)):
            places = (_mix(keys[left], k) % np.uint64(len(level))).astype(np.int64)
            hit = level[places]
            out[left[hit]] = before[places[hit]]
            left = left[~hit]
        return out


class WordEncoder:
    """Encodes whole texts with a tokenizer that never joins anything across white space, and remembers words.

    If the tokenizer's own rules lower the case, words that differ in it are remembered once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known: dict[bytes, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self._fold = bytes.lower if normalizer is not None and normalizer.normalize_str("A") == "a" else bytes

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """Ids of each text, followed by ``end``, as little-endian numbers."""
        split = [self._fold((text or "").encode("utf-8", "replace")).split() for text in texts]
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        whole = {word: self._parts(word) for words in split for word in words if word not in known}
        new = list({part for parts in whole.values() for part in parts if part not in known})
        found = self.tokenizer.encode_batch_fast([part.decode() for part in new], add_special_tokens=False)
        known.update((part, np.array(x.ids, self.kind).tobytes()) for part, x in zip(new, found, strict=True))
        known.update({word: b"".join(map(known.__getitem__, parts)) for word, parts in whole.items()})
        last = np.array([end], self.kind).tobytes()
        return [b"".join([*map(known.__getitem__, words), last]) for words in split]

    @staticmethod
    def _parts(word: bytes) -> tuple[bytes, ...]:
        """A word and the signs after it, which are always encoded apart from letters."""
        core = word.rstrip(b".,;:!?*$%&#")
        return (core, word[len(core) :]) if len(core) < len(word) and core[-1:].isalpha() else (word,)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given by a path or an address such as ``hdfs://`` or ``file://``."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_ids(documents: DataFrame, folder: str, tokenizer: str, end: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Encode ``text`` of all documents and write a store into a new folder; returns its manifest.

    ``tokenizer`` is the contents of a ``tokenizers`` file; no special tokens are added but ``end`` after each document.
    Documents lie in the order of ``doc_id``, those without an id first. Null texts are empty. Of documents with the same id the first one
    is found by key; a scan gives them all. ``folder`` must be reachable by all executors. A task that is repeated writes files
    of its own; the manifest names those that count.
    """
    shards = max(-(-documents.count() // shard_rows), documents.sparkSession.sparkContext.defaultParallelism)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, system = _encoder(tokenizer), None
        keys: list[pa.Array] = []
        lengths: list[int] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if system is None:
                system, base = _open(folder)
                system.create_dir(base, recursive=True)
                shard = TaskContext.get().partitionId()
                name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
                file = system.open_output_stream(f"{base}/{name}.ids", compression=None)
            for at in range(0, batch.num_rows, 256):
                for ids in encoder.encode(batch["text"].slice(at, 256).to_pylist(), end):
                    file.write(ids)
                    lengths.append(len(ids) // encoder.kind.itemsize)
            keys.append(batch["doc_id"])
        if system is None:
            return
        file.close()
        all_keys = pa.chunked_array(keys).combine_chunks()
        valid, key = all_keys.is_valid().to_numpy(zero_copy_only=False), all_keys.fill_null(0).to_numpy()
        length = np.array(lengths, np.int64)
        offset = np.cumsum(length) - length
        first = np.flatnonzero(valid & np.concatenate([[True], (key[1:] != key[:-1]) | ~valid[:-1]]))
        table = PerfectHash.build(key[first])
        record = np.empty(len(first), np.int64)
        record[table.slots(key[first])] = first
        with system.open_output_stream(f"{base}/{name}.index", compression=None) as out:
            packed = io.BytesIO()
            np.savez(
                packed, key=key, valid=valid, offset=offset, length=length, record=record, fingerprint=_mix(key[record], 99).astype(np.uint32),
                levels=np.packbits(np.concatenate([np.empty(0, bool), *table.levels])), sizes=np.array([len(x) for x in table.levels], np.int64), width=encoder.kind.itemsize,
            )
            out.write(packed.getvalue())
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "path": [name], "documents": [len(key)], "tokens": [int(length.sum())],
            "first_key": pa.array(key[first][:1] if len(first) else [None], pa.int64()), "last_key": pa.array(key[first][-1:] if len(first) else [None], pa.int64()),
        })

    ordered = documents.select("doc_id", "text").repartitionByRange(shards, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return documents.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


class Shard:
    """A shard of a store, opened for reading."""

    def __init__(self, folder: str, name: str):
        system, base = _open(folder)
        with system.open_input_stream(f"{base}/{name}.index", compression=None) as file:
            saved = np.load(io.BytesIO(file.read()))
            self.parts = {k: saved[k] for k in saved.files}
        sizes = self.parts["sizes"]
        bits = np.unpackbits(self.parts["levels"], count=int(sizes.sum())).astype(bool)
        self.table = PerfectHash.of_levels(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [])
        self.file = system.open_input_file(f"{base}/{name}.ids")
        self.kind = np.dtype(f"<u{int(self.parts['width'])}")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key's record, or -1."""
        slots = self.table.slots(keys)
        known = slots >= 0
        known[known] = self.parts["fingerprint"][slots[known]] == _mix(keys[known], 99).astype(np.uint32)
        out = np.full(len(keys), -1, np.int64)
        out[known] = self.parts["record"][slots[known]]
        return out

    def ids(self, record: int) -> np.ndarray:
        """Token ids of a record."""
        start, n = int(self.parts["offset"][record]), int(self.parts["length"][record])
        return np.frombuffer(self.file.read_at(n * self.kind.itemsize, start * self.kind.itemsize), self.kind)


def look_up(spark: SparkSession, folder: str, key: int) -> np.ndarray | None:
    """Ids of one document, or None: the manifest tells the shard, the shard's hash the place."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    for row in manifest.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).orderBy("shard").collect():
        shard = Shard(folder, row["path"])
        record = int(shard.find(np.array([key], np.int64))[0])
        if record >= 0:
            return shard.ids(record)
    return None


def read_summaries(manifest: DataFrame, folder: str) -> DataFrame:
    """Read all documents of a store back, each by its key.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian
    unsigned numbers of four bytes). The index is looked up for every key; documents without a key of their own are read in place.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    shards = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).select("shard", "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                shard = Shard(folder, name)
                key, valid = shard.parts["key"], shard.parts["valid"]
                found = shard.find(key)
                again = np.concatenate([[False], (key[1:] == key[:-1]) & valid[:-1]])
                records = np.where(valid & ~again, found, np.arange(len(key)))
                for at in range(0, len(key), 4096):
                    own = records[at : at + 4096]
                    crc = [zlib.crc32(shard.ids(int(record)).astype("<u4").tobytes()) for record in own]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(key[at : at + 4096], pa.int64(), mask=~valid[at : at + 4096]),
                        "start": pa.array(start + shard.parts["offset"][own]), "n_tokens": pa.array(shard.parts["length"][own]), "ids_crc32": pa.array(crc, pa.int64()),
                    })

    return shards.repartition(max(1, manifest.count()), "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
