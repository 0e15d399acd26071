"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A letter triple is bound into
one vector by multiplying the three, each rotated by its place; a text is the sum
(bundle) of its triples' vectors, and a language the sum of its texts' directions.
A text gets the language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.samples import FIT_ROWS, labelled_sample

DIMENSIONS = 1024
UNKNOWN = "und"

#: Most letter triples whose vectors a worker keeps (1 KB each).
REMEMBERED = 30_000


class Profiler:
    """Turns texts into hypervectors."""

    def __init__(self, seed: int = 11):
        self.seed = seed
        self._letters: dict[int, tuple[np.ndarray, ...]] = {}
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[int, int] = {}
        self._vectors = np.empty((1024, DIMENSIONS), np.int8)

    def _letter(self, code: int) -> tuple[np.ndarray, ...]:
        """A letter's vector, and the same rotated by one place and by two."""
        if code not in self._letters:
            signs = np.random.default_rng([self.seed, code]).integers(0, 2, DIMENSIONS)
            vector = (2 * signs - 1).astype(np.int8)
            self._letters[code] = (vector, np.roll(vector, 1), np.roll(vector, 2))
        return self._letters[code]

    def _row(self, triple: int) -> int:
        row = self._rows.get(triple)
        if row is None:
            row = self._rows[triple] = len(self._rows)
            if row == len(self._vectors):
                self._vectors = np.concatenate([self._vectors, np.empty_like(self._vectors)])
            first, second, third = triple >> 42, triple >> 21 & 0x1FFFFF, triple & 0x1FFFFF
            self._vectors[row] = self._letter(first)[2] * self._letter(second)[1] * self._letter(third)[0]
        return row

    def vector(self, text: str | None) -> np.ndarray | None:
        """The bundle of a text's letter triples; None for a text without letters.

        Case doesn't count, and what isn't a letter counts as one space.
        """
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        found, places = np.unique(codes, return_inverse=True)
        letters = np.array([code if chr(code).isalpha() else 32 for code in found.tolist()], np.uint64)
        if not (letters != 32).any():
            return None
        codes = np.concatenate([[32], letters[places], [32]]).astype(np.uint64)
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        triples, counts = np.unique(codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:], return_counts=True)
        if len(self._rows) > REMEMBERED:
            self._forget()
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(triples), 512):
            rows = [self._row(triple) for triple in triples[at : at + 512].tolist()]
            total += counts[at : at + 512].astype(np.float32) @ self._vectors[rows].astype(np.float32)
        return total


@dataclass(frozen=True)
class LanguageModel:
    """A unit vector for each learned language."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    seed: int

    def predict(self, text: str | None, profiler: Profiler | None = None) -> tuple[str, float]:
        """Language and cosine (0 if negative); ``und`` and 0 for a text without letters.

        ``profiler`` has the model's seed; one that is used for many texts remembers letter triples.
        """
        vector = (profiler or Profiler(self.seed)).vector(text)
        length = 0.0 if vector is None else float(np.linalg.norm(vector))
        if not length or not self.languages:
            return UNKNOWN, 0.0
        cosines = self.vectors @ vector / length
        best = int(np.argmax(cosines))
        return self.languages[best], min(1.0, max(0.0, float(cosines[best])))


def fit_languages(documents: DataFrame, rows: int = FIT_ROWS, seed: int = 11) -> LanguageModel:
    """Learn one vector for each ``lang`` value from ``text`` of at most about ``rows`` documents.

    Documents with a null ``lang`` or no letters teach nothing.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        profiler = Profiler(seed)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                vector = profiler.vector(text.as_py())
                if vector is not None and vector.any():
                    total = sums.setdefault(lang.as_py(), np.zeros(DIMENSIONS))
                    total += vector / np.linalg.norm(vector)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()), "total": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))}
        )

    totals = (
        labelled_sample(documents, documents, "lang", rows)
        .mapInArrow(bundle, "lang string, total array<double>")
        .select("lang", F.posexplode("total").alias("place", "part"))
        .groupBy("lang", "place").agg(F.sum("part").alias("part"))
        .toPandas()
    )
    table = totals.pivot(index="lang", columns="place", values="part").sort_index() if len(totals) else None
    if table is None:
        return LanguageModel((), np.empty((0, DIMENSIONS), np.float32), seed)
    vectors = table.to_numpy()
    return LanguageModel(tuple(table.index), (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32), seed)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang string, score double>`` for a text column.

    Null texts and texts without a letter get ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiler = Profiler(model.seed)  # its memory is free again when the task ends, while the worker lives on
        for texts in batches:
            found = [model.predict(text.as_py(), profiler) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
            )

    return identify(text)
