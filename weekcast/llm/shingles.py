"""Word shingles and SetSketch registers of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORDS = 5
REGISTERS = 128

#: Registers hold floor(1 - log_BASE(x)) of the smallest of exponentially spread values; RATE sets where counting starts.
BASE = 1.001
RATE = 20.0
TOP = 65_534

_RANDOM = np.random.default_rng(29)
_LETTERS = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_STEP, _PLACES = np.uint64(0x9E3779B97F4A7C15), _RANDOM.integers(1, 1 << 63, WORDS, dtype=np.uint64) * 2 + 1
_FACTORS = _RANDOM.integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * 2 + 1
_OFFSETS = _RANDOM.integers(1, 1 << 63, REGISTERS, dtype=np.uint64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, 1 << 16)
        inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
        _POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _STEP)]), dtype=np.uint64)
        _INVERSES = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, inverse)]), dtype=np.uint64)
    return _POWERS[:n], _INVERSES[:n]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit number for each word: a run without ASCII white space, A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    powers, inverses = _powers(len(data))
    blank = np.concatenate([[True], _BLANK[data], [True]])
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[data] * powers, dtype=np.uint64)])
    return _mix((sums[ends] - sums[starts]) * inverses[starts]) if len(starts) else np.empty(0, np.uint64)


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct numbers of a text's runs of ``words`` words.

    A text with fewer words is one shingle; one without words, or null, has none.
    """
    each = word_hashes(text or "")
    if not len(each):
        return each
    width = min(words, len(each))
    total = np.full(len(each) - width + 1, np.uint64(width))
    for place in range(width):
        total = total + each[place : len(each) - width + 1 + place] * _PLACES[place]
    return np.unique(_mix(total))


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set: mergeable by their maximum, and alike in sets that are alike."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 256):
        np.minimum(least, (shingles[at : at + 256, None] * _FACTORS + _OFFSETS).min(0), out=least)
    spread = -np.log1p(-(least.astype(float) + 1) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(spread, 1e-300)) / np.log(BASE)), 0, TOP).astype(np.uint16)


@dataclass(frozen=True)
class Estimate:
    """Similarity of two sets by maximum likelihood over a grid, with its standard error."""

    similarity: np.ndarray
    error: np.ndarray


_GRID = np.linspace(0, 1, 101)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> Estimate:
    """Jaccard similarity of pairs of sets from their registers (a row each) and sizes.

    The numbers of registers in which the first is larger, smaller or equal follow a multinomial law whose
    chances depend on the similarity alone once the sizes are known.
    """
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    most = np.minimum(share_a, share_b) / np.maximum(share_a, share_b)
    similarity = _GRID[None, :] * most
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more_a, more_b = chance(share_a - share_b * similarity), chance(share_b - share_a * similarity)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    likelihood = above * log(more_a) + below * log(more_b) + (REGISTERS - above - below) * log(1 - more_a - more_b)
    best = np.take_along_axis(similarity, likelihood.argmax(1)[:, None], 1)[:, 0]
    return Estimate(best, np.sqrt(np.maximum(best * (1 - best), 0.01) / REGISTERS))


def register_rows(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Registers of a binary column as a matrix."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint16).reshape(-1, REGISTERS)
