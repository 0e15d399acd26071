"""Byte-level BPE: encoding with a transducer over the vocabulary's trie, and streaming decoding.

A rank file lists a byte string and its rank (the token id) per line. BPE merges
the adjacent pair of lowest rank until none is left. Two facts make that a
finite-state job:

* a token sequence is the BPE encoding of its bytes exactly when each adjacent
  pair of tokens is the encoding of the pair's own bytes;
* so, after every byte, one single token can end there, whatever follows.

The transducer reads the longest token that may follow the one before it, and goes back
to a shorter one where nothing may follow. By the second fact a place that has been left
once need never be tried again, so the work grows with the length of the text. Only the pairs
of tokens that were compared, and short words, are remembered, both up to a bound.
"""

from __future__ import annotations

import base64
import codecs
import itertools
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Most words and most token pairs that one worker remembers; beyond it the memory starts anew.
REMEMBERED = 150_000

#: Bytes with which the search for a token begins; where they lead is remembered.
BEGINNING = 4

NEVER = 1 << 60


def read_ranks(path: str) -> bytes:
    """The contents of a rank file, to hand to the functions below."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(contents: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: lines of base64 bytes and a rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in contents.splitlines() if line)}


class Transducer:
    """Encodes byte strings by a rank table."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = REMEMBERED):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.remembered = remembered
        self._most = max(map(len, ranks), default=0)
        self._pairs: dict[int, bool] = {}
        self._begun: dict[bytes, tuple[int | None, int]] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, int, int]]] = {}
        self._children: dict[int, int] = {}
        self._complete: dict[int, int] = {}
        self._shorter: dict[int, int] = {}
        nodes = 1
        for token, rank in ranks.items():
            if len(token) > 1 and self.merge(token) != [rank]:
                continue  # no sequence of merges makes it
            node = 0
            for byte in token:
                child = self._children.get(node << 8 | byte)
                if child is None:
                    child = self._children[node << 8 | byte] = nodes
                    nodes += 1
                node = child
            self._complete[node] = rank
        for rank in self._complete.values():
            self._shorter[rank] = self._longest(self.tokens[rank][:-1], 0)

    def _longest(self, data: bytes, at: int) -> int:
        """The longest token that ``data`` has at a place, or -1 at its end."""
        known = self._begun.get(data[at : at + BEGINNING])
        if known is None:
            if len(self._begun) >= self.remembered // 4:
                self._begun.clear()
            known = self._begun[data[at : at + BEGINNING]] = self._walk(0, -1, data[at : at + BEGINNING])
        node, found = known
        return found if node is None else self._walk(node, found, data[at + BEGINNING : at + self._most])[1]

    def _walk(self, node: int | None, found: int, data: bytes) -> tuple[int | None, int]:
        """Follow the trie from a node: where it ends (None if it has no such branch), and the last token met."""
        child_of, complete_of = self._children.get, self._complete.get
        for byte in data:
            node = child_of(node << 8 | byte)
            if node is None:
                break
            found = complete_of(node, found)
        return node, found

    def _merged(self, data: bytes, until: int = 1) -> list[bytes]:
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def merge(self, data: bytes) -> list[int]:
        """Merge by rank, straight from the definition; for short strings."""
        return [self.ranks[part] for part in self._merged(data)]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """The parts that lie at one end of a token while it is merged: bytes, rank that makes it, rank that ends it."""
        known = self._edges.get((token, side))
        if known is None:
            part, ends, known = self.tokens[token], NEVER, []
            while True:
                made = self.ranks[part] if len(part) > 1 else -1
                known.append((part, made, ends))
                if len(part) == 1:
                    break
                part, ends = self._merged(part, 2)[side], made
            self._edges[token, side] = known
        return known

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two: no merge crosses from one into the other."""
        if left < 0:
            return True
        pair = left << 32 | right
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) >= self.remembered:
                self._pairs.clear()
            rank_of = self.ranks.get
            known = True
            for a, a_made, a_ends in self._edge(left, 1):
                for b, b_made, b_ends in self._edge(right, 0):
                    # both parts must exist at once; of equal merges the leftmost comes first
                    if a_made < b_ends and b_made < a_ends and (rank := rank_of(a + b)) is not None and rank < a_ends and rank <= b_ends:
                        known = False
            self._pairs[pair] = known
        return known

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece of text."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        tokens, shorter, pairs, may_follow = self.tokens, self._shorter, self._pairs, self._may_follow
        out: list[int] = []
        left: set[int] = set()  # places after which no token may follow
        at, before, token = 0, -1, self._longest(data, 0)
        while at < len(data):
            while token >= 0:
                end = at + len(tokens[token])
                if end not in left:
                    known = pairs.get(before << 32 | token)
                    if may_follow(before, token) if known is None else known:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at, before, token = end, token, self._longest(data, end)
            elif out:
                left.add(at)
                token = out.pop()
                at -= len(tokens[token])
                before = out[-1] if out else -1
            else:
                raise ValueError("the rank table lacks a single byte")
        return out


class _Words(dict):
    """Packed token ids of words that follow a space, made when first asked for.

    Signs after a letter are a piece of their own, so a word is encoded once, whatever signs follow it.
    """

    def __init__(self, pack: Callable[[str], bytes], remembered: int):
        self.pack, self.remembered = pack, remembered
        self._signs: dict[str, bytes] = {}

    def _with_signs(self, core: str, signs: str) -> bytes:
        own = self._signs.get(signs)
        if own is None:
            own = self.pack(signs)
            if len(signs) <= 3:  # a few hundred at most
                self._signs[signs] = own
        return self[core] + own

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,;:!?")
        if len(core) < len(word) and core[-1:].isalpha():
            return self._with_signs(core, word[len(core) :])
        ids = self.pack(" " + word)
        if len(word) <= 40:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Splits texts by a pattern and encodes every piece by itself."""

    def __init__(self, contents: bytes, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED):
        self.transducer = Transducer(parse_ranks(contents), remembered)
        self.pieces = regex.compile(pattern)
        self._words = _Words(self._pack, remembered)
        # With the standard pattern a piece always starts at a space before a visible sign, so that words can be remembered.
        self.words = re.compile(r" (?=\S)") if pattern == SPLIT_PATTERN else None

    def _pack(self, text: str) -> bytes:
        encode = self.transducer.encode
        if self.words is not None and text.isascii() and text[1:].isalpha() and text[0] == " ":  # one piece
            return array("i", encode(text.encode())).tobytes()
        return array("i", itertools.chain.from_iterable(encode(piece.encode()) for piece in self.pieces.findall(text))).tobytes()

    def packed(self, text: str) -> bytes:
        """Token ids of a whole text, as the bytes of an ``int32`` array."""
        if self.words is None:
            return self._pack(text)
        first, *words = self.words.split(text)
        return b"".join([self._pack(first), *map(self._words.__getitem__, words)])

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        return np.frombuffer(self.packed(text), np.int32).tolist()


class StreamDecoder:
    """Turns token ids that arrive in portions into text; a character may be cut anywhere.

    Bytes that aren't UTF-8 become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids) -> str:
        """Text that is complete after these ids."""
        return self._utf8.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def finish(self) -> str:
        """What is left at the end of a text; the decoder is then ready for another."""
        rest = self._utf8.decode(b"", True)
        self._utf8.reset()
        return rest


@lru_cache(maxsize=2)
def _encoder(contents: bytes, pattern: str) -> TextEncoder:
    return TextEncoder(contents, pattern)


@lru_cache(maxsize=2)
def _tokens(contents: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(contents).items()}


def encode_text(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (``array<int>``) of a text column; a null or empty text has none.

    ``ranks`` is what :func:`read_ranks` returns. No special tokens are added or
    recognised: their names in a text are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks, pattern)
        ids, ends = bytearray(), [0]  # one buffer, since a batch may hold tens of millions of ids
        for text in texts:
            ids += encoder.packed(text.as_py() or "")
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    # so that a query which uses the ids twice doesn't encode twice
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, ranks: bytes, portion: int = 4096) -> Column:
    """Text of an ``array<int>`` column of token ids, decoded ``portion`` ids at a time; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        decoder = StreamDecoder(_tokens(ranks))
        out = []
        for row in lists:
            own = row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else []
            parts = [decoder.feed(own[at : at + portion]) for at in range(0, len(own), portion)]
            out.append("".join([*parts, decoder.finish()]))
        return pa.array(out, pa.string())

    return decode(ids)
