"""Aligned tokens of two tokenizers against a plain loop over all pairs of tokens."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weekcast.llm.alignment import align_documents
from weekcast.llm.bpe import read_ranks
from weekcast.llm.jobs import tokenizer_file


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters = _byte_letters()

    def b_bytes(i: int) -> bytes:
        return bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, of):
        ends, end = [], 0
        for i in ids:
            ends.append((i, end, end + len(of(i))))
            end += len(of(i))
        return ends

    links, groups = {}, {}
    for doc, text in rows:
        a = b = []
        if text:
            a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
            a_bytes = lambda i: bytes(letters[c] for c in a_model.id_to_token(i))
            if not b"".join(map(a_bytes, a)) == b"".join(map(b_bytes, b)) == (" " + text).encode():
                a = b = []
        left, right = (spans(a, a_bytes), spans(b, b_bytes)) if a else ([], [])
        links[doc] = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
        cuts = sorted({e for *_, e in left} & {e for *_, e in right})
        said, start = [], 0
        for cut in cuts:
            said.append("|".join(",".join(str(i) for i, _, e in side if start < e <= cut) for side in (left, right)))
            start = cut
        groups[doc] = (len(a), len(b), len(cuts), hashlib.sha256(";".join(said).encode()).hexdigest() if a else "")
    counts = Counter(pair for own in links.values() for pair in own)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return {
        doc: (*groups[doc][:3], len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), groups[doc][3])
        for doc, own in links.items()
    }


@pytest.mark.parametrize("part_pairs", [4_000_000, 60])
def test_alignment_equals_a_plain_loop(spark, part_pairs):
    # made-up texts with odd signs; those with U+2581 or a decomposable sign may not survive a tokenizer
    texts = [
        None, "", " ", "a", "Hello world, hello tokens!", "  two  spaces\n\nand lines\t", "naïve café 漢字かな 🙂🙃", "<|endoftext|> <s> <unk> </s>", "▁odd",
        "12,345.67 ½ ﬁ", "The the THE unbelievable antidisestablishmentarianism", "\x00\x1c\x85", "xyz" * 300,
    ]
    rows = list(enumerate(texts)) + [(100 + i, "Hello world, hello tokens!") for i in range(20)]
    df = spark.createDataFrame([(i, t, 1, b"x") for i, t in rows], "doc_id bigint, text string, copies int, links binary")
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        found = align_documents(df, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), file.read(), part_pairs).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == _expected(rows) and len(found) == len(rows)


def test_no_documents(spark):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_documents(empty, ranks, model).count() == 0
    only_null = align_documents(empty.union(spark.range(3).select("id", F.lit(None).cast("string"))), ranks, model)
    assert [tuple(r[1:]) for r in only_null.collect()] == [(0, 0, 0, 0, 0, 0, "")] * 3
