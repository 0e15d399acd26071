"""Phrase mining against a version that counts every phrase in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from weekcast.llm import phrases
from weekcast.llm.phrases import mine_phrases


def _expected(rows: list[tuple[str | None, str | None]], least: int, longest: int = 5, top: int = 2000) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= found[p[i : i + n]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, cut = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def _mined(spark, rows, **settings):
    df = spark.createDataFrame([(i, text, lang, 1, "x") for i, (lang, text) in enumerate(rows)], "doc_id bigint, text string, lang string, n int, phrase string")
    return sorted(tuple(row) for row in mine_phrases(df, **settings).collect())


def test_phrases_equal_a_full_count(spark):
    rng = random.Random(5)
    words = ["a", "B", "c", "dé", "É", "漢", "x\xa0y", "'s", "Ab"]
    # made-up texts of few words, with odd signs between them
    texts = ["".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t", "  ", ". ", "\n", ",", "\x0b"]) for _ in range(rng.randint(0, 40))) for _ in range(150)]
    rows = [(rng.choice(["en", "fr", "und", None]), text) for text in texts] + [("en", None), ("en", ""), ("fr", " .\n "), ("en", "a B c dé " * 2000)]
    rows += [("fr", "one text that has many copies of itself")] * 30
    assert _mined(spark, rows, least=8) == _expected(rows, 8)
    assert _mined(spark, rows, least=5, top=7, longest=3) == _expected(rows, 5, 3, 7)


def test_no_rows_without_frequent_phrases(spark):
    assert _mined(spark, [("en", "a b c"), (None, None)]) == []
    assert mine_phrases(spark.createDataFrame([], "doc_id bigint, text string, lang string")).count() == 0


def test_phrases_that_share_a_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(phrases.zlib, "crc32", lambda data, seed=0: 7)  # every word has the same hash
    every = np.full(16, 255, np.uint8)
    found: Counter = Counter()
    for batch in phrases._count_phrases("en", phrases._Slice("en", [b"a b a b c", b"c b a"]), phrases._Frequent(every, every), 2):
        for phrase, n in zip(batch["phrase"].to_pylist(), batch["n"].to_pylist(), strict=True):
            found[phrase] += n
    assert found == {"": 8, "a": 3, "b": 3, "c": 2, "a b": 2, "b a": 2, "b c": 1, "c b": 1}


def test_large_counts_are_exact(spark):
    from pyspark.sql import functions as F

    a, n, left, right = 9_000_000_000_001, 70_000_000_000_003, 12_345_678_901_234, 98_765_432_109_876
    found = spark.range(1).select(F.lit(a).alias("a"), F.lit(n).alias("n"), F.lit(left).alias("l"), F.lit(right).alias("r"))
    assert found.select(phrases.surprise()).first()[0] == 1000 * a * n // (left * right)
    assert pa.types.is_int64(found.select(phrases.surprise().alias("s")).toArrow()["s"].type)
