"""Operators on texts: against a library, a brute-force version, or held-out rows."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weekcast.llm import jobs
from weekcast.llm.buckets import sifted
from weekcast.llm.bpe import SPLIT_PATTERN, StreamDecoder, TextEncoder, decode_ids, encode_text, parse_ranks, read_ranks
from weekcast.llm.html_text import example_pages, extract_text, fit_extractor, parse
from weekcast.llm.id_store import PerfectHash, look_up, read_summaries, write_ids
from weekcast.llm.language import DIMENSIONS, Profiler, fit_languages, identify_language
from weekcast.llm.mixing import mix_sources, word_count
from weekcast.llm.near_duplicates import group_near_duplicates
from weekcast.llm.quality import fit_quality, score_quality
from weekcast.llm.samples import labelled_sample
from weekcast.llm.toxicity import fit_toxicity, maximal_segments, score_text

# Made-up texts with odd signs, for exact comparisons.
ODD = ["", " ", "a", "it's  two\n\nlines ", "日本語のテキスト", "é ́x", "x" * 3000, "a\tb\x0bc d\x1ce", "12,345.67 ½ Ⅷ", "🙂🙃 ok!!", "<|endoftext|> THE End's"]


def _strings(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["a", "th", "ing", " ", "  ", "\n", "é", "ß", "漢", "1", "23", "'s", "!!", "𝒳", "́", "\xa0", "\x1c", "Σ", "aaaa", "-"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_transducer_encodes_like_the_library(ranks):
    import tiktoken

    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    encoder = TextEncoder(ranks, remembered=500)  # small, so that it forgets on the way
    for text in ODD + _strings(3000, 1):
        assert encoder.encode(text) == known.encode_ordinary(text), text


def test_encoder_needs_little_memory_for_new_words(ranks):
    encoder = TextEncoder(ranks)
    rng = random.Random(8)
    text = " ".join("".join(rng.choice("aeinorst") for _ in range(12)) for _ in range(20_000))  # made-up words, nearly all different
    tracemalloc.start()
    try:
        encoder.encode(text)
        grown, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert grown < 20_000 * 2_000


def test_word_is_encoded_once_whatever_signs_follow_it(ranks, monkeypatch):
    encoder = TextEncoder(ranks)
    encoded = []
    encode = encoder.transducer.encode
    monkeypatch.setattr(encoder.transducer, "encode", lambda data: encoded.append(data) or encode(data))
    encoder.encode("A zorbleth, zorbleth. zorbleth; zorbleth?! zorbleth")  # a made-up word
    assert encoded.count(b" zorbleth") == 1


def test_signs_after_words_are_encoded_like_the_library(ranks):
    import tiktoken

    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    encoder, rng = TextEncoder(ranks, remembered=300), random.Random(4)
    parts = ["Word", "é", "ª", "ⅷ", "7", "'s", "'", ".", ",", "...", "!?", ";:", "\n", "\n\n", " ", " ", " ", "\t", "漢", "-"]  # for made-up texts
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 20)))
        assert encoder.encode(text) == known.encode_ordinary(text), text


def test_letter_vectors_take_a_byte_a_dimension():
    profiler = Profiler()
    profiler.vector("The quick brown fox jumps over the lazy dog")
    assert profiler._vectors.nbytes == len(profiler._vectors) * DIMENSIONS


def test_letter_vectors_are_free_again_after_use():
    import gc

    from weekcast.llm.language import LanguageModel

    model = LanguageModel(("en",), np.ones((1, DIMENSIONS), np.float32) / 32, 11)
    assert model.predict("made up for the test")[0] == "en"
    gc.collect()
    assert not any(isinstance(x, Profiler) for x in gc.get_objects())


def test_stream_decoder_joins_cut_characters(ranks):
    tokens = {rank: token for token, rank in parse_ranks(ranks).items()}
    single = {token: rank for rank, token in tokens.items() if len(token) == 1}
    decoder = StreamDecoder(tokens)
    assert "".join([*(decoder.feed([single[bytes([b])]]) for b in "aé漢🙂".encode()), decoder.finish()]) == "aé漢🙂"
    assert decoder.feed([single[b"\xe6"]]) + decoder.finish() == "�"


def test_encode_and_decode_columns(spark, ranks):
    df = spark.createDataFrame([(i, text) for i, text in enumerate([*ODD, None])], "i int, text string")
    rows = df.withColumn("ids", encode_text(F.col("text"), ranks)).withColumn("back", decode_ids(F.col("ids"), ranks, portion=3)).collect()
    assert all(r["back"] == (r["text"] or "") for r in rows) and len(rows) == len(ODD) + 1
    assert df.limit(0).withColumn("ids", encode_text(F.col("text"), ranks)).collect() == []


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    table = PerfectHash.build(keys)
    assert sorted(table.slots(keys).tolist()) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).slots(keys[:3])) == 3


def test_id_store_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer

    texts = ODD + _strings(300, 2)
    rows = [(i * 7 - 50, text) for i, text in enumerate(texts)]
    folder = os.path.join(scratch_dir, "ids")
    path = jobs.tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    random.Random(4).shuffle(rows)
    documents = spark.createDataFrame([*rows, (rows[0][0], rows[0][1]), (None, "no id"), (10**9, None)], "doc_id long, text string")
    manifest = write_ids(documents, folder, definition, end=2, shard_rows=60)
    found = sorted(((r["start"], r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in read_summaries(manifest, folder).collect()))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encode = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    start, want = 0, []
    for key, text in [(None, "no id"), *sorted([*rows, rows[0]]), (10**9, None)]:
        ids = encode(text)
        want.append((start, key, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == want
    assert look_up(spark, folder, rows[5][0]).tolist() == encode(rows[5][1])
    assert look_up(spark, folder, 3) is None


def _as_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def test_near_duplicates_match_all_pairs(spark, scratch_dir):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(0, 60)))) for i in range(60)]
    for i in range(60, 400):  # made-up copies: whole ones, and ones with a few words changed, again and again
        words = rows[rng.randrange(8 if i % 2 else len(rows))][1].split(" ")
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(9))
        rows.append((i, " ".join(words)))
    rows += [(1000, None), (1001, " \n"), (1002, "one"), (1003, "ONE ")]
    sets = {i: _as_set(text) for i, text in rows}
    lowest = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(lowest[a], lowest[b])
            if (lowest[a], lowest[b]) != (low, low):
                lowest[a] = lowest[b] = low
                changed = True
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    documents.withColumn("row", F.lit(1)).withColumn("component", F.lit("x")).write.parquet(f"{scratch_dir}/documents")
    documents = spark.read.parquet(f"{scratch_dir}/documents")
    for chunk in (512, 16):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in group_near_duplicates(documents, chunk=chunk).collect()}
        assert found == {i: (len(sets[i]), lowest[i], lowest[i] == i) for i in sets}


def _reordered(documents):
    """The same rows, in another order at every read."""

    def shuffle(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))

    return documents.coalesce(1).mapInArrow(shuffle, documents.schema)


def test_pipeline_keeps_rows_apart_when_reads_differ(spark):
    # made-up documents: every third one repeats the one before it
    texts = [" ".join(f"w{i - (i % 3 == 2)}x{k}" for k in range(5 + i % 7 - (i % 3 == 2))) for i in range(300)]
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, _reordered(documents), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [i for i in range(300) if texts.index(texts[i]) == i]
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(documents).collect() if r["copies"]}
    assert Counter(r["doc_id"] for r in corpus_pipeline.mix(spark, _reordered(documents), "").collect()) == copies


def test_pipeline_keeps_columns_with_clashing_names(spark):
    # made-up documents with columns named like those that the stages add
    rows = [(k, f"the text number {k} has words of its own {k * k}", "en", "a", f"r{k}", k, k, k) for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row string, _copies int, _copy int, _found int")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix, corpus_pipeline.drop_unknown_language):
        assert sorted(tuple(r) for r in stage(spark, docs, "").collect()) == rows


def test_near_duplicates_are_confirmed_on_their_own_texts(spark):
    # made-up documents: pairs that differ in their last word
    rows = [(i, " ".join([*(f"w{i // 2}x{k}" for k in range(40)), f"end{i}"])) for i in range(200)]
    documents = _reordered(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r["component_id"] for r in group_near_duplicates(documents).collect()}
    assert found == {i: i - i % 2 for i in range(200)}


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "c", None]), "w " * rng.randint(0, 40)) for i in range(4000)]
    rows += [(9999, "empty", None), (1, "a", "w")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 3).all()
    sizes = got.fillna({"source": "~"}).assign(taken=got["size"] * got["copies"]).groupby("source").agg({"size": "sum", "taken": "sum", "target": "first"})
    weights = dict(zip(["a", "b", "c", "empty", "~"], [1, 2, 3, 1, 2], strict=True))
    # water-filling round by round
    target, free, left = {}, set(weights), float(sizes["size"].sum())
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 3 * sizes["size"][s]}
        target |= {s: 3.0 * sizes["size"][s] for s in over} if over else {s: weights[s] * level for s in free}
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    for source, row in sizes.iterrows():
        assert row["target"] == pytest.approx(target[source]) and abs(row["taken"] - row["target"]) <= 20


def test_word_count(spark):
    df = spark.createDataFrame([("a  b\tc\x0bd e\n",), ("",), (None,), (" \r\n",)], "text string")
    assert [r[0] for r in df.select(word_count(F.col("text"))).collect()] == [4, 0, 0, 0]


def test_maximal_segments_match_their_definition():
    def recursive(scores, start=0):
        """The best passage, then the same left and right of it."""
        best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        i, j = best[3:]
        return [*recursive(scores[:i], start), (start + i, start + j, best[0]), *recursive(scores[j:], start + j)]

    rng = random.Random(7)
    for _ in range(300):
        scores = [rng.choice([-1, -1, -1, 3, 1.25, 2.5]) for _ in range(rng.randint(0, 16))]
        found = maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], 1)
        whole = [(s.start, s.end, s.score) for s in found]
        assert sum(s for *_, s in whole) == pytest.approx(sum(s for *_, s in recursive(scores)))
        assert all(a[1] <= b[0] for a, b in zip(whole, whole[1:]))


def test_classifiers_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = jobs.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (toxic["predicted"] == toxic["toxic"]).mean() > 0.93 and toxic["score"].between(0, 1).all()
    good = jobs.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (good["predicted"] == good["quality"]).mean() > 0.95
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    tongues = jobs.document_languages(spark, folder).join(documents, "doc_id").where("held_out").toPandas()
    assert (tongues["lang_pred"] == tongues["lang"]).mean() > 0.97


def test_rare_labels_are_learned_from_a_bounded_sample(spark):
    rng = random.Random(8)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(30))
    # made-up documents: 40 of 6,000 are in another language and hold a word that stands for toxic ones
    rows = [(i, say("uvwxyz") + " badword" if i % 150 == 0 else say("abcdef"), "rare" if i % 150 == 0 else "common", int(i % 150 == 0)) for i in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    sample = labelled_sample(documents, documents, "lang", 300).groupBy("lang").agg(F.count("*").alias("n"), F.sum("weight").alias("all")).collect()
    found = {r["lang"]: (r["n"], r["all"]) for r in sample}
    assert found["rare"] == (40, 40) and found["common"] == (pytest.approx(260, abs=60), pytest.approx(5960, rel=0.25))
    tongue = identify_language(F.col("text"), fit_languages(documents, 300))["lang"]
    toxic = score_text(F.col("text"), fit_toxicity(documents, documents, 300))["score"]
    scored = documents.where("doc_id < 1500").select("lang", "toxic", tongue.alias("found"), toxic.alias("score")).collect()
    assert all(r["found"] == r["lang"] and (r["score"] > 0.5) == r["toxic"] for r in scored)


def test_equal_texts_have_one_label(spark):
    # made-up documents: most copies of a text are clean, those of the other are split evenly, and one has no text
    rows = [(1, "a b", 0), (2, "a b", 0), (3, "a b", 1), (4, "c d", 1), (5, "c d", 0), (6, None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert sorted(tuple(r) for r in labelled_sample(documents, documents, "toxic").collect()) == [("", 1, 1.0), ("a b", 0, 1.0), ("c d", 1, 1.0)]


def test_sifted_keeps_all_wanted_rows(spark):
    rows, wanted = spark.range(50_000).withColumnRenamed("id", "row"), spark.range(0, 50_000, 500).withColumnRenamed("id", "row")
    kept = {r["row"] for r in sifted(rows, wanted, "row").collect()}
    assert kept >= set(range(0, 50_000, 500)) and len(kept) < 300
    assert sifted(rows, wanted.limit(0), "row").isEmpty()


def test_quality_learns_from_documents_without_a_mark(spark):
    rng = random.Random(9)
    # made-up documents: a third are sentences, some of them marked good; the others are numbers and have no mark
    sentence = lambda: " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 9))) + rng.choice(["", "", "", ",", "."]) for _ in range(60))
    numbers = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(60))
    documents = spark.createDataFrame([(i, numbers() if i % 3 else sentence()) for i in range(1500)], "doc_id long, text string")
    labels = documents.where("doc_id % 6 = 0").select("doc_id", F.lit(1).alias("quality"))
    scored = documents.select("doc_id", score_quality(F.col("text"), fit_quality(documents, labels)).alias("score")).collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 3 == 0) for r in scored)


def test_models_without_labels(spark):
    documents = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "…", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scored = documents.select(
        score_text(F.col("text"), fit_toxicity(documents, labels))["score"].alias("toxic"), score_quality(F.col("text"), fit_quality(documents, labels)).alias("good"),
        identify_language(F.col("text"), fit_languages(documents))["lang"].alias("lang"),
    ).collect()
    assert all(r["toxic"] < 0.5 and r["good"] == 0.5 and r["lang"] == "und" for r in scored)


def test_page_text(spark):
    forest = fit_extractor()
    pages = [
        ("<html><head><title>T</title><script>var a='</p>'</script><body><nav><a href=x>Home page</a></nav><article><h1>Head &amp; more</h1><p>First  part<br>goes <b>on.<p>Second"
         "<div class=ad>Buy now</div></article><footer>&copy; Someone</footer>", "Head & more\nFirst part goes on.\nSecond"),
        ("<article><h1>Head</h1><p>First part, x <5 and more text, to the end.", "Head\nFirst part, x <5 and more text, to the end."),
        ("<article><h1>Head</h1><p>First <svg/>part, <math />and more text.</p><p>Second part, to the end.</p><a", "Head\nFirst part, and more text.\nSecond part, to the end."),
        (None, ""), ("", ""), ("<p", ""),
    ]
    df = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(pages)], "i int, html string")
    assert [r["main_text"] for r in extract_text(df, forest).orderBy("i").collect()] == [text for _, text in pages]
    right = [(np.array([len(parse(html)) == len(marks)])).all() for html, marks in example_pages(50, seed=2)]
    assert all(right)
