"""Jobs of the text operators: each takes ``(spark, tables_dir)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.alignment import align_documents
from weekcast.llm.bpe import decode_ids, encode_text, read_ranks
from weekcast.llm.hamming import nearest_vectors
from weekcast.llm.html_text import extract_text, fit_extractor
from weekcast.llm.id_store import read_summaries, write_ids
from weekcast.llm.language import fit_languages, identify_language
from weekcast.llm.lattice import link_vectors
from weekcast.llm.mixing import mix_sources
from weekcast.llm.near_duplicates import group_near_duplicates
from weekcast.llm.phrases import mine_phrases
from weekcast.llm.quality import fit_quality, score_quality
from weekcast.llm.sharding import assign_shards
from weekcast.llm.toxicity import fit_toxicity, score_text
from weekcast.session import run_dir

#: Score from which a document counts as positive.
POSITIVE = 0.7


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id as text."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def token_digests(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids again, and give a digest of both.

    Two tokenizer builds, or two copies of a corpus, agree when these digests do.
    """
    vocabulary = read_ranks(ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = table(spark, tables_dir, "documents").select("doc_id", encode_text(F.col("text"), vocabulary).alias("ids"))
    decoded = encoded.withColumn("decoded", decode_ids(F.col("ids"), vocabulary))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"), fit_extractor())
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, as a standing check of the search's recall."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is kept from training to judge the scores by."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit_toxicity(documents, labels.where(~held_out(3, 1)))
    score = score_text(F.col("text"), model)["score"]
    return _marked(documents.select("doc_id", held_out(3, 1).alias("held_out"), score.alias("score")))


def _marked(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", (F.col("score") >= POSITIVE).cast("int"))


def stored_ids(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents to a store and read them back through its index."""
    folder = folder or run_dir(spark, "token-ids")
    with open(tokenizer or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    manifest = write_ids(table(spark, tables_dir, "documents"), folder, definition, end=2)
    return read_summaries(manifest, folder)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors."""
    return link_vectors(table(spark, tables_dir, "embeddings"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return group_near_duplicates(table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is kept from training to judge the scores by."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit_quality(documents.where(~held_out(4, 2)), labels.where(~held_out(4, 2)))
    return _marked(documents.select("doc_id", held_out(4, 2).alias("held_out"), score_quality(F.col("text"), model).alias("score")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is kept from training to judge the result by."""
    documents = table(spark, tables_dir, "documents")
    found = identify_language(F.col("text"), fit_languages(documents.where(~held_out(3, 1))))
    return documents.select("doc_id", held_out(3, 1).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most, as candidates for a glossary or a vocabulary."""
    return mine_phrases(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard and place of every document, for shards of nearly equal bytes that keep copies together."""
    dealt = assign_shards(table(spark, tables_dir, "documents"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_alignment(spark: SparkSession, tables_dir: str, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """How two tokenizers' ids of every document go together, to carry embeddings or scores from one vocabulary to the other."""
    with open(model or tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return align_documents(table(spark, tables_dir, "documents"), read_ranks(ranks or tokenizer_file("byte_bpe_50k.tiktoken")), pieces)
