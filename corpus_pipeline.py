"""Prepares a text corpus for training: cleans, de-duplicates, mixes and tokenises ``documents``.

``run(spark, tables_dir)`` applies the stages in order. Each stage takes the documents that its predecessor left,
as a table written to the shared work folder, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.bpe import encode_text, read_ranks
from weekcast.llm.jobs import POSITIVE, table, tokenizer_file
from weekcast.llm.language import UNKNOWN, fit_languages, identify_language
from weekcast.llm.mixing import mix_sources
from weekcast.llm.near_duplicates import group_near_duplicates
from weekcast.llm.toxicity import fit_toxicity, score_text
from weekcast.session import checkpointed


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that score as toxic, having learned from all labels."""
    model = fit_toxicity(docs, table(spark, tables_dir, "labels"))
    return docs.where(score_text(F.col("text"), model)["score"] < POSITIVE)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents without a letter, which are in no language, and set ``lang`` where it was missing."""
    found = identify_language(F.col("text"), fit_languages(docs))["lang"]
    name = _unused(docs, "_found")
    known = docs.withColumn(name, found).where(F.col(name) != UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", name)).drop(name)


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """Documents with a row number in the new column ``row``, as a written table: numbers given while reading may change from one read to the next."""
    return checkpointed(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    row = _unused(docs, "_row")
    numbered = _numbered(docs, row)
    kept = group_near_duplicates(numbered, number=row).where("kept").select(F.col("row").alias(row))
    return numbered.join(kept, row).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come to their target weights."""
    row, times, copy = (_unused(docs, name) for name in ("_row", "_copies", "_copy"))
    numbered = _numbered(docs, row)
    copies = mix_sources(numbered, number=row).where("copies > 0").select(row, F.col("copies").alias(times))
    return numbered.join(copies, row).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", encode_text(F.col("text"), ranks).alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables_dir), name)
    return docs
