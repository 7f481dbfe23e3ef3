"""Turn raw documents into token ids for training, stage by stage.

Each stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and returns a DataFrame; all but the last return the columns of
``documents``. ``run`` writes what each stage returns and reads it again for the
next, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm import decontamination, jobs, language_id, line_dedup, near_dedup, sentencepiece
from mercata.llm.common import read, saved, ship


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose language is unknown or uncertain."""
    ship(spark)
    judged = language_id.identify(docs, language_id.fit(docs))
    return docs.join(judged.where(~F.col("accepted")).select("doc_id"), "doc_id", "left_anti")


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that occur earlier, and leave out documents of which nothing is left."""
    cut = line_dedup.without_repeated_runs(docs)
    left = cut.where(F.col("removed").isNull() | (F.col("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    ship(spark)
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, but not for a few words that any text may hold."""
    items = read(spark, folder, "benchmark").where(F.length("text") >= 40)
    found = decontamination.leaks(docs, items)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very text."""
    ship(spark)
    model = jobs.tokenizer("piece_bpe_32k.model")
    found = docs.select("doc_id", "lang", "source", "text", sentencepiece.round_trip(F.col("text"), model).alias("tokens"))
    same = F.col("tokens.text") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", "lang", "source", (F.octet_length("tokens.ids") / 4).cast("bigint").alias("n_tokens"), "tokens.ids", same.alias("exact"))


STAGES = [
    ("language", known_language),
    ("line dedup", new_lines),
    ("near-duplicates", one_of_each),
    ("decontamination", no_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
