"""Each corpus operator applied to the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm import (
    decontamination, fingerprints, language_id, line_dedup, main_text, markup, near_dedup, repeated_strings, sentencepiece, sharding, url_filters,
)
from mercata.llm.common import read, saved, settled

#: Hosts and paths to take or leave, whatever their addresses look like.
URL_RULES = [
    url_filters.Rule("allow", "com/"),
    url_filters.Rule("block", "example.com/en/"),
    url_filters.Rule("allow", "www.example.com/en/"),
    url_filters.Rule("block", "net/es/"),
    url_filters.Rule("block", "net/fr/"),
]


def tokenizer(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, how alike they are, and the first document of its similar ones."""
    docs = read(spark, folder, "documents")
    similar = settled(lambda: fingerprints.similar_documents(docs).toDF("first_similar", "doc_id"), "similar").hint("merge")
    prints = ["fingerprint", "edited_fingerprint"]  # kept as bytes, which take half the disk of their digits
    found = fingerprints.compared_with_edits(docs, stored=lambda rows: rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *[F.unhex(c).alias(c) for c in prints], "near_edited", "near_next"))
    return found.join(similar, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", *[F.lower(F.hex(c)).alias(c) for c in prints], "near_edited", "near_next",
        F.coalesce("first_similar", "doc_id").alias("first_similar"))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of lines that occur earlier in the corpus."""
    return line_dedup.without_repeated_runs(read(spark, folder, "documents"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier in the corpus."""
    found = repeated_strings.without_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document and each web page, and whether it is certain enough to keep it.

    A row has either a ``doc_id`` or a ``page_id``. Pages are judged by what both
    tables teach about languages, and by their own hosts and declarations.
    """
    docs, pages = read(spark, folder, "documents"), saved(markup.read_pages(read(spark, folder, "pages")), "pages")
    taught = docs.select("doc_id", "text", "lang").union(pages.select("page_id", "text", "lang"))
    of_docs = language_id.identify(docs, language_id.fit(docs))
    of_pages = language_id.identify(pages, language_id.fit(taught), "page_id", host="host")
    found = of_docs.unionByName(of_pages, allowMissingColumns=True)
    return found.select("doc_id", "language", "probability", "accepted", "page_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The places where documents hold a benchmark item, perhaps with a few edits."""
    return decontamination.leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, judged by its address."""
    return url_filters.judge(read(spark, folder, "pages"), URL_RULES)


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    model = tokenizer("piece_bpe_32k.model")
    tokens = read(spark, folder, "documents").select("doc_id", sentencepiece.round_trip(F.col("text"), model).alias("tokens"))
    return tokens.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.text", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of documents whose row counts differ by one at most, equal texts together."""
    placed = sharding.balanced_shards(read(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.main_text(read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
