"""Running totals of a corpus' documents, characters and tokens, kept by changes.

Totals are sums of signed changes: a new document adds its counts, a deleted one
takes them off, a revised one does both. Each batch of changes is stored once
under its name, reduced to one row for each source, language and tokenizer
version, so a batch sent again after a failure changes nothing.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.sources.store import TableStore

#: How text is split before its parts are merged: the pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
COUNTS = ["n_documents", "n_chars", "n_tokens"]
SCHEMA = "source string, lang string, tokenizer string, n_documents bigint, n_chars bigint, n_tokens bigint"


@lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def n_tokens(text: Column, ranks_file: str) -> Column:
    """Tokens of ``text`` under the byte-level BPE ranks in ``ranks_file``; none for null."""
    ranks = Path(ranks_file).read_bytes()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        return pa.array([len(encoding.encode_ordinary(t or "")) for t in texts.to_pylist()], pa.int64())

    return count(text)


def counted(docs: DataFrame, ranks_file: str, version: str, text: str = "text", source: str = "source",
            lang: str = "lang") -> DataFrame:
    """(source, lang, tokenizer, n_documents, n_chars, n_tokens): the counts of each document.

    Null sources and languages stay null and form groups of their own.
    """
    return docs.select(
        F.col(source).alias("source"), F.col(lang).alias("lang"), F.lit(version).alias("tokenizer"),
        F.lit(1).cast("bigint").alias("n_documents"),
        F.coalesce(F.length(text), F.lit(0)).cast("bigint").alias("n_chars"),
        n_tokens(F.col(text), ranks_file).alias("n_tokens"))


def removed(counts: DataFrame) -> DataFrame:
    """The change that takes ``counts`` off the totals."""
    return counts.select(*GROUP, *[(-F.col(c)).alias(c) for c in COUNTS])


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """The change from counts ``old`` to counts ``new`` of the same documents."""
    return removed(old).unionByName(new)


class Totals:
    """Totals stored in ``folder``, one part for each committed batch.

    A batch counts once its write has ended as a whole. What an interrupted write
    left behind is never read, and the batch can be sent again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TableStore(spark, folder)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add ``changes`` to the totals, unless ``batch`` is there already. Says whether it was added."""
        return self.store.append("changes", changes.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in COUNTS]), batch)

    def read(self) -> DataFrame:
        """(source, lang, tokenizer, n_documents, n_chars, n_tokens), without groups that have no documents left."""
        sums = self.store.read_all("changes", SCHEMA).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in COUNTS])
        return sums.where("n_documents <> 0 or n_tokens <> 0")
