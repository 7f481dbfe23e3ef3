"""Identify the language of documents from all evidence at hand.

The text gives a likelihood for each language, by its three-byte sequences. What
the document declares, the suffix of its address and its host are weighed by how
often each went with each language in the whole corpus. Rare hosts lean on the
domain above them, and that on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.common import saved
from mercata.llm.shingles import by_size

GRAMS = 1 << 16  # hashed three-byte sequences
UNKNOWN = "und"
PRIOR = 20.0  # documents that the level above counts for
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
for _start, _end in ((0, 65), (91, 97), (123, 128)):  # digits and signs say nothing about the language
    _LOWER[_start:_end] = 32


class Model(NamedTuple):
    languages: list[str]  # the last is UNKNOWN
    scores: np.ndarray  # logarithms of likelihoods in thousandths: language by sequence


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequences, first, end): the hashed sequences of text i lie from first[i] to end[i]."""
    raw = [f" {t} ".encode("utf-8", "surrogatepass") if t and not t.isspace() else b"" for t in texts]
    ends = np.cumsum([len(r) for r in raw])
    b = _LOWER[np.frombuffer(b"".join(raw) + b"  ", np.uint8)]
    grams = (b[:-2] * 40503 + b[1:-1] * 30011 + b[2:] * 257) & (GRAMS - 1)
    first = ends - [len(r) for r in raw]
    return grams, first, np.maximum(first, ends - 2)


def fit(docs: DataFrame, sample: int = 4000, text: str = "text", label: str = "lang", id_col: str = "doc_id") -> Model:
    """A model from about ``sample`` documents of each label, or all if it has fewer, picked by a hash.

    So a language is learnt however rare it is among the others. Rows without
    text or label teach nothing. Without any labelled row the model knows no
    language.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    labelled = labelled.select(F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(id_col, text).alias("hash"))
    sizes = labelled.groupBy("label").agg((sample / F.count("*")).alias("share"))
    picked = labelled.join(F.broadcast(sizes), "label").where(
        F.pmod("hash", F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_size(batches):
            labels = np.array(rows["label"])
            for name in np.unique(labels):
                grams, first, end = _grams([t for t, x in zip(rows["text"], labels) if x == name])
                sums = sum((np.bincount(grams[a:b], minlength=GRAMS) for a, b in zip(first, end)), np.zeros(GRAMS, np.int64))
                used = np.flatnonzero(sums)
                yield pa.RecordBatch.from_pydict({"label": [str(name)] * len(used), "gram": used, "n": sums[used]})

    sums = picked.mapInArrow(count, "label string, gram bigint, n bigint").groupBy("label", "gram").agg(F.sum("n")).collect()
    languages = sorted({r[0] for r in sums})
    counts = np.full((len(languages), GRAMS), 0.5)
    for name, gram, n in sums:
        counts[languages.index(name), gram] += n
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return Model([*languages, UNKNOWN], np.rint(1000 * np.vstack([logs, np.full(GRAMS, -np.log(GRAMS))])).astype(np.int32))


def _by_text(rows: DataFrame, model: Model) -> DataFrame:
    """``rows`` (id, text, declared, host) with ``likelihoods``, an array by language, in place of the text."""

    @F.arrow_udf("array<bigint>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        out = []
        for part in by_size(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            grams, first, end = _grams(part["text"])
            sums = [np.concatenate([[0], np.cumsum(row[grams], dtype=np.int64)]) for row in model.scores]
            out += np.stack([s[end] - s[first] for s in sums], axis=1).tolist()
        return pa.array(out, pa.list_(pa.int64()))

    return rows.select("id", "declared", "host", likelihoods("text").alias("likelihoods"))


def _tally(rows: DataFrame, key: str, size: int) -> DataFrame:
    """(key, counts): how many of its documents look like each language."""
    sums = [F.sum((F.col("guess") == i).cast("double")) for i in range(size)]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array(*sums).alias(f"by_{key}"))


def _smoothed(counts: str, above: Column) -> Column:
    """Shares of ``counts``, to which the shares ``above`` add ``PRIOR`` documents."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.when(F.col(counts).isNull(), above).otherwise(
        F.zip_with(counts, above, lambda n, share: (n + PRIOR * share) / (total + PRIOR)))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text: str = "text", declared: str | None = "lang",
             host: str | None = "source", least: float = 0.5) -> DataFrame:
    """(doc_id, language, probability, accepted) of each document.

    ``declared`` names the column with the declared language, ``host`` that with
    the host; both may be null or missing, and then say nothing. A document is
    accepted if its best language is a known one and has a probability of
    ``least`` or more. A null, empty or blank text is of unknown language.
    Repeated rows are judged each.
    """
    size = len(model.languages)
    none = F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), (F.col(declared) if declared else none).alias("declared"),
                       (F.col(host) if host else none).alias("host"))
    rows = saved(_by_text(rows, model), "language-id")
    dotted = F.col("host").contains(".")
    rows = rows.withColumn("guess", F.array_position("likelihoods", F.array_max("likelihoods")) - 1).withColumn(
        "domain", F.when(dotted, F.regexp_extract("host", r"^[^.]*\.(.*)$", 1))).withColumn(
        "suffix", F.when(dotted, F.substring_index("host", ".", -1)))
    totals = rows.groupBy("guess").agg(F.count("*").alias("n")).collect()
    overall = np.ones(size)
    for r in totals:
        overall[r["guess"]] += r["n"]
    corpus = F.array(*map(F.lit, (overall / overall.sum()).tolist()))
    for key in ("declared", "suffix", "domain", "host"):
        rows = rows.join(_tally(rows, key, size), key, "left")
    prior = _smoothed("by_host", _smoothed("by_domain", corpus))
    # How much more often a declaration or suffix goes with a language than the corpus has it.
    weights = [F.zip_with(_smoothed(f"by_{key}", corpus), corpus, lambda a, b: F.ln(a / b)) for key in ("declared", "suffix")]
    evidence = F.transform(prior, lambda share: F.ln(share))
    for more in [*weights, F.transform("likelihoods", lambda x: x / 3000)]:  # three neighbouring sequences say one thing
        evidence = F.zip_with(evidence, more, lambda a, b: a + b)
    rows = rows.select("id", evidence.alias("evidence"), (F.array_max("likelihoods") == 0).alias("blank"))
    best = F.array_max("evidence")
    spread = F.aggregate("evidence", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    language = F.element_at(F.array(*map(F.lit, model.languages)), F.array_position("evidence", best).cast("int"))
    found = rows.select(F.col("id").alias(id_col), F.when(F.col("blank"), UNKNOWN).otherwise(language).alias("language"),
                        F.when(F.col("blank"), 1.0).otherwise(1 / spread).alias("probability"))
    return found.withColumn("accepted", (F.col("language") != UNKNOWN) & (F.col("probability") >= least))
