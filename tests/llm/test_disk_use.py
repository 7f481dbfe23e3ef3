"""Corpus jobs give back the disk that their steps took, and lose no row by working in passes."""

import glob
import hashlib
import time

from mercata.llm import jobs
from mercata.llm.common import saved, saved_in_passes, settled, ship
from mercata.session import shared_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _tables(spark):
    return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/mercata/*/*"))


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_fingerprints_leave_only_what_the_result_reads(spark, scratch):
    words = [f"w{i}" for i in range(400)]
    texts = {i: " ".join(words[i * 7 % 300:][:40 + i]) for i in range(60)}  # made up
    texts |= {60: texts[3], 61: f"{texts[50]} end", 62: None, 63: "", 64: "é😀"}
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    before = _tables(spark)
    found = jobs.document_fingerprints(spark, scratch)
    assert len(_tables(spark) - before) == 2
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == found.count() == len(texts)
    for i, text in texts.items():
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        prints = [bytes.fromhex(p) for p in (rows[i].fingerprint, rows[i].edited_fingerprint, rows[(i + 1) % len(texts)].fingerprint)]
        own, changed, after = ([p[k:k + 2] for k in range(0, 256, 2)] for p in prints)
        assert rows[i].near_edited == sum(map(bytes.__eq__, own, changed)) / 128
        assert rows[i].near_next == sum(map(bytes.__eq__, own, after)) / 128
    assert rows[60].fingerprint == rows[3].fingerprint and rows[60].first_similar == rows[3].first_similar
    assert rows[61].first_similar == rows[50].first_similar and rows[64].first_similar == 64


def test_saved_tables_keep_no_shuffle_files(spark):
    ship(spark)
    kept, setting = _shuffle_files(spark), spark.conf.get(CLEANUP, None)
    saved(spark.range(1000).repartition(3, "id"), "test")
    for _ in range(100):  # Spark removes them in the background
        if not (left := _shuffle_files(spark) - kept):
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(CLEANUP, None) == setting


def test_passes_cover_every_row_once(spark):
    rows = spark.range(100).selectExpr("if(id < 5, null, id % 30) as key", "id")
    before = _tables(spark)
    found = settled(lambda: saved_in_passes(lambda share: share.repartition(2), rows, "key", "test"), "test")
    assert sorted(r.id for r in found.collect()) == list(range(100))
    assert len(_tables(spark) - before) == 1
