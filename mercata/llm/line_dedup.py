"""Delete runs of lines that occur earlier in a corpus, with Spark's own functions only.

Winnowing chooses the fingerprints: of every three neighbouring lines, and of
every two that are long together, the one with the smallest hash, and every long
line. A repeated run therefore always shares a fingerprint with its first
occurrence. Each chosen line is stored once, with the runs around it that it was
chosen for. Most of them occur nowhere else and are left out at once; where a
fingerprint occurs again, the match is extended to the lines on both sides by
comparing these runs. A hot fingerprint is never joined with all its positions,
only with the first of each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.common import saved

WINDOW = 3  # lines
LONG = 200  # characters from which a line, or two in a row, are a run of their own
LETTERS = 20  # letters and digits that a run has at least: blank lines, braces and rules repeat in any text


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _row(id_col: str, text: str) -> Column:
    return F.xxhash64(F.col(id_col), F.lit("/"), F.col(text))


def _fingerprints(docs: DataFrame, id_col: str, text: str, window: int, long: int, letters: int) -> DataFrame:
    """(id, row, fingerprint, runs): the chosen lines, each with the runs (run, at, size) that it stands for."""
    def described(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("hash"), F.length(line).alias("length"),
                        F.length(F.regexp_replace(line, r"[^\p{L}\p{N}]+", "")).alias("letters"))

    def total(part: Column, field: str) -> Column:
        return F.aggregate(part, F.lit(0), lambda sum_, line: sum_ + line[field])

    def run(at: Column, size: int, least: int) -> Column:
        """The run of ``size`` lines from ``at``, with the place of its smallest hash; null where it does not count."""
        part = F.slice("lines", at + 1, size)
        hashes = F.transform(part, lambda line: line["hash"])
        counts = (at + size <= F.size("lines")) & (total(part, "letters") >= letters)
        if least:
            counts &= total(part, "length") >= least
        chosen = at + F.array_position(hashes, F.array_min(hashes)).cast("int") - 1
        return F.when(counts, F.struct(F.xxhash64(hashes).alias("run"), at.alias("at"), F.lit(size).alias("size"), chosen.alias("chosen")))

    places = F.sequence(F.lit(0), F.size("lines") - 1)
    rows = docs.where(F.col(text) != "").select(
        F.col(id_col).alias("id"), _row(id_col, text).alias("row"), F.transform(_lines(F.col(text)), described).alias("lines"))
    runs = rows.withColumn("runs", F.transform(places, lambda at: F.array_compact(F.array(
        run(at, window, 0), run(at, 2, long), run(at, 1, long)))))

    def chosen_for(at: Column) -> Column:
        """Runs that start up to a window before a line, and of which it has the smallest hash."""
        first = F.greatest(at - window + 1, F.lit(0))
        near = F.flatten(F.slice("runs", first + 1, at - first + 1))
        mine = F.transform(F.filter(near, lambda r: r["chosen"] == at), lambda r: r.dropFields("chosen"))
        return F.struct(F.get("lines", at)["hash"].alias("fingerprint"), mine.alias("runs"))

    chosen = F.filter(F.transform(places, chosen_for), lambda line: F.size(line["runs"]) > 0)
    return runs.select("id", "row", F.explode(chosen).alias("found")).select("id", "row", "found.*")


def _joined(spans: Column) -> Column:
    """Sorted ``spans`` (at, end) with those that touch or overlap made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["at"].alias("at"), F.greatest(last["end"], span["end"]).alias("end"))
        touch = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["at"])
        return F.when(touch, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(spans, F.array().cast("array<struct<at:int,end:int>>"), add)


def without_repeated_runs(docs: DataFrame, window: int = WINDOW, long: int = LONG, letters: int = LETTERS,
                          id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` cut and ``removed``, the spans of deleted lines: from ``at`` to before ``end``.

    A line is deleted if it belongs to ``window`` lines in a row, or is one of
    ``long`` characters or more, or of two in a row that have as many together,
    that occur earlier: in a document with a smaller
    id, or further up in the same one. Runs with fewer than ``letters`` letters
    and digits do not count. Repeats are judged on the texts as given.
    Where a repeat overlaps its first occurrence, only the beginning of that
    stays. Null ids come first, documents with one id in the order of a hash;
    rows that repeat both id and text count as one document. Null and empty texts
    stay as they are.
    """
    lines = saved(_fingerprints(docs, id_col, text, window, long, letters), "line-dedup")
    repeated = lines.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    runs = lines.join(repeated, "fingerprint", "left_semi").select("id", "row", "fingerprint", F.inline("runs"))
    runs = saved(runs, "line-dedup")
    place = F.struct("id", "row", "at")
    again = runs.groupBy("fingerprint", "run", "size").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    keys = ["fingerprint", "run", "size"]
    later = runs.join(again.select(*keys, "first"), keys).where(place > F.col("first"))
    spans = F.sort_array(F.collect_set(F.struct("at", (F.col("at") + F.col("size")).alias("end"))))
    cut = later.groupBy("row").agg(_joined(spans).alias("removed"))
    rows = docs.withColumn("row of lines", _row(id_col, text)).join(
        cut.withColumnRenamed("row", "row of lines").hint("merge"), "row of lines", "left").drop("row of lines")
    kept = F.filter(_lines(F.col(text)), lambda _, at: ~F.exists("removed", lambda span: (span["at"] <= at) & (at < span["end"])))
    return rows.withColumn(text, F.when(F.col("removed").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
