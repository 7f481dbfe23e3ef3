"""Find documents that are nearly the same, and keep one of each group.

Texts whose MinHash values agree in a band are candidates. A parity bitmap of
each text's samples tells how many samples two texts do not share, which rules
most candidates out; the rest are compared on their full sets of word shingles.

Groups of copies never become all their pairs. Texts with one shingle set count
once. Each text is first compared with the smallest id of each of its bands; then
only texts of a band that are not yet in one group are compared with each other,
by their bitmaps first: sets, which are far larger, go only where these leave a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.common import saved, saved_in_passes
from mercata.llm.graph import components
from mercata.llm.jaccard import alike, sets_of
from mercata.llm.shingles import Permutations, U, by_size, mix, shingles

BANDS, ROWS = 32, 4  # two texts that share 75 % of their shingles miss each other in all bands once in 190,000 times
BINS, BITS = 512, 512  # samples (the smallest hash in each bin of hashes) and bits of the bitmap
BLOCK = 4000  # texts of one band value that a task compares with as many others at a time
SPREADS = 5  # standard deviations by which a bitmap may understate the likeness
MARKS = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, n_samples int, bands array<bigint>, bitmap array<bigint>"


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat)


def whole_bands(minima: np.ndarray) -> np.ndarray:
    """A number for each band of each text, from all bits of its MinHash values."""
    minima = minima.reshape(len(minima), BANDS, ROWS)
    bands = np.zeros((len(minima), BANDS), U) + np.arange(BANDS, dtype=U)
    for row in range(ROWS):
        bands = mix(bands * U(0x9E3779B97F4A7C15) + minima[:, :, row])
    return bands


def marks(texts: list[str | None], functions: Permutations, banded: Callable[[np.ndarray], np.ndarray] = whole_bands) -> list[pa.Array]:
    """Columns of ``MARKS`` after the id, for each text."""
    hashes, bounds = shingles(texts)
    bands = banded(functions.minima(hashes, bounds))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    bins = hashes >> U(64 - BINS.bit_length() + 1)
    least = np.ones(len(hashes), bool)
    least[1:] = (bins[1:] != bins[:-1]) | (owner[1:] != owner[:-1])
    places = (mix(hashes[least]) & U(BITS - 1)).astype(np.int64)
    odd = np.bincount(owner[least] * BITS + places, minlength=len(texts) * BITS).astype(np.uint8) & 1
    bitmap = np.packbits(odd.reshape(len(texts), BITS), axis=1).view(U)
    size = np.bincount(owner, minlength=len(texts))
    sums = []
    for values in (hashes.copy(), mix(hashes + U(1))):
        total = np.concatenate([np.zeros(1, U), np.cumsum(values, dtype=U)])
        ends = np.cumsum(size)
        sums.append((total[ends] - total[ends - size]).view(np.int64))
    samples = np.bincount(owner[least], minlength=len(texts)).astype(np.int32)
    return [pa.array(size.astype(np.int64)), *map(pa.array, sums), pa.array(samples), _lists(bands), _lists(bitmap)]


def _mark_batches(batches: Iterator[pa.RecordBatch], banded: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    functions = Permutations(BANDS * ROWS)
    for rows in by_size(batches):
        yield pa.RecordBatch.from_arrays([pa.array(rows["id"], pa.int64()), *marks(rows["text"], functions, banded)],
                                         ["id", "n_shingles", "set_a", "set_b", "n_samples", "bands", "bitmap"])


def _perhaps_alike(sizes: tuple, samples: tuple, bitmaps: tuple, percent: int) -> np.ndarray:
    """Whether two texts' set sizes, sample counts and bitmaps allow a likeness of ``percent``; arrays broadcast."""
    level = percent / 100
    union = np.maximum(1, (sizes[0] + sizes[1]) / (1 + level))
    filled = BINS * -np.expm1(-union / BINS)  # bins that either text has a sample in
    apart = np.maximum(0, samples[0] + samples[1] - 2 * filled * level)
    decay = np.exp(-2 * apart / BITS)
    noise = 4 * filled * level * (1 - level) * (1 - filled / union) + BITS / 4 * (1 - decay**2) - apart * decay**2
    odd = BITS / 2 * (1 - decay) + SPREADS * np.sqrt(np.maximum(0, noise) + 1)
    differing = sum(np.bitwise_count(x ^ y).astype(np.int32) for x, y in zip(*(np.moveaxis(m, -1, 0) for m in bitmaps)))
    return (np.minimum(*sizes) * 100 >= np.maximum(*sizes) * percent) & (differing <= odd)


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).view(U).reshape(len(whole), -1)


def _fitting(table: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of ``table``, each with the rows of other components that it may be alike.

    ``table`` has the texts of blocks ``low`` and ``high`` of one band value, which
    are compared with each other. A pair that also meets in an earlier band is left
    to it.
    """
    get = {c: table.column(c).to_numpy() for c in ("id", "band", "component", "n_shingles", "n_samples", "own", "low", "high")}
    bitmaps, bands = _rows(table.column("bitmap")), _rows(table.column("bands"))
    low, high = (np.flatnonzero(get["own"] == get[side]) for side in ("low", "high"))
    for at in range(0, len(low), 256):
        i, j = low[at:at + 256, None], high[None]
        fit = (get["component"][i] != get["component"][j]) & ((get["id"][i] < get["id"][j]) | (get["low"][0] != get["high"][0]))
        fit &= _perhaps_alike(*((get[c][i], get[c][j]) for c in ("n_shingles", "n_samples")), (bitmaps[i], bitmaps[j]), percent)
        for k in np.flatnonzero(fit.any(axis=1)):
            x, others = low[at + k], high[fit[k]]
            yield x, others[np.argmax(bands[others] == bands[x], axis=1) == get["band"][x]]


def _with_a_match(table: pa.Table, percent: int) -> pa.Table:
    """The rows of ``table`` that may be alike with another one, as far as bitmaps tell."""
    kept = np.zeros(len(table), bool)
    for x, others in _fitting(table, percent):
        kept[others] = True
        kept[x] |= len(others) > 0
    return table.filter(pa.array(kept))


def _links_across(table: pa.Table, percent: int) -> pa.Table:
    """Links between texts of one band value that are in different components."""
    names, sets = table.column("id").to_numpy(), table.column("shingles")
    links = []
    for x, others in _fitting(table, percent):
        for y in others.tolist():
            a, b = sets[int(x)].values.to_numpy(), sets[y].values.to_numpy()
            common = len(np.intersect1d(a, b, True))
            if common * 100 >= (len(a) + len(b) - common) * percent:
                links.append((names[x], names[y]))
    ids = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ids.min(axis=1, initial=np.iinfo(np.int64).max), "b": ids.max(axis=1, initial=np.iinfo(np.int64).min)})


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text: str = "text",
                    banded: Callable[[np.ndarray], np.ndarray] = whole_bands) -> DataFrame:
    """(id, n_shingles, component_id, kept) of each document.

    Two documents are linked if they share ``percent`` of all their distinct
    5-word shingles or more; a component is what links reach, named by its
    smallest id, and only the document with that id is kept. Texts of fewer than
    five words are one shingle. Documents with a null or empty text, or without
    words, are linked with nothing and kept. Rows that repeat an id count as one
    document in links and each get a row. Rows with a null id take part through
    equal texts only. ``banded`` turns MinHash values into the numbers by which
    texts meet, one for each band.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"))
    every = saved(docs.mapInArrow(lambda batches: _mark_batches(batches, banded), MARKS), "near-dedup")
    owners = saved(every.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("owner")), "near-dedup")
    texts = every.join(owners, ["set_a", "set_b"]).where("id = owner").dropDuplicates(["id", "set_a", "set_b"])
    texts = saved(texts.select("id", "n_shingles", "n_samples", "bands", "bitmap"), "near-dedup")

    bands = texts.select("id", F.posexplode("bands").alias("band", "value"))
    first = bands.groupBy("value").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = saved(bands.join(first, "value").select("id", "band", "value", "first"), "near-dedup")
    known = saved_in_passes(lambda share: sets_of(share, members, "id"), docs, "id", "near-dedup")
    pairs = members.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    size = ["n_shingles", "n_samples", "bitmap"]
    left, right = (texts.select(F.col("id").alias(end), F.struct(*size).alias(f"of_{end}")).hint("merge") for end in "ab")

    @F.arrow_udf("boolean")
    def possible(x: pa.Array, y: pa.Array) -> pa.Array:
        sizes, samples = ((x.field(c).to_numpy(), y.field(c).to_numpy()) for c in size[:2])
        return pa.array(_perhaps_alike(sizes, samples, (_rows(x.field("bitmap")), _rows(y.field("bitmap"))), percent))

    likely = pairs.join(left, "a").join(right, "b").where(possible("of_a", "of_b"))
    links = saved(alike(likely, known, percent), "near-dedup")

    groups = components(links)
    placed = members.join(groups, "id", "left").select("id", "band", "value", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    apart = placed.join(split.where("low < high and n > 2").select("value", F.ceil(F.col("n") / BLOCK).alias("blocks")), "value")
    apart = apart.join(texts.hint("merge"), "id").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    apart = apart.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "other")
    meeting = ["value", "low", "high"]
    matched = saved(apart.groupBy(*meeting).applyInArrow(lambda table: _with_a_match(table, percent), apart.schema), "near-dedup")
    more = matched.join(known.hint("merge"), "id").groupBy(*meeting).applyInArrow(
        lambda table: _links_across(table, percent), "a bigint, b bigint")
    groups = components(links.union(more)).withColumnRenamed("id", "owner")

    named = owners.join(groups, "owner", "left").select("set_a", "set_b", F.coalesce("component", "owner").alias("component"))
    found = every.select("id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))
