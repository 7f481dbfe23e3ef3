"""Remove strings of 100 bytes or more that occur earlier in a corpus, by suffix arrays.

Every string of 100 bytes belongs to the smallest hash among its 48-byte parts,
so equal strings belong to equal hashes. Neighbouring strings of a document that
belong to one hash form a segment. Only hashes that occur again are followed up:
their segments, equal ones once, are dealt into shards by hash, and a suffix
array of each shard puts equal strings side by side; a hash with one segment
needs none. A hash with very many
different segments is spread over several shards; what is first in each of these
is then compared once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.common import saved
from mercata.llm.shingles import _BYTE, U, _powers, by_size, mix
from mercata.llm.suffixes import common_prefixes, suffix_array

LENGTH, PART = 100, 48  # bytes of a string, and of the parts whose hashes it is found by
SHARD_BYTES = 4_000_000  # about as much text as one suffix array covers
SPREAD = 20_000  # different segments of one hash that stay in one shard
LOWEST = -(1 << 63)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hash, segment hash, first start, number of starts, within) of each segment of one document's bytes.

    ``within`` tells whether the hash may occur more than once in the segment itself, as in periodic text.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, U),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    up, down = _powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_BYTE_EXACT[data] * up[:len(data)], out=sums[1:])
    parts = mix((sums[PART:] - sums[:-PART]) * down[:len(data) - PART + 1])
    least = _least(parts, LENGTH - PART + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(first, len(least)))
    ends = first + count - 1 + LENGTH
    width = LENGTH - PART
    covering = ~_least(~np.concatenate([np.zeros(width, U), least, np.zeros(width, U)]), width + 1)
    chosen = np.flatnonzero(parts == covering)  # the parts that are smallest in some string
    twice = chosen[:-1][parts[chosen[1:]] == parts[chosen[:-1]]]
    within = np.zeros(len(first) + 1, np.int64)
    np.add.at(within, np.maximum(0, np.searchsorted(first, twice - width, "right") - 1), 1)
    np.add.at(within, np.searchsorted(first, twice, "right"), -1)
    wholes = mix((sums[ends] - sums[first]) * down[first] + count.astype(U))
    return least[first], wholes, first, count, np.cumsum(within)[:-1] > 0


_BYTE_EXACT = _BYTE.copy()
_BYTE_EXACT[65:91] = mix(_BYTE[65:91] + U(1))  # here capitals count as letters of their own


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in by_size(batches):
        found = [segments(np.frombuffer((t or "").encode(), np.uint8)) for t in rows["text"]]
        part, whole, first, count, within = (np.concatenate(c) for c in zip(*found))
        ids = np.repeat(np.array(rows["id"], np.int64), [len(f[0]) for f in found])
        yield pa.RecordBatch.from_pydict({"part": part.view(np.int64), "whole": whole.view(np.int64), "id": ids,
                                          "first": first.astype(np.int32), "n": count.astype(np.int32), "within": within})


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted segment of the documents."""
    for rows in by_size(batches):
        for i, text, wanted in zip(rows["id"], rows["text"], rows["wanted"]):
            data = text.encode()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([w["shard"] for w in wanted], pa.int64()), "spread": pa.array([w["spread"] for w in wanted], pa.bool_()),
                "id": pa.array([i] * len(wanted), pa.int64()), "first": pa.array([w["first"] for w in wanted], pa.int32()),
                "bytes": pa.array([data[w["first"]:w["first"] + w["n"] - 1 + LENGTH] for w in wanted], pa.binary())})


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true ``flags`` begin, and where they end."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _repeats(table: pa.Table) -> pa.Table:
    """Starts of strings in one shard that occur in it before: (id, first, end), and ``string`` null.

    For segments of a hash that several shards share, also each other start,
    with two hashes of its string.
    """
    table = table.sort_by([("id", "ascending"), ("first", "ascending")])
    pieces = table.column("bytes").to_pylist()
    sizes = np.array([len(p) + 1 for p in pieces])
    begins = np.cumsum(sizes) - sizes
    # Bytes above 250 do not occur in UTF-8: 255 ends each segment, and 0 (as all others are raised by one) the text.
    text = np.append(np.frombuffer(b"\xfe".join(pieces) + b"\xfe", np.uint8).astype(np.uint16) + 1, 0)
    order = suffix_array(text)
    shared = common_prefixes(text.astype(np.uint8), order)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    start = np.append(np.arange(len(text) - 1) - begins[owner] + LENGTH < sizes[owner], False)
    order = order[start[order]]
    groups = np.flatnonzero(np.concatenate([[True], shared[order[1:]] < LENGTH]))
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    again = np.zeros(len(text), bool)
    again[order] = earliest != order
    low, high = _spans(again)
    ids, first = table.column("id").to_numpy(), table.column("first").to_numpy().astype(np.int64)
    shift = first - begins
    spread = np.flatnonzero(table.column("spread").to_numpy(zero_copy_only=False)[owner] & start[:-1] & ~again[:-1])
    up, down = _powers.to(len(text) + 1)
    strings = []
    for table_of in (_BYTE_EXACT, mix(_BYTE_EXACT.copy())):
        sums = np.concatenate([np.zeros(1, U), np.cumsum(table_of[text[:-1] & 255] * up[:len(text) - 1], dtype=U)]) if len(spread) else up[:1]
        strings.append(mix((sums[spread + LENGTH] - sums[spread]) * down[spread]).view(np.int64) if len(spread) else np.zeros(0, np.int64))
    at = np.concatenate([low, spread])
    end = np.concatenate([high, spread + 1])
    none = np.concatenate([np.ones(len(low), bool), np.zeros(len(spread), bool)])
    of = owner[at]
    return pa.table({"id": ids[of], "first": at + shift[of], "end": end + shift[of],
                     **{f"string{i}": pa.array(np.concatenate([np.zeros(len(low), np.int64), s]), mask=none) for i, s in enumerate(strings)}})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without the strings that start in its spans."""
    for rows in by_size(batches):
        out: dict[str, list] = {"doc_id": rows["doc_id"], "n_bytes": [], "removed": [], "kept": []}
        for text, starts in zip(rows["text"], rows["starts"]):
            data = np.frombuffer((text or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if starts:
                bounds = np.array([(s["first"], s["end"] - 1 + LENGTH) for s in starts]).clip(0, len(data))
                np.add.at(change, bounds[:, 0], 1)
                np.add.at(change, bounds[:, 1], -1)
            gone = np.cumsum(change)[:-1] > 0
            out["n_bytes"].append(len(data))
            out["removed"].append([{"at": int(a), "end": int(b)} for a, b in zip(*_spans(gone))])
            out["kept"].append(data[~gone].tobytes())
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("at", pa.int64()), ("end", pa.int64())])), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out.values(), kinds)], list(out))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, removed, kept): each text's UTF-8 bytes without those of repeated 100-byte strings.

    A string is repeated if it also starts earlier: in a document with a smaller
    id, or further up in the same one; overlapping occurrences count. ``removed``
    has the spans taken out, ``kept`` the bytes left, which may begin or end
    within a character. Strings are judged on the texts as given. A null text is
    an empty one; texts under 100 bytes stay whole. Ids tell documents apart:
    rows that share one are all cut wherever one of them is. A null id comes first.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(LOWEST)).alias("id"),
                       F.col(text).alias("text"))
    made = rows.select("id", "text").mapInArrow(_segment_rows, "part bigint, whole bigint, id bigint, first int, n int, within boolean")
    made = saved(made, "repeated-strings")
    hashes = made.groupBy("part").agg(F.count("*").alias("uses"), F.max("within").alias("within")).where("uses > 1 or within").select("part", "within")
    found = saved(made.drop("within").join(hashes, "part"), "repeated-strings")
    owners = found.groupBy("part", "whole").agg(F.min(F.struct("id", "first", "n")).alias("owner"), F.max("within").alias("within"))
    owners = saved(owners.select("part", "whole", "owner.*", "within"), "repeated-strings")

    # All strings of a segment that is the only one of its hash are new where it occurs first.
    sizes = saved(owners.groupBy("part").agg(F.count("*").alias("different"), F.sum(F.col("n") + LENGTH).alias("bytes"), F.max("within").alias(
        "within")).where("different > 1 or within").drop("within"), "repeated-strings")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    shards = total // SHARD_BYTES + 1
    over = F.when(F.col("different") > SPREAD, F.ceil(F.col("different") / SPREAD)).alias("over")
    dealt = owners.drop("within").join(sizes.select("part", over), "part").withColumn("spread", F.col("over").isNotNull()).withColumn(
        "shard", F.pmod(F.xxhash64("part", F.when(F.col("spread"), F.pmod("whole", "over"))), F.lit(shards)))
    wanted = dealt.groupBy("id").agg(F.collect_list(F.struct("shard", "spread", "first", "n")).alias("wanted"))
    cut = rows.select("id", "text").where(F.col("text").isNotNull()).join(wanted.hint("merge"), "id").mapInArrow(
        _cut_out, "shard bigint, spread boolean, id bigint, first int, bytes binary")
    repeats = saved(cut.groupBy("shard").applyInArrow(
        _repeats, "id bigint, first bigint, end bigint, string0 bigint, string1 bigint"), "repeated-strings")

    strings, place = ["string0", "string1"], F.struct("id", "first")
    single = repeats.where("string0 is not null")
    earliest = single.groupBy(*strings).agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high")
    copies = found.join(owners.select("part", "whole", F.struct("id", "first").alias("owner")), ["part", "whole"]).where(place > F.col("owner"))
    starts = (repeats.where("string0 is null").select("id", "first", "end")
              .union(single.join(earliest, strings).where(place > F.col("low")).select("id", "first", "end"))
              .union(copies.select("id", F.col("first").cast("bigint"), (F.col("first") + F.col("n")).cast("bigint"))))
    starts = starts.groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("starts"))
    return rows.join(starts.hint("merge"), "id", "left").select("doc_id", "text", "starts").mapInArrow(
        _without, "doc_id bigint, n_bytes bigint, removed array<struct<at:bigint,end:bigint>>, kept binary")
