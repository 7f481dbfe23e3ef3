"""Find benchmark items that occur in documents, also with a few edits.

An item may differ from its copy by a budget of edits. Cut into one piece more
than the budget, at least one piece of it must occur unchanged. One pass over a
document finds all pieces of a block of items; around each hit the whole item is
compared with the text by Myers' bit-parallel edit distance. Upper and lower case
count as equal, so a copy in capitals is found too. Short items must occur as
they are, as whole words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.shingles import by_size

EXACT = -1  # the budget of items that must occur as they are
BLOCK_CHARS = 4_000_000  # characters of items that one pass over the documents looks for
_FOLDED = {c: f for c in range(0x20000) if (f := next((x for x in (chr(c).casefold(), chr(c).lower()) if len(x) == 1), chr(c))) != chr(c)}


def folded(text: str) -> str:
    """``text`` without differences of case, each character for itself, so that places stay the same."""
    whole = text.casefold()
    return whole if len(whole) == len(text) else text.translate(_FOLDED)


def best_end(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """(edits, end) of the substring of ``text`` nearest to ``item``, first of equals; None beyond ``budget`` edits."""
    size = len(item)
    last, every = 1 << (size - 1), (1 << size) - 1
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        where[char] |= 1 << i
    up, down, edits = every, 0, size
    best = (size, 0)
    for at, char in enumerate(text, 1):
        same = where.get(char, 0)
        cross = (((same & up) + up) ^ up) | same
        same |= down
        rise, fall = down | ~(cross | up) & every, up & cross
        edits += bool(rise & last) - bool(fall & last)
        if edits < best[0]:
            best = (edits, at)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | ~(same | rise) & every, rise & same
    return best if best[0] <= budget else None


def _matcher(items: list[tuple[int, str]], error_rate: float, exact_below: int):
    pieces: dict[str, list] = defaultdict(list)
    for item_id, text in items:
        text = folded(text)
        budget = int(len(text) * error_rate) if len(text) >= exact_below else EXACT
        if budget == EXACT:
            pieces[text].append((item_id, text, 0, budget))
            continue
        cuts = [i * len(text) // (budget + 1) for i in range(budget + 2)]
        for a, b in zip(cuts, cuts[1:]):
            pieces[text[a:b]].append((item_id, text, a, budget))
    automaton = ahocorasick.Automaton()
    for piece, owners in pieces.items():
        automaton.add_word(piece, (len(piece), owners))
    automaton.make_automaton()
    return automaton


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word goes on beyond either side of a part of ``text``."""
    return not (text[start - 1:start].isalnum() and text[start].isalnum() or text[end:end + 1].isalnum() and text[end - 1].isalnum())


def _found(automaton, text: str) -> list[tuple[int, int, int]]:
    """(item, end, edits) of each item in ``text``, once for each place."""
    text = folded(text)
    tried: dict[int, int] = {}  # how far the text has been compared with each item
    out = []
    for end, (size, owners) in automaton.iter(text):
        for item_id, item, offset, budget in owners:
            if budget == EXACT:
                if _whole_words(text, end + 1 - size, end + 1):
                    out.append((item_id, end + 1, 0))
                continue
            start = max(0, end + 1 - size - offset - budget)
            if end < tried.get(item_id, -1):
                continue
            window = text[start:start + len(item) + 2 * budget]
            if hit := best_end(item, window, budget):
                tried[item_id] = start + hit[1]
                out.append((item_id, start + hit[1], hit[0]))
    return out


def _blocks(benchmark: DataFrame, id_col: str, text: str) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    for row in benchmark.where(F.trim(text) != "").select(id_col, text).distinct().toLocalIterator():
        block.append(tuple(row))
        held += len(row[1])
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, exact_below: int = 40,
          id_col: str = "doc_id", item_col: str = "item_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, end, edits): each place where a document holds a benchmark item.

    ``edits`` are insertions, deletions and replacements of characters, at most
    ``error_rate`` of the item's length; a change of case is none. ``end`` is the place after its last
    character. Items under ``exact_below`` characters are found where they occur
    as whole words, without edits; ordinary texts hold such items by chance, so
    they are weaker evidence. Null and blank items are not looked for; null and
    empty documents hold none. Repeated documents are reported each, repeated items once. The items
    are read in blocks of bounded size, each with its own pass over the documents.
    """
    schema = f"{id_col} bigint, {item_col} bigint, end bigint, edits int"
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"))

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _matcher(items, error_rate, exact_below)
            for part in by_size(batches):
                found = [(i, *hit) for i, t in zip(part["id"], part["text"]) if t for hit in _found(automaton, t)]
                columns = zip(*found) if found else ((),) * 4
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [id_col, item_col, "end", "edits"])
        return rows.mapInArrow(run, schema)

    found = [search(block) for block in _blocks(benchmark, item_col, text)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)
