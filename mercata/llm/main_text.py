"""The main text of web pages, found with a wrapper for each host.

Pages of one host are made from one template. Laying their trees over each other
shows it: what stays the same is template, and what varies are its slots. Slots
that serve as menus, notices and the like are told by their names and links.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.common import saved, ship
from mercata.llm.page_tree import Block, read_page

#: A text on most pages of a host is template once it stays the same while its surroundings take so many forms.
FORMS = 5
#: Elements of one name fill so many slots of their parent at most; later ones belong to the last of these.
RUNS = 8
#: Elements, and words in names of elements, that do not hold the page's own text.
ASIDE_TAGS = frozenset("nav aside footer form button dialog menu textarea fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar widget cookie cookies consent gdpr notice notices alert newsletter subscribe signup share sharing social related recommended "
    "comment comments disqus replies respond footer popup modal overlay login search pagination pager toolbar complementary "
    "contentinfo".split())
#: Elements that say that they hold the page's own text.
MAIN_TAGS = ("article", "main")

_HOST = r"(?s)^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)"


class Slot:
    """A place in a template: neighbouring elements of one name, however many a page has.

    It knows on how many ``pages`` it is, up to ``FORMS`` digests of its ``texts``
    and of its parent's texts ``around`` it, and how many of its characters are links.
    """

    __slots__ = ("around", "chars", "kids", "linked", "name", "pages", "texts")

    def __init__(self, name: str, pages: int, texts: list[str], around: list[str], chars: int, linked: int, kids: list[Slot]):
        self.name, self.pages, self.texts, self.around = name, pages, texts, around
        self.chars, self.linked, self.kids = chars, linked, kids

    def packed(self) -> list:
        return [self.name, self.pages, self.texts, self.around, self.chars, self.linked, [kid.packed() for kid in self.kids]]


def _unpacked(data: list) -> Slot:
    return Slot(*data[:6], [_unpacked(kid) for kid in data[6]])


def _groups(blocks: Iterable[Block]) -> list[tuple[str, list[Block]]]:
    """Elements inside ``blocks`` in page order, neighbours of one name together."""
    out: list[tuple[str, list[Block]]] = []
    runs: dict[str, list[list[Block]]] = {}
    last = None
    for part in (part for block in blocks for part in block.parts if isinstance(part, Block)):
        known = runs.setdefault(part.name, [])
        if part.name != last and len(known) < RUNS:
            known.append([])
            out.append((part.name, known[-1]))
        known[-1].append(part)
        last = part.name
    return out


def _slot(name: str, blocks: list[Block]) -> Slot:
    """One page's part of the template."""
    kids = [_slot(*group) for group in _groups(blocks)]
    lines = [line for block in blocks for line in block.lines()]
    text = blake2b("\n".join([*lines, *(kid.texts[0] for kid in kids)]).encode("utf-8", "replace"), digest_size=6).hexdigest()
    for kid in kids:
        kid.around = [text]
    return Slot(name, 1, [text], [""], sum(map(len, lines)) + sum(kid.chars for kid in kids),
                sum(block.linked for block in blocks) + sum(kid.linked for kid in kids), kids)


def aligned(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the pairs of equally named slots of two lists, in order, under which most slots match.

    Slots have a ``name`` and ``kids``. Returns the matching slots, at any depth, and the pairs.
    """
    if len(a) == len(b) and all(x.name == y.name for x, y in zip(a, b)):
        return sum(1 + aligned(x.kids, y.kids)[0] for x, y in zip(a, b)), [(i, i) for i in range(len(a))]
    most = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    score = {}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best = max(most[i][j + 1], most[i + 1][j])
            if x.name == y.name:
                score[i, j] = 1 + aligned(x.kids, y.kids)[0]
                best = max(best, most[i][j] + score[i, j])
            most[i + 1][j + 1] = best
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if most[i][j] == most[i - 1][j]:
            i -= 1
        elif most[i][j] == most[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return most[-1][-1], pairs[::-1]


def merged(a: Slot, b: Slot) -> Slot:
    """The template of two templates, or of a template and a page."""
    kids, i, j = [], 0, 0
    for x, y in [*aligned(a.kids, b.kids)[1], (len(a.kids), len(b.kids))]:
        kids += a.kids[i:x] + b.kids[j:y]
        if x < len(a.kids):
            kids.append(merged(a.kids[x], b.kids[y]))
        i, j = x + 1, y + 1
    texts, around = (sorted({*p, *q})[:FORMS] for p, q in ((a.texts, b.texts), (a.around, b.around)))
    return Slot(a.name, a.pages + b.pages, texts, around, a.chars + b.chars, a.linked + b.linked, kids)


def _is_aside(name: str, inside: bool) -> bool:
    """Whether an element's name says that it is no part of the text; an article may have a header of its own."""
    tag = name.split(" ")[0]
    words = set(re.split(r"[^a-z]+", name))
    if tag in ("html", "body", *MAIN_TAGS):
        return False
    return tag in ASIDE_TAGS or not words.isdisjoint(ASIDE_WORDS) or not inside and not words.isdisjoint({"header", "masthead"})


def _marked(slot: Slot, pages: int, inside: bool, only_main: bool, share: float) -> list:
    """[name, whether its own text counts, slots below] of a slot; slots without any of the page's text have none below.

    What stays the same on more than ``share`` of the ``pages`` is template.
    """
    kids = []
    inside = inside or slot.name.split(" ")[0] in MAIN_TAGS
    for kid in slot.kids:
        template = len(kid.texts) == 1 and len(kid.around) == FORMS and kid.pages > share * pages
        menu = not inside and 2 * kid.linked > kid.chars
        left_out = template or menu or _is_aside(kid.name, inside)
        kids.append([kid.name, False, []] if left_out else _marked(kid, pages, inside, only_main, share))
    own = slot.chars > sum(kid.chars for kid in slot.kids)
    return [slot.name, own and (inside or not only_main), kids]


def _any_text(marked: list) -> bool:
    return marked[1] or any(map(_any_text, marked[2]))


class _Place:
    """A slot to read, with the names that alignment needs."""

    __slots__ = ("kids", "name", "read")

    def __init__(self, data: list):
        self.name, self.read, self.kids = data[0], data[1], [_Place(kid) for kid in data[2]]


def _has_main(slot: Slot) -> bool:
    return slot.chars > 0 and (slot.name.split(" ")[0] in MAIN_TAGS or any(map(_has_main, slot.kids)))


@lru_cache(maxsize=256)
def _places(wrapper: str) -> _Place:
    root = _unpacked(json.loads(wrapper))
    slots = _marked(root, root.pages, False, _has_main(root), 0.5)
    if not _any_text(slots):  # a host of copies: what its pages share is their text
        slots = _marked(root, root.pages, False, _has_main(root), 1)
    return _Place(slots)


class _Group:
    """Elements of a page that fill one slot."""

    __slots__ = ("blocks", "kids", "name")

    def __init__(self, name: str, blocks: list[Block]):
        self.name, self.blocks, self.kids = name, blocks, [_Group(*group) for group in _groups(blocks)]


def _chosen(group: _Group, place: _Place, found: dict[int, bool]) -> None:
    """Note for each element of the page whether its text counts."""
    found |= {id(block): place.read for block in group.blocks}
    for i, j in aligned(group.kids, place.kids)[1]:
        _chosen(group.kids[i], place.kids[j], found)


def _text(block: Block, found: dict[int, bool], out: list[str]) -> None:
    run: list[str] = []
    for part in [*block.parts, None]:
        if isinstance(part, str):
            run.append(part)
            continue
        if found.get(id(block)) and (line := " ".join("".join(run).split())):
            out.append(line)
        run = []
        if part is not None:
            _text(part, found, out)


def extract(html: str | None, wrapper: str) -> str:
    """The page's own text, one line for each block."""
    page, found, out = read_page(html), {}, []
    _chosen(_Group("", [page]), _places(wrapper), found)
    _text(page, found, out)
    return "\n".join(out)


def _together(wrappers: Iterable[tuple[str, Slot]]) -> pa.RecordBatch:
    """One wrapper for each host."""
    known: dict[str, Slot] = {}
    for host, slot in wrappers:
        known[host] = merged(known[host], slot) if host in known else slot
    return pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.array([json.dumps(s.packed()) for s in known.values()], pa.string())],
                                      ["host", "wrapper"])


def _of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, pages = batch.column("host"), batch.column("html")
        yield _together((host.as_py(), _slot("", [read_page(page.as_py())])) for host, page in zip(hosts, pages))


def _of_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _together((host.as_py(), _unpacked(json.loads(wrapper.as_py())))
                    for batch in batches for host, wrapper in zip(batch.column("host"), batch.column("wrapper")))


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): the template that all pages of a host share.

    Every task lays its own pages over each other first. What is left of a large
    host is brought together in two steps, so that no task gets all of it.
    """
    schema = "host string, wrapper string"
    partial = pages.select("host", "html").mapInArrow(_of_pages, schema).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
    some = partial.groupBy("host", "part").applyInArrow(_of_wrappers, schema)
    return some.groupBy("host").applyInArrow(_of_wrappers, schema)


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the column ``text``: the article, without what surrounds it.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out, and so is a text that stays the same while the
    rest of a host's pages varies. Each block is one line, with single spaces for
    white space and characters for their references. A page without text, or
    that is null, has an empty one. Pages whose address names no host share a
    wrapper. Repeated pages each have their text.
    """
    ship(pages.sparkSession)
    placed = pages.withColumn("text", F.struct(F.coalesce(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("")).alias("host"),
                                               F.col(html).alias("html")))
    known = saved(wrappers(placed.select("text.*")), "wrappers")
    known = known.select(F.struct(F.col("host").alias("of"), "wrapper").alias("__template"))

    @F.arrow_udf("string")
    def texts(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py(), template.as_py()) for page, template in zip(html, wrapper)], pa.string())

    found = placed.join(known, F.col("text.host") == F.col("__template.of"))
    return found.withColumn("text", texts("text.html", "__template.wrapper")).drop("__template")
