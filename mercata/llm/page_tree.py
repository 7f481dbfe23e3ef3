"""Web pages as trees of blocks."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements that are part of the line they stand in; every other element is a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span strike strong sub "
    "sup time tt u var wbr".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never read as text.
UNREAD = frozenset("script style template noscript iframe object svg math head title select".split())
#: Where an end tag may be missing: an element of the key ends open ones of its value.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: A search for an open element to end does not leave these.
HOLDERS = frozenset("ul ol dl table div section article main aside nav body".split())
#: Elements nested deeper than this are read as blocks of the element at this depth.
MAX_DEPTH = 60


class Block:
    """An element: its ``name`` with classes, its ``parts`` in page order (texts and blocks), and how much of it is links."""

    __slots__ = ("linked", "name", "parts", "tag")

    def __init__(self, tag: str, name: str):
        self.tag, self.name, self.parts, self.linked = tag, name, [], 0

    def lines(self) -> list[str]:
        """The block's own texts, white space made single spaces; blocks in between part them."""
        out, run = [], []
        for part in [*self.parts, None]:
            if isinstance(part, str):
                run.append(part)
            elif run:
                if line := " ".join("".join(run).split()):
                    out.append(line)
                run = []
        return out


def _named(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """The element with its classes and role, and with numbers left out, as in ``div post main``.

    Ids name larger parts of a page only; on headings and paragraphs they are mere link targets.
    """
    about = " ".join(v for k, v in attrs if v and (k in ("class", "role") or k == "id" and tag in HOLDERS))
    return " ".join([tag, *re.sub(r"\d+", "", about).lower().split()])


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Block("", "")]
        self.unread: list[str] = []
        self.links = self.deeper = 0

    def _end(self, tags: tuple[str, ...], holders: frozenset[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in holders:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread:
            if tag == self.unread[-1]:
                self.unread.append(tag)
            return
        if tag == "body":
            self.links = 0
        if tag == "br" or tag == "img":
            self.open[-1].parts.append(" ")
        elif tag in UNREAD:
            self.unread.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag not in INLINE:
            self._end(("p",), HOLDERS)
            if tag in ENDS:
                self._end(ENDS[tag], HOLDERS)
            block = Block(tag, _named(tag, attrs))
            self.open[-1].parts.append(block)
            if tag not in VOID:
                if len(self.open) < MAX_DEPTH:
                    self.open.append(block)
                else:
                    self.deeper += 1

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag == self.unread[-1]:
                self.unread.pop()
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE and tag not in VOID:
            if self.deeper:
                self.deeper -= 1
                self.open[-1].parts.append(Block(tag, tag))
            else:
                self._end((tag,))

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.open[-1].parts.append(data)
            if self.links:
                self.open[-1].linked += len(data)


def read_page(html: str | None) -> Block:
    """The tree of a page; without its scripts, styles and comments, and however badly its tags are nested."""
    reader = _Reader()
    reader.feed(html or "")
    if not reader.rawdata.startswith("<!--"):  # the rest of the page is a comment that never ends
        reader.close()
    return reader.open[0]
