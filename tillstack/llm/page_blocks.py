"""Cutting web pages into blocks: stretches of text between the tags that lay out a page."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

# Tags inside a line of text; all others start a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# Never shown as text of the page, or only inside a control.
UNSEEN = frozenset("script style template noscript title select textarea button iframe object svg canvas audio video".split())
# An element that ends an earlier one of its kind, unless one of these lies between them.
REPEATS = {
    "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"tr", "table"}, "th": {"tr", "table"},
    "tr": {"table"}, "option": {"select"}}
NAMED_BY = ("class", "id", "role")
# Elements kept of those around a block, so that unclosed ones cannot pile up.
NEAREST = 32


class Block(NamedTuple):
    """A block's text, the elements around it (tag and names, innermost last) and its share of link text."""

    text: str
    path: tuple[str, ...]
    links: float


class _Cutter(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.tags: list[str] = []
        self.names: list[str] = []
        self.unseen = self.in_link = self.linked = 0
        self.pieces: list[str] = []

    def cut(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, tuple(self.names[-NEAREST:]), min(1.0, self.linked / len(text))))
        self.pieces.clear()
        self.linked = 0

    def leave(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        self.unseen -= sum(tag in UNSEEN for tag in self.tags[depth:])
        del self.tags[depth:], self.names[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link += tag == "a"
            if tag == "br":
                self.pieces.append(" ")
            return
        self.cut()
        self.in_link = 0
        if tag in EMPTY:
            return
        if self.tags and self.tags[-1] == "p":
            self.leave(len(self.tags) - 1)
        if tag in REPEATS:
            for depth in reversed(range(len(self.tags))):
                if self.tags[depth] == tag:
                    self.leave(depth)
                    break
                if self.tags[depth] in REPEATS[tag]:
                    break
        named = " ".join(value for name, value in attrs if name in NAMED_BY and value)
        self.tags.append(tag)
        self.names.append(f"{tag} {named}" if named else tag)
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # In HTML the slash means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
            return
        self.cut()
        for depth in reversed(range(len(self.tags))):
            if self.tags[depth] == tag:
                self.leave(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def page_blocks(html: str | None) -> list[Block]:
    """All blocks of a page in order; none for a null, empty or textless page.

    Character references are decoded and white space inside a block becomes one space.  Scripts,
    styles, comments, the page's title and form controls have no blocks.  Broken markup is read as
    far as it goes: elements end with those around them.
    """
    cutter = _Cutter()
    cutter.feed(html or "")
    cutter.close()
    cutter.cut()
    return cutter.blocks


def name_words(element: str) -> list[str]:
    """An element's tag and the words of its class, id and role: ``div postBody side-bar`` has five."""
    tag, _, named = element.partition(" ")
    return [tag, *(word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", named))]
