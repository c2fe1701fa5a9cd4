"""Parse an HTML page into its elements, with what the main-text model looks at for each."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import log1p

INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text no reader sees as text.
UNSEEN = frozenset("head script style template noscript svg math iframe object canvas select textarea button".split())
#: Opening one of the first closes an open one of the second kind.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: What may stand in a head. Anything else ends it, also without an end tag.
_HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_SCOPES = frozenset("ul ol dl table".split())

SIDE_TOKENS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog "
    "disclaimer discussion disqus footer form gdpr header login masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar "
    "signup skyscraper social sponsor sponsored subscribe subscription toolbar widget".split())
MAIN_TOKENS = frozenset("article articlebody body content entry main post story text".split())
_TOKEN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
#: Names that begin so tell how the page is laid out around an element, not what the element is: `has-sidebar`, `no-comments`.
_STATE = re.compile(r"(?:has|no|not|with|without|is|hide|show)(?:[-_]|(?=[A-Z]))")

FEATURES = ("depth", "text", "density", "links", "sentences", "paragraphs", "page_share", "starts_at", "siblings", "place",
            "parent_share", "side_tokens", "side_above", "side_share", "main_tokens")


class PageTree(HTMLParser):
    """Elements in page order. An inline element without attributes of note belongs to the element around it."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.tokens = [-1], ["#page"], [frozenset()]
        self.text, self.linked, self.stops, self.elements, self.starts = [0], [0], [0], [1], [0]
        self.marks: list[str | None] = [None]
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.block = self.unseen = self.links = self.seen = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in _HEAD_PARTS:
            self._close_last()
        if tag not in INLINE:
            self.block += 1
            self._end_implied(tag)
        around = self.open[-1][1]
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "data-part")}
        if tag in INLINE and not named:
            element = around
            self.elements[around] += 1
        else:
            element = len(self.parent)
            self.parent.append(around)
            self.tags.append(tag)
            names = " ".join(named.get(k, "") for k in ("class", "id", "role") if tag not in ("html", "body")).split()
            words = _TOKEN.findall(" ".join(name for name in names if not _STATE.match(name)))
            self.tokens.append(frozenset([tag, *map(str.lower, words)]))
            self.marks.append(named.get("data-part"))
            for counts, first in ((self.text, 0), (self.linked, 0), (self.stops, 0), (self.elements, 1), (self.starts, self.seen)):
                counts.append(first)
        if tag == "br" and not self.unseen:
            self.pieces.append((element, self.block, " "))
        if tag not in VOID:
            self.open.append((tag, element))
            self.unseen += tag in UNSEEN
            self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if any(name == tag for name, _ in self.open[1:]):
            while self._close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close_last()
        if self.unseen:
            return
        element = self.open[-1][1]
        self.pieces.append((element, self.block, data))
        size = len(data) - data.count(" ") - data.count("\n")
        self.text[element] += size
        self.linked[element] += size if self.links else 0
        self.stops[element] += data.count(".")
        self.seen += size

    def _close_last(self) -> str:
        tag, _ = self.open.pop()
        self.unseen -= tag in UNSEEN
        self.links -= tag == "a"
        return tag

    def _end_implied(self, tag: str) -> None:
        """Close what the new block element ends without an end tag."""
        ended = _CLOSES.get(tag, set()) | {"p"}
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name in ended:
                while len(self.open) > depth:
                    self._close_last()
            elif name not in INLINE and (name in _SCOPES or tag not in _CLOSES):
                break

    def features(self) -> list[tuple[float, ...]]:
        """One row of `FEATURES` per element, over the element and all below it.

        `side_share` is the share of the page's text in the smallest element around it that has a side token, or 1: a name that
        nearly the whole page is in, says little about its parts.
        """
        count = len(self.parent)
        text, linked, stops, elements = (list(x) for x in (self.text, self.linked, self.stops, self.elements))
        paragraphs, children = [int(t == "p") for t in self.tags], [0] * count
        for n in range(count - 1, 0, -1):
            up = self.parent[n]
            for sums in (text, linked, stops, elements, paragraphs):
                sums[up] += sums[n]
            children[up] += 1
        depth, side_above, place, met = [0] * count, [0] * count, [0] * count, [0] * count
        side_share = [1.0] * count
        rows = []
        for n in range(count):
            up = max(self.parent[n], 0)
            side = len(self.tokens[n] & SIDE_TOKENS)
            if n:
                depth[n], side_above[n], place[n], side_share[n] = depth[up] + 1, side_above[up], met[up], side_share[up]
                met[up] += 1
            rows.append((depth[n], log1p(text[n]), text[n] / elements[n], linked[n] / (text[n] or 1), stops[n] / (text[n] or 1),
                         paragraphs[n], text[n] / (text[0] or 1), self.starts[n] / (text[0] or 1), children[up],
                         place[n] / (children[up] or 1), text[n] / (text[up] or 1), side, side_above[n],
                         side_share[n], len(self.tokens[n] & MAIN_TOKENS)))
            side_above[n] += side
            if side:
                side_share[n] = min(side_share[n], text[n] / (text[0] or 1))
        return rows
