"""Text blocks of a web page, with their place in the page's element tree."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from zlib import crc32


_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>|<[!?][^>]*>""",
                  re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MARKS = re.compile(r"""(?<!\S)(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CLASS = re.compile(r"""(?<!\S)class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                   "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table body article section div main".split())

# Elements and names of elements that never hold a page's own text.
_APART = frozenset("head nav footer aside form button select svg math template dialog menu object".split())
_APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr "
    "notice notices sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus respond "
    "share sharing social related recommended newsletter subscribe subscription popup modal pagination pager "
    "complementary contentinfo footer header masthead search login signup".split())
# Within an article the words above can be its subject, so only these whole classes and roles count.
_APART_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle ad-slot ad-container ad-banner form search-form "
    "login-form signup-form subscribe-form newsletter-form comment-form comment-respond comment comments comment-list "
    "commentlist comments-area".split())


@dataclass(frozen=True)
class Place:
    """Where an element lies.

    ``apart`` tells that it cannot hold the page's own text.  ``beside`` counts
    the elements around it whose names only suggest that, outside its article.
    """

    article: bool = False
    main: bool = False
    apart: bool = False
    beside: int = 0

    def within(self, name: str, attributes: str) -> Place:
        """The place of a new element here."""
        article, main = self.article or name == "article", self.main or name in ("article", "main")
        apart = self.apart or name in _APART or name == "header" and not main or (
            main and any(not _APART_MARKS.isdisjoint("".join(value).lower().split())
                         for value in _MARKS.findall(attributes)))
        named = not article and name not in ("html", "body", "main") and "=" in attributes and not _APART_NAMES.isdisjoint(
            word for value in _NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(value).lower()))
        return Place(article, main, apart, self.beside + named)


@dataclass
class Block:
    """A run of text: its element's path and inner tags as checksums, and how it is placed.

    ``main`` tells that it belongs to what the page marks as its own text,
    ``apart`` that it is no text of the page's own.
    """

    text: str
    path: int
    style: int
    place: Place
    main: bool = False
    apart: bool = False


def _judge(blocks: list[Block]) -> None:
    """Find the page's own articles: those with the fewest elements around them that suggest something else.

    So an article in a frame named for its sidebar counts, and teasers of other
    articles beside it do not.  Without articles, the main element counts.
    """
    levels = [b.place.beside for b in blocks if b.place.article and not b.place.apart]
    for block in blocks:
        place = block.place
        if levels:
            block.main = place.article and place.beside == min(levels)
        else:
            block.main = place.main
        block.apart = place.apart or place.beside > 0 and not block.main


def page_blocks(html: str) -> list[Block]:
    """All blocks of text in page order; scripts, styles and comments in the markup have none.

    Tags that are left open or closed out of order are tolerated.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int, Place]] = [("", 0, Place())]  # name, path, place
    pieces: list[str] = []
    style, position = 0, 0

    def finish() -> None:
        nonlocal style
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            inner = next(entry for entry in reversed(stack) if entry[0] not in _INLINE)
            blocks.append(Block(text, inner[1], style, stack[-1][2]))
        pieces.clear()
        style = 0

    while tag := _TAG.search(html, position):
        pieces.append(html[position:tag.start()])
        position = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in _VOID:
            if name == "hr":
                finish()
            elif name == "br":
                pieces.append(" ")
            continue
        if name in _RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, position)
            position = end.end() if end else len(html)
            continue
        around = stack[-1][2]
        if closing:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
            if at is None:
                continue
            if name not in _INLINE or any(entry[2] != around for entry in stack[at - 1:]):
                finish()
            del stack[at:]
            continue
        if name not in _INLINE:
            finish()
            closes = {"p"} | _CLOSED_BY_NEXT.get(name, set())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in closes:
                    del stack[i:]
                elif stack[i][0] in _SCOPES:
                    break
        _, path, around = stack[-1]
        place = around.within(name, tag[3])
        if name in _INLINE:
            if place != around:
                finish()
            style = crc32(name.encode(), style)
        else:
            # Ids and other attributes can differ from page to page.
            classes = _CLASS.search(tag[3])
            path = crc32(f"/{name} {' '.join(''.join(filter(None, classes.groups())).split()) if classes else ''}".encode(), path)
        stack.append((name, path, place))
    pieces.append(html[position:])
    finish()
    _judge(blocks)
    return blocks
