"""Extract text lines from HTML and classify them using the surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML elements grouped by layout behaviour.
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags mapped to the open elements they implicitly close.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_ELEMENTS = frozenset(
    """aside audio button canvas dialog footer form iframe menu nav noscript object script select
    style svg template textarea title video""".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar signup
    social sponsor sponsored subscribe toolbar topbar""".split()
)
# Exact class names and ids that mark the content container on pages without semantic elements.
CONTENT_NAMES = frozenset(
    """article article-body article-content content entry entry-content main main-content post
    post-body post-content story story-body""".split()
)
# A class such as "has-sidebar" describes a wrapper, not the sidebar itself.
_WRAPPER_CLASS = re.compile(r"\S*\b(?:has|with|no)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Decimal character references with leading zeros or excess digits, which can break the decoder.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """Confidence, based on the markup, that a line belongs to the main content."""

    FURNITURE = 0
    UNMARKED = 1
    NAMED = 2
    MAIN = 3
    ARTICLE = 4


class Line(NamedTuple):
    text: str
    element: str
    zone: Zone


class _Element(NamedTuple):
    tag: str
    block: str
    zone: Zone
    linked: bool
    number: int


def extract_text_lines(html: str) -> list[Line]:
    """Return the non-boilerplate text blocks of a page in document order.

    Character references are decoded and whitespace is collapsed. Link-only blocks outside an
    article are treated as navigation. If the page marks its main content, only a headline is kept
    from outside it. A container identified only by class or id must hold most of the text to be
    treated as the main content.

    Some sites wrap the whole page in a form or in a container such as "sidebar-layout". If that
    excludes every article, the page is parsed again with the ancestors of the first article
    headline exempted from those boilerplate rules.
    """
    parser = _LineParser(html)
    if parser.surest < Zone.ARTICLE and parser.wrappers:
        parser = _LineParser(html, excused=parser.wrappers)
    best_zone = parser.surest
    if best_zone == Zone.NAMED:
        content_length = sum(
            len(line.text) for line in parser.lines if line.zone == best_zone
        )
        if 2 * content_length <= sum(len(line.text) for line in parser.lines):
            return parser.lines
    has_headline = any(
        line.zone == best_zone and line.element == "h1" for line in parser.lines
    )
    return [
        line
        for line in parser.lines
        if line.zone == best_zone or line.element == "h1" and not has_headline
    ]


class _LineParser(HTMLParser):
    """Parse a page into ``lines``; ``wrappers`` holds the first article headline's ancestor ids."""

    def __init__(self, html: str, excused: frozenset[int] = frozenset()) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.wrappers: frozenset[int] = frozenset()
        self._excused = excused
        self._numbers = count(1)
        self._path = [_Element("", "", Zone.UNMARKED, False, 0)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._first: _Element | None = None
        self._all_linked = True
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
        self.close()
        self.end_line()
        self.surest = max((line.zone for line in self.lines), default=Zone.UNMARKED)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_ELEMENTS:
            self.end_line()
            if tag != "br":
                while (
                    block := self._path[-1].block
                ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                    self._close(block)
        if tag == "h1" and self._open["article"] and not self.wrappers:
            self.wrappers = frozenset(element.number for element in self._path)
        if tag not in VOID_ELEMENTS:
            parent = self._path[-1]
            element_id = next(self._numbers)
            zone = _classify_zone(
                tag, dict(attrs), parent.zone, element_id in self._excused
            )
            in_link = (
                parent.linked or tag == "a" and any(name == "href" for name, _ in attrs)
            )
            block = tag if tag in BLOCK_ELEMENTS else parent.block
            self._path.append(_Element(tag, block, zone, in_link, element_id))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_ELEMENTS:
            self.end_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._path[-1]
        if element.zone != Zone.FURNITURE:
            self._parts.append(data)
            if not data.isspace():
                self._first = self._first or element
                if self._all_linked and not element.linked:
                    self._all_linked = self._first.linked and not any(
                        map(str.isalnum, data)
                    )

    def end_line(self) -> None:
        first = self._first
        if first and (
            first.zone == Zone.ARTICLE or first.block == "h1" or not self._all_linked
        ):
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(Line(text, first.block, first.zone))
        self._parts, self._first, self._all_linked = [], None, True

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._path.pop().tag
            self._open[closed_tag] -= 1


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone, is_wrapper: bool
) -> Zone:
    role = attributes.get("role")
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if "hidden" in attributes or "display:none" in style:
        return Zone.FURNITURE
    if attributes.get("itemprop") == "articleBody":
        return Zone.ARTICLE
    if tag == "main" or role == "main":
        return max(parent_zone, Zone.MAIN)
    if is_wrapper and tag == "form":
        return parent_zone
    if (
        parent_zone == Zone.FURNITURE
        or tag in BOILERPLATE_ELEMENTS
        or role in BOILERPLATE_ROLES
    ):
        return Zone.FURNITURE
    names, words = "", set()
    if attributes and tag not in ("html", "body"):
        names = _WRAPPER_CLASS.sub(
            "", f"{attributes.get('class')} {attributes.get('id')}"
        )
        words = {word.lower() for word in _NAME_WORD.findall(names)}
    if tag == "article":
        return Zone.FURNITURE if "comment" in words else Zone.ARTICLE
    # An article's header contains its headline; any other header is site boilerplate.
    is_site_header = parent_zone == Zone.UNMARKED and (
        tag == "header" or "header" in words
    )
    if not is_wrapper and (is_site_header or words & BOILERPLATE_WORDS):
        return Zone.FURNITURE
    has_content_name = not CONTENT_NAMES.isdisjoint(
        names.lower().replace("_", "-").split()
    )
    return max(parent_zone, Zone.NAMED) if has_content_name else parent_zone
