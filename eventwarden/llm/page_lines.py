"""Parse HTML into lines of text with tag counts, using the standard library parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


VOID_TAGS = _tags(
    "area base br col embed hr img input link meta param source track wbr"
)
HEADING_TAGS = _tags("h1 h2 h3 h4 h5 h6")
BOILERPLATE_TAGS = _tags("aside dialog footer form header menu nav")
CONTAINER_TAGS = BOILERPLATE_TAGS | _tags(
    "article body center div html main section td"
)
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS
BLOCK_TAGS |= _tags(
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup"
)
BLOCK_TAGS |= _tags("hr li ol p pre summary table tbody tfoot th thead tr ul")
NON_TEXT_TAGS = _tags(
    "audio button canvas iframe noscript object script select style svg template"
)
NON_TEXT_TAGS |= _tags("textarea title video")

# Open elements that each start tag implicitly closes. Any block also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": _tags("li"),
    "dd": _tags("dd dt"),
    "dt": _tags("dd dt"),
    "td": _tags("td th"),
    "th": _tags("td th"),
    "tr": _tags("td th tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = _tags("""
    ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply share sharing sidebar
    social sponsor sponsored subscribe toolbar topbar widget
    """)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
STATE_CLASS = re.compile(r"\S*(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")
MIN_TITLE_CHARS = 12


@dataclass(eq=False)
class Element:
    """A block element with its line count and non-link character count."""

    tag: str
    parent: Element | None
    is_furniture: bool = False
    has_title: bool = False
    chars: int = 0
    lines: int = 0


@dataclass(frozen=True)
class Line:
    """The text between two block boundaries, with the number of tags since the previous line."""

    text: str
    tags: int
    links: int
    link_chars: int
    element: Element


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    names = " ".join(name for name in names.split() if not STATE_CLASS.match(name))
    return not BOILERPLATE_KEYWORDS.isdisjoint(
        word.lower() for word in NAME_WORD.findall(names)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style_match = HIDING_STYLE.search(attributes.get("style") or "")
    return (
        bool(style_match)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class PageLines(HTMLParser):
    """Collects ``lines`` and block ``elements`` in document order, tolerating malformed HTML."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", None)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._depth: Counter[str] = Counter()
        self._parts: list[str] = []
        self._title = ""
        self._muted = self._tags = self._links = self._link_chars = 0
        self.feed(OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        self.close()
        while self._open:
            self._pop()
        self._end_line()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a bogus comment like browsers do; the base class may raise."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while self._block.tag == "p" and tag != "br" and not self._muted:
                self._close("p")
            while self._block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._block.tag)
            self._end_line()
        self._tags += 1
        self._links += tag == "a"
        if tag in VOID_TAGS:
            return
        attributes = dict(attrs)
        in_code = self._depth["pre"] or self._depth["code"]
        has_keyword = bool(attrs) and not in_code and _has_boilerplate_name(attributes)
        skip_text = tag in NON_TEXT_TAGS or bool(attrs) and _is_hidden(attributes)
        if tag in BLOCK_TAGS:
            is_boilerplate = (
                tag in BOILERPLATE_TAGS
                or has_keyword
                and tag not in HEADING_TAGS | {"body", "html"}
            )
            self._block = Element(
                tag, self._block, is_boilerplate, tag in ("h1", "main")
            )
            self.elements.append(self._block)
        else:
            skip_text = skip_text or has_keyword
        self._open.append((tag, skip_text))
        self._depth[tag] += 1
        self._muted += skip_text

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._depth[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._depth["title"] and not self._depth["svg"]:
            self._title = " ".join(data.split())
        elif not self._muted:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._depth["a"] else 0

    def _close(self, tag: str) -> None:
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag, skip_text = self._open.pop()
        if tag in BLOCK_TAGS:
            self._end_line()
            closed, self._block = self._block, self._block.parent
            self._block.chars += closed.chars
            self._block.lines += closed.lines
            self._block.has_title |= closed.has_title
        self._depth[tag] -= 1
        self._muted -= skip_text
        return tag

    def _is_title(self, text: str) -> bool:
        """Return whether the text or the page title is a long enough prefix of the other."""
        prefix_len = min(len(text), len(self._title))
        return (
            prefix_len >= MIN_TITLE_CHARS
            and text[:prefix_len] == self._title[:prefix_len]
        )

    def _end_line(self) -> None:
        if self._muted or not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._tags, self._links, self._link_chars, self._block)
            )
            self._block.chars += max(len(text) - self._link_chars, 0)
            self._block.has_title |= self._is_title(text) and not self._link_chars
            self._block.lines += 1
            self._tags = 0
        self._parts, self._links, self._link_chars = [], 0, 0
