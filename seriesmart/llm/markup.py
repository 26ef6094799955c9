"""Tokenize an HTML page into the tags and text runs that content extraction scores."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Token kinds. The FURNITURE kinds are boilerplate: content the markup marks as non-article.
WORDS = "words"
LINK_WORDS = "link words"
FURNITURE_WORDS = "furniture words"
INLINE = "inline"
BLOCK = "block"
WRAPPER = "wrapper"
FURNITURE = "furniture"

# Token zones: inside or outside the element marked as the article, or on a page without one.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# HTML tag names and ARIA roles.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("html body main article section div center form td".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer"
        " head header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead title tr"
        " ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe label menu nav noscript object script"
    " select style svg template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Class name and id patterns for boilerplate, articles, and purely descriptive modifiers.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(ads?|adverts?|advertis\w+|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu\w*"
    r"|breadcrumbs?|crumbs|masthead|topbar|foot|footer|side|sidebar|aside|widgets?|comments?|reply"
    r"|replies|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|signup|share|sharing"
    r"|social|related|recommended|teasers?|pagination|pager|toolbar|copyright)\b"
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<!\S)(article|entry|post|story)([-_]?(body|content|text))?(?!\S)"
)
_MODIFIER_NAME_PATTERN = re.compile(r"\b(tag|category|has|no|with)-\S+")
_NAME_BOUNDARY_PATTERN = re.compile(r"[_\d]|(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_HEADER, _OTHER = "header", "other"


class Token(NamedTuple):
    """A tag, which may end a block, or a run of decoded ``text`` with its number of ``words``."""

    zone: str
    kind: str
    tag: str = ""
    breaks: bool = False
    text: str = ""
    words: int = 0


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    furniture: str | None = None
    article_rank: int = 0
    block: _Element | None = None
    words: int = 0
    has_headline: bool = False
    has_blocks: bool = False
    linked: bool = False
    zone: str = UNMARKED


def tokenize(html: str, use_markup_hints: bool = True) -> list[Token]:
    """Tokenize a page, tolerating malformed HTML. A boilerplate subtree counts as one pair of tags.

    If ``use_markup_hints`` is false, markup that identifies the article or boilerplate is ignored.
    """
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    if not use_markup_hints:
        for element in parser.elements:
            element.furniture, element.article_rank = None, 0
    _resolve_zones(parser.elements)
    tokens = []
    for element, tag, text, word_count in parser.events:
        if not tag:
            kind = (
                FURNITURE_WORDS
                if element.furniture
                else LINK_WORDS if element.linked else WORDS
            )
            tokens.append(Token(element.zone, kind, text=text, words=word_count))
        elif not (element.furniture and element.parent.furniture):
            is_block = element.tag in _BLOCK_TAGS
            if element.furniture:
                kind = FURNITURE
            elif element.has_blocks and element.tag in _CONTAINER_TAGS:
                kind = WRAPPER
            else:
                kind = BLOCK if is_block else INLINE
            tokens.append(Token(element.parent.zone, kind, tag, is_block))
    return tokens


class _PageParser(HTMLParser):
    """Collects a page's elements, and its tag and text events in order, each with its element."""

    def __init__(self):
        super().__init__()
        self.current = _Element("")
        self.current.block = self.current
        self.elements = [self.current]
        self.events = []
        self.open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self.current.block.tag, ()):
            self.handle_endtag(self.current.block.tag)
        if tag in _IMPLICITLY_CLOSED_BY.get(self.current.tag, ()):
            self.handle_endtag(self.current.tag)
        attributes = {name: value or "" for name, value in attrs}
        in_code = self.open_tags["pre"] or self.open_tags["code"]
        boilerplate_kind = _classify_boilerplate(tag, {} if in_code else attributes)
        element = _Element(
            tag, self.current, boilerplate_kind, _article_rank(tag, attributes)
        )
        element.has_headline = tag in ("h1", "main")
        element.block = element if tag in _BLOCK_TAGS else self.current.block
        self.current.block.has_blocks |= tag in _BLOCK_TAGS and tag != "br"
        self.elements.append(element)
        self.events.append((element, tag, "", 0))
        if tag not in _VOID_TAGS:
            self.current = element
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            self.events.append((closed, f"/{closed.tag}", "", 0))
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.current.tag not in ("script", "style"):
            word_count = len(data.split())
            self.current.words += word_count
            self.events.append((self.current, "", data, word_count))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the base class raises on most of these."""
        return self.parse_bogus_comment(start, report)


def _classify_boilerplate(tag: str, attributes: dict[str, str]) -> str | None:
    if tag in _BOILERPLATE_TAGS:
        return _OTHER
    names = ""
    if attributes and tag not in ("html", "body", "main"):
        names = _MODIFIER_NAME_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        names = _NAME_BOUNDARY_PATTERN.sub(" ", names).lower()
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if (
            is_hidden
            or attributes.get("role") in _BOILERPLATE_ROLES
            or _BOILERPLATE_NAME_PATTERN.search(names)
        ):
            return _OTHER
    return (
        _HEADER
        if tag == "header" or ("header" in names and tag not in _HEADING_TAGS)
        else None
    )


def _article_rank(tag: str, attributes: dict[str, str]) -> int:
    if tag == "article":
        return 3
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "itemprop")
    ).lower()
    if tag != "body" and _ARTICLE_NAME_PATTERN.search(names):
        return 2
    return int(tag == "main" or attributes.get("role") == "main")


def _resolve_zones(elements: list[_Element]) -> None:
    """Select the article element and propagate inherited properties. Requires the whole page."""
    root, *descendants = elements
    total_words = sum(element.words for element in elements)
    for element in reversed(descendants):
        # Some sites wrap the whole page in a form, or in a class such as "sidebar-layout".
        if (
            element.has_headline
            and element.furniture == _OTHER
            and 3 * element.words > total_words
        ):
            element.furniture = None
        if not element.furniture:
            element.parent.words += element.words
        element.parent.has_headline |= element.has_headline

    for element in descendants:
        element.furniture = element.parent.furniture or element.furniture
    candidates = [
        element
        for element in descendants
        if element.article_rank
        and not element.furniture
        and (element.has_headline or 2 * element.words > root.words)
    ]
    article = max(
        candidates,
        key=lambda candidate: (candidate.article_rank, candidate.words),
        default=None,
    )
    root.zone = OUTSIDE if article else UNMARKED
    for element in descendants:
        element.zone = INSIDE if element is article else element.parent.zone
        element.linked = element.tag == "a" or element.parent.linked
        is_heading = element.zone == INSIDE and element.block.tag in _HEADING_TAGS
        if is_heading and element.furniture == _HEADER:
            element.furniture = None
