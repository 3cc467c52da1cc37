"""Strip HTML markup from a page, producing one line of text per block.

The parser runs in linear time and, like a browser, tolerates malformed input such as unclosed,
doubly closed or truncated tags.
"""

import re
from collections import Counter
from collections.abc import Set
from html import unescape
from typing import NamedTuple


class Line(NamedTuple):
    """A block's text and its link text length. A blank line represents a layout break.

    ``article`` and ``container`` are the ids of the enclosing ``<article>`` element and layout
    block, or 0 if there is none.
    """

    text: str = ""
    linked: int = 0
    article: int = 0
    container: int = 0
    in_main: bool = False
    is_title: bool = False


class _Element(NamedTuple):
    name: str = ""
    labels: Set[str] = frozenset()
    within: int = 0
    article: int = 0
    container: int = 0


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by how they affect text extraction.
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_TEXT_BLOCK_TAGS = _HEADING_TAGS | _name_set(
    "address blockquote br caption dd details dl dt figcaption figure hgroup hr li ol p pre "
    "summary td th tr ul"
)
_LAYOUT_TAGS = _name_set("article body center div main section table")
_BOILERPLATE_TAGS = _name_set("aside dialog fieldset footer form header menu nav")
_CONTROL_TAGS = _name_set(
    "audio button canvas datalist label object select svg template video"
)
_IMPLICITLY_CLOSED_TAGS = _name_set("a dd dt li option p td th tr")
_PAGE_LEVEL_TAGS = _name_set("body html main")
_BREAK_TAGS = _LAYOUT_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _BREAK_TAGS

# Keywords in a class, id or role that identify boilerplate.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer login masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
# Keywords that distinguish an article header from a page header.
_ARTICLE_KEYWORDS = _name_set("article entry post story")
# Classes such as "has-sidebar" or "tag-social" are modifiers and do not indicate an element's role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with)[-_]\S*"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
         |[!?][^>]*+>?
         |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*+(\d{0,8})\d*")

# Bit flags for an element's context. _FURNITURE marks boilerplate. _WRAPPER marks a form, or an
# element classified as boilerplate only by its labels.
_FURNITURE = 1
_WRAPPER = 2
_LINK = 4
_ARTICLE_HEADER = 8
_HEADING = 16


def strip_markup(html: str, unwrap: bool = False) -> list[Line]:
    """Return a page's lines in order, excluding scripts, styles, controls and marked boilerplate.

    With ``unwrap``, an article is kept even if it is inside a form or labelled as boilerplate.
    """
    parser, position = _PageParser(unwrap), 0
    while tag_match := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : tag_match.start()])
        position = tag_match.end()
        closing_slash, tag, attributes = tag_match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        else:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_line()
    return parser.lines


class _PageParser:
    """Tracks the stack of open elements and accumulates the extracted lines."""

    def __init__(self, unwrap: bool) -> None:
        self.lines: list[Line] = []
        self._unwrap = unwrap
        self._stack = [_Element()]
        self._open = Counter()
        self._last_closed = _Element()
        self._pieces, self._linked = [], 0

    def add_text(self, text: str) -> None:
        flags = self._stack[-1].within
        is_byline = flags & (_ARTICLE_HEADER | _HEADING) == _ARTICLE_HEADER
        if text and not flags & (_FURNITURE | _WRAPPER) and not is_byline:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._linked += len(text.strip()) if flags & _LINK else 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._stack[-1]
            context = (self._open["main"] > 0, self._open["h1"] > 0)
            self.lines.append(
                Line(text, self._linked, parent.article, parent.container, *context)
            )
        self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == tag:
            self.close(tag)
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self._open["p"]:
                self.close("p")
        if tag in _VOID_TAGS or (tag in _CONTROL_TAGS and attributes.endswith("/")):
            return

        _, _, flags, article, container = self._stack[-1]
        labels = (
            _extract_labels(attributes)
            if attributes and tag not in _PAGE_LEVEL_TAGS
            else set()
        )
        # <main> is always content, even inside a form or a wrapper labelled as a sidebar.
        flags = (
            0
            if tag == "main"
            else flags | _classify_element(tag, labels, bool(article))
        )
        if self._unwrap and tag == "article" and not article:
            flags &= ~_WRAPPER
        if tag in _BREAK_TAGS:
            # A block with the same labels as the previous one continues it, so use a shorter gap.
            self.lines += [Line(article=article)] * (
                1 if labels == self._last_closed.labels else 2
            )
            container = len(self.lines)
            article = article or (container if tag == "article" else 0)
        self._stack.append(_Element(tag, labels, flags, article, container))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open[tag]:
            element = self._stack.pop()
            self._open[element.name] -= 1
            if element.name in _BREAK_TAGS:
                self.lines.append(Line(article=self._stack[-1].article))
                self._last_closed = element
            if element.name == tag:
                break


def _classify_element(tag: str, labels: Set[str], in_article: bool) -> int:
    """Return the context flag that an element applies to its content."""
    if tag == "header" or ("header" in labels and tag in _LAYOUT_TAGS):
        return (
            _ARTICLE_HEADER if in_article or labels & _ARTICLE_KEYWORDS else _FURNITURE
        )
    if (
        (tag in _BOILERPLATE_TAGS and tag != "form")
        or tag in _CONTROL_TAGS
        or "hidden" in labels
    ):
        return _FURNITURE
    has_boilerplate_label = (
        tag in _BLOCK_TAGS or tag == "ins"
    ) and not _BOILERPLATE_KEYWORDS.isdisjoint(labels)
    if has_boilerplate_label or tag == "form":
        return _WRAPPER
    return _LINK if tag == "a" else _HEADING if tag in _HEADING_TAGS else 0


def _extract_labels(attributes: str) -> set[str]:
    """Return the tokens in an element's class, id and role, plus ``hidden`` if not displayed."""
    labels = set()
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        value = "".join(values)
        if name in ("class", "id", "role"):
            labels.update(
                set(re.findall("[a-z]+", _DESCRIPTIVE_CLASS_PATTERN.sub("", value)))
                - {"hidden"}
            )
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            labels.add("hidden")
    return labels
