"""Parse HTML into an element tree and a list of text blocks, tolerating malformed markup as browsers do."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
# Elements without content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, controls or fallback content rather than body text.
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
# Class keywords that mark an inline element as promotional content unrelated to the surrounding sentence.
PROMO_WORDS = frozenset("ad ads advert advertisement share sponsored".split())
# Keywords indicating that a class describes an element's context or topic, as in "has-sidebar".
QUALIFIERS = frozenset("category has no tag with without".split())
# Optional end tags: maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Very long numeric character references can exceed Python's digit limit for string-to-int conversion.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{600,};?")
_MARKUP = re.compile("<[a-zA-Z/!?]")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An HTML element whose ``parent`` is its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    unseen: bool = False
    in_link: bool = False

    @property
    def names(self) -> list[set[str]]:
        """The lowercase words of each class, id and role, excluding names that contain a qualifier."""
        raw_names = " ".join(
            filter(None, map(self.attributes.get, ("class", "id", "role")))
        ).split()
        word_sets = (
            {word.lower() for word in _NAME_WORD.findall(name)} for name in raw_names
        )
        return [words for words in word_sets if words and words.isdisjoint(QUALIFIERS)]

    def is_named(self, keywords: Set[str]) -> bool:
        """Return whether any of the element's ``names`` contains one of the keywords."""
        return bool(self.attributes) and any(
            not keywords.isdisjoint(name) for name in self.names
        )


@dataclass(frozen=True)
class Block:
    """Whitespace-normalised text, its containing element and the number of characters inside links."""

    text: str
    owner: Element
    link_chars: int


class PageTree(HTMLParser):
    """Parser that collects block-level ``elements``, parents first, and visible text ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("html", {}, None)]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False
        html = _OVERLONG_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
        # HTML treats marked sections as comments, but HTMLParser raises on those it does not recognise.
        self.feed(html.replace("<![", "<!_["))
        # Calling close() would emit an unterminated tag or comment as text.
        if not _MARKUP.match(self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._start_block(tag)
        elif tag == "br":
            self._break_line()
        if tag in VOID_TAGS or tag in ("html", "head"):
            return
        attributes = dict(attrs)
        enclosing = self._open[-1]
        is_hidden = enclosing.unseen or tag in IGNORED_TAGS or _is_hidden(attributes)
        in_link = enclosing.in_link or (tag == "a" and "href" in attributes)
        element = Element(tag, attributes, self._container(), is_hidden, in_link)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self.elements.append(element)
        elif "class" in attributes and element.is_named(PROMO_WORDS):
            element.unseen = True

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        # A formatting element's end tag does not close block elements opened inside it.
        closes_blocks = tag in BLOCK_TAGS or tag in IGNORED_TAGS or tag == "a"
        while closes_blocks or self._open[-1].tag not in BLOCK_TAGS:
            if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].unseen:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        innermost = self._open[-1]
        if innermost.unseen:
            return
        self._pieces.append(data)
        self._after_break &= data.isspace()
        if innermost.in_link:
            self._link_chars += len(data.strip())

    def _container(self) -> Element:
        innermost = self._open[-1]
        return innermost if innermost.tag in BLOCK_TAGS else innermost.parent

    def _start_block(self, tag: str) -> None:
        if self._open[-1].unseen and not self._container().unseen:
            return
        self._end_block()
        while (
            container_tag := self._container().tag
        ) == "p" or container_tag in IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(container_tag)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._container(), min(self._link_chars, len(text)))
            )
        self._pieces.clear()
        self._link_chars = 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(
        _HIDDEN_STYLE.search(attributes["style"] or "")
    )
