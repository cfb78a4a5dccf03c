"""Main content extraction from web pages by scoring the element tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with
decreasing weight. An element's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that continue its content.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from barhouse.llm.arrays import make_text_udf
from barhouse.llm.columns import text_or_empty
from barhouse.llm.page_tree import HEADING_TAGS, Block, Element, PageTree

# Tags, roles and class name keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# Class name keywords that indicate article content.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Paragraph, list and table elements that cannot be article containers.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary tbody thead tr ul".split()
)

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonus for a container marked as the article. Applied again to an <article> that contains an <h1>.
ARTICLE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
SENTENCE_CHARS = 25
MAX_LINK_DENSITY = 0.5

_COMMA = re.compile("[,،、，]")


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each page's full ``html``, one line per block in page order.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages give an empty string. Malformed or truncated markup is parsed on a best-effort
    basis, at any nesting depth. Score ties go to the first container. Rows are processed independently,
    without a shuffle, so duplicate rows and nulls in other columns are preserved.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(map(main_text, htmls.to_pylist()), pa.string())

    return pages.withColumn(
        "text", make_text_udf(extract, "string")(text_or_empty("html"))
    )


def main_text(html: str) -> str:
    """Extract the main text from one HTML page."""
    page = PageTree(html)
    blocks = _remove_boilerplate(page)
    if not blocks:
        return ""
    scores = _Scores(page.elements, blocks)
    content_elements = scores.article_parts()
    for element in page.elements:
        if element.parent in content_elements and not scores.is_link_list(element):
            content_elements.add(element)
    return "\n".join(block.text for block in blocks if block.owner in content_elements)


class _Scores:
    """Content score, text length and link text length for each element's subtree."""

    def __init__(self, elements: list[Element], blocks: list[Block]) -> None:
        self.elements = elements
        self.points = Counter()
        self.chars = Counter()
        self.link_chars = Counter()
        for block in blocks:
            self.chars[block.owner] += len(block.text)
            self.link_chars[block.owner] += block.link_chars
        containers = {None: None}
        for element in elements:
            containers[element] = (
                containers[element.parent] if element.tag in TEXT_TAGS else element
            )
        for element in reversed(elements[1:]):
            self.chars[element.parent] += self.chars[element]
            self.link_chars[element.parent] += self.link_chars[element]
        self.headed = {
            _find_enclosing_element(element, "article")
            for element in elements
            if element.tag == "h1"
        }
        for block in blocks:
            block_score = _score_text(block.text)
            ancestor = containers[block.owner]
            for weight in ANCESTOR_WEIGHTS:
                self.points[ancestor] += weight * block_score
                if (ancestor := containers[ancestor.parent]) is None:
                    break

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def score(self, element: Element) -> float:
        return self.points[element] * (1 - self.link_density(element))

    def is_link_list(self, element: Element) -> bool:
        is_group = element.tag in ("div", "section", "ul", "ol")
        return is_group and self.link_density(element) > MAX_LINK_DENSITY

    def article_parts(self) -> set[Element]:
        """Return the highest-scoring container and the siblings that continue its content."""
        best = max(self.points, key=self._merit)
        if not self.score(best):
            return set()
        if article := _find_enclosing_element(best, "article"):
            best = article
        else:
            while (
                best.parent
                and self.chars[best.parent] == self.chars[best]
                and best.tag != "main"
            ):
                best = best.parent
        if best.tag in ("article", "main"):
            # These tags explicitly delimit the article, so only siblings with the same tag can continue it.
            siblings = (other for other in self.elements if other.tag == best.tag)
        else:
            siblings = self.elements
        return {best, *(other for other in siblings if self._continues(other, best))}

    def _merit(self, element: Element) -> float:
        is_article = _is_declared_article(element)
        bonus = ARTICLE_BONUS * (is_article + (element in self.headed))
        return (self.points[element] + bonus) * (1 - self.link_density(element))

    def _continues(self, other: Element, best: Element) -> bool:
        if (
            other.parent is not best.parent
            or self.link_density(other) > MAX_LINK_DENSITY / 2
        ):
            return False
        css_class = other.attributes.get("class")
        same_class = bool(css_class) and css_class == best.attributes.get("class")
        return (
            same_class
            or other.tag in TEXT_TAGS
            or self.score(other) >= SIBLING_SCORE_RATIO * self.score(best)
        )


def _score_text(text: str) -> float:
    """Score text: up to 1 for reaching sentence length, 1 per comma, and 1 per 100 characters (capped at 3)."""
    return (
        min(len(text) / SENTENCE_CHARS, 1)
        + len(_COMMA.findall(text))
        + min(len(text) / 100, 3)
    )


def _find_enclosing_element(element: Element | None, tag: str) -> Element | None:
    while element and element.tag != tag:
        element = element.parent
    return element


def _is_declared_article(element: Element) -> bool:
    return element.tag in ("article", "main") or any(
        name <= ARTICLE_WORDS for name in element.names
    )


def _remove_boilerplate(page: PageTree) -> list[Block]:
    """Return the blocks outside menus, headers, footers, sidebars, notices, adverts, forms and comments."""
    # A form or an element named after its sidebar may wrap the whole page. Dropping it would drop the article too.
    wrappers = set()
    for element in reversed(page.elements):
        if element.tag in ("body", "main", "h1") or element in wrappers:
            wrappers.update((element, element.parent))
    dropped = set()
    in_article = set()
    in_header = set()
    for element in page.elements:
        is_boilerplate = (
            element.tag in BOILERPLATE_TAGS
            or element.attributes.get("role") in BOILERPLATE_ROLES
        )
        is_likely_boilerplate = element.tag == "form" or element.is_named(
            BOILERPLATE_WORDS
        )
        if (
            element.parent in dropped
            or is_boilerplate
            or (is_likely_boilerplate and element not in wrappers)
        ):
            dropped.add(element)
        if element.parent in in_article or _is_declared_article(element):
            in_article.add(element)
        is_header = element.tag == "header" or (
            element.tag == "div" and element.is_named({"header"})
        )
        if element.tag not in ("article", "main") and (
            is_header or element.parent in in_header
        ):
            in_header.add(element)
    # Drop header content, except for headings inside an article.
    dropped.update(
        element
        for element in in_header
        if not (element in in_article and element.tag in HEADING_TAGS)
    )
    return [block for block in page.blocks if block.owner not in dropped]
