"""Extract the main text from web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and the score is propagated to its ancestors.
Scores are penalised by link density. The top-scoring container is selected, along with siblings
that appear to belong to the same article. Pages are processed independently, with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from moodline.llm.batches import Columns, map_texts


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _name_set(
    "address caption dd dt figcaption legend li p pre summary th"
)
_COMPOUND_TAGS = _name_set(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul"
)
_BOILERPLATE_TAGS = _name_set(
    "aside dialog fieldset footer form header menu nav search"
)
_CONTAINER_TAGS = _name_set("article center div hr main section td")
_BLOCK_TAGS = _PARAGRAPH_TAGS | _COMPOUND_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_LINK_LIST_TAGS = _name_set("div ol section ul")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_SKIPPED_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
) | set(_RAW_TEXT_TAGS)
_IMPLIED_TAGS = _name_set("body head html")
# A start tag closes an open element in the first set, unless one in the second set is nested deeper.
_IMPLICIT_CLOSE_RULES = {
    "a": (_name_set("a"), _name_set("td th")),
    "li": (_name_set("li"), _name_set("menu ol ul")),
    "dd": (_name_set("dd dt"), _name_set("dl")),
    "dt": (_name_set("dd dt"), _name_set("dl")),
    "tr": (_name_set("tr"), _name_set("table")),
    "td": (_name_set("td th"), _name_set("table")),
    "th": (_name_set("td th"), _name_set("table")),
}

# Keywords in a class, id or role that mark an element as boilerplate or as article content.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar"
)
_ARTICLE_KEYWORDS = _name_set("article body content entry main post story text")
# Classes such as "has-sidebar" or "tag-social" describe the page rather than the element.
_STATE_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMA = re.compile("[,،、，]")
_UNFINISHED_TAG = re.compile(r"<(?:[A-Za-z/!?]|$)")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

_CHARACTERS_PER_POINT = 100
_MAX_LENGTH_POINTS = 3
_FULL_PARAGRAPH_CHARACTERS = 25
# Fraction of a paragraph's points added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_WEIGHT = 3.0
_ARTICLE_CLASS_WEIGHT = 1.5
_SIBLING_SCORE_RATIO = 0.2
_MAX_SIBLING_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.75


def extract_main_text(
    pages: DataFrame, html_col: str = "html", keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return each row's ``keep`` columns and the article ``text`` extracted from its full HTML.

    Blocks are joined with newlines in document order, and ``<br>`` ends a block. Character
    references are decoded, and whitespace within a block is collapsed. Malformed markup is repaired
    on a best-effort basis. Score ties go to the first container. Null HTML and boilerplate-only
    pages produce an empty string. Duplicate rows and null ids are preserved, empty input returns no
    rows, and the output column replaces a ``keep`` column with the same name.
    """
    return map_texts(pages, _extract_main_text_batch, "text string", html_col, keep)


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    parser = _PageParser(html)
    elements = parser.content_elements()
    blocks = [
        (owner, text) for owner, text, _ in parser.blocks if not owner.is_furniture
    ]
    if not blocks:
        return ""
    for owner, text in blocks:
        _propagate_score(owner, text)

    best = max(
        _find_semantic_content(elements) or elements, key=lambda element: element.score
    )
    if best.link_density >= _MENU_LINK_DENSITY:
        return ""
    selected = set(_select_article_parts(best, elements))
    for element in elements:
        if element.parent in selected and not element.is_link_list:
            selected.add(element)
    return "\n".join(text for owner, text in blocks if owner in selected)


def _extract_main_text_batch(pages: pa.Array) -> Columns:
    return [pa.array(map(main_text, pages.to_pylist()), pa.string())]


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    is_furniture: bool = False
    is_unread: bool = False
    in_article: bool = False
    weight: float = 1.0
    points: float = 0.0
    characters: int = 0
    link_characters: int = 0

    @property
    def link_density(self) -> float:
        return self.link_characters / max(self.characters, 1)

    @property
    def score(self) -> float:
        return self.points * self.weight * (1 - self.link_density)

    @property
    def is_link_list(self) -> bool:
        return self.tag in _LINK_LIST_TAGS and self.link_density >= _MENU_LINK_DENSITY


def _propagate_score(element: _Element, text: str) -> None:
    """Score a text block and add its points to the enclosing container and its ancestors."""
    points = min(len(text) / _FULL_PARAGRAPH_CHARACTERS, 1) + len(_COMMA.findall(text))
    points += min(len(text) / _CHARACTERS_PER_POINT, _MAX_LENGTH_POINTS)
    container = element.parent if element.tag in _PARAGRAPH_TAGS else element
    if container.tag in _COMPOUND_TAGS:
        container = container.parent
    for weight in _ANCESTOR_WEIGHTS:
        container.points += weight * points
        if (container := container.parent) is None:
            break


def _find_semantic_content(elements: list[_Element]) -> list[_Element]:
    """Return non-empty elements in an ``<article>`` with a headline, falling back to ``<main>``."""
    h1_ancestors = set()
    for element in reversed(elements):
        if element.in_article and (element.tag == "h1" or element in h1_ancestors):
            h1_ancestors.add(element.parent)
    candidates = {element for element in h1_ancestors if element.in_article}
    candidates = candidates or {
        element for element in elements if element.tag == "main"
    }
    for element in elements:
        if element.parent in candidates:
            candidates.add(element)
    return [
        element for element in elements if element in candidates and element.characters
    ]


def _select_article_parts(best: _Element, elements: list[_Element]) -> list[_Element]:
    """Expand the best container to its article root and return it with qualifying siblings."""
    scores = {element: element.score for element in elements}
    for element in reversed(elements[1:]):
        scores[element.parent] = max(scores[element.parent], scores[element])

    root = best
    while (
        root.parent
        and root.tag != "main"
        and _should_expand_to_parent(root, root.parent)
    ):
        root = root.parent

    def is_article_part(sibling: _Element) -> bool:
        # If the page marks up its article explicitly, exclude siblings outside that markup.
        if root.tag == "main" or (best.in_article and not sibling.in_article):
            return False
        is_prose = sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _COMPOUND_TAGS
        has_high_score = scores[sibling] >= _SIBLING_SCORE_RATIO * best.score
        return sibling.link_density < _MAX_SIBLING_LINK_DENSITY and (
            is_prose or has_high_score
        )

    return [
        root,
        *(el for el in elements if el.parent is root.parent and is_article_part(el)),
    ]


def _should_expand_to_parent(child: _Element, parent: _Element) -> bool:
    """Return whether the parent is part of the same article or a wrapper with no other text."""
    has_article_class = parent.weight == _ARTICLE_CLASS_WEIGHT and child.weight == 1
    return (
        parent.in_article or has_article_class or parent.characters == child.characters
    )


class _PageParser(HTMLParser):
    """Parse a page into block elements (parents first) and text blocks with their owning elements.

    Parsing never recurses or scans the stack of open elements, so deep nesting adds no overhead.
    """

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("body", None)]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open = [("body", self.elements[0])]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._linked = 0

        truncated = _UNFINISHED_TAG.search(html, html.rfind(">") + 1)
        self.feed(
            _OVERLONG_REFERENCE.sub(
                "\ufffd", html[: truncated.start()] if truncated else html
            )
        )
        # Any remaining input is either text or an unterminated tag or comment.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def content_elements(self) -> list[_Element]:
        """Return non-boilerplate elements, with text and link lengths summed over each subtree."""
        wrappers = self._layout()
        for element in self.elements[1:]:
            in_header = element.parent.tag == "header" and element.in_article
            is_byline = (
                in_header
                and element.tag not in _HEADING_TAGS
                and element.tag != "article"
            )
            is_boilerplate = (
                element.is_furniture or element.parent.is_furniture or is_byline
            )
            element.is_furniture = is_boilerplate and element not in wrappers

        content = [element for element in self.elements if not element.is_furniture]
        for owner, text, link_chars in self.blocks:
            owner.characters += len(text)
            owner.link_characters += min(link_chars, len(text))
        for element in reversed(content[1:]):
            element.parent.characters += element.characters
            element.parent.link_characters += element.link_characters
        return content

    def _layout(self) -> set[_Element]:
        """Return layout wrappers exempt from boilerplate removal, such as a page-wide form.

        They contain either the declared main content, or a headline and most of the paragraphs.
        """
        wrappers = set()
        h1_ancestors = set()
        n_paragraphs = Counter()
        for element in reversed(self.elements[1:]):
            is_headline = element.tag == "h1"
            if (
                element.tag == "main"
                or (is_headline and element.in_article)
                or element in wrappers
            ):
                wrappers.add(element.parent)
            if is_headline or element in h1_ancestors:
                h1_ancestors.add(element.parent)
            n_paragraphs[element.parent] += n_paragraphs[element] + (element.tag == "p")
        threshold = max(n_paragraphs[self.elements[0]] / 2, 1)
        return wrappers or {el for el in h1_ancestors if n_paragraphs[el] > threshold}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = map(self._innermost, _IMPLICIT_CLOSE_RULES[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in _BLOCK_TAGS and self._open[-1][1].tag not in _SKIPPED_TAGS:
            self._close_from(self._innermost(["p"]))
        if (tag in _BLOCK_TAGS or tag == "br") and not self._open[-1][1].is_unread:
            self._end_block()
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append((tag, self._element(tag, dict(attrs))))

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else [tag])
        if (
            depth
            and self._open[depth][1]
            is self._open[depth - 1][1]
            is not self._open[-1][1]
        ):
            # Closing an inline element from inside a nested block leaves that block open.
            self._depths[tag].pop()
            self._open[depth] = ("", self._open[depth][1])
        else:
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        owner = self._open[-1][1]
        if not owner.is_unread:
            self._pieces.append(data)
            if self._depths.get("a") and not (
                owner.tag in _HEADING_TAGS and owner.in_article
            ):
                self._linked += len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        """Return the element that owns a tag's text: a new one, or the parent for inline tags."""
        parent = self._open[-1][1]
        keywords = set()
        is_hidden = False
        if attributes:
            labels = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            keywords = {
                word.lower()
                for word in _CLASS_WORD.findall(_STATE_CLASS.sub("", labels))
            }
            style = attributes.get("style") or ""
            is_hidden = "hidden" in attributes or bool(_INVISIBLE_STYLE.search(style))
        if parent.is_unread:
            return _Element(parent.tag, parent, is_unread=True)
        if tag in _SKIPPED_TAGS or is_hidden:
            return _Element(tag, parent, is_unread=True)

        is_boilerplate = tag not in _HEADING_TAGS and not keywords.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )
        if tag not in _BLOCK_TAGS:
            should_skip = is_boilerplate and parent.tag not in _PARAGRAPH_TAGS
            return _Element(tag, parent, is_unread=True) if should_skip else parent
        if attributes.get("role") in ("article", "main"):
            tag = attributes["role"]
        element = _Element(
            tag, parent, is_furniture=is_boilerplate or tag in _BOILERPLATE_TAGS
        )
        element.in_article = parent.in_article or tag == "article"
        if tag in ("article", "main"):
            element.weight = _ARTICLE_WEIGHT
        elif not keywords.isdisjoint(_ARTICLE_KEYWORDS):
            element.weight = _ARTICLE_CLASS_WEIGHT
        self.elements.append(element)
        return element

    def _innermost(self, tags: Sequence[str] | frozenset[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag, element = self._open[-1]
            if tag in _BLOCK_TAGS and not element.is_unread:
                self._end_block()
            self._open.pop()
            if tag:
                self._depths[tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self._open[-1][1], text, self._linked))
        self._pieces, self._linked = [], 0
