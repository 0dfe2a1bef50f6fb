"""Parse an HTML page into visible text blocks, tracking each block's position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

from shelfsift.llm.html_names import (
    BoilerplateLikelihood,
    classify_boilerplate,
    is_advert,
)

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr"
    " ul".split()
)

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(eq=False, repr=False)
class Element:
    """A block-level element.

    Attributes:
        parent: The parent element, or None for the document root.
        depth: The number of ancestors.
        kind: 'article' or 'main' if the markup identifies it as such, otherwise ''.
        setting: The closest 'article' or 'main' element among itself and its ancestors, if any.
        furniture: The likelihood, based on markup, that it is boilerplate (menu, advert, comment, etc.).
        first, end: The start (inclusive) and end (exclusive) indices of its blocks.
    """

    tag: str = ""
    parent: Element | None = None
    depth: int = 0
    kind: str = ""
    setting: Element | None = None
    furniture: BoilerplateLikelihood = BoilerplateLikelihood.NO
    first: int = 0
    end: int = 0

    def outwards(self) -> Iterator[Element]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass
class Block:
    """The text between two block-level tags.

    Attributes:
        text: The text, with character references decoded and whitespace collapsed to single spaces.
        link_density: The fraction of characters inside links, or 1 if every letter is inside a link.
        element: The innermost element containing the block.
        shared_depth: The depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_density: float
    element: Element
    shared_depth: int

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.element.tag in _HEADING_TAGS

    @property
    def container(self) -> Element:
        """The parent of the block's element, or the element itself if it is the root."""
        return self.element.parent or self.element


def parse_page_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks and block-level elements, both in document order."""
    parser = _BlockParser()
    # HTMLParser rejects marked sections that browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._innermost = Element()
        self.blocks: list[Block] = []
        self.elements = [self._innermost]
        # Stack of open tags as (tag, is_hidden) pairs.
        self._open: list[tuple[str, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._hiding = self._linked = self._shared_depth = 0
        self._pieces: list[str] = []
        self._after_break = self._has_unlinked_letter = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a" and self._open_counts["a"] and self._open[-1][0] == "a":
            self.handle_endtag("a")
        if tag in _BLOCK_TAGS and not self._hiding:
            self._end_block()
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._innermost.tag, ())
            and self._open[-1][0] not in _INVISIBLE_TAGS
        ):
            self.handle_endtag(self._innermost.tag)
        if tag == "br" and not self._hiding:
            # A single <br> is whitespace; two in a row separate paragraphs.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        # Adverts are the only inline boilerplate dropped: an inline 'comment' or 'notice' is part of the sentence.
        is_hidden = is_hidden or (tag not in _BLOCK_TAGS and is_advert(attributes))
        self._open.append((tag, is_hidden))
        self._open_counts[tag] += 1
        self._hiding += is_hidden
        if tag in _BLOCK_TAGS:
            self._open_element(tag, attributes)

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._innermost
        role = attributes.get("role")
        is_article = (
            "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        kind = "article" if is_article else "main" if "main" in (tag, role) else ""
        section_kind = kind or (parent.setting.kind if parent.setting else "")
        likelihood = classify_boilerplate(
            tag, attributes, section_kind, is_heading=tag in _HEADING_TAGS
        )
        self._innermost = Element(
            tag,
            parent,
            parent.depth + 1,
            kind,
            parent.setting,
            likelihood,
            len(self.blocks),
        )
        if kind:
            self._innermost.setting = self._innermost
        self.elements.append(self._innermost)

    def handle_endtag(self, tag: str) -> None:
        """Close the nearest open element with this tag, along with any unclosed descendants."""
        while self._open_counts[tag]:
            closed_tag, is_hidden = self._open.pop()
            if closed_tag in _BLOCK_TAGS:
                if not self._hiding:
                    self._end_block()
                self._innermost.end = len(self.blocks)
                self._innermost = self._innermost.parent
                self._shared_depth = min(self._shared_depth, self._innermost.depth)
            self._open_counts[closed_tag] -= 1
            self._hiding -= is_hidden
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open_counts["a"]:
                self._linked += len(" ".join(data.split()))
            elif not self._has_unlinked_letter:
                self._has_unlinked_letter = bool(_LETTER.search(data))

    def close(self) -> None:
        super().close()
        self._end_block()
        for element in self._innermost.outwards():
            element.end = len(self.blocks)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_density = (
                min(self._linked / len(text), 1)
                if self._has_unlinked_letter
                else float(self._linked > 0)
            )
            self.blocks.append(
                Block(text, link_density, self._innermost, self._shared_depth)
            )
            self._shared_depth = self._innermost.depth
        self._pieces, self._linked = [], 0
        self._after_break = self._has_unlinked_letter = False
