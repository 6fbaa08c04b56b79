"""Split an HTML page into text blocks and assign each a region based on its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Literal

from orderlake.llm.html_markup import (
    HEADINGS,
    LANDMARKS,
    Element,
    infer_semantic_hint,
    apply_heading_hints,
    assign_region,
)

Region = Literal["article", "boilerplate", "unmarked"]

# HTML elements grouped by their effect on text flow. Non-block elements are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
} | {cell: {"td", "th", "tr"} for cell in ("td", "th")}

_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Python's int() raises on numeric character references with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Block:
    """A contiguous run of text with its link density and enclosing elements.

    `element` is the block element, and `inner` is the innermost element enclosing all of the text.
    """

    text: str
    link_density: float
    element: Element
    inner: Element
    # Number of enclosing block elements, and how many of them also enclose the previous block.
    depth: int
    shared_depth: int
    region: Region = "boilerplate"


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    _resolve_regions(
        [block for block in parser.blocks if block.inner.place != "boilerplate"]
    )
    return parser.blocks


def _resolve_regions(candidates: list[Block]) -> None:
    """Mark as the article the narrowest landmark with an h1 or over a third of non-link text."""

    def non_link_length(blocks: list[Block]) -> float:
        return sum(len(block.text) * (1 - block.link_density) for block in blocks)

    selected, region = candidates, "unmarked"
    for num_landmarks in range(len(LANDMARKS), 0, -1):
        matched = [
            block
            for block in candidates
            if block.inner.place in LANDMARKS[:num_landmarks]
        ]
        has_headline = any(block.element.tag == "h1" for block in matched)
        if has_headline or 3 * non_link_length(matched) > non_link_length(candidates):
            selected, region = matched, "article"
    for block in selected:
        block.region = region


class _BlockParser(HTMLParser):
    """Track element nesting, tolerating missing and unmatched end tags as a browser does."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._elements = [Element("html", {}, None, None, 0)]
        self._open, self._open_blocks = self._elements.copy(), self._elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._characters = self._block_start = self._link_characters = 0
        self._unseen = self._shared_depth = 0
        self._inner = self._elements[0]
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._unseen:
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        # A block inside a hidden element does not end the enclosing visible paragraph.
        if tag in _BLOCK_TAGS and (
            not self._unseen or self._open_blocks[-1].claim == "unseen"
        ):
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self.handle_endtag(open_tag)
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        if tag == "a" and "href" not in attributes:
            return
        hint = infer_semantic_hint(tag, attributes)
        element = Element(tag, attributes, self._open[-1], hint, self._characters)
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._unseen += element.claim == "unseen"
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        self._pieces.append(data)
        if length := len(data.strip()):
            if self._characters == self._block_start:
                self._inner = self._open[-1]
            while self._inner.end:
                self._inner = self._inner.parent
            self._characters += length
            self._link_characters += length if self._open_tags["a"] else 0
            self._after_break = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat "<![" as the start of a comment, whereas the base class may raise.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard an unterminated tag or comment at the end of the page. The base class may treat
        # it as text and rescan it from every "<".
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._open:
            self._pop()
        for element in self._elements[1:]:
            assign_region(element, self._characters)

    def _pop(self) -> Element:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
            self._shared_depth = min(self._shared_depth, len(self._open_blocks))
        self._open.pop()
        self._open_tags[element.tag] -= 1
        self._unseen -= element.claim == "unseen"
        element.end = self._characters
        if element.parent and (element.holds_heading or element.tag in HEADINGS):
            element.parent.holds_heading = True
            element.parent.holds_headline |= (
                element.holds_headline or element.tag == "h1"
            )
        return element

    def _end_block(self) -> None:
        if length := self._characters - self._block_start:
            text = " ".join("".join(self._pieces).split())
            link_density = self._link_characters / length
            element = self._open_blocks[-1]
            depth = len(self._open_blocks)
            self.blocks.append(
                Block(
                    text, link_density, element, self._inner, depth, self._shared_depth
                )
            )
            self._shared_depth = depth
            if element.tag in HEADINGS:
                apply_heading_hints(text, element, self._inner)
        self._pieces.clear()
        self._block_start, self._link_characters = self._characters, 0
