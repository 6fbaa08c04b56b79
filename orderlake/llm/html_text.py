"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass labels clear cases as good or bad from each block's length, stop-word density, link
density and markup region. The second pass classifies the remaining blocks from their nearest good
or bad neighbours. (Based on Pomikálek, "Removing boilerplate and duplicate content from web
corpora", 2011.)
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from orderlake.llm.batches import map_slices, sanitize_utf8
from orderlake.llm.html_blocks import Block, split_blocks
from orderlake.llm.html_markup import HEADINGS
from orderlake.llm.stop_words import STOP_WORDS

Label = Literal["good", "bad", "likely", "unclear"]

# Elements used for article text rather than page layout.
_PROSE_TAGS = HEADINGS | {"blockquote", "dd", "dt", "figcaption", "li", "p", "pre"}


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 180
    min_stop_density: float = 0.08
    max_link_density: float = 0.4
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


class _Neighbour(NamedTuple):
    """The nearest good or bad block on one side, and the depth of the lowest common ancestor."""

    is_good: bool
    depth: float


def main_text(html: Column, rules: BlockRules = BlockRules()) -> Column:
    """Extract each page's article text, with blocks in order and separated by blank lines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, hidden text and reader
    comments are removed. Null pages, empty pages and pages without an article yield an empty
    string. Every page, including duplicates, is processed independently in linear time, even if its
    markup is malformed or deeply nested. No other column is read or changed, and an empty DataFrame
    stays empty.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, rules) for page in pages.to_pylist()], pa.string()
        )

    return map_slices(sanitize_utf8(html), lambda: extract, "string")


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the article text of a single page. See `main_text`."""
    blocks = split_blocks(html)
    labels = _label_blocks(blocks, rules)
    keep_flags = _resolve_keep_flags(blocks, labels)
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_flags) if keep)


def _label_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Label]:
    """Label each block without considering its neighbours."""
    labels = [_label_block(block, rules) for block in blocks]
    if "good" in labels:
        return labels
    # Fall back to length alone for short articles and languages without a stop-word list.
    return [
        "good" if label != "bad" and len(block.text) >= rules.short_length else label
        for block, label in zip(blocks, labels)
    ]


def _label_block(block: Block, rules: BlockRules) -> Label:
    if block.region == "boilerplate":
        return "bad"
    in_article = block.region == "article"
    max_link_density = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if block.link_density > max_link_density and not (
        in_article and block.element.tag in HEADINGS
    ):
        return "bad"
    if len(block.text) < rules.short_length:
        return "unclear"
    words = block.text.lower().split()
    if sum(map(rules.stop_words.__contains__, words)) < rules.min_stop_density * len(
        words
    ):
        return "unclear"
    return "good" if len(block.text) >= rules.long_length else "likely"


def _resolve_keep_flags(blocks: Sequence[Block], labels: Sequence[Label]) -> list[bool]:
    """Return whether to keep each block, resolving uncertain labels from their neighbours."""
    depths = [block.shared_depth for block in blocks[1:]]
    page_depth = min(depths, default=0)
    before = _nearest_decided(blocks, labels, [page_depth, *depths])
    after = [
        *_nearest_decided(blocks[::-1], labels[::-1], [page_depth, *depths[::-1]])
    ][::-1]

    good_idx = [i for i, label in enumerate(labels) if label == "good"]
    body_depth = (
        min(depths[good_idx[0] : good_idx[-1]], default=blocks[good_idx[0]].depth - 1)
        if good_idx
        else 0
    )
    return [
        label == "good"
        or (label != "bad" and _inherits_good(block, label, neighbours, body_depth))
        for block, label, *neighbours in zip(blocks, labels, before, after)
    ]


def _nearest_decided(
    blocks: Sequence[Block], labels: Sequence[Label], shared_depths: Sequence[int]
) -> Iterator[_Neighbour]:
    """Yield each block's nearest preceding neighbour labelled good or bad.

    Outside a marked article, the page boundary counts as bad. Inside one, the article boundary
    counts as good, as does the boundary of embedded boilerplate, since the article resumes after it.
    """
    is_good = False
    is_boundary = True
    depth = math.inf
    for block, label, shared_depth in zip(blocks, labels, shared_depths):
        depth = min(depth, shared_depth)
        yield _Neighbour(is_good or (is_boundary and block.region == "article"), depth)
        if label in ("good", "bad"):
            is_good = label == "good"
            is_boundary = block.region != "article"
            depth = math.inf


def _inherits_good(
    block: Block, label: Label, neighbours: list[_Neighbour], body_depth: int
) -> bool:
    """Return whether an uncertain block inherits the good label from its neighbours.

    If the two neighbours disagree, the one closer in the DOM tree takes precedence. `body_depth` is
    the depth of the element that contains all good blocks.
    """
    (before, after), tag = neighbours, block.element.tag
    if before.is_good == after.is_good:
        return before.is_good or (label == "likely" and block.region == "article")
    good, bad = (before, after) if before.is_good else (after, before)
    if tag == "h1":
        return after.is_good or block.region == "article"
    if tag in HEADINGS and not after.is_good:
        return False
    if block.region == "article":
        return bad.depth <= max(good.depth, body_depth)
    good_is_closer = good.depth > bad.depth or (
        good.depth == bad.depth and tag in _PROSE_TAGS
    )
    return good_is_closer and good.depth >= body_depth
