"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density. The
second resolves ambiguous blocks from their nearest good or bad neighbours. Both passes use markup:
boilerplate such as menus is rejected immediately, and article boundaries count as good neighbours,
so that short or unusual paragraphs within the article are retained.
"""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, groupby

from pyspark.sql import DataFrame

from askmill.llm.html_blocks import Block, PageRegion, extract_blocks
from askmill.llm.texts import map_texts, sanitise_text

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that
    the their they this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie
    sind und von wird zu
    à au avec ce dans de du elle en est et il la le les ne par pas pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su una y
    """.split())


class BlockClass(Enum):
    """The first-pass classification of a block. Only ``GOOD`` and ``BAD`` are final."""

    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    SHORT = auto()
    HEADING = auto()


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for the first pass. Lengths are in characters and densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.06
    many_stop_words: float = 0.12
    page_link_density: float = 0.25
    article_link_density: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block) -> BlockClass:
        """Classify a block independently of its neighbours."""
        in_article = block.zone is PageRegion.ARTICLE
        max_link_density = (
            self.article_link_density if in_article else self.page_link_density
        )
        if block.zone is PageRegion.FURNITURE:
            return BlockClass.BAD
        if in_article and block.element == "h1":
            return BlockClass.GOOD
        if block.link_density > max_link_density or (
            "©" in block.text and not in_article
        ):
            return BlockClass.BAD
        if block.is_heading:
            return BlockClass.HEADING
        if len(block.text) < self.short_length:
            return BlockClass.LIKELY if in_article else BlockClass.SHORT

        words = block.text.lower().split()
        density = sum(
            [word.strip(string.punctuation) in self.stop_words for word in words]
        ) / len(words)
        if density >= self.many_stop_words and len(block.text) >= self.long_length:
            return BlockClass.GOOD
        return (
            BlockClass.LIKELY
            if density >= self.few_stop_words or in_article
            else BlockClass.BAD
        )


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, in one pass without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined by newlines. ``n_blocks`` counts the classified blocks and ``n_kept`` the retained ones.
    A null or empty page, or one without main text, gives an empty text. Malformed markup is parsed on a
    best-effort basis. Null ids and duplicate rows are processed normally; extra columns are ignored.
    """

    def extract(html: str) -> tuple[str, int, int]:
        blocks = extract_blocks(html)
        main_blocks = select_main_blocks(blocks, thresholds)
        return (
            "\n".join(block.text for block in main_blocks),
            len(blocks),
            len(main_blocks),
        )

    fields = "text string, n_blocks int, n_kept int"
    return map_texts(
        pages, sanitise_text("html"), extract, fields, keep=["page_id", "url"]
    )


def select_main_blocks(blocks: list[Block], thresholds: BlockThresholds) -> list[Block]:
    """Return the good blocks, limited to the article if it is marked up with a title or has at least half their text."""
    classified: list[tuple[Block | None, BlockClass]] = []
    for in_article, group in groupby(
        _infer_article_region(blocks, thresholds),
        lambda block: block.zone is PageRegion.ARTICLE,
    ):
        boundary = [(None, BlockClass.GOOD)] if in_article else []
        classified += [
            *boundary,
            *((block, thresholds.judge(block)) for block in group),
            *boundary,
        ]

    labels = [label for _, label in classified]
    # Resolve LIKELY blocks first, so they can act as good neighbours for the short blocks between them.
    for ambiguous in ([BlockClass.LIKELY], [BlockClass.SHORT, BlockClass.HEADING]):
        contexts = zip(
            labels,
            _forward_fill_is_good(labels),
            _forward_fill_is_good(reversed(labels))[::-1],
        )
        labels = [
            _classify_by_context(label, *neighbours) if label in ambiguous else label
            for label, *neighbours in contexts
        ]

    good_blocks = [
        block
        for (block, _), label in zip(classified, labels)
        if block and label is BlockClass.GOOD
    ]
    article = [block for block in good_blocks if block.zone is PageRegion.ARTICLE]
    return (
        article
        if _has_title_in(blocks, PageRegion.ARTICLE, PageRegion.MAIN)
        or 2 * _total_text_length(article) >= _total_text_length(good_blocks)
        else good_blocks
    )


def _has_title_in(blocks: list[Block], *regions: PageRegion) -> bool:
    return any(block.element == "h1" and block.zone in regions for block in blocks)


def _infer_article_region(
    blocks: list[Block], thresholds: BlockThresholds
) -> list[Block]:
    """If no article contains the title, treat the main region as the article, falling back to the title's section."""
    if _has_title_in(blocks, PageRegion.ARTICLE):
        return blocks
    section = (
        ()
        if any(block.zone in (PageRegion.MAIN, PageRegion.ARTICLE) for block in blocks)
        else _find_title_section(blocks, thresholds)
    )
    return [
        (
            block._replace(zone=PageRegion.ARTICLE)
            if block.zone is PageRegion.MAIN or (index in section and block.text)
            else block
        )
        for index, block in enumerate(blocks)
    ]


def _find_title_section(blocks: list[Block], thresholds: BlockThresholds) -> range:
    """Return the block range from the last title to the end of the element enclosing it and its first paragraph.

    The range is empty if no block follows that element.
    """
    title_index = max(
        (index for index, block in enumerate(blocks) if block.element == "h1"),
        default=len(blocks),
    )
    depth, has_paragraph = math.inf, False
    for index, block in enumerate(blocks[title_index + 1 :], title_index + 1):
        if not has_paragraph:
            depth = min(depth, block.shared_depth)
            has_paragraph = block.element == "p" or thresholds.judge(block) in (
                BlockClass.GOOD,
                BlockClass.LIKELY,
            )
        elif block.shared_depth < depth:
            return range(title_index, index)
    return range(0)


def _forward_fill_is_good(labels: Iterable[BlockClass]) -> list[bool]:
    """Return, for each block, whether the latest final label at or before it is ``GOOD`` (false if there is none)."""
    is_good_by_label = {BlockClass.GOOD: True, BlockClass.BAD: False}
    return list(
        accumulate(
            labels, lambda acc, label: is_good_by_label.get(label, acc), initial=False
        )
    )[1:]


def _classify_by_context(
    label: BlockClass, good_before: bool, good_after: bool
) -> BlockClass:
    if label is BlockClass.LIKELY:
        is_good = good_before or good_after
    else:
        is_good = good_after and (good_before or label is BlockClass.HEADING)
    return BlockClass.GOOD if is_good else BlockClass.BAD


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
