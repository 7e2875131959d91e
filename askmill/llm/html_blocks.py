"""Segment an HTML page into text blocks annotated with structural metadata."""

import re
from collections import Counter
from enum import Enum, auto
from html import unescape
from typing import NamedTuple

# HTML tags grouped by structural role.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form label menu nav select svg template video".split()
)
_WRAPPER_TAGS = {"article", "div", "form", "section", "table", "td", "tr"}
_IMPLICITLY_CLOSED_TAGS = {"a", "dd", "dt", "li", "td", "th", "tr"}

# Keywords in a class, id or role attribute that identify boilerplate or article content.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_NAME = re.compile(
    r"(article|entry|post|story)[-_]?(body|content|text)|article"
)
_MAIN_NAME = re.compile(r"main[-_]?(body|content|text)?")
_STATE_NAME = re.compile(r"(category|has|is|no|tag|with)[-_]")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?![^<>]*/>).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects integer strings with thousands of digits, and a valid code point has at most seven.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class PageRegion(Enum):
    """The region a block belongs to, based on its enclosing elements. ``FURNITURE`` is boilerplate."""

    PAGE = auto()
    MAIN = auto()
    ARTICLE = auto()
    FURNITURE = auto()


class Block(NamedTuple):
    """A text block with its link density, innermost block-level element and page region.

    ``shared_depth`` is the number of ancestor elements it shares with the previous block.
    """

    text: str
    link_density: float
    element: str
    zone: PageRegion
    shared_depth: int

    @property
    def is_heading(self) -> bool:
        return self.element in _HEADINGS


class _Element(NamedTuple):
    name: str
    block: str
    zone: PageRegion
    number: int
    characters_before: int


def extract_blocks(html: str) -> list[Block]:
    """Extract text blocks in document order. Runs in linear time, even on malformed HTML.

    Block-level elements and double line breaks end a block. Boilerplate yields an empty placeholder block.
    Some sites wrap the whole page in a form or in an element named after its sidebar. If such a container
    holds an ``h1`` and most of the page's text, the page is reparsed, treating it as a layout wrapper.
    """
    page = _parse_page(html, set())
    wrapper_ids = {
        element_id
        for element_id, char_count in page.titled_furniture
        if 2 * char_count > page.characters
    }
    return (
        _parse_page(html, wrapper_ids).blocks
        if wrapper_ids and not page.has_titled_article
        else page.blocks
    )


def _parse_page(html: str, wrapper_ids: set[int]) -> "_Page":
    page, offset = _Page(wrapper_ids), 0
    for markup in _MARKUP.finditer(html):
        page.add_text(html[offset : markup.start()])
        offset = markup.end()
        if markup["end"]:
            page.close(markup["name"].lower())
        elif markup["name"]:
            page.open(markup["name"].lower(), markup["rest"].lower())
    page.add_text(html[offset:])
    page.end()
    return page


class _Page:
    def __init__(self, wrapper_ids: set[int]):
        self.blocks: list[Block] = []
        self.characters = 0
        # (element id, character count) for each container classified as boilerplate that contains an h1.
        self.titled_furniture: list[tuple[int, int]] = []
        self.has_titled_article = False
        self._frames = wrapper_ids
        self._opened = self._last_title = 0
        self._elements = [_Element("", "", PageRegion.PAGE, 0, 0)]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False
        self._shared_depth = 0

    def add_text(self, raw_text: str) -> None:
        self.characters += len(raw_text.strip())
        if raw_text and self._elements[-1].zone is not PageRegion.FURNITURE:
            text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw_text))
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._open["a"]:
                self._linked += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS and self._elements[-1].block == "p":
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (self._elements[-1].block, "a"):
            self.close(tag)
        is_non_link_anchor = tag == "a" and "href" not in attributes
        if (
            tag in _VOID_TAGS
            or is_non_link_anchor
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        parent = self._elements[-1]
        self._opened += 1
        if self._opened in self._frames:
            region = _classify_region("div" if tag == "form" else tag, "", parent.zone)
        else:
            region = _classify_region(tag, attributes, parent.zone)
        if tag == "h1":
            self._last_title = self._opened
            self.has_titled_article |= region in (PageRegion.MAIN, PageRegion.ARTICLE)
        if (
            tag in _BLOCK_TAGS
            and region is PageRegion.FURNITURE
            and parent.zone is PageRegion.PAGE
        ):
            self._add_block("", 0.0, tag, region)
        block_tag = tag if tag in _BLOCK_TAGS else parent.block
        self._elements.append(
            _Element(tag, block_tag, region, self._opened, self.characters)
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            self._leave()
        self._shared_depth = min(self._shared_depth, len(self._elements))

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._elements[-1]
                self._add_block(
                    text, self._linked / len(text), element.block, element.zone
                )
            self._parts, self._linked, self._after_break = [], 0, False

    def end(self) -> None:
        self.end_block()
        while len(self._elements) > 1:
            self._leave()

    def _leave(self) -> None:
        element = self._elements.pop()
        self._open[element.name] -= 1
        if (
            element.number < self._last_title
            and element.zone is PageRegion.FURNITURE
            and element.name in _WRAPPER_TAGS
        ):
            self.titled_furniture.append(
                (element.number, self.characters - element.characters_before)
            )

    def _add_block(
        self, text: str, link_density: float, tag: str, region: PageRegion
    ) -> None:
        self.blocks.append(Block(text, link_density, tag, region, self._shared_depth))
        self._shared_depth = len(self._elements)


def _classify_region(
    tag: str, attributes: str, parent_region: PageRegion
) -> PageRegion:
    if tag == "main":
        return PageRegion.MAIN
    if (
        parent_region is PageRegion.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and parent_region is PageRegion.PAGE)
    ):
        return PageRegion.FURNITURE
    if attributes and tag not in ("html", "body"):
        attr_values = {
            key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
        }
        labels = [
            label
            for key in ("class", "id", "role", "itemprop")
            for label in attr_values.get(key, "").split()
        ]
        words = {
            word
            for label in labels
            if not _STATE_NAME.match(label)
            for word in re.split("[^a-z]", label)
        }
        is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
        has_boilerplate_name = tag not in _HEADINGS and not words.isdisjoint(
            _BOILERPLATE_NAMES
        )
        if (
            is_hidden
            or has_boilerplate_name
            or ("header" in words and parent_region is PageRegion.PAGE)
        ):
            return PageRegion.FURNITURE
        if any(map(_ARTICLE_NAME.fullmatch, labels)):
            return PageRegion.ARTICLE
        if (
            parent_region is PageRegion.PAGE
            and tag != "article"
            and any(map(_MAIN_NAME.fullmatch, labels))
        ):
            return PageRegion.MAIN
    return PageRegion.ARTICLE if tag == "article" else parent_region
