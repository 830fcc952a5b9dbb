"""Parse a web page into leaf blocks: runs of visible text with their positions in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags that delimit text blocks, tags with no content, and tags whose content is not visible text.
BLOCK_TAGS = tuple(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header label li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Tags and class, id or role keywords that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    foot footer gdpr header hidden legal login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond responses search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_ATTR_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, numbered in document order, with ``words`` from its attributes."""

    number: int
    tag: str
    words: frozenset[str]
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    """Text directly in ``element``. ``ups`` and ``downs`` count tree steps from the previous block."""

    text: str
    linked_share: float
    element: Element
    ups: int
    downs: int


class Page(HTMLParser):
    """Parse HTML into ``elements`` and ``blocks``, tolerating malformed or truncated markup.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element(0, "", frozenset(), None)]
        self.blocks = []
        self._path = self.elements.copy()
        # Track open tags as (tag, is_block) pairs, along with an open count per tag name.
        self._stack: list[tuple[str, bool]] = []
        self._open, self._unseen = Counter(), 0
        self._parts, self._linked = [], 0
        self._last_depth = self._least_depth = 1
        # Drop a truncated trailing tag, which HTMLParser would otherwise treat as text.
        truncated_tag = re.compile("<[A-Za-z/!]").search(html, html.rfind(">") + 1)
        self.feed(html[: truncated_tag.start()] if truncated_tag else html)
        if not self.rawdata.startswith("<!--"):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.handle_data(" " * (tag in ("br", "hr")))
            return
        if tag == "body":
            self.handle_endtag("head")
        words = (
            _extract_attr_words(attrs) if tag not in ("html", "body") else frozenset()
        )
        is_block = not self._unseen and (
            tag in _BLOCK_TAG_SET or not words.isdisjoint(BOILERPLATE_WORDS)
        )
        if is_block:
            self._end_block()
            while tag in _BLOCK_TAG_SET and self._path[-1].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(self._path[-1].tag)
            self.elements.append(
                Element(len(self.elements), tag, words, self._path[-1])
            )
            self._path.append(self.elements[-1])
        self._stack.append((tag, is_block))
        self._open[tag] += 1
        self._unseen += tag in NON_TEXT_TAGS

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag, is_block = self._stack.pop()
            self._open[closed_tag] -= 1
            self._unseen -= closed_tag in NON_TEXT_TAGS
            if is_block:
                self._end_block()
                self._path.pop()
                self._least_depth = min(self._least_depth, len(self._path))

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base method raises on malformed input."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            depth = len(self._path)
            link_density = min(self._linked / len(text), 1.0)
            levels_up = self._last_depth - self._least_depth
            levels_down = depth - self._least_depth
            self.blocks.append(
                Block(text, link_density, self._path[-1], levels_up, levels_down)
            )
            self._last_depth = self._least_depth = depth
        self._parts, self._linked = [], 0


def _extract_attr_words(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    words = []
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop") and value:
            words += _ATTR_WORD_PATTERN.findall(value)
        elif name == "hidden" or (
            name == "style" and re.search("display: *none", value or "")
        ):
            words.append("hidden")
    return frozenset(map(str.lower, words))
