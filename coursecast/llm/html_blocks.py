"""Split HTML into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

# Page zones: unmarked text, marked-up article content, boilerplate (FURNITURE) and hidden text.
UNMARKED, ARTICLE, FURNITURE, HIDDEN = range(4)

# HTML tags grouped by role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BLOCK_TAGS = frozenset(
    "address article blockquote body caption center details div dl fieldset figcaption figure "
    "header hgroup hr main ol p pre section summary table ul".split()
).union(_HEADING_TAGS, _IMPLICITLY_CLOSED_TAGS, _BOILERPLATE_TAGS)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_HEADER_KEYWORDS = frozenset("banner header masthead".split())
# Tags that sites use to wrap an entire page, regardless of their class or id.
_WRAPPER_TAGS = frozenset("article div form section table td tr".split())
# Class names such as has-sidebar describe a layout or a topic, not the element itself.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Block:
    """A run of text between block-level tags.

    `container` is the sequence number of the parent block element, so sibling blocks share it.
    """

    text: str
    link_density: float
    zone: int
    tag: str
    container: int

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS


class _Element(NamedTuple):
    tag: str
    number: int
    zone: int
    in_link: bool
    block_depth: int


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks, with entities decoded and whitespace collapsed."""
    return _parse_html(html, frozenset()).blocks


def split_blocks_keeping_wrappers(html: str) -> list[Block]:
    """Like `split_blocks`, but do not classify wrappers around an `<h1>` as boilerplate.

    Some sites put their article in a `<form>` or in a `<div class="content-sidebar-wrap">`.
    """
    return _parse_html(
        html, frozenset(_parse_html(html, frozenset()).around_title)
    ).blocks


def _parse_html(html: str, h1_ancestors: frozenset[int]) -> "_Splitter":
    parser = _Splitter(h1_ancestors)
    # Marked sections have no meaning in HTML, and the stdlib parser rejects unknown ones.
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: int, is_wrapper: bool
) -> int:
    if parent_zone == HIDDEN or tag in _INVISIBLE_TAGS:
        return HIDDEN
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return HIDDEN
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE
    tokens = set()
    if attributes and tag not in ("html", "body"):
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _DESCRIPTIVE_CLASS_PATTERN.sub("", attr_text)
            )
        }
    if parent_zone == FURNITURE or (
        not is_wrapper and (tag in _BOILERPLATE_TAGS or tokens & _BOILERPLATE_KEYWORDS)
    ):
        return FURNITURE
    if parent_zone != ARTICLE and (tag == "header" or tokens & _HEADER_KEYWORDS):
        return FURNITURE
    return (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articleBody"
        else parent_zone
    )


class _Splitter(HTMLParser):
    """HTML parser that tracks open elements and closes unclosed ones as a browser would.

    `around_title` collects the sequence numbers of all `<h1>` ancestors. Those passed in as
    `h1_ancestors` from a previous pass over the page are treated as wrappers.
    """

    def __init__(self, h1_ancestors: frozenset[int]) -> None:
        super().__init__(convert_charrefs=True)
        self.around_title = set(h1_ancestors)
        self.blocks: list[Block] = []
        self.open = [_Element("", 0, UNMARKED, False, 0)]
        self.open_tags: Counter[str] = Counter()
        self.elements = 0
        self.parts: list[str] = []
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS and self.open[-1].zone != HIDDEN:
            self.end_block()
            block_tag = self.open[self.open[-1].block_depth].tag
            if block_tag == "p" or (
                block_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(block_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        if tag == "h1":
            ancestors = (element.number for element in reversed(self.open))
            self.around_title |= set(
                takewhile(lambda n: n not in self.around_title, ancestors)
            )
        if tag not in _VOID_TAGS:
            self.elements += 1
            parent, attributes = self.open[-1], dict(attrs)
            is_wrapper = self.elements in self.around_title and tag in _WRAPPER_TAGS
            zone = _classify_zone(tag, attributes, parent.zone, is_wrapper)
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            depth = (
                len(self.open)
                if tag in _BLOCK_TAGS and zone != HIDDEN
                else parent.block_depth
            )
            self.open.append(_Element(tag, self.elements, zone, in_link, depth))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self.open_tags[tag]:
            self.handle_data(" ")
        while self.open_tags[tag]:
            if self.open[-1].block_depth == len(self.open) - 1:
                self.end_block()
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        # Skip inline boilerplate, such as ads or share buttons, but keep the enclosing block.
        if (
            element.zone < FURNITURE
            or element.zone == self.open[element.block_depth].zone
        ):
            self.parts.append(data)
            if element.in_link:
                self.link_chars += sum(map(len, data.split()))

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            depth = self.open[-1].block_depth
            element = self.open[depth]
            container = self.open[self.open[max(depth - 1, 0)].block_depth]
            text = " ".join(words)
            link_density = self.link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, link_density, element.zone, element.tag, container.number)
            )
        self.parts, self.link_chars = [], 0
