"""Parse an HTML page into a tree of layout elements and the text blocks that each directly contains."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Elements that form a text block. Without a class or role, their text belongs to the enclosing layout element.
TEXT_BLOCK_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
# Elements that define the page layout.
LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "section table tbody td tfoot th thead tr ul".split()
)
# Tags, and tokens in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sidebar social sponsor sponsored subscribe".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Role(IntEnum):
    """An element's content role, inferred from its markup. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = 0
    BESIDE_ARTICLE = 1
    UNMARKED = 2
    ARTICLE = 3


@dataclass
class Element:
    """A layout element. ``key`` is a hash of its site and DOM path, so it is stable across the site's pages."""

    key: int
    parent: int
    tag: str = ""
    names: frozenset[str] = frozenset()
    role: Role = Role.UNMARKED
    link_size: int = 0
    has_title: bool = False
    # Child signatures (tag and name tokens) in order with consecutive duplicates collapsed, and a count of each.
    style: list[str] = field(default_factory=list)
    children: Counter[str] = field(default_factory=Counter)
    # Counts of the text nodes that this element directly contains.
    runs: Counter[str] = field(default_factory=Counter)

    @property
    def size(self) -> int:
        """The number of text characters that this element directly contains."""
        return sum(len(text) * count for text, count in self.runs.items())


class Page(NamedTuple):
    """A parsed page: elements (parents before children) and ``(element index, text)`` blocks in document order."""

    elements: list[Element]
    blocks: list[tuple[int, str]]


def parse_page(html: str, site: str) -> Page:
    """Parse HTML leniently, tolerating missing or unmatched end tags and arbitrarily deep nesting."""
    parser = _PageParser(site)
    # HTMLParser raises on unknown marked sections, whereas browsers treat them as comments.
    parser.feed(html.replace("<![", "<!?["))
    parser.close()
    parser.end_block()
    _assign_roles(parser.page.elements)
    return parser.page


def hash_text(text: str) -> int:
    """Hash text to an integer that fits in a signed 64-bit column."""
    return xxh64_intdigest(text.encode()) >> 1


class _OpenTag(NamedTuple):
    tag: str
    element: int
    # Stack index of the innermost open block.
    block: int
    is_link: bool
    is_unread: bool


class _PageParser(HTMLParser):
    def __init__(self, site: str) -> None:
        super().__init__()
        self.page = Page([Element(hash_text(site), parent=-1)], [])
        self._stack = [_OpenTag("", 0, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in TEXT_BLOCK_TAGS or tag in LAYOUT_TAGS
        if is_block or tag == "hr":
            self.end_block()
            while (
                block := self._stack[self._stack[-1].block].tag
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
        elif tag == "br":
            self._pending.append(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        parent = self._stack[-1]
        is_skipped = (
            parent.is_unread
            or tag in SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element_index = (
            self._enter(tag, attributes)
            if is_block and not is_skipped
            else parent.element
        )
        block = len(self._stack) if is_block else parent.block
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._stack.append(
            _OpenTag(tag, element_index, block, is_link, bool(is_skipped))
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._stack[-1].block == len(self._stack) - 1:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        current_tag = self._stack[-1]
        if current_tag.is_unread:
            return
        self._pending.append(data)
        if text := data.strip():
            element = self.page.elements[current_tag.element]
            element.runs[text] += 1
            element.link_size += len(text) * current_tag.is_link
            element.has_title |= self._open_tags["h1"] > 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self.page.blocks.append((self._stack[-1].element, text))
        self._pending.clear()

    def _enter(self, tag: str, attributes: dict[str, str]) -> int:
        """Return the index of the element that owns this tag's text, creating the element if needed.

        Digits in class, id and role values are ignored because they are typically post IDs.
        """
        parent_index = self._stack[-1].element
        parent = self.page.elements[parent_index]
        # Ignore the id of a heading or paragraph, since it is an anchor generated from the text.
        name_attrs = (
            ("class", "role") if tag in TEXT_BLOCK_TAGS else ("class", "role", "id")
        )
        names = frozenset(
            token.lower()
            for attr in name_attrs
            if attr in attributes
            for token in _NAME_WORD_PATTERN.findall(attributes[attr])
        )
        signature = " ".join([tag, *sorted(names)])
        if parent.style[-1:] != [signature]:
            parent.style.append(signature)
        if tag in TEXT_BLOCK_TAGS and not names:
            return parent_index
        parent.children[signature] += 1
        self.page.elements.append(
            Element(
                hash_text(f"{parent.key}/{signature}/{parent.children[signature]}"),
                parent_index,
                tag,
                names,
            )
        )
        return len(self.page.elements) - 1


def _assign_roles(elements: list[Element]) -> None:
    subtree_sizes = [element.size for element in elements]
    has_title_or_main = [
        element.has_title or element.tag == "main" for element in elements
    ]
    for index in range(len(elements) - 1, 0, -1):
        subtree_sizes[elements[index].parent] += subtree_sizes[index]
        has_title_or_main[elements[index].parent] |= has_title_or_main[index]

    for index, element in enumerate(elements[1:], 1):
        parent_role = elements[element.parent].role
        # Not boilerplate: an article header containing the title, or a form or "has-sidebar" wrapping the whole page.
        exempt = (
            {"header"}
            if parent_role == Role.ARTICLE and has_title_or_main[index]
            else set()
        )
        wraps_page = (
            has_title_or_main[index] and 2 * subtree_sizes[index] > subtree_sizes[0]
        )
        has_boilerplate_hint = (
            element.tag == "form" or (element.names & BOILERPLATE_WORDS) - exempt
        )
        if (
            parent_role == Role.FURNITURE
            or element.tag in BOILERPLATE_TAGS - exempt
            or (has_boilerplate_hint and not wraps_page)
        ):
            element.role = Role.FURNITURE
        elif parent_role == Role.ARTICLE or element.tag in ("article", "main"):
            element.role = Role.ARTICLE

    if article_elements := [
        element for element in elements if element.role == Role.ARTICLE
    ]:
        fallback_role = (
            Role.FURNITURE
            if any(element.has_title for element in article_elements)
            else Role.BESIDE_ARTICLE
        )
        for element in elements:
            if element.role == Role.UNMARKED:
                element.role = fallback_role
