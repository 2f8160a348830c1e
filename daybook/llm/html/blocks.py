"""Split an HTML page into a sequence of visible text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that contain body text, followed by the full set of elements that start a new block.
TEXT_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    """address article aside blockquote center details dialog div dl fieldset figure footer form
    header hgroup legend main menu nav ol section summary table tr ul""".split()
)
# Tags that end a block without opening an element.
BREAK_TAGS = frozenset("body br head hr html".split())
# Elements whose content is not rendered as text, and void elements, which have no content.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``names`` holds the tokens from its class, id, role and itemprop.

    ``chars`` and ``link_chars`` count the text and link characters in its subtree. ``prose`` counts
    the non-link characters in its own paragraphs.
    """

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = None
    depth: int = 0
    is_hidden: bool = False
    chars: int = 0
    link_chars: int = 0
    prose: int = 0
    has_title: bool = False


class Block(NamedTuple):
    """A span of text uninterrupted by block-level tags, with its link character count."""

    text: str
    element: Element
    link_chars: int


class Page(NamedTuple):
    """A parsed page: its elements (root first, parents before children) and its text blocks."""

    elements: list[Element]
    blocks: list[Block]


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return tuple(word.lower() for word in _NAME_WORD.findall(identifiers)), is_hidden


class _BlockSplitter:
    """Parser state that tracks the open elements and buffers the current block."""

    def __init__(self) -> None:
        self.current = Element("body")
        self.page = Page([self.current], [])
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        """Append the text between two tags to the current block."""
        if self.current.is_hidden:
            return
        if "&" in text:
            # Truncate long numeric references to stay under Python's int conversion digit limit.
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self.parts.append(text)
        if self.in_link:
            self.link_chars += len(text.strip())

    def end_block(self) -> None:
        """Flush the current block to the page, discarding it if it is blank."""
        if self.parts and not self.current.is_hidden:
            if text := " ".join("".join(self.parts).split()):
                self.page.blocks.append(
                    Block(text, self.current, min(self.link_chars, len(text)))
                )
            self.parts, self.link_chars = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        """Open an element if it is block-level or hides its content."""
        if tag in BREAK_TAGS:
            self.end_block()
            return
        if tag in VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        is_block = tag in BLOCK_TAGS or "-" in tag and self.current.tag not in TEXT_TAGS
        may_hide = "hidden" in attributes or "none" in attributes
        names, is_hidden = (
            _parse_attributes(attributes) if is_block or may_hide else ((), False)
        )
        self.in_link |= tag == "a"
        if is_block:
            self.end_block()
            while (
                self.current.tag == "p"
                or self.current.tag in IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._pop()
        elif not (is_hidden or self.current.is_hidden or tag in NON_TEXT_TAGS):
            return
        parent = self.current
        is_hidden = is_hidden or parent.is_hidden or tag in NON_TEXT_TAGS
        self.current = Element(tag, names, parent, parent.depth + 1, is_hidden)
        self.page.elements.append(self.current)
        self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        self.in_link &= tag != "a" and tag not in TEXT_TAGS
        if self.open_tags.get(tag):
            self.end_block()
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.end_block()

    def _pop(self) -> str:
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        return tag


def _aggregate_element_stats(page: Page) -> None:
    for text, element, link_chars in page.blocks:
        element.chars += len(text)
        element.link_chars += link_chars
        element.has_title |= element.tag == "h1"
        (element.parent or element).prose += len(text) - link_chars
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.has_title |= element.has_title


def split_page(html: str) -> Page:
    """Parse a page into visible blocks, decoding character references and collapsing whitespace."""
    splitter = _BlockSplitter()
    leading_text, *tokens = _MARKUP.split(html.removeprefix("\ufeff"))
    splitter.add_text(leading_text)
    for tag, attributes, text in zip(tokens[1::4], tokens[2::4], tokens[3::4]):
        if tag and tag[0] == "/":
            splitter.end_tag(tag[1:].lower())
        elif tag:
            splitter.start_tag(tag.lower(), attributes)
        if text:
            splitter.add_text(text)
    splitter.end_block()
    _aggregate_element_stats(splitter.page)
    return splitter.page
