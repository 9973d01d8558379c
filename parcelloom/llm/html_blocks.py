"""Parse HTML into a list of text blocks attached to a tree of block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags for text structure and for page layout. Both kinds end the current block.
TEXT_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption "
    "hgroup details summary".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main center header footer nav aside menu form fieldset dialog "
    "address".split()
)
# Elements whose content is not rendered as page text, and void elements, which have no content.
_INVISIBLE_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video select textarea "
    "button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the tags it implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# As in a browser, an unterminated tag, attribute value or comment extends to the end of the page.
# This avoids rescanning the input; Python's built-in parser takes quadratic time on such pages.
_MARKUP = re.compile(
    r"""<(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
# Inside raw text elements, only the matching end tag is treated as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numbers this large are not valid code points and can exceed Python's integer conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. Inline tags create no element, so links stay in their paragraph."""

    parent: "Element | None"
    tag: str
    kinds: tuple[str, ...] = ()  # classes and role
    id: str = ""


@dataclass(eq=False)
class Block:
    """A run of text uninterrupted by block-level elements."""

    element: Element
    text: str
    linked: int  # number of characters inside links


@dataclass
class Page:
    """A parsed page with its elements (parents first) and text blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)
    title: str = ""


class _OpenTag(NamedTuple):
    tag: str
    element: Element  # this tag's block element, or the nearest enclosing one
    unseen: bool


class _PageBuilder:
    def __init__(self):
        self.page = Page([Element(None, "body")])
        self._open = [_OpenTag("body", self.page.elements[0], False)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = Block(self._open[-1].element, text, min(self._linked, len(text)))
            self.page.blocks.append(block)
        self._pieces, self._linked = [], 0

    def _in_inline_tag(self) -> bool:
        return self._open[-1].element is self._open[-2].element

    def _leave(self) -> str:
        if not self._in_inline_tag():
            self.end_block()
        tag = self._open.pop().tag
        self._depths[tag] -= 1
        return tag

    def open_tag(self, tag: str, raw_attrs: str) -> None:
        if self._open[-1].tag == "title":
            self._leave()
        if tag in ("br", "hr"):
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_block = tag in TEXT_TAGS or tag in _LAYOUT_TAGS
        if is_block and self._open[-1].tag not in _INVISIBLE_TAGS:
            self.end_block()
            implied_ends = _IMPLIED_END_TAGS.get(tag, {"p"})
            while (
                self._open[-1].tag in implied_ends
                or self._open[-1].element.tag in implied_ends
            ):
                self._leave()
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        _, element, in_hidden = self._open[-1]
        if is_block and not in_hidden:
            names = (*attrs.get("class", "").split(), *attrs.get("role", "").split())
            self.page.elements.append(
                element := Element(element, tag, names, attrs.get("id", ""))
            )
        hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
        self._open.append(
            _OpenTag(tag, element, in_hidden or tag in _INVISIBLE_TAGS or bool(hidden))
        )
        self._depths[tag] += 1
        if tag == "a":
            self._in_link = "href" in attrs

    def close_tag(self, tag: str) -> None:
        if self._depths[tag]:
            # An inline end tag cannot close elements beyond its enclosing block.
            closes_blocks = (
                tag in TEXT_TAGS or tag in _LAYOUT_TAGS or tag in _INVISIBLE_TAGS
            )
            while (closes_blocks or self._in_inline_tag()) and self._leave() != tag:
                pass
        if tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self.add_text(" ")

    def add_text(self, data: str) -> None:
        if "&" in data:
            data = unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", data)
            )
        if self._open[-1].tag == "title":
            self.page.title = self.page.title or " ".join(data.split())
        elif not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked += len(data) if self._in_link and self._depths["a"] else 0


def parse_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones.

    Character references are decoded and whitespace is collapsed in the text blocks.
    """
    builder, pos = _PageBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        if pos < markup.start():
            builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            builder.close_tag(tag)
        elif tag:
            builder.open_tag(tag, markup["attributes"])
            if _SELF_CLOSING.search(markup["attributes"]):
                builder.close_tag(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.page
