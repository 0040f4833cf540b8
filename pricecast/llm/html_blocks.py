"""Parse HTML into a tree of block-level elements and its leaf text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Block-level elements and form controls; all other tags are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is excluded from the page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style svg template textarea title".split()
}
# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_NAME_ATTR_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTR_PATTERN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|aria-hidden=["']?true|display:\s*none""",
    re.IGNORECASE,
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``names`` holds the words in its class, id and role, plus "hidden" if not displayed."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """A parsed page. Both lists are in document order, so parents precede their children."""

    elements: list[Element] = field(default_factory=lambda: [Element("root", (), None)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse any string as HTML, inferring missing end tags as browsers do and ignoring unmatched ones.

    Character references are decoded, and each run of whitespace or line-break tags collapses to a single space.
    """
    builder, position = _PageBuilder(), 0
    while match := _MARKUP_PATTERN.search(markup, position):
        builder.add_text(markup[position : match.start()])
        position = match.end()
        tag = (match[2] or "").lower()
        if match[1]:
            builder.end(tag)
        elif tag not in _SKIPPED_TAG_END_PATTERNS:
            builder.start(tag, match[3])
        elif not match[3].endswith("/"):
            position = _SKIPPED_TAG_END_PATTERNS[tag].search(markup, position).end()
    builder.add_text(markup[position:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._current = self.page.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            self._pieces.append(_decode_entities(raw_text))
            self._link_chars += self._in_link * len(self._pieces[-1])

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            if tag not in ("hr", "body"):
                self._current = Element(
                    tag,
                    _extract_attribute_words(attributes) if attributes else (),
                    self._current,
                )
                self.page.elements.append(self._current)
                self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if tag in _HEADING_TAGS and self._current.tag in _HEADING_TAGS:
                tag = self._current.tag
            for _ in range(self._open.total() if self._open[tag] else 0):
                if self._close() == tag:
                    break
            self._in_link &= tag in _HEADING_TAGS

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(Block(text, self._link_chars, self._current))
            self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        closed_tag, self._current = self._current.tag, self._current.parent
        self._open[closed_tag] -= 1
        return closed_tag


def _decode_entities(raw_text: str) -> str:
    """Decode HTML entities, first truncating long numeric references to avoid Python's integer conversion limit."""
    if "&#" in raw_text:
        raw_text = re.sub(r"&#0*([0-9]+)", lambda match: f"&#{match[1][:8]}", raw_text)
    return html.unescape(raw_text)


def _extract_attribute_words(attributes: str) -> tuple[str, ...]:
    words = [
        word.lower()
        for value in _NAME_ATTR_PATTERN.findall(attributes)
        for word in _NAME_WORD_PATTERN.findall(value)
    ]
    return (
        (*words, "hidden") if _HIDDEN_ATTR_PATTERN.search(attributes) else tuple(words)
    )
