"""Parses HTML, including malformed markup, into a tree of block elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
OVERLONG_REFERENCE = re.compile("&#[0-9]{100,}")
WORD_CHARACTER = re.compile(r"\w")
# Element categories from the HTML standard: never rendered as text, block-level, and
# void (no end tag).
NON_CONTENT_TAGS = frozenset(
    "audio canvas datalist iframe noscript script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
DOCUMENT_TAGS = frozenset(["html", "head", "body"])
NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Maximum number of open elements to search when matching an inline end tag.
END_TAG_SEARCH_DEPTH = 8
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(slots=True)
class Node:
    """An element, or a text block if tagged ``TEXT_TAG``. Character counts include the subtree."""

    tag: str
    parent: int
    depth: int
    attributes: dict[str, str | None]
    text: str = ""
    chars: int = 0
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with the root first and parents before children.

    Inline elements are merged into their text block, with character references decoded and
    whitespace collapsed. Hidden inline elements are dropped. If all of a block's words are inside
    inline elements with ``NAMING_ATTRIBUTES``, the block inherits those of the first.
    """
    builder = _TreeBuilder()
    # HTMLParser raises on two constructs that browsers treat as a comment and an invalid character.
    builder.feed(OVERLONG_REFERENCE.sub("&#0", html.replace("<![", "<!x[")))
    builder.close()
    builder.end_block()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].chars += node.chars
        nodes[node.parent].link_chars += node.link_chars
    return nodes


def is_hidden(attributes: dict[str, str | None]) -> bool:
    """Return whether an element is hidden by its own ``hidden`` attribute or inline style."""
    return "hidden" in attributes or bool(
        INVISIBLE_STYLE.search(attributes.get("style") or "")
    )


class _InlineElement(NamedTuple):
    """An open inline element with its own or inherited naming attributes and visibility."""

    tag: str
    names: dict[str, str | None]
    hidden: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("#root", -1, 0, {})]
        self._open, self._open_tags = [0], Counter()
        self._in_link = False
        self._unseen: list[str] = []
        self._begin_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.append(tag)
        elif tag in BLOCK_TAGS:
            self.end_block()
            while self._current == "p" or self._current in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_current()
            self.nodes.append(Node(tag, self._open[-1], len(self._open), dict(attrs)))
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
        elif tag in NON_CONTENT_TAGS:
            self._unseen.append(tag)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in VOID_TAGS and tag not in DOCUMENT_TAGS:
            self._open_inline(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.pop()
        elif tag in BLOCK_TAGS:
            self.end_block()
            still_open = max(0, self._open_tags[tag] - 1)
            while self._open_tags[tag] > still_open:
                self._close_current()
        else:
            self._close_inline(tag)

    def handle_data(self, data: str) -> None:
        if self._unseen or self._inline[-1].hidden:
            return
        self._pieces.append(data)
        if self._in_link:
            self._link_chars += len(data.strip())
        if WORD_CHARACTER.search(data):
            self._names.append(self._inline[-1].names)
            self._has_plain_words |= not self._in_link

    def end_block(self) -> None:
        """Flush any text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._pieces).split()):
            # A block containing only links and separators counts entirely as link text.
            only_links = self._link_chars and not self._has_plain_words
            char_counts = len(text), (
                len(text) if only_links else min(len(text), self._link_chars)
            )
            naming_attrs = self._names[0] if self._names and all(self._names) else {}
            self.nodes.append(
                Node(
                    TEXT_TAG,
                    self._open[-1],
                    len(self._open),
                    naming_attrs,
                    text,
                    *char_counts,
                )
            )
        self._begin_block()

    def _begin_block(self) -> None:
        self._pieces, self._names, self._link_chars, self._has_plain_words = (
            [],
            [],
            0,
            False,
        )
        self._inline = [_InlineElement(TEXT_TAG, {}, False)]

    def _open_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag == "a":
            self._in_link = "href" in attributes
        _, naming_attrs, hidden = self._inline[-1]
        naming_attrs = naming_attrs or {
            key: attributes[key] for key in NAMING_ATTRIBUTES if key in attributes
        }
        self._inline.append(
            _InlineElement(tag, naming_attrs, hidden or is_hidden(attributes))
        )

    def _close_inline(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        for depth, element in enumerate(
            reversed(self._inline[-END_TAG_SEARCH_DEPTH:]), 1
        ):
            if element.tag == tag:
                del self._inline[-depth:]
                break

    @property
    def _current(self) -> str:
        return self.nodes[self._open[-1]].tag

    def _close_current(self) -> None:
        self._open_tags[self._current] -= 1
        self._open.pop()
