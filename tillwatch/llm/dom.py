"""Parse HTML into block-level nodes and text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from enum import IntFlag, auto
from typing import NamedTuple

import numpy as np


class NodeFlag(IntFlag):
    """Flags that classify a node by its tag and attribute tokens."""

    TEXT = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    ITEM = auto()
    CONTENT_TAG = auto()
    HEADER = auto()
    FRAME_TAG = auto()
    FORM = auto()
    CONTROL = auto()
    HIDDEN = auto()
    CONTENT_TOKEN = auto()
    FRAME_TOKEN = auto()
    COMMENT_TOKEN = auto()


def _flags_by_name(names_by_flag: dict[int, str]) -> dict[str, int]:
    return {
        name: int(flag)
        for flag, names in names_by_flag.items()
        for name in names.split()
    }


# Tags that start a new block, mapped to their flags.
_BLOCK_TAG_FLAGS = _flags_by_name(
    {
        NodeFlag.TITLE: "h1",
        NodeFlag.HEADING: "h2 h3 h4 h5 h6",
        NodeFlag.PARAGRAPH: "p blockquote pre figcaption caption",
        NodeFlag.ITEM: "li dt dd td th",
        NodeFlag.CONTENT_TAG: "article main",
        NodeFlag.HEADER: "header",
        NodeFlag.FRAME_TAG: "nav menu aside footer dialog",
        NodeFlag.FORM: "form fieldset search",
        NodeFlag.CONTROL: "button select label legend",
        0: "div section center ul ol dl table tr figure details summary address hgroup hr",
    }
)
# Tokens in class, id, role and label attributes, mapped to their flags.
_TOKEN_FLAGS = _flags_by_name(
    {
        NodeFlag.CONTENT_TOKEN: "article body content entry main post prose story text",
        NodeFlag.HEADER: "head header masthead top topbar",
        NodeFlag.FRAME_TOKEN: (
            "ad ads adsbygoogle advert advertisement advertising alert aside banner bottom"
            " breadcrumb breadcrumbs colophon complementary consent contentinfo cookie cookies"
            " copyright dialog disclaimer foot footer gdpr legal links login menu modal nav navbar"
            " navigation newsletter notice overlay pager pagination popular popup promo rail"
            " recommended related search share sharing side sidebar signup social sponsor"
            " sponsored subscribe tags teaser toolbar trending widget"
        ),
        NodeFlag.COMMENT_TOKEN: (
            "comment commentlist comments discussion disqus feedback replies reply respond"
            " responses"
        ),
    }
)
# Outside prose, these inline tags and custom elements become blocks if flagged as boilerplate,
# comments or hidden.
_INLINE_CONTAINER_TAGS = ("span", "ins", "small")
_SEPARATE_BLOCK_MASK = int(
    NodeFlag.FRAME_TOKEN | NodeFlag.COMMENT_TOKEN | NodeFlag.HIDDEN
)
_PROSE_MASK = int(NodeFlag.TITLE | NodeFlag.HEADING | NodeFlag.PARAGRAPH)
# Tags whose content is never rendered as text. If unclosed, only code tags consume the rest of
# the page.
_CODE_TAGS = ("script", "style")
_SKIPPED_TAGS = (
    "script style title noscript template textarea iframe svg object video audio canvas"
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?", re.I)
    for name in _SKIPPED_TAGS.split()
}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A numeric character reference with thousands of digits would make `html.unescape` raise.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{20,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Forest(NamedTuple):
    """The DOM nodes of a batch of pages, in document order.

    The subtree of node `n` spans indices `n` to `stop[n]` (exclusive). Each page's root is its own
    parent. Text blocks are leaves and are the only nodes with non-empty `text`.
    """

    parent: np.ndarray
    stop: np.ndarray
    marks: np.ndarray
    n_linked: np.ndarray
    n_tags: np.ndarray
    text: list[str]


def parse_pages(pages: list[str]) -> Forest:
    """Parse arbitrary strings as HTML, repairing malformed markup roughly as a browser would."""
    parser = _PageParser()
    for page in pages:
        parser.read(page)
    return Forest(
        *np.array(parser.nodes, np.int64).reshape(-1, 5).T.copy(), parser.texts
    )


class _PageParser:
    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._open: list[tuple[str, int]] = []
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked = self._n_tags = self._n_breaks = 0
        self._has_text = False
        # Index of the element containing the open link; an unclosed link ends with this element.
        self._link_within: int | None = None

    def read(self, page: str) -> None:
        self._start("", 0)
        position = int(page.startswith("\N{BYTE ORDER MARK}"))
        unclosed_tags = set()
        while markup := _MARKUP.search(page, position):
            if markup.start() > position:
                self._write(page[position : markup.start()])
            position, (slash, name, attributes) = markup.end(), markup.groups("")
            name = name.lower()
            if (
                name not in _END_TAG_PATTERNS
                or slash
                or (name == "svg" and attributes.endswith("/"))
            ):
                self._tag(name, bool(slash), "" if slash else attributes)
            elif name not in unclosed_tags and (
                end_tag := _END_TAG_PATTERNS[name].search(page, position)
            ):
                position = end_tag.end()
            elif name in _CODE_TAGS:
                position = len(page)
            else:
                unclosed_tags.add(name)
        self._write(page[position:])
        self._end_block()
        self._close("")

    def _tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        if is_end_tag and (name in _BLOCK_TAG_FLAGS or name == self._open[-1][0]):
            self._end_block()
            self._close(name)
        elif name in _BLOCK_TAG_FLAGS or (
            attributes and self._stands_apart(name, attributes)
        ):
            self._end_block()
            if name != "hr":
                while self._open[-1][0] == "p" or self._open[-1][
                    0
                ] in _IMPLIED_END_TAGS.get(name, ()):
                    self._close(self._open[-1][0])
                self._start(
                    name, _BLOCK_TAG_FLAGS.get(name, 0) | _attribute_flags(attributes)
                )
        elif name == "br":
            self._pieces.append(" ")
            self._n_breaks += 1
            if self._n_breaks > 1:
                self._end_block()
        elif name:
            self._n_tags += not is_end_tag
            if name == "a":
                self._link_within = (
                    self._open[-1][1] if "href" in attributes.lower() else None
                )

    def _stands_apart(self, name: str, attributes: str) -> bool:
        """Return whether an inline element between blocks should become a separate block."""
        if (name not in _INLINE_CONTAINER_TAGS and "-" not in name) or self.nodes[
            self._open[-1][1]
        ][2] & _PROSE_MASK:
            return False
        return not self._has_text and bool(
            _attribute_flags(attributes) & _SEPARATE_BLOCK_MASK
        )

    def _write(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if n_chars := len(text.strip()):
            self._n_linked += n_chars * (self._link_within is not None)
            self._n_breaks, self._has_text = 0, True

    def _end_block(self) -> None:
        if self._has_text:
            text = " ".join("".join(self._pieces).split())
            counts = min(self._n_linked, len(text)), self._n_tags
            self.nodes.append(
                [self._open[-1][1], len(self.nodes) + 1, int(NodeFlag.TEXT), *counts]
            )
            self.texts.append(text)
        self._pieces, self._has_text = [], False
        self._n_linked = self._n_tags = self._n_breaks = 0

    def _start(self, name: str, flags: int) -> None:
        node = len(self.nodes)
        self.nodes.append(
            [self._open[-1][1] if self._open else node, node + 1, flags, 0, 1]
        )
        self.texts.append("")
        self._open.append((name, node))
        self._n_open[name] += 1

    def _close(self, name: str) -> None:
        while self._n_open[name]:
            closed_tag, node = self._open.pop()
            self._n_open[closed_tag] -= 1
            self.nodes[node][1] = len(self.nodes)
            if node == self._link_within:
                self._link_within = None
            if closed_tag == name:
                return


def _attribute_flags(attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            for token in _WORD.findall(value):
                flags |= _TOKEN_FLAGS.get(token.lower(), 0)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            flags |= int(NodeFlag.HIDDEN)
    return flags
