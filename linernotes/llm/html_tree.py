"""Parse HTML into a tree of elements and text runs, recovering from malformed markup as browsers do.

Inline elements become nodes only if they may contain non-prose text, that is, if they are named, hidden or a widget.
Such elements split their block into several text runs, each of which records its separator from the previous run.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

ROOT, TEXT = "#root", "#text"

# Separator types between a text run and the previous one.
NEW_BLOCK, AFTER_SPACE, ADJOINING = range(3)

# HTML element categories.
_WIDGET_TAGS = frozenset("button datalist label optgroup option select svg".split())
INLINE_TAGS = _WIDGET_TAGS | frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rb ruby s samp small span "
    "strike strong sub sup time tt u var "
    "circle clippath defs desc ellipse g line lineargradient mask metadata path polygon polyline rect stop symbol "
    "text tspan use".split()
)
_VOID_TAGS = frozenset(
    "area base col embed head html img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
# Each start tag implicitly closes the innermost open blocks for as long as they match one of the listed tags.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate long numeric references: eight digits already exceed Unicode, and int() rejects thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"(?:^|\s)(?:id|class|role|itemprop|aria-label)\s*=", re.IGNORECASE
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """A node in a document-order list, where `parent` is an index into that list. Only `TEXT` nodes have `text`."""

    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    linked_characters: int = 0
    joint: int = NEW_BLOCK


def parse_page(page: str) -> list[Node]:
    """Parse a page into its root, element and text nodes, omitting elements that contain no text."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            builder.add_text(page[pos : match.start()])
        is_end_tag, tag, attributes = match.groups("")
        pos, tag = match.end(), tag.lower()
        if tag in _END_TAG_PATTERNS:
            if not is_end_tag and not attributes.endswith("/"):
                end_match = _END_TAG_PATTERNS[tag].search(page, pos)
                pos = end_match.end() if end_match else len(page)
        elif tag == "br":
            builder.add_text(" ")
        elif tag and tag not in _VOID_TAGS:
            (builder.close if is_end_tag else builder.open)(tag, attributes)
    builder.add_text(page[pos:])
    return builder.finish()


def join_runs(runs: Iterable[tuple[str, int]]) -> str:
    """Concatenate (text, separator) runs into one line. Pass dropped runs with empty text to preserve spacing."""
    parts, needs_space = [], False
    for text, separator in runs:
        needs_space |= separator != ADJOINING
        if text:
            parts += [" ", text] if needs_space and parts else [text]
            needs_space = False
    return "".join(parts)


def parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def is_hidden(attributes: str) -> bool:
    if "hidden" not in attributes and "none" not in attributes:
        return False
    values = parse_attributes(attributes)
    return "hidden" in values or bool(_INVISIBLE_STYLE.search(values.get("style", "")))


class _OpenElement(NamedTuple):
    """An open element: its tag, the node that receives its text, and the stack index of the innermost open block."""

    tag: str
    node: int
    block: int


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node(-1, 0, ROOT)]
        self._open = [_OpenElement(ROOT, 0, 0)]
        self._open_tags = defaultdict(list)
        self._run = []
        self._joint = NEW_BLOCK
        self._linked = 0
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        self._run.append(
            html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if self._link_depth:
            self._linked += len(self._run[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_run(ends_block=True)
            while (
                block := self._open[self._open[-1].block]
            ).tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_from(block.block)
            if tag != "hr":
                self._push(tag, self._add(tag, attributes), len(self._open))
            return
        if tag in ("a", "option"):
            self.close(tag, "")
        _, node, block = self._open[-1]
        if (
            tag in _WIDGET_TAGS
            or _NAMING_ATTRIBUTE_PATTERN.search(attributes)
            or is_hidden(attributes)
        ):
            if attributes.endswith("/") and tag != "a":
                return
            self._end_run()
            node = self._add(tag, attributes)
        self._push(tag, node, block)
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def close(self, tag: str, _attributes: str) -> None:
        if tag == "a":
            self._link_depth = 0
        stack_indices = self._open_tags[tag]
        # An inline end tag does not close a block element that is still open inside it.
        if stack_indices and (
            tag not in INLINE_TAGS or stack_indices[-1] > self._open[-1].block
        ):
            self._close_from(stack_indices[-1])
        elif tag == "p":
            self._end_run(ends_block=True)

    def finish(self) -> list[Node]:
        self._end_run()
        self._close_from(1)
        return self._nodes

    def _add(self, *fields) -> int:
        parent = self._open[-1].node
        self._nodes.append(Node(parent, self._nodes[parent].depth + 1, *fields))
        return len(self._nodes) - 1

    def _push(self, tag: str, node: int, block: int) -> None:
        self._open_tags[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, node, block))

    def _end_run(self, ends_block: bool = False) -> None:
        if raw_text := "".join(self._run):
            if raw_text[0].isspace():
                self._joint = min(self._joint, AFTER_SPACE)
            if text := " ".join(raw_text.split()):
                self._add(TEXT, "", text, min(self._linked, len(text)), self._joint)
                self._joint = AFTER_SPACE if raw_text[-1].isspace() else ADJOINING
            self._run, self._linked = [], 0
        if ends_block:
            self._joint = NEW_BLOCK

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            tag, node, _ = self._open[-1]
            if node != self._open[-2].node:
                self._end_run(ends_block=tag not in INLINE_TAGS)
                if node == len(self._nodes) - 1:
                    self._nodes.pop()
            self._open_tags[self._open.pop().tag].pop()
        if self._link_depth > len(self._open):
            self._link_depth = 0
