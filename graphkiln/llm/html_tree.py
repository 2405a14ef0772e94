"""A lenient HTML parser that builds a minimal tree of block elements and text runs for text extraction."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Inline elements do not interrupt a text run, void elements have no content, raw text elements are not parsed as
# markup, and skipped elements are excluded from the page text.
_INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr
    """.split())
_VOID_TAGS = frozenset("area base br col embed frame hr link meta param track".split())
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))

# Elements with optional end tags, mapped to the start tags that implicitly close them. Any block closes a paragraph.
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")


class Node:
    """A block element or a text run between blocks. Counts cover the whole subtree, including inline tags."""

    text = names = ""
    chars = link_chars = tags = links = kept_chars = 0
    has_title = keeps_title = in_article = is_furniture = False
    density = density_sum = 0.0
    heart: Node

    def __init__(self, tag: str, parent: Node | None) -> None:
        self.tag = tag
        self.parent = parent
        self.children = []
        if parent:
            parent.children.append(self)


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Scripts, form controls and hidden elements are dropped."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, raw_attributes = match.groups()
        tag = tag and tag.lower()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if is_end_tag:
            builder.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.open(tag, raw_attributes)
        elif not raw_attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            pos = end_match.end() if end_match else len(html)
    builder.add_text(html[pos:])
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", None)]
        self._open: list[tuple[str, Node | None]] = [("body", self.nodes[0])]
        self._open_counts = Counter()
        self._in_link = False
        self._pieces = []
        self._link_chars = 0
        self._tags = 0
        self._links = 0

    def add_text(self, text: str) -> None:
        if self._open[-1][1] is None:
            return
        if "&" in text:
            text = unescape(
                _LONG_CHARREF_PATTERN.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
                )
            )
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(" ".join(text.split()))

    def end_run(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            text_node = self._add("", self._open[-1][1])
            text_node.text, text_node.chars, text_node.link_chars = (
                text,
                len(text),
                self._link_chars,
            )
            text_node.tags, text_node.links = self._tags, self._links
        self._pieces, self._link_chars, self._tags, self._links = [], 0, 0, 0

    def open(self, tag: str, raw_attributes: str) -> None:
        """Handle a start tag. Each stack entry holds the block that receives text, or None inside a hidden element."""
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            if raw_attributes
            else {}
        )
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_self_closing = (
            tag in _VOID_TAGS
            or tag in ("img", "input", "source", "wbr")
            or raw_attributes.endswith(('"/', "'/", " /"))
        )
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if is_block and not is_self_closing:
            while (
                current_tag := self._open[-1][0]
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(current_tag, ()):
                self.close(current_tag)
        parent = self._open[-1][1]
        if is_hidden or parent is None:
            if not is_self_closing and raw_attributes != "/":
                self._push(tag, None)
        elif not is_block:
            self._tags += 1
            if tag == "a":
                self._in_link = "href" in attributes
                self._links += self._in_link
        else:
            self.end_run()
            if not is_self_closing:
                node = self._add(tag, parent)
                node.names = " ".join(
                    attributes.get(name, "") for name in _get_role_attributes(tag)
                )
                self._push(tag, node)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if not self._open_counts[tag]:
            if tag in ("p", "br") and self._open[-1][1]:
                self.end_run()
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1]:
                self.end_run()
                self._in_link = False
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def _push(self, tag: str, node: Node | None) -> None:
        self._open.append((tag, node))
        self._open_counts[tag] += 1

    def _add(self, tag: str, parent: Node | None) -> Node:
        parent = parent or next(node for _, node in reversed(self._open) if node)
        self.nodes.append(Node(tag, parent))
        return self.nodes[-1]


def _get_role_attributes(tag: str) -> tuple[str, ...]:
    """Return the attributes that indicate an element's role. Heading ids are ignored, as they are usually slugs."""
    return ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
