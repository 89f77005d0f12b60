"""Lenient HTML parser that builds a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import Enum, auto
from html import unescape

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Layout elements that may contain the article.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)

# Elements whose content is never part of an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object search select svg "
    "template video".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
        "header hgroup legend li menu nav ol p pre search summary tfoot th thead ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = _VOID_TAGS | {"html", "head", "body"}

# Open elements that a start tag implicitly closes, unless a nested list or table is open inside them.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "tr",
}
_SCOPE_TAGS = frozenset("body dl menu ol table ul".split())

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense adv advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Keywords that make a boilerplate match ambiguous, as in "content-sidebar-wrap" or "post comments-open".
_LAYOUT_KEYWORDS = frozenset(
    "article container content entry layout main page post story wrap wrapper".split()
)

_ATTRIBUTES_REGEX = r"""(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_REGEX})>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DESCRIPTIVE_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE
)
_TITLE_PATTERN = re.compile(r"<title(?:\s[^<>]*+)?>([^<]*+)", re.IGNORECASE)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER_PATTERNS = {"class": re.compile(r"[-_]\d+$"), "id": re.compile(r"\d+")}
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|and|tag|category)[-_]\S*"
)
_DECIMAL_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class NodeKind(Enum):
    """Classification of an element based on its tag and attributes.

    `FURNITURE` is boilerplate. `DOUBTFUL` is treated as boilerplate unless it contains the headline.
    """

    PLAIN = auto()
    MAIN = auto()
    DOUBTFUL = auto()
    FURNITURE = auto()


@dataclass(eq=False, slots=True)
class Node:
    """An element, or a `text` block with no tag.

    `token` is a hash of the path from the root, so equivalent nodes on different pages share a
    token. `linked` is the number of characters inside links. The root's `name` is the page title.
    """

    token: int
    parent: Node | None
    tag: str = ""
    name: str = ""
    text: str = ""
    linked: int = 0
    kind: NodeKind = NodeKind.PLAIN
    children: list[Node] = field(default_factory=list)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Malformed markup never raises."""
    title = (
        " ".join(_unescape_text(title_match[1]).split())
        if (title_match := _TITLE_PATTERN.search(html))
        else ""
    )
    builder = _TreeBuilder(title)
    parts = _MARKUP_PATTERN.split(html)
    for text, closing_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        builder.text(text)
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(parts[-1])
    builder.end_block()
    return builder.nodes


def iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    """Yield the node, then each of its ancestors up to the root."""
    while node:
        yield node
        node = node.parent


def _unescape_text(text: str) -> str:
    """Decode HTML character references."""
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight, which is still out of Unicode range.
        return unescape(_DECIMAL_CHARREF_PATTERN.sub(r"&#\1", text))


def _describe_element(tag: str, attributes: str) -> tuple[str, NodeKind]:
    """Derive an element's name and kind from its tag and attributes."""
    if not _DESCRIPTIVE_ATTRIBUTE_PATTERN.search(attributes):
        return "", _classify_element(tag, set())
    attrs = {
        name.lower(): value.strip("\"' ")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [attrs[name] for name in ("class", "id", "role") if name in attrs]
    # Ignore heading ids (generated from their text) and classes like "has-sidebar" (about another element).
    labels = _MODIFIER_PATTERN.sub(
        "", attrs.get("class", "") if tag in HEADING_TAGS else " ".join(names)
    )
    keywords = {word.lower() for word in _NAME_PART_PATTERN.findall(labels)}
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_main = attrs.get("role", "").lower() == "main"
    return _get_element_name(attrs), (
        NodeKind.FURNITURE
        if is_hidden
        else _classify_element("main" if is_main else tag, keywords)
    )


def _get_element_name(attrs: dict[str, str]) -> str:
    """Return the first class, else the id, else the role. Page-specific numbers are masked as `#`."""
    for attribute, serial_pattern in _SERIAL_NUMBER_PATTERNS.items():
        if names := attrs.get(attribute, "").split():
            return serial_pattern.sub("#", names[0])
    return attrs.get("role", "")


def _classify_element(tag: str, keywords: set[str]) -> NodeKind:
    if tag == "main":
        return NodeKind.MAIN
    if tag in _BOILERPLATE_TAGS:
        return NodeKind.DOUBTFUL if tag == "header" else NodeKind.FURNITURE
    if not (matched_keywords := keywords & _BOILERPLATE_KEYWORDS):
        return NodeKind.PLAIN
    return (
        NodeKind.DOUBTFUL
        if matched_keywords == {"header"} or keywords & _LAYOUT_KEYWORDS
        else NodeKind.FURNITURE
    )


class _TreeBuilder:
    def __init__(self, title: str) -> None:
        self.nodes = [Node(0, None, "body", title)]
        self._open = self.nodes[0]
        self._open_tags = Counter()
        self._places = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._skipped_tag, self._skipped_depth = "", 0

    def text(self, text: str) -> None:
        if text and not self._skipped_depth:
            self._pieces.append(_unescape_text(text))
            self._linked += self._in_link * len(self._pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED_TAGS:
            self.text(" " if tag in ("br", "hr") else "")
            return
        name, kind = _describe_element(tag, attributes)
        if tag in _BLOCK_TAGS or tag == "template":
            self._start_block(tag, name, kind)
        elif attributes.endswith("/") and tag != "a":
            return
        elif self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag
        elif kind in (NodeKind.FURNITURE, NodeKind.DOUBTFUL):
            self._skipped_tag, self._skipped_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            self.end_block()
            self._skipped_depth, self._in_link = 0, False
            while self._close() != tag:
                pass
        elif self._skipped_depth:
            self._skipped_depth -= tag == self._skipped_tag
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self._add(text, text=text, linked=min(self._linked, len(text)))
        self._pieces, self._linked = [], 0

    def _start_block(self, tag: str, name: str, kind: NodeKind) -> None:
        self.end_block()
        if self._open.tag == "p":
            self._close()
        if implied_ends := [
            end_tag
            for end_tag in _IMPLIED_END_TAGS.get(tag, "").split()
            if self._open_tags[end_tag]
        ]:
            nearest_tag = next(
                n.tag
                for n in iter_self_and_ancestors(self._open)
                if n.tag in implied_ends or n.tag in _SCOPE_TAGS
            )
            if nearest_tag in implied_ends:
                self.end(nearest_tag)
        # A top-level header is the site header, so treat it as boilerplate.
        if (
            kind is NodeKind.DOUBTFUL
            and not self._open.parent
            and "header" in tag + name.lower()
        ):
            kind = NodeKind.FURNITURE
        # Disambiguate unnamed or numbered containers by their position among matching siblings.
        position = 0
        if tag in CONTAINER_TAGS and (not name or "#" in name):
            position = self._places[self._open, tag, name] = (
                self._places[self._open, tag, name] + 1
            )
        self._open = self._add(
            f"<{tag} {name} {position}", tag=tag, name=name, kind=kind
        )
        self._open_tags[tag] += 1

    def _add(self, path_segment: str, **fields) -> Node:
        token = xxh3_64_intdigest(path_segment.encode(), self._open.token) >> 1
        self.nodes.append(Node(token, self._open, **fields))
        self._open.children.append(self.nodes[-1])
        return self.nodes[-1]

    def _close(self) -> str:
        closed_node, self._open = self._open, self._open.parent
        self._open_tags[closed_node.tag] -= 1
        return closed_node.tag
