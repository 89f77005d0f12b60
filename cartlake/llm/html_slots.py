"""Match a page against its host's template and extract the article from the variable slots."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from cartlake.llm.html_content import (
    MAJORITY_THRESHOLD,
    NodeTotals,
    filter_content_nodes,
    find_headline,
    compute_text_sizes,
    compute_subtree_totals,
    prune_subtrees,
)
from cartlake.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    NodeKind,
    Node,
    iter_self_and_ancestors,
)

# A slot's host-wide share of text is weighted twice as heavily as its share on the current page.
_HOST_WEIGHT = 2 / 3

_MIN_SHARE_UNDER_HEADLINE = 0.15
_MIN_SHARE_IN_PARAGRAPHS = 0.2
_LINK_DENSITY_THRESHOLD = 0.6
_MAX_BYLINE_CHARS = 60
_LIST_CONTAINER_TAGS = CONTAINER_TAGS - {"td", "tr", "tbody"} | {"ul", "ol"}


class TemplateToken(NamedTuple):
    """Host-level statistics for a template token.

    `pages` is the number of pages that contain it, `share` is its fraction of their slot text, and
    `repeats` is whether it occurs more than once on any page.
    """

    pages: int
    share: float
    repeats: bool


PageTemplate = Mapping[int, TemplateToken]


def extract_main_text(nodes: list[Node], template: PageTemplate) -> str:
    """Return the text blocks of the page's headline and main slot, joined by spaces."""
    if template and not template[nodes[0].token].share:
        # If every page has the same article, it is mistaken for template text, so ignore the template.
        template = {}
    nodes = filter_content_nodes(nodes, template)
    if headline := find_headline(nodes, template):
        nodes = prune_subtrees(
            nodes, set(_find_trailing_records(nodes, headline, template))
        )
    sizes = compute_text_sizes(nodes, template)
    slot = _find_main_slot(nodes[0], headline, sizes, template)
    content_roots = {slot, headline, *_find_lead_blocks(headline, slot)}
    menu_blocks = _find_menu_blocks(nodes, slot, content_roots, template)

    content_nodes, blocks = set(content_roots), []
    for node in nodes[1:]:
        if node.parent not in content_nodes:
            continue
        content_nodes.add(node)
        if (
            node.text
            and node not in menu_blocks
            and not _is_boilerplate(node, slot, template)
        ):
            blocks.append(node.text)
    return " ".join(blocks)


def _find_menu_blocks(
    nodes: list[Node], slot: Node, content_roots: set[Node], template: PageTemplate
) -> set[Node]:
    """Return the text blocks of lists and containers under `content_roots` with high link density.

    Inside explicit article markup, links may be the article's own sources or titles. In that case
    only blocks in the host's template contribute link text, and only those blocks are returned.
    """
    in_article = any(map(_has_article_markup, iter_self_and_ancestors(slot)))
    candidates = {
        node
        for node in nodes
        if node.text and (not in_article or node.token in template)
    }
    link_scores = (
        n.linked * (n in candidates) - _LINK_DENSITY_THRESHOLD * len(n.text)
        for n in nodes
    )
    subtree_scores = compute_subtree_totals(nodes, link_scores)
    in_menu = dict.fromkeys(content_roots, False)
    for node in nodes[1:]:
        if node.parent in in_menu and node not in content_roots:
            in_menu[node] = in_menu[node.parent] or (
                node.tag in _LIST_CONTAINER_TAGS and subtree_scores[node] > 0
            )
    return set(filter(in_menu.get, candidates))


def _has_article_markup(node: Node) -> bool:
    return node.tag == "article" or node.kind is NodeKind.MAIN


def _is_boilerplate(block: Node, slot: Node, template: PageTemplate) -> bool:
    """Return whether a text block is on as many pages as its named parent, or else the slot.

    A block that recurs on only some of those pages is treated as content.
    """
    if block.token not in template:
        return False
    container_stats = template.get((block.parent if block.parent.name else slot).token)
    return (
        bool(container_stats) and template[block.token].pages >= container_stats.pages
    )


def _find_trailing_records(
    nodes: list[Node], headline: Node, template: PageTemplate
) -> Iterator[Node]:
    """Yield the repeated containers after the body text, which are typically unlabeled comments.

    The body text is the first repeating paragraph type after the headline. A container is treated
    as a continuation of the article if it has the same signature as an ancestor of the body text,
    or if it sits alongside the body text and has no byline.
    """

    def get_signature(node: Node) -> tuple:
        return node.parent, node.tag, node.name

    def is_repeated(node: Node) -> bool:
        return signature_counts[get_signature(node)] > 1 or (
            node.token in template and template[node.token].repeats
        )

    following_nodes = nodes[nodes.index(headline) :]
    if not (records := set(filter(_is_record, following_nodes))):
        return
    signature_counts = Counter(map(get_signature, nodes))
    sizes = compute_text_sizes(nodes, template)
    first_paragraph = next(
        (n for n in following_nodes if n.tag == "p" and sizes[n] and is_repeated(n)),
        None,
    )
    if not first_paragraph:
        return
    body_end = max(
        index
        for index, node in enumerate(following_nodes)
        if node.token == first_paragraph.token
    )
    body_signatures = set(map(get_signature, iter_self_and_ancestors(first_paragraph)))
    adjacent_nodes = {first_paragraph.parent} - {nodes[0]}
    for node in following_nodes[body_end:]:
        if (
            node.parent in adjacent_nodes
            or get_signature(node) in body_signatures
            or _has_heading(node)
        ):
            adjacent_nodes.add(node)
        is_record = (
            node in records
            and is_repeated(node)
            and get_signature(node) not in body_signatures
        )
        if is_record and (
            _has_byline(node) or (node.name and node not in adjacent_nodes)
        ):
            yield node


def _has_heading(node: Node) -> bool:
    return any(child.tag in HEADING_TAGS for child in node.children)


def _is_record(node: Node) -> bool:
    if node.tag not in ("article", "div", "li") or _has_heading(node):
        return False
    return any(child.tag in ("p", "div") for child in node.children)


def _has_byline(record: Node) -> bool:
    """Return whether the record starts with short text that is neither a sentence nor a heading."""
    first_leaf = record
    while first_leaf.children:
        first_leaf = first_leaf.children[0]
    is_short_phrase = (
        0 < len(first_leaf.text) <= _MAX_BYLINE_CHARS
        and first_leaf.text[-1] not in ".!?"
    )
    return (
        is_short_phrase
        and len(record.children) > 1
        and first_leaf.parent.tag not in HEADING_TAGS
    )


def _find_main_slot(
    root: Node, headline: Node | None, sizes: NodeTotals, template: PageTemplate
) -> Node:
    """Descend from the root to the container that holds the article.

    Each step prefers a child with the headline and enough of the variable text, then the only
    child with article markup, then a child with most of the variable text.
    """

    def get_weighted_share(node: Node) -> float:
        page_share = sizes[node] / max(sizes[root], 1)
        host_share = (
            template[node.token].share if node.token in template else page_share
        )
        return _HOST_WEIGHT * host_share + (1 - _HOST_WEIGHT) * page_share

    slot, headline_ancestors = root, set(iter_self_and_ancestors(headline))
    while not _is_article(slot, headline, sizes):
        token_counts = Counter(child.token for child in slot.children)
        containers = [
            c
            for c in slot.children
            if c.tag in CONTAINER_TAGS and token_counts[c.token] == 1
        ]
        with_headline = [
            child
            for child in containers
            if child in headline_ancestors
            and (
                _is_article(child, headline, sizes)
                or get_weighted_share(child) - get_weighted_share(headline)
                >= _MIN_SHARE_UNDER_HEADLINE * get_weighted_share(slot)
            )
        ]
        with_markup = [child for child in containers if _has_article_markup(child)]
        dominant = [
            child
            for child in containers
            if get_weighted_share(child) > MAJORITY_THRESHOLD * get_weighted_share(slot)
        ]
        if not (
            candidates := with_headline
            or (with_markup if len(with_markup) == 1 else dominant)
        ):
            break
        slot = candidates[0]
    return slot


def _is_article(node: Node, headline: Node | None, sizes: NodeTotals) -> bool:
    """Return whether the node is an `article` or has body text that descending further would split."""
    if node.tag == "article" or not node.parent:
        return node.tag == "article"
    non_empty_children = [child for child in node.children if sizes[child]]
    paragraph_sizes = [
        sizes[child] for child in non_empty_children if child.tag in ("p", "")
    ]
    if headline and headline.parent is node:
        has_repeated_children = len(
            {(child.tag, child.name) for child in non_empty_children}
        ) < len(non_empty_children)
        return has_repeated_children or sum(paragraph_sizes) >= max(sizes[headline], 1)
    return (
        len(paragraph_sizes) > 1
        and sum(paragraph_sizes) >= _MIN_SHARE_IN_PARAGRAPHS * sizes[node]
    )


def _find_lead_blocks(headline: Node | None, slot: Node) -> list[Node]:
    """Return the paragraphs and headings from the headline up to the slot, if the two are siblings."""
    if not headline or headline.parent is not slot.parent:
        return []
    siblings = slot.parent.children
    lead_nodes = siblings[siblings.index(headline) : siblings.index(slot)]
    return [node for node in lead_nodes if node.tag == "p" or node.tag in HEADING_TAGS]
