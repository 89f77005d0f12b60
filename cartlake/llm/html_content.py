"""Headline detection and boilerplate removal based on a single page's markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator

from cartlake.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    NodeKind,
    Node,
    iter_self_and_ancestors,
)

NodeTotals = dict[Node, float]

MAJORITY_THRESHOLD = 0.5
_WHOLE_PAGE_THRESHOLD = 0.98

# Captions indicating that a container is not part of the article.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?:advert(?:isement)?|sponsored(?: content| links?)?|leave a (?:reply|comment)"
    r"|(?:\d+ |reader |no )?comments?(?: \(\d+\))?|\d+ (?:replies|responses)"
    r"|related (?:articles|posts|stories))\W?",
    re.IGNORECASE,
)


def compute_subtree_totals(nodes: list[Node], values: Iterable[float]) -> NodeTotals:
    """Sum `values` over each node and its descendants. Nodes not in `nodes` default to 0."""
    totals = defaultdict(int, zip(nodes, values))
    for node in reversed(nodes[1:]):
        totals[node.parent] += totals[node]
    return totals


def compute_text_sizes(
    nodes: list[Node], template_tokens: Container[int] = ()
) -> NodeTotals:
    """Count the characters in each node's subtree, excluding link text and template text."""
    return compute_subtree_totals(
        nodes,
        [0 if n.token in template_tokens else len(n.text) - n.linked for n in nodes],
    )


def filter_content_nodes(
    nodes: list[Node], template_tokens: Container[int] = ()
) -> list[Node]:
    """Remove menus, ads, comments and any other subtrees that the markup labels as boilerplate.

    Article wrappers and the header inside them are kept regardless of their labels.
    """
    wrappers = _find_article_wrappers(nodes)
    boilerplate = {node for node in nodes if node.kind is NodeKind.FURNITURE} - wrappers
    nodes = prune_subtrees(nodes, boilerplate)
    ambiguous = {node for node in nodes if node.kind is NodeKind.DOUBTFUL}.union(
        _find_captioned_containers(nodes)
    )
    if ambiguous <= wrappers:
        return nodes
    headline = find_headline(nodes, template_tokens, wrappers)
    return prune_subtrees(
        nodes, ambiguous.difference(wrappers, iter_self_and_ancestors(headline))
    )


def prune_subtrees(nodes: list[Node], excluded: Container[Node]) -> list[Node]:
    """Remove the `excluded` nodes and their descendants. The root is always kept."""
    retained = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in retained and node not in excluded:
            retained[node] = None
    return list(retained)


def find_headline(
    nodes: list[Node],
    template_tokens: Container[int],
    trusted: Container[Node] | None = None,
) -> Node | None:
    """Return the article's headline element, ignoring text in `template_tokens`.

    In order of preference: a heading that matches the page title, an `h1`, then any other block
    that matches the title (or an `h2` if the page has no title). If `trusted` is given, candidates
    inside a `DOUBTFUL` element that is not in `trusted` rank lower, and are rejected if the page
    has a title that they do not match.
    """
    title = nodes[0].name
    untrusted = set()
    scores = {}
    for node in nodes[1:]:
        is_untrusted = (
            trusted is not None
            and node.kind is NodeKind.DOUBTFUL
            and node not in trusted
        )
        if is_untrusted or node.parent in untrusted:
            untrusted.add(node)
        if not node.text or node.token in template_tokens or node.parent is nodes[0]:
            continue
        tag = node.parent.tag
        is_title = _matches_title(node.text, title)
        signals = (
            is_title and tag in HEADING_TAGS,
            tag == "h1",
            is_title or (tag == "h2" and not title),
        )
        if any(signals) and (is_title or not title or node not in untrusted):
            scores.setdefault(node.parent, (*signals, node not in untrusted))
    candidates = (
        n
        for n in scores
        if not _BOILERPLATE_CAPTION_PATTERN.fullmatch(n.children[0].text)
    )
    return max(candidates, key=scores.get, default=None)


def _matches_title(text: str, title: str) -> bool:
    """Return whether `text` matches the title, allowing for a site name prefix or suffix."""
    remainder = title.removeprefix(text)
    is_prefix = len(remainder) < len(title) and not remainder.lstrip()[:1].isalnum()
    return is_prefix or (len(text) > MAJORITY_THRESHOLD * len(title) and text in title)


def _find_article_wrappers(nodes: list[Node]) -> set[Node]:
    """Return the elements that wrap the article, based on their content rather than their labels."""
    sizes = compute_text_sizes(nodes)
    article_nodes = set()
    wrappers = _with_ancestors(node for node in nodes if node.kind is NodeKind.MAIN)
    h1_ancestors = _with_ancestors(node for node in nodes if node.tag == "h1")
    min_h1_sizes = _compute_min_headline_sizes(
        [node for node in nodes if node in h1_ancestors], sizes
    )
    for node in nodes:
        if node.tag == "form" and sizes[node] > _WHOLE_PAGE_THRESHOLD * sizes[nodes[0]]:
            wrappers.add(node)
        if node not in h1_ancestors:
            continue
        if (
            node.parent in article_nodes
            or node.tag in ("article", "h1")
            or node.kind is NodeKind.MAIN
        ):
            article_nodes.add(node)
        elif sizes[node] - min_h1_sizes[node] > MAJORITY_THRESHOLD * sizes[nodes[0]]:
            wrappers.add(node)
    return wrappers | article_nodes


def _with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    """Return the nodes and all their ancestors, visiting each at most once."""
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def _compute_min_headline_sizes(
    h1_ancestors: list[Node], sizes: NodeTotals
) -> NodeTotals:
    """Return the text size of the shortest `h1` in each given node's subtree."""
    min_sizes = {node: sizes[node] for node in h1_ancestors}
    for node in reversed(h1_ancestors[1:]):
        min_sizes[node.parent] = min(min_sizes[node.parent], min_sizes[node])
    return min_sizes


def _find_captioned_containers(nodes: list[Node]) -> Iterator[Node]:
    """Yield the containers that start with a boilerplate caption.

    The caption must be a heading, or the container must have at most one other text block.
    """
    captions = [
        node
        for node in nodes
        if node.text and _BOILERPLATE_CAPTION_PATTERN.fullmatch(node.text)
    ]
    block_counts = (
        compute_subtree_totals(nodes, (bool(node.text) for node in nodes))
        if captions
        else {}
    )
    for caption in captions:
        for ancestor in iter_self_and_ancestors(caption):
            if ancestor.tag in CONTAINER_TAGS:
                is_generic_container = ancestor.tag in ("div", "section")
                if is_generic_container and (
                    caption.parent.tag in HEADING_TAGS or block_counts[ancestor] <= 2
                ):
                    yield ancestor
                break
            if ancestor.parent and ancestor.parent.children[0] is not ancestor:
                break
