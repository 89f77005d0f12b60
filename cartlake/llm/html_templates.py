"""Extract the main text of web pages using templates inferred per host.

A token is an element or a text block at a given DOM path. Tokens with the same occurrence count on
each page of a host form an equivalence class, and were most likely generated by the same part of
its template. Classes that are frequent, contain markup and are consistently ordered are nested to
form the template, and the variable content between its tokens fills its slots (Arasu and
Garcia-Molina, "Extracting Structured Data from Web Pages", 2003). The article is the slot with
most of the variable text across all of the host's pages.

Occurrence vectors are compared using an order-independent hash, so a host's pages never have to be
collected in a single task. A template has at most `1 / min_share` times as many tokens as the
host's average page.

Null or empty HTML produces empty text, and pages are never truncated. Pages with no host, or whose
host has too few pages, are extracted using only their own markup. Duplicate rows are preserved in
the output, but identical pages count only once toward template inference. Other columns are
ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import utf8
from cartlake.llm.html_content import filter_content_nodes, compute_text_sizes
from cartlake.llm.html_slots import TemplateToken, extract_main_text
from cartlake.llm.html_tree import parse
from cartlake.llm.tasks import map_rows
from cartlake.operators.joins import lookup
from cartlake.workspace import materialize

_ROOT_TOKEN = 0
_TOKENS_TYPE = (
    "array<struct<token:long,parent:long,is_text:boolean,chars:long,places:array<int>>>"
)
_TEMPLATE_SCHEMA = (
    "host string, tokens array<long>, pages array<long>, shares array<double>, "
    "repeats array<boolean>"
)


@dataclass(frozen=True)
class SupportThresholds:
    """Minimum support for an equivalence class to be included in a template.

    The class must occur on at least `min_pages` pages and `min_share` of its host's pages, and its
    tokens must be in the same order on at least `min_ordered` of the pages where it occurs.
    """

    min_pages: int = 3
    min_share: float = 0.05
    min_ordered: float = 0.9


def extract_host(url: str) -> Column:
    """Return the lowercase host of a URL column, or null if the URL has none."""
    host = F.regexp_extract(url, r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def infer_templates(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    thresholds: SupportThresholds = SupportThresholds(),
) -> DataFrame:
    """Return one row per `host`, with its template `tokens` and an array per `TemplateToken` field."""
    raw_pages = pages.select(extract_host(url), F.xxhash64(html), utf8(html)).toDF(
        "host", "page", "html"
    )
    tokenized = map_rows(
        raw_pages.dropna(),
        _tokenize_pages,
        f"host string, page long, tokens {_TOKENS_TYPE}",
    )
    unique_pages = materialize(tokenized.dropDuplicates(["host", "page"]))
    occurrences = unique_pages.select("host", "page", F.inline("tokens"))

    tokens = _find_frequent_tokens(
        occurrences, unique_pages.groupBy("host").count(), thresholds
    )
    valid_tokens = tokens.join(
        _find_valid_classes(occurrences, tokens, thresholds), ["host", "class"]
    )
    token_stats = F.collect_list(
        F.struct("token", "parent", "is_text", "pages", "chars", "repeats")
    )
    return materialize(
        map_rows(
            valid_tokens.groupBy("host").agg(token_stats),
            _build_host_templates,
            _TEMPLATE_SCHEMA,
        )
    )


def extract_text(
    pages: DataFrame,
    templates: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the `page_id`, `url`, main `text` and `has_template` flag for each page."""
    raw_pages = pages.select(
        F.col(key).cast("long"), url, utf8(html), extract_host(url)
    )
    joined = lookup(
        raw_pages.toDF("page_id", "url", "html", "host"), templates, "host", "left"
    )
    schema = "page_id long, url string, text string, has_template boolean"
    return map_rows(joined.drop("host"), _extract_page_texts, schema)


def _find_frequent_tokens(
    occurrences: DataFrame, hosts: DataFrame, thresholds: SupportThresholds
) -> DataFrame:
    """Return the tokens with enough page support, using the occurrence vector hash as `class`."""
    tokens = occurrences.groupBy("host", "token", "parent", "is_text").agg(
        F.bit_xor(F.xxhash64("page", F.size("places"))).alias("class"),
        F.count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        F.bool_or(F.size("places") > 1).alias("repeats"),
    )
    candidates = lookup(
        tokens.where(F.col("pages") >= thresholds.min_pages), hosts, "host"
    )
    return materialize(
        candidates.where(F.col("pages") >= thresholds.min_share * F.col("count"))
    )


def _find_valid_classes(
    occurrences: DataFrame, tokens: DataFrame, thresholds: SupportThresholds
) -> DataFrame:
    """Return the classes that contain markup and keep the same token order across repetitions."""
    classified = lookup(
        occurrences, tokens.select("host", "token", "class"), ["host", "token"]
    )
    page_classes = classified.groupBy("host", "class", "page").agg(
        F.sort_array(F.collect_list(F.struct("places", "token"))).alias("members"),
        F.bool_and("is_text").alias("only_text"),
    )
    positions = F.col("members.places")
    interleaved = F.flatten(
        F.transform(positions[0], lambda _, i: F.transform(positions, lambda p: p[i]))
    )
    order_hash = F.when(
        interleaved == F.sort_array(interleaved), F.xxhash64("members.token")
    ).alias("order")
    order_counts = (
        page_classes.where("NOT only_text").groupBy("host", "class", order_hash).count()
    )
    agreement = F.max(F.when(F.isnotnull("order"), F.col("count"))) / F.sum("count")
    classes = order_counts.groupBy("host", "class").agg(agreement.alias("agreement"))
    return classes.where(F.col("agreement") >= thresholds.min_ordered)


def _tokenize_pages(pages: Iterator[tuple]) -> Iterator[tuple]:
    for host, page_hash, html in pages:
        nodes = filter_content_nodes(parse(html.decode(errors="replace")))
        sizes, positions, char_counts = (
            compute_text_sizes(nodes),
            defaultdict(list),
            Counter(),
        )
        for position, node in enumerate(nodes):
            token_key = node.token, node.parent and node.parent.token, bool(node.text)
            positions[token_key].append(position)
            char_counts[token_key] += sizes[node]
        yield host, page_hash, [
            (*token_key, char_counts[token_key], positions[token_key])
            for token_key in positions
        ]


def _build_host_templates(hosts: Iterator[tuple]) -> Iterator[tuple]:
    """Build each host's tree of valid tokens and compute each token's share of the variable text."""
    for host, token_stats in hosts:
        children = defaultdict(list)
        for entry in token_stats:
            children[entry["parent"]].append(entry)
        bfs_order = children[None]
        for entry in bfs_order:
            bfs_order.extend(children[entry["token"]])
        template_chars = Counter()
        for entry in reversed(bfs_order):
            template_chars[entry["token"]] += entry["chars"] if entry["is_text"] else 0
            template_chars[entry["parent"]] += template_chars[entry["token"]]
        avg_slot_chars = {
            e["token"]: (e["chars"] - template_chars[e["token"]]) / e["pages"]
            for e in bfs_order
        }
        if bfs_order:
            shares = [
                min(chars / max(avg_slot_chars[_ROOT_TOKEN], 1), 1.0)
                for chars in avg_slot_chars.values()
            ]
            page_counts, repeats = (
                [e[field] for e in bfs_order] for field in ("pages", "repeats")
            )
            yield host, list(avg_slot_chars), page_counts, shares, repeats


def _extract_page_texts(pages: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, html, tokens, *fields in pages:
        template = dict(zip(tokens, map(TemplateToken, *fields))) if tokens else {}
        yield page_id, url, extract_main_text(
            parse(html.decode(errors="replace")), template
        ), bool(tokens)
