"""Test HTML text extraction on synthetic sites with known article text."""

import html
import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartlake.llm.html_slots import extract_main_text
from cartlake.llm.html_templates import infer_templates, extract_text
from cartlake.llm.html_tree import parse
from cartlake.llm.queries import page_texts
from tests.llm.corpora import generate_text, read_table_rows, with_conflicting_columns
from tests.support import make_df, collect_dicts, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_NOTICE = generate_text(150, -1)
HTML_FRAGMENTS = '< > </ <h1> </h1> <h2> <title> <div> </div> <p> <td> <a <nav> " & x Comments'.split()

# Only the first two layouts use semantic tags or class names. The others need template inference.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}"
    "</h1></header>{body}<footer>{other}</footer></article><section id=comments><article><p>{long}"
    "</article></section></main><aside>{long}</aside><form><label>Mail</label></form>",
    "named": "<div class='page has-sidebar'><div id=cookieBar>{notice}</div><div class=post><h1>"
    "{title}</h1><div class='ad-slot'>{other}</div>{body}<ul>{menu}</ul></div><div class=sidebar>"
    "{other}</div></div><div class='comment-list'><div>{long}</div></div>",
    "opaque": "<div class=k1>{notice}</div><div class=m2>{menu}</div><div class=q3><h1>{title}</h1>"
    "<div class=z4>{body}<p>Tell your friends about us.</p></div></div><div class=r5><div class=c6>"
    "<p>{long}</p></div><div class=c6><p>{other}</p></div></div>",
    "tables": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{notice}<p>{other}</table>"
    "</form>",
    "digits": "<div class=c1>{other}</div><div class=c2><p>{title}</p>{body}</div><div class=c3>"
    "{other}</div>",
    "numbered": "<div id=box-1>{other}</div><div id=box-2><p>{title}</p>{body}</div>",
    "bare": "<div>{notice}</div><div><h2>{title}</h2>{body}</div><div>{other}</div>",
}

# Content wrappers with boilerplate-like class names, and headlines that aren't the page's first `h1`.
LAYOUTS |= {
    "wrap": "<title>{title} | Site</title><h1>Site</h1><div class=content-sidebar-wrap><div><h2>"
    "{title}</h2>{body}</div><div class=sidebar>{other}</div></div><div class=f1>{notice}</div>",
    "columns": "<div class='layout sidebar-left'><div class=sidebar>{long}</div><article><h1>"
    "{title}</h1>{body}</article></div><div id=comments>{long}{long}{long}{long}</div>",
    "state": "<div class='post comments-open'><h1>{title}</h1>{body}</div><div class=sidebar>"
    "{notice}{long}</div>",
    "role": "<div class=nav-and-text><div role=navigation>{menu}</div><div role=main><h2>{title}"
    "</h2>{body}</div></div><div class=z1>{long}</div>",
    "header": "<header>{menu}</header><article><header><h2>{title}</h2></header><div>{body}</div>"
    "</article><footer>{notice}</footer>",
    "post": "<div class=post><div class=post-header><h1>{title}</h1></div><div class=post-body>"
    "{body}</div><div class=post-footer>{other}</div><div class=post-comments><h2>{other}</h2>",
    "logo": "<div><h1><a href=/>Site</a></h1></div><div class=w1><h2>{title}</h2><div class=b2>"
    "{body}</div></div><div class=c3><p>{other}</div>",
    "cell": "<title>Site: {title}</title><table><tr><td>{menu}<td><div class=t1>{title}</div>"
    "<div class=x2>{body}</div><td>{other}</table>",
    "teaser": "<div class=a1><h2>{title}</h2>{body}</div><article><h3><a href=/x>{other}</a></h3>"
    "<p>{other}</article><div>{notice}</div>",
}

# Ads and comments that can only be detected from a caption or their DOM structure.
LAYOUTS |= {
    "captions": "<article><h1>{title}</h1><div class=b7><small>Advertisement</small><p>{other}"
    "</div>{body}<section><h3>2 comments</h3><div><p>{long}</div><div><p>{other}</div></section>",
    "list": "<div class=a1><div class=a2><h1>{title}</h1></div><div class=a3>{body}</div><ol><li>"
    "<b>ann</b><p>{long}<li><b>bob</b><p>{other}</ol></div>",
    "flat": "<div class=m1>{menu}</div><h1>{title}</h1>{body}<div class=y2><div class=c3><p>{long}"
    "</div><div class=c3><p>{long}</div></div>",
    "thread": "<div class=w1><div class=p2><h2>{title}</h2>{body}</div><div class=c3><div class=d4>"
    "<p>{long}</div><div class=d4><p>{long}</div></div></div>",
    "signed": "<div class=p1><h1>{title}</h1>{body}<div class=d2><span>ann</span><p>{long}</div>"
    "<div class=d2><span>bob</span><p>{other}</p><a href=#r>Reply</a></div></div>",
}


def generate_site_pages(layout: str, count: int) -> list[tuple[str, str]]:
    """Return (HTML, article text) pairs. Some articles are tiny, and a third share a paragraph."""
    rng, pages = random.Random(layout), []
    for n in range(count):
        paragraphs = [
            generate_text(rng.randrange(20, 80), rng.random()) for _ in range(2 + n % 4)
        ]
        paragraphs += ["A line often quoted."] * (n % 3 == 0)
        paragraphs = [f"tiny{n}"] if n % 7 == 3 else paragraphs
        parts = {
            "title": generate_text(4, rng.random()),
            "body": "".join(f"<p>{text}</p>" for text in paragraphs),
            "menu": "".join(
                f"<li><a href=/{k}>{generate_text(2, k + n)}</a>"
                for k in range(3 + n % 3)
            ),
            "other": generate_text(12, rng.random()),
            "long": generate_text(150, rng.random()),
        }
        page = LAYOUTS[layout].format(notice=BOILERPLATE_NOTICE, **parts)
        pages.append((page, " ".join([parts["title"], *paragraphs])))
    return pages


def test_extracts_article_text_from_stored_pages(spark, shop_dir):
    expected = set()
    for page in read_table_rows(shop_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert (
        set(collect_sorted_tuples(page_texts(spark, shop_dir).drop("has_template")))
        == expected
    )


def test_extracts_article_text_from_every_layout(spark, many_tasks):
    cases = [
        (name, *page) for name in LAYOUTS for page in generate_site_pages(name, 15)
    ]
    rows = [
        (n, f"https://{name}.example/{n}", page)
        for n, (name, page, _) in enumerate(cases)
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows).repartition(4)
    actual = collect_dicts(
        extract_text(pages_df, infer_templates(pages_df)).orderBy("page_id")
    )
    for row, (_, _, article) in zip(actual, cases, strict=True):
        assert row["has_template"] and row["text"] == article, row["url"]
    assert any(
        extract_main_text(parse(page), {}) != article
        for page, article in generate_site_pages("bare", 15)
    )


def test_optional_boilerplate_is_removed_and_empty_slot_yields_no_text(spark):
    articles = [generate_text(50, n) if n else "" for n in range(12)]
    banners = ["<div class=x1>Only today</div>" * (n % 2) for n in range(12)]
    layout = (
        f"<div class=k1>{BOILERPLATE_NOTICE}</div><div class=q3><p>{{}}</p>{{}}</div>"
    )
    rows = [
        (n, "http://a/", layout.format(*parts))
        for n, parts in enumerate(zip(articles, banners))
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows)
    extracted_df = extract_text(pages_df, infer_templates(pages_df))
    assert dict(collect_sorted_tuples(extracted_df, "page_id", "text")) == dict(
        enumerate(articles)
    )


def test_detects_single_comment_from_repeated_structure_on_other_pages(spark):
    layout = "<div><h1>{}</h1><p>{}<p>{}</p>{}</div>"
    comment = "<div class=d2>reader{}<p>{}</div>"
    articles = [
        [generate_text(30, 3 * n + part) for part in range(3)] for n in range(12)
    ]
    threads = [
        comment.format(n, generate_text(40, 100 + n)) * (n % 3) for n in range(12)
    ]
    rows = [
        (n, "http://a/", layout.format(*articles[n], threads[n])) for n in range(12)
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows)
    extracted_df = extract_text(pages_df, infer_templates(pages_df))
    assert dict(collect_sorted_tuples(extracted_df, "page_id", "text")) == dict(
        enumerate(map(" ".join, articles))
    )


@pytest.mark.parametrize(
    "rest",
    [
        "<ol><li><p>c<li><p>d</ol>",
        "<ul><li>c<ul><li>d</ul><li>e<ul><li>f</ul></ul>",
        "<div class=part><h2>c</h2><p>d</div><div class=part><h2>e</h2><p>f</div>",
        "<div class=part><p>c.<p>d.</div><div class=part><p>e.<p>f.</div>",
        "<div class=quote>c<p>d</div><div class=quote>e<p>f</div><p>g",
        "<table><tr><td>Comments<td>c<tr><td>Advert<td>d</table>",
        "<h2>Comments</h2><p>c",
    ],
)
def test_article_sections_are_not_misclassified_as_comments(rest):
    page = f"<div><h1>T</h1><p>a<p>b</p>{rest}</div>"
    assert (
        extract_main_text(parse(page), {}).split()
        == re.sub("<[^>]*>", " ", page).split()
    )


@pytest.mark.parametrize("opening", ["<article>", "<main><div>", "<div role=main>"])
@pytest.mark.parametrize(
    "links",
    [
        "<ul><li><a href=/1>first source</a><li><a href=/2>second source</a></ul>",
        "<table><tr><td><a href=/1>a linked title</a><td>1999</table>",
        "<section><h2>See</h2><div><a href=/1>the whole report</a></div></section>",
    ],
)
def test_preserves_link_lists_in_semantic_article(opening, links):
    page = f"{opening}<h1>T</h1><p>a<p>b</p>{links}"
    assert (
        extract_main_text(parse(page), {}).split()
        == re.sub("<[^>]*>", " ", page).split()
    )


def test_removes_only_recurring_links_from_semantic_article(spark):
    layout = (
        "<article><h1>{}</h1><p>{}<p>{}</p><div><ul><li><a href=/s>{}</a></ul>{}</div>"
    )
    menu = f"<ol><li><a href=/1>{generate_text(20, -2)}</a><li><a href=/2>{generate_text(20, -3)}</a></ol>"
    articles = [
        [generate_text(10, 10 + 4 * n + part) for part in range(4)] for n in range(12)
    ]
    rows = [
        (n, "http://a/", layout.format(*articles[n], menu * (n % 2))) for n in range(12)
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows)
    extracted_df = extract_text(pages_df, infer_templates(pages_df))
    assert dict(collect_sorted_tuples(extracted_df, "page_id", "text")) == dict(
        enumerate(map(" ".join, articles))
    )


def test_infers_no_template_when_element_order_varies(spark):
    blocks = ["<dl><dt>One</dl>", "<pre>Two</pre>"]
    rows = [
        (
            n,
            f"//{host}/",
            "".join(blocks[:: -1 if host == "mixed" and n % 2 else 1]) + f"<p>{n}",
        )
        for host in ("fixed", "mixed")
        for n in range(10)
    ]
    assert collect_sorted_tuples(
        infer_templates(make_df(spark, PAGES_SCHEMA, rows)), "host"
    ) == [("fixed",)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x41; &amp;amp;", "a&b <i> éA &amp;"),
        ("<p> one\n\t two<b>fold</b><br>three<p><p>four", "one twofold three four"),
        (
            "<title>t</title><SCRIPT>'</p><p>x'</script ><!-- <p>y --><p title='a>b'>z",
            "z",
        ),
        (
            "1 < 2 <span class=ad>buy <span>it</span> now</span>and<button>Go</button>",
            "1 < 2 and",
        ),
        ("<p hidden>a<p style='display: none'>b<p>see <a href=/>this</a>", "see this"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div>e",
            "a b c d e",
        ),
        (
            "<div class='page with-sidebar'><h2 id=related-work>Related work</h2>",
            "Related work",
        ),
        ("<form><div><p>A page in one form</div></form>", "A page in one form"),
        (
            "<div><h1>T</h1><section>a</section><section>b c d e</section></div>",
            "T a b c d e",
        ),
        (
            "<div><p>one<p>two<table><tr><td>a longer cell</table>",
            "one two a longer cell",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("no markup <script>never closed", "no markup"),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_main_text(parse(page), {}) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    extract_main_text(parse("".join(fragments)), {})


def test_decodes_character_references_of_any_length():
    page = (
        f"<title>&#{'1' * 5000};</title><p>&#{'0' * 5000}65; &amp; &#{'9' * 5000}; &#0;"
    )
    assert extract_main_text(parse(page), {}) == "A & \ufffd \ufffd"


@pytest.mark.parametrize("tag", ["h1", "main"])
def test_unclosed_elements_take_linear_time(tag):
    start_time = time.process_time()
    text = extract_main_text(parse("<article>" + f"<{tag}>word " * 30_000), {})
    assert text.split() == ["word"] * 30_000 and time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 0)
    duplicate_html = "<div><p>The only article</p></div>"
    rows = [
        (1, "http://a/", None),
        (2, "http://a/", ""),
        (3, None, "<p>x"),
        (None, "::", "<p>y"),
    ]
    rows += [(5, "http://b/", f"<p>{long_text}")] + [
        (6, "http://c/", duplicate_html)
    ] * 4
    rows += [(7 + n, "http://d/", f"<!-- {n} -->{duplicate_html}") for n in range(3)]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    assert collect_sorted_tuples(
        extract_text(pages_df, infer_templates(pages_df)), "page_id", "text"
    ) == [
        *[(1, ""), (2, ""), (3, "x"), (5, long_text)],
        *[(n, "The only article") for n in (6, 6, 6, 6, 7, 8, 9)],
        (None, "y"),
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [])
    assert extract_text(pages_df, infer_templates(pages_df)).isEmpty()
