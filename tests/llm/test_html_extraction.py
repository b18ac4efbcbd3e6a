"""Tests that known articles are extracted exactly from a range of synthetic page layouts."""

import random
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classbins.llm.html_extraction import extract_main_text, main_text
from tests.helpers import rows, table
from tests.llm.corpora import random_prose

NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COOKIE_NOTICE = "We store a few files on your device in order to learn how this site is used by its readers."
COMMENT_HTML = (
    f'<div><a href="/u">someone</a><p>{COOKIE_NOTICE}</p><a href="/r">Reply</a></div>'
)
REPLY_HTML = f"<article><p>{COOKIE_NOTICE}</p></article>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>TITLE BODY
        <footer>{COOKIE_NOTICE}</footer></article><section id="comments">{COMMENT_HTML * 30}</section></main>
        <aside><p>{COOKIE_NOTICE}</p></aside><footer>{COOKIE_NOTICE}</footer>""",
    "article with a header": f"""{NAV_LINKS_HTML}<article><header>TITLE<p>By someone</p></header>
        <div class="entry">BODY</div><div class="adSlot">{COOKIE_NOTICE}</div>{NAV_LINKS_HTML}</article>""",
    "named divs": f"""<div class="page has-sidebar"><div id="top-menu">{NAV_LINKS_HTML}</div><div
        class="cookie-notice">{COOKIE_NOTICE}</div><div class="post">TITLE<div class="text">BODY</div></div>
        <div class="sidebar"><p>{COOKIE_NOTICE}</p></div><div class="comments">{COMMENT_HTML * 3}</div></div>""",
    "unnamed divs": f"""<div>{NAV_LINKS_HTML}</div><div>{COOKIE_NOTICE}</div><div><div>TITLE BODY</div>
        <div>{NAV_LINKS_HTML}<p>{COOKIE_NOTICE}</p></div></div><div>{COMMENT_HTML * 4}</div><div>{COOKIE_NOTICE}</div>""",
    "many unnamed comments": f"<div>{NAV_LINKS_HTML}</div><div>TITLE BODY</div><div>{COMMENT_HTML * 200}</div>",
    "teasers as articles": f"<div>TITLE BODY</div><div><article><p>{COOKIE_NOTICE}</p></article></div>",
    "layout in a name": f'<div>TITLE<div class="post-with-ads">BODY</div></div><div>{NAV_LINKS_HTML}</div>',
    "nested replies": f"<article>TITLE BODY<section><h2>Talk</h2>{REPLY_HTML * 5}</section></article>",
    "bare nested replies": f"<article>TITLE BODY{REPLY_HTML * 3}</article>",
    "article in an article": "<article><header>TITLE<p>By me</p></header><article>BODY</article>",
    "comments in a name": f"""{NAV_LINKS_HTML}<article class="post comments-open">TITLE BODY</article>
        <div class="comments">{COMMENT_HTML * 90}</div>""",
    "sidebar in a name": f"""<div class="page has-sidebar"><div>TITLE BODY</div></div>
        <ol class="commentlist">{COMMENT_HTML * 90}</ol>""",
    "titled teaser first": f"""<article class="promo"><h1>Offer</h1><p>{COOKIE_NOTICE * 40}</p></article>
        <div>TITLE BODY</div>""",
    "header of a post": f'{NAV_LINKS_HTML}<div class="post"><header>TITLE</header><div>BODY</div></div>',
    "wrapped title": f'{NAV_LINKS_HTML}<div><div class="title">TITLE</div><div class="x">BODY</div></div>',
    "title above the article": f"{NAV_LINKS_HTML}<main>TITLE<article>BODY</article></main>",
    "inline adverts and labels": f"""<article>TITLE BODY<ins class="adsbygoogle">{COOKIE_NOTICE}</ins>
        <amp-ad>{COOKIE_NOTICE}</amp-ad><div><label>Your address</label><input></div></article>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>TITLE BODY<td>{COOKIE_NOTICE}<tr><td colspan=3>{COOKIE_NOTICE}</table>",
    "one large form": f"""<form><div>{NAV_LINKS_HTML}</div><div>TITLE BODY</div></form>
        <form><label>{COOKIE_NOTICE}</label><input></form>""",
    "bare": "<title>Site</title><style>p {}</style>TITLE BODY<script>s = '<p>no</p>'</script>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("lengths", [(6, 0, 9, 3), (40, 0), (3, 3, 3, 3, 3, 3, 3, 3)])
def test_extracts_exact_article_text(layout, lengths):
    rng = random.Random(0)
    blocks = [
        "Q&A: 1 < 2",
        *(random_prose(rng, length) or "Yes." for length in lengths),
    ]
    html_blocks = [
        escape(text).replace(" a ", ' <a href="/a">a</a>\n ', 1) for text in blocks[1:]
    ]
    body = "".join(
        f"<p>{text.replace('The', '<em>Th</em>e')}</p>" for text in html_blocks
    )
    page = (
        LAYOUTS[layout]
        .replace("TITLE", f"<h1>{escape(blocks[0])}</h1>")
        .replace("BODY", body)
    )
    assert main_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(("start", "each"), [('<div class="part">', 2), ("<div>", 9)])
def test_concatenates_article_sections_in_order(start, each):
    paragraphs = [random_prose(random.Random(seed), 8) for seed in range(2 * each)]
    section = start + "<p>{}</p>" * each + "</div>"
    teaser = '<div>Offer: <a href="/shop">buy now</a></div>'
    page = f"{NAV_LINKS_HTML}<div><h1>T</h1>{section}{teaser}<h2>U</h2>{section}</div>".format(
        *paragraphs
    )
    assert main_text(page).split("\n") == [
        "T",
        *paragraphs[:each],
        "U",
        *paragraphs[each:],
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p><b>one<br><p>two</b></i></div> &eacute;&#x41;&amp;lt;", "one\ntwo éA&lt;"),
        (
            "<article><p>a<ul><li>b<li>c</ul><blockquote>d</blockquote>e</article>",
            "a\nb\nc\nd\ne",
        ),
        (
            '<p>a<span hidden>x</span> <i style="display: none">y</i>b<!-- c --><![if x]>',
            "a b",
        ),
        (
            f"<main><article><h1>a</h1><p>b</article><div>{REPLY_HTML * 9}</div></main>",
            "a\nb",
        ),
        ('<pre>x = 1 <span class="comment"># why</span></pre>', "x = 1 # why"),
        ("just text", "just text"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{COOKIE_NOTICE}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "unclosed",
        "blocks",
        "hidden",
        "short",
        "code",
        "no markup",
        "only a frame",
        "deep",
    ],
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <a\thref=x> </a> <h1> </h2> <li> <td> </table> <article>
            <nav> <header> <script> <svg> </svg> <!-- --> <![ < & &#0; word <br> <main>
            </body>""".split(
                " "
            )
        ),
        max_size=25,
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<p>word" * 50_000 + "<p>end"
    records = [
        (1, None, "old"),
        (2, "", None),
        *[(3, "<p>a", "")] * 2,
        (None, long_page, ""),
    ]
    pages = table(spark, records, "page_id long, html string, text string").coalesce(1)
    assert rows(extract_main_text(pages), "page_id", "text") == [
        (None, "word\n" * 50_000 + "end"),
        *[(1, ""), (2, ""), (3, "a"), (3, "a")],
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
