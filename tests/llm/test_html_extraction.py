"""All HTML pages in these tests, including their reader comments, are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelgrade.llm.html_extraction import main_text, with_main_text
from panelgrade.sources.inputs import create_small_df
from tests.llm import corpus

ONE, TWO, THREE, TALK = (
    corpus.make_prose(n, 50).replace("ta ", "ta, ") + "." for n in range(4)
)
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><p>Short.</p>"
ARTICLE_TEXT = f"Title\n{ONE}\nPart\n{TWO}\nShort."
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section, number {n}</a>' for n in range(12))
    + "</ul>"
)
COMMENTS = f"<div><b>Reader</b><p>{TALK}</p></div>" * 6
TAG_SOUP_FRAGMENTS = [
    *"< > </ <p> </p> <li> <div> <h1> <nav> <article> <a = ' & x <!--".split(),
    "\n",
]

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><p>Motto</p></header><nav>{MENU}</nav><main><article>{ARTICLE}"
        f"</article><section id='comments'>{COMMENTS}</section></main><aside><p>{TALK}</p></aside>"
        f"<footer>{TALK}</footer>"
    ),
    "named divisions": (
        f"<div class='cookieBanner'><p>{TALK}</p></div><div id=menu>{MENU}</div>"
        f"<div class='post-body'>{ARTICLE}</div><div class='comment-list'>{COMMENTS}</div>"
    ),
    "nameless divisions": (
        f"<div class=a1>{MENU}</div><div class=b2><div>{ARTICLE}</div></div>"
        "<div class=c3><p>Buy now</p></div><div>All rights reserved, 2020</div>"
    ),
    "generated names": (
        f"<div class=c1f><p>{TALK}</p></div><div class=c4ad1>{ARTICLE}</div>"
        "<div class=c2f><p>We count visits, clicks and more, as all do.</p></div>"
    ),
    "nameless comments": f"<div class=x>{ARTICLE}</div><div class=y>{COMMENTS}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td colspan=2>Imprint</table>",
    "wrapped in a form": f"<form><div class='has-sidebar'><div>{ARTICLE}</div></div></form>",
    "bare": ARTICLE,
    "clutter inside": "<article>"
    + ARTICLE.replace(
        "<h2>",
        f"<div class='ad'>{TALK}</div>{MENU}<form><label>Name</label><button>Send</button></form>"
        f"<p hidden>{TALK}</p><script>if (a < b) write('</p><p>no')</script><!-- <p>no</p> --><h2>",
    )
    + "<footer>Filed under news</footer></article>",
    "header inside": "<article>"
    + ARTICLE.replace(
        "<h1>Title</h1>", "<header><h1>Title</h1></header><div class=content>"
    )
    + "</div></article>",
    "title beside the body": "<div>"
    + ARTICLE.replace("</h1>", "</h1><div>")
    + "</div></div>",
    "split by an advert": "<div><div class=k>"
    + ARTICLE.replace(
        "<h2>", "</div><div class=sponsored>Buy, buy</div><div class=k><h2>"
    )
    + "</div></div>",
    "header inside main": "<main>"
    + ARTICLE.replace("<h1>Title</h1>", "<header><h1>Title</h1></header>")
    + "</main>",
    "site header inside main": f"<main><header><h1>Site</h1></header>{ARTICLE}</main>",
    "named header and body": "<div class=post><div class=post-header>"
    + ARTICLE.replace("</h1>", "</h1></div><div class=post-body>")
    + "</div></div>",
    "replies as inner articles": f"<article>{ARTICLE}<section><h3>Six answers</h3>"
    + COMMENTS.replace("div>", "article>")
    + "</section></article>",
    "names of layout and topic": (
        f"<div class='page with-sidebar'><article class='category-social tag-search'>{ARTICLE}"
        f"</article></div><div id=comments>{COMMENTS}</div>"
    ),
    "divisions as paragraphs": f"<div>{MENU}</div><div>{ARTICLE.replace('p>', 'div>')}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Tab</title><style>p{margin:0}</style></head>"
    )
    assert main_text(f"{head}<body>{LAYOUTS[layout]}</body></html>") == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#xe9; &copy</p>", "a &lt; b éé ©"),
        (
            "<P>  one\n\t<B>tw<i>o</B>  <a href='>'>3</a> four five</P>",
            "one two 3 four five",
        ),
        (
            "<article><p><b>one<br><p>two<ul><li>a<li>b</ul>end</article>",
            "one\ntwo\na\nb\nend",
        ),
        ("<p>1 < 2 > 0</span></div></p><p title='cut", "1 < 2 > 0"),
        (
            f"<form>{MENU}<div><article><p>Untitled.</p></article></div></form>",
            "Untitled.",
        ),
        (
            f"<form><div class=comments><article><p>{TALK}</p></article></div></form>",
            "",
        ),
        (
            "<pre><code>x = 1 <span class='token comment'># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("no markup at all", "no markup at all"),
        (f"<nav>{MENU}</nav><footer>{TALK}</footer>", ""),
        (f"<article><p>Hi.</p></article><div class=ad>{TALK}</div>", "Hi."),
        ("<div><article>one</article></div><div><article>two</article></div>", "one"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_small_pages(html, text):
    assert main_text(html) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><span>" * 20_000 + ARTICLE) == ARTICLE_TEXT
    assert main_text(f"<article>{f'<p>{THREE}' * 5000}</article>") == "\n".join(
        [THREE] * 5000
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_preserves_columns_for_edge_case_rows(spark):
    rows = [(1, ARTICLE), (1, ARTICLE), (None, None), (2, "")]
    pages = corpus.with_clashing_columns(
        create_small_df(spark, rows, "page_id long, html string")
    )
    actual = with_main_text(pages.selectExpr("*", "7 AS text")).collect()
    expected = [(1, ARTICLE_TEXT), (1, ARTICLE_TEXT), (None, ""), (2, "")]
    assert corpus.to_multiset(actual, "page_id", "text") == Counter(expected)
    corpus.assert_clashing_columns_preserved(actual)
    assert with_main_text(pages.limit(0)).collect() == []
