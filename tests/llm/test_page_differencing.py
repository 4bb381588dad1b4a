"""Test boilerplate removal based on markup and neighbouring pages. All pages are synthetic."""

import html
import re
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcast.llm import queries
from basketcast.llm.html_lines import FURNITURE, extract_visible_lines
from basketcast.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from tests.llm.corpora import sort_rows, table, with_conflicting_columns

KEYS = st.lists(st.integers(0, 4), max_size=14)


def collect_main_text(spark, rows: list[tuple]) -> list[tuple]:
    pages = with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    return sort_rows(extract_main_text(pages).select("page_id", "text").collect())


def make_unstructured_page(*paragraphs: str, site: str = "Corner Shop") -> str:
    """Build a page whose markup does not distinguish the template from the article."""
    lines = [f"Welcome to {site}", *paragraphs, f"{site} opens at nine"]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<p>a  <b>b</b>c\n&amp;&nbsp;&#233;&lt;i&gt;<p>x<br>y",
            ["a bc & é<i>", "x y"],
        ),
        (
            '<title>t</title><style>p{}</style><script>"</p>x"</script><!-- c -->a',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f</footer>",
            ["a"],
        ),
        (
            "<div>out</div><article><header><h1>a</h1></header><p>b</article>out",
            ["a", "b"],
        ),
        (
            '<article>a<div class="ad-slot">x</div>b<div id="comments"><p>y</div>',
            ["a", "b"],
        ),
        (
            '<main>a</main><section class="comments"><article>x</article></section>',
            ["a"],
        ),
        (
            '<div class="has-sidebar"><h2 id="related-work">a</h2><p class="lead">b',
            ["a", "b"],
        ),
        ('<p hidden>x<p style="display: none">y<p>a', ["a"]),
        (
            '<ul><li><a href="/">Home</a><li>see <a href="/">this</a> one</ul>',
            ["see this one"],
        ),
        (
            '<ul><li class="ad">x<li>a</ul><table><tr><td>b<td>c<tr><td>d</table>',
            list("abcd"),
        ),
        ("</div></b><p><i>a<div>b</i>c</div>1 < 2", ["a", "bc", "1 < 2"]),
        ("<article><p>cut o", ["cut o"]),
        ("<nav>only a menu</nav>", []),
        (
            "<form>x<nav>n</nav><article><p>a<form>y</form><p>b</article>z</form>",
            ["a", "b"],
        ),
        (
            '<div class="content-sidebar-wrap">x<main><p>a<aside>s</aside></main>y</div>',
            ["a"],
        ),
        ('<header>never closed<div role="main" class="sidebar-left"><p>a', ["a"]),
        ('<p>a<form><div class="comments"><article>x</article></div></form>', ["a"]),
        (
            '<p>a<aside><form><article>x</article></form></aside><form id="ad"><article>y',
            ["a"],
        ),
        (
            "<template><main>x</main></template><main hidden>y</main><main>a</main>",
            ["a"],
        ),
        ('<body style="display:none"><p style="DISPLAY: None">x<p>a', ["a"]),
        ("<main><p>the story</main><article>teaser</article>", ["the story"]),
        ("<div><p>the story</div><article><h2>teaser</article>", ["the story"]),
        ("<main>skip</main><article><p>the story</article>", ["the story"]),
        (
            "<main><h1>head</h1><article><p>the story</article></main>x",
            ["head", "the story"],
        ),
        ('<article class="post comments-open share-enabled"><p>a</article>', ["a"]),
        ('<div class="content-sidebar-wrap">x<article><p>a</article>y</div>', ["a"]),
        (
            '<article>a</article><div class="sidebar"><article>teaser</article></div>',
            ["a"],
        ),
        ('<p>The <span class="share-price">42.10</span> close.', ["The 42.10 close."]),
        ("<article><p>a<article><p>a long comment</article></article>", ["a"]),
        (
            '<article><article><div itemprop="articleBody">a</div></article></article>',
            ["a"],
        ),
    ],
)
def test_extracts_content_lines_from_html(page, lines):
    assert [
        line.text for line in extract_visible_lines(page) if line.evidence != FURNITURE
    ] == lines


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*'<>/&#;![]-="x ', "<p>", "</p>", "<li", "<b>", "&#xD800"])
    )
)
def test_handles_malformed_html(parts):
    assert all(
        line.text == line.text.strip() != ""
        for line in extract_visible_lines("".join(parts))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(KEYS, KEYS)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal_length = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal_length)

    pairs = longest_common_subsequence(left, right)
    assert len(pairs) == lcs_length(0, 0) and all(left[i] == right[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_detects_templates_from_nearest_pages_on_same_host(large_scale):
    rows, expected = [], []
    for page_id in range(90):
        section = ["news", "news", "recipes"][page_id % 3]
        body = [
            f"Story {page_id}",
            *["A common remark"] * (page_id in (30, 31)),
            f"End {page_id}",
        ]
        url = f"https://Big.example/{section}/{page_id}"
        rows.append((page_id, url, make_unstructured_page(*body, site=section)))
        expected.append((page_id, "\n\n".join(body)))
    rows += [(n, f"http://big.example/news/0?copy={n}", rows[0][2]) for n in (90, 91)]
    expected += [(90, expected[0][1]), (91, expected[0][1])]
    rows.append(
        (92, "https://alone.example/news/1", make_unstructured_page("Own", site="news"))
    )
    expected.append((92, "Welcome to news\n\nOwn\n\nnews opens at nine"))
    assert collect_main_text(large_scale, rows) == sort_rows(expected)


def test_keeps_shared_paragraphs_and_removes_shared_divs_inside_article(spark):
    render_page = (
        "<article><p>Own {}<p>Both quote this<div>Tell a friend</div></article>".format
    )
    rows = [
        (page_id, f"//site.example/{page_id}", render_page(page_id))
        for page_id in (1, 2)
    ]
    assert collect_main_text(spark, rows) == [
        (n, f"Own {n}\n\nBoth quote this") for n in (1, 2)
    ]


def test_job_removes_boilerplate_detectable_only_from_neighbouring_pages(
    spark, tmp_path
):
    render_page = "<main><p>We use cookies<p>Story {}<p>All rights reserved</main><nav>{}</nav>".format
    rows = [
        (n, f"https://site.example/{n}", render_page(n, "<li>link" * n))
        for n in range(4)
    ]
    pages = table(spark, rows, "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    texts_df = queries.page_texts(spark, str(tmp_path)).select("page_id", "text")
    assert sort_rows(texts_df.collect()) == [(n, f"Story {n}") for n in range(4)]


def test_duplicate_pages_with_different_boilerplate_keep_their_text(spark):
    rows = [
        (1, "//a.example/1", "<nav>menu</nav><p>Story"),
        (2, "//a.example/2", "<p>Story"),
    ]
    assert collect_main_text(spark, rows) == [(1, "Story"), (2, "Story")]


def test_extracts_text_for_every_edge_case_row(spark):
    long_page_lines = [f"Line {i}" for i in range(30_000)]
    rows = [
        (1, None, "<p>no address"),
        (2, "not a url", "<p>no address<p>either"),
        (3, "http://a.example/", None),
        (4, "http://a.example/", ""),
        *[(None, "http://a.example/x", make_unstructured_page("twice"))] * 2,
        (5, "http://a.example/x", make_unstructured_page(*long_page_lines)),
        (5, "http://b.example", "<div>" * 20_000 + "deep"),
    ]
    expected_texts = ["no address", "no address\n\neither", "", "", "twice", "twice"]
    expected_texts += ["\n\n".join(long_page_lines), "deep"]
    assert collect_main_text(spark, rows) == sort_rows(
        (row[0], text) for row, text in zip(rows, expected_texts)
    )


def test_empty_input_returns_no_texts(spark):
    assert collect_main_text(spark, []) == []


def test_job_extracts_full_article_text(spark, small_corpus):
    expected = []
    for page in pq.read_table(f"{small_corpus}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    rows = queries.page_texts(spark, small_corpus).collect()
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    assert sum(row.n_shared for row in rows) > sum(row.n_marked for row in rows)
