"""The site style tree removes boilerplate from synthetic sites, with and without semantic markup."""

import html
import re

import pytest

from ringledger.llm import queries
from ringledger.llm.html_outline import parse_outline
from ringledger.llm.site_style import extract_main_text
from ringledger.llm.tables import SCHEMAS
from tests.llm.support import random_text, read_table_rows, with_conflicting_columns
from tests.support import to_multiset, make_df


def make_article_paragraphs(page_id: int) -> list[str]:
    return [random_text(100 * page_id + i, 4 + 9 * i) for i in range(2 + page_id % 4)]


def make_unlabelled_page(page_id: int) -> str:
    """Build a page whose markup does not identify the main content."""
    title, *paragraphs = make_article_paragraphs(page_id)
    return f"""<div><div><ul><li>Home<li>News<li>Page {page_id}</ul></div>
        <div><h2>{title}</h2><p>{"<p>".join(paragraphs)}<div>Tell a friend</div></div>
        <div><div>{random_text(7777, 60)}</div><div>Seen by {random_text(page_id + 9000, 1)}</div></div></div>"""


def extract_page_texts(spark, rows: list[tuple]) -> dict[int, str]:
    result_df = extract_main_text(make_df(spark, SCHEMAS["pages"], rows))
    return dict(result_df.select("page_id", "text").collect())


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a <b>b</b>c<br>d<p> e&amp;f &#233;\n g</p>h", ["a bc d", "e&f é g", "h"]),
        ('<script>"<p>x</p>"</SCRIPT><!-- <p>y --><P title="a>b">z', ["z"]),
        (
            "1 < 2 &lt;p&gt; <div>x</span></div></div>y<!-- open",
            ["1 < 2 <p>", "x", "y"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>&nbsp;</table>c<hr>d<style>e",
            ["a", "b", "c", "d"],
        ),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_parse_outline_extracts_text_blocks(markup, blocks):
    assert [text for _, text in parse_outline(markup, "host").blocks] == blocks


def test_entropy_alone_detects_boilerplate_per_host(spark):
    hosts = ["news.test", "News.test:80"] * 6
    rows = [
        (n, f"https://{host}/{n}", make_unlabelled_page(n))
        for n, host in enumerate(hosts)
    ]
    page_texts = extract_page_texts(
        spark, [*rows, (12, "https://other.test/", make_unlabelled_page(12))]
    )
    assert "Home" in page_texts.pop(12)
    assert page_texts == {n: "\n\n".join(make_article_paragraphs(n)) for n in range(12)}


def test_rotating_ads_are_removed_as_boilerplate(spark):
    render_page = "<div>{}</div><div><p>{}</div>".format
    rows = [
        (n, "//a.test", render_page(random_text(n % 40, 5), random_text(n + 50, 30)))
        for n in range(400)
    ]
    assert extract_page_texts(spark, rows) == {
        n: random_text(n + 50, 30) for n in range(400)
    }


def test_boilerplate_identified_by_markup_is_removed_even_if_it_varies(spark):
    article_page = """<header><h1>Site</h1></header><form><div class="has-sidebar"><article>
        <header><h1>Title</h1></header><p>Body</p><div class="ad-slot">Buy</div><p hidden>No</p>
        <p>End</p><footer>Tags</footer></article><div>Teaser</div>
        <section id="comments"><article><p>First!</p></article></section></div></form>"""
    plain_page = """<nav>Menu</nav><h2><a href="/1">Title</a></h2><p>Text with <a href="/2">link</a></p>
        <aside>More</aside><div role='navigation'>Up</div>
        <ul><li><a href="/3">Next story</a></ul>"""
    rows = [
        (1, "http://a.test", article_page),
        (2, "http://b.test", plain_page),
        (3, None, "<nav>Menu</nav>"),
    ]
    assert extract_page_texts(spark, rows) == {
        1: "Title\n\nBody\n\nEnd",
        2: "Title\n\nText with link",
        3: "",
    }


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    page = "<h2>Title</h2><p>The story itself</p>"
    rows = [
        (n, "http://a.test", f"{page}<script>track({n})</script>") for n in range(30)
    ]
    assert set(extract_page_texts(spark, rows).values()) == {
        "Title\n\nThe story itself"
    }


def test_query_extracts_every_article(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        paragraphs = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, paragraphs))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(queries.page_main_text(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_case_rows(spark):
    long_text = random_text(0, 200_000)
    rows = [
        (1, None, None),
        (None, "no url", "😀"),
        (2, "//a.test", ""),
        *[(3, "//a.test", long_text)] * 2,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, SCHEMAS["pages"], rows))
    )
    assert to_multiset(result_df) == to_multiset(
        (i, url, text or "", len(text or "")) for i, url, text in rows
    )


def test_empty_table(spark):
    assert extract_page_texts(spark, []) == {}
