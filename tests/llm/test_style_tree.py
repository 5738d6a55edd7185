"""Tests for HTML parsing and main text extraction. All pages defined here are synthetic."""

import html
import re

import pytest

from spendcells.llm.dom import Role, parse_page
from spendcells.llm.queries import page_texts
from spendcells.llm.style_tree import PruningConfig, extract_main_text
from tests.helpers import rows
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    generate_text,
    table,
    with_conflicting_columns,
)


def create_pages_df(spark, pages):
    return table(
        spark,
        "page_id long, url string, html string",
        [(n, *page) for n, page in enumerate(pages)],
    )


def extract_texts(spark, pages, config=PruningConfig()) -> list[str]:
    return [
        text
        for _, text in rows(
            extract_main_text(create_pages_df(spark, pages), config), "page_id", "text"
        )
    ]


def generate_paragraphs(page_number: int) -> list[str]:
    return [generate_text(10 * page_number + i, 25) for i in range(2 + page_number % 3)]


def make_unmarked_page(page_number: int, paragraphs: list[str]) -> str:
    """Build a page without semantic markup, so boilerplate is only detectable by repetition across pages."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="a"><div>{generate_text(-1, 12)}</div><div>Visitor <b>{page_number}</b> of this very fine site</div></div>'
        f'<div class="b" id="post-{page_number}"><div class="c">{body}</div><div class="d">{generate_text(-2, 300)}</div></div>'
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;amp; b&#233;&nbsp;\n c</p>", ["a &amp; bé c"]),
        ("<p><b>a<br>b<p>c<i>d</i></b></p>e", ["a b", "cd", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c --><p>a',
            ["a"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", ["a", "b", "c", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        (
            '</div></p>a<div hidden>b</div><span style="display: none">c</span><![odd[ d ]]>1 < 2',
            ["a", "1 < 2"],
        ),
    ],
)
def test_parses_text_blocks_leniently(markup, blocks):
    assert [text for _, text in parse_page(markup, "site").blocks] == blocks


def test_full_page_wrapper_is_not_boilerplate_regardless_of_name():
    page = parse_page(
        '<form><div class="has-sidebar"><h1>A long title</h1><div id="sideBar sidebar">x',
        "site",
    )
    assert [element.role for element in page.elements] == [Role.UNMARKED] * 3 + [
        Role.FURNITURE
    ]


def test_entropy_alone_prunes_template_only_within_same_site(spark):
    site_pages = [
        (f"https://Example.org:80/{n}", make_unmarked_page(n, generate_paragraphs(n)))
        for n in range(12)
    ]
    *site_texts, other_site_text = extract_texts(
        spark,
        [*site_pages, ("http://example.net", site_pages[0][1])],
        PruningConfig(trust_markup=False),
    )
    assert site_texts == ["\n\n".join(generate_paragraphs(n)) for n in range(12)]
    assert generate_text(-2, 300) in other_site_text


def test_keeps_duplicate_articles_and_repeated_paragraphs(spark):
    articles = [
        [*generate_paragraphs(n if n % 3 else 0), "Thanks for reading."]
        for n in range(12)
    ]
    pages = [
        (f"http://example.org/{n}", make_unmarked_page(n, paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    near_duplicates = [
        (
            "http://example.net/",
            f"<div>{n}</div><article><p>a</p><ul><li>b</ul></article>",
        )
        for n in range(2)
    ]
    assert extract_texts(spark, pages + near_duplicates)[:12] == [
        "\n\n".join(paragraphs) for paragraphs in articles
    ]
    assert extract_texts(spark, near_duplicates) == ["a\n\nb"] * 2


def test_keeps_subtree_with_repeated_text_when_markup_varies(spark):
    def make_page(page_number: int, vary_tags: bool) -> str:
        tags = [
            f"h{2 + (page_number >> bit & 1) * vary_tags + 2 * (bit % 2)}"
            for bit in range(4)
        ]
        facts_html = "".join(f"<{tag}>fact {i}</{tag}>" for i, tag in enumerate(tags))
        return f"<div>{generate_text(page_number, 50)}</div><div>{facts_html}</div>"

    pages = [
        (f"http://{vary_tags}.example/", make_page(n, vary_tags))
        for vary_tags in (True, False)
        for n in range(16)
    ]
    assert ["fact" in text for text in extract_texts(spark, pages)] == [True] * 16 + [
        False
    ] * 16


def test_markup_hints_remove_non_repeating_boilerplate(spark):
    page = f"""<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">Accept?</div>
        <main><article><header><h1>Title</h1></header><p>Body <a href="x">text</a> here.<div class="ad">Buy</div>
        <ul><li>Point</ul><div><a href="1">Other story</a></div><form><label>Mail</label> Sign up</form></article>
        <section id="comments"><article>{generate_text(1, 200)}</article></section></main>
        <div>Unmarked column</div><aside>More</aside><footer>Legal</footer>"""
    assert extract_texts(spark, [("http://example.org/", page)]) == [
        "Title\n\nBody text here.\n\nPoint"
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, medium_data):
    expected = []
    for page in (
        spark.read.parquet(f"{medium_data}/pages.parquet").orderBy("page_id").collect()
    ):
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert rows(page_texts(spark, medium_data)) == expected


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_text(1, 100_000)
    cases = [
        (None, None, ""),
        ("http://example.org/", "", ""),
        ("http://example.org/", "<nav>Menu</nav><article></article>", ""),
        (None, "bare", "bare"),
        ("not a url", "<p>one", "one"),
        ("not a url", "<p>one", "one"),
        ("http://deep.example/", "<div>" * 3_000 + "deep", "deep"),
        ("http://long.example/", f"<p>{long_text}", long_text),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, [case[:2] for case in cases]))
    )
    assert result_df.columns == ["page_id", "url", *CONFLICTING_COLUMNS, "text"]
    assert rows(result_df, "page_id", "text") == [
        (page_id, case[2]) for page_id, case in enumerate(cases)
    ]
    assert extract_texts(spark, []) == []
