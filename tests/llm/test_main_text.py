"""Tests for article extraction on hand-written pages and the sample lake."""

import html
import re

import pytest

from filingferry.llm import queries
from filingferry.llm.main_text import extract_main_text
from tests.llm import corpus
from tests.support import to_multiset, create_df, read_lake_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town stood in water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers say that the old weir, built in 1902, held. They will inspect it again on Friday."
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9))

CASES = {
    "declared furniture": (
        f"""<html><head><title>Site</title><style>p {{}}</style></head><body class="sidebar">
        <header><h1>The Daily</h1></header><nav><ul>{MENU_HTML}</ul></nav>
        <div id="cookieNotice">{SECOND_PARAGRAPH} {SECOND_PARAGRAPH}</div>
        <main><article class="post tag-social"><header><h1><a href="/">Flood</a></h1>By me</header>
        <div class="text"><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy now, pay later.</div><p>{SECOND_PARAGRAPH}</div>
        <form><p>Subscribe!</p></form><article><p>First!</p></article></article>
        <section id="comments"><article><p>{FIRST_PARAGRAPH * 9}</p></article></section></main>
        <aside>{SECOND_PARAGRAPH}</aside><footer>{FIRST_PARAGRAPH}</footer>""",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "anonymous wrappers": (
        f"""<div class="a"><ul>{MENU_HTML}</ul></div><div class="b">We store some data.</div>
        <div class="c"><h1>Flood</h1><div class="d"><p>{FIRST_PARAGRAPH}</p><h2>Next</h2><p>{SECOND_PARAGRAPH}</p>
        <ul><li>Weir<li>Dam</ul><ul class="e">{MENU_HTML}</ul></div></div>
        <div class="f"><p>All rights reserved</p></div>""",
        ["Flood", FIRST_PARAGRAPH, "Next", SECOND_PARAGRAPH, "Weir", "Dam"],
    ),
    "a short text in a named wrapper": (
        f"""<div class="x">{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</div><h1>Flood</h1><div id="postBody"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <div class="y">{FIRST_PARAGRAPH}</div><div class="reader-comments"><p class="content">{FIRST_PARAGRAPH}</div>""",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "a form around everything": (
        f"<form><p>Log in<article><p>{FIRST_PARAGRAPH}</article></form>",
        [FIRST_PARAGRAPH],
    ),
    "references and white space": (
        "<p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600; &amp;amp; x<b>y</b><br>z 1 < 2&nbsp;3 </p>",
        ["a&b <p> é😀 &amp; xy z 1 < 2 3"],
    ),
    "unseen text": (
        """<p title="a>b">one<!-- <p>no --><SCRIPT>x = "</p>"</SCRIPT><span hidden>no</span>
        <svg><path/><text>no</text></svg>two<p style="display: none">no<p>three<a href="cut""",
        ["one two", "three"],
    ),
    "tables": (
        "<table><tr><td>a<td>b<tr><td><p>c<td>d</table></div>",
        ["a", "b", "c", "d"],
    ),
    "no markup": ("just  text", ["just text"]),
    "only furniture": (
        f"<nav>{FIRST_PARAGRAPH}</nav><ul>{MENU_HTML}</ul><footer>{SECOND_PARAGRAPH}</footer>",
        [],
    ),
    "null": (None, []),
    "empty": ("", []),
    "an overlong reference": ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    "very long": (f"<p><b>{FIRST_PARAGRAPH}" * 20_000, [FIRST_PARAGRAPH] * 20_000),
    "very deep": ("<div>" * 20_000 + FIRST_PARAGRAPH, [FIRST_PARAGRAPH]),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page, "old") for name, (page, _) in CASES.items()] + [
        (None, "twice", None)
    ] * 2
    pages = corpus.create_df_with_conflicting_columns(
        spark, "url string, html string, text string", rows
    )
    return corpus.check_passthrough_and_collect(extract_main_text(pages))


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text_from_hand_written_pages(extracted, name):
    assert [row.text for row in extracted if row.url == name] == [
        "\n\n".join(CASES[name][1])
    ]


def test_handles_duplicate_rows_and_empty_table(spark, extracted):
    assert [row.text for row in extracted if row.url is None] == ["twice"] * 2
    assert extract_main_text(create_df(spark, "html string", [])).collect() == []


def extract_article_text(page):
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n\n".join(
        " ".join(html.unescape(block).split()) for block in blocks if block.strip()
    )


def test_query_extracts_all_articles_without_shuffle(spark, lake):
    result_df = queries.html_extraction(spark, lake)
    articles = [
        (p["page_id"], p["url"], extract_article_text(p["html"]))
        for p in read_lake_rows(lake, "pages")
    ]
    assert to_multiset(result_df) == to_multiset(
        (*row, len(row[2])) for row in articles
    )
    assert "Exchange" not in corpus.get_physical_plan(result_df)


def test_ratio_heuristics_extract_most_articles_without_semantic_markup(spark, lake):
    def strip_semantic_markup(page):
        for tag, class_name in (("nav", "x"), ("article", "y"), ("footer", "z")):
            page = page.replace(f"<{tag}>", f'<div class="{class_name}">').replace(
                f"</{tag}>", "</div>"
            )
        return page.replace('class="ad"', 'class="w"')

    rows = [
        (strip_semantic_markup(p["html"]), extract_article_text(p["html"]))
        for p in read_lake_rows(lake, "pages")
    ]
    result_df = extract_main_text(create_df(spark, "html string, article string", rows))
    assert result_df.filter("text = article").count() >= 0.85 * len(rows)
