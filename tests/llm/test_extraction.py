"""Articles inside everyday page layouts, made up for the tests."""

import time

import pytest

from segmentary.llm import extraction

PROSE = "The river rose by two metres, and the bridge, which had stood for a century, was closed to all traffic."
ARTICLE = f"<h1>Flood</h1><p>{PROSE}</p><p>{PROSE}</p>"
TEXT = f"Flood\n{PROSE}\n{PROSE}"
MENU = "<nav><a href='/'>Home</a></nav><div class='sidebar'><p><a href='/x'>Other news of the day</a></p></div>"


@pytest.mark.parametrize("opening, closing", [
    ('<div class="content-sidebar-wrap">', "</div>"), ('<div class="has-sidebar">', "</div>"), ('<div class="elementor-widget-container">', "</div>"),
    ('<div class="site nav-open">', "</div>"), ('<form action="/">', "</form>"), ('<div class="page comments-enabled"><section class="main">', "</section></div>")])
def test_wrappers_never_take_the_article_with_them(opening, closing):
    comments = "<div id='comments'>" + f"<article class='comment'><p>{PROSE} I was there, and it was so.</p></article>" * 5 + "</div>"
    assert extraction.main_text(f"<body>{opening}{MENU}<article>{ARTICLE}</article>{comments}{closing}</body>") == TEXT
    assert extraction.main_text(f"<body>{opening}{MENU}<div>{ARTICLE}</div>{closing}</body>") == TEXT


def test_short_sections_of_an_article_stay():
    section = "<section id='social-policy'><h2>Policy</h2><p>It changed.</p></section>"
    links = "<section id='related-articles-block'><p><a href='/a'>Another flood</a></p></section><div class='share'>Share this</div>"
    assert extraction.main_text(f"<main>{ARTICLE}{section}{links}</main>") == f"{TEXT}\nPolicy\nIt changed."


@pytest.mark.parametrize("html, rows", [("<table>" + "<tr><td>cell, one" * 20_000, 20_000), ("<div>deep " * 20_000, 20_000), ("</td></p></b>" * 50_000 + "<p>a", 1)])
def test_long_and_deeply_nested_pages_take_linear_time(html, rows):
    start = time.perf_counter()
    text = extraction.main_text(html)
    assert time.perf_counter() - start < 2 and text.count("\n") >= rows // 2 - 1


def test_missing_and_repeated_pages(spark):
    rows = [(1, None, "t", "h"), (2, "", "t", "h"), (3, f"<article>{ARTICLE}</article>", "t", "h"), (3, f"<article>{ARTICLE}</article>", "t", "h"), (None, "<!-- -->", "t", "h")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, key string")
    got = sorted(((r.page_id, r.text) for r in extraction.extract_text(pages).collect()), key=str)
    assert got == sorted([(1, ""), (2, ""), (3, TEXT), (3, TEXT), (None, "")], key=str)
