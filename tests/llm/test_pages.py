"""The main text of small made-up pages."""

import pytest

from tasador.llm.pages import extract_articles, main_text

LONG = "This sentence is made up, as are all others here, and long enough to count as text."


@pytest.mark.parametrize("outer", ["article", "div"])
def test_all_sections_of_an_article_stay(outer):
    parts = [f"{n} {LONG}" for n in ("First", "Second", "Third")]
    sections = "".join(f"<section><div><div><p>{part}</p><p>{part}</p></div></div></section>" for part in parts)
    page = f"<body><nav><a href=/>Home</a></nav><{outer}><h1>Title</h1>{sections}</{outer}><footer>Imprint</footer></body>"
    assert main_text(page).split("\n") == ["Title", *(part for part in parts for _ in range(2))]


def test_short_sections_of_an_article_stay():
    page = f"<article><section><div>{f'<p>{LONG}</p>' * 20}</div></section><section><div><p>The end.</p></div></section></article>"
    assert main_text(page).split("\n") == [LONG] * 20 + ["The end."]


@pytest.mark.parametrize("outer", ["article", "div"])
def test_a_paragraph_that_is_mostly_a_link_stays(outer):
    page = f"<{outer}><p>{LONG}</p><p>See <a href=/x>the full report of the year</a>.</p><p>{LONG}</p></{outer}>"
    assert main_text(page).split("\n") == [LONG, "See the full report of the year.", LONG]


def test_menus_outside_the_article_go():
    menu = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul>"
    assert main_text(f"<body>{menu}<p>{LONG}</p><p>{LONG}</p></body>").split("\n") == [LONG] * 2
    assert main_text(f"<body>{menu}<div><p>{LONG}</p><p>{LONG}</p></div></body>").split("\n") == [LONG] * 2
    assert main_text(f"<body>{menu}</body>") == main_text("") == ""


@pytest.mark.parametrize("start, end", [
    ('<div class="content has-sidebar">', "</div>"), ('<div class="post related-none">', "</div>"), ("<form><div>", "</div></form>"),
])
def test_an_article_in_a_marked_container_stays(start, end):
    other = '<div class="comments"><p>Nice one, thanks.</p></div><div><p>Imprint and more, all of it made up.</p></div>'
    assert main_text(f"<body>{start}<p>{LONG}</p><p>{LONG}</p><p>{LONG}</p>{end}{other}</body>").split("\n")[:3] == [LONG] * 3


def test_long_comments_go():
    comments = f'<section class="comments">{f"<p>{LONG}</p>" * 9}</section>'
    assert main_text(f"<body><div><p>{LONG}</p></div>{comments}</body>") == LONG


def test_marks_inside_a_sentence_do_not_count():
    assert main_text(f'<article><p>Use <em class="search">this</em> word. {LONG}</p></article>') == f"Use this word. {LONG}"


def test_a_notice_goes_as_a_whole():
    page = f'<article><p>{LONG}</p><span class="notice">n <span>a</span> more</span><p>{LONG}</p></article>'
    assert main_text(page).split("\n") == [LONG] * 2


def test_pages_of_a_table(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "x"), (1, "u", f"<p>{LONG}</p>", "x"), (2, None, None, None), (3, "v", " ", ""), (4, "w", "&lt;b&gt; " * 3, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((r["page_id"], r["url"] or "", r["text"], r["n_chars"]) for r in extract_articles(pages).collect())
    assert found == [(1, "u", LONG, len(LONG))] * 2 + [(2, "", "", 0), (3, "v", "", 0), (4, "w", "<b> <b> <b>", 11)]
    assert extract_articles(pages.limit(0)).collect() == []
