"""Main text of pages of several makes; all pages are made up for the tests."""

import pytest

from homesignal.llm.main_text import main_text, main_texts

STORY = [
    "The river rose again last night, and the lower town is under water.",
    "Volunteers, firefighters and neighbours carried sandbags until dawn; nobody was hurt.",
    "Short.",
    "Rain & wind will ease by Friday, the weather service says: the worst is over.",
]
PARAGRAPHS = "".join(f"<p>{p.replace('&', '&amp;')}</p>" for p in STORY)
WANTED = "\n".join(["High water", *STORY])
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8)) + "</ul>"

PAGES = {
    "article": f"<nav>{MENU}</nav><article><h1>High water</h1>{PARAGRAPHS}</article><footer>&copy; The Paper, all rights reserved.</footer>",
    "plain tags": f"""<div id="top-menu">{MENU}</div><div class="cookie-notice">We use cookies, as everybody does. Please agree, or leave.</div>
        <div class="col"><h1>High water</h1><div class="text">{PARAGRAPHS}</div></div>
        <div class="side bar">{MENU}</div><div class="comments"><p>First! I said so, didn't I? The town never listens.</p></div>""",
    "unmarked links": f'<div class="x1">{MENU}</div><div class="x2"><h2>High water</h2>{PARAGRAPHS}</div><div class="x3">{MENU}</div>',
    "wrapped in a form": f"<form><input><div>{MENU}</div><div><h1>High water</h1>{PARAGRAPHS}</div></form>",
    "parts": f"""<main><header><h1>High&nbsp;water</h1></header>{PARAGRAPHS}<form><p>Get our letter, every week.</p></form>
        <aside><p>Advice: how to dry a cellar, step by step.</p></aside></main><footer><p>Imprint, terms.</p></footer>""",
    "unclosed": "<article><h1>High water" + "".join(f"<p>{p}" for p in STORY),
    "inline tags": "<ARTICLE><H1>High<br/>water</H1>" + PARAGRAPHS.replace("river", "<a href='r>s'>ri<b>ver</b></a>\n ") + "</ARTICLE>",
    "scripts": f"<head><title>T</title><style>p {{}}</style></head><script>'<p>no, no, no.</p>'</script><!-- <p>no.</p> --><article><h1>High water</h1>{PARAGRAPHS}",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_returned_whole_and_alone(name):
    assert main_text(f"<!DOCTYPE html><html><body>{PAGES[name]}") == WANTED


@pytest.mark.parametrize("html", [None, "", "<p cla", "<html><body></body></html>", "<nav>Only a menu.</nav>", "</p></div>", "<!-- open", "<script>open"])
def test_pages_without_text(html):
    assert main_text(html) == ""


def test_one_word_beside_a_longer_notice():
    assert main_text('<div class="ad">Buy now, pay later, regret never.</div><article><h1>Gone</h1><p>Gone.</p></article><footer>A, b, c.') == "Gone\nGone."


def test_lists_and_tables_stay():
    page = f"<article>{PARAGRAPHS}<ul><li>boots<li>pumps <ul><li>hoses</ul></ul><table><tr><td>Mon<td>3 m</table></article>"
    assert main_text(page) == "\n".join([*STORY, "boots", "pumps", "hoses", "Mon", "3 m"])


def test_deep_nesting_takes_linear_time():
    assert main_text("<div>" * 50_000 + "deep" + "</i></span>" * 50_000) == "deep"


def test_table_with_odd_rows(spark):
    rows = [(1, "u", PAGES["article"], "x"), (1, "u", PAGES["article"], "x"), (2, None, None, "x"), (None, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [tuple(r) for r in main_texts(pages).collect()]
    assert got == [(1, "u", WANTED, len(WANTED))] * 2 + [(2, None, "", 0), (None, "v", "", 0)]
    assert main_texts(pages.limit(0)).collect() == []
