"""Main text of pages made up for these tests."""

import html
import re

from conftest import data_dir

from lapse.llm import page_text
from lapse.session import read_table

PROSE = "The river rose in the night, and by morning the lower road was gone. Nobody had seen it so high before."


def test_parts_that_name_themselves_are_left_out():
    page = f"""<!doctype html><html class=has-sidebar><head><title>T</title><style>p {{}}</style></head><body class="with-comments">
      <header><h1>The Daily</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul></nav>
      <div class="cookie-banner"><p>{PROSE} We use cookies, please agree.</p></div>
      <div id=content><h1>High water</h1><p>{PROSE}<p>Short.<ul><li>One, two.<li>Three.</ul>
      <div class="adSlot">Buy now, pay later!</div><blockquote>{PROSE}</blockquote><script>if (a<b) document.write("<p>no</p>")</script>
      <section id="comments"><p>{PROSE} says a reader.</p></section></div>
      <aside><p>{PROSE}</p></aside><form><p>{PROSE}</p><textarea><p>no</textarea></form><footer>&copy; All rights.</footer>"""
    assert page_text.main_text(page) == f"High water {PROSE} Short. One, two. Three. {PROSE}"


def test_unmarked_menus_and_credits_score_too_little():
    menu = "".join(f"<div><a href=/{k}>Section {k}</a></div>" for k in range(8))
    page = f"<body><table><tr><td>{menu}<td><p>{PROSE}</p><p>{PROSE}</p></table><div><div><b>Top</b></div></div></body>"
    assert page_text.main_text(page) == f"{PROSE} {PROSE}"


def test_markup_that_is_broken_or_odd():
    cases = {
        None: "", "": "", " \n": "", "<": "<", "a < b": "a < b", "plain &amp; simple": "plain & simple", "<p>cut off &amp": "cut off &",
        "<p>one<p>two</b></i>": "one two", "<p>a<b>b</b>c<br>d</p>": "abc d", "<p>x<!-- <p>no -->y<!-->z": "xyz",
        "<p title='a>b'>c</p>": "c", '<p title="never closed>c</p>': "", "<!-- never closed <p>a": "", "<script>never closed <p>a": "",
        "<nav>only a menu</nav>": "", "<p>&#233;&eacute;&#xD800;&nope;": "éé�&nope;", "</p></div>text": "text",
        "<ARTICLE><P>Big</ARTICLE>": "Big", "<p><a href=/>a link</a></p>": "",
    }
    assert {page: page_text.main_text(page) for page in cases} == cases


def test_long_broken_pages_take_time_in_proportion():
    for part in ['<a title="', "<!--", "<p", "<", "<script>", "</", "<b>", "&", "<div class='"]:
        page_text.main_text(part * 20_000)


def test_pages_give_their_whole_article(spark):
    def article(page):
        inside = re.search(r"<article>(.*?)</article>", page or "", re.S)
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", re.sub("</?b>", "", inside[1]))).split()) if inside else ""

    for root in (data_dir("sf0.01"), data_dir("odd")):
        pages = {(r["page_id"], r["url"], r["html"]) for r in read_table(spark, root, "pages").collect()}
        got = page_text.page_texts(spark, root).collect()
        assert {(r["page_id"], r["url"], r["text"]) for r in got} == {(p, u, article(h)) for p, u, h in pages}
        assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_columns_that_clash_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, None, "<p>a", "x", 5), (1, None, "<p>a", "x", 5)],
                                  "page_id bigint, url string, html string, text string, n_chars int")
    assert [tuple(r) for r in page_text.extract_page_text(pages).collect()] == [(1, None, "a", 1)] * 2
    assert page_text.extract_page_text(pages.limit(0)).count() == 0
