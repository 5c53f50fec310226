"""Page texts, from single made-up pages and from sites."""

from __future__ import annotations

import time

from orderlake.llm.extraction import extract_text, main_text


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header><a href="/">Site</a></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">Accept?</div>
    <article><header><h1>A &amp; B</h1></header><p><b>First&nbsp;
    line.<br>More<p>Second <i>one</i>.</p><form>Search</form><aside>See also</aside></article>
    <section id="comments"><article>I disagree</article></section><div class="ad">Buy</div><footer>&copy; Site"""
    assert main_text(page) == "A & B\nFirst line. More\nSecond one."


def test_pages_without_article_or_markup():
    assert main_text("<div>One</div><div class=sidebar>No</div><p>Two") == "One\nTwo"
    assert main_text("just text") == "just text"
    assert main_text("") == main_text("<html><body></body></html>") == ""


def test_wrappers_named_after_their_parts():
    # Made-up pages inside wrappers whose class names mention a sidebar, a banner or a widget.
    article = "<article><p>The story.</p><div class=share>Share!</div></article>"
    for name in ("layout has-sidebar", "no-sidebar", "sidebar-right", "page widget", "banner_top"):
        assert main_text(f"<div class='{name}'>{article}<div class=sidebar>More</div></div><p>End") == "The story."
    assert main_text("<div class='layout has-sidebar'><p>The story.</p><div class=sidebar>More</div></div>") == "The story."
    assert main_text(f"{article}<div class=sidebar><article>Teaser</article></div>") == "The story."
    assert main_text("<p>The story.</p><div class='related widget'><article>A teaser of another story.</article></div>") == "The story."


def test_parts_within_a_line_go():
    # Made-up parts of a paragraph that are no text of it.
    for part in ("<script>var x=1;</script>", "<style>p{}</style>", "<svg><text>x</text></svg>", "<noscript>On!</noscript>", "<button>Buy</button>", "<span class='advert'>Buy</span>"):
        assert main_text(f"<p>Hello {part}world</p>") == "Hello world"
        assert main_text(f"<article><p>Hello {part}</article>") == "Hello"


def test_all_articles_stay_in_page_order():
    long = "A long story. " * 20
    wrapped = f"<div class='sidebar-left'><article><p>{long}</article></div>"
    assert main_text(f"<article><p>First.</article>{wrapped}<article>Last.</article>") == f"First.\n{long.strip()}\nLast."
    assert main_text(f"<article>A teaser.</article><div><p>{long}<p>Its end.</div>") == f"A teaser.\n{long.strip()}\nIts end."


def test_deeply_nested_pages_take_linear_time():
    start = time.perf_counter()
    assert main_text("<div>" * 100_000 + "Deep") == "Deep"
    assert main_text("<p><b>x" * 50_000).count("x") == 50_000
    assert time.perf_counter() - start < 20


def test_site_wide_text_is_cut(spark):
    # Made-up pages whose unnamed box says the same everywhere.
    rows = [(k, f"http://a.net/{k}", f"<div><p>Page {k} tells story {k * k}.</div><div class=q7><p>Join us today!</div>") for k in range(30)]
    rows += [(100, "http://b.net/", rows[0][2]), (101, None, None), (102, "http://a.net/e", "")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k] == f"Page {k} tells story {k * k}." for k in range(30))
    assert got[100] == "Page 0 tells story 0.\nJoin us today!"
    assert got[101] == got[102] == ""


def test_articles_fetched_many_times_stay(spark):
    # Made-up sites: three stories under ten addresses each, without and with an article element and a changing line.
    story = lambda k: f"<div class=s><p>Story {k} is about {k * k} ships.</div>"
    rows = [(k, f"http://a.net/{k}", story(k % 3)) for k in range(30)]
    rows += [(100 + k, f"http://b.net/{k}", f"<article>{story(k % 3)}<p>Fetched {k}</article>") for k in range(30)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k] == f"Story {k % 3} is about {(k % 3) ** 2} ships." for k in range(30))
    assert all(got[100 + k] == f"{got[k]}\nFetched {k}" for k in range(30))
