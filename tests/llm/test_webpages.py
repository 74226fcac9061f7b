"""Main texts of made-up pages with several layouts, and of odd pages."""

import random

import pytest

from eventide.llm import webpages


def words(rng, n):
    return " ".join(rng.choices([f"word{i}" for i in range(500)], k=n)) + "."


def plain_layout(rng, n):
    """Only names without meaning; every page has the same hints, and unclosed elements."""
    paragraphs = [words(rng, rng.randrange(20, 60)) for _ in range(rng.randrange(1, 6))]
    title = words(rng, 4)
    html = (f'<HTML><body class="x"><div id="k1"><div class="q">{words(rng, 3)}</div><div class="q">Accept all of this</div></div>'
            f'<div id=k2><div class="z1"><h1>{title}</h1><div class="z2"><p>' + "<p>".join(paragraphs)
            + "<p>Read more every day with us</div></div></div>"
            f'<div id="k3"><ul><li>{words(rng, 2)}<li>{words(rng, 2)}</ul></div></body></html>')
    return html, " ".join([title, *paragraphs])


def marked_layout(rng, n):
    """Menus, notices, forms and comments inside and around the article."""
    a, b = words(rng, 30), words(rng, 40)
    html = (f"<!doctype html><html><head><title>T</title><style>p > a {{}}</style></head><body><header>Site</header><nav>Menu {n}</nav>"
            f'<div class="cookie-notice">We use cookies {n}</div><main><article><h1>Head {n}</h1><!-- <p>no</p> --><p>A&amp;B &lt;x&gt; &nbsp; {a}</p>'
            f'<aside>Aside {n}</aside><form>Name <input value="a>b"></form><p>one<b>two</b><br>\n three {b}</p>'
            f'<section class="comments"><article>{words(rng, 90)}</article></section></article></main>'
            f'<div class="sidebar">{words(rng, 20)}</div><footer>&copy; {n}</footer><script>var t = "</p>";</script></body></html>')
    return html, f"Head {n} A&B <x> {a} onetwo three {b}"


def test_layouts(spark):
    rng = random.Random(1)
    rows, wanted = [], {}
    for host, layout, count in (("a.example", plain_layout, 60), ("b.example", marked_layout, 20), ("c.example", marked_layout, 1)):
        for n in range(count):
            html, text = layout(rng, n)
            rows.append((len(rows), f"https://{host}/{n}?x=1#top", html, "host", 1))
            wanted[len(rows) - 1] = text
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, host string, salt int")
    found = webpages.extract_main_text(pages).collect()
    assert {r.page_id: r.text for r in found} == wanted and all(r.n_chars == len(r.text) for r in found)


def test_copies_keep_their_text(spark):
    """Pages that are all alike are no template without content."""
    html, text = marked_layout(random.Random(2), 0)
    pages = spark.createDataFrame([(i, "http://d.example/", html) for i in range(30)], "page_id long, url string, html string")
    assert {r.text for r in webpages.extract_main_text(pages).collect()} == {text}


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<", "<"), ("a < b", "a < b"), ("<!-- never closed <p>x</p>", ""),
    ("<script>x", ""), ("</div></p>x</b>", "x"), ("<p>a<p>b<li>c", "a b c"), ('<p title="1 > 0">x</p>', "x"),
    ("<p>" * 3000 + "deep", "deep"), ("<div>" * 3000 + "deep", "deep"), ("<a " * 100_000, "<a " * 99_999 + "<a"),
    ("<p>" + "long text " * 100_000, ("long text " * 100_000).strip()), ("&#0;&#x110000;&bogus;", "��&bogus;")])
def test_odd_pages(html, text):
    assert webpages.main_text(html, None, None) == text


def test_odd_rows(spark):
    rows = [(1, None, "<p>a</p>"), (1, None, "<p>a</p>"), (None, "not a url", "<p>b</p>"), (2, "http://[", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted(map(tuple, webpages.extract_main_text(pages).collect()), key=str)
    assert found == [(1, None, "a", 1), (1, None, "a", 1), (2, "http://[", "", 0), (None, "not a url", "b", 1)]
    assert webpages.extract_main_text(pages.limit(0)).count() == 0
