"""Main text of pages: generated pages with known articles, odd markup, and the order of pages."""

from __future__ import annotations

import html
import itertools
import json
import random

import pytest

from ludex.llm import wrappers
from ludex.llm.wrappers import Part, align, from_page, main_slots, main_text, parse_page


def made_up_site(seed, n, frame):
    """Made-up pages of one host, and the article text of each."""
    r = random.Random(seed)
    words = lambda n: " ".join(r.choice(["fish", "a & b", "Öl", "x < y", "tea", "“so”"]) for _ in range(n))
    for k in range(n):
        blocks = [("h1", words(3))] + [(r.choice(["p", "p", "h2", "li", "blockquote"]), words(r.randrange(2, 30))) for _ in range(r.randrange(1, 9))]
        body = "".join({"li": "<ul><li>{}</li></ul>"}.get(t, f"<{t}>{{}}</{t}>").format(html.escape(x).replace(" ", r.choice([" ", "\n ", "&#32;"]), 1)) for t, x in blocks)
        yield frame.format(body=body, menu="".join(f"<li><a href='/{i}'>{words(1)}</a>" for i in range(r.randrange(1, 6))), other=html.escape(words(4))), "\n".join(x for _, x in blocks)


FRAMES = {
    "article": "<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body class='has-sidebar'><nav><ul>{menu}</ul></nav><div class='ad'>{other}</div>"
               "<article>{body}<div class='share'>{other}</div></article><section id='comments'><article class='comment'><p>{other}</p></article></section><footer>{other}</footer>",
    "form": "<body><form id='page'><header><h1>{other}</h1></header><main>{body}<aside>{other}</aside></main><form class='newsletter'>{other}<button>Go</button></form></form>",
    "plain": "<body><div><ul>{menu}</ul></div><div id=text>{body}</div><p>All rights kept by us</p><div class=cookie-notice>{other}</div></body></html>",
}


@pytest.mark.parametrize("frame", FRAMES)
def test_articles_of_generated_sites(spark, frame):
    made = list(made_up_site(4, 40, FRAMES[frame]))
    rows = [(k, f"http://{frame}.example/{k}", page) for k, (page, _) in enumerate(made)]
    got = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {k: text for k, (_, text) in enumerate(made)}


def test_mismatches_become_optional_parts_groups_and_slots():
    pages = ["<div><h1>News</h1><p>one</p></div>", "<div><h1>News</h1><p>two<p>three</div>", "<div><h1>News</h1><h2>x</h2><p>four</p></div>"]
    wrapper = from_page(parse_page(pages[0]))
    for page in pages[1:]:
        align(wrapper, from_page(parse_page(page)))
    assert wrapper.pattern() == "<page><div><h1>News</h1>(<h2>x</h2>)?(<p>#</p>)+</div></page>"


def test_the_order_of_pages_changes_no_text():
    pages = [page for page, _ in made_up_site(9, 5, FRAMES["article"])]
    found = set()
    for order in itertools.permutations(pages):
        wrapper = from_page(parse_page(order[0]))
        for page in order[1:]:
            align(wrapper, from_page(parse_page(page)))
        slots = main_slots(Part(*json.loads(json.dumps(wrapper.state()))))
        found.add(tuple(main_text(parse_page(page), slots) for page in pages))
    assert len(found) == 1


@pytest.mark.parametrize("page, text", [
    ("<article><p><b>One.<br><p>Two <i>t</i>hree</article>", "One.\nTwo three"),
    ("<article>a &lt;b&gt; &amp;amp; &am</article>", "a <b> &amp; &am"),
    ("<article><!-- no --><p>yes<!-- open <p>no", "yes"),
    ("<article>5 < 6 <p title='a>b'>x</p></div></article>", "5 < 6\nx"),
    ("just text", "just text"),
    ("<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
    ("<script>never closed <p>x", ""), ("<p <p <p", ""), ("", ""), (None, ""), (" \n", ""),
])
def test_odd_markup(spark, page, text):
    got = wrappers.extract_main_text(spark.createDataFrame([(1, None, page), (1, None, page)], "page_id long, url string, html string"))
    assert [tuple(r) for r in got.collect()] == [(1, None, text, len(text))] * 2


def test_join_instead_of_broadcast(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "BROADCAST_CHARS", -1)
    pages = spark.createDataFrame([(1, "http://a.b/c", "<p>x", "t", 2)], "page_id long, url string, html string, text string, host int")
    assert [r["text"] for r in wrappers.extract_main_text(pages).collect()] == ["x"]
    assert wrappers.extract_main_text(pages.limit(0)).count() == 0
