import html
import itertools
import re

import numpy as np
import pytest

from hydrolake.llm.html_tree import PageTree
from hydrolake.llm.labelled_pages import labelled_pages
from hydrolake.llm.main_text import Forest, extract_main_text, learn, main_blocks, messages
from hydrolake.sources.tables import table

# The pages below are made up for the tests.
SHOP = """<!doctype html><html><head><title>Shop</title><style>p { color: red }</style></head><body>
<header><div class="logo"><a href="/">River shop</a></div><p>All you need on the water</p></header>
<div id="cookie-banner"><p>We use cookies to improve your visit. By going on you agree to this.</p><button>Fine</button></div>
<div class="wrapper"><nav class="breadcrumb"><a href="/">Home</a> <a href="/b">Boats</a></nav>
<main><h1>How to mend a&nbsp;paddle &amp; keep it</h1><p>First dry the wood,<br>then sand   it.
Work <b>along</b> the grain, not across it.</p><script>track("<p>no</p>")</script>
<div class="newsletter-signup"><form><label>Your address</label><input><p>Join our letter now.</p></form></div>
<ul><li>Glue<li>A clamp</ul><p>Wait a day &lt;or two&gt;.</main>
<aside class="sidebar"><h3>More</h3><p>Ten rivers that you should see before the summer ends, chosen by our crew.</p></aside></div>
<section id="comments"><h2>2 comments</h2><div class="comment"><p>Thank you, this helped me a lot with the old paddle of my
grandfather, which had lain in the shed for thirty years.</p></div><div class="comment"><p>Glue did not hold.</p></div></section>
<footer><p>&copy; River shop</p></footer></body></html>"""
FORUM = """<body><ul class=menu><li><a href=/>Start</a></li><li><a href=/new>New</a></li></ul><div class="advert">Buy now, pay later!</div>
<div class="post-content"><h2>Low water</h2>The gauge has stood still since Monday, and nobody at the weir knows why it does.
<blockquote>It may be stuck.</blockquote></div><div class="footer">Imprint and privacy"""


@pytest.fixture(scope="module")
def model():
    return learn(labelled_pages())


def test_handwritten_pages(model):
    shop, forum, bare = main_blocks([PageTree(p) for p in (SHOP, FORUM, "<p>Only one line of text, and no more than that.")], model)
    assert shop == ["How to mend a paddle & keep it", "First dry the wood, then sand it. Work along the grain, not across it.",
                    "Glue", "A clamp", "Wait a day <or two>."]
    assert forum == ["Low water", "The gauge has stood still since Monday, and nobody at the weir knows why it does.", "It may be stuck."]
    assert bare == ["Only one line of text, and no more than that."]


def test_pages_that_were_not_learned_from(model):
    trees = [PageTree(p) for p in labelled_pages(300, seed=99)]
    right = 0
    for tree, found in zip(trees, main_blocks(trees, model)):
        main = []
        for parent, mark in zip(tree.parents, tree.marks):
            main.append(mark == "1" if mark is not None else parent >= 0 and main[parent])
        right += found == [text for element, text in tree.texts if main[element]]
    assert right >= 0.95 * len(trees)


def test_messages_equal_a_sum_over_all_states():
    draw = np.random.default_rng(3)
    parents, scores, links = np.array([-1, 0, 0, 1, 1, 3]), draw.normal(size=(6, 2)), draw.normal(size=(2, 2))
    levels = [np.array(own) for own in ([0], [1, 2], [3, 4], [5])]
    wanted, pairs, total = np.zeros((6, 2)), np.zeros((6, 2, 2)), 0.0
    for states in itertools.product((0, 1), repeat=6):
        weight = np.exp(sum(scores[i, s] for i, s in enumerate(states)) + sum(links[states[parents[i]], states[i]] for i in range(1, 6)))
        total += weight
        for i, state in enumerate(states):
            wanted[i, state] += weight
            if i:
                pairs[i, states[parents[i]], state] += weight
    found = messages(Forest(parents, levels, np.zeros(0), []), scores, links)
    assert np.allclose(found[0], wanted / total) and np.allclose(found[1][1:], pairs[1:] / total)


def test_pages_of_all_kinds(spark):
    rows = [(1, None, "old"), (2, "", "old"), (3, "<p>" * 3000 + "deep" + "<div>" * 3000, "old"), (3, FORUM, None), (None, SHOP, "old"),
            (5, "<script>never closed", "old"), (6, "plain words, no marks at all & none to come", "old"), (7, "<p>" + "long " * 100_000, "old")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert len(found) == len(rows) and found[0].asDict() == {"page_id": 1, "text": ""} and found[1].text == found[5].text == ""
    assert found[3].text.startswith("Low water\nThe gauge") and len(found[7].text) == 499_999
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_pages_give_the_paragraphs_of_their_article(spark, data_dir, folder):
    pages = table(spark, f"{data_dir}/{folder}", "pages")
    source = {(r.page_id, r.html) for r in pages.collect()}
    wanted = set()
    for page_id, page in source:
        article = re.search("<article>(.*?)</article>", page or "", re.DOTALL)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split()) for block in blocks]
        wanted.add((page_id, "\n".join(line for line in lines if line)))
    assert {(r.page_id, r.text) for r in extract_main_text(pages).collect()} == wanted
