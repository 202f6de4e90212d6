"""Main text of pages: whole articles of the given pages, held-out layouts, and markup that breaks rules."""

import os
import re
from html import unescape

import pytest

from aidmart.llm.labelled_pages import LABELLED_PAGES
from aidmart.llm.main_text import extract_text, labelled_blocks, text_blocks, train_blocks
from aidmart.llm.queries import page_texts
from aidmart.sources.tables import read_table

# Invented pages in layouts that the training pages do not have, labelled in the same way.
HELD_OUT = [
    "<header><nav><a>-2L</a> <a>-1L</a></nav></header><main role=main><article class='post has-comments'><h1>+9</h1><p>+3<p>+64 +2L<h3>+2</h3><ol><li>+14<li>+2</ol></article></main><footer>-3 -1L</footer>",
    "<div class=topbar><a>-1L</a></div><section><article><p>+18<p>+7<div id=ad-slot-3>-11</div><p>+22</article></section><div class='comments-area'><p>-80</div><footer><p>-6</footer>",
    "<div class='cookie banner'>-26</div><nav>-1L -1L -1L</nav><article><h2>+5</h2><p>+2</article><aside><h4>-2</h4><p>-33</aside>",
    "<div>-1L</div><div>-1L</div><h1>+7</h1><p>+55<p>+44<p>+49<div>-1L</div><div>-2L</div>",
]


def test_tree_on_held_out_layouts():
    tree = train_blocks()
    for pages, least in ((LABELLED_PAGES, 0.97), (HELD_OUT, 0.95)):
        features, labels = labelled_blocks(pages)
        assert (tree.predict(features) == labels).mean() >= least


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_articles_of_the_given_pages(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = []
    for r in read_table(spark, tables, "pages").collect():
        # These pages hold their main text in one article of headings and paragraphs.
        article = re.search("<article>(.*)</article>", r.html or "", re.S)
        blocks = [unescape(re.sub("<[^>]*>", "", b)).split() for b in re.split("</?(?:p|h1)>", article[1])] if article else []
        text = "\n".join(" ".join(b) for b in blocks if b)
        want.append((r.page_id, r.url, text, len(text)))
    got = map(tuple, page_texts(spark, tables).collect())
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_broken_and_odd_markup():
    def texts(html):
        return [b.text for b in text_blocks(html)]

    assert texts("a<b>b</b>c&nbsp;&amp;lt; <i> d</i><br>e") == ["abc &lt; d e"]
    assert texts("<p title='a>b' id=it's>one<!-- <p>no --><p>1 < 2 > 0<script>'</p>no'</script>!") == ["one", "1 < 2 > 0!"]
    assert texts("<p>x</div></nav><p>y<SCRIPT>never closed <p>no") == ["x", "y"]
    assert texts("<p>end<!-- open") == ["end"] and texts("<p>cut <a hre") == ["cut"] and texts("") == []
    assert texts('<p class="open>one</p><p>two</p>') == ["one", "two"]
    # Work stays in step with length where tags, quotes or comments never end.
    for piece in ("<a ", "<p>", '<a b="', "<!-", "<div>", "</div>", "&"):
        text_blocks(piece * 200_000)


def test_odd_rows(spark):
    rows = [(1, "u", None, 1), (None, None, "", 2), (3, "v", "<article><p>" + "word " * 300_000, 3), (3, "v", "<article>x", 4), (3, "v", "<article>x", 4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = extract_text(pages)
    assert sorted((r.page_id or 0, r.n_chars) for r in got.collect()) == [(0, 0), (1, 0), (3, 1), (3, 1), (3, 1_499_999)]
    assert extract_text(pages.limit(0)).count() == 0
