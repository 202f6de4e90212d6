"""Small invented pages whose text blocks are labelled, from which the block classifier is trained.

``+12`` stands for twelve words of main text and ``-3`` for three words of anything else; ``-3L`` are words inside a link.
"""

LABELLED_PAGES = [
    # News pages with a marked article: very short and very long paragraphs, adverts of whole sentences around it.
    "<nav><ul><li>-1L<li>-1L<li>-2L</ul></nav><div class=ad>-9</div><article><h1>+7</h1><p>+60<p>+1<p>+25<p>+2</article><footer>-12</footer>",
    "<header>-2L</header><nav><a>-1L</a><a>-1L</a></nav><article><h1>+2</h1><p>+4<p>+120<p>+45</article><div class=ad>-14</div><footer>-4</footer>",
    "<nav><li>-1L<li>-1L</nav><div class=ad>-3</div><article><h1>+12</h1><p>+3</article><footer>-25</footer>",
    "<nav><li>-2L<li>-1L</nav><article><header><h1>+6</h1></header><p>+30<div class=advert>-20</div><p>+40<h2>+3</h2><p>+18<aside>-30</aside><p>+1</article>",
    "<article><h1>+1</h1><p>+1<p>+2<p>+1</article><footer>-1</footer>",
    # Blogs: a main element, lists and quotes in the text, links inside paragraphs, share bars, reader comments of any length.
    "<div id=menu><a>-1L</a></div><main><h1>+5</h1><p>+40 +3L +8<ul><li>+4<li>+9<li>+2L</ul><blockquote>+22</blockquote><div class=share>-1L -1L -2</div></main><section id=comments><h3>-2</h3><p>-35<p>-4<p>-70</section>",
    "<article><h1>+8</h1><p>+20<p>+1L<p>+33 +1L<section class=comments><h2>-1</h2><article class=comment><p>-45</article><article class=comment><p>-3</article></section></article><footer>-8 -2L</footer>",
    "<main><div class=breadcrumbs>-1L -1L -1</div><h1>+4</h1><p>+16<figure><figcaption>+9</figcaption></figure><p>+50<div class=related><h3>-2</h3><li>-6L<li>-8L</div></main><div class=sidebar><h3>-2</h3><p>-28</div>",
    # Pages that a form or notice surrounds or covers.
    "<div class=cookie-notice>-30 -2L<button>-1</button></div><form><nav><li>-1L</nav><article><h1>+6</h1><p>+55<p>+12</article></form>",
    "<dialog>-15<button>-2</button></dialog><main><h1>+3</h1><p>+28<form><label>-2</label><button>-1</button><p>-16</form><p>+31</main><footer><p>-20</footer>",
    # Old pages without any such marks: words and links of a block and its neighbours decide.
    "<div>-1L</div><div>-1L</div><div>-2L</div><h1>+6</h1><p>+45<p>+38<p>+60<div>-2L</div><div>-1L</div><div>-4</div>",
    "<table><tr><td>-1L<td>-1L<td>-1L</table><h1>+4</h1><div>+80</div><div>+35</div><div>+8</div><div>+52</div><div>-3L</div><div>-3L</div><div>-6</div>",
    "<div>-2L</div><div>-1L -1L</div><h2>+9</h2><p>+33 +2L<p>+21<p>+70<div>-1L</div><div>-5</div><div>-1L</div>",
    "<ul><li>-3L<li>-2L<li>-4L</ul><p>+24<p>+41<ul><li>-6L<li>-5L<li>-7L</ul><p>-3",
    "<div>-3</div><div>-1L</div><div>-2L</div><div>-4</div>",
    "<div>-1L</div><div>-1L</div><h1>+3</h1><p>+48<p>+5<p>+36<p>+7<p>+4<div>-1L</div><div>-2L</div>",
    "<div>-2L</div><h1>+5</h1><p>+12<p>+52<p>+9<p>+6<p>+15<div>-3L</div><div>-7</div>",
    # Long texts beside the article: terms, biographies, previews of other articles.
    "<main><h1>+5</h1><p>+26<p>+3</main><aside><p>-60</aside><footer><p>-90<p>-40</footer>",
    "<div class=newsletter><p>-44</div><article><p>+52</article><div class=related><p>-38<p>-50</div><div class=disclaimer><p>-120</div>",
]
