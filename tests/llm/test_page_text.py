"""The pages are made up for the tests."""

from costlake.llm.page_text import ContentModel, extract_text
from costlake.llm.sample_pages import labelled_pages

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="cookie-notice"><p>We use cookies, and ask for your consent to do so.</p></div>
<article><h1>A   title</h1><p>One &amp; <b>two</b>&nbsp;three<br>four<p>Five <a href="/x">six</a>.<div class="ad">Buy</div><p>Five <a href="/x">six</a>.</p>
<ul><li>x<li>y</ul></article><section class="comments"><p>I liked this article very much, thank you for it.</p></section>
<aside><p>Popular posts of this week that others read.</p></aside><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, PAGE, "own"), (2, None, "own"), (3, "", None), (4, "<nav><a href='/'>Home</a></nav>", None)], "page_id int, html string, main_text string")
    texts = {r.row.page_id: (r.main_text, r.row.main_text) for r in extract_text(pages).collect()}
    assert texts[1] == ("A title\nOne & two three four\nFive six.\nFive six.\nx\ny", "own")
    assert texts[2][0] == texts[3][0] == texts[4][0] == ""
    assert extract_text(pages.limit(0)).count() == 0


def test_marginals_on_held_out_pages():
    from costlake.llm.page_text import CONTENT, Page
    model, right, total = ContentModel(labelled_pages(300, seed=1)), 0, 0
    for page in map(Page, labelled_pages(60, seed=2)):
        marginal = model.marginals(page)
        for element, _, piece in page.pieces:
            right += (marginal[element][CONTENT] > 0.5) == (page.labels[element] == CONTENT)
            total += 1
    assert right / total > 0.93


def test_deep_and_broken_markup_ends():
    model = ContentModel(labelled_pages(50))
    assert model.text("<div>" * 20_000 + "x") is not None
    assert model.text("<p <b <article>&#xZZ; </p></p></div>") is not None
