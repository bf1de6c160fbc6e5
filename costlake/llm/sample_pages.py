"""Labelled web pages to train the content model on.

Pages are put together from parts that occur on most sites. The outermost element of a part says
in ``data-label`` whether the part is ``content``, ``boilerplate`` or a ``frame`` around both;
elements within it are labelled alike unless they say otherwise. ``~`` stands for a few words,
``~~`` for a paragraph. All words are made up.
"""

from __future__ import annotations

import random

ARTICLES = [
    '<article data-label="content"><h1>~</h1>{body}</article>',
    '<main data-label="frame"><article data-label="content"><header><h1>~</h1><p>~</p></header>{body}</article></main>',
    '<div id="content" data-label="content"><h1>~</h1>{body}</div>',
    '<div class="post-content" data-label="content"><h2>~</h2>{body}</div>',
    '<main data-label="content"><h1>~</h1><section>{body}</section><section><h2>~</h2>{body}</section></main>',
    '<div class="wrapper" data-label="frame"><div class="entry" data-label="content"><h1>~</h1><div>{body}</div></div></div>',
    '<section class="story" data-label="content"><h1>~</h1>{body}</section>',
    '<div data-label="content"><h1>~</h1>{body}</div>',
]
PARAGRAPHS = [
    "<p>~~</p>", "<p>~~</p>", "<p>~~</p>", "<p>~~ <a href='/x'>~</a> ~~</p>", "<p>~</p>", "<h2>~</h2>", "<h3>~</h3>", "<ul><li>~</li><li>~~</li></ul>",
    "<blockquote><p>~~</p></blockquote>", "<p><b>~</b> ~~</p>", "<p><em>~</em><br>~~</p>", "<table><tr><th>~</th><td>~</td></tr></table>", "<pre>~</pre>",
    "<figure><figcaption>~</figcaption></figure>", "<div>~~</div>", "<ol><li><a href='/x'>~</a> ~</li></ol>", "<p><a href='/x'>~</a></p>", "<p><span>~</span></p>",
]
WITHIN = [
    '<div class="ad" data-label="boilerplate">~</div>', '<aside class="related" data-label="boilerplate"><h3>~</h3><ul><li><a href="/x">~</a></li></ul></aside>',
    '<div class="share-buttons" data-label="boilerplate"><a href="/x">~</a><a href="/x">~</a></div>', '<div class="advert" data-label="boilerplate"><p>~~</p></div>',
    '<form class="newsletter" data-label="boilerplate"><p>~</p><label>~</label><button>~</button></form>',
    '<section class="comments" data-label="boilerplate"><h2>~</h2><div class="comment"><p>~~</p></div><div class="comment"><p>~~</p></div></section>',
    '<footer data-label="boilerplate"><p>~</p></footer>', '<nav data-label="boilerplate"><a href="/x">~</a></nav>',
]
BEFORE = [
    '<nav data-label="boilerplate"><ul><li><a href="/x">~</a></li><li><a href="/x">~</a></li></ul></nav>',
    '<header data-label="boilerplate"><a href="/x">~</a><p>~</p></header>', '<header data-label="boilerplate"><h1>~</h1><nav><a href="/x">~</a></nav></header>',
    '<div id="header" data-label="boilerplate"><h1><a href="/x">~</a></h1></div>', '<div class="menu" data-label="boilerplate"><a href="/x">~</a> <a href="/x">~</a></div>',
    '<div class="cookie-notice" data-label="boilerplate"><p>~~</p><button>~</button></div>', '<div class="notice" data-label="boilerplate">~~</div>',
    '<div class="ad" data-label="boilerplate">~~</div>', '<div class="breadcrumbs" data-label="boilerplate"><a href="/x">~</a> <span>~</span></div>',
    '<div role="alert" data-label="boilerplate"><p>~</p></div>', '<form data-label="boilerplate"><input><button>~</button></form>',
]
AFTER = [
    '<footer data-label="boilerplate"><p>~~</p></footer>', '<footer data-label="boilerplate">~ <a href="/x">~</a></footer>', '<div id="footer" data-label="boilerplate"><p>~</p></div>',
    '<aside data-label="boilerplate"><h3>~</h3><p>~~</p></aside>', '<div class="sidebar" data-label="boilerplate"><h3>~</h3><p>~~</p><ul><li><a href="/x">~</a></li></ul></div>',
    '<section id="comments" data-label="boilerplate"><h3>~</h3><ol><li><p>~~</p></li><li><p>~~</p></li></ol></section>',
    '<div class="comments" data-label="boilerplate"><article><p>~~</p></article><article><p>~~</p></article></div>',
    '<div class="related-posts" data-label="boilerplate"><h3>~</h3><p><a href="/x">~</a></p></div>', '<div class="sponsored" data-label="boilerplate"><p>~~</p></div>',
    '<div class="newsletter-signup" data-label="boilerplate"><p>~~</p><form><button>~</button></form></div>',
]


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    words = lambda n: " ".join("".join(rng.choice(("ka", "lo", "mi", "ner", "tu", "sa")) for _ in range(rng.randint(1, 4))) for _ in range(n))
    some = lambda parts, most: rng.sample(parts, rng.randint(0, most))
    pages = []
    for _ in range(count):
        body = [rng.choice(PARAGRAPHS) for _ in range(rng.randint(2, 12))]
        for part in some(WITHIN, 2):
            body.insert(rng.randint(0, len(body)), part)
        page = "".join(some(BEFORE, 4)) + rng.choice(ARTICLES).replace("{body}", "".join(body)) + "".join(some(AFTER, 4))
        for name in rng.sample(("page", "container", "layout", "row", "site"), rng.choice((0, 0, 1, 1, 2, 3))):
            page = f'<div class="{name}" data-label="frame">{"".join(some(BEFORE, 1))}{page}{"".join(some(AFTER, 1))}</div>'
        while "~" in page:
            page = page.replace("~~", words(rng.randint(8, 60)) + ".", 1) if "~~" in page else page.replace("~", words(rng.randint(1, 5)), 1)
        pages.append(f'<html data-label="frame"><body>{page}</body></html>')
    return pages
