"""Extract the main text of web pages with a tree-structured graphical model.

Every element of a page is content, boilerplate or a frame around both. What an element looks like
(its tag, its class and id, how much of its text is linked) speaks for one of the three,
and so do its parent and children: parts of an article mostly belong to it, and nothing in a menu
does. These potentials are counted on labelled pages. Sum-product messages, passed from the leaves
to the root and back, then give each element's exact marginal, and text is kept where content is
the most likely.

Defined results: null and empty pages, and pages without an article, have an empty text. Unclosed
and misplaced tags are read as browsers do in the common cases. Columns of the table are returned
as they are, whatever their names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.common import as_row, read_table
from costlake.llm.sample_pages import labelled_pages

CONTENT, BOILERPLATE, FRAME = range(3)
LABELS = {"content": CONTENT, "boilerplate": BOILERPLATE, "frame": FRAME}

# Tags by how they behave: without an end, without visible text, and running within a line.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style noscript template title svg math iframe object canvas select textarea".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# A start tag ends these open elements; the search stops at the elements behind the bar.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"),
        "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {tag: (set(ended.split()), set(bar.split())) for tag, (ended, bar) in ENDS.items()}
TAG_GROUPS = {tag: group for group, tags in {
    "heading": "h1 h2 h3 h4 h5 h6", "list": "ul ol dl menu", "item": "li dt dd", "table": "table tbody thead tr td th caption", "quote": "blockquote pre figure figcaption",
    "aside": "nav footer aside dialog", "form": "form button fieldset input", "article": "article", "main": "main", "box": "div section center", "inline": " ".join(INLINE - {"a"})}.items() for tag in tags.split()}
# Words in classes, ids and roles that name parts of a page around the article, or the article.
AROUND = re.compile(r"\b(?:ads?|adverts?|advertisement|alert|banner|breadcrumbs?|buttons?|comments?|consent|cookies?|copyright|disqus|footer|gdpr|header|legal|login|menu|modal|nav|navbar|"
                    r"navigation|newsletter|notices?|notification|pagination|popup|promo|promoted|recommended|related|replies|reply|search|share|sharing|sidebar|signup|social|sponsor|"
                    r"sponsored|subscribe|tags|toolbar|widget|contentinfo|complementary)\b")
WITHIN = re.compile(r"\b(?:article|articlebody|body|content|entry|main|post|story|text)\b")
SPACE = re.compile(r"\s+")


class Page(HTMLParser):
    """Elements in page order, each after its parent, and pieces of text with their element and block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.labels = ["#page"], [-1], [""], [FRAME]
        self.length, self.linked = [0], [0]
        self.pieces: list[tuple[int, int, str]] = []
        self.open, self.unseen, self.block = [0], 0, 0
        self.feed(html)
        self.close()
        for at in range(len(self.tags) - 1, 0, -1):
            self.length[self.parents[at]] += self.length[at]
            self.linked[self.parents[at]] += self.length[at] if self.tags[at] == "a" else self.linked[at]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br" and not self.unseen:
                self.pieces.append((self.open[-1], self.block, " "))
            elif tag == "hr":
                self.block += 1
            return
        if tag not in INLINE and tag not in UNSEEN:
            self.end({"p"}, {"table", "button"})
        if tag in ENDS:
            self.end(*ENDS[tag])
        self.unseen += tag in UNSEEN
        self.block += tag not in INLINE
        own = dict(attrs)
        label = LABELS.get(own.get("data-label") or "", self.labels[self.open[-1]])
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(" ".join(filter(None, (own.get("class"), own.get("id"), own.get("role")))).lower().replace("_", " "))
        self.labels.append(label)
        self.length.append(0)
        self.linked.append(0)
        self.open.append(len(self.tags) - 1)

    def end(self, tags: set[str], bar: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all within it, unless one of ``bar`` is further in."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                for at in self.open[depth:]:
                    self.unseen -= self.tags[at] in UNSEEN
                    self.block += self.tags[at] not in INLINE
                del self.open[depth:]
                return
            if tag in bar:
                return

    def handle_endtag(self, tag: str) -> None:
        self.end({tag}, set() if tag not in INLINE and tag != "p" else {"article", "body", "div", "main", "section", "td"})

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append((self.open[-1], self.block, data))
            self.length[self.open[-1]] += len(data)

    def looks(self, at: int) -> tuple[str, str, int]:
        """What speaks for an element's label: tag, names and share of linked text."""
        names = self.names[at]
        named = "around" if AROUND.search(names) else "within" if WITHIN.search(names) else "none"
        length = self.length[at]
        linked = 0 if not length else min(int(3 * self.linked[at] / length), 2)
        return TAG_GROUPS.get(self.tags[at], self.tags[at]), named, linked


class ContentModel:
    """Potentials between an element's label, its parent's label and what the element looks like.

    Looks are counted for each pair of labels: boilerplate within an article stands out in other
    ways than boilerplate beside it, or within more boilerplate.
    """

    def __init__(self, pages: list[str]):
        pairs = [(a, b) for a in range(3) for b in range(3)]
        looks = {pair: Counter() for pair in pairs}
        totals, values = Counter(), [set() for _ in range(3)]
        for page in map(Page, pages):
            for at in range(1, len(page.tags)):
                pair = page.labels[page.parents[at]], page.labels[at]
                totals[pair] += 1
                for n, value in enumerate(page.looks(at)):
                    looks[pair][n, value] += 1
                    values[n].add(value)
        step = {(a, b): math.log((totals[a, b] + 0.01) / (sum(totals[a, c] for c in range(3)) + 0.03)) for a, b in pairs}
        self.step, self.values = step, values
        self.look = {(pair, n, v): math.log((looks[pair][n, v] + 0.1) / (totals[pair] + 0.1 * len(values[n]))) for pair in pairs for n in range(3) for v in values[n]}
        self.known: dict[tuple, list[list[float]]] = {}

    def potential(self, look: tuple) -> list[list[float]]:
        """For each label of the parent and of the element, how well they go with its looks; the best pair at 1."""
        if look not in self.known:
            scores = [[self.step[a, b] + sum(self.look[(a, b), n, v] for n, v in enumerate(look) if v in self.values[n]) for b in range(3)] for a in range(3)]
            best = max(map(max, scores))
            self.known[look] = [[math.exp(x - best) for x in row] for row in scores]
        return self.known[look]

    def marginals(self, page: Page) -> list[list[float]]:
        """Probability of each label for each element, by sum-product over the tree."""
        count = len(page.tags)
        below = [[0.0, 0.0, 1.0], *([1.0, 1.0, 1.0] for _ in range(count - 1))]
        potentials = [[], *(self.potential(page.looks(at)) for at in range(1, count))]
        upward: list[list[float]] = [[]] * count
        for at in range(count - 1, 0, -1):
            c, b, f = scaled(below[at])
            upward[at] = scaled([p[0] * c + p[1] * b + p[2] * f for p in potentials[at]])
            parent = below[page.parents[at]]
            for label in range(3):
                parent[label] *= upward[at][label]
            if max(parent) < 1e-100:
                below[page.parents[at]] = scaled(parent)
        marginal = [scaled(below[0])]
        for at in range(1, count):
            rest = [m / u if u else 0.0 for m, u in zip(marginal[page.parents[at]], upward[at])]
            marginal.append(scaled([below[at][b] * sum(rest[a] * potentials[at][a][b] for a in range(3)) for b in range(3)]))
        return marginal

    def text(self, html: str | None) -> str:
        """Blocks of the main text, one per line."""
        page = Page(html or "")
        marginal = self.marginals(page)
        blocks: dict[int, list[str]] = {}
        for element, block, piece in page.pieces:
            if marginal[element][CONTENT] > max(marginal[element][1:]):
                blocks.setdefault(block, []).append(piece)
        lines = (SPACE.sub(" ", "".join(pieces)).strip() for pieces in blocks.values())
        return "\n".join(filter(None, lines))


def scaled(values: list[float]) -> list[float]:
    total = sum(values)
    return [v / total for v in values] if total else [1 / 3] * 3


def extract_text(pages: DataFrame, html: str = "html", labelled: list[str] | None = None) -> DataFrame:
    """Each row of ``pages`` as struct ``row`` with the ``main_text`` of its page.

    ``labelled`` pages to learn from carry ``data-label`` attributes, as the built-in ones do.
    """
    model = pages.sparkSession.sparkContext.broadcast(ContentModel(labelled or labelled_pages()))
    packed = pages.select(as_row(pages).alias("row"), F.col(html).alias("html"), F.lit("").alias("main_text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.value.text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], names=["row", "main_text"])

    return packed.mapInArrow(extract, packed.drop("html").schema)


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))
