"""Spelling variants of words, found by range searches in k-d trees over letter counts.

One inserted, deleted or replaced letter changes the letter counts of a word by two at most: one
letter more, one fewer, or both. So the words one edit away from a word lie in a small box around its
letter counts. A k-d tree over the counts is searched for each pair of lengths that one edit can
lead between, equal ones or neighbours; it skips every branch whose bounds the box does not reach.
The order of the letters then decides.

The upper part of each tree cuts the words of a length into cells that fit into one task. It is
planned on a bounded sample of words, which affects how evenly the cells are filled, never the result.
A word is stored in one cell and searched for in all cells within reach. Anagrams can't be told apart
by letter counts, so a cell with more of them than planned is dealt out in blocks.

Defined results: words go by their code points, and only A-Z are lower-cased. Null texts and texts
without letters have no words. Of near words with equal counts the first in code-point order counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.llm.common import Scratch

#: A word is a run of these letters: the Latin ones below U+0100, with two signs that lie among them.
LETTERS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0xC0 else 0x20 for c in range(256))
#: A form is so many times as frequent as its variant.
FORM_RATIO = 5
#: Letters whose code points leave the same remainder are counted together.
FOLDED = 32
#: Words that a task searches in, words it searches for, and words that all trees are planned on.
CELL_WORDS, CELL_SEARCHES, SAMPLED_WORDS = 50_000, 500_000, 100_000
#: Words of a leaf, which are compared letter by letter.
LEAF_WORDS = 64
#: Distinct words a task counts before it passes them on.
COUNTED_WORDS = 300_000
ONES = np.ones(FOLDED, np.float32)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1 bytes."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences, of the words long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        table = lambda: pa.RecordBatch.from_pydict({"word": [w.decode("latin-1") for w in counts], "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for value in batch.column("text"):
                counts.update(w for w in words_of(value.as_py()) if len(w) >= min_letters)
                if len(counts) > COUNTED_WORDS:
                    yield table()
                    counts.clear()
        if counts:
            yield table()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letters_of(words: list[str]) -> np.ndarray:
    """One row of code points for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    places = np.arange(len(letters))[:, None] * FOLDED + letters % FOLDED
    return np.bincount(places.ravel(), minlength=len(letters) * FOLDED).reshape(-1, FOLDED).astype(np.float32)


def grow(counts: np.ndarray, members: np.ndarray, leaf: float, bounds: tuple | None = None) -> tuple:
    """A k-d tree: nested (low, high, members or both children), cut at medians of the widest count.

    Without ``bounds`` each node has the tightest bounds of its members; with them, the children
    share out all the room there is, also for words that aren't members.
    """
    own = counts[members]
    low, high = bounds or (own.min(axis=0), own.max(axis=0))
    spread = own.var(axis=0) if len(own) else np.zeros(1)
    if len(members) <= leaf or not spread.any():
        return low, high, members
    at = spread.argmax()
    middle = int(np.median(own[:, at]))
    cut = min((middle - 1, middle), key=lambda value: abs((own[:, at] <= value).mean() - 0.5))
    below, (left, right) = own[:, at] <= cut, (None, None)
    if bounds:
        lower_high, upper_low = high.copy(), low.copy()
        lower_high[at], upper_low[at] = cut, cut + 1
        left, right = (low, lower_high), (upper_low, high)
    return low, high, (grow(counts, members[below], leaf, left), grow(counts, members[~below], leaf, right))


def within_reach(tree: tuple, counts: np.ndarray, rows: np.ndarray, more: int, fewer: int) -> Iterator[tuple]:
    """The members of each leaf with the ``rows`` whose words may have a member within reach: one with
    at most ``more`` letters that it lacks itself, and lacking at most ``fewer`` of its own."""
    low, high, inner = tree
    own = counts[rows]
    rows = rows[(np.maximum(low - own, 0) @ ONES <= more) & (np.maximum(own - high, 0) @ ONES <= fewer)]
    if len(rows) and isinstance(inner, tuple):
        for child in inner:
            yield from within_reach(child, counts, rows, more, fewer)
    elif len(rows):
        yield inner, rows


def one_edit_apart(letters: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each word and each of ``others``, as long or a letter shorter, whether one edit leads between them."""
    length = others.shape[1]
    equal = lambda at, other_at: letters[:, at, None] == others[:, other_at]
    found = np.zeros((len(letters), len(others)), np.int32)
    if letters.shape[1] == length:
        for at in range(length):
            found += equal(at, at)
        return found == length - 1
    for order in (range(length), range(-1, -length - 1, -1)):  # equal letters at the start, then at the end
        still = np.ones(found.shape, bool)
        for at in order:
            still &= equal(at, at)
            found += still
    return found >= length


def near_rows(searched: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``letters`` and a row of ``searched``, words as long or a letter shorter, one edit apart."""
    tree = grow(letter_counts(searched), np.arange(len(searched)), LEAF_WORDS)
    found = [(np.zeros(0, int),) * 2]
    for start in range(0, len(letters), 100_000):
        part = letters[start:start + 100_000]
        replaced = letters.shape[1] == searched.shape[1]
        for members, rows in within_reach(tree, letter_counts(part), np.arange(len(part)), int(replaced), 1):
            for at in range(0, len(members), LEAF_WORDS):
                some = members[at:at + LEAF_WORDS]
                a, b = np.nonzero(one_edit_apart(part[rows], searched[some]))
                found.append((rows[a] + start, some[b]))
    return tuple(np.concatenate(side) for side in zip(*found))


def plan_cells(words: DataFrame, cell_words: int) -> dict[int, tuple]:
    """For each length of a word the upper part of its tree, whose leaves are numbered cells."""
    total = words.count()
    sample = words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLED_WORDS).toArrow().column("word").to_pylist()
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    leaf = cell_words * len(sample) / max(total, 1)
    everywhere = np.zeros(FOLDED, np.float32), np.full(FOLDED, np.inf, np.float32)
    return {length: grow(letter_counts(letters_of(some)), np.arange(len(some)), leaf, everywhere) for length, some in by_length.items()}


def numbered(tree: tuple, path: int = 1) -> tuple:
    """The tree with the number of each cell, by its path from the root, in place of its members."""
    low, high, inner = tree
    return low, high, tuple(numbered(child, 2 * path + side) for side, child in enumerate(inner)) if isinstance(inner, tuple) else str(path)


def placed_words(words: DataFrame, cell_words: int) -> DataFrame:
    """Each word in the cell that stores it (``stored``), and in all cells that it is searched for in.

    A cell goes by the ``length`` of the words it stores and its number ``cell``.
    """
    trees = {length: numbered(tree) for length, tree in plan_cells(words, cell_words).items()}
    shared = words.sparkSession.sparkContext.broadcast(trees)
    whole = np.zeros(FOLDED, np.float32), np.full(FOLDED, np.inf, np.float32), "1"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.fromiter((len(w) for w in batch.column("word").to_pylist()), int, batch.num_rows)
            for length in np.unique(lengths):
                some = batch.filter(pa.array(lengths == length))
                counts = letter_counts(letters_of(some.column("word").to_pylist()))
                for shorter, more, fewer, stored in ((0, 0, 0, True), (0, 1, 1, False), (1, 0, 1, False)):
                    tree = shared.value.get(length - shorter, whole)
                    for cell, rows in within_reach(tree, counts, np.arange(len(counts)), more, fewer):
                        taken = some.take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays(
                            [*taken.columns, pa.array([length - shorter] * len(rows), pa.int64()), pa.array([cell] * len(rows)), pa.array([stored] * len(rows))],
                            names=["word", "n", "length", "cell", "stored"])

    return words.mapInArrow(place, "word string, n bigint, length bigint, cell string, stored boolean")


def near_words(words: DataFrame, scratch: Scratch, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words (``word``, ``n``) that one edit leads between."""
    placed = scratch.store(placed_words(words, cell_words))
    stored = F.col("stored").cast("bigint")
    sizes = placed.groupBy("length", "cell").agg(F.ceil(F.sum(stored) / (2 * cell_words)).alias("across"), F.ceil(F.sum(1 - stored) / CELL_SEARCHES).alias("down"))
    blocks = lambda count, split: F.when(split, F.array(F.pmod(F.xxhash64("word"), F.col(count)))).otherwise(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    dealt = (placed.join(sizes.where("across > 0 and down > 0"), ["length", "cell"])
             .withColumn("block", F.explode(blocks("across", F.col("stored")))).withColumn("part", F.explode(blocks("down", ~F.col("stored")))))

    def search(table: pa.Table) -> pa.Table:
        found = {"word": [], "near": [], "near_n": []}
        lengths = np.array([len(w) for w in table.column("word").to_pylist()])
        stored = table.column("stored").to_numpy()
        inside = table.filter(pa.array(stored))
        for length in np.unique(lengths[~stored]) if len(inside) else ():
            asked = table.filter(pa.array(~stored & (lengths == length)))
            a, b = near_rows(letters_of(inside.column("word").to_pylist()), letters_of(asked.column("word").to_pylist()))
            one, other = asked.take(pa.array(a)), inside.take(pa.array(b))
            for word, near in ((one, other), (other, one))[:1 + (length > len(inside.column("word")[0].as_py()))]:
                found["word"] += word.column("word").chunks
                found["near"] += near.column("word").chunks
                found["near_n"] += near.column("n").chunks
        types = (pa.string(), pa.string(), pa.int64())
        return pa.table({name: pa.chunked_array(chunks, kind) for (name, chunks), kind in zip(found.items(), types)})

    return dealt.groupBy("length", "cell", "block", "part").applyInArrow(search, "word string, near string, near_n bigint")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO, cell_words: int = CELL_WORDS) -> DataFrame:
    """Group the spelling variants among ``words`` (``word``, ``n``) under their usual form.

    ``form`` is the most frequent word one edit away, if at least ``ratio`` times as frequent as the
    word itself; ``form_n`` is its count and ``n_near`` the number of words one edit away. ``root`` is
    where following the forms ends, the word itself if it has none.
    """
    scratch = Scratch(words.sparkSession)
    words = scratch.store(words)
    near = near_words(words, scratch, cell_words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    named = scratch.store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")))
    paths = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps that a path leads on
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        paths = scratch.store(paths.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if paths.where("moved").isEmpty():
            break
    return named.join(paths, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
