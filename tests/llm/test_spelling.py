import random

import pytest

from costlake.llm.spelling import near_words, spelling_variants, word_counts
from costlake.llm.common import Scratch
from tests.llm.rows import documents


def one_edit(a, b):
    """Whether one inserted, deleted or replaced code point leads from a to b."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:n] + b[n + 1:] == a for n in range(len(b))) if len(b) == len(a) + 1 else False


def made_up_words(seed, number):
    """Random words over few letters, so that many are near, with anagrams and accented letters among them."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("aábcé") for _ in range(rng.choice((3, 6, 6, 7, 8, 11)))) for _ in range(number)}
    return {word: rng.choice((5, 6, 30, 200, 5000)) for word in words}


@pytest.mark.parametrize("cell_words", [50_000, 20])
def test_variants_equal_brute_force(spark, cell_words):
    """One cell for each length, and many small ones of which some are dealt out in blocks."""
    counts = made_up_words(1, 500) | {"x" * 40: 5, "x" * 41: 30, "x" * 300: 7}
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"), cell_words=cell_words).collect()}
    assert found.keys() == counts.keys()
    form = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None
        assert (found[word].n, found[word].n_near, found[word].form, found[word].form_n) == (n, len(near), form[word], counts.get(form[word]))
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root


def test_words_of_odd_texts(spark):
    long_text = "Straße Éclair's " * 20_000
    docs = documents(spark, [long_text, None, "", "12 !? кот", "SHORT éclair éclair", "ÉCLAIR ÉCLAIR x×÷"])
    assert {r.word: r.n for r in word_counts(docs, min_letters=3, min_count=1).collect()} == {
        "straße": 20_000, "Éclair": 20_002, "short": 1, "éclair": 2, "x×÷": 1}
    assert word_counts(docs, min_count=20_001).count() == 1


def test_no_words(spark):
    empty = word_counts(documents(spark, []))
    assert spelling_variants(empty).count() == 0 and near_words(empty, Scratch(spark)).count() == 0
