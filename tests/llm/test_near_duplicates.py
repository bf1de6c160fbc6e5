import itertools
import random

import pytest

from costlake.llm.common import Scratch
from costlake.llm.components import connected_components
from costlake.llm.near_duplicates import LEVELS, TREES, near_duplicate_groups, one_per_group, propose_links, with_signatures
from tests.llm.rows import documents, prose


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(w if rng.random() > share else f"new{rng.randrange(10**6)}" for w in text.split())


def brute_force(texts, width, similarity=0.8):
    """Smallest linked position of each text."""
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[n:n + width]) for n in range(max(1, len(words) - width + 1))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("block_shingles", [4_000_000, 1500])
def test_groups_equal_brute_force(spark, block_shingles):
    """Exact copies, a large family of near copies, and families that clusters must be split for."""
    base = prose(1, 120)
    texts = [base] * 5 + [edited(base, n, 0.04) for n in range(60)] + [edited(prose(9, 80), n, 0.12) for n in range(30)]
    texts += [prose(n, 40) for n in range(100, 130)] + [None, "", "  ", "One", "one", "two words", "Two  words"]
    found = {r.key: (r.size, r.component) for r in near_duplicate_groups(documents(spark, texts), width=2, block_shingles=block_shingles).collect()}
    assert [found[n] for n in range(len(texts))] == brute_force(texts, 2)


def test_one_row_of_each_group_stays(spark):
    base = prose(1, 300)
    docs = documents(spark, [base, base, edited(base, 1, 0.01), "other text", None, None], ids=[7, 7, 3, 3, None, 5])
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), (r.text or "")[:5]) for r in kept.collect()) == sorted([("3", edited(base, 1, 0.01)[:5]), ("3", "other"), ("None", ""), ("5", "")])
    assert one_per_group(docs.limit(0)).count() == 0


class CountingScratch(Scratch):
    """Counts the documents placed in nodes."""

    placed = 0

    def store(self, df):
        stored = super().store(df)
        self.placed += stored.count() if "node" in stored.columns else 0
        return stored


def test_a_crowd_of_near_copies_is_joined_once_a_level(spark):
    base, copies = prose(1, 300), 200
    texts = documents(spark, [edited(base, n, 0.01) for n in range(copies)]).withColumnRenamed("doc_id", "key")
    scratch = CountingScratch(spark)
    sets = scratch.store(with_signatures(texts, 5).dropDuplicates(["vertex"]))
    links = propose_links(sets, 0.8, scratch)
    assert scratch.placed <= TREES * sets.count() * (LEVELS + 1)
    assert connected_components(links, scratch).select("component").distinct().count() == 1
