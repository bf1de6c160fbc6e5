import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from costlake.llm import source_terms
from costlake.llm.source_terms import shares, skyband, source_divergence
from tests.llm.rows import prose


def brute_force(rows, min_documents, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        others = [s for name, s in counts if name == lang]
        everything = sum((counts[lang, s] for s in others), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        own, general = share(counts[lang, source]), share(everything)
        pairs = []
        for other in others:
            theirs = share(counts[lang, other])
            if other != source:
                pairs.append((-sum(abs(own[t] - theirs[t]) for t in kept), other.encode()))
        terms = [(general[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > general[t]]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            found |= {(lang, source, part, item.decode(), -value, n + 1) for n, (value, item) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("gathered", [400_000, 50])
def test_result_equals_brute_force(spark, monkeypatch, gathered):
    """Sources of very different sizes, ties, nulls, a source without terms and a language without kept ones."""
    monkeypatch.setattr(source_terms, "GATHERED", gathered)
    rng = random.Random(3)
    rows = [(prose(n, 60, 40 + 20 * (n % 3)).replace("x", rng.choice(("", "É", "x", "X"))), rng.choice(("en", "de", None)), rng.choice(("a", "a", "a", "b", "É", None))) for n in range(150)]
    rows += [(None, "en", "silent"), ("", "en", "silent"), ("once", "rare", "a"), ("twice", "rare", "b"), ("w1x " * 30_000, "en", "b")] + [rows[0]] * 20
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    found = source_divergence(docs, min_documents=8, top_terms=6)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 8, 6)
    assert source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_what_few_dominate(monkeypatch):
    monkeypatch.setattr(source_terms, "BLOCK", 7)
    rng = np.random.default_rng(1)
    here, overall = rng.integers(1, 9, (2, 200))
    names = np.array([b"%03d" % n for n in rng.permutation(200)], object)
    dominators = [sum(here[o] >= here[n] and overall[o] <= overall[n] and names[o] < names[n] for o in range(200)) for n in range(200)]
    assert sorted(skyband(here, overall, names, 4)) == [n for n in range(200) if dominators[n] < 4]


def test_shares_are_exact_for_large_counts():
    counts, total = [0, 7, 10**12 + 7, 4 * 10**14], 4 * 10**14 + 12_345
    assert shares(np.array(counts), total).tolist() == [1 + 10**9 * (n + 5) // total for n in counts]
