import pytest

from costlake.llm.mixing import mix_sources, repeated
from tests.llm.rows import documents, prose


def water_fill(sizes, weights, total, cap):
    """Round after round: clamp what is above its cap, and share the rest by weight."""
    target, open_ = {}, set(sizes)
    while open_:
        level = (total - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > cap * sizes[s]}
        if not full:
            return target | {s: weights[s] * level for s in open_}
        target |= {s: cap * sizes[s] for s in full}
        open_ -= full
    return target


def test_targets_and_taken_words(spark):
    source = lambda n: [None, "b", "a", "c", "hot", "hot", "hot"][n % 7]
    docs = documents(spark, [prose(n, 5 + n % 40) for n in range(700)], source=source)
    mixed = mix_sources(docs).collect()
    sizes = {}
    for r in mixed:
        sizes[r.row.source] = sizes.get(r.row.source, 0) + r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    wanted = water_fill(sizes, weights, 1.5 * sum(sizes.values()), 2)
    taken = dict.fromkeys(sizes, 0)
    for r in mixed:
        assert r.target == pytest.approx(wanted[r.row.source]) and r.source_size == sizes[r.row.source] and 0 <= r.copies <= 2
        taken[r.row.source] += r.copies * r.size
    assert all(abs(taken[s] - wanted[s]) <= 45 for s in sizes)
    assert sorted(map(repr, mix_sources(docs.repartition(5)).collect())) == sorted(map(repr, mixed))


def test_blank_texts_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [None, "", " \t", "one two", "one two"], ids=[1, 2, 3, 4, 4])
    mix = repeated(mix_sources(docs))
    assert mix.columns == docs.columns
    assert sorted(r["size"] for r in mix_sources(docs).select("size").collect()) == [0, 0, 0, 2, 2]
    assert repeated(mix_sources(docs.limit(0))).count() == 0


def test_small_sources_come_near_their_targets(spark):
    """Twelve documents a source, a few of them much longer than the rest."""
    docs = documents(spark, [prose(n, 400 if n % 6 == 0 else 20 + 7 * (n % 11)) for n in range(120)], source=lambda n: f"s{n % 10}")
    taken, wanted = {}, {}
    for r in mix_sources(docs).collect():
        taken[r.row.source] = taken.get(r.row.source, 0) + r.copies * r.size
        wanted[r.row.source] = r.target
    assert sum(abs(taken[s] - wanted[s]) for s in wanted) < 0.05 * sum(wanted.values())
    assert all(abs(taken[s] - wanted[s]) < 0.15 * wanted[s] for s in wanted)
