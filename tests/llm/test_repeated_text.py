import random

import pytest
from pyspark.sql import functions as F

from costlake.llm.common import Scratch
from costlake.llm.repeated_text import find_repeats, remove_repeats
from costlake.llm.sorted_runs import decoded, front_coded, merged
from tests.llm.rows import documents, prose


def test_merged_runs_are_in_order_with_their_shared_prefixes():
    rng = random.Random(3)
    strings = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 12))) for _ in range(500)]
    runs = [sorted(strings[n::7]) for n in range(7)]
    order = list(merged([decoded(*front_coded(run, 12)) for run in runs]))
    waiting = [iter(run) for run in runs]
    out = [next(waiting[run]) for run, _ in order]
    assert out == sorted(strings)
    for before, string, (_, shared) in zip(out, out[1:], order[1:]):
        same = next((n for n in range(13) if before[n:n + 1] != string[n:n + 1] or n == min(len(before), len(string))))
        assert shared == same


def brute_force(texts, length=100):
    """Kept bytes of each text, string by string."""
    seen, kept = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(data[at:at + length])
        kept.append(bytes(b for b, x in zip(data, gone) if not x))
    return kept


@pytest.mark.parametrize("most", [100_000, 20, 1])
def test_removal_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr("costlake.llm.repeated_text.RANGE_SUFFIXES", most)
    shared, rng = prose(1, 60), random.Random(5)
    texts = [prose(10, 80) + shared, shared + prose(11, 30), "é" + shared[30:], None, "", shared[:99], shared[:100], "a" * 400, "b" + "a" * 120]
    texts += [f"{prose(n, 20)} {shared[rng.randrange(100):][:rng.randrange(90, 260)]}{prose(n + 50, 20)}" for n in range(20, 45)]
    texts += [texts[0], prose(7, 30) * 3]
    found = {r.id: r for r in remove_repeats(documents(spark, texts)).collect()}
    kept = brute_force(texts)
    assert [bytes(found[n].kept) for n in range(len(texts))] == kept
    assert all(found[n].n_bytes - found[n].n_removed == len(kept[n]) for n in range(len(texts)))


def test_equal_rows_are_one_document_and_empty_tables_work(spark):
    docs = documents(spark, [prose(1, 50)] * 2 + [prose(2, 50)], ids=[1, 1, None])
    assert [r.n_removed for r in remove_repeats(docs).collect()] == [0, 0, 0]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_a_line_in_most_documents_does_not_fill_one_range(spark, monkeypatch):
    monkeypatch.setattr("costlake.llm.repeated_text.RANGE_SUFFIXES", 50)
    largest = []

    class Watched(Scratch):
        def store(self, df):
            stored = super().store(df)
            if "range" in stored.columns:
                largest.append(stored.where("range is not null").groupBy("range").agg(F.sum(F.length("shared")).alias("n")).agg(F.max("n")).first()[0] or 0)
            return stored

    line = prose(1, 12)[:60]
    docs = documents(spark, [f"{prose(n, 20)} {line} {prose(n + 1000, 20)}" for n in range(2, 400)])
    placed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("tie"), "text")
    assert find_repeats(placed, Watched(spark)).count() == 0
    assert len(largest) == 1 and largest[0] <= 100
