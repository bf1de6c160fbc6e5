import re

from costlake.llm import decontamination
from costlake.llm.decontamination import decontaminate, find_benchmark_text
from tests.llm.rows import documents, prose

QUESTION = "What is the tallest building in the old harbour town of Ardenne called today?"


def test_finds_windows_with_their_place_in_the_original_text(spark):
    text = "Intro. WHAT is — the tallest-building in the old harbour town; of nowhere. " + prose(1, 50)
    docs = documents(spark, [text.replace("— ", ""), "tiny answer, here", None, "", QUESTION, QUESTION, prose(2, 500)])
    items = spark.createDataFrame([("q1", QUESTION), ("q2", "Tiny answer"), ("q3", None), ("q4", "  "), (None, "never seen words")], "item_id string, text string")
    found = {(r.row.doc_id, r.row.text): r for r in find_benchmark_text(docs, items).collect()}
    by_id = {k[0]: r for k, r in found.items()}
    assert [by_id[n].items for n in range(7)] == [["q1"], ["q2"], [], [], ["q1"], ["q1"], []]
    assert by_id[0].hit_words == list(range(1, 12))
    span = by_id[0].spans[0]
    assert by_id[0].row.text[span.start:span.end].startswith("WHAT is the tallest-building") and by_id[0].row.text[span.start:span.end].endswith("of")
    assert by_id[1].hit_words == [0, 1] and by_id[2].n_words == 0
    assert by_id[4].row.n_words == "own"


def test_many_passes_give_what_one_pass_gives(spark, monkeypatch):
    items = spark.createDataFrame([(n, prose(n, 15)) for n in range(20)], "item_id int, text string")
    docs = documents(spark, [f"{prose(100 + n, 30)} {prose(n, 15)[:60 + n]}, and {prose(n + 1, 15)}" for n in range(10)])
    rows = lambda: sorted(map(repr, find_benchmark_text(docs, items).collect()))
    once = rows()
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", 300)
    assert rows() == once


def test_clean_documents_stay_and_empty_tables_work(spark):
    docs = documents(spark, [QUESTION, "clean", None])
    items = spark.createDataFrame([("q", QUESTION)], "item_id string, text string")
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {"clean", None}
    assert decontaminate(docs.limit(0), items).count() == 0
    assert decontaminate(docs, items.limit(0)).count() == 3


def test_words_are_runs_of_letters_and_digits():
    text = "Ab-c d_é\x7f9 Ünd\t\n"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
    assert [w.decode() for w in decontamination.words_of(text)] == words
