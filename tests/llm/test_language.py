import math
from collections import Counter

from pyspark.sql import functions as F

from costlake.llm.language import identify_languages, train_languages
from tests.llm.rows import documents


def test_held_out_accuracy(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod("doc_id", F.lit(4)) == 0
    found = identify_languages(docs.where(held_out), train_languages(docs.where(~held_out))).select("row.lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.95 and all(0 <= r.score <= 1 for r in found)


def test_unseen_words_fall_back_and_texts_without_letters_are_undetermined(spark):
    labelled = spark.createDataFrame([("der hund schläft", "de"), ("the dog sleeps", "en"), (None, "en"), ("x", None)], "text string, lang string")
    model = train_languages(labelled)
    docs = documents(spark, ["the dog", "schläfrig", "sleepy dogs", None, "", "12 _ ½ !?"])
    found = {r.row.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert [found[n][0] for n in range(6)] == ["en", "de", "en", "und", "und", "und"]
    assert {r.lang_pred for r in identify_languages(docs, train_languages(labelled.limit(0))).collect()} == {"und"}


def test_labels_with_few_or_no_words_do_not_draw_other_texts(spark):
    english = [("the dog and the cat sleep in the house", "en")] * 30 + [("the bird sings and the cat listens", "en")] * 30
    german = [("der hund und die katze schlafen im haus", "de")] * 60
    rare = [("qoph zayin", "aa"), ("12 !?", "ab"), ("", "zz")]
    model = train_languages(spark.createDataFrame(english + german + rare, "text string, lang string"))
    assert model["langs"] == ["aa", "de", "en"]
    docs = documents(spark, ["the cat and the bird", "der hund und die katze", "кот"])
    assert {r.row.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()} == {0: "en", 1: "de", 2: "de"}


def test_scores_equal_plain_sums_of_log_frequencies(spark):
    """Texts of known words, repeated and very long ones included, against the sums by hand."""
    texts = {"en": "a cat a dog the cat " * 3, "de": "ein hund die katze a " * 2}
    model = train_languages(spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string"))
    counts = {lang: Counter(t.split()) for lang, t in texts.items()}
    items = set().union(*counts.values())
    asked = ["a", "a cat", "hund a a a", "the cat " * 100_000, "a cat"]
    for r in identify_languages(documents(spark, asked), model).collect():
        likely = {lang: sum(math.log((n[w] + 0.5) / (n.total() + 0.5 * len(items))) for w in asked[r.row.doc_id].split()) for lang, n in counts.items()}
        best = max(likely, key=likely.get)
        assert r.lang_pred == best and math.isclose(r.score, 1 / sum(math.exp(x - likely[best]) for x in likely.values()), rel_tol=1e-4)
