from pyspark.sql import functions as F

from costlake.llm.fingerprints import as_text, fingerprint, lexicon, likeness
from tests.llm.rows import documents, prose


def test_likeness_falls_with_every_change(spark):
    base = prose(1, 200, 400)
    close = " ".join(["changed", *base.split()[1:]])
    docs = documents(spark, [base, base + " " + base, close, prose(2, 200, 400), None, "", *[prose(n, 200, 400) for n in range(3, 30)]])
    known = lexicon(docs, most_common=0.9)
    prints = docs.select("doc_id", fingerprint(F.col("text"), known).alias("f"))
    against = prints.where("doc_id = 0").select(F.col("f").alias("g"))
    near = {r.doc_id: (r.near, r.text) for r in prints.join(against).select("doc_id", likeness(F.col("f"), F.col("g")).alias("near"), as_text(F.col("f")).alias("text")).collect()}
    assert near[0] == near[1] and near[1][0] == 1.0
    assert 1 > near[2][0] > 0.5 > near[3][0] and near[4][0] == 0.0 and near[4][1] == near[5][1]


def test_copied_texts_and_texts_without_common_terms_keep_their_own_fingerprints(spark):
    copied, others = prose(1, 100), [prose(n, 100, 400) for n in range(2, 40)]
    alone = ["only here", "nowhere else"]
    docs = documents(spark, [copied] * 40 + others + alone)
    prints = docs.select("doc_id", fingerprint(F.col("text"), lexicon(docs)).alias("f"))
    found = {r.doc_id: r.text for r in prints.select("doc_id", as_text(F.col("f")).alias("text")).collect()}
    assert found[0] == found[39] and len(set(found.values())) == 1 + len(others) + len(alone)
    assert not any(text.startswith("-") for text in found.values())
    once = documents(spark, [copied, *others, *alone])
    assert lexicon_bits(spark, docs) == lexicon_bits(spark, once)


def lexicon_bits(spark, docs):
    return spark.range(1).select(lexicon(docs)).first()[0]
