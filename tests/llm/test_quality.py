import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from costlake.llm.quality import NUMBER_OF_KINDS, THRESHOLD, features, fit_scores, score_quality, train_quality, value_above
from tests.llm.rows import documents, prose


def test_held_out_accuracy(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    scored = score_quality(docs.select("doc_id", "text"), train_quality(docs, labels.where(~held_out)))
    found = scored.select("row.doc_id", "score").join(labels.where(held_out), "doc_id").collect()
    assert sum((r.score >= THRESHOLD) == r.quality for r in found) / len(found) > 0.9


def test_weights_minimise_the_loss_of_all_pairs():
    """Few documents, so that the drawn pairs hold all there are equally often."""
    rng = np.random.default_rng(2)
    good, bad = rng.normal(0.4, 1, (8, 3)), rng.normal(-0.4, 1, (8, 3))
    loss = lambda w: np.log1p(np.exp(-(good @ w)[:, None] + bad @ w)).mean()
    weights = fit_scores(good, bad)
    assert loss(weights) < min(loss(weights * 0), loss(weights * 0.3), loss(-weights))


def test_odd_texts_and_missing_labels(spark):
    """Made-up shouting and repeated words stand for bad texts."""
    texts = [prose(n, 80) for n in range(60)] + [" ".join([f"W{n}X!!!"] * 80) for n in range(20)]
    docs = documents(spark, texts + [None, "", " \n ", "!", prose(99, 200_000), texts[0]])
    labels = spark.createDataFrame([(n, int(n < 60)) for n in range(80)] + [(80, None), (None, 1), (999, 0)], "doc_id bigint, quality int")
    model = train_quality(docs, labels)
    scored = score_quality(docs, model)
    assert scored.first().row.asDict().keys() == set(docs.columns) - {"text"}
    found = {r.row.doc_id: r.score for r in scored.collect()}
    assert len(found) == len(texts) + 6 and all(0 <= score <= 1 for score in found.values())
    assert all((found[n] >= THRESHOLD) == (n < 60) for n in range(80)) and found[84] >= THRESHOLD and found[85] == found[0]
    assert found[80] == found[81] == found[82]
    for missing in (labels.limit(0), labels.where("quality = 1")):
        assert {r.score for r in score_quality(docs, train_quality(docs, missing)).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0


def test_every_labelled_document_teaches(spark):
    """Only the bad texts whose ids come last by hash have a made-up mark, which must get a weight."""
    ids = spark.range(9_000)
    last = F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy(F.xxhash64("id"))) > 4_200
    marked = F.when(last & (F.col("id") % 2 == 0), " @@@@").otherwise("")
    docs = ids.select(F.col("id").alias("doc_id"), F.concat(F.lit("Some text "), F.col("id").cast("string"), marked).alias("text"))
    model = train_quality(docs, ids.select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality")))
    pairs_of_marks = features("@@@@")[:NUMBER_OF_KINDS**2].argmax()
    assert model["weights"][pairs_of_marks] < -0.01


def test_a_rare_kind_is_compared_with_all_others(spark):
    """Made-up shouting stands for the few bad texts."""
    ids = spark.range(9_000)
    bad = F.col("id") % 3_000 == 0
    docs = ids.select(F.col("id").alias("doc_id"), F.when(bad, F.lit("LOUD!!! WORDS!!! ")).otherwise("quiet words ").alias("text"))
    model = train_quality(docs, ids.select(F.col("id").alias("doc_id"), (~bad).cast("int").alias("quality")))
    assert {(r.row.doc_id % 3_000 == 0, r.score >= THRESHOLD) for r in score_quality(docs, model).collect()} == {(True, False), (False, True)}


def test_middle_between_ranks(spark):
    scores = spark.createDataFrame([(s,) for s in (0.5, -2.0, 0.5, 0.5001, 7.0)], "score double")
    assert [value_above(scores, n) for n in (1, 2, 3, 4)] == [-0.75, 0.5, (0.5 + 0.5001) / 2, (0.5001 + 7.0) / 2]
