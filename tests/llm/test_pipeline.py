from corpus_pipeline import in_known_language

#: Made up for the test.
TEXTS = ["the dog sleeps", "der hund schläft", "12 !?", None]


def kept(spark, langs):
    docs = spark.createDataFrame(list(zip(range(4), TEXTS, langs)), "doc_id bigint, text string, lang string")
    stage = in_known_language(spark, docs, "")
    assert stage.columns == docs.columns
    return sorted(r.doc_id for r in stage.collect())


def test_documents_with_letters_stay_whatever_their_labels(spark):
    assert kept(spark, ["en", "de", "en", None]) == [0, 1]
    assert kept(spark, [None] * 4) == [0, 1]
    assert kept(spark, ["und", "und", None, None]) == [0, 1]
    assert kept(spark, [None, None, "en", "en"]) == [0, 1]
