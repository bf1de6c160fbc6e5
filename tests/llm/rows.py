"""Small document tables for the corpus tests. All texts are made up."""

import random

SCHEMA = "doc_id bigint, text string, source string, n_words string, row string, size string"


def documents(spark, texts, ids=None, source=lambda n: "a"):
    """Documents with the given texts and columns named like some that the operators add."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, source(n), "own", None, "own") for n, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


def prose(seed, words, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(words))
