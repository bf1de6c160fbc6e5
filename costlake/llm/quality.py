"""Quality scores for documents, learned from pairs of better and worse ones.

In the Bradley-Terry model the better of two documents wins with a probability that is the logistic
function of the difference of their scores. A score is a weighted sum of features, so the weights
follow from logistic loss on differences of features, over pairs of one document labelled good and one
labelled bad. Pairs only compare, so the model does not depend on how many of each were labelled.

Every labelled document teaches. They are dealt into groups of a size that one task can hold, each group
gives its weights, and the model has their mean. If one kind is rarer, its documents go into several groups.

The features describe how a text is written, not what it is about, and so carry over between
languages: how often each kind of character follows each other kind, how much of the text repeats
itself, and how long its words and lines are.

The scores of all these documents then place the threshold: it lies at the quantile that leaves as
many of them below as were labelled bad. A document there gets ``THRESHOLD``; others get a
probability by their distance from it.

Defined results: null and empty texts, and those without a word, have one feature of
their own and are scored like other texts. Without labels of both kinds nothing can be compared, and every document gets
0.5. Labels that are null don't teach. The other columns of the scored table are returned as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.llm.common import Scratch, read_table

#: Labelled documents of the more frequent kind in one group, of which a task learns weights.
GROUP_DOCUMENTS = 4_000
#: Documents of the other kind that each training document is compared with.
OPPONENTS = 8
#: The score of a document at the quantile that parts good from bad ones.
THRESHOLD = 0.7
DECAY, STEPS, STEP_SIZE = 1e-4, 400, 0.05
#: Kinds of characters, each with its bytes: the rest of ASCII and all longer characters are two more.
KINDS = (b"\n", b" \t\r", b"aeiou", b"bcdfghjklmnpqrstvwxyz", bytes(range(0x41, 0x5B)), b"0123456789", b".", b",;:", b"!?", b"'\"", b"-", b"()[]{}", b"<>=/\\|_", b"@#$%^&*+~`")
KIND_OF = np.full(256, len(KINDS), np.uint16)
for _place, _members in enumerate(KINDS):
    KIND_OF[list(_members)] = _place
KIND_OF[128:] = len(KINDS) + 1
NUMBER_OF_KINDS = len(KINDS) + 2


def features(text: str | None) -> np.ndarray:
    """Roots of the shares of all pairs of neighbouring character kinds, then repetition and lengths."""
    data = (text or "").encode()
    words = data.lower().split()
    if not words:
        return np.eye(1, NUMBER_OF_KINDS**2 + 6, NUMBER_OF_KINDS**2 + 5)[0]
    kinds = KIND_OF[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(kinds[:-1] * NUMBER_OF_KINDS + kinds[1:], minlength=NUMBER_OF_KINDS**2)
    lines = data.split(b"\n")
    again = sum(a == b for a, b in zip(words, words[1:]))
    return np.concatenate((np.sqrt(pairs / len(data)), (
        again / len(words), (len(set(words)) / len(words))**0.5, 1 - len(set(lines)) / len(lines),
        np.log(len(data) / len(words)) / 3, np.log1p(len(words)) / 10, 0)))


def fit_scores(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Weights of the features, by gradient descent on the logistic loss of pairs (good, bad)."""
    random = np.random.default_rng(1)
    pairs = OPPONENTS * max(len(good), len(bad))
    winners, losers = random.permutation(pairs) % len(good), random.permutation(pairs) % len(bad)
    weights, speed, size = np.zeros(good.shape[1]), np.zeros(good.shape[1]), np.zeros(good.shape[1])
    for step in range(1, STEPS + 1):
        surprise = 1 / (1 + np.exp((good @ weights)[winners] - (bad @ weights)[losers]))
        # The sum over pairs of surprise x (features of the winner - features of the loser).
        total = np.bincount(winners, surprise, len(good)) @ good - np.bincount(losers, surprise, len(bad)) @ bad
        slope = total / pairs - DECAY * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights += STEP_SIZE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return weights


def group_weights(measured: DataFrame, counts: dict[int, int]) -> np.ndarray:
    """Mean of the weights that groups of the documents in ``measured`` (draw, label, features) give."""
    groups = -(-max(counts.values()) // GROUP_DOCUMENTS)
    # Each group gets about as many of the rarer kind as of the other, or all there are.
    places = {kind: min(groups, max(1, groups * GROUP_DOCUMENTS // count)) for kind, count in counts.items()}
    copies = F.sequence(F.lit(0), F.when(F.col("label") == 1, places[1]).otherwise(places[0]) - 1)
    dealt = measured.withColumn("copy", F.explode(copies)).withColumn("group", F.pmod(F.col("draw") + F.col("copy"), F.lit(groups)))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        label, found = table.column("label").to_numpy(), feature_rows(table.column("features").combine_chunks())
        kinds = found[label == 1], found[label == 0]
        return pa.table({"weights": pa.array([fit_scores(*kinds).tolist()] if all(map(len, kinds)) else [], pa.list_(pa.float64()))})

    # Decimals add up to the same mean in any order.
    weights = dealt.groupBy("group").applyInArrow(fit, "weights array<double>").select(F.posexplode("weights").alias("place", "weight"))
    means = weights.groupBy("place").agg(F.avg(F.col("weight").cast("decimal(30, 15)")).cast("double").alias("mean")).collect()
    return np.array([r["mean"] for r in sorted(means, key=lambda r: r["place"])])


def feature_rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def value_above(scores: DataFrame, below: int) -> float:
    """The middle between the ``below``-th smallest ``score`` and the next one.

    Equal scores are counted as one row, and their ranks follow from the counts of narrow bins."""
    values = scores.groupBy("score").agg(F.count("*").alias("n")).withColumn("bin", F.floor(F.col("score") * 1000))
    lower_bins = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = values.groupBy("bin").agg(F.sum("n").alias("n")).select("bin", F.coalesce(F.sum("n").over(lower_bins), F.lit(0)).alias("before"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("bin").orderBy("score"))
    ranked = values.join(bins, "bin").select("score", rank.alias("rank"))
    return sum(ranked.agg(*[F.min(F.when(F.col("rank") >= place, F.col("score"))) for place in (below, below + 1)]).first()) / 2


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> dict | None:
    """Learn from the texts of ``docs`` that ``labels`` marks 1 (good) or 0 (bad); None if it lacks either."""
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("draw"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = pa.array([features(t.as_py()).astype(np.float32) for t in batch.column("text")], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("draw"), measured], names=["key", "draw", "features"])

    # Features are a tenth of the texts. They go to the labels, which may be as many as the documents.
    scratch = Scratch(docs.sparkSession)
    found = texts.mapInArrow(measure, f"key {texts.schema['key'].dataType.simpleString()}, draw bigint, features array<float>")
    measured = scratch.store(found.join(labels.hint("merge"), "key").select("draw", "label", "features"))
    counts = {r["label"]: r["count"] for r in measured.groupBy("label").count().collect()}
    if len(counts) < 2:
        scratch.keep_only()
        return None
    weights = group_weights(measured, counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(feature_rows(batch.column("features")) @ weights)], names=["score"])

    cut = value_above(scratch.store(measured.select("features").mapInArrow(score, "score double")), counts[0])
    scratch.keep_only()
    return {"weights": weights, "cut": cut}


def score_quality(docs: DataFrame, model: dict | None, text: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1, to struct ``row`` of each row's other columns; ``THRESHOLD`` and more is good."""
    kept = [F.col(f"`{name}`") for name in docs.columns if name != text]
    packed = docs.select(F.struct(*kept or [F.lit(0)]).alias("row"), F.col(text).alias("text"))
    if model is None:
        return packed.select("row", F.lit(0.5).alias("score"))
    offset = np.log(THRESHOLD / (1 - THRESHOLD)) - model["cut"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([features(t.as_py()) @ model["weights"] for t in batch.column("text")]) + offset
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(1 / (1 + np.exp(-sums)))], names=["row", "score"])

    return packed.mapInArrow(score, packed.select("row", F.lit(0.0).alias("score")).schema)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = lambda key: F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2, F.lit(False))
    labels = read_table(spark, folder, "labels")
    model = train_quality(docs, labels.where(~held_out("doc_id")))
    return score_quality(docs, model).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
