"""Language identification by word-first backoff.

A text is scored per language by the log frequency of its words. A word the model has not seen
falls back to its character 4-grams; if none of those is known either, to its 3-grams, and so on
down to single characters. The model is two tables of log frequencies, learned with Spark from
labelled texts. Each holds one number per item and language, found by the hash of the item, so that it is
small enough to send to every task. All languages are smoothed over the same items, so that one with few or
none of them isn't taken for likely.

Defined results: a text that is null or has no letter is ``und`` with score 0, and so is every text if
nothing was labelled. Every other score is above 0, also if ``und`` is a label itself. A text of which the model knows
no letter gets the most common language, with its share as the score. Labels that are null or have no text with a letter don't teach.
Ties go to the language that sorts first. Columns of the scored table are returned as they are, whatever their names.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.common import Scratch, as_row, kept_by_worker, read_table

UNDETERMINED = "und"
#: Labelled texts the model learns from, about, drawn evenly from each language by a hash of the text.
TRAINING_TEXTS = 20_000
LONGEST_GRAM = 4
#: Added to every language's count of every item in a table.
SMOOTHING = 0.5
#: Runs of letters, and of some signs like fractions, which are rare.
LETTERS = re.compile(r"[^\W\d_]+")
#: Scores of unseen words that one worker remembers.
REMEMBERED_WORDS = 50_000


def hashes(items: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(item.encode()) for item in items), np.uint64, len(items))


def frequencies(counts: DataFrame) -> tuple[list[str], np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """The languages in ``counts`` (``lang``, ``item``, ``n``), their shares of all items, and a table: the
    sorted hashes of the items, each with its log frequency in every language."""
    found = counts.select("lang", "item", "n").toArrow()
    langs, lang = np.unique(found.column("lang").to_numpy(), return_inverse=True) if len(found) else (np.zeros(0, object), np.zeros(0, int))
    items, item = np.unique(hashes(found.column("item").to_pylist()), return_inverse=True)
    uses = np.zeros((len(items), len(langs)))
    np.add.at(uses, (item, lang), found.column("n").to_numpy())
    totals = uses.sum(axis=0)
    scores = np.log((uses + SMOOTHING) / (totals + SMOOTHING * len(items))).astype(np.float32)
    return langs.tolist(), totals / max(totals.sum(), 1), (items, scores)


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Learn word and n-gram log frequencies from about ``TRAINING_TEXTS`` labelled texts."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {"langs": []}
    each = TRAINING_TEXTS / len(sizes)
    share = F.create_map(*[x for name in sizes for x in (F.lit(name), F.lit(each / sizes[name]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6 < share[F.col("lang")])
    scratch = Scratch(labelled.sparkSession)
    words = scratch.store(sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("item"))
                          .groupBy("lang", "item").agg(F.count("*").alias("n")))
    marked = words.select("lang", "n", F.concat(F.lit(" "), "item", F.lit(" ")).alias("marked"))
    starts = marked.select("*", F.explode(F.sequence(F.lit(1), F.length("marked"))).alias("at"))
    from_start = F.array(*[F.substring("marked", F.col("at"), F.lit(size)) for size in range(1, LONGEST_GRAM + 1)])
    grams = starts.select("*", F.posexplode(from_start).alias("more", "item")).where((F.col("at") + F.col("more") <= F.length("marked")) & (F.col("item") != " "))
    langs, shares, known_words = frequencies(words)
    _, _, known_grams = frequencies(grams.groupBy("lang", "item").agg(F.sum("n").alias("n")))
    scratch.drop(words)
    return {"langs": langs, "shares": shares, "words": known_words, "grams": known_grams}


def look_up(table: tuple[np.ndarray, np.ndarray], items: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which of some items a table holds, and the scores of those."""
    known, scores = table
    asked = hashes(items)
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    held = known[at] == asked
    return held, scores[at[held]]


def unseen_word_score(word: str, model: dict) -> np.ndarray | None:
    """Mean log frequency of the longest n-grams of a word that are known; None if none is."""
    marked = f" {word} "
    for size in range(LONGEST_GRAM, 0, -1):
        held, scores = look_up(model["grams"], [marked[at:at + size] for at in range(len(marked) - size + 1)])
        if held.any():
            return scores.mean(axis=0)
    return None


def remembered_scores(model_id: str) -> dict[str, np.ndarray | None]:
    """Scores of the words that a model has not seen, filled while it predicts."""
    return {}


def words_of(text: str) -> list[str]:
    found = LETTERS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def predict_text(text: str | None, model: dict, remembered: dict[str, np.ndarray | None]) -> tuple[str, float]:
    counts = Counter(words_of(text)) if text and model["langs"] else None
    if not counts:
        return UNDETERMINED, 0.0
    words, uses = list(counts), np.fromiter(counts.values(), float, len(counts))
    held, scores = look_up(model["words"], words)
    total, known = uses[held] @ scores, held.any()
    for at in np.flatnonzero(~held):
        if words[at] not in remembered:
            if len(remembered) >= REMEMBERED_WORDS:
                remembered.clear()
            remembered[words[at]] = unseen_word_score(words[at], model)
        if (score := remembered[words[at]]) is not None:
            total, known = total + uses[at] * score, True
    odds = np.exp(total - total.max()) if known else model["shares"]
    best = int(odds.argmax())
    return model["langs"][best], float(odds[best] / odds.sum())


def identify_languages(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with ``lang_pred`` and ``score``, its probability."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)
    packed, model_id = docs.select(as_row(docs).alias("row")), uuid.uuid4().hex

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = kept_by_worker(remembered_scores, model_id)
        for batch in batches:
            found = [predict_text(t.as_py(), shared.value, remembered) for t in batch.column("row").field(place)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["row", "lang_pred", "score"])

    return packed.mapInArrow(predict, packed.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    model = train_languages(docs.where(fold != 0))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "row.doc_id", F.coalesce(F.pmod(F.crc32(F.col("row.doc_id").cast("string")), F.lit(5)) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
