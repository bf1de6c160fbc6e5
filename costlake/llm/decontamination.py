"""Benchmark decontamination: find passages of test questions and answers inside documents.

Every run of ``window`` consecutive item words becomes one pattern of an Aho-Corasick automaton
over normalised text; a document is scanned once and each occurrence is mapped back to its place
in the original text. An item with fewer words is one pattern as a whole.

Defined results: a null or empty text has no words and no hits; an item without words never
occurs; repeated documents are judged alike, each on its own row; items that share an id count
as one. Columns of ``docs`` are returned as they are, whatever their names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.common import Scratch, as_row, read_table

WINDOW = 10
#: Item text held by one automaton, which takes some 500 times as much memory. A larger item set is
#: scanned in several passes of this size, one after the other, so that only one automaton is in memory.
ITEM_BYTES_PER_PASS = 200_000

#: Letters, digits and everything beyond ASCII make words; A-Z are lower-cased, the rest separates.
NORMALISED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMALISED).split()


def padded(words: list[bytes]) -> str:
    """One character per byte, with a space on each side of every word."""
    return b"".join((b" ", b" ".join(words), b" ")).decode("latin-1")


def compile_items(items: list[tuple[str, str | None]], window: int) -> tuple[ahocorasick.Automaton, list[tuple[int, tuple[str, ...]]]]:
    """The automaton of all windows; each pattern's value points to its length in words and its items."""
    owners: dict[str, set[str]] = defaultdict(set)
    lengths: dict[str, int] = {}
    for item_id, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            pattern = padded(words[at:at + window])
            owners[pattern].add(item_id)
            lengths[pattern] = len(words[at:at + window])
    automaton = ahocorasick.Automaton()
    table = []
    for pattern, ids in owners.items():
        automaton.add_word(pattern, len(table))
        table.append((lengths[pattern], tuple(ids)))
    if table:
        automaton.make_automaton()
    return automaton, table


def find_in_text(text: str | None, automaton: ahocorasick.Automaton, table: list) -> tuple[int, list[int], set[str]]:
    """Number of words, positions of the words inside an occurrence, and the items that occur."""
    words = words_of(text)
    if not table or not words:
        return len(words), [], set()
    scanned = padded(words)
    hits: set[int] = set()
    items: set[str] = set()
    counted_to = last_word = 0
    for end, pattern in automaton.iter(scanned):
        last_word += scanned.count(" ", counted_to, end)
        counted_to = end
        n, ids = table[pattern]
        hits.update(range(last_word - n, last_word))
        items.update(ids)
    return len(words), sorted(hits), items


def original_spans(text: str, hits: list[int]) -> list[dict[str, int]]:
    """Character ranges of the original text that hold runs of consecutive hit words."""
    spans: list[dict[str, int]] = []
    wanted, previous = set(hits), -2
    for at, match in enumerate(WORD.finditer(text)):
        if at in wanted:
            if previous == at - 1:
                spans[-1]["end"] = match.end()
            else:
                spans.append({"start": match.start(), "end": match.end()})
            previous = at
    return spans


def find_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with ``n_words``, ``hit_words`` (word positions),
    ``spans`` (their character ranges) and ``items`` (ids as text, sorted)."""
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")), F.col(item_text)).toDF("id", "text")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES_PER_PASS
    found = docs.select(as_row(docs).alias("row"), F.col(text).alias("scanned"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<bigint>").alias("hit_words"),
                        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    scratch, stored = Scratch(spark) if passes > 1 else None, None
    for part in range(passes):
        if part:
            before, stored = stored, scratch.store(found)
            found = stored
            if before is not None:
                scratch.drop(before)
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == part)
        patterns = spark.sparkContext.broadcast([tuple(r) for r in chosen.collect()])
        found = found.mapInArrow(scanner(patterns, window), found.schema)
    return found.drop("scanned")


def scanner(patterns: Broadcast, window: int):
    """One pass over the texts that adds the occurrences of ``patterns`` to those already found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, table = compile_items(patterns.value, window)
        for batch in batches:
            added = []
            for text, hits, spans, items in zip(*(batch.column(c).to_pylist() for c in ("scanned", "hit_words", "spans", "items"))):
                n_words, new_hits, new_items = find_in_text(text, automaton, table)
                if new_hits:
                    hits = sorted({*hits, *new_hits})
                    spans, items = original_spans(text, hits), sorted({*items, *new_items})
                added.append((n_words, hits, spans, items))
            columns = list(zip(*added)) or [[]] * 4
            for name, values in zip(("n_words", "hit_words", "spans", "items"), columns):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield batch

    return scan


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their own columns."""
    return find_benchmark_text(docs, items, **options).where(F.size("hit_words") == 0).select("row.*")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words lie in benchmark passages, and a digest of the items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"), "spans")
