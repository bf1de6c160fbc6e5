"""Remove passages that occur earlier in a corpus, by merging sorted suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document with
a smaller id, or further up in the same one.

A suffix array of every position would be many times the corpus. Two strings that are equal have
the same anchor, though: the 32-byte gram in them with the lowest hash. So it is enough to sort the
suffixes that begin at anchors, and of those only the ones whose gram occurs twice at all, which
an exchange of gram hashes tells beforehand. A suffix carries the bytes before it back to the first
string it is the anchor of.

Each task sorts its suffixes into a run and sends it front-coded, in ranges: a gram's suffixes are all
in one, picked by the gram's hash. A range's runs are combined by a loser tree that never compares known prefixes again. The shared prefixes of neighbours
then tell which suffixes go on alike, and for how long, and together with the bytes before them
which strings of full length are equal; all but the earliest go.

A gram can be in more suffixes than one range should hold, say in a line that a third of all documents
have. Its strings of full length are dealt out by their own hashes instead. A task sends only the
earliest place of each, so that neither a frequent gram nor a frequent string burdens one task.

Defined results: null texts are empty, and nothing shorter than ``LENGTH`` repeats. Matches never
cross documents. Null ids come first. Rows that share an id follow each other by a hash of their
text; if the text is equal too, they are one document and treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costlake.llm.common import Scratch, read_table
from costlake.llm.sorted_runs import decoded, front_coded, merged

LENGTH, GRAM = 100, 32
STARTS = LENGTH - GRAM + 1
#: Bytes hashed at a time; positions within a stretch take the low bits of a packed number.
STRETCH = 2**20 - LENGTH
LOW = np.uint64(2**20 - 1)
#: Suffixes merged in one range, about, and the most that one gram may add to it.
RANGE_SUFFIXES = 100_000
#: Strings of frequent grams whose earliest place a task remembers before it sends them.
REMEMBERED_STRINGS = 500_000
#: An odd number and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(2**20, BASE, np.uint64), dtype=np.uint64)
INVERSE_POWERS = np.cumprod(np.full(2**20, pow(BASE, -1, 2**64), np.uint64), dtype=np.uint64)

RUN = ("range int, shared binary, lengths binary, rest binary, before binary, before_lengths binary, ids binary, ties binary, "
       "anchors binary, lasts binary, string binary, id bigint, tie bigint, start bigint, end bigint")
SPAN = "id bigint, tie bigint, start bigint, end bigint"


def spread(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor, and the first and last string of ``LENGTH`` bytes it stands for."""
    found = []
    for base in range(0, max(len(data) - LENGTH + 1, 0), STRETCH):
        part = np.frombuffer(data, np.uint8, min(STRETCH + LENGTH - 1, len(data) - base), base).astype(np.uint64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * POWERS[:len(part)], dtype=np.uint64)))
        grams = spread((sums[GRAM:] - sums[:-GRAM]) * INVERSE_POWERS[:len(part) - GRAM + 1])
        lowest, width = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64), 1
        while width < STARTS:
            step = min(width, STARTS - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        place = (lowest & LOW).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
        last = np.concatenate((first[1:], [len(place)])) - 1
        found.append((grams[place[first]].view(np.int64), place[first] + base, first + base, last + base))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def gram_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor's hash per document, with its number."""
    for batch in batches:
        rows: list[list[np.ndarray]] = [[], [], [], []]
        for doc, tie, text in zip(*(batch.column(c).to_pylist() for c in ("id", "tie", "text"))):
            distinct, counts = np.unique(anchors(text.encode())[0], return_counts=True)
            for column, values in zip(rows, (np.full(len(distinct), doc), np.full(len(distinct), tie), distinct, counts)):
                column.append(values.astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c or [np.zeros(0, np.int64)])) for c in rows], names=["id", "tie", "gram", "n"])


def sorted_suffixes(ranges: int):
    """Each task's suffixes as front-coded runs per range, the earliest places of strings with a frequent
    gram, and spans that repeat within the task."""
    schema = to_arrow_schema(StructType.fromDDL(RUN))

    def strings(places: dict[bytes, tuple[int, int, int]]) -> pa.RecordBatch:
        ids, ties, starts = zip(*places.values())
        columns = {"string": list(places), "id": ids, "tie": ties, "start": starts}
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(places), f.type) for f in schema], schema=schema)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple[int, bytes, bytes], tuple[int, int, int, int]] = {}
        earliest: dict[bytes, tuple[int, int, int]] = {}
        spans: list[tuple[int, int, int, int]] = []
        for batch in batches:
            for doc, tie, text, grams, frequent in zip(*(batch.column(c).to_pylist() for c in ("id", "tie", "text", "grams", "frequent"))):
                data = text.encode()
                hashes, *bounds = anchors(data)
                chosen = np.isin(hashes, grams)
                parts = hashes[chosen].view(np.uint64) % np.uint64(ranges)
                for part, place, start, last in zip(parts.tolist(), *(x[chosen].tolist() for x in bounds)):
                    suffix, entry = (part, data[place:last + LENGTH], data[start:place]), (doc, tie, place, last)
                    other = first.setdefault(suffix, entry)
                    if other != entry:
                        first[suffix], (d, t, p, e) = min(other, entry), max(other, entry)
                        spans.append((d, t, p - len(suffix[2]), e + LENGTH))
                chosen = np.isin(hashes, frequent)
                for start, last in zip(*(x[chosen].tolist() for x in bounds[1:])):
                    for at in range(start, last + 1):
                        string, here = blake2b(data[at:at + LENGTH], digest_size=16).digest(), (doc, tie, at)
                        there = earliest.setdefault(string, here)
                        if there != here:
                            earliest[string], (d, t, p) = min(there, here), max(there, here)
                            if spans and spans[-1][:2] == (d, t) and spans[-1][2] <= p <= spans[-1][3]:
                                p = spans.pop()[2]
                            spans.append((d, t, p, max(there, here)[2] + LENGTH))
                    if len(earliest) >= REMEMBERED_STRINGS:
                        yield strings(earliest)
                        earliest.clear()
        if earliest:
            yield strings(earliest)
        ordered = sorted(first)
        cuts = np.searchsorted(np.array([s[0] for s in ordered], np.int64), np.arange(ranges + 1)).tolist()
        rows = []
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                shared, lengths, rest = front_coded([s for _, s, _ in ordered[a:b]], LENGTH)
                before = [s for _, _, s in ordered[a:b]]
                places = np.array([first[s] for s in ordered[a:b]], np.int64)
                rows.append({"range": part, "shared": shared.astype(np.uint8).tobytes(), "lengths": lengths.astype(np.uint8).tobytes(), "rest": rest,
                             "before": b"".join(before), "before_lengths": np.array([*map(len, before)], np.uint8).tobytes(),
                             **{name: places[:, n].tobytes() for n, name in enumerate(("ids", "ties", "anchors", "lasts"))}})
        yield pa.RecordBatch.from_pylist(rows, schema)
        for at in range(0, len(spans), 100_000):
            yield pa.RecordBatch.from_pylist([dict(zip(("id", "tie", "start", "end"), s)) for s in spans[at:at + 100_000]], schema)

    return sort


def repeats_in_range(table: pa.Table) -> pa.Table:
    """Spans of all strings of full length that occur earlier, from the runs of one range."""
    runs = table.to_pylist()
    read = lambda run, name, kind: np.frombuffer(run[name], kind)
    order = np.array(list(merged([decoded(read(r, "shared", np.uint8), read(r, "lengths", np.uint8), r["rest"]) for r in runs])), np.int64).reshape(-1, 2)
    # Entries of all runs one after the other, then in merged order.
    offsets = np.concatenate(([0], np.cumsum([len(r["shared"]) for r in runs])))[:-1]
    by_run = np.argsort(order[:, 0], kind="stable")
    index = np.empty(len(order), np.int64)
    index[by_run] = np.arange(len(order))
    ids, ties, places, lasts = (np.concatenate([read(r, c, np.int64) for r in runs])[index] for c in ("ids", "ties", "anchors", "lasts"))
    lengths = np.concatenate([read(r, "before_lengths", np.uint8) for r in runs]).astype(np.int64)
    ends = np.cumsum(lengths)[index]
    lengths = lengths[index]
    before = np.concatenate((np.frombuffer(b"".join(r["before"] for r in runs), np.uint8), np.zeros(1, np.uint8))).astype(np.uint64)
    shared = order[:, 1]

    earliest = np.lexsort((places, ties, ids))
    left = np.zeros(len(order), np.uint64)
    repeated = np.zeros((len(order), STARTS), bool)
    for back in range(STARTS):  # strings that start so many bytes before their anchor
        if back:
            left = spread(left * np.uint64(BASE) + np.where(lengths >= back, before[np.maximum(ends - back, 0)], 0).astype(np.uint64) + np.uint64(1))
        alike = np.cumsum(shared < LENGTH - back).astype(np.uint64)
        chosen = earliest[((lengths >= back) & (places - lasts <= back))[earliest]]
        code = spread(left[chosen] ^ spread(alike[chosen] * np.uint64(BASE)))
        _, first, same = np.unique(code, return_index=True, return_inverse=True)
        source = chosen[first][same]
        again = (places[chosen] != places[source]) | (ids[chosen] != ids[source]) | (ties[chosen] != ties[source])
        repeated[chosen[again], back] = True
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    entry, near = np.nonzero(edges == 1)
    _, far = np.nonzero(edges == -1)
    return pa.table({"id": ids[entry], "tie": ties[entry], "start": places[entry] - far + 1, "end": places[entry] - near + LENGTH})


def find_repeats(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Spans (``id``, ``tie``, ``start``, ``end`` in bytes) of ``docs`` (``id``, ``tie``, ``text``) that occur earlier."""
    grams = scratch.store(docs.mapInArrow(gram_hashes, "id bigint, tie bigint, gram bigint, n bigint"))
    often = scratch.store(grams.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").select("gram", "n", (F.col("n") > RANGE_SUFFIXES).alias("hot")))
    suffixes = often.where("not hot").agg(F.sum("n")).first()[0] or 0
    wanted = grams.join(often.select("gram", "hot"), "gram").groupBy("id", "tie").agg(
        F.collect_list(F.when(~F.col("hot"), F.col("gram"))).alias("grams"), F.collect_list(F.when(F.col("hot"), F.col("gram"))).alias("frequent"))
    runs = scratch.store(docs.join(wanted, ["id", "tie"]).mapInArrow(sorted_suffixes(1 + suffixes // RANGE_SUFFIXES), RUN))
    scratch.drop(grams, often)
    within = runs.where("range is null and string is null").select("id", "tie", "start", "end")
    across = runs.where("range is not null").groupBy("range").applyInArrow(repeats_in_range, SPAN)
    # Places in rows that are one document rank alike.
    rank = F.rank().over(Window.partitionBy("string").orderBy("id", "tie", "start"))
    dealt = runs.where("string is not null").select("id", "tie", "start", (F.col("start") + LENGTH).alias("end"), rank.alias("rank")).where("rank > 1").drop("rank")
    return within.union(across).union(dealt)


def without_spans(text: str, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs and what is left of a text."""
    data, kept, end, runs, removed = text.encode(), [], 0, 0, 0
    for span in sorted((s["start"], s["end"]) for s in spans or ()):
        if span[0] > end or not runs:
            kept.append(data[end:span[0]])
            runs += 1
            end = span[0]
        removed += max(span[1] - end, 0)
        end = max(end, span[1])
    return len(data), removed, runs, b"".join(kept) + data[end:]


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each row of ``docs``."""
    scratch = Scratch(docs.sparkSession)
    lowest = F.lit(-2**63)
    placed = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), lowest).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    spans = find_repeats(placed, scratch).groupBy("id", "tie").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    columns = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [without_spans(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 4, list(schema)[1:]))], schema=schema)

    cleaned = placed.join(spans, ["id", "tie"], "left").mapInArrow(cut, columns)
    return cleaned.withColumn("id", F.nullif("id", lowest))


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it occurs earlier in the corpus, and a digest of what is left."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
