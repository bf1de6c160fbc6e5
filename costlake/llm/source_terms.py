"""How far sources differ in their terms from their language, and which terms mark them.

Every term has a smoothed share of the terms of each source and of each language, in billionths. The
distance of two sources of a language is the sum of the differences over all its terms. The terms
that mark a source are those whose share there exceeds the language's most.

These top terms come from a dominance skyband. A term that occurs at least as often in the source and at
most as often in the language as another, and precedes it by name, always ranks before it. So a term
dominated by as many others as are wanted can be left out wherever this shows. Each task keeps the
skyband of its own terms, skybands are merged until one is left for each source, and only that is ranked.

Counts are summed within tasks, then by language and term, so that neither a large source nor a common
word meets in one task. The names and sizes of the sources go to every task: the result has a row for
each pair of them, so they are few compared with the result.

Defined results: null texts, languages and sources count as empty ones. Terms go by their UTF-8 bytes, and
only A-Z are lower-cased. All shares are exact integers. A source without terms has the shares of unseen ones.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.llm.common import Scratch, read_table

TERM_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))
#: Documents of a language that a term must occur in, added occurrences, and marking terms wanted.
MIN_DOCUMENTS, ADDED, TOP_TERMS = 30, 5, 50
#: Counts a task gathers before it passes them on, and skybands merged at a time.
GATHERED, MERGED = 400_000, 32
#: Terms compared with the skyband at a time.
BLOCK = 512


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``term`` in each ``source`` of each ``lang``, and the ``docs`` that hold it, in parts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, documents = defaultdict(Counter), defaultdict(Counter)

        def table() -> pa.RecordBatch:
            rows = [(*group, term, n, documents[group][term]) for group, terms in uses.items() for term, n in terms.items()]
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            return pa.RecordBatch.from_arrays([*arrays[:2], arrays[2].cast(pa.string()), *arrays[3:]], names=["lang", "source", "term", "n", "docs"])

        seen = 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text").cast(pa.binary())):
                terms = text.as_py().translate(TERM_BYTES).split()
                group = uses[lang, source]
                seen -= len(group)
                group.update(terms)
                seen += len(group)
                documents[lang, source].update(set(terms))
                if seen > GATHERED:
                    yield table()
                    uses.clear()
                    documents.clear()
                    seen = 0
        yield table()

    filled = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")]
    return docs.select(*filled).mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang``, ``term``, ``n`` and ``uses``, the occurrences in each source, of the terms in enough documents."""
    counted = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counted.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return terms.where(F.col("docs") >= min_documents).drop("docs")


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 (counts + ADDED) / total), three digits at a time so that nothing overflows."""
    value, rest = np.divmod(counts + ADDED, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        value = value * 1000 + digits
    return value + 1


def skyband(here: np.ndarray, overall: np.ndarray, names: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the terms that fewer than ``wanted`` others dominate: at least as often ``here``, at
    most as often ``overall``, and earlier by name. Only terms already kept need comparing, as a term
    with that many dominators has that many among them."""
    _, name = np.unique(names, return_inverse=True)
    order = np.lexsort((name, overall, -here))
    overall, name = overall[order], name[order]
    kept = np.zeros(0, int)
    for start in range(0, len(order), BLOCK):
        block = np.arange(start, min(start + BLOCK, len(order)))
        before = np.concatenate((kept, block))
        dominates = (overall[before, None] <= overall[block]) & (name[before, None] < name[block]) & (before[:, None] < block)
        kept = np.concatenate((kept, block[dominates.sum(axis=0) < wanted]))
    return order[kept]


def compared_sources(terms: DataFrame, sizes: dict[str, dict[str, int]], totals: dict[str, tuple[int, int]], wanted: int) -> DataFrame:
    """Per task and ``source``: sums of differences to each other source (``part`` ``pair``), and its skyband
    of terms above the language's share (``term``) with their occurrences ``here`` and ``overall``."""
    shared = terms.sparkSession.sparkContext.broadcast((sizes, totals))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, totals = shared.value
        distance: dict[str, np.ndarray] = {}
        bands: dict[tuple[str, str], list[np.ndarray]] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                some = batch.filter(pc.equal(batch.column("lang"), lang))
                sources, (number, total) = list(sizes[lang]), totals[lang]
                place = {source: n for n, source in enumerate(sources)}
                uses = some.column("uses")
                counts = np.zeros((len(some), len(sources)), np.int64)
                term_at = np.repeat(np.arange(len(some)), pc.list_value_length(uses).to_numpy())
                flat = uses.flatten()
                counts[term_at, [place[s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
                names, overall = np.array(some.column("term").cast(pa.binary()).to_pylist(), object), some.column("n").to_numpy()
                own = shares(counts, np.array([sizes[lang][s] for s in sources]) + ADDED * number)
                general = shares(overall, total + ADDED * number)
                sums = distance.setdefault(lang, np.zeros((len(sources),) * 2, np.int64))
                for n, source in enumerate(sources):
                    sums[n] += np.abs(own - own[:, n:n + 1]).sum(axis=0)
                    marks = (counts[:, n] > 0) & (own[:, n] > general)
                    found = [counts[marks, n], overall[marks], names[marks], (own[:, n] - general)[marks]]
                    found = [np.concatenate(pair) for pair in zip(bands[lang, source], found)] if (lang, source) in bands else found
                    inside = skyband(*found[:3], wanted)
                    bands[lang, source] = [column[inside] for column in found]
        for lang, sums in distance.items():
            for source, row in zip(sizes[lang], sums):
                yield rows(lang, source, "pair", pa.array(list(sizes[lang])), row, row * 0, row * 0)
        for (lang, source), (here, overall, names, value) in bands.items():
            yield rows(lang, source, "term", pa.array(names, pa.binary()).cast(pa.string()), value, here, overall)

    return terms.mapInArrow(compare, "lang string, source string, part string, item string, value bigint, here bigint, overall bigint")


def rows(lang: str, source: str, part: str, items: pa.Array, *numbers: np.ndarray) -> pa.RecordBatch:
    texts = [pa.array([text] * len(items), pa.string()) for text in (lang, source, part)]
    return pa.RecordBatch.from_arrays([*texts, items, *map(pa.array, numbers)], names=["lang", "source", "part", "item", "value", "here", "overall"])


def merged_skybands(bands: DataFrame, wanted: int) -> DataFrame:
    """One skyband for each source from those of all tasks, ``MERGED`` of them at a time."""

    def merge(table: pa.Table) -> pa.Table:
        names = np.array(table.column("item").cast(pa.binary()).to_pylist(), object)
        return table.take(pa.array(skyband(table.column("here").to_numpy(), table.column("overall").to_numpy(), names, wanted)))

    some = bands.withColumn("group", F.floor(F.spark_partition_id() / MERGED).cast("bigint"))
    for group in ("group", F.lit(0).cast("bigint").alias("group")):
        some = some.select(*bands.columns, group)
        some = some.groupBy("lang", "source", "group").applyInArrow(merge, some.schema)
    return some.drop("group")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each ``source`` of each ``lang``: its distance to every other source (``part`` ``pair``), and the
    ``top_terms`` that mark it most (``term``), as ``item``, ``value`` and ``rank``.

    ``docs`` has columns ``text``, ``lang`` and ``source``.
    """
    scratch = Scratch(docs.sparkSession)
    terms = scratch.store(kept_terms(docs, min_documents))
    groups = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
    used = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", F.col("use.source").alias("source")).agg(F.sum("use.n").alias("n"))
    groups = scratch.store(groups.join(used, ["lang", "source"], "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n")))
    sizes: dict[str, dict[str, int]] = {}
    for r in groups.orderBy("lang", "source").collect():
        sizes.setdefault(r["lang"], {})[r["source"]] = r["n"]
    totals = {r["lang"]: (r["number"], r["n"]) for r in terms.groupBy("lang").agg(F.count("*").alias("number"), F.sum("n").alias("n")).collect()}
    compared = scratch.store(compared_sources(terms, sizes, totals, top_terms))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    sums = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = others.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    marking = merged_skybands(compared.where("part = 'term'"), top_terms).select("lang", "source", "part", "item", "value")
    ranked = pairs.union(marking).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language in the documents table, and the terms that mark them."""
    return source_divergence(read_table(spark, folder, "documents"))
