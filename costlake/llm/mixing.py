"""Mix sources to target weights by capped water-filling, with DataFrame functions only.

Every source gets a share of the wanted number of words in proportion to its weight. A source
can be repeated ``max_epochs`` times at most: one that would need more stops there, and what it
can't give is dealt out again among the others by weight, until no source is above its cap. The
result is one water level: a source gets ``weight x level`` words or its cap, whichever is less.

A source whose target is, say, 1.3 times its size contributes every document once and a seeded
random third of its words a second time: documents in a random order that depends on the seed
and the document alone, as long as they fit into the missing number of words, and then the one
further document that fills the gap best. So small sources come near their targets too.

Defined results: null or blank texts have size 0 and are taken as often as others of their
source, adding no words; null is a source of its own; equal rows may differ in how often they
are taken, in a way that reruns repeat; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.llm.common import Scratch, as_row, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: A source's random order is cut into so many slices; only the slice that holds the cut is sorted.
SLICES = 16384


def source_targets(sources: DataFrame, total_ratio: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``weight`` and ``source_size``.

    The sources are taken in the order in which they reach their caps as the water level rises.
    At each, the level is what is left of the total once the sources before it are capped, shared
    by the weight from it on. The highest of these levels that leaves its source under its cap is
    the one at which nothing is left over.
    """
    everything = Window.partitionBy()
    rising = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    left = F.lit(float(total_ratio)) * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / F.greatest(open_weight, F.col("weight")))
    highest = F.max(F.when(F.col("weight") * F.col("level") <= cap, F.col("level"))).over(everything)
    return (levels.withColumn("level", highest)
            .withColumn("target", F.least(cap, F.coalesce(F.col("weight") * F.col("level"), cap))).drop("level"))


def sampling_plan(measured: DataFrame, weight: Column, total_ratio: float, max_epochs: float) -> DataFrame:
    """One row per source: its target, its whole repetitions, and what the last, partial one takes: documents
    up to ``last_draw`` in ``cut_slice``, and the one with ``extra_draw``.

    ``measured`` has ``source``, ``size`` and ``draw`` of every document. The partial repetition
    takes documents by rising draw: slices of the draw's range are summed first, and only the
    slice in which the wanted number of words is reached is looked at document by document.
    """
    sliced = measured.withColumn("slice", F.pmod(F.col("draw"), F.lit(SLICES)))
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    ranked = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    targets = source_targets(ranked.withColumn("weight", weight.cast("double")), total_ratio, max_epochs)
    targets = targets.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = targets.withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))

    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    same_source = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    cut = (slices.withColumn("taken_before", F.coalesce(F.sum("slice_size").over(running), F.lit(0))).alias("s")
           .join(targets.alias("t"), same_source("s", "t"))
           .where((F.col("taken_before") <= F.col("wanted")) & (F.col("taken_before") + F.col("slice_size") > F.col("wanted")))
           .select("t.source", F.col("slice").alias("cut_slice"), (F.col("wanted") - F.col("taken_before")).alias("missing")))
    by_draw = Window.partitionBy("d.source").orderBy("draw")
    last = (sliced.alias("d").join(cut.alias("c"), same_source("d", "c") & (F.col("slice") == F.col("cut_slice")))
            .withColumn("so_far", F.sum("size").over(by_draw))
            .where(F.col("so_far") <= F.col("missing"))
            .groupBy("d.source").agg(F.max("draw").alias("last_draw"), F.max("so_far").alias("filled")))
    gaps = cut.alias("c").join(last.alias("l"), same_source("c", "l"), "left").select(
        "c.source", "cut_slice", "last_draw", (F.col("missing") - F.coalesce("filled", F.lit(0))).alias("gap"))
    behind = (F.col("slice") > F.col("cut_slice")) | ((F.col("slice") == F.col("cut_slice")) & (F.col("last_draw").isNull() | (F.col("draw") > F.col("last_draw"))))
    off = F.abs(F.col("size") - F.col("gap"))
    extra = (sliced.alias("d").join(gaps.alias("g"), same_source("d", "g") & behind & (off < F.col("gap")))
             .groupBy("d.source").agg(F.min_by("draw", F.struct(off, "draw")).alias("extra_draw")))
    return (targets.alias("t").join(gaps.alias("g"), same_source("t", "g"), "left").join(extra.alias("e"), same_source("t", "e"), "left")
            .select("t.source", "source_size", "target", "whole", "cut_slice", "last_draw", "extra_draw"))


def mix_sources(docs: DataFrame, weight: Column | None = None, text: str = "text", source: str = "source",
                total_ratio: float = 1.5, max_epochs: float = 2.0, seed: int = 1) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with its ``size`` in words, the ``source_size`` and
    ``target`` of its source, and ``copies``, how often the mix takes it.

    ``weight`` is a column over ``source``, ``source_size`` and ``rank`` (the place of the source
    by name, from 0, null last). By default the weights 5, 2 and 1 repeat.
    """
    if weight is None:
        weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("rank") % 3 + 1).cast("int"))
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    sized = docs.select(
        as_row(docs).alias("row"), F.col(source).cast("string").alias("source"), F.xxhash64(F.lit(seed), *hashed).alias("draw"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    scratch = Scratch(docs.sparkSession)
    measured = scratch.store(sized.select("source", "size", "draw"))
    plan = scratch.store(sampling_plan(measured, weight, total_ratio, max_epochs))
    scratch.drop(measured)
    in_slice = F.pmod(F.col("draw"), F.lit(SLICES))
    once_more = (in_slice < F.col("cut_slice")) | ((in_slice == F.col("cut_slice")) & (F.col("draw") <= F.col("last_draw"))) | (F.col("draw") == F.col("extra_draw"))
    return (sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("row", "size", "source_size", "target",
                    (F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("bigint")).alias("copies")))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
