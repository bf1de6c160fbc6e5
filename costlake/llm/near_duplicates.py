"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of distinct word shingles. Random hash functions each select one shingle of
a set, its minwise token; two sets share a token with a probability equal to their Jaccard
similarity. Documents are sorted into the nodes of random trees by such tokens:

1. ``TREES`` independent trees start with nodes that share ``FIRST_TOKENS`` tokens.
2. In a small node all pairs are compared by short sketches.
3. In a large node every document is compared with one pivot. Documents almost equal to the pivot are
   done there: whatever is similar to them is linked to the pivot as well. The rest branches by one
   more token, so that a document has one place in each tree at every level.

Sketches only propose links, with a margin around the similarity asked for. Documents joined by proposed
links form clusters, and within each cluster the full shingle sets decide. Pages made from one template
share much less than that, so they don't form clusters. Since only the groups of linked documents are
wanted, pairs already known to be in one group are not compared again, so that a cluster of
thousands of near copies takes a few comparisons per document instead of one per pair.

A pair at the similarity threshold meets in some small node of the first level with a probability of over 0.999,
and a more similar pair almost surely. Each further level that a crowd needs takes a fifth off its chance in one tree.

Defined results: documents with equal sets are one vertex of the graph, so copies cost nothing.
A text with fewer words than a shingle is one shingle; a text without words has an empty set and is
linked with nothing. A group goes by its smallest id; rows with that id are kept, null included if
the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costlake.llm.common import Scratch, as_row, bit_array, holds, read_table
from costlake.llm.components import connected_components

SHINGLE_WORDS, SIMILARITY = 5, 0.8
TREES, FIRST_TOKENS, LEVELS = 16, 4, 6
#: Nodes of at most so many documents are compared exhaustively.
SMALL_NODE = 24
#: Sketches have four bits of the minwise token of each of 256 hash functions, one bit in each of four
#: planes. Two sets of similarity s differ in 240 (1 - s) places on average, with a deviation of 6 to 8.
#: Links are proposed up to ``MARGIN`` places beyond the average at the threshold.
FUNCTIONS, PLANES, MARGIN, CLOSE = 256, 4, 32, 12
#: Shingles compared in one task; a larger cluster is dealt out over several.
BLOCK_SHINGLES = 4_000_000
#: Documents of a dealt-out cluster that every one of its blocks holds, to join the blocks' groups.
HUBS = 64

_random = np.random.default_rng(20)
MULTIPLY = _random.integers(0, 2**31, FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
ADD = _random.integers(0, 2**32, FUNCTIONS, dtype=np.uint32)
SPREAD_A, SPREAD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

SIGNATURE = "size bigint, vertex bigint, sketch array<bigint>, nodes array<bigint>"


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for at in range(width):
        total = (total ^ (total >> np.uint64(29))) * SPREAD_A + hashed[at:at + len(total)] * SPREAD_B
    return np.unique(total)


def set_hash(hashes: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64))


def minwise(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set: its minwise tokens."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(FUNCTIONS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        lowest = np.minimum(lowest, (np.outer(MULTIPLY, short[at:at + 4096]) + ADD[:, None]).min(axis=1))
    return lowest


def signature(text: str | None, width: int) -> tuple:
    """Size and hash of a text's set, its sketch, and its first node in each tree."""
    hashes = shingles(text, width)
    if not len(hashes):
        return 0, None, [], []
    tokens = minwise(hashes)
    mixed = (tokens * np.uint32(0x9E3779B1)) >> np.uint32(32 - PLANES)
    planes = np.packbits([(mixed >> np.uint32(plane)) & np.uint32(1) for plane in range(PLANES)], axis=1).view(np.int64)
    nodes = np.arange(TREES, dtype=np.uint64)
    for chosen in tokens[:TREES * FIRST_TOKENS].astype(np.uint64).reshape(FIRST_TOKENS, TREES):
        nodes = ((nodes ^ (nodes >> np.uint64(31))) * SPREAD_A) ^ (chosen * SPREAD_B)
    return len(hashes), set_hash(hashes), planes.ravel().tolist(), (nodes * SPREAD_A).view(np.int64).tolist()


def with_signatures(texts: DataFrame, width: int) -> DataFrame:
    """The signature of each text with its ``key``."""
    columns = f"key {texts.schema['key'].dataType.simpleString()}, {SIGNATURE}"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = list(zip(*(signature(t.as_py(), width) for t in batch.column("text")))) or [[]] * (len(schema) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array(c, f.type) for c, f in zip(signed, list(schema)[1:]))], schema=schema)

    return texts.mapInArrow(sign, columns)


def differing(a: str, b: str) -> Column:
    """Places in which two sketches differ in any plane."""
    longs = FUNCTIONS // 64
    unequal = [F.get(a, F.lit(n)).bitwiseXOR(F.get(b, F.lit(n))) for n in range(longs * PLANES)]
    return sum((F.bit_count(reduce(Column.bitwiseOR, unequal[n::longs])) for n in range(longs)), F.lit(0))


def branching_token(level: int) -> Column:
    """Four bits of the minwise token by which a document branches at a level of its ``tree``.

    Each tree and level has a hash function of its own, none of those behind the first nodes.
    """
    place = F.col("tree") * LEVELS + level + TREES * FIRST_TOKENS
    in_plane = lambda plane: F.call_function("shiftright", F.get("sketch", F.floor(place / 64).cast("int") + plane * FUNCTIONS // 64), place % 64).bitwiseAND(F.lit(1))
    return F.concat(*[in_plane(plane).cast("string") for plane in range(PLANES)])


def apart(a: str, b: str) -> Column:
    """Whether two documents aren't known to be connected with the same pivot."""
    return ~F.coalesce(F.col(f"{a}joined") == F.col(f"{b}joined"), F.lit(False))


def compared_with_pivots(rows: DataFrame) -> DataFrame:
    """The documents that aren't alone in their node, with its size ``n``, and how ``far`` they are from its pivot.

    Size and pivot come from one pass over the nodes, so that a crowd is joined once at each level."""
    pivot = F.min_by(F.struct("vertex", "sketch", "joined"), F.xxhash64("node", "vertex"))
    nodes = rows.groupBy("node").agg(F.count("*").alias("n"), pivot.alias("p")).where("n > 1")
    return rows.join(nodes, "node").select(
        "node", "tree", "vertex", "sketch", "joined", "n", F.col("p.vertex").alias("pivot"), apart("", "p.").alias("apart"), differing("sketch", "p.sketch").alias("far"))


def propose_links(sets: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Links (a, b) between documents whose sketches are alike, found in the nodes of the trees.

    ``sets`` has one row per distinct set. The links connect everything that may be similar; they
    aren't all the similar pairs. Documents that go on from a node remember in ``joined`` the pivot they
    are connected with, so that a crowd of copies isn't linked again at every level.
    """
    proposed = round(FUNCTIONS * (1 - 2**-PLANES) * (1 - similarity)) + MARGIN
    placed = sets.select("vertex", F.posexplode("nodes").alias("tree", "node"))
    # Most documents are alone in their nodes. Their sketches stay where they are.
    placed = placed.join(placed.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node")
    rows = scratch.store(placed.join(sets.select("vertex", "sketch"), "vertex").withColumn("joined", F.lit(None).cast("bigint")))
    is_small = F.col("n") <= SMALL_NODE
    small, large = rows.where(is_small), scratch.store(compared_with_pivots(rows.where(~is_small).drop("n")))
    stored, found = [rows, large], []
    for level in range(LEVELS + 1):
        pair = (F.col("x.node") == F.col("y.node")) & (F.col("x.vertex") < F.col("y.vertex")) & apart("x.", "y.") & (differing("x.sketch", "y.sketch") <= proposed)
        found.append(scratch.store(small.alias("x").join(small.alias("y"), pair).select(F.col("x.vertex").alias("a"), F.col("y.vertex").alias("b")).distinct()))
        linked = (F.col("far") <= proposed) & (F.col("vertex") != F.col("pivot")) & F.col("apart")
        found.append(scratch.store(large.where(linked).select(F.col("vertex").alias("a"), F.col("pivot").alias("b")).distinct()))
        if level < LEVELS:
            joined = F.when((F.col("far") <= proposed) | ~F.col("apart"), F.col("pivot")).otherwise(F.col("joined"))
            onward = large.where(F.col("far") > CLOSE).select(F.xxhash64("node", branching_token(level)).alias("node"), "tree", "vertex", "sketch", joined.alias("joined"))
            rows = scratch.store(compared_with_pivots(onward))
        scratch.drop(*stored)
        if level == LEVELS or rows.isEmpty():
            break
        small, large, stored = rows.where(is_small), rows.where(~is_small), [rows]
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def group_linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the first set that links of at least ``similarity`` lead to.

    One set at a time is compared with all others. A pair needs no comparison if it is in one group
    already, so it is enough to go on until a single group has members that weren't compared.
    """
    lengths = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    group, waiting, here = np.arange(len(sets)), np.ones(len(sets), bool), np.zeros(dense.max() + 1, bool)
    while len(np.unique(group[waiting])) > 1:
        sizes = np.bincount(group)[group]
        chosen = np.flatnonzero(waiting)[sizes[waiting].argmin()]
        own = dense[starts[chosen]:starts[chosen] + lengths[chosen]]
        here[own] = True
        common = np.add.reduceat(here[dense].astype(np.int64), starts)
        here[own] = False
        alike = common >= similarity * (lengths + lengths[chosen] - common) - 1e-9
        joined = np.unique(group[alike])
        group[np.isin(group, joined)] = joined[0]
        waiting[chosen] = False
    return group


def confirm_links(members: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links (a, b) that join the similar documents of each ``cluster``, ``part`` and ``block``, by their full sets."""

    def confirm(table: pa.Table) -> pa.Table:
        sets = {}
        for vertex, text in zip(table.column("vertex").to_pylist(), table.column("text")):
            if vertex not in sets and set_hash(found := shingles(text.as_py(), width)) == vertex:
                sets[vertex] = found
        vertices = np.array(list(sets), np.int64)
        first = vertices[group_linked(list(sets.values()), similarity)] if sets else vertices
        return pa.table({"a": vertices, "b": first})

    return members.groupBy("cluster", "part", "block").applyInArrow(confirm, "a bigint, b bigint")


def confirmed_groups(texts: DataFrame, members: DataFrame, width: int, similarity: float, block_shingles: int, scratch: Scratch) -> DataFrame:
    """``vertex`` and ``component`` of the groups within ``members`` (vertex, key, size, cluster).

    A cluster too large for one task is dealt out in blocks, which share a few documents, so that
    the groups found in them come together. Documents that are then still apart from their
    cluster's main group, as a rule few, are compared with every block in a second pass.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.ceil(F.sum("size") / block_shingles).alias("blocks"))
    placed = scratch.store(members.join(sizes, "cluster").withColumn("draw", F.pmod(F.xxhash64("vertex"), F.lit(2**40))))
    # Most documents are in no cluster. Their texts stay where they are.
    members_texts = texts.where(holds(bit_array(members.select(F.xxhash64("key").alias("hash")), "hash"), F.xxhash64("key")))
    own_block, every_block = F.array(F.pmod("draw", "blocks")), F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    is_hub = (F.col("blocks") > 1) & (F.col("draw") / 2**40 < HUBS / F.col("n"))

    def confirmed(dealt: DataFrame) -> DataFrame:
        with_text = members_texts.join(dealt, members_texts["key"].eqNullSafe(dealt["key"]))
        return scratch.store(confirm_links(with_text.select("cluster", "part", "block", "vertex", "text"), width, similarity))

    links = confirmed(placed.select("cluster", "vertex", "key", F.lit(0).cast("bigint").alias("part"), F.explode(F.when(is_hub, every_block).otherwise(own_block)).alias("block")))
    groups = connected_components(links, scratch)
    split = placed.where("blocks > 1")
    if split.isEmpty():
        return groups
    grouped = split.join(groups, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    main = grouped.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", "count").alias("main"))
    apart = scratch.store(grouped.join(main, "cluster").where("component <> main").select(*split.columns))
    parts = apart.groupBy("cluster").agg(F.ceil(F.sum("size") / block_shingles).alias("parts"))
    again = split.join(parts, "cluster").select("cluster", "vertex", "key", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.pmod("draw", "blocks").alias("block"))
    against = apart.join(parts, "cluster").select("cluster", "vertex", "key", F.pmod("draw", "parts").alias("part"), F.explode(every_block).alias("block"))
    return connected_components(links.union(confirmed(again.union(against))), scratch)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                          similarity: float = SIMILARITY, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``key``, ``vertex`` (hash of its shingle set), ``size`` (distinct shingles), ``component`` (the
    smallest key of its group) and ``kept`` (whether that is its own) of each row of ``docs``."""
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = scratch.store(with_signatures(texts, width))
    first = [F.first(name).alias(name) for name in ("size", "sketch", "nodes")]
    sets = scratch.store(signed.where("size > 0").groupBy("vertex").agg(F.min("key").alias("key"), *first))
    first_key = sets.select("vertex", "key", "size")
    links = propose_links(sets, similarity, scratch)
    clusters = connected_components(links, scratch).select("vertex", F.col("component").alias("cluster"))
    members = scratch.store(first_key.join(clusters, "vertex"))
    groups = confirmed_groups(texts, members, width, similarity, block_shingles, scratch)
    grouped = first_key.join(groups, "vertex", "left").select("vertex", "key", F.coalesce("component", "vertex").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("key").alias("smallest"))
    named = scratch.store(grouped.join(smallest, "component").select("vertex", "smallest"))
    scratch.keep_only(signed, named)
    component = F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("key"))
    return signed.join(named, "vertex", "left").select("key", "vertex", "size", component.alias("component"), component.eqNullSafe(F.col("key")).alias("kept"))


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest id.

    Rows that share an id but differ elsewhere are documents of their own; of equal rows one stays."""
    hashed = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind])
    keyed = docs.select(as_row(docs).alias("row"), F.struct(F.col(doc_id).alias("id"), hashed.alias("row_hash")).alias("key"), F.col(text).alias("text"))
    kept = near_duplicate_groups(keyed, "key", "text", **options).where("kept").select(F.col("key.row_hash").alias("row_hash")).distinct()
    rows = keyed.select("row", F.col("key.row_hash").alias("row_hash")).join(kept, "row_hash", "left_semi")
    return rows.dropDuplicates(["row_hash"]).select("row.*")


def near_duplicate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by pairs of words, and whether the document represents it."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"), width=2)
    return found.select(F.col("key").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), "kept")
