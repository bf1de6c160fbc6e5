"""Write documents as token ids in binary shards, with an index for constant-time keyed access.

A shard is one row of a Parquet table: the ids of its documents, one after the other, as
little-endian unsigned 32-bit integers, and a minimal perfect hash index. The index maps each of
the shard's n keys to its own slot from 0 to n-1, without storing keys: a slot holds a
fingerprint, by which keys that were never written are told apart, and the place of the
document's ids in the payload. Shards follow each other in key order.

The table is written by Spark's own committed writer, so any store that Spark knows will do, and
a lost executor leaves no half-written shard.

Defined results: a null or empty text is written as the end id alone; null keys come first; the
copies of a repeated key are all written and numbered from 0, and each is found under its number.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from costlake.llm.common import Scratch, kept_by_worker, read_table

#: A shard is closed once its ids take so many bytes; a document is never split.
SHARD_BYTES = 8 * 2**20
#: Word encodings kept by one worker.
REMEMBERED_WORDS = 700_000
#: Copies of the null key are numbered from here.
NULL_COPIES = 2**40
#: Bits per key in each level of the index.
SPREAD = 2
SHARD_SCHEMA = ("part int, seq int, first_key bigint, last_key bigint, n_docs bigint, n_ids bigint, payload binary, "
                "keys binary, null_keys bigint, levels array<binary>, fingerprints binary, starts binary, lengths binary")


# The index: levels of bit arrays. A key that no other key meets at its place in a level is settled
# there; the others go on to the next, smaller level. Its slot is the number of settled places before it.

def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit hash of 64-bit keys."""
    with np.errstate(over="ignore"):
        h = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def copy_keys(keys: np.ndarray, nulls: int) -> np.ndarray:
    """A key of its own for each copy of the sorted ``keys``, of which the first ``nulls`` are null."""
    at = np.arange(len(keys))
    begins = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
    begins[nulls:nulls + 1] = True
    copy = at - np.maximum.accumulate(np.where(begins, at, 0))
    copy[:nulls] += NULL_COPIES
    return numbered(keys, copy)


def numbered(keys: np.ndarray, copy: np.ndarray) -> np.ndarray:
    return mixed(keys, 0) ^ mixed(copy, 1)


def build_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays that give every distinct key a place of its own."""
    levels = []
    while len(keys):
        size = max(SPREAD * len(keys), 8)
        place = (mixed(keys, 2 + len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    return levels


def ranked(levels: list[np.ndarray]) -> list[np.ndarray]:
    """The slot of each settled place in each level, and -1 elsewhere."""
    settled = np.cumsum(np.concatenate([np.zeros(0, int), *levels])) - 1
    ends = np.cumsum([len(level) for level in levels], dtype=int)
    return [np.where(level, settled[end - len(level):end], -1) for level, end in zip(levels, ends)]


def slots(keys: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Slot of each key, one look into each level; keys that were never written get any slot, or -1."""
    found = np.full(len(keys), -1, dtype=np.int64)
    for n, rank in enumerate(ranks):
        place = (mixed(keys, 2 + n) % np.uint64(len(rank))).astype(np.int64)
        found = np.where(found < 0, rank[place], found)
    return found


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1_000_003) >> np.uint64(32)).astype(np.uint32)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes with a tokenizer that drops white space, so that words between it can be remembered."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special_starts = {t.content[:2].encode() for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.words: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Encode unseen words. A full stop or comma behind a letter is always a token of its own, and
        lower-case ASCII letters pass the normaliser unchanged, so such words go straight to the model."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        unseen = words.difference(self.words)
        ended = {w for w in unseen if w[-1:] in (b".", b",") and w[-2:-1].isalpha()}
        plain = list((unseen - ended | {w[:-1] for w in ended} | {b".", b","}).difference(self.words))
        letters = [w for w in plain if w.isalpha() and w.islower()]
        others = [w for w in plain if not (w.isalpha() and w.islower())]
        self.words.update((w, packed([t.id for t in self.tokenizer.model.tokenize(w.decode())])) for w in letters)
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.words.update((w, packed(e.ids)) for w, e in zip(others, encoded))
        self.words.update((w, self.words[w[:-1]] + self.words[w[-1:]]) for w in ended)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian bytes. The tokenizer lower-cases all but its special tokens."""
        text = (text or "").encode()
        words = (text if any(s in text for s in self.special_starts) else text.lower()).split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            return b"".join(map(self.words.__getitem__, words))


def shard(part: int, seq: int, keys: list[int | None], payloads: list[bytes]) -> dict:
    """The row of one shard from its documents in key order."""
    values = np.array([k or 0 for k in keys], dtype=np.int64)
    nulls = sum(k is None for k in keys)
    lengths = np.array([len(p) // 4 for p in payloads], dtype=np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    unique = copy_keys(values, nulls)
    levels = build_levels(unique)
    slot = slots(unique, ranked(levels))
    by_slot = np.argsort(slot)
    return {"part": part, "seq": seq, "first_key": keys[0], "last_key": keys[-1], "n_docs": len(keys), "n_ids": int(lengths.sum()),
            "payload": b"".join(payloads), "keys": values.tobytes(), "null_keys": nulls, "levels": [np.packbits(x).tobytes() for x in levels],
            "fingerprints": fingerprint(unique)[by_slot].tobytes(), "starts": starts[by_slot].tobytes(), "lengths": lengths[by_slot].tobytes()}


class OpenShard:
    """A shard read back: finds documents through its index. The ranks of the index are counted once, on opening."""

    def __init__(self, row: dict):
        self.payload, self.row = row["payload"], row
        levels, left = [], row["n_docs"]
        for bits in row["levels"]:
            levels.append(np.unpackbits(np.frombuffer(bits, np.uint8), count=max(SPREAD * left, 8)).astype(bool))
            left -= int(levels[-1].sum())
        self.ranks = ranked(levels)
        self.fingerprints = np.frombuffer(row["fingerprints"], np.uint32)
        self.starts, self.lengths = (np.frombuffer(row[c], np.int64) for c in ("starts", "lengths"))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each numbered key was written, and its ids' first position and number."""
        slot = slots(keys, self.ranks)
        there = (slot >= 0) & (self.fingerprints[slot] == fingerprint(keys))
        return there, self.starts[slot], self.lengths[slot]

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Key, position and ids of every document, in key order."""
        keys, nulls = np.frombuffer(self.row["keys"], np.int64), self.row["null_keys"]
        there, starts, lengths = self.find(copy_keys(keys, nulls))
        if not there.all():
            raise ValueError("the shard's index does not fit its keys")
        for n, (key, start, length) in enumerate(zip(keys.tolist(), starts.tolist(), lengths.tolist())):
            yield None if n < nulls else key, start, self.payload[4 * start:4 * (start + length)]

    def copies_of(self, key: int) -> Iterator[bytes]:
        """Ids of each copy of a document."""
        for copy in range(len(self.starts)):
            there, start, length = self.find(numbered(np.array([key]), np.array([copy])))
            if not there[0]:
                return
            yield self.payload[4 * int(start[0]):4 * int(start[0] + length[0])]


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every row of ``docs``, append ``end_id``, and write shards in ascending order of the bigint ``key``."""
    ordered = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).withColumn("tie", F.xxhash64("text"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part, seq = kept_by_worker(Encoder, tokenizer_file).encode, TaskContext.get().partitionId(), 0
        keys, payloads, size = [], [], 0
        for batch in batches:
            for doc, doc_text in zip(batch.column("key").to_pylist(), batch.column("text")):
                keys.append(doc)
                payloads.append(encode_text(doc_text.as_py()) + end)
                size += len(payloads[-1])
                if size >= SHARD_BYTES:
                    yield pa.RecordBatch.from_pylist([shard(part, seq, keys, payloads)], schema)
                    keys, payloads, size, seq = [], [], 0, seq + 1
        if keys:
            yield pa.RecordBatch.from_pylist([shard(part, seq, keys, payloads)], schema)

    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))
    (ordered.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
     .mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards under ``path``: its key, ``start`` (ids of all documents before
    it), ``n_tokens``, the CRC-32 ``checksum`` of its ids, and the ``ids`` as written."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before_part = parts.select("part", F.coalesce(F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_part"))
    before_shard = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Stored, the few bytes per shard have a known size, so that Spark need not shuffle the ids to join them.
    bases = Scratch(spark).store(shards.select("part", "seq", before_shard.alias("before_shard")).join(before_part, "part").select(
        "part", "seq", (F.col("before_part") + F.col("before_shard")).alias("base")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                found = [(row["part"], row["seq"], key, start, len(ids) // 4, zlib.crc32(ids), ids) for key, start, ids in OpenShard(row).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    columns = "part int, seq int, key bigint, start bigint, n_tokens bigint, checksum bigint, ids binary"
    schema = to_arrow_schema(StructType.fromDDL(columns))
    read = shards.mapInArrow(documents, columns)
    return read.join(bases, ["part", "seq"]).select("key", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "checksum", "ids")


def read_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``key`` and ``ids`` of every copy of the documents with the given ``keys``.

    Only shards whose range of keys holds one of them are read, and each is asked through its index."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    within = lambda key: (F.coalesce("first_key", F.lit(-2**63)) <= key) & (F.col("last_key") >= key)
    places = shards.where(reduce(or_, map(within, keys), F.lit(False))).select("part", "seq").collect()
    held = shards.where(reduce(or_, ((F.col("part") == r["part"]) & (F.col("seq") == r["seq"]) for r in places), F.lit(False)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                opened = OpenShard(batch.slice(at, 1).to_pylist()[0])
                found = [(key, ids) for key in keys for ids in opened.copies_of(key)]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([i for _, i in found], pa.binary())], names=["key", "ids"])

    return held.mapInArrow(look_up, "key bigint, ids binary")


def token_shard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, read them back, and give each document's place and checksum."""
    path = f"{Scratch(spark).root}/shards"
    write_token_shards(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_shards(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.col("checksum").alias("ids_crc32"))
