"""Helpers shared by the corpus operators: reading tables and keeping intermediate results."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.session import checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Size of a bit array, which is sent to every task.
BITS = 2**23


@functools.lru_cache(maxsize=1)
def kept_by_worker(make: Callable[..., Any], *args: Hashable) -> Any:
    """``make(*args)``, kept by a Python worker for its next tasks until one of them keeps something else.

    Workers outlive their jobs. So the next operator's tables replace those of the last one instead of
    lying beside them."""
    return make(*args)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that offsets and other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def as_row(df: DataFrame) -> Column:
    """All columns as one struct, so that added columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def place_of(value: Column) -> tuple[Column, Column]:
    """The word and the bit that stand for a hash in a bit array."""
    place = F.pmod(value, F.lit(BITS))
    return F.shiftright(place, 6).cast("int"), place.bitwiseAND(F.lit(63)).cast("int")


def bit_array(rows: DataFrame, name: str) -> Column:
    """The hashes in column ``name`` as a constant array of ``BITS`` bits, indexed by the low bits of a hash."""
    word, bit = place_of(F.col(name))
    ones = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    words = {r["word"]: r["bits"] for r in rows.groupBy(word.alias("word")).agg(F.bit_or(ones).alias("bits")).collect()}
    return F.split(F.lit(",".join(str(words.get(n, 0)) for n in range(BITS // 64))), ",").cast("array<bigint>")


def holds(bits: Column, value: Column) -> Column:
    """Whether a bit array has a hash, or another one with the same low bits."""
    word, bit = place_of(value)
    return F.call_function("shiftrightunsigned", F.get(bits, word), bit).bitwiseAND(F.lit(1)) != 0


class Scratch:
    """Intermediate tables in the folder all executors share (``spark.checkpoint.dir``).

    Unlike cached blocks these survive the loss of an executor, and they cut the lineage of
    iterative jobs. Only a local session without that setting gets a temporary folder. ``drop``
    removes a table once nothing reads it any more; it only knows tables stored by this object.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        local = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
        configured = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        fallback = tempfile.mkdtemp(prefix="run-") if local and not configured else None
        self.root = f"{checkpoint_dir(spark, fallback)}/corpus-{uuid.uuid4().hex}"
        self.paths: dict[int, str] = {}
        self.live: dict[str, DataFrame] = {}
        self.tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it read back."""
        self.tables += 1
        path = f"{self.root}/{self.tables}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = path
        self.live[path] = stored
        return stored

    def drop(self, *stored: DataFrame) -> None:
        for df in stored:
            self.remove(self.paths[id(df)])

    def remove(self, path: str) -> None:
        self.paths = {k: p for k, p in self.paths.items() if p != path}
        self.live.pop(path)
        at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)

    def keep_only(self, *stored: DataFrame) -> None:
        """Remove all tables but the given ones."""
        for path in set(self.paths.values()) - {self.paths[id(df)] for df in stored}:
            self.remove(path)
