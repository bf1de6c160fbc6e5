"""Prepare the documents table for training: identify, de-duplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, folder) and returns the documents it keeps with their own columns,
which are written as Parquet and read again for the next stage. The last stage returns the encoded
documents. ``folder`` holds the tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.common import Scratch, read_table
from costlake.llm.decontamination import decontaminate
from costlake.llm.language import identify_languages, train_languages
from costlake.llm.mixing import mix_sources, repeated
from costlake.llm.near_duplicates import one_per_group
from costlake.llm.token_shards import read_token_shards, write_token_shards

#: Sources in turn are worth so much more than their size. With half as much again to hand out as
#: there is, no source falls below one full repetition.
PREFERENCES = (1.5, 1.25, 1.0)
#: Rows that Python workers get at a time take about so much memory, however long the texts are. Each
#: batch exists several times on its way, for every core of an executor.
BATCH_BYTES = 8 * 2**20


def small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage, run in a session that hands texts to Python in batches of ``BATCH_BYTES``."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, folder)

    return run_stage


@small_batches
def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with text in some language; those without a letter go, whether or not any text is labelled."""
    model = train_languages(docs)
    if not model["langs"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model).where("score > 0").select("row.*")


@small_batches
def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return one_per_group(docs)


@small_batches
def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix of one and a half times the words: every document once, preferred sources up to twice."""
    preference = F.element_at(F.array(*map(F.lit, PREFERENCES)), (F.col("rank") % len(PREFERENCES) + 1).cast("int"))
    return repeated(mix_sources(docs, weight=preference * F.greatest("source_size", F.lit(1))))


@small_batches
def as_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix as token ids, written to binary shards and read back: place, length and ids per document."""
    path = f"{Scratch(spark).root}/shards"
    write_token_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_shards(spark, path).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("source mix", mixed_by_source),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents table."""
    scratch = Scratch(spark)
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        kept = scratch.store(stage(spark, docs, folder))
        scratch.keep_only(kept)
        docs = kept
    return docs
