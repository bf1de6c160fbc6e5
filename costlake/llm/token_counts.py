"""Count the tokens of texts exactly as a SentencePiece BPE model gives them.

Counts of text fragments are remembered and added up. No piece of the vocabulary goes on
past a space or a line feed, so after either the tokenizer is back in a known state, and a
fragment between two of them always emits the same number of tokens. The model itself counts each
fragment on first use.

A long text is cut into chunks anywhere. A chunk's state map is its first and last, possibly
incomplete, fragment and the tokens emitted between them. Two maps compose into one by counting
the fragment that their cut had split; neighbours compose, within one task, until one map is left.

Defined results: null and empty texts have no tokens. Columns of the counted table are returned
as they are, whatever their names.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.common import as_row, kept_by_worker, read_table

CHUNK = 65_536
#: Transitions kept by one task.
REMEMBERED_FRAGMENTS = 600_000
#: A fragment starts with the line feed or the spaces before it.
FRAGMENT = re.compile(r"\n|[^ \n]+| +[^ \n]*")

StateMap = tuple[str, int, str | None]


class Transducer:
    """Tokens emitted per fragment. A fragment keeps the space or line feed that it follows."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        crossing = [p for p in pieces if "\n" in p or "▁" in p.lstrip("▁")]
        if crossing:
            raise ValueError(f"pieces go on past a space or line feed, for instance {crossing[0]!r}")
        self.emitted: dict[str, int] = {}

    def fill(self, fragments: list[str]) -> None:
        """Add the missing transitions, counted behind a line feed, whose own two tokens are known."""
        if len(self.emitted) > REMEMBERED_FRAGMENTS:
            self.emitted.clear()
        missing = list(set(fragments).difference(self.emitted))
        tokens = self.model.encode(["\n" + f for f in missing], num_threads=1)
        self.emitted.update((f, len(t) - 2) for f, t in zip(missing, tokens))

    def count(self, fragments: list[str]) -> int:
        try:
            return sum(map(self.emitted.__getitem__, fragments))
        except KeyError:
            self.fill(fragments)
            return sum(map(self.emitted.__getitem__, fragments))

    def state_map(self, fragments: list[str], emitted: int = 0) -> StateMap:
        """First fragment, tokens of those between, last fragment (None if there is only one)."""
        if len(fragments) < 2:
            return "".join(fragments), emitted, None
        return fragments[0], emitted + self.count(fragments[1:-1]), fragments[-1]

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        """The map of two neighbouring chunks: the fragments at their cut are read again as one."""
        (first, n, last), (head, m, tail) = a, b
        at_cut = FRAGMENT.findall((first if last is None else last) + head)
        return self.state_map([first] * (last is not None) + at_cut + [tail] * (tail is not None), n + m)

    def tokens(self, text: str | None) -> int:
        if not text:
            return 0
        text = " " + text.replace("▁", " ")
        maps = [self.state_map(FRAGMENT.findall(text[at:at + CHUNK])) for at in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[at:at + 2]) if at + 1 < len(maps) else maps[at] for at in range(0, len(maps), 2)]
        first, n, last = maps[0]
        return n + self.count([first] if last is None else [first, last])


def count_tokens(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with ``n_tokens``."""
    packed = docs.select(as_row(docs).alias("row"), F.col(text).alias("counted"), F.lit(0).cast("bigint").alias("n_tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = kept_by_worker(Transducer, model_file)
        for batch in batches:
            counts = [transducer.tokens(t) for t in batch.column("counted").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counts, pa.int64())], names=["row", "n_tokens"])

    return packed.mapInArrow(count, packed.drop("counted").schema)


def token_count_job(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("row.doc_id", "row.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
