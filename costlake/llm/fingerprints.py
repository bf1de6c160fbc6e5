"""I-Match document fingerprints, with DataFrame functions only.

Very common terms say nothing about a document and very rare ones are often typing errors, so
only terms within a band of inverse document frequency count. The distinct terms of a document
that lie in the band are sorted and hashed, once over the whole lexicon and once for each of
several random subsets of it. One changed term alters the hashes of the subsets that hold it
and leaves the others alone, so the share of equal hashes tells how alike two documents are.
Subsets come in several densities, so that long and short texts each have some with few terms.

The lexicon can be sent to every task: a term in it occurs in at least ``rarest`` of all distinct
texts, so it can have no more than (distinct terms of a mean text) / ``rarest`` terms. Copies of a
text count once, or the words of a text that is copied often would all seem common.

Defined results: a text without a term in the band, say in a rare language, is known by all its
terms. Null texts and those without any term have a fingerprint of empty hashes; two such are alike
(1.0). Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.llm.common import ascii_lower, bit_array, holds

#: Shares of all distinct texts between which a term's document frequency must lie.
RAREST, MOST_COMMON = 0.001, 0.2
#: A random subset keeps one in 2^n terms of the lexicon. Each density has so many subsets.
DENSITIES, SUBSETS_EACH = (3, 5, 7, 9), 16


def terms(text: Column) -> Column:
    """Hashes of a text's distinct terms."""
    words = F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    return F.transform(F.array_distinct(words), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST, most_common: float = MOST_COMMON) -> Column:
    """The hashes of all terms in the band, as a bit array.

    Document frequencies are counted over the distinct texts of ``docs``. Only texts whose hash
    shares its bit with that of a repeated text are compared, so that most of them stay where they are.
    """
    texts = docs.select(F.xxhash64(text).alias("same"), F.col(text).alias("text"))
    copies = texts.groupBy("same").count()
    total, repeated = copies.count(), holds(bit_array(copies.where("count > 1"), "same"), F.col("same"))
    distinct = texts.where(~repeated).union(texts.where(repeated).dropDuplicates(["same"]))
    frequency = distinct.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    kept = frequency.where(F.col("count").between(max(2, rarest * total), max(2, most_common * total)))
    return bit_array(kept, "term")


def fingerprint(text: Column, known: Column) -> Column:
    """One 32-bit hash for the whole lexicon and for each random subset; null where no term is left.

    Without a term in the band, all terms of the text count.
    """
    def subsets(kept: Column) -> Column:
        drawings = F.array(*[redrawn(kept, n) for n in range(SUBSETS_EACH)])
        return F.concat(F.array(hashed(kept)), F.flatten(F.transform(drawings, lambda drawn: thinned(drawn, DENSITIES))))

    def telling(every: Column) -> Column:
        return F.transform(F.array(F.filter(every, lambda t: holds(known, t))), lambda kept: F.sort_array(F.when(F.size(kept) > 0, kept).otherwise(every)))[0]

    return F.transform(F.transform(F.array(terms(text)), telling), subsets)[0]


def hashed(some: Column) -> Column:
    return F.when(F.size(some) > 0, F.hash(some))


def thinned(drawn: Column, densities: tuple[int, ...]) -> Column:
    """Hashes of the subsets at each density; the sparser ones are drawn from the denser."""
    if not densities:
        return F.array().cast("array<int>")
    left = F.filter(drawn, lambda t: t.bitwiseAND(F.lit(2 ** densities[0] - 1)) == 0)
    return F.transform(F.array(left), lambda some: F.concat(F.array(hashed(some)), thinned(some, densities[1:])))[0]


def redrawn(hashes: Column, seed: int) -> Column:
    return F.transform(hashes, lambda t: F.hash(t, F.lit(seed)))


def as_text(hashes: Column) -> Column:
    """Eight characters per hash; dashes where a subset holds none of the terms."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.lpad(F.right(F.hex(h), F.lit(8)), 8, "0"), F.lit("-" * 8))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that hold terms of either document, 0 to 1."""
    pairs = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    return F.coalesce(F.try_divide(F.size(F.filter(pairs, lambda p: p["a"].eqNullSafe(p["b"]))), F.size(pairs)), F.lit(1.0)).cast("double")
