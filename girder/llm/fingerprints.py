"""Fingerprints of documents by consistent weighted sampling.

A document is a set of words, each weighted by how often it occurs. For every
sample number a word gets gamma-distributed values that depend on the word
alone, and the word with the smallest resulting rank is the sample, together
with the step on the scale of weights that it reached. Two documents then have
a sample in common as often as their generalised Jaccard similarity says: the
sum of the smaller weights over the sum of the larger ones.

Everything is a column expression. Word counts come from the sorted word
hashes of a row, so that no word ever leaves the task of its document; only
the samples are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A likeness from n samples has a standard error of at most 0.5 / sqrt(n), here 0.1.
#: From 25 samples on, the steps have over 100 columns, and Spark compiles it as functions small enough for the JVM's own compiler.
SAMPLES = 25
SEPARATORS = r"[\x20\x09-\x0D]+"
#: A 64-bit hash gives three uniform numbers of 21 bits.
PART = 21


def word_counts(text: Column) -> Column:
    """Array of (word hash, count) of a text; each count is the length of a run of equal sorted hashes."""
    hashes = F.sort_array(F.transform(F.filter(F.split(text, SEPARATORS), lambda w: w != ""), lambda w: F.xxhash64(w)))
    run_ends = lambda h: F.filter(F.transform(h, lambda x, i: F.struct(x.alias("word"), F.when(F.get(h, i + 1).eqNullSafe(x), 0).otherwise(i + 1).alias("end"))), lambda x: x.end > 0)
    counted = lambda e: F.transform(e, lambda x, i: F.struct(x.word.alias("word"), (x.end - F.coalesce(F.get(e, i - 1).end, F.lit(0))).alias("weight")))
    # A transform over an array of one element names a value that is used twice.
    return _let(hashes, lambda h: _let(run_ends(h), counted))


def _let(value: Column, use) -> Column:
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _uniform(bits: str, part: int) -> Column:
    return ((F.shiftrightunsigned(bits, PART * part).bitwiseAND((1 << PART) - 1)) + 0.5) / float(1 << PART)


def step_mark(bits: Column, step: Column) -> Column:
    """30 bits that stand for a word's hash and the step that it reached.

    The hash is cut before the sum: a whole one may lie so near the largest long that adding to it fails.
    """
    low = (1 << 30) - 1
    return (bits.bitwiseAND(low) + step * 0x9E3779B1).bitwiseAND(low)


def weighted_samples(terms: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples``, an array with one long per sample, from rows of ``keys``, ``word`` (long) and ``weight``.

    A group without words gets zeros. Each sample packs the rank of the
    winning word in its high bits and the word's reached step in its low ones,
    so that the smallest number is the sample.
    """
    n = range(samples)
    df = terms.withColumn("log_weight", F.log("weight"))
    df = df.select(*keys, "word", "log_weight", *(F.xxhash64("word", F.lit(i)).alias(f"a{i}") for i in n))
    df = df.select("*", *(F.xxhash64(f"a{i}").alias(f"b{i}") for i in n))
    df = df.select(
        *keys, "log_weight", *(f"a{i}" for i in n),
        *((-F.log(_uniform(f"a{i}", 0) * _uniform(f"a{i}", 1))).alias(f"scale{i}") for i in n),
        *(F.log(-F.log(_uniform(f"b{i}", 0) * _uniform(f"b{i}", 1))).alias(f"luck{i}") for i in n),
        *(_uniform(f"b{i}", 2).alias(f"shift{i}") for i in n),
    )
    df = df.select("*", *(F.floor(F.col("log_weight") / F.col(f"scale{i}") + F.col(f"shift{i}")).alias(f"step{i}") for i in n))

    def packed(i: int) -> Column:
        rank = F.col(f"luck{i}") - F.col(f"scale{i}") * (F.col(f"step{i}") - F.col(f"shift{i}") + 1)
        return F.shiftleft(F.floor((rank + 200) * float(1 << 24)), 30) + step_mark(F.col(f"a{i}"), F.col(f"step{i}"))

    return df.groupBy(*keys).agg(*(F.min(packed(i)).alias(f"s{i}") for i in n)).select(*keys, F.array(*(F.coalesce(f"s{i}", F.lit(0)) for i in n)).alias("samples"))


def fingerprints(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), samples: int = SAMPLES) -> DataFrame:
    """``keys``, ``n_chars`` and ``samples`` for each distinct combination of keys and text.

    A null text counts as empty. Texts without words share one fingerprint of zeros.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(*keys, F.xxhash64(text).alias("text_hash"), F.char_length(text).cast("long").alias("n_chars"), word_counts(text).alias("words"))
    terms = words.select(*keys, "text_hash", "n_chars", F.explode_outer("words").alias("term")).select(*keys, "text_hash", "n_chars", "term.word", "term.weight")
    return weighted_samples(terms, [*keys, "text_hash", "n_chars"], samples).drop("text_hash")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, an estimate of the generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(samples: Column, n: int = SAMPLES) -> Column:
    """The fingerprint as hexadecimal digits, 16 per sample."""
    return reduce(F.concat, (F.lpad(F.hex(F.get(samples, F.lit(i))), 16, "0") for i in range(n)))
