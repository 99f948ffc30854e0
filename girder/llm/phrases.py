"""Collocations: phrases whose words occur together more often than apart.

The texts of a language are cut into shards. Each shard is a sequence of word
ids with an FM-index: its Burrows-Wheeler transform, and the same for the
mirrored sequence. An interval of the index stands for all places of a phrase.
Extending it by a word to the left or right gives the longer phrase's interval,
so that all phrases up to a depth are counted without listing their places.
Counts are then added up over the shards.

A phrase cannot occur more often than its parts. So words are counted first,
then pairs of frequent words, then phrases of three words whose pairs are both
frequent, and so on. What is frequent travels to the shards as bit maps of fixed
size. A phrase that they let through by mistake is still counted exactly, and
dropped then.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import count
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from girder.llm.hashing import PIECE, mix, word_hashes
from girder.sources.intermediate import stored

#: Words gathered from a partition, over all languages, before their shards are closed.
SHARD_WORDS = 1 << 19
#: A byte that no UTF-8 text has stands for the border between two pieces of text.
BORDER = b"\xff"
BREAKS = rb"[.,;:!?\x0A-\x0D]"
NEXT_BREAK = re.compile(BREAKS)
BREAK_TABLE = bytes(0xFF if NEXT_BREAK.fullmatch(bytes([b])) else b for b in range(256))
FILTER_BITS = 1 << 26
#: Bits of a map whose counts travel in one row.
BUCKET = 1 << 16
SHARD_TYPES = {"lang": pa.string(), "words": pa.list_(pa.string()), "bits": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "vocabulary": pa.binary(), "ids": pa.binary()}
#: A phrase's places in a language's list are settled in so many slices first.
SLICES = 16


class Shard:
    """A growing sequence of word ids; id 0 is the border between pieces."""

    def __init__(self):
        self.number = defaultdict(count().__next__, {})
        self.ids = array("i", [self.number[BORDER]])

    def add(self, text: bytes) -> int:
        """Append a text and return its number of words. Memory follows its longest piece."""
        before, at, text = len(self.ids), 0, text.lower().translate(BREAK_TABLE)
        while at < len(text):
            stop = text.find(BORDER, at + PIECE)
            stop = stop if stop >= 0 else len(text)
            self.ids.extend(map(self.number.__getitem__, text[at:stop].replace(BORDER, b" \xff ").split()))
            self.ids.append(0)
            at = stop
        return len(self.ids) - before


class SortedSide:
    """The Burrows-Wheeler transform of a sequence whose places are sorted by their first ``depth`` ids."""

    def __init__(self, ids: np.ndarray, depth: int):
        n, rank, width = len(ids), ids.astype(np.int64), 1
        order = np.argsort(rank)
        while width < depth:
            # Ranks of twice as many ids come from pairs of ranks.
            pair = rank * (int(rank.max()) + 1) + np.roll(rank, -width)
            order = np.argsort(pair)
            rank[order] = np.cumsum(np.append(False, pair[order[1:]] != pair[order[:-1]]))
            width *= 2
        self.size, self.before = n, ids[order - 1]
        self.places = np.sort(self.before * np.int64(n) + np.arange(n))

    def extended(self, word: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Where the interval that starts at ``low`` starts once ``word`` stands before it."""
        return np.searchsorted(self.places, word * np.int64(self.size) + low)


class PhraseIndex:
    """A bidirectional FM-index over word ids. Phrases are rows of (words, low, mirrored low, size)."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids, self.depth, self.totals = ids, depth, np.bincount(ids)

    @cached_property
    def forward(self) -> SortedSide:
        return SortedSide(self.ids, self.depth)

    @cached_property
    def mirrored(self) -> SortedSide:
        return SortedSide(self.ids[::-1], self.depth)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All single words but the border."""
        low = np.cumsum(self.totals) - self.totals
        return np.arange(1, len(low))[:, None], low[1:], low[1:], self.totals[1:]

    def extend(self, phrases: tuple, left: bool, allowed: Callable[[np.ndarray], np.ndarray]) -> tuple:
        """All phrases with one more word on one side, if ``allowed`` for what they are without the word at their other end."""
        words, low, mirrored, size = phrases
        side = self.forward if left else self.mirrored
        near, far = (low, mirrored) if left else (mirrored, low)
        owner = np.repeat(np.arange(len(size)), size)
        starts = np.cumsum(size) - size
        key = owner * len(self.totals) + side.before[np.repeat(near - starts, size) + np.arange(len(owner))]
        key.sort()
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
        owner, added = np.divmod(key[first], len(self.totals))
        # In the mirror image the new phrases follow each other in the old one's interval.
        beyond, sizes = far[owner] + first - starts[owner], np.diff(np.append(first, len(key)))
        stays = np.flatnonzero(added > 0)
        join = lambda some, kept: np.hstack((added[some, None], kept) if left else (kept, added[some, None]))
        stays = stays[allowed(join(stays, words[owner[stays], :-1] if left else words[owner[stays], 1:]))]
        longer = join(stays, words[owner[stays]])
        owner, added, beyond, sizes = owner[stays], added[stays], beyond[stays], sizes[stays]
        within = side.extended(added, near[owner])
        return (longer, within, beyond, sizes) if left else (longer, beyond, within, sizes)


def word_keys(lang: str, vocabulary: bytes) -> np.ndarray:
    """One 64-bit key per word of a language, from its words joined by blanks."""
    return mix(word_hashes(vocabulary) + word_hashes(b"lang:" + lang.encode().hex().encode()))


def shards(docs: DataFrame) -> DataFrame:
    """One row per shard: lang, words, their bits and counts, and ``vocabulary`` and ``ids``, the words and the sequence compressed.

    No text moves to another task.
    """

    def closed(open_shards: dict[str, Shard]) -> pa.RecordBatch:
        rows = []
        for lang, shard in open_shards.items():
            words, ids = list(shard.number)[1:], np.array(shard.ids, np.int32)
            vocabulary = b" ".join(words)
            counts = np.bincount(ids, minlength=len(words) + 1)[1:]
            rows.append((lang, vocabulary.decode().split(" ") if words else [], bits_of(word_keys(lang, vocabulary)), counts, compress(vocabulary, 1), compress(ids, 1)))
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), SHARD_TYPES.values())], names=list(SHARD_TYPES))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = defaultdict(Shard), 0
        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                size += found[lang.as_py()].add(text.as_py())
                if size >= SHARD_WORDS:
                    yield closed(found)
                    found, size = defaultdict(Shard), 0
        if found:
            yield closed(found)

    rows = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return stored(rows.mapInArrow(gather, "lang string, words array<string>, bits array<long>, counts array<long>, vocabulary binary, ids binary"))


def bits_of(keys: np.ndarray) -> np.ndarray:
    """The bit of each key in a map. Counts are added up per bit, which moves less and has a bound; keys that share a bit only let more phrases through."""
    return (keys.view(np.uint64) % np.uint64(FILTER_BITS)).astype(np.int64)


def bit_map(frequent: DataFrame) -> np.ndarray:
    """A map of ``FILTER_BITS`` bits with all bits in column ``bit``. Its size doesn't depend on the data."""
    bit = F.col("bit") + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        # Buckets hold 32768 bits each and are counted from 1.
        bits[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


class BitCounts:
    """Occurrences per bit of a map, in memory of fixed size. Counts end at ``enough``, which also stands for anything above."""

    def __init__(self, enough: int):
        self.enough, self.kind = enough, np.min_scalar_type(enough)
        self.buckets: dict[int, np.ndarray] = {}

    def _raise(self, bucket: int, places: np.ndarray, n: np.ndarray) -> None:
        counts = self.buckets.setdefault(bucket, np.zeros(BUCKET, self.kind))
        counts[places] = np.minimum(counts[places] + n.astype(np.int64), self.enough)

    def add(self, bits: np.ndarray, n: np.ndarray) -> None:
        """Count ``n`` more occurrences of each bit; bits may repeat."""
        order = np.argsort(bits)
        bits = bits[order]
        first = np.flatnonzero(np.diff(bits, prepend=-1))
        bits, n = bits[first], np.add.reduceat(n[order], first) if len(first) else n
        borders = np.searchsorted(bits, np.arange(0, FILTER_BITS + 1, BUCKET))
        for bucket in np.flatnonzero(np.diff(borders)).tolist():
            here = slice(borders[bucket], borders[bucket + 1])
            self._raise(bucket, bits[here] - bucket * BUCKET, n[here])

    def add_packed(self, b: pa.RecordBatch) -> None:
        for bucket, gaps, n in zip(b["bucket"].to_pylist(), b["gaps"], b["counts"]):
            places = np.cumsum(np.frombuffer(decompress(gaps.as_buffer()), np.uint16), dtype=np.int64)
            self._raise(bucket, places, np.frombuffer(decompress(n.as_buffer()), self.kind))

    def packed(self) -> Iterator[pa.RecordBatch]:
        """One row per bucket: the gaps between its counted bits, and their counts."""
        for bucket, counts in self.buckets.items():
            places = np.flatnonzero(counts)
            gaps = np.diff(places, prepend=0).astype(np.uint16)
            yield pa.record_batch({"bucket": pa.array([bucket], pa.int32()), "gaps": pa.array([compress(gaps, 1)]), "counts": pa.array([compress(counts[places], 1)])})

    def frequent(self) -> Iterator[pa.RecordBatch]:
        for bucket, counts in self.buckets.items():
            yield pa.record_batch({"bit": pa.array(np.flatnonzero(counts == self.enough) + bucket * BUCKET, pa.int64())})


def has_bits(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = bits_of(keys)
    return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1


def phrase_keys(keys: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """One 64-bit key per phrase, from the keys of the words from id 1 on."""
    key = keys[phrases[:, 0] - 1]
    for column in phrases.T[1:]:
        key = mix(key) + keys[column - 1]
    return key


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, n) of all words and phrases with ``least`` occurrences, and (lang, n_words).

    Phrases are words joined by one space.
    """
    parts = shards(docs)
    vocabulary = parts.select("lang", F.explode(F.arrays_zip("words", "bits", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("phrase")).agg(F.sum("w.counts").alias("n"), F.max("w.bits").alias("bit"))
    words = stored(vocabulary.where(F.col("n") >= least))
    totals = parts.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("lang").agg(F.sum("n").alias("n_words"))

    #: What is frequent among words, pairs and so on.
    known = [bit_map(words)]

    def indexes(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[str, PhraseIndex, np.ndarray, np.ndarray]]:
        """Language and index of each shard, in which rare words are borders, with the words and keys of the ids from 1 on."""
        for b in batches:
            for lang, vocabulary, ids in zip(b["lang"], b["vocabulary"], b["ids"]):
                lang, vocabulary = lang.as_py(), decompress(vocabulary.as_buffer())
                keys = word_keys(lang, vocabulary)
                frequent = has_bits(known[0], keys)
                sequence = np.append(0, np.cumsum(frequent) * frequent).astype(np.int32)[np.frombuffer(decompress(ids.as_buffer()), np.int32)]
                # Several borders in a row do the work of one.
                sequence = sequence[np.append(True, (sequence[1:] > 0) | (sequence[:-1] > 0))]
                yield lang, PhraseIndex(sequence, depth), np.array(vocabulary.decode().split(" "), object)[: len(keys)][frequent], keys[frequent]

    def longer_phrases(index: PhraseIndex, keys: np.ndarray, length: int) -> Iterator[tuple]:
        """The phrases of two words, three and so on up to ``length`` whose parts are all frequent."""
        found = index.words()
        for size in range(2, length + 1):
            found = index.extend(found, size < longest, lambda part: has_bits(known[size - 2], phrase_keys(keys, part)))
            yield found

    def count_keys(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = BitCounts(least)
            for _, index, _, keys in indexes(batches, length):
                *_, (phrases, _, _, sizes) = longer_phrases(index, keys, length)
                counts.add(bits_of(phrase_keys(keys, phrases)), sizes)
            yield from counts.packed()

        return run

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = BitCounts(least)
        for b in batches:
            counts.add_packed(b)
        yield from counts.frequent()

    sequences = parts.select("lang", "vocabulary", "ids")
    for length in range(2, longest):
        counts = sequences.mapInArrow(count_keys(length), "bucket int, gaps binary, counts binary")
        known.append(bit_map(counts.repartition("bucket").mapInArrow(add_up, "bit long")))

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, index, words, keys in indexes(batches, longest):
            for ids, _, _, sizes in longer_phrases(index, keys, longest):
                frequent = has_bits(known[ids.shape[1] - 1], phrase_keys(keys, ids)) if ids.shape[1] < longest else slice(None)
                phrases = [" ".join(p) for p in words[ids[frequent] - 1]]
                yield pa.record_batch({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.string()), "length": pa.array(np.full(len(phrases), ids.shape[1], np.int32)), "n": pa.array(sizes[frequent].astype(np.int64))})

    counted = sequences.mapInArrow(count_phrases, "lang string, phrase string, length int, n long").groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))
    single = words.select("lang", "phrase", F.lit(1).alias("length"), "n")
    return stored(single.union(counted.where(F.col("n") >= least))), totals


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, best: int | None = 2000) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are read in small letters (A to Z), in pieces between punctuation
    marks and line ends. A phrase of two words or more with ``a`` >= ``least``
    occurrences is cut where the score floor(2000000 * a / (l + r)) is lowest,
    ``l`` and ``r`` being the occurrences of the two parts. It is left out if
    a longer phrase that holds it has ``covered`` percent of its occurrences.
    ``n`` counts all words of the language; documents without one are ``und``,
    null texts have no words. ``best`` limits each language's list; None keeps all.
    """
    frequent, totals = frequent_phrases(docs, longest, least)
    phrases = frequent.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    # A phrase inside a longer one is also inside one that is a single word longer and no rarer.
    inside = phrases.where("length > 2").select("lang", F.explode(F.array(part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1))).alias("phrase"), F.col("a").alias("longer"))
    holders = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(holders, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "length", "a", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("rest"))
    first, rest = (frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(out)) for name, out in (("first", "l"), ("rest", "r")))
    score = F.expr("(CAST(a AS DECIMAL(28, 0)) * 2000000BD) DIV CAST(l + r AS DECIMAL(28, 0))")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = lowest.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
    for groups in (["lang", "slice"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("long"))
        ranked = ranked if best is None else ranked.where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
