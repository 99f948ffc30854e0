"""Language identification by hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. The vector of
three letters in a row is the product of their vectors, rotated by place. A
text is the sum of these vectors over all its letters, and so is a language
over its texts. The language whose sum points most nearly the same way wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girder.llm.batches import with_computed
from girder.llm.hashing import distinct, mix

DIMENSIONS = 1024
UNKNOWN = "und"
#: Letters turned into vectors at once.
PIECE = 1 << 19
PLACE, LETTER = np.uint64(21), np.uint64((1 << 21) - 1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def trigrams(text: str) -> np.ndarray:
    """Packed runs of three letters of the text in small letters; each run of other characters counts as one blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _letters().take(codes)
    codes = np.where(letter, codes, 0)[np.concatenate(([True], letter[1:] | letter[:-1]))].astype(np.uint64)
    return codes[:-2] << PLACE + PLACE | codes[1:-1] << PLACE | codes[2:] if letter.any() else np.zeros(0, np.uint64)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    bits = mix(codes[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * np.int8(2) - np.int8(1)


def text_vectors(grams: list[np.ndarray]) -> np.ndarray:
    """The summed vector of each text, from its trigrams."""
    found = distinct(np.concatenate(grams))
    vectors = np.ones((len(found), DIMENSIONS), np.int8)
    for place in range(3):
        codes = found >> PLACE * np.uint64(place) & LETTER
        own = distinct(codes)
        vectors *= np.roll(letter_vectors(own), place, axis=1)[np.searchsorted(own, codes)]
    counts = np.stack([np.bincount(np.searchsorted(found, g), minlength=len(found)) for g in grams]).astype(np.float32)
    return counts @ vectors.astype(np.float32)


def vectors_of(texts: list[str]) -> np.ndarray:
    """Summed vectors of texts of any length; zero where a text has no letter."""
    out = np.zeros((len(texts), DIMENSIONS))
    rows, grams, size = [], [], 0
    for i, text in enumerate(texts):
        whole = trigrams(text)
        for start in range(0, len(whole), PIECE):
            rows.append(i)
            grams.append(whole[start : start + PIECE])
            size += len(grams[-1])
            if size >= PIECE or len(rows) >= 256:
                np.add.at(out, rows, text_vectors(grams))
                rows, grams, size = [], [], 0
    if rows:
        np.add.at(out, rows, text_vectors(grams))
    return out


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """One unit vector per value of ``lang``, from all rows with a text and a language.

    Only sums leave a task: one vector per language.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for b in batches:
            langs, vectors = np.array(b["lang"].to_pylist(), object), vectors_of(b["text"].to_pylist())
            for lang in set(langs):
                total[lang] = total.get(lang, 0) + vectors[langs == lang].sum(axis=0)
        yield pa.record_batch({"lang": pa.array(total.keys(), pa.string()), "total": pa.array([v.astype(np.int64) for v in total.values()], pa.list_(pa.int64()))})

    partial = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text").mapInArrow(sums, "lang string, total array<long>")
    summed = partial.select("lang", F.posexplode("total").alias("place", "part")).groupBy("lang", "place").agg(F.sum("part").alias("part")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "part"))).alias("total"))
    profiles = {row.lang: np.array([x.part for x in row.total], float) for row in summed.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with the winning profile (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there are no profiles. Ties go to the first name.
    """
    names, matrix = [*profiles, UNKNOWN], np.array([*profiles.values(), np.zeros(DIMENSIONS)])

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        vectors = vectors_of([t or "" for t in texts.to_pylist()])
        lengths = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ matrix.T / np.maximum(lengths, 1e-9)[:, None]
        best = np.where(lengths > 0, cosines[:, : max(1, len(profiles))].argmax(axis=1), len(profiles))
        return {"lang_pred": pa.array([names[i] for i in best], pa.string()), "score": pa.array(np.clip(cosines[np.arange(len(best)), best], 0, 1))}

    return with_computed(docs, "text", compute, "lang_pred string, score double")
