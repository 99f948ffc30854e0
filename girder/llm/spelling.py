"""Groups of spelling variants: words one letter apart, each led to its most frequent form.

A word is a vector of letter counts. One inserted or deleted letter makes a
squared distance of 1 between two vectors, one replaced letter makes 2. The
distances of all words of two blocks come from one matrix product; pairs within
2 are then checked letter by letter.

A block holds words with the same number of letters of each of four classes, so
also of the same length. One edit changes one of these numbers by one, or moves
one letter from one class to another. So a block is compared with itself and
ten others, and that finds every pair once. Blocks of any size are cut into parts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from girder.sources.intermediate import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABET = [chr(c) for c in (*range(97, 123), *range(0xC0, 0x100))]
CLASSES = 4
#: Most words of one side that a task compares at once.
OWN, OTHERS = 4096, 32768
#: Distances computed at once.
TILE = 1 << 22


def letter_runs(docs: DataFrame, out: str = "word") -> DataFrame:
    """``docs`` without its text, one row per run of letters in it; A to Z count as small letters."""
    kept = [c for c in docs.columns if c.lower() not in ("text", out.lower())]
    small = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select(*kept, F.explode(F.regexp_extract_all(small, F.lit(LETTERS), F.lit(0))).alias(out))


def _class_counts(word: Column) -> Column:
    """How many letters of each class a word has; the last class takes all other characters too."""
    classes = ["".join(a for a in ALPHABET if ord(a) % CLASSES == i) for i in range(CLASSES - 1)]
    counts = [F.char_length(word) - F.char_length(F.translate(word, c, "")) for c in classes]
    return F.array(*counts, F.char_length(word) - sum(counts[1:], counts[0]))


def _moves() -> list[list[int]]:
    """The blocks that a block is compared with, itself first, as changes of the class counts; no move is the reverse of another."""
    unit = np.eye(CLASSES, dtype=int)
    return [[0] * CLASSES, *unit.tolist(), *((unit[a] - unit[b]).tolist() for a, b in combinations(range(CLASSES), 2))]


def letters_of(words: list[str]) -> np.ndarray:
    """One row of code points per word, filled up with zeros."""
    sizes = np.array([len(w) for w in words])
    codes = np.zeros((len(words), sizes.max(initial=0) + 1), np.int32)
    codes[np.arange(codes.shape[1]) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
    return codes


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of code points of equal width: whether exactly one insertion, deletion or replacement lies between them."""
    replaced = (a != b).sum(axis=1) == 1
    longer = np.count_nonzero(a, axis=1) > np.count_nonzero(b, axis=1)
    short, long = np.where(longer[:, None], b, a), np.where(longer[:, None], a, b)
    before = np.cumprod(short == long, axis=1).sum(axis=1)
    after = np.cumprod((short[:, :-1] == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    inserted = (np.count_nonzero(long, axis=1) == np.count_nonzero(short, axis=1) + 1) & (before + after >= a.shape[1] - 1)
    same_length = np.count_nonzero(a, axis=1) == np.count_nonzero(b, axis=1)
    return np.where(same_length, replaced, inserted)


def near_pairs(own: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the words of two lists that are one edit apart."""
    codes = letters_of([*own, *others])
    used, places = np.unique(codes, return_inverse=True)
    rows = np.repeat(np.arange(len(codes)), codes.shape[1]) * len(used) + places.ravel()
    counts = np.bincount(rows, minlength=len(codes) * len(used)).reshape(len(codes), -1)[:, used > 0].astype(np.float32)
    squares = (counts * counts).sum(axis=1)
    a, b, found = slice(0, len(own)), len(own), []
    step = max(1, TILE // max(1, len(own)))
    for at in range(b, len(codes), step):
        part = slice(at, at + step)
        distances = squares[a, None] + squares[part] - 2 * (counts[a] @ counts[part].T)
        i, j = np.nonzero((distances > 0.5) & (distances < 2.5))
        for some in range(0, len(i), TILE // 16):
            x, y = i[some : some + TILE // 16], j[some : some + TILE // 16] + at
            hit = one_edit_apart(codes[x], codes[y])
            found.append((x[hit], y[hit] - b))
    return tuple(np.concatenate([f[side] for f in found] or [np.zeros(0, int)]) for side in (0, 1))


def _near_words(group: pa.Table) -> pa.Table:
    """Per word of one comparison: how many near words it has there, and the most frequent one (the first in code-point order among equals)."""
    mine, theirs = group.filter(pc.field("own")), group.filter(~pc.field("own"))
    i, j = near_pairs(mine["word"].to_pylist(), theirs["word"].to_pylist())
    # A pair inside a block comes twice, once from each side. Other pairs count for both words.
    both = ~theirs["inside"].to_numpy(zero_copy_only=False).astype(bool)[j]
    words = pa.chunked_array([*mine["word"].chunks, *theirs["word"].chunks], pa.string())
    counts = np.concatenate((mine["n"].to_numpy(), theirs["n"].to_numpy()))
    j = j + len(mine)
    word, near = np.concatenate((i, j[both])), np.concatenate((j, i[both]))
    place = np.empty(len(words), np.int64)
    place[np.argsort(np.array(words.to_pylist(), object), kind="stable")] = np.arange(len(words))
    order = np.lexsort((place[near], -counts[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, int)
    return pa.table({
        "word": words.take(pa.array(word[first])), "n_near": pa.array(np.diff(np.append(first, len(word))).astype(np.int64)),
        "near": words.take(pa.array(near[first])), "near_n": pa.array(counts[near[first]].astype(np.int64)),
    })


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) of the words of ``words`` (word, n) that have another one at a single edit."""
    placed = words.select("word", "n", _class_counts(F.col("word")).alias("at"))
    moves = F.array(*(F.array(*map(F.lit, m)) for m in _moves()))
    # Compared blocks are named by the one that all moves start from.
    targets = placed.select("word", "n", F.posexplode(moves).alias("move", "by"), "at").select(
        "word", "n", F.zip_with("at", "by", lambda x, y: x - y).alias("block"), (F.col("move") == 0).alias("inside")
    ).where(F.forall("block", lambda x: x >= 0))
    sizes = targets.groupBy("block").agg(F.count_if("inside").alias("n_own"), F.count("*").alias("n_others")).where("n_own > 0")
    parts = stored(sizes.select("block", F.ceil(F.col("n_own") / OWN).cast("int").alias("rows"), F.ceil(F.col("n_others") / OTHERS).cast("int").alias("columns")))
    mine = lambda count: F.pmod(F.xxhash64("word"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = placed.withColumnRenamed("at", "block").join(parts, "block").select("block", "word", "n", F.lit(True).alias("own"), F.lit(True).alias("inside"), mine("rows").alias("row"), every("columns").alias("column"))
    others = targets.join(parts, "block").select("block", "word", "n", F.lit(False).alias("own"), "inside", every("rows").alias("row"), mine("columns").alias("column"))
    found = own.union(others).groupBy("block", "row", "column").applyInArrow(_near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the word at the end of the chain of forms.

    Every round doubles the steps taken. A chain has to end, as it does if each form is more frequent than its word.
    """
    now = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(now.join(onward, "root", "left"))
        if joined.where("further IS NOT NULL").isEmpty():
            return now
        now = joined.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    ``occurrences`` has a row per occurrence in column ``word``; null and words
    with fewer letters or occurrences are left out. ``form`` is the most
    frequent word at one edit, if it is at least ``times`` as frequent, and
    ``root`` the form that following forms leads to.
    """
    counted = occurrences.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    words = stored(counted)
    joined = words.join(near_words(words), "word", "left")
    has_form = F.col("near_n") >= times * F.col("n")
    named = stored(joined.select("word", F.when(has_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("near_n")).alias("form_n")))
    roots = last_forms(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
