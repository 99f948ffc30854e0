"""Quality scores of documents from a kernel ridge classifier.

1. Each text becomes a few statistics: lengths, kinds of characters, and how
   much it repeats itself.
2. Random Fourier features turn the statistics into cosines whose inner
   products approximate a Gaussian kernel.
3. Every partition sums its part of the normal equations, and the ridge
   solution of their total gives a linear score.
4. Isotonic regression over score bins turns the score into the share of good
   documents.

What reaches Spark's driver has a fixed size: means, one matrix, one row per bin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girder.llm.batches import with_computed
from girder.llm.hashing import PIECE, distinct, window_hashes, word_hashes

SMALL, CAPITAL, DIGIT, MARK, SIGN, LINE, BLANK = range(7)
#: The kind of every byte; bytes of letters outside ASCII count as small letters.
KINDS = np.full(256, SIGN)
KINDS[[*range(97, 123), *range(128, 256)]] = SMALL
KINDS[65:91], KINDS[48:58] = CAPITAL, DIGIT
KINDS[list(b".,;:!?'\"()-")] = MARK
KINDS[[9, 11, 12, 13, 32]], KINDS[10] = BLANK, LINE

STATISTICS = 13
FEATURES = 256
#: Strength of the ridge penalty, as a share of the number of labelled documents.
PENALTY = 1e-4
BINS = 1024
LOWEST, HIGHEST = -0.5, 1.5


def text_statistics(text: bytes) -> list[float]:
    """Shares and logarithms that describe a text of any length; all zero for an empty one."""
    kinds = sum((np.bincount(KINDS.take(np.frombuffer(text, np.uint8, min(PIECE, len(text) - at), at)), minlength=7) for at in range(0, len(text), PIECE)), np.zeros(7, int))
    words = word_hashes(text, fold_case=True)
    n, pairs, seen = max(1, len(words)), window_hashes(words, 2), max(1, kinds[:LINE].sum())
    letters = max(1, kinds[SMALL] + kinds[CAPITAL])
    return [
        np.log1p(len(words)), np.log1p(seen / n),
        *(kinds[[SMALL, CAPITAL, DIGIT, MARK, SIGN]] / seen), kinds[CAPITAL] / letters, np.sqrt(kinds[LINE] / n),
        np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0,
        len(distinct(words)) / n, len(distinct(pairs)) / max(1, len(pairs)), np.sqrt(kinds[SIGN] / n),
    ]


def with_statistics(docs: DataFrame, out: str = "statistics") -> DataFrame:
    """``docs`` with an array of its texts' statistics; a null text counts as empty."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        return {out: pa.array([text_statistics(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts.cast(pa.binary())], pa.list_(pa.float64()))}

    return with_computed(docs, "text", compute, f"{out} array<double>")


@dataclass
class QualityModel:
    """A fitted classifier of fixed size."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: Score bins' centres and their calibrated values.
    centres: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        rng = np.random.default_rng(11)
        directions, phases = rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS / 2), rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.mean) / self.spread, -5, 5)
        return np.hstack((np.cos(scaled @ directions + phases) * np.sqrt(2 / FEATURES), np.ones((len(scaled), 1))))

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.centres, self.calibrated), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, STATISTICS)


def _summed(parts: DataFrame) -> np.ndarray:
    """Sum of the arrays in column ``part``, place by place, added up by Spark."""
    rows = parts.select(F.posexplode("part").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(len(rows))
    total[[r.place for r in rows]] = [r.value for r in rows]
    return total


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: neighbours that fall are pooled into their mean."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            weight = a[1] + b[1]
            pools.append([(a[0] * a[1] + b[0] * b[1]) / weight, weight, a[2] + b[2]])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def learn_quality(labelled: DataFrame) -> QualityModel | None:
    """Fit a model to rows of ``statistics`` and ``quality`` (0 or 1); None if no row has both.

    All labelled rows count, however many there are.
    """
    rows = labelled.where("quality IS NOT NULL AND statistics IS NOT NULL").select("statistics", F.col("quality").cast("double").alias("quality"))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * STATISTICS + 1)
        for b in batches:
            x = _matrix(b["statistics"])
            total += np.concatenate((x.sum(axis=0), (x * x).sum(axis=0), [len(x)]))
        yield pa.record_batch({"part": pa.array([total], pa.list_(pa.float64()))})

    sums = _summed(rows.select("statistics").mapInArrow(moments, "part array<double>"))
    if not len(sums) or not sums[-1]:
        return None
    mean, square = sums[:STATISTICS] / sums[-1], sums[STATISTICS:-1] / sums[-1]
    spread = np.sqrt(np.maximum(square - mean * mean, 1e-6))
    model = QualityModel(mean, spread, np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for b in batches:
            z = np.hstack((model.features(_matrix(b["statistics"])), b["quality"].to_numpy()[:, None]))
            total += z.T @ z
        yield pa.record_batch({"part": pa.array([total.ravel()], pa.list_(pa.float64()))})

    total = _summed(rows.mapInArrow(normal_equations, "part array<double>")).reshape(FEATURES + 2, FEATURES + 2)
    penalty = PENALTY * sums[-1] * np.diag(np.append(np.ones(FEATURES), 1e-6))
    model.weights = np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            place = np.clip((model.raw(_matrix(b["statistics"])) - LOWEST) / (HIGHEST - LOWEST) * BINS, 0, BINS - 1).astype(np.int64)
            yield pa.record_batch({"bin": pa.array(place), "quality": b["quality"]})

    bins = rows.mapInArrow(binned, "bin long, quality double").groupBy("bin").agg(F.avg("quality").alias("good"), F.count("*").alias("n")).orderBy("bin").collect()
    model.centres = np.array([LOWEST + (b.bin + 0.5) * (HIGHEST - LOWEST) / BINS for b in bins])
    model.calibrated = isotonic(np.array([b.good for b in bins]), np.array([b.n for b in bins], float))
    return model


def with_quality(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """``described`` with ``score``, the chance (0 to 1) that its ``statistics`` belong to a good document; 0.5 without a model."""
    if model is None:
        return described.withColumn("score", F.lit(0.5))
    return with_computed(described, "statistics", lambda column: {"score": pa.array(model.score(_matrix(column)))}, "score double")
