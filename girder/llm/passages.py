"""Removal of passages that repeat across documents.

A window is a run of ``window`` consecutive words. A word goes if one of the
windows over it also starts in a document with a smaller id.

Hashing every window of a corpus costs one shuffled row per word. Instead,
shorter anchors are hashed only where their position modulo a period lies in a
difference cover. For any two positions there is a shift below the period that
brings both into the cover, so two equal windows always share an anchor that
both documents hashed. Only windows over an anchor seen in two documents are
then compared in full, by their own hashes. Each hash is reduced to its smallest
document id, first within a task and then, for what is left, across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from girder.llm.hashing import distinct, window_hashes, word_hashes

#: Difference covers by period: every remainder is a difference of two members.
COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
}
#: Hashes that are compared within a task before they are shuffled.
ROWS_PER_BATCH = 1 << 20
#: Number of groups over which the known rows of one hash are spread.
SPREAD = 1 << 20


def anchor_plan(window: int) -> tuple[int, int, tuple[int, ...]]:
    """(anchor length in words, period, cover) for a window length; anchors span at least a third of the window."""
    period = max((p for p in COVERS if 3 * (p - 1) <= 2 * window), default=1)
    return window - period + 1, period, COVERS.get(period, (0,))


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of one document."""
    length, period, cover = anchor_plan(window)
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = window_hashes(words, length)
    at = np.flatnonzero(np.isin(np.arange(period), cover)[np.arange(len(hashes)) % period])
    return at, hashes[at]


def _hash_rows(found: Iterator[tuple[int, np.ndarray]], mark_lowest: bool) -> Iterator[pa.RecordBatch]:
    """Rows (hash, doc_id, apart) from pairs of an id and its hashes.

    Where documents of one batch share a hash, only the smallest id has to meet
    the ids of other batches; its row has ``apart`` 0. The others are known to
    come later. A positive ``apart`` spreads them, so that a hash that very
    many documents share never fills one task. ``mark_lowest`` adds such a row
    for the smallest id too.
    """
    ids, hashes, n = [], [], 0

    def batch() -> pa.RecordBatch:
        h, d = np.concatenate(hashes), np.concatenate(ids)
        order = np.lexsort((d, h))
        h, d = h[order], d[order]
        first = np.concatenate(([True], h[1:] != h[:-1]))
        group = np.cumsum(first) - 1
        later = d > d[first][group]
        known = later | (first & (np.bincount(group, later) > 0)[group]) if mark_lowest else later
        apart = np.concatenate((np.zeros(first.sum(), np.int32), (1 + d[known] % SPREAD).astype(np.int32)))
        return pa.record_batch({"hash": np.concatenate((h[first], h[known])).view(np.int64), "doc_id": np.concatenate((d[first], d[known])), "apart": apart})

    for doc_id, values in found:
        if len(values):
            ids.append(np.full(len(values), doc_id, np.int64))
            hashes.append(values)
            n += len(values)
        if n >= ROWS_PER_BATCH:
            yield batch()
            ids, hashes, n = [], [], 0
    if n:
        yield batch()


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per input row: doc_id, n_words, n_removed and kept_text, the remaining words joined by single spaces.

    A null or empty text has no words. Rows that share an id never remove each
    other's words. A row without an id keeps its words and removes none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["doc_id"].to_pylist(), b["text"]))
        return _hash_rows(((i, distinct(anchors(word_hashes(t.as_py()), window)[1])) for i, t in rows), mark_lowest=True)

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = anchor_plan(window)[0]

        def of(text: bytes, shared: np.ndarray) -> np.ndarray:
            words = word_hashes(text)
            at, hashes = anchors(words, window)
            at = at[np.isin(hashes.astype(np.uint32), shared)]
            change = np.zeros(len(words) + 2, np.int64)
            np.add.at(change, np.maximum(at - (window - length), 0), 1)
            np.add.at(change, at + 1, -1)
            full = window_hashes(words, window)
            return distinct(full[np.cumsum(change)[: len(full)] > 0])

        rows = (row for b in batches for row in zip(b["doc_id"].to_pylist(), b["text"], b["shared"]))
        return _hash_rows(((i, of(t.as_py(), s.values.to_numpy().view(np.uint32))) for i, t, s in rows if t.is_valid and s.is_valid), mark_lowest=False)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            total, removed, kept = [], [], []
            for text, repeated in zip(b["text"], b["shared"]):
                data = text.as_py() or b""
                words = data.split()
                gone = np.zeros(len(words) + 1, np.int64)
                if repeated.is_valid:
                    at = np.flatnonzero(np.isin(window_hashes(word_hashes(data), window), repeated.values.to_numpy().view(np.uint64)))
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                    stays = np.cumsum(gone)[:-1] == 0
                    words = [w for w, s in zip(words, stays.tolist()) if s]
                total.append(len(gone) - 1)
                removed.append(len(gone) - 1 - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch({"doc_id": b["doc_id"], "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    hashes = "hash long, doc_id long, apart int"
    same = Window.partitionBy("hash", "apart")
    low, high = F.min("doc_id").over(same), F.max("doc_id").over(same)
    # Anchors only point at candidates, so half of each hash is enough here.
    half = F.col("hash").bitwiseAND(0xFFFFFFFF)
    half = F.when(half >= 1 << 31, half - (1 << 32)).otherwise(half).cast("int")
    found = known.mapInArrow(anchor_rows, hashes).withColumns({"low": low, "high": high})
    by_doc = found.where("apart > 0 OR low < high").groupBy("doc_id").agg(F.collect_list(half).alias("shared"))

    # A left join like the last one, so that both use one shuffle of the texts.
    windows = texts.join(by_doc, "doc_id", "left").select("doc_id", "text", "shared").mapInArrow(window_rows, hashes)
    later = windows.withColumn("low", low).where("apart > 0 OR low < doc_id").groupBy("doc_id").agg(F.collect_list("hash").alias("shared"))
    return texts.join(later, "doc_id", "left").select("doc_id", "text", "shared").mapInArrow(strip, "doc_id long, n_words long, n_removed long, kept_text string")
