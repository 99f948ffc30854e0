"""Groups of near-duplicate documents by SuperMinHash signatures.

1. Each text becomes the set of its word shingles. Equal sets are one node.
2. SuperMinHash gives a node's signature. The elements draw their slots from a
   permutation, rank by rank, and the work stops once no later rank can improve
   a slot.
3. Bands of the signature name buckets. Each node of a bucket is compared with
   the bucket's smallest node, on the full sets.
4. Where that leaves a bucket with several groups, the nodes outside the main
   group are compared with all others of their neighbourhood, in blocks of
   bounded size.
5. Union-find and label exchange turn links into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girder.functions.components import connected_components, union_find
from girder.llm.hashing import distinct, mix, window_hashes, word_hashes
from girder.sources.intermediate import numbered, stored

BANDS, ROWS = 32, 5
#: Most nodes of one side that a task of the block comparison holds.
QUERIES, TARGETS = 512, 4096
#: Shingles whose permutations are held at once.
AT_ONCE = 1 << 14
#: One seed per rank.
SEEDS = mix(np.arange(BANDS * ROWS))
#: A 64-bit draw gives a value from its 40 high bits and a slot from its 24 low ones.
HIGH, LOW, LOW_BITS = np.uint64(24), np.uint64((1 << 24) - 1), np.uint64(24)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct shingles; a text with fewer words is one shingle, one without words has none."""
    words = word_hashes(text or b"", fold_case=True)
    return distinct(window_hashes(words, min(width, len(words)))) if len(words) else words


def super_minhash(elements: np.ndarray, slots: int = BANDS * ROWS) -> np.ndarray:
    """Signature of a non-empty set of 64-bit hashes: two signatures agree in a slot with the sets' Jaccard similarity."""
    lowest = np.full(slots, np.inf)
    for at in range(0, len(elements), AT_ONCE):
        _lower(lowest, elements[at : at + AT_ONCE])
    return lowest


def _lower(lowest: np.ndarray, elements: np.ndarray) -> None:
    """Lower each slot of a signature to the smallest value that the elements have there."""
    slots = len(lowest)
    permutation, each, seeds = None, np.arange(len(elements)), SEEDS
    for rank in range(slots):
        if lowest.max() < rank:
            break
        draw = mix(elements + seeds[rank])
        value = rank + (draw >> HIGH) / float(1 << 40)
        pick = rank + ((draw & LOW) * np.uint64(slots - rank) >> LOW_BITS).astype(np.int64)
        if rank == 0:
            slot, first = pick, pick
        else:
            if permutation is None:
                permutation = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
                permutation[each, first] = 0
                permutation[:, 0] = first
            slot = permutation[each, pick]
            permutation[each, pick] = permutation[:, rank]
        np.minimum.at(lowest, slot, value)


def bucket_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band, different for equal values in different bands."""
    rows = signature.view(np.uint64).reshape(BANDS, -1)
    key = mix(np.arange(BANDS))
    for column in rows.T:
        key = mix(key ^ column)
    return key


def set_key(shingles: np.ndarray) -> int:
    return int(mix(np.bitwise_xor.reduce(shingles, keepdims=True) + np.add.reduce(shingles, keepdims=True)).view(np.int64)[0])


def _links_between(queries: list[np.ndarray], targets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the sets at or above the similarity, by counting the shingles that they share."""
    shingles = np.concatenate(queries)
    owners = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    sizes = np.array([len(q) for q in queries])
    found_q, found_t = [], []
    for i, target in enumerate(targets):
        low, high = np.searchsorted(shingles, target, "left"), np.searchsorted(shingles, target, "right")
        n = high - low
        at = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        shared = np.bincount(owners[at], minlength=len(queries))
        hit = np.flatnonzero(100 * shared >= percent * (sizes + len(target) - shared))
        found_q.append(hit)
        found_t.append(np.full(len(hit), i))
    return np.concatenate(found_q), np.concatenate(found_t)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, row_key: str | None = None) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and kept.

    Two documents are linked if 100 * shared shingles >= percent * all their
    shingles. component_id is the smallest doc_id reachable over links, and
    kept marks the document that carries it. A text without words (null, empty
    or white space) is linked with nothing. Rows that repeat an id share one
    result per text; rows without an id are kept only if their group has no id.

    ``row_key`` names a column of ``docs`` with a long that no other row has,
    as ``numbered`` gives it. The result then has this column too, and
    ``first``, which marks exactly one row of each group whatever ids are
    missing or repeated: one with the smallest id, or any if none has an id.
    """

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, keys, buckets = [], [], []
            for text in b["text"]:
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
                buckets.append(bucket_keys(super_minhash(shingles)).view(np.int64) if len(shingles) else None)
            yield pa.record_batch({"row": b["row"], "doc_id": b["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(keys, pa.int64()), "buckets": pa.array(buckets, pa.list_(pa.int64()))})

    def node_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingle_set(t.as_py(), shingle_words).view(np.int64) for t in b["text"]]
            yield pa.record_batch({"node": b["node"], "shingles": pa.array(sets, pa.list_(pa.int64()))})

    def block_links(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        sets = [s.values.to_numpy().view(np.uint64) for s in group["shingles"]]
        is_query = group["query"].to_numpy(zero_copy_only=False).astype(bool)
        q, t = np.flatnonzero(is_query), np.flatnonzero(~is_query)
        if not len(q) or not len(t):
            return pa.table({"node": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
        a, b = _links_between([sets[i] for i in q], [sets[i] for i in t], percent)
        groups = {x: low for x, low in union_find(zip(nodes[q[a]].tolist(), nodes[t[b]].tolist())).items() if x != low}
        return pa.table({"node": pa.array(groups.keys(), pa.int64()), "low": pa.array(groups.values(), pa.int64())})

    rows = docs.select("doc_id", "text", F.col(row_key).alias("row")) if row_key else numbered(docs.select("doc_id", "text"), "row")
    texts = rows.select("row", F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketched = stored(texts.mapInArrow(sketches, "row long, doc_id long, n_shingles long, node long, buckets array<long>"))

    # Buckets of two nodes or more, and what each node has to be compared with first.
    nodes = sketched.where("node IS NOT NULL").groupBy("node").agg(F.min("row").alias("row"), F.first("buckets").alias("buckets"))
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    centers = placed.groupBy("bucket").agg(F.min("node").alias("center"), F.count("*").alias("size")).where("size > 1")
    members = stored(placed.join(centers, "bucket"))
    pairs = members.where("node != center").select("node", "center").distinct()

    # Full sets of the nodes in those buckets, from one row of each.
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("row", "node")
    sets = stored(texts.select("row", "text").join(wanted, "row").mapInArrow(node_sets, "node long, shingles array<long>"))
    other = sets.select(F.col("node").alias("center"), F.col("shingles").alias("others"))
    shared = F.size(F.array_intersect("shingles", "others"))
    alike = 100 * shared >= percent * (F.size("shingles") + F.size("others") - shared)
    links = stored(pairs.join(sets, "node").join(other, "center").where(alike).select("node", F.col("center").alias("low")))
    groups = connected_components(links)

    # Buckets of three nodes or more that still hold several groups.
    labelled = members.where("size > 2").join(groups, "node", "left").select("node", "bucket", "center", F.coalesce("low", "node").alias("label"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("bucket")
    unsettled = stored(labelled.join(mixed, "bucket", "left_semi").select("node", "center", "label").distinct())
    if not unsettled.isEmpty():
        areas = connected_components(unsettled.select("node", "center"))
        where = unsettled.select("node", "label").distinct().join(areas, "node", "left").select("node", "label", F.coalesce("low", "node").alias("area"))
        counts = where.groupBy("area", "label").agg(F.count("*").alias("n"))
        main = counts.groupBy("area").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("n_targets"), (F.sum("n") - F.max("n")).alias("n_queries"))
        sized = where.join(main, "area").withColumns({"blocks": F.ceil(F.col("n_queries") / QUERIES).cast("int"), "parts": F.ceil(F.col("n_targets") / TARGETS).cast("int")})
        mine = lambda count, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.col(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        asked = sized.where("label != main").select("node", "area", mine("blocks", 1).alias("block"), every("parts").alias("part"), F.lit(True).alias("query"))
        against = sized.select("node", "area", every("blocks").alias("block"), mine("parts", 2).alias("part"), F.lit(False).alias("query"))
        rest = asked.union(against).join(sets, "node").groupBy("area", "block", "part").applyInArrow(block_links, "node long, low long")
        groups = connected_components(groups.union(rest))

    named = sketched.join(groups, "node", "left").withColumn("group", F.coalesce("low", "node"))
    # Rows without an id come last.
    lowest = named.where("node IS NOT NULL").groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("lowest"))
    alone = F.col("node").isNull()
    result = named.drop("low").join(lowest, "group", "left").withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("lowest.doc_id")))
    columns = ["doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")]
    if row_key:
        columns += [F.col("row").alias(row_key), (alone | (F.col("row") == F.col("lowest.row"))).alias("first")]
    return result.select(*columns)
