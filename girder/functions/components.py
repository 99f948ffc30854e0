"""Connected components of a graph that need not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girder.sources.intermediate import stored

LINKS = "node long, low long"


def union_find(links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """The smallest member of each node's group."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in links:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one batch by one link from each node to the smallest node that it reaches there."""
    for b in batches:
        groups = {x: low for x, low in union_find(zip(b["node"].to_pylist(), b["low"].to_pylist())).items() if x != low}
        yield pa.record_batch({"node": pa.array(groups.keys(), pa.int64()), "low": pa.array(groups.values(), pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """(node, low): the smallest node that each linked node other than that smallest one reaches.

    ``links`` has two long columns. Each round first merges links inside
    batches by union-find, then hangs all larger neighbours of a node, and
    after them all smaller ones, on its smallest neighbour. The rounds end when
    every node hangs on a root. No node's links are gathered in one task.
    """
    a, b = links.columns
    now = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).mapInArrow(_forest, LINKS).distinct())
    while True:
        roots = now.groupBy("node").agg(F.count("*").alias("n"))
        if now.join(roots.select(F.col("node").alias("low"), "n"), "low", "left_semi").isEmpty() and roots.where("n > 1").isEmpty():
            return now
        both = now.union(now.select("low", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("to"))
        large = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("to").alias("low")).distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("to"))
        small = large.join(lowest, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("to").alias("low"))
        now = stored(small.where("node != low").mapInArrow(_forest, LINKS).distinct())
