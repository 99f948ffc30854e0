"""Contiguous shards of near-equal byte size.

The documents are put in order of their ids in ranges. The totals of the
ranges give each range its place in the corpus, so that every document knows
how many bytes stand before it without one task seeing all documents. Cuts at
equal byte targets then give the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from girder.sources.intermediate import stored


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per input row: doc_id, size, text_crc32, shard and slot.

    The size is that of the text in UTF-8 plus one; a null text counts as
    empty. Slots number the rows of a shard from 0. Rows without an id come
    first. Equal rows are interchangeable.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    order = ["doc_id", "text_crc32", "size"]
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    ranged = stored(sized.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # One row per range, so this window stays small.
    starts = totals.select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"), F.sum("bytes").over(Window.partitionBy()).alias("total"))

    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("bytes_before") + F.sum("size").over(within) - F.col("size")
    placed = stored(ranged.join(starts, "range").select(*order, F.floor(before * shards / F.col("total")).cast("int").alias("shard"), (F.col("rows_before") + F.count("*").over(within) - 1).alias("place")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
