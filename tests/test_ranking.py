"""rank_by agrees with Spark's window rank functions, including ties that span
range boundaries, NULL order keys and per-group ranks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from girder.functions import rank_by


@pytest.fixture(scope="module")
def ties(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", "c"]), rng.choice([None, 1, 2, 2, 3, 5, 5, 5, 8]), rng.randint(0, 3)) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, grp string, score int, extra int").repartition(11)


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("within", [[], ["grp"]])
def test_rank_by_matches_window_rank(spark, ties, dense, within):
    order = [F.col("score").desc(), F.col("extra").asc()]
    ours = rank_by(ties, ["-score", "extra"], out="r", dense=dense, within=within).select("id", "r")
    window = Window.partitionBy(*within).orderBy(*order) if within else Window.orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    expected = ties.select("id", fn.over(window).cast("long").alias("r"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("key", ["id", "id DIV 200000"])
def test_rank_by_holds_on_many_ranges(spark, key):
    rows = spark.range(600_000).selectExpr("id", f"CAST(hash({key}) AS long) AS score").repartition(16)
    ours = rank_by(rows, ["score"], out="r")
    expected = rows.withColumn("e", F.rank().over(Window.orderBy("score"))).select("id", "e")
    joined = ours.join(expected, "id")
    assert joined.count() == 600_000
    assert joined.where("r IS NULL OR r != e").isEmpty()
