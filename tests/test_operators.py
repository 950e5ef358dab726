"""Operators on small made-up tables: size checks, extremes with ties, pairs, top-n."""

import os

from pyspark.sql import functions as F

from troika.operators.relational import group_extremes, is_small, pair_extremes, top_n, top_n_per_group


def test_size_check_goes_by_bytes(spark, work_dir):
    path = os.path.join(work_dir, "dim")
    spark.range(3).write.parquet(path)
    assert is_small(spark.read.parquet(path))
    assert not is_small(spark.read.parquet(path), 10)
    spark.range(20_000).write.mode("overwrite").parquet(path)
    assert not is_small(spark.read.parquet(path), 10_000)


def test_group_extremes_keeps_ties_and_ignores_nulls(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("a", 3, 1), ("b", 4, None), ("b", 5, 7), ("c", 6, 2)]
    df = spark.createDataFrame(rows, "g string, item int, v int")
    got = sorted(tuple(r) for r in group_extremes(df, "g", "item", "v").collect())
    # Item 3 of group a is both cheapest (1) and dearest (9).
    assert got == [("a", 3, 1, 9, True, True), ("b", 5, 7, 7, True, True), ("c", 6, 2, 2, True, True)]
    df2 = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("a", 4, 9)], "g string, item int, v int")
    pairs = sorted(tuple(r) for r in pair_extremes(group_extremes(df2, "g", "item", "v"), "g", "item", "lo", "hi").collect())
    assert pairs == [("a", 1, 3, 4), ("a", 1, 4, 4), ("a", 2, 3, 4), ("a", 2, 4, 4)]


def test_top_n_ranks_and_short_inputs(spark):
    df = spark.createDataFrame([("x", 3), ("y", 3), ("z", 1)], "k string, cnt long")
    got = [tuple(r) for r in top_n(df, [F.col("cnt").desc(), F.col("k")], 10).orderBy("rank").collect()]
    assert got == [("x", 3, 1), ("y", 3, 2), ("z", 1, 3)]
    per = top_n_per_group(df.withColumn("g", F.lit(1)), ["g"], [F.col("cnt").desc(), F.col("k")], 1).collect()
    assert [(r.k, r.rank) for r in per] == [("x", 1)]
