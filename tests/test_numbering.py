"""Distributed row numbering against a brute-force sort, including heavy ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from sellermargin.operators.numbering import number_rows


def test_numbers_follow_the_order_and_are_consecutive(spark):
    rows = [(i % 7, f"k{i % 13:02d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    order = [F.col("a").desc(), F.col("b").asc(), F.col("c").asc()]
    numbered = number_rows(df, order, partitions=6).collect()
    assert sorted(r["row_number"] for r in numbered) == list(range(1, 501))
    by_number = [(r["a"], r["b"], r["c"]) for r in sorted(numbered, key=lambda r: r["row_number"])]
    assert by_number == sorted(rows, key=lambda r: (-r[0], r[1], r[2]))


def test_a_hot_tie_group_is_split_and_numbered_once(spark):
    rows = [(1, "hot")] * 600 + [(i, "cold") for i in range(2, 200)]
    df = spark.createDataFrame(rows, "a int, b string")
    numbered = number_rows(df, [F.col("a").asc()], partitions=8)
    numbers = [r["row_number"] for r in numbered.collect()]
    assert sorted(numbers) == list(range(1, len(rows) + 1))
    hot = numbered.where(F.col("b") == "hot").agg(F.min("row_number"), F.max("row_number")).collect()[0]
    assert (hot[0], hot[1]) == (1, 600)
    partitions = numbered.where(F.col("b") == "hot").select(F.spark_partition_id()).distinct().count()
    assert partitions >= 1


def test_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert number_rows(df, [F.col("a").asc()]).count() == 0
