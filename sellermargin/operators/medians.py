"""Exact medians of groups of any size.

Spark's own exact percentile keeps every distinct value of a group in one buffer, which a product
on half of all lines would overflow. Here all rows are sorted over the whole cluster by group and
value, so a large group spans many tasks, and the middle rows are found by their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.operators.numbering import number_rows


def with_group_median(rows: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Add `name`: the median of `value` over the rows with the same `keys`.

    It is the mean of the middle two values of an even number. Neither keys nor values may be NULL.
    """
    placed = number_rows(rows, [*map(F.col, keys), F.col(value)], "_place")
    groups = placed.groupBy(*keys).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    middle = F.col("_place").between(F.expr("_first + (_n - 1) div 2"), F.expr("_first + _n div 2"))
    medians = placed.select(*keys, value, "_place").join(groups, [*keys]).where(middle).groupBy(*keys).agg(F.avg(value).alias(name))
    return placed.drop("_place").join(medians, [*keys])
