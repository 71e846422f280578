"""Vectors of whole numbers, with which products and distances are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components must be smaller than this: sums over a thousand squares then fit a double exactly.
LARGEST = 1 << 21


def whole_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str, label_column: str) -> tuple[DataFrame, int]:
    """id, label and vector (array of int) of each usable row, and the vectors' length.

    Each component x becomes floor(scale * x). Rows without id, with a NULL vector or one that
    holds NULL or non-finite components are left out, as are vectors of another length than most
    (the longest of equally frequent ones). Without any usable row the length is 0. A component
    that gets too large for exact arithmetic is an error.
    """
    vector = F.col("vector")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & fine)
    sizes = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0

    def whole(x: Column) -> Column:
        value = F.floor(x * scale)
        return F.when(F.abs(value) < LARGEST, value).otherwise(F.raise_error(F.lit("vector component too large"))).cast("int")

    return rows.where(F.size(vector) == size).withColumn("vector", F.transform(vector, whole)), size


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of whole vectors as a matrix of doubles, which hold them exactly."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
