"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellermargin.session import shared_dir


#: Usual bits of a bitmap of keys: 8 MB, which bounds its broadcast.
BITMAP_BITS = 1 << 26

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed once and kept in the folder that all executors share.

    Nothing reads the shuffle files behind stored rows again, so Spark removes them at once.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(_CLEAN_UP, before)


def batchwise(change: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table]) -> Callable:
    """A function for `mapInArrow` that applies `change` to each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                out = change(batch)
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return run


def mark_keys(rows: DataFrame, key: Column, keys: DataFrame, name: str, bits: int = BITMAP_BITS) -> DataFrame:
    """Add the boolean `name`: `key` (a 64-bit hash) may be among the `keys` (one such column).

    The keys travel as a bitmap of fixed size, so the rows stay where they are. Two keys can share
    a bit: a row that is not marked is surely not among the keys, a marked one needs a closer look.
    """
    column = keys.columns[0]
    bitmap = (
        keys.select((F.pmod(F.col(column), F.lit(bits)) + 1).alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    )
    marked = rows.withColumn("_slot", F.pmod(key, F.lit(bits)) + 1).join(
        F.broadcast(bitmap), F.bitmap_bucket_number("_slot") == F.col("_bucket"), "left"
    )
    byte = F.expr("conv(hex(substring(_bits, cast(bitmap_bit_position(_slot) div 8 as int) + 1, 1)), 16, 10)")
    bit = F.expr("cast(pow(2, bitmap_bit_position(_slot) % 8) as int)")
    found = F.coalesce(byte.cast("int").bitwiseAND(bit) > 0, F.lit(False))
    return marked.withColumn(name, found).drop("_slot", "_bucket", "_bits")
