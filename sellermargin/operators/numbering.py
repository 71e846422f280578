"""Consecutive row numbers in a global sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned on the sort keys (plus a unique tie-breaker, so that
even a run of equal keys holding a large share of the rows can be split), sorted
within each partition and checkpointed. Each partition's count is then a tiny table
(one row per partition); its running total gives each partition's first number,
which a broadcast join hands back to the rows.

The checkpoint fixes which row sits where, so numbers stay consistent if an executor
is lost and a stage has to run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellermargin.session import shared_dir

# monotonically_increasing_id() keeps the partition index above bit 33.
_INDEX_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering the rows in ``order``; ties take adjacent numbers."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = "_nr_tie"
    pos = "_nr_pos"
    keys = [*order, F.col(tie).asc()]
    ranged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(max(1, n), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(pos, F.monotonically_increasing_id())
        .drop(tie)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Persisting first lets the checkpoint write what was computed once, instead of
    # computing the rows again; the cache is released as soon as the copy is written.
    checkpointed = ranged.checkpoint(eager=True)
    ranged.unpersist()
    ranged = checkpointed
    part = F.shiftrightunsigned(F.col(pos), _INDEX_BITS).alias("_nr_part")
    counts = ranged.groupBy(part).count().collect()
    starts, total = [], 0
    for row in sorted(counts, key=lambda r: r["_nr_part"]):
        starts.append((int(row["_nr_part"]), total))
        total += int(row["count"])
    offsets = spark.createDataFrame(starts or [(0, 0)], "_nr_part long, _nr_start long")
    mask = (1 << _INDEX_BITS) - 1
    return (
        ranged.withColumn("_nr_part", F.shiftrightunsigned(F.col(pos), _INDEX_BITS))
        .join(F.broadcast(offsets), "_nr_part")
        .withColumn(name, F.col("_nr_start") + F.col(pos).bitwiseAND(F.lit(mask)) + F.lit(1))
        .drop("_nr_part", "_nr_start", pos)
    )
