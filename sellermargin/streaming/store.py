"""Versioned report tables kept current from additive deltas, one micro-batch at a time.

Every profitability figure is a sum over (line, order row) pairs and over (refund,
line, order row) triples. Each pair and each triple counts in one micro-batch, that of
its last row to arrive (see ``streams``), so a micro-batch is a set of additive deltas.
``BatchRows`` keeps the rows that arrived, for later rows to find. A ``DeltaStore`` folds
the deltas into its report table with one union and one aggregation.

A report table is kept in buckets: days by their month, other keys by their hash. A batch
reads and rewrites only the buckets that its rows fall into. A manifest, one row per bucket,
tells where the newest rows of each bucket are; the files of all others stay as they are.

Storage never overwrites or deletes. Each attempt at a batch writes a fresh folder with
the new buckets and the new manifest, and a row naming the batch and the folder, appended
to a commit catalog once the folder is complete, commits it. A batch already in the catalog
is skipped, so replaying a batch after a stop neither loses nor double-counts rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType

from sellermargin.functions import money
from sellermargin.sources import storage
from sellermargin.sources.schemas import LINE_KEY

COMMITS = "commits"
ATTEMPTS = "attempts"


class BatchCommits:
    """The commit catalog below ``root``: batch id to the folder of its committed attempt."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = f"{self.root}/{COMMITS}"

    def committed(self) -> dict[int, str]:
        return storage.committed_entries(self.spark, self.catalog)

    def folders(self) -> list[str]:
        return [folder for _, folder in sorted(self.committed().items())]

    def latest_before(self, batch_id: int | None = None, committed: dict[int, str] | None = None) -> str | None:
        committed = self.committed() if committed is None else committed
        ids = [b for b in committed if batch_id is None or b < batch_id]
        return committed[max(ids)] if ids else None

    def new_attempt(self, batch_id: int) -> str:
        return f"{self.root}/{ATTEMPTS}/{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def commit(self, batch_id: int, folder: str) -> None:
        storage.commit_entry(self.spark, self.catalog, batch_id, folder)


#: Up to so many new rows, their keys are sent to the tasks that read the older rows.
FEW_ROWS = 200_000


class BatchRows:
    """A table below ``root`` to which each micro-batch adds its rows once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.commits = BatchCommits(spark, root)

    def add(self, batch_id: int, rows: DataFrame) -> bool:
        """Append the rows of one batch. False when they were added before."""
        if batch_id in self.commits.committed():
            return False
        folder = self.commits.new_attempt(batch_id)
        rows.write.mode("errorifexists").parquet(folder)
        self.commits.commit(batch_id, folder)
        return True

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self.commits.folders())

    def touched_by(self, batch_id: int, key: Sequence[str], few: int = FEW_ROWS) -> DataFrame:
        """The rows of a batch, marked ``is_new``, and earlier rows, with all that share a ``key`` with it.

        Earlier rows with other keys are left out only if the batch has few rows.
        """
        committed = self.commits.committed()
        new = self.spark.read.parquet(committed[batch_id])
        marked = new.withColumn("is_new", F.lit(True))
        earlier = [folder for batch, folder in committed.items() if batch < batch_id]
        if not earlier:
            return marked
        old = self.spark.read.schema(new.schema).parquet(*earlier)
        if new.count() <= few:
            old = old.join(F.broadcast(new.select(*key).distinct()), list(key), "left_semi").select(new.columns)
        return old.withColumn("is_new", F.lit(False)).unionByName(marked)


#: Buckets of a report table whose keys have no day.
BUCKETS = 256


@dataclass(frozen=True)
class Grouping:
    """Group columns of a report table and the types of its additive columns."""

    keys: tuple[str, ...]
    key_types: tuple[str, ...]
    sums: tuple[tuple[str, DataType], ...]

    @property
    def schema(self) -> str:
        ddl = [f"{k} {t}" for k, t in zip(self.keys, self.key_types)] + [f"{c} {t.simpleString()}" for c, t in self.sums]
        return ", ".join(ddl)

    def bucket(self) -> Column:
        """The bucket of a row. New orders are mostly of recent days, so days lie together by month."""
        if "day" in self.keys:
            return (F.year("day") * 12 + F.month("day")).cast("long")
        return F.pmod(F.xxhash64(*self.keys), F.lit(BUCKETS))

    def summed(self, rows: DataFrame, *also: str) -> DataFrame:
        """One row per key; a sum without values is 0."""
        return rows.groupBy(*also, *self.keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in self.sums])


PROFIT_SUMS = (
    ("pairs", LongType()),
    ("gmv_sum", money.AMOUNT),
    ("gmv_n", LongType()),
    ("units_sum", money.UNITS),
    ("units_n", LongType()),
    ("refunds", money.AMOUNT),
    ("fees", money.AMOUNT),
)
DAILY = Grouping(("marketplace_code", "day"), ("string", "date"), PROFIT_SUMS)
BY_SKU = Grouping(("marketplace_code", "sku"), ("string", "string"), PROFIT_SUMS)
LINE_REFUNDS = Grouping(
    tuple(LINE_KEY), ("string", "string", "string"), (("refund_amount", money.LINE_REFUNDS), ("refund_count", LongType()))
)


class DeltaStore:
    """A report table below ``root``, grouped by ``grouping.keys`` and kept as sums."""

    def __init__(self, spark: SparkSession, root: str, grouping: Grouping):
        self.spark = spark
        self.commits = BatchCommits(spark, root)
        self.grouping = grouping

    def apply(self, batch_id: int, deltas: DataFrame) -> bool:
        """Fold one batch of delta rows into the buckets they belong to. False when applied before."""
        committed = self.commits.committed()
        if batch_id in committed:
            return False
        g = self.grouping
        buckets = self.buckets(self.commits.latest_before(batch_id, committed))
        folder = self.commits.new_attempt(batch_id)
        # Kept for two uses: running a stream's batch twice would join its rows twice.
        new = g.summed(deltas).withColumn("bucket", g.bucket()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [row["bucket"] for row in new.select("bucket").distinct().collect()]
            prior = self.read([buckets[b] for b in touched if b in buckets]).withColumn("bucket", g.bucket())
            rows = g.summed(prior.unionByName(new), "bucket")
            rows.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{folder}/state")
        finally:
            new.unpersist()
        buckets |= {b: f"{folder}/state/bucket={b}" for b in touched}
        manifest = self.spark.createDataFrame(sorted(buckets.items()), "bucket long, folder string")
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/manifest")
        self.commits.commit(batch_id, folder)
        return True

    def buckets(self, version: str | None) -> dict[int, str]:
        """Where each bucket's rows are in a committed version."""
        if version is None:
            return {}
        return {row["bucket"]: row["folder"] for row in self.spark.read.parquet(f"{version}/manifest").collect()}

    def read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.grouping.schema)
        return self.spark.read.schema(self.grouping.schema).parquet(*folders)

    def state(self) -> DataFrame:
        return self.read(list(self.buckets(self.commits.latest_before()).values()))


def profit_report(state: DataFrame, grouping: Grouping) -> DataFrame:
    """GMV (NULL when every GMV was NULL), refunds, fees, contribution, and units for
    SKU groupings, from a profitability state; groups without pairs are dropped."""
    gmv = F.when(F.col("gmv_n") > 0, F.col("gmv_sum")).cast(money.AMOUNT)
    units = []
    if "sku" in grouping.keys:
        units = [F.when(F.col("units_n") > 0, F.col("units_sum")).cast(money.UNITS).alias("units")]
    report = state.where(F.col("pairs") > 0).select(
        *grouping.keys,
        *units,
        gmv.alias("gmv"),
        F.col("refunds").cast(money.AMOUNT).alias("refunds"),
        F.col("fees").cast(money.AMOUNT).alias("fees"),
    )
    return report.withColumn("contribution", money.contribution())


def line_refund_report(state: DataFrame) -> DataFrame:
    return state.select(*LINE_KEY, "refund_amount", F.col("refund_count").cast("bigint"))


def marketplace_totals(daily: DataFrame) -> DataFrame:
    """Per marketplace, the sum of its daily rows with NULL days counting as 0."""
    from sellermargin.operators.rollups import marketplace_summary

    return marketplace_summary(daily)
