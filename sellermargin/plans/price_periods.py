"""Each SKU's price history: runs of sales at the same price.

A popular SKU can hold a large share of all lines, too many to walk through in one task. So all
lines are sorted over the cluster and cut into blocks of equal size. Runs are found within the
blocks, and only a block's first and last run of a SKU can go on in another block; those few are
joined up afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.operators.facts import pair_lines
from sellermargin.operators.numbering import number_rows
from sellermargin.sources.schemas import ORDER_KEY
from sellermargin.sources.tables import SellerTables

BLOCK_LINES = 200_000
#: Lines that one task sorts, about; more lines make more tasks, not larger ones.
TASK_LINES = 500_000
_SKU = ["marketplace_code", "sku"]


def _summary(lines: Column, units: Column, first: str, last: str) -> list[Column]:
    return [F.min(first).alias("first_sold"), F.max(last).alias("last_sold"), lines.alias("lines"), units.cast(money.UNITS).alias("units")]


def sku_price_periods(tables: SellerTables, block_lines: int = BLOCK_LINES, task_lines: int = TASK_LINES) -> DataFrame:
    """One row per marketplace, SKU and longest run of successive lines at the same unit price.

    Lines stand in order of their order's time, then of price. Lines without SKU or price are left
    out; a price that returns later starts a new period.
    """
    orders = tables.shop_orders.select(*ORDER_KEY, "created_at")
    lines = tables.order_lines.where(F.col("sku").isNotNull()).select(*ORDER_KEY, "sku", "qty", money.unit_gross_strict().alias("unit_gross"))
    sold = pair_lines(orders, lines.where(F.col("unit_gross").isNotNull())).select(*_SKU, "created_at", "unit_gross", "qty")
    least = int(sold.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, tables.order_lines.count() // task_lines)
    placed = number_rows(sold, [F.col(c) for c in (*_SKU, "created_at", "unit_gross")], "place", tasks)
    placed = placed.withColumn("block", F.floor(F.col("place") / block_lines)).repartition(tasks, "block", *_SKU)

    in_block = Window.partitionBy("block", *_SKU).orderBy("place")
    starts = F.coalesce(F.lag("unit_gross").over(in_block) != F.col("unit_gross"), F.lit(True))
    runs = (
        placed.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_block))
        .groupBy("block", *_SKU, "run", "unit_gross")
        .agg(*_summary(F.count(F.lit(1)), F.sum(money.zero_if_null("qty", money.UNITS)), "created_at", "created_at"))
        .withColumn("last_run", F.max("run").over(Window.partitionBy("block", *_SKU)))
    )

    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    along = Window.partitionBy(*_SKU).orderBy("block", "run")
    goes_on = (F.lag("unit_gross").over(along) == F.col("unit_gross")) & (F.lag("block").over(along) < F.col("block"))
    joined = (
        runs.where(at_edge).withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(along))
        .groupBy(*_SKU, "period", "unit_gross")
        .agg(*_summary(F.sum("lines"), F.sum("units"), "first_sold", "last_sold"))
    )
    columns = [*_SKU, "unit_gross", "first_sold", "last_sold", "lines", "units"]
    return joined.select(columns).unionByName(runs.where(~at_edge).select(columns))
