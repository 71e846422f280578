"""Closing the books month by month, so that reported months never change.

Refunds and corrected orders keep arriving for months that are already reported. Each closed
month's row is therefore what the totals to date have gained since the rows before it: whatever
came late lands in the month being closed, and all months add up to the totals to date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.dates import month_of, to_date, wall_clock
from sellermargin.sources import storage
from sellermargin.sources.schemas import LINE_KEY, ORDER_KEY
from sellermargin.sources.tables import SellerTables

AMOUNTS = ["gmv", "refunds", "fees"]
SCHEMA = "marketplace_code string, month date, gmv decimal(38,6), refunds decimal(38,6), fees decimal(38,6), contribution decimal(38,6)"


def _number(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def _first_day(number: int) -> dt.date:
    return dt.date(number // 12, number % 12 + 1, 1)


def amounts_by_month(tables: SellerTables, end: dt.date) -> DataFrame:
    """Amounts per marketplace and the month in which they joined the totals, before day `end`.

    Sales and fees join with their order; a refund joins when both it and its order are there.
    """
    known = F.col("created_at") < wall_clock(end)
    orders = tables.shop_orders.where(known).select(*ORDER_KEY, month_of("created_at").alias("ordered"))
    # At most one amount for each month and line, however many refunds a line has.
    refunds = (
        tables.refunds.where(known & F.col("line_id").isNotNull())
        .groupBy(*LINE_KEY, month_of("created_at").alias("refunded"))
        .agg(F.sum(money.refund_gross()).cast(money.AMOUNT).alias("amount"))
        .groupBy(*LINE_KEY).agg(F.collect_list(F.struct("refunded", "amount")).alias("months"))
    )
    lines = tables.order_lines.select(
        *LINE_KEY, money.line_gmv(money.unit_gross_lenient()).cast(money.AMOUNT).alias("gmv"), money.line_fees().cast(money.AMOUNT).alias("fees")
    )
    paired = lines.join(refunds, LINE_KEY, "left").join(orders, ORDER_KEY)
    none = F.lit(0).cast(money.AMOUNT)

    def amounts(month, gmv, refunds, fees):
        return F.struct(month.alias("month"), gmv.alias("gmv"), refunds.alias("refunds"), fees.alias("fees"))

    sale = F.array(amounts(F.col("ordered"), F.coalesce("gmv", none), none, F.col("fees")))
    later = F.transform(
        F.coalesce("months", F.array().cast("array<struct<refunded:date,amount:decimal(38,6)>>")),
        lambda r: amounts(F.greatest(r["refunded"], F.col("ordered")), none, F.coalesce(r["amount"], none), none),
    )
    return (
        paired.select("marketplace_code", F.inline(F.concat(sale, later)))
        .groupBy("marketplace_code", "month").agg(*[F.sum(c).cast(money.AMOUNT).alias(c) for c in AMOUNTS])
    )


def closed_months(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all months closed so far in the folder `store`."""
    folders: dict[str, list[dt.date]] = {}
    for number, folder in storage.committed_entries(spark, f"{store}/catalog").items():
        folders.setdefault(folder, []).append(_first_day(number))
    parts = [spark.read.schema(SCHEMA).parquet(folder).where(F.col("month").isin(months)) for folder, months in sorted(folders.items())]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], SCHEMA)


def monthly_close(tables: SellerTables, store: str, month: dt.date | str | None = None) -> DataFrame:
    """Close every open month up to `month` (that of the latest order) and return all closed ones.

    One row per closed month and marketplace that had sold anything by then. Rows lie in the folder
    `store` and stay as they are when the tables change; a skipped month is closed before later ones.
    """
    spark, store = tables.shop_orders.sparkSession, store.rstrip("/")
    first, latest = tables.shop_orders.agg(F.min("created_at"), F.max("created_at")).first()
    if first is None:
        return closed_months(spark, store)
    last = _number(to_date(month) if month is not None else latest.date())
    done = storage.committed_entries(spark, f"{store}/catalog")
    to_close = [n for n in range(_number(first.date()), last + 1) if n not in done]
    if to_close:
        # A closed row counts against every later month.
        booked = closed_months(spark, store).select(
            "marketplace_code", F.add_months("month", 1).alias("month"), *[(-F.col(c)).alias(c) for c in AMOUNTS]
        )
        changes = amounts_by_month(tables, _first_day(last + 1)).unionByName(booked)
        later = F.filter(F.array(*[F.lit(_first_day(n)) for n in to_close]), lambda m: m >= F.col("month"))
        gained = (
            changes.select("marketplace_code", F.explode(later).alias("month"), *AMOUNTS)
            .groupBy("marketplace_code", "month").agg(*[F.sum(c).cast(money.AMOUNT).alias(c) for c in AMOUNTS])
        )
        # Months closed together: each keeps what the one before it has not taken.
        before = Window.partitionBy("marketplace_code").orderBy("month")
        own = [(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0).cast(money.AMOUNT))).cast(money.AMOUNT).alias(c) for c in AMOUNTS]
        rows = gained.select("marketplace_code", "month", *own).withColumn("contribution", money.contribution())
        folder = f"{store}/{storage.new_version_name()}"
        rows.write.parquet(folder)
        storage.commit_entries(spark, f"{store}/catalog", to_close, folder)
    return closed_months(spark, store)
