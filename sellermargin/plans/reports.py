"""The dashboard's reports: functions from seller tables and a filter set to DataFrames.

Each report is a lazy plan; nothing runs until the caller acts on it, except where a
docstring says a small, bounded query runs first (such as finding pivot columns).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.dates import day_of, to_date
from sellermargin.operators import facts as fx
from sellermargin.operators import rollups
from sellermargin.operators.filters import Filters
from sellermargin.sources.tables import SellerTables


def marketplace_list(tables: SellerTables) -> DataFrame:
    """Known marketplaces by code, with their names, in binary code order."""
    return tables.marketplaces.select(
        F.col("code").alias("marketplace_code"), "name"
    ).orderBy(F.col("marketplace_code").asc_nulls_last())


def date_bounds(tables: SellerTables) -> DataFrame:
    """First and last order time over all orders, ignoring every filter; one row."""
    return tables.shop_orders.agg(
        F.min("created_at").alias("min_dt"), F.max("created_at").alias("max_dt")
    )


def default_window(tables: SellerTables, days: int = 30) -> DataFrame:
    """The dashboard's opening window: the last order day and the ``days`` before it,
    clipped to the first order day. No row when there are no orders."""
    bounds = date_bounds(tables).where(F.col("max_dt").isNotNull())
    return bounds.select(
        F.greatest(F.date_sub(day_of("max_dt"), days), day_of("min_dt")).alias("start_date"),
        day_of("max_dt").alias("end_date"),
    )


def resolve_default_window(tables: SellerTables, days: int = 30) -> tuple[dt.date, dt.date] | None:
    """The opening window as Python dates (one tiny aggregate), or None without orders."""
    rows = default_window(tables, days).collect()
    if not rows:
        return None
    return to_date(rows[0]["start_date"]), to_date(rows[0]["end_date"])


def only_listed(tables: SellerTables) -> SellerTables:
    """The tables with orders of listed marketplaces alone: the dashboard's default selection.

    An empty marketplace list leaves no orders.
    """
    listed = tables.marketplaces.select(F.col("code").alias("marketplace_code"))
    return replace(tables, shop_orders=tables.shop_orders.join(listed, "marketplace_code", "left_semi"))


def daily_profitability(tables: SellerTables, f: Filters) -> DataFrame:
    """GMV, refunds, fees and contribution per marketplace and day of a window."""
    return rollups.daily(fx.line_facts(tables, f))


def daily_all_time(tables: SellerTables) -> DataFrame:
    """Daily profitability over the whole history: every order and refund counts."""
    return rollups.daily(fx.line_facts(tables, None))


def sku_profitability(tables: SellerTables, f: Filters) -> DataFrame:
    """Every marketplace and SKU pair of a window, best contribution first; no limit."""
    return rollups.sku_ranking(fx.line_facts(tables, f))


def sku_all_time(tables: SellerTables) -> DataFrame:
    """SKU profitability over the whole history."""
    return rollups.sku_ranking(fx.line_facts(tables, None))


def marketplace_summary(tables: SellerTables, f: Filters) -> DataFrame:
    """Period totals per marketplace, re-summed from the window's daily rows."""
    return rollups.marketplace_summary(daily_profitability(tables, f))


def headline_totals(tables: SellerTables, f: Filters) -> DataFrame:
    """The four headline totals of a window and their currency labels."""
    return rollups.headline_totals(daily_profitability(tables, f))


def contribution_trend(tables: SellerTables, f: Filters, codes: Sequence[str] | None = None) -> DataFrame:
    """Contribution by day with one column per marketplace (present, or the given codes)."""
    return rollups.contribution_trend(daily_profitability(tables, f), codes)


def order_profitability(tables: SellerTables, f: Filters) -> DataFrame:
    """Per order of a window: its line count and summed metrics, between daily and ledger."""
    facts = fx.line_facts(tables, f)
    return (
        facts.groupBy("marketplace_code", "order_id", "day")
        .agg(F.count(F.lit(1)).alias("line_count"), *rollups.profit_sums())
        .withColumn("contribution", money.contribution())
        .select("marketplace_code", "order_id", "day", "line_count", *rollups.METRICS)
    )


def sku_daily_profitability(tables: SellerTables, f: Filters) -> DataFrame:
    """Per marketplace, SKU and day of a window."""
    facts = fx.line_facts(tables, f)
    return rollups.profit_by(facts, ["marketplace_code", "sku", "day"], units=True).select(
        "marketplace_code", "sku", "day", "units", *rollups.METRICS
    )


def loss_making_skus(tables: SellerTables, f: Filters) -> DataFrame:
    """Marketplace and SKU pairs of a window whose contribution is below zero."""
    ranking = rollups.profit_by(fx.line_facts(tables, f), ["marketplace_code", "sku"])
    return (
        ranking.where(F.col("contribution") < 0)
        .select("marketplace_code", "sku", *rollups.METRICS)
        .orderBy("contribution", "marketplace_code", F.col("sku").asc_nulls_last())
    )


def sku_across_marketplaces(tables: SellerTables, f: Filters) -> DataFrame:
    """Per SKU as stored, over all marketplaces: how many sell it, and its totals.

    Two-stage aggregation: per (SKU, marketplace) first, then per SKU, so the count of
    marketplaces needs no distinct-expansion of the input.
    """
    per_pair = rollups.profit_by(fx.line_facts(tables, f), ["sku", "marketplace_code"], units=True)
    return (
        per_pair.groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("marketplaces"),
            F.sum("units").cast(money.UNITS).alias("units"),
            F.sum("gmv").cast(money.AMOUNT).alias("gmv"),
            F.sum("refunds").cast(money.AMOUNT).alias("refunds"),
            F.sum("fees").cast(money.AMOUNT).alias("fees"),
        )
        .withColumn("contribution", money.contribution())
        .select("sku", "marketplaces", "units", *rollups.METRICS)
    )


def top_skus_per_marketplace(tables: SellerTables, f: Filters, k: int = 10) -> DataFrame:
    """The ``k`` most profitable SKUs of each marketplace (NULL contribution last).

    ``row_number`` with a ``rank <= k`` filter lets Spark keep only the top ``k`` rows
    of every marketplace in each task before the shuffle, so a marketplace holding most
    SKUs does not send them all to one task.
    """
    from pyspark.sql import Window

    ranking = rollups.profit_by(fx.line_facts(tables, f), ["marketplace_code", "sku"])
    order = Window.partitionBy("marketplace_code").orderBy(
        F.col("contribution").desc_nulls_last(), F.col("sku").asc_nulls_last()
    )
    return (
        ranking.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("marketplace_code", "rank", "sku", "gmv", "contribution")
    )
