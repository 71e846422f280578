"""A hot order key: results stay exact and adaptive execution splits its join partition."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from conftest import rows_of, sort_key
from golden import ORDERS, WINDOW, golden_tables
from sellermargin.operators.filters import Filters
from sellermargin.plans import reports

HOT_LINES = 3000


def hot_tables(spark):
    # Made-up rows: one order listed twice with thousands of lines, and refunds on some.
    orders = ORDERS + [("HOT", "AAA", dt.datetime(2024, 3, 2, 12))] * 2
    tables = golden_tables(spark, orders=orders)
    hot = spark.range(HOT_LINES).select(
        F.lit("HOT").alias("order_id"),
        F.lit("AAA").alias("marketplace_code"),
        F.concat(F.lit("L"), F.col("id").cast("string")).alias("line_id"),
        F.lit("S1").alias("sku"),
        F.lit(D("1")).cast("decimal(12,2)").alias("qty"),
        F.lit(None).cast("decimal(18,4)").alias("price_tax_excl"),
        F.lit(D("12")).cast("decimal(18,4)").alias("price_tax_incl"),
        F.lit(None).cast("decimal(18,4)").alias("tax_amount"),
        F.lit(None).cast("decimal(18,4)").alias("shipping_price"),
        F.lit(D("1")).cast("decimal(18,4)").alias("fees_total"),
    )
    refunds = spark.range(0, HOT_LINES, 3).select(
        F.lit("HOT").alias("order_id"),
        F.lit("AAA").alias("marketplace_code"),
        F.concat(F.lit("L"), F.col("id").cast("string")).alias("line_id"),
        F.lit(dt.datetime(2024, 3, 3)).cast("timestamp_ntz").alias("created_at"),
        F.lit(D("2")).cast("decimal(18,4)").alias("amount_tax_excl"),
        F.lit(None).cast("decimal(18,4)").alias("tax_amount"),
    )
    return tables.__class__(
        shop_orders=tables.shop_orders,
        order_lines=tables.order_lines.unionByName(hot).repartition(4),
        refunds=tables.refunds.unionByName(refunds),
        marketplaces=tables.marketplaces,
        portals=tables.portals,
    )


def test_hot_order_is_exact(spark):
    rows = {(r[0], r[1]): r[2:] for r in rows_of(reports.daily_profitability(hot_tables(spark), Filters(*WINDOW)))}
    gmv, refunds, fees, contribution = rows[("AAA", dt.date(2024, 3, 2))]
    hot_refunded = len(range(0, HOT_LINES, 3))
    assert gmv == D(32 + 2 * 12 * HOT_LINES)
    assert refunds == D(2 * 2 * hot_refunded)
    assert fees == D("5.5") + 2 * HOT_LINES


def test_hot_order_partition_is_split(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = reports.daily_profitability(hot_tables(spark), Filters(*WINDOW))
        rows = rows_of(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    expected = rows_of(reports.daily_profitability(hot_tables(spark), Filters(*WINDOW)))
    assert sorted(rows, key=sort_key) == sorted(expected, key=sort_key)
