"""What the products of an order have to do with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.operators.facts import line_facts, select_orders
from sellermargin.operators.filters import Filters
from sellermargin.operators.rollups import profit_sums
from sellermargin.sources.schemas import ORDER_KEY
from sellermargin.sources.tables import SellerTables


def sku_basket_value(tables: SellerTables, f: Filters) -> DataFrame:
    """What each SKU's orders earn on the SKU itself and on their other lines.

    A SKU that loses money may still bring baskets that pay. The other lines' contribution is the
    basket's total less the SKU's own share, so lines are never paired with each other, and an
    order with thousands of lines costs no more than its length.
    """
    shares = line_facts(tables, f).groupBy(*ORDER_KEY, "sku").agg(*profit_sums())
    shares = shares.withColumn("earned", (money.zero_if_null("gmv", money.AMOUNT) - F.col("refunds") - F.col("fees")).cast(money.AMOUNT))
    baskets = shares.groupBy(*ORDER_KEY).agg(F.sum("earned").cast(money.AMOUNT).alias("basket"))
    summed = shares.where(F.col("sku").isNotNull()).join(baskets, ORDER_KEY).groupBy("marketplace_code", "sku").agg(
        F.count(F.lit(1)).alias("baskets"),
        *(F.sum(c).cast(money.AMOUNT).alias(c) for c in ("gmv", "refunds", "fees")),
        F.sum(F.col("basket") - F.col("earned")).cast(money.AMOUNT).alias("companion_contribution"),
    )
    return summed.select("marketplace_code", "sku", "baskets", money.contribution().alias("contribution"), "companion_contribution")


def skus_bought_together(tables: SellerTables, f: Filters, min_orders: int) -> DataFrame:
    """Pairs of SKUs that share at least `min_orders` baskets, and how far that exceeds chance.

    A basket is the set of SKUs of an order; lift 1 means as often as two unrelated SKUs would
    meet. A pair cannot be in more baskets than its rarer SKU, so SKUs in too few baskets leave
    before any pairs are made. That bounds the pairs of a huge order by the SKUs that sell.
    """
    if min_orders < 1:
        raise ValueError("min_orders must be at least 1")
    orders = select_orders(tables.shop_orders, f).select(*ORDER_KEY)
    lines = tables.order_lines.where(F.col("sku").isNotNull()).select(*ORDER_KEY, "sku")
    items = lines.join(orders, ORDER_KEY, "left_semi").distinct()
    baskets = items.select(*ORDER_KEY).distinct().count()
    sold = items.groupBy("sku").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    kept = items.join(sold.select("sku"), "sku", "left_semi")
    first, second = (kept.withColumnRenamed("sku", f"sku_{side}") for side in "ab")
    pairs = first.join(second, ORDER_KEY).where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
    pairs = pairs.where(F.col("orders") >= min_orders)
    for side in "ab":
        pairs = pairs.join(sold.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}")), f"sku_{side}")
    lift = F.col("orders") * F.lit(float(baskets)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
