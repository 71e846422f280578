"""Seller-portal links for orders and ledger rows.

The portal of a marketplace is the portals row whose code equals the upper-cased
marketplace code, so a lower-case code on an order still finds its portal. The
small portal table is left for Spark to broadcast by its size; the join keeps every row
of the other side (a miss gives a NULL link).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.functions.links import ORDER_PATH, order_url, portal_code


def with_order_links(df: DataFrame, portals: DataFrame, path: str = ORDER_PATH) -> DataFrame:
    """Add ``order_url`` to rows carrying ``marketplace_code`` and ``order_id``."""
    lookup = portals.select(F.col("code").alias("_portal_code"), F.col("base_url").alias("_base_url"))
    joined = df.join(lookup, portal_code("marketplace_code") == F.col("_portal_code"), "left")
    return joined.withColumn("order_url", order_url(F.col("_base_url"), F.col("order_id"), path)).drop(
        "_portal_code", "_base_url"
    )


def order_links(orders: DataFrame, portals: DataFrame, path: str = ORDER_PATH) -> DataFrame:
    """One link per distinct (marketplace_code, order_id) of the orders."""
    distinct_orders = orders.select("marketplace_code", "order_id").distinct()
    return with_order_links(distinct_orders, portals, path).select("marketplace_code", "order_id", "order_url")


def missing_portal_marketplaces(orders: DataFrame, portals: DataFrame) -> DataFrame:
    """Marketplace codes on orders for which no link can be built, and why.

    Orders are counted per exact code first (partial aggregation), so only one row per
    code meets the portal table.
    """
    per_code = orders.groupBy("marketplace_code").agg(F.count(F.lit(1)).alias("order_rows"))
    lookup = portals.select(F.col("code").alias("_portal_code"), "base_url")
    joined = per_code.join(lookup, portal_code("marketplace_code") == F.col("_portal_code"), "left")
    reason = (
        F.when(F.col("_portal_code").isNull(), F.lit("no_portal"))
        .when(F.col("base_url").isNull() | (F.col("base_url") == ""), F.lit("empty_base_url"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("marketplace_code", "reason", F.col("order_rows").cast("bigint").alias("order_rows"))
    )


def ledger_export_labels(ledger_with_links: DataFrame) -> DataFrame:
    """The ledger relabelled as the dashboard shows it, with ``Open`` copying the link."""
    return ledger_with_links.select(
        F.col("day").alias("Day"),
        F.col("marketplace_code").alias("Marketplace"),
        F.col("order_id").alias("Order #"),
        F.col("line_id"),
        F.col("sku").alias("SKU"),
        F.col("qty").alias("Qty"),
        F.col("unit_gross").alias("Unit (inc VAT)"),
        F.col("line_gmv").alias("Line GMV"),
        F.col("refunds").alias("Refunds"),
        F.col("fees").alias("Fees"),
        F.col("order_url").alias("Order URL"),
        F.col("order_url").alias("Open"),
    )
