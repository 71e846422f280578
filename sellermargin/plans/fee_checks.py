"""Fees that a marketplace charged above its own usual rate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.dates import day_of
from sellermargin.operators.facts import pair_lines, select_orders
from sellermargin.operators.filters import Filters
from sellermargin.operators.medians import with_group_median
from sellermargin.sources.schemas import ORDER_KEY
from sellermargin.sources.tables import SellerTables


def fee_overcharges(tables: SellerTables, f: Filters, threshold: Decimal | float) -> DataFrame:
    """Lines of the window charged more than `threshold` above the usual fee.

    The usual fee is the line's GMV times the median fee rate of its SKU on its marketplace. A
    median stays where it is while fewer than half of the fees are wrong. Lines without SKU, fees
    or a positive GMV tell nothing about rates and are left out.
    """
    if threshold <= 0:
        raise ValueError("threshold must be above 0")
    orders = select_orders(tables.shop_orders, f).select(*ORDER_KEY, day_of("created_at").alias("day"))
    lines = tables.order_lines.where(F.col("sku").isNotNull() & F.col("fees_total").isNotNull()).select(
        *ORDER_KEY, "line_id", "sku", money.line_gmv(money.unit_gross_strict()).alias("line_gmv"), F.col("fees_total").alias("fees")
    )
    rate = F.col("fees").cast("double") / F.col("line_gmv").cast("double")
    rated = pair_lines(orders, lines.where("line_gmv > 0")).withColumn("rate", rate)
    usual = with_group_median(rated, ["marketplace_code", "sku"], "rate", "usual_rate")
    overcharge = F.col("fees").cast("double") - F.col("usual_rate") * F.col("line_gmv").cast("double")
    return usual.withColumn("overcharge", overcharge).where(F.col("overcharge") > float(threshold)).select(
        "marketplace_code", "order_id", "line_id", "day", "sku", "line_gmv", "fees", "usual_rate", "overcharge"
    )
