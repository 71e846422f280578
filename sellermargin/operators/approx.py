"""Approximate aggregates for quick views over very large windows.

All of them are mergeable sketches or partial aggregates, so a marketplace or SKU
holding a large share of the lines is summarised in every task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.dates import day_of
from sellermargin.operators.facts import pair_lines, select_lines, select_orders
from sellermargin.operators.filters import Filters
from sellermargin.sources.schemas import ORDER_KEY

# Target relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.25, 0.5, 0.75, 0.99]


def _paired(tables, f: Filters, line_columns: list[str]) -> DataFrame:
    orders = select_orders(tables.shop_orders, f).select(*ORDER_KEY, "created_at")
    lines = select_lines(tables.order_lines, f).select(*ORDER_KEY, *line_columns)
    return pair_lines(orders, lines)


def approx_distinct_skus_daily(tables, f: Filters) -> DataFrame:
    """Approximate distinct non-NULL SKUs per marketplace and day of the window."""
    paired = _paired(tables, f, ["sku"])
    return paired.groupBy("marketplace_code", day_of("created_at").alias("day")).agg(
        F.approx_count_distinct("sku", rsd=DISTINCT_RSD).cast("bigint").alias("distinct_skus")
    )


def approx_line_gmv_quantiles(tables, f: Filters) -> DataFrame:
    """Per marketplace: exact count of lines with GMV, and approximate GMV quantiles.

    Each quantile is an actual line GMV whose rank is within ``1 / QUANTILE_ACCURACY``
    of the line count from the exact rank.
    """
    paired = _paired(tables, f, ["qty", "price_tax_excl", "price_tax_incl", "tax_amount"])
    gmv = paired.select("marketplace_code", money.line_gmv(money.unit_gross_lenient()).alias("line_gmv")).where(
        F.col("line_gmv").isNotNull()
    )
    sketch = F.percentile_approx("line_gmv", QUANTILES, QUANTILE_ACCURACY)
    summary = gmv.groupBy("marketplace_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), sketch.alias("q")
    )
    names = ["p25", "p50", "p75", "p99"]
    return summary.select(
        "marketplace_code", "lines", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def top_skus_by_units(tables, f: Filters, k: int = 20) -> DataFrame:
    """SKUs whose units exceed 1/k of all units sold in the window, most units first.

    At most ``k`` SKUs can pass that bar. Units are summed per SKU with partial
    aggregation (exact, and no larger than the number of distinct SKUs); one scalar
    query finds the total.
    """
    paired = _paired(tables, f, ["sku", "qty"]).where(F.col("sku").isNotNull())
    per_sku = paired.groupBy("sku").agg(F.sum(money.zero_if_null("qty", money.UNITS)).cast(money.UNITS).alias("units"))
    total = per_sku.agg(F.sum("units")).collect()[0][0] or 0
    return (
        per_sku.where(F.col("units") > F.lit(total) / F.lit(k))
        .orderBy(F.col("units").desc(), F.col("sku"))
        .limit(k)
        .select("sku", F.col("units").cast(money.UNITS).alias("units_estimate"))
    )
