"""Views that explain the windowed figures: how late refunds arrive, what fees cost, and
what a window looks like once every refund of its orders has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.dates import day_of, month_of
from sellermargin.operators import rollups
from sellermargin.operators.facts import build_facts, pair_lines, select_lines, select_orders
from sellermargin.operators.filters import Filters
from sellermargin.sources.schemas import ORDER_KEY
from sellermargin.sources.tables import SellerTables

# Accuracy of the lag quantile sketch: rank error at most 1 / accuracy of the count.
LAG_ACCURACY = 10_000
LAG_THRESHOLDS_DAYS = (30, 60, 90)


def settled_daily_profitability(tables: SellerTables, f: Filters) -> DataFrame:
    """Daily profitability of the window's orders with every refund of their lines,
    whenever it was made: what the windowed report converges to once refunds settle."""
    facts = build_facts(
        select_orders(tables.shop_orders, f),
        select_lines(tables.order_lines, f),
        tables.refunds,
        order_columns=[day_of("created_at").alias("day")],
    )
    return rollups.daily(facts)


def fee_rate_by_month(tables: SellerTables) -> DataFrame:
    """Fees as a share of GMV per marketplace and month of the order (all history).

    ``fee_rate`` (a double) is NULL when the month has no GMV; refunds play no part.
    """
    orders = tables.shop_orders.select(*ORDER_KEY, month_of("created_at").alias("month"))
    lines = tables.order_lines.select(*ORDER_KEY, "qty", "price_tax_excl", "price_tax_incl", "tax_amount", "fees_total")
    sums = pair_lines(orders, lines).groupBy("marketplace_code", "month").agg(
        money.sum_or_zero(money.line_gmv(money.unit_gross_lenient())).alias("gmv"),
        money.sum_or_zero(money.line_fees()).alias("fees"),
    )
    rate = F.when(F.col("gmv") != 0, F.col("fees").cast("double") / F.col("gmv").cast("double"))
    return sums.select("marketplace_code", "month", "gmv", "fees", rate.alias("fee_rate"))


def refund_lag_profile(tables: SellerTables) -> DataFrame:
    """How long after the order its refunds arrive, per marketplace.

    Each refund is paired with the order rows of its (order_id, marketplace_code); the
    lag is the difference in days (fractional). The quantiles come from a mergeable
    sketch, so a marketplace holding most refunds is summarised in every task first.
    """
    orders = tables.shop_orders.select(*ORDER_KEY, F.col("created_at").alias("order_at"))
    pairs = tables.refunds.select(*ORDER_KEY, F.col("created_at").alias("refund_at")).join(orders, ORDER_KEY)
    lag = F.expr("timestampdiff(MICROSECOND, order_at, refund_at)") / F.lit(86_400_000_000.0)
    with_lag = pairs.select("marketplace_code", lag.alias("lag_days"))
    shares = [
        F.avg(F.when(F.col("lag_days") > days, 1.0).otherwise(0.0)).alias(f"share_after_{days}d")
        for days in LAG_THRESHOLDS_DAYS
    ]
    summary = with_lag.groupBy("marketplace_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("refunds"),
        F.percentile_approx("lag_days", [0.5, 0.9, 0.99], LAG_ACCURACY).alias("q"),
        F.avg(F.when(F.col("lag_days") < 0, 1.0).otherwise(0.0)).alias("share_before_order"),
        *shares,
    )
    return summary.select(
        "marketplace_code",
        "refunds",
        F.col("q")[0].alias("p50_lag_days"),
        F.col("q")[1].alias("p90_lag_days"),
        F.col("q")[2].alias("p99_lag_days"),
        "share_before_order",
        *[f"share_after_{days}d" for days in LAG_THRESHOLDS_DAYS],
    )
