"""SKUs that come back more often than chance explains, to find faulty or wrongly described products."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sellermargin.operators.facts import select_lines, select_orders, select_refunds
from sellermargin.operators.filters import Filters
from sellermargin.sources.schemas import LINE_KEY, ORDER_KEY
from sellermargin.sources.tables import SellerTables

#: Slices for each halving of a p-value; those below the least one share a slice.
SLICES, LEAST = 16, 1e-12


def chance_of_at_least(hits: int, trials: int, share: float) -> float:
    """Probability of `hits` or more successes in `trials` independent trials of chance `share`."""
    if hits <= 0 or share >= 1:
        return 1.0
    if share <= 0:
        return 0.0
    mean = trials * share
    # Terms shrink away from the mean, and beyond ten deviations they no longer count.
    reach = int(10 * math.sqrt(mean * (1 - share))) + 60
    odds = share / (1 - share)
    start = hits if hits > mean else hits - 1
    log_term = math.lgamma(trials + 1) - math.lgamma(start + 1) - math.lgamma(trials - start + 1)
    log_term += start * math.log(share) + (trials - start) * math.log1p(-share)
    if hits > mean:
        at = np.arange(start, min(trials, start + reach), dtype=float)
        ratios = (trials - at) / (at + 1) * odds
    else:
        at = np.arange(start, max(0, start - reach), -1, dtype=float)
        ratios = at / (trials - at + 1) / odds
    tail = math.exp(log_term) * (1 + np.cumprod(ratios).sum())
    return float(min(1.0, max(0.0, tail if hits > mean else 1 - tail)))


@F.pandas_udf(DoubleType())
def _p_value(hits: pd.Series, trials: pd.Series, share: pd.Series) -> pd.Series:
    return pd.Series([chance_of_at_least(*row) for row in zip(hits, trials, share, strict=True)], dtype=float)


def false_discovery_rates(tests: DataFrame) -> DataFrame:
    """Add q_value to `tests`, in which `n` tests had each p_value (Benjamini-Hochberg).

    Ranks and minima over all p-values come from slices of close values, each sorted on its own,
    and from one row per slice, of which there are a few hundred at any size.
    """
    sliced = tests.withColumn("slice", F.floor(SLICES * F.log2(F.greatest("p_value", F.lit(LEAST)))))
    everything = Window.partitionBy(F.lit(0))
    below = everything.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("slice").agg(F.sum("n").alias("held")).select(
        "slice", F.coalesce(F.sum("held").over(below), F.lit(0)).alias("below"), F.sum("held").over(everything).alias("all")
    )
    upwards = Window.partitionBy("slice").orderBy("p_value")
    rate = F.col("p_value") * F.col("all") / (F.col("below") + F.sum("n").over(upwards))
    rated = sliced.join(totals, "slice").withColumn("rate", rate)
    above = everything.orderBy("slice").rowsBetween(1, Window.unboundedFollowing)
    least = rated.groupBy("slice").agg(F.min("rate").alias("rate")).select("slice", F.min("rate").over(above).alias("above"))
    downwards = Window.partitionBy("slice").orderBy(F.desc("p_value"))
    return (
        rated.join(least, "slice")
        .withColumn("q_value", F.least(F.min("rate").over(downwards), "above"))
        .drop("slice", "below", "all", "rate", "above")
    )


def refund_prone_skus(tables: SellerTables, f: Filters) -> DataFrame:
    """Every SKU's refunded lines against the usual share of its marketplace.

    p_value is the chance of as many refunded lines or more if the SKU were like the rest, q_value
    the share of false alarms among all SKUs up to this one. Repeated rows count once; a line is
    refunded by any refund in the window, whatever its amount.
    """
    orders = select_orders(tables.shop_orders, f).select(*ORDER_KEY)
    refunded = select_refunds(tables.refunds, f).where("line_id is not null").select(*LINE_KEY, F.lit(1).alias("hit")).distinct()
    lines = select_lines(tables.order_lines, f).where("sku is not null").select(*LINE_KEY, "sku").join(orders, ORDER_KEY, "left_semi").distinct()
    skus = lines.join(refunded, LINE_KEY, "left").groupBy("marketplace_code", "sku").agg(
        F.count(F.lit(1)).alias("lines"), F.count("hit").alias("refunded")
    )
    # Most SKUs have few lines, so few different tests stand for all of them.
    case = ["marketplace_code", "lines", "refunded"]
    cases = skus.groupBy(*case).agg(F.count(F.lit(1)).alias("n"))
    usual = cases.groupBy("marketplace_code").agg(
        (F.sum(F.col("refunded") * F.col("n")) / F.sum(F.col("lines") * F.col("n"))).alias("usual_share")
    )
    tests = cases.join(usual, "marketplace_code").withColumn("p_value", _p_value("refunded", "lines", "usual_share"))
    return skus.join(false_discovery_rates(tests).drop("n"), case).select(
        "marketplace_code", "sku", "lines", "refunded", "usual_share", "p_value", "q_value"
    )
