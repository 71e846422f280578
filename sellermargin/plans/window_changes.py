"""What changed between two windows of dates, by SKU and by marketplace.

Each window stands alone: a refund counts only in a window that also holds its order. Both are
answered in one pass, by tagging orders and refunds with the windows they fall in.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.operators.facts import build_facts
from sellermargin.operators.filters import Filters
from sellermargin.operators.rollups import lenient_line_gmv
from sellermargin.sources.tables import SellerTables

PERIODS = ("base", "current")


def _sku_sums(tables: SellerTables, base: Filters, current: Filters) -> DataFrame:
    """Units, GMV, refunds and fees of each marketplace and SKU (NULL is one) in either window.

    Columns are named like `base_gmv`; sums without any value are NULL.
    """
    tags = [F.when(f.in_window(), F.lit(name)) for name, f in zip(PERIODS, (base, current), strict=True)]

    def tagged(table: DataFrame) -> DataFrame:
        within = table.where(base.in_window() | current.in_window())
        return within.withColumn("period", F.explode(F.array_compact(F.array(*tags))))

    facts = build_facts(tagged(tables.shop_orders), tables.order_lines, tagged(tables.refunds), tags=["period"])
    measures = {"units": F.col("qty"), "gmv": lenient_line_gmv(), "refunds": F.col("refunds"), "fees": F.col("fees")}
    return facts.groupBy("marketplace_code", "sku").agg(
        *(
            F.sum(F.when(F.col("period") == period, value)).cast(money.UNITS if name == "units" else money.AMOUNT).alias(f"{period}_{name}")
            for period in PERIODS
            for name, value in measures.items()
        )
    )


def _earned(period: str) -> Column:
    return money.contribution(f"{period}_gmv", f"{period}_refunds", f"{period}_fees")


def sku_margin_drift(tables: SellerTables, base: Filters, current: Filters, threshold: Decimal | float) -> DataFrame:
    """SKUs whose contribution per unit fell by more than `threshold` from one window to the other.

    SKUs that sold no units in one of them, or whose units cancel out, have no such figure.
    """
    if threshold < 0:
        raise ValueError("threshold must not be negative")

    def per_unit(period: str) -> Column:
        units = F.col(f"{period}_units")
        return F.when(units != 0, _earned(period).cast("double") / units.cast("double"))

    rows = _sku_sums(tables, base, current).withColumns({"base_per_unit": per_unit("base"), "per_unit": per_unit("current")})
    return rows.withColumn("fall", F.col("base_per_unit") - F.col("per_unit")).where(F.col("fall") > float(threshold)).select(
        "marketplace_code", "sku", "base_units", F.col("current_units").alias("units"), "base_per_unit", "per_unit", "fall"
    )


def contribution_bridge(tables: SellerTables, base: Filters, current: Filters) -> DataFrame:
    """Each marketplace's contribution in two windows and the effects that lead from one to the other.

    For a SKU sold in both, the volume effect is what the change in units alone would have brought;
    prices, refunds and fees explain the rest. A SKU sold in one of them only counts as a change of
    range. The effects add up to the difference.
    """
    rows = _sku_sums(tables, base, current)
    rows = rows.fillna(0, [c for c in rows.columns if c.startswith(PERIODS)])
    rows = rows.withColumns({"base": _earned("base"), "current": _earned("current")})
    both = (F.col("base_units") > 0) & (F.col("current_units") > 0)
    growth = F.col("current_units").cast("double") / F.col("base_units").cast("double")

    def double(name: str) -> Column:
        return F.col(name).cast("double")

    effects = {
        "volume_effect": (both, growth * double("base") - double("base")),
        "price_effect": (both, double("current_gmv") - growth * double("base_gmv")),
        "refund_effect": (both, growth * double("base_refunds") - double("current_refunds")),
        "fee_effect": (both, growth * double("base_fees") - double("current_fees")),
        "range_effect": (~both, double("current") - double("base")),
    }
    return rows.groupBy("marketplace_code").agg(
        F.sum("base").cast(money.AMOUNT).alias("base_contribution"),
        *(F.sum(F.when(applies, effect).otherwise(0.0)).alias(name) for name, (applies, effect) in effects.items()),
        F.sum("current").cast(money.AMOUNT).alias("contribution"),
    )
