"""Aggregations over line facts, and the roll-ups the dashboard derives from daily rows.

Contribution is always a difference of sums, taken after grouping: a line without a
quantity adds no GMV but still costs its refunds and fees, and a group whose every
GMV is NULL has NULL GMV and contribution. The roll-ups re-sum the daily rows, where
a NULL sum counts as 0, so their contribution can differ from GMV - refunds - fees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.labels import currency_label

METRICS = ["gmv", "refunds", "fees", "contribution"]


def lenient_line_gmv() -> Column:
    return money.line_gmv(F.col("unit_gross_lenient"))


def profit_sums(units: bool = False) -> list[Column]:
    """Summed GMV, refunds and fees (and units) of a group of line facts."""
    sums = []
    if units:
        sums.append(F.sum("qty").cast(money.UNITS).alias("units"))
    sums += [
        F.sum(lenient_line_gmv()).cast(money.AMOUNT).alias("gmv"),
        F.sum("refunds").cast(money.AMOUNT).alias("refunds"),
        F.sum("fees").cast(money.AMOUNT).alias("fees"),
    ]
    return sums


def profit_by(facts: DataFrame, keys: Sequence[str | Column], units: bool = False) -> DataFrame:
    """GMV, refunds, fees and contribution per group of ``keys``."""
    return facts.groupBy(*keys).agg(*profit_sums(units)).withColumn("contribution", money.contribution())


def daily(facts: DataFrame) -> DataFrame:
    """Per marketplace and day of the order, sorted by day then marketplace."""
    return (
        profit_by(facts, ["marketplace_code", "day"])
        .select("marketplace_code", "day", *METRICS)
        .orderBy("day", "marketplace_code")
    )


def sku_ranking(facts: DataFrame) -> DataFrame:
    """Per marketplace and SKU, best contribution first.

    A NULL contribution sorts first, then ties fall back to marketplace and SKU so that
    the order is total.
    """
    return (
        profit_by(facts, ["marketplace_code", "sku"], units=True)
        .select("marketplace_code", "sku", "units", *METRICS)
        .orderBy(
            F.col("contribution").desc_nulls_first(),
            F.col("marketplace_code").asc_nulls_last(),
            F.col("sku").asc_nulls_last(),
        )
    )


def marketplace_summary(daily_rows: DataFrame) -> DataFrame:
    """Period totals per marketplace, each metric re-summed with NULLs as 0."""
    return (
        daily_rows.groupBy("marketplace_code")
        .agg(*[money.sum_or_zero(m).alias(m) for m in METRICS])
        .orderBy("marketplace_code")
    )


def headline_totals(daily_rows: DataFrame) -> DataFrame:
    """Exactly one row: the four totals and their currency labels; zeros when empty."""
    totals = daily_rows.agg(*[money.sum_or_zero(m).alias(m) for m in METRICS])
    return totals.select(*METRICS, *[currency_label(m).alias(f"{m}_label") for m in METRICS])


def present_codes(daily_rows: DataFrame) -> list[str]:
    """Distinct marketplace codes of a daily result, in binary order: the columns of a pivot."""
    rows = (
        daily_rows.select("marketplace_code")
        .distinct()
        .orderBy("marketplace_code")
        .collect()
    )
    return [row[0] for row in rows]


def contribution_trend(daily_rows: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Contribution by day, one column per marketplace code; empty cells read 0.

    Without ``codes`` the columns are the codes present, in binary order (found with
    one small query). With ``codes`` the columns are exactly those, in that order. Each
    cell is a conditional sum, so the pivot is one hash aggregation keyed by day.
    Codes that differ only in case become separate columns.
    """
    if codes is None:
        codes = present_codes(daily_rows)
    zero = F.lit(0).cast(money.AMOUNT)
    cells = [
        F.coalesce(
            F.sum(F.when(F.col("marketplace_code") == F.lit(code), F.col("contribution"))),
            zero,
        )
        .cast(money.AMOUNT)
        .alias(f"_c{i}")
        for i, code in enumerate(codes)
    ]
    if not cells:
        pivot = daily_rows.select("day").distinct()
    else:
        pivot = daily_rows.groupBy("day").agg(*cells)
    return pivot.orderBy("day").toDF("day", *codes)
