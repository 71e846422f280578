"""Reports over several windows at once, each window counted exactly as if run alone.

A refund counts only inside its window, so windows cannot be sliced from one another.
These plans tag every order and refund with the window(s) it falls in and add the tag
to the refund join key, so all windows are answered in one pass over the tables and
no refund leaks into a neighbouring window. The window lists are small and checked
before they are broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.dates import MAX_ZONE_OFFSET, day_of, in_range, month_of, to_date, utc_to_zone, wall_clock
from sellermargin.operators import rollups
from sellermargin.operators.facts import build_facts, pair_lines, attach_refunds, sum_refunds_per_line
from sellermargin.operators.filters import Filters, where_all
from sellermargin.sources.schemas import ORDER_KEY
from sellermargin.sources.tables import SellerTables


def monthly_profitability(tables: SellerTables) -> DataFrame:
    """Per marketplace and calendar month, each month its own window.

    A refund counts only in the month of its own time, and only for orders of that
    same month; the month joins the refund key.
    """
    orders = tables.shop_orders.withColumn("month", month_of("created_at"))
    refunds = tables.refunds.withColumn("month", month_of("created_at"))
    facts = build_facts(orders, tables.order_lines, refunds, tags=["month"])
    return rollups.profit_by(facts, ["marketplace_code", "month"]).select(
        "marketplace_code", "month", *rollups.METRICS
    )


def window_comparison(tables: SellerTables, f: Filters) -> DataFrame:
    """Each marketplace's GMV and contribution in the window and in the equally long
    window just before it. A window without the marketplace reads 0."""
    prior_start = f.start - dt.timedelta(days=f.days)
    span_lo, span_hi, cut = prior_start, f.end_exclusive, wall_clock(f.start)

    def tag(df: DataFrame) -> DataFrame:
        df = where_all(df, in_range("created_at", span_lo, span_hi), f.marketplace_predicate())
        return df.withColumn("period", F.when(F.col("created_at") >= cut, F.lit("current")).otherwise(F.lit("prior")))

    lines = where_all(tables.order_lines, f.sku_predicate())
    facts = build_facts(tag(tables.shop_orders), lines, tag(tables.refunds), tags=["period"])
    totals = facts.groupBy("marketplace_code", "period").agg(*rollups.profit_sums())

    def metric(name: str, period: str):
        return money.sum_or_zero(F.when(F.col("period") == period, F.col(name)))

    summed = totals.groupBy("marketplace_code").agg(
        *[metric(m, p).alias(f"{p}_{m}") for p in ("current", "prior") for m in ("gmv", "refunds", "fees")]
    )
    return summed.select(
        "marketplace_code",
        F.col("current_gmv").alias("gmv"),
        F.col("prior_gmv").alias("prior_gmv"),
        money.contribution("current_gmv", "current_refunds", "current_fees").alias("contribution"),
        money.contribution("prior_gmv", "prior_refunds", "prior_fees").alias("prior_contribution"),
    )


def _window_table(spark, rows: list[tuple], schema: str) -> DataFrame:
    if not rows:
        raise ValueError("at least one window is needed")
    return spark.createDataFrame(rows, schema)


def refund_window_sensitivity(tables: SellerTables, start: dt.date | str, ends: Sequence[dt.date | str]) -> DataFrame:
    """Refunds per marketplace and day of the order for each window end: how a day's
    refunds move as the window grows. One row per end, marketplace and day with lines."""
    start = to_date(start)
    end_dates = sorted({to_date(e) for e in ends})
    if end_dates and end_dates[0] < start:
        raise ValueError("every end must be on or after the start")
    spark = tables.shop_orders.sparkSession
    windows = _window_table(
        spark,
        [(e, e + dt.timedelta(days=1)) for e in end_dates],
        "end_date date, _end_excl date",
    )
    hi = end_dates[-1] + dt.timedelta(days=1)

    def spread(df: DataFrame) -> DataFrame:
        return (
            df.where(in_range("created_at", start, hi))
            .join(windows, F.col("created_at") < F.col("_end_excl").cast("timestamp_ntz"))
            .drop("_end_excl")
        )

    facts = build_facts(
        spread(tables.shop_orders),
        tables.order_lines,
        spread(tables.refunds),
        order_columns=[day_of("created_at").alias("day")],
        tags=["end_date"],
    )
    return facts.groupBy("end_date", "marketplace_code", "day").agg(
        F.sum("refunds").cast(money.AMOUNT).alias("refunds")
    )


@dataclass(frozen=True)
class FilterSet:
    """One dashboard filter set of a batch run, with its id."""

    filter_id: str
    filters: Filters


def daily_profitability_batch(tables: SellerTables, filter_sets: Sequence[FilterSet]) -> DataFrame:
    """Daily profitability for many filter sets in one pass, rows tagged by filter id.

    Orders are matched to every set whose window and marketplaces they pass; refunds
    to every set whose window they fall in; the set's SKU refines the line join. The
    filter id joins the refund key, so overlapping windows never share refunds.
    """
    spark = tables.shop_orders.sparkSession
    rows = [
        (
            fs.filter_id,
            fs.filters.start,
            fs.filters.end_exclusive,
            list(fs.filters.marketplaces),
            fs.filters.sku,
        )
        for fs in filter_sets
    ]
    sets = _window_table(spark, rows, "filter_id string, _lo date, _hi date, _codes array<string>, _sku string")
    lo = min(fs.filters.start for fs in filter_sets)
    hi = max(fs.filters.end_exclusive for fs in filter_sets)
    in_set = (F.col("created_at") >= F.col("_lo").cast("timestamp_ntz")) & (
        F.col("created_at") < F.col("_hi").cast("timestamp_ntz")
    )
    code_ok = (F.size("_codes") == 0) | F.array_contains("_codes", F.col("marketplace_code"))
    orders = (
        tables.shop_orders.where(in_range("created_at", lo, hi))
        .join(sets, in_set & code_ok)
        .select(*ORDER_KEY, "filter_id", "_sku", day_of("created_at").alias("day"))
    )
    refunds = tables.refunds.where(in_range("created_at", lo, hi)).join(sets.select("filter_id", "_lo", "_hi"), in_set)
    lines = tables.order_lines.select(*ORDER_KEY, "line_id", "sku", "qty", "price_tax_excl", "price_tax_incl", "tax_amount", "fees_total")
    paired = pair_lines(orders, lines, F.col("o._sku").isNull() | (F.col("l.sku") == F.col("o._sku")))
    facts = attach_refunds(paired, sum_refunds_per_line(refunds, ["filter_id"]), ["filter_id"]).select(
        "filter_id",
        "marketplace_code",
        "day",
        "qty",
        money.unit_gross_lenient().alias("unit_gross_lenient"),
        "refunds",
        money.line_fees().alias("fees"),
    )
    return rollups.profit_by(facts, ["filter_id", "marketplace_code", "day"]).select(
        "filter_id", "marketplace_code", "day", *rollups.METRICS
    )


def daily_profitability_in_zone(tables: SellerTables, f: Filters, zone: str = "UTC") -> DataFrame:
    """Daily profitability with stored times read as UTC and days taken in ``zone``.

    A UTC range widened by the largest zone offset is pushed into the scans; the
    exact test runs on the converted local time.
    """
    lo = dt.datetime.combine(f.start, dt.time()) - MAX_ZONE_OFFSET
    hi = dt.datetime.combine(f.end_exclusive, dt.time()) + MAX_ZONE_OFFSET
    local = utc_to_zone("created_at", zone)

    def localise(df: DataFrame) -> DataFrame:
        coarse = in_range("created_at", lo, hi)
        return where_all(df, coarse, f.marketplace_predicate()).withColumn("created_at", local).where(
            f.in_window("created_at")
        )

    facts = build_facts(
        localise(tables.shop_orders),
        where_all(tables.order_lines, f.sku_predicate()),
        localise(tables.refunds),
        order_columns=[day_of("created_at").alias("day")],
    )
    return rollups.daily(facts)
