"""What refunds are still to come, judged by how earlier orders' refunds arrived over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.dates import day_of, month_of, to_date, wall_clock
from sellermargin.sources.schemas import LINE_KEY, ORDER_KEY
from sellermargin.sources.tables import SellerTables


def _last_day(tables: SellerTables, last: dt.date | str | None) -> dt.date:
    """`last`, or the day of the latest order; any day will do where there are no orders."""
    if last is not None:
        return to_date(last)
    latest = tables.shop_orders.agg(F.max("created_at")).first()[0]
    return latest.date() if latest else dt.date(1970, 1, 1)


def refund_reserve(tables: SellerTables, last: dt.date | str | None = None) -> DataFrame:
    """Refunds so far and still expected, per marketplace and month of the order.

    Refunds up to month `last` form a triangle: the younger the orders, the fewer months of refunds
    are known. For each age in months, the growth of refunds to the next age is taken from all
    order months old enough to show it, and a month's refunds so far are multiplied by the growth
    at every age it has yet to reach. Refunds before their order's month count as age 0.
    """
    day = _last_day(tables, last)
    end = dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)

    def number(month: Column | str) -> Column:
        return F.year(month) * 12 + F.month(month)

    known = F.col("created_at") < wall_clock(end)
    orders = tables.shop_orders.where(known).select(*ORDER_KEY, month_of("created_at").alias("month"))
    refunds = (
        tables.refunds.where(known & F.col("line_id").isNotNull())
        .groupBy(*LINE_KEY, number("created_at").alias("refunded_in"))
        .agg(F.sum(money.refund_gross()).cast(money.LINE_REFUNDS).alias("amount"))
    )
    paired = tables.order_lines.select(*LINE_KEY).join(refunds, LINE_KEY).join(orders, ORDER_KEY)
    age = F.greatest(F.col("refunded_in") - number("month"), F.lit(0)).alias("age")
    new = paired.groupBy("marketplace_code", "month", age).agg(F.sum("amount").alias("amount"))

    # From here on there is one row for each marketplace, order month and age.
    ages = F.sequence(F.lit(0), F.lit(day.year * 12 + day.month) - number("month"))
    grid = orders.select("marketplace_code", "month").distinct().withColumn("age", F.explode(ages))
    by_age = Window.partitionBy("marketplace_code", "month").orderBy("age")
    total = F.sum(F.coalesce("amount", F.lit(0))).over(by_age).cast(money.LINE_REFUNDS)
    triangle = grid.join(new, ["marketplace_code", "month", "age"], "left").withColumn("refunded", total)
    triangle = triangle.withColumn("next", F.lead("refunded").over(by_age))

    before, after = F.sum(F.when(F.col("next").isNotNull(), F.col("refunded"))), F.sum("next")
    growth = F.when(before != 0, after.cast("double") / before.cast("double")).otherwise(1.0)
    rest = Window.partitionBy("marketplace_code").orderBy(F.desc("age"))
    to_come = triangle.groupBy("marketplace_code", "age").agg(growth.alias("growth")).select(
        "marketplace_code", "age", F.product("growth").over(rest).alias("to_come")
    )
    expected = F.col("refunded").cast("double") * F.col("to_come")
    return triangle.where("next is null").join(to_come, ["marketplace_code", "age"]).select(
        "marketplace_code", "month", "refunded", expected.alias("expected"), (expected - F.col("refunded").cast("double")).alias("outstanding")
    )


def refund_survival(tables: SellerTables, last: dt.date | str | None = None) -> DataFrame:
    """Share of order lines refunded by each age in days, per marketplace.

    A line is watched from its order to the day `last`. At every age the share newly refunded is
    taken among the lines still watched and not yet refunded (the product-limit estimate), so young
    orders count for as long as they could be seen, and neither dilute nor inflate later ages.
    """
    day = _last_day(tables, last)
    known = F.col("created_at") < wall_clock(day + dt.timedelta(days=1))
    orders = tables.shop_orders.where(known).select(*ORDER_KEY, day_of("created_at").alias("ordered"))
    first = tables.refunds.where(known & F.col("line_id").isNotNull()).groupBy(*LINE_KEY).agg(F.min(day_of("created_at")).alias("refunded_on"))
    lines = tables.order_lines.select(*LINE_KEY).join(first, LINE_KEY, "left").join(orders, ORDER_KEY)
    # A refund is never later than the last day watched, so a line leaves at the refund if it has one.
    age = F.greatest(F.datediff(F.coalesce("refunded_on", F.lit(day)), "ordered"), F.lit(0)).alias("age")
    left = lines.groupBy("marketplace_code", age).agg(F.count(F.lit(1)).alias("lines"), F.count("refunded_on").alias("refunded"))
    older = Window.partitionBy("marketplace_code").orderBy(F.desc("age"))
    younger = Window.partitionBy("marketplace_code").orderBy("age")
    rows = left.withColumn("at_risk", F.sum("lines").over(older)).where("refunded > 0")
    share = 1 - F.product(1 - F.col("refunded") / F.col("at_risk")).over(younger)
    return rows.select("marketplace_code", "age", "at_risk", "refunded", share.alias("refunded_share"))
