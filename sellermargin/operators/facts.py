"""Line facts: every order line paired with its order, and its refunds summed per line.

The plan every report shares:

    orders (window, marketplaces) ──┐
                                    ├─ inner on (order_id, marketplace_code) ─┐
    order_lines (SKU) ──────────────┘                                         ├─ left on line key ─ facts
    refunds (window) ── sum per line key ─────────────────────────────────────┘

Refunds are summed per line *before* the join, so a line with many refunds is never
repeated. Repeated order or line rows do multiply, as they would in SQL. A refund
counts only when its own time and its order's time are both inside the window, and it
is booked on the order's day. Lines have no date, so the window reaches them only
through the join; the optimizer pushes the window and marketplace predicates into the
order and refund scans and infers the marketplace predicate for the line scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.dates import day_of
from sellermargin.operators.filters import Filters, where_all
from sellermargin.sources.schemas import LINE_KEY, ORDER_KEY


def select_orders(orders: DataFrame, f: Filters | None) -> DataFrame:
    """Orders inside the window and marketplace selection (all of them without filters)."""
    if f is None:
        return orders
    return where_all(orders, f.in_window("created_at"), f.marketplace_predicate())


def select_lines(lines: DataFrame, f: Filters | None) -> DataFrame:
    """Order lines passing the SKU selection."""
    if f is None:
        return lines
    return where_all(lines, f.sku_predicate())


def select_refunds(refunds: DataFrame, f: Filters | None) -> DataFrame:
    """Refunds whose own time is inside the window (all of them without a window).

    The marketplace selection is applied too; it changes nothing, because refunds
    only ever meet lines of selected orders, but it lets the scan skip rows early.
    """
    if f is None:
        return refunds
    return where_all(refunds, f.in_window("created_at"), f.marketplace_predicate())


def refunds_in_window(refunds: DataFrame, f: Filters) -> DataFrame:
    """Each refund inside the window, with its gross value; the order's time plays no part."""
    return select_refunds(refunds, Filters(f.start, f.end)).select(
        *LINE_KEY,
        "created_at",
        "amount_tax_excl",
        "tax_amount",
        money.refund_gross().alias("refund_gross"),
    )


def sum_refunds_per_line(refunds: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """Refund gross summed per line key (and tag columns); a NULL line id never matches.

    Partial aggregation runs before the shuffle, so a line with many refunds costs one
    row per task, not one per refund.
    """
    return (
        refunds.where(F.col("line_id").isNotNull())
        .groupBy(*LINE_KEY, *tags)
        .agg(F.sum(money.refund_gross()).cast(money.LINE_REFUNDS).alias("refund_amount"))
    )


def line_refunds(refunds: DataFrame, f: Filters | None) -> DataFrame:
    """In-window refunds summed per line key, whether or not such a line exists."""
    window = None if f is None else Filters(f.start, f.end)
    return sum_refunds_per_line(select_refunds(refunds, window))


def pair_lines(orders: DataFrame, lines: DataFrame, condition: Column | None = None) -> DataFrame:
    """Every line with every order row of the same (order_id, marketplace_code).

    Exact, case-sensitive keys; orphan lines and orders without lines drop out. An
    extra ``condition`` may refine the equi-join (used by multi-window plans).

    Lines are the streamed side and orders the buffered one: in a sort-merge join only
    the order rows of one key are held at a time, so an order with a huge number of
    lines streams through instead of filling a buffer.
    """
    if condition is None:
        joined = lines.join(orders, ORDER_KEY, "inner")
        order_cols = [c for c in orders.columns if c not in ORDER_KEY]
        line_cols = [c for c in lines.columns if c not in ORDER_KEY]
        return joined.select(*ORDER_KEY, *order_cols, *line_cols)
    joined = lines.alias("l").join(
        orders.alias("o"),
        [F.col(f"l.{k}") == F.col(f"o.{k}") for k in ORDER_KEY] + [condition],
        "inner",
    )
    line_cols = [c for c in lines.columns if c not in ORDER_KEY]
    order_cols = [c for c in orders.columns if c not in ORDER_KEY]
    return joined.select(
        *[F.col(f"o.{k}").alias(k) for k in ORDER_KEY],
        *[F.col(f"o.{c}").alias(c) for c in order_cols],
        *[F.col(f"l.{c}").alias(c) for c in line_cols],
    )


def attach_refunds(paired: DataFrame, per_line: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """Left-join summed refunds onto paired lines; lines without refunds get 0."""
    return paired.join(per_line, [*LINE_KEY, *tags], "left").withColumn(
        "refunds", money.zero_if_null("refund_amount", money.LINE_REFUNDS)
    ).drop("refund_amount")


LINE_COLUMNS = ["sku", "qty", "price_tax_excl", "price_tax_incl", "tax_amount", "fees_total"]


def build_facts(
    orders: DataFrame,
    lines: DataFrame,
    refunds: DataFrame,
    order_columns: Sequence[Column] = (),
    tags: Sequence[str] = (),
) -> DataFrame:
    """Line facts from already-selected orders, lines and refunds.

    ``order_columns`` are extra expressions on the order row (such as its day);
    ``tags`` are columns present on both orders and refunds that must also match, so
    that several windows can be answered in one pass without sharing refunds.
    """
    order_side = orders.select(*ORDER_KEY, *tags, *order_columns)
    line_side = lines.select(*ORDER_KEY, "line_id", *LINE_COLUMNS)
    paired = pair_lines(order_side, line_side)
    per_line = sum_refunds_per_line(refunds, tags)
    return attach_refunds(paired, per_line, tags).select(
        *ORDER_KEY,
        "line_id",
        *tags,
        *[c for c in order_side.columns if c not in ORDER_KEY and c not in tags],
        "sku",
        "qty",
        money.unit_gross_strict().alias("unit_gross_strict"),
        money.unit_gross_lenient().alias("unit_gross_lenient"),
        "refunds",
        money.line_fees().alias("fees"),
    )


def line_facts(tables, f: Filters | None) -> DataFrame:
    """The shared per-line fact table of a window (all history when ``f`` is None).

    Columns: keys, ``day`` of the order, SKU, quantity, both unit gross prices,
    in-window refunds of the line and its fees.
    """
    facts = build_facts(
        select_orders(tables.shop_orders, f),
        select_lines(tables.order_lines, f),
        select_refunds(tables.refunds, f),
        order_columns=[day_of("created_at").alias("day")],
    )
    return facts.select(
        "marketplace_code",
        "order_id",
        "line_id",
        "day",
        "sku",
        "qty",
        "unit_gross_strict",
        "unit_gross_lenient",
        "refunds",
        "fees",
    )


def lines_in_window(tables, f: Filters) -> DataFrame:
    """Order lines whose order is in the window and selection, with the order's time."""
    orders = select_orders(tables.shop_orders, f).select(*ORDER_KEY, "created_at")
    lines = select_lines(tables.order_lines, f)
    return pair_lines(orders, lines).select(
        "order_id",
        "marketplace_code",
        "line_id",
        "created_at",
        "sku",
        "qty",
        "price_tax_excl",
        "price_tax_incl",
        "tax_amount",
        "shipping_price",
        "fees_total",
    )
