"""The order-line ledger: one row per order line of a window, and ways to page through it.

The ledger uses the strict unit gross (NULL when the fallback lacks net price or
tax), so its rows need not add up to the reports. It is sorted newest first: day,
order id and line id descending with NULLs first, then marketplace ascending; the
remaining columns break what ties are left, so pages are stable.

Ways to page:

* a page by number: rows are counted per day first, without refunds, and only the days that
  the page covers are joined, so every depth costs about the same. Each task keeps the top rows
  of those days; only a page deep within very large days has them numbered;
* full numbering: distributed row numbers (``number_rows``);
* reading onward from a position: keyset paging, a filter plus a top-k.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.dates import day_of, in_days, to_date, wall_clock
from sellermargin.operators.facts import line_facts, select_lines, select_orders
from sellermargin.operators.filters import Filters
from sellermargin.operators.numbering import number_rows
from sellermargin.sources.schemas import ORDER_KEY

LEDGER_COLUMNS = [
    "day",
    "marketplace_code",
    "order_id",
    "line_id",
    "sku",
    "qty",
    "unit_gross",
    "line_gmv",
    "refunds",
    "fees",
]

#: Rows that each task may keep in order to find a page without numbering whole days.
TOP_ROWS = 10_000


def ledger_order() -> list[Column]:
    """Newest first on the four ledger keys, then the other columns as tie-breakers."""
    return [
        F.col("day").desc_nulls_first(),
        F.col("order_id").desc_nulls_first(),
        F.col("line_id").desc_nulls_first(),
        F.col("marketplace_code").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ["sku", "qty", "unit_gross", "line_gmv", "refunds", "fees"]],
    ]


def ledger_from_facts(facts: DataFrame) -> DataFrame:
    return facts.select(
        "day",
        "marketplace_code",
        "order_id",
        "line_id",
        "sku",
        "qty",
        F.col("unit_gross_strict").alias("unit_gross"),
        money.line_gmv(F.col("unit_gross_strict")).alias("line_gmv"),
        F.col("refunds").cast(money.AMOUNT).alias("refunds"),
        F.col("fees"),
    )


def order_ledger(tables, f: Filters | None) -> DataFrame:
    """One row per (order line, order row) pair of the window, with in-window refunds."""
    return ledger_from_facts(line_facts(tables, f))


def ledger_day_counts(tables, f: Filters | None) -> DataFrame:
    """Ledger rows per day before paging. Refunds never change them.

    The number of (line, order row) pairs is, per order key, the lines times the order
    rows. Both are counted per key first (partial aggregation collapses a hot key or a
    pile of copies in every task), so the join sees one row per key and day.
    """
    orders = select_orders(tables.shop_orders, f).groupBy(*ORDER_KEY, day_of("created_at").alias("day"))
    lines = select_lines(tables.order_lines, f).groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("line_rows"))
    pairs = lines.join(orders.agg(F.count(F.lit(1)).alias("order_rows")), ORDER_KEY)
    return pairs.groupBy("day").agg(F.sum(F.col("line_rows") * F.col("order_rows")).alias("row_count"))


def ledger_row_count(tables, f: Filters | None) -> DataFrame:
    """One row: the number of ledger rows before paging."""
    return ledger_day_counts(tables, f).agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_count"))


def rows_by_day(tables, f: Filters | None) -> list[tuple[dt.date | None, int]]:
    """Days and their ledger rows in ledger order; one entry per calendar day at most."""
    counts = ledger_day_counts(tables, f).orderBy(F.col("day").desc_nulls_first()).collect()
    return [(row["day"], row["row_count"]) for row in counts]


def check_page_size(page_size: int) -> int:
    size = int(page_size)
    if size < 1:
        raise ValueError(f"page_size must be at least 1, got {page_size}")
    return size


def max_page(total: Column | int, page_size: int) -> Column:
    total_col = total if isinstance(total, Column) else F.lit(total)
    return F.greatest(F.lit(1), F.ceil(total_col / F.lit(page_size))).cast("bigint")


def ledger_page_count(tables, f: Filters | None, page_size: int = 100) -> DataFrame:
    """One row: total ledger rows and the number of pages (at least 1)."""
    size = check_page_size(page_size)
    return ledger_row_count(tables, f).select(
        F.col("total_count").cast("bigint").alias("total_count"),
        max_page(F.col("total_count"), size).alias("max_page"),
    )


def number_ledger(ledger: DataFrame, page_size: int | None = None) -> DataFrame:
    """Every ledger row with its 1-based ``row_number`` (and ``page``) in ledger order."""
    numbered = number_rows(ledger, ledger_order())
    if page_size is not None:
        size = check_page_size(page_size)
        numbered = numbered.withColumn("page", F.ceil(F.col("row_number") / F.lit(size)).cast("bigint"))
    return numbered


def slice_ledger(tables, f: Filters | None, days: list[tuple[dt.date | None, int]], offset: int, size: int) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of the ledger order.

    ``days`` are the rows by day. Orders of other days than those of the slice are left
    out by the scan; refunds keep the whole window.
    """
    covered, first, before = [], 0, 0
    for day, rows in days:
        if before < offset + size and before + rows > offset:
            first = first if covered else before
            covered.append(day)
        before += rows
    if not covered:
        return order_ledger(tables, f).limit(0)
    dated = [day for day in covered if day is not None]
    created = F.col("created_at")
    within = in_days(created, min(dated), max(dated)) if dated else F.lit(False)
    if None in covered:
        within = within | created.isNull()
    ledger = order_ledger(replace(tables, shop_orders=tables.shop_orders.where(within)), f)
    skip = offset - first
    if skip + size <= TOP_ROWS:
        return ledger.orderBy(*ledger_order()).offset(skip).limit(size)
    number = F.col("row_number")
    return (
        number_rows(ledger, ledger_order())
        .where((number > skip) & (number <= skip + size))
        .orderBy("row_number")
        .drop("row_number")
    )


def ledger_page(
    tables, f: Filters | None, page: int = 1, page_size: int = 100, days: list[tuple[dt.date | None, int]] | None = None
) -> DataFrame:
    """One page of the ledger, newest first, each row carrying the unpaged row count.

    A page below 1 becomes 1; a page past the end has no rows. ``days`` are the rows by
    day where the caller has them already.
    """
    size = check_page_size(page_size)
    page = max(1, int(page))
    days = rows_by_day(tables, f) if days is None else days
    rows = slice_ledger(tables, f, days, (page - 1) * size, size)
    return rows.withColumn("total_count", F.lit(sum(n for _, n in days)).cast("bigint"))


def ledger_page_clamped(tables, f: Filters | None, page: int = 1, page_size: int = 100) -> DataFrame:
    """A ledger page with ``page`` and ``max_page``, falling back to page 1 past the end.

    Past the end, the dashboard reads the empty page's total as 0, so it shows page 1
    of 1, while the rows of page 1 still carry the true total count.
    """
    size = check_page_size(page_size)
    page = max(1, int(page))
    days = rows_by_day(tables, f)
    total = sum(n for _, n in days)
    if (page - 1) * size < total:
        pages = max(1, -(-total // size))
    else:
        page, pages = 1, 1
    rows = ledger_page(tables, f, page, size, days)
    return rows.withColumn("page", F.lit(page).cast("bigint")).withColumn("max_page", F.lit(pages).cast("bigint"))


def ledger_paginated(tables, f: Filters | None, page_size: int = 100) -> DataFrame:
    """Every ledger row with its row number and page, so pages cover the ledger once."""
    numbered = number_ledger(order_ledger(tables, f), page_size)
    return numbered.select("page", "row_number", *LEDGER_COLUMNS)


POSITION_KEYS = ["day", "order_id", "line_id", "marketplace_code"]


def _after_desc_nulls_first(column: Column, value: Any) -> Column:
    if value is None:
        return column.isNotNull()
    return column.isNotNull() & (column < F.lit(value))


def _after_asc_nulls_last(column: Column, value: Any) -> Column:
    if value is None:
        return F.lit(False)
    return column.isNull() | (column > F.lit(value))


def after_position(position: Sequence[Any]) -> Column:
    """Rows strictly after ``(day, order_id, line_id, marketplace_code)`` in ledger order."""
    day, order_id, line_id, code = position
    comparisons = [
        (F.col("day"), day, _after_desc_nulls_first),
        (F.col("order_id"), order_id, _after_desc_nulls_first),
        (F.col("line_id"), line_id, _after_desc_nulls_first),
        (F.col("marketplace_code"), code, _after_asc_nulls_last),
    ]
    result = F.lit(False)
    equal_so_far = F.lit(True)
    for column, value, after in comparisons:
        result = result | (equal_so_far & after(column, value))
        equal_so_far = equal_so_far & column.eqNullSafe(F.lit(value))
    return result


def ledger_keyset_page(
    tables, f: Filters | None, page_size: int = 100, position: Sequence[Any] | None = None
) -> DataFrame:
    """The next ``page_size`` ledger rows after ``position`` (all rows from the top without
    one), plus any rows tied with the last of them on the four ledger keys.

    One bounded query finds the last row's keys; the page is then a filter on the
    ledger, so reading deep never costs more than reading the first page.
    """
    size = check_page_size(page_size)
    if position is not None and position[0] is not None:
        # No later day can follow the position, so the scan leaves those orders out.
        until = F.col("created_at") < wall_clock(to_date(position[0]) + dt.timedelta(days=1))
        tables = replace(tables, shop_orders=tables.shop_orders.where(until))
    ledger = order_ledger(tables, f)
    if position is not None:
        ledger = ledger.where(after_position(position))
    last = ledger.orderBy(*ledger_order()).limit(size).select(*POSITION_KEYS).collect()
    if not last:
        return ledger.limit(0)
    boundary = [last[-1][k] for k in POSITION_KEYS]
    return ledger.where(~after_position(boundary)).orderBy(*ledger_order())
