"""Monthly close: late amounts go into the month being closed, and closed months stay."""

from __future__ import annotations

import datetime as dt

from golden import _line, _refund, golden_tables
from sellermargin.plans.monthly_close import monthly_close


def at(month: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, 12)


def months(df) -> dict:
    return {(r.marketplace_code, r.month.month): (float(r.gmv), float(r.refunds), float(r.fees), float(r.contribution)) for r in df.collect()}


ORDERS = [("A", "M", at(1)), ("B", "M", at(3)), ("X", "N", at(3, 31))]
LINES = [
    _line("A", "M", "1", "S", 2, 0, 10, 0, 0, 1), _line("B", "M", "1", "S", 1, 4, None, None, 0, None),
    _line("X", "N", "1", "S", None, 0, 5, 0, 0, 0),  # no quantity: a row of zeros
]
REFUNDS = [
    _refund("A", "M", "1", at(2), 3, 1), _refund("A", "M", "1", at(2, 9), 1, 0),
    _refund("B", "M", "1", at(1), 2, 0),  # before its order: counts from March on
    _refund("A", "M", None, at(2), 99, 0),
]
FIRST = {("M", 1): (20, 0, 1, 19), ("M", 2): (0, 5, 0, -5), ("M", 3): (4, 2, 0, 2), ("N", 3): (0, 0, 0, 0)}


def test_late_amounts_go_into_the_open_month(spark, scratch):
    store = f"{scratch}/close"
    tables = golden_tables(spark, ORDERS, LINES, REFUNDS)
    assert months(monthly_close(tables, store, "2024-01-15")) == {("M", 1): FIRST["M", 1]}
    assert months(monthly_close(tables, store)) == FIRST  # February was skipped and is closed first
    assert months(monthly_close(tables, store)) == FIRST

    # Later: a late refund and a late order of January, marketplace N's lines are gone, and a new order.
    orders = [*ORDERS, ("L", "M", at(1, 20)), ("C", "M", at(4))]
    lines = [*LINES[:2], _line("L", "M", "1", "S", 1, 0, 7, 0, 0, 0), _line("C", "M", "1", "S", 1, 0, 1, 0, 0, 0)]
    changed = golden_tables(spark, orders, lines, [*REFUNDS, _refund("A", "M", "1", at(3), 6, 0)])
    assert months(monthly_close(changed, store, "2024-03-01")) == FIRST
    assert months(monthly_close(changed, store)) == FIRST | {("M", 4): (8, 6, 0, 2), ("N", 4): (0, 0, 0, 0)}


def test_a_month_before_the_first_closed_one(spark, scratch):
    store = f"{scratch}/close"
    monthly_close(golden_tables(spark, ORDERS[1:], LINES, REFUNDS), store)
    rows = months(monthly_close(golden_tables(spark, ORDERS, LINES, REFUNDS), store))
    assert rows == {("M", 1): (20, 0, 1, 19), ("M", 2): (0, 5, 0, -5), ("M", 3): (4, 2, 0, 2), ("N", 3): (0, 0, 0, 0)}


def test_no_orders(spark, scratch):
    assert monthly_close(golden_tables(spark, [], [], []), f"{scratch}/close").count() == 0
