"""Refund reserve and survival on hand-worked tables."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import _line, _refund, golden_tables
from sellermargin.plans.refund_timing import refund_reserve, refund_survival


def at(month: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, 12)


def test_four_months_of_refunds(spark):
    orders = [(f"O{m}", "M", at(m)) for m in (1, 2, 3, 4)] + [("late", "M", at(5)), ("X", "N", at(4))]
    lines = [_line(f"O{m}", "M", "1", "S", 1, 1, 1, 0, 0, 0) for m in (1, 2, 3, 4)] + [_line("late", "M", "1", "S", 1, 1, 1, 0, 0, 0)]
    refunds = [
        _refund("O1", "M", "1", dt.datetime(2023, 12, 31), 4, None), _refund("O1", "M", "1", at(1, 9), 5, 1),  # 10 at age 0
        _refund("O1", "M", "1", at(2), 10, 0), _refund("O1", "M", "1", at(3), 4, 0), _refund("O1", "M", "1", at(4), 6, 0),
        _refund("O2", "M", "1", at(2), 20, 0), _refund("O2", "M", "1", at(3), 10, 0), _refund("O2", "M", "1", at(4), 6, 0),
        _refund("O3", "M", "1", at(3), 10, 0), _refund("O3", "M", "1", at(4), 10, 0),
        _refund("O4", "M", "1", at(4), 7, 0), _refund("O4", "M", "1", at(5), 99, 0), _refund("O4", "M", None, at(4), 99, 0),
    ]
    # Totals by age: 10 20 24 30 / 20 30 36 / 10 20 / 7. Growth: 70/40, 60/50, 30/24.
    rows = refund_reserve(golden_tables(spark, orders, lines, refunds), "2024-04-15").collect()
    got = {(r.marketplace_code, r.month.month): (float(r.refunded), r.expected, r.outstanding) for r in rows}
    later = 30 / 24
    expected = {("M", 1): (30, 30), ("M", 2): (36, 36 * later), ("M", 3): (20, 20 * 1.2 * later), ("M", 4): (7, 7 * 1.75 * 1.2 * later), ("N", 4): (0, 0)}
    assert got.keys() == expected.keys()
    for key, (refunded, total) in expected.items():
        assert got[key] == pytest.approx((refunded, total, total - refunded))


def test_recent_orders_count_while_they_are_watched(spark):
    # Four lines on 1 March and one on 9 March, watched until 11 March.
    orders = [("A", "M", at(3, 1)), ("B", "M", at(3, 9)), ("C", "M", at(3, 12))]
    lines = [_line("A", "M", str(i), "S", 1, 1, 1, 0, 0, 0) for i in range(4)] + [_line(o, "M", "0", "S", 1, 1, 1, 0, 0, 0) for o in "BC"]
    refunds = [
        _refund("A", "M", "0", at(2, 1), None, None),  # before the order: age 0
        _refund("A", "M", "1", at(3, 9), 1, 0), _refund("A", "M", "1", at(3, 6), 1, 0),  # the first one counts: age 5
        _refund("A", "M", "2", at(3, 12), 1, 0), _refund("B", "M", None, at(3, 9), 1, 0),  # too late, and without a line
    ]
    rows = refund_survival(golden_tables(spark, orders, lines, refunds), "2024-03-11").collect()
    # At age 5 the line of 9 March, watched for two days, is no longer at risk.
    got = sorted((r.age, r.at_risk, r.refunded, r.refunded_share) for r in rows)
    assert got == [(0, 5, 1, pytest.approx(1 / 5)), (5, 3, 1, pytest.approx(1 - 4 / 5 * 2 / 3))]


def test_without_orders(spark):
    tables = golden_tables(spark, [], [], [])
    assert refund_reserve(tables).count() == refund_survival(tables).count() == 0
