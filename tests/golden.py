"""A small, hand-made seller data set whose every row exercises one rule.

All rows are made up for the tests. The window the expected values assume is
2024-03-01 to 2024-03-04 with no marketplace or SKU filter.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from sellermargin.sources import schemas
from sellermargin.sources.tables import SellerTables

T = dt.datetime

MARKETPLACES = [("BBB", "Beta"), ("AAA", "Alpha"), ("CCC", "Gamma")]

ORDERS = [
    ("O1", "AAA", T(2024, 3, 1, 0, 0, 0)),  # first instant of the window
    ("O1", "BBB", T(2024, 3, 1, 12, 0, 0)),  # same id in another marketplace
    ("O2", "AAA", T(2024, 3, 2, 9, 0, 0)),  # holds the incomplete lines
    ("O3", "BBB", T(2024, 3, 4, 23, 59, 59, 999999)),  # last instant of the window
    ("O4", "AAA", T(2024, 3, 5, 0, 0, 0)),  # first instant after the window
    ("O5", "AAA", T(2024, 1, 15, 10, 0, 0)),  # before the window, refunded inside it
    ("O6", "ZZZ", T(2024, 3, 2, 15, 0, 0)),  # code missing from the marketplace list
    ("O7", "AAA", T(2024, 3, 3, 8, 0, 0)),  # no lines: a gap day
]


def _line(order, code, line, sku, qty, excl, incl, tax, ship, fees):
    def d(v):
        return None if v is None else D(str(v))

    return (order, code, line, sku, d(qty), d(excl), d(incl), d(tax), d(ship), d(fees))


LINES = [
    _line("O1", "AAA", "L1", "S1", 2, 10, 12, 2, 5, 3),  # two refunds; shipping ignored
    _line("O1", "AAA", "L2", "S2", 1, 20, None, 4, None, None),  # net plus tax; no fees
    _line("O1", "BBB", "L1", "S1", 1, 10, 13, 2, 0, 1),  # gross price wins
    _line("O2", "AAA", "L1", "S1", 3, 10, None, None, 0, 2),  # no tax
    _line("O2", "AAA", "L2", "S3", 1, None, None, 2, 0, 0.5),  # only tax
    _line("O2", "AAA", "L3", None, 1, None, None, None, 0, 1),  # no price and no SKU
    _line("O2", "AAA", "L4", "S2", None, 20, 24, 4, 0, 2),  # NULL quantity in a mixed group
    _line("O3", "BBB", "L1", "S4", None, 10, 12, 2, 0, 4),  # all-NULL group
    _line("O4", "AAA", "L1", "S1", 1, 10, 12, 2, 0, 1),  # after the window
    _line("O5", "AAA", "L1", "S1", 1, 10, 12, 2, 0, 1),  # before the window
    _line("O6", "ZZZ", "L1", "S1", 1, 1000, 1200, 200, 0, 100),  # needs a thousands separator
    _line("O9", "AAA", "L1", "S1", 1, 10, 12, 2, 0, 1),  # has no order
]


def _refund(order, code, line, at, amount, tax):
    return (order, code, line, at, None if amount is None else D(str(amount)), None if tax is None else D(str(tax)))


REFUNDS = [
    _refund("O1", "AAA", "L1", T(2024, 3, 1, 18), 5, 1),  # same day
    _refund("O1", "AAA", "L1", T(2024, 3, 4, 10), 2, None),  # booked on the order's day
    _refund("O1", "AAA", "L2", T(2024, 3, 5, 0), 20, 4),  # refund outside the window
    _refund("O1", "BBB", "L1", T(2024, 3, 2, 10), None, 1),  # must not reach AAA's O1
    _refund("O5", "AAA", "L1", T(2024, 3, 2, 10), 10, 2),  # order outside the window
    _refund("O2", "AAA", None, T(2024, 3, 2, 12), 7, 0),  # no line, so dropped
]

PORTALS = [("AAA", "https://a.example"), ("BBB", "https://b.example/")]

WINDOW = (dt.date(2024, 3, 1), dt.date(2024, 3, 4))


def golden_tables(spark, orders=None, lines=None, refunds=None, marketplaces=None) -> SellerTables:
    return SellerTables(
        shop_orders=spark.createDataFrame(ORDERS if orders is None else orders, schemas.SHOP_ORDERS),
        order_lines=spark.createDataFrame(LINES if lines is None else lines, schemas.ORDER_LINES),
        refunds=spark.createDataFrame(REFUNDS if refunds is None else refunds, schemas.REFUNDS),
        marketplaces=spark.createDataFrame(MARKETPLACES if marketplaces is None else marketplaces, schemas.MARKETPLACES),
        portals=spark.createDataFrame(PORTALS, schemas.PORTALS),
    )
