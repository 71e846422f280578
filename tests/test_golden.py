"""Hand-worked expected results on the small golden data set, compared in order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from conftest import rows_of
from golden import ORDERS, REFUNDS, WINDOW, golden_tables
from sellermargin.operators import ledger, links
from sellermargin.operators.filters import Filters
from sellermargin.plans import dashboard, reports

d = dt.date
N = None


def dec(*values):
    return tuple(None if v is None else D(str(v)).normalize() for v in values)


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def window():
    return Filters(*WINDOW)


def test_daily_profitability(tables, window):
    got = rows_of(reports.daily_profitability(tables, window))
    assert got == [
        ("AAA", d(2024, 3, 1), *dec(48, 8, 3, 37)),
        ("BBB", d(2024, 3, 1), *dec(13, 1, 1, 11)),
        ("AAA", d(2024, 3, 2), *dec(32, 0, 5.5, 26.5)),
        ("ZZZ", d(2024, 3, 2), *dec(1200, 0, 100, 1100)),
        ("BBB", d(2024, 3, 4), *dec(N, 0, 4, N)),
    ]


def test_sku_profitability(tables, window):
    got = rows_of(reports.sku_profitability(tables, window))
    assert got == [
        ("BBB", "S4", *dec(N, N, 0, 4, N)),
        ("ZZZ", "S1", *dec(1, 1200, 0, 100, 1100)),
        ("AAA", "S1", *dec(5, 54, 8, 5, 41)),
        ("AAA", "S2", *dec(1, 24, 0, 2, 22)),
        ("BBB", "S1", *dec(1, 13, 1, 1, 11)),
        ("AAA", "S3", *dec(1, 2, 0, 0.5, 1.5)),
        ("AAA", None, *dec(1, 0, 0, 1, -1)),
    ]


def test_order_ledger_in_ledger_order(tables, window):
    page = ledger.ledger_page(tables, window, page=1, page_size=100)
    got = [row[:10] for row in rows_of(page)]
    assert got == [
        (d(2024, 3, 4), "BBB", "O3", "L1", "S4", *dec(N, 12, N, 0, 4)),
        (d(2024, 3, 2), "ZZZ", "O6", "L1", "S1", *dec(1, 1200, 1200, 0, 100)),
        (d(2024, 3, 2), "AAA", "O2", "L4", "S2", *dec(N, 24, N, 0, 2)),
        (d(2024, 3, 2), "AAA", "O2", "L3", None, *dec(1, N, N, 0, 1)),
        (d(2024, 3, 2), "AAA", "O2", "L2", "S3", *dec(1, N, N, 0, 0.5)),
        (d(2024, 3, 2), "AAA", "O2", "L1", "S1", *dec(3, N, N, 0, 2)),
        (d(2024, 3, 1), "AAA", "O1", "L2", "S2", *dec(1, 24, 24, 0, 0)),
        (d(2024, 3, 1), "AAA", "O1", "L1", "S1", *dec(2, 12, 24, 8, 3)),
        (d(2024, 3, 1), "BBB", "O1", "L1", "S1", *dec(1, 13, 13, 1, 1)),
    ]
    assert {row[10] for row in rows_of(page)} == {9}


def test_marketplace_summary(tables, window):
    got = rows_of(reports.marketplace_summary(tables, window))
    assert got == [
        ("AAA", *dec(80, 8, 8.5, 63.5)),
        ("BBB", *dec(13, 1, 5, 11)),
        ("ZZZ", *dec(1200, 0, 100, 1100)),
    ]


def test_headline_totals_skip_null_days(tables, window):
    got = rows_of(reports.headline_totals(tables, window))
    assert got == [(*dec(1293, 9, 113.5, 1174.5), "£1,293.00", "£9.00", "£113.50", "£1,174.50")]


def test_contribution_trend(tables, window):
    trend = reports.contribution_trend(tables, window)
    assert trend.columns == ["day", "AAA", "BBB", "ZZZ"]
    assert rows_of(trend) == [
        (d(2024, 3, 1), *dec(37, 11, 0)),
        (d(2024, 3, 2), *dec(26.5, 0, 1100)),
        (d(2024, 3, 4), *dec(0, 0, 0)),
    ]


def test_marketplace_list_date_bounds_and_default_window(spark, tables):
    assert rows_of(reports.marketplace_list(tables)) == [("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", "Gamma")]
    assert rows_of(reports.date_bounds(tables)) == [(dt.datetime(2024, 1, 15, 10), dt.datetime(2024, 3, 5))]
    assert rows_of(reports.default_window(tables)) == [(d(2024, 2, 4), d(2024, 3, 5))]
    without_o5 = golden_tables(spark, orders=[o for o in ORDERS if o[0] != "O5"])
    assert rows_of(reports.default_window(without_o5)) == [(d(2024, 3, 1), d(2024, 3, 5))]


@pytest.mark.parametrize("end, expected", [(d(2024, 3, 1), 6), (d(2024, 3, 4), 8), (d(2024, 3, 5), 32)])
def test_refunds_count_only_inside_the_window(tables, end, expected):
    rows = rows_of(reports.daily_profitability(tables, Filters(d(2024, 3, 1), end)))
    aaa_first = [r for r in rows if r[0] == "AAA" and r[1] == d(2024, 3, 1)]
    assert aaa_first[0][3] == D(expected)


@pytest.mark.parametrize("codes, expected", [([], 5), (["AAA", "BBB", "CCC"], 4), (["CCC"], 0)])
def test_marketplace_selection(tables, codes, expected):
    assert reports.daily_profitability(tables, Filters(*WINDOW, codes)).count() == expected


@pytest.mark.parametrize("sku, expected", [(" S1 ", 4), ("s1", 0), ("", 9), (None, 9)])
def test_sku_filter_is_stripped_and_exact(tables, sku, expected):
    assert ledger.order_ledger(tables, Filters(*WINDOW, (), sku)).count() == expected


def test_invalid_requests_raise(tables):
    with pytest.raises(ValueError):
        Filters(d(2024, 3, 5), d(2024, 3, 1))
    with pytest.raises(ValueError):
        ledger.ledger_page(tables, Filters(*WINDOW), page=1, page_size=0)


def test_pages_and_ties(tables, window):
    sizes = [ledger.ledger_page(tables, window, page=p, page_size=4).count() for p in (1, 2, 3)]
    assert sizes == [4, 4, 1]
    third = rows_of(ledger.ledger_page(tables, window, page=3, page_size=4))
    assert [(r[1], r[2], r[3], r[10]) for r in third] == [("BBB", "O1", "L1", 9)]


def test_page_clamping(tables, window):
    first = rows_of(ledger.ledger_page(tables, window, page=0, page_size=4))
    assert first == rows_of(ledger.ledger_page(tables, window, page=1, page_size=4))
    assert ledger.ledger_page(tables, window, page=4, page_size=4).count() == 0
    clamped = rows_of(ledger.ledger_page_clamped(tables, window, page=4, page_size=4))
    assert len(clamped) == 4 and {(r[10], r[11], r[12]) for r in clamped} == {(9, 1, 1)}
    inside = rows_of(ledger.ledger_page_clamped(tables, window, page=2, page_size=4))
    assert {(r[11], r[12]) for r in inside} == {(2, 3)}


def test_paginated_and_keyset_cover_the_ledger_once(tables, window):
    numbered = rows_of(ledger.ledger_paginated(tables, window, page_size=4))
    assert [r[1] for r in numbered] == list(range(1, 10))
    assert [r[0] for r in numbered] == [1, 1, 1, 1, 2, 2, 2, 2, 3]
    seen, position = [], None
    while True:
        page = rows_of(ledger.ledger_keyset_page(tables, window, page_size=4, position=position))
        if not page:
            break
        seen += page
        last = page[-1]
        position = (last[0], last[2], last[3], last[1])
    assert sorted(seen, key=str) == sorted([r[2:] for r in numbered], key=str)


def test_order_links(spark, tables):
    orders = spark.createDataFrame(
        [("aaa", "O1"), ("BBB", "O1"), ("ZZZ", "O6"), ("AAA", ""), ("AAA", None)],
        "marketplace_code string, order_id string",
    )
    got = {(r[0], r[1]): r[2] for r in links.with_order_links(orders, tables.portals).collect()}
    assert got[("aaa", "O1")] == "https://a.example/mmp/shop/order/O1"
    assert got[("BBB", "O1")] == "https://b.example//mmp/shop/order/O1"
    assert got[("ZZZ", "O6")] is None and got[("AAA", "")] is None and got[("AAA", None)] is None


def test_exported_page_has_headings_links_and_order(tables, window):
    page = dashboard.ledger_export(tables, window, page=2, page_size=6)
    assert page.columns == [
        "Day", "Marketplace", "Order #", "line_id", "SKU", "Qty", "Unit (inc VAT)", "Line GMV", "Refunds", "Fees", "Order URL", "Open",
    ]
    own, other = "https://a.example/mmp/shop/order/O1", "https://b.example//mmp/shop/order/O1"
    assert rows_of(page) == [
        (d(2024, 3, 1), "AAA", "O1", "L2", "S2", *dec(1, 24, 24, 0, 0), own, own),
        (d(2024, 3, 1), "AAA", "O1", "L1", "S1", *dec(2, 12, 24, 8, 3), own, own),
        (d(2024, 3, 1), "BBB", "O1", "L1", "S1", *dec(1, 13, 13, 1, 1), other, other),
    ]
    # A marketplace without a portal has no link.
    assert rows_of(dashboard.ledger_export(tables, window, page=2, page_size=1))[0][-2:] == (None, None)


def test_labels_round_half_up(spark):
    from sellermargin.functions.labels import currency_label

    df = spark.createDataFrame([(D("-1234.5"),), (D("2.675"),), (D("2.665"),)], "v decimal(38,6)")
    assert [r[0] for r in df.select(currency_label("v")).collect()] == ["£-1,234.50", "£2.68", "£2.67"]


def test_reporting_zone(spark):
    from sellermargin.plans.windows import daily_profitability_in_zone

    orders = [("Z1", "AAA", dt.datetime(2024, 6, 30, 23, 30))]
    lines = [("Z1", "AAA", "L1", "S1", D("1"), D("10"), D("12"), D("2"), D("0"), D("1"))]
    tables = golden_tables(spark, orders=orders, lines=lines, refunds=[])
    window = Filters(d(2024, 6, 30), d(2024, 7, 1))
    assert [r[1] for r in rows_of(daily_profitability_in_zone(tables, window, "UTC"))] == [d(2024, 6, 30)]
    assert [r[1] for r in rows_of(daily_profitability_in_zone(tables, window, "Europe/London"))] == [d(2024, 7, 1)]


def test_empty_tables(spark):
    tables = golden_tables(spark, orders=[], lines=[], refunds=[])
    window = Filters(*WINDOW)
    assert rows_of(reports.date_bounds(tables)) == [(None, None)]
    assert rows_of(reports.headline_totals(tables, window)) == [(*dec(0, 0, 0, 0), "£0.00", "£0.00", "£0.00", "£0.00")]
    assert reports.default_window(tables).count() == 0
    assert reports.daily_profitability(tables, window).count() == 0
    assert ledger.ledger_page_clamped(tables, window).count() == 0


def test_repeated_orders_multiply(spark):
    tables = golden_tables(spark, orders=ORDERS + [ORDERS[1]])
    rows = rows_of(reports.daily_profitability(tables, Filters(*WINDOW)))
    assert [r[2:] for r in rows if r[0] == "BBB" and r[1] == d(2024, 3, 1)] == [dec(26, 2, 2, 22)]


def test_split_refund_changes_nothing(spark, window):
    split = [r for r in REFUNDS if r[3] != dt.datetime(2024, 3, 1, 18)]
    split += [("O1", "AAA", "L1", dt.datetime(2024, 3, 1, 18), D("2"), D("1")), ("O1", "AAA", "L1", dt.datetime(2024, 3, 1, 19), D("3"), None)]
    base = rows_of(reports.daily_profitability(golden_tables(spark), window))
    assert rows_of(reports.daily_profitability(golden_tables(spark, refunds=split), window)) == base


@pytest.mark.parametrize("top_rows", [ledger.TOP_ROWS, 4])
def test_pages_are_slices_of_the_sorted_ledger(tables, window, monkeypatch, top_rows):
    monkeypatch.setattr(ledger, "TOP_ROWS", top_rows)
    whole = rows_of(ledger.order_ledger(tables, window).orderBy(*ledger.ledger_order()))
    for page, size in ((1, 3), (2, 3), (3, 3), (2, 5), (1, 100)):
        rows = rows_of(ledger.ledger_page(tables, window, page=page, page_size=size))
        assert [r[:-1] for r in rows] == whole[(page - 1) * size : page * size]
        assert {r[-1] for r in rows} <= {len(whole)}
