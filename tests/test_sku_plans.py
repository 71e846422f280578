"""SKU reports on hand-worked rows and against plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal as D

import pytest

from golden import _line, _refund, golden_tables
from sellermargin.operators.filters import Filters
from sellermargin.operators.near_skus import sku_near_variants
from sellermargin.plans import baskets as baskets_module
from sellermargin.plans import price_periods, window_changes

T = dt.datetime(2024, 3, 1, 9)
MARCH = Filters("2024-03-01", "2024-03-31")


def test_basket_value(spark):
    orders = [("A", "M", T), ("B", "M", T), ("A", "N", T), ("old", "M", T.replace(year=2023))]
    lines = [
        _line("A", "M", "1", "S", 1, 0, 10, 0, 0, 1), _line("A", "M", "2", "S", 1, 0, 10, 0, 0, 1),  # S twice: one basket
        _line("A", "M", "3", "T", None, 0, 10, 0, 0, 2), _line("A", "M", "4", None, 1, 0, 5, 0, 0, None),
        _line("B", "M", "1", "S", 1, 0, 10, 0, 0, 0), _line("A", "N", "1", "S", 1, 0, 7, 0, 0, 0),
        _line("old", "M", "1", "S", 1, 0, 99, 0, 0, 0),
    ]
    refunds = [_refund("A", "M", "4", T, 3, 0), _refund("B", "M", "1", T.replace(month=4), 99, 0)]
    rows = baskets_module.sku_basket_value(golden_tables(spark, orders, lines, refunds), MARCH).collect()
    assert sorted(map(tuple, rows)) == [
        ("M", "S", 2, D(28), D(0)),  # others in A: T costs 2, the line without SKU earns 2
        ("M", "T", 1, None, D(20)),
        ("N", "S", 1, D(7), D(0)),
    ]


@pytest.mark.parametrize("block_lines", [7, 1_000_000])
def test_price_periods_equal_one_walk(spark, block_lines):
    draw = random.Random(3)
    orders = [(f"O{i}", "M", T + dt.timedelta(minutes=draw.randrange(150))) for i in range(200)]
    lines = [
        _line(order, "M", str(n), draw.choice(["hot"] * 8 + ["a", "b", None]), draw.choice([1, 2, None]), 1, draw.choice([5, 5, 5, 6, None]), draw.choice([4, None]), 0, 0)
        for order, _, _ in orders
        for n in range(2)
    ]
    times, expected = {o: at for o, _, at in orders}, []
    sold = sorted(
        (line[3], times[line[0]], line[6] if line[6] is not None else line[5] + line[7], line[4] or 0)
        for line in lines
        if line[3] and (line[6] is not None or line[7] is not None)
    )
    for (sku, price), run in itertools.groupby(sold, key=lambda row: (row[0], row[2])):
        run = list(run)
        expected.append(("M", sku, price, run[0][1], run[-1][1], len(run), sum(row[3] for row in run)))
    found = price_periods.sku_price_periods(golden_tables(spark, orders, lines), block_lines)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_more_lines_make_more_tasks_for_price_periods(spark, monkeypatch):
    orders = [(f"O{i}", "M", T) for i in range(60)]
    tables = golden_tables(spark, orders, [_line(order, "M", "1", "S", 1, 1, 5, 0, 0, 0) for order, _, _ in orders])
    tasks, number_rows = [], price_periods.number_rows

    def watched(df, order, name, partitions=None):
        tasks.append(partitions)
        return number_rows(df, order, name, partitions)

    monkeypatch.setattr(price_periods, "number_rows", watched)
    [row] = price_periods.sku_price_periods(tables, block_lines=10, task_lines=5).collect()
    assert (row.lines, tasks) == (60, [12])


def test_margin_drift_and_bridge(spark):
    base, current = Filters("2023-03-01", "2023-03-31"), MARCH
    before = T.replace(year=2023)
    orders = [("A", "M", before), ("B", "M", T)]
    lines = [
        _line("A", "M", "1", "S", 2, 0, 10, 0, 0, 4), _line("B", "M", "1", "S", 3, 0, 9, 0, 0, 6),
        _line("A", "M", "2", "gone", 1, 0, 5, 0, 0, 0), _line("B", "M", "2", "new", 1, 0, 8, 0, 0, 1), _line("B", "M", "3", None, None, 0, 8, 0, 0, 1),
    ]
    refunds = [_refund("B", "M", "1", T, 3, 0), _refund("A", "M", "1", T, 50, 0)]  # the second is in no window of its order
    tables = golden_tables(spark, orders, lines, refunds)
    [row] = window_changes.sku_margin_drift(tables, base, current, 1).collect()
    # From (20 - 4) / 2 to (27 - 3 - 6) / 3.
    assert tuple(row) == ("M", "S", D(2), D(3), 8.0, 6.0, 2.0)
    assert window_changes.sku_margin_drift(tables, base, current, 2.5).count() == 0
    [bridge] = window_changes.contribution_bridge(tables, base, current).collect()
    # Volume 16 x 1.5 - 16, price 27 - 30, refunds 0 - 3, fees 6 - 6; range: 7 - 5 - 1.
    assert tuple(bridge) == ("M", D(21), 8.0, -3.0, -3.0, 0.0, 1.0, D(24))


def test_overlapping_windows_share_orders(spark):
    lines = [_line("A", "M", "1", "S", 1, 0, 10, 0, 0, 0)]
    [row] = window_changes.contribution_bridge(golden_tables(spark, [("A", "M", T)], lines, []), MARCH, Filters("2024-02-01", "2024-03-01")).collect()
    assert tuple(row) == ("M", D(10), 0.0, 0.0, 0.0, 0.0, 0.0, D(10))


@pytest.mark.parametrize("min_orders", [1, 3])
def test_bought_together_equals_all_pairs(spark, min_orders):
    draw = random.Random(9)
    orders = [(f"O{i}", "M", T) for i in range(40)] + [("O1", "M", T), ("old", "M", T.replace(year=2023))]
    skus = ["S", "s", "S ", "é", None, *map(str, range(8))]
    lines = [_line(o, "M", str(n), draw.choice(skus), 1, 0, 1, 0, 0, 0) for o, _, _ in orders for n in range(4)]
    lines += [_line("O0", "M", f"x{i}", f"many{i}", 1, 0, 1, 0, 0, 0) for i in range(50)]
    baskets = {o: {line[3] for line in lines if line[0] == o and line[3] is not None} for o, _, _ in orders if o != "old"}
    baskets = [basket for basket in baskets.values() if basket]
    expected = []
    for a, b in itertools.combinations(sorted(set().union(*baskets)), 2):
        both, with_a, with_b = (sum(skus <= basket for basket in baskets) for skus in ({a, b}, {a}, {b}))
        if both >= min_orders:
            expected.append((a, b, both, with_a, with_b, pytest.approx(both * len(baskets) / (with_a * with_b))))
    found = baskets_module.skus_bought_together(golden_tables(spark, orders, lines), MARCH, min_orders).collect()
    assert sorted(map(tuple, found)) == expected and expected


def test_a_huge_basket_costs_only_pairs_that_sell(spark):
    orders = [("huge", "M", T), ("O", "M", T)]
    lines = [_line("huge", "M", str(i), f"s{i}", 1, 0, 1, 0, 0, 0) for i in range(10_000)] + [_line("O", "M", str(i), f"s{i}", 1, 0, 1, 0, 0, 0) for i in (5, 6)]
    [row] = baskets_module.skus_bought_together(golden_tables(spark, orders, lines), MARCH, 2).collect()
    assert tuple(row) == ("s5", "s6", 2, 2, 2, 1.0)


def one_mistake(a: str, b: str) -> bool:
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1 or b in swaps
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_variants_equal_all_pairs(spark):
    draw = random.Random(2)
    skus = ["".join(draw.choices("abé-1", k=draw.randint(0, 5))) for _ in range(150)] + ["x" * 300, "x" * 150 + "y" + "x" * 149, "AB", " ab\t", "ba", "😀a", "a"]
    lines = [_line("O", "M", str(i), draw.choice([sku, sku.upper(), f" {sku} "]), 1, 0, 1, 0, 0, 0) for i, sku in enumerate(skus)]
    lines.append(_line("O", "M", "none", None, 1, 0, 1, 0, 0, 0))
    counts: dict[str, int] = {}
    for line in lines:
        form = (line[3] or "").strip().lower()
        counts[form] = counts.get(form, 0) + 1
    forms = sorted(form for form in counts if form)
    expected = [(a, b, counts[a], counts[b]) for a, b in itertools.combinations(forms, 2) if one_mistake(a, b)]
    assert sorted(map(tuple, sku_near_variants(golden_tables(spark, lines=lines).order_lines).collect())) == expected
