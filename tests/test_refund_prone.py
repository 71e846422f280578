"""Refund-prone SKUs: exact binomial tails, false discovery rates and counts by brute force."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from math import comb

import pytest

from golden import _line, _refund, golden_tables
from sellermargin.operators.filters import Filters
from sellermargin.plans.refund_prone import chance_of_at_least, refund_prone_skus

T = dt.datetime(2024, 3, 1, 9)
YEAR = Filters("2024-01-01", "2024-12-31")


def exact(hits: int, trials: int, share: Fraction) -> float:
    return float(sum(comb(trials, i) * share**i * (1 - share) ** (trials - i) for i in range(hits, trials + 1)))


@pytest.mark.parametrize("share", [Fraction(1, 100), Fraction(1, 5), Fraction(9, 10)])
def test_tails_are_exact(share):
    for trials in (1, 2, 7, 300):
        for hits in {0, 1, trials // 5, trials // 2, trials - 1, trials}:
            assert chance_of_at_least(hits, trials, float(share)) == pytest.approx(exact(hits, trials, share), rel=1e-9, abs=1e-13)
    assert chance_of_at_least(200_000, 1_000_000, 0.2) == pytest.approx(0.5, abs=1e-3)
    assert chance_of_at_least(3, 3, 1.0) == 1


def test_skus_match_brute_force(spark):
    # Lines and refunded lines of each SKU.
    counts = {("M", "bad"): (12, 9), ("M", "good"): (40, 2), ("M", "once"): (1, 1), ("M", "one"): (1, 0), ("M", "two"): (1, 0), ("N", "none"): (3, 0)}
    orders, lines, refunds = [("old", "M", T.replace(year=2023))], [_line("old", "M", "1", "bad", 1, 1, 1, 1, 0, 0)], []
    for (code, sku), (sold, back) in counts.items():
        orders += [(sku, code, T)] * 2  # repeats don't matter
        lines += [_line(sku, code, str(i), sku, 1, 1, 1, 1, 0, 0) for i in [*range(sold), 0]]
        refunds += [_refund(sku, code, str(i), T, None, None) for i in [*range(back), *range(min(back, 1))]]
    lines.append(_line("bad", "M", "0", None, 1, 1, 1, 1, 0, 0))
    refunds += [_refund("one", "M", "0", T.replace(year=2025), 1, 0), _refund("two", "M", None, T, 1, 0)]
    rows = {(r.marketplace_code, r.sku): r for r in refund_prone_skus(golden_tables(spark, orders, lines, refunds), YEAR).collect()}
    assert {key: (r.lines, r.refunded) for key, r in rows.items()} == counts
    usual = {"M": Fraction(12, 55), "N": Fraction(0)}
    p = {key: exact(back, sold, usual[key[0]]) for key, (sold, back) in counts.items()}
    for key, row in rows.items():
        q = min(v * len(p) / sum(w <= v for w in p.values()) for v in p.values() if v >= p[key])
        assert (row.usual_share, row.p_value, row.q_value) == pytest.approx((float(usual[key[0]]), p[key], q))


def test_no_lines(spark):
    assert refund_prone_skus(golden_tables(spark, [], [], []), YEAR).count() == 0
