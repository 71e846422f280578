"""Contribution anomalies on made-up series whose odd days are known."""

from __future__ import annotations

import datetime as dt
import math
import random

from sellermargin.plans.anomalies import score_series

START = dt.date(2021, 1, 1)


def usual(day: int, level: float) -> float:
    """Growth, a weekday pattern and a peak of three weeks at every year's end."""
    peak = 1.5 * math.exp(-(((day % 365) - 340) / 8) ** 2)
    return level * (1 + day / 1000) * (1 + peak) * (1, 1.1, 1.1, 1.2, 1.3, 0.7, 0.6)[day % 7]


def test_planted_days_are_found_and_others_left_alone(spark):
    draw, rows, planted = random.Random(6), [], set()
    for code, level in (("BIG", 10_000.0), ("SMALL", 100.0), ("LOSS", -50.0)):
        odd = draw.sample(range(30, 1065), 12)
        for day in range(1095):
            value = usual(day, level) + draw.gauss(0, 0.05 * abs(level))
            if day in odd:
                value += draw.choice([-1.5, 2]) * abs(level) * (1 + day / 1000)
                planted.add((code, START + dt.timedelta(days=day)))
            rows.append((code, START + dt.timedelta(days=day), value))
    found = score_series(spark.createDataFrame(rows, "marketplace_code string, day date, y double"), 5.0).collect()
    assert len(found) == len(rows)
    flagged = {(r.marketplace_code, r.day) for r in found if r.is_anomaly}
    assert planted <= flagged, planted - flagged
    assert len(flagged - planted) <= 0.01 * len(rows)


def test_still_series_are_quiet(spark):
    rows = [(code, START + dt.timedelta(days=i), value) for code, value in (("ZERO", 0.0), ("FLAT", 7.0)) for i in range(60)]
    rows += [("ONE", START, 5.0)]
    found = score_series(spark.createDataFrame(rows, "marketplace_code string, day date, y double"), 5.0).collect()
    assert len(found) == 121 and not any(r.is_anomaly for r in found)
    assert {r.score for r in found} == {0.0}
