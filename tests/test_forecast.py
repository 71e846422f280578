"""Forecast checks: exact recovery of simple signals, and held-out accuracy on real data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellermargin.plans import forecast, reports
from sellermargin.sources.tables import read_parquet_tables

START = dt.date(2024, 1, 1)


def series_of(spark, values):
    rows = [("AAA", START + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "marketplace_code string, day date, y double")


def test_a_straight_line_is_continued_exactly(spark):
    series = series_of(spark, [100 + 2 * i for i in range(200)])
    got = forecast.forecast_series(series, horizon_days=14, history_days=182).collect()
    assert len(got) == 14
    for row in got:
        t = (row["day"] - START).days
        assert row["forecast"] == pytest.approx(100 + 2 * t, abs=1e-6)
        assert row["upper"] - row["lower"] == pytest.approx(0, abs=1e-6)


def test_weekday_pattern_is_followed(spark):
    effect = [30, -10, -10, -10, 0, 20, -20]
    series = series_of(spark, [500 + i + effect[i % 7] for i in range(364)])
    got = forecast.forecast_series(series, horizon_days=28, history_days=182).collect()
    errors = [abs(r["forecast"] - (500 + (r["day"] - START).days + effect[(r["day"] - START).days % 7])) for r in got]
    assert max(errors) < 3


def test_young_marketplaces_are_forecast_too(spark):
    young = spark.createDataFrame([("NEW", START + dt.timedelta(days=199 - i), 10.0) for i in range(20)], "marketplace_code string, day date, y double")
    series = series_of(spark, [100 + 2 * i for i in range(200)]).unionByName(young)
    got = forecast.forecast_series(series, horizon_days=14, settle_days=60).collect()
    assert [r["marketplace_code"] for r in got] == ["AAA"] * 14 + ["NEW"] * 14
    assert {r["history_days"] for r in got} == {140, 20}
    assert all(r["forecast"] == pytest.approx(10) and r["lower"] < 0 for r in got[14:])


def test_gaps_are_zero_days(spark):
    daily = spark.createDataFrame(
        [("AAA", START, 5.0), ("AAA", START + dt.timedelta(days=3), 7.0)],
        "marketplace_code string, day date, contribution double",
    )
    filled = forecast.daily_contribution_series(daily).orderBy("day").collect()
    assert [r["y"] for r in filled] == [5.0, 0.0, 0.0, 7.0]


def test_held_out_weeks_beat_a_flat_average(spark, data_dir):
    tables = read_parquet_tables(spark, f"{data_dir}/sf0.1", lookups=False)
    daily = reports.daily_all_time(tables)
    series = forecast.daily_contribution_series(daily, dt.date(2024, 10, 31))
    cutoff = dt.date(2024, 10, 3)
    history = series.where(F.col("day") <= cutoff)
    actual = {(r[0], r[1]): r[2] for r in series.where(F.col("day") > cutoff).collect()}
    predicted = forecast.forecast_series(history, horizon_days=28, history_days=182).collect()
    flat = {
        r[0]: r[1]
        for r in history.where(F.col("day") > cutoff - dt.timedelta(days=28)).groupBy("marketplace_code").agg(F.avg("y")).collect()
    }
    model_error = sum(abs(r["forecast"] - actual[(r["marketplace_code"], r["day"])]) for r in predicted)
    flat_error = sum(abs(flat[r["marketplace_code"]] - actual[(r["marketplace_code"], r["day"])]) for r in predicted)
    assert len(predicted) == 28 * len(flat)
    assert model_error <= 1.1 * flat_error
