"""Relations between reports that must hold on any data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, sort_key
from sellermargin.operators.filters import Filters
from sellermargin.plans import reports, windows
from sellermargin.sources.tables import read_parquet_tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_parquet_tables(spark, f"{data_dir}/odd")


WINDOW = Filters(dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def totals(df, columns=("gmv", "refunds", "fees")):
    return df.agg(*[F.sum(c).alias(c) for c in columns]).collect()[0]


def test_daily_and_sku_reports_agree_on_totals(tables):
    assert totals(reports.daily_profitability(tables, WINDOW)) == totals(reports.sku_profitability(tables, WINDOW))


def test_orders_sum_to_days(tables):
    orders = reports.order_profitability(tables, WINDOW).groupBy("marketplace_code", "day").agg(
        *[F.sum(c).alias(c) for c in ("gmv", "refunds", "fees")]
    )
    daily = reports.daily_profitability(tables, WINDOW).select("marketplace_code", "day", "gmv", "refunds", "fees")
    assert sorted(rows_of(orders), key=sort_key) == sorted(rows_of(daily), key=sort_key)


def test_selection_equals_filtered_unselected(tables):
    codes = ("HBX", "hbx", "QZX")
    selected = reports.daily_profitability(tables, Filters(WINDOW.start, WINDOW.end, codes))
    everything = reports.daily_profitability(tables, WINDOW).where(F.col("marketplace_code").isin(list(codes)))
    assert rows_of(selected) == rows_of(everything)


def test_sku_days_sum_to_sku_ranking(tables):
    per_day = reports.sku_daily_profitability(tables, WINDOW).groupBy("marketplace_code", "sku").agg(
        F.sum("units").alias("units"), F.sum("fees").alias("fees"), F.sum("refunds").alias("refunds")
    )
    ranking = reports.sku_profitability(tables, WINDOW).select("marketplace_code", "sku", "units", "fees", "refunds")
    assert sorted(rows_of(per_day), key=sort_key) == sorted(rows_of(ranking), key=sort_key)


def test_pivot_cells_add_up_to_the_headline(tables):
    trend = reports.contribution_trend(tables, WINDOW)
    cells = sum(sum(row[1:]) for row in trend.collect())
    headline = reports.headline_totals(tables, WINDOW).collect()[0]["contribution"]
    assert cells == headline


def test_each_month_is_its_own_window(tables):
    monthly = {(r[0], r[1]): r[2:] for r in rows_of(windows.monthly_profitability(tables))}
    march = reports.marketplace_summary(tables, Filters(dt.date(2024, 3, 1), dt.date(2024, 3, 31)))
    for row in rows_of(march):
        gmv, refunds, fees, _ = monthly[(row[0], dt.date(2024, 3, 1))]
        assert (gmv or 0, refunds, fees) == row[1:4]


def test_batch_equals_separate_runs(tables):
    sets = [
        windows.FilterSet("year", WINDOW),
        windows.FilterSet("march", Filters(dt.date(2024, 3, 1), dt.date(2024, 3, 31), ("HBX",))),
        windows.FilterSet("sku", Filters(dt.date(2024, 2, 1), dt.date(2024, 5, 31), (), " SHF-179595")),
    ]
    batch = windows.daily_profitability_batch(tables, sets)
    for fs in sets:
        alone = rows_of(reports.daily_profitability(tables, fs.filters))
        together = rows_of(batch.where(F.col("filter_id") == fs.filter_id).drop("filter_id"))
        assert sorted(together, key=sort_key) == sorted(alone, key=sort_key)


def test_zone_utc_equals_daily(tables):
    assert rows_of(windows.daily_profitability_in_zone(tables, WINDOW, "UTC")) == rows_of(
        reports.daily_profitability(tables, WINDOW)
    )


def test_window_comparison_matches_two_summaries(tables):
    march = Filters(dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    prior = Filters(dt.date(2024, 1, 30), dt.date(2024, 2, 29))
    compared = {r[0]: r[1:] for r in rows_of(windows.window_comparison(tables, march))}

    def totals_by_code(f):
        rows = reports.marketplace_summary(tables, f).collect()
        return {r["marketplace_code"]: (r["gmv"], r["gmv"] - r["refunds"] - r["fees"]) for r in rows}

    now, before = totals_by_code(march), totals_by_code(prior)
    for code in set(now) | set(before):
        gmv, contribution = now.get(code, (0, 0))
        prior_gmv, prior_contribution = before.get(code, (0, 0))
        assert compared[code] == (gmv, prior_gmv, contribution, prior_contribution)


def test_refunds_grow_with_the_window_end(tables):
    ends = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    sens = windows.refund_window_sensitivity(tables, dt.date(2024, 1, 1), ends)
    for end in ends:
        alone = reports.daily_profitability(tables, Filters(dt.date(2024, 1, 1), end)).select(
            "marketplace_code", "day", "refunds"
        )
        rows = sens.where(F.col("end_date") == end).drop("end_date")
        assert sorted(rows_of(rows), key=sort_key) == sorted(rows_of(alone), key=sort_key)
