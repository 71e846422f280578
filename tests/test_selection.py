"""Selections, stored names and loading rules, on rows made up for these tests."""

import datetime as dt
from dataclasses import replace

import pytest

from sellermargin.functions.dates import to_date
from sellermargin.operators.filters import Filters
from sellermargin.operators.links import order_links
from sellermargin.plans import jobs, reports
from sellermargin.sources.tables import read_parquet_tables


def test_an_empty_marketplace_list_selects_no_orders(spark, data_dir):
    tables = read_parquet_tables(spark, f"{data_dir}/sf0.01")
    empty = replace(tables, marketplaces=tables.marketplaces.limit(0))
    assert reports.daily_profitability(reports.only_listed(empty), Filters("2024-01-01", "2024-12-31")).count() == 0


def test_filter_sets_have_names_of_their_own():
    day = "2024-01-01"
    sets = [Filters(day, day), Filters(day, day, sku="*"), Filters(day, day, ("*",)), Filters(day, day, ("A,B",)), Filters(day, day, ("A", "B"))]
    assert len({f.key() for f in sets}) == len(sets)


@pytest.mark.parametrize("job", [jobs.contribution_trend, jobs.contribution_trend_fixed_codes])
def test_trends_with_codes_that_differ_in_case_can_be_stored(spark, data_dir, tmp_path, job):
    options = {"codes": ("HBX", "hbx")} if job is jobs.contribution_trend_fixed_codes else {}
    trend = job(spark, f"{data_dir}/sf0.01", **options)
    trend.write.parquet(str(tmp_path / "trend"))
    back = trend.sparkSession.read.parquet(str(tmp_path / "trend"))
    assert back.columns == trend.columns and {"HBX", "hbx"} <= set(back.columns)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_links_of_orders_with_integer_ids(spark):
    orders = spark.createDataFrame([("A", 7)], "marketplace_code string, order_id long")
    portals = spark.createDataFrame([("A", "https://a.example")], "code string, base_url string")
    assert order_links(orders, portals, "/o/").first()["order_url"] == "https://a.example/o/7"


def test_dates_with_trailing_text_are_refused():
    assert to_date("2024-01-02") == dt.date(2024, 1, 2)
    with pytest.raises(ValueError):
        to_date("2024-01-01junk")
