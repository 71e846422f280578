"""Ready-to-run jobs: each takes a Spark session and the folder holding the seller tables.

Every job reads the tables as Parquet (``<folder>/<table>.parquet``), builds its report
and returns the lazy result. Keyword arguments override the default parameters below,
which are the ones a scheduled run uses when given none.

Reference SQL for a job, where the result can be stated in SQL, lives beside this
module as ``<job>.sql``, written against views named after the tables and using the
same default parameters; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellermargin.functions.links import ORDER_PATH
from sellermargin.operators.filters import Filters
from sellermargin.plans import reports
from sellermargin.session import case_sensitive
from sellermargin.sources.tables import SellerTables, read_parquet_tables

# Default parameters of the scheduled jobs: the 2024 reporting year, two marketplaces
# for the restricted views, and one SKU (given with surrounding blanks, which the
# filter strips) for the single-product views.
REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2024, 12, 31)
SELECTED_MARKETPLACES = ("HBX", "KLN")
FOCUS_SKU = "  SHF-179595 "


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, read from the file beside this module."""
    return resources.files("sellermargin.plans").joinpath(f"{name}.sql").read_text()


def _tables(spark: SparkSession, tables_dir: str, lookups: bool = False) -> SellerTables:
    return read_parquet_tables(spark, tables_dir, lookups=lookups)


def _filters(start, end, marketplaces: Sequence[str] = (), sku: str | None = None) -> Filters:
    return Filters(start, end, tuple(marketplaces), sku)


def daily_profitability(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | str = REPORT_START,
    end: dt.date | str = REPORT_END,
    marketplaces: Sequence[str] = (),
    sku: str | None = None,
) -> DataFrame:
    """GMV, refunds, fees and contribution per marketplace and day of the window."""
    return reports.daily_profitability(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku))


# Further default parameters: the codes of the fixed-column trend, the window ends of
# the refund-sensitivity view, the time zone of the zoned daily report, the ledger
# page views and the k of the top-SKU views.
TREND_CODES = ("HBX", "KLN", "QZX")
SENSITIVITY_ENDS = (dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30), dt.date(2024, 12, 31))
REPORTING_ZONE = "Europe/London"
LEDGER_PAGE = 2
LEDGER_FAR_PAGE = 100_000
PAGE_SIZE = 100


def _window(start, end) -> Filters:
    return Filters(start, end)


def marketplace_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known marketplaces by code with their names."""
    return reports.marketplace_list(_tables(spark, tables_dir, lookups=True))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last order time over all orders."""
    return reports.date_bounds(_tables(spark, tables_dir))


def default_window(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """The dashboard's opening window."""
    return reports.default_window(_tables(spark, tables_dir), days)


def daily_by_marketplaces(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=SELECTED_MARKETPLACES
) -> DataFrame:
    """Daily profitability restricted to chosen marketplace codes."""
    return reports.daily_profitability(_tables(spark, tables_dir), _filters(start, end, marketplaces))


def daily_by_sku(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, sku=FOCUS_SKU) -> DataFrame:
    """Daily profitability restricted to one SKU (stripped, then exact)."""
    return reports.daily_profitability(_tables(spark, tables_dir), _filters(start, end, (), sku))


def daily_empty_selection(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Daily profitability with an empty marketplace selection, which means every code."""
    return reports.daily_profitability(_tables(spark, tables_dir), _filters(start, end, []))


def daily_all_listed_marketplaces(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Daily profitability with every listed marketplace selected (unlisted codes drop)."""
    tables = _tables(spark, tables_dir, lookups=True)
    return reports.daily_profitability(reports.only_listed(tables), _window(start, end))


def default_window_daily_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's opening view: default window, every listed marketplace selected."""
    tables = _tables(spark, tables_dir, lookups=True)
    window = reports.resolve_default_window(tables)
    if window is None:
        return reports.daily_profitability(tables, _filters(REPORT_START, REPORT_START)).limit(0)
    return reports.daily_profitability(reports.only_listed(tables), _window(*window))


def daily_profitability_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily profitability over the whole history."""
    return reports.daily_all_time(_tables(spark, tables_dir))


def sku_profitability(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None
) -> DataFrame:
    """Every marketplace and SKU pair of the window, best contribution first."""
    return reports.sku_profitability(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku))


def sku_profitability_by_marketplaces(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=SELECTED_MARKETPLACES
) -> DataFrame:
    """The SKU ranking restricted to chosen marketplaces."""
    return reports.sku_profitability(_tables(spark, tables_dir), _filters(start, end, marketplaces))


def sku_profitability_all_marketplaces(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Per SKU across all marketplaces."""
    return reports.sku_across_marketplaces(_tables(spark, tables_dir), _window(start, end))


def sku_daily_profitability(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Per marketplace, SKU and day."""
    return reports.sku_daily_profitability(_tables(spark, tables_dir), _window(start, end))


def top_skus_per_marketplace(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, k: int = 10) -> DataFrame:
    """The k most profitable SKUs of each marketplace."""
    return reports.top_skus_per_marketplace(_tables(spark, tables_dir), _window(start, end), k)


def loss_making_skus(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Marketplace and SKU pairs with negative contribution."""
    return reports.loss_making_skus(_tables(spark, tables_dir), _window(start, end))


def order_profitability(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Per order of the window."""
    return reports.order_profitability(_tables(spark, tables_dir), _window(start, end))


def marketplace_summary(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None
) -> DataFrame:
    """Period totals per marketplace."""
    return reports.marketplace_summary(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku))


def headline_totals(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None
) -> DataFrame:
    """The four headline totals with currency labels."""
    return reports.headline_totals(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku))


def contribution_trend(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None
) -> DataFrame:
    """Contribution by day, one column per marketplace present."""
    spark = case_sensitive(spark)
    return reports.contribution_trend(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku))


def contribution_trend_fixed_codes(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, codes=TREND_CODES
) -> DataFrame:
    """Contribution by day over a given list of marketplace codes."""
    spark = case_sensitive(spark)
    return reports.contribution_trend(_tables(spark, tables_dir), _window(start, end), list(codes))


def line_refunds(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """In-window refunds summed per line key."""
    from sellermargin.operators import facts

    return facts.line_refunds(_tables(spark, tables_dir).refunds, _window(start, end))


def line_facts(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None
) -> DataFrame:
    """The shared per-line fact table of the window."""
    from sellermargin.operators import facts

    return facts.line_facts(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku))


def lines_in_window(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=()) -> DataFrame:
    """Order lines whose order is in the window, with the order's time."""
    from sellermargin.operators import facts

    return facts.lines_in_window(_tables(spark, tables_dir), _filters(start, end, marketplaces))


def refunds_in_window(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Refunds whose own time is in the window, with their gross value."""
    from sellermargin.operators import facts

    return facts.refunds_in_window(_tables(spark, tables_dir).refunds, _window(start, end))


def order_ledger(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None
) -> DataFrame:
    """One row per order line of the window, with strict unit gross."""
    from sellermargin.operators import ledger

    return ledger.order_ledger(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku))


def ledger_by_sku(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, sku=FOCUS_SKU) -> DataFrame:
    """The order ledger of the window for one SKU."""
    from sellermargin.operators import ledger

    return ledger.order_ledger(_tables(spark, tables_dir), _filters(start, end, (), sku))


def ledger_page(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None,
    page: int = LEDGER_PAGE, page_size: int = PAGE_SIZE,
) -> DataFrame:
    """One ledger page, newest first, with the unpaged row count."""
    from sellermargin.operators import ledger

    return ledger.ledger_page(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku), page, page_size)


def ledger_page_clamped(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None,
    page: int = LEDGER_FAR_PAGE, page_size: int = PAGE_SIZE,
) -> DataFrame:
    """A ledger page with its page count, back to page 1 past the end."""
    from sellermargin.operators import ledger

    return ledger.ledger_page_clamped(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku), page, page_size)


def ledger_row_count(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None) -> DataFrame:
    """Ledger rows before paging."""
    from sellermargin.operators import ledger

    return ledger.ledger_row_count(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku)).select(
        F.col("total_count").cast("bigint").alias("total_count")
    )


def ledger_page_count(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Ledger rows and pages for a page size."""
    from sellermargin.operators import ledger

    return ledger.ledger_page_count(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku), page_size)


def ledger_paginated(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Every ledger row with its row number and page."""
    from sellermargin.operators import ledger

    return ledger.ledger_paginated(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku), page_size)


def ledger_keyset_page(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None,
    page_size: int = PAGE_SIZE, position=None,
) -> DataFrame:
    """The next ledger page after a sort position (the first page without one)."""
    from sellermargin.operators import ledger

    return ledger.ledger_keyset_page(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku), page_size, position)


def order_links(spark: SparkSession, tables_dir: str, path: str = ORDER_PATH) -> DataFrame:
    """The seller-portal link of every distinct order; `path` leads from a portal to an order."""
    from sellermargin.operators import links

    tables = _tables(spark, tables_dir, lookups=True)
    return links.order_links(tables.shop_orders, tables.portals, path)


def missing_portal_marketplaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order marketplace codes for which no link can be built."""
    from sellermargin.operators import links

    tables = _tables(spark, tables_dir, lookups=True)
    return links.missing_portal_marketplaces(tables.shop_orders, tables.portals)


def conform_shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders with their declared schema, checked."""
    from sellermargin.sources.tables import read_table

    return read_table(spark, tables_dir, "shop_orders")


def conform_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines with their declared schema, checked."""
    from sellermargin.sources.tables import read_table

    return read_table(spark, tables_dir, "order_lines")


def conform_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw refunds with their declared schema, checked."""
    from sellermargin.sources.tables import read_table

    return read_table(spark, tables_dir, "refunds")


def conform_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketplace list and portals, checked for unique codes, side by side per code."""
    from sellermargin.sources.tables import read_lookups

    marketplaces, portals = read_lookups(spark, tables_dir)
    joined = marketplaces.alias("m").join(portals.alias("p"), F.col("m.code") == F.col("p.code"), "full_outer")
    return joined.select(F.coalesce(F.col("m.code"), F.col("p.code")).alias("code"), F.col("m.name"), F.col("p.base_url"))


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that match no order."""
    from sellermargin.operators import quality

    t = _tables(spark, tables_dir)
    return quality.orphan_order_lines(t.shop_orders, t.order_lines)


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that have no order lines."""
    from sellermargin.operators import quality

    t = _tables(spark, tables_dir)
    return quality.orders_without_lines(t.shop_orders, t.order_lines)


def unmatched_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds no report can count."""
    from sellermargin.operators import quality

    t = _tables(spark, tables_dir)
    return quality.unmatched_refunds(t.order_lines, t.refunds)


def duplicate_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys on more than one row."""
    from sellermargin.operators import quality

    return quality.duplicate_order_keys(_tables(spark, tables_dir).shop_orders)


def duplicate_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line keys on more than one row."""
    from sellermargin.operators import quality

    return quality.duplicate_line_keys(_tables(spark, tables_dir).order_lines)


def duplicate_refund_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund rows that occur more than once."""
    from sellermargin.operators import quality

    return quality.duplicate_refund_rows(_tables(spark, tables_dir).refunds)


def unknown_marketplace_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per code missing from the marketplace list."""
    from sellermargin.operators import quality

    t = _tables(spark, tables_dir, lookups=True)
    return quality.unknown_marketplace_orders(t.shop_orders, t.marketplaces)


def refunds_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds dated before their order."""
    from sellermargin.operators import quality

    t = _tables(spark, tables_dir)
    return quality.refunds_before_order(t.shop_orders, t.refunds)


def gmv_definition_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose strict and lenient unit gross differ."""
    from sellermargin.operators import quality

    return quality.gmv_definition_gaps(_tables(spark, tables_dir).order_lines)


def sku_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs stored in several spellings."""
    from sellermargin.operators import quality

    return quality.sku_variants(_tables(spark, tables_dir).order_lines)


def over_refunded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines refunded beyond their gross value."""
    from sellermargin.operators import quality

    t = _tables(spark, tables_dir)
    return quality.over_refunded_lines(t.order_lines, t.refunds)


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count per known data problem."""
    from sellermargin.operators import quality

    t = _tables(spark, tables_dir, lookups=True)
    return quality.data_quality_summary(t.shop_orders, t.order_lines, t.refunds, t.marketplaces)


def monthly_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per marketplace and calendar month, each month its own window."""
    from sellermargin.plans import windows

    return windows.monthly_profitability(_tables(spark, tables_dir))


def window_comparison(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Each marketplace's window against the equally long window before it."""
    from sellermargin.plans import windows

    return windows.window_comparison(_tables(spark, tables_dir), _window(start, end))


def refund_window_sensitivity(spark: SparkSession, tables_dir: str, start=REPORT_START, ends=SENSITIVITY_ENDS) -> DataFrame:
    """How each marketplace-day's refunds change as the window end moves."""
    from sellermargin.plans import windows

    return windows.refund_window_sensitivity(_tables(spark, tables_dir), start, ends)


def standard_filter_sets(start=REPORT_START, end=REPORT_END):
    """The dashboard views refreshed together: the year, each quarter, the selected
    marketplaces and the focus SKU."""
    from sellermargin.plans.windows import FilterSet

    whole = Filters(start, end)
    sets = [FilterSet("all", whole)]
    quarter_starts = [dt.date(whole.start.year, month, 1) for month in (1, 4, 7, 10)]
    quarter_starts.append(dt.date(whole.start.year + 1, 1, 1))
    for q in range(4):
        q_start, q_end = quarter_starts[q], quarter_starts[q + 1] - dt.timedelta(days=1)
        if whole.start <= q_start and q_end <= whole.end:
            sets.append(FilterSet(f"q{q + 1}", Filters(q_start, q_end)))
    start, end = whole.start, whole.end
    sets.append(FilterSet("selected_marketplaces", Filters(start, end, SELECTED_MARKETPLACES)))
    sets.append(FilterSet("focus_sku", Filters(start, end, (), FOCUS_SKU)))
    return sets


def daily_profitability_batch(spark: SparkSession, tables_dir: str, filter_sets=None) -> DataFrame:
    """Daily profitability of many filter sets in one pass."""
    from sellermargin.plans import windows

    return windows.daily_profitability_batch(_tables(spark, tables_dir), filter_sets or standard_filter_sets())


def daily_profitability_in_zone(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Daily profitability with days taken in a reporting time zone."""
    from sellermargin.plans import windows

    return windows.daily_profitability_in_zone(_tables(spark, tables_dir), _window(start, end), zone)


def approx_distinct_skus_daily(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Approximate distinct SKUs per marketplace and day."""
    from sellermargin.operators import approx

    return approx.approx_distinct_skus_daily(_tables(spark, tables_dir), _window(start, end))


def approx_line_gmv_quantiles(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Approximate line-GMV quantiles per marketplace."""
    from sellermargin.operators import approx

    return approx.approx_line_gmv_quantiles(_tables(spark, tables_dir), _window(start, end))


def approx_top_skus_by_units(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, k: int = 20) -> DataFrame:
    """SKUs selling more than 1/k of all units."""
    from sellermargin.operators import approx

    return approx.top_skus_by_units(_tables(spark, tables_dir), _window(start, end), k)


# Layout version of the stream state folders: a stream's checkpoint only fits the query
# shape that wrote it, so a new shape starts in a new folder.
STREAM_LAYOUT = "v7"


def _store_root(spark: SparkSession, kind: str, tables_dir: str) -> str:
    """A folder in the shared storage for results derived from one tables folder."""
    import hashlib

    from sellermargin.session import shared_dir

    digest = hashlib.sha256(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/sellermargin/{kind}/{digest}"


def daily_snapshot(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None,
    refresh: bool = False, store: str | None = None,
) -> DataFrame:
    """Daily profitability stored per filter set and reused until refreshed."""
    from sellermargin.sources import snapshot

    store = store or _store_root(spark, "snapshots", tables_dir)
    return snapshot.daily_snapshot(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku), store, refresh)


def sku_snapshot(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None,
    refresh: bool = False, store: str | None = None,
) -> DataFrame:
    """The SKU ranking stored per filter set and reused until refreshed."""
    from sellermargin.sources import snapshot

    store = store or _store_root(spark, "snapshots", tables_dir)
    return snapshot.sku_snapshot(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku), store, refresh)


def ledger_bulk_export(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None,
    out: str | None = None,
) -> DataFrame:
    """Write the whole ledger of the window with order links; return the written rows."""
    from sellermargin.plans import dashboard

    out = out or _store_root(spark, "ledger_exports", tables_dir)
    tables = _tables(spark, tables_dir, lookups=True)
    return dashboard.export_ledger(tables, _filters(start, end, marketplaces, sku), out)


def profitability_dashboard_refresh(
    spark: SparkSession, tables_dir: str, start=None, end=None, marketplaces=None, sku=None, out: str | None = None
) -> DataFrame:
    """Write every dashboard report for one filter set; return its daily rows.

    Defaults are the dashboard's: the opening window and every listed marketplace.
    """
    from sellermargin.plans import dashboard

    tables = _tables(spark, tables_dir, lookups=True)
    f = dashboard.dashboard_filters(tables, start, end, marketplaces or (), sku)
    if f is None:
        return reports.daily_profitability(tables, _window(REPORT_START, REPORT_START)).limit(0)
    if marketplaces is None:
        tables = reports.only_listed(tables)
    out = out or _store_root(spark, "dashboards", tables_dir)
    return dashboard.refresh_dashboard(tables, f, out).daily


def streaming_daily_profitability(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """All-time daily profitability kept current from the three tables read as streams."""
    from sellermargin.streaming import streams

    state_root = state_root or _store_root(spark, f"streams/daily-{STREAM_LAYOUT}", tables_dir)
    return streams.streaming_daily_profitability(spark, tables_dir, state_root)


def streaming_sku_profitability(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """All-time SKU profitability kept current from the three tables read as streams."""
    from sellermargin.streaming import streams

    state_root = state_root or _store_root(spark, f"streams/sku-{STREAM_LAYOUT}", tables_dir)
    return streams.streaming_sku_profitability(spark, tables_dir, state_root)


def streaming_marketplace_summary(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """All-time marketplace totals kept current from the three tables read as streams."""
    from sellermargin.streaming import streams

    state_root = state_root or _store_root(spark, f"streams/summary-{STREAM_LAYOUT}", tables_dir)
    return streams.streaming_marketplace_summary(spark, tables_dir, state_root)


def streaming_line_refunds(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Running refund totals per line key kept current from the refund stream."""
    from sellermargin.streaming import streams

    state_root = state_root or _store_root(spark, f"streams/line_refunds-{STREAM_LAYOUT}", tables_dir)
    return streams.streaming_line_refunds(spark, tables_dir, state_root)


def contribution_forecast(
    spark: SparkSession, tables_dir: str, horizon_days: int = 28, history_days: int | None = None, settle_days: int = 60
) -> DataFrame:
    """Daily contribution per marketplace forecast for the coming weeks.

    The last `settle_days` still lack refunds and stay out of the fit, except for marketplaces
    that have no older days.
    """
    from sellermargin.plans import forecast

    return forecast.contribution_forecast(_tables(spark, tables_dir), horizon_days, history_days, settle_days)


def streaming_order_ledger(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """The all-time order-line ledger kept current from the three tables read as streams."""
    from sellermargin.streaming import streams

    state_root = state_root or _store_root(spark, f"streams/ledger-{STREAM_LAYOUT}", tables_dir)
    return streams.streaming_order_ledger(spark, tables_dir, state_root)


def ledger_export(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None,
    page: int = 1, page_size: int = PAGE_SIZE,
) -> DataFrame:
    """A ledger page with order links under the dashboard's column headings."""
    from sellermargin.plans import dashboard

    tables = _tables(spark, tables_dir, lookups=True)
    return dashboard.ledger_export(tables, _filters(start, end, marketplaces, sku), page, page_size)


def settled_daily_profitability(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), sku=None
) -> DataFrame:
    """Daily profitability of the window's orders with all their refunds, whenever made."""
    from sellermargin.plans import insights

    return insights.settled_daily_profitability(_tables(spark, tables_dir), _filters(start, end, marketplaces, sku))


def fee_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fees as a share of GMV per marketplace and month."""
    from sellermargin.plans import insights

    return insights.fee_rate_by_month(_tables(spark, tables_dir))


def refund_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the order refunds arrive, per marketplace."""
    from sellermargin.plans import insights

    return insights.refund_lag_profile(_tables(spark, tables_dir))


# Default parameters of the checks on fees and margins: the least overcharge worth claiming, the
# window that the reporting year is compared with, the fall in contribution per unit and the
# distance from normal, in standard deviations, that count.
FEE_TOLERANCE = 0.01
BASE_START = dt.date(2023, 1, 1)
BASE_END = dt.date(2023, 12, 31)
MARGIN_FALL = 1
ANOMALY_SCORE = 5.0
# Orders that two SKUs must share to be offered together.
SHARED_ORDERS = 2


def clean_seller_tables(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write orders, lines and refunds with unique keys and whole references; return what was left out."""
    from sellermargin.plans import cleaning

    out = out or _store_root(spark, "clean_tables", tables_dir)
    return cleaning.clean_seller_tables(_tables(spark, tables_dir), out).quarantined


def fee_overcharges(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, threshold: float = FEE_TOLERANCE
) -> DataFrame:
    """Lines whose fee lies above the SKU's usual fee on the marketplace."""
    from sellermargin.plans import fee_checks

    return fee_checks.fee_overcharges(_tables(spark, tables_dir), _window(start, end), threshold)


def refund_reserve(spark: SparkSession, tables_dir: str, last: dt.date | str | None = None) -> DataFrame:
    """Refunds still to come per marketplace and order month."""
    from sellermargin.plans import refund_timing

    return refund_timing.refund_reserve(_tables(spark, tables_dir), last)


def refund_survival(spark: SparkSession, tables_dir: str, last: dt.date | str | None = None) -> DataFrame:
    """Share of order lines refunded by each age in days."""
    from sellermargin.plans import refund_timing

    return refund_timing.refund_survival(_tables(spark, tables_dir), last)


def sku_basket_value(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """What each SKU's orders earn on the SKU and on their other lines."""
    from sellermargin.plans import baskets

    return baskets.sku_basket_value(_tables(spark, tables_dir), _window(start, end))


def contribution_anomalies(spark: SparkSession, tables_dir: str, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Every marketplace-day with its expected contribution and whether it is out of line."""
    from sellermargin.plans import anomalies

    return anomalies.contribution_anomalies(_tables(spark, tables_dir), threshold)


def sku_margin_drift(
    spark: SparkSession, tables_dir: str, base_start=BASE_START, base_end=BASE_END, start=REPORT_START, end=REPORT_END,
    threshold: float = MARGIN_FALL,
) -> DataFrame:
    """SKUs whose contribution per unit fell between two windows."""
    from sellermargin.plans import window_changes

    return window_changes.sku_margin_drift(_tables(spark, tables_dir), _window(base_start, base_end), _window(start, end), threshold)


def contribution_bridge(
    spark: SparkSession, tables_dir: str, base_start=BASE_START, base_end=BASE_END, start=REPORT_START, end=REPORT_END
) -> DataFrame:
    """Why each marketplace's contribution changed between two windows."""
    from sellermargin.plans import window_changes

    return window_changes.contribution_bridge(_tables(spark, tables_dir), _window(base_start, base_end), _window(start, end))


def sku_price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When every price of a SKU applied and how much sold at it."""
    from sellermargin.plans import price_periods

    return price_periods.sku_price_periods(_tables(spark, tables_dir))


def skus_bought_together(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=(), min_orders: int = SHARED_ORDERS
) -> DataFrame:
    """SKUs that customers buy in the same order, and how far that exceeds chance."""
    from sellermargin.plans import baskets

    return baskets.skus_bought_together(_tables(spark, tables_dir), _filters(start, end, marketplaces), min_orders)


def sku_near_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs one typing mistake apart."""
    from sellermargin.operators import near_skus

    return near_skus.sku_near_variants(_tables(spark, tables_dir).order_lines)


def monthly_close(
    spark: SparkSession, tables_dir: str, month: dt.date | str | None = None, store: str | None = None
) -> DataFrame:
    """Close every open month up to `month` and return all closed months."""
    from sellermargin.plans import monthly_close as closing

    return closing.monthly_close(_tables(spark, tables_dir), store or _store_root(spark, "monthly_close", tables_dir), month)


def refund_prone_skus(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, marketplaces=()
) -> DataFrame:
    """SKUs tested for being refunded more often than is usual on their marketplace."""
    from sellermargin.plans import refund_prone

    return refund_prone.refund_prone_skus(_tables(spark, tables_dir), _filters(start, end, marketplaces))
