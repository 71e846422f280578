"""Stored reports and streams: reuse, refresh, interrupted writes, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, sort_key
from golden import LINES, ORDERS, REFUNDS, WINDOW, golden_tables
from sellermargin.operators.filters import Filters
from sellermargin.operators.ledger import order_ledger
from sellermargin.plans import dashboard, reports
from sellermargin.session import one_shuffle_per_key, session_beside
from sellermargin.sources import schemas, snapshot, storage
from sellermargin.sources.schemas import ORDER_KEY
from sellermargin.streaming import streams
from sellermargin.streaming.store import DAILY, LINE_REFUNDS, BatchRows, DeltaStore
from test_skew import hot_tables


def same_rows(a, b) -> bool:
    return sorted(rows_of(a), key=sort_key) == sorted(rows_of(b), key=sort_key)


def test_snapshot_is_reused_until_refreshed(spark, scratch):
    window = Filters(*WINDOW)
    before = golden_tables(spark)
    after = golden_tables(spark, orders=ORDERS + [ORDERS[1]])
    first = snapshot.daily_snapshot(before, window, scratch)
    assert rows_of(first) == rows_of(reports.daily_profitability(before, window))
    reused = snapshot.daily_snapshot(after, window, scratch)
    assert rows_of(reused) == rows_of(first)
    refreshed = snapshot.daily_snapshot(after, window, scratch, refresh=True)
    assert rows_of(refreshed) == rows_of(reports.daily_profitability(after, window))
    other = snapshot.daily_snapshot(after, Filters(WINDOW[0], WINDOW[1], ("AAA",)), scratch)
    assert {r[0] for r in other.collect()} == {"AAA"}


def test_interrupted_version_is_never_read(spark, scratch):
    window = Filters(*WINDOW)
    tables = golden_tables(spark)
    folder = f"{scratch}/sku_profitability/{snapshot.filter_folder(window)}"
    # An interrupted build: a version folder with data that was never committed.
    spark.range(3).write.parquet(f"{folder}/v=999999999999999-deadbeef")
    assert storage.latest_folder(spark, f"{folder}/catalog") is None
    rows = snapshot.sku_snapshot(tables, window, scratch)
    assert rows.columns[:2] == ["marketplace_code", "sku"]
    assert storage.latest_folder(spark, f"{folder}/catalog") != f"{folder}/v=999999999999999-deadbeef"


def test_dashboard_refresh_writes_every_report(spark, scratch):
    tables = golden_tables(spark)
    f = Filters(*WINDOW, ())
    run = dashboard.refresh_dashboard(tables, f, scratch, page_size=4)
    assert rows_of(run.daily) == rows_of(reports.daily_profitability(tables, f))
    assert storage.latest_folder(spark, f"{scratch}/catalog") == run.folder
    for name in dashboard.DASHBOARD_REPORTS:
        assert run.report(name).columns
    assert rows_of(run.report("headline_totals")) == rows_of(reports.headline_totals(tables, f))
    assert run.report("ledger_first_page").count() == 4
    assert rows_of(dashboard.stored_trend(run)) == rows_of(reports.contribution_trend(tables, f))


def test_dashboard_defaults(spark):
    tables = golden_tables(spark)
    f = dashboard.dashboard_filters(tables)
    assert (f.start, f.end, f.marketplaces) == (dt.date(2024, 2, 4), dt.date(2024, 3, 5), ())
    with pytest.raises(ValueError):
        dashboard.dashboard_filters(tables, start=dt.date(2024, 3, 5), end=dt.date(2024, 3, 1))


def test_ledger_export_returns_what_it_wrote(spark, scratch):
    tables = golden_tables(spark)
    rows = dashboard.export_ledger(tables, Filters(*WINDOW), scratch)
    assert rows.count() == 9
    assert rows.where(F.col("order_url").isNotNull()).count() == 8


def split(rows, parts):
    return [rows[i::parts] for i in range(parts)]


def write_increment(spark, source: str, orders, lines, refunds) -> None:
    for table, rows in (("shop_orders", orders), ("order_lines", lines), ("refunds", refunds)):
        df = spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[table]).coalesce(1)
        df.write.mode("append").parquet(f"{source}/{table}.parquet")


def land(spark, source, increments):
    for o, l, r in increments:
        write_increment(spark, source, o, l, r)


# Orders arrive last in reverse order; lines and refunds often come before their orders.
ARRIVALS = list(zip(split(ORDERS[::-1], 3), split(LINES, 3), split(REFUNDS, 3)))


@pytest.mark.parametrize("report", ["daily", "sku", "ledger", "line_refunds"])
def test_streams_in_any_arrival_order_equal_a_full_run(spark, scratch, report):
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    land(spark, source, ARRIVALS)
    full = golden_tables(spark)
    if report == "daily":
        got, expected = streams.streaming_daily_profitability(spark, source, state, 1), reports.daily_all_time(full)
    elif report == "sku":
        got, expected = streams.streaming_sku_profitability(spark, source, state, 1), reports.sku_all_time(full)
    elif report == "ledger":
        got, expected = streams.streaming_order_ledger(spark, source, state, 1), order_ledger(full, None)
    else:
        got = streams.streaming_line_refunds(spark, source, state, 1)
        expected = (
            full.refunds.where(F.col("line_id").isNotNull())
            .groupBy("order_id", "marketplace_code", "line_id")
            .agg(
                F.sum(F.coalesce("amount_tax_excl", F.lit(0)) + F.coalesce("tax_amount", F.lit(0))).cast("decimal(38,4)").alias("refund_amount"),
                F.count(F.lit(1)).alias("refund_count"),
            )
        )
    assert same_rows(got, expected)


def test_delta_store_skips_a_replayed_batch(spark, scratch):
    store = DeltaStore(spark, scratch, LINE_REFUNDS)
    rows = spark.createDataFrame(
        [("O1", "AAA", "L1", D("5"), 1)], "order_id string, marketplace_code string, line_id string, refund_amount decimal(38,4), refund_count long"
    )
    assert store.apply(0, rows)
    assert not store.apply(0, rows)
    assert store.apply(1, rows)
    assert [(r["refund_amount"], r["refund_count"]) for r in store.state().collect()] == [(D("10"), 2)]


def test_a_batch_leaves_untouched_buckets_as_they_are(spark, scratch):
    store = DeltaStore(spark, scratch, DAILY)

    def batch(number: int, *days: str) -> dict[int, str]:
        rows = [("AAA", dt.date.fromisoformat(day), 1, D(1), 1, D(1), 1, D(0), D(0)) for day in days]
        store.apply(number, spark.createDataFrame(rows, DAILY.schema))
        return store.buckets(store.commits.latest_before())

    first = batch(0, "2024-01-05", "2024-02-05", "2024-02-06")
    second = batch(1, "2024-02-06", "2024-03-01", "2024-03-01")
    january, february, march = (2024 * 12 + month for month in (1, 2, 3))
    assert first.keys() == {january, february} and second.keys() == {january, february, march}
    assert second[january] == first[january] and second[february] != first[february]
    assert {str(r.day): r.pairs for r in store.state().collect()} == {"2024-01-05": 1, "2024-02-05": 1, "2024-02-06": 2, "2024-03-01": 2}
    assert batch(2) == second


def test_stream_stops_and_resumes_without_loss_or_double_counting(spark, scratch):
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    parts = list(zip(split(ORDERS, 3), split(LINES, 3), split(REFUNDS, 3)))
    land(spark, source, parts[:2])
    first = streams.streaming_daily_profitability(spark, source, state, max_files=1)
    assert first.count() > 0
    # The stream stops here; late rows of every table arrive, then it runs again.
    land(spark, source, parts[2:])
    again = streams.streaming_daily_profitability(spark, source, state, max_files=1)
    assert same_rows(again, reports.daily_all_time(golden_tables(spark)))
    rerun = streams.streaming_daily_profitability(spark, source, state, max_files=1)
    assert same_rows(rerun, again)
    summary = streams.streaming_marketplace_summary(spark, source, state)
    assert same_rows(summary, reports.marketplace_summary(golden_tables(spark), Filters(dt.date(2000, 1, 1), dt.date(2100, 1, 1))))


@pytest.mark.parametrize("report", ["daily_profitability", "sku_profitability", "marketplace_summary", "order_ledger"])
def test_streams_join_whole_batches_and_keep_no_state_row_by_row(spark, scratch, report):
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    land(spark, source, ARRIVALS[:1])
    getattr(streams, f"streaming_{report}")(spark, source, state)
    kept = [folder for folder, _, _ in os.walk(state) if os.path.basename(folder) == "state" and "checkpoint" in os.path.basename(os.path.dirname(folder))]
    assert kept == []


def test_a_small_batch_takes_only_earlier_rows_of_its_own_keys(spark, scratch):
    rows = BatchRows(spark, scratch)
    batches = [[("a", 1), ("b", 2), (None, 3)], [("b", 4), (None, 5)], [("a", 6)]]
    for number, batch in enumerate(batches):
        added = spark.createDataFrame(batch, "key string, value int")
        assert rows.add(number, added) and not rows.add(number, added)

    def touched(few: int) -> set:
        return {(r["value"], r["is_new"]) for r in rows.touched_by(1, ["key"], few).collect()}

    assert touched(few=2) == {(2, False), (4, True), (5, True)}
    assert touched(few=1) == {(1, False), (2, False), (3, False), (4, True), (5, True)}
    assert rows.read().count() == 6


def test_streams_store_only_what_their_report_needs(spark, scratch):
    source = os.path.join(scratch, "source")
    land(spark, source, ARRIVALS[:1])
    lines = {"table", "order_id", "marketplace_code", "line_id", "qty", "fees"}
    streams.streaming_marketplace_summary(spark, source, f"{scratch}/summary")
    assert set(BatchRows(spark, f"{scratch}/summary/arrived").read().columns) == lines | {"day", "unit_gross_lenient", "refund_gross"}
    streams.streaming_sku_profitability(spark, source, f"{scratch}/sku")
    assert set(BatchRows(spark, f"{scratch}/sku/arrived").read().columns) == lines | {"sku", "unit_gross_lenient", "refund_gross"}


def test_pairs_meet_their_refunds_without_another_shuffle(spark, scratch):
    source = os.path.join(scratch, "source")
    land(spark, source, ARRIVALS[:1])
    streams.streaming_daily_profitability(spark, source, f"{scratch}/state")
    session = one_shuffle_per_key(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deltas = streams.profit_deltas(BatchRows(session, f"{scratch}/state/arrived").touched_by(0, ORDER_KEY), DAILY)
    with_refunds, with_orders = deltas._jdf.queryExecution().executedPlan().toString().split("Join")[1:]
    assert "LeftOuter" in with_refunds and "Inner" in with_orders
    assert "Exchange" not in with_refunds


def test_a_hot_order_arriving_by_stream_is_split_and_exact(spark, scratch):
    full = hot_tables(spark)
    for table in ("shop_orders", "order_lines", "refunds"):
        getattr(full, table).write.parquet(f"{scratch}/source/{table}.parquet")
    session = session_beside(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        },
    )
    got = streams.streaming_daily_profitability(session, f"{scratch}/source", f"{scratch}/state")
    assert same_rows(got, reports.daily_all_time(full))
    arrived = BatchRows(one_shuffle_per_key(session), f"{scratch}/state/arrived")
    deltas = streams.profit_deltas(arrived.touched_by(0, ORDER_KEY), DAILY)
    deltas.collect()
    assert "skew=true" in deltas._jdf.queryExecution().executedPlan().toString()
