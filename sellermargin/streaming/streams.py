"""Structured Streaming jobs that keep all-time reports current as seller rows arrive.

Orders, lines and refunds are three file streams read with their declared schemas and
united into one stream, so each micro-batch brings the new rows of every table.

* A micro-batch is first stored as it came (``store.BatchRows``). Stored rows are the
  memory of the stream: a later order finds the lines that came before it, and a later
  refund its line, however late it is.
* Then ordinary joins pair lines with order rows on (order_id, marketplace_code) over all
  rows stored so far. A pair is new when either of its rows is; each pair is new in one
  batch only, whichever row arrives last. Repeated rows pair again, as in the batch
  reports; orphan lines simply never pair.
* A new pair brings its GMV, fees, units and all refunds of its line so far; an older pair
  brings only the new refunds of its line, booked on the order's day. All are additive, so
  each micro-batch is folded into the buckets of a report table that it touches
  (``store.DeltaStore``) with one union and one aggregation.

No row is dropped for lateness. A batch reads the stored rows once; if it is small, only
rows of its own orders go on from that scan into the joins. Progress lives in the
stream's checkpoint; a replayed batch is skipped by the stores' commit catalogs, so a
restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.functions.dates import day_of
from sellermargin.session import one_shuffle_per_key
from sellermargin.sources import schemas, storage
from sellermargin.sources.schemas import LINE_KEY, ORDER_KEY
from sellermargin.sources.tables import table_path
from sellermargin.streaming.store import (
    BY_SKU,
    DAILY,
    LINE_REFUNDS,
    BatchRows,
    DeltaStore,
    Grouping,
    line_refund_report,
    marketplace_totals,
    profit_report,
)


def table_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """One seller table below ``source`` as a stream with its declared schema.

    Files already there must have its columns; a missing one would read as NULL.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(source, table)
    storage.check_columns(spark, path, schemas.TABLE_SCHEMAS[table], table)
    if not storage.is_single_file(spark, path, schemas.TABLE_SCHEMAS[table]):
        return reader.parquet(path)
    # A table stored as one file: stream its folder, admitting only that file name.
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def arriving_rows(spark: SparkSession, source: str, wanted: dict[str, Sequence[str]], max_files: int | None = None) -> DataFrame:
    """The tables named in ``wanted`` as one stream; ``table`` tells where a row comes from.

    Of each table come its key and the wanted columns only, since every row is stored.
    """
    keys = {"shop_orders": ORDER_KEY, "order_lines": LINE_KEY, "refunds": LINE_KEY}
    values = {
        "day": day_of("created_at"),
        "sku": F.col("sku"),
        "qty": F.col("qty"),
        "unit_gross_strict": money.unit_gross_strict(),
        "unit_gross_lenient": money.unit_gross_lenient(),
        "fees": money.line_fees(),
        "refund_gross": money.refund_gross(),
    }
    streams = [
        table_stream(spark, source, t, max_files).select(F.lit(t).alias("table"), *keys[t], *[values[c].alias(c) for c in columns])
        for t, columns in wanted.items()
    ]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), streams)


def line_pairs(rows: DataFrame) -> DataFrame:
    """Each (line, order row) pair with the same order key; ``is_new`` when either row is new."""
    day = [c for c in rows.columns if c == "day"]
    orders = rows.where(F.col("table") == "shop_orders").select(*ORDER_KEY, *day, F.col("is_new").alias("new_order"))
    lines = rows.where(F.col("table") == "order_lines").drop("table", "day", "refund_gross")
    pairs = lines.join(orders, ORDER_KEY, "inner")
    return pairs.withColumn("is_new", F.col("is_new") | F.col("new_order")).drop("new_order")


def profit_deltas(rows: DataFrame, grouping: Grouping) -> DataFrame:
    """What the new among ``rows`` add to a profitability report."""
    new = F.col("is_new")
    refunds = (
        rows.where((F.col("table") == "refunds") & F.col("line_id").isNotNull())
        .groupBy(*LINE_KEY)
        .agg(F.sum("refund_gross").alias("all_refunds"), F.sum(F.when(new, F.col("refund_gross"))).alias("new_refunds"))
    )
    gmv = money.line_gmv(F.col("unit_gross_lenient"))

    deltas = {
        "pairs": new.cast("long"),
        "gmv_sum": F.when(new, gmv),
        "gmv_n": (new & gmv.isNotNull()).cast("long"),
        "units_sum": F.when(new, F.col("qty")),
        "units_n": (new & F.col("qty").isNotNull()).cast("long"),
        "refunds": F.when(new, F.col("all_refunds")).otherwise(F.col("new_refunds")),
        "fees": F.when(new, F.col("fees")),
    }
    changed = line_pairs(rows).join(refunds, LINE_KEY, "left").where(new | F.col("new_refunds").isNotNull())
    return changed.select(*grouping.keys, *[deltas[name].alias(name) for name, _ in grouping.sums])


def run_stream(stream: DataFrame, fold: Callable[[int, DataFrame], object], checkpoint: str) -> None:
    """Process every available row of ``stream`` with ``fold`` per micro-batch, then stop."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fold(batch_id, batch)

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _profit_stream(spark: SparkSession, source: str, state_root: str, grouping: Grouping, max_files: int | None) -> DataFrame:
    arrived = BatchRows(one_shuffle_per_key(spark), f"{state_root}/arrived")
    store = DeltaStore(spark, f"{state_root}/store", grouping)
    wanted = {
        "shop_orders": [k for k in grouping.keys if k == "day"],
        "order_lines": [*(k for k in grouping.keys if k == "sku"), "qty", "unit_gross_lenient", "fees"],
        "refunds": ["refund_gross"],
    }

    def fold(batch_id: int, batch: DataFrame) -> None:
        arrived.add(batch_id, batch)
        store.apply(batch_id, profit_deltas(arrived.touched_by(batch_id, ORDER_KEY), grouping))

    run_stream(arriving_rows(spark, source, wanted, max_files), fold, f"{state_root}/checkpoint")
    return profit_report(store.state(), grouping)


def streaming_daily_profitability(spark: SparkSession, source: str, state_root: str, max_files: int | None = None) -> DataFrame:
    """All-time daily profitability per marketplace, kept current from three streams."""
    report = _profit_stream(spark, source, state_root, DAILY, max_files)
    return report.select("marketplace_code", "day", "gmv", "refunds", "fees", "contribution")


def streaming_sku_profitability(spark: SparkSession, source: str, state_root: str, max_files: int | None = None) -> DataFrame:
    """All-time profitability per marketplace and SKU, kept current from three streams."""
    report = _profit_stream(spark, source, state_root, BY_SKU, max_files)
    return report.select("marketplace_code", "sku", "units", "gmv", "refunds", "fees", "contribution")


def streaming_marketplace_summary(spark: SparkSession, source: str, state_root: str, max_files: int | None = None) -> DataFrame:
    """All-time totals per marketplace, summed from the maintained daily rows."""
    return marketplace_totals(streaming_daily_profitability(spark, source, state_root, max_files))


def _line_refund_store(spark: SparkSession, source: str, state_root: str, max_files: int | None) -> DeltaStore:
    refunds = table_stream(spark, source, "refunds", max_files).where(F.col("line_id").isNotNull())
    deltas = refunds.select(
        *LINE_KEY,
        money.refund_gross().cast(money.LINE_REFUNDS).alias("refund_amount"),
        F.lit(1).cast("long").alias("refund_count"),
    )
    store = DeltaStore(spark, f"{state_root}/store", LINE_REFUNDS)
    run_stream(deltas, store.apply, f"{state_root}/checkpoint")
    return store


def streaming_line_refunds(spark: SparkSession, source: str, state_root: str, max_files: int | None = None) -> DataFrame:
    """Running refund total and count per line key, from the refund stream alone."""
    return line_refund_report(_line_refund_store(spark, source, state_root, max_files).state())


def streaming_order_ledger(spark: SparkSession, source: str, state_root: str, max_files: int | None = None) -> DataFrame:
    """The all-time order-line ledger, kept current from three streams.

    The pair table holds one row per (line, order row) pair; refunds are summed per line
    key in a small table. A ledger row is a pair with its line's refund total, joined
    when the ledger is read, so a late refund updates every ledger row of its line.
    """
    arrived = BatchRows(one_shuffle_per_key(spark), f"{state_root}/arrived")
    pairs = BatchRows(spark, f"{state_root}/pairs")

    def fold(batch_id: int, batch: DataFrame) -> None:
        arrived.add(batch_id, batch)
        pairs.add(batch_id, line_pairs(arrived.touched_by(batch_id, ORDER_KEY)).where("is_new").drop("is_new"))

    wanted = {"shop_orders": ["day"], "order_lines": ["sku", "qty", "unit_gross_strict", "fees"]}
    run_stream(arriving_rows(spark, source, wanted, max_files), fold, f"{state_root}/checkpoint")
    refunds = _line_refund_store(spark, source, f"{state_root}/refunds", max_files).state()
    ledger = pairs.read().join(refunds.select(*LINE_KEY, "refund_amount"), LINE_KEY, "left")
    return ledger.select(
        "day",
        "marketplace_code",
        "order_id",
        "line_id",
        "sku",
        "qty",
        F.col("unit_gross_strict").alias("unit_gross"),
        money.line_gmv(F.col("unit_gross_strict")).alias("line_gmv"),
        money.zero_if_null("refund_amount", money.LINE_REFUNDS).cast(money.AMOUNT).alias("refunds"),
        "fees",
    )
