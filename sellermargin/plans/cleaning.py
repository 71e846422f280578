"""Clean copies of the seller tables in which every key is unique and every reference holds.

The reports multiply a line by every order row of its key, so a re-imported order counts twice.
Here exact repeats become one row, and whatever stays ambiguous or unattached leaves for
quarantine, table by table: a conflicting order takes its lines with it, and those their refunds.
No row of a conflicting key is preferred, because nothing tells which one is right.

A run writes the clean tables, which all reports can read, and the quarantined rows below a new
version folder; only then does the catalog name it. On clean tables a run changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellermargin.session import shared_dir
from sellermargin.sources import storage
from sellermargin.sources.schemas import LINE_KEY, ORDER_KEY
from sellermargin.sources.tables import SellerTables, table_path


class CleanRun(NamedTuple):
    """Where the clean tables lie (a tables folder for every report), and what was left out."""

    tables_dir: str
    quarantined: DataFrame


def _distinct(table: DataFrame) -> DataFrame:
    """Distinct rows with their number of `copies`."""
    return table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))


def _keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each key of distinct rows once, and whether it `repeats`.

    A key repeats if its copies are not all of one row. Asked like this, the answer needs the same
    columns as the rows themselves, so Spark shuffles the table once for both.
    """
    return rows.groupBy(*key).agg((F.sum("copies") > F.max("copies")).alias("repeats"))


def _with(rows: DataFrame, keys: DataFrame, key: Sequence[str], name: str, nulls_match: bool = False) -> DataFrame:
    """Add the column `name` of `keys`, which hold each key once; NULL for other keys."""
    other = keys.select(*[F.col(c).alias(f"_{c}") for c in key], name)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) if nulls_match else F.col(c) == F.col(f"_{c}") for c in key]
    return rows.join(other, reduce(Column.__and__, same), "left").drop(*[f"_{c}" for c in key])


def judged_tables(tables: SellerTables) -> dict[str, DataFrame]:
    """The distinct rows of orders, lines and refunds with `copies` and the `reason` to leave, if any.

    Orders and lines are judged by key first, so that whole rows move only to meet their verdict.
    """
    shared_dir(tables.shop_orders.sparkSession)

    def judged(rows: DataFrame, verdicts: DataFrame, key: Sequence[str]) -> DataFrame:
        # Two tables are written from each result, and the next table's keys depend on it.
        return _with(rows, verdicts.where("reason is not null"), key, "reason", nulls_match=True).checkpoint()

    def staying(rows: DataFrame) -> DataFrame:
        return rows.where("reason is null").withColumn("stays", F.lit(True))

    orders = _distinct(tables.shop_orders)
    verdicts = _keys(orders, ORDER_KEY).withColumn("reason", F.when(F.col("repeats"), "order_conflict"))
    orders = judged(orders, verdicts, ORDER_KEY)

    lines = _distinct(tables.order_lines)
    verdicts = _with(_keys(lines, LINE_KEY), staying(orders), ORDER_KEY, "stays")
    reason = F.when(F.col("repeats"), "line_conflict").when(F.col("stays").isNull(), "no_order")
    lines = judged(lines, verdicts.withColumn("reason", reason), LINE_KEY)

    refunds = _with(_distinct(tables.refunds), staying(lines), LINE_KEY, "stays")
    refunds = refunds.withColumn("reason", F.when(F.col("stays").isNull(), "no_line")).drop("stays").checkpoint()
    return {"shop_orders": orders, "order_lines": lines, "refunds": refunds}


def clean_seller_tables(tables: SellerTables, out_root: str) -> CleanRun:
    """Write clean tables and quarantined rows as one new version below `out_root`.

    The result lists each quarantined row once: source (its table), keys, reason and copies.
    """
    spark = tables.shop_orders.sparkSession
    version = f"{out_root.rstrip('/')}/{storage.new_version_name()}"
    clean, quarantine = f"{version}/clean", f"{version}/quarantine"
    left = []
    for name, rows in judged_tables(tables).items():
        rows.where("reason is null").drop("copies", "reason").write.parquet(table_path(clean, name))
        rows.where("reason is not null").write.parquet(table_path(quarantine, name))
        line = F.col("line_id") if "line_id" in rows.columns else F.lit(None).cast("string")
        stored = spark.read.parquet(table_path(quarantine, name))
        left.append(stored.select(F.lit(name).alias("source"), *ORDER_KEY, line.alias("line_id"), "reason", "copies"))
    storage.commit_entry(spark, f"{out_root.rstrip('/')}/catalog", 0, version)
    return CleanRun(clean, reduce(DataFrame.unionByName, left))
