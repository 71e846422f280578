"""Reading the seller tables from a relational database into Spark, in parallel.

Each table is one JDBC scan with the declared column types (``customSchema``) and is
then conformed like a Parquet source. The database only runs per-table scans with the
report's filters pushed into them; every join and sum runs in Spark, so the database
sees no heavier query than a filtered read.

Parallel reads: orders and refunds are split into ranges of ``created_at`` (by
default the report window, so each range is an index-friendly time slice); order
lines have no time, so they are split by caller-given predicates, typically hash
buckets of ``order_id`` written in the database's own SQL. Without predicates lines
come through one connection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sellermargin.operators.filters import Filters
from sellermargin.sources import schemas
from sellermargin.sources.conform import conform
from sellermargin.sources.tables import SellerTables


@dataclass(frozen=True)
class RangeSplit:
    """Split a JDBC read into ``partitions`` ranges of ``column`` between the bounds.

    Rows outside the bounds are still read (by the first and last range); the bounds
    only decide where the ranges are cut.
    """

    column: str
    lower: dt.datetime | int
    upper: dt.datetime | int
    partitions: int


def _bound(value) -> str:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time()).isoformat(sep=" ")
    return str(value)


def custom_schema(table: str) -> str:
    """The declared column types of ``table`` in the form the JDBC reader accepts."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schemas.TABLE_SCHEMAS[table].fields)


def jdbc_options(
    url: str,
    table: str,
    db_table: str | None = None,
    split: RangeSplit | None = None,
    fetch_size: int = 10_000,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for one table: declared types, fetch size, optional range split."""
    options = {
        "url": url,
        "dbtable": db_table or table,
        "fetchsize": str(fetch_size),
        "customSchema": custom_schema(table),
        "preferTimestampNTZ": "true",
    }
    if split is not None:
        options.update(
            partitionColumn=split.column,
            lowerBound=_bound(split.lower),
            upperBound=_bound(split.upper),
            numPartitions=str(max(1, split.partitions)),
        )
    options.update(extra or {})
    return options


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    db_table: str | None = None,
    split: RangeSplit | None = None,
    predicates: Sequence[str] | None = None,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """One seller table from the database, conformed to its declared schema."""
    options = jdbc_options(url, table, db_table, None if predicates else split, extra=extra)
    if predicates:
        properties = {k: v for k, v in options.items() if k not in ("url", "dbtable")}
        raw = spark.read.jdbc(options["url"], options["dbtable"], predicates=list(predicates), properties=properties)
    else:
        raw = spark.read.format("jdbc").options(**options).load()
    return conform(raw, schemas.TABLE_SCHEMAS[table], table)


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    window: Filters | None = None,
    db_schema: str | None = None,
    partitions: int = 8,
    line_predicates: Sequence[str] | None = None,
    extra: dict[str, str] | None = None,
) -> SellerTables:
    """Orders, lines and refunds from the database at ``url`` (lookups are not read)."""

    def name(table: str) -> str:
        return f"{db_schema}.{table}" if db_schema else table

    split = None
    if window is not None:
        split = RangeSplit("created_at", window.start, window.end_exclusive, partitions)
    return SellerTables(
        shop_orders=read_jdbc_table(spark, url, "shop_orders", name("shop_orders"), split, extra=extra),
        order_lines=read_jdbc_table(spark, url, "order_lines", name("order_lines"), predicates=line_predicates, extra=extra),
        refunds=read_jdbc_table(spark, url, "refunds", name("refunds"), split, extra=extra),
    )


def daily_from_jdbc(
    spark: SparkSession,
    url: str,
    f: Filters,
    db_schema: str | None = None,
    partitions: int = 8,
    line_predicates: Sequence[str] | None = None,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """Daily profitability of a window over tables read from a database."""
    from sellermargin.plans import reports

    tables = read_jdbc_tables(spark, url, f, db_schema, partitions, line_predicates, extra)
    return reports.daily_profitability(tables, f)
