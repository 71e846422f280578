"""Data-quality checks on the seller tables, for monitoring before reports run.

Each check names rows that reports silently drop, repeat or treat as different. All
matching is exact and case-sensitive, as in the reports. Where a check compares a
large table with the keys of another, the keys are de-duplicated first (a partial
aggregation), so repeated keys never pile up in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.functions import money
from sellermargin.sources.schemas import LINE_KEY, ORDER_KEY


def _order_keys(lines_or_orders: DataFrame) -> DataFrame:
    return lines_or_orders.select(*ORDER_KEY).distinct()


def orphan_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines (repeats kept) whose (order_id, marketplace_code) has no order."""
    return lines.join(_order_keys(orders), ORDER_KEY, "left_anti").select(*LINE_KEY, "sku")


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct order keys with no order line, and the key's earliest time."""
    per_key = orders.groupBy(*ORDER_KEY).agg(F.min("created_at").alias("first_created_at"))
    return per_key.join(_order_keys(lines), ORDER_KEY, "left_anti")


def unmatched_refunds(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds (repeats kept) that no report can count, with the reason."""
    known = lines.select(*LINE_KEY).distinct().withColumn("_known", F.lit(True))
    joined = refunds.join(known, LINE_KEY, "left")
    reason = F.when(F.col("line_id").isNull(), F.lit("null_line")).when(
        F.col("_known").isNull(), F.lit("unknown_line")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*LINE_KEY, "created_at", money.refund_gross().alias("refund_gross"), "reason")
    )


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    """Order keys on two or more rows, with how many distinct times they carry."""
    per_time = orders.groupBy(*ORDER_KEY, "created_at").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_time.groupBy(*ORDER_KEY)
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.count("created_at").cast("bigint").alias("distinct_times"),
            F.min("created_at").alias("min_created_at"),
            F.max("created_at").alias("max_created_at"),
        )
        .where(F.col("row_count") >= 2)
    )


def duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """Line keys on two or more rows, with the number of distinct full rows among them."""
    per_version = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(*LINE_KEY)
        .agg(F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_versions"))
        .where(F.col("row_count") >= 2)
    )


def duplicate_refund_rows(refunds: DataFrame) -> DataFrame:
    """Refund rows that occur more than once (all columns equal, NULLs equal), with copies."""
    return (
        refunds.groupBy(*refunds.columns)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def unknown_marketplace_orders(orders: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """Per order code missing from the marketplace list: row count and time span."""
    per_code = orders.groupBy("marketplace_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_rows"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    listed = marketplaces.select(F.col("code").alias("marketplace_code"))
    return per_code.join(listed, "marketplace_code", "left_anti")


def refunds_before_order(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each (refund, order row) pair of the same order where the refund comes first."""
    o = orders.select(*ORDER_KEY, F.col("created_at").alias("order_created_at"))
    r = refunds.select(*LINE_KEY, F.col("created_at").alias("refund_created_at"))
    return (
        r.join(o, ORDER_KEY, "inner")
        .where(F.col("refund_created_at") < F.col("order_created_at"))
        .select(
            *LINE_KEY,
            "refund_created_at",
            "order_created_at",
            F.expr("timestampdiff(SECOND, refund_created_at, order_created_at)").cast("bigint").alias("lead_seconds"),
        )
    )


def gmv_definition_gaps(lines: DataFrame) -> DataFrame:
    """Lines whose strict and lenient unit gross differ (NULL differs from any value)."""
    strict = money.unit_gross_strict()
    lenient = money.unit_gross_lenient()
    return lines.where(~strict.eqNullSafe(lenient)).select(
        *LINE_KEY,
        "sku",
        "qty",
        strict.alias("unit_gross_strict"),
        lenient.alias("unit_gross_lenient"),
    )


def normal_sku(sku: str = "sku"):
    """Surrounding white space removed, then lower-cased: the form exact filters miss."""
    return F.lower(F.regexp_replace(F.col(sku), r"(?U)^\s+|\s+$", ""))


def sku_variants(lines: DataFrame) -> DataFrame:
    """Normal SKU forms stored in two or more spellings, with the spellings and line count.

    Lines are counted per stored spelling first, so the spellings list is built from
    distinct values only and never grows with the number of lines.
    """
    per_spelling = lines.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy(normal_sku().alias("normal_sku"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sort_array(F.collect_list("sku")).alias("variants"),
            F.sum("n").cast("bigint").alias("lines"),
        )
        .where(F.col("spellings") >= 2)
        .select("normal_sku", "variants", "lines")
    )


def over_refunded_lines(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Lines (repeats kept) whose all-time refunds exceed their strict line GMV."""
    per_line = (
        refunds.where(F.col("line_id").isNotNull())
        .groupBy(*LINE_KEY)
        .agg(F.sum(money.refund_gross()).cast(money.LINE_REFUNDS).alias("refunds"))
    )
    gmv = money.line_gmv(money.unit_gross_strict())
    joined = lines.select(*LINE_KEY, "sku", gmv.alias("line_gmv")).join(per_line, LINE_KEY, "left")
    refunds_col = money.zero_if_null("refunds", money.LINE_REFUNDS)
    return (
        joined.withColumn("refunds", refunds_col)
        .where(F.col("line_gmv").isNotNull() & (F.col("refunds") > F.col("line_gmv")))
        .select(
            *LINE_KEY,
            "sku",
            "line_gmv",
            "refunds",
            (F.col("refunds") - F.col("line_gmv")).cast(money.AMOUNT).alias("excess"),
        )
    )


def data_quality_summary(orders: DataFrame, lines: DataFrame, refunds: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """One count per known data problem, named by check."""

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(F.lit(name).alias("check"), "count")

    order_keys = orders.select(*ORDER_KEY).distinct()
    line_keys = lines.select(*LINE_KEY).distinct()
    strict = money.unit_gross_strict()
    listed = marketplaces.select(F.col("code").alias("marketplace_code"))
    checks = [
        count_of("orphan_lines", lines.join(order_keys, ORDER_KEY, "left_anti")),
        count_of("orders_without_lines", order_keys.join(_order_keys(lines), ORDER_KEY, "left_anti")),
        orders.agg(
            (F.count(F.lit(1)) - F.count_distinct(*[F.coalesce(F.col(k), F.lit("\u0000null")) for k in ORDER_KEY]))
            .cast("bigint")
            .alias("count")
        ).select(F.lit("repeated_order_rows").alias("check"), "count"),
        lines.agg(
            (F.count(F.lit(1)) - F.count_distinct(*[F.coalesce(F.col(k), F.lit("\u0000null")) for k in LINE_KEY]))
            .cast("bigint")
            .alias("count")
        ).select(F.lit("repeated_line_rows").alias("check"), "count"),
        count_of(
            "unmatched_refunds",
            refunds.join(line_keys.withColumn("_known", F.lit(True)), LINE_KEY, "left").where(
                F.col("line_id").isNull() | F.col("_known").isNull()
            ),
        ),
        count_of("null_qty_lines", lines.where(F.col("qty").isNull())),
        count_of("strict_gross_null_lines", lines.where(strict.isNull())),
        count_of("unknown_code_orders", orders.join(listed, "marketplace_code", "left_anti")),
        count_of("refunds_before_order", refunds_before_order(orders, refunds)),
    ]
    result = checks[0]
    for check in checks[1:]:
        result = result.unionByName(check)
    return result
