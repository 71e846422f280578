"""Forecast each marketplace's daily contribution for the coming weeks.

The model is deliberately simple and fully distributed: per marketplace, a straight
line fitted by least squares to daily contribution (all of it, or the last ``history_days``), plus
a day-of-week offset (the mean residual of each weekday), with a band of
``z`` residual standard deviations. The fit is closed-form, so it is a handful of
grouped sums (count, sum of x, y, xy and x squared), not an iterative solver, and a
marketplace with most of the orders is just one more group.

Days without lines count as zero contribution. Recent days still miss refunds that
have not arrived yet, so ``settle_days`` of the newest history can be left out of
the fit. A marketplace too young to have older days is fitted on the days it has, with a
band at least as wide as its daily values, since refunds may still take those back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellermargin.operators import facts as fx
from sellermargin.operators import rollups
from sellermargin.sources.tables import SellerTables

FORECAST_COLUMNS = ["marketplace_code", "day", "forecast", "lower", "upper", "history_days"]


def daily_contribution_series(daily: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """Daily contribution per marketplace with every day present (missing days are 0).

    The day spine of a marketplace runs from its first day to ``last_day`` (default:
    the latest day of any marketplace, one scalar query); it grows with calendar days,
    not with rows.
    """
    values = daily.select(
        "marketplace_code", "day", F.coalesce(F.col("contribution"), F.lit(0)).cast("double").alias("y")
    )
    if last_day is None:
        last_day = values.agg(F.max("day")).collect()[0][0]
    if last_day is None:
        return values.limit(0)
    span = values.groupBy("marketplace_code").agg(F.min("day").alias("first_day"))
    spine = span.select("marketplace_code", F.explode(F.sequence("first_day", F.lit(last_day))).alias("day"))
    return spine.join(values, ["marketplace_code", "day"], "left").select(
        "marketplace_code", "day", F.coalesce("y", F.lit(0.0)).alias("y")
    )


def forecast_series(
    series: DataFrame,
    horizon_days: int = 28,
    history_days: int | None = None,
    settle_days: int = 0,
    z: float = 1.96,
) -> DataFrame:
    """Forecast ``horizon_days`` past each marketplace's last day from its series."""
    last = series.groupBy("marketplace_code").agg(
        F.max("day").alias("last_day"), (F.min("day") <= F.date_sub(F.max("day"), settle_days)).alias("settled")
    )
    fit_end = F.when(F.col("settled"), F.date_sub(F.col("last_day"), settle_days)).otherwise(F.col("last_day"))
    recent = (
        series.join(last, "marketplace_code")
        .where(F.col("day") <= fit_end)
        .where(F.lit(True) if history_days is None else F.col("day") > F.date_sub(fit_end, history_days))
        .withColumn("x", F.datediff("day", "last_day").cast("double"))
        .withColumn("dow", F.dayofweek("day"))
    )
    sums = recent.groupBy("marketplace_code", "last_day", "settled").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    denominator = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator).otherwise(0.0)
    line = sums.select(
        "marketplace_code",
        "last_day",
        F.col("n").cast("long").alias("history_days"),
        slope.alias("slope"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
        F.when(F.col("settled"), 0.0).otherwise(F.sqrt(F.col("syy") / F.col("n"))).alias("least_sigma"),
    )
    fitted = recent.join(line.drop("last_day"), "marketplace_code").withColumn(
        "residual", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
    )
    weekday = fitted.groupBy("marketplace_code", "dow").agg(F.avg("residual").alias("offset"))
    spread = (
        fitted.join(weekday, ["marketplace_code", "dow"])
        .groupBy("marketplace_code")
        .agg(F.coalesce(F.stddev_samp(F.col("residual") - F.col("offset")), F.lit(0.0)).alias("sigma"))
    )
    future = (
        line.select(
            "marketplace_code",
            "history_days",
            "slope",
            "intercept",
            "least_sigma",
            F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("ahead"),
            "last_day",
        )
        .withColumn("day", F.date_add("last_day", F.col("ahead")))
        .withColumn("dow", F.dayofweek("day"))
    )
    point = F.col("intercept") + F.col("slope") * F.col("ahead").cast("double") + F.coalesce("offset", F.lit(0.0))
    band = F.lit(z) * F.greatest(F.coalesce("sigma", F.lit(0.0)), "least_sigma")
    return (
        future.join(weekday, ["marketplace_code", "dow"], "left")
        .join(spread, "marketplace_code", "left")
        .select(
            "marketplace_code",
            "day",
            point.alias("forecast"),
            (point - band).alias("lower"),
            (point + band).alias("upper"),
            "history_days",
        )
        .orderBy("marketplace_code", "day")
    )


def contribution_forecast(
    tables: SellerTables,
    horizon_days: int = 28,
    history_days: int | None = None,
    settle_days: int = 0,
) -> DataFrame:
    """Forecast daily contribution per marketplace from its whole history."""
    daily = rollups.daily(fx.line_facts(tables, None))
    return forecast_series(daily_contribution_series(daily), horizon_days, history_days, settle_days)
