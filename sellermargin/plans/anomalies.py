"""Flag days on which a marketplace earned far more or less than its own pattern suggests.

The expected contribution of a day has three parts, each a median, so that the odd days being
looked for do not shift what counts as normal:

* the trend: the median of the days around it, four weeks to each side;
* the weekday: how the same weekday of the weeks around it lies above or below the trend;
* the season: how far the same dates of the year before and after lay above or below both, as a
  share of the trend.

A day's score is its distance from that, in standard deviations as the quantiles of the days around
it suggest. Everything works on one row per marketplace and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellermargin.operators import rollups
from sellermargin.operators.facts import line_facts
from sellermargin.plans.forecast import daily_contribution_series
from sellermargin.sources.tables import SellerTables

#: Days to each side: of the trend, of the weekday's weeks, of the season's dates, of the spread.
TREND_DAYS, WEEKDAY_DAYS, SEASON_DAYS, SPREAD_DAYS = 28, 70, 7, 45
#: Quantiles of distances and where a normal distribution has them, in standard deviations.
SPREAD_QUANTILES = {0.5: 0.6745, 0.9: 1.6449}
#: The spread is at least this share of the trend, and a penny, so that a still series stays quiet.
LEAST_SPREAD = 0.01


def score_series(series: DataFrame, threshold: float) -> DataFrame:
    """Score each day of `series` (marketplace_code, day, y), which has a row for every day.

    Returns contribution, expected, score and is_anomaly: whether the score exceeds `threshold`
    in either direction.
    """

    def around(value: Column | str, low: int, high: int, *also: str, quantile: float = 0.5) -> Column:
        days = Window.partitionBy("marketplace_code", *also).orderBy("n").rangeBetween(low, high)
        return F.percentile(value, quantile).over(days)

    rows = series.withColumns({"n": F.datediff("day", F.lit("1970-01-01")), "weekday": F.dayofweek("day")})
    rows = rows.withColumn("trend", around("y", -TREND_DAYS, TREND_DAYS))
    weekday = around(F.col("y") - F.col("trend"), -WEEKDAY_DAYS, WEEKDAY_DAYS, "weekday")
    rows = rows.withColumn("usual", F.col("trend") + weekday)
    share = F.when(F.col("trend") != 0, (F.col("y") - F.col("usual")) / F.abs("trend"))
    rows = rows.withColumn("share", share)
    seasons = [around("share", year - SEASON_DAYS, year + SEASON_DAYS) for year in (-365, 365)]
    # With both neighbouring years known the season is their mean, with one it is that year's.
    rows = rows.withColumns({"before": seasons[0], "after": seasons[1]})
    season = F.coalesce((F.col("before") + F.col("after")) / 2, "before", "after", F.lit(0.0)) * F.abs("trend")
    rows = rows.withColumn("expected", F.col("usual") + season)
    distance = F.abs(F.col("y") - F.col("expected"))
    spreads = [around(distance, -SPREAD_DAYS, SPREAD_DAYS, quantile=q) / normal for q, normal in SPREAD_QUANTILES.items()]
    spread = F.greatest(*spreads, F.abs("trend") * LEAST_SPREAD, F.lit(LEAST_SPREAD))
    rows = rows.withColumn("score", (F.col("y") - F.col("expected")) / spread)
    return rows.select(
        "marketplace_code", "day", F.col("y").alias("contribution"), "expected", "score", (F.abs("score") > threshold).alias("is_anomaly")
    )


def contribution_anomalies(tables: SellerTables, threshold: float) -> DataFrame:
    """Every marketplace-day since the marketplace's first order, with its score and flag.

    Days without orders count as 0. The newest days still lack refunds and tend to score high.
    """
    daily = rollups.daily(line_facts(tables, None))
    return score_series(daily_contribution_series(daily), threshold).orderBy("day", "marketplace_code")
