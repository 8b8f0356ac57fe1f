"""Two studies of posts and prices: does sentiment predict returns, and how do prices move around surges of posts?

Both work on daily series, which have at most a few rows per calendar day
however many posts there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.market import lagged_pairs, log_return
from postpulse.session import materialize

DECIMALS = 12
LEAST_EARLIER_ITEMS = 30
BASELINE_DAYS = 30
SURGE_FACTOR = 3
DAYS_AROUND = 7


def return_forecast_backtest(change: DataFrame, prices: DataFrame, least_items: int = LEAST_EARLIER_ITEMS) -> DataFrame:
    """Monthly errors of forecasting the next day's return from a day's change in sentiment.

    Each month has its own least-squares line through all items of earlier months;
    the baseline is the mean return of the same items. The lines follow from sums
    over the months before, so no item is read again for a later month, and later
    months never change a row. Months with fewer than ``least_items`` earlier
    items, or with an earlier sentiment change that is always the same, have none.
    """
    pairs = lagged_pairs(change, prices, lags=[1]).where("var_price IS NOT NULL")
    x, y = F.round("var_sent", DECIMALS), F.round("var_price", DECIMALS)
    items = materialize(pairs.select(F.trunc(F.date_add("date", 1), "month").alias("month"), x.alias("x"), y.alias("y")))
    monthly = items.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high"),
        *[F.sum(v).alias(k) for k, v in (("sx", F.col("x")), ("sy", F.col("y")), ("sxx", F.col("x") * F.col("x")), ("sxy", F.col("x") * F.col("y")))],
    )
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    fitted = monthly.select(
        "month", *[F.sum(c).over(earlier).alias(c) for c in ("n", "sx", "sy", "sxx", "sxy")],
        F.min("low").over(earlier).alias("low"), F.max("high").over(earlier).alias("high"),
    ).where((F.col("n") >= least_items) & (F.col("low") < F.col("high")))
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    lines = fitted.select("month", slope.alias("slope"), (F.col("sy") / F.col("n")).alias("baseline"), (F.col("sx") / F.col("n")).alias("mean_x"))
    forecast = F.col("baseline") + F.col("slope") * (F.col("x") - F.col("mean_x"))

    def hits(guess: Column) -> Column:
        return F.count_if((guess > 0) == (F.col("y") > 0)).cast("bigint")

    def rmse(guess: Column) -> Column:
        return F.sqrt(F.avg((guess - F.col("y")) * (guess - F.col("y"))))

    return items.join(lines, "month").groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), hits(forecast).alias("hits"), hits(F.col("baseline")).alias("baseline_hits"),
        rmse(forecast).alias("rmse"), rmse(F.col("baseline")).alias("baseline_rmse"),
    )


def surges(trend: DataFrame, factor: int = SURGE_FACTOR, days: int = BASELINE_DAYS) -> DataFrame:
    """Dates with at least ``factor`` times the daily mean of the ``days`` calendar days before, and their mood.

    A surge is negative when negative posts have a larger share of the posts that
    take sides than over all dates together; surges of neutral posts alone are left out.
    ``trend`` is read several times and should be stored.
    """
    posts = F.col("negative") + F.col("positive") + F.col("neutral")
    counted = trend.select("date", "negative", "positive", posts.alias("posts"))
    later = F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", days)))
    before = counted.select(later.alias("date"), "posts").groupBy("date").agg(F.sum("posts").alias("before"))
    whole = trend.agg(F.min("date").alias("first"), *[F.sum(c).cast("decimal(38,0)").alias(f"all_{c}") for c in ("negative", "positive")])
    # Shares are compared as products of whole numbers, which do not round.
    negative = F.col("negative") * (F.col("all_negative") + F.col("all_positive")) > F.col("all_negative") * (F.col("negative") + F.col("positive"))
    return counted.join(before, "date").join(F.broadcast(whole)).where(
        (F.date_diff("date", "first") >= days) & (F.col("posts") * days >= factor * F.col("before"))
        & (F.col("before") > 0) & (F.col("negative") + F.col("positive") > 0)
    ).select("date", F.when(negative, "negative").otherwise("positive").alias("mood"))


def surge_price_study(trend: DataFrame, prices: DataFrame, around: int = DAYS_AROUND) -> DataFrame:
    """Mean return on each day from ``around`` days before to as many after surges, per mood."""
    returns = log_return(prices).where("var_price IS NOT NULL").select("date", "var_price")
    found = materialize(surges(trend))
    offsets = F.explode(F.sequence(F.lit(-around), F.lit(around)))
    days = found.select("mood", F.col("date").alias("surge"), offsets.alias("day_offset"))
    usual = returns.agg(F.avg("var_price").alias("usual"))
    return (
        days.join(returns, F.date_add("surge", F.col("day_offset")) == F.col("date"), "left")
        .groupBy("mood", "day_offset")
        .agg(F.count_distinct("surge").alias("surges"), F.count("var_price").alias("n"), F.avg("var_price").alias("mean_return"))
        .join(F.broadcast(usual))
        .select("mood", "day_offset", "surges", "n", "mean_return", (F.col("mean_return") - F.col("usual")).alias("excess_return"))
    )
