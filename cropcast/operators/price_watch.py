"""Comparisons of weekly prices: with earlier years, and with other counties within reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weeks after which a season returns, and weeks to either side that still belong to it.
YEAR, AROUND = 52, 2


def seasonal_deviation(weekly: DataFrame, series: list[str]) -> DataFrame:
    """How far each ``price`` lies from the mean of the same season in earlier years.

    ``weekly`` has one row per series and ``week_start``. Adds ``n_weeks``,
    ``normal_price`` and ``deviation``. A week is filed under its own place in
    the year and the places around it, so the earlier weeks of a season stand
    in one short window and no week is joined with another.
    """
    week = (F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7).cast("int")
    filed = weekly.withColumn("_shift", F.explode(F.array(*[F.lit(k) for k in range(-AROUND, AROUND + 1)])))
    filed = filed.withColumn("_at", week + F.col("_shift"))
    season = Window.partitionBy(*series, F.pmod("_at", F.lit(YEAR))).orderBy("_at")
    before = season.rangeBetween(Window.unboundedPreceding, -YEAR)
    normal = filed.withColumn("n_weeks", F.count("price").over(before)).withColumn("normal_price", F.avg("price").over(before))
    deviation = F.when(F.col("normal_price") != 0, F.col("price") / F.col("normal_price") - 1)
    return normal.where("_shift = 0").select(*series, "week_start", "price", "n_weeks", "normal_price", deviation.alias("deviation"))


def best_sales(weekly: DataFrame, pairs: DataFrame, cost: float) -> DataFrame:
    """For each county and week the county that pays most after transport at ``cost`` per kg and km.

    ``weekly`` has ``county``, ``week_start`` and ``price``; ``pairs`` has the
    counties ``src`` and ``dst`` within reach of each other and their ``km``,
    each county with itself included. Ties go to the smaller name.
    """
    offers = weekly.join(pairs, F.col("county") == F.col("dst")).groupBy("src", "week_start").agg(
        F.min(F.struct((F.lit(cost) * F.col("km") - F.col("price")).alias("loss"), "dst", "km", F.col("price").alias("sell_price"))).alias("best"),
        F.max(F.when(F.col("src") == F.col("dst"), F.col("price"))).alias("price"),
    )
    return offers.where("price is not null").select(
        F.col("src").alias("county"),
        "week_start",
        "price",
        F.col("best.dst").alias("sell_county"),
        "best.km",
        "best.sell_price",
        (-F.col("best.loss") - F.col("price")).alias("gain"),
    )
